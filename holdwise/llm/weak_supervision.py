"""Document quality by weak supervision: rules vote, and their accuracies are learned without labels.

Each rule votes good, bad or abstains. A document's class is hidden: good, or one of a few
unrelated kinds of junk, each of which several rules look for. An expectation-maximisation run
over the corpus estimates how often each rule gives each vote in every class, and the posterior
probability of the good class replaces the usual "every rule must pass". A rule that misfires on
much of the good text loses its say, while rules that agree with each other gain theirs.

The run needs only how often each combination of votes occurs. There are at most
3^rules combinations whatever the corpus size, so the counting is one distributed
aggregation and the fitting is a few vector operations on that small table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.statistics import text_statistics
from holdwise.operators.dimensions import checked_broadcast
from holdwise.session import shared_root

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
KEEP_FROM = 0.5
ITERATIONS = 200
# Expected shares of bad votes, abstentions and good votes, and the weight of that expectation.
USUAL, CAUGHT = (0.05, 0.1, 0.85), (0.7, 0.15, 0.15)
EXPECTED_SHARE = 0.01


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def voting_rules() -> dict[str, dict[str, tuple[Column, Column]]]:
    """Rules by the kind of junk they look for, with their conditions for a good and for a bad vote; else they abstain."""
    symbols, density = _share("n_symbols", "n_words"), _share("n_symbols", "n_chars_all")
    repeats, lines = _share("n_repeat_words", "n_words"), _share("n_dup_lines", "n_lines")
    variety, pairs = _share("n_distinct_words", "n_words"), _share("n_distinct_pairs", "n_words")
    capitals, shouted = _share("n_upper", "n_chars_all"), _share("n_upper", "n_words")
    ends, digits = _share("n_ends", "n_words"), _share("n_digits", "n_chars_all")
    length, long = _share("word_chars", "n_words"), _share("n_long_words", "n_words")
    return {
        "markup": {
            "symbols": (symbols < 0.02, symbols > 0.1),
            # No abstention: text with some prices or percentages must not look half like markup.
            "symbol_density": (density <= 0.05, density > 0.05),
            "word_length": (length.between(4.6, 6.6), (length < 4.5) | (length > 6.8)),
        },
        "repetition": {
            "repeats": (repeats < 0.1, repeats > 0.2),
            "repeated_lines": (lines < 0.1, lines > 0.4),
            "variety": (variety > 0.4, variety < 0.25),
            "word_pairs": (pairs > 0.8, pairs < 0.5),
        },
        "no prose": {
            "capitals": (capitals < 0.1, capitals > 0.3),
            "shouted_words": (shouted < 0.5, shouted > 2),
            "sentence_ends": (ends.between(0.01, 0.4), (ends > 0.8) | (ends == 0)),
            "long_words": (long < 0.1, long > 0.3),
            "digits": (digits < 0.1, digits > 0.3),
        },
    }


def fit_votes(votes: np.ndarray, counts: np.ndarray, kinds: np.ndarray | None = None, iterations: int = ITERATIONS) -> np.ndarray:
    """Posterior probability of the good class for each combination of votes (rows) by EM.

    ``counts`` weighs the combinations. ``kinds`` numbers the kind of junk that each rule looks
    for (by default all look for one). Each kind has a class of its own, in which its rules are
    expected to vote bad and the others as on good text. The expectation tells the classes apart
    and counts as much as a hundredth of the corpus; beyond that, all shares follow the votes.
    """
    if not len(votes):
        return np.zeros(0)
    kinds = np.zeros(votes.shape[1], int) if kinds is None else kinds
    caught = np.arange(-1, kinds.max() + 1)[:, None] == kinds
    expected = share = np.where(caught[:, :, None], CAUGHT, USUAL)
    prior = np.array([0.9, *[0.1 / (len(caught) - 1)] * (len(caught) - 1)])
    seen = np.stack([votes == v for v in (BAD, ABSTAIN, GOOD)], axis=2).astype(float)
    good = np.zeros(len(votes))
    for _ in range(iterations):
        score = np.einsum("krv,crv->ck", seen, np.log(share)) + np.log(prior)[:, None]
        belongs = np.exp(score - score.max(axis=0))
        belongs /= belongs.sum(axis=0)
        before, good = good, belongs[0]
        if np.abs(good - before).max() < 1e-9:
            break
        weight = counts * belongs
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + len(prior))
        share = np.einsum("ck,krv->crv", weight, seen) + (1 + EXPECTED_SHARE * counts.sum()) * expected
        share /= share.sum(axis=2, keepdims=True)
    return good


def quality_verdicts(documents: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, votes, posterior quality and verdict of every document, over its whole text.

    Returns doc_id, the counts of the text statistics, ``base_failed`` (under 20 words, or
    over 30% of words in repeated 8-word windows), ``quality`` (posterior, 0 to 1) and ``kept``
    (posterior of at least ``keep_from`` and not ``base_failed``). A null or empty text has no
    words and so fails; repeated rows are each judged; an empty table gives an empty result.
    """
    # Statistics are small beside the texts and needed twice: once to fit, once to apply.
    counted = text_statistics(documents).checkpoint()
    rules = [(kind, *rule) for kind, group in enumerate(voting_rules().values()) for rule in group.values()]
    vote = [F.when(good, GOOD).when(bad, BAD).otherwise(ABSTAIN) for _, good, bad in rules]
    code = sum(((v + 1) * 3**i for i, v in enumerate(vote)), F.lit(0)).cast("int")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    voted = counted.withColumn("votes", code).withColumn("base_failed", failed)
    # Documents that fail by the base rule are settled; they would only blur the rules' shares.
    table = sorted(voted.groupBy("votes").agg(F.count_if(~F.col("base_failed"))).collect())
    codes, counts = np.array(table, int).reshape(-1, 2).T
    combinations = codes[:, None] // 3 ** np.arange(len(rules)) % 3 - 1
    posterior = fit_votes(combinations, counts, np.array([kind for kind, *_ in rules]))
    found = [(c, round(p, 6)) for c, p in zip(codes.tolist(), posterior.tolist(), strict=True)]
    quality = documents.sparkSession.createDataFrame(found, "votes int, quality double")
    return (
        voted.join(F.broadcast(quality), "votes")
        .select(*voted.columns, "quality")
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))
    )


def drop_rejected(documents: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``documents``, all columns, without the rows that :func:`quality_verdicts` doesn't keep.

    A verdict depends on the text alone, so rows are matched by their text, whatever their ids are.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    rejected = quality_verdicts(texts, keep_from).filter("not kept").select(F.col("doc_id").alias("rejected_text")).distinct()
    return documents.join(checked_broadcast(rejected), F.xxhash64(documents["text"]) == F.col("rejected_text"), "left_anti")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every row of ``documents``."""
    shared_root(spark)
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality",
    )
