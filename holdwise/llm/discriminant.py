"""Document quality classifier: regularised quadratic discriminant over text statistics.

Each class of labelled documents is a Gaussian over transformed statistics (shares and
logarithms). A class covariance is shrunk towards the pooled one and its diagonal, which
keeps it invertible when a statistic is constant within a class. The score is the logistic
of the difference of the two log densities and priors; the Mahalanobis distances come from
Cholesky factors computed once and cached in the model.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.statistics import text_statistics
from holdwise.session import shared_root

log = logging.getLogger(__name__)

POOLED_SHARE, DIAGONAL_SHARE, FLOOR = 0.2, 0.1, 1e-3
PREDICT_FROM = 0.3


def features() -> dict[str, Column]:
    """Transformed statistics; shares are on a log scale, where junk and prose differ most."""
    words, characters = F.col("n_words") + 1, F.col("n_chars_all") + 1
    log_share = lambda part, whole: F.log((F.col(part) + 0.01 * whole + 0.1) / whole)
    return {
        "size": F.log(words),
        "word_length": F.log((F.col("word_chars") + 1) / words),
        "symbols": log_share("n_symbols", words),
        "repeats": log_share("n_repeat_words", words),
        "repeated_lines": log_share("n_dup_lines", F.col("n_lines") + 1),
        "capitals": log_share("n_upper", characters),
        "digits": log_share("n_digits", characters),
        "punctuation": log_share("n_punctuation", words),
        "ends": log_share("n_ends", words),
        "variety": log_share("n_distinct_words", words),
        "pair_variety": log_share("n_distinct_pairs", words),
    }


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, Cholesky factors and log weights of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QuadraticDiscriminant:
        """Fit from each class's row count, feature sums and sums of feature products.

        If a class has fewer than two rows there is nothing to tell apart, and every score is 0.5.
        """
        if (counts < 2).any():
            log.warning("both classes need two labelled documents; found %s", counts.astype(int).tolist())
            return cls(np.zeros_like(sums), np.stack([np.eye(sums.shape[1])] * 2), np.zeros(2))
        means = sums / counts[:, None]
        scatter = products - counts[:, None, None] * np.einsum("ci,cj->cij", means, means)
        own, pooled = scatter / counts[:, None, None], scatter.sum(axis=0) / counts.sum()
        floor = np.diag(np.diag(pooled) + FLOOR)
        covariance = (1 - POOLED_SHARE - DIAGONAL_SHARE) * own + POOLED_SHARE * pooled + DIAGONAL_SHARE * floor
        factors = np.linalg.cholesky(covariance)
        half_logs = np.log(np.einsum("cii->ci", factors)).sum(axis=1)
        return cls(means, factors, np.log(counts / counts.sum()) - half_logs)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        density = [
            weight - 0.5 * (np.linalg.solve(factor, (rows - mean).T) ** 2).sum(axis=0)
            for mean, factor, weight in zip(self.means, self.factors, self.weights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, names: list[str], label: str) -> QuadraticDiscriminant:
    """Fit on every row of ``labelled``: the moments are plain sums, so all rows count and none is collected."""
    k = len(names)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = [F.sum(n).alias(f"s{i}") for i, n in enumerate(names)]
    products = [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"p{i}_{j}") for i, j in pairs]
    found = {r[label]: r for r in labelled.groupBy(label).agg(F.count("*").alias("n"), *sums, *products).collect()}
    counts, first, second = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for c in (0, 1):
        if row := found.get(c):
            counts[c] = row["n"]
            first[c] = [row[f"s{i}"] for i in range(k)]
            for i, j in pairs:
                second[c, i, j] = second[c, j, i] = row[f"p{i}_{j}"]
    return QuadraticDiscriminant.from_moments(counts, first, second)


def quality_scores(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every document; learn only from labelled ones that aren't ``held_out``.

    ``labels`` has doc_id and quality (0 or 1; other values and nulls teach nothing). Null and
    empty texts are scored by their zero statistics. Repeated document rows are each scored,
    and each counts in training. An empty table of documents gives an empty result; without two labelled
    documents of each class every score is 0.5. Returns doc_id, held_out, score and predicted.
    """
    made = features()
    names = list(made)
    rows = text_statistics(documents).select("doc_id", held_out.alias("held_out"), *(c.alias(n) for n, c in made.items()))
    rows = rows.checkpoint()
    known = labels.select("doc_id", F.col("quality").alias("label")).filter(F.col("label").isin(0, 1))
    model = fit(rows.filter(~F.col("held_out")).join(known, "doc_id"), names, "label")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(n).to_numpy() for n in names])
            found = pa.array(model.score(values))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), found], ["doc_id", "held_out", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``; a fifth of the ids, by checksum, is held out."""
    shared_root(spark)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return quality_scores(documents, labels, F.coalesce(held_out, F.lit(False)))
