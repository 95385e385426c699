"""Line-level operators: cleaning, de-duplication, scoping and cash tests.

A *line* is one positions row. A line delivered twice has the same
``(export_id, row_ord)`` and identical values, so it counts once. A *holding
line* has a non-null symbol; disclaimer text in the symbol column stays a line.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.functions import account_key, line_total
from holdwise.operators.dimensions import cash_symbols, checked_broadcast
from holdwise.schema import CLASS_COLUMNS

LINE_KEY = ("export_id", "row_ord")
# Lines that one task looks for copies in; it holds them all, at up to half a kilobyte each.
LINES_PER_TASK = 500_000


def distinct_lines(positions: DataFrame, expected: int = 0) -> DataFrame:
    """One row per ``(export_id, row_ord)``.

    Hash-partitioned on both keys, so a very large export is spread over many
    tasks rather than landing in one. Few lines have copies, so the rows are
    distributed first: looking for copies in each scan task would hold nearly
    all of its rows in memory and drop hardly any. With the ``expected`` number of lines, the
    number of tasks grows with it, so none needs more memory for a larger table.
    """
    tasks = math.ceil(expected / LINES_PER_TASK)
    # Small tables are left to the session's settings, which spread them more widely.
    many = [tasks] if tasks > positions.sparkSession.sparkContext.defaultParallelism else []
    return positions.repartition(*many, *LINE_KEY).dropDuplicates(list(LINE_KEY))


def holding_lines(positions: DataFrame, expected: int = 0) -> DataFrame:
    """Distinct lines with a non-null symbol; amounts stay null where null.

    The symbol test runs before the de-duplication, so it is pushed into the
    Parquet scan.
    """
    return distinct_lines(positions.where(F.col("symbol").isNotNull()), expected)


def with_line_total(lines: DataFrame, name: str = "total") -> DataFrame:
    """Add the sum of the eight class amounts, null counting as 0."""
    return lines.withColumn(name, line_total(CLASS_COLUMNS))


def line_totals(lines: DataFrame) -> DataFrame:
    """``export_id, row_ord, symbol, account, total`` per holding line."""
    return with_line_total(lines).select(*LINE_KEY, "symbol", "account", "total")


def flag_cash(lines: DataFrame, cash_list: DataFrame) -> DataFrame:
    """Add ``is_cash``: the symbol equals a cash ticker exactly (case and spaces count)."""
    cash = checked_broadcast(cash_symbols(cash_list))
    return lines.join(cash, "symbol", "left").withColumn(
        "is_cash", F.coalesce(F.col("is_cash"), F.lit(False))
    )


def cash_lines(lines: DataFrame, cash_list: DataFrame) -> DataFrame:
    """Holding lines on the cash list, with each line's total."""
    cash = checked_broadcast(cash_symbols(cash_list).select("symbol"))
    return line_totals(lines.join(cash, "symbol", "left_semi"))


def non_cash_lines(lines: DataFrame, cash_list: DataFrame) -> DataFrame:
    """Holding lines not on the cash list (near-miss tickers included), with totals."""
    cash = checked_broadcast(cash_symbols(cash_list).select("symbol"))
    return line_totals(lines.join(cash, "symbol", "left_anti"))


def requested_keys(accounts: Iterable[str]) -> list[str]:
    """Requested account ids as keys: every '*' removed, not trimmed."""
    return [a.replace("*", "") for a in accounts]


def in_scope(accounts: Sequence[str] | None):
    """Predicate for lines whose account key equals one of ``accounts``.

    ``None`` or an empty list means no scope: every line is in scope. A null
    account never matches a list.
    """
    if not accounts:
        return F.lit(True)
    return F.coalesce(account_key("account").isin(requested_keys(accounts)), F.lit(False))


def scoped_lines(lines: DataFrame, accounts: Sequence[str] | DataFrame | None) -> DataFrame:
    """Holding lines of the requested accounts, matched after unmasking.

    ``accounts`` is a list of ids, or a one-column DataFrame of ids for long
    lists; the DataFrame form is a semi join on the account key, broadcast
    when the list is proven small.
    """
    if isinstance(accounts, DataFrame):
        requested = accounts.select(
            F.replace(F.col(accounts.columns[0]), F.lit("*"), F.lit("")).alias("_key")
        ).distinct()
        keyed = lines.withColumn("_key", account_key("account"))
        return keyed.join(checked_broadcast(requested), "_key", "left_semi").drop("_key")
    return lines.where(in_scope(accounts))


def holdings_detail(lines: DataFrame) -> DataFrame:
    """Positions in sheet order without the account; nothing is grouped."""
    return lines.select(*LINE_KEY, "symbol", "description", *CLASS_COLUMNS)


def account_keys(positions: DataFrame) -> DataFrame:
    """Each distinct raw account with its unmasked key and its row count (repeats counted)."""
    return (
        positions.where(F.col("account").isNotNull())
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("account", account_key("account").alias("account_key"), "lines")
    )
