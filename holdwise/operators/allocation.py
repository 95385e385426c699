"""Asset-class allocation operators.

Each operator aggregates once to one *wide* row per portfolio (the ``keys``
columns plus one exact sum per class), then derives every output value from
that row: totals, shares, the category roll-up and the TOTAL line are plain
expressions, and the long layout comes from one ``inline`` generator. No
window and no second shuffle is needed, and a portfolio with no rows of one
kind still gets all its class rows with 0 dollars.

``keys=["export_id"]`` gives one portfolio per export; ``keys=[]`` pools the
whole table (a global aggregate, which returns its row even on empty input).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.functions import line_total, percent_of, sum0
from holdwise.schema import (
    CATEGORY_LABELS,
    CATEGORY_MEMBERS,
    CLASS_COLUMNS,
    CLASS_LABELS,
    DOLLARS,
    STATUS_LABELS,
    TOTAL_LABEL,
)


def class_sums(
    lines: DataFrame, keys: Sequence[str], where: Column | None = None
) -> DataFrame:
    """``keys`` plus one exact sum per class column; nulls count as 0.

    ``where`` restricts the summed lines (for example to non-cash lines)
    without dropping a portfolio whose lines all fail it.
    """
    aggs = [
        sum0(F.when(where, F.col(c)) if where is not None else F.col(c)).alias(c)
        for c in CLASS_COLUMNS
    ]
    return lines.groupBy(*keys).agg(*aggs)


def _sum_columns(cols: Sequence[Column]) -> Column:
    total = None
    for c in cols:
        total = c if total is None else total + c
    return total.cast(DOLLARS)


def _long_rows(
    wide: DataFrame,
    keys: Sequence[str],
    items: Sequence[tuple[int, str, Column]],
    ord_name: str,
    label_name: str,
    share: bool = True,
    total_row: bool = False,
) -> DataFrame:
    """Turn the wide row into one row per item, with shares of the items' sum."""
    total = _sum_columns([c for _, _, c in items])
    structs = []
    for ordinal, label, dollars in items:
        fields = [
            F.lit(ordinal).cast("int").alias(ord_name),
            F.lit(label).alias(label_name),
            dollars.cast(DOLLARS).alias("dollars"),
        ]
        if share:
            fields.append(percent_of(dollars, total).alias("percentage"))
        if total_row:
            fields.append(F.lit(False).alias("is_total"))
        structs.append(F.struct(*fields))
    if total_row:
        fields = [
            F.lit(len(items) + 1).cast("int").alias(ord_name),
            F.lit(TOTAL_LABEL).alias(label_name),
            total.alias("dollars"),
        ]
        if share:
            fields.append(F.lit(100.0).alias("percentage"))
        fields.append(F.lit(True).alias("is_total"))
        structs.append(F.struct(*fields))
    return wide.select(*keys, F.inline(F.array(*structs)))


def class_items(wide_columns: Sequence[str] = CLASS_COLUMNS) -> list[tuple[int, str, Column]]:
    return [(i + 1, CLASS_LABELS[i], F.col(c)) for i, c in enumerate(wide_columns)]


def category_items() -> list[tuple[int, str, Column]]:
    """Stock, Bonds or CDs and Other as sums of the class columns."""
    label_of = dict(zip(CLASS_LABELS, CLASS_COLUMNS))
    members = {cat: [label_of[l] for l in labels] for cat, labels in CATEGORY_MEMBERS.items()}
    assigned = {c for cols in members.values() for c in cols}
    members["Other"] = [c for c in CLASS_COLUMNS if c not in assigned]
    return [
        (i + 1, cat, _sum_columns([F.col(c) for c in members[cat]]))
        for i, cat in enumerate(CATEGORY_LABELS)
    ]


def class_rows(
    wide: DataFrame, keys: Sequence[str], share: bool = True, total_row: bool = False
) -> DataFrame:
    """``keys, class_ord, asset_class, dollars[, percentage][, is_total]``."""
    return _long_rows(wide, keys, class_items(), "class_ord", "asset_class", share, total_row)


def category_rows(
    wide: DataFrame, keys: Sequence[str], share: bool = True, total_row: bool = False
) -> DataFrame:
    """``keys, category_ord, category, dollars[, percentage][, is_total]``."""
    return _long_rows(wide, keys, category_items(), "category_ord", "category", share, total_row)


# --- portfolio-level operators -------------------------------------------


def class_totals(lines: DataFrame, keys: Sequence[str] = ("export_id",)) -> DataFrame:
    """Dollars per asset class and portfolio, all eight classes, no shares."""
    return class_rows(class_sums(lines, keys), keys, share=False)


def portfolio_totals(lines: DataFrame, keys: Sequence[str] = ("export_id",)) -> DataFrame:
    """Total dollars and number of holding lines per portfolio."""
    return lines.groupBy(*keys).agg(
        sum0(line_total()).alias("dollars"), F.count(F.lit(1)).alias("holding_lines")
    )


def allocation(
    lines: DataFrame, keys: Sequence[str] = ("export_id",), total_row: bool = False
) -> DataFrame:
    """Dollars and share of every class, cash included."""
    return allocation_rows(class_sums(lines, keys), keys, total_row)


def allocation_rows(wide: DataFrame, keys: Sequence[str], total_row: bool = False) -> DataFrame:
    """Dollars and share of every class from wide per-portfolio class sums."""
    return class_rows(wide, keys, share=True, total_row=total_row)


def allocation_ex_cash(
    flagged: DataFrame, keys: Sequence[str] = ("export_id",), total_row: bool = False
) -> DataFrame:
    """Class dollars and shares of the non-cash lines (``flagged`` has ``is_cash``)."""
    wide = class_sums(flagged, keys, where=~F.col("is_cash"))
    return class_rows(wide, keys, share=True, total_row=total_row)


def category_allocation(
    flagged: DataFrame, keys: Sequence[str] = ("export_id",), total_row: bool = False
) -> DataFrame:
    """Non-cash dollars rolled into Stock, Bonds or CDs and Other, with shares."""
    wide = class_sums(flagged, keys, where=~F.col("is_cash"))
    return category_rows(wide, keys, share=True, total_row=total_row)


def status_sums(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, invested, cash``: line totals of non-cash and of cash lines."""
    total = line_total()
    return flagged.groupBy(*keys).agg(
        sum0(F.when(~F.col("is_cash"), total)).alias("invested"),
        sum0(F.when(F.col("is_cash"), total)).alias("cash"),
    )


def invested_vs_cash(
    flagged: DataFrame, keys: Sequence[str] = ("export_id",), total_row: bool = False
) -> DataFrame:
    """Two rows per portfolio, Invested and Not Invested (Cash), with shares of the whole."""
    wide = status_sums(flagged, keys)
    items = [(1, STATUS_LABELS[0], F.col("invested")), (2, STATUS_LABELS[1], F.col("cash"))]
    return _long_rows(wide, keys, items, "status_ord", "status", True, total_row)


def rounding_gaps(lines: DataFrame, keys: Sequence[str] = ("export_id",)) -> DataFrame:
    """Portfolios whose eight rounded class shares do not add to exactly 100.00.

    A zero total has null shares and is left out. Amounts of opposite sign can
    make single shares huge, so they are added wide; only their sum is narrow.
    """
    wide = class_sums(lines, keys)
    total = _sum_columns([F.col(c) for c in CLASS_COLUMNS])
    pct_sum = None
    for c in CLASS_COLUMNS:
        term = percent_of(F.col(c), total).cast("decimal(30,2)")
        pct_sum = term if pct_sum is None else pct_sum + term
    return (
        wide.where(total != 0)
        .select(*keys, pct_sum.cast("decimal(10,2)").alias("pct_sum"))
        .where(F.col("pct_sum") != F.lit(100).cast("decimal(10,2)"))
        .select(*keys, "pct_sum", (F.col("pct_sum") - 100).cast("decimal(10,2)").alias("gap"))
    )


def cash_share(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, cash, total, percentage``: the share of a portfolio held in cash."""
    wide = status_sums(flagged, keys)
    total = (F.col("invested") + F.col("cash")).cast(DOLLARS)
    return wide.select(
        *keys,
        F.col("cash"),
        total.alias("total"),
        percent_of(F.col("cash"), total).alias("percentage"),
    )
