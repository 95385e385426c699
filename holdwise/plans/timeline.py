"""Jobs over the delivery log: latest snapshots, histories and household rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.functions import account_key, line_total, percent_of, sum0
from holdwise.operators import accounts as acc
from holdwise.operators import allocation as alloc
from holdwise.operators import history as hist
from holdwise.operators.estimates import approx_distinct
from holdwise.operators.lines import flag_cash
from holdwise.plans.common import deliveries_of, filled_exports_of, flagged_lines_of, latest_lines_of, lines_of
from holdwise.sources.tables import read_cash_list
from holdwise.schema import CLASS_COLUMNS


def portfolio_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's total value export by export, with the change since the previous."""
    totals = alloc.portfolio_totals(lines_of(spark, folder), ["export_id"]).select(
        "export_id", "dollars"
    )
    seq = hist.export_sequence(deliveries_of(spark, folder), totals, ["dollars"])
    return seq.select(
        "household_id",
        "export_id",
        "exported_at",
        "dollars",
        F.col("previous_dollars"),
        (F.col("dollars") - F.col("previous_dollars")).cast("decimal(38,2)").alias("change"),
    )


def cash_share_history(spark: SparkSession, folder: str) -> DataFrame:
    """Cash share of each household export by export, with the previous export's share."""
    share = alloc.cash_share(flagged_lines_of(spark, folder), ["export_id"])
    seq = hist.export_sequence(deliveries_of(spark, folder), share, ["percentage"])
    return seq.select(
        "household_id", "export_id", "exported_at", "cash", "total", "percentage", "previous_percentage"
    )


def _class_shares(wide: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """``keys`` plus the eight class shares ``p1`` .. ``p8`` of wide class sums."""
    total = None
    for c in CLASS_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    names = [f"p{i + 1}" for i in range(len(CLASS_COLUMNS))]
    shares = wide.select(*keys, *[percent_of(F.col(c), total).alias(n) for c, n in zip(CLASS_COLUMNS, names)])
    return shares, names


def _drift_rows(seq: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """One row per class of every row that has a previous one: shares then and now."""
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("class_ord"),
                F.col(n).alias("percentage"),
                F.col(f"previous_{n}").alias("previous_percentage"),
            )
            for i, n in enumerate(names)
        ]
    )
    return (
        seq.where(F.col("previous_export_id").isNotNull())
        .select(*keys, "export_id", "previous_export_id", F.inline(rows))
        .withColumn("drift", (F.col("percentage") - F.col("previous_percentage")).cast("double"))
    )


def allocation_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each class share between a household's consecutive exports.

    The eight shares travel with each export as one wide row, so the previous
    export's shares come along with it and no join on the previous id is needed.
    """
    wide = alloc.class_sums(lines_of(spark, folder), ["export_id"])
    shares, names = _class_shares(wide, ["export_id"])
    seq = hist.export_sequence(deliveries_of(spark, folder), shares, names)
    return _drift_rows(seq, ["household_id"], names)


def account_allocation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each class share of an account between its consecutive exports.

    Accounts are unmasked keys within their household. An account's previous
    export is the household's latest earlier export in which the account has
    holding lines (by ``exported_at``, ties by export id); shares are of the
    account's own total, as in the allocation by account. Class sums are one
    wide row per export and account, and the previous row is found per
    (household, account, day) with a carry table, so no household or account
    is gathered into one task.
    """
    lines = lines_of(spark, folder).where(F.col("account").isNotNull())
    keyed = lines.withColumn("account_key", account_key("account"))
    wide = alloc.class_sums(keyed, ["export_id", "account_key"])
    shares, names = _class_shares(wide, ["export_id", "account_key"])
    owners = deliveries_of(spark, folder).select("export_id", "household_id", "exported_at")
    seq = hist.with_previous(
        shares.join(owners, "export_id"),
        ["household_id", "account_key"],
        ["exported_at", "export_id"],
        ["export_id", *names],
        F.to_date("exported_at"),
    )
    return _drift_rows(seq, ["household_id", "account_key"], names)


def latest_household_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Class dollars and shares of each household's latest export."""
    keys = ["household_id", "export_id"]
    return alloc.allocation_rows(alloc.class_sums(latest_lines_of(spark, folder), keys), keys)


def symbol_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars, households and lines per symbol over every household's latest export.

    Lines are first reduced to one row per household and symbol (partial
    aggregation handles a ticker on a large share of the lines), then summed
    per symbol.
    """
    per_household = latest_lines_of(spark, folder).groupBy("household_id", "symbol").agg(
        sum0(line_total()).alias("dollars"), F.count(F.lit(1)).alias("lines")
    )
    return per_household.groupBy("symbol").agg(
        sum0("dollars").alias("dollars"),
        F.count_distinct("household_id").cast("bigint").alias("households"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def top_cash_accounts(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The ``top`` accounts with the most cash across every household's latest export.

    The ranking is a global top-k (each task keeps its best ``top`` rows,
    then they are merged), and the rank numbers are given to those ``top``
    rows only.
    """
    flagged = flag_cash(latest_lines_of(spark, folder), read_cash_list(spark, folder))
    groups = (
        flagged.where(F.col("is_cash") & F.col("account").isNotNull())
        .groupBy("household_id", "account")
        .agg(sum0(line_total()).alias("dollars"))
    )
    order = [F.col("dollars").desc(), F.col("household_id").asc(), F.col("account").asc()]
    best = groups.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "household_id",
        "account",
        "dollars",
    )


def _export_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """``household_id, export_id, account_key``: distinct accounts of each export with its owner.

    The distinct pairs are formed before the join to the owners, so an
    export with a very large number of lines reaches the join as a handful
    of rows.
    """
    pairs = (
        lines_of(spark, folder)
        .where(F.col("account").isNotNull())
        .select("export_id", account_key("account").alias("account_key"))
        .distinct()
    )
    owners = deliveries_of(spark, folder).select("export_id", "household_id")
    return pairs.join(owners, "export_id").select("household_id", "export_id", "account_key")


def approx_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct account keys per household across its exports."""
    return approx_distinct(_export_accounts(spark, folder), ["household_id"], "account_key")


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of a household linked by appearing together in an export."""
    return acc.linked_account_groups(_export_accounts(spark, folder))


def account_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's value export by export within its household, with the change.

    Accounts are unmasked keys. An account's previous value is from the
    household's latest earlier export in which the account has holding lines
    (by ``exported_at``, ties by export id). Per-account sums are one row per
    export and account before the history is built, and the previous row is
    found per (household, account, day) with a carry table, so a household
    with a large share of the exports is never gathered into one task.
    """
    lines = lines_of(spark, folder).where(F.col("account").isNotNull())
    per_account = lines.groupBy("export_id", account_key("account").alias("account_key")).agg(
        sum0(line_total()).alias("dollars")
    )
    owners = deliveries_of(spark, folder).select("export_id", "household_id", "exported_at")
    history = hist.with_previous(
        per_account.join(owners, "export_id"),
        ["household_id", "account_key"],
        ["exported_at", "export_id"],
        ["dollars"],
        F.to_date("exported_at"),
    )
    return history.select(
        "household_id",
        "account_key",
        "export_id",
        "exported_at",
        "dollars",
        "previous_dollars",
        (F.col("dollars") - F.col("previous_dollars")).cast("decimal(38,2)").alias("change"),
    )


def cash_sweep_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose uninvested-cash share rose since their previous export.

    Per household and unmasked account: the account's cash and total dollars
    in each export where it has holding lines, its cash share (as in the
    account cash share), and the same from the household's latest earlier
    export in which the account appears. Rows are kept where the share rose;
    ``cash_change`` is the dollars that moved into cash. The sums are one row
    per export and account, and the previous row is found per (household,
    account, day) with a carry table.
    """
    flagged = flagged_lines_of(spark, folder).where(F.col("account").isNotNull())
    keyed = flagged.withColumn("account_key", account_key("account"))
    shares = alloc.cash_share(keyed, ["export_id", "account_key"])
    owners = deliveries_of(spark, folder).select("export_id", "household_id", "exported_at")
    seq = hist.with_previous(
        shares.join(owners, "export_id"),
        ["household_id", "account_key"],
        ["exported_at", "export_id"],
        ["export_id", "cash", "percentage"],
        F.to_date("exported_at"),
    )
    return seq.where(F.col("percentage") > F.col("previous_percentage")).select(
        "household_id",
        "account_key",
        "export_id",
        "previous_export_id",
        "cash",
        "previous_cash",
        (F.col("cash") - F.col("previous_cash")).cast("decimal(38,2)").alias("cash_change"),
        "percentage",
        "previous_percentage",
    )


def symbol_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols that entered or left each household's holdings between consecutive exports.

    Exports take part when they have holding lines; a household's previous
    export is the one before by ``exported_at``, ties by export id. A symbol
    (exact text) held in an export but not in the previous one ``entered``,
    with its dollars in the export; one held in the previous export but not
    in this one ``left``, with its dollars in the previous export. Lines are
    summed per export and symbol first; one pass over each household's symbols
    then finds both kinds of change.
    """
    per_symbol = lines_of(spark, folder).groupBy("export_id", "symbol").agg(
        sum0(line_total()).alias("dollars")
    )
    exports = hist.export_neighbours(deliveries_of(spark, folder), filled_exports_of(spark, folder))
    held = hist.with_unbroken(per_symbol.join(exports, "export_id"), ["household_id", "symbol"], "dollars")

    def change(kind: str, export_id: str, previous: str, unbroken: str):
        row = F.struct(F.col(export_id).alias("export_id"), F.col(previous).alias("previous_export_id"), F.lit(kind).alias("change"))
        return F.when(row["export_id"].isNotNull() & row["previous_export_id"].isNotNull() & ~F.col(unbroken), row)

    changes = F.array_compact(F.array(
        change("entered", "export_id", "previous_export_id", "held_before"), change("left", "next_export_id", "export_id", "held_after")
    ))
    rows = held.select("household_id", "symbol", "dollars", F.explode(changes).alias("row"))
    return rows.select("household_id", "row.export_id", "row.previous_export_id", "symbol", "row.change", "dollars")


# Points of stock share a household may drift between consecutive exports
# before it is flagged for rebalancing.
DRIFT_ALERT_POINTS = 5.0


def class_drift_alerts(spark: SparkSession, folder: str, points: float = DRIFT_ALERT_POINTS) -> DataFrame:
    """Households whose stock share moved more than ``points`` since their previous export.

    The stock share is the Stock category's share of the export's non-cash
    holdings (as in the category allocation). Exports take part when they
    have holding lines; the previous export is the one before by
    ``exported_at``, ties by export id. A share that is null (no non-cash
    dollars) on either side raises no alert.
    """
    flagged = flagged_lines_of(spark, folder)
    wide = alloc.class_sums(flagged, ["export_id"], where=~F.col("is_cash"))
    total = None
    for c in CLASS_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    stock = percent_of(F.col("domestic_stock") + F.col("foreign_stock"), total)
    shares = wide.select("export_id", stock.alias("stock_share"))
    seq = hist.export_sequence(deliveries_of(spark, folder), shares, ["stock_share"])
    drift = (F.col("stock_share") - F.col("previous_stock_share")).cast("double")
    return (
        seq.where(F.col("previous_export_id").isNotNull())
        .select(
            "household_id",
            "export_id",
            "previous_export_id",
            "stock_share",
            "previous_stock_share",
            drift.alias("drift"),
        )
        .where(F.abs(F.col("drift")) > points)
    )


def household_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's largest single-symbol holding in its latest export, as a share.

    Dollars are summed per export and symbol (exact text) over holding lines,
    cash included; the largest symbol wins, ties by symbol code point. The
    share is of the export's whole total, null when that total is 0. The
    winner is a grouped minimum, so no group is sorted.
    """
    latest = latest_lines_of(spark, folder).groupBy("household_id", "export_id", "symbol").agg(
        sum0(line_total()).alias("dollars")
    )
    # The smallest (negated dollars, symbol) is the largest holding, ties by symbol.
    order = F.struct((-F.col("dollars")).alias("neg_dollars"), F.col("symbol").alias("symbol"))
    ranked = latest.groupBy("household_id", "export_id").agg(
        F.min(order).alias("top"), sum0("dollars").alias("total")
    )
    top_dollars = (-F.col("top.neg_dollars")).cast("decimal(38,2)")
    return ranked.select(
        "household_id",
        "export_id",
        F.col("top.symbol").alias("symbol"),
        top_dollars.alias("dollars"),
        "total",
        percent_of(top_dollars, F.col("total")).alias("percentage"),
    )


def export_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Exports missing accounts that the household's previous export reported.

    Exports take part when they have holding lines; the previous export is
    the one before by ``exported_at``, ties by export id. Accounts are
    unmasked keys of holding lines with an account. One row per export that
    lacks at least one account key of its previous export: how many accounts
    each export has, how many went missing, and both exports' total dollars,
    so a file delivered with accounts cut off stands out. Lines are reduced
    to distinct (export, account) pairs before the comparison, which is an
    anti join on those pairs.
    """
    lines = lines_of(spark, folder)
    totals = lines.groupBy("export_id").agg(sum0(line_total()).alias("dollars"))
    pairs = (
        lines.where(F.col("account").isNotNull())
        .select("export_id", account_key("account").alias("account_key"))
        .distinct()
    )
    counts = pairs.groupBy("export_id").agg(F.count(F.lit(1)).alias("accounts"))
    per_export = totals.join(counts, "export_id", "left").select(
        "export_id", "dollars", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts")
    )
    seq = hist.export_sequence(deliveries_of(spark, folder), per_export, ["dollars", "accounts"]).where(
        F.col("previous_export_id").isNotNull()
    )
    before = pairs.select(F.col("export_id").alias("previous_export_id"), "account_key")
    missing = (
        seq.select("export_id", "previous_export_id")
        .join(before, "previous_export_id")
        .join(pairs, ["export_id", "account_key"], "left_anti")
        .groupBy("export_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("missing_accounts"))
    )
    return seq.join(missing, "export_id").select(
        "household_id",
        "export_id",
        "previous_export_id",
        "accounts",
        F.col("previous_accounts"),
        "missing_accounts",
        "dollars",
        "previous_dollars",
    )
