"""One view of all exports, whether they came as a holdings table or as a raw sheet.

An export is *usable* if any of its lines has an amount. The jobs here find the usable export that
a household's figures rest on, at one time or month by month. One household may hold a large
share of all exports, so these are first reduced to the last one of each household and month;
windows over a household are then no longer than the number of months.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions import account_key, percent_of, utc_date
from holdwise.operators.dimensions import cash_symbols, checked_broadcast
from holdwise.operators.lines import holding_lines
from holdwise.schema import CATEGORY_LABELS, CATEGORY_MEMBERS, CLASS_COLUMNS, CLASS_LABELS, DEFAULT_CATEGORY
from holdwise.sources.sheets import sheet_lines

MONEY = "decimal(38,6)"
# Tasks that the holdings of one export are spread over when they are summed.
HOLDING_SHARES = 8


def _long_amounts(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, asset_class, amount`` for every class amount of table lines that isn't null."""
    cells = F.array(*[F.struct(F.lit(label).alias("asset_class"), F.col(c).cast("decimal(24,6)").alias("amount")) for label, c in zip(CLASS_LABELS, CLASS_COLUMNS)])
    return lines.select(*keys, F.inline(cells)).where(F.col("amount").isNotNull())


def usable_exports(deliveries: DataFrame, positions: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The ``deliveries`` (one row per export) of which any line, in the layout delivered first, has an amount."""
    any_amount = F.coalesce(*[F.col(c) for c in CLASS_COLUMNS]).isNotNull()
    tables = positions.where(F.col("symbol").isNotNull() & any_amount).select("export_id", F.lit("table").alias("layout"))
    sheets = sheet_lines(sheet_rows).where(F.col("amount").isNotNull()).select("export_id", F.lit("sheet").alias("layout"))
    return deliveries.join(tables.unionByName(sheets).distinct(), ["export_id", "layout"], "left_semi")


def export_amounts(exports: DataFrame, positions: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Every amount in the lines of ``exports`` (export_id, layout): ``export_id, account, symbol, asset_class, amount``.

    Other exports' lines are dropped before copies of a line are, and are never shuffled.
    """
    wanted = checked_broadcast(exports.select("export_id", "layout"))
    of = lambda layout: wanted.where(F.col("layout") == layout).select("export_id")
    keys = ["export_id", "account", "symbol"]
    tables = _long_amounts(holding_lines(positions.join(of("table"), "export_id", "left_semi")), keys)
    sheets = sheet_lines(sheet_rows.join(of("sheet"), "export_id", "left_semi"))
    return tables.unionByName(sheets.select(*keys, "asset_class", "amount").where(F.col("amount").isNotNull()))


def export_holdings(positions: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Dollars of each export and layout per account key, symbol and class: ``export_id, layout, ..., dollars``.

    Lines move once: copies of a line and all lines of a holding meet in the same task, which is
    one of ``HOLDING_SHARES`` for each export.
    """
    holding = ["account_key", "symbol"]
    place = ["export_id", "share"]

    def placed(lines: DataFrame) -> DataFrame:
        keyed = lines.where(F.col("symbol").isNotNull()).withColumn("account_key", account_key("account"))
        return keyed.withColumn("share", F.pmod(F.xxhash64(*holding), F.lit(HOLDING_SHARES)).cast("int"))

    def summed(amounts: DataFrame, layout: str) -> DataFrame:
        sums = amounts.groupBy(*place, *holding, "asset_class").agg(F.sum("amount").cast(MONEY).alias("dollars"))
        return sums.select("export_id", F.lit(layout).alias("layout"), *holding, "asset_class", "dollars")

    lines = placed(positions).select(*place, "row_ord", *holding, *CLASS_COLUMNS).repartition(*place)
    lines = lines.dropDuplicates([*place, "row_ord", *holding])
    cells = placed(sheet_lines(sheet_rows).where(F.col("amount").isNotNull()))
    cells = cells.select(*place, *holding, "asset_class", "amount").repartition(*place)
    return summed(_long_amounts(lines, [*place, *holding]), "table").unionByName(summed(cells, "sheet"))


def latest_usable(usable: DataFrame) -> DataFrame:
    """Per household the usable export taken last (ties: greater id): ``household_id, export_id, layout``."""
    best = F.max(F.struct("exported_at", "export_id", "layout")).alias("b")
    return usable.groupBy("household_id").agg(best).select("household_id", "b.export_id", "b.layout")


def household_book(latest: DataFrame, amounts: DataFrame, cash_list: DataFrame) -> DataFrame:
    """Dollars of each household per account key, symbol and class in the exports of ``latest``."""
    owners = checked_broadcast(latest.select("household_id", "export_id"))
    keys = ["household_id", "export_id", "account_key", "symbol", "asset_class"]
    summed = (
        amounts.join(owners, "export_id")
        .withColumn("account_key", account_key("account"))
        .groupBy(*keys)
        .agg(F.sum("amount").cast(MONEY).alias("dollars"))
    )
    flagged = summed.join(checked_broadcast(cash_symbols(cash_list)), "symbol", "left")
    return flagged.select(*keys, F.coalesce("is_cash", F.lit(False)).alias("is_cash"), "dollars")


# --- household figures over time ----------------------------------------------------


def _next_month(date: Column) -> Column:
    return F.add_months(F.trunc(date, "month"), 1)


def _last_of_month(usable: DataFrame) -> DataFrame:
    """The last usable export of each household and month, with the household's next such month."""
    best = F.max(F.struct("exported_at", "export_id", "received_at", "layout")).alias("b")
    months = usable.groupBy("household_id", F.trunc(utc_date("exported_at"), "month").alias("month")).agg(best)
    following = F.lead("month").over(Window.partitionBy("household_id").orderBy("month"))
    return months.select("household_id", "month", "b.*", following.alias("next_month"))


def monthly_value(usable: DataFrame, amounts_of) -> DataFrame:
    """Dollars and share of each asset class over all households, month by month.

    A household counts with its last usable export until it has a newer one, so an export adds its
    dollars in its month and takes them away in the month of the next; running sums of these
    changes give every month. ``amounts_of`` returns :func:`export_amounts` of the exports it gets.
    """
    counted = _last_of_month(usable).persist()
    try:
        first, last = counted.agg(F.min("month"), F.max("month")).first()
        every_month = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
        sums = amounts_of(counted).groupBy("export_id", "asset_class").agg(F.sum("amount").alias("dollars"))

        def changes(rows: DataFrame, *keys: str, dollars: Column) -> DataFrame:
            comes = rows.select("month", *keys, dollars.cast(MONEY).alias("dollars"), F.lit(1).alias("n"))
            goes = rows.where(F.col("next_month").isNotNull()).select(F.col("next_month").alias("month"), *keys, (-dollars).cast(MONEY).alias("dollars"), F.lit(-1).alias("n"))
            return comes.unionByName(goes).groupBy("month", *keys).agg(F.sum("dollars").cast(MONEY).alias("dollars"), F.sum("n").alias("n"))

        def running(name: str, *keys: str) -> Column:
            return F.sum(F.coalesce(name, F.lit(0))).over(Window.partitionBy(*keys).orderBy("month"))

        by_class = changes(counted.join(sums, "export_id"), "asset_class", dollars=F.col("dollars")).checkpoint()
        heads = changes(counted, dollars=F.lit(0))
        named = counted.sparkSession.createDataFrame([(c,) for c in CLASS_LABELS], "asset_class string")
        classes = named.union(by_class.select("asset_class")).distinct()
        grid = classes.select("asset_class", F.explode(every_month).alias("month")).join(by_class, ["month", "asset_class"], "left")
        grid = grid.select("month", "asset_class", running("dollars", "asset_class").cast(MONEY).alias("dollars"), running("n", "asset_class").alias("n"))
        grid = grid.where(F.col("asset_class").isin(*CLASS_LABELS) | (F.col("n") > 0))
        total = F.sum("dollars").over(Window.partitionBy("month")).cast(MONEY)
        months = grid.select("month").distinct().join(heads, "month", "left")
        households = months.select("month", running("n", F.lit(0)).cast("bigint").alias("households"))
        return grid.withColumn("total", total).join(households, "month").select(
            "month", "asset_class", "dollars", percent_of("dollars", "total").alias("percentage"), "households"
        ).checkpoint()
    finally:
        counted.unpersist()


def outdated_cutoffs(usable: DataFrame) -> DataFrame:
    """Month starts at which a household's last usable export had not been received yet.

    Returns ``household_id, cutoff, export_id, layout`` of the export that was true then, and
    ``reported_export_id, reported_layout`` of the one known then, null if none was.
    """
    known_at = _next_month(utc_date(F.greatest("exported_at", "received_at")))
    true_from = _next_month(utc_date("exported_at"))

    def best_from(start: Column) -> DataFrame:
        best = F.max(F.struct("exported_at", "export_id", "received_at", "layout")).alias("best")
        return usable.groupBy("household_id", start.alias("cutoff")).agg(best)

    true = best_from(true_from)
    until = F.coalesce(F.lead("cutoff").over(Window.partitionBy("household_id").orderBy("cutoff")), F.lit("9999-01-01").cast("date"))
    # An export is missed at the cutoffs up to its arrival, unless a newer one took its place before.
    last = F.least(F.add_months(until, -1), F.trunc(utc_date("best.received_at"), "month"))
    missed = true.withColumn("last", last).where(F.col("last") >= F.col("cutoff")).select(
        "household_id", F.explode(F.sequence("cutoff", "last", F.expr("interval 1 month"))).alias("cutoff"), F.col("best").alias("true")
    )
    events = best_from(known_at).unionByName(missed, allowMissingColumns=True)
    known = F.max("best").over(Window.partitionBy("household_id").orderBy("cutoff"))
    return events.withColumn("known", known).where(F.col("true").isNotNull()).select(
        "household_id", F.timestamp_seconds(F.unix_date("cutoff") * 86_400).alias("cutoff"), "true.export_id", "true.layout",
        F.col("known.export_id").alias("reported_export_id"), F.col("known.layout").alias("reported_layout"),
    )


def restatements(outdated: DataFrame, amounts: DataFrame) -> DataFrame:
    """:func:`outdated_cutoffs` with both exports' totals and the dollars to correct."""
    totals = amounts.groupBy("export_id").agg(F.sum("amount").cast(MONEY).alias("dollars"))
    totals = checked_broadcast(totals.checkpoint())
    reported = totals.select(F.col("export_id").alias("reported_export_id"), F.col("dollars").alias("reported_dollars"))
    joined = outdated.join(totals, "export_id", "left").join(reported, "reported_export_id", "left")
    correction = F.coalesce("dollars", F.lit(0)) - F.coalesce("reported_dollars", F.lit(0))
    return joined.select(
        "household_id", "cutoff", "export_id", "reported_export_id", "dollars", "reported_dollars", correction.cast(MONEY).alias("correction")
    )


# --- target mix ------------------------------------------------------------------------


def category_dollars(book: DataFrame) -> DataFrame:
    """Non-cash dollars of each household in the three categories, as one row of three columns."""
    members = [c for classes in CATEGORY_MEMBERS.values() for c in classes]
    sums = []
    for label in CATEGORY_LABELS:
        within = ~F.col("asset_class").isin(members) if label == DEFAULT_CATEGORY else F.col("asset_class").isin(*CATEGORY_MEMBERS[label])
        sums.append(F.coalesce(F.sum(F.when(within & ~F.col("is_cash"), F.col("dollars"))), F.lit(0)).cast("decimal(32,6)").alias(label))
    return book.groupBy("household_id").agg(*sums)


def rebalance(book: DataFrame, targets: Mapping[str, int]) -> DataFrame:
    """Dollars each household has to move between the categories to reach ``targets``.

    ``targets`` gives whole percentages by category that add up to 100. Nothing is rounded, so a
    household's moves add up to exactly 0.
    """
    if set(targets) - set(CATEGORY_LABELS) or sum(targets.values()) != 100 or any(t != int(t) for t in targets.values()):
        raise ValueError(f"targets must be whole percentages of {', '.join(CATEGORY_LABELS)} that add up to 100")
    total = sum((F.col(c) for c in CATEGORY_LABELS), F.lit(0)).cast("decimal(32,6)")
    rows = []
    for i, label in enumerate(CATEGORY_LABELS):
        target = (total * F.lit(Decimal(int(targets.get(label, 0))) / 100).cast("decimal(3,2)")).cast("decimal(38,8)")
        rows.append(F.struct(
            F.lit(i + 1).alias("category_ord"), F.lit(label).alias("category"), F.col(label).cast(MONEY).alias("dollars"),
            target.alias("target_dollars"), (target - F.col(label)).cast("decimal(38,8)").alias("move"),
        ))
    return category_dollars(book).select("household_id", F.inline(F.array(*rows)))
