"""Single securities: their reference table, and how each holding of one developed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions import account_key, line_total, percent_of, sum0
from holdwise.operators.history import export_neighbours, with_unbroken
from holdwise.schema import CLASS_COLUMNS, DOLLARS


def position_history(lines: DataFrame, deliveries: DataFrame, taking_part: DataFrame) -> DataFrame:
    """Every position (household, account key, symbol) in each export that holds it, and where it went.

    Exports are full snapshots. A position has a row in each export with a line of it and in the
    one after, with its dollars here and in the household's previous export, and the time since
    when it has been held without a break. ``taking_part`` has the ``export_id`` of every export with lines.
    """
    exports = export_neighbours(deliveries, taking_part)
    held = lines.where(F.col("account").isNotNull()).groupBy("export_id", account_key("account").alias("account_key"), "symbol")
    held = held.agg(sum0(line_total()).alias("dollars")).join(exports, "export_id")
    position = ["household_id", "account_key", "symbol"]
    held = with_unbroken(held, position, "dollars")
    so_far = Window.partitionBy(*position).orderBy("exported_at", "export_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = held.withColumn("held_since", F.max(F.when(~F.col("held_before"), F.col("exported_at"))).over(so_far))

    def row(export_id: str, exported_at: str, dollars: Column, previous: Column, change: Column, since: Column) -> Column:
        return F.struct(
            F.col(export_id).alias("export_id"), F.col(exported_at).alias("exported_at"), dollars.cast(DOLLARS).alias("dollars"),
            previous.cast(DOLLARS).alias("previous_dollars"), change.cast(DOLLARS).alias("change"), since.cast("timestamp").alias("held_since"),
        )

    dollars, previous, none = F.col("dollars"), F.col("previous_dollars"), F.lit(None)
    change = F.when(F.col("previous_export_id").isNotNull(), dollars - F.coalesce(previous, F.lit(0)))
    here = row("export_id", "exported_at", dollars, previous, change, F.col("held_since"))
    gone = row("next_export_id", "next_exported_at", none, dollars, -dollars, none)
    went = F.col("next_export_id").isNotNull() & ~F.col("held_after")
    rows = held.select(*position, F.explode(F.when(went, F.array(here, gone)).otherwise(F.array(here))).alias("row"))
    return rows.select(
        "household_id", "row.export_id", "account_key", "symbol", "row.exported_at", "row.dollars", "row.previous_dollars", "row.change", "row.held_since"
    )


def security_master(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per symbol that ever had an amount: name, class shares, and when and how widely it was held."""
    # A common ticker has many lines but few descriptions, so it is small before it is brought together.
    described = lines.groupBy("symbol", "description").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.coalesce(*CLASS_COLUMNS).isNotNull()).alias("valued"), *[sum0(c).alias(c) for c in CLASS_COLUMNS]
    )
    common = F.min(F.when(F.col("description").isNotNull(), F.struct((-F.col("n")).alias("n"), "description")))["description"]
    securities = described.groupBy("symbol").agg(
        common.alias("description"), F.sum("n").alias("lines"), F.bool_or("valued").alias("valued"), *[sum0(c).alias(c) for c in CLASS_COLUMNS]
    ).where("valued")
    seen = lines.select("symbol", "export_id").distinct().join(deliveries.select("export_id", "household_id", "exported_at"), "export_id")
    seen = seen.groupBy("symbol").agg(
        F.count_distinct("household_id").alias("households"), F.min("exported_at").alias("first_seen"), F.max("exported_at").alias("last_seen")
    )
    return securities.join(seen, "symbol", "left").select(
        "symbol", "description", *[percent_of(F.col(c), line_total()).alias(c) for c in CLASS_COLUMNS], "lines",
        F.coalesce("households", F.lit(0)).alias("households"), "first_seen", "last_seen",
    )
