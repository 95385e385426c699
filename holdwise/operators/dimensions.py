"""Small dimension tables joined to the holdings: size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; a larger
# one is joined by the planner's own choice (shuffle join, or a broadcast
# that adaptive execution picks from runtime sizes).
BROADCAST_ROW_LIMIT = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when df is proven to hold at most ``max_rows`` rows, else df.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap however
    large the table turns out to be.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cash_symbols(cash_list: DataFrame) -> DataFrame:
    """Distinct configured cash tickers, exactly as written, flagged ``is_cash``.

    Listing a ticker twice adds nothing; lower-case or padded entries stay as
    they are and so match only a symbol written the same way.
    """
    return cash_list.select("symbol").where(F.col("symbol").isNotNull()).distinct().withColumn(
        "is_cash", F.lit(True)
    )


def nickname_table(nicknames: DataFrame) -> DataFrame:
    """Nicknames keyed by the raw account id (mask and spaces significant)."""
    return nicknames.select("account", "nickname").where(
        F.col("account").isNotNull() & F.col("nickname").isNotNull()
    )
