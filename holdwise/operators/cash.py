"""Uninvested cash per account and ticker.

Accounts are raw ids, neither trimmed nor unmasked: '*1234' and '*****1234'
are separate groups. Cash lines with a null account are left out here, so
these tables can total less than the cash of the invested-versus-cash split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions import line_total, sum0


def cash_by_account_symbol(flagged: DataFrame, keys: Sequence[str] = ("export_id",)) -> DataFrame:
    """``keys, account, symbol, dollars`` over cash lines with an account."""
    return (
        flagged.where(F.col("is_cash") & F.col("account").isNotNull())
        .groupBy(*keys, "account", "symbol")
        .agg(sum0(line_total()).alias("dollars"))
    )


def cash_by_account(flagged: DataFrame, keys: Sequence[str] = ("export_id",)) -> DataFrame:
    """``keys, account, dollars``; accounts without cash lines are absent."""
    return (
        flagged.where(F.col("is_cash") & F.col("account").isNotNull())
        .groupBy(*keys, "account")
        .agg(sum0(line_total()).alias("dollars"))
    )


def order_cash_positions(by_symbol: DataFrame, keys: Sequence[str] = ("export_id",)) -> DataFrame:
    """Number rows from 1 per portfolio: account ascending, dollars descending, symbol."""
    w = Window.partitionBy(*keys).orderBy(
        F.col("account").asc(), F.col("dollars").desc(), F.col("symbol").asc()
    )
    return by_symbol.select(
        *keys, F.row_number().over(w).alias("position"), "account", "symbol", "dollars"
    )


def order_cash_accounts(by_account: DataFrame, keys: Sequence[str] = ("export_id",)) -> DataFrame:
    """Number rows from 1 per portfolio: dollars descending, then account."""
    w = Window.partitionBy(*keys).orderBy(F.col("dollars").desc(), F.col("account").asc())
    return by_account.select(*keys, F.row_number().over(w).alias("position"), "account", "dollars")
