"""Jobs over the holdings of each export: allocation, cash, accounts, lines.

Every function takes a session and the folder holding the tables, and returns
the lazy result; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.functions import account_key, dollars_text, percentage_text
from holdwise.operators import accounts as acc
from holdwise.operators import allocation as alloc
from holdwise.operators import cash
from holdwise.operators import lines as ln
from holdwise.plans.common import cash_lines_of, flagged_lines_of, lines_of
from holdwise.sources.tables import read_cash_list, read_nicknames, read_positions

EXPORT = ["export_id"]
POOLED: list[str] = []



# --- allocation ------------------------------------------------------------


def class_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars per export and asset class, all eight classes."""
    return alloc.class_totals(lines_of(spark, folder), EXPORT)


def portfolio_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total dollars and holding-line count per export."""
    return alloc.portfolio_totals(lines_of(spark, folder), EXPORT)


def allocation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars and share of every class over the whole table as one portfolio."""
    return alloc.allocation(lines_of(spark, folder), POOLED)


def allocation_by_export(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars and share of every class per export, cash included."""
    return alloc.allocation(lines_of(spark, folder), EXPORT)


def allocation_ex_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Class dollars and shares per export without its cash lines."""
    return alloc.allocation_ex_cash(flagged_lines_of(spark, folder), EXPORT)


def allocation_ex_cash_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Class dollars and shares of the whole table's non-cash lines."""
    return alloc.allocation_ex_cash(flagged_lines_of(spark, folder), POOLED)


def category_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Stock, Bonds or CDs and Other of each export's non-cash lines."""
    return alloc.category_allocation(flagged_lines_of(spark, folder), EXPORT)


def category_allocation_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Stock, Bonds or CDs and Other of the whole table's non-cash lines."""
    return alloc.category_allocation(flagged_lines_of(spark, folder), POOLED)


def invested_vs_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Invested and uninvested cash per export, shares of the export's total."""
    return alloc.invested_vs_cash(flagged_lines_of(spark, folder), EXPORT)


def invested_vs_cash_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Invested and uninvested cash of the whole table."""
    return alloc.invested_vs_cash(flagged_lines_of(spark, folder), POOLED)


def allocation_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each export's class allocation followed by its TOTAL line."""
    return alloc.allocation(lines_of(spark, folder), EXPORT, total_row=True)


def percentage_rounding_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Exports whose rounded class shares do not add up to 100.00."""
    return alloc.rounding_gaps(lines_of(spark, folder), EXPORT)


def _account_lines(df: DataFrame) -> DataFrame:
    return df.where(F.col("account").isNotNull()).withColumn("account_key", account_key("account"))


def allocation_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Class dollars and shares per unmasked account within each export."""
    return alloc.allocation(_account_lines(lines_of(spark, folder)), ["export_id", "account_key"])


def stock_bond_split_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Category dollars and shares of each account's non-cash lines per export."""
    flagged = _account_lines(flagged_lines_of(spark, folder)).where(~F.col("is_cash"))
    return alloc.category_allocation(flagged, ["export_id", "account_key"])


def account_cash_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each account's holdings held in cash, per export."""
    flagged = _account_lines(flagged_lines_of(spark, folder))
    return alloc.cash_share(flagged, ["export_id", "account_key"])


def report_amount_text(spark: SparkSession, folder: str) -> DataFrame:
    """Display text of each export's class dollars and percentages."""
    rows = alloc.allocation(lines_of(spark, folder), EXPORT)
    return rows.select(
        "export_id",
        "class_ord",
        dollars_text("dollars").alias("dollars_text"),
        percentage_text("percentage").alias("percentage_text"),
    )


# --- cash ------------------------------------------------------------------


def cash_by_account_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Cash per export, raw account and cash ticker."""
    return cash.cash_by_account_symbol(cash_lines_of(spark, folder), EXPORT)


def cash_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Cash per export and raw account."""
    return cash.cash_by_account(cash_lines_of(spark, folder), EXPORT)


def cash_positions_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Cash-by-account-and-ticker rows numbered in display order per export."""
    return cash.order_cash_positions(cash_by_account_symbol(spark, folder), EXPORT)


def cash_accounts_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Cash-per-account rows numbered largest first per export."""
    return cash.order_cash_accounts(cash_by_account(spark, folder), EXPORT)


# --- accounts --------------------------------------------------------------


def account_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Raw account ids per export with line counts and first sheet row."""
    return acc.account_directory(lines_of(spark, folder), EXPORT)


def account_directory_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The account directory numbered by first appearance per export."""
    return acc.order_accounts_first_seen(account_directory(spark, folder), EXPORT)


def account_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display label of every account in each export's directory."""
    labelled = acc.with_account_label(account_directory(spark, folder), read_nicknames(spark, folder))
    return labelled.select("export_id", "account", "label", "holdings")


def unmatched_nicknames(spark: SparkSession, folder: str) -> DataFrame:
    """Configured nicknames that label no account as written in the holdings."""
    return acc.unmatched_nicknames(read_positions(spark, folder), read_nicknames(spark, folder))


def masked_account_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Account keys written in several raw forms within one export."""
    return acc.masked_account_collisions(lines_of(spark, folder), EXPORT)


def account_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw account id of the holdings with its unmasked key."""
    return ln.account_keys(read_positions(spark, folder))


# --- lines -----------------------------------------------------------------


def holding_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines with a symbol, all columns unchanged."""
    return lines_of(spark, folder)


def scoped_lines(
    spark: SparkSession, folder: str, accounts: Sequence[str] | None = None
) -> DataFrame:
    """Holding lines of the requested accounts (matched after unmasking).

    Without ``accounts``, the accounts that have a configured nickname are
    requested: the accounts a household has chosen to label. An empty list
    means every holding line.
    """
    if accounts is None:
        accounts = read_nicknames(spark, folder).select("account")
    # Copies of a line have one account, so the scope applies before the de-duplication.
    scoped = ln.scoped_lines(read_positions(spark, folder), accounts)
    return ln.holding_lines(scoped).select("export_id", "row_ord", "symbol", "account")


def holdings_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Each export's holdings in sheet order, without the account."""
    return ln.holdings_detail(lines_of(spark, folder))


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each holding line's total over its eight classes."""
    return ln.line_totals(lines_of(spark, folder))


def cash_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Holding lines on the cash list, with totals."""
    return ln.line_totals(cash_lines_of(spark, folder))


def non_cash_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Holding lines not on the cash list, with totals."""
    return ln.non_cash_lines(lines_of(spark, folder), read_cash_list(spark, folder))

