"""Invariants of the allocation operators over generated holdings."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdwise.operators import allocation as alloc
from holdwise.operators import cash
from holdwise.operators.lines import cash_lines, flag_cash, holding_lines, non_cash_lines
from holdwise.schema import CASH_LIST_SCHEMA, POSITIONS_SCHEMA

amounts = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=100000, places=2, allow_nan=False))
line = st.tuples(
    st.integers(1, 3),  # export
    st.sampled_from(["AAA", "BBB", "MMKXX", "mmkxx", None]),
    st.sampled_from(["*1", "*****1", "*2", None]),
    st.lists(amounts, min_size=8, max_size=8),
)


def _frame(spark, rows):
    # Generated lines; row positions are made unique within each export.
    data = [
        (e, i, s, "d", a, *vals) for i, (e, s, a, vals) in enumerate(rows)
    ]
    return spark.createDataFrame(data, POSITIONS_SCHEMA)


def _by_export(df, value="dollars"):
    out = {}
    for r in df.collect():
        out[r.export_id] = out.get(r.export_id, Decimal(0)) + (r[value] or Decimal(0))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(line, min_size=1, max_size=25))
def test_allocation_invariants(spark, rows):
    positions = _frame(spark, rows)
    cash_list = spark.createDataFrame([("MMKXX", 0)], CASH_LIST_SCHEMA)
    lines = holding_lines(positions)
    flagged = flag_cash(lines, cash_list)
    totals = {r.export_id: r.dollars for r in alloc.portfolio_totals(lines).collect()}

    # Class dollars and the invested/cash split each add up to the portfolio total.
    assert _by_export(alloc.allocation(lines)) == totals
    assert _by_export(alloc.invested_vs_cash(flagged)) == totals
    # Cash and non-cash lines partition the holding lines.
    n_cash, n_other = cash_lines(lines, cash_list).count(), non_cash_lines(lines, cash_list).count()
    assert n_cash + n_other == lines.count()
    # Cash per account and ticker rolls up to cash per account.
    by_symbol = cash.cash_by_account_symbol(flagged).groupBy("export_id", "account").agg(
        F.sum("dollars").alias("dollars")
    )
    by_account = cash.cash_by_account(flagged)
    assert sorted(map(tuple, by_symbol.collect())) == sorted(map(tuple, by_account.collect()))
    # Repartitioning the input changes nothing.
    again = alloc.allocation(holding_lines(positions.repartition(3)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, alloc.allocation(lines).collect()))
    # The per-export run equals separate runs per export.
    for export_id in totals:
        alone = alloc.allocation(lines.where(F.col("export_id") == export_id), [])
        together = alloc.allocation(lines).where(F.col("export_id") == export_id).drop("export_id")
        assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, together.collect()))
