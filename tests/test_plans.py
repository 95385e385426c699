"""Plan checks: native operators only, filters pushed to the scan, columns pruned."""

from __future__ import annotations

import pytest

from holdwise.operators.book import export_holdings
from holdwise.operators.lines import LINES_PER_TASK, holding_lines
from holdwise.plans import checks, portfolio, securities, timeline
from holdwise.sources.tables import read_positions, read_sheet_rows

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filter_and_prunes_columns(spark, small):
    plan = physical_plan(portfolio.allocation_summary(spark, small))
    assert "PushedFilters: [IsNotNull(symbol)]" in plan
    read_schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "description" not in read_schema and "account" not in read_schema
    assert "domestic_stock" in read_schema


def test_per_export_allocation_scans_once_with_two_exchanges(spark, small):
    # One exchange de-duplicates the lines; the second carries only the
    # partial class sums of each export.
    plan = physical_plan(portfolio.allocation_by_export(spark, small))
    assert plan.count("Exchange hashpartitioning(export_id") == 2
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("job", [securities.positions_by_account_history, timeline.symbol_turnover])
def test_histories_move_the_amounts_once(spark, small, job):
    plan = physical_plan(job(spark, small))
    assert len([line for line in plan.split("\n") if "FileScan" in line and "domestic_stock" in line]) == 1


@pytest.mark.parametrize("job", [portfolio.allocation_summary, checks.approx_line_value_quantiles])
def test_lines_are_distributed_before_copies_are_looked_for(spark, small, job):
    scan_side = physical_plan(job(spark, small)).split("Exchange hashpartitioning(export_id")[-1]
    assert "Aggregate" not in scan_side and "FileScan" in scan_side


def test_a_longer_table_is_searched_for_copies_in_more_tasks(spark, small):
    positions = read_positions(spark, small)
    assert holding_lines(positions, 40 * LINES_PER_TASK).rdd.getNumPartitions() == 40


def test_lines_move_once_on_their_way_to_holdings(spark, small):
    plan = physical_plan(export_holdings(read_positions(spark, small), read_sheet_rows(spark, small)))
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len([line for line in exchanges if "share#" in line]) == 2
    # The only other one finds the sheets' headers.
    assert len(exchanges) == 3
