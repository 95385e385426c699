"""Hand-worked cases: settings bodies, empty scopes, extra copies, samples, small distinct counts, sheets that come back."""

from __future__ import annotations

from decimal import Decimal

import pytest

from holdwise.operators import allocation, estimates, quality
from holdwise.plans import portfolio
from holdwise.schema import CLASS_COLUMNS, POSITIONS_SCHEMA
from holdwise.session import fresh_dir
from holdwise.sources.settings import load_cash_lists
from holdwise.sources.sheet_store import SheetStore


def positions(spark, rows):
    """Made-up lines from (export_id, row_ord, symbol, first amount, second amount)."""
    blank = [None] * (len(CLASS_COLUMNS) - 2)
    money = lambda x: None if x is None else Decimal(str(x))
    return spark.createDataFrame([(e, r, s, "name", "*1", money(a), money(b), *blank) for e, r, s, a, b in rows], POSITIONS_SCHEMA)


@pytest.mark.parametrize(("body", "symbols"), [
    ('{"cash_symbols": ["B", "B", "b "]}', ["B", "b "]),
    ('{"cash_symbols": "AAA"}', None), ('{"cash_symbols": 3}', None), ('{"cash_symbols": {"a": 1}}', None),
    ('{"cash_symbols": null}', None), ('{"cash_symbols": ["B"]} xyz', None), ('{"cash_symbols": ["B"]} {}', None),
    ('{"cash_symbols": ["B"]}, {}', None), ('{"cash_symbols": ["B"]}}', None), ('', None), ('["B"]', None),
])
def test_only_one_whole_object_is_a_cash_list(spark, body, symbols):
    docs = spark.createDataFrame([(1, "config", "p", body)], "doc_id long, kind string, path string, body string")
    found = sorted((r.symbol, r.ok) for r in load_cash_lists(spark, docs).collect())
    assert found == ([(s, True) for s in symbols] if symbols else [(None, False)])


def test_an_empty_scope_means_every_line(spark, small):
    assert portfolio.scoped_lines(spark, small, []).count() == portfolio.holding_lines(spark, small).count()


def test_quarantine_holds_the_extra_copies_only(spark):
    frame = positions(spark, [(1, 2, "A", 1, None)] * 3 + [(1, 3, "A", 1, None), (2, 2, None, 1, None), (2, 2, None, 1, None)])
    found = sorted((r.export_id, r.row_ord) for r in quality.repeat_quarantine(frame).collect())
    assert found == [(1, 2), (1, 2), (2, 2)]


def test_opposite_amounts_do_not_overflow_rounded_shares(spark):
    frame = positions(spark, [(1, 2, "A", 5_000_000, -4_999_999.99), (2, 2, "A", 1, 2), (3, 2, "A", 1, 1)])
    assert {r.export_id for r in allocation.rounding_gaps(frame).collect()} <= {1, 2}


def test_small_distinct_counts_are_exact(spark):
    accounts = spark.range(50_000).selectExpr("id div 10 as household_id", "concat('a', id) as account")
    found = estimates.approx_distinct(accounts, ["household_id"], "account")
    assert found.count() == 5000 and found.filter("accounts != 10").isEmpty()


def test_the_estimate_reads_a_sample_and_stays_close(spark):
    rows = [(i, 2, "A", 1000 + i % 7, 3000 - i % 11) for i in range(20_000)]
    frame = positions(spark, rows + rows[:500])
    assert 0.15 * len(rows) < estimates.sampled_lines(frame).count() < 0.25 * len(rows)
    found = {r.class_ord: r.dollars for r in estimates.sampled_allocation(frame).collect()}
    for number, column in ((1, 3), (2, 4)):
        assert found[number] == pytest.approx(sum(r[column] for r in rows), rel=0.05)


def test_a_sheet_that_comes_back_rejected_loses_its_lines(spark):
    store = SheetStore(fresh_dir(spark, "sheet-test"))
    header = ["Symbol", "Description", "Account", "Domestic Stock", "Foreign Stock", "Bonds", "Short_term", "Unknown", "Other", "Convertibles", "Preferred"]
    sheet = lambda names: spark.createDataFrame([(1, 0, ["Export"]), (1, 1, names), (1, 2, ["A", "a", "*1", "5"])], "export_id long, row_ord long, cells array<string>")
    store.write(sheet(header), 0)
    assert store.lines(spark).count() > 0
    store.write(sheet(["nothing", "useful"]), 1)
    assert store.lines(spark).count() == 0 and store.rejected(spark).count() == 1
