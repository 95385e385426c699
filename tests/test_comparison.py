"""Hand-worked cases of deliveries, copies, peers and statements, on made-up households."""

from __future__ import annotations

import glob
from decimal import Decimal

import pytest
from helpers import write_tables

from holdwise.operators import comparison
from holdwise.plans import book
from holdwise.sources.tables import read_exports, read_positions, read_sheet_rows

HEADER = [["Report"], ["Symbol", "Description", "Account", "Bonds"]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("comparison") / "t",
        exports=[
            (10, 1, "table", "2024-01-10", "2024-01-11"), (11, 1, "table", "2024-02-20", "2024-04-02"), (12, 1, "sheet", "2024-03-01", "2024-03-01"),
            (13, 1, "table", "2024-03-01", "2024-03-05"), (14, 1, "sheet", "2024-05-01", "2024-05-01"), (15, 1, "table", "2024-05-02", "2024-05-02"),
            (20, 2, "table", "2024-01-01", "2024-02-01"), (21, 2, "table", "2024-01-05", "2024-02-01"),
        ],
        positions=[
            (10, 2, "A", "*1", 60, None), (10, 3, "A", "1 ", 40, 0), (11, 2, "A", "1", 100, None), (13, 2, "B", None, None, 7),
            (15, 2, "A", "1", None, None), (20, 2, "CASH", "1", None, 7), (21, 2, "A", "**1", 100, None), (21, 3, "B", "9", 5, -5),
            (21, 4, "B", "9", -5, 5), (21, 4, "B", "9", -5, 5),
        ],
        sheets={12: [*HEADER, ["B", "b", None, "7.00"]], 14: [["Report"], ["Symbol", "Bonds"], ["A", "5"]]},
    )


def test_times_of_use_leave_no_gap(spark, folder):
    day = lambda t: t and t.strftime("%m-%d")
    found = {r.export_id: (r.outcome, day(r.used_from), day(r.used_until)) for r in book.delivery_outcomes(spark, folder).collect()}
    assert found == {
        10: ("replaced", "01-11", "03-01"), 11: ("outdated", None, None), 12: ("replaced", "03-01", "03-05"), 13: ("current", "03-05", None),
        14: ("bad_header", None, None), 15: ("no_amounts", None, None), 20: ("outdated", None, None), 21: ("current", "02-01", None),
    }


def test_copies_are_found_across_households_layouts_and_lines(spark, folder):
    tables = [read(spark, folder) for read in (read_exports, read_positions, read_sheet_rows)]
    found = {tuple(r) for r in book.copied_exports(*tables).collect()}
    assert found == {(10, 1, 10, 3, 2), (11, 1, 10, 3, 2), (21, 2, 10, 3, 2), (12, 1, 12, 2, 1), (13, 1, 12, 2, 1)}


def test_peers_have_totals_of_equally_many_digits(spark):
    money = lambda *v: [Decimal(str(x)) for x in v]
    rows = [(1, *money(5, 5, 0)), (2, *money("9.99", 0, 0)), (3, *money(10, 0, 0)), (4, *money(25, 75, 0)), (5, *money(40, -10, 69.99)), (6, *money(0.99, 0, 0)), (7, *money(10, 0, 0))]
    kind = ", ".join(["household_id long", *(f"`{c}` decimal(32,6)" for c in ("Stock", "Bonds or CDs", "Other"))])
    found = {(r[0], r[2]): (r.size_band, r.percentage, r.peers, r.median, r.lower) for r in comparison.peer_comparison(spark.createDataFrame(rows, kind)).collect()}
    assert len(found) == 18
    assert found[2, 1] == (1, 100, 1, 100, 0) and found[4, 1] == (100, 25, 1, 25, 0)
    # Shares of stock among those with 10 to 99.99: 40.0, 50, 100 and 100.
    assert found[1, 1] == (10, 50, 4, 75, 1) and found[3, 1] == found[7, 1] == (10, 100, 4, 75, 2)
    assert found[5, 2] == (10, -10, 4, 0, 0)
