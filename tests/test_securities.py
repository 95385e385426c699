"""Hand-worked cases of position histories, the security master, unread amounts and the report backfill."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from helpers import write_tables

from holdwise.plans import ingest, securities


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # One made-up household whose holding A goes and comes back; export 3 holds only a line without an account.
    days = ["2024-01-05", "2024-02-05", "2024-02-05", "2024-04-05", "2024-05-05"]
    return write_tables(
        spark, tmp_path_factory.mktemp("securities") / "t",
        exports=[(i + 1, 7, "table", d, d) for i, d in enumerate(days)] + [(2, 7, "table", "2024-02-05", "2024-06-01"), (9, 8, "table", "2024-01-01", "2024-08-01")],
        positions=[
            (1, 2, "A", "*1", 10, None), (1, 3, "A", "1 ", 5, None), (2, 2, "A", "**1", 12, None), (2, 3, "CASH", "*1", None, None),
            (3, 2, "A", None, 99, None), (4, 2, "A", "1", 1, 3), (5, 2, "A", "1", 2, None), (9, 2, "B", "3", 0, None), (9, 3, "note", "3", None, None),
            (77, 2, "C", "1", 1, None),
        ],
        sheets={5: [["Report"], ["Symbol", "Description", "Account", "Bonds", "Gold"], ["A", "a", "1", "$1,234.50", " ($ 15.49) "],
                    ["A", "a", "1", "--", "NA"], ["A", "a", "1", " NA", "(1"], ["A", "a", "1", "((2))", "1.5"], [None, "a", "1", "$1", "$2"]]},
    )


def test_a_holding_that_comes_back_starts_a_new_run(spark, folder):
    found = {(r.export_id, r.symbol): r for r in securities.positions_by_account_history(spark, folder).collect()}
    value = lambda e, s="A": tuple(None if x is None else float(x) for x in found[e, s][5:8])
    since = {k: v.held_since and v.held_since.month for k, v in found.items()}
    assert value(1) == (15, None, None) and value(2) == (12, 15, -3) and value(2, "CASH") == (0, None, 0)
    assert value(3) == (None, 12, -12) and value(3, "CASH") == (None, 0, 0)
    assert value(4) == (4, None, 4) and value(5) == (2, 4, -2)
    assert since == {(1, "A"): 1, (2, "A"): 1, (2, "CASH"): 2, (3, "A"): None, (3, "CASH"): None, (4, "A"): 4, (5, "A"): 4, (9, "B"): 1, (9, "note"): 1}


def test_securities_with_an_amount_are_listed(spark, folder):
    found = {r.symbol: r for r in securities.security_master(spark, folder).collect()}
    assert found.keys() == {"A", "B", "C"}
    assert (found["A"].lines, found["A"].households, found["A"].bonds, found["A"].domestic_stock) == (6, 1, 2.27, 97.73)
    assert found["B"].domestic_stock is None and (found["C"].households, found["C"].first_seen) == (0, None)


def test_amounts_written_as_text_are_read_a_second_time(spark, folder):
    found = {(r.row_ord, r.asset_class): (r.cell, r.meant) for r in ingest.unread_sheet_amounts(spark, folder).collect()}
    assert found == {
        (2, "Bonds"): ("$1,234.50", Decimal("1234.5")), (2, "Gold"): (" ($ 15.49) ", Decimal("-15.49")), (3, "Bonds"): ("--", None),
        (4, "Bonds"): (" NA", None), (4, "Gold"): ("(1", None), (5, "Bonds"): ("((2))", None),
    }
