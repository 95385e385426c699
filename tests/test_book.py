"""Hand-worked cases of the household book: ties, late files, unusable latest exports, skipped months."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import write_tables

from holdwise.plans import book

HEADER = [["Report"], [" Symbol", "Description", "Account", "Bonds", "Gold"]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up households: 1 moves from tables to sheets, 2 ends with an export that holds nothing
    # usable, 3 has no usable export at all, 4 holds only cash.
    return write_tables(
        spark, tmp_path_factory.mktemp("book") / "t",
        exports=[
            (10, 1, "table", "2024-01-10", "2024-01-10"), (11, 1, "table", "2024-02-20", "2024-04-02"), (12, 1, "sheet", "2024-05-01", "2024-05-01"),
            (20, 2, "table", "2024-01-31", "2024-02-01"), (21, 2, "table", "2024-03-05", "2024-03-05"), (22, 2, "sheet", "2024-03-06", "2024-03-06"),
            (30, 3, "table", "2024-01-01", "2024-01-01"), (40, 4, "table", "2024-04-01", "2024-04-01"),
            # Received at one moment: the export time decides that 50 belongs to household 5 as a table.
            (50, 5, "table", "2024-04-02", "2024-04-09"), (50, 4, "sheet", "2024-04-03", "2024-04-09"),
        ],
        positions=[
            (10, 2, "A", "*1 ", 100, 50), (10, 2, "A", "*1 ", 100, 50), (10, 3, "CASH", "**1", None, 7), (11, 2, "A", None, 30, None),
            (20, 2, "B", "2", -5, None), (21, 2, "B", "2", None, None), (21, 3, None, "2", 9, 9), (30, 2, "text", None, None, None),
            (40, 2, "CASH", "4", 3, None), (50, 2, "C", "5", 1, 1),
        ],
        sheets={
            12: [*HEADER, ["A", "a", " *1", "1.5", "2"], ["A", "a", "1", "1", None], ["CASH", "c", "1", "(3)"], ["NA", "x", "1", "4", "4"]],
            22: [["Report"], ["Symbol", "Account", "Bonds"], ["A", "1", "5"]], 50: [*HEADER, ["D", "d", "5", "8", "8"]],
        },
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_household_is_shown_by_its_latest_usable_export(spark, folder, tmp_path):
    found = rows(book.household_book(spark, folder, str(tmp_path / "out")).selectExpr("household_id", "export_id", "account_key", "symbol", "asset_class", "is_cash", "double(dollars)"))
    assert found == sorted([
        (1, 12, "1", "A", "Bonds", False, 2.5), (1, 12, "1", "A", "Gold", False, 2.0), (2, 20, "2", "B", "Domestic Stock", False, -5.0),
        (4, 40, "4", "CASH", "Domestic Stock", True, 3.0), (5, 50, "5", "C", "Domestic Stock", False, 1.0), (5, 50, "5", "C", "Bonds", False, 1.0),
    ], key=repr)
    assert rows(spark.read.parquet(str(tmp_path / "out/without_book"))) == [(3,)]


def test_moves_reach_the_target_and_add_up_to_nothing(spark, folder):
    found = {(r[0], r[1]): tuple(map(float, r[3:])) for r in rows(book.rebalance_plan(spark, folder))}
    assert found[1, 1] == (0, 3.6, 3.6) and found[1, 2] == (2.5, 0.9, -1.6) and found[1, 3] == (2, 0, -2)
    assert found[4, 1] == found[4, 2] == found[4, 3] == (0, 0, 0) and len(found) == 12
    with pytest.raises(ValueError):
        book.rebalance_plan(spark, folder, {"Stock": 80, "Bonds or CDs": 10})


def test_months_without_an_export_keep_the_last_one(spark, folder):
    found = {(str(r.month), r.asset_class): r for r in book.monthly_book_value(spark, folder).collect()}
    stock = [float(found[f"2024-0{m}-01", "Domestic Stock"].dollars) for m in range(1, 6)]
    assert stock == [95, 25, 25, 29, -1]
    assert [found[f"2024-0{m}-01", "Bonds"].households for m in range(1, 6)] == [2, 2, 2, 4, 4]
    assert {k for k in found if k[1] == "Gold"} == {("2024-05-01", "Gold")} and len(found) == 41
    assert found["2024-04-01", "Bonds"].percentage == 3.33 and found["2024-01-01", "Other"].percentage == 0


def test_late_files_restate_each_month_end_they_missed(spark, folder):
    found = [(r[0], r[1].strftime("%m-%d"), r[2], r[3], float(r[4]), r[5] and float(r[5]), float(r[6])) for r in rows(book.late_file_restatements(spark, folder))]
    # Export 20 came exactly at the cutoff, so it was not yet known then.
    assert found == [(1, "03-01", 11, 10, 30, 157, -127), (1, "04-01", 11, 10, 30, 157, -127), (2, "02-01", 20, None, -5, None, -5)]
