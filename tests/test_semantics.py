"""Hand-worked holdings covering the edge cases of the allocation rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdwise.functions import account_key, percent_of
from holdwise.operators import allocation as alloc
from holdwise.operators import cash
from holdwise.operators.lines import flag_cash, holding_lines, scoped_lines
from holdwise.schema import CASH_LIST_SCHEMA, NICKNAMES_SCHEMA, POSITIONS_SCHEMA

D = Decimal

# Made-up holdings. Export 1: stocks, bonds, a cash sweep in two masked forms
# of one account, a line delivered twice, a null-symbol subtotal and a
# disclaimer. Export 2: cash only. Export 3: lines that add up to zero.
ROWS = [
    (1, 2, "VTI", "Total Market", "*****1234", D("800.00"), None, None, None, None, None, None, None),
    (1, 3, "BND", "Bond Index", "*1234", None, None, D("150.00"), D("50.00"), None, None, None, None),
    (1, 4, "MMKXX", "Sweep", "*****1234", None, None, None, D("30.00"), None, None, None, None),
    (1, 5, "MMKXX", "Sweep", "*1234", None, None, None, D("20.00"), None, None, None, None),
    (1, 5, "MMKXX", "Sweep", "*1234", None, None, None, D("20.00"), None, None, None, None),
    (1, 6, "MMKXX", "Sweep", None, None, None, None, D("10.00"), None, None, None, None),
    (1, 7, None, "Subtotal", None, D("800.00"), None, None, None, None, None, None, None),
    (1, 8, "Prices are delayed.", None, None, None, None, None, None, None, None, None, None),
    (1, 9, "mmkxx", "Sweep", " *5678 ", None, None, None, D("5.00"), None, None, None, None),
    (2, 2, "MMKXX", "Sweep", "*9999", None, None, None, D("100.00"), None, None, None, None),
    (3, 2, "ABC", "Long", "*1111", D("10.00"), None, None, None, None, None, None, None),
    (3, 3, "XYZ", "Short", "*1111", D("-10.00"), None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def positions(spark):
    return spark.createDataFrame(ROWS, POSITIONS_SCHEMA)


@pytest.fixture(scope="module")
def cash_list(spark):
    # The configured list, with a duplicate, a lower-case entry and a padded one.
    return spark.createDataFrame(
        [("MMKXX", 0), ("GVMXX", 1), ("MMKXX", 2), ("mmkxx ", 3), ("PRMXX ", 4)], CASH_LIST_SCHEMA
    )


@pytest.fixture(scope="module")
def nicknames(spark):
    return spark.createDataFrame([("*****1234", " Roth IRA "), ("*9999", "Cash")], NICKNAMES_SCHEMA)


@pytest.fixture(scope="module")
def flagged(positions, cash_list):
    return flag_cash(holding_lines(positions), cash_list)


def by_export(df, *cols):
    out = {}
    for r in df.collect():
        out.setdefault(r.export_id, []).append(tuple(r[c] for c in cols))
    return {k: sorted(v, key=repr) for k, v in out.items()}


def test_account_key_strips_unicode_space_and_masks(spark):
    df = spark.createDataFrame([("*****1234",), (" *1234　",), (" 12 34 ",), (None,)], "a string")
    got = [r.k for r in df.select(account_key("a").alias("k")).collect()]
    assert got == ["1234", "1234", "12 34", None]


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0), (5, 0)], "p int, w int")
    got = [r.x for r in df.select(percent_of("p", "w").alias("x")).collect()]
    assert got == [12.5, 33.33, None, None]


def test_holding_lines_drop_only_null_symbols(positions):
    lines = holding_lines(positions)
    assert lines.where("export_id = 1").count() == 7  # copy collapsed, subtotal dropped
    assert lines.where(F.col("symbol") == "Prices are delayed.").count() == 1


def test_allocation_includes_cash_and_all_classes(positions):
    rows = by_export(alloc.allocation(holding_lines(positions)), "class_ord", "dollars", "percentage")
    assert len(rows[1]) == 8
    first = dict((o, (d, p)) for o, d, p in rows[1])
    assert first[1] == (D("800.00"), 75.12)  # 800 / 1065
    assert first[3] == (D("150.00"), 14.08)
    assert first[4] == (D("115.00"), 10.8)
    assert first[5] == (D("0.00"), 0.0)
    # Lines adding to zero: shares are null.
    assert all(p is None for _, _, p in rows[3])


def test_ex_cash_keeps_all_cash_exports(flagged):
    rows = by_export(alloc.allocation_ex_cash(flagged), "class_ord", "dollars", "percentage")
    assert rows[2] == [(i, D("0.00"), None) for i in range(1, 9)]
    first = dict((o, (d, p)) for o, d, p in rows[1])
    # The near-miss 'mmkxx' is not cash.
    assert first[4] == (D("55.00"), 5.47)  # 55 / 1005


def test_categories_roll_up_non_cash(flagged):
    rows = by_export(alloc.category_allocation(flagged), "category_ord", "category", "dollars")
    assert rows[1] == [(1, "Stock", D("800.00")), (2, "Bonds or CDs", D("205.00")), (3, "Other", D("0.00"))]


def test_invested_vs_cash_counts_null_account_cash(flagged):
    rows = by_export(alloc.invested_vs_cash(flagged), "status_ord", "dollars")
    assert rows[1] == [(1, D("1005.00")), (2, D("60.00"))]


def test_cash_groups_keep_raw_ids(flagged):
    rows = by_export(cash.cash_by_account_symbol(flagged), "account", "symbol", "dollars")
    assert rows[1] == [("*****1234", "MMKXX", D("30.00")), ("*1234", "MMKXX", D("20.00"))]
    ordered = by_export(cash.order_cash_accounts(cash.cash_by_account(flagged)), "position", "account")
    assert ordered[1] == [(1, "*****1234"), (2, "*1234")]


def test_scope_matches_unmasked_ids(positions):
    lines = holding_lines(positions)
    assert scoped_lines(lines, ["1234"]).count() == 4
    assert scoped_lines(lines, ["*5678"]).count() == 1
    assert scoped_lines(lines, None).count() == lines.count()
    requested = lines.sparkSession.createDataFrame([("*1234",), ("1234",), ("5678",)], "id string")
    assert scoped_lines(lines, requested).count() == 5  # four of 1234, one of 5678


def test_utc_date_ignores_session_time_zone(spark):
    import datetime as dt

    from holdwise.functions import utc_date

    # 2026-01-01 23:30 and 2026-01-02 00:00 UTC, as epoch seconds.
    df = spark.createDataFrame([(1767310200,), (1767312000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = [r.d for r in df.select(utc_date("t").alias("d")).collect()]
            assert got == [dt.date(2026, 1, 1), dt.date(2026, 1, 2)], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
