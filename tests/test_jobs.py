"""Jobs without reference SQL: checked against brute force, exact round trips or accuracy."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from conftest import duck
from helpers import rows_of
from pyspark.sql import functions as F

from holdwise.plans import checks, ingest, portfolio, timeline
from holdwise.sources import sheets
from holdwise.sources.sheet_store import SheetStore
from holdwise.sources.tables import read_sheet_rows

LINES = "(SELECT DISTINCT * FROM positions WHERE symbol IS NOT NULL)"
KEY = r"replace(regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '*', '')"


# --- estimates -------------------------------------------------------------------


def test_approx_distinct_accounts_within_bounds(spark, small):
    got = {r.household_id: r.accounts for r in timeline.approx_distinct_accounts(spark, small).collect()}
    exact = dict(
        duck(small).execute(
            f"""SELECT e.household_id, count(DISTINCT {KEY}) FROM {LINES} l
            JOIN (SELECT DISTINCT export_id, household_id FROM exports) e USING (export_id)
            WHERE account IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert got[h] == n if n <= 10 else abs(got[h] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, small):
    con = duck(small)
    cols = ["domestic_stock", "foreign_stock", "bonds", "short_term", "unknown_class", "other_class",
            "convertibles", "preferred"]
    for r in checks.approx_line_value_quantiles(spark, small).collect():
        col = cols[r.class_ord - 1]
        values = sorted(v for (v,) in con.execute(f"SELECT {col} FROM {LINES} WHERE {col} > 0").fetchall())
        n = len(values)
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_frequent_symbols_cover_the_threshold(spark, small):
    got = {r.symbol: r.lines for r in checks.approx_frequent_symbols(spark, small).collect()}
    counts = dict(duck(small).execute(f"SELECT symbol, count(*) FROM {LINES} GROUP BY 1").fetchall())
    n = sum(counts.values())
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert abs(got[s] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert s not in got


def test_sampled_allocation_close_to_exact(spark, small):
    exact = {r.class_ord: r for r in portfolio.allocation_summary(spark, small).collect()}
    total = sum(float(r.dollars) for r in exact.values())
    for r in checks.sampled_allocation_estimate(spark, small).collect():
        e = exact[r.class_ord]
        if e.percentage is not None:
            assert abs(r.percentage - e.percentage) <= 1.0
        assert abs(r.dollars - float(e.dollars)) <= max(0.05 * abs(float(e.dollars)), 0.005 * abs(total))


# --- linked accounts -------------------------------------------------------------


def test_linked_account_groups_match_union_find(spark, small):
    pairs = duck(small).execute(
        f"""SELECT DISTINCT e.household_id, l.export_id, {KEY} FROM {LINES} l
        JOIN (SELECT DISTINCT export_id, household_id FROM exports) e USING (export_id)
        WHERE account IS NOT NULL"""
    ).fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_export = {}
    for h, e, k in pairs:
        node = (h, k)
        find(node)
        if (h, e) in first_of_export:
            parent[find(node)] = find(first_of_export[(h, e)])
        else:
            first_of_export[(h, e)] = node
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = []
    for nodes in members.values():
        key = min((k for _, k in nodes), key=lambda s: [ord(c) for c in s])
        expected += [(h, k, key, len(nodes)) for h, k in nodes]
    got = timeline.linked_account_groups(spark, small).collect()
    assert rows_of(got) == rows_of(expected)


# --- sheets and settings ---------------------------------------------------------


def test_sheet_ingest_only_from_usable_headers(spark, small):
    lines = ingest.sheet_export_ingest(spark, small)
    header = ingest.sheet_header_check(spark, small)
    bad = header.where(F.col("status") != "ok").select("export_id")
    assert lines.join(bad, "export_id").count() == 0
    assert lines.where(F.col("symbol").isNull()).count() == 0


def test_sheet_rerun_replaces_lines(spark, small, tmp_path):
    rows = read_sheet_rows(spark, small)
    first = ingest.ingest_sheets(spark, rows, str(tmp_path)).collect()
    # A rerun over part of the sheets replaces those and keeps the others.
    some = rows.where(F.col("export_id") % 2 == 0)
    second = ingest.ingest_sheets(spark, some, str(tmp_path)).collect()
    assert len(first) > 0
    assert rows_of(first) == rows_of(second)
    store = SheetStore(str(tmp_path))
    rejected = store.rejected(spark).collect()
    assert len(rejected) == len({r.export_id for r in rejected})
    assert {r.export_id for r in rejected} == {
        r.export_id for r in ingest.sheet_header_check(spark, small).where("status != 'ok'").collect()
    }


def test_amount_parsing(spark):
    # Made-up cell texts covering the number forms a sheet may hold.
    cells = ["12.5", " 7 ", "$1,234.50", "1,234.50", "(15.49)", "--", "1e3", "-2.5E-1", "NA", "n/a",
             "#N/A", "None", "NaN", "0.1234565", "1" * 19, "inf", "+.5", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.a for r in df.select(sheets.parse_amount(F.col("c")).alias("a")).collect()]
    expect = ["12.5", "7", None, None, None, None, "1000", "-0.25", None, None, None, None, None,
              "0.123457", None, None, "0.5", None]
    assert [None if g is None else g.normalize() for g in got] == [
        None if e is None else __import__("decimal").Decimal(e).normalize() for e in expect
    ]


def test_settings_documents(spark):
    # Made-up settings documents, including malformed ones.
    docs = spark.createDataFrame(
        [
            (1, "config", "a.json", '{"cash_symbols": ["AAA", "BBB", "AAA", " c "], "x": 1}'),
            (2, "config", "b.json", '{"cash_symbols": ["AAA",]}'),
            (3, "config", "c.json", '{"other": []}'),
            (4, "config", "d.json", '{"cash_symbols": null}'),
            (5, "config", "e.json", '{"cash_symbols": ["A", 3]}'),
            (6, "config", "f.json", ""),
            (7, "nicknames", "g.json", '{"nicknames": {"*1": "One", " *2": "Two", "*1": "Uno", "*3": 5}}'),
            (8, "nicknames", "h.json", '{"nicknames": {"*1": "One",}}'),
            (9, "nicknames", "i.json", '{"names": {}}'),
        ],
        "doc_id bigint, kind string, path string, body string",
    )
    from holdwise.sources import settings

    cash = settings.load_cash_lists(spark, docs, report=False).collect()
    assert rows_of(cash) == rows_of(
        [(1, "AAA", True), (1, "BBB", True), (1, " c ", True), (2, None, False), (3, None, False),
         (4, None, False), (5, None, False), (6, None, False)]
    )
    names = settings.load_nicknames(spark, docs, report=False).collect()
    assert rows_of(names) == rows_of(
        [(7, "*1", "Uno", "ok"), (7, " *2", "Two", "ok"), (8, None, None, "malformed"), (9, None, None, "absent")]
    )


# --- report ----------------------------------------------------------------------


# --- streaming -------------------------------------------------------------------


# --- models ----------------------------------------------------------------------


def test_workbook_ingest_writes_sheet_store(spark, tmp_path):
    from test_workbooks import write_xlsx

    # Made-up workbook: banner, header, two holdings, one disclaimer row.
    rows = {
        0: ["Holdings export"],
        1: ["Symbol", "Description", "Account", "Domestic Stock", "Bonds"],
        2: ["VTI", "Total Market", "*1234", "1,000.00", None],
        3: ["BND", "Bond Index", "*1234", None, "250.5"],
        5: ["Prices are delayed."],
    }
    books = tmp_path / "books"
    books.mkdir()
    write_xlsx(books / "h1.xlsx", rows)
    exports = spark.createDataFrame(
        [(7, 1, "h1.xlsx", "sheet", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2))],
        "export_id long, household_id long, file_name string, layout string, "
        "exported_at timestamp, received_at timestamp",
    )
    lines = ingest.ingest_workbooks(spark, str(books), exports, str(tmp_path / "store")).collect()
    got = sorted((r.row_ord, r.symbol, r.asset_class, r.amount) for r in lines)
    from decimal import Decimal

    assert got == [
        (2, "VTI", "Bonds", None),
        (2, "VTI", "Domestic Stock", None),
        (3, "BND", "Bonds", Decimal("250.500000")),
        (3, "BND", "Domestic Stock", None),
        (5, "Prices are delayed.", "Bonds", None),
        (5, "Prices are delayed.", "Domestic Stock", None),
    ]


def test_keyed_table_upserts_and_compacts(spark, tmp_path):
    from holdwise.streaming.sinks import KeyedTable

    schema = "k long, v string"
    table = KeyedTable(str(tmp_path / "t"), spark.createDataFrame([], schema).schema, ["k"])
    assert table.current(spark).count() == 0
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2")], schema), 0)
    table.upsert(spark.createDataFrame([(2, "c")], schema), 1)
    # A replayed batch replaces its own earlier attempt.
    table.upsert(spark.createDataFrame([(3, "x")], schema), 2)
    table.upsert(spark.createDataFrame([(3, "d")], schema), 2)
    expected = [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(map(tuple, table.current(spark).collect())) == expected
    compacted = table.compact(spark, str(tmp_path / "compacted"))
    assert sorted(map(tuple, compacted.current(spark).collect())) == expected
    compacted.upsert(spark.createDataFrame([(1, "e")], schema), 3)
    assert sorted(map(tuple, compacted.current(spark).collect())) == [(1, "e"), (2, "c"), (3, "d")]
