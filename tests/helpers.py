"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    """A comparable form of one value: decimals and floats to rounded floats, NaN to None."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    """Rows as sorted tuples of normalised values (order-insensitive comparison)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def write_tables(spark, folder, exports=(), positions=(), sheets=(), cash=("CASH",), nicknames=()) -> str:
    """A folder of made-up tables, returned as its path.

    ``exports`` are (export_id, household_id, layout, exported_at, received_at) with times as text;
    ``positions`` are (export_id, row_ord, symbol, account, domestic stock, bonds); ``sheets`` maps
    an export id to its rows of cells.
    """
    from holdwise import schema

    time = lambda t: dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc)
    money = lambda x: None if x is None else decimal.Decimal(str(x))
    rows = {
        "exports": ([(e, h, f"{e}.xlsx", layout, time(a), time(b)) for e, h, layout, a, b in exports], schema.EXPORTS_SCHEMA),
        "positions": ([(e, r, s, "name", a, money(x), None, money(y), *[None] * 5) for e, r, s, a, x, y in positions], schema.POSITIONS_SCHEMA),
        "sheet_rows": ([(e, i, cells) for e, grid in dict(sheets).items() for i, cells in enumerate(grid)], schema.SHEET_ROWS_SCHEMA),
        "cash_list": ([(s, i) for i, s in enumerate(cash)], schema.CASH_LIST_SCHEMA),
        "nicknames": (list(nicknames), schema.NICKNAMES_SCHEMA),
    }
    for name, (data, kind) in rows.items():
        spark.createDataFrame(data, kind).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
