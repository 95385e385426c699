"""Raw spreadsheet grids to typed holding lines.

A sheet is a set of ``sheet_rows`` rows of one export: row 0 is a banner,
row 1 the header, rows 2 on the data. Everything happens in native
expressions over arrays: the header is reduced to one small row per sheet,
joined to its data rows, and each data row becomes one row per class column
with ``inline``. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.functions import strip_space
from holdwise.operators.dimensions import checked_broadcast
from holdwise.schema import IDENTITY_HEADERS, NULL_TOKENS, SHEET_AMOUNT

# A plain decimal number: sign, digits, an optional fraction, an optional
# exponent. Currency signs, thousands commas and parentheses do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

HEADER_STATUS_ORDER = ("no_header", "missing_identity", "bad_name")


def _null_token(c: Column) -> Column:
    """The cell, or null when it is exactly one of the missing-value tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_amount(c: Column) -> Column:
    """Text amount to ``decimal(24,6)``: trimmed, plain number only, rounded half up.

    Anything else, and any number with more than 18 integer digits, is null.
    """
    text = strip_space(_null_token(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(SHEET_AMOUNT))


def sheet_headers(sheet_rows: DataFrame) -> DataFrame:
    """One row per sheet: ``export_id, status, classes, data_rows, names``.

    ``names`` are the header cells with surrounding white space removed.
    ``status`` is ``ok`` or the first problem of ``no_header`` (no row 1),
    ``missing_identity`` (Symbol, Description or Account absent, exact case)
    and ``bad_name`` (a null, blank or repeated name). ``classes`` lists the
    other names in header order, skipping null and blank ones.
    """
    # Only row 1 carries cell arrays into the header; the row counts read
    # the ids alone, so no data row's cells are shuffled.
    counts = sheet_rows.groupBy("export_id").agg(
        F.count_if(F.col("row_ord") >= 2).cast("bigint").alias("data_rows")
    )
    per_sheet = counts.join(header_rows(sheet_rows), "export_id", "left")
    return _with_status(per_sheet)


def header_rows(sheet_rows: DataFrame) -> DataFrame:
    """``export_id, header``: the raw cells of each sheet's row 1."""
    return (
        sheet_rows.where(F.col("row_ord") == 1)
        .select("export_id", F.col("cells").alias("header"))
        .dropDuplicates(["export_id"])
    )


def _with_status(per_sheet: DataFrame) -> DataFrame:
    """Add ``names``, ``status`` and ``classes`` to rows of ``export_id, header[, data_rows]``."""
    names = F.transform(F.col("header"), lambda x: strip_space(x))
    has_identity = None
    for name in IDENTITY_HEADERS:
        term = F.array_contains(F.col("names"), name)
        has_identity = term if has_identity is None else has_identity & term
    bad = F.exists(F.col("names"), lambda n: n.isNull() | (n == "")) | (
        F.size(F.array_distinct(F.col("names"))) < F.size(F.col("names"))
    )
    status = (
        F.when(F.col("header").isNull(), F.lit("no_header"))
        .when(~F.coalesce(has_identity, F.lit(False)), F.lit("missing_identity"))
        .when(bad, F.lit("bad_name"))
        .otherwise(F.lit("ok"))
    )
    identity = F.array(*[F.lit(n) for n in IDENTITY_HEADERS])
    classes = F.coalesce(
        F.filter(
            F.col("names"),
            lambda n: n.isNotNull() & (n != "") & ~F.array_contains(identity, n),
        ),
        F.array().cast("array<string>"),
    )
    extra = ["data_rows"] if "data_rows" in per_sheet.columns else []
    return per_sheet.withColumn("names", names).select(
        "export_id", status.alias("status"), classes.alias("classes"), *extra, "names"
    )


def header_check(sheet_rows: DataFrame) -> DataFrame:
    """``export_id, status, classes, data_rows`` per sheet."""
    return sheet_headers(sheet_rows).drop("names")


def _class_columns(names: Column) -> Column:
    """``array<struct<class_ord, asset_class, pos>>`` of a valid header's class columns."""
    identity = F.array(*[F.lit(n) for n in IDENTITY_HEADERS])
    indexed = F.transform(names, lambda n, i: F.struct(n.alias("asset_class"), (i + 1).alias("pos")))
    cls = F.filter(indexed, lambda s: ~F.array_contains(identity, s["asset_class"]))
    return F.transform(
        cls,
        lambda s, j: F.struct(
            (j + 1).cast("int").alias("class_ord"), s["asset_class"].alias("asset_class"), s["pos"].alias("pos")
        ),
    )


def sheet_lines(sheet_rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed long lines of the usable sheets: one row per data row and class column.

    Returns ``export_id, row_ord, symbol, description, account, class_ord,
    asset_class, amount``.
    """
    cells = _class_cells(sheet_rows, headers)
    return cells.withColumn("amount", parse_amount(F.col("cell"))).drop("cell")


def unread_amounts(sheet_rows: DataFrame) -> DataFrame:
    """Cells of class columns that hold text but give no amount, with the amount they stand for.

    ``meant`` reads the text without white space, dollar signs and commas, and takes an amount in
    round brackets as negative. It is null where that gives no number either.
    """
    text = F.regexp_replace("cell", r"(?U)[\s$,]", "")
    negative = text.rlike(r"^\(.*\)$")
    number = parse_amount(F.when(negative, F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(text))
    rows = _class_cells(sheet_rows).where(_null_token(F.col("cell")).isNotNull() & parse_amount(F.col("cell")).isNull())
    return rows.select(
        "export_id", "row_ord", "asset_class", "symbol", "cell", F.when(negative, -number).otherwise(number).cast(SHEET_AMOUNT).alias("meant")
    )


def _class_cells(sheet_rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """The text ``cell`` of every data row and class column of the usable sheets.

    Identity cells are kept as read, untrimmed, but are null where equal to a
    missing-value token. Rows with a null symbol are dropped, disclaimer rows
    are kept. Missing trailing cells read as null.
    """
    if headers is None:
        headers = _with_status(header_rows(sheet_rows))
    usable = headers.where(F.col("status") == "ok").select(
        "export_id",
        F.array_position("names", "Symbol").cast("int").alias("sym_i"),
        F.array_position("names", "Description").cast("int").alias("desc_i"),
        F.array_position("names", "Account").cast("int").alias("acct_i"),
        _class_columns(F.col("names")).alias("class_columns"),
    )
    data = sheet_rows.where(F.col("row_ord") >= 2)
    # One row per usable sheet: broadcast when proven small, otherwise a
    # shuffle join on the export id (a sheet's rows are bounded).
    joined = data.join(checked_broadcast(usable), "export_id")

    def cell(i: Column) -> Column:
        return _null_token(F.try_element_at(F.col("cells"), i))

    rows = joined.select(
        "export_id",
        "row_ord",
        cell(F.col("sym_i")).alias("symbol"),
        cell(F.col("desc_i")).alias("description"),
        cell(F.col("acct_i")).alias("account"),
        "cells",
        "class_columns",
    ).where(F.col("symbol").isNotNull())
    exploded = rows.select(
        "export_id", "row_ord", "symbol", "description", "account", "cells", F.inline("class_columns")
    )
    return exploded.select(
        "export_id",
        "row_ord",
        "symbol",
        "description",
        "account",
        "class_ord",
        "asset_class",
        F.try_element_at(F.col("cells"), F.col("pos")).alias("cell"),
    )


def rejected_sheets(headers: DataFrame) -> DataFrame:
    """Sheets that yield no lines, with the reason: ``export_id, reason, classes, data_rows``."""
    return headers.where(F.col("status") != "ok").select(
        "export_id", F.col("status").alias("reason"), "classes", "data_rows"
    )
