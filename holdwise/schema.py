"""Fixed names and schemas of the holdings data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight asset-class columns of a tabular holdings export, in sheet order,
# and the labels the brokerage export prints for them.
CLASS_COLUMNS = (
    "domestic_stock",
    "foreign_stock",
    "bonds",
    "short_term",
    "unknown_class",
    "other_class",
    "convertibles",
    "preferred",
)
CLASS_LABELS = (
    "Domestic Stock",
    "Foreign Stock",
    "Bonds",
    "Short_term",
    "Unknown",
    "Other",
    "Convertibles",
    "Preferred",
)

# Roll-up of asset classes into the three report categories, in report order.
# A class that is in neither of the first two lists belongs to "Other".
CATEGORY_LABELS = ("Stock", "Bonds or CDs", "Other")
CATEGORY_MEMBERS = {
    "Stock": ("Domestic Stock", "Foreign Stock"),
    "Bonds or CDs": ("Bonds", "Short_term"),
}
DEFAULT_CATEGORY = "Other"

# The two rows of the invested-versus-cash split, in report order.
STATUS_LABELS = ("Invested", "Not Invested (Cash)")

TOTAL_LABEL = "TOTAL"
NO_CASH_LABEL = "No cash positions"

# Identity columns of a spreadsheet header; every other header name is a class.
IDENTITY_HEADERS = ("Symbol", "Description", "Account")

# Whole-cell texts that a spreadsheet reader treats as missing values
# (the default missing-value tokens of the pandas spreadsheet reader).
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Output decimal types: exact sums of two-decimal amounts, and amounts parsed
# from spreadsheet text.
DOLLARS = T.DecimalType(38, 2)
SHEET_AMOUNT = T.DecimalType(24, 6)

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("row_ord", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("account", T.StringType()),
    ]
    + [T.StructField(c, T.DecimalType(18, 2)) for c in CLASS_COLUMNS]
)

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("household_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("row_ord", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

CASH_LIST_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("list_ord", T.IntegerType())]
)

NICKNAMES_SCHEMA = T.StructType(
    [T.StructField("account", T.StringType()), T.StructField("nickname", T.StringType())]
)

SETTINGS_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
