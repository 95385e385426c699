"""Native Column expressions: they stay inside whole-stage codegen.

None of these runs Python per row; each builds a Catalyst expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdwise.schema import CLASS_COLUMNS, DOLLARS

# Java regex: with (?U), \s is any Unicode white space (NBSP, ideographic
# space, ...), which Spark's trim() would leave in place.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def account_key(c: Column | str = "account") -> Column:
    """Unmasked account id: edge white space stripped, then every '*' deleted.

    '*****1234', '*1234' and ' *1234 ' all give '1234'. Null stays null.
    """
    return F.replace(strip_space(c), F.lit("*"), F.lit(""))


def shown_account(c: Column | str = "account") -> Column:
    """Account id as displayed: every '*' removed, white space kept."""
    return F.replace(_col(c), F.lit("*"), F.lit(""))


def normal_form(c: Column | str = "symbol") -> Column:
    """Letters and digits of a ticker only, upper-cased ('mmkxx ' -> 'MMKXX')."""
    return F.upper(F.regexp_replace(_col(c), r"[^\p{L}\p{N}]", ""))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def sum0(c: Column | str) -> Column:
    """Exact sum that skips nulls and is 0, not null, over nothing."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(DOLLARS)


def line_total(columns: Iterable[str] = CLASS_COLUMNS) -> Column:
    """Sum of a line's class amounts, a null amount counting as 0."""
    total = None
    for c in columns:
        term = F.coalesce(F.col(c), F.lit(0))
        total = term if total is None else total + term
    return total.cast(DOLLARS)


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """Share of ``part`` in ``whole`` in percent, rounded to two places.

    Computed in double from the exact values as part / whole * 100 * 100,
    rounded to the nearest integer with halves to even, then divided by 100.
    A zero or null whole gives null.
    """
    part_d = _col(part).cast("double")
    whole_d = _col(whole).cast("double")
    ratio = F.try_divide(part_d, whole_d)
    return F.when(whole_d != 0, F.rint(ratio * 100 * 100) / 100)


def dollars_text(c: Column | str = "dollars") -> Column:
    """'$' then the amount with two decimals and thousands commas: '$1,234.50', '$-5.00'."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def percentage_text(c: Column | str = "percentage") -> Column:
    """The percentage with two decimals and a '%' sign ('12.50%'); null stays null."""
    col = _col(c)
    return F.when(col.isNotNull(), F.format_string("%.2f%%", col.cast("double")))
