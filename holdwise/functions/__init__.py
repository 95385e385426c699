"""Column expressions shared by the operators."""

from holdwise.functions.columns import (
    account_key,
    dollars_text,
    line_total,
    normal_form,
    percent_of,
    percentage_text,
    shown_account,
    strip_space,
    sum0,
    utc_date,
)

__all__ = [
    "account_key",
    "dollars_text",
    "line_total",
    "normal_form",
    "percent_of",
    "percentage_text",
    "shown_account",
    "strip_space",
    "sum0",
    "utc_date",
]
