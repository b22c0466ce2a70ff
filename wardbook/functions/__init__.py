"""Column expressions used by the jobs."""

from wardbook.functions.dates import is_bad_date_text, parse_text_date, shift_months
from wardbook.functions.money import MONEY, insurance_share
from wardbook.functions.text import display_name, empty_as_null, is_missing, too_long

__all__ = [
    "MONEY",
    "display_name",
    "empty_as_null",
    "insurance_share",
    "is_bad_date_text",
    "is_missing",
    "parse_text_date",
    "shift_months",
    "too_long",
]
