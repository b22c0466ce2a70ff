"""String column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a NULL part counts as empty.

    Blanks and case are kept, and the result is never NULL.
    """
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "),
                    F.coalesce(_col(last), F.lit("")))


def empty_as_null(c: Column | str) -> Column:
    """An empty string becomes NULL; a blank-only string is kept."""
    c = _col(c)
    return F.when(c != "", c)


def is_missing(c: Column | str) -> Column:
    """NULL, or an empty string for string columns."""
    c = _col(c)
    return c.isNull() | (c.cast("string") == "")


def too_long(c: Column | str, limit_bytes: int) -> Column:
    """True when a string is longer than ``limit_bytes`` in UTF-8."""
    return F.octet_length(_col(c)) > F.lit(limit_bytes)
