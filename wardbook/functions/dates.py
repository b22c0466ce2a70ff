"""Text dates as the insert batches carry them, and month arithmetic.

Insert batches give dates as ``DD-MON-YY`` or ``D-MON-YY`` text (``03-JAN-18``,
``3-JAN-18``), with the month in any case. A two-digit year from 50 to 99
means 19YY, from 00 to 49 it means 20YY. Empty, malformed (``2019-04-11``,
``12/03/2017``) or impossible (``31-FEB-18``) texts give NULL.

The month is looked up in a list, and the rest is left to a cast of ``yyyy-m-d``,
which checks digits and the calendar. That costs much less than a regular expression
and a date pattern. It stays inside whole-stage codegen and
never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years at or above this value belong to the 1900s.
CENTURY_PIVOT = 50

_MONTHS = "-JAN-,-FEB-,-MAR-,-APR-,-MAY-,-JUN-,-JUL-,-AUG-,-SEP-,-OCT-,-NOV-,-DEC-"


def parse_text_date(text: Column | str) -> Column:
    """Parse a ``D-MON-YY`` / ``DD-MON-YY`` text column into a DateType column."""
    text = F.col(text) if isinstance(text, str) else text
    day, year = F.substring_index(text, "-", 1), F.substring(text, -2, 2)
    month = F.find_in_set(F.upper(F.substring(text, -7, 5)), F.lit(_MONTHS))  # 0: none
    # The cast would end a day at a blank or a T, so its last character must be a digit.
    fits = ((F.octet_length(text) <= 9) & (F.octet_length(text) == F.octet_length(day) + 7)
            & F.substring(text, -8, 1).between("0", "9"))
    iso = F.concat(F.when(year >= str(CENTURY_PIVOT), "19").otherwise("20"), year, F.lit("-"),
                   month.cast("string"), F.lit("-"), day)
    return F.when(fits, iso.try_cast("date"))


def is_bad_date_text(text: Column | str) -> Column:
    """True for a non-empty text that does not parse as a date."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "") & parse_text_date(text).isNull()


def shift_months(date: Column | str, months: int = 3) -> Column:
    """Add ``months`` to a date, keeping month ends at month ends.

    The day of month is kept; a month's last day maps to the target month's
    last day, and a day past the target's end maps to that end
    (2018-02-28 + 3 = 2018-05-31, 2020-02-28 + 3 = 2020-05-28,
    2017-11-29 + 3 = 2018-02-28).
    """
    date = F.col(date) if isinstance(date, str) else date
    shifted = F.add_months(date, months)
    return F.when(date == F.last_day(date), F.last_day(shifted)).otherwise(shifted)
