"""Strict, null-on-failure parsing of the text fields of incident exports.

Exports carry dates as ``MM/dd/yyyy hh:mm:ss a`` text and numbers as text.
Every parser here returns NULL for text that does not have the exact expected
shape, independent of ANSI mode and of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatline.functions._col import as_col

# Two-digit month and day, four-digit year, 12-hour clock, upper-case AM/PM, and nothing after it.
EXPORT_DATE_SHAPE = (
    r"^(0[1-9]|1[0-2])/[0-3][0-9]/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
)

# An optional sign and digits, surrounding white space allowed.
INTEGER_SHAPE = r"^\s*[+-]?[0-9]+\s*$"

# The white-space characters (those of the regular-expression class \s).
WHITE_SPACE = " \t\n\u000b\f\r"


def parse_date(c) -> Column:
    """Export date text to a DATE; the time part is checked, then dropped.

    Only the date part goes through the calendar parser, so impossible days
    (``02/30/2015``) are NULL and the result never depends on the time zone.
    """
    c = as_col(c)
    return F.when(
        c.rlike(EXPORT_DATE_SHAPE),
        F.try_to_date(F.substring(c, 1, 10), "MM/dd/yyyy"),
    )


def parse_int(c) -> Column:
    """Text to INT when it is an optional sign and digits; NULL otherwise or on overflow."""
    c = as_col(c)
    return F.when(
        c.rlike(INTEGER_SHAPE),
        F.btrim(c, F.lit(WHITE_SPACE)).try_cast("int"),
    )


def parse_money(c) -> Column:
    """Money text such as ``$41,250`` to INT.

    The first character is dropped whatever it is, commas are removed and the
    rest must be an integer; so ``41250`` reads as 1250 and ``n/a`` as NULL.
    """
    c = as_col(c)
    return parse_int(F.regexp_replace(F.substring(c, 2, 1 << 30), ",", ""))


def zip5(c) -> Column:
    """First five characters of a ZIP field, no trimming or validation."""
    return F.substring(as_col(c), 1, 5)


def in_year(date, year: int) -> Column:
    """A half-open calendar-year range on a DATE column (sargable, unlike year(d) = y)."""
    d = as_col(date)
    return (d >= F.lit(f"{year:04d}-01-01").cast("date")) & (d < F.lit(f"{year + 1:04d}-01-01").cast("date"))
