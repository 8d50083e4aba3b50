"""Parsers for the raw text fields of a loan export.

Malformed text always gives NULL instead of an error, so a dirty export never
stops a job; callers count the NULLs where that matters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations as the export writes them, in calendar order.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_MONTH_PATTERN = "^(" + "|".join(MONTH_ABBREVIATIONS) + r")-[0-9]{4}\z"
_WHITESPACE_EDGES = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_digits(c) -> Column:
    """True when the text is one or more ASCII digits (a loan id, not a summary line)."""
    return _col(c).rlike(r"^[0-9]+\z")


def month_start(c) -> Column:
    """First day of the month of text such as 'Dec-2015'; anything else gives NULL.

    The month must be a case-exact three-letter abbreviation, so 'Sept-2015',
    '2015-09' and '0000-00' are all NULL. Locale-independent.
    """
    text = _col(c)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.substring(text, 1, 3)).cast("int")
    year = F.substring(text, 5, 4).try_cast("int")
    return F.when(text.rlike(_MONTH_PATTERN), F.make_date(year, month, F.lit(1)))


def term_months(c) -> Column:
    """The first run of digits in a term such as ' 36 months', as an integer."""
    digits = F.regexp_extract(_col(c), "[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))


def parse_percent(c) -> Column:
    """Percent text such as ' 45.3% ' or '29.7' as a number; malformed or empty gives NULL.

    White space is trimmed and one trailing '%' dropped; the rest must be a plain
    decimal (optional minus, digits, optional point and digits).
    """
    text = F.regexp_replace(F.regexp_replace(_col(c), _WHITESPACE_EDGES, ""), "%$", "")
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def utc_day(c) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so a NaN never passes a comparison as 'greater than everything'."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
