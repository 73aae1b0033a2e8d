"""Column expressions for the flight feeds.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.config import SPLIT_SEED

# White space trimmed from delay and carrier text.
_WHITE_SPACE = " \t\n\u000b\f\r"

# Delay text that stands for "no value" once trimmed, compared without case.
MISSING_DELAY_WORDS = ("", "na", "n/a", "null")

# A clean carrier code: two ASCII upper-case letters or digits.
_CARRIER_CODE = r"\A[A-Z0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(text: str | Column) -> Column:
    return F.btrim(_col(text), F.lit(_WHITE_SPACE))


def delay_minutes(text: str | Column) -> Column:
    """Delay text as whole minutes; NULL unless it is a 32-bit integer.

    ``' 15'``, ``'+7'`` and ``'0042'`` give 15, 7 and 42; ``'12.5'``, ``'1e2'``,
    ``'NA'``, empty text and ``'3000000000'`` give NULL.
    """
    # Spark's text-to-int cast accepts exactly an optional sign and ASCII digits
    # within 32 bits, but also drops any control character at either end;
    # trimming white space ourselves and refusing other control characters at
    # the ends keeps the rule exact without a regular expression.
    t = _trimmed(text)
    first, last = F.substring(t, 1, 1), F.substring(t, -1, 1)
    clean_ends = (first > F.lit(" ")) & (last > F.lit(" ")) & (first != F.lit("\u007f")) & (last != F.lit("\u007f"))
    return F.when(clean_ends, t.try_cast("int"))


def delay_is_missing(text: str | Column) -> Column:
    """True for delay text that means "no value": NULL, empty, NA, N/A or null."""
    t = _col(text)
    return t.isNull() | F.lower(_trimmed(t)).isin(*MISSING_DELAY_WORDS)


def delay_is_readable(text: str | Column) -> Column:
    """True when the delay text is missing or a valid 32-bit integer."""
    return delay_is_missing(text) | delay_minutes(text).isNotNull()


def normalized_carrier(text: str | Column) -> Column:
    """The carrier code the text stands for: trimmed, upper-cased, NULL unless clean."""
    code = F.upper(_trimmed(text))
    return F.when(code.rlike(_CARRIER_CODE), code)


def trimmed_carrier(text: str | Column) -> Column:
    """Carrier text trimmed of white space and upper-cased; NULL stays NULL."""
    return F.upper(_trimmed(text))


def is_clean_carrier(text: str | Column) -> Column:
    """True when the text already is two upper-case ASCII letters or digits."""
    return _col(text).rlike(_CARRIER_CODE)


def iso_weekday(date: str | Column) -> Column:
    """Weekday of a date, 1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(_col(date)) + 5) % 7 + 1).cast("int")


def month_start(date: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(date), "month")


def split_bucket(*cols: str | Column, seed: str = SPLIT_SEED) -> Column:
    """A bucket from 0 to 99 that depends only on the row's values.

    The bucket is the first eight hex digits of the MD5 of the seed and the
    values joined by ``'|'`` (dates as yyyy-mm-dd), read as an unsigned integer,
    modulo 100.  It does not depend on partitioning, ordering or the run.
    """
    text = F.concat_ws("|", F.lit(seed), *[_col(c).cast("string") for c in cols])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 100).cast("int")


def load_lag_days(loaded_at: str | Column, flight_date: str | Column) -> Column:
    """Days from the flight date to the UTC calendar date of the load time."""
    return F.datediff(utc_date(loaded_at), _col(flight_date))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int")
    return F.date_from_unix_date(days)
