"""Text cleaning, name matching and time parsing as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (controls and space) are trimmed from both ends of
# every feed field and every name or diagnosis that is grouped or compared.
EDGE_CHARACTERS = "".join(chr(c) for c in range(0x21))

# A feed time: four-digit year, one- or two-digit month and day, two-digit hour
# and minute, separated by '-', ' ' and ':'. No zone, no seconds.
FEED_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{2}):([0-9]{2})$"

# A room number or other integer field.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Collation that makes two last names equal when they differ only in case or accents.
NAME_COLLATION = "UNICODE_CI_AI"

# Widest string a stored column may hold.
MAX_FIELD_LENGTH = 45


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ctl(c: Column | str) -> Column:
    """Trim characters U+0000 to U+0020 from both ends (Spark's plain trim keeps tabs and CR)."""
    return F.btrim(_col(c), F.lit(EDGE_CHARACTERS))


def name_key(c: Column | str) -> Column:
    """Matching key of a last name: trimmed, compared ignoring case and accents.

    The key is a collated string, so joins and groupings on it hash and compare
    by collation key inside the JVM; no Python code runs per row.
    """
    return F.collate(strip_ctl(c), NAME_COLLATION)


def is_blank(c: Column | str) -> Column:
    return strip_ctl(c) == F.lit("")


def feed_time_parts(c: Column | str) -> Column:
    """Year, month, day, hour and minute of a ``yyyy-M-d HH:mm`` text as an array; null if it does not match."""
    s = _col(c)
    return F.when(s.rlike(FEED_TIME_PATTERN), F.split(s, "[- :]"))


def time_from_parts(parts: Column | str) -> Column:
    """timestamp_ntz from :func:`feed_time_parts`; an impossible date gives null, never an error.

    Assembled with try_make_timestamp_ntz, so the session time zone plays no part.
    """
    p = _col(parts)
    return F.call_function("try_make_timestamp_ntz", *[F.get(p, i).cast("int") for i in range(5)], F.lit(0))


def parse_feed_time(c: Column | str) -> Column:
    """Parse ``yyyy-M-d HH:mm`` into timestamp_ntz in one expression (for single use)."""
    return time_from_parts(feed_time_parts(c))


def parse_integer(c: Column | str) -> Column:
    """A whole number written with optional sign and digits only; otherwise null."""
    s = _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def too_long(c: Column | str) -> Column:
    """True when a string is wider than the stored column width (code points, no trimming)."""
    return F.coalesce(F.length(_col(c)) > MAX_FIELD_LENGTH, F.lit(False))
