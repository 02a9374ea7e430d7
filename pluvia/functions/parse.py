"""Strict text-to-value parsing as native Spark column expressions.

Source systems deliver numbers and times as free text.  Each parser here
returns NULL for text that is not a well-formed value instead of raising,
so it behaves the same with ANSI mode on or off, and it never leaves the
JVM (no Python UDF), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number with an optional exponent; no thousands
# separators, no decimal comma, no NaN or infinity spellings.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Reading times are written exactly as yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Characters that are not allowed in stored column names.
UNSAFE_NAME_CHARS = "[;{}()=,\n\t]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strict_int_stripped(t: Column | str) -> Column:
    """32-bit integer from text without outer white space, or NULL."""
    t = _col(t)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_double_stripped(t: Column | str) -> Column:
    """Finite double from decimal text without outer white space, or NULL.

    NaN compares above every number in Spark, so |d| < ∞ rejects NaN and
    both infinities (from an overflowing exponent) at once.
    """
    t = _col(t)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def strict_int(c: Column | str) -> Column:
    """32-bit integer from text such as ' -12 ', or NULL ('12.0', 'S-12', overflow)."""
    return strict_int_stripped(strip_ws(c))


def strict_double(c: Column | str) -> Column:
    """Finite double from decimal text, or NULL ('n/a', '0,5', 'NaN', 'inf', '')."""
    return strict_double_stripped(strip_ws(c))


def strict_timestamp_ntz(c: Column | str) -> Column:
    """Wall-clock timestamp from exactly 'yyyy-MM-dd HH:mm:ss', or NULL.

    The result has no time zone, so no session setting can move a reading
    to another day; impossible calendar times such as 2024-02-30 give NULL.
    """
    t = _col(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def coordinate_part(location: Column | str, index: int) -> Column:
    """The index-th comma-separated part of a 'lat, lon' text as a finite double."""
    return strict_double(F.get(F.split(_col(location), ","), index))


def sanitize_name(c: Column | str) -> Column:
    """Column-safe name: unsafe characters become '_', outer white space is removed."""
    return strip_ws(F.regexp_replace(_col(c), UNSAFE_NAME_CHARS, "_"))


def object_id_time(object_id: Column | str) -> Column:
    """Creation time encoded in a 24-hex-digit document id, as a UTC wall-clock time.

    The first 8 hex digits are Unix seconds.  The result is a timestamp
    without zone so it compares directly with wall-clock reading times.
    """
    secs = F.conv(F.substring(_col(object_id), 1, 8), 16, 10).try_cast("bigint")
    return F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
