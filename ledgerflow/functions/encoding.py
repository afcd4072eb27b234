"""Character-encoding checks and timezone-independent dates, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions._col import as_col

_MICROS_PER_DAY = 86_400_000_000


def multibyte_chars(text: Column | str) -> Column:
    """Characters outside ASCII, i.e. encoded with two or more bytes in UTF-8."""
    t = as_col(text)
    return F.length(t) - F.length(F.regexp_replace(t, "[^\\x00-\\x7F]", ""))


def latin1_bytes_as_utf8(text: Column | str) -> Column:
    """Text re-encoded as ISO-8859-1 and read back as UTF-8, or NULL.

    NULL when the text has characters outside ISO-8859-1 or when those bytes
    are not valid UTF-8. Used to repair UTF-8 text that was read as Latin-1.
    """
    t = as_col(text)
    representable = ~t.rlike("[^\\x00-\\xFF]")
    as_utf8 = F.encode(F.when(representable, t), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(as_utf8), as_utf8)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / _MICROS_PER_DAY).cast("int"))
