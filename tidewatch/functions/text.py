"""Text helpers as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as surrounding whitespace when a line is stripped:
# every code point that str.isspace() accepts (tab to CR, the separator
# controls 0x1c-0x1f, space, NEL, no-break space and the Unicode spaces).
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

IPV4 = r"(?:\d{1,3}\.){3}\d{1,3}"


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace (tabs and a trailing CR included)."""
    return F.btrim(col, F.lit(WHITESPACE))


def extract(col: Column, pattern: str, group: int) -> Column:
    """Regex capture as a nullable column: no match (or an empty capture) gives null."""
    return F.nullif(F.regexp_extract(col, pattern, group), F.lit(""))


def parent_folder(path: Column) -> Column:
    """Name of the folder holding a file: 'a/b/c.log' gives 'b'."""
    return F.element_at(F.split(path, "/"), -2)


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Floor an instant to a multiple of `seconds` since the epoch (zone-free)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def wall_clock_utc(text: Column, pattern: str) -> Column:
    """Parse a zone-less wall-clock text as a UTC instant (null if impossible)."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
