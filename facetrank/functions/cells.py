"""Parse numbers, dates and timestamps from an export's string columns. Invalid values return null and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*+([+-]?\d++)(?:\.\d*+)?\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN)\s*+\z"
)

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, in Unix epoch seconds.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799
_SECONDS_PER_DAY = 86_400


def parse_integer(column: str) -> Column:
    """Parse a 64-bit integer. `17`, `+17`, ` 0017 ` and `17.9` all return 17; `1e3` and overflow return null."""
    text = F.col(column)
    fast_path = F.when(_has_digits_at_both_ends(text), text.try_cast("bigint"))
    return F.coalesce(
        fast_path,
        F.when(
            text.rlike(_INTEGER_PATTERN),
            F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint"),
        ),
    )


def parse_double(column: str) -> Column:
    """Parse a double in decimal or scientific notation, NaN or Infinity. `6,5`, `6d` and `0x1p3` return null."""
    text = F.col(column)
    use_fast_path = _has_digits_at_both_ends(text) & (
        F.octet_length(text) < len("0x1p3")
    )
    return F.when(use_fast_path | text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_year(column: str) -> Column:
    """Extract the leading four-digit year from a date string, ignoring the rest."""
    return F.regexp_substr(column, F.lit(r"\A\d{4}")).cast("int")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.timestamp_seconds(
        F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _has_digits_at_both_ends(text: Column) -> Column:
    """Check whether a value can skip regex validation. Matches most values, but none that Spark would cast too leniently."""
    return (text >= "0") & (text < ":") & F.substring(text, -1, 1).between("0", "9")
