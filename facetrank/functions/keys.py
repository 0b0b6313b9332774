"""Normalize names and genres for display and lookup. Shared by indexing and search to keep keys consistent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
_LIST_ITEM_PATTERN = r"[^,\p{IsWhite_Space}](?:[^,]*[^,\p{IsWhite_Space}])?"


def capitalised(text: Column | str) -> Column:
    """A person's display name or a genre's key: ` o'VARR-mcKel jr` gives `O'varr-mckel Jr`."""
    return F.initcap(F.trim(text))


def name_key(text: Column | str) -> Column:
    """Normalize a name to a lookup key by lowercasing, trimming and collapsing whitespace. Accents are preserved."""
    return F.lower(F.trim(F.regexp_replace(text, _WHITESPACE_PATTERN, " ")))


def split_comma_list(text: Column | str) -> Column:
    """Split on commas into trimmed, non-blank items, preserving order and duplicates. Null returns an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_LIST_ITEM_PATTERN), 0
    )


def name_keys(raw_names: Column | str) -> Column:
    return F.transform(split_comma_list(raw_names), name_key)


def genre_keys(raw_genres: Column | str) -> Column:
    return F.transform(split_comma_list(raw_genres), capitalised)
