"""Parse string columns containing lists of records serialized as JSON or Python literals.

Spark's JSON parser accepts single quotes, but rejects the whole list on an unquoted `None` or an
escape such as `\\xa0`. These are converted to JSON syntax first, without changing quoted string values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers match input of any length in a single pass with constant stack space.
_QUOTED_STRING = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
_NONE_AFTER_KEY = r"': None(?<=\w': None)"
_HEX_ESCAPE = r"(?s)\G((?:[^\\]++|\\[^x])*+)\\x(?=\p{XDigit}{2})"
_TEXT_OR_ESCAPE = r"(?s)[^\\]++|\\(?:U\p{XDigit}{8}|[0-7]{1,3}|.|\z)"


def parse_record_list(
    column: Column | str, fields: Mapping[str, str], repair: bool = True
) -> Column:
    """Parse a column into an array of structs with the given fields. Null, truncated or malformed input returns null.

    A single record becomes a one-element array. Missing fields and type mismatches become null. With
    `repair=False`, the value is passed to Spark's JSON parser without preprocessing.
    """
    text = F.col(column) if isinstance(column, str) else column
    schema = "array<struct<{}>>".format(
        ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
    )
    if not repair:
        return F.from_json(text, schema)
    repaired = _replace_unquoted(
        F.regexp_replace(text, _HEX_ESCAPE, r"$1\\u00"), "N", r"one\b", "null"
    )
    # With only single quotes, a quote after a word character closes its string, so skip the quote-aware scan.
    use_fast_path = ~(text.contains('"') | text.contains(r"\x"))
    json_text = F.when(
        use_fast_path, F.regexp_replace(text, _NONE_AFTER_KEY, "': null")
    ).otherwise(repaired)
    # The fallback parse only runs for the few values that fail the first parse.
    return F.coalesce(
        F.from_json(json_text, schema),
        F.from_json(
            _normalize_python_literals(repaired),
            schema,
            {"allowUnquotedControlChars": "true"},
        ),
    )


def _replace_unquoted(
    text: Column, first_character: str, suffix_pattern: str, replacement: str
) -> Column:
    """Replace tokens matching `first_character` followed by `suffix_pattern` outside quoted strings."""
    skip_pattern = rf"""[^'"{first_character}]++|{_QUOTED_STRING}|{first_character}(?!{suffix_pattern})"""
    return F.regexp_replace(
        text,
        rf"(?s)\G((?:{skip_pattern})*+){first_character}{suffix_pattern}",
        f"$1{replacement}",
    )


def _normalize_python_literals(text: Column) -> Column:
    """Convert Python booleans and remaining escape sequences to JSON, and remove trailing commas."""
    text = _replace_unquoted(text, "T", r"rue\b", "true")
    text = _replace_unquoted(text, "F", r"alse\b", "false")
    text = _replace_unquoted(text, ",", r"(?<![\[{],)(?=\s*+[\]}])", "")
    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(_TEXT_OR_ESCAPE), 0), _to_json_escape
        ),
        "",
    )


def _to_json_escape(piece: Column) -> Column:
    return (
        F.when(
            piece.rlike(r"\A\\U0000"), F.concat(F.lit(r"\u"), F.substring(piece, 7, 4))
        )
        .when(
            piece.rlike(r"\A\\U00(?:0|10)"),
            F.decode(F.unhex(F.substring(piece, 3, 8)), "UTF-32"),
        )
        .when(
            piece.rlike(r"\A\\[0-7]"),
            F.concat(
                F.lit(r"\u"), F.lpad(F.conv(F.substring(piece, 2, 3), 8, 16), 4, "0")
            ),
        )
        .when(piece == r"\a", r"\u0007")
        .when(piece == r"\v", r"\u000b")
        # Python preserves the backslash in unrecognized escape sequences.
        .when(piece.rlike(r"""\A\\[^\\'"/bfnrtuxU]"""), F.concat(F.lit("\\"), piece))
        .otherwise(piece)
    )
