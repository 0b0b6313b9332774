"""Text quality filtering: remove non-prose lines, then reject documents that lose too much text.

All logic uses row-level Spark expressions, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.llm.frames import (
    WORD_PATTERN,
    with_columns_evaluated_once,
    null_to_empty,
    pack_columns,
    unpack_columns,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Terminal punctuation in Latin, East Asian, Arabic and Indic scripts, and the quotes or brackets that may follow it.
_SENTENCE_MARKS = ".!?…:;。！？؟।"
_CLOSING_MARKS = "\"'”’»)\\]」"
# Separators between menu or breadcrumb items.
_MENU_SEPARATOR = r"\|| [>›·•/] "
# Link and button labels, matched against the whole line.
_MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases typical of website boilerplate, such as cookie and legal notices.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. A value exactly at a threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 30
    # A line with at least this many words and any terminal punctuation is prose even if its last sentence is truncated.
    prose_words: int = 8
    # Density threshold: more than one menu separator, or symbol such as ! or ?, per this many words is excessive.
    words_per_mark: int = 4
    # Longer lines that contain a boilerplate phrase are assumed to be discussing it and are not flagged.
    max_notice_chars: int = 200


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `docs` with quality metrics for `text`, pass/fail flags, and `clean_text` built from the valid lines.

    | Column | Meaning |
    | --- | --- |
    | `n_words`, `word_chars` | tokens delimited by ASCII whitespace, and their total code points |
    | `n_symbols` | occurrences of the characters `#*$%&|<>` |
    | `n_dup_lines` | non-blank lines that duplicate an earlier line |
    | `n_repeat_words` | words covered by an n-gram of `repeat_window` words that occurs more than once |
    | `base_failed` | too few words, or too many repeated words |
    | `kept` | not `base_failed`, and cleaning neither removes too much nor leaves too few words |
    | `n_<rule>_lines`, `lost_chars` | removed lines by first failed rule, and their total code points |

    Null text is treated as empty, so it has zero counts and fails. Long texts are not truncated.
    Rows are evaluated independently: duplicates are preserved, and empty input gives empty output. Other
    columns pass through unchanged, including nulls, but any that share a name with an output are overwritten.
    """
    output_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *[f"n_{rule}_lines" for rule in LINE_RULES],
        "lost_chars",
        "clean_text",
    ]
    return unpack_columns(
        _add_quality_columns(docs, rules),
        **{name: F.col(name) for name in output_columns},
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their original columns and cleaned `text`."""
    return unpack_columns(
        _add_quality_columns(docs, rules).filter("kept"), text=F.col("clean_text")
    )


def _add_quality_columns(docs: DataFrame, rules: QualityRules) -> DataFrame:
    df = pack_columns(docs, text=null_to_empty("text"))
    df = with_columns_evaluated_once(df, lines=F.split("text", "\n"))
    df = with_columns_evaluated_once(
        df,
        line_words=F.transform(
            "lines", lambda line: F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)
        ),
    )

    def classify_line(line: Column, words: Column) -> Column:
        failed_rule = _first_failed_line_rule(line, F.size(words), rules)
        return F.struct(
            line.alias("line"),
            F.size(words).alias("n_words"),
            failed_rule.alias("fault"),
        )

    df = with_columns_evaluated_once(
        df,
        words=F.flatten("line_words"),
        judged=F.zip_with("lines", "line_words", classify_line),
    )
    valid_lines = F.filter("judged", lambda line: line.fault.isNull())
    rejected_lines = F.filter("judged", lambda line: line.fault.isNotNull())
    non_blank_lines = F.filter("judged", lambda line: line.n_words > 0)["line"]

    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter("judged", lambda line: line.fault == rule))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": _count_repeated_words(F.col("words"), rules.repeat_window),
        "lost_chars": F.length(F.array_join(rejected_lines["line"], "")),
        "lost_words": F.aggregate(
            rejected_lines["n_words"], F.lit(0), lambda total, count: total + count
        ),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
    }
    df = with_columns_evaluated_once(
        df, **{name: count.cast("long") for name, count in counts.items()}
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * F.col("lost_chars") <= rules.max_lost_percent * F.length(
        "text"
    ).cast("long")
    is_valid = (
        ~base_failed
        & within_loss_limit
        & (n_words - F.col("lost_words") >= rules.min_words)
    )
    return df.withColumns(
        {
            "base_failed": base_failed,
            "kept": is_valid,
            "clean_text": F.array_join(valid_lines["line"], "\n"),
        }
    )


def _first_failed_line_rule(
    line: Column, n_words: Column, rules: QualityRules
) -> Column:
    """Return the name of the first rule the line fails, or null. Blank lines always pass."""

    def exceeds_density(pattern: str, min_count: int) -> Column:
        return F.regexp_count(line, F.lit(pattern)) > F.greatest(
            F.lit(min_count - 1), n_words / rules.words_per_mark
        )

    max_label_words = max(label.count(" ") + 1 for label in _MENU_LABELS)
    is_label = (n_words <= max_label_words) & line.rlike(
        rf"(?i)^[\s«‹<\[]*+(?:{'|'.join(_MENU_LABELS)})[\s»›>\]]*+\z"
    )
    is_boilerplate = (F.length(line) <= rules.max_notice_chars) & line.rlike(
        f"(?i){'|'.join(_BOILERPLATE_PHRASES)}"
    )
    ends_sentence = line.rlike(rf"[{_SENTENCE_MARKS}][{_CLOSING_MARKS}\s]*+\z")
    is_prose = F.when(
        n_words >= rules.prose_words, line.rlike(f"[{_SENTENCE_MARKS}]")
    ).otherwise(ends_sentence)
    return (
        F.when(n_words == 0, None)
        .when(is_label | exceeds_density(_MENU_SEPARATOR, min_count=2), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~is_prose | exceeds_density("[!?#*$%&]", min_count=4), "punctuation")
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams. The n-grams are sorted only if two of their hashes match."""
    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, ngram_size), " ").alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return (ngram.words == F.get(sorted_ngrams, idx - 1).words) | (
                ngram.words == F.get(sorted_ngrams, idx + 1).words
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        return F.array(acc[0] + F.least(F.lit(ngram_size), start - acc[1]), start)

    duplicate_starts = F.transform(
        F.array(F.sort_array(F.transform(starts, build_ngram))), find_duplicate_starts
    )[0]
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - ngram_size + 1, 0)
        .otherwise(
            F.aggregate(
                duplicate_starts,
                F.array(F.lit(0), F.lit(-ngram_size)),
                accumulate_coverage,
            )[0]
        )
    )
