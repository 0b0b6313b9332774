"""Detect credentials, including multi-part ones whose parts look harmless alone, using only Spark expressions.

A *strong* match is always reported. A *weak* match is a username, an endpoint or a possible key.
It is reported only if an interval join finds a complementary match nearby in the same scope:
a secret for an identifier or endpoint, and an identifier or endpoint for a secret.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetrank.llm.frames import (
    null_to_empty,
    pack_columns,
    get_packed_column,
    checkpoint_and_release_shuffles,
    unpack_columns,
)


class Detector(NamedTuple):
    """A rule that finds leftmost non-overlapping matches of `pattern`, then filters them by the `demand` regex."""

    kind: str
    part: str
    pattern: str
    demand: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

STRONG_DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        demand=r"""^[^:=]++[:=]\x20*+["']?+.{6}""",
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "secret", "[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    Detector(
        "weak_assign",
        "secret",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd)?|pwd|secret|key){_ASSIGNMENT_PATTERN}[^\s"',;&]+""",
    ),
    Detector(
        "random",
        "secret",
        "[A-Za-z0-9+/]{32,}={0,2}",
        demand="^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
    ),
    Detector("url_login", "secret", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
    Detector(
        "login",
        "identifier",
        rf"""(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|account|client_?id){_ASSIGNMENT_PATTERN}[^\s"',;&]+""",
    ),
    Detector(
        "endpoint",
        "endpoint",
        rf"""(?i)(?<![a-z])(?:[a-z]{{2,16}}://[^\s"'<>]+|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[^\s"',;&]+)"""
        r"|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?(?!\.?\d)",
    ),
)
# Scopes are delimited by blank lines and config file section headers.
_SCOPE_BREAK = Detector("break", "break", r"\n[\x20\t\r]*+(?:\n|\[[\w\x20.-]++\])")
_DETECTORS = (*STRONG_DETECTORS, *WEAK_DETECTORS, _SCOPE_BREAK)

_FINDINGS_TYPE = (
    "array<struct<start:bigint,end:bigint,kind:string,strong:boolean,linked:boolean>>"
)


def find_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Add a `secrets` column with the findings in `text`, sorted by start offset and then by detector order.

    A finding has `start` and exclusive `end` offsets in code points, its `kind`, whether it is `strong`, and
    whether it is `linked` to a complementary match within `max_distance` code points. Findings of
    different kinds may overlap.

    Null or empty text has no findings, and long texts are not truncated. Findings depend only on the text:
    duplicate rows are preserved, other columns pass through unchanged, and empty input gives empty
    output. An existing `secrets` column is overwritten.
    """
    return unpack_columns(_scan_documents(docs, max_distance), secrets=F.col("secrets"))


def redact_secrets(
    docs: DataFrame, max_distance: int = 200, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each group of overlapping findings in `text` with `placeholder`, preserving rows, columns and nulls."""
    scanned = _scan_documents(docs, max_distance)
    text = get_packed_column(scanned, "text")
    gaps = F.col("gaps")

    def build_redacted_text(characters: Column) -> Column:
        segments = F.transform(
            gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap.start + 1, gap.length), ""
            ),
        )
        tail = F.slice(characters, F.array_max("secrets.end") + 1, F.size(characters))
        return F.concat_ws(placeholder, segments, F.array_join(tail, ""))

    # Slice a character array because, unlike `substring`, its cost does not grow with the offset.
    redacted = F.transform(F.array(F.split(text, "")), build_redacted_text)[0]
    return unpack_columns(
        scanned, text=F.when(gaps.isNotNull(), redacted).otherwise(text)
    )


def _scan_documents(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return packed rows with `secrets` and the `gaps` before them. Only texts that may contain a secret are shuffled."""
    if max_distance < 1:
        raise ValueError("reach must be positive.")
    packed = pack_columns(docs)
    text = null_to_empty(get_packed_column(packed, "text"))
    candidates = checkpoint_and_release_shuffles(
        packed.filter(_may_contain_secret(text)).withColumn(
            "digest", F.unhex(F.sha2(text, 256))
        )
    )
    matches = checkpoint_and_release_shuffles(
        _extract_matches(candidates.select("digest", text.alias("text")).distinct())
    )
    scanned = candidates.join(
        checkpoint_and_release_shuffles(_collect_findings(matches, max_distance)),
        "digest",
        "left",
    )
    all_docs = scanned.unionByName(
        packed.filter(~_may_contain_secret(text)), allowMissingColumns=True
    )
    return all_docs.withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(_FINDINGS_TYPE))
    )


def _may_contain_secret(text: Column) -> Column:
    """Check whether a strong detector or a weak secret detector matches, a precondition for any finding."""
    pattern_by_kind = {detector.kind: detector.pattern for detector in _DETECTORS}

    def matches_any(*kinds: str) -> Column:
        return text.rlike("|".join(f"(?:{pattern_by_kind[kind]})" for kind in kinds))

    has_separator = text.contains(":") | text.contains("=")
    has_long_token = text.rlike("(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20}")
    return has_separator & matches_any(
        "assign", "weak_assign", "url_login"
    ) | has_long_token & matches_any("access", "hex", "random")


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return every match with its offsets and scope. Offsets are cumulative sums of match and gap lengths."""

    def run_detector(rank: int, detector: Detector) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            return F.struct(
                F.lit(rank).alias("rank"),
                F.length(gap).alias("gap"),
                F.length(match).alias("length"),
                match.rlike(detector.demand).alias("passes"),
            )

        matches = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
        return F.zip_with(
            matches, F.split("text", detector.pattern), build_match_struct
        )

    all_matches = F.concat(
        *[run_detector(rank, detector) for rank, detector in enumerate(_DETECTORS)]
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("digest", "rank").orderBy("pos")
    )
    is_break = F.col("part") == _SCOPE_BREAK.part
    return (
        texts.select("digest", F.posexplode(all_matches))
        .select("digest", "pos", "col.*")
        .filter(F.col("length").isNotNull())
        .repartition("digest")
        .withColumns(
            {
                "end": end,
                "part": F.lit([detector.part for detector in _DETECTORS])[
                    F.col("rank")
                ],
            }
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope",
            F.count_if(is_break).over(Window.partitionBy("digest").orderBy("start")),
        )
        .filter(F.col("passes") & ~is_break)
        .select("digest", "scope", "rank", "part", "start", "end")
    )


def _find_linked_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return matches that have a complementary match within `max_distance`, using a binned interval join."""

    def assign_bins(margin: int, is_secret: Column) -> DataFrame:
        bins = F.sequence(
            F.floor((F.col("start") - margin) / max_distance),
            F.floor((F.col("end") + margin) / max_distance),
        )
        return matches.withColumn("is_secret", is_secret).withColumn(
            "bin", F.explode(bins)
        )

    left = assign_bins(max_distance, F.col("part") == "secret").alias("own")
    right = assign_bins(0, F.col("part") != "secret").alias("other")
    key_conditions = [
        F.col(f"own.{key}") == F.col(f"other.{key}")
        for key in ("digest", "scope", "bin", "is_secret")
    ]
    within_distance = (
        F.greatest("own.start", "other.start") - F.least("own.end", "other.end")
        <= max_distance
    )
    return (
        left.join(right, [*key_conditions, within_distance], "left_semi")
        .select("digest", "rank", "start")
        .distinct()
    )


def _collect_findings(matches: DataFrame, max_distance: int) -> DataFrame:
    window = Window.partitionBy("digest").orderBy("start", "rank")
    findings = (
        matches.join(
            _find_linked_matches(matches, max_distance).withColumn(
                "linked", F.lit(True)
            ),
            ["digest", "rank", "start"],
            "left",
        )
        .withColumns(
            {
                "strong": F.col("rank") < len(STRONG_DETECTORS),
                "linked": F.col("linked").isNotNull(),
            }
        )
        .filter(F.col("strong") | F.col("linked"))
        .withColumn(
            "covered",
            F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .groupBy("digest")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("start", "rank", "end", "strong", "linked", "covered")
                )
            ).alias("all")
        )
    )

    def build_finding(match: Column) -> Column:
        kind = F.lit([detector.kind for detector in _DETECTORS])[match.rank]
        return F.struct(match.start, match.end, kind, match.strong, match.linked)

    def get_preceding_gap(match: Column) -> Column:
        start = F.coalesce(match.covered, F.lit(0))
        return F.struct(start.alias("start"), (match.start - start).alias("length"))

    first_per_overlap_group = F.filter(
        "all", lambda match: match.covered.isNull() | (match.start >= match.covered)
    )
    return findings.select(
        "digest",
        F.transform("all", build_finding).cast(_FINDINGS_TYPE).alias("secrets"),
        F.transform(first_per_overlap_group, get_preceding_gap).alias("gaps"),
    )
