"""Candidate scoring, result ordering and result explanations."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.functions.aggregates import stable_stddev_pop

# Scores are compared at this precision, so floating-point error never breaks a tie.
SCORE_DECIMALS = 9
RESULT_COLUMNS = ("rank", "score", "movieId", "title", "year")

# The explanation shown under each result.
_EXPLANATION_TEMPLATE = "Matches %s/%s names (actor/crew), %s/%s genres; rating %s (%s votes); %s | hits: actors=%s crew=%s"


@dataclass(frozen=True)
class Weights:
    """Weights of the score components. The defaults define the standard ranking."""

    name_match: float = 0.45
    genre_match: float = 0.35
    rating_z: float = 0.15
    recency: float = 0.05

    def without(self, component: str) -> Weights:
        return replace(self, **{component: 0.0})

    def merit(self) -> Column:
        """Return the query-independent part of the score."""
        return self.rating_z * F.col("rating_z") + self.recency * F.col("recency")

    def score(self) -> Column:
        return total_score(self.name_match, self.genre_match, self.merit())


COMPONENTS = tuple(field.name for field in fields(Weights))
STANDARD_WEIGHTS = Weights()


def name_match() -> Column:
    """Return the fraction of requested names that a candidate matches, or 0 if none were requested."""
    return _safe_divide(F.col("matched_names"), F.col("n_names"))


def genre_match() -> Column:
    """Return the fraction of requested genres that a candidate matches, or 0 if none were requested."""
    return _safe_divide(F.col("matched_genres"), F.col("n_genres"))


def total_score(
    name_weight: Column | float, genre_weight: Column | float, merit: Column
) -> Column:
    return name_weight * name_match() + genre_weight * genre_match() + merit


def scaling_stats(rating_col: str = "vote_average") -> Column:
    """Aggregate the statistics that `scaled_columns` uses to scale rating and year."""
    return F.struct(
        F.avg(rating_col).alias("mean"),
        stable_stddev_pop(rating_col).alias("deviation"),
        F.min("year").alias("first_year"),
        (F.max("year") - F.min("year")).alias("year_span"),
    ).alias("scale")


def scaled_columns(rating_col: str = "vote_average") -> dict[str, Column]:
    """Compute `rating_z` and `recency` from the `scale` column. Each is 0 if its input is null or constant."""
    return {
        "rating_z": _safe_divide(
            F.col(rating_col) - F.col("scale.mean"), F.col("scale.deviation")
        ),
        "recency": _safe_divide(
            F.col("year") - F.col("scale.first_year"), F.col("scale.year_span")
        ),
    }


def with_scaled_columns(
    candidates: DataFrame, rating_col: str = "vote_average"
) -> DataFrame:
    """Add `rating_z` and `recency`, scaled using statistics over all of `candidates`."""
    stats = candidates.agg(scaling_stats(rating_col)).scalar()
    return (
        candidates.withColumn("scale", stats)
        .withColumns(scaled_columns(rating_col))
        .drop("scale")
    )


def tie_breakers() -> list[Column]:
    return [
        F.asc_nulls_last(column)
        for column in ("movieId", "title", "year", "vote_count")
    ]


def result_order() -> list[Column]:
    return [F.round("score", SCORE_DECIMALS).desc(), *tie_breakers()]


def format_results(results: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Format ranked candidates for display, with `passthrough_cols` first."""
    explanation = F.format_string(
        _EXPLANATION_TEMPLATE,
        "matched_names",
        "n_names",
        "matched_genres",
        "n_genres",
        F.round("vote_average", 1),
        "vote_count",
        "year",
        # The actor index also includes crew, so actor hits equal `matched_names` unless counted separately.
        "matched_actors" if "matched_actors" in results.columns else "matched_names",
        "matched_crew",
    )
    return results.select(
        *passthrough_cols, *RESULT_COLUMNS, explanation.alias("explanation")
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
