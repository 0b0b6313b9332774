"""Temperature sampling: determine how often, and in which order, each document appears in a training run.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of 1
keeps the natural proportions and 0 weights all sources equally. Each source's documents are hashed
into blocks. Every epoch reads the blocks in a new permutation, and the final epoch is cut off when
the source's token budget is exhausted. Only that cutoff requires sorting; the samples are then
computed independently for each document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetrank.llm.frames import (
    WORD_PATTERN,
    with_columns_evaluated_once,
    null_to_empty,
    pack_columns,
    checkpoint_and_release_shuffles,
    unpack_columns,
)

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target entropy and limits for a source mix.

    Weights are flattened just enough to reach `entropy`, but never so far that a source exceeds
    `max_epochs`. `entropy` is a fraction of the entropy of uniform weights. `budget` is in tokens and
    defaults to the corpus size.
    """

    entropy: float = 0.95
    max_epochs: float = 2.0
    budget: int | None = None
    seed: int = 0


def word_count() -> Column:
    """Count the words in `text`, the default estimate of a document's token count."""
    return F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))


def choose_exponent(
    tokens: np.ndarray, source_counts: np.ndarray, budget: int, target: MixTarget
) -> float:
    """Choose the sampling exponent for a corpus in which `source_counts[i]` sources have `tokens[i]` tokens each."""

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (source_counts @ tokens**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return (
            -source_counts @ (weights * np.log(weights))
            >= target.entropy * np.log(source_counts.sum()) - 1e-12
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            compute_weights(exponent) * budget / tokens
        ).max() <= target.max_epochs + 1e-12

    if not is_within_max_epochs(1.0):
        raise ValueError(
            f"A budget of {budget} tokens needs more than {target.max_epochs} epochs."
        )
    return max(
        _bisect(meets_entropy_target, holds=0.0, wanted=1.0),
        _bisect(is_within_max_epochs, holds=1.0, wanted=0.0),
    )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per sample of `docs`, with the sample's `epoch` and `position` and the source's `weight`.

    `docs` requires `doc_id` and `source`, plus `text` unless `tokens` provides the token count. Sorting
    the result by `position` (0 to 1) interleaves the sources' blocks in proportion to their weights.
    Each source gets its share of the budget, with a shortfall of less than one document.

    Null is treated as its own source. Rows without tokens, such as null or empty texts, are never
    sampled, and long texts are never truncated. Rows with the same source and `doc_id`, including null,
    are sampled together. Empty input produces empty output. Other columns pass through, except that
    existing `epoch`, `position` and `weight` columns are replaced.
    """
    samples = _sample_documents(docs, target, tokens)
    return unpack_columns(
        samples, **{name: F.col(name) for name in ("epoch", "position", "weight")}
    )


def resample_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return the same samples as `mix_sources`, with only the columns of `docs`."""
    return unpack_columns(_sample_documents(docs, target, tokens))


def _bisect(condition: Callable[[float], bool], holds: float, wanted: float) -> float:
    """Find the value closest to `wanted` that satisfies a monotonic condition known to be true at `holds`."""
    if condition(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (holds + wanted) / 2
        holds, wanted = (midpoint, wanted) if condition(midpoint) else (holds, midpoint)
    return holds


def _sample_documents(
    docs: DataFrame, target: MixTarget, tokens: Column | None
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    keys = {
        "source": F.struct("source"),
        "lot": F.xxhash64("doc_id", F.lit(target.seed)),
    }
    has_tokens = F.col("text").rlike(WORD_PATTERN) if tokens is None else tokens > 0
    packed_docs = pack_columns(
        docs.filter(has_tokens),
        **keys,
        tokens=(word_count() if tokens is None else tokens).cast("long"),
    )
    token_counts = checkpoint_and_release_shuffles(packed_docs.drop("row"))
    quotas = checkpoint_and_release_shuffles(_compute_quotas(token_counts, target))
    sampling_plan = checkpoint_and_release_shuffles(
        quotas.join(
            _find_epoch_cutoffs(token_counts, quotas, target.seed), "source", "left"
        )
    )

    samples = packed_docs.drop("tokens").join(sampling_plan, "source")
    samples = samples.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("long"), "full_epochs"))
    )
    samples = with_columns_evaluated_once(
        samples, slot=_epoch_slot(F.col("epoch"), target.seed)
    )
    is_before_cutoff = F.struct("slot", "lot") < F.col("stop")
    slots_used = F.col("full_epochs") * F.col("blocks") + F.col("stop.slot") + 1
    position = (F.col("epoch") * F.col("blocks") + F.col("slot") + 0.5) / slots_used
    return samples.filter(
        (F.col("epoch") < F.col("full_epochs")) | is_before_cutoff
    ).withColumn("position", position)


def _compute_quotas(token_counts: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's `weight`, number of `blocks`, and budget as `full_epochs` plus `spare` tokens."""
    source_totals = checkpoint_and_release_shuffles(
        token_counts.groupBy("source").agg(
            F.sum("tokens").alias("total"), F.count("*").alias("docs")
        )
    )
    # Safe to collect: there are fewer than sqrt(2 * tokens) distinct totals, regardless of the number of sources.
    histogram = np.array(
        sorted(source_totals.groupBy("total").count().collect()) or [(1, 1)], np.int64
    )
    budget = (
        int(histogram.prod(axis=1).sum())
        if target.budget is None or source_totals.isEmpty()
        else target.budget
    )
    tokens, source_counts = histogram.T.astype(float)
    exponent = choose_exponent(tokens, source_counts, budget, target)
    weight = F.pow("total", exponent) / float(source_counts @ tokens**exponent)
    # The tolerance prevents floating-point error from rounding an integer quota down.
    quota = F.floor(weight * budget * (1 + 1e-14))
    # Use about sqrt(docs) blocks to keep both the block count and the block size small.
    n_blocks = F.pow(2, F.ceil(F.log2("docs") / 2)).cast("long")
    return source_totals.select(
        "source",
        weight.alias("weight"),
        n_blocks.alias("blocks"),
        F.call_function("div", quota, F.col("total")).alias("full_epochs"),
        (quota % F.col("total")).alias("spare"),
    )


def _epoch_slot(epoch: Column, seed: int) -> Column:
    """Return the position of a document's block within an epoch.

    The block count is a power of two, so an odd multiplier yields a permutation.
    """
    n_blocks = F.col("blocks")
    multiplier, offset = (
        F.pmod(F.xxhash64("source", epoch, F.lit(seed), F.lit(salt)), n_blocks)
        for salt in (1, 0)
    )
    return F.pmod(multiplier.bitwiseOR(1) * F.pmod("lot", n_blocks) + offset, n_blocks)


def _find_epoch_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Find the `slot` and hash (`lot`) of the first document that exceeds each source's budget in its final epoch."""
    doc_slots = token_counts.join(quotas, "source").withColumn(
        "slot", _epoch_slot(F.col("full_epochs"), seed)
    )

    def find_first_over_budget(
        rows: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        token_totals = rows.groupBy(*partition_cols, "spare", order_col).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("tokens")
        remaining_budgets = token_totals.withColumn(
            "spare", F.col("spare") - preceding_tokens
        )
        return remaining_budgets.filter(
            (F.col("spare") >= 0) & (F.col("spare") < F.col("tokens"))
        ).drop("tokens")

    cutoff_blocks = checkpoint_and_release_shuffles(
        find_first_over_budget(doc_slots, ["source"], "slot")
    )
    cutoff_docs = find_first_over_budget(
        doc_slots.drop("spare").join(cutoff_blocks, ["source", "slot"]),
        ["source", "slot"],
        "lot",
    )
    return cutoff_docs.select("source", F.struct("slot", "lot").alias("stop"))
