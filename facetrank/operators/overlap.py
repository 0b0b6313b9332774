"""Exact set similarity joins: people by shared movies, and movies by shared fans or people.

Sets are represented as distinct (owner, element) rows and are never collected. The joins use the
prefix filter of Chaudhuri, Ganti and Kaushik (2006): under a global element ordering, two sets with
enough overlap must share a prefix element. The most frequent elements, which would pair almost all
owners, are therefore only used to verify candidate pairs generated from rarer elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetrank.operators.skew import join_summary, top_k_per_group
from facetrank.runtime.concurrency import get_parallelism, tasks_for
from facetrank.runtime.scratch import materialize

# Approximate number of an element's owners per salt bucket. Each pair of buckets can be joined in its own task.
_ROWS_PER_SALT = 256
# An element is deferred if it would generate at least 1 / _DOMINANT_SHARE of its owner's join rows.
_DOMINANT_SHARE = 4
# Number of hash buckets used to break ties between equally frequent elements, to keep prefixes short.
_RARITY_STEPS = 16
# Caps an owner's list of frequent elements. Any beyond the cap generate pairs like ordinary elements.
_MOST_CROWDED = 4096


def overlap_self_join(
    rows: DataFrame,
    owner_col: str,
    element_col: str,
    minimum: int,
    crowd: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Return owner pairs `a` < `b` sharing at least `minimum` elements, with `shared` and Jaccard `similarity`.

    Each owner may defer up to `minimum` - 1 of its most frequent elements to verification, since a
    qualifying pair shares at least one more. An element is deferred only if it has more than `crowd`
    owners and accounts for a large share of the owner's join rows.
    """
    elements = materialize(
        rows.select(
            F.col(owner_col).alias("owner"), F.col(element_col).alias("element")
        )
    )
    set_sizes = (
        elements.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= minimum)
    )
    eligible = join_summary(elements, set_sizes, "owner")
    elements = materialize(
        _with_element_frequency(eligible).filter(F.col("holders") > 1)
    )

    frequent = elements.filter(F.col("holders") > crowd)
    deferred = materialize(_select_deferred_elements(elements, frequent, minimum - 1))
    prefixes = (
        elements.join(deferred, "owner", "left")
        .filter(F.isnull("start") | (F.struct("holders", "element") < F.col("start")))
        .select(
            "owner",
            "size",
            "element",
            "holders",
            F.coalesce(F.array_size("elements"), F.lit(0)).alias("unseen"),
        )
    )

    pair_cols = ["a", "b", "size_a", "size_b"]
    candidates = materialize(
        _salted_join(prefixes, prefixes, F.col("a.owner") < F.col("b.owner"))
        .groupBy(*_pair_columns())
        .agg(
            F.count("*").alias("shared"),
            F.max(F.greatest("a.unseen", "b.unseen")).alias("unseen"),
        )
        .filter(F.col("shared") + F.col("unseen") >= minimum)
    )
    deferred_matches = _find_shared_deferred_elements(
        candidates.filter(F.col("unseen") > 0), deferred, frequent
    )
    overlaps = (
        candidates.select(*pair_cols, "shared")
        .unionByName(deferred_matches.select(*pair_cols, F.lit(1).alias("shared")))
        .groupBy(*pair_cols)
        .agg(F.sum("shared").alias("shared"))
    )
    return overlaps.filter(F.col("shared") >= minimum).select(
        "a", "b", "shared", _jaccard().alias("similarity")
    )


def find_top_k_similar(
    rows: DataFrame,
    owner_col: str,
    element_col: str,
    k: int,
    minimum: int,
    crowd: int = _ROWS_PER_SALT,
) -> DataFrame:
    """For each owner `a`, return the `k` most similar owners `b` that share at least `minimum` elements.

    Ties are broken by the smaller `b`. Frequent elements (more than `crowd` owners) are not expanded into pairs.
    Pairs come from the other elements, and `generate_candidate_pairs` adds the few that can reach the
    top `k` on frequent elements alone.
    """
    candidates = generate_candidate_pairs(
        rows.select(
            F.col(owner_col).alias("owner"), F.col(element_col).alias("element")
        ),
        k,
        minimum,
        crowd,
    )
    similarity_order = [F.desc("similarity"), F.asc("b")]
    # A pair has at most two rows, so an owner's top 2k rows include the exact scores of its k nearest neighbors.
    top_candidates = top_k_per_group(
        candidates.withColumn("similarity", _jaccard()), ["a"], similarity_order, 2 * k
    )
    scored = top_candidates.groupBy("a", "b").agg(
        F.max("shared").alias("shared"), F.max("similarity").alias("similarity")
    )
    return top_k_per_group(scored, ["a"], similarity_order, k).select(
        "a", "rank", "b", "shared", "similarity"
    )


def generate_candidate_pairs(
    elements: DataFrame, k: int, minimum: int, crowd: int = _ROWS_PER_SALT
) -> DataFrame:
    """Generate ordered candidate pairs that include each owner's `k` nearest neighbors.

    If a pair has multiple rows, the highest `shared` is its exact overlap.

    Owners with the same frequent elements form an equivalence class. Among neighbors that share the same number
    of frequent elements with an owner and nothing else, the smallest sets are the most similar. A class therefore
    needs only the first `k` + 1 neighbors per overlap count, one of which may be the owner itself.
    """
    elements = materialize(elements)
    set_sizes = materialize(
        elements.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= minimum)
    )
    elements = materialize(
        _with_element_frequency(elements.join(set_sizes, "owner")).filter(
            F.col("holders") > 1
        )
    )
    frequent = (
        elements.filter(F.col("holders") > crowd)
        .select("element", "holders")
        .distinct()
    )
    frequent = materialize(
        frequent.orderBy(F.desc("holders"), "element")
        .limit(_MOST_CROWDED)
        .drop("holders")
    )
    sorted_elements = F.sort_array(F.collect_list("element")).alias("crowded")
    frequent_by_owner = materialize(
        elements.join(frequent, "element").groupBy("owner", "size").agg(sorted_elements)
    )

    def count_total_overlap(crowded: Column | str) -> Column:
        return F.col("count") + F.zeroifnull(F.array_size(crowded))

    both_directions = F.stack(
        F.lit(2), "a", "b", "size_a", "size_b", "b", "a", "size_b", "size_a"
    )
    pairs = (
        _count_cooccurrences(elements.join(frequent, "element", "left_anti"))
        .join(
            frequent_by_owner.select("owner", "crowded").toDF("a", "crowded_a"),
            "a",
            "left",
        )
        # Most pairs cannot reach the minimum regardless of `b`'s elements, so prune them before the next shuffle.
        .filter(count_total_overlap("crowded_a") >= minimum)
        .join(
            frequent_by_owner.select("owner", "crowded").toDF("b", "crowded_b"),
            "b",
            "left",
        )
        .withColumn(
            "shared", count_total_overlap(F.array_intersect("crowded_a", "crowded_b"))
        )
        .filter(F.col("shared") >= minimum)
        .join(set_sizes.toDF("b", "size_b"), "b")
        .select(both_directions.alias("a", "b", "size_a", "size_b"), "shared")
    )
    frequent_by_owner = frequent_by_owner.filter(F.size("crowded") >= minimum)
    return (
        pairs
        if frequent_by_owner.isEmpty()
        else pairs.unionByName(
            _pair_by_frequent_elements(frequent_by_owner, k, minimum)
        )
    )


def jaccard_self_join(
    rows: DataFrame,
    owner_col: str,
    element_col: str,
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Return owner pairs `a` < `b` with at least `min_size` elements each and Jaccard `similarity` >= `threshold`.

    The smaller set of a pair uses a shorter prefix than the larger (Xiao et al., 2008).
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {threshold}."
        )
    elements = materialize(
        rows.select(
            F.col(owner_col).alias("owner"), F.col(element_col).alias("element")
        )
    )
    # Prefixes end at a rarity bucket, not at an element, so bounds come from counts and large sets are never sorted.
    rarity = F.col("holders") * _RARITY_STEPS + F.pmod(
        F.xxhash64("element"), _RARITY_STEPS
    )
    bucketed = materialize(
        _with_element_frequency(elements).withColumn("rarity", rarity)
    )

    prefixes = materialize(
        join_summary(
            bucketed.filter(F.col("holders") > 1),
            _compute_prefix_bounds(bucketed, threshold, min_size),
            "owner",
        )
        .filter(F.col("rarity") <= F.col("long_end"))
        .select(
            "owner",
            "size",
            "element",
            (F.col("rarity") <= F.col("short_end")).alias("is_short"),
        )
    )
    prefix_counts = prefixes.groupBy("element").agg(
        F.count_if("is_short").alias("in_short"), F.count("*").alias("in_long")
    )
    prefixes = join_summary(
        prefixes,
        prefix_counts.filter((F.col("in_short") > 0) & (F.col("in_long") > 1)),
        "element",
    )

    a_is_smaller = F.struct("a.size", "a.owner") < F.struct("b.size", "b.owner")
    size_filter = a_is_smaller & (F.col("a.size") / F.col("b.size") >= threshold)
    candidates = (
        _salted_join(
            prefixes.filter("is_short"), prefixes, size_filter, "in_short", "in_long"
        )
        .select(*_pair_columns())
        .distinct()
    )
    return (
        candidates.join(elements.withColumnRenamed("owner", "a"), "a")
        .join(elements.withColumnRenamed("owner", "b"), ["b", "element"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(_jaccard() >= threshold)
        .select(
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
            "shared",
            _jaccard().alias("similarity"),
        )
    )


def _pair_by_frequent_elements(members: DataFrame, k: int, minimum: int) -> DataFrame:
    classes = materialize(members.groupBy("crowded").agg(F.min("owner").alias("class")))
    members = materialize(
        members.join(classes, "crowded").select("class", "owner", "size")
    )
    class_pairs = overlap_self_join(
        classes.withColumn("element", F.explode("crowded")), "class", "element", minimum
    )
    class_pairs = class_pairs.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("class", "other"), "shared"
    ).union(classes.select("class", "class", F.size("crowded")))
    size_order = [F.asc("size_b"), F.asc("b")]
    smallest_sets = top_k_per_group(
        members.toDF("other", "b", "size_b"), ["other"], size_order, k + 1
    ).drop("rank")
    neighbors = top_k_per_group(
        join_summary(class_pairs, smallest_sets, "other"),
        ["class", "shared"],
        size_order,
        k + 1,
    )
    pairs = join_summary(members.toDF("class", "a", "size_a"), neighbors, "class")
    return pairs.filter(F.col("a") != F.col("b")).select(
        "a", "b", "size_a", "size_b", "shared"
    )


def _select_deferred_elements(
    elements: DataFrame, crowded: DataFrame, max_deferred: int
) -> DataFrame:
    """Return the deferred `elements` of each owner that has any, and their `start` in the global element ordering."""
    return (
        top_k_per_group(
            crowded, ["owner"], [F.desc("holders"), F.desc("element")], max_deferred
        )
        .join(
            elements.groupBy("owner").agg(F.sum("holders").alias("meetings")), "owner"
        )
        .filter(F.col("holders") * _DOMINANT_SHARE >= F.col("meetings"))
        .groupBy("owner")
        .agg(
            F.min(F.struct("holders", "element")).alias("start"),
            F.collect_list("element").alias("elements"),
        )
    )


def _compute_prefix_bounds(
    bucketed: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Compute each owner's set `size` and the rarity buckets at which its long and short prefixes end."""
    owner_window = Window.partitionBy("owner")

    def find_prefix_end(min_overlap_ratio: float) -> Column:
        max_unmatched = F.col("size") - F.ceil(min_overlap_ratio * F.col("size") - 1e-9)
        return F.max(F.when(F.col("before") <= max_unmatched, F.col("rarity")))

    return (
        bucketed.groupBy("owner", "rarity")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(owner_window.orderBy("rarity")) - F.col("count"),
        )
        .withColumn("size", F.sum("count").over(owner_window))
        .filter(F.col("size") >= min_size)
        .groupBy("owner", "size")
        .agg(
            find_prefix_end(threshold).alias("long_end"),
            find_prefix_end(2 * threshold / (1 + threshold)).alias("short_end"),
        )
    )


def _with_element_frequency(elements: DataFrame) -> DataFrame:
    return join_summary(
        elements,
        elements.groupBy("element").agg(F.count("*").alias("holders")),
        "element",
    )


def _count_cooccurrences(elements: DataFrame) -> DataFrame:
    """Return each owner `a`, its `size_a`, and the `count` of elements shared with each owner `b` that sorts after it.

    Few pairs co-occur twice, so map-side aggregation saves little. Instead, each (element, owner) row is shuffled
    with a list of the subsequent owners, which is exploded in the task that counts the pairs. Owners are sorted by
    set size, so one that has nearly every element sorts last and receives almost no shuffle data.
    """
    spark = elements.sparkSession
    row_count, ordered_pair_count = elements.agg(
        F.count("*"), F.zeroifnull(F.sum(F.col("holders") - 1))
    ).first()
    # Both stages output far more than they read, so their partitions must not be coalesced by input size.
    listing_tasks, counting_tasks = (
        max(get_parallelism(spark), tasks_for(spark, n))
        for n in (row_count, ordered_pair_count // 2)
    )
    buckets = (
        elements.withColumn("tile", _owner_salt("holders"))
        .repartition(listing_tasks, "element", "tile")
        .groupBy("element", "tile", "holders")
        .agg(F.sort_array(F.collect_list(F.struct("size", "owner"))).alias("owners"))
    )
    same_bucket = buckets.select(
        F.posexplode("owners").alias("place", "own"), F.col("owners.owner").alias("ids")
    )
    same_bucket = same_bucket.select(
        "own", F.slice("ids", F.col("place") + 2, F.size("ids")).alias("later")
    )

    # For elements with multiple salt buckets, self-join the buckets by treating each one as an owner.
    multi_bucket = buckets.filter(F.col("holders") > _ROWS_PER_SALT).withColumnRenamed(
        "tile", "owner"
    )
    cross_bucket = _salted_join(
        multi_bucket, multi_bucket, F.col("a.owner") != F.col("b.owner")
    )
    cross_bucket = cross_bucket.select(F.explode("a.owners").alias("own"), "b.owners")
    cross_bucket = cross_bucket.select(
        "own",
        F.filter("owners", lambda other: other > F.col("own"))["owner"].alias("later"),
    )
    return (
        same_bucket.unionByName(cross_bucket)
        .select(
            F.col("own.owner").alias("a"), F.col("own.size").alias("size_a"), "later"
        )
        .repartition(counting_tasks, "a")
        .select("a", "size_a", F.explode("later").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .groupBy("a", "size_a", "b")
        .count()
    )


def _owner_salt(rows: str) -> Column:
    return F.pmod(F.xxhash64("owner"), F.ceil(F.col(rows) / _ROWS_PER_SALT))


def _salted_join(
    a: DataFrame,
    b: DataFrame,
    condition: Column,
    a_count_col: str = "holders",
    b_count_col: str = "holders",
) -> DataFrame:
    """Join the inputs, aliased `a` and `b`, on element, salted by its row counts in `a_count_col` and `b_count_col`."""

    def explode_salts(rows: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(rows) / _ROWS_PER_SALT) - 1))

    join_keys = ["element", "tile_a", "tile_b"]
    # The join's output far exceeds its input, so its partitions must not be coalesced by input size.
    num_partitions = get_parallelism(a.sparkSession)
    a = a.select(
        "*",
        _owner_salt(a_count_col).alias("tile_a"),
        explode_salts(b_count_col).alias("tile_b"),
    ).repartition(num_partitions, *join_keys)
    b = b.select(
        "*",
        explode_salts(a_count_col).alias("tile_a"),
        _owner_salt(b_count_col).alias("tile_b"),
    ).repartition(num_partitions, *join_keys)
    return a.alias("a").hint("merge").join(b.alias("b"), join_keys).filter(condition)


def _find_shared_deferred_elements(
    pairs: DataFrame, deferred: DataFrame, crowded: DataFrame
) -> DataFrame:
    """Return one row per pair and shared element that the prefix join did not count.

    All such elements were deferred by whichever of the two owners has the earlier `start`.
    """
    for side in ("a", "b"):
        side_deferred = deferred.select(
            F.col("owner").alias(side),
            F.struct("start", "elements").alias(f"aside_{side}"),
        )
        pairs = pairs.join(side_deferred, side, "left")
    earlier_deferred = F.least("aside_a", "aside_b")
    other_owner = F.when(
        earlier_deferred.eqNullSafe(F.col("aside_a")), F.col("b")
    ).otherwise(F.col("a"))
    probes = pairs.select(
        "*",
        other_owner.alias("owner"),
        F.explode(earlier_deferred["elements"]).alias("element"),
    )
    return probes.drop("aside_a", "aside_b").join(
        crowded, ["owner", "element"], "left_semi"
    )


def _pair_columns() -> list[Column]:
    return [
        F.col("a.owner").alias("a"),
        F.col("b.owner").alias("b"),
        F.col("a.size").alias("size_a"),
        F.col("b.size").alias("size_b"),
    ]


def _jaccard() -> Column:
    return F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
