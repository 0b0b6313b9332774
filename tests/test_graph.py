"""Compare graph jobs with brute-force results, covering hubs, chains, disconnected components and overlapping person and movie IDs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from facetrank.graph import components, distance
from facetrank.graph.communities import detect_communities
from facetrank.graph.prominence import compute_prominence
from facetrank.operators import overlap
from facetrank.plans import networks
from facetrank.sources.literals import literal_table
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    max_partition_rows,
    collect_sorted_rows,
    settings,
    shuffled_bytes,
)


def create_edges_df(spark, edges):
    return literal_table(spark, sorted(edges), "personId bigint, movieId bigint")


def generate_random_edges(chain: int) -> set[tuple[int, int]]:
    rng = random.Random(4)
    return {
        *[(rng.randrange(60), rng.randrange(40)) for _ in range(70)],
        *[(0, movie) for movie in range(0, 40, 3)],
        *[
            (100 + index + offset, 100 + index)
            for index in range(chain)
            for offset in (0, 1)
        ],
        (-(2**63), 2**63 - 1),
    }


def compute_shortest_distances(edges, sources) -> dict[int, int]:
    distances, frontier = {}, set(sources)
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        movies = {movie for person, movie in edges if person in frontier}
        frontier = {
            person for person, movie in edges if movie in movies
        } - distances.keys()
    return distances


def compute_pairwise_similarities(edges) -> list[tuple]:
    sets = defaultdict(set)
    for set_id, element in edges:
        sets[set_id].add(element)
    return [
        (
            a,
            b,
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
            min(len(sets[a]), len(sets[b])),
        )
        for a, b in combinations(sorted(sets), 2)
    ]


@pytest.fixture(scope="module")
def crowded() -> set[tuple[int, int]]:
    """Return (set ID, element) pairs for small sets, with element frequencies skewed from nearly all sets to one."""
    rng = random.Random(6)
    weights = [1 / (rank + 1) ** 1.2 for rank in range(80)]
    return {
        (set_id, element)
        for set_id in range(600)
        for element in rng.choices(range(80), weights, k=rng.randrange(11))
    }


@pytest.mark.parametrize(("minimum", "crowd"), [(3, 256), (3, 0), (2, 20), (5, 20)])
def test_overlap_self_join_matches_brute_force(spark, crowded, minimum, crowd):
    pairs_df = overlap.overlap_self_join(
        create_edges_df(spark, crowded), "personId", "movieId", minimum, crowd
    )
    assert_same_rows(
        pairs_df,
        [
            pair[:4]
            for pair in compute_pairwise_similarities(crowded)
            if pair[2] >= minimum
        ],
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.6, 3), (0.35, 2), (1.0, 1)])
def test_jaccard_self_join_matches_brute_force(spark, crowded, threshold, min_size):
    pairs_df = overlap.jaccard_self_join(
        create_edges_df(spark, crowded), "personId", "movieId", threshold, min_size
    )
    assert_same_rows(
        pairs_df,
        [
            pair[:4]
            for pair in compute_pairwise_similarities(crowded)
            if pair[3] >= threshold and pair[4] >= min_size
        ],
    )


def test_hot_elements_do_not_cause_pair_explosion(spark):
    # A Cartesian product of all 200,000 sets would be too slow to finish.
    df = spark.range(200_000).selectExpr(
        "id AS owner", "explode(array(-1, -2, id DIV 2)) AS element"
    )
    assert overlap.overlap_self_join(df, "owner", "element", 3).count() == 100_000
    assert overlap.jaccard_self_join(df, "owner", "element", 0.6).count() == 100_000


@pytest.mark.parametrize(
    ("crowd", "most_crowded"), [(256, 4096), (20, 4096), (0, 5), (256, 0)]
)
def test_top_k_similar_matches_brute_force(
    spark, crowded, monkeypatch, crowd, most_crowded
):
    monkeypatch.setattr(overlap, "_MOST_CROWDED", most_crowded)
    neighbours = defaultdict(list)
    for a, b, shared, similarity, _ in compute_pairwise_similarities(crowded):
        if shared >= 3:
            neighbours[a].append((-similarity, b, shared))
            neighbours[b].append((-similarity, a, shared))
    top_k = [
        (a, *entry)
        for a, candidates in neighbours.items()
        for entry in enumerate(sorted(candidates)[:4], 1)
    ]
    actual_df = overlap.find_top_k_similar(
        create_edges_df(spark, crowded),
        "personId",
        "movieId",
        k=4,
        minimum=3,
        crowd=crowd,
    )
    assert_same_rows(
        actual_df,
        [
            (a, rank, b, shared, -similarity)
            for a, rank, (similarity, b, shared) in top_k
        ],
    )


def test_top_k_similar_handles_null_keys_and_duplicate_rows(spark):
    rows = [
        (set_id, element) for set_id in (1, 2, None) for element in (7, 8, 9, None)
    ] + [(3, 7), (3, 7), (3, 8)]
    df = literal_table(spark, rows, "owner bigint, element bigint")
    expected = [
        (1, 1, 3, 3, 0.75),
        (1, 2, 2, 3, 0.6),
        (2, 1, 3, 3, 0.75),
        (2, 2, 1, 3, 0.6),
    ]
    expected += [(3, 1, 1, 3, 0.75), (3, 2, 2, 3, 0.75)]
    assert_same_rows(
        overlap.find_top_k_similar(df, "owner", "element", k=5, minimum=1), expected
    )
    assert overlap.find_top_k_similar(
        df.limit(0), "owner", "element", k=5, minimum=1
    ).isEmpty()


def test_pairs_are_counted_without_being_shuffled(spark):
    num_users = 200
    likes_per_user = 100
    rng = random.Random(3)
    likes_df = create_edges_df(
        spark,
        {
            (movie, user)
            for user in range(num_users)
            for movie in rng.sample(range(4000), likes_per_user)
        },
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_size = shuffled_bytes(
            overlap.find_top_k_similar(likes_df, "personId", "movieId", k=10, minimum=3)
        )
    # The shuffle must be smaller than two 8-byte IDs per pair.
    assert shuffle_size < 16 * num_users * likes_per_user * (likes_per_user - 1) / 2


def test_hot_movie_cooccurrences_are_balanced_across_partitions(spark):
    likes_df = spark.range(4000).selectExpr(
        "id AS element", "explode(array(-1, id)) AS owner"
    )
    counts_df = overlap._count_cooccurrences(
        likes_df.selectExpr("*", "if(owner < 0, 4000, 1) AS size", "2 AS holders")
    )
    assert counts_df.count() == 4000
    assert (
        max_partition_rows(counts_df)
        <= 1.5 * 4000 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("movies", [1000, 4000])
def test_candidate_pairs_scale_linearly_when_users_like_every_movie(spark, movies):
    likes_df = spark.range(movies).selectExpr(
        "id AS owner", "explode(array(1, 2, 3)) AS element"
    )
    assert (
        overlap.generate_candidate_pairs(likes_df, k=10, minimum=3).count()
        <= 11 * movies
    )


def test_connected_components_handle_long_chains(spark):
    edges, expected = generate_random_edges(chain=150), {}
    for person, _ in edges:
        if person not in expected:
            component = compute_shortest_distances(edges, [person])
            expected |= dict.fromkeys(component, (min(component), len(component)))
    actual_df = components.find_collaboration_components(create_edges_df(spark, edges))
    assert_same_rows(
        actual_df, [(person, *component) for person, component in expected.items()]
    )


@pytest.mark.parametrize("chain", [18, 2000])
def test_multi_source_shortest_distances(spark, chain):
    edges = generate_random_edges(chain)
    sources = [0, 100, 900]
    actual_df = distance.compute_collaboration_distance(
        create_edges_df(spark, edges),
        literal_table(spark, zip(sources), "personId bigint"),
    )
    expected = compute_shortest_distances(edges, sources)
    assert_same_rows(actual_df, {(person, expected.get(person)) for person, _ in edges})


def test_prominence_matches_exact_pagerank_within_tolerance(spark):
    edges = generate_random_edges(chain=25)
    nodes = sorted(
        {
            node
            for person, movie in edges
            for node in (("person", person), ("movie", movie))
        }
    )
    adjacency = np.zeros((len(nodes), len(nodes)))
    for person, movie in edges:
        adjacency[nodes.index(("person", person)), nodes.index(("movie", movie))] = 1
    adjacency += adjacency.T
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    actual = {
        (node_type, node): score
        for node_type, node, score in compute_prominence(
            create_edges_df(spark, edges)
        ).collect()
    }
    assert actual == pytest.approx(dict(zip(nodes, expected)), rel=0.008)


def test_community_detection_recovers_planted_clusters(spark):
    edges = {
        (10 * cluster + a, 10 * cluster + b)
        for cluster in range(5)
        for a in range(4)
        for b in range(4)
    }
    clusters_by_community = defaultdict(set)
    for _, node, community in detect_communities(
        create_edges_df(spark, edges | {(1, 10), (11, 20)})
    ).collect():
        clusters_by_community[community].add(node // 10)
    assert sorted(map(sorted, clusters_by_community.values())) == [
        [cluster] for cluster in range(5)
    ]


def test_sample_data_communities_have_high_modularity(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    labels = {
        row[:2]: row[2]
        for row in networks.collaboration_communities(spark, data_dir).collect()
    }
    edges = [
        (labels["person", a], labels["movie", b])
        for a, b in collect_sorted_rows(run_sql_definition(data_dir, "appearances"))
    ]
    degree_sums = Counter(community for edge in edges for community in edge)
    internal_edge_fraction = sum(a == b for a, b in edges) / len(edges)
    assert (
        internal_edge_fraction
        - sum((degree / (2 * len(edges))) ** 2 for degree in degree_sums.values())
        >= 0.55
    )
