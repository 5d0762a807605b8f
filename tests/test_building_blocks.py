"""Tests for the core join, ranking and search operators against brute-force results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.operators import joins, shortlists
from reelwise.operators.evaluation import fit_least_squares_blend
from reelwise.operators.graph import find_connected_components
from reelwise.operators.hubs import MAX_HUBS, Hubs
from reelwise.operators.nearest import TopKQuery, nearest
from reelwise.operators.products import VectorJoin
from reelwise.operators.ranking import rank_all, top_n
from reelwise.operators.tiles import tiled_join
from reelwise.operators.workload import compute_similarity_sizes
from tests.support import (
    as_if_huge,
    assert_same_rows,
    create_dataframe,
)

ENTRIES_SCHEMA = "id bigint, feature bigint, weight double, size bigint"


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_vectors_with_hubs(n_hubs: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature mask and weights of 300 unit or zero vectors with frequent ties."""
    rng = np.random.default_rng(n_hubs)
    mask = rng.random((300, 80)) < np.where(np.arange(80) < n_hubs, 0.8, 0.03)
    weights = rng.choice([-2.0, -1.0, 0.0, 1.0, 1.0, 3.0], mask.shape) * mask
    weights[5:, 0] = abs(weights[5:, 0])
    norms = np.linalg.norm(weights, axis=1, keepdims=True)
    return mask, weights / np.where(norms > 0, norms, 1)


def create_entries_df(spark, mask: np.ndarray, weights: np.ndarray):
    rows = [
        (int(row), int(column), float(weights[row, column]), int(mask[row].sum()))
        for row, column in np.argwhere(mask)
    ]
    return create_dataframe(spark, rows, ENTRIES_SCHEMA)


@pytest.mark.parametrize(
    ("n_hubs", "wanted"),
    [
        (1, TopKQuery(12)),
        (4, TopKQuery(3)),
        (4, TopKQuery(5, min_common=3, positive_only=True)),
        (40, TopKQuery(3)),
    ],
)
def test_top_k_search_with_hubs_matches_brute_force(spark, n_hubs, wanted):
    n_vectors = 300 if n_hubs <= MAX_HUBS else 60
    mask, weights = (matrix[:n_vectors] for matrix in make_vectors_with_hubs(n_hubs))
    sims = (weights @ weights.T).round(10)
    n_common = mask.astype(int) @ mask.T
    expected = []
    for row in range(len(sims)):
        eligible = (n_common[row] >= wanted.min_common) & (sims[row] >= wanted.min_sim)
        candidates = [
            other_id
            for other_id in np.flatnonzero(eligible).tolist()
            if other_id != row
        ]
        top_k = sorted(candidates, key=lambda other_id: -sims[row, other_id])[
            : wanted.k
        ]
        for rank, other_id in enumerate(top_k, 1):
            expected.append((row, rank, other_id, float(sims[row, other_id])))

    entries = create_entries_df(spark, mask, weights)
    with as_if_huge(spark):
        assert len(Hubs.find(entries, entries)) == min(n_hubs, MAX_HUBS)
        actual = nearest(entries, entries, wanted).select(
            "id", "rank", "other_id", "sim"
        )
        assert_same_rows(actual, expected)


def test_vector_join_avoids_pair_explosion_on_hub_feature(spark):
    entries = spark.range(50_000).selectExpr(
        "id", "explode(array(-1, id DIV 2)) AS feature", "0.5D AS weight", "2L AS size"
    )
    pairs = VectorJoin(entries, entries).products("id < other_id")
    assert_same_rows(pairs.groupBy("dot", "n_common").count(), [(0.5, 2, 25_000)])


def test_short_probe_with_high_fan_out_is_spread_across_partitions(spark):
    index = spark.range(600).selectExpr(
        "id", "id % 2 AS feature", "1D AS weight", "1L AS size"
    )
    with as_if_huge(spark):
        terms = VectorJoin(index.filter("id = 0"), index, Hubs()).per_probe(
            lambda df: df
        )
        assert terms.count() == 300 and largest_partition_share(terms) < 0.6


def test_top_k_search_avoids_pair_explosion_on_identical_vectors(spark):
    entries = spark.range(20_000).selectExpr(
        "id",
        "explode(array(1L, 2L, 3L, 4L)) AS feature",
        "0.5D AS weight",
        "4L AS size",
    )
    neighbour_counts = (
        nearest(entries, entries, TopKQuery(2)).groupBy("other_id", "sim").count()
    )
    assert_same_rows(
        neighbour_counts, [(0, 1.0, 19_999), (1, 1.0, 19_999), (2, 1.0, 2)]
    )


def test_nonzero_bytes_excludes_only_hub_products_that_round_to_zero(spark):
    weights = np.array([0.9, -0.5, 0.0, 1e-17, 1e-9, -0.02, 1e-5, 3e-6] * 6)[:, None]
    entries = create_entries_df(spark, np.ones_like(weights, bool), weights)
    with as_if_huge(spark):
        sizes = compute_similarity_sizes(entries).first()
    assert sizes.nonzero_bytes == 8 * np.count_nonzero(
        np.triu(weights @ weights.T).round(10)
    )


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    left = spark.range(200).selectExpr("IF(id < 190, 0, id) AS key", "id AS a")
    right = spark.range(195).selectExpr("IF(id < 150, 0, id) AS key", "id AS b")
    with as_if_huge(spark):
        joined = tiled_join(left, right, "key")
        assert_same_rows(joined, left.join(right, "key"))
        assert largest_partition_share(joined) < 0.45


def test_lookup_join_salts_hot_key(spark):
    facts = spark.range(3_000).selectExpr(
        "int(IF(id < 2900, 0, nullif(id, 2999))) AS key", "id"
    )
    lookup = spark.range(2_950).selectExpr("id AS key", "-id AS value")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        with as_if_huge(spark):
            joined = joins.join_lookups(facts, key=lookup)
            assert_same_rows(joined, facts.join(lookup, "key", "left"))
            assert largest_partition_share(joined) < 0.7
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_hash_join_falls_back_to_sort_merge_for_large_tables(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "STORED_BYTES_PER_HASH_TABLE", 1)
    joined = joins.hash_join(spark.range(0, 100, 2), spark.range(0, 10_000, 25), ["id"])
    joined.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert_same_rows(joined, [(0,), (50,)])


def test_ranks_and_running_sums_continue_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id < 450 AS side", "id")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        ranked = rank_all(df, ["side"], [F.desc("id")], total=F.col("id")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    expected = [
        (side, value, rank, total)
        for side, values in ((True, range(449, -1, -1)), (False, range(499, 449, -1)))
        for rank, (value, total) in enumerate(zip(values, accumulate(values)), 1)
    ]
    assert_same_rows(ranked, expected)


def test_top_n_above_group_limit_threshold(spark):
    actual = top_n(
        spark.range(5_000).selectExpr("0L AS side", "id"), ["side"], ["id"], 1_200
    )
    assert_same_rows(actual, [(0, value, value + 1) for value in range(1_200)])


def test_recommends_next_best_movies_when_top_movies_are_excluded(spark):
    bounds = spark.range(700).selectExpr(
        "id % 1 AS band", "id AS movie_id", "-id AS low", "-id AS high"
    )
    n_seen = (0, 3, 4, 100, 600, 698, 700)
    users = create_dataframe(
        spark, [(user, 0) for user in n_seen], "user_id bigint, band bigint"
    )
    seen_pairs = [(user, movie) for user in n_seen for movie in range(user)]
    excluded = create_dataframe(spark, seen_pairs, "user_id bigint, movie_id bigint")
    recommendations = shortlists.get_top_n_from_catalogue(
        users, bounds, excluded, -F.col("movie_id"), 5
    )
    expected = [
        (user, movie) for user in n_seen for movie in range(user, min(user + 5, 700))
    ]
    assert_same_rows(recommendations.select("user_id", "movie_id"), expected)


def test_connected_components_labels_long_chains_with_min_id(spark):
    nodes = random.Random(3).sample(range(-500, 500), 300)
    chains = nodes[:250], nodes[250:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots = find_connected_components(
        create_dataframe(spark, edges, "high bigint, low bigint")
    )
    assert_same_rows(
        roots, [(node, min(c)) for c in chains for node in c if node != min(c)]
    )


def test_blend_weights_are_null_for_collinear_predictions(spark):
    rows = [(1.0, 2.0, 1.0), (1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (2.0, 4.0, 5.0)]
    predictions = create_dataframe(spark, rows, "a double, b double, rating double")
    blend = fit_least_squares_blend(predictions, "a", "b")
    assert_same_rows(blend, [(4, None, None, None, 1.0)])
