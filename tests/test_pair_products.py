"""Tests for products of given vector pairs, above and below the single-row size limit."""

import random
from itertools import product

from reelwise.operators.products import MAX_ENTRIES_IN_ONE_ROW, compute_pair_products
from reelwise.operators.seating import LocalityPartitioner
from tests.support import measure_shuffle_bytes, without_broadcasts


def test_pair_products_match_brute_force_across_vector_sizes(spark):
    rng = random.Random(3)
    sizes = (1, 30, MAX_ENTRIES_IN_ONE_ROW, MAX_ENTRIES_IN_ONE_ROW + 1, 700)
    vectors = {
        size: {feature: rng.random() for feature in rng.sample(range(800), size)}
        for size in sizes
    }
    entries = spark.createDataFrame(
        [(size, *entry, size) for size in sizes for entry in vectors[size].items()],
        "id bigint, feature bigint, weight double, size bigint",
    )
    pairs = spark.createDataFrame(
        [(left, left, right, right) for left, right in product(sizes, repeat=2)],
        "id bigint, size bigint, other_id bigint, other_size bigint",
    )
    expected = [
        (left, right, feature, vectors[left][feature] * vectors[right][feature])
        for left, right in product(sizes, repeat=2)
        for feature in vectors[left].keys() & vectors[right].keys()
    ]
    terms = compute_pair_products(pairs, entries).select(
        "id", "other_id", "feature", "product"
    )
    assert sorted(terms.collect()) == sorted(expected)


def test_vectors_are_not_shuffled_per_pair(spark):
    entries = spark.range(2_000).selectExpr(
        "id DIV 50 AS id", "id % 50 AS feature", "1D AS weight", "50L AS size"
    )
    pairs = spark.range(1_600).selectExpr(
        "id DIV 40 AS id", "50L AS size", "id % 40 AS other_id", "50L AS other_size"
    )
    with without_broadcasts(spark):
        total = compute_pair_products(
            pairs, entries, LocalityPartitioner(entries)
        ).selectExpr("sum(product)")
        assert measure_shuffle_bytes(total) < 8 * 50 * 1_600
        assert total.collect() == [(50 * 1_600,)]
