"""Tests that a self-join shuffles by join key once and emits each pair exactly once."""

import pytest
from reelwise.operators import tiles
from reelwise.operators.deviations import Tastes
from reelwise.operators.hubs import Hubs
from reelwise.operators.products import MAX_ENTRIES_IN_ONE_TASK, VectorJoin
from reelwise.sources.tables import read_ratings
from tests.support import (
    assert_same_rows,
    count_shuffle_rows,
    create_dataframe,
    without_broadcasts,
)


@pytest.mark.parametrize("tile_rows", [7, 1_024])
def test_self_join_emits_each_pair_once_per_key(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(tiles, "TILE_ROWS", tile_rows)
    rows = [
        (
            vector_id,
            feature,
            vector_id / 100,
            MAX_ENTRIES_IN_ONE_TASK + 1 if vector_id % 9 == 0 else 3,
        )
        for vector_id in range(-5, 35)
        for feature in (None, -1, vector_id % 8)
    ]
    entries = create_dataframe(
        spark, rows, "id bigint, feature bigint, weight double, size bigint"
    )
    expected = [
        (vector_id, other_id, feature, weight, other_weight)
        for vector_id, feature, weight, _ in rows
        for other_id, other_feature, other_weight, _ in rows
        if feature is not None and feature == other_feature
    ]
    with without_broadcasts(spark):
        terms = VectorJoin(entries, entries, Hubs()).per_probe(lambda terms: terms)
        actual = terms.select("id", "other_id", "feature", "weight", "other_weight")
        assert_same_rows(actual, expected)


def test_entries_are_shuffled_only_by_locality_partition_and_feature(spark, clubs_dir):
    vectors = Tastes.fit(read_ratings(spark, clubs_dir)).user_vectors()
    with without_broadcasts(spark):
        total = VectorJoin(vectors, vectors, Hubs()).products().selectExpr("sum(dot)")
        assert count_shuffle_rows(total) < 3 * vectors.count()
