"""Tests for shuffle volume and materialization in the similarity jobs."""

from pyspark.sql import functions as F

from reelwise.models.neighbours import NeighbourModel
from reelwise.operators import seating, votes
from reelwise.operators.deviations import Tastes
from reelwise.operators.hubs import Hubs
from reelwise.operators.products import VectorJoin
from reelwise.operators.seating import BENCH, LocalityPartitioner
from reelwise.sources.tables import read_fold, read_ratings
from tests.support import (
    assert_same_rows,
    list_scratch_folders,
    measure_shuffle_bytes,
    without_broadcasts,
)


def test_movie_rater_lists_are_not_shuffled_per_rater(spark, clubs_dir):
    vectors = Tastes.fit(read_ratings(spark, clubs_dir)).user_vectors()
    with without_broadcasts(spark):
        n_terms = (
            VectorJoin(vectors, vectors, Hubs()).products().select(F.sum("n_common"))
        )
        assert measure_shuffle_bytes(n_terms) < 8 * n_terms.collect()[0][0]


def test_predict_without_materializing_neighbours_matches_stored_model(
    spark, clubs_dir, monkeypatch
):
    train, test = read_fold(spark, clubs_dir)
    monkeypatch.setattr(votes, "MAX_ENTRIES_IN_ONE_TASK", 3)
    folders_before = list_scratch_folders(spark, "neighbours")
    with without_broadcasts(spark):
        model = NeighbourModel.fit(Tastes.fit(train), 12)
        predictions = model.predict(test).toArrow()
    assert list_scratch_folders(spark, "neighbours") == folders_before
    assert_same_rows(predictions, model.stored().predict(test))


def test_large_cluster_of_similar_vectors_is_split_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(seating, "MAX_IDS_SEATED_TOGETHER", 20)
    entries = spark.range(600).selectExpr("id", "0L AS feature", "1L AS size")
    partition_sizes = (
        LocalityPartitioner(entries)
        .seated(spark.range(610), "id", 8)
        .groupBy(BENCH)
        .count()
    )
    n_assigned, max_partition_size = partition_sizes.select(
        F.sum("count"), F.max("count")
    ).first()
    assert n_assigned == 610 and max_partition_size < 100
