"""Tests that predicting from stored neighbours limits shuffles to the data the requests need."""

from reelwise.models.neighbours import NeighbourModel
from reelwise.operators import joins
from reelwise.operators.deviations import Tastes
from reelwise.sources.tables import read_ratings
from tests.support import list_scratch_folders, count_shuffle_rows, without_broadcasts


def test_raters_are_not_shuffled_per_request(spark, clubs_dir, tmp_path):
    ratings = read_ratings(spark, clubs_dir)
    folders_before = list_scratch_folders(spark, "parties")
    with without_broadcasts(spark):
        model = NeighbourModel.fit(Tastes.fit(ratings), 10, folder=str(tmp_path))
        total = model.votes(ratings).selectExpr("sum(sim * deviation)")
        assert count_shuffle_rows(total) < 15 * ratings.count()
    assert len(list_scratch_folders(spark, "parties") - folders_before) == 1


def test_bitmap_prefilter_keeps_requested_ids_without_shuffling_table(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_BITS", 1_024)
    df = spark.range(-5_000, 5_000)
    requests = spark.range(-5_000, 5_000, 100).selectExpr("int(id) AS id")
    with without_broadcasts(spark):
        filtered = joins.bitmap_prefilter(df, requests, "id")
        assert count_shuffle_rows(filtered) <= 100
        assert (
            set(requests.collect()) <= set(filtered.collect())
            and filtered.count() < 2_000
        )
