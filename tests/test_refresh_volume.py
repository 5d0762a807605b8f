"""Tests that the searches in a neighbour refresh reuse the same locality partitioning."""

from reelwise.operators import seating
from tests.odd_tables import make_clustered_tables
from tests.support import QUERIES, assert_matches_sql, without_broadcasts, write_tables


def test_refresh_partitions_full_rating_set_once(spark, tmp_path, monkeypatch):
    ratings = make_clustered_tables()["ratings"]
    lines = [
        (line_id, -1, f"{row[1]},Film,{line_id % 5 + 1}")
        for line_id, row in enumerate(ratings[:25])
    ]
    data_dir = write_tables(tmp_path, ratings=ratings, personal_lines=lines)
    compute_clusters = seating._circles
    entry_counts = []

    def compute_clusters_spy(entries):
        entry_counts.append(entries.count())
        return compute_clusters(entries)

    monkeypatch.setattr(seating, "_circles", compute_clusters_spy)
    with without_broadcasts(spark):
        changes = QUERIES["refresh_neighbours"](spark, data_dir).toArrow()
    assert changes.num_rows > 30
    assert_matches_sql(changes, "refresh_neighbours", data_dir)
    assert sum(entry_counts) < 1.1 * len(ratings)
