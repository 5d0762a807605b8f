"""Tests that jobs reach the same table state after interrupted, repeated or incremental runs."""

from pathlib import Path

import pytest

from reelwise.jobs import loading, refresh
from reelwise.jobs.intake import InputError, Intake
from reelwise.models.baseline import BaselineModel
from reelwise.models.neighbours import NeighbourModel
from reelwise.plans import shared_sql as sql
from reelwise.sources.tables import table_path
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    stopping_at,
    write_rows,
)

RECOMPUTED_MEANS_CTE = f"WITH {sql.means(sql.with_personal(sql.RATINGS))}"


@pytest.fixture
def stored(odd_dir):
    return table_path(odd_dir, "ratings")


@pytest.fixture
def personal_deliveries(tmp_path):
    """Return paths to two batches of personal files: one for some users, then one for all users.

    The second batch resends the files of the first: one unchanged, one with extra lines, one with
    different ratings, and one with all ratings removed, leaving its user and one movie with none.
    """
    lines = make_edge_case_tables()["personal_lines"]
    first_batch = [
        line for line in lines if line[1] == 500 or (line[1] == 100 and line[0] % 2)
    ]
    first_batch += [
        (1_000, 501, "7,Film 7,1"),
        (1_001, 501, "8,Film 8,5"),
        (1_002, 502, "777,Film 777,4"),
    ]
    first_batch += [(1_003, 502, "7,Film 7,2")]
    return [
        write_rows(tmp_path / f"{name}.parquet", "personal_lines", rows)
        for name, rows in (("some", first_batch), ("all", lines))
    ]


def test_load_rating_files_is_idempotent(spark, odd_dir, tmp_path):
    path = table_path(odd_dir, "rating_lines")
    for _ in range(2):
        lines = loading.load_rating_files(spark, path, str(tmp_path))
    loaded = spark.read.parquet(f"{tmp_path}/ratings").select("line_id")
    rejected = spark.read.parquet(f"{tmp_path}/quarantine/ratings").select("line_id")
    assert_same_rows(loaded.union(rejected), lines.select("line_id"))
    assert (tmp_path / "ratings" / "folder=test").is_dir()


def test_strict_validation_rejects_invalid_input(spark, odd_dir, tmp_path):
    lines_path = table_path(odd_dir, "rating_lines")
    manifest_path = table_path(odd_dir, "rating_files")
    with pytest.raises(InputError, match="missing"):
        loading.check_rating_files(spark, lines_path, manifest_path, strict=True)
    with pytest.raises(InputError, match="malformed"):
        loading.load_rating_files(spark, lines_path, str(tmp_path), Intake(strict=True))
    assert not (tmp_path / "ratings").exists()


def test_split_overwrites_previous_output_with_valid_rating_files(
    spark, sample_dir, tmp_path
):
    previous_path = write_rows(
        tmp_path / "earlier.parquet", "ratings", [(5000, 5, 3.0), (5001, 5, 3.0)]
    )
    loading.split_ratings(spark, previous_path, str(tmp_path))
    fold = loading.split_ratings(
        spark, table_path(sample_dir, "ratings"), str(tmp_path)
    )
    assert_matches_sql(fold, "split_ratings", sample_dir)
    _, test = Intake(strict=True).fold(spark, f"{tmp_path}/train", f"{tmp_path}/test")
    assert_same_rows(test, fold.filter("folder = 'test'").drop("folder"))


def test_event_merge_handles_out_of_order_and_overlapping_batches(
    spark, odd_dir, stored, tmp_path
):
    events = make_edge_case_tables()["rating_events"]
    for name, batch in {"late": events[150:], "early": events[:200]}.items():
        batch_path = write_rows(tmp_path / f"{name}.parquet", "rating_events", batch)
        merged = loading.merge_rating_events(
            spark, stored, batch_path, f"{tmp_path}/out"
        )
    assert_matches_sql(merged, "merge_rating_events", odd_dir)


def test_baseline_refresh_matches_full_rebuild(
    spark, odd_dir, stored, personal_deliveries, tmp_path
):
    partial_batch, full_batch = personal_deliveries
    output = f"{tmp_path}/out"
    refresh.refresh_baseline_model(spark, stored, partial_batch, output)
    with pytest.raises(Stopped), stopping_at("movie_deviations"):
        refresh.refresh_baseline_model(spark, stored, full_batch, output)
    changes = refresh.refresh_baseline_model(
        spark, stored, full_batch, output
    ).collect()
    assert_same_rows(
        refresh.refresh_baseline_model(spark, stored, full_batch, output), changes
    )

    model = BaselineModel.load(spark, output)
    assert_same_rows(
        model.users, run_sql(odd_dir, f"{RECOMPUTED_MEANS_CTE} FROM users")
    )
    assert_same_rows(
        model.movies, run_sql(odd_dir, f"{RECOMPUTED_MEANS_CTE} FROM items")
    )
    rating_set = loading.rating_set(spark, stored, output).read()
    assert_matches_sql(rating_set, "add_personal_ratings", odd_dir)


def test_neighbour_refresh_recovers_from_interrupted_batch(
    spark, odd_dir, stored, personal_deliveries, tmp_path
):
    partial_batch, full_batch = personal_deliveries
    output = f"{tmp_path}/out"
    empty_batch = write_rows(tmp_path / "nothing.parquet", "personal_lines", [])
    assert refresh.refresh_neighbours(spark, stored, empty_batch, output).isEmpty()
    with pytest.raises(Stopped), stopping_at("neighbours"):
        refresh.refresh_neighbours(spark, stored, partial_batch, output)
    refresh.refresh_neighbours(spark, stored, full_batch, output)

    rebuild_sql = f"""WITH {sql.similarities(sql.with_personal(sql.RATINGS))}
        SELECT user_id, rank, neighbour_id, sim, n_common FROM neighbours WHERE rank <= 30"""
    assert_same_rows(
        NeighbourModel.load(spark, output).neighbours, run_sql(odd_dir, rebuild_sql)
    )


def test_reloading_unchanged_file_changes_no_keys(spark, stored, tmp_path):
    lines = [(1, 7, "1,Film,4"), (2, 7, "1,Film,4"), (3, 7, "2,Film,")]
    for name in ("first", "again"):
        batch_path = write_rows(tmp_path / f"{name}.parquet", "personal_lines", lines)
        ratings = loading.add_personal_ratings(
            spark, stored, batch_path, f"{tmp_path}/out"
        )
    table = loading.rating_set(spark, stored, f"{tmp_path}/out")
    assert table.keys_changed_by(table.last_label()).isEmpty()
    assert_same_rows(
        ratings.filter("source = 'personal'"), [(7, 1, 4.0, "personal")] * 2
    )


def test_recommendation_refresh_skips_completed_stages_on_resume(
    spark, odd_dir, stored, tmp_path
):
    inputs = stored, table_path(odd_dir, "rating_events"), table_path(odd_dir, "movies")

    def get_success_marker_mtimes() -> dict[Path, int]:
        return {
            marker: marker.stat().st_mtime_ns for marker in tmp_path.rglob("_SUCCESS")
        }

    with pytest.raises(Stopped), stopping_at("recommendations"):
        refresh.refresh_recommendations(spark, *inputs, str(tmp_path))
    mtimes_before_resume = get_success_marker_mtimes()
    recommendations = refresh.refresh_recommendations(spark, *inputs, str(tmp_path))
    refresh.refresh_recommendations(spark, *inputs, str(tmp_path))

    assert_matches_sql(recommendations, "refresh_recommendations", odd_dir)
    new_writes = get_success_marker_mtimes().items() - mtimes_before_resume.items()
    assert [marker.parts[-4] for marker, _ in new_writes] == ["recommendations"]
