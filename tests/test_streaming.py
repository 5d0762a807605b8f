"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from reelwise.plans import shared_sql as sql
from reelwise.sources.streams import read_stream
from reelwise.streaming.activity import HourlyRatings, RatingSessions, TrendingMovies
from reelwise.streaming.ratings import RatingFileLoader
from tests.odd_tables import FEED_START, make_edge_case_tables
from tests.support import (
    QUERIES,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    submit_all,
    stopping_at,
    write_rows,
)

# Each job is interrupted while writing its final table, after the others have committed the batch.
FINAL_TABLE_BY_QUERY = {
    "stream_load_rating_files": "tallies",
    "stream_current_ratings": "current",
    "stream_running_means": "current",
    "stream_hourly_ratings": "hours",
    "stream_trending_movies": "charts",
    "stream_rating_sessions": "sessions",
    "stream_new_users_ready": "ready",
    "stream_score_knn": "scores",
    "stream_baseline_error": "days",
    "stream_personal_recommendations": "lists",
}
STREAMED_TABLES = ("rating_events", "rating_lines", "personal_lines")


@pytest.fixture(scope="module")
def state(tmp_path_factory):
    return tmp_path_factory.mktemp("state")


@pytest.fixture(scope="module")
def runs(spark, state, tmp_path_factory):
    """Return futures for a run on half the rows, an interrupted run on the rest, and its rerun."""
    data_dir = tmp_path_factory.mktemp("arrivals")
    tables = make_edge_case_tables()
    for name in ("ratings", "movies"):
        write_rows(data_dir / f"{name}.parquet", name, tables[name])
    for name in STREAMED_TABLES:
        random.Random(2).shuffle(tables[name])

    def write_batch(index: int) -> None:
        for name in STREAMED_TABLES:
            write_rows(
                data_dir / f"{name}.parquet" / f"{index}.parquet",
                name,
                tables[name][index::2],
            )

    def run_all():
        return submit_all(
            lambda name: QUERIES[name](spark, str(data_dir), str(state / name)),
            FINAL_TABLE_BY_QUERY,
        )

    write_batch(0)
    first = run_all()
    write_batch(1)
    # State derived from the stored ratings must not be affected by later changes to that table.
    write_rows(data_dir / "ratings.parquet", "ratings", tables["ratings"][:5])
    with stopping_at(
        *[f"{name}/{table}" for name, table in FINAL_TABLE_BY_QUERY.items()]
    ):
        interrupted = run_all()
    return first, interrupted, run_all()


@pytest.mark.parametrize("name", FINAL_TABLE_BY_QUERY)
def test_resumed_job_matches_single_pass_result(name, runs, odd_dir):
    first, interrupted, resumed = (futures[name] for futures in runs)
    first.result()
    with pytest.raises(StreamingQueryException, match="Stopped"):
        interrupted.result()
    assert_matches_sql(resumed.result(), name, odd_dir)


def test_each_line_is_loaded_or_quarantined_exactly_once(spark, runs, state, odd_dir):
    loader = RatingFileLoader(spark, str(state / "stream_load_rating_files"))
    lines = loader.ratings.read().selectExpr("line_id", "'ok'")
    lines = lines.union(loader.quarantine.read().select("line_id", "status"))
    assert_same_rows(
        lines, run_sql(odd_dir, f"SELECT line_id, status FROM {sql.RATING_LINES}")
    )


def test_late_and_null_timestamp_events_are_quarantined_exactly_once(
    spark, runs, state, odd_dir
):
    job = HourlyRatings(spark, str(state / "stream_hourly_ratings"))
    expected_sql = f"""SELECT DISTINCT event_id FROM {sql.valid_ratings("rating_events")} WHERE NOT withdrawn
               AND (rated_at IS NULL OR rated_at < received_at - INTERVAL 24 HOURS)"""
    assert_same_rows(
        job.set_aside.read().select("event_id"), run_sql(odd_dir, expected_sql)
    )


def test_late_event_merges_two_sessions_in_watermarked_stream(spark, tmp_path):
    def make_event(event_id: int, minute: int) -> tuple:
        rated_at = FEED_START + timedelta(minutes=minute)
        return (
            event_id,
            1,
            event_id,
            4.0,
            False,
            rated_at,
            FEED_START + timedelta(days=1),
        )

    def ingest_and_get_session_sizes(file_name: str, events: list[tuple]) -> list[int]:
        write_rows(tmp_path / "feed" / file_name, "rating_events", events)
        stream = read_stream(spark, f"{tmp_path}/feed", "rating_events")
        job = RatingSessions(spark, f"{tmp_path}/state")
        sessions = job.catch_up(stream.withWatermark("received_at", "3 days"))
        return [row.n_ratings for row in sessions.collect()]

    assert ingest_and_get_session_sizes(
        "first.parquet", [make_event(1, 0), make_event(2, 60)]
    ) == [1, 1]
    assert ingest_and_get_session_sizes(
        "second.parquet", [make_event(3, 30), make_event(1, 0)]
    ) == [3]


@pytest.mark.parametrize("name, n_windows", [("hourly", 1), ("trending", 7)])
def test_watermark_evicts_expired_rater_state(spark, tmp_path, name, n_windows):
    def make_event(event_id: int, user_id: int, day: int) -> tuple:
        timestamp = FEED_START + timedelta(days=day)
        return event_id, user_id, 1, 4.0, False, timestamp, timestamp

    def ingest_and_count_state_rows(batch_id: int, events: list[tuple]) -> int:
        write_rows(tmp_path / "feed" / f"{batch_id}.parquet", "rating_events", events)
        stream = read_stream(spark, f"{tmp_path}/feed", "rating_events")
        query = job.start(
            stream.withWatermark("received_at", "2 days"), availableNow=True
        )
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    movies = spark.range(3).selectExpr("id AS movie_id", "string(id) AS title")
    jobs = {"hourly": HourlyRatings, "trending": partial(TrendingMovies, movies=movies)}
    job = jobs[name](spark, f"{tmp_path}/state")
    assert (
        ingest_and_count_state_rows(0, [make_event(n, n, day=0) for n in range(50)])
        > 50 * n_windows
    )
    second_batch = [
        make_event(50, 0, day=0),
        make_event(51, 50, day=0),
        make_event(52, 0, day=20),
    ]
    assert ingest_and_count_state_rows(1, second_batch) <= 2 + 2 * n_windows
    n_users = sorted(row.n_users for row in job.result().collect())
    assert n_users == [1] * n_windows + [51] * n_windows
