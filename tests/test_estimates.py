"""Tests that approximate queries stay within their error bounds relative to exact SQL."""

import math

import pytest
from reelwise.operators.sketches import find_heavy_raters
from reelwise.plans import estimates, predictions_sql
from reelwise.plans import shared_sql as sql
from tests.support import as_if_huge, assert_same_rows, rows_of, run_sql

SIMILARITIES_CTE = f"WITH {sql.similarities(sql.RATINGS)}"
COSINE_MAE_SQL = f"""
    SELECT count(*), avg(abs(rating - prediction)) FROM ({predictions_sql.PREDICT_COSINE})"""


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_monthly_reach(spark, data_dir):
    exact_sql = f"""
        WITH dated AS (SELECT *, {sql.utc_date_trunc("month", "rated_at")} AS month_start
                       FROM {sql.RATINGS} WHERE rated_at IS NOT NULL)
        SELECT month_start, count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
               (SELECT count(DISTINCT user_id) FROM dated past
                WHERE past.month_start <= dated.month_start)
        FROM dated GROUP BY 1 ORDER BY 1"""
    actual = sorted(rows_of(estimates.approx_monthly_reach(spark, data_dir)))
    for actual_row, expected_row in zip(
        actual, rows_of(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def test_error_quantiles(spark, data_dir):
    errors = sorted(
        run_sql(data_dir, predictions_sql.PREDICT_BASELINE)["abs_error"].to_pylist()
    )
    quantiles = rows_of(estimates.approx_error_quantiles(spark, data_dir))
    assert [percentile for percentile, _, _ in quantiles] == [10, 25, 50, 75, 90, 99]
    for percentile, n_test, error in quantiles:
        assert n_test == len(errors)
        lower_bound = errors[math.floor((percentile / 100 - 0.002) * n_test) - 1]
        upper_bound = errors[math.ceil((percentile / 100 + 0.002) * n_test) - 1]
        assert lower_bound - 1e-9 <= error <= upper_bound + 1e-9


def test_finds_heavy_raters_when_user_count_exceeds_sketch_capacity(spark):
    # User -1 has a third of the rows, users -2 to -11 a thousandth each, and user -12 only 80.
    user_id_expr = "CASE WHEN id < 4080 THEN -2 - id DIV 400 WHEN id % 3 = 0 THEN -1 ELSE id END AS user_id"
    ratings = spark.range(400_000).selectExpr(user_id_expr)
    heavy_raters = {row.user_id: row for row in find_heavy_raters(ratings).collect()}
    assert set(heavy_raters) == set(range(-11, 0))
    assert all(
        abs(heavy_raters[user].n_ratings - 400) <= 200 for user in range(-11, -1)
    )
    assert heavy_raters[-1].n_total == 400_000


def test_near_duplicate_users(spark, data_dir):
    exact_sql = f"""{SIMILARITIES_CTE} SELECT user_id, neighbour_id, n_common, n_common / n_union
                FROM pairs WHERE user_id < neighbour_id AND 2 * n_common >= n_union"""
    expected = set(rows_of(run_sql(data_dir, exact_sql)))
    actual = rows_of(estimates.approx_jaccard_pairs(spark, data_dir))
    assert sorted(actual) == sorted(expected) != []


def test_approx_neighbours_from_pruned_index_meet_recall_target(spark, data_dir):
    exact_sql = f"{SIMILARITIES_CTE} SELECT user_id, neighbour_id, sim, rank FROM neighbours WHERE sim > 0"
    expected = {row[:2]: row[2:] for row in rows_of(run_sql(data_dir, exact_sql))}
    approx_rows = rows_of(estimates.approx_top_k_neighbours(spark, data_dir))
    actual = {row[:2]: row[2:] for row in approx_rows}
    for pair, (sim, rank) in actual.items():
        assert abs(sim - expected[pair][0]) < 1e-9 and rank <= 10
    exact_top_k = {pair for pair, (_, rank) in expected.items() if rank <= 10}
    assert len(exact_top_k & set(actual)) >= 0.9 * len(exact_top_k)


def test_cosine_mae_is_exact_when_sample_covers_all_rows(spark, odd_dir):
    with as_if_huge(spark):
        estimate = estimates.approx_cosine_mae(spark, odd_dir)
        assert_same_rows(estimate, run_sql(odd_dir, COSINE_MAE_SQL))
