"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from reelwise.plans import shared_sql as sql

_SIMILARITIES = f"WITH {sql.similarities(sql.TRAIN)}"
_KNN = f"(SELECT * FROM {sql.predict_from_neighbours(sql.TEST, '100')} WHERE m IS NOT NULL)"


def _filter_by_fold(relation: str, operator: str, fold: int) -> str:
    return f"(SELECT * FROM {relation} WHERE {sql.FOLD} {operator} {fold})"


def _support_band(count_col: str) -> str:
    return f"""CASE WHEN {count_col} IS NULL THEN 'cold' WHEN {count_col} <= 4 THEN 'few'
                    WHEN {count_col} <= 19 THEN 'some' ELSE 'many' END"""


METHOD_COMPARISON = f"""{_SIMILARITIES},
    methods AS (FROM {sql.MEAN_METHODS} UNION ALL SELECT unnest(['cosine', 'jaccard'])),
    errors AS (
        SELECT *, abs(rating - CASE method WHEN 'cosine' THEN cosine WHEN 'jaccard' THEN jaccard
                                           ELSE {sql.MEAN_PREDICTION} END) AS error
        FROM methods LEFT JOIN {sql.predict_from_all_raters(sql.TEST)} ON true)
    SELECT method, count(rating) AS n_test, count(error) AS n_predicted,
           sum(error) / count(rating) AS mae_over_test, avg(error) AS mae_covered
    FROM errors GROUP BY method"""

KNN_LOWEST_K = f"""{_SIMILARITIES},
    errors AS (
        SELECT k, avg(abs(rating - prediction)) AS mae,
               avg(abs(rating - {sql.BASELINE})) AS baseline_mae
        FROM {sql.predict_from_neighbours(sql.TEST, sql.SWEEP_KS)} GROUP BY k)
    SELECT k, mae, baseline_mae, (SELECT min(k) FROM errors WHERE mae < baseline_mae) AS lowest_k
    FROM (SELECT unnest([{sql.SWEEP_KS}])::BIGINT AS k) LEFT JOIN errors USING (k)"""

CROSS_VALIDATE_MEAN_METHODS = " UNION ALL ".join(f"""(
    WITH {sql.means(_filter_by_fold(sql.RATINGS, "<>", fold))}
    SELECT {fold}::BIGINT AS fold, method, count(rating) AS n_test, count(error) AS n_predicted,
           avg(error) AS mae, sqrt(avg(error * error)) AS rmse
    FROM (SELECT *, abs(rating - {sql.MEAN_PREDICTION}) AS error
          FROM {sql.MEAN_METHODS} LEFT JOIN {sql.with_user_and_movie_stats(_filter_by_fold(sql.RATINGS, "=", fold))} ON true)
    GROUP BY method)""" for fold in range(5))

CROSS_VALIDATE_KNN = " UNION ALL ".join(f"""(
    WITH {sql.similarities(_filter_by_fold(sql.RATINGS, "<>", fold))}
    SELECT {fold}::BIGINT AS fold, k, count(prediction) AS n_predicted,
           avg(abs(rating - prediction)) AS mae
    FROM (SELECT unnest([30, 100, 300])::BIGINT AS k)
    LEFT JOIN {sql.predict_from_neighbours(sql.highest(_filter_by_fold(sql.RATINGS, "=", fold)), "30, 100, 300")}
    USING (k) GROUP BY k)""" for fold in range(5))

ERROR_BY_SUPPORT = f"""
    WITH {sql.means(sql.TRAIN)}
    SELECT {_support_band("n_user")} AS user_band, {_support_band("n")} AS movie_band,
           count(*) AS n_test, avg(abs(rating - {sql.BASELINE})) AS mae
    FROM {sql.with_user_and_movie_stats(sql.TEST)} GROUP BY 1, 2"""

PREDICTION_CALIBRATION = f"""{_SIMILARITIES}
    SELECT floor(round(prediction, 9) * 2) / 2 AS band, count(*) AS n_test,
           avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
           avg(abs(rating - prediction)) AS mae
    FROM {_KNN} GROUP BY 1"""

BACKTEST_BASELINE = f"""
    WITH dated AS (
        SELECT *, {sql.utc_date_trunc("quarter", "rated_at")} AS quarter_start
        FROM {sql.RATINGS} WHERE rated_at IS NOT NULL),
    past AS (
        SELECT q.quarter_start, user_id, movie_id, rating,
               avg(rating) OVER (PARTITION BY q.quarter_start, user_id) AS m
        FROM (SELECT DISTINCT quarter_start FROM dated) q
        JOIN dated ON dated.quarter_start < q.quarter_start),
    users AS (SELECT quarter_start, user_id, max(m) AS m FROM past GROUP BY ALL),
    items AS (SELECT quarter_start, movie_id, avg({sql.DEVIATION}) AS s FROM past GROUP BY ALL)
    SELECT quarter_start, count(*) AS n_test, count(m) AS n_predicted,
           avg(abs(rating - {sql.BASELINE})) AS mae
    FROM dated LEFT JOIN users USING (quarter_start, user_id)
    LEFT JOIN items USING (quarter_start, movie_id) GROUP BY quarter_start"""

KNN_RANKING_QUALITY = f"""{_SIMILARITIES},
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY user_id {sql.ORDER_BY_PREDICTION}) AS rank,
               row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal
        FROM {sql.predict_from_neighbours(sql.highest(sql.TEST), "100")} WHERE m IS NOT NULL)
    SELECT user_id, count(*) FILTER (rank <= 5) AS n_listed,
           count(*) FILTER (rank <= 5 AND rating >= 4) AS n_liked,
           sum(rating / log2(rank + 1)) FILTER (rank <= 5)
               / sum(rating / log2(ideal + 1)) FILTER (ideal <= 5) AS ndcg
    FROM ranked GROUP BY user_id"""

_RECOMMENDER_SQL = {
    "baseline": sql.catalogue_recommendations(sql.highest(sql.TRAIN), sql.BASELINE),
    "popularity": sql.catalogue_recommendations(sql.highest(sql.TRAIN), sql.POPULARITY),
    "knn": f"{_SIMILARITIES} FROM {sql.top_five(sql.predict_from_neighbours(sql.unrated(), '30'))}",
}

RECOMMENDATION_HIT_RATES = " UNION ALL ".join(f"""
    SELECT '{name}' AS recommender, count(DISTINCT user_id) AS n_users,
           count(*) FILTER (movie_id IN liked) AS n_hits,
           count(DISTINCT user_id) FILTER (movie_id IN liked) / nullif(n_users, 0) AS hit_rate,
           count(DISTINCT movie_id) AS n_movies
    FROM ({query})
    JOIN (SELECT user_id, list(movie_id) AS liked FROM {sql.TEST} WHERE rating >= 4 GROUP BY ALL)
    USING (user_id)""" for name, query in _RECOMMENDER_SQL.items())

BLEND_PREDICTORS = f"""{_SIMILARITIES},
    scored AS (SELECT rating AS y, prediction AS a, {sql.BASELINE} AS b FROM {_KNN}),
    slopes AS (SELECT regr_slope(a, b) AS a_on_b, regr_slope(b, a) AS b_on_a FROM scored),
    weights AS (
        SELECT regr_slope(y, a - a_on_b * b) AS w_a, regr_slope(y, b - b_on_a * a) AS w_b
        FROM scored, slopes)
    SELECT count(*) AS n_test, avg(y - w_a * a - w_b * b) AS intercept, max(w_a) AS w_knn,
           max(w_b) AS w_baseline, stddev_pop(y - w_a * a - w_b * b) AS rmse
    FROM scored, weights"""
