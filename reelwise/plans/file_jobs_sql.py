"""DuckDB SQL equivalents of the ``file_jobs`` queries."""

from reelwise.plans import shared_sql as sql

_LOADED = f"(SELECT * FROM {sql.RATING_LINES} WHERE status = 'ok')"
_TRAIN = f"(SELECT * FROM {_LOADED} WHERE folder = 'train')"
_TEST = f"(SELECT * FROM {_LOADED} WHERE folder = 'test')"
_CANDIDATES = f"""candidates AS (
    SELECT user_id, movie_id, arg_min(title, line_id) AS title
    FROM {sql.PERSONAL_LINES} ANTI JOIN learned USING (user_id, movie_id)
    WHERE status <> 'malformed' AND user_id IN (SELECT user_id FROM users) GROUP BY ALL)"""

RATING_STATISTICS_JOB = f"""
    WITH {sql.means(_LOADED)},
    all_means AS (SELECT 'user' AS subject, m FROM users UNION ALL
                  SELECT 'movie', movie_mean FROM items)
    SELECT subject, count(m) AS n_ids, {sql.GLOBAL_MEAN} AS global_mean,
           min(m) AS min_mean, max(m) AS max_mean, avg(m) AS avg_mean,
           avg((abs(m - {sql.GLOBAL_MEAN}) < 0.5)::INT) AS ratio_close,
           bool_and(abs(m - {sql.GLOBAL_MEAN}) < 0.5) AS all_close
    FROM (SELECT unnest(['user', 'movie']) AS subject) LEFT JOIN all_means USING (subject)
    GROUP BY subject"""

MEAN_PREDICTORS_JOB = f"""
    WITH {sql.means(_TRAIN)}
    SELECT method, count(rating) AS n_test, count(error) AS n_predicted, avg(error) AS mae
    FROM (SELECT *, abs(rating - {sql.MEAN_PREDICTION}) AS error
          FROM {sql.MEAN_METHODS} LEFT JOIN {sql.with_user_and_movie_stats(_TEST)} ON true)
    GROUP BY method"""

SIMILARITY_EVALUATION_JOB = f"""
    WITH {sql.similarities(_TRAIN)},
    errors AS (
        SELECT avg(coalesce(abs(rating - cosine), 0)) AS cosine_mae,
               avg(coalesce(abs(rating - jaccard), 0)) AS jaccard_mae
        FROM {sql.predict_from_all_raters(_TEST)})
    SELECT cosine_mae, cosine_mae - 0.7669 AS cosine_minus_baseline,
           jaccard_mae, jaccard_mae - cosine_mae AS jaccard_minus_cosine, sizes.*
    FROM errors, {sql.PAIR_SIZES} sizes"""

KNN_EVALUATION_JOB = f"""
    WITH {sql.similarities(_TRAIN)},
    errors AS (
        SELECT k, avg(coalesce(abs(rating - prediction), 0)) AS mae
        FROM {sql.predict_from_neighbours(_TEST, sql.SWEEP_KS)} GROUP BY k)
    SELECT k, mae, mae - 0.7669 AS mae_minus_baseline,
           k IS NOT DISTINCT FROM (SELECT min(k) FROM errors WHERE mae < 0.7669) AS lowest_better,
           stored_bytes, users_in_ram
    FROM {sql.NEIGHBOUR_SIZES} LEFT JOIN errors USING (k)"""

BASELINE_RECOMMENDATION_JOB = f"""
    WITH {sql.means(sql.with_personal(_LOADED))}, {_CANDIDATES},
    scored AS (
        SELECT *, if(variant = 'baseline', {sql.BASELINE}, {sql.POPULARITY}) AS prediction
        FROM {sql.with_user_and_movie_stats("candidates")}, (SELECT unnest(['baseline', 'popularity']) AS variant))
    SELECT user_id, variant, rank, movie_id, title, prediction
    FROM {sql.top_five("scored", "user_id, variant")}"""

KNN_RECOMMENDATION_JOB = f"""
    WITH {sql.similarities(sql.with_personal(_LOADED))}, {_CANDIDATES}
    SELECT user_id, k, rank, movie_id, title, prediction
    FROM {sql.top_five(sql.predict_from_neighbours("candidates", "30, 300"), "user_id, k")}"""
