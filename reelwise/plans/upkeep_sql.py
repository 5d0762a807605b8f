"""DuckDB SQL reference queries for ``upkeep``."""

from reelwise.plans import shared_sql as sql

MERGE_DUPLICATE_MOVIES_JOB = rf"""
    WITH named AS (
        SELECT *, nullif(lower(regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '')
               AS name
        FROM movies),
    grouped AS (
        SELECT *, if(name IS NULL, movie_id, min(movie_id) OVER (PARTITION BY name)) AS head
        FROM named),
    kept AS (
        SELECT head, user_id, max(rating) AS rating
        FROM {sql.RATINGS} JOIN grouped USING (movie_id) GROUP BY ALL)
    SELECT movie_id, title,
           (SELECT list(movie_id ORDER BY movie_id)[2:] FROM grouped WHERE head = g.head)
           AS merged_ids,
           (SELECT count(*) FROM kept WHERE head = g.head) AS n_raters,
           (SELECT avg(rating) FROM kept WHERE head = g.head) AS mean_rating
    FROM grouped g WHERE movie_id = head"""

_TABLES_WITH_USER_ID = (
    "ratings",
    "train_ratings",
    "test_ratings",
    "rating_events",
    "personal_lines",
)

ERASE_USERS_JOB = f"""
    WITH owned(owner, place) AS (
        {" ".join(f"SELECT user_id, '{name}' FROM {name} UNION ALL" for name in _TABLES_WITH_USER_ID)}
        SELECT try_cast(regexp_extract(split_part(line, chr(9), 1), '[0-9]+') AS BIGINT),
               'rating_lines'
        FROM rating_lines)
    SELECT user_id, table_name,
           (SELECT count(*) FROM owned WHERE place = table_name AND owner = user_id) AS n_erased,
           (SELECT count(*) FROM owned ANTI JOIN target_users t ON owner = t.user_id
            WHERE place = table_name) AS n_kept
    FROM (SELECT DISTINCT user_id FROM target_users),
         (SELECT unnest({[*_TABLES_WITH_USER_ID, "rating_lines"]}) AS table_name)"""

KNN_RELEASE_JOB = f"""
    WITH {sql.similarities(sql.TRAIN)},
    predicted AS (
        SELECT k, user_id, movie_id, rating, prediction
        FROM {sql.predict_from_neighbours(sql.TEST, sql.SWEEP_KS)}),
    gaps AS (
        SELECT k, user_id, abs(rating - prediction) - abs(rating - {sql.BASELINE}) AS gap
        FROM predicted JOIN users USING (user_id) LEFT JOIN items USING (movie_id)),
    margins AS (SELECT k, count(*) AS n, avg(gap) AS margin FROM gaps GROUP BY k),
    totals AS (
        SELECT k, sum(gap - margin) AS t FROM gaps JOIN margins USING (k) GROUP BY k, user_id),
    spreads AS (SELECT k, sqrt(sum(t * t)) AS spread FROM totals GROUP BY k)
    SELECT k, coalesce(n, 0) AS n_test, margin, spread / n AS std_error,
           coalesce(k = min(if(margin + 1.96 * spread / n < 0, k, NULL)) OVER (), false) AS released
    FROM (SELECT unnest([{sql.SWEEP_KS}])::BIGINT AS k)
    LEFT JOIN margins USING (k) LEFT JOIN spreads USING (k)"""
