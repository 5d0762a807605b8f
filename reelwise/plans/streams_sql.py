"""DuckDB SQL reference queries for the final output of ``streams``, computed in a single batch."""

from reelwise.plans import shared_sql as sql

_DISTINCT_RATING_EVENTS = (
    f"(SELECT DISTINCT * FROM {sql.valid_ratings('rating_events')} WHERE NOT withdrawn)"
)
_RECEIVED_ON = sql.utc_date_trunc("day", "received_at")

STREAM_LOAD_RATING_FILES = f"""
    SELECT file_id, folder, count(rating) AS n_loaded, count(*) - count(rating) AS n_rejected,
           avg(rating) AS mean_rating
    FROM {sql.RATING_LINES} GROUP BY ALL"""

STREAM_CURRENT_RATINGS = f"""
    SELECT user_id, movie_id, event_id, if(withdrawn, NULL, rating) AS rating, withdrawn, rated_at,
           count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
    FROM (SELECT DISTINCT * FROM rating_events WHERE {sql.IS_USABLE_EVENT})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC)"""

STREAM_RUNNING_MEANS = f"""
    WITH {sql.means(f"({STREAM_CURRENT_RATINGS}) WHERE NOT withdrawn")}
    SELECT 'user' AS subject, user_id AS subject_id, n_user AS n_ratings, m AS mean_rating
    FROM users
    UNION ALL SELECT 'movie', movie_id, n, movie_mean FROM items"""

STREAM_HOURLY_RATINGS = f"""
    SELECT to_timestamp(floor(epoch(rated_at) / 3600) * 3600) AS hour_start, count(*) AS n_ratings,
           count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
    FROM {_DISTINCT_RATING_EVENTS} WHERE rated_at >= received_at - INTERVAL 24 HOURS GROUP BY 1"""

STREAM_TRENDING_MOVIES = f"""
    WITH counted AS (
        SELECT {_RECEIVED_ON} - back::INT AS window_start, movie_id,
               count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
        FROM {_DISTINCT_RATING_EVENTS}, range(7) steps(back) GROUP BY 1, 2)
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, movie_id) AS rank,
           movie_id, title, n_users, mean_rating
    FROM counted LEFT JOIN movies USING (movie_id) QUALIFY rank <= 10"""

STREAM_RATING_SESSIONS = f"""
    WITH marked AS (
        SELECT *, rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
                             + INTERVAL 30 MINUTES AS is_start
        FROM {_DISTINCT_RATING_EVENTS} WHERE rated_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY rated_at)
                      AS sitting
        FROM marked)
    SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
           avg(rating) AS mean_rating
    FROM numbered GROUP BY user_id, sitting"""

STREAM_NEW_USERS_READY = f"""
    SELECT user_id, min(seen_at) AS first_at, list(seen_at ORDER BY seen_at)[20] AS ready_at,
           count(*) AS n_movies
    FROM (SELECT user_id, movie_id, min(received_at) AS seen_at
          FROM {_DISTINCT_RATING_EVENTS} ANTI JOIN {sql.RATINGS} USING (user_id) GROUP BY ALL)
    GROUP BY user_id HAVING count(*) >= 20"""

STREAM_SCORE_KNN = f"""
    WITH {sql.similarities(sql.RATINGS)}
    SELECT event_id, user_id, movie_id, rating, prediction
    FROM {sql.predict_from_neighbours(_DISTINCT_RATING_EVENTS, "100")}"""

STREAM_BASELINE_ERROR = f"""
    WITH {sql.means(sql.RATINGS)}
    SELECT {_RECEIVED_ON} AS received_on, count(*) AS n_ratings, count(*) - count(m) AS n_cold_user,
           count(*) - count(n) AS n_cold_movie, avg(abs(rating - {sql.BASELINE})) AS mae
    FROM {sql.with_user_and_movie_stats(_DISTINCT_RATING_EVENTS)} GROUP BY 1"""

STREAM_PERSONAL_RECOMMENDATIONS = f"""
    WITH {sql.means(sql.RATINGS)},
    lines AS (SELECT * FROM {sql.PERSONAL_LINES} WHERE status <> 'malformed'),
    owners AS (SELECT user_id, avg(rating) AS p FROM lines GROUP BY ALL),
    candidates AS (
        SELECT user_id, movie_id, arg_min(title, line_id) AS title
        FROM lines GROUP BY ALL HAVING count(rating) = 0),
    scored AS (
        SELECT *, {sql.predict("p", "s")} AS prediction
        FROM candidates JOIN owners USING (user_id) LEFT JOIN items USING (movie_id))
    SELECT user_id, rank, movie_id, title, prediction FROM {sql.top_five("scored")}"""
