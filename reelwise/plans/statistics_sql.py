"""DuckDB SQL reference queries for ``statistics``."""

from reelwise.plans import shared_sql as sql

_MEANS = f"WITH {sql.means(sql.RATINGS)}"

RATING_SUMMARY = f"""
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies,
           count(DISTINCT (user_id, movie_id)) / nullif(n_users * n_movies, 0) AS density,
           min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating,
           stddev_pop(rating) AS stddev_rating
    FROM {sql.RATINGS}"""

USER_MEANS = f"""{_MEANS}
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
           avg(rating) AS mean_rating, abs(avg(rating) - {sql.GLOBAL_MEAN}) < 0.5 AS close_to_global
    FROM learned GROUP BY user_id"""

MOVIE_MEANS = f"""{_MEANS}
    SELECT movie_id, title, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating, abs(avg(rating) - {sql.GLOBAL_MEAN}) < 0.5 AS close_to_global
    FROM learned LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title"""

NORMALIZED_DEVIATIONS = f"""{_MEANS}
    SELECT user_id, movie_id, rating, m AS user_mean, d AS deviation FROM deviations"""

MOVIE_DEVIATIONS = (
    f"{_MEANS} SELECT movie_id, n AS n_ratings, round(s, 10) AS deviation FROM items"
)

MOVIE_POPULARITY = f"""{_MEANS}
    SELECT movie_id, coalesce(n, 0) AS n_ratings,
           coalesce(n / (SELECT max(n) FROM items), 0) AS relative_popularity,
           {sql.POPULARITY_ADJUSTMENT} AS adjustment
    FROM movies FULL JOIN items USING (movie_id)"""

ACTIVITY_DISTRIBUTION = f"""{_MEANS},
    ids AS (SELECT 'user' AS subject, n_user AS n, m FROM users UNION ALL
            SELECT 'movie', n, movie_mean FROM items)
    SELECT subject, pow(2, floor(log2(n)))::BIGINT AS bucket, count(*) AS n_ids,
           sum(n)::BIGINT AS n_ratings, sum(n) / (SELECT count(*) FROM learned) AS rating_share,
           sum(n * m) / sum(n) AS mean_rating
    FROM ids GROUP BY 1, 2"""

MONTHLY_RATING_TREND = f"""
    WITH dated AS (
        SELECT *, {sql.utc_date_trunc("month", "rated_at")} AS month_start,
               min(month_start) OVER (PARTITION BY user_id) AS first_month
        FROM {sql.RATINGS} WHERE rated_at IS NOT NULL)
    SELECT month_start, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT user_id) FILTER (first_month = month_start) AS n_new_users,
           avg(rating) AS mean_rating,
           (SELECT avg(rating) FROM dated past WHERE past.month_start <= dated.month_start)
               AS running_mean
    FROM dated GROUP BY month_start"""
