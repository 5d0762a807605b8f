"""DuckDB SQL reference queries for ``recommendations``."""

from reelwise.plans import shared_sql as sql
from reelwise.plans.similarities_sql import SIMILAR_MOVIES

_MEANS = f"WITH {sql.means(sql.RATINGS)}"
_SIMILARITIES = f"WITH {sql.similarities(sql.RATINGS)}"


def _knn_recommendations(users: str, k_values: str) -> str:
    return sql.top_five(
        sql.predict_from_neighbours(sql.unrated(users), k_values), "user_id, k"
    )


def _random_walk_step(step: int) -> str:
    return f"""
    at_movies_{step} AS (
        SELECT walker, movie_id, sum(mass / n_liked) AS mass
        FROM at_users_{step - 1} JOIN likes USING (user_id) GROUP BY ALL),
    at_users_{step} AS (
        SELECT walker, user_id, sum(0.85 * mass / n_likers) AS mass
        FROM at_movies_{step} JOIN likes USING (movie_id) GROUP BY ALL
        UNION ALL SELECT walker, user_id, 0.15 FROM at_users_0)"""


UNRATED_CANDIDATES = f"{_MEANS} SELECT * FROM {sql.unrated('target_users')}"

RECOMMEND_ALL_BASELINE = sql.catalogue_recommendations(sql.RATINGS, sql.BASELINE)

RECOMMEND_ALL_POPULARITY = sql.catalogue_recommendations(sql.RATINGS, sql.POPULARITY)

RECOMMEND_ALL_KNN = f"""{_SIMILARITIES}
    SELECT user_id, rank, movie_id, title, prediction FROM {_knn_recommendations("users", "30")}"""

COLD_START_CHART = f"""{_MEANS},
    scored AS (
        SELECT *, {sql.predict(sql.GLOBAL_MEAN, "s")} + {sql.POPULARITY_ADJUSTMENT} AS prediction
        FROM movies LEFT JOIN items USING (movie_id) WHERE EXISTS (FROM learned))
    SELECT row_number() OVER ({sql.ORDER_BY_PREDICTION}) AS rank, movie_id, title,
           coalesce(n, 0) AS n_ratings, prediction AS score
    FROM scored QUALIFY rank <= 100"""

EXPLAIN_KNN_RECOMMENDATIONS = f"""{_SIMILARITIES}
    SELECT t.user_id, t.rank, t.movie_id, prediction, neighbour_id, sim,
           v.rating AS neighbour_rating, if(weight > 0, sim * d / weight, 0) AS contribution
    FROM {_knn_recommendations("target_users", "30")} t
    JOIN neighbours l ON l.user_id = t.user_id AND l.rank <= 30
    JOIN deviations v ON v.user_id = neighbour_id AND v.movie_id = t.movie_id"""

COMPARE_K_RECOMMENDATIONS = f"""{_SIMILARITIES}
    SELECT user_id, coalesce(list(movie_id ORDER BY rank) FILTER (k = 30), []) AS top_k30,
           coalesce(list(movie_id ORDER BY rank) FILTER (k = 300), []) AS top_k300,
           count(movie_id) - count(DISTINCT movie_id) AS n_shared
    FROM users SEMI JOIN target_users USING (user_id)
    LEFT JOIN {_knn_recommendations("target_users", "30, 300")} USING (user_id) GROUP BY user_id"""

RECOMMENDATION_EXPOSURE = f"""{_SIMILARITIES}
    SELECT movie_id, coalesce(items.n, 0) AS n_raters, count(rank) AS n_shown,
           count(*) FILTER (rank = 1) AS n_first
    FROM movies LEFT JOIN items USING (movie_id)
    LEFT JOIN {_knn_recommendations("users", "30")} USING (movie_id) GROUP BY 1, 2"""

RANDOM_WALK_RECOMMENDATIONS = f"""
    WITH likes AS (
        SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS n_liked,
               count(*) OVER (PARTITION BY movie_id) AS n_likers
        FROM {sql.highest(sql.RATINGS)} WHERE rating >= 4),
    at_users_0 AS (SELECT DISTINCT user_id AS walker, user_id, 1::DOUBLE AS mass FROM target_users),
    {", ".join(_random_walk_step(step) for step in range(1, 11))},
    scored AS (SELECT walker AS user_id, movie_id, round(mass, 12) AS score FROM at_movies_10)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank,
           movie_id, score
    FROM scored ANTI JOIN {sql.RATINGS} USING (user_id, movie_id)
    WHERE score > 0 QUALIFY rank <= 5"""

ASSOCIATION_RULES = f"""
    WITH likes AS (SELECT DISTINCT user_id, movie_id FROM {sql.RATINGS} WHERE rating >= 4),
    fans AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM likes QUALIFY n >= 10),
    premises AS (
        SELECT user_id, a.movie_id AS first_id, b.movie_id AS second_id,
               count(*) OVER (PARTITION BY a.movie_id, b.movie_id) AS n_if
        FROM fans a JOIN fans b USING (user_id) WHERE a.movie_id <= b.movie_id QUALIFY n_if >= 10)
    SELECT first_id, second_id, movie_id AS then_id, n_if, count(*) AS n_all,
           count(*) / n_if AS confidence,
           count(*) / n_if / (max(n) / (SELECT count(DISTINCT user_id) FROM likes)) AS lift
    FROM premises JOIN fans USING (user_id) WHERE movie_id NOT IN (first_id, second_id)
    GROUP BY 1, 2, 3, 4 HAVING n_all >= 10 AND 2 * n_all >= n_if"""

BECAUSE_YOU_LIKED = f"""
    WITH scored AS (
        SELECT user_id, similar_id AS movie_id, round(sum(sim), 10) AS score,
               first(liked.movie_id ORDER BY sim DESC, liked.movie_id) AS because_id
        FROM {sql.highest(sql.RATINGS)} liked JOIN ({SIMILAR_MOVIES}) USING (movie_id)
        WHERE rating >= 4 GROUP BY 1, 2)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank,
           movie_id, score, because_id
    FROM scored SEMI JOIN movies USING (movie_id) ANTI JOIN {sql.RATINGS} USING (user_id, movie_id)
    QUALIFY rank <= 5"""
