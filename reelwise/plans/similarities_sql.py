"""DuckDB SQL reference queries for ``similarities``."""

from reelwise.plans import shared_sql as sql

_TRAIN_SIMILARITIES = f"WITH {sql.similarities(sql.TRAIN)}"
_ALL_SIMILARITIES = f"WITH {sql.similarities(sql.RATINGS)}"

COSINE_SCORES = f"""{_TRAIN_SIMILARITIES}
    SELECT user_id, movie_id, d AS deviation, norm AS user_norm, score FROM scores"""

COSINE_PAIRS = f"""{_TRAIN_SIMILARITIES}
    SELECT user_id AS user_a, neighbour_id AS user_b, sim, n_common
    FROM pairs WHERE user_id <= neighbour_id AND sim <> 0"""

JACCARD_PAIRS = f"""{_TRAIN_SIMILARITIES}
    SELECT user_id AS user_a, neighbour_id AS user_b, n_common, n_union, n_common / n_union AS sim
    FROM pairs WHERE user_id < neighbour_id"""

TOP_K_NEIGHBOURS = f"""{_TRAIN_SIMILARITIES}
    SELECT user_id, rank, neighbour_id, sim, n_common FROM neighbours WHERE rank <= 100"""

NEIGHBOUR_LISTS = f"""{_ALL_SIMILARITIES}
    SELECT user_id,
           coalesce(list(neighbour_id ORDER BY rank) FILTER (rank <= 30), []) AS neighbour_ids,
           coalesce(list(sim ORDER BY rank) FILTER (rank <= 30), []) AS sims,
           8 * count(*) FILTER (rank <= 30) AS stored_bytes
    FROM users LEFT JOIN neighbours USING (user_id) GROUP BY user_id"""

TARGET_USER_SIMILARITIES = f"""{_ALL_SIMILARITIES}
    SELECT user_id, neighbour_id AS other_id, sim, n_common / n_union AS jaccard, n_common, rank
    FROM neighbours SEMI JOIN target_users USING (user_id)"""

OVERLAP_HISTOGRAM = f"""{_TRAIN_SIMILARITIES}
    SELECT n_common, count(*) AS n_pairs, count(*) FILTER (is_self) AS n_self_pairs,
           count(*) / sum(count(*)) OVER () AS share
    FROM {sql.ALL_PAIRS} GROUP BY n_common"""

SIMILARITY_COST_BY_MOVIE = f"""{_TRAIN_SIMILARITIES}
    SELECT movie_id, n AS n_raters, n * (n + 1) // 2 AS n_products,
           row_number() OVER (ORDER BY n DESC, movie_id) AS rank,
           sum(n_products) OVER (ORDER BY n DESC, movie_id) / sum(n_products) OVER ()
               AS running_share
    FROM items"""

SIMILARITY_WORKLOAD = f"{_TRAIN_SIMILARITIES} SELECT * FROM {sql.PAIR_SIZES}"

KNN_STORAGE = f"{_ALL_SIMILARITIES} SELECT * FROM {sql.NEIGHBOUR_SIZES}"

NEIGHBOUR_INFLUENCE = f"""{_ALL_SIMILARITIES}, links AS (SELECT * FROM neighbours WHERE rank <= 30)
    SELECT user_id,
           (SELECT count(*) FROM links l WHERE l.user_id = u.user_id) AS n_neighbours,
           (SELECT count(*) FROM links l WHERE l.neighbour_id = u.user_id) AS n_followers,
           (SELECT count(*) FROM links a
            JOIN links b ON a.user_id = b.neighbour_id AND a.neighbour_id = b.user_id
            WHERE a.user_id = u.user_id) AS n_mutual,
           (SELECT coalesce(sum(abs(sim)), 0) FROM links l WHERE l.neighbour_id = u.user_id)
               AS influence
    FROM users u"""

SIMILAR_MOVIES = f"""{_ALL_SIMILARITIES},
    columns_of AS (SELECT *, sqrt(sum(d * d) OVER (PARTITION BY movie_id)) AS norm FROM deviations),
    movie_pairs AS (
        SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
               round(sum(a.d * b.d) / nullif(max(a.norm * b.norm), 0), 10) AS sim
        FROM columns_of a JOIN columns_of b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY 1, 2)
    SELECT movie_id,
           row_number() OVER (PARTITION BY movie_id ORDER BY sim DESC, similar_id) AS rank,
           similar_id, sim, n_common
    FROM movie_pairs WHERE n_common >= 3 AND sim > 0 QUALIFY rank <= 10"""

TASTE_COMMUNITIES = f"""
    WITH RECURSIVE {sql.similarities(sql.RATINGS)},
    closest AS (SELECT user_id, neighbour_id FROM neighbours WHERE rank <= 3 AND sim > 0),
    links AS (SELECT * FROM closest INTERSECT SELECT neighbour_id, user_id FROM closest),
    reach(user_id, reached) AS (
        SELECT user_id, user_id FROM users UNION
        SELECT reach.user_id, neighbour_id FROM reach JOIN links ON links.user_id = reached)
    SELECT user_id, min(reached) AS community_id, count(*) AS n_members FROM reach GROUP BY ALL"""
