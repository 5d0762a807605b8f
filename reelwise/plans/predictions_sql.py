"""DuckDB SQL equivalents of the ``predictions`` queries."""

from reelwise.plans import shared_sql as sql

_MEANS = f"WITH {sql.means(sql.TRAIN)}"
_SIMILARITIES = f"WITH {sql.similarities(sql.TRAIN)}"
_TEST_WITH_STATS = sql.with_user_and_movie_stats(sql.TEST)

PREDICT_GLOBAL_MEAN = f"""{_MEANS}
    SELECT user_id, movie_id, rating, {sql.GLOBAL_MEAN} AS prediction
    FROM {sql.TEST} WHERE EXISTS (FROM learned)"""

PREDICT_USER_MEAN = f"""{_MEANS}
    SELECT user_id, movie_id, rating, m AS prediction FROM {_TEST_WITH_STATS} WHERE m IS NOT NULL"""

PREDICT_MOVIE_MEAN = f"""{_MEANS}
    SELECT user_id, movie_id, rating, coalesce(movie_mean, {sql.GLOBAL_MEAN}) AS prediction
    FROM {_TEST_WITH_STATS} WHERE EXISTS (FROM learned)"""

PREDICT_BASELINE = f"""{_MEANS}
    SELECT user_id, movie_id, rating, {sql.BASELINE} AS prediction,
           round(abs(rating - prediction), 9) AS abs_error
    FROM {_TEST_WITH_STATS} WHERE m IS NOT NULL"""

PREDICT_POPULARITY = f"""{_MEANS}
    SELECT user_id, movie_id, rating, {sql.POPULARITY} AS prediction
    FROM {_TEST_WITH_STATS} WHERE m IS NOT NULL"""

PREDICT_COSINE = f"""{_SIMILARITIES}
    SELECT user_id, movie_id, rating, cosine AS prediction
    FROM {sql.predict_from_all_raters(sql.TEST)} WHERE m IS NOT NULL"""

PREDICT_JACCARD = f"""{_SIMILARITIES}
    SELECT user_id, movie_id, rating, jaccard AS prediction
    FROM {sql.predict_from_all_raters(sql.TEST)} WHERE m IS NOT NULL"""

PREDICT_KNN = f"""{_SIMILARITIES}
    SELECT user_id, movie_id, rating, prediction, n_neighbours
    FROM {sql.predict_from_neighbours(sql.TEST, "100")} WHERE m IS NOT NULL"""

PREDICT_WITH_FALLBACK = f"""{_SIMILARITIES}
    SELECT user_id, movie_id,
           if(weight > 0, prediction, coalesce({sql.BASELINE}, movie_mean, {sql.GLOBAL_MEAN}))
               AS prediction,
           CASE WHEN weight > 0 THEN 'knn' WHEN m + n IS NOT NULL THEN 'baseline'
                WHEN m IS NOT NULL THEN 'user' WHEN n IS NOT NULL THEN 'movie'
                ELSE 'global' END AS source
    FROM {sql.predict_from_neighbours(sql.highest(sql.TEST), "100")} WHERE EXISTS (FROM learned)"""
