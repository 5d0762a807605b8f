"""DuckDB SQL equivalents of the ``ingestion`` queries."""

from reelwise.plans import shared_sql as sql

LOAD_RATING_FILES = f"SELECT * FROM {sql.RATING_LINES}"

CHECK_RATING_FILES = """
    SELECT file_id, file_name, expected_lines, coalesce(n, 0) AS n_lines,
           CASE WHEN file_id NOT IN (SELECT file_id FROM rating_files) THEN 'unlisted'
                WHEN n_lines = expected_lines THEN 'ok'
                WHEN n_lines = 0 THEN 'missing'
                WHEN expected_lines IS NULL THEN 'undeclared'
                WHEN n_lines < expected_lines THEN 'short' ELSE 'long' END AS status
    FROM rating_files
    FULL JOIN (SELECT file_id, count(*) AS n FROM rating_lines GROUP BY ALL) USING (file_id)"""

LOAD_PERSONAL_FILES = f"SELECT * EXCLUDE (line) FROM {sql.PERSONAL_LINES}"

CHECK_PERSONAL_FILES = f"""
    SELECT user_id, count(*) AS n_lines,
           count(*) FILTER (status = 'malformed') AS n_malformed,
           count(*) FILTER (regexp_matches(line, '^[0-9]+;')) AS n_semicolon,
           count(DISTINCT movie_id) AS n_listed,
           count(DISTINCT movie_id) FILTER (status = 'rated') AS n_rated,
           count(DISTINCT movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies))
               AS n_unknown,
           n_rated >= 20 AND n_semicolon = 0 AS usable
    FROM {sql.PERSONAL_LINES} GROUP BY user_id"""

RATINGS_QUALITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
           (SELECT count(*) FROM {table} WHERE user_id IS NULL OR movie_id IS NULL) AS n_missing_id,
           (SELECT count(*) FROM {table} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
               - count(*) AS n_bad_rating,
           count(*) AS n_valid, count(*) - count(DISTINCT (user_id, movie_id)) AS n_repeats,
           (SELECT count(*) FROM (SELECT 1 FROM {sql.valid_ratings(table)} GROUP BY user_id, movie_id
                                  HAVING count(DISTINCT rating) > 1)) AS n_conflicts,
           count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS n_unknown_movie,
           count(*) FILTER (rated_at IS NULL) AS n_missing_time
    FROM {sql.valid_ratings(table)}"""
    for table in ("ratings", "train_ratings", "test_ratings")
)

CHECK_FOLD = f"""
    WITH {sql.means(sql.TRAIN)}
    SELECT (SELECT count(*) FROM learned) AS n_train, count(*) AS n_test,
           count(*) / nullif(count(*) + (SELECT count(*) FROM learned), 0) AS test_share,
           (SELECT count(*) FROM users) AS n_train_users,
           (SELECT count(*) FROM items) AS n_train_movies,
           (SELECT count(*) FROM {sql.TEST} SEMI JOIN learned USING (user_id, movie_id))
               AS n_leaked,
           count(*) FILTER (m IS NULL) AS n_cold_user, count(*) FILTER (n IS NULL) AS n_cold_movie,
           count(*) FILTER (m IS NULL AND n IS NULL) AS n_cold_both
    FROM {sql.with_user_and_movie_stats(sql.TEST)}"""

SPLIT_RATINGS = f"""
    SELECT *, if({sql.FOLD} = 0, 'test', 'train') AS folder FROM {sql.highest(sql.RATINGS)}"""

ADD_PERSONAL_RATINGS = f"""
    SELECT user_id, movie_id, rating, 'stored' AS source FROM {sql.RATINGS} UNION ALL
    SELECT user_id, movie_id, rating, 'personal' FROM {sql.PERSONAL_LINES} WHERE status = 'rated'"""

MERGE_RATING_EVENTS = f"SELECT * FROM {sql.CURRENT_RATINGS}"
