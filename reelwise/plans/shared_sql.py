"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favours simplicity over performance, using all-pairs joins where they are simplest. It is
a reference implementation for small tables and shares no code with the Spark queries.
"""

# DuckDB prunes a range predicate that Parquet statistics imply, but those statistics ignore NaN.
_RATING_IN_RANGE = "isfinite(rating) AND rating BETWEEN 1 AND 5"

IS_VALID_RATING = f"user_id IS NOT NULL AND movie_id IS NOT NULL AND {_RATING_IN_RANGE}"
IS_USABLE_EVENT = f"user_id IS NOT NULL AND movie_id IS NOT NULL AND (withdrawn OR {_RATING_IN_RANGE})"
ORDER_BY_PREDICTION = "ORDER BY round(prediction, 9) DESC, movie_id"
SWEEP_KS = "10, 30, 50, 100, 200, 300, 400, 800, 943"
FOLD = "((user_id::HUGEINT + 2 * movie_id::HUGEINT) % 5 + 5) % 5"
DEVIATION = """CASE WHEN rating > m THEN (rating - m) / (5 - m)
                    WHEN rating < m THEN (rating - m) / (m - 1) ELSE 0 END"""


def utc_date_trunc(unit: str, timestamp: str) -> str:
    """Truncate a timestamp to the start date of its UTC day, month or quarter."""
    return f"date_trunc('{unit}', make_timestamp(epoch_us({timestamp})))::DATE"


def valid_ratings(table: str) -> str:
    """Select the valid rows of a ratings table."""
    return f"(SELECT * FROM {table} WHERE {IS_VALID_RATING})"


def highest(ratings: str) -> str:
    """Deduplicate ratings, keeping the highest for each user and movie."""
    return (
        f"(SELECT user_id, movie_id, max(rating) AS rating FROM {ratings} GROUP BY ALL)"
    )


RATINGS = valid_ratings("ratings")
TRAIN = valid_ratings("train_ratings")
TEST = valid_ratings("test_ratings")


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


RATING_LINES = rf"""(
    WITH fields AS (
        SELECT *, {_trim("string_split(line, chr(9))[1]")} AS a,
                  {_trim("string_split(line, chr(9))[2]")} AS b,
                  {_trim("string_split(line, chr(9))[3]")} AS c
        FROM rating_lines),
    judged AS (
        SELECT *, CASE WHEN c IS NULL THEN 'too_few_fields'
                       WHEN NOT regexp_full_match(a, '[0-9]{{1,18}}')
                         OR NOT regexp_full_match(b, '[0-9]{{1,18}}') THEN 'bad_id'
                       WHEN NOT regexp_full_match(c, '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
                       WHEN try_cast(c AS DOUBLE) BETWEEN 1 AND 5 THEN 'ok'
                       ELSE 'off_scale' END AS status
        FROM fields)
    SELECT line_id, file_id, folder, status,
           if(status = 'ok', try_cast(a AS BIGINT), NULL) AS user_id,
           if(status = 'ok', try_cast(b AS BIGINT), NULL) AS movie_id,
           if(status = 'ok', try_cast(c AS DOUBLE), NULL) AS rating
    FROM judged)"""

PERSONAL_LINES = rf"""(
    WITH cut AS (SELECT *, string_split(line, ',') AS parts FROM personal_lines),
    fields AS (
        SELECT *, {_trim("parts[1]")} AS head, {_trim("parts[-1]")} AS tail,
               len(parts) > 2 AND regexp_full_match(tail, '([0-9]+(\.[0-9]+)?)?') AS has_field
        FROM cut),
    judged AS (
        SELECT *, array_to_string(if(has_field, parts[2:-2], parts[2:]), ',') AS name,
               CASE WHEN len(parts) < 2 OR NOT regexp_full_match(head, '[0-9]{{1,18}}')
                         THEN 'malformed'
                    WHEN NOT has_field OR tail = '' THEN 'unrated'
                    WHEN try_cast(tail AS DOUBLE) BETWEEN 1 AND 5 THEN 'rated'
                    ELSE 'malformed' END AS status
        FROM fields)
    SELECT line_id, user_id, line, status,
           if(status <> 'malformed', try_cast(head AS BIGINT), NULL) AS movie_id,
           if(status <> 'malformed', {_trim("name")}, NULL) AS title,
           if(status = 'rated', try_cast(tail AS DOUBLE), NULL) AS rating
    FROM judged)"""


def with_personal(ratings: str) -> str:
    """Union the given ratings with those parsed from the personal files."""
    return f"""(
        SELECT user_id, movie_id, rating FROM {ratings} UNION ALL
        SELECT user_id, movie_id, rating FROM {PERSONAL_LINES} WHERE status = 'rated')"""


CURRENT_RATINGS = f"""(
    SELECT user_id, movie_id, rating, rated_at, event_id
    FROM (SELECT *, false AS withdrawn FROM {RATINGS} UNION ALL BY NAME
          SELECT * FROM rating_events WHERE {IS_USABLE_EVENT})
    QUALIFY NOT withdrawn AND 1 = row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC))"""


def predict(mean: str, deviation: str) -> str:
    """Convert a mean and a normalized deviation to a predicted rating."""
    return f"({mean} + coalesce({deviation}, 0) * if({deviation} > 0, 5 - {mean}, {mean} - 1))"


def means(ratings: str) -> str:
    """Build CTEs ``learned``, ``users`` (mean m), ``deviations`` (d) and ``items`` (mean d as s)."""
    return f"""
    learned AS (SELECT user_id, movie_id, rating FROM {ratings}),
    users AS (
        SELECT user_id, count(*) AS n_user,
               if(min(rating) = max(rating), min(rating), avg(rating)) AS m
        FROM learned GROUP BY ALL),
    deviations AS (
        SELECT *, {DEVIATION} AS d FROM learned JOIN users USING (user_id)),
    items AS (
        SELECT movie_id, count(*) AS n, avg(rating) AS movie_mean, avg(d) AS s
        FROM deviations GROUP BY ALL)"""


GLOBAL_MEAN = "(SELECT avg(rating) FROM learned)"
BASELINE = predict("m", "s")
POPULARITY_ADJUSTMENT = "coalesce(tanh(n * n / (SELECT max(n) FROM items)) - 0.5, -1)"
POPULARITY = f"least(greatest({BASELINE} + {POPULARITY_ADJUSTMENT}, 1), 5)"
MEAN_METHODS = "(SELECT unnest(['global', 'user', 'movie', 'baseline']) AS method)"
MEAN_PREDICTION = f"""
    CASE method WHEN 'global' THEN {GLOBAL_MEAN} WHEN 'user' THEN m
                WHEN 'movie' THEN coalesce(movie_mean, {GLOBAL_MEAN})
                WHEN 'baseline' THEN {BASELINE} END"""


def with_user_and_movie_stats(relation: str) -> str:
    """Left join the user and movie statistics onto a relation."""
    return f"(FROM {relation} LEFT JOIN users USING (user_id) LEFT JOIN items USING (movie_id))"


def similarities(ratings: str) -> str:
    """Extend ``means`` of the deduplicated ratings with CTEs ``scores``, ``pairs`` and ``neighbours``."""
    return f"""{means(highest(ratings))},
    scores AS (
        SELECT *, sqrt(sum(d * d) OVER (PARTITION BY user_id)) AS norm,
               if(norm = 0, 0, d / norm) AS score
        FROM deviations),
    pairs AS (
        SELECT a.user_id, b.user_id AS neighbour_id, round(sum(a.score * b.score), 10) AS sim,
               count(*) AS n_common, max(a.n_user + b.n_user) - count(*) AS n_union
        FROM scores a JOIN scores b USING (movie_id) GROUP BY 1, 2),
    neighbours AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY sim DESC, neighbour_id) AS rank
        FROM pairs WHERE user_id <> neighbour_id)"""


ALL_PAIRS = """(
    SELECT a.user_id = b.user_id AS is_self, coalesce(n_common, 0) AS n_common, sim
    FROM users a JOIN users b ON a.user_id <= b.user_id
    LEFT JOIN pairs ON pairs.user_id = a.user_id AND neighbour_id = b.user_id)"""

PAIR_SIZES = f"""(
    SELECT count(*) AS n_similarities, min(n_common) AS overlap_min, max(n_common) AS overlap_max,
           avg(n_common) AS overlap_mean, stddev_pop(n_common) AS overlap_stddev,
           8 * count(*) FILTER (sim <> 0) AS nonzero_bytes
    FROM {ALL_PAIRS})"""

NEIGHBOUR_SIZES = f"""(
    SELECT k, 8 * (SELECT count(*) FROM neighbours WHERE rank <= k) AS stored_bytes,
           8589934592 // (24 * k) AS users_in_ram
    FROM (SELECT unnest([{SWEEP_KS}])::BIGINT AS k))"""


def predict_from_neighbours(requests: str, k_values: str) -> str:
    """Add ``k, weight, n_neighbours, prediction`` to the requests for each k in ``k_values``."""
    return f"""(
        WITH sizes AS (SELECT unnest([{k_values}])::BIGINT AS k),
        votes AS (
            SELECT k, l.user_id, movie_id, sum(abs(sim)) AS weight, count(*) AS n_votes,
                   sum(sim * d) / nullif(sum(abs(sim)), 0) AS shift
            FROM neighbours l JOIN deviations v ON v.user_id = l.neighbour_id
            SEMI JOIN {requests} r ON r.user_id = l.user_id AND r.movie_id = v.movie_id
            JOIN sizes ON rank <= k GROUP BY ALL)
        SELECT *, coalesce(n_votes, 0) AS n_neighbours, {predict("m", "shift")} AS prediction
        FROM {with_user_and_movie_stats(requests)} CROSS JOIN sizes LEFT JOIN votes USING (k, user_id, movie_id))"""


def predict_from_all_raters(requests: str) -> str:
    """Add ``cosine`` and ``jaccard`` predictions to the requests, using all raters of each movie."""
    return f"""(
        WITH weights AS (
            SELECT *, if(user_id = neighbour_id, 0, n_common / n_union) AS j FROM pairs),
        votes AS (
            SELECT l.user_id, movie_id, sum(sim * d) / nullif(sum(abs(sim)), 0) AS by_cosine,
                   sum(j * d) / nullif(sum(j), 0) AS by_jaccard
            FROM weights l JOIN deviations v ON v.user_id = l.neighbour_id
            SEMI JOIN {requests} r ON r.user_id = l.user_id AND r.movie_id = v.movie_id
            GROUP BY ALL)
        SELECT *, {predict("m", "by_cosine")} AS cosine, {predict("m", "by_jaccard")} AS jaccard
        FROM {with_user_and_movie_stats(requests)} LEFT JOIN votes USING (user_id, movie_id))"""


def unrated(users: str = "users") -> str:
    """Cross join users with the catalogue, excluding the pairs already rated in ``learned``."""
    return f"""(
        SELECT user_id, movie_id, title FROM (SELECT DISTINCT user_id FROM {users})
        CROSS JOIN movies ANTI JOIN learned USING (user_id, movie_id))"""


def top_five(scored: str, partition_by: str = "user_id") -> str:
    """Select the top five rows by prediction in each window partition, with their ``rank``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} {ORDER_BY_PREDICTION}) AS rank
        FROM {scored} WHERE prediction IS NOT NULL QUALIFY rank <= 5)"""


def catalogue_recommendations(ratings: str, prediction: str) -> str:
    """Select each user's top five unrated movies. ``prediction`` may only use the ``means`` CTEs."""
    scored = f"(SELECT *, {prediction} AS prediction FROM {with_user_and_movie_stats(unrated())})"
    return f"""
    WITH {means(ratings)} SELECT user_id, rank, movie_id, title, prediction FROM {top_five(scored)}"""
