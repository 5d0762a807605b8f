"""DuckDB SQL reference queries for ``refreshes``, each computed as a full rebuild."""

from reelwise.plans import shared_sql as sql

_UPDATED_RATINGS = sql.with_personal(sql.RATINGS)

REFRESH_BASELINE_MODEL = f"""
    SELECT movie_id, later.n - coalesce(earlier.n, 0) AS n_added,
           round(earlier.s, 10) AS old_deviation, round(later.s, 10) AS new_deviation
    FROM (WITH {sql.means(_UPDATED_RATINGS)} FROM items) later
    LEFT JOIN (WITH {sql.means(sql.RATINGS)} FROM items) earlier USING (movie_id)"""

REFRESH_NEIGHBOURS = f"""
    SELECT user_id, neighbour_id, if(earlier.sim IS NULL, 'added', 'dropped') AS change,
           coalesce(earlier.sim, later.sim) AS sim
    FROM (WITH {sql.similarities(_UPDATED_RATINGS)} FROM neighbours WHERE rank <= 30) later
    FULL JOIN (WITH {sql.similarities(sql.RATINGS)} FROM neighbours WHERE rank <= 30) earlier
    USING (user_id, neighbour_id)
    WHERE earlier.sim IS NULL OR later.sim IS NULL"""

REFRESH_RECOMMENDATIONS = f"""
    SELECT * EXCLUDE (title) FROM ({sql.catalogue_recommendations(sql.CURRENT_RATINGS, sql.POPULARITY)})"""
