"""Streaming jobs that track rating activity. Withdrawals don't retract earlier ratings here."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.utc import (
    SECONDS_PER_DAY,
    periods_since_epoch,
    utc_date,
    utc_hour,
)
from reelwise.operators.joins import join_lookups, anti_join
from reelwise.operators.quality import MIN_RATED_MOVIES
from reelwise.operators.ranking import top_n
from reelwise.sources.tables import SCHEMAS
from reelwise.streaming.base import (
    StreamJob,
    add_to_totals,
    state_expiry_time,
    filter_valid_rating_events,
    drop_late_events,
    deduplicate_events,
)
from reelwise.workspace import materialize

MAX_DELAY_HOURS = 24
TRENDING_DAYS = 7
TRENDING_MOVIES = 10
SESSION_GAP_SECONDS = 30 * 60

_MICROS_PER_SECOND = 1_000_000


class HourlyRatings(StreamJob):
    """Counts ratings and distinct users per UTC hour.

    Events that have no event time or exceed the allowed lateness are quarantined in ``set_aside``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.set_aside = self.table("set_aside", SCHEMAS["rating_events"])
        self.hours = self.table(
            "hours",
            "hour_start timestamp, n_ratings bigint, n_users bigint, stars double",
            "hour_start",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Deduplicate events and add one marker row (null ``event_id``) per user and hour."""
        delay = F.unix_micros("received_at") - F.unix_micros("rated_at")
        is_on_time = delay <= MAX_DELAY_HOURS * 3_600 * _MICROS_PER_SECOND
        hour = F.when(is_on_time, utc_hour("rated_at"))
        events = filter_valid_rating_events(stream).withColumn("hour_start", hour)
        expiry_seconds = F.unix_seconds("hour_start") + (MAX_DELAY_HOURS + 1) * 3_600
        user_hours = drop_late_events(events).select(
            "hour_start", "user_id", state_expiry_time(events, expiry_seconds)
        )
        user_markers = user_hours.dropna().dropDuplicates().drop("closes_at")
        return deduplicate_events(events).unionByName(
            user_markers, allowMissingColumns=True
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.set_aside.add(batch.filter("hour_start IS NULL"), label)
        deltas = batch.filter("hour_start IS NOT NULL").selectExpr(
            "hour_start",
            "int(event_id IS NOT NULL) AS n_ratings",
            "int(event_id IS NULL) AS n_users",
            "rating AS stars",
        )
        add_to_totals(self.hours, deltas, label)

    def result(self) -> DataFrame:
        return self.hours.read().selectExpr(
            "* EXCEPT (stars)", "try_divide(stars, n_ratings) AS mean_rating"
        )


class TrendingMovies(StreamJob):
    """Maintains the top movies by distinct user count for each sliding window of seven UTC days."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self._movies = movies
        self.charts = self.table(
            "charts",
            "window_start date, rank bigint, movie_id bigint, n_users bigint, mean_rating double",
            "window_start",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate by window and movie, counting users from separate deduplicated rows."""
        day = utc_date("received_at")
        window_starts = F.sequence(F.date_sub(day, TRENDING_DAYS - 1), day)
        window = F.explode(window_starts).alias("window_start")
        events = filter_valid_rating_events(stream)
        window_end_day = F.unix_date("window_start").cast("bigint") + TRENDING_DAYS
        expires_at = state_expiry_time(events, window_end_day * SECONDS_PER_DAY)
        ratings = (
            deduplicate_events(events)
            .select(window, "movie_id", "rating")
            .select("*", expires_at)
        )
        users = (
            drop_late_events(events)
            .select(window, "movie_id", "user_id")
            .select("*", expires_at)
        )
        return (
            ratings.unionByName(users.dropDuplicates(), allowMissingColumns=True)
            .groupBy("window_start", "closes_at", "movie_id")
            .agg(
                F.count("user_id").alias("n_users"),
                F.avg("rating").alias("mean_rating"),
            )
            .drop("closes_at")
        )

    def store(self, batch: DataFrame, label: str) -> None:
        # Counts never decrease, so a movie can only enter the top N when its own count changes.
        unchanged = self.charts.rows_of(batch.select("window_start")).join(
            batch, ["window_start", "movie_id"], "left_anti"
        )
        candidates = unchanged.drop("rank").unionByName(batch)
        order_by = [F.desc("n_users"), "movie_id"]
        self.charts.add(
            top_n(candidates, ["window_start"], order_by, TRENDING_MOVIES), label
        )

    def result(self) -> DataFrame:
        joined = self.charts.read().join(self._movies, "movie_id", "left")
        return joined.select(
            "window_start", "rank", "movie_id", "title", "n_users", "mean_rating"
        )


class RatingSessions(StreamJob):
    """Sessionizes each user's ratings. A late event may extend a session or merge two."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = self.table(
            "sessions",
            "user_id bigint, started_at timestamp, ended_at timestamp,"
            " n_ratings bigint, stars double",
            "user_id",
            "started_at",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_events(
            filter_valid_rating_events(stream).filter("rated_at IS NOT NULL")
        )

    def store(self, batch: DataFrame, label: str) -> None:
        events = batch.selectExpr(
            "user_id",
            "rated_at AS started_at",
            "rated_at AS ended_at",
            "1 AS n_ratings",
            "rating AS stars",
        )
        # Events in the same gap-sized time bucket always share a session. Pre-aggregating them
        # bounds each user's window partition below by elapsed time rather than event volume.
        buckets = _merge_intervals(
            events, periods_since_epoch("started_at", SESSION_GAP_SECONDS)
        )
        affected_sessions = materialize(self._within_reach(batch), "reopened-sessions")
        intervals = affected_sessions.unionByName(buckets)

        user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
        prev_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = F.unix_micros("started_at") - F.unix_micros(prev_end)
        flagged = intervals.withColumn(
            "is_start", gap > SESSION_GAP_SECONDS * _MICROS_PER_SECOND
        )
        sessions = _merge_intervals(flagged, F.count_if("is_start").over(user_window))
        self.sessions.add(sessions, label, clearing=affected_sessions)

    def _within_reach(self, batch: DataFrame) -> DataFrame:
        """Return stored sessions within one session gap of their user's time range in ``batch``."""
        gap = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
        time_bounds = batch.groupBy("user_id").agg(
            F.expr(f"min(rated_at) - {gap} AS earliest"),
            F.expr(f"max(rated_at) + {gap} AS latest"),
        )
        return (
            join_lookups(
                self.sessions.rows_of(batch.select("user_id")), user_id=time_bounds
            )
            .filter("ended_at >= earliest AND started_at <= latest")
            .drop("earliest", "latest")
        )

    def result(self) -> DataFrame:
        sessions = self.sessions.read()
        return sessions.selectExpr(
            "* EXCEPT (stars)", "stars / n_ratings AS mean_rating"
        )


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.withColumn("span_group", group_key)
        .groupBy("user_id", "span_group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("stars").alias("stars"),
        )
        .drop("span_group")
    )


class NewUsersReady(StreamJob):
    """Records new users in ``ready`` once they have rated ``MIN_RATED_MOVIES`` distinct movies.

    New users are those absent from ``known_ratings``, as snapshotted when the job first starts.
    """

    def __init__(self, spark: SparkSession, folder: str, known_ratings: DataFrame):
        super().__init__(spark, folder)
        known_users = self.table("known_users", "user_id bigint")
        if known_users.last_label() is None:
            known_users.replace(known_ratings.select("user_id").distinct())
        self._known_users = known_users.read()
        self.first_ratings = self.table(
            "first_ratings",
            "user_id bigint, movie_id bigint, first_at timestamp",
            "user_id",
            "movie_id",
        )
        self.ready = self.table(
            "ready",
            "user_id bigint, first_at timestamp, ready_at timestamp, n_movies bigint",
            "user_id",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_rating_events(stream).selectExpr(
            "user_id", "movie_id", "received_at AS first_at"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        updates = materialize(anti_join(batch, self._known_users), "new-ratings")
        combined = updates.union(
            self.first_ratings.rows_of(updates.select("user_id", "movie_id"))
        )
        earliest = combined.groupBy("user_id", "movie_id").agg(
            F.min("first_at").alias("first_at")
        )
        self.first_ratings.add(earliest, label)
        rated_movies = self.first_ratings.rows_of(updates.select("user_id"))
        totals = rated_movies.groupBy("user_id").agg(
            F.min("first_at").alias("first_at"), F.count("*").alias("n_movies")
        )
        ready_times = (
            top_n(rated_movies, ["user_id"], ["first_at"], MIN_RATED_MOVIES)
            .filter(f"rank = {MIN_RATED_MOVIES}")
            .selectExpr("user_id", "first_at AS ready_at")
        )
        self.ready.add(totals.join(ready_times, "user_id"), label)

    def result(self) -> DataFrame:
        return self.ready.read()
