"""Last-write-wins resolution of ratings and withdrawals for each user-movie pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scale import is_valid_rating

RATING_KEY = ("user_id", "movie_id")
VERSION_SCHEMA = (
    "user_id bigint, movie_id bigint, event_id bigint, rating double, withdrawn boolean,"
    " rated_at timestamp"
)


def is_usable_event() -> Column:
    """Check that an event has user and movie ids and is either a valid rating or a withdrawal."""
    return is_valid_rating() | F.expr(
        "withdrawn AND user_id IS NOT NULL AND movie_id IS NOT NULL"
    )


def events_to_versions(events: DataFrame) -> DataFrame:
    """Convert usable events to version records. Withdrawals get a null rating."""
    return events.filter(is_usable_event()).selectExpr(
        *RATING_KEY,
        "event_id",
        "IF(withdrawn, NULL, rating) AS rating",
        "withdrawn",
        "rated_at",
    )


def ratings_to_versions(ratings: DataFrame) -> DataFrame:
    """Convert valid ratings to version records with a null ``event_id``."""
    return ratings.filter(is_valid_rating()).selectExpr(
        *RATING_KEY,
        "bigint(NULL) AS event_id",
        "rating",
        "false AS withdrawn",
        "rated_at",
    )


def get_latest_versions(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each user-movie pair's latest version and any named aggregates, batch or streaming.

    Timestamp ties are broken by larger event id, then by higher rating; nulls sort lowest in all
    three. A withdrawal is kept as a tombstone, so a late-arriving older rating can't undo it.
    """
    latest = versions.groupBy(*RATING_KEY).agg(
        F.expr("max(struct(rated_at, event_id, rating, withdrawn)) AS winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return latest.select(*RATING_KEY, "winner.*", *aggregates)
