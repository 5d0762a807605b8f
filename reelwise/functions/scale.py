"""The five-star rating scale and conversions between ratings and normalized deviations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 1.0
MAX_RATING = 5.0
MIN_LIKED_RATING = 4.0

# Floating-point sums depend on summation order. Round to this many decimals before ranking or
# comparing with zero, so that ties are broken by id rather than by floating-point error.
SIMILARITY_DECIMALS = 10
PREDICTION_DECIMALS = 9


def _to_columns(*values: Column | str) -> list[Column]:
    return [F.col(value) if isinstance(value, str) else value for value in values]


def is_valid_rating() -> Column:
    """Check that both ids are present and the rating is in range. Never evaluates to null."""
    return F.expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
        f" AND rating >= {MIN_RATING} AND rating <= {MAX_RATING}"
    )


def deviation(rating: Column | str, mean: Column | str) -> Column:
    """Return a rating's deviation from the user's mean, normalized to [-1, 1]."""
    rating, mean = _to_columns(rating, mean)
    diff = rating - mean
    return (
        F.when(rating > mean, diff / (MAX_RATING - mean))
        .when(rating < mean, diff / (mean - MIN_RATING))
        .otherwise(0.0)
    )


def predict_rating(mean: Column | str, norm_deviation: Column | str) -> Column:
    """Convert a normalized deviation to a rating, falling back to ``mean`` if it is null."""
    mean, norm_deviation = _to_columns(mean, norm_deviation)
    return (
        F.when(norm_deviation > 0, mean + norm_deviation * (MAX_RATING - mean))
        .when(norm_deviation < 0, mean + norm_deviation * (mean - MIN_RATING))
        .otherwise(mean)
    )


def popularity_adjustment(
    n_ratings: Column | str, max_n_ratings: Column | str
) -> Column:
    """Return an adjustment of -0.5 to 0.5 stars that grows with rating count, or -1 if unrated."""
    n_ratings, max_n_ratings = _to_columns(n_ratings, max_n_ratings)
    adjustment = F.tanh(n_ratings.cast("double") * n_ratings / max_n_ratings) - 0.5
    return F.when(n_ratings > 0, adjustment).otherwise(-1.0)


def clamp_rating(rating: Column | str) -> Column:
    """Clamp ``rating`` to the valid rating range."""
    return F.least(F.greatest(rating, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def round_half_away_from_zero(value: Column | str, decimals: int) -> Column:
    """Round half away from zero using double arithmetic.

    The built-in function uses BigDecimal, which is too slow to call once per user pair.
    """
    (value,) = _to_columns(value)
    factor = 10.0**decimals
    return (value * factor + F.signum(value) * 0.5).cast("bigint") / factor


def recommendation_order() -> list[Column]:
    """Return the sort keys for recommendations: prediction descending, then movie id ascending."""
    return [
        round_half_away_from_zero("prediction", PREDICTION_DECIMALS).desc(),
        F.col("movie_id"),
    ]
