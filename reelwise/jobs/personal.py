"""Jobs that recommend the top unrated movies to each user who submitted a personal file.

These users' ratings are added to the rating set, and the candidates are the unrated movies listed
in their files. If ``report_path`` is set, results are also written there as a JSON Lines directory.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs.intake import Intake
from reelwise.models.baseline import BaselineModel
from reelwise.models.neighbours import LIST_KS, NeighbourModel
from reelwise.operators.deviations import Tastes
from reelwise.operators.evaluation import label_value
from reelwise.operators.joins import semi_join
from reelwise.operators.mean_predictors import baseline_prediction
from reelwise.operators.shortlists import DEFAULT_TOP_N, get_top_n_per_user
from reelwise.sources.personal_files import listed_movies, extract_personal_ratings
from reelwise.sources.rating_files import is_line_table
from reelwise.sources.sinks import write_output
from reelwise.workspace import materialize, run_concurrently


def baseline_recommendations(
    spark: SparkSession,
    ratings_path: str,
    personal_path: str,
    report_path: str | None = None,
    intake: Intake = Intake(),
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Recommend movies to each user with both the plain and the popularity-adjusted baseline."""
    ratings, candidates = _read_inputs(spark, ratings_path, personal_path, intake)
    model = BaselineModel.fit(ratings)
    variants = {
        "baseline": baseline_prediction(),
        "popularity": model.popularity_prediction(),
    }
    return _build_recommendation_lists(
        model.describe(candidates), "variant", variants, n, report_path
    )


def knn_recommendations(
    spark: SparkSession,
    ratings_path: str,
    personal_path: str,
    report_path: str | None = None,
    intake: Intake = Intake(),
    n: int = DEFAULT_TOP_N,
    ks: Sequence[int] = LIST_KS,
) -> DataFrame:
    """Recommend movies for each k, computing neighbours only for users with a personal file."""
    ratings, candidates = _read_inputs(spark, ratings_path, personal_path, intake)
    model = NeighbourModel.fit(Tastes.fit(ratings), max(ks), users=candidates)
    sweep_df, predictions = model.sweep(candidates, ks)
    return _build_recommendation_lists(sweep_df, "k", predictions, n, report_path)


def _read_inputs(
    spark: SparkSession, ratings_path: str, personal_path: str, intake: Intake
) -> tuple[DataFrame, DataFrame]:
    """Return the combined ratings and the candidates. Files with no user id get an unused one."""
    read_stored = partial(intake.ratings, spark, ratings_path)
    read_personal = partial(intake.personal, spark, personal_path)
    if is_line_table(personal_path):
        # Table rows already have user ids, so this read doesn't depend on the stored ids.
        readers = [read_stored, read_personal]
        stored_ratings, personal_lines = run_concurrently(
            spark, lambda reader: reader(), readers
        )
    else:
        stored_ratings = read_stored()
        personal_lines = read_personal(
            stored_ratings.selectExpr("zeroifnull(max(user_id))").scalar()
        )
    ratings = stored_ratings.union(extract_personal_ratings(personal_lines))
    already_rated = semi_join(ratings, personal_lines.select("user_id"))
    candidates = listed_movies(personal_lines).join(
        already_rated, ["user_id", "movie_id"], "left_anti"
    )
    return ratings, materialize(candidates, "candidates")


def _build_recommendation_lists(
    candidates: DataFrame,
    variant_col: str,
    predictions: Mapping[str | int, Column],
    n: int,
    report_path: str | None,
) -> DataFrame:
    variants = [
        F.struct(label_value(key).alias(variant_col), prediction.alias("prediction"))
        for key, prediction in predictions.items()
    ]
    scored = candidates.filter("user_mean IS NOT NULL").select(
        "user_id", "movie_id", "title", F.inline(F.array(*variants))
    )
    recommendations = get_top_n_per_user(scored, n, variant_col).select(
        "user_id", variant_col, "rank", "movie_id", "title", "prediction"
    )
    if report_path is None:
        return recommendations
    recommendations = materialize(recommendations, "lists")
    entry = F.struct("rank", "movie_id", "title", "prediction")
    entries = F.sort_array(F.collect_list(entry)).alias("movies")
    write_output(
        recommendations.groupBy("user_id", variant_col).agg(entries),
        report_path,
        "json",
    )
    return recommendations
