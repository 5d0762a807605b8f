"""Jobs that compute small summary reports from raw rating files.

Each job returns a DataFrame. If ``report_path`` is set, it also writes one nested JSON file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.jobs.intake import Intake
from reelwise.models.all_raters import MEASURES, AllRatersModel
from reelwise.models.baseline import BaselineModel
from reelwise.models.neighbours import SWEEP_KS, NeighbourModel
from reelwise.operators import workload
from reelwise.operators.deviations import Tastes
from reelwise.operators.evaluation import (
    absolute_error,
    compare_errors,
    mae_counting_unseen_as_zero,
)
from reelwise.operators.statistics import spread_of_means
from reelwise.sources.sinks import write_report
from reelwise.workspace import materialize, run_concurrently

# Default baseline mean absolute error (MAE) that reports compare against.
DEFAULT_BASELINE_MAE = 0.7669


def rating_statistics(
    spark: SparkSession,
    ratings_path: str,
    report_path: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Report the global mean rating and the spread of user and movie means around it."""

    def format_report(rows: list[dict]) -> dict:
        means = _index_by_key(rows, "subject", "global_mean")
        return {"global_mean": rows[0]["global_mean"], "means": means}

    return _write_report(
        spread_of_means(intake.ratings(spark, ratings_path)), format_report, report_path
    )


def mean_predictors(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    report_path: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Report the MAE of the global mean, user mean, movie mean and baseline predictors."""
    train, test = intake.fold(spark, train_path, test_path)
    model = BaselineModel.fit(train)
    errors = compare_errors(model.describe(test), "method", model.predictions())
    errors = errors.select("method", "n_test", "n_predicted", "mae")
    return _write_report(
        errors, lambda rows: {"methods": _index_by_key(rows, "method")}, report_path
    )


def similarity_evaluation(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    report_path: str | None = None,
    intake: Intake = Intake(),
    baseline_mae: float = DEFAULT_BASELINE_MAE,
) -> DataFrame:
    """Report the cosine and Jaccard predictors' MAE and the similarity compute and storage costs.

    Test rows for unseen users count as zero error.
    """
    train, test = intake.fold(spark, train_path, test_path)
    model = AllRatersModel(Tastes.fit(train))
    maes = [
        F.avg(F.zeroifnull(absolute_error(measure))).alias(measure)
        for measure in MEASURES
    ]
    queries = [
        lambda: model.predict(test).select(F.struct(*maes).alias("mae")),
        lambda: workload.compute_similarity_sizes(
            model.tastes.user_vectors(), model.hubs, model.seating
        ),
    ]
    errors, sizes = run_concurrently(
        spark, lambda query: materialize(query(), "totals"), queries
    )
    result = sizes.withColumn("mae", errors.scalar()).selectExpr(
        "mae.cosine AS cosine_mae",
        f"mae.cosine - {baseline_mae}D AS cosine_minus_baseline",
        "mae.jaccard AS jaccard_mae",
        "mae.jaccard - mae.cosine AS jaccard_minus_cosine",
        *sizes.columns,
    )

    def format_report(rows: list[dict]) -> dict:
        report = {"cosine": {}, "jaccard": {}, "overlap": {}}
        for column, value in rows[0].items():
            section, name = column.split("_", 1)
            if section in report:
                report[section][name] = value
            else:
                report[column] = value
        return report

    return _write_report(result, format_report, report_path)


def knn_evaluation(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    report_path: str | None = None,
    intake: Intake = Intake(),
    baseline_mae: float = DEFAULT_BASELINE_MAE,
    ks: Sequence[int] = SWEEP_KS,
    ram_bytes: int = workload.RAM_BYTES,
) -> DataFrame:
    """Report the k-NN predictor's MAE and storage for each k, using a single neighbour search.

    Test rows for unseen users count as zero error.
    """
    train, test = intake.fold(spark, train_path, test_path)
    model = NeighbourModel.fit(Tastes.fit(train), max(ks)).stored()
    sweep_df, predictions = model.sweep(test, ks)
    lowest_better_k = F.min(F.expr("IF(mae_minus_baseline < 0, k, NULL)")).over(
        Window.partitionBy()
    )
    result = (
        compare_errors(sweep_df, "k", predictions)
        .select("k", mae_counting_unseen_as_zero().alias("mae"))
        .withColumn("mae_minus_baseline", F.col("mae") - baseline_mae)
        .withColumn("lowest_better", F.col("k").eqNullSafe(lowest_better_k))
        .join(workload.compute_neighbour_storage(model.neighbours, ks, ram_bytes), "k")
    )

    def format_report(rows: list[dict]) -> dict:
        lowest_better_row = next((row for row in rows if row["lowest_better"]), {})
        return {
            "baseline_mae": baseline_mae,
            "lowest_better_k": lowest_better_row.get("k"),
            "lowest_better_minus_baseline": lowest_better_row.get("mae_minus_baseline"),
            "ram_bytes": ram_bytes,
            "neighbourhoods": _index_by_key(rows, "k", "lowest_better"),
        }

    return _write_report(result, format_report, report_path)


def _write_report(
    result: DataFrame,
    format_report: Callable[[list[dict]], dict],
    report_path: str | None,
) -> DataFrame:
    if report_path is None:
        return result
    result = materialize(result, "report")
    rows = [row.asDict() for row in result.collect()]
    write_report(result.sparkSession, format_report(rows), report_path)
    return result


def _index_by_key(rows: list[dict], key: str, *excluded_columns: str) -> dict:
    return {
        row[key]: {
            name: value
            for name, value in row.items()
            if name not in (key, *excluded_columns)
        }
        for row in sorted(rows, key=lambda row: row[key])
    }
