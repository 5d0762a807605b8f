"""Size estimates for choosing broadcast joins and task counts."""

from pyspark.sql import DataFrame, SparkSession

MIN_STORED_BYTES_PER_TASK = 2**20
STORED_BYTES_PER_SORT = 8 * 2**20
MAX_WAVES = 16


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a stored table, an overestimate after a join."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold >= 0 and estimated_bytes(table) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate the task count for a stage that is compute-heavy relative to its input size.

    By default, Spark would partition by input size and leave most cores idle. This assigns one
    task per core and scales up with the input, capped at the session's shuffle partitions.
    """
    spark = inputs[0].sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    max_tasks = get_shuffle_partitions(spark)
    if max_tasks <= n_cores:
        return max_tasks
    return min(
        max(sum(map(estimated_bytes, inputs)) // MIN_STORED_BYTES_PER_TASK, n_cores),
        max_tasks,
    )


def estimate_wave_count(
    stored_table: DataFrame, n_tasks: int, bytes_per_task: int
) -> int:
    """Estimate the waves of ``n_tasks`` tasks needed to keep partitions under ``bytes_per_task``."""
    return estimated_bytes(stored_table) // (n_tasks * bytes_per_task) + 1


def estimate_sort_tasks(stored_table: DataFrame) -> int:
    """Estimate the task count needed to sort each partition of a table in memory."""
    n_tasks = estimate_task_count(stored_table)
    return n_tasks * min(
        estimate_wave_count(stored_table, n_tasks, STORED_BYTES_PER_SORT), MAX_WAVES
    )
