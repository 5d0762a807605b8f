"""Scratch folders and materialized intermediate tables in the cluster's shared storage."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelwise.sizing import estimated_bytes
from reelwise.sources import storage

MAX_CONCURRENT_RUNS = 6
MAX_CONCURRENT_TRIAL_BYTES = 64 * 2**20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwise-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/reelwise/{name}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create a scratch folder and return its path.

    It is deleted when the application or an enclosing ``short_lived_tables`` block exits.
    """
    path = new_folder(spark, name)
    storage.create_temp_folder(spark, path)
    _scoped_folders.get([]).append(path)
    return path


def output_path(spark: SparkSession, folder: str | None, name: str) -> str:
    """Return the path of output ``name`` under ``folder``, defaulting to a new folder."""
    return f"{folder or new_folder(spark, 'output')}/{name}"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch folder and read the result back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives Spark accurate
    size statistics.
    """
    path = create_scratch_folder(rows.sparkSession, name)
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, name: str, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the SQL aggregates observed during the write."""
    observation = Observation()
    metrics = [F.expr(sql).alias(alias) for alias, sql in aggregates.items()]
    return materialize(rows.observe(observation, *metrics), name), observation.get


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, so that no Python worker is needed."""
    structs = F.array(
        *[F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    )
    return spark.range(1, numPartitions=1).select(F.inline(structs))


def lazy_table(factory: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that calls ``factory`` on first use and memoizes the result.

    The table's scratch folders belong to the scope in which ``lazy_table`` was called.
    """
    context = copy_context()
    lock = threading.Lock()
    cache = []

    def get_table() -> DataFrame:
        with lock:
            if not cache:
                cache.append(context.run(factory))
        return cache[0]

    return get_table


@contextmanager
def _track_scratch_folders(made: list[str]) -> Iterator[None]:
    token = _scoped_folders.set(made)
    try:
        yield
    finally:
        _scoped_folders.reset(token)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within the block when it exits."""
    scratch_folders: list[str] = []
    try:
        with _track_scratch_folders(scratch_folders):
            yield
    finally:
        for path in scratch_folders:
            storage.delete_temp_folder(spark, path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, so that files don't accumulate across steps."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


class StepCheckpointer:
    """Limits scratch storage in loops where each step depends only on the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark, self._of_last_step = spark, []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run a step, then delete the previous step's scratch folders."""
        scratch_folders: list[str] = []
        try:
            with _track_scratch_folders(scratch_folders):
                yield
        finally:
            _scoped_folders.get([]).extend(scratch_folders)
        for path in self._of_last_step:
            storage.delete_temp_folder(self._spark, path)
        self._of_last_step = scratch_folders


def run_trials(df: DataFrame, func: Callable, inputs: Iterable) -> list:
    """Call ``func`` on each input, for trials that need many times the disk space of ``df``.

    Concurrency decreases as the stored size of ``df`` grows. Each trial's scratch folders and
    shuffle files are deleted when it ends, so ``func`` must return values, not DataFrames.
    """
    spark = df.sparkSession

    def run_trial(item):
        with short_lived_tables(spark):
            return func(item)

    max_concurrency = MAX_CONCURRENT_TRIAL_BYTES // max(estimated_bytes(df), 1)
    with releasing_shuffles(spark):
        return run_concurrently(
            spark, run_trial, inputs, min(max(max_concurrency, 1), MAX_CONCURRENT_RUNS)
        )


def run_concurrently(
    spark: SparkSession,
    func: Callable,
    inputs: Iterable,
    n_threads: int = MAX_CONCURRENT_RUNS,
) -> list:
    """Call ``func`` on each input in a thread pool, so that small stages don't idle the cluster.

    Scratch folders created by the threads belong to the caller's scope.
    """
    with ThreadPoolExecutor(n_threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in inputs
        ]
        return [future.result() for future in futures]
