"""Utilities for checkpointing, scratch directories, partitioning and concurrent jobs."""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENT_JOBS = 8

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
TASK_ROWS_SETTING = "spark.cartcast.taskRows"
DEFAULT_TASK_ROWS = 300_000


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cartcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/cartcast/{prefix}-{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly write `frame` to a reliable checkpoint, which survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def ensure_parallelism(frame: DataFrame, n_rows: int = 0) -> DataFrame:
    """Repartition a scan or checkpoint before expensive per-row work if it has fewer partitions than cores.

    If that work expands the data to `n_rows` rows, also ensure there are enough partitions for that row count.
    """
    spark = frame.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism, compute_task_count(spark, n_rows)
    )
    return (
        frame if frame.rdd.getNumPartitions() >= n_tasks else frame.repartition(n_tasks)
    )


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for `n_rows` rows, using the fewest full task waves that meet the rows-per-task target."""
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        _tasks_per_wave(spark)
        if n_tasks <= _tasks_per_wave(spark)
        else math.ceil(n_tasks / n_cores) * n_cores
    )


def _tasks_per_wave(spark: SparkSession) -> int:
    return min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    )


def repartition_by_size(
    frame: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `n_rows` to limit partition size.

    Adaptive query execution (AQE) only coalesces partitions, and uses compressed size, a poor estimate of the memory
    needed to sort and group them. AQE chooses the partition count only when all rows fit in one wave of tasks.
    """
    n_tasks = compute_task_count(frame.sparkSession, n_rows)
    return (
        frame.repartition(*keys)
        if n_tasks == _tasks_per_wave(frame.sparkSession)
        else frame.repartition(n_tasks, *keys)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to independent items in a thread pool, inheriting the caller's Spark job group.

    On failure or interruption, calls that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables that submit Spark jobs concurrently, and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)


class ResourceBudget:
    """A weighted semaphore for a resource, such as memory, shared by concurrent jobs."""

    def __init__(self) -> None:
        self._taken = 0
        self._returned = threading.Condition()

    @contextmanager
    def holding(self, amount: int, limit: int) -> Iterator[None]:
        """Block until `amount` fits within `limit`, then reserve it until exit. A request above `limit` runs alone."""
        with self._returned:
            self._returned.wait_for(
                lambda: self._taken == 0 or self._taken + amount <= limit
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._returned:
                self._taken -= amount
                self._returned.notify_all()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
