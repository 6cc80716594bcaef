"""Helpers for small files and write-once directories on any Hadoop-compatible file system.

Existing paths are never overwritten or deleted.
"""

import json
import logging
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_MAX_LOGGED_ROWS = 60

logger = logging.getLogger(__name__)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_json(spark: SparkSession, content: Any, path: str) -> None:
    """Write a small document, such as fitted parameters, as a new JSON file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by `write_json`."""
    return json.loads(spark.read.text(path, wholetext=True).first().value)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back as a DataFrame."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commit_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Idempotently commit a micro-batch to a table read by `read_committed_batches`.

    Each attempt writes to its own directory, then creates an empty commit marker with the same name. A batch
    replayed after a failure thus appears atomically and exactly once, even on stores without directory renames.
    """
    if not _list_commit_markers(df.sparkSession, table_path, str(batch_id)):
        attempt_id = f"{batch_id}-{uuid.uuid4().hex}"
        df.write.parquet(f"{table_path}/{attempt_id}")
        file_system, marker_path = _get_filesystem_and_path(
            df.sparkSession, f"{table_path}/_committed/{attempt_id}"
        )
        file_system.create(marker_path, False).close()


def read_committed_batches(
    spark: SparkSession, table_path: str, schema: str
) -> DataFrame:
    """Read the batches committed by `commit_batch`, or return an empty DataFrame if there are none."""
    batch_paths = {
        name.partition("-")[0]: f"{table_path}/{name}"
        for name in sorted(_list_commit_markers(spark, table_path, "*"))
    }
    return spark.read.schema(schema).parquet(*batch_paths.values())


def _list_commit_markers(
    spark: SparkSession, table_path: str, batch_pattern: str
) -> list[str]:
    file_system, pattern = _get_filesystem_and_path(
        spark, f"{table_path}/_committed/{batch_pattern}-*"
    )
    return [
        status.getPath().getName() for status in file_system.globStatus(pattern) or []
    ]


def report_values(spark: SparkSession, values: Any, output_dir: str, name: str) -> None:
    """Log summary metrics and write them to `<name>.json` in `output_dir`."""
    logger.info("%s: %s", name, values)
    write_json(spark, values, f"{output_dir}/{name}.json")


def report_table(summary: DataFrame, output_dir: str, name: str) -> None:
    """Write a summary table as JSON Lines to `<output_dir>/<name>` and log its first rows."""
    path = f"{output_dir}/{name}"
    summary.write.json(path, ignoreNullFields=False)
    if logger.isEnabledFor(logging.INFO):
        lines = summary.sparkSession.read.text(path).take(_MAX_LOGGED_ROWS)
        logger.info(
            "%s, kept in %s:\n%s", name, path, "\n".join(line.value for line in lines)
        )
