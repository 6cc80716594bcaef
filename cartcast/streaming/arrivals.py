"""File stream source and shared helpers for starting streaming queries and reading their output."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartcast.operators.cleaning import get_valid_rows
from cartcast.runtime import (
    SHUFFLE_PARTITIONS_SETTING,
    session_settings,
    create_small_dataframe,
    compute_task_count,
)
from cartcast.sources.csv_log import CSV_DIALECT
from cartcast.sources.files import exists
from cartcast.sources.schema import EVENT_COLUMNS

CHUNK_ROWS = 100_000

# Bound the number and size of backfill batches so that an interruption loses little uncommitted work.
_MIN_BATCHES = 3
_MAX_CHUNKS_PER_BATCH = 64

# The default state store keeps all keys on the heap; RocksDB spills them to disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for metrics and costs an extra lookup per event.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Arrivals:
    """A streaming source over a directory of Parquet or CSV files, with its batch and trigger settings.

    Without a trigger `interval`, such as '1 minute', the query processes the available files and stops.
    If no CSV value contains a line break, disable `multiline` so large files can be split across tasks.
    `batch_rows` is the estimated row count per micro-batch, if known.
    """

    folder: str
    file_format: str = "parquet"
    files_per_batch: int = 1
    interval: str | None = None
    multiline: bool = True
    batch_rows: int | None = None

    def state_partitions(self, spark: SparkSession) -> int:
        """Return the number of state store partitions to use for this source.

        Every micro-batch opens and commits each store regardless of row count, and AQE never coalesces them.
        The count therefore scales with batch size if known, falling back to the session's shuffle partitions.
        """
        if self.batch_rows is None:
            return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
        return compute_task_count(spark, self.batch_rows)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the files as a streaming DataFrame. A CSV header that does not match the schema fails the query."""
        reader = spark.readStream.format(self.file_format).schema(schema)
        if self.file_format == "csv":
            reader = reader.options(
                **CSV_DIALECT,
                multiLine=self.multiline,
                enforceSchema=False,
                mode="FAILFAST",
            )
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        ).load(self.folder)

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        checkpoint_dir: str,
        n_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query on this source, or resume from `checkpoint_dir` with the original partition count."""
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        state_store_defaults = {
            key: value
            for key, value in _STATE_STORE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        partition_settings = (
            {}
            if n_partitions is None
            else {SHUFFLE_PARTITIONS_SETTING: str(n_partitions)}
        )
        with session_settings(spark, state_store_defaults | partition_settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )


def write_chunks(df: DataFrame, source_dir: str, chunk_rows: int = CHUNK_ROWS) -> None:
    """Append a DataFrame to a stream's source directory in files of at most `chunk_rows` rows, e.g. for a backfill."""
    df.write.mode("append").option("maxRecordsPerFile", chunk_rows).parquet(source_dir)


def backfill(df: DataFrame, source_dir: str, chunk_rows: int = CHUNK_ROWS) -> Arrivals:
    """Write a DataFrame in files of at most `chunk_rows` rows and return a source configured to backfill them.

    A micro-batch opens and commits every state store regardless of row count, and each file is read by one task.
    Pending files are therefore batched together to amortise the overhead and read in parallel.
    """
    n_rows = df.count()
    chunk_rows = min(chunk_rows, max(math.ceil(n_rows / _MIN_BATCHES), 1))
    write_chunks(df, source_dir, chunk_rows)
    files_per_batch = min(
        max(math.ceil(n_rows / chunk_rows) // _MIN_BATCHES, 1), _MAX_CHUNKS_PER_BATCH
    )
    return Arrivals(
        source_dir,
        files_per_batch=files_per_batch,
        batch_rows=files_per_batch * chunk_rows,
    )


def deduplicate_event_stream(events: DataFrame) -> DataFrame:
    """Clean and deduplicate an event stream, emitting the first occurrence of each valid event.

    No watermark is set, because duplicates can arrive arbitrarily late and late events must still be
    counted. State is hash-partitioned on all event columns, so a hot user cannot cause skew.
    Duplicates of an event are shuffled to the same task, but their number is bounded by the batch size.
    """
    return get_valid_rows(events).selectExpr(*EVENT_COLUMNS).dropDuplicates()


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a streaming query's output, or return an empty DataFrame if there is none yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_small_dataframe(spark, [], schema)
    )
