"""Streaming ingestion of event log files into a cleaned, deduplicated event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartcast.operators.cleaning import standardise
from cartcast.sources import quarantine
from cartcast.sources.schema import EVENT_COLUMNS, EVENT_SCHEMA, PARSED_EVENT_SCHEMA
from cartcast.streaming.arrivals import Arrivals, read_output

_TABLE_SCHEMA = f"{PARSED_EVENT_SCHEMA}, as_read struct<{EVENT_SCHEMA}>, {quarantine.OUTCOME_COLUMN} string"


def start_ingestion(
    spark: SparkSession, source: Arrivals, output_dir: str
) -> StreamingQuery:
    """Read each file once, appending new events to `events` and invalid rows to its quarantine partition.

    Events are deduplicated as in `deduplicate_event_stream`, but all quarantined rows are kept. The commit
    log of Spark's file sink guarantees exactly-once output across restarts.
    """
    events = (
        quarantine.parse_with_quarantine(source.read(spark, EVENT_SCHEMA), standardise)
        .selectExpr("*", "if(event_time IS NULL, uuid(), NULL) AS never_equal")
        .dropDuplicates([*EVENT_COLUMNS, "never_equal"])
        .drop("never_equal")
    )
    writer = (
        events.writeStream.format("parquet")
        .partitionBy(quarantine.OUTCOME_COLUMN)
        .option("path", f"{output_dir}/events")
    )
    return source.start(
        spark,
        writer,
        f"{output_dir}/checkpoints/events",
        source.state_partitions(spark),
    )


def read_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the accepted events ingested so far."""
    return quarantine.get_accepted_rows(
        read_output(spark, f"{output_dir}/events", _TABLE_SCHEMA)
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows quarantined so far, with their raw values."""
    return quarantine.get_quarantined_rows(
        read_output(spark, f"{output_dir}/events", _TABLE_SCHEMA)
    )
