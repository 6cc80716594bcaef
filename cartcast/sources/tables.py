"""Readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.sources import quarantine
from cartcast.sources.schema import LOG_COLUMNS, UPLOAD_SCHEMA, require_columns


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or an optionally partitioned directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log, one row per accepted event. `event_time` may be a string or a timestamp."""
    path = table_path(data_dir, "shop_events")
    events = spark.read.parquet(path)
    require_columns(events.columns, LOG_COLUMNS, path)
    return quarantine.get_accepted_rows(events).selectExpr(*LOG_COLUMNS)


def read_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows that were quarantined when the event log was loaded from CSV."""
    return quarantine.get_quarantined_rows(
        spark.read.parquet(table_path(data_dir, "shop_events"))
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files uploaded for scoring, one per row."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(
        table_path(data_dir, "upload_files")
    )


def read_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests to extract and score individual users from the event log."""
    return spark.read.schema("pick_id bigint, user_id bigint").parquet(
        table_path(data_dir, "picked_users")
    )


def read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read holdout scores from previous models, keeping rows with a binary label and a score in [0, 1]."""
    return (
        spark.read.schema("model_name string, score double, label int")
        .parquet(table_path(data_dir, "holdout_scores"))
        .filter("label IN (0, 1) AND score >= 0 AND score <= 1")
    )
