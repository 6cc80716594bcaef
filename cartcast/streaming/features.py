"""Incrementally update a per-user feature table as event log files arrive.

The first query deduplicates events and writes each batch's summaries by session and day. The second
reads those summaries into state keyed by user. Summaries merge exactly, so a session that spans files
remains one session, and each batch loads state only for its own users, regardless of history length.

Per-user state is bounded. Users who reach the limit are treated as hot keys and aggregated from their
persisted summaries instead, which are merged in parallel by session and day.

Both outputs are append-only and safe under batch replay: identical summaries from the same batch are
deduplicated, and each user's current features come from their latest batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming import StreamingQuery

from cartcast.functions import named_columns
from cartcast.operators.cleaning import filter_categories
from cartcast.operators.features import (
    BASE_FEATURES,
    base_features,
    aggregate_user_activity,
)
from cartcast.operators.sessions import merge_activity, summarise_activity
from cartcast.operators.skew import split_known_hot_keys
from cartcast.runtime import materialise, create_small_dataframe
from cartcast.sources.files import make_folder
from cartcast.sources.schema import EVENT_SCHEMA, PARSED_EVENT_SCHEMA
from cartcast.streaming.arrivals import Arrivals, deduplicate_event_stream, read_output

# Maximum number of summaries kept in state per user. Does not affect feature values.
_MAX_BUFFERED_SUMMARIES = 1000


def start_feature_updates(
    spark: SparkSession, source: Arrivals, output_dir: str
) -> list[StreamingQuery]:
    """Start and return the two queries that upsert features for users with new valid events.

    Without a trigger interval, wait for the first query to finish, as the second only reads available files.
    """
    n_partitions = source.state_partitions(spark)
    checkpoint_dir = f"{output_dir}/checkpoints"
    summary_source = Arrivals(
        f"{output_dir}/summaries", "parquet", n_partitions, source.interval
    )
    schema = _with_batch_id(
        summarise_activity(_create_empty_events(spark)), 0
    ).schema.toDDL()
    make_folder(spark, summary_source.folder)

    def write_summaries(new_events: DataFrame, batch_id: int) -> None:
        # Write each user's summaries to one file so the second query never reads a partial set.
        summaries = _with_batch_id(
            summarise_activity(new_events), batch_id
        ).repartition(n_partitions, "user_id")
        summaries.sortWithinPartitions("user_id").write.parquet(
            summary_source.folder, mode="append"
        )

    def upsert_features(users: DataFrame, batch_id: int) -> None:
        users = materialise(users)
        is_buffer_full = F.size("summaries") >= _MAX_BUFFERED_SUMMARIES
        features = _aggregate_user_features(
            users.filter(~is_buffer_full)
            .selectExpr("inline(summaries)")
            .repartition("user_id"),
            bounded=True,
        )
        hot_keys = users.filter(is_buffer_full).selectExpr("user_id AS hot_key")
        if not hot_keys.isEmpty():
            _, hot_key_summaries = split_known_hot_keys(
                read_output(users.sparkSession, summary_source.folder, schema),
                "user_id",
                hot_keys,
            )
            features = features.unionByName(
                _aggregate_user_features(hot_key_summaries, bounded=False)
            )
        _with_batch_id(features, batch_id).write.parquet(
            f"{output_dir}/features", mode="append"
        )

    events = deduplicate_event_stream(
        filter_categories(source.read(spark, EVENT_SCHEMA))
    )
    summary_query = source.start(
        spark,
        events.writeStream.foreachBatch(write_summaries),
        f"{checkpoint_dir}/summaries",
        n_partitions,
    )
    if source.interval is None:
        summary_query.awaitTermination()

    # Use an internal function because Spark's public collect aggregates do not support a size limit.
    buffered_summaries = InternalFunction.collect_top_k(
        F.struct("*"), _MAX_BUFFERED_SUMMARIES, False
    )
    users = (
        summary_source.read(spark, schema)
        .groupBy("user_id")
        .agg(buffered_summaries.alias("summaries"))
    )
    writer = users.writeStream.outputMode("update").foreachBatch(upsert_features)
    return [
        summary_query,
        summary_source.start(spark, writer, f"{checkpoint_dir}/features", n_partitions),
    ]


def read_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest features for each user."""
    schema = _with_batch_id(
        base_features(_create_empty_events(spark), bounded=True), 0
    ).schema.toDDL()
    latest = named_columns(
        latest=f"max_by(struct({', '.join(BASE_FEATURES)}), batch_id)"
    )
    versions = read_output(spark, f"{output_dir}/features", schema)
    return versions.groupBy("user_id").agg(*latest).select("user_id", "latest.*")


def _aggregate_user_features(summaries: DataFrame, bounded: bool) -> DataFrame:
    return aggregate_user_activity(
        merge_activity(summaries.distinct()), bounded
    ).selectExpr("user_id", *BASE_FEATURES)


def _create_empty_events(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(spark, [], PARSED_EVENT_SCHEMA)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))
