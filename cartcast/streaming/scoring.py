"""Score each uploaded file independently as it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartcast.models.base import Model
from cartcast.models.serving import score_uploads
from cartcast.sources.files import commit_batch, read_committed_batches
from cartcast.sources.schema import UPLOAD_SCHEMA
from cartcast.sources.uploads import parse_uploads
from cartcast.streaming.arrivals import Arrivals


def start_upload_scoring(
    spark: SparkSession, source: Arrivals, model: Model, output_dir: str
) -> StreamingQuery:
    """Write each upload's scores to `predictions`, or its rejection reason to `rejected`, exactly once."""

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_uploads(batch_df)
        commit_batch(parsed.rejected, f"{output_dir}/rejected", batch_id)
        commit_batch(
            score_uploads(model, parsed.events), f"{output_dir}/predictions", batch_id
        )

    writer = source.read(spark, UPLOAD_SCHEMA).writeStream.foreachBatch(score_batch)
    return source.start(spark, writer, f"{output_dir}/checkpoints/predictions")


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the committed predictions, one row per upload and user."""
    schema = "upload_id bigint, user_id bigint, prediction int, probability double"
    return read_committed_batches(spark, f"{output_dir}/predictions", schema)


def read_rejections(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rejected uploads and their rejection reasons."""
    return read_committed_batches(
        spark, f"{output_dir}/rejected", "upload_id bigint, reason string"
    )
