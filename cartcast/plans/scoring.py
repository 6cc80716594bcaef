"""Jobs that score the event log, requested users and uploaded files with a saved model.

By default they use the latest model in the data directory's `tree_models` or `sequence_models` table.
Pass a `version`, or the `models_dir` written by a training job, to use a different model.
"""

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions import named_columns
from cartcast.functions.draws import shuffle_key
from cartcast.models import serving
from cartcast.models.base import predict
from cartcast.models.registry import sequence_registry, tree_registry
from cartcast.operators.per_user import per_session
from cartcast.operators.selection import filter_by_keys
from cartcast.operators.sequences import CATEGORY_VISIT_KEYS, open_examples
from cartcast.plans.common import TEST_FILTER, resolve_output_dir, read_modelled_log
from cartcast.plans.preparation import stratified_split
from cartcast.runtime import materialise
from cartcast.settings import SEED
from cartcast.sources.csv_log import write_csv
from cartcast.sources.files import report_table, write_table
from cartcast.sources.tables import read_event_log, read_picks, read_uploads
from cartcast.sources.uploads import parse_uploads


def score_users(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    version: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the purchase probability of every user in the raw log, and write the `predictions` table."""
    saved_model = tree_registry(spark, models_dir or data_dir).load(version)
    predictions_df = serving.score_log(
        saved_model.model, read_event_log(spark, data_dir)
    ).selectExpr(
        "user_id", f"{saved_model.model_id}L AS model_id", "prediction", "probability"
    )
    return write_table(
        predictions_df,
        f"{resolve_output_dir(spark, 'score_users', output_dir)}/predictions",
    )


def score_open_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Predict the probability that each category visit's next action is a purchase, using a saved sequence model."""
    saved_model = sequence_registry(spark, models_dir or data_dir).load(version)
    visits_df = per_session(read_modelled_log(spark, data_dir), open_examples)
    return predict(saved_model.model, visits_df).selectExpr(
        *CATEGORY_VISIT_KEYS,
        f"{saved_model.model_id}L AS model_id",
        "margin",
        "probability",
        "prediction",
    )


def score_picked_users(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    version: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each requested user's purchase probability, and export their raw `events` as CSV."""
    saved_model = tree_registry(spark, models_dir or data_dir).load(version)
    requests_df = read_picks(spark, data_dir)
    user_events_df = materialise(
        filter_by_keys(read_event_log(spark, data_dir), requests_df, "user_id")
    )
    write_csv(
        user_events_df,
        f"{resolve_output_dir(spark, 'score_picked_users', output_dir)}/events",
    )
    return serving.build_pick_responses(saved_model.model, requests_df, user_events_df)


def read_upload_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV uploads with varying schemas into typed events, and report `rejected` files with a reason."""
    parsed = parse_uploads(read_uploads(spark, data_dir))
    report_table(
        parsed.rejected,
        resolve_output_dir(spark, "read_upload_files", output_dir),
        "rejected",
    )
    return parsed.events


def upload_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    version: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a response with a status and user predictions for each upload, and write the `responses` as JSON."""
    saved_model = tree_registry(spark, models_dir or data_dir).load(version)
    uploads_df = read_uploads(spark, data_dir)
    parsed = parse_uploads(uploads_df)
    predictions_df = serving.score_uploads(saved_model.model, parsed.events)
    responses_df = materialise(
        serving.build_upload_responses(uploads_df, parsed.rejected, predictions_df)
    )
    report_table(
        responses_df,
        resolve_output_dir(spark, "upload_responses", output_dir),
        "responses",
    )
    return responses_df


def export_class_exemplars(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the full event history of one buyer and one non-buyer from the test set as CSV, for scoring demos."""
    sample_aggs = named_columns(
        user_id=f"max_by(user_id, struct({shuffle_key('user_id', SEED)}, user_id))"
    )
    user_by_label = dict(
        stratified_split(spark, data_dir)
        .filter(TEST_FILTER)
        .groupBy("label")
        .agg(*sample_aggs)
        .collect()
    )
    events_df = read_event_log(spark, data_dir)
    user_events_df = materialise(
        events_df.filter(events_df.user_id.isin(list(user_by_label.values())))
    )
    write_csv(
        user_events_df,
        f"{resolve_output_dir(spark, 'export_class_exemplars', output_dir)}/events",
    )
    return user_events_df.withColumn(
        "label", user_events_df.user_id.eqNullSafe(user_by_label.get(1)).cast("int")
    )
