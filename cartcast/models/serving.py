"""Generate predictions from raw events for a full log, requested users or uploaded files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartcast.functions import named_columns
from cartcast.functions.numbers import percent
from cartcast.models.base import Model, predict
from cartcast.operators.cleaning import (
    deduplicate_events,
    filter_categories,
    get_valid_rows,
)
from cartcast.operators.features import base_features
from cartcast.operators.per_user import per_user
from cartcast.operators.skew import join_lookup_table
from cartcast.settings import MODELLED_CATEGORIES


def compute_current_features(
    log_df: DataFrame, categories: Sequence[str] = MODELLED_CATEGORIES
) -> DataFrame:
    """Compute each user's production features from the full event log."""
    return per_user(filter_categories(log_df, categories), base_features)


def score_log(
    model: Model, log_df: DataFrame, categories: Sequence[str] = MODELLED_CATEGORIES
) -> DataFrame:
    """Return a prediction for every user with at least one valid event."""
    return predict(model, compute_current_features(log_df, categories)).select(
        "user_id", "prediction", "probability"
    )


def build_pick_responses(
    model: Model, picks_df: DataFrame, user_log_df: DataFrame
) -> DataFrame:
    """Return each pick with its user's log row count and, if the user has a valid event, their prediction."""
    users_df = (
        user_log_df.groupBy("user_id")
        .count()
        .join(score_log(model, user_log_df), "user_id", "left")
    )
    return join_lookup_table(picks_df, users_df, "user_id", "left").selectExpr(
        "pick_id",
        "user_id",
        "coalesce(count, 0) AS n_rows",
        "prediction",
        f"{percent('probability')} AS percent",
    )


def score_uploads(
    model: Model, records_df: DataFrame, categories: Sequence[str] = MODELLED_CATEGORIES
) -> DataFrame:
    """Return a prediction per upload and user, treating each upload as an independent event log."""
    valid_df = get_valid_rows(
        filter_categories(
            records_df.withColumnRenamed("record_no", "event_id"), categories
        )
    )
    # Each upload arrives as a single value, so any subset of its records fits in one task.
    events_df = deduplicate_events(
        valid_df.repartition("upload_id", "user_id"), within=["upload_id"]
    )
    features_df = base_features(events_df, bounded=True, within=["upload_id"])
    return predict(model, features_df).select(
        "upload_id", "user_id", "prediction", "probability"
    )


def build_upload_responses(
    uploads_df: DataFrame, rejected_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Return one row per upload with its status (rejected, empty or scored) and a JSON array of its predictions."""
    results_df = predictions_df.groupBy("upload_id").agg(
        *named_columns(
            n_users="count(*)",
            n_predicted="count_if(prediction = 1)",
            users="sort_array(collect_list(struct(user_id, prediction, probability)))",
        )
    )
    return (
        uploads_df.select("upload_id")
        .join(results_df, "upload_id", "left")
        .join(rejected_df, "upload_id", "left")
        .selectExpr(
            "upload_id",
            "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN users IS NULL THEN 'empty' ELSE 'scored' END AS status",
            "coalesce(n_users, 0) AS n_users",
            "coalesce(n_predicted, 0) AS n_predicted",
            "users[0].user_id AS first_user_id",
            f"{percent('users[0].probability')} AS first_percent",
            "to_json(users) AS response",
        )
    )
