"""Jobs that build per-user features and labelled training sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.models.serving import compute_current_features
from cartcast.operators import features, labels
from cartcast.operators.labels import build_observation_features
from cartcast.operators.sketches import estimate_user_features
from cartcast.plans.common import resolve_output_dir, read_modelled_log
from cartcast.runtime import materialise
from cartcast.settings import (
    MODELLED_CATEGORIES,
    OPEN_WINDOWS,
    TWO_DAY_WINDOWS,
    Windows,
)
from cartcast.sources.csv_log import write_csv
from cartcast.sources.tables import read_event_log


def user_features_base(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the 15 production features for scoring from the full event log, and export them as CSV."""
    features_df = materialise(compute_current_features(read_event_log(spark, data_dir)))
    write_csv(
        features_df,
        f"{resolve_output_dir(spark, 'user_features_base', output_dir)}/features",
    )
    return features_df


def training_set_base(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = TWO_DAY_WINDOWS,
    codes: Sequence[str] = MODELLED_CATEGORIES,
) -> DataFrame:
    """Build the production training set: per-user features before the cutoff and a purchase label after it."""
    return labels.base_training_set(read_event_log(spark, data_dir), windows, codes)


def training_set_mid(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Build the 28-feature training set, excluding users with a session of 18 hours or longer."""
    return labels.mid_training_set(read_event_log(spark, data_dir), windows)


def training_set_full(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Build the 39-feature training set for the 15 best-selling categories before the cutoff."""
    return labels.full_training_set(read_event_log(spark, data_dir), windows)


def training_set_counts(
    spark: SparkSession, data_dir: str, *, windows: Windows = OPEN_WINDOWS
) -> DataFrame:
    """Build the baseline training set: activity counts over all categories, labelled by any later purchase."""
    return labels.counts_training_set(read_event_log(spark, data_dir), windows)


def compact_training_set(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Downcast the production training set's features to 32-bit floats to halve their storage size."""
    return features.downcast_features(
        training_set_base(spark, data_dir, windows=windows), features.BASE_FEATURES
    )


def user_session_features(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Aggregate each user's sessions before the cutoff, excluding sessions longer than 18 hours."""
    return build_observation_features(
        read_modelled_log(spark, data_dir), windows, features.session_features
    )


def user_diversity_features(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Compute each user's product, category and brand diversity before the cutoff."""
    return build_observation_features(
        read_modelled_log(spark, data_dir), windows, features.diversity_features
    )


def user_price_features(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Compute price statistics over each user's events before the cutoff."""
    return build_observation_features(
        read_modelled_log(spark, data_dir), windows, features.price_features
    )


def user_time_features(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Compute each user's recency, tenure, most active hour and weekend ratio as of the cutoff."""
    event_log = read_modelled_log(spark, data_dir)
    return build_observation_features(
        event_log,
        windows,
        lambda events, bounded: features.time_features(events, windows.cut, bounded),
    )


def user_funnel_features(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Compute each user's funnel stage (view, cart, purchase) and cart and purchase recency as of the cutoff."""
    event_log = read_modelled_log(spark, data_dir)
    return build_observation_features(
        event_log,
        windows,
        lambda events, _: features.funnel_features(events, windows.cut),
    )


def user_activity_trend(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Compute each user's activity trend between the two halves of the observation window."""
    event_log = read_modelled_log(spark, data_dir)
    return labels.build_observation_features_with_midpoint(
        event_log,
        windows,
        lambda events, midpoint, _: features.trend_features(events, midpoint),
    )


def approx_user_features(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Approximate the expensive per-user distinct counts and medians, using fixed memory even for bot accounts."""
    return build_observation_features(
        read_modelled_log(spark, data_dir),
        windows,
        lambda events, _: estimate_user_features(events),
    )
