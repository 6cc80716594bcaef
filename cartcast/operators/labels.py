"""Build training sets from user activity before a cutoff, labelled by whether the user purchased after it."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.operators import features
from cartcast.operators.categories import TOP_CATEGORIES, best_selling_categories
from cartcast.operators.cleaning import (
    filter_time_range,
    filter_categories,
    get_valid_rows,
)
from cartcast.operators.per_user import Build, per_user, per_user_from_start
from cartcast.settings import (
    MODELLED_CATEGORIES,
    OPEN_WINDOWS,
    TWO_DAY_WINDOWS,
    Windows,
)


def build_observation_features(
    log: DataFrame, windows: Windows, build: Build
) -> DataFrame:
    """Apply a per-user `build` function to the deduplicated events before the cutoff."""
    return per_user(filter_time_range(log, end=windows.cut), build)


def build_observation_features_with_midpoint(
    log: DataFrame,
    windows: Windows,
    build: Callable[[DataFrame, datetime, bool], DataFrame],
) -> DataFrame:
    """Like `build_observation_features`, but pass `build` the midpoint between the log's first event and the cutoff."""

    def build_factory(start: datetime | None) -> Build:
        midpoint = start + (windows.cut - start) / 2 if start else windows.cut
        return lambda events, bounded: build(events, midpoint, bounded)

    return per_user_from_start(filter_time_range(log, end=windows.cut), build_factory)


def future_buyers(log: DataFrame, windows: Windows) -> DataFrame:
    """Return the distinct users with a purchase in the prediction window."""
    purchases = get_valid_rows(filter_time_range(log, windows.cut, windows.end)).filter(
        "event_type = 'purchase'"
    )
    return purchases.select("user_id").distinct()


def attach_labels(users: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add `label`: 1 for users in `buyers`, otherwise 0. `buyers` must be unique by `user_id`."""
    joined = users.join(buyers.selectExpr("user_id", "1 AS label"), "user_id", "left")
    return joined.withColumn("label", F.expr("coalesce(label, 0)"))


def user_labels(log: DataFrame, windows: Windows) -> DataFrame:
    """Return the ID and label of each user active before the cutoff."""
    observed_users = (
        get_valid_rows(filter_time_range(log, end=windows.cut))
        .select("user_id")
        .distinct()
    )
    return attach_labels(observed_users, future_buyers(log, windows))


def build_training_set(log: DataFrame, windows: Windows, build: Build) -> DataFrame:
    """Return one labelled row per user active before the cutoff, with features computed by `build`."""
    return attach_labels(
        build_observation_features(log, windows, build), future_buyers(log, windows)
    )


def base_training_set(
    log: DataFrame,
    windows: Windows = TWO_DAY_WINDOWS,
    categories: Sequence[str] = MODELLED_CATEGORIES,
) -> DataFrame:
    """Build a training set with the 15 production features. Only purchases in `categories` count towards the label."""
    return build_training_set(
        filter_categories(log, categories), windows, features.base_features
    )


def cutoff_array_sql(cutoffs: Sequence[datetime]) -> str:
    """Return SQL for an array of the distinct cutoff timestamps."""
    return f"array({', '.join(sorted(set(map(literals.timestamp, cutoffs))))})"


def rolling_training_sets(
    log: DataFrame,
    cutoffs: Sequence[datetime],
    horizon: timedelta,
    categories: Sequence[str] = MODELLED_CATEGORIES,
) -> DataFrame:
    """Build `base_training_set` for each `cut_time` in `cutoffs`. Events are replicated only after the shuffle."""
    log, cutoffs, join_keys = (
        filter_categories(log, categories),
        sorted(map(literals.zoneless, cutoffs)),
        ["cut_time", "user_id"],
    )

    def explode_cutoffs(events: DataFrame) -> DataFrame:
        return events.selectExpr(
            "*", f"explode({cutoff_array_sql(cutoffs)}) AS cut_time"
        )

    def build_features(events: DataFrame, bounded: bool) -> DataFrame:
        return features.base_features(
            explode_cutoffs(events).filter("event_time < cut_time"),
            bounded,
            within=["cut_time"],
        )

    purchases = get_valid_rows(
        filter_time_range(log, cutoffs[0], cutoffs[-1] + horizon)
    ).filter("event_type = 'purchase'")
    in_window = (F.col("event_time") >= F.col("cut_time")) & (
        F.col("event_time") < F.col("cut_time") + F.lit(horizon)
    )
    buyers = (
        explode_cutoffs(purchases)
        .filter(in_window)
        .select(*join_keys, F.lit(1).alias("label"))
        .distinct()
    )
    users = per_user(
        filter_time_range(log, end=cutoffs[-1]), build_features, copies=len(cutoffs)
    )
    return users.join(buyers, join_keys, "left").fillna(0, ["label"])


def mid_training_set(
    log: DataFrame,
    windows: Windows = TWO_DAY_WINDOWS,
    categories: Sequence[str] = MODELLED_CATEGORIES,
) -> DataFrame:
    """Build the 28-feature training set, excluding users with a session of 18 hours or more."""
    return build_training_set(
        filter_categories(log, categories),
        windows,
        lambda events, bounded: features.mid_features(events, windows.cut, bounded),
    )


def full_training_set(
    log: DataFrame,
    windows: Windows = TWO_DAY_WINDOWS,
    n_categories: int = TOP_CATEGORIES,
) -> DataFrame:
    """Build the 39-feature training set for the best-selling categories before the cutoff."""
    top_category_log = filter_categories(
        log, best_selling_categories(log, windows, n_categories)
    )

    def build_features(
        events: DataFrame, midpoint: datetime, bounded: bool
    ) -> DataFrame:
        return features.full_features(events, windows.cut, midpoint, bounded)

    return attach_labels(
        build_observation_features_with_midpoint(
            top_category_log, windows, build_features
        ),
        future_buyers(top_category_log, windows),
    )


def counts_training_set(log: DataFrame, windows: Windows = OPEN_WINDOWS) -> DataFrame:
    """Build a training set of activity counts across all categories, labelled by any later purchase by default."""
    return build_training_set(log, windows, features.count_features)
