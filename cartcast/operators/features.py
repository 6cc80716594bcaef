"""Compute per-user features from deduplicated events.

Features are defined as groups of named aggregates, so a wide feature set needs only two aggregations,
one over sessions and one over events, however many groups it uses. See `per_user` for `bounded`.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from cartcast.functions import literals, named_columns
from cartcast.functions.events import funnel_stage
from cartcast.functions.numbers import divide_by_count
from cartcast.functions.times import DAY, elapsed, epoch_seconds, is_weekend
from cartcast.operators.quantiles import (
    aggregate_with_quantiles,
    rank_bounded_values,
    ranked_quantile,
)
from cartcast.operators.sessions import SESSION_DURATION, summarise_activity
from cartcast.operators.skew import has_hot_key
from cartcast.runtime import materialise
from cartcast.settings import LONG_SESSION_SECONDS

# Feature names by group, in training set column order.
COUNT_FEATURES = (
    "total_events",
    "total_views",
    "total_carts",
    "total_purchases",
    "n_sessions",
    "n_days_active",
)
CONVERSION_FEATURES = (
    "has_ever_carted",
    "has_ever_purchased",
    "view_to_cart_ratio",
    "cart_to_purchase_ratio",
)
SESSION_FEATURES = (
    "avg_session_duration",
    "median_session_duration",
    "max_session_duration",
    "avg_events_per_session",
    "max_events_per_session",
)
DIVERSITY_FEATURES = (
    "unique_products",
    "unique_categories",
    "unique_brands",
    "product_revisit_rate",
)
PRICE_FEATURES = ("avg_price", "median_price", "max_price", "min_price", "price_range")
TIME_FEATURES = ("last_event_ts", "first_event_ts", "preferred_hour", "weekend_ratio")
FUNNEL_FEATURES = (
    "max_funnel_stage",
    "last_event_stage",
    "days_since_last_cart",
    "days_since_last_purchase",
)

BASE_FEATURES = (*COUNT_FEATURES, *CONVERSION_FEATURES, *SESSION_FEATURES)
MID_FEATURES = (*BASE_FEATURES, *DIVERSITY_FEATURES, *PRICE_FEATURES, *TIME_FEATURES)
FULL_FEATURES = (
    *COUNT_FEATURES,
    *CONVERSION_FEATURES,
    "events_per_day",
    *SESSION_FEATURES,
    "total_sessions_clean",
    *DIVERSITY_FEATURES,
    *PRICE_FEATURES,
    "std_price",
    *TIME_FEATURES,
    "recency_days",
    "tenure_days",
    *FUNNEL_FEATURES,
    "activity_trend",
    "brand_known_ratio",
)

# Sentinel for `days_since_*` features when the user has no such event.
NO_EVENT_DAYS = 999


def aggregate_user_activity(
    summaries: DataFrame,
    bounded: bool = False,
    *,
    longest: int | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `summarise_activity` output into per-user count, conversion and session features.

    Sessions longer than `longest` seconds are included in the counts but excluded from the session statistics.
    """
    if not bounded:
        # Recheck for skew: a user with very many events rarely has enough sessions to be a hot key.
        summaries = materialise(summaries)
        bounded = not has_hot_key(summaries, "user_id")
    is_valid_session = "user_session IS NOT NULL" + (
        "" if longest is None else f" AND {SESSION_DURATION} <= {longest}"
    )
    rows = summaries.selectExpr(
        "*",
        f"if({is_valid_session}, {SESSION_DURATION}, NULL) AS duration",
        f"if({is_valid_session}, session_events, NULL) AS size",
    )
    aggregates = {
        "total_events": "sum(n_typed) FILTER (WHERE day IS NULL)",
        "total_views": "sum(n_views) FILTER (WHERE day IS NULL)",
        "total_carts": "sum(n_carts) FILTER (WHERE day IS NULL)",
        "total_purchases": "sum(n_purchases) FILTER (WHERE day IS NULL)",
        "n_sessions": "count(user_session)",
        "n_days_active": "count(day)",
        "avg_session_duration": "avg(duration)",
        "max_session_duration": "max(duration)",
        "avg_events_per_session": "avg(size)",
        "max_events_per_session": "max(size)",
        "total_sessions_clean": "count(duration)",
    }
    keys = [*within, "user_id"]
    if bounded:
        # Ranking durations instead of collecting them keeps the aggregation in whole-stage codegen.
        ranked = rank_bounded_values(rows, "duration", keys)
        users = ranked.groupBy(*keys).agg(
            *named_columns(aggregates, median_session_duration=ranked_quantile(0.5))
        )
    else:
        users = aggregate_with_quantiles(
            rows, keys, aggregates, "duration", {"median_session_duration": 0.5}
        )
    conversion_columns = named_columns(
        has_ever_carted="int(total_carts > 0)",
        has_ever_purchased="int(total_purchases > 0)",
        view_to_cart_ratio=divide_by_count("total_carts", "total_views"),
        cart_to_purchase_ratio=divide_by_count("total_purchases", "total_carts"),
    )
    return users.select("*", *conversion_columns)


def base_features(
    events: DataFrame, bounded: bool = False, *, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the 15 production model features, grouped by user and the `within` columns."""
    users = aggregate_user_activity(
        summarise_activity(events, within), bounded, within=within
    )
    return users.selectExpr(*within, "user_id", *BASE_FEATURES)


def count_features(events: DataFrame, bounded: bool = False) -> DataFrame:
    """Compute per-user activity counts, including cart removals."""
    return _aggregate_users(
        events,
        {
            "total_events": "count(event_type)",
            "total_views": "count_if(event_type = 'view')",
            "total_carts": "count_if(event_type = 'cart')",
            "total_remove": "count_if(event_type = 'remove_from_cart')",
            "total_purchases": "count_if(event_type = 'purchase')",
            "n_sessions": _count_distinct("user_session", bounded),
            "n_days_active": _count_distinct("date(event_time)", bounded),
        },
    )


def session_features(
    events: DataFrame, bounded: bool = False, longest: int = LONG_SESSION_SECONDS
) -> DataFrame:
    """Compute duration and size statistics for sessions of at most `longest` seconds, dropping users with none."""
    users = aggregate_user_activity(
        summarise_activity(events), bounded, longest=longest
    )
    return users.filter("total_sessions_clean > 0").select(
        "user_id", *SESSION_FEATURES, "total_sessions_clean"
    )


def diversity_features(events: DataFrame, bounded: bool = False) -> DataFrame:
    """Compute per-user distinct product, category and brand counts, revisit rate and known-brand ratio."""
    return _aggregate_users(events, _diversity_aggregates(bounded))


def price_features(events: DataFrame, bounded: bool = False) -> DataFrame:
    """Compute per-user price statistics. Zero and negative prices are included."""
    prices = _materialise_if_unbounded(events.select("user_id", "price"), bounded)
    return _aggregate_with_prices(prices, {}, bounded).select(
        "user_id", *PRICE_FEATURES, "std_price"
    )


def time_features(
    events: DataFrame, cutoff: datetime, bounded: bool = False
) -> DataFrame:
    """Compute each user's first and last event times, recency at `cutoff`, tenure and preferred visit times."""
    return _aggregate_users(events, _time_aggregates(cutoff, bounded))


def funnel_features(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute each user's highest and latest funnel stage, and days from their last cart and purchase to `cutoff`."""
    return _aggregate_users(events, _funnel_aggregates(cutoff))


def trend_features(events: DataFrame, midpoint: datetime) -> DataFrame:
    """Compute per-user event counts split at `midpoint`, their trend and events per active day."""
    return _aggregate_users(events, _trend_aggregates(midpoint))


def mid_features(
    events: DataFrame, cutoff: datetime, bounded: bool = False
) -> DataFrame:
    """Compute the 28 `MID_FEATURES`, excluding users with a session of 18 hours or more."""
    events = _materialise_if_unbounded(events, bounded)
    session_stats = base_features(events, bounded).filter(
        f"coalesce(max_session_duration, 0) < {LONG_SESSION_SECONDS}"
    )
    event_stats = _aggregate_with_prices(
        events,
        _diversity_aggregates(bounded) | _time_aggregates(cutoff, bounded),
        bounded,
    )
    return session_stats.join(event_stats, "user_id").selectExpr(
        "user_id", *MID_FEATURES
    )


def full_features(
    events: DataFrame, cutoff: datetime, midpoint: datetime, bounded: bool = False
) -> DataFrame:
    """Compute all 39 features, filling nulls with 0."""
    # Only funnel features need `event_id`. Keeping it in both aggregations lets them share one scan and shuffle.
    events = _materialise_if_unbounded(events.filter("event_id IS NOT NULL"), bounded)
    session_stats = aggregate_user_activity(
        summarise_activity(events), bounded, longest=LONG_SESSION_SECONDS
    )
    aggregates = (
        _diversity_aggregates(bounded)
        | _time_aggregates(cutoff, bounded)
        | _funnel_aggregates(cutoff)
        | _trend_aggregates(midpoint)
    )
    return session_stats.join(
        _aggregate_with_prices(events, aggregates, bounded), "user_id"
    ).selectExpr(
        "user_id", *[f"coalesce({name}, 0) AS {name}" for name in FULL_FEATURES]
    )


def downcast_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast features to 32-bit floats. IDs and labels keep their types to avoid losing precision."""
    return df.selectExpr(
        *[
            f"float({name}) AS {name}" if name in features else name
            for name in df.columns
        ]
    )


def _materialise_if_unbounded(rows: DataFrame, bounded: bool) -> DataFrame:
    """Materialise unbounded input so that the separate job for medians does not rescan the log."""
    return rows if bounded else materialise(rows)


def _aggregate_users(events: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    return events.groupBy("user_id").agg(*named_columns(aggregates))


def _aggregate_with_prices(
    events: DataFrame, aggregates: Mapping[str, str], bounded: bool
) -> DataFrame:
    price_aggregates = {
        "avg_price": "avg(price)",
        "max_price": "max(price)",
        "min_price": "min(price)",
        "price_range": "max(price) - min(price)",
        "std_price": "if(min(price) < max(price), stddev_samp(price), 0D)",
    }
    quantiles = {"median_price": 0.5}
    return aggregate_with_quantiles(
        events,
        ["user_id"],
        {**aggregates, **price_aggregates},
        "price",
        quantiles,
        bounded,
    )


def _count_distinct(value: str, bounded: bool) -> str:
    """A set per user is cheapest; `count(DISTINCT)` instead shuffles by value, which splits a busy user."""
    return (
        f"bigint(size(collect_set({value})))" if bounded else f"count(DISTINCT {value})"
    )


def _diversity_aggregates(bounded: bool) -> dict[str, str]:
    n_products = _count_distinct("product_id", bounded)
    return {
        "unique_products": n_products,
        "unique_categories": _count_distinct("category_id", bounded),
        "unique_brands": _count_distinct("brand", bounded),
        "product_revisit_rate": f"1 - {divide_by_count(n_products, 'count(event_type)')}",
        "brand_known_ratio": "avg(int(brand != 'unknown'))",
    }


def _most_frequent(value: str, bounded: bool) -> str:
    """Return SQL for the mode (lowest value on ties). For small groups a list is cheaper than `mode`'s hash map."""
    if not bounded:
        return f"mode({value}, true)"
    values = f"collect_list({value})"
    return f"array_min(transform(array_distinct({values}), x -> struct(size(array_remove({values}, x)), x))).x"


def _time_aggregates(cutoff: datetime, bounded: bool) -> dict[str, str]:
    return {
        "last_event_ts": f"double({epoch_seconds('max(event_time)')})",
        "first_event_ts": f"double({epoch_seconds('min(event_time)')})",
        "preferred_hour": _most_frequent("hour(event_time)", bounded),
        "weekend_ratio": f"avg({is_weekend('event_time')})",
        "recency_days": elapsed("max(event_time)", literals.timestamp(cutoff), DAY),
        "tenure_days": elapsed("min(event_time)", "max(event_time)", DAY),
    }


def _funnel_aggregates(cutoff: datetime) -> dict[str, str]:
    stage = funnel_stage("event_type")

    def days_since(event_type: str) -> str:
        last_event_time = f"max(if(event_type = '{event_type}', event_time, NULL))"
        return f"coalesce({elapsed(last_event_time, literals.timestamp(cutoff), DAY)}, {NO_EVENT_DAYS})"

    return {
        "max_funnel_stage": f"max({stage})",
        "last_event_stage": f"max_by({stage}, if({stage} IS NULL, NULL, struct(event_time, event_id)))",
        "days_since_last_cart": days_since("cart"),
        "days_since_last_purchase": days_since("purchase"),
    }


def _trend_aggregates(midpoint: datetime) -> dict[str, str]:
    first_half = f"count_if(event_time < {literals.timestamp(midpoint)})"
    second_half = f"(count(*) - {first_half})"
    return {
        "events_first_half": first_half,
        "events_second_half": second_half,
        "activity_trend": f"({second_half} + 1) / ({first_half} + 1)",
        "events_per_day": "count(event_type) / size(collect_set(date(event_time)))",
    }
