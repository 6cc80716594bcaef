"""Approximate aggregates using fixed-size sketches, for when exact distinct counts and medians are too expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cartcast.functions import literals, named_columns
from cartcast.functions.numbers import finite_or_null
from cartcast.operators.sessions import SESSION_DURATION, summarise_sessions

# The theta sketch keeps the 2**14 smallest hashes. It is exact below that cardinality and has
# about 0.8% error above it, regardless of row order.
_THETA_BITS = 14

# Quantile estimates have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def _estimate_distinct(expr: str) -> str:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashed = f"if({expr} IS NULL, NULL, xxhash64({expr}))"
    return f"theta_sketch_estimate(theta_sketch_agg({hashed}, {_THETA_BITS}))"


def estimate_cardinalities(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Estimate the number of distinct non-null values of each named expression in a single scan."""
    estimates = df.agg(
        *named_columns(
            {name: _estimate_distinct(expr) for name, expr in measures.items()}
        )
    )
    pairs = ", ".join(f"{literals.text(name)}, `{name}`" for name in measures)
    return estimates.selectExpr(
        f"stack({len(measures)}, {pairs}) AS (measure, estimate)"
    )


def estimate_quartiles(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of each group's finite values."""
    quartiles = (
        f"percentile_approx({value_col}, array(0.25, 0.5, 0.75), {_RANK_ACCURACY})"
    )
    aggregates = {
        "n": "count(*)",
        f"min_{value_col}": f"min({value_col})",
        "q25": f"{quartiles}[0]",
        "q50": f"{quartiles}[1]",
        "q75": f"{quartiles}[2]",
        f"max_{value_col}": f"max({value_col})",
    }
    return (
        df.filter(f"{finite_or_null(value_col)} IS NOT NULL")
        .groupBy(*by)
        .agg(*named_columns(aggregates))
    )


def estimate_user_features(events: DataFrame) -> DataFrame:
    """Count events and sessions per user, and estimate distinct products, median price and median session duration."""
    event_aggs = named_columns(
        n_events="count(*)",
        unique_products=_estimate_distinct("product_id"),
        median_price=f"percentile_approx(price, 0.5, {_RANK_ACCURACY})",
    )
    duration = f"if(user_session IS NULL, NULL, {SESSION_DURATION})"
    session_aggs = named_columns(
        n_sessions="count(user_session)",
        median_session_duration=f"percentile_approx({duration}, 0.5, {_RANK_ACCURACY})",
    )
    return (
        events.groupBy("user_id")
        .agg(*event_aggs)
        .join(
            summarise_sessions(events).groupBy("user_id").agg(*session_aggs), "user_id"
        )
        .select(
            "user_id",
            "n_events",
            "n_sessions",
            "unique_products",
            "median_price",
            "median_session_duration",
        )
    )
