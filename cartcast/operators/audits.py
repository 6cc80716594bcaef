"""Data quality checks on the raw event log: cleaning counts, duplicates, label coverage and leakage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import named_columns
from cartcast.functions.numbers import correlation
from cartcast.operators.cleaning import (
    get_valid_rows,
    standardise,
    standardise_and_deduplicate,
)
from cartcast.operators.profiling import with_share
from cartcast.operators.ranking import running_totals
from cartcast.operators.skew import prepare_lookup_table, split_hot_keys
from cartcast.settings import MODELLED_CATEGORIES, Windows
from cartcast.sources.schema import EVENT_COLUMNS


def cleaning_counts(
    log: DataFrame, categories: Sequence[str] = MODELLED_CATEGORIES
) -> DataFrame:
    """Return a one-row summary that counts each log row as invalid, duplicate, outside `categories` or clean."""
    events = (
        standardise(log)
        .groupBy(*EVENT_COLUMNS)
        .agg(*named_columns(copies="count(*)", is_readable="event_time IS NOT NULL"))
        .withColumn("is_modelled", F.col("category_code").isin(list(categories)))
    )
    n_clean = "count_if(is_readable AND is_modelled)"
    return events.agg(
        *named_columns(
            n_raw="coalesce(sum(copies), 0)",
            n_bad_time="coalesce(sum(if(is_readable, 0, copies)), 0)",
            n_repeats="coalesce(sum(if(is_readable, copies - 1, 0)), 0)",
            n_other_category=f"count_if(is_readable) - {n_clean}",
            n_clean=n_clean,
            n_nonpositive_price="count_if(is_readable AND price <= 0)",
            n_null_price="count_if(is_readable AND price IS NULL)",
            n_unknown_brand="count_if(is_readable AND brand = 'unknown')",
            kept_share=f"try_divide({n_clean}, count_if(is_readable))",
        )
    )


def find_duplicate_rows(log: DataFrame) -> DataFrame:
    """Return the raw rows that are exact duplicates of an earlier row, numbered within each duplicate group."""
    # The hash is only used for partitioning. Duplicates are identified by comparing all event columns.
    content = ", ".join(
        f"{name} + 0D" if name == "price" else name for name in EVENT_COLUMNS
    )
    hashed = log.selectExpr(
        "event_id", f"struct({content}) AS content", f"xxhash64({content}) AS hash"
    )
    regular_rows, hot_rows = split_hot_keys(hashed, "hash")
    numbered = _number_small_duplicate_groups(regular_rows)
    if hot_rows is not None:
        numbered = numbered.unionByName(_number_large_duplicate_groups(hot_rows))
    return numbered.filter("copy_no > 1")


def _number_small_duplicate_groups(rows: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY hash, content ORDER BY event_id"
    return rows.repartition("hash").selectExpr(
        "event_id",
        f"first(event_id) OVER ({window_spec}) AS first_event_id",
        f"bigint(row_number() OVER ({window_spec})) AS copy_no",
        f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_copies",
    )


def _number_large_duplicate_groups(rows: DataFrame) -> DataFrame:
    first_event_ids = prepare_lookup_table(
        rows.groupBy("content").agg(*named_columns(first_event_id="min(event_id)"))
    )
    duplicates = rows.join(first_event_ids, "content").select(
        "event_id", "first_event_id"
    )
    numbered = running_totals(
        duplicates, ["event_id"], {"copy_no": "1"}, by=["first_event_id"]
    )
    return numbered.withColumnRenamed("copy_no_total", "n_copies")


def window_activity(events: DataFrame, windows: Windows) -> DataFrame:
    """Aggregate activity per window and user. `bought` refers to the same window, so it is not a valid label."""
    return events.groupBy(*named_columns(window_name=windows.name), "user_id").agg(
        *named_columns(
            bought="max(if(event_type = 'purchase', 1, 0))",
            n_events="count(*)",
            first_time="min(event_time)",
            last_time="max(event_time)",
        )
    )


def window_totals(activity: DataFrame) -> DataFrame:
    """Aggregate `window_activity` output into event, user and buyer counts and a time range per window."""
    totals = activity.groupBy("window_name").agg(
        *named_columns(
            n_events="sum(n_events)",
            n_users="count(*)",
            n_buyers="sum(bought)",
            first_time="min(first_time)",
            last_time="max(last_time)",
        )
    )
    return with_share(totals, "n_events").select(
        "window_name",
        "n_events",
        "share",
        "n_users",
        "n_buyers",
        "first_time",
        "last_time",
    )


def buyer_coverage(log: DataFrame, windows: Windows) -> DataFrame:
    """Return a one-row summary of class balance and how many prediction-window buyers were observed earlier."""
    flags = named_columns(
        observed=f"bool_or({windows.observation})",
        buys=f"bool_or(event_type <=> 'purchase' AND {windows.prediction})",
    )
    counts = named_columns(
        n_observed="count_if(observed)",
        n_buyers="count_if(buys)",
        n_positive="count_if(observed AND buys)",
        n_unobserved_buyers="count_if(buys AND NOT observed)",
        n_negative="count_if(observed AND NOT buys)",
    )
    rates = named_columns(
        positive_rate="try_divide(n_positive, n_observed)",
        coverage="try_divide(n_positive, n_buyers)",
    )
    return (
        get_valid_rows(log)
        .groupBy("user_id")
        .agg(*flags)
        .agg(*counts)
        .select("*", *rates)
    )


def leakage_checks(log: DataFrame, windows: Windows) -> DataFrame:
    """Return a one-row summary of the pre- and post-cutoff periods and how past purchases correlate with the label."""
    is_past = windows.observation
    # Duplicates only affect the purchase count, so only purchases are deduplicated.
    activity = get_valid_rows(log).selectExpr(
        "user_id", "event_time", "false AS is_purchase"
    )
    purchases = (
        standardise_and_deduplicate(log)
        .filter("event_type = 'purchase'")
        .selectExpr("user_id", "event_time", "true AS is_purchase")
    )
    user_aggregates = named_columns(
        past_first=f"min(if({is_past}, event_time, NULL))",
        past_last=f"max(if({is_past}, event_time, NULL))",
        future_first=f"min(if({is_past}, NULL, event_time))",
        future_last=f"max(if({is_past}, NULL, event_time))",
        total_purchases=f"sum(if({is_past}, int(is_purchase), NULL))",
        label=f"if(bool_or({is_past}), max(int(is_purchase AND {windows.prediction})), NULL)",
    )
    checks = named_columns(
        past_first="min(past_first)",
        past_last="max(past_last)",
        future_first="min(future_first)",
        future_last="max(future_last)",
        n_past_users="count(past_first)",
        n_future_users="count(future_first)",
        n_shared_users="count(past_first, future_first)",
        purchase_label_corr=correlation("total_purchases", "label"),
    )
    return (
        activity.unionByName(purchases)
        .groupBy("user_id")
        .agg(*user_aggregates)
        .agg(*checks)
    )
