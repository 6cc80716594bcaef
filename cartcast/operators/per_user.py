"""Run per-user and per-session transformations in one shuffle, with skew handling for automated accounts.

Every grouping key for user features includes `user_id`. Once the log is partitioned by user,
deduplication, session building and aggregation need no further shuffle. That would send all of an
automated account's rows to a single task, so users above a row threshold are treated as hot keys and
use a plan that pre-aggregates and splits their groups. Both plans give the same exact results.
Sequences are built in the same way, partitioned by session. Hot key detection also counts the log's
rows, which determines the number of partitions.

The `bounded` argument tells operators which plan applies. True guarantees that each group fits
comfortably in one task; False, the default, makes no assumption about group size.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from cartcast.functions import named_columns
from cartcast.operators.cleaning import (
    deduplicate_events,
    get_valid_rows,
    standardise_and_deduplicate,
    with_parsed_time,
)
from cartcast.operators.skew import (
    get_hot_key_threshold,
    split_known_hot_keys,
    split_hot_keys_with_count,
    split_hot_keys,
)
from cartcast.runtime import materialise, repartition_by_size

type Build = Callable[[DataFrame, bool], DataFrame]


def per_user(log: DataFrame, build: Build, copies: int = 1) -> DataFrame:
    """Standardise and deduplicate a log, then apply `build(events, bounded)`, which must process users independently.

    `copies` is the maximum number of rows that `build` produces per event, and scales the partition count.
    """
    regular_rows, hot_rows, n_rows = split_hot_keys_with_count(
        log.filter("user_id IS NOT NULL"), "user_id"
    )
    return _build_apart(build, regular_rows, hot_rows, ["user_id"], n_rows * copies)


def per_user_from_start(
    log: DataFrame, build_factory: Callable[[datetime | None], Build]
) -> DataFrame:
    """Like `per_user`, for a build that needs the log's earliest event time, computed during hot key detection."""
    user_stats = (
        with_parsed_time(log)
        .groupBy("user_id")
        .agg(*named_columns(n_rows="count(*)", start="min(event_time)"))
    )
    hot_key_or_null = named_columns(
        hot_key=f"if(n_rows > {get_hot_key_threshold(log.sparkSession)}, user_id, NULL)"
    )
    summary = materialise(
        user_stats.groupBy(*hot_key_or_null).agg(
            *named_columns(start="min(start)", n_rows="sum(n_rows)")
        )
    )
    hot_keys = summary.select("hot_key").filter("hot_key IS NOT NULL")
    regular_rows, hot_rows = split_known_hot_keys(
        log.filter("user_id IS NOT NULL"), "user_id", hot_keys
    )
    start, n_rows = summary.selectExpr("min(start)", "coalesce(sum(n_rows), 0)").first()
    return _build_apart(
        build_factory(start), regular_rows, hot_rows, ["user_id"], n_rows
    )


def per_session(log: DataFrame, build: Build) -> DataFrame:
    """Like `per_user`, for a `build` that processes sessions independently. Events without a session are dropped."""
    rows = log.filter("user_id IS NOT NULL AND user_session IS NOT NULL").selectExpr(
        "*", "xxhash64(user_id, user_session) AS session_hash"
    )
    # A session can only be a hot key if its user is one, and counting by user is much cheaper.
    _, hot_user_rows, n_rows = split_hot_keys_with_count(rows, "user_id")
    regular_rows, hot_rows = (
        (rows, None)
        if hot_user_rows is None
        else split_hot_keys(rows, "session_hash", suspects=hot_user_rows)
    )
    return _build_apart(
        build, regular_rows, hot_rows, ["user_id", "user_session"], n_rows
    )


def _build_apart(
    build: Build,
    regular_rows: DataFrame,
    hot_rows: DataFrame | None,
    partition_keys: Sequence[str],
    n_rows: int,
) -> DataFrame:
    result = build(
        deduplicate_events(
            repartition_by_size(get_valid_rows(regular_rows), partition_keys, n_rows)
        ),
        True,
    )
    return (
        result
        if hot_rows is None
        else result.unionByName(build(standardise_and_deduplicate(hot_rows), False))
    )
