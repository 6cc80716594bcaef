"""Data skew handling: detect hot keys and keep them from overloading a single task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import named_columns
from cartcast.runtime import materialise

HOT_KEY_ROWS_SETTING = "spark.cartcast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# Up to this many hot keys are pushed down as a scan filter; beyond that, a join is used.
MAX_LISTED_KEYS = 500

BROADCAST_BYTES = 32 * 1024 * 1024

# Aggregate expression that estimates table size: about 32 bytes per row plus its string representation.
JOIN_SIDE_BYTES = "coalesce(sum(32 + octet_length(string(struct(*)))), 0)"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Return whether the row count of any `key` value exceeds the hot key threshold."""
    return not _find_hot_keys(rows, key).isEmpty()


def split_hot_keys(
    rows: DataFrame, key: str, suspects: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into non-skewed rows and hot key rows (None if there are no hot keys).

    A `key` value, including null, is hot if its row count exceeds `get_hot_key_threshold`.
    If `suspects` is given, only its rows are counted, so it must contain every hot key row.
    """
    return split_known_hot_keys(
        rows, key, _find_hot_keys(rows if suspects is None else suspects, key)
    )


def split_hot_keys_with_count(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None, int]:
    """Split like `split_hot_keys` and also return the total row count, computed in the same pass."""
    grouping_flag_expr = f"explode(if(count > {get_hot_key_threshold(rows.sparkSession)}, array(false, true), array(false)))"
    key_counts = (
        rows.groupBy(key).count().selectExpr("*", f"{grouping_flag_expr} AS is_hot")
    )
    totals = key_counts.groupBy(
        "is_hot", *named_columns(hot_key=f"if(is_hot, {key}, NULL)")
    ).agg(*named_columns(n_rows="sum(count)"))
    collected_totals = totals.orderBy("is_hot", "hot_key").take(MAX_LISTED_KEYS + 2)
    hot_key_values = [row.hot_key for row in collected_totals[1:]]
    return *_split_by_hot_keys(rows, key, _find_hot_keys(rows, key), hot_key_values), (
        collected_totals[0].n_rows if collected_totals else 0
    )


def split_known_hot_keys(
    rows: DataFrame, key: str, hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split like `split_hot_keys`, using the precomputed keys in the `hot_key` column of `hot_keys_df`."""
    return _split_by_hot_keys(
        rows,
        key,
        hot_keys_df,
        [
            row.hot_key
            for row in hot_keys_df.orderBy("hot_key").take(MAX_LISTED_KEYS + 1)
        ],
    )


def _split_by_hot_keys(
    rows: DataFrame, key: str, hot_keys_df: DataFrame, hot_key_values: list
) -> tuple[DataFrame, DataFrame | None]:
    if not hot_key_values:
        return rows, None
    if len(hot_key_values) > MAX_LISTED_KEYS:
        hot_keys_df = prepare_lookup_table(hot_keys_df)
        join_condition = F.expr(f"{key} <=> hot_key")
        return rows.join(hot_keys_df, join_condition, "left_anti"), rows.join(
            hot_keys_df, join_condition, "left_semi"
        )
    is_hot = F.col(key).isin([value for value in hot_key_values if value is not None])
    is_null = F.isnull(key)
    if None in hot_key_values:
        return rows.filter(~is_hot & ~is_null), rows.filter(is_hot | is_null)
    return rows.filter(~is_hot | is_null), rows.filter(is_hot)


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.groupBy(key)
        .count()
        .filter(f"count > {get_hot_key_threshold(rows.sparkSession)}")
        .selectExpr(f"{key} AS hot_key")
    )


def measure(df: DataFrame) -> tuple[int, int]:
    """Return the row count of `df` and its estimated size in bytes as a join input."""
    return tuple(df.selectExpr("count(*)", JOIN_SIDE_BYTES).first())


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table for a skewed join and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the skewed side. Large tables also benefit from the checkpoint:
    adaptive query execution cannot split skewed partitions when joining directly to an aggregate.
    """
    df = materialise(df)
    return F.broadcast(df) if measure(df)[1] <= BROADCAST_BYTES else df


def join_lookup_table(
    rows: DataFrame, table: DataFrame, key: str, how: str, n_bytes: int | None = None
) -> DataFrame:
    """Join `rows` to a lookup `table` of any size that has one or a few rows per `key`.

    If the table is too large to broadcast, hot keys are joined separately, since their few lookup
    rows can still be broadcast. Pass `n_bytes` if the table is already materialised and its size is known.
    """
    if n_bytes is None:
        table = materialise(table)
        n_bytes = measure(table)[1]
    if n_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, how)
    non_skewed_df, skewed_df = split_hot_keys(rows, key)
    joined_df = non_skewed_df.join(table, key, how)
    if skewed_df is None:
        return joined_df
    hot_key_lookup = prepare_lookup_table(
        table.join(skewed_df.select(key).distinct(), key, "left_semi")
    )
    return joined_df.unionByName(skewed_df.join(hot_key_lookup, key, how))
