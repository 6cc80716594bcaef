"""Exact quantiles for groups of any size.

Spark's exact `percentile` holds all of a group's distinct values in one task. This module instead
counts and ranks the values across the cluster, so a quantile becomes a regular aggregate that
interpolates between the two values adjacent to its position.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from cartcast.functions import literals, named_columns
from cartcast.functions.arrays import quantile_of_sorted
from cartcast.functions.numbers import finite_or_null, interpolate
from cartcast.operators.ranking import running_totals
from cartcast.runtime import materialise

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of `measure` (the column name) and `value`."""
    pairs = ", ".join(f"{literals.text(name)}, double(`{name}`)" for name in columns)
    return df.selectExpr(*keep, f"stack({len(columns)}, {pairs}) AS (measure, value)")


def rank_values(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return one ranked row per group and distinct `value`. Non-finite values are grouped under null.

    `n` is the value's count and `rank` is the cumulative count. Each row also has its group's finite
    count (`rank_total`), finite sum (`amount_total`) and null or non-finite count (`missing_total`).
    """
    counts = materialise(
        df.groupBy(*by, *named_columns(value=finite_or_null(value_col)))
        .count()
        .selectExpr(*by, "value", "if(value IS NULL, 0, count) AS n", "count")
    )
    sum_exprs = {
        "rank": "n",
        "missing": "count - n",
        "amount": "coalesce(n * value, 0D)",
    }
    return running_totals(counts, ["value"], sum_exprs, by, counts.count())


def rank_bounded_values(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Add `value`, `n`, `rank` and `rank_total` (see `rank_values`) to each row. Each group must fit in one task."""
    window = f"PARTITION BY {', '.join(by)} ORDER BY value NULLS LAST"
    return df.selectExpr(
        "*", f"{finite_or_null(value_col)} AS value", "1 AS n"
    ).selectExpr(
        "*",
        f"row_number() OVER ({window}) AS rank",
        f"count(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS rank_total",
    )


def value_at(position: str) -> str:
    """Build a SQL aggregate over `rank_values` for the value at a zero-based position, or null if out of range."""
    return f"max(if({position} >= rank - n AND {position} < rank, value, NULL))"


def ranked_quantile(
    q: float, lookup: Callable[[str], str] = value_at, size: str = "rank_total"
) -> str:
    """Build a SQL aggregate over `rank_values` for the linearly interpolated value at position `q * (size - 1)`."""
    position = f"({literals.double(q)} * ({size} - 1))"
    return interpolate(
        lookup(f"floor({position})"),
        lookup(f"ceil({position})"),
        f"max({position} - floor({position}))",
    )


def exact_quantiles(
    df: DataFrame, value_col: str, quantiles: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Return one row per group with the named quantiles of its finite values."""
    quantile_cols = named_columns(
        {name: ranked_quantile(q) for name, q in quantiles.items()}
    )
    return rank_values(df, value_col, by).groupBy(*by).agg(*quantile_cols)


def describe(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of finite values per group."""
    sum_of_squares = "sum(n * pow(value - try_divide(amount_total, rank_total), 2))"
    statistics = named_columns(
        n="coalesce(sum(n), 0)",
        mean="try_divide(sum(n * value), sum(n))",
        std=f"CASE WHEN count(value) > 1 THEN sqrt({sum_of_squares} / (sum(n) - 1)) WHEN sum(n) > 1 THEN 0D END",
        min_value="min(value)",
        **{name: ranked_quantile(q) for name, q in QUARTILES.items()},
        max_value="max(value)",
    )
    return rank_values(df, value_col, by).groupBy(*by).agg(*statistics)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    value_col: str,
    quantiles: Mapping[str, float],
    bounded: bool = False,
) -> DataFrame:
    """Group by non-null `keys` and compute `aggregates` together with exact quantiles of `value_col`.

    With `bounded`, groups are small enough to sort within the same aggregation. Otherwise `df` is read twice.
    """
    if not quantiles:
        return df.groupBy(*keys).agg(*named_columns(aggregates))
    if not bounded:
        aggregated = df.groupBy(*keys).agg(*named_columns(aggregates))
        return aggregated.join(
            exact_quantiles(df, value_col, quantiles, keys), list(keys), "left"
        )
    return (
        df.groupBy(*keys)
        .agg(
            *named_columns(
                aggregates,
                sorted_values=f"sort_array(collect_list({finite_or_null(value_col)}))",
            )
        )
        .select(
            "*",
            *named_columns(
                {
                    name: quantile_of_sorted("sorted_values", q)
                    for name, q in quantiles.items()
                }
            ),
        )
        .drop("sorted_values")
    )
