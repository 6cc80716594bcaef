"""Descriptive statistics for any DataFrame, used as input to exploratory charts."""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartcast.functions import literals, named_columns
from cartcast.functions.numbers import finite_or_null
from cartcast.operators.quantiles import unpivot_measures
from cartcast.operators.skew import prepare_lookup_table
from cartcast.runtime import materialise

# Kernel densities below this threshold are reported as zero.
_NEGLIGIBLE_DENSITY = 1e-12

_COLUMN_MOMENTS_TYPE = pa.struct(
    dict.fromkeys(("low", "high", "mean", "squares"), pa.float64())
)
_PAIR_MOMENTS_SCHEMA = pa.schema(
    dict.fromkeys(("a", "b", "n"), pa.int64())
    | {"x": _COLUMN_MOMENTS_TYPE, "y": _COLUMN_MOMENTS_TYPE, "products": pa.float64()}
)


def with_share(counts: DataFrame, count_col: str) -> DataFrame:
    """Add `share`, each row's fraction of the `count_col` total, or null if the total is 0."""
    counts = materialise(counts)
    return counts.withColumn(
        "share", F.try_divide(count_col, counts.agg(F.sum(count_col)).scalar())
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], count_col: str = "n_rows", **aggregates: str
) -> DataFrame:
    """Return the count, share and any extra aggregates for each combination of values, including nulls."""
    return with_share(
        df.groupBy(*columns).agg(*named_columns({count_col: "count(*)"}, **aggregates)),
        count_col,
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return the missing count and exact distinct count per column. Null and NaN count as missing."""
    values = {
        name: f"nanvl(`{name}`, NULL)" if dtype in ("double", "float") else f"`{name}`"
        for name, dtype in df.dtypes
    }
    summaries = ", ".join(
        f"named_struct('column_name', {literals.text(name)}, 'n_rows', count(*), "
        f"'n_missing', count(*) - count({value}), 'n_distinct', count(DISTINCT {value}))"
        for name, value in values.items()
    )
    return (
        df.selectExpr(f"array({summaries}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr(
            "column_name",
            "n_rows",
            "n_missing",
            "bround(try_divide(100 * n_missing, n_rows), 1) AS missing_pct",
            "n_distinct",
        )
    )


def nonfinite_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count infinite, missing (null or NaN) and finite values per column, and report the finite maximum."""
    summaries = ", ".join(
        f"named_struct('measure', {literals.text(name)}, "
        f"'n_infinite', count_if(abs(double({name})) = double('inf')), "
        f"'n_missing', count_if({name} IS NULL OR isnan({name})), "
        f"'n_finite', count({finite_or_null(name)}), 'max_finite', max({finite_or_null(name)}))"
        for name in columns
    )
    return df.selectExpr(f"array({summaries}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def class_means(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean of each feature per label."""
    return (
        unpivot_measures(examples, features, keep=["label"])
        .groupBy("label", *named_columns(feature="measure"))
        .agg(
            *named_columns(
                n_users="count(*)", n_values="count(value)", mean_value="avg(value)"
            )
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlations over pairwise complete rows. The result is null if either column is constant.

    Moments are computed per batch for each column pair, then pooled around the pair's global means.
    """
    values = df.select(
        *named_columns(
            {f"value_{i}": finite_or_null(name) for i, name in enumerate(columns)}
        )
    )
    moments = materialise(
        values.mapInArrow(_pair_moments, from_arrow_schema(_PAIR_MOMENTS_SCHEMA))
    )
    means = named_columns(
        mean_x="sum(n * x.mean) / sum(n)", mean_y="sum(n * y.mean) / sum(n)"
    )
    denominator = "sqrt(sum(x.squares + n * dx * dx) * sum(y.squares + n * dy * dy))"
    both_nonconstant = "min(x.low) < max(x.high) AND min(y.low) < max(y.high)"
    correlation = f"if({both_nonconstant}, try_divide(sum(products + n * dx * dy), {denominator}), NULL)"
    upper_triangle = (
        moments.join(F.broadcast(moments.groupBy("a", "b").agg(*means)), ["a", "b"])
        .selectExpr("*", "x.mean - mean_x AS dx", "y.mean - mean_y AS dy")
        .groupBy("a", "b")
        .agg(*named_columns(n_pairs="sum(n)", correlation=correlation))
    )
    names = f"array({', '.join(map(literals.text, columns))})"
    matrix = (
        df.sparkSession.sql(f"SELECT posexplode({names}) AS (i, column_a)")
        .selectExpr("*", f"posexplode({names}) AS (j, column_b)")
        .selectExpr("column_a", "column_b", "least(i, j) AS a", "greatest(i, j) AS b")
    )
    return matrix.join(upper_triangle, ["a", "b"], "left").selectExpr(
        "column_a", "column_b", "coalesce(n_pairs, 0) AS n_pairs", "correlation"
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_column_moments(
        values: np.ndarray,
    ) -> tuple[dict[str, float], np.ndarray]:
        mean = values.mean()
        centred = values - mean
        return {
            "low": values.min(),
            "high": values.max(),
            "mean": mean,
            "squares": (centred**2).sum(),
        }, centred

    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        rows = []
        valid_mask = ~np.isnan(columns)
        for a, b in combinations_with_replacement(range(len(columns)), 2):
            if (pair_mask := valid_mask[a] & valid_mask[b]).any():
                (x, dx), (y, dy) = compute_column_moments(
                    columns[a][pair_mask]
                ), compute_column_moments(columns[b][pair_mask])
                rows.append(
                    {
                        "a": a,
                        "b": b,
                        "n": len(dx),
                        "x": x,
                        "y": y,
                        "products": (dx * dy).sum(),
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _PAIR_MOMENTS_SCHEMA)


def _count_finite_values(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Count each finite value per `series`, a struct of the `by` columns used as a null-safe join key."""
    values = df.selectExpr(
        f"struct({', '.join(by)}) AS series", f"{finite_or_null(value_col)} AS value"
    )
    return materialise(
        values.where("value IS NOT NULL")
        .groupBy("series", "value")
        .agg(*named_columns(n="count(*)"))
    )


def histogram(df: DataFrame, value_col: str, bins: int, by: Sequence[str]) -> DataFrame:
    """Compute an equal-width histogram over each group's value range. The last bin includes the maximum.

    Empty bins are included. A constant group falls in bin 0 and has a null `density`.
    """
    counts = _count_finite_values(df, value_col, by)
    ranges = prepare_lookup_table(
        counts.groupBy("series").agg(
            *named_columns(lo="min(value)", hi="max(value)", total="sum(n)")
        )
    )
    bin_index = f"if(hi = lo, 0, int(least(floor(({bins} * (value - lo)) / (hi - lo)), {bins - 1})))"
    binned = counts.join(ranges, "series").selectExpr(
        *ranges.columns, f"{bin_index} AS bin", "n"
    )
    return (
        binned.unionByName(
            ranges.selectExpr(
                "*", f"explode(sequence(0, {bins - 1})) AS bin", "0L AS n"
            )
        )
        .groupBy(*ranges.columns, "bin")
        .agg(*named_columns(n_rows="sum(n)"))
        .selectExpr(
            "series.*",
            "bin",
            f"lo + bin * (hi - lo) / {bins} AS bin_start",
            f"lo + (bin + 1) * (hi - lo) / {bins} AS bin_end",
            "n_rows",
            f"try_divide(n_rows, (hi - lo) / {bins} * total) AS density",
        )
    )


def kernel_density(
    df: DataFrame, value_col: str, by: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth, extending three bandwidths beyond the value range.

    Each distinct value is evaluated once and weighted by its count. Constant groups produce no rows.
    """
    counts = _count_finite_values(df, value_col, by)
    means = counts.groupBy("series").agg(*named_columns(mean="sum(n * value) / sum(n)"))
    stddev = "sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1))"
    kde_params = (
        counts.join(prepare_lookup_table(means), "series")
        .groupBy("series")
        .agg(
            *named_columns(
                bandwidth=f"{stddev} * pow(sum(n), -0.2D)",
                lo="min(value)",
                hi="max(value)",
            )
        )
        .where("lo < hi")
    )
    kernel_sum = "sum(n * exp(-0.5D * pow((x - value) / bandwidth, 2)))"
    return (
        counts.join(prepare_lookup_table(kde_params), "series")
        .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .selectExpr(
            "*",
            f"lo - 3 * bandwidth + point_no * (hi - lo + 6 * bandwidth) / {n_points - 1} AS x",
        )
        .groupBy("series", "point_no", "x", "bandwidth")
        .agg(
            *named_columns(
                density=f"{kernel_sum} / (sum(n) * bandwidth * {literals.double(math.sqrt(math.tau))})"
            )
        )
        .selectExpr(
            "series.*",
            "point_no",
            "x",
            "bandwidth",
            f"if(density < {_NEGLIGIBLE_DENSITY}, 0D, density) AS density",
        )
    )
