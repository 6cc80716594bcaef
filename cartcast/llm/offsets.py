"""Compute global row offsets (exclusive prefix sums) with a single shuffle of the rows.

The sort order is split into buckets of bounded weight, identified by the `stretch` column. Running totals
are computed within each bucket and shifted by the total of all preceding buckets, which avoids
checkpointing wide rows or joining them by id.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.functions import named_columns
from cartcast.operators.ranking import running_totals
from cartcast.operators.skew import prepare_lookup_table

_BUCKETS_PER_TASK = 8


def target_bucket_weight(
    spark: SparkSession, total_weight: int, max_weight: int
) -> int:
    """Choose a bucket weight, up to `max_weight`, that gives each task several buckets. Does not affect results."""
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(total_weight // (n_tasks * _BUCKETS_PER_TASK), max_weight), 1)


def salted_bucket(group_key: str, group_weight: str, bucket_weight: int) -> Column:
    """Build the bucket key for rows ordered by `group_key` and then `draw`, a uniform value in [0, 1).

    Each group is salted in proportion to its weight. The salt is monotonic in `draw`, preserving the sort order.
    """
    return F.expr(
        f"struct({group_key} AS group_no, floor(draw * ceil(({group_weight}) / {bucket_weight})) AS salt)"
    )


def compute_bucket_offsets(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Sum each measure over all preceding buckets as `<name>_start`, per `stretch`. A narrow projection is enough."""
    totals = df.groupBy("stretch").agg(
        *named_columns({f"{name}_own": f"sum({sql})" for name, sql in measures.items()})
    )
    cumulative = running_totals(
        totals, ["stretch"], {name: f"{name}_own" for name in measures}
    )
    return prepare_lookup_table(
        cumulative.select(
            "stretch",
            *named_columns(
                {f"{name}_start": f"{name} - {name}_own" for name in measures}
            ),
        )
    )


def with_offsets(
    df: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, str],
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's exclusive prefix sum, ordered by bucket and then `order_by`.

    `df` must already be joined to the output of `compute_bucket_offsets`. If it is already partitioned by
    columns that keep each bucket in one partition, pass them as `dealt_by` to avoid the shuffle.
    """
    running_window = (
        Window.partitionBy(*dealt_by, "stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {
        name: F.expr(f"{name}_start - ({sql})")
        + F.sum(F.expr(sql)).over(running_window)
        for name, sql in measures.items()
    }
    return df.withColumns(offsets).drop(
        "stretch", *[f"{name}_start" for name in measures]
    )
