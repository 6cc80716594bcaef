"""Distributed ranks and running totals.

Each window partition runs in a single task, so global windows and windows partitioned by label or
model do not scale. This module splits the sort order into contiguous blocks, sums each block
independently and offsets it by the totals of the preceding blocks. Only those totals go to a single task.

To find range partition boundaries, Spark samples 300 rows per partition to the driver. Callers that know
`n_rows` should pass it, so that the partition count is based on the data size rather than the session default.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions import named_columns
from cartcast.functions.draws import shuffle_key
from cartcast.runtime import materialise, compute_task_count
from cartcast.settings import SEED

type Order = Sequence[str | Column]

# Number of low bits in which `monotonically_increasing_id` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33

# A block has at most 2**16 rows. Each task processes many blocks, which balances the load.
BLOCK_BITS = 16

# Digests are uniformly distributed, so a three-digit hex prefix splits the random order into 4096 balanced blocks.
_HASH_PREFIX_DIGITS = 3
_DIGEST_DIGITS = 32


def assign_range_blocks(
    df: DataFrame, order: Order, n_rows: int | None = None
) -> DataFrame:
    """Add `block`, an increasing id that splits the rows sorted by `order` into contiguous ranges of bounded size."""
    return (
        _add_sort_id(df, order, n_rows)
        .withColumn("block", F.shiftright("sort_id", BLOCK_BITS))
        .drop("sort_id")
    )


def running_totals(
    df: DataFrame,
    order: Order,
    sum_exprs: Mapping[str, str],
    by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Compute each expression's running total in `order`, which must have no ties within a `by` group.

    For each name in `sum_exprs`, adds the cumulative sum including the current row as `<name>`, and
    the group total as `<name>_total`.
    """
    return _sum_across_blocks(
        assign_range_blocks(df, [*by, *order], n_rows), order, sum_exprs, by
    )


def add_row_numbers(
    df: DataFrame,
    order: Order,
    output_col: str,
    start: int = 1,
    n_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers in `order`, at the cost of one shuffle."""
    sorted_df = _add_sort_id(df, order, n_rows)
    partition_id = f"int(shiftright(sort_id, {_ROW_OFFSET_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return sorted_df.withColumn(
        output_col,
        F.expr(f"{partition_offset} + (sort_id & {2**_ROW_OFFSET_BITS - 1})"),
    ).drop("sort_id")


def top_rows(df: DataFrame, order: Order, n: int, output_col: str) -> DataFrame:
    """Return the top `n` rows in `order`, ranked from 1. Keep `n` small, as ranking runs in a single task."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )


def add_random_ranks(
    df: DataFrame,
    row_id: str,
    by: Sequence[str] = (),
    seed: int = SEED,
    stream: str | None = None,
) -> DataFrame:
    """Add `draw`, a random 1-based rank within each `by` group, and `draw_total`, the group size.

    The input is read twice, so checkpoint it first if it is expensive to compute.
    """
    blocked_df = df.selectExpr(
        "*", f"{shuffle_key(row_id, seed, stream)} AS digest"
    ).selectExpr("*", f"substring(digest, 1, {_HASH_PREFIX_DIGITS}) AS block")
    return _sum_across_blocks(blocked_df, ["digest", row_id], {"draw": "1"}, by).drop(
        "digest"
    )


def build_sample_predicates(
    df: DataFrame,
    row_id: str,
    sizes: Sequence[Callable[[int], int]],
    stratum: str = "0",
    seed: int = SEED,
    stream: str | None = None,
) -> list[str]:
    """For each `size_fn` in `sizes`, build a SQL predicate for exactly the first `size_fn(n)` of a stratum's `n` rows.

    Input rows are never sorted or shuffled. Counting digests by prefix identifies the block containing
    each cutoff, and that block is recounted with longer prefixes until the cutoff is on a block boundary.
    Each pass narrows the range 4096-fold. `stratum` is a low-cardinality integer expression, such as the label.
    """
    digest = shuffle_key(row_id, seed, stream)
    digests = df.selectExpr(f"{stratum} AS stratum", f"{digest} AS digest")
    block_counts = _count_blocks(digests, {""})
    cutoffs = {
        (i, stratum_id): _Cut("", size_fn(counts.total()), counts.total())
        for (stratum_id, _), counts in block_counts.items()
        for i, size_fn in enumerate(sizes)
    }
    while True:
        for (i, stratum_id), cutoff in cutoffs.items():
            if cutoff.is_inside_block:
                cutoffs[i, stratum_id] = cutoff.narrowed(
                    block_counts[stratum_id, cutoff.prefix]
                )
        prefixes = {
            cutoff.prefix for cutoff in cutoffs.values() if cutoff.is_inside_block
        }
        if not prefixes:
            break
        block_counts = _count_blocks(digests, prefixes)
    when_clauses = [
        " ".join(
            f"WHEN {stratum_id} THEN '{cutoff.bound}'"
            for (i, stratum_id), cutoff in cutoffs.items()
            if i == sample_index
        )
        for sample_index in range(len(sizes))
    ]
    return [
        f"({digest} < CASE {stratum} {cases} END)" if cases else "false"
        for cases in when_clauses
    ]


class _Cut(NamedTuple):
    """A sample cutoff after the first `n_taken` of the `n_rows` rows whose digests start with `prefix`."""

    prefix: str
    n_taken: int
    n_rows: int

    @property
    def is_inside_block(self) -> bool:
        return 0 < self.n_taken < self.n_rows and len(self.prefix) < _DIGEST_DIGITS

    @property
    def bound(self) -> str:
        """The exclusive upper bound on sampled digests. Relies on 'g' sorting after every hex digit."""
        return f"{self.prefix}g" if self.n_taken > 0 else self.prefix

    def narrowed(self, counts: Mapping[str, int]) -> "_Cut":
        prefixes = sorted(counts)
        offsets = list(accumulate((counts[prefix] for prefix in prefixes), initial=0))
        index = bisect_left(offsets, self.n_taken) - 1
        return _Cut(
            prefixes[index], self.n_taken - offsets[index], counts[prefixes[index]]
        )


def _count_blocks(
    digests: DataFrame, prefixes: set[str]
) -> dict[tuple[int, str], Counter[str]]:
    """Count the rows in each sub-block, per stratum and prefix. All `prefixes` must have the same length."""
    prefix_len = len(min(prefixes))
    matching = digests.filter(
        F.substring("digest", 1, prefix_len).isin(sorted(prefixes))
    )
    counts = matching.groupBy(
        "stratum", F.substring("digest", 1, prefix_len + _HASH_PREFIX_DIGITS)
    ).count()
    block_counts = defaultdict(Counter)
    for stratum_id, prefix, n in counts.collect():
        block_counts[stratum_id, prefix[:prefix_len]][prefix] = n
    return block_counts


def _add_sort_id(df: DataFrame, order: Order, n_rows: int | None) -> DataFrame:
    """Add `sort_id`, which increases with `order` and is consecutive within a partition.

    Range boundaries are resampled on each evaluation, so the result is checkpointed to keep them stable.
    """
    partition_args = (
        [] if n_rows is None else [compute_task_count(df.sparkSession, n_rows)]
    )
    sorted_df = df.repartitionByRange(*partition_args, *order).sortWithinPartitions(
        *order
    )
    return materialise(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS sort_id")
    )


def _sum_across_blocks(
    blocked_df: DataFrame, order: Order, sum_exprs: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    # A struct join key is null-safe and lets the join reuse the window's partitioning.
    keyed_df = blocked_df.selectExpr(
        "*", f"struct({', '.join([*by, 'block'])}) AS block_key"
    )
    partition_by = (
        "PARTITION BY " + ", ".join(f"block_key.{name}" for name in by) if by else ""
    )
    preceding_window = f"{partition_by} ORDER BY block_key.block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        keyed_df.groupBy("block_key")
        .agg(*named_columns({name: f"sum({expr})" for name, expr in sum_exprs.items()}))
        .selectExpr(
            "block_key",
            *[
                f"coalesce(sum({name}) OVER ({preceding_window}), 0) AS {name}_before"
                for name in sum_exprs
            ],
            *[
                f"sum({name}) OVER ({partition_by}) AS {name}_total"
                for name in sum_exprs
            ],
        )
    )
    running_window = (
        Window.partitionBy("block_key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{name}_within": F.expr(f"sum({expr})").over(running_window)
        for name, expr in sum_exprs.items()
    }
    return (
        keyed_df.withColumns(running_sums)
        .join(offsets, "block_key")
        .selectExpr(
            *[f"`{name}`" for name in blocked_df.columns if name != "block"],
            *[f"{name}_before + {name}_within AS {name}" for name in sum_exprs],
            *[f"{name}_total" for name in sum_exprs],
        )
    )
