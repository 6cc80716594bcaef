"""Document sharding by Hilbert curve clustering on multiple metadata columns.

Neighbours on the curve are close in every dimension, so each file covers a narrow range of each
metadata column and a filter on any dimension can skip most files. Implemented entirely in Spark SQL.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.draws import uniform
from cartcast.llm.offsets import (
    salted_bucket,
    compute_bucket_offsets,
    target_bucket_weight,
    with_offsets,
)
from cartcast.llm.rows import TEXT, restore_original_columns, pack_original_columns
from cartcast.operators.ranking import running_totals
from cartcast.runtime import map_concurrently, materialise
from cartcast.settings import SEED

DIMENSIONS = ("lang", "source", "size")

# Estimated size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16

# The grid has at most 2**18 cells, which bounds the size of the broadcast cell table.
MAX_CURVE_BITS = 18

_BUCKET_BYTES = 32 * 1024 * 1024
_TASK_BYTES = 1024 * 1024 * 1024


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = 5,
    balance: Literal["bytes", "rows"] = "bytes",
) -> DataFrame:
    """Sort documents by Hilbert index and add `size`, `curve_index`, `shard` and `slot` (consecutive per shard).

    `size` is the text's UTF-8 byte length plus `ROW_OVERHEAD_BYTES`, and may itself be a dimension. Each
    dimension is binned into `2**bits` global quantiles, nulls first. When balancing by "bytes", each shard's size
    differs from the mean by less than the largest document; by "rows", row counts differ by at most one.

    Rows within a grid cell are ordered by a hash of id and text, so a skewed cell can span tasks and shards.
    Input columns pass through unless overwritten by an added column. Empty input returns an empty DataFrame.
    Null text counts as zero bytes, duplicate rows each get a slot, and some shards may be empty if documents
    are few or very large. Texts are shuffled once, or twice above about 10 TB, and sorted in tasks of
    at most about 1 GB, even if `spark.sql.shuffle.partitions` is set low.
    """
    if n_shards < 1 or not 1 <= bits * len(dimensions) <= MAX_CURVE_BITS:
        raise ValueError(
            f"need at least one shard, and 1 to {MAX_CURVE_BITS} bits over all dimensions"
        )
    weight = {"bytes": "size", "rows": "1L"}[balance]
    spark = docs.sparkSession
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    packed_df = pack_original_columns(
        docs.withColumn(
            "size", F.expr(f"bigint(octet_length({TEXT})) + {ROW_OVERHEAD_BYTES}")
        ),
        **{axis: F.col(name) for axis, name in zip(axes, dimensions, strict=True)},
        doc_id=F.col("doc_id"),
        size=F.col("size"),
        weight=F.expr(weight),
        draw=F.expr(uniform("doc_id", SEED, TEXT)),
    )
    metadata_df = materialise(packed_df.drop("original"))
    n_bytes, total_weight = metadata_df.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(sum(weight), 1)"
    ).first()

    cell = F.array(
        *map_concurrently(
            spark, lambda axis: _quantile_bin(metadata_df, axis, bits), axes
        )
    )
    cells = metadata_df.groupBy(cell.alias("cell")).agg(
        F.sum("size").alias("cell_bytes")
    )
    cells = F.broadcast(materialise(with_hilbert_index(cells, len(axes), bits)))
    bucket = salted_bucket(
        "curve_index", "cell_bytes", target_bucket_weight(spark, n_bytes, _BUCKET_BYTES)
    )

    def with_curve_bucket(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("cell", cell)
            .join(cells, "cell")
            .withColumn("stretch", bucket)
        )

    increments = {"place": "1L", "weight_before": "weight"}
    bucket_offsets = compute_bucket_offsets(
        with_curve_bucket(metadata_df), increments | {"bytes": "size"}
    )
    # Size is a dimension, so long texts cluster together. Range partitioning would balance rows rather than bytes.
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // _TASK_BYTES + 1
    )
    partition_id = F.expr(f"int(bytes_start div {n_bytes // n_tasks + 1}L)")
    shard_id = F.expr(
        f"int(CAST(2 * weight_before + weight AS decimal(20)) * {n_shards} div {2 * total_weight}L)"
    )

    def with_position_and_shard(df: DataFrame) -> DataFrame:
        partitioned_df = (
            with_curve_bucket(df)
            .join(bucket_offsets, "stretch")
            .withColumn("task", partition_id)
            .repartitionById(n_tasks, "task")
        )
        return with_offsets(
            partitioned_df, ["draw", "doc_id", "size"], increments, dealt_by=["task"]
        ).withColumn("shard", shard_id)

    shard_offsets = (
        with_position_and_shard(metadata_df)
        .groupBy("shard")
        .agg(F.min("place").alias("first_place"))
    )
    sharded_df = with_position_and_shard(packed_df).join(
        F.broadcast(materialise(shard_offsets)), "shard"
    )
    return restore_original_columns(
        sharded_df.withColumn("slot", F.expr("place - first_place")),
        "size",
        "curve_index",
        "shard",
        "slot",
    )


def with_hilbert_index(cells: DataFrame, n_axes: int, bits: int) -> DataFrame:
    """Add `curve_index`, the Hilbert index of the coordinates in the array column `cell`.

    Follows Skilling, "Programming the Hilbert curve" (2004): each bit, from the most significant, inverts or
    swaps the lower bits. Read in the same order, the resulting bits are the Gray code of the index.
    """
    steps = ", ".join(
        f"struct({bit} AS bit, {axis} AS axis)"
        for bit in range(bits)[::-1]
        for axis in range(n_axes)
    )
    is_set = "getbit(point[step.axis], step.bit)"
    low_mask = "(shiftleft(1, step.bit) - 1)"
    xor_mask = f"if({is_set} = 1, if(i = 0, -1, 0), if(i IN (0, step.axis), point[0] ^ point[step.axis], 0))"
    invert_or_swap = (
        f"(point, step) -> transform(point, (x, i) -> x ^ ({xor_mask} & {low_mask}))"
    )
    gray_decode = f"point -> aggregate(array({steps}), 0L, (index, step) -> 2 * index + ((index & 1) ^ {is_set}))"
    return cells.withColumn(
        "curve_index",
        F.expr(f"aggregate(array({steps}), cell, {invert_or_swap}, {gray_decode})"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new Parquet table partitioned by shard, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def shard_manifest(
    spark: SparkSession, path: str, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each file's shard, first slot, row and byte counts, and per-dimension min/max for data skipping."""
    min_max_exprs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    by_file = spark.read.parquet(path).groupBy(
        "shard", F.input_file_name().alias("file")
    )
    return by_file.agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        *min_max_exprs,
    )


def _quantile_bin(metadata_df: DataFrame, axis: str, bits: int) -> Column:
    """Map each value to the quantile bin containing the midpoint of its cumulative weight range.

    Only the lower bound of each bin is collected to the driver.
    """
    value_weights = metadata_df.groupBy(axis).agg(F.sum("weight").alias("own"))
    cumulative_weights = running_totals(
        value_weights, [axis], {"through": "own"}
    ).filter(F.isnotnull(axis))
    quantile = F.expr(
        f"int((through - own / 2) / through_total * {2**bits}) AS quantile"
    )
    lower_bounds = sorted(
        cumulative_weights.groupBy(quantile).agg(F.min(axis).alias("value")).collect()
    )
    return (
        F.when(F.isnull(axis), 0).otherwise(_bisect(F.col(axis), lower_bounds))
        if lower_bounds
        else F.lit(0)
    )


def _bisect(value: Column, bounds: Sequence[Row]) -> Column:
    if len(bounds) == 1:
        return F.lit(bounds[0].quantile)
    mid = len(bounds) // 2
    return F.when(value < bounds[mid].value, _bisect(value, bounds[:mid])).otherwise(
        _bisect(value, bounds[mid:])
    )
