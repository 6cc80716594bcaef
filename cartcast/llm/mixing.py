"""Mix data sources according to target weights and shard the result.

Each source's documents are concatenated in a seeded order, repeated as needed to meet its target, and
split into blocks. A binary tree over the shards divides these exact block quotas by multivariate
hypergeometric sampling. This gives the same distribution as a global shuffle of all blocks, while each
shard can be computed from the seed alone. Each shard then takes its slice of every source's permuted blocks.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.functions.draws import uniform
from cartcast.llm.batches import mix64
from cartcast.llm.offsets import (
    salted_bucket,
    compute_bucket_offsets,
    target_bucket_weight,
    with_offsets,
)
from cartcast.llm.rows import (
    TEXT,
    null_safe_key,
    restore_original_columns,
    pack_original_columns,
)
from cartcast.operators.ranking import add_row_numbers, running_totals
from cartcast.operators.skew import prepare_lookup_table, join_lookup_table
from cartcast.runtime import materialise
from cartcast.settings import SEED

# NumPy's hypergeometric sampler needs a population below one billion. Mixes that would exceed this use larger blocks.
MAX_BLOCKS = 500_000_000

# Above this limit, sources are split across multiple trees so that no single task holds them all.
SOURCES_PER_TREE = 1024

_BUCKET_WORDS = 4_000_000
_BLOCKS_PER_BATCH = 500_000
_FEISTEL_ROUNDS = 6


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of words delimited by ASCII whitespace, or 0 for null text."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.as_py().split()) for text in texts], pa.int64())

    return docs.withColumn(
        "size", F.arrow_udf(count_words, "long")(F.expr(f"binary({TEXT})"))
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return each `source` with its `source_size` and a `weight` assigned round-robin in name order, nulls last."""
    sources = docs.groupBy("source").agg(
        F.expr("coalesce(sum(size), 0) AS source_size")
    )
    numbered = add_row_numbers(
        sources, [F.col("source").asc_nulls_last()], "place", start=0
    )
    weight = F.lit([float(value) for value in weights])[
        F.expr(f"int(place % {len(weights)})")
    ]
    return numbered.select("source", "source_size", weight.alias("weight"))


def with_capped_targets(
    sources: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Add `target`, each source's weighted allocation of `budget_fraction` times the total size.

    `sources` must have `source`, `source_size` and `weight`. Targets are capped at `max_epochs` times the
    source size, and the excess is redistributed to the other sources by weight. Sources hit their caps in
    order of size / weight, so one cumulative sum finds the allocation per unit of weight. Sources without
    a positive weight get a target of 0.
    """
    budget = (
        budget_fraction * sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]
    )
    cap = f"{literals.double(max_epochs)} * source_size"
    weighted = sources.filter("weight > 0").selectExpr(
        "source", "source_size / weight AS room", "weight", f"{cap} cap"
    )
    cumulative = running_totals(
        weighted, ["room", "source"], {"caps": "cap", "weights": "weight"}
    )
    rate_if_earlier_capped = f"try_divide({literals.double(budget)} - caps + cap, weights_total - weights + weight)"
    allocation_rate = cumulative.selectExpr(
        f"coalesce(max({rate_if_earlier_capped}), 0)"
    ).first()[0]
    target = (
        f"if(weight > 0, least(weight * {literals.double(allocation_rate)}, {cap}), 0D)"
    )
    return materialise(sources.withColumn("target", F.expr(target)))


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    n_shards: int,
    block_size: int = 4096,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per sampled document and `epoch`, sorted by `shard` and `shuffle_key`.

    `docs` has `doc_id`, `source` and `size`; `targets` has one `target` per `source`, in the same unit.
    Documents are never split, so a source deviates from its target by at most half its largest document.
    No document repeats until its source is exhausted. Block counts differ by at most one between shards.

    A null source is treated as a separate source. Documents with a null or zero size, or without a target,
    are never sampled. Duplicate rows count as separate documents. The result is deterministic for a given
    seed, regardless of row order, partitioning or retries. Empty input returns no rows. Input columns pass
    through, except that `epoch`, `shard` and `shuffle_key` are overwritten.
    """
    if n_shards < 1 or block_size < 1:
        raise ValueError("need at least one shard and a positive block size")
    df = pack_original_columns(
        docs,
        source=null_safe_key("source"),
        doc_id=F.col("doc_id"),
        size=F.expr("greatest(size, 0L)"),
    )
    df = df.withColumn("draw", F.expr(uniform("doc_id", seed, "size")))
    narrow_df = materialise(df.select("source", "size", "draw"))
    total_weight = narrow_df.selectExpr("sum(size + 1)").first()[0]
    total_target = targets.selectExpr("sum(target)").first()[0]
    block_size = max(block_size, int((total_target or 0) // MAX_BLOCKS) + 1)
    sources = _compute_block_quotas(narrow_df, targets, block_size)
    bucket = salted_bucket(
        "source_no",
        "load",
        target_bucket_weight(docs.sparkSession, total_weight or 0, _BUCKET_WORDS),
    )

    def with_source_bucket(input_df: DataFrame) -> DataFrame:
        return join_lookup_table(input_df, sources, "source", "inner").withColumn(
            "stretch", bucket
        )

    df = with_source_bucket(df).withColumn(
        "content", F.xxhash64(F.col("original").cast("string"))
    )
    df = df.join(
        compute_bucket_offsets(with_source_bucket(narrow_df), {"before": "size"}),
        "stretch",
    )
    offsets_df = with_offsets(
        df, ["draw", "doc_id", "size", "content"], {"before": "size"}
    )
    n_epochs = "if(size > 0 AND middle < reach, int((reach - middle - 1) div source_size) + 1, 0)"
    sampled = (
        offsets_df.withColumn("middle", F.expr("before - source_start + size div 2"))
        .selectExpr(
            "*", f"posexplode(array_repeat(true, {n_epochs})) AS (epoch, is_taken)"
        )
        .selectExpr(
            "original",
            "epoch",
            f"first_block + (epoch * source_size + middle) div {block_size} AS block",
            f"xxhash64({seed}L, before, epoch) AS shuffle_key",
        )
    )
    sharded = sampled.join(
        prepare_lookup_table(assign_blocks_to_shards(sources, n_shards, seed)), "block"
    )
    shuffled = sharded.repartitionByRange("shard", "shuffle_key").sortWithinPartitions(
        "shard", "shuffle_key"
    )
    return restore_original_columns(shuffled, "epoch", "shard", "shuffle_key")


def assign_blocks_to_shards(
    sources: DataFrame, n_shards: int, seed: int = SEED
) -> DataFrame:
    """Assign a `shard` to every `block`. Each source has `quota` consecutive blocks starting at `first_block`.

    `source_no` must start at 0 and increase with `first_block`.
    """
    trees = sources.groupBy(F.expr(f"source_no div {SOURCES_PER_TREE} AS tree")).agg(
        F.min("first_block").alias("first_block"),
        F.expr("sort_array(collect_list(struct(source_no, quota))).quota AS quotas"),
    )
    leaves = trees.selectExpr(
        "first_block", "quotas", f"explode(sequence(0, {n_shards - 1})) AS shard"
    )
    n_tasks = sources.sparkSession.sparkContext.defaultParallelism
    return leaves.repartition(n_tasks).mapInArrow(
        partial(_sample_blocks, n_shards, seed), "block long, shard int"
    )


def split_quotas(
    quotas: np.ndarray, first_block: int, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the tree to a shard and return per-source block counts for all preceding shards and for this one.

    The random generator is seeded per node, so all shards under a node compute the same split.
    """
    end_block = first_block + int(quotas.sum())

    def capacity_before(k: int) -> int:
        return (
            (end_block // n_shards - first_block // n_shards) * k
            + min(end_block % n_shards, k)
            - min(first_block % n_shards, k)
        )

    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, first_block, low, high])
        left_quotas = rng.multivariate_hypergeometric(
            quotas, capacity_before(mid) - capacity_before(low)
        )
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = mid
    return offsets, quotas


def _compute_block_quotas(
    narrow_df: DataFrame, targets: DataFrame, block_size: int
) -> DataFrame:
    """Compute the rounded target, block quota, start offset and first block of each contributing source."""
    rounded_targets = targets.select(
        null_safe_key("source").alias("source"),
        F.expr("bigint(round(target)) AS reach"),
    )
    sources = narrow_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.expr("sum(size + 1) AS load")
    )
    sources = sources.join(rounded_targets, "source").filter(
        "source_size > 0 AND reach > 0"
    )
    sources = sources.withColumn("quota", F.expr(f"(reach - 1) div {block_size} + 1"))
    cumulative = running_totals(
        sources, ["source"], {"place": "1", "sizes": "source_size", "quotas": "quota"}
    )
    offset_exprs = (
        "place - 1 AS source_no",
        "sizes - source_size AS source_start",
        "quotas - quota AS first_block",
    )
    return materialise(cumulative.selectExpr(*sources.columns, *offset_exprs))


def _sample_blocks(
    n_shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_block, quotas, shard in zip(
            batch["first_block"].tolist(), batch["quotas"], batch["shard"].tolist()
        ):
            quotas = quotas.values.to_numpy()
            offsets, shard_quotas = split_quotas(
                quotas, first_block, shard, n_shards, seed
            )
            source_starts = first_block + np.cumsum(quotas) - quotas
            cumulative_quotas = np.cumsum(shard_quotas)
            for start in range(0, cumulative_quotas[-1], _BLOCKS_PER_BATCH):
                positions = np.arange(
                    start, min(start + _BLOCKS_PER_BATCH, cumulative_quotas[-1])
                )
                source_idx = np.searchsorted(cumulative_quotas, positions, side="right")
                sample_idx = (
                    positions - (cumulative_quotas - shard_quotas - offsets)[source_idx]
                )
                keys = mix64(
                    mix64(source_starts[source_idx].astype(np.uint64)) + seed % 2**64
                )
                blocks = source_starts[source_idx] + _feistel_permute(
                    sample_idx, quotas[source_idx], keys
                )
                yield pa.record_batch(
                    {"block": blocks, "shard": np.full(len(blocks), shard, np.int32)}
                )


def _feistel_permute(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)`, using a Feistel network with cycle walking."""
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ mix64(key + right * _FEISTEL_ROUNDS + round_idx) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
