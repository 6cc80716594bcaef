"""Score documents with a corpus-wide stupid-backoff n-gram model (Brants et al., 2007).

The model is a count table, partitioned by n-gram hash and never collected on a single node. Scoring
explodes documents into n-grams, joins those to the table, and sums the backed-off log scores per document.

Three optimisations limit the cost of the join. Documents are grouped into chunks and n-grams are
deduplicated per chunk, so frequent n-grams do not become hot keys. A chunk's n-grams for the same
partition are packed into one row of arrays. Partitions are processed in waves, each of which frees its
shuffle files before the next starts. N-grams are keyed by 62-bit hashes, so with a trillion n-grams,
about one in five million collides with another and shares its count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.batches import hash_words, ngram_hashes, positions_within_runs
from cartcast.llm.rows import TEXT
from cartcast.runtime import materialise, session_settings, union_all
from cartcast.sources.files import read_json, write_json

BACKOFF = 0.4

_KEY_BITS = 62
_CHUNKS_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, vocabulary binary, word_ids binary"
)
_NGRAMS_SCHEMA = "part int, chunk long, ngrams array<long>, counts array<long>"
_SAVED_COUNTS_SCHEMA = "ngram long, count long"
_SCORES_SCHEMA = "doc_id long, n_words long, log10_score double, n_matched array<long>"

# A single row can be several megabytes, so cap Arrow batches by size in bytes.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 1024 * 1024)}


@dataclass(frozen=True)
class WorkloadSettings:
    """Chunking and partitioning settings that bound task memory and shuffle size without affecting scores."""

    chunk_words: int = 1_000_000
    part_ngrams: int = 2_000_000
    n_waves: int = 4


class _Wave(NamedTuple):
    """Partitions processed together: `n_parts` consecutive ranges of `width` hashes, starting at `first`."""

    first: int
    width: int
    n_parts: int

    @property
    def borders(self) -> np.ndarray:
        return self.first + self.width * np.arange(self.n_parts + 1)


@dataclass(frozen=True)
class NgramCounts:
    """Counts of n-grams up to length `order` in a corpus of `n_words` words.

    Each wave has a checkpointed table with one row per `part`, holding sorted `ngrams` and their `counts`.
    The tables are scoped to the Spark session; use `save` to reuse them across sessions.
    """

    order: int
    n_words: int
    waves: Sequence[_Wave]
    tables: Sequence[DataFrame]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        *paths: str,
        workload: WorkloadSettings = WorkloadSettings(),
    ) -> Self:
        """Load counts written by `save`. Multiple paths are summed, so a corpus can be counted incrementally."""
        metadata = [read_json(spark, f"{path}/corpus.json") for path in paths]
        if len({entry["order"] for entry in metadata}) != 1:
            raise ValueError("need one or more folders, all counted to the same order")
        order = metadata[0]["order"]
        n_words = sum(entry["n_words"] for entry in metadata)
        saved_counts = union_all(
            spark.read.schema(_SAVED_COUNTS_SCHEMA).parquet(f"{path}/counts")
            for path in paths
        )
        waves = _plan_waves(spark, order * n_words, workload)
        tables = []
        with session_settings(spark, _SMALL_BATCH_CONF):
            for wave in waves:
                wave_counts = saved_counts.filter(
                    F.col("ngram").between(
                        wave.first, wave.first + wave.n_parts * wave.width - 1
                    )
                )
                tables.append(
                    _build_count_table(
                        wave_counts.mapInArrow(
                            partial(_partition_saved_counts, wave), _NGRAMS_SCHEMA
                        ),
                        wave,
                        1,
                        workload,
                    )
                )
        return cls(order, n_words, waves, tables)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the counts to a new directory as a Parquet table of `ngram` hashes and their `count`."""
        counts_df = union_all(self.tables).selectExpr(
            "inline(arrays_zip(ngrams, counts)) AS (ngram, count)"
        )
        counts_df.write.parquet(f"{path}/counts")
        write_json(
            spark, {"order": self.order, "n_words": self.n_words}, f"{path}/corpus.json"
        )


def count_ngrams(
    docs: DataFrame, order: int = 3, workload: WorkloadSettings = WorkloadSettings()
) -> NgramCounts:
    """Count the n-grams within all texts, tokenising on ASCII whitespace and lowercasing only A-Z."""
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        return _count_chunk_ngrams(_build_chunks(docs, workload), order, 1, workload)


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    backoff: float = BACKOFF,
    workload: WorkloadSettings = WorkloadSettings(),
) -> DataFrame:
    """Score each document against the n-gram counts of a separate reference corpus.

    A word's score is the count of the longest known n-gram ending in it divided by the count of that
    n-gram's context, multiplied by `backoff` for each context word dropped. An out-of-vocabulary word
    backs off once more, to 1 / corpus size. Returns `doc_id`, `n_words`, the summed `log10_score`,
    `n_matched` (word counts indexed by matched n-gram length, with 0 for out-of-vocabulary words) and
    `perplexity`, which is lower for more typical text.

    A text that is null or has no words scores 0 and has null perplexity. Null and duplicate ids pass
    through, other columns are ignored, and empty input returns no rows.
    """
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        return _score_chunks(
            _build_chunks(docs, workload), counts, backoff, leave_own_out=False
        )


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    backoff: float = BACKOFF,
    workload: WorkloadSettings = WorkloadSettings(),
) -> DataFrame:
    """Score each document as in `score_documents`, using the counts from all other rows.

    A document's own n-grams are excluded so that it cannot predict itself. Duplicates still inflate each
    other's scores, so deduplicate first if that matters. Singleton n-grams cannot match any other row and
    are pruned.
    """
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        chunks = _build_chunks(docs, workload)
        return _score_chunks(
            chunks,
            _count_chunk_ngrams(chunks, order, 2, workload),
            backoff,
            leave_own_out=True,
        )


def _build_chunks(docs: DataFrame, workload: WorkloadSettings) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"binary({TEXT}) AS text")
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, workload.chunk_words), _CHUNKS_SCHEMA
    )
    return materialise(chunks.withColumn("chunk", F.monotonically_increasing_id()))


def _count_chunk_ngrams(
    chunks: DataFrame, order: int, min_count: int, workload: WorkloadSettings
) -> NgramCounts:
    if order < 1:
        raise ValueError(f"the order must be at least 1, got {order}")
    n_words = (
        chunks.select(F.explode("lengths"))
        .selectExpr("coalesce(sum(col), 0)")
        .first()[0]
    )
    waves = _plan_waves(chunks.sparkSession, order * n_words, workload)
    tables = [
        _build_count_table(
            chunks.mapInArrow(partial(_explode_ngrams, order, wave), _NGRAMS_SCHEMA),
            wave,
            min_count,
            workload,
        )
        for wave in waves
    ]
    return NgramCounts(order, n_words, waves, tables)


def _plan_waves(
    spark: SparkSession, n_ngrams: int, workload: WorkloadSettings
) -> list[_Wave]:
    n_partitions = max(
        n_ngrams // (workload.n_waves * workload.part_ngrams) + 1,
        spark.sparkContext.defaultParallelism,
    )
    width = 2**_KEY_BITS // (workload.n_waves * n_partitions) + 1
    return [
        _Wave(wave_idx * n_partitions * width, width, n_partitions)
        for wave_idx in range(workload.n_waves)
    ]


def _build_count_table(
    ngrams: DataFrame, wave: _Wave, min_count: int, workload: WorkloadSettings
) -> DataFrame:
    partitioned = ngrams.repartitionById(wave.n_parts, "part")
    table = partitioned.mapInArrow(
        partial(_merge_counts, min_count, workload.part_ngrams), _NGRAMS_SCHEMA
    ).drop("chunk")
    return _checkpoint_and_free_shuffles(table)


def _score_chunks(
    chunks: DataFrame, counts: NgramCounts, backoff: float, leave_own_out: bool
) -> DataFrame:
    wave_results = []
    for wave, table in zip(counts.waves, counts.tables, strict=True):
        exploded = chunks.mapInArrow(
            partial(_explode_ngrams, counts.order, wave), _NGRAMS_SCHEMA
        ).drop("counts")
        copartitioned = table.unionByName(
            exploded, allowMissingColumns=True
        ).repartitionById(wave.n_parts, "part")
        joined = copartitioned.sortWithinPartitions("chunk").mapInArrow(
            _join_counts, "part int, chunk long, counts array<long>"
        )
        by_chunk = joined.groupBy("chunk").applyInArrow(
            _gather_chunk_counts, "chunk long, n_counts long, counts binary"
        )
        wave_results.append(
            _checkpoint_and_free_shuffles(by_chunk).withColumn(
                "first", F.lit(wave.first).cast("long")
            )
        )
    order, n_words = counts.order, counts.n_words

    def score_chunk(chunk: pa.Table, wave_counts: pa.Table) -> pa.Table:
        corpus_counts = [
            _decompress_ints(wave["counts"], wave["n_counts"])
            for wave in wave_counts.sort_by("first").to_pylist()
        ]
        corpus_counts = np.concatenate([np.empty(0, np.int64), *corpus_counts])
        return _sum_scores(
            chunk.to_pylist()[0], corpus_counts, order, n_words, backoff, leave_own_out
        )

    cogrouped = chunks.groupBy("chunk").cogroup(
        union_all(wave_results).groupBy("chunk")
    )
    scores = _checkpoint_and_free_shuffles(
        cogrouped.applyInArrow(score_chunk, _SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    checkpointed = materialise(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def _split_into_chunks(
    chunk_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_chunk(
        doc_ids: list[int | None], hashed_docs: list[np.ndarray]
    ) -> pa.RecordBatch:
        words = pa.array(np.concatenate(hashed_docs)).dictionary_encode()
        list_cols = {"doc_ids": doc_ids, "lengths": [len(doc) for doc in hashed_docs]}
        binary_cols = {
            "vocabulary": [words.dictionary.to_numpy().tobytes()],
            "word_ids": [_compress_ints(words.indices.to_numpy())],
        }
        return pa.record_batch(
            {
                name: pa.array([values], pa.list_(pa.int64()))
                for name, values in list_cols.items()
            }
            | binary_cols
        )

    doc_ids, hashed_docs, buffer_size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"], strict=True
        ):
            doc_ids.append(doc_id)
            hashed_docs.append(hash_words(text.as_py().lower().split()))
            buffer_size += len(hashed_docs[-1]) + 1
            if buffer_size >= chunk_words:
                yield encode_chunk(doc_ids, hashed_docs)
                doc_ids, hashed_docs, buffer_size = [], [], 0
    if doc_ids:
        yield encode_chunk(doc_ids, hashed_docs)


def _hash_chunk_ngrams(chunk: dict[str, Any], order: int) -> list[np.ndarray]:
    """Return a chunk's n-gram hashes in text order, as one array for each n from 1 to `order`."""
    positions = positions_within_runs(np.array(chunk["lengths"]))
    words = np.frombuffer(chunk["vocabulary"], np.uint64)[
        _decompress_ints(chunk["word_ids"], len(positions))
    ]
    hashes_by_context = enumerate(ngram_hashes(words, order))
    return [
        (hashes[positions >= context_len] >> 64 - _KEY_BITS).view(np.int64)
        for context_len, hashes in hashes_by_context
    ]


def _explode_ngrams(
    order: int, wave: _Wave, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct n-grams and counts within the wave's hash range, one row per partition."""
    boundaries = wave.borders
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        wave_keys = [
            keys[(keys >= boundaries[0]) & (keys < boundaries[-1])]
            for keys in _hash_chunk_ngrams(chunk, order)
        ]
        yield _split_by_partition(
            boundaries,
            chunk["chunk"],
            *np.unique(np.concatenate(wave_keys), return_counts=True),
        )


def _partition_saved_counts(
    wave: _Wave, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch of a wave's saved counts into one row per partition."""
    boundaries = wave.borders
    for batch in (batch.sort_by("ngram") for batch in batches):
        yield _split_by_partition(
            boundaries, 0, batch["ngram"].to_numpy(), batch["count"].to_numpy()
        )


def _split_by_partition(
    boundaries: np.ndarray, chunk_id: int, ngrams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    offsets = np.searchsorted(ngrams, boundaries)
    return _build_ngram_batch(
        np.flatnonzero(np.diff(offsets)), chunk_id, np.unique(offsets), ngrams, counts
    )


def _build_ngram_batch(
    partition_ids: Sequence[int],
    chunk_id: int,
    offsets: Sequence[int],
    ngrams: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    list_cols = [
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        for values in (ngrams, counts)
    ]
    columns = [
        pa.array(partition_ids, pa.int32()),
        pa.array(np.full(len(partition_ids), chunk_id)),
        *list_cols,
    ]
    return pa.record_batch(columns, names=["part", "chunk", "ngrams", "counts"])


def _merge_counts(
    min_count: int, merge_every: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one count table row, merging incrementally so memory scales with distinct n-grams."""

    def sum_by_ngram() -> tuple[np.ndarray, np.ndarray]:
        distinct, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
        return distinct, np.bincount(inverse, np.concatenate(counts)).astype(np.int64)

    ngrams, counts, n_unmerged, partition_id = [], [], 0, None
    for batch in batches:
        partition_id = batch["part"][0].as_py()
        ngrams.append(batch["ngrams"].flatten().to_numpy())
        counts.append(batch["counts"].flatten().to_numpy())
        n_unmerged += len(ngrams[-1])
        if n_unmerged >= merge_every:
            distinct, sums = sum_by_ngram()
            ngrams, counts, n_unmerged = [distinct], [sums], 0
    if partition_id is not None:
        distinct, sums = sum_by_ngram()
        keep_mask = sums >= min_count
        yield _build_ngram_batch(
            [partition_id],
            0,
            [0, keep_mask.sum()],
            distinct[keep_mask],
            sums[keep_mask],
        )


def _join_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Left-join a partition's streamed n-grams to its count table row, which must come first."""
    table_keys = np.array([2**_KEY_BITS])
    counts = np.array([0])
    for batch in batches:
        if batch["chunk"].null_count:
            table_keys = np.concatenate(
                [batch["ngrams"][0].values.to_numpy(), table_keys]
            )
            counts = np.concatenate([batch["counts"][0].values.to_numpy(), counts])
            batch = batch[1:]
        probe_keys = batch["ngrams"].flatten().to_numpy()
        offsets = batch["ngrams"].offsets.to_numpy()
        indices = np.searchsorted(table_keys, probe_keys)
        joined_counts = pa.ListArray.from_arrays(
            offsets - offsets[0],
            np.where(table_keys[indices] == probe_keys, counts[indices], 0),
        )
        yield pa.record_batch(
            {"part": batch["part"], "chunk": batch["chunk"], "counts": joined_counts}
        )


def _gather_chunk_counts(joined: pa.Table) -> pa.Table:
    """Pack a chunk's counts in n-gram hash order, so the hashes do not need to be shuffled back."""
    counts = joined.sort_by("part")["counts"].combine_chunks().flatten().to_numpy()
    return pa.table(
        {
            "chunk": joined["chunk"][:1],
            "n_counts": [len(counts)],
            "counts": [_compress_ints(counts)],
        }
    )


def _sum_scores(
    chunk: dict[str, Any],
    corpus_counts: np.ndarray,
    order: int,
    n_words: int,
    backoff: float,
    leave_own_out: bool,
) -> pa.Table:
    lengths = np.array(chunk["lengths"])
    ngrams_by_order = _hash_chunk_ngrams(chunk, order)
    n_docs = len(lengths)
    positions = positions_within_runs(lengths)
    doc_idx = np.repeat(np.arange(n_docs), lengths)
    all_ngrams = np.unique_counts(np.concatenate(ngrams_by_order)).values

    context_counts = np.maximum(n_words - leave_own_out * lengths, 1)[doc_idx]
    ratios = 1 / context_counts
    matched_order = np.zeros(len(positions), np.int64)
    for context_len, ngrams in enumerate(ngrams_by_order):
        has_context = positions >= context_len
        counts = np.zeros(len(positions), np.int64)
        distinct, ngram_idx = np.unique(ngrams, return_inverse=True)
        counts[has_context] = corpus_counts[np.searchsorted(all_ngrams, distinct)][
            ngram_idx
        ]
        if leave_own_out:
            _, doc_ngram_idx, doc_ngram_counts = np.unique(
                doc_idx[has_context] << 32 | ngram_idx,
                return_inverse=True,
                return_counts=True,
            )
            counts[has_context] -= doc_ngram_counts[doc_ngram_idx]
        is_known = (counts > 0) & (context_counts > 0)
        ratios[is_known], matched_order[is_known] = (
            counts[is_known] / context_counts[is_known],
            context_len + 1,
        )
        context_counts = np.roll(counts, 1)

    scores = np.log10(ratios) + (
        np.minimum(positions + 1, order) - matched_order
    ) * math.log10(backoff)
    n_matched = np.bincount(
        doc_idx * (order + 1) + matched_order, minlength=n_docs * (order + 1)
    ).reshape(n_docs, -1)
    return pa.table(
        {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "n_words": lengths,
            "log10_score": pa.array(np.bincount(doc_idx, scores, n_docs), pa.float64()),
            "n_matched": n_matched.tolist(),
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress mostly small integers with zstd after a byte shuffle that groups bytes by significance."""
    return pa.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_ints(compressed: bytes, n: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * n, "zstd"), np.uint8
    ).reshape(8, n)
    return np.frombuffer(byte_planes.T.tobytes(), "<i8")
