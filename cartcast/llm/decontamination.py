"""Benchmark contamination detection in training documents using size-partitioned MinHash.

Standard MinHash misses a short item inside a long document because their Jaccard similarity is very low.
Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016). For each partition, a
document is sketched in windows no larger than that partition's items. If the document contains a
fraction t of an item's shingles, at any positions, each of the item's MinHash values matches some window
with probability at least t / 2. Candidates with several matching values are then verified by exact
shingle comparison.

Executors index the benchmark in blocks, which are broadcast so that documents are never shuffled.
"""

import pickle
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.batches import (
    hash_words,
    ngram_hashes,
    positions_within_runs,
    mix64,
    slice_by_bytes,
)
from cartcast.llm.binomial import binomial_cdf
from cartcast.llm.rows import TEXT
from cartcast.operators.ranking import running_totals
from cartcast.operators.skew import BROADCAST_BYTES
from cartcast.runtime import materialise, ensure_parallelism

_MATCHES_SCHEMA = "array<struct<containment double, item_id long>>"
_SKETCHES_SCHEMA = "block_no int, item_id long, text string, width long, minima binary"

# Require several matching MinHash values to avoid verifying items that share only a common phrase.
_MIN_MATCHING_MINHASHES = 4

_SLICE_BYTES = 512 * 1024
_BYTES_PER_MINHASH = 16
_PREFILTER_BITS = 20

# Word separators: non-alphanumeric ASCII, plus UTF-8 encoded Latin-1, general and CJK punctuation and spaces.
_ASCII_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_WIDE_PUNCTUATION = re.compile(
    rb"\xc2[\x85\xa0\xa1\xab\xb7\xbb\xbf]|\xe2\x80.|\xe3\x80[\x80-\x82]"
)


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for the containment search.

    A document matches an item if it contains at least a `threshold` fraction of the item's distinct
    shingles. Each true match is missed with probability at most `miss_rate`. There are no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.shingle_words >= 1 and self.miss_rate > 0
        ):
            raise ValueError(
                f"{self} needs a threshold above 0 and up to 1, and other values above 0"
            )

    @property
    def n_hashes(self) -> int:
        """The minimum number of hash functions that keeps the false negative rate within `miss_rate`."""
        return next(
            n
            for n in count(1)
            if binomial_cdf(_MIN_MATCHING_MINHASHES - 1, n, self.threshold / 2)
            <= self.miss_rate
        )

    @property
    def factors(self) -> np.ndarray:
        """The odd multipliers that define the MinHash functions."""
        return mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)) | 1


def with_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: ContainmentSettings = ContainmentSettings(),
    block_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add a `matches` array with the `containment` and `item_id` of each benchmark item found in the text.

    Matches are sorted by descending containment, and an existing `matches` column is overwritten.
    Matching ignores case, punctuation and whitespace. Texts and items that are null or shorter than one
    shingle never match. Duplicate documents are each searched, while duplicate items are reported once.
    An empty benchmark produces no matches, and an empty `docs_df` produces no rows.

    The benchmark is broadcast in blocks of about `block_bytes`, each requiring one pass over the documents.
    """
    docs_df = docs_df.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    for block_no, index in enumerate(
        _build_block_indexes(benchmark_df, search, block_bytes)
    ):
        docs_df = materialise(docs_df) if block_no else docs_df
        docs_df = docs_df.withColumn(
            "matches",
            F.concat("matches", _find_matches(docs_df.sparkSession, index, search)),
        )
    return docs_df.withColumn("matches", F.sort_array("matches", asc=False))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop documents matched by `with_benchmark_matches`, returning the remaining rows unchanged."""
    wrapped_df = docs_df.select(F.struct("*").alias("original"), "text")
    return (
        with_benchmark_matches(wrapped_df, benchmark_df, search)
        .filter("size(matches) = 0")
        .select("original.*")
    )


def normalize_words(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 encoded words, discarding punctuation."""
    encoded = text.lower().encode().translate(_ASCII_TO_SPACE)
    if b"\xc2" in encoded or b"\xe2" in encoded or b"\xe3" in encoded:
        encoded = _WIDE_PUNCTUATION.sub(b" ", encoded)
    return encoded.split()


def _build_block_indexes(
    benchmark_df: DataFrame, search: ContainmentSettings, block_bytes: int
) -> Iterator[bytes]:
    """Build a serialized index for each block in parallel and fetch them to the driver one at a time."""
    items_df = (
        benchmark_df.filter("text IS NOT NULL")
        .selectExpr("bigint(item_id) AS item_id", "text")
        .distinct()
    )
    size_expr = f"octet_length(text) + {search.n_hashes * _BYTES_PER_MINHASH}L"
    cumulative_df = running_totals(
        items_df, ["item_id", "text"], {"n_bytes": size_expr}
    )
    block_no_expr = f"int((n_bytes - ({size_expr})) DIV {block_bytes}) AS block_no"
    block_items_df = materialise(
        cumulative_df.selectExpr(block_no_expr, "item_id", "text")
    )
    max_block_no = block_items_df.selectExpr("max(block_no)").first()[0]
    if max_block_no is None:
        return
    sketches_df = ensure_parallelism(block_items_df).mapInArrow(
        partial(_sketch_items, search), _SKETCHES_SCHEMA
    )
    partitioned_df = sketches_df.repartitionById(max_block_no + 1, "block_no")
    for block in materialise(
        partitioned_df.mapInArrow(_index_block, "content binary")
    ).toLocalIterator():
        yield block.content


def _find_matches(
    spark: SparkSession, index: bytes, search: ContainmentSettings
) -> Column:
    factors = search.factors
    n = search.shingle_words
    threshold = search.threshold
    broadcast_index = spark.sparkContext.broadcast(index)

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searcher = _BlockSearcher(
            *pickle.loads(broadcast_index.value), factors, n, threshold
        )
        result_type = pa.list_(
            pa.struct([("containment", pa.float64()), ("item_id", pa.int64())])
        )
        for texts in batches:
            yield pa.array(
                [
                    matches
                    for chunk in slice_by_bytes(texts, _SLICE_BYTES)
                    for matches in searcher.find(chunk)
                ],
                result_type,
            )

    return F.arrow_udf(search_batches, _MATCHES_SCHEMA)(F.expr(TEXT))


def _sketch_items(
    search: ContainmentSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each item's MinHash signature (`minima`) and window `width`, dropping items with no shingles.

    `width` is the item's distinct shingle count rounded down to a power of two.
    """
    factors = search.factors
    for batch in batches:
        sketches = []
        for item in batch.to_pylist():
            shingles = np.unique(
                _shingle_hashes([normalize_words(item["text"])], search.shingle_words)[
                    0
                ]
            )
            if len(shingles):
                minima = np.outer(factors, shingles).min(axis=1)
                sketches.append(
                    item
                    | {
                        "width": 1 << len(shingles).bit_length() - 1,
                        "minima": minima.tobytes(),
                    }
                )
        schema = pa.schema(
            [*batch.schema, ("width", pa.int64()), ("minima", pa.binary())]
        )
        yield pa.RecordBatch.from_pylist(sketches, schema)


def _index_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build and serialize an inverted index from one block's sketches.

    The result holds the items and, for each width, the sorted MinHash values with their item indices.
    """
    items, sketches_by_width = [], defaultdict(dict)
    for batch in batches:
        for item in batch.to_pylist():
            sketches_by_width[item["width"]][len(items)] = np.frombuffer(
                item["minima"], np.uint64
            )
            items.append((item["item_id"], item["text"]))
    partitions = {}
    for width, item_sketches in sketches_by_width.items():
        minima = np.concatenate(list(item_sketches.values()))
        order = np.argsort(minima)
        partitions[width] = (
            minima[order],
            np.repeat(list(item_sketches), len(minima) // len(item_sketches))[order],
        )
    if items:
        yield pa.record_batch({"content": [pickle.dumps((items, partitions))]})


def _shingle_hashes(
    texts: Sequence[list[bytes]], n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text."""
    lengths = np.array([len(words) for words in texts])
    *_, hashes = ngram_hashes(np.concatenate([hash_words(words) for words in texts]), n)
    return hashes[positions_within_runs(lengths) >= n - 1], np.maximum(
        lengths - n + 1, 0
    )


class _BlockSearcher:
    """Searches texts for the items in one benchmark block."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        partitions: dict[int, tuple[np.ndarray, np.ndarray]],
        factors: np.ndarray,
        n: int,
        threshold: float,
    ) -> None:
        self.items = items
        self.partitions = partitions
        self.factors = factors
        self.n = n
        self.threshold = threshold
        n_minima = sum(len(minima) for minima, _ in partitions.values())
        self.sieve = np.zeros(
            1 << max(n_minima.bit_length() + 4, _PREFILTER_BITS), bool
        )
        for minima, _ in partitions.values():
            self.sieve[self._sieve_places(minima)] = True

    def find(self, texts: pa.Array) -> list[list[tuple[float, int | None]]]:
        tokenized_texts = [normalize_words(text) for text in texts.to_pylist()]
        candidates = self._candidates(*_shingle_hashes(tokenized_texts, self.n))
        return [
            self._verify(words, candidates[text_idx])
            for text_idx, words in enumerate(tokenized_texts)
        ]

    def _sieve_places(self, minima: np.ndarray) -> np.ndarray:
        return minima.view(np.int64) & len(self.sieve) - 1

    def _candidates(
        self, shingles: np.ndarray, lengths: np.ndarray
    ) -> dict[int, list[int]]:
        candidates = defaultdict(list)
        for width, (item_minima, postings) in self.partitions.items():
            text_indices, minima = self._window_minima(shingles, lengths, width)
            starts = np.searchsorted(item_minima, minima)
            ends = np.searchsorted(item_minima, minima, side="right")
            ranges_by_text = defaultdict(set)
            for text_idx, start, end in np.column_stack([text_indices, starts, ends])[
                starts < ends
            ].tolist():
                ranges_by_text[text_idx].add((start, end))
            for text_idx, ranges in ranges_by_text.items():
                item_indices, counts = np.unique(
                    np.concatenate([postings[a:b] for a, b in ranges]),
                    return_counts=True,
                )
                candidates[text_idx] += item_indices[
                    counts >= _MIN_MATCHING_MINHASHES
                ].tolist()
        return candidates

    def _window_minima(
        self, shingles: np.ndarray, lengths: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute MinHash values for each window and return the text indices and values that pass the prefilter."""
        n_windows = -(-lengths // width)
        text_indices = np.repeat(np.arange(len(lengths)), n_windows)
        starts = (np.cumsum(lengths) - lengths)[
            text_indices
        ] + width * positions_within_runs(n_windows)
        filtered_text_indices, filtered_minima = [], []
        for factor in self.factors:
            minima = np.minimum.reduceat(shingles * factor, starts)
            passes_prefilter = self.sieve[self._sieve_places(minima)]
            filtered_text_indices.append(text_indices[passes_prefilter])
            filtered_minima.append(minima[passes_prefilter])
        return np.concatenate(filtered_text_indices), np.concatenate(filtered_minima)

    def _verify(
        self, words: list[bytes], item_indices: list[int]
    ) -> list[tuple[float, int | None]]:
        text_shingles = self._shingles(words) if item_indices else set()
        scored_items = []
        for item_id, item_text in (self.items[item_idx] for item_idx in item_indices):
            item_shingles = self._shingles(normalize_words(item_text))
            scored_items.append(
                (len(item_shingles & text_shingles) / len(item_shingles), item_id)
            )
        return [match for match in scored_items if match[0] >= self.threshold]

    def _shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        return set(zip(*(words[offset:] for offset in range(self.n)), strict=False))
