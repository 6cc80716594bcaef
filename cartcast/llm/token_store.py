"""Token ids stored as ORC files in document order.

Each row holds one document. ORC run-length encodes the integers, and stores min/max statistics and a
Bloom filter on `doc_id` for every row group. Readers can split a file by stripe, and lookups
skip the files, stripes and row groups that cannot contain the requested documents.
"""

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartcast.llm.batches import slice_by_bytes
from cartcast.llm.offsets import compute_bucket_offsets, with_offsets
from cartcast.llm.rows import TEXT

# `position` increases monotonically across files, with gaps between files.
STORE_SCHEMA = "doc_id long, position long, n_tokens long, token_ids array<int>"

MAX_TOKENIZER_BYTES = 128 * 1024 * 1024

_SLICE_BYTES = 16 * 1024 * 1024
_WORDS_PER_CALL = 512
_BUCKET_BITS = 8


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size (read parallelism), row index stride (data skipping) and Bloom filter false positive rate."""

    stripe_bytes: int = 16 * 1024 * 1024
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01


def with_token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Add `token_ids`: the full text tokenized without adding special tokens, followed by `end_id`.

    `tokenizer_file` is a local JSON file in the `tokenizers` format, and is broadcast to the executors.
    Any configured truncation or padding is disabled. Null or empty text yields only `end_id`.
    """
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{tokenizer_file} is over {MAX_TOKENIZER_BYTES} bytes, too large for a tokenizer"
        )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(tokenizer_json.value, end_id)
        for texts in batches:
            yield pa.concat_arrays(
                [encoder.encode(chunk) for chunk in slice_by_bytes(texts, _SLICE_BYTES)]
            )

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>")(F.expr(TEXT)))


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize all documents into a new ORC directory, sorted by `doc_id` within files and across file names.

    Null ids sort first. Rows with duplicate ids are all kept, ordered by a hash of their text. Other
    columns are ignored, and empty input produces an empty store. Texts are sorted before tokenization
    because they are smaller than their token ids and range partitioning reads its input twice.
    """
    sort_cols = ("doc_id", "text_hash")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", f"xxhash64({TEXT}) AS text_hash"
    )
    tokenized_df = with_token_ids(
        texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        tokenizer_file,
        end_id,
    )
    store_df = tokenized_df.selectExpr(
        "doc_id",
        "monotonically_increasing_id() AS position",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
    )
    options = {
        "orc.stripe.size": layout.stripe_bytes,
        "orc.rows.between.memory.checks": 1,
        "orc.row.index.stride": layout.rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": layout.bloom_false_positives,
    }
    store_df.write.options(**options).orc(path, compression="zstd")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read the token store, optionally filtered to `doc_ids`. Predicates on `doc_id` are pushed down to ORC indexes."""
    store_df = spark.read.schema(STORE_SCHEMA).orc(path)
    return (
        store_df
        if doc_ids is None
        else store_df.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def with_token_offsets(store_df: DataFrame) -> DataFrame:
    """Add `start`, the total token count of all preceding rows. Requires only `position` and `n_tokens`."""
    bucketed_df = store_df.withColumn("stretch", F.shiftright("position", _BUCKET_BITS))
    increments = {"start": "n_tokens"}
    return with_offsets(
        bucketed_df.join(compute_bucket_offsets(bucketed_df, increments), "stretch"),
        ["position"],
        increments,
    )


def compute_checksums(store_df: DataFrame) -> DataFrame:
    """Replace `token_ids` with `ids_crc32`, the CRC-32 of the ids as little-endian 32-bit integers."""

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"].values.to_numpy().astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(batch["token_ids"].offsets.to_numpy())
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return store_df.mapInArrow(
        checksum_batches, "doc_id long, position long, n_tokens long, ids_crc32 long"
    )


class _Encoder:
    """Tokenizes batches of text. With a compatible byte-level BPE, each distinct word is encoded once per batch."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self.token_bytes = (
            _token_byte_lengths(settings)
            if _supports_per_word_encoding(settings)
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = (
            self._whole(texts)
            if self.token_bytes is None
            else self._word_by_word(texts)
        )
        ids_with_eos = np.insert(ids, offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            pa.array(offsets + np.arange(len(offsets)), pa.int32()), ids_with_eos
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            enc.ids
            for enc in self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.cumsum(
            [0, *map(len, ids)]
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = _word_breaks(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        encoded = self._each_word(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _each_word(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, concatenating only at word breaks, then split the ids by token byte length."""
        data, word_offsets = _to_bytes_and_offsets(words)
        is_batch_start = ~_word_breaks(data)[word_offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        chunks = slice_by_bytes(
            _from_bytes_and_offsets(data, word_offsets[is_batch_start]),
            _SLICE_BYTES // 64,
        )
        ids = np.concatenate(
            [np.empty(0, np.int32), *(self._whole(chunk)[0] for chunk in chunks)]
        )
        token_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), word_offsets, side="right"
        )
        return pa.ListArray.from_arrays(pa.array(token_offsets, pa.int32()), ids)


def _supports_per_word_encoding(settings: dict[str, Any]) -> bool:
    """Return whether tokens reproduce the text byte for byte and never cross a word break."""
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    return (
        settings.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )


def _token_byte_lengths(settings: dict[str, Any]) -> np.ndarray:
    byte_lengths = {
        token_id: len(token) for token, token_id in settings["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode())
        for token in settings["added_tokens"]
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end, marking spaces that follow a known non-space.

    Known non-spaces are printable ASCII and U+00C0 to U+07FF. A missed break affects only performance.
    """
    is_break = np.zeros(len(data) + 1, bool)
    is_break[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_break[2:-1] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_break[:-1] &= data == 0x20
    return is_break


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
