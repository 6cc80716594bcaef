"""NumPy helpers for the Arrow batches that a task is given."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, nulls made empty, each within `n_bytes` plus one text."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    firsts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // n_bytes, prepend=-1))
    for first, last in zip(firsts, [*firsts[1:], len(texts)], strict=False):
        yield texts[first:last]


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers. The shifts and factors are SplitMix64's."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def ngram_hashes(word_hashes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For n from 1 to `longest`, the hash of the n words that end at each place.

    Where fewer than n words of the same text lie there, the hash is meaningless; see `places_within`.
    """
    hashes = word_hashes
    yield hashes
    for _ in range(longest - 1):
        hashes = mix64(np.roll(hashes, 1)) + word_hashes
        yield hashes


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0 up to each of `lengths` in turn: the place of every element within its own run."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
