"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

If two fingerprints are within a small Hamming distance, at least one of their segments is within a
smaller one. Each distinct fingerprint therefore probes a small Hamming ball around each segment, and
candidates are verified on all 64 bits (Norouzi, Punjani and Fleet, 2012). The search is exact.
"""

from itertools import pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.components import connected_components
from cartcast.llm.rows import TEXT, pack_original_columns, with_lookup_value
from cartcast.operators.skew import prepare_lookup_table
from cartcast.runtime import materialise, union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BITS = 64

# Includes a text hash to distinguish rows with null or duplicate ids.
_ROW_KEY = f"concat_ws(':', doc_id, xxhash64({TEXT}))"


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the `text` column as a signed 64-bit integer.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Every shingle counts, including
    duplicates; a text with fewer than `shingle_words` words is one shingle. A bit is 1 if it is set in more than
    half of the shingles' XXH64 hashes, so ties give 0. Text that is null or has no words has fingerprint 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return F.arrow_udf(simhash, "long")(F.expr(f"binary({TEXT})"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Identical fingerprints are
    searched once, but duplicate rows are all returned. `component_id` is null only if every id in the
    component is null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints = materialise(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    return _with_component_min(fingerprints, "doc_id", max_distance).withColumnRenamed(
        "least", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, per `find_near_duplicates` component: the one with the smallest id.

    Ties on id are broken by a content hash.
    """
    sort_key = F.expr(
        f"struct(doc_id IS NULL AS lacks_id, doc_id, {_ROW_KEY} AS row_key) AS rank"
    )
    fingerprints = materialise(
        docs.select(sort_key, fingerprint(shingle_words).alias("fingerprint"))
    )
    by_key = _with_component_min(fingerprints, "rank", max_distance).groupBy(
        "rank.row_key"
    )
    key_stats = by_key.agg(
        F.expr("bool_or(rank.row_key = least.row_key) AS leads"),
        F.count("*").alias("n_rows"),
    )
    duplicate_keys = materialise(
        key_stats.filter("NOT leads OR n_rows > 1").drop("n_rows")
    )

    flagged_df = with_lookup_value(
        pack_original_columns(docs, row_key=F.expr(_ROW_KEY)),
        F.col("row_key"),
        duplicate_keys,
        "leads",
    )
    deduped_df = flagged_df.filter("leads IS NULL")
    if not duplicate_keys.filter("leads").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy(
                F.xxhash64(F.col("original").cast("string"))
            )
        )
        deduped_df = deduped_df.union(
            flagged_df.filter("leads")
            .withColumn("place", row_number)
            .filter("place = 1")
            .drop("place")
        )
    return deduped_df.select("original.*")


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all pairs (`a`, `b`) of distinct `fingerprint` values within `max_distance`. Pairs may repeat.

    For n fingerprints, segments should be about log2(n) bits wide. Buckets larger than `max_bucket_size`,
    which defaults to the size of a full Hamming ball, skip pairwise comparison: their members probe
    their full Hamming balls instead. This bounds the work per fingerprint regardless of skew.
    """
    if max_distance < 0 or not 1 <= n_segments <= _BITS:
        raise ValueError(f"need a distance from 0 and 1 to {_BITS} segments")
    max_bucket_size = (
        sum(comb(_BITS, n_flips) for n_flips in range(max_distance + 1))
        if max_bucket_size is None
        else max_bucket_size
    )
    # Pigeonhole principle: sum(radius + 1) > max_distance, so a close pair is within some segment's radius.
    bit_ranges = pairwise(_BITS * i // n_segments for i in range(n_segments + 1))
    segments = [
        (low, high, (max_distance - i) // n_segments)
        for i, (low, high) in enumerate(bit_ranges)
    ]
    segments = [segment for segment in segments if segment[2] >= 0]

    def bucket_by_segment(
        df: DataFrame, value_col: str, low: int, high: int
    ) -> DataFrame:
        bucket = f"shiftrightunsigned(shiftleft({value_col}, {_BITS - high}), {_BITS - high + low})"
        return df.selectExpr("fingerprint", f"{low} AS segment", f"{bucket} AS bucket")

    def build_index(df: DataFrame) -> DataFrame:
        return union_all(
            bucket_by_segment(df, "fingerprint", low, high) for low, high, _ in segments
        )

    join_keys, indexed_df, pair_dfs = ["segment", "bucket"], fingerprints, []
    skewed_buckets = prepare_lookup_table(
        build_index(fingerprints)
        .groupBy(join_keys)
        .count()
        .filter(f"count > {max_bucket_size}")
    )
    if not skewed_buckets.isEmpty():
        skewed_df = materialise(
            build_index(fingerprints)
            .join(skewed_buckets, join_keys, "left_semi")
            .select("fingerprint")
            .distinct()
        )
        indexed_df = materialise(
            fingerprints.select("fingerprint").join(
                skewed_df, "fingerprint", "left_anti"
            )
        )
        repartitioned_df = skewed_df.repartition(
            fingerprints.sparkSession.sparkContext.defaultParallelism
        )
        neighbours = _hamming_ball(repartitioned_df, 0, _BITS, max_distance).selectExpr(
            "fingerprint AS a", "probe AS b"
        )
        pair_dfs.append(
            neighbours.filter("a != b").join(
                fingerprints.selectExpr("fingerprint AS b"), "b", "left_semi"
            )
        )

    # Distance is symmetric, so only the larger of two segment values needs to probe for the other.
    probes = union_all(
        bucket_by_segment(
            _hamming_ball(indexed_df, low, high, radius).filter("probe <= fingerprint"),
            "probe",
            low,
            high,
        )
        for low, high, radius in segments
    )
    candidates = probes.toDF("a", *join_keys).join(
        build_index(indexed_df).toDF("b", *join_keys), join_keys
    )
    pair_dfs.append(
        candidates.filter(f"a != b AND bit_count(a ^ b) <= {max_distance}").select(
            "a", "b"
        )
    )
    return union_all(pair_dfs).select("a", "b")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _hamming_ball(
    fingerprints: DataFrame, low: int, high: int, radius: int
) -> DataFrame:
    """Generate one `probe` for each way to flip up to `radius` of a fingerprint's bits in [`low`, `high`)."""
    probes = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS probe", f"{high} AS bit"
    )
    for _ in range(radius):
        # Bits are flipped in descending order; `low - 1` is a sentinel for no further flips.
        lower_bits = (
            f"explode(sequence({low - 1}, greatest(bit - 1, {low - 1}))) AS bit"
        )
        flip_expr = f"probe ^ if(bit < {low}, 0L, shiftleft(1L, bit)) AS probe"
        probes = probes.selectExpr("fingerprint", "probe", lower_bits).selectExpr(
            "fingerprint", flip_expr, "bit"
        )
    return probes


def _with_component_min(
    fingerprints: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    """Add `least`, the minimum of `value_col` over each row's connected component."""
    distinct_df = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min(value_col).alias("own"), F.count("*").alias("n_rows")
        )
    )
    labels = connected_components(find_hamming_pairs(distinct_df, max_distance)).toDF(
        "fingerprint", "label"
    )
    duplicates = distinct_df.join(labels, "fingerprint", "left").filter(
        "label IS NOT NULL OR n_rows > 1"
    )
    duplicates = materialise(
        duplicates.selectExpr(
            "fingerprint", "own", "coalesce(label, fingerprint) AS label"
        )
    )
    component_mins = with_lookup_value(
        duplicates,
        F.col("label"),
        duplicates.groupBy("label").agg(F.min("own")),
        "least",
    )
    joined_df = with_lookup_value(
        fingerprints,
        F.col("fingerprint"),
        component_mins.select("fingerprint", "least"),
        "least",
    )
    return joined_df.withColumn("least", F.coalesce("least", value_col))
