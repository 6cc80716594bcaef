"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output. `sf_dir` is the data directory containing the
`documents`, `labels` and `benchmark` tables. Every stage handles nulls, duplicate rows, extra columns
and empty input as documented by its underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import decontamination, mixing, quality, sharding, simhash
from cartcast.llm.queries import N_SHARDS, mix_targets, read_table
from cartcast.runtime import new_scratch_path
from cartcast.sources.files import write_table

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size if unset. Text fills the 64 MB default, and each task holds several copies off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including those with null, empty or very short text."""
    _use_small_batches(spark)
    return quality.keep_good(
        docs, quality.calibrate(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate texts, identical texts and duplicate rows, keeping the smallest ID in each group."""
    _use_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    _use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target mix. Documents with no words are excluded."""
    _use_small_batches(spark)
    docs_with_counts = mixing.with_word_count(
        docs.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    )
    return mixing.mix_sources(
        docs_with_counts.drop("text"), mix_targets(docs_with_counts), N_SHARDS
    ).select("document.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort all rows along a Hilbert curve and add or overwrite `size`, `curve_index`, `shard` and `slot`."""
    return sharding.assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, write each result as Parquet under `output_dir` and return the final result.

    `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
