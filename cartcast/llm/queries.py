"""End-to-end jobs over a data directory containing the `documents`, `labels`, `benchmark` and `pages` tables.

Each job applies one operator, with production settings, to a full table and returns a per-row report.
Jobs that write files use `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.llm import (
    decontamination,
    html_text,
    language_model,
    mixing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    simhash,
    spans,
    token_store,
)
from cartcast.llm.personal_examples import generate_synthetic_examples
from cartcast.llm.rows import TEXT, null_safe_key, with_lookup_value
from cartcast.runtime import materialise, new_scratch_path
from cartcast.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

N_SHARDS = 40

# Weights are assigned to sources round-robin. The total budget is 1.5x the corpus, capped at two epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def mix_targets(docs_with_size: DataFrame) -> DataFrame:
    """Compute each source's target word count using the production settings."""
    return mixing.with_capped_targets(
        mixing.assign_round_robin_weights(docs_with_size, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token ids as ORC, then read them back to report each document's offset, length and checksum.

    The tokenizer defaults to `TOKENIZER_FILE` in the directory set by the TOKENIZER_DIR environment variable.
    """
    path = output_dir or new_scratch_path(spark, "token-ids")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), path, tokenizer_file, END_OF_DOCUMENT
    )
    checksums = materialise(
        token_store.compute_checksums(token_store.read_token_store(spark, path))
    )
    return token_store.with_token_offsets(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Write byte-balanced shards clustered by language, source and size, then read back each document's location."""
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), n_shards, balance="bytes"
    )
    return sharding.write_shards(
        sharded, output_dir or new_scratch_path(spark, "shards")
    ).selectExpr(
        "doc_id",
        "size",
        f"crc32(binary({TEXT})) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text counts and whether it passes the rules, calibrated per language on `labels`."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.with_verdict(
        docs, quality.calibrate(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and highest containment score."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(get(matches, 0).containment, 0D) AS containment",
        "array_join(matches.item_id, ',') AS items",
    )


def mix_to_weights(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Mix the sources and report, per document, its source's target and the number of words sampled from it."""
    doc_sizes = mixing.with_word_count(read_table(spark, data_dir, "documents"))
    doc_sizes = materialise(
        doc_sizes.selectExpr(
            "doc_id", "source", "size", "monotonically_increasing_id() AS row_no"
        )
    )
    targets = mix_targets(doc_sizes)
    sampled_words = (
        mixing.mix_sources(doc_sizes, targets, n_shards)
        .groupBy("row_no")
        .agg(F.sum("size").alias("taken"))
    )
    target_lookup = targets.select(
        null_safe_key("source"), F.struct("source_size", "target")
    )
    return (
        with_lookup_value(doc_sizes, null_safe_key("source"), target_lookup, "goal")
        .join(sampled_words, "row_no", "left")
        .selectExpr(
            "doc_id",
            "size",
            "goal.source_size",
            "goal.target",
            "coalesce(taken, 0) AS taken",
            "source",
        )
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.with_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def find_secrets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the secrets in every document. Pass an existing scan ledger as `output_dir` to scan incrementally."""
    ledger_path = output_dir or new_scratch_path(spark, "secret-ledger")
    scanned = secret_scan.scan_for_secrets(
        read_table(spark, data_dir, "documents"), ledger_path
    )
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _span_report(
        scanned,
        "secrets",
        kinds,
        f"span.kind IN ({', '.join(map(literals.text, kinds))})",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the span model on synthetic examples built from the corpus, then list each document's personal data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = personal_data.with_personal_data(
        docs, personal_data.fit_span_model(generate_synthetic_examples(docs))
    )
    return _span_report(
        scanned,
        "personal_data",
        [pattern.kind for pattern in personal_data.STRICT_PATTERNS],
        "span.is_strict",
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram language model."""
    return language_model.score_leave_one_out(
        read_table(spark, data_dir, "documents"), order=3
    ).selectExpr(
        "doc_id",
        "n_words",
        "log10_score",
        "perplexity",
        "n_matched[3] AS n_trigram_hits",
        "n_matched[2] AS n_bigram_hits",
        "n_matched[1] AS n_unigram_hits",
        "n_matched[0] AS n_unknown",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _span_report(
    scanned: DataFrame, column: str, kinds: Sequence[str], base_predicate: str
) -> DataFrame:
    """Report per-kind counts and a digest of the base spans, for comparing scans, plus all spans as text."""
    return scanned.selectExpr(
        "doc_id", column, f"filter({column}, span -> {base_predicate}) AS base"
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ],
        f"sha2({spans.format_spans('base')}, 256) AS base_sha256",
        f"{spans.format_spans(column)} AS spans",
    )
