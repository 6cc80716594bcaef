"""End-to-end tests for the corpus jobs and pipeline on full tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartcast.llm import cli, queries
from cartcast.runtime import create_small_dataframe
from tests.llm.corpus import (
    COLUMNS,
    make_doc,
    create_docs_df,
    preserves_conflicting_columns,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.llm.test_decontamination import BENCHMARK_SCHEMA, extract_shingles
from tests.llm.test_personal_data import strict_spans
from tests.llm.test_quality import LABEL_SCHEMA, compute_reference_counts
from tests.llm.test_simhash import compute_reference_fingerprint


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture
def run(spark, small_dir):
    """Return a function that runs a job and pairs each output row with its document's text."""
    texts = {row["doc_id"]: row["text"] for row in table(small_dir, "documents")}

    def run_job(job):
        rows = sorted(job(spark, small_dir).collect())
        assert [row.doc_id for row in rows] == sorted(texts)
        return [(row, texts[row.doc_id]) for row in rows]

    return run_job


def test_token_offsets_are_contiguous(run):
    rows = [row for row, _ in run(queries.store_token_ids)]
    assert rows[0].start == 0 and all(
        b.start == a.start + a.n_tokens for a, b in pairwise(rows)
    )


def test_shard_records_match_text_size_and_checksum(run):
    for row, text in run(queries.shard_documents):
        assert (row.size, row.text_crc32) == (
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
        )
        assert row.law == "bytes" and 0 <= row.shard < 40 and row.grown_shard is None


def test_quality_filter_agrees_with_labels(spark, large_dir):
    quality_by_id = {
        row.doc_id: row for row in queries.judge_quality(spark, large_dir).collect()
    }
    for row in table(large_dir, "documents")[:200]:
        assert tuple(quality_by_id[row["doc_id"]])[1:7] == compute_reference_counts(
            row["text"]
        )
    labelled = [
        (row["quality"], quality_by_id[row["doc_id"]])
        for row in table(large_dir, "labels")
    ]
    confusion = Counter(
        (label, row.kept) for label, row in labelled if not row.base_failed
    )
    assert (
        confusion[1, False] < 0.05 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )


def test_benchmark_leaks_match_brute_force(run, small_dir):
    item_shingles = [
        extract_shingles(row["text"]) for row in table(small_dir, "benchmark")
    ]
    for row, text in run(queries.find_benchmark_leaks):
        doc_shingles = extract_shingles(text)
        assert row.n_items == sum(
            len(shingles & doc_shingles) / len(shingles) >= 0.8
            for shingles in item_shingles
        )
        assert row.contaminated == (row.n_items > 0) == (row.containment >= 0.8)


def test_sampled_source_sizes_approximate_targets(run):
    mixed = run(queries.mix_to_weights)
    assert all(
        row.size == len(split_words(text)) and row.taken in (0, row.size, 2 * row.size)
        for row, text in mixed
    )
    targets = {row.source: row.target for row, _ in mixed}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row, _ in mixed)
    )
    for source, target in targets.items():
        source_rows = [row for row, _ in mixed if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_articles_are_extracted_exactly(spark, large_dir):
    pages = {row["page_id"]: row["html"] for row in table(large_dir, "pages")}
    for row in queries.extract_articles(spark, large_dir).collect():
        article = re.search(
            "<article>(.*)</article>", pages.pop(row.page_id), re.DOTALL
        )[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
    assert not pages


@pytest.mark.parametrize(
    ("job", "expected"), [(queries.find_personal_data, strict_spans)]
)
def test_span_report_counts_and_hashes_match_base_spans(run, job, expected):
    for row, text in run(job):
        base_spans = [":".join(map(str, span)) for span in expected(text)]
        counts = {
            name.removeprefix("n_"): n
            for name, n in row.asDict().items()
            if name.startswith("n_") and n
        }
        assert counts == Counter(kind for kind, _, _ in expected(text))
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row.spans.split(",")) and (
            re.search(r"\d\d|@", text) or not row.spans
        )


def test_low_quality_documents_have_higher_median_perplexity(run, small_dir):
    perplexity = {row.doc_id: row.perplexity for row, _ in run(queries.score_fluency)}
    high_quality, low_quality = (
        sorted(
            perplexity[row["doc_id"]]
            for row in table(small_dir, "labels")
            if row["quality"] == label
        )
        for label in (1, 0)
    )
    assert high_quality[len(high_quality) // 2] < low_quality[len(low_quality) // 2]


def test_fingerprints_are_hex_encoded(run):
    for row, text in run(queries.group_near_duplicates):
        assert (
            row.fingerprint == f"{compute_reference_fingerprint(text):016x}"
            and row.component_id <= row.doc_id
        )


def test_cli_passes_options_to_job_and_writes_report(spark, small_dir, tmp_path):
    options = [
        "--n-shards",
        "3",
        "--output-dir",
        f"{tmp_path}/shards",
        "--result",
        f"{tmp_path}/report.parquet",
    ]
    cli.run_job(
        spark, cli.build_parser().parse_args(["shard_documents", small_dir, *options])
    )
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert len(table(tmp_path, "report")) == len(table(small_dir, "documents"))


def run_pipeline(spark, data_dir, rows, items):
    create_docs_df(spark, rows, clashing=True).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(spark, [], LABEL_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_dataframe(spark, items, BENCHMARK_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        pq.read_table(f"{data_dir}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_pipeline_stage_consumes_previous_output(spark, tmp_path):
    item = generate_text(700, 30)
    clean_docs = [
        make_doc(i, generate_text(i, 60 + i), source=f"s{i % 3}") for i in range(60)
    ]
    duplicates = [
        make_doc(100, clean_docs[0][1]),
        make_doc(101, clean_docs[1][1].replace("\n", "  ").replace("k", "K")),
    ]
    contaminated_doc = make_doc(102, f"{generate_text(102, 500)} {item}")
    stages = run_pipeline(
        spark,
        tmp_path,
        [*make_edge_case_docs(), *clean_docs, *duplicates, contaminated_doc],
        [(1, item)],
    )
    assert all(stage.column_names == stages[0].column_names for stage in stages[:4])
    assert all(preserves_conflicting_columns(stage.to_pylist()) for stage in stages)

    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(tuple(row.values()) for row in stage.select(COLUMNS).to_pylist())
        for stage in stages
    )
    valid_edge_cases = [
        row for row in make_edge_case_docs() if len(split_words(row[1])) >= 50
    ]
    assert filtered == Counter(
        [*valid_edge_cases, *clean_docs, *duplicates, contaminated_doc]
    )
    assert deduplicated == Counter({*valid_edge_cases, *clean_docs, contaminated_doc})
    assert decontaminated == Counter({*valid_edge_cases, *clean_docs})
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    assert sharded == mixed


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    assert [len(stage) for stage in run_pipeline(spark, tmp_path, [], [])] == [0] * 5
