"""Tests that distributed n-gram scores match a recursive Stupid Backoff reference implementation."""

import math
import re
from collections import Counter

import pytest

from cartcast.llm import language_model
from cartcast.llm.language_model import NgramCounts, WorkloadSettings
from cartcast.sources.files import write_json
from tests.llm.corpus import (
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    split_words,
)


def tokenize(text):
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def count_ngrams(text, order):
    words = tokenize(text)
    counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    counts[()] = len(words)
    return counts


def compute_reference_score(text, get_count, order):
    def score(ngram):
        if not ngram:
            return 1 / max(get_count(()), 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score(ngram[1:])
        )

    words = tokenize(text)
    return sum(
        math.log10(score(tuple(words[max(i + 1 - order, 0) : i + 1])))
        for i in range(len(words))
    )


def assert_scores(scored_df, expected):
    def sort_key(row):
        return str(row[0]), row[1]

    actual = sorted(scored_df.collect(), key=sort_key)
    assert [tuple(row)[:3] for row in actual] == [
        pytest.approx(row) for row in sorted(expected, key=sort_key)
    ]
    for row in actual:
        assert sum(row.n_matched) == row.n_words
        assert row.perplexity == (
            pytest.approx(10 ** (-row.log10_score / row.n_words))
            if row.n_words
            else None
        )


@pytest.mark.parametrize(
    ("order", "workload"),
    [(3, WorkloadSettings(500, 2000, 2)), (5, WorkloadSettings(n_waves=1))],
)
def test_leave_one_out_scores_match_reference(spark, order, workload):
    rows = [
        *make_edge_case_docs(),
        *(
            make_doc(i, generate_text(i % 30, i) + " KA lo ka lo ka lo")
            for i in range(60)
        ),
    ]
    corpus_counts = Counter()
    for row in rows:
        corpus_counts.update(count_ngrams(row[1], order))

    def compute_expected_row(doc_id, text, *_):
        doc_counts = count_ngrams(text, order)
        return (
            doc_id,
            doc_counts[()],
            compute_reference_score(
                text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], order
            ),
        )

    scored_df = language_model.score_leave_one_out(
        create_docs_df(spark, rows, clashing=True), order, workload=workload
    )
    assert_scores(scored_df, [compute_expected_row(*row) for row in rows])


def test_scores_held_out_corpus_with_backoff_for_unknown_words(spark):
    train_text = "the cat sat on the mat and the cat ran"
    counts = language_model.count_ngrams(
        create_docs_df(spark, [make_doc(1, train_text)]), 3, WorkloadSettings(n_waves=1)
    )
    rows = [
        make_doc(1, "the cat sat"),
        make_doc(2, "on the cat flew"),
        make_doc(3, None),
    ]
    scored_df = language_model.score_documents(create_docs_df(spark, rows), counts)
    expected = [
        (1, 3, 3 / 10 * 2 / 3 * 1 / 2),
        (2, 4, 1 / 10 * 1 * 0.4 * 2 / 3 * 0.4**3 / 10),
        (3, 0, 1),
    ]
    assert_scores(
        scored_df,
        [(doc_id, n_words, math.log10(score)) for doc_id, n_words, score in expected],
    )
    assert scored_df.filter("doc_id = 2").first().n_matched == [1, 1, 2, 0]


def test_merged_batch_counts_match_full_corpus(spark, tmp_path):
    batches = {
        "old": make_edge_case_docs(3000),
        "new": [make_doc(i, generate_text(900 + i, 90)) for i in range(12)],
        "empty": [],
    }
    for name, rows in batches.items():
        language_model.count_ngrams(
            create_docs_df(spark, rows), 3, WorkloadSettings(n_waves=1)
        ).save(spark, f"{tmp_path}/{name}")
    counts = NgramCounts.load(
        spark,
        *(f"{tmp_path}/{name}" for name in batches),
        workload=WorkloadSettings(n_waves=2),
    )

    corpus_counts = sum(
        (count_ngrams(row[1], 3) for rows in batches.values() for row in rows),
        Counter(),
    )
    test_docs = [make_doc(i, generate_text(905 + i, 100)) for i in range(10)]
    expected = [
        (row[0], 100, compute_reference_score(row[1], corpus_counts.__getitem__, 3))
        for row in test_docs
    ]
    assert_scores(
        language_model.score_documents(create_docs_df(spark, test_docs), counts),
        expected,
    )


def test_load_rejects_mismatched_ngram_orders(spark, tmp_path):
    for order in (2, 3):
        write_json(
            spark, {"order": order, "n_words": 0}, f"{tmp_path}/{order}/corpus.json"
        )
    with pytest.raises(ValueError, match="same order"):
        NgramCounts.load(spark, f"{tmp_path}/2", f"{tmp_path}/3")


@pytest.mark.parametrize("rows", [[], [make_doc(1, None)]])
def test_scoring_handles_empty_corpus_and_null_text(spark, rows):
    scored_df = language_model.score_leave_one_out(
        create_docs_df(spark, rows), workload=WorkloadSettings(n_waves=1)
    )
    assert_scores(scored_df, [(row[0], 0, 0) for row in rows])
