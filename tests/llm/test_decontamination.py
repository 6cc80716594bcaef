"""Tests that the MinHash search matches a brute-force comparison of all benchmark items and documents."""

import os
import random
import re

import pytest

from cartcast.llm import decontamination
from cartcast.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    with_benchmark_matches,
)
from cartcast.runtime import create_small_dataframe
from tests.llm.corpus import (
    make_doc,
    create_docs_df,
    preserves_conflicting_columns,
    make_edge_case_docs,
    get_physical_plan,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def make_contaminated_corpus():
    """Embed exact, truncated, edited, reformatted and split items of varying sizes in short and long documents."""
    rng = random.Random(1)
    items = [
        (i, generate_text(5000 + i, n))
        for i, n in enumerate([5, 6, 9, 12, 19, 20, 35, 36, 37, 60, 150, 700] * 2)
    ]
    rows = make_edge_case_docs()
    for _, text in items:
        words = text.split()
        midpoint = len(text.split()) // 2
        variants = [
            text,
            "“" + ", ".join(words).upper() + "”",
            " ".join(words[: len(words) * 9 // 10]),
            " ".join(words[: len(words) * 7 // 10]),
            " ".join([*words[:midpoint], "changed", *words[midpoint + 1 :]]),
            " ".join(
                [*words[midpoint:], generate_text(rng.random(), 500), *words[:midpoint]]
            ),
        ]
        for variant in variants:
            prefix, suffix = (
                generate_text(rng.random(), rng.choice([0, 3, 2000])) for _ in range(2)
            )
            rows.append(make_doc(len(rows), f"{prefix} {variant} {suffix}"))
    return rows, [*items, items[3], (97, None), (98, ""), (99, "too few words")]


@pytest.mark.parametrize(("threshold", "block_bytes"), [(0.8, 10**7), (0.5, 25_000)])
def test_matches_equal_brute_force(spark, threshold, block_bytes):
    rows, items = make_contaminated_corpus()
    item_shingles = {
        item_id: extract_shingles(text)
        for item_id, text in items
        if extract_shingles(text)
    }
    docs_df = create_docs_df(spark, rows, clashing=True)
    benchmark_df = create_small_dataframe(spark, items, BENCHMARK_SCHEMA)
    actual = with_benchmark_matches(
        docs_df, benchmark_df, ContainmentSettings(threshold), block_bytes
    ).collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert 80 < sum(bool(row.matches) for row in actual) < 144
    for row in actual:
        doc_shingles = extract_shingles(row.text)
        containments = [
            (len(doc_shingles & shingles) / len(shingles), item_id)
            for item_id, shingles in item_shingles.items()
        ]
        assert list(map(tuple, row.matches)) == sorted(
            (pair for pair in containments if pair[0] >= threshold), reverse=True
        )


def test_drops_only_contaminated_rows_without_shuffle(spark):
    item = generate_text(1, 30)
    clean_docs = make_edge_case_docs(100)
    docs_df = create_docs_df(
        spark,
        [
            *clean_docs,
            make_doc(907, f"{generate_text(2, 100_000)} {item}"),
            make_doc(None, item),
        ],
    )
    decontaminated_df = drop_contaminated(
        docs_df, create_small_dataframe(spark, [(None, item)], BENCHMARK_SCHEMA)
    )
    assert list(map(tuple, decontaminated_df.collect())) == clean_docs
    assert "Exchange" not in get_physical_plan(decontaminated_df)


@pytest.mark.parametrize("block_bytes", [1, 10**7])
def test_item_sketches_are_computed_on_executors(spark, monkeypatch, block_bytes):
    driver_pid = os.getpid()
    shingle_hashes = decontamination._shingle_hashes

    def hash_on_executor_only(texts, n):
        if os.getpid() == driver_pid:
            raise AssertionError("sketched outside a task")
        return shingle_hashes(texts, n)

    monkeypatch.setattr(decontamination, "_shingle_hashes", hash_on_executor_only)
    items = [
        (1, generate_text(1, 30)),
        (2, "too few words"),
        (3, generate_text(3, 200)),
    ]
    docs_df = create_docs_df(spark, [make_doc(*item) for item in items])
    benchmark_df = create_small_dataframe(spark, items, BENCHMARK_SCHEMA)
    actual = with_benchmark_matches(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).collect()
    assert {row.doc_id: row.matches for row in actual} == {
        1: [(1.0, 1)],
        2: [],
        3: [(1.0, 3)],
    }


def test_empty_inputs_produce_no_matches(spark):
    assert drop_contaminated(
        create_docs_df(spark, make_edge_case_docs(9)),
        create_small_dataframe(spark, [], BENCHMARK_SCHEMA),
    ).count() == len(make_edge_case_docs(9))
    benchmark_df = create_small_dataframe(
        spark, [(1, generate_text(1, 30))], BENCHMARK_SCHEMA
    )
    assert drop_contaminated(create_docs_df(spark, []), benchmark_df).collect() == []
    assert (
        drop_contaminated(
            create_docs_df(spark, [make_doc(1, None)]), benchmark_df
        ).count()
        == 1
    )
