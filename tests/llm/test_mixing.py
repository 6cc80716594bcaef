"""Tests that source mixing meets its targets with whole documents and assigns each block to exactly one shard."""

from collections import Counter

import numpy as np
import pytest

from cartcast.llm import mixing
from cartcast.runtime import materialise, session_settings, create_small_dataframe
from tests.llm.corpus import (
    make_doc,
    create_docs_df,
    preserves_conflicting_columns,
    make_edge_case_docs,
    generate_text,
    split_words,
)


def compute_reference_targets(sizes, weights, budget_ratio, max_epochs):
    capped = set()
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        over_cap = {
            source for source in sizes if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.mark.parametrize("share", [0.2, 1.5, 3])
def test_capped_targets_match_iterative_redistribution(spark, share):
    sizes = {
        "B": 10,
        "a": 5000,
        "a0": 0,
        "b": 400,
        "é": 900,
        "\uffff": 70,
        "🙂": 2000,
        None: 300,
    }
    weights = dict(zip(sizes, [5, 2, 1] * 3, strict=False))
    sources_df = mixing.assign_round_robin_weights(
        create_small_dataframe(spark, sizes.items(), "source string, size long"),
        (5, 2, 1),
    )
    targets = {
        row.source: row.target
        for row in mixing.with_capped_targets(sources_df, share, 2).collect()
    }
    assert targets == pytest.approx(compute_reference_targets(sizes, weights, share, 2))


def test_split_quotas_preserves_totals_and_matches_global_shuffle_distribution():
    quotas = np.array([500, 0, 37, 1, 162])
    n_shards = 7
    first_source_counts = []
    for seed in range(300):
        shard_splits = [
            mixing.split_quotas(quotas, 0, shard, n_shards, seed)
            for shard in range(n_shards)
        ]
        offsets, counts = np.array(shard_splits).swapaxes(0, 1)
        assert (counts.sum(axis=0) == quotas).all() and (
            counts.sum(axis=1) == 100
        ).all()
        assert (offsets == counts.cumsum(axis=0) - counts).all()
        first_source_counts.append(counts[2, 0])
    proportion = 500 / 700
    assert np.mean(first_source_counts) == pytest.approx(100 * proportion, abs=1)
    assert np.var(first_source_counts) == pytest.approx(
        100 * proportion * (1 - proportion) * 600 / 699, rel=0.25
    )


def test_assigns_each_block_to_one_shard_with_multiple_trees(spark):
    quotas = [3000, *(1 + i % 5 for i in range(2500))]
    rows = zip(
        range(len(quotas)), quotas, np.cumsum([0, *quotas]).tolist(), strict=False
    )
    sources_df = create_small_dataframe(
        spark, rows, "source_no long, quota long, first_block long"
    )
    assignments = sorted(mixing.assign_blocks_to_shards(sources_df, 11).collect())
    assert [row.block for row in assignments] == list(range(sum(quotas)))
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        len(shard_sizes) == 11
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert len({row.shard for row in assignments[:100]}) == 11


def test_mix_meets_targets_and_is_independent_of_partitioning(spark, request):
    rows = [
        *make_edge_case_docs(2000),
        *(
            make_doc(i, generate_text(i, 1 + i % 40), source=f"s{min(i % 12, 4)}")
            for i in range(800)
        ),
    ]
    docs_df = materialise(
        mixing.with_word_count(create_docs_df(spark, rows, clashing=True))
    )
    targets_df = mixing.with_capped_targets(
        mixing.assign_round_robin_weights(docs_df, (5, 2, 1)), 1.2, 2
    )
    mixed = mixing.mix_sources(docs_df, targets_df, 5, block_size=64).collect()

    assert preserves_conflicting_columns(mixed) and all(
        row.size == len(split_words(row.text)) > 0 for row in mixed
    )
    assert [(row.shard, row.shuffle_key) for row in mixed] == sorted(
        (row.shard, row.shuffle_key) for row in mixed
    )
    sampled = Counter(tuple(row)[:5] for row in mixed)
    available = Counter(row for row in rows if split_words(row[1]))
    for source in targets_df.collect():
        doc_sizes = {
            row: len(split_words(row[1]))
            for row in available
            if row[3] == source.source
        }
        assert (
            abs(
                sum(sampled[row] * size for row, size in doc_sizes.items())
                - source.target
            )
            <= max(doc_sizes.values()) / 2 + 1
        )
        epochs = source.target / source.source_size
        assert all(
            np.floor(epochs) <= sampled[row] / available[row] <= np.ceil(epochs) <= 2
            for row in doc_sizes
        )
    assert all(
        len({row.source for row in mixed if row.shard == shard}) >= 5
        for shard in range(5)
    )

    request.getfixturevalue("nothing_is_small")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            mixing.mix_sources(
                docs_df.repartition(2), targets_df, 5, block_size=64
            ).collect()
            == mixed
        )


def test_empty_input_produces_empty_mix(spark):
    docs_df = mixing.with_word_count(create_docs_df(spark, []))
    targets_df = mixing.with_capped_targets(
        mixing.assign_round_robin_weights(docs_df, (1,)), 1.5, 2
    )
    assert mixing.mix_sources(docs_df, targets_df, 3).collect() == []
