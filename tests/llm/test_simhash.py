"""SimHash fingerprints match a reference implementation, and the index finds every near-duplicate pair."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from cartcast.llm import simhash
from cartcast.llm.components import connected_components
from cartcast.runtime import session_settings, create_small_dataframe
from tests.llm.corpus import (
    make_doc,
    create_docs_df,
    preserves_conflicting_columns,
    make_edge_case_docs,
    generate_text,
    split_words,
)


def compute_reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "n_segments", "crowd"),
    [(2, 2, None), (2, 2, 3), (0, 2, None), (5, 3, None)],
)
def test_hamming_pairs_match_brute_force(spark, distance, n_segments, crowd):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    bits = [0, 1, 20, 21, 30, 31, 32, 33, 42, 43, 62, 63]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, i % 6))
        for centre in centres
        for i in range(40)
    }
    fingerprints_df = create_small_dataframe(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    actual_pairs = {
        frozenset(pair)
        for pair in simhash.find_hamming_pairs(
            fingerprints_df, distance, n_segments, crowd
        ).collect()
    }
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    assert actual_pairs == {frozenset(map(signed, pair)) for pair in expected_pairs}


def test_connected_components_merges_chains_and_stars_across_batches(spark):
    nodes = random.Random(3).sample(range(-(10**12), 10**12), 900)
    edges = [*pairwise(nodes[:400]), *((nodes[400], leaf) for leaf in nodes[401:800])]
    edges += zip(nodes[800::2], nodes[801::2], strict=True)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        labels = dict(
            connected_components(
                create_small_dataframe(spark, edges, "a long, b long"),
                edges_at_once=150,
            ).collect()
        )
    expected = find_connected_components(nodes, edges)
    assert set(labels) == set(nodes) and len(set(labels.values())) == len(
        set(expected.values())
    )
    assert all(label in expected[node] for node, label in labels.items())


@pytest.mark.parametrize("large", [False, True])
def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(
    spark, request, large
):
    if large:
        request.getfixturevalue("nothing_is_small")
    source_words = generate_text(1, 900).split()
    rows = [
        *make_edge_case_docs(5000),
        *(
            make_doc(100 - i, " ".join(source_words[2 * i : 2 * i + 600]))
            for i in range(40)
        ),
    ]
    rows += [
        make_doc(200 + i, generate_text(2, 40).replace("k", "K", i % 2))
        for i in range(30)
    ]
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    components = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= 2
        ],
    )
    assert any(
        (a ^ b).bit_count() > 2
        for members in components.values()
        for a, b in combinations(members, 2)
    )

    def get_min_doc_id(value):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints, strict=True)
            if other in components[value] and row[0] is not None
        ]
        return min(ids, default=None)

    docs_df = create_docs_df(spark, rows, clashing=True)
    expected = [
        (row[0], signed(value), get_min_doc_id(value))
        for row, value in zip(rows, fingerprints, strict=True)
    ]
    assert Counter(
        map(tuple, simhash.find_near_duplicates(docs_df).collect())
    ) == Counter(expected)

    deduplicated = simhash.drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns and preserves_conflicting_columns(
        deduplicated := deduplicated.collect()
    )
    retained_counts = Counter(
        (row.doc_id, components[compute_reference_fingerprint(row.text)])
        for row in deduplicated
    )
    assert retained_counts == Counter(
        {(get_min_doc_id(value), components[value]) for value in fingerprints}
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicates(create_docs_df(spark, [])).collect() == []
