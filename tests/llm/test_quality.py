"""Quality counts match a reference implementation, and calibrated cutoffs meet the false rejection rate bound."""

from collections import Counter
from math import comb

import pytest

from cartcast.llm import binomial, quality
from cartcast.runtime import create_small_dataframe
from tests.llm.corpus import (
    make_doc,
    create_docs_df,
    preserves_conflicting_columns,
    make_edge_case_docs,
    generate_text,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def compute_reference_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated_positions = {
        i + j
        for i in range(len(words) - 2)
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for j in range(3)
    }
    n_dup_lines = sum(n - 1 for line, n in Counter(lines).items() if split_words(line))
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def generate_symbol_heavy_text(seed, interval):
    """Generate synthetic text with symbols appended to one in every `interval` words."""
    return " ".join(
        word + "##" * (i % interval == 0)
        for i, word in enumerate(generate_text(seed, 60).split())
    )


def make_labelled_corpus():
    """Return documents and labels: symbols mean low quality in `en` but not `code`; `rare` has too few labels to calibrate."""
    docs = [(make_doc(i, generate_text(i, 60)), 1) for i in range(500)]
    docs += [
        (make_doc(1000 + i, generate_symbol_heavy_text(i, 1 + i % 4)), 0)
        for i in range(2000)
    ]
    docs += [
        (make_doc(4000 + i, generate_symbol_heavy_text(4000 + i, 3), "code"), 1)
        for i in range(200)
    ]
    docs += [
        (make_doc(5000 + i, generate_text(5000 + i, 60), "rare"), 1) for i in range(20)
    ]
    return [row for row, _ in docs], [(row[0], label) for row, label in docs]


def test_binomial_bounds_are_exact():
    for k, n, rate in [(0, 10, 0.3), (3, 50, 0.1), (49, 50, 0.9), (40, 900, 0.05)]:
        exact_cdf = sum(
            comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1)
        )
        assert binomial.binomial_cdf(k, n, rate) == pytest.approx(exact_cdf)
        assert binomial.clopper_pearson_upper_bound(k, n, exact_cdf) == pytest.approx(
            rate
        )
    assert (
        binomial.clopper_pearson_upper_bound(5, 5, 0.05)
        == binomial.clopper_pearson_upper_bound(0, 0, 0.05)
        == 1
    )


def test_counts_match_reference_and_only_base_rules_apply_without_labels(spark):
    texts = [
        "a b c d a b c",
        "x x x x",
        "a\n\na\n \n \na\r\na",
        "<b>1 & 2</b> 100%",
        generate_text(1, 25) + " " + generate_text(1, 25),
    ]
    rows = [
        *make_edge_case_docs(),
        *(
            make_doc(i, text)
            for i, text in enumerate(
                [*texts, generate_text(2, 49), generate_text(2, 50)]
            )
        ),
    ]
    docs_df = create_docs_df(spark, rows, clashing=True).selectExpr(
        "*", "'old' AS n_words", "'old' AS rung"
    )
    thresholds = quality.calibrate(
        docs_df, create_small_dataframe(spark, [(None, 1), (907, None)], LABEL_SCHEMA)
    )
    result_rows = quality.with_verdict(docs_df, thresholds).collect()
    assert len(result_rows) == len(rows) and preserves_conflicting_columns(result_rows)
    for row in result_rows:
        assert (
            *(row[name] for name in quality.COUNT_COLUMNS[:5]),
            row.base_failed,
        ) == compute_reference_counts(row.text)
        assert row.kept is not row.base_failed
    passing_rows = [
        row for row in docs_df.collect() if not compute_reference_counts(row.text)[-1]
    ]
    assert Counter(quality.keep_good(docs_df, thresholds).collect()) == Counter(
        passing_rows
    )


@pytest.mark.parametrize("plans", ["many_partitions", "nothing_is_small"])
def test_stratum_cutoffs_respect_holdout_false_rejection_bound(spark, request, plans):
    request.getfixturevalue(plans)
    rows, labels = make_labelled_corpus()
    thresholds = quality.calibrate(
        create_docs_df(spark, rows + rows[:300]),
        create_small_dataframe(spark, labels + labels[:9], LABEL_SCHEMA),
    )
    strata = {row.stratum: row for row in thresholds.strata.collect()}
    assert strata["en"].rung > strata["code"].rung > strata["rare"].rung == 0
    assert (
        strata["en"].cutoffs.symbols < strata["code"].cutoffs.symbols
        and strata["en"].cutoffs.capitals is None
    )
    assert 330 < strata["en"].n_good < 420
    for row in (strata["en"], strata["code"]):
        assert row.bound <= 0.05
        assert binomial.binomial_cdf(
            row.n_rejected, row.n_good, row.bound
        ) == pytest.approx(0.05 / 3)

    text_generators = {
        ("en", "good"): lambda seed: generate_text(seed, 60),
        ("en", "junk"): lambda seed: generate_symbol_heavy_text(seed, 3),
        ("code", "good"): lambda seed: generate_symbol_heavy_text(seed, 3),
        ("code", "junk"): lambda seed: generate_symbol_heavy_text(seed, 1),
        ("rare", "junk"): lambda seed: generate_symbol_heavy_text(seed, 1),
        (None, "junk"): lambda seed: generate_symbol_heavy_text(seed, 1),
    }
    unseen_docs = [
        make_doc(i, make_text(9000 + i), *group)
        for group, make_text in text_generators.items()
        for i in range(100)
    ]
    pass_counts = Counter(
        (row.lang, row.source)
        for row in quality.keep_good(
            create_docs_df(spark, unseen_docs), thresholds
        ).collect()
    )
    assert pass_counts["en", "good"] >= 95 and pass_counts["code", "good"] >= 95
    assert pass_counts["en", "junk"] <= 5 and pass_counts["code", "junk"] <= 5
    assert pass_counts["rare", "junk"] == pass_counts[None, "junk"] == 100


def test_reloaded_thresholds_filter_identically(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    docs_df = create_docs_df(spark, [*rows, *make_edge_case_docs(100)])
    thresholds = quality.calibrate(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    thresholds.save(spark, str(tmp_path))
    loaded = quality.Thresholds.load(spark, str(tmp_path))
    assert (loaded.stratum, loaded.rules, loaded.ladder) == (
        thresholds.stratum,
        thresholds.rules,
        thresholds.ladder,
    )
    pass_counts = Counter(quality.keep_good(docs_df, loaded).collect())
    assert (
        pass_counts == Counter(quality.keep_good(docs_df, thresholds).collect())
        and 700 < pass_counts.total() < 1000
    )


def test_empty_input_returns_no_verdicts(spark):
    docs_df = create_docs_df(spark, [])
    assert (
        quality.with_verdict(
            docs_df,
            quality.calibrate(docs_df, create_small_dataframe(spark, [], LABEL_SCHEMA)),
        ).collect()
        == []
    )
