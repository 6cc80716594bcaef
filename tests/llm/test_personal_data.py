"""Strict PII spans match their regex rules, and the model detects ambiguous spans while rejecting non-PII matches."""

import random
import re

import pytest

from cartcast.llm import personal_data
from cartcast.llm.personal_data import (
    SpanModel,
    fit_span_model,
    isotonic_threshold,
    with_personal_data,
)
from cartcast.llm.personal_examples import generate_synthetic_examples
from tests.llm.corpus import (
    make_doc,
    create_docs_df,
    preserves_conflicting_columns,
    make_edge_case_docs,
    get_physical_plan,
    generate_text,
    uses_python_workers,
)


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(part) <= 255 for part in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def strict_spans(text):
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return create_docs_df(
        spark,
        [
            *make_edge_case_docs(),
            *(make_doc(i, generate_text(i, 40)) for i in range(200)),
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_span_model(generate_synthetic_examples(corpus))


# All names, addresses and numbers below are synthetic test data.


def test_strict_spans_match_reference_regexes(spark, model):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        ")",
        "🙂",
        "x",
        "0",
        "00",
        "25",
        "255",
        "256",
        "\n",
    ]
    fragments += [
        "10.0.0.1",
        "0001.02.0.000",
        "4111 1111 1111 1111",
        "378282246310005",
        "+44 20 7946 0958",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(400)]
    rows = [
        *make_edge_case_docs(),
        *(
            make_doc(i, text)
            for i, text in enumerate([*texts, "é a@b.cd 1.2.3.4, " * 700])
        ),
    ]
    result_df = with_personal_data(create_docs_df(spark, rows, clashing=True), model)
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows) and preserves_conflicting_columns(result_rows)
    assert not uses_python_workers(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    for row in result_rows:
        assert [
            tuple(span)[:3] for span in row.personal_data if span.is_strict
        ] == strict_spans(row.text or "")
        sort_keys = [
            (personal_data.KINDS.index(span.kind), span.start)
            for span in row.personal_data
        ]
        assert sort_keys == sorted(sort_keys)


def test_long_repetitive_text_does_not_overflow_or_hang(spark, model):
    texts = ["7" * 200_000, "x" * 200_000 + " @", "a@b" + ".c" * 50_000]
    result_rows = with_personal_data(
        create_docs_df(spark, [make_doc(i, text) for i, text in enumerate(texts)]),
        model,
    ).collect()
    actual_spans = [
        [tuple(span)[:3] for span in row.personal_data if span.is_strict]
        for row in result_rows
    ]
    assert actual_spans == [[], [], [("email", 0, len(texts[2]))]]


def test_model_has_high_precision_and_recall_on_holdout(corpus, model):
    holdout_df = generate_synthetic_examples(corpus, 1000, seed=7).withColumnRenamed(
        "personal_data", "truth"
    )
    indexed_rows = list(enumerate(with_personal_data(holdout_df, model).collect()))
    true_spans = {(i, *span) for i, row in indexed_rows for span in row.truth}
    detected_spans = {
        (i, *tuple(span)[:3]) for i, row in indexed_rows for span in row.personal_data
    }
    model_spans = {
        (i, *tuple(span)[:3])
        for i, row in indexed_rows
        for span in row.personal_data
        if not span.is_strict
    }
    assert (
        len(true_spans & detected_spans) / len(true_spans) > 0.95
        and len(true_spans & model_spans) / len(model_spans) > 0.95
        and len(model_spans) > 200
    )


def test_redaction_depends_on_context(spark, model):
    redactions = {
        "Please call 415-555-0132 after lunch.": "Please call [PHONE] after lunch.",
        "Your order 415-555-0132 has shipped.": None,
        "Write to jo [at] example [dot] org or zoë.k@example.org.": "Write to [EMAIL] or [EMAIL].",
        "🙂 paid with 4111 1111 1111 1112 today": "🙂 paid with [CARD] today",
        "from 2001:db8::7334 and 192.0.2.44": "from [IP] and [IP]",
        "Version 3.11.4 came out on 2023-06-07 at 10:30:15 and cost 1 250 000, or 12.50 each.": None,
        "Fixed in 39b6e0411590525cf889e4d019930026318f5d today.": None,
        "Between 1990 and 2004 it grew, under version 2.0 of the licence.": None,
    }
    annotated_df = with_personal_data(
        create_docs_df(spark, [make_doc(i, text) for i, text in enumerate(redactions)]),
        model,
    )
    redacted = [
        row.text for row in personal_data.redact_personal_data(annotated_df).collect()
    ]
    assert redacted == [expected or text for text, expected in redactions.items()]


def test_saved_model_round_trips_and_rejects_feature_mismatch(
    spark, model, tmp_path, monkeypatch
):
    path = str(tmp_path / "model.json")
    model.save(spark, path)
    assert SpanModel.load(spark, path) == model
    monkeypatch.setattr(personal_data, "_INPUTS", model.trees.features[::-1])
    with pytest.raises(ValueError, match="other features"):
        SpanModel.load(spark, path)


def test_isotonic_threshold_is_where_pooled_rate_reaches_target_probability():
    rates = {3.0: 1.0, 2.0: 0.4, 1.0: 0.9, 0.0: 0.3, -1.0: 0.0}

    def compute_threshold(probability):
        return isotonic_threshold(
            {margin: rate - probability for margin, rate in rates.items()}
        )

    assert (
        2 < compute_threshold(0.8) <= 3
        and 0 < compute_threshold(0.5) <= 1
        and -1 < compute_threshold(0.2) <= 0
    )
    assert isotonic_threshold({1.0: -0.5}) is None


def test_empty_corpus_yields_synthetic_examples_and_no_spans(spark, model):
    assert (
        generate_synthetic_examples(create_docs_df(spark, []), 50)
        .filter("length(text) > 3")
        .count()
        == 50
    )
    assert with_personal_data(create_docs_df(spark, []), model).collect() == []
