"""Tests for distributed ranking, sampling cutoffs and quantiles, checked against in-memory sorts in Python."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartcast.operators import metrics, quantiles, ranking
from cartcast.operators.encoding import Encoder, Indicators
from cartcast.operators.scaling import fit_robust_scaler
from cartcast.runtime import (
    SHUFFLE_PARTITIONS_SETTING,
    TASK_ROWS_SETTING,
    session_settings,
    create_small_dataframe,
)
from tests import brute_force

hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
values = st.lists(
    st.none() | st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6),
    min_size=5,
    max_size=40,
)


def test_running_totals_span_blocks_and_preserve_null_group(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(ranking, "BLOCK_BITS", 3)
    rows = [(None if i % 5 == 0 else "hot", i, i % 7) for i in range(400)]
    df = create_small_dataframe(spark, rows, "name string, i int, amount int")
    totals = ranking.running_totals(
        df, [F.desc("i")], {"so_far": "amount"}, ["name"]
    ).collect()
    for name in (None, "hot"):
        group = sorted(
            (row for row in totals if row.name == name), key=lambda row: -row.i
        )
        expected = list(
            accumulate(amount for key, _, amount in reversed(rows) if key == name)
        )
        assert [(row.so_far, row.so_far_total) for row in group] == [
            (total, expected[-1]) for total in expected
        ]


def test_sample_predicates_select_exact_sizes_in_hash_order(spark):
    df = spark.range(-100, 40_000).selectExpr("id", "int(id % 3 = 0) AS label")
    sizes = [0, 1, *range(5000, 5012), 13_000, 50_000]
    predicates = ranking.build_sample_predicates(
        df, "id", [lambda _, size=size: size for size in sizes], "label"
    )
    flagged = df.selectExpr("*", f"array({', '.join(predicates)}) AS taken").collect()
    for label in (0, 1):
        sorted_ids = brute_force.sort_by_seeded_hash(
            row.id for row in flagged if row.label == label
        )
        for i, size in enumerate(sizes):
            assert {
                row.id for row in flagged if row.label == label and row.taken[i]
            } == set(sorted_ids[:size])


def test_sample_predicate_keeps_duplicate_ids_together(spark):
    df = spark.range(10).selectExpr("7 AS id")
    (is_sampled,) = ranking.build_sample_predicates(df, "id", [lambda n: n // 2])
    assert df.filter(is_sampled).count() == 10


@hypothesis_settings
@given(values.filter(lambda xs: any(x is not None for x in xs)))
def test_quartiles_and_robust_scaling_match_numpy(spark, many_partitions, xs):
    df = create_small_dataframe(spark, [(0, x) for x in xs], "g int, x double")
    non_null = [x for x in xs if x is not None]
    actual = quantiles.exact_quantiles(df, "x", quantiles.QUARTILES, ["g"]).first()[1:]
    assert actual == pytest.approx(np.quantile(non_null, [0.25, 0.5, 0.75]), abs=1e-6)
    lower, upper = np.quantile(
        [np.median(non_null) if x is None else x for x in xs], [0.25, 0.75]
    )
    (scaling,) = fit_robust_scaler(df, ["x"]).scalings
    assert (scaling.center, scaling.spread) == pytest.approx(
        (np.median(non_null), upper - lower or 1), abs=1e-6
    )


@pytest.mark.parametrize("n_waves", [1, 2])
def test_encoder_sort_partition_count_scales_with_cardinality(
    spark, many_partitions, monkeypatch, n_waves
):
    cores = spark.sparkContext.defaultParallelism
    n_values = 100 * cores * n_waves
    input_df = spark.range(n_values).selectExpr("id AS kind", "double(id) AS x")
    sorted_dfs, materialise = [], ranking.materialise
    monkeypatch.setattr(
        ranking,
        "materialise",
        lambda df: sorted_dfs.append(result := materialise(df)) or result,
    )
    with session_settings(
        spark, {SHUFFLE_PARTITIONS_SETTING: str(5 * cores), TASK_ROWS_SETTING: "100"}
    ):
        encoder = Encoder.fit(input_df, ["kind"], ["x"])
    assert [df.rdd.getNumPartitions() for df in sorted_dfs] == [cores * n_waves] * 2
    assert sorted(encoder.indicators.table.select("kind", "slot").collect()) == [
        (i, i) for i in range(n_values)
    ]
    (scaling,) = encoder.scaler.scalings
    assert scaling.center == scaling.spread == (n_values - 1) / 2


def test_ranking_metrics_match_known_values(spark):
    scores = create_small_dataframe(
        spark, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double"
    )
    assert metrics.ranking_metrics(scores).first() == pytest.approx(
        (4, 2, 0.5, 0.75, 5 / 6, 19 / 24)
    )
    assert metrics.tuned_threshold(scores) == 0.35


def test_drop_if_binary_encodes_binary_column_with_one_indicator(spark):
    df = create_small_dataframe(
        spark, [("no", 1), ("yes", 2), ("yes", 3), (None, 3)], "answer string, size int"
    )
    indexed_df = Indicators.fit(df, df.columns, drop_if_binary=True).transform(df)
    actual = {
        (row.answer, row.answer_slot, row.size_slot) for row in indexed_df.collect()
    }
    assert actual == {("no", None, 1), ("yes", 0, 2), ("yes", 0, 3), (None, None, 3)}
