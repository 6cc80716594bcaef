"""Tests for model training, persistence and calibration on synthetic data, checked against NumPy and known signals."""

import inspect
import math
import random
import shutil
import threading
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.linalg import Vectors

from cartcast.models import boosting
from cartcast.models.boosting import BoostingSettings, fit_boosted_trees
from cartcast.models.logistic import SparseLogistic, fit_logistic
from cartcast.models.registry import ModelNotFoundError, linear_registry, tree_registry
from cartcast.models.sequence import SEQUENCE_BOOSTING, fit_category_trees
from cartcast.operators.encoding import sparse_vector
from cartcast.operators.sequences import CATEGORY_MEASURES
from cartcast.operators.splits import OneClassError
from cartcast.plans import evaluation, scoring
from cartcast.runtime import map_concurrently, session_settings, create_small_dataframe
from cartcast.sources.schema import MissingColumnsError
from cartcast.sources.tables import read_holdout_scores
from tests import brute_force
from tests.compare import to_sorted_pandas, assert_same_rows
from tests.samples import LINEAR_MODEL, generate_tree_ensemble

FEATURES = ("x", "y", "noise")
SMALL_ENSEMBLE_SETTINGS = BoostingSettings(
    n_trees=4, max_depth=3, row_fraction=0.8, feature_fraction=0.8
)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic examples whose label is usually positive when `x` is high or `y` is missing."""
    rng, rows = random.Random(3), []
    for row_id in range(1500):
        x = rng.random()
        y = rng.choice([None, math.nan, *[rng.gauss(0, 1)] * 18])
        is_positive = rng.random() < (
            0.85 if x > 0.85 or y is None or math.isnan(y) else 0.02
        )
        rows.append((row_id, row_id % 3, int(is_positive), x, y, rng.random()))
    return create_small_dataframe(
        spark, rows, "id bigint, fold int, label int, x double, y double, noise double"
    )


def test_boosting_learns_signal_and_scores_match_after_reload(spark, planted, tmp_path):
    model = fit_boosted_trees(
        planted.where("fold != 0"), "id", FEATURES, SMALL_ENSEMBLE_SETTINGS
    )
    scored = model.with_margin(planted.where("fold = 0"))
    held_out = to_sorted_pandas(scored, "id")
    assert brute_force.roc_auc(held_out.label, held_out.margin) > 0.9
    registry = tree_registry(spark, str(tmp_path))
    registry.save(model.to_ensemble(spark))
    assert registry.load().model.features == FEATURES
    assert_same_rows(
        registry.load().model.with_margin(planted.where("fold = 0")), scored
    )


def test_first_trees_are_independent_of_tree_count_and_row_order(spark, planted):
    small_model = fit_boosted_trees(
        planted, "id", FEATURES, replace(SMALL_ENSEMBLE_SETTINGS, n_trees=2)
    )
    large_model = fit_boosted_trees(
        planted.repartition(5), "id", FEATURES, SMALL_ENSEMBLE_SETTINGS
    ).to_ensemble(spark)
    assert_same_rows(
        large_model.first_trees(2).with_margin(planted),
        small_model.with_margin(planted),
    )


def test_early_stopping_selects_best_iteration_and_reports_correct_auc(planted):
    validation_df = planted.where("fold = 0")
    settings = replace(SMALL_ENSEMBLE_SETTINGS, n_trees=15, learning_rate=0.5)
    result = boosting.fit_with_early_stopping(
        planted.where("fold != 0"), validation_df, "id", FEATURES, settings, 3
    )
    assert result.n_trees == 1 + np.argmax(result.history)
    assert len(result.history) == min(result.n_trees + 3, 15)
    scored = to_sorted_pandas(result.model.with_margin(validation_df), "id")
    assert brute_force.roc_auc(scored.label, scored.margin) == pytest.approx(
        max(result.history)
    )


def test_early_stopping_fits_once_and_is_independent_of_evaluation_batch_size(
    planted, monkeypatch
):
    settings = replace(SMALL_ENSEMBLE_SETTINGS, n_trees=8)
    fit_args = (
        planted.where("fold != 0"),
        planted.where("fold = 0"),
        "id",
        FEATURES,
        settings,
        2,
    )
    expected = boosting.fit_with_early_stopping(*fit_args)
    fit_calls = []
    original_fit = boosting.TrainingSet.fit
    monkeypatch.setattr(
        boosting.TrainingSet,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    monkeypatch.setattr(boosting, "_LENGTHS_AT_ONCE", 3)
    assert (
        boosting.fit_with_early_stopping(*fit_args) == expected and len(fit_calls) == 1
    )


@pytest.mark.parametrize("depth", [0, 4])
def test_scoring_wide_vectors_expands_only_split_features(spark, depth):
    rng = random.Random(5)
    names = tuple(f"slot_{slot}" for slot in range(3000))
    indices = [0, 7, 1500, 2999]
    model = replace(
        generate_tree_ensemble(2, [names[index] for index in indices[1:]], depth=depth),
        features=names,
    )
    rows = []
    for row_id in range(40):
        entries = {
            index: rng.uniform(-1, 4) for index in rng.sample(indices, row_id % 5)
        }
        sparse = Vectors.sparse(len(names), entries)
        vector = sparse if row_id % 3 else Vectors.dense(sparse.toArray())
        rows.append((row_id, vector, *sparse.toArray()[indices].tolist()))
    df = spark.createDataFrame(
        rows, ["id", "inputs", *(names[index] for index in indices)]
    ).coalesce(1)
    column_model = replace(model, features=tuple(df.columns[2:]))

    def collect_scores(ensemble, examples):
        scored = ensemble.with_staged_margins(ensemble.with_margin(examples), [1, 3])
        return sorted(scored.select("id", "margin", "margins").collect())

    assert collect_scores(model, df.select("id", "inputs")) == collect_scores(
        column_model, df.drop("inputs")
    )
    n_expanded = model._apply(
        df, lambda columns: pa.array([len(columns)] * columns.shape[1]), "long"
    )
    assert df.select(n_expanded).first()[0] == (3 if depth else 0)


def test_trees_respect_max_depth_and_max_leaves(spark, planted):
    training = boosting.TrainingSet.of(planted, "id", FEATURES)

    def get_leaf_depths(max_depth, max_leaves):
        settings = BoostingSettings(
            n_trees=1, max_depth=max_depth, max_leaves=max_leaves, min_leaf_rows=2
        )
        nodes, depths = training.fit(settings).to_ensemble(spark).nodes, {0: 0}
        for node in nodes:
            depths |= dict.fromkeys(
                (node.left_no, node.right_no), depths[node.node_no] + 1
            )
        return [depths[node.node_no] for node in nodes if node.feature is None]

    assert max(get_leaf_depths(5, 140)) == 5 and 7 < max(get_leaf_depths(15, 140)) <= 15
    assert 3 < len(get_leaf_depths(boosting.UNLIMITED, 12)) <= 12


def test_wide_training_set_is_partitioned_to_limit_values_per_task(spark):
    names = [f"slot_{slot}" for slot in range(20_000)]
    examples = spark.range(6000).selectExpr(
        "id", "int(id % 2) AS label", "array(1D) AS measures"
    )
    examples = examples.withColumn(
        "inputs", sparse_vector(len(names), "array(int(id))", "array(1D)")
    )
    training_df = boosting.TrainingSet.of(examples, "id", names).rows
    sizes = (
        training_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .toPandas()["count"]
    )
    assert sizes.sum() == 6000 and sizes.max() * len(names) < 36_000_000


@pytest.mark.parametrize(("room_for", "most_at_once"), [(0.5, 1), (2.5, 2), (4.5, 4)])
def test_concurrent_fits_are_limited_by_cache_capacity(
    spark, planted, monkeypatch, room_for, most_at_once
):
    training = boosting.TrainingSet.of(planted, "id", FEATURES)
    active_fits = []
    concurrency_levels = []
    barrier = threading.Barrier(4, timeout=3)

    def wait_and_fail(estimator, _):
        active_fits.append(estimator)
        concurrency_levels.append(len(active_fits))
        with suppress(threading.BrokenBarrierError):
            barrier.wait()
        active_fits.remove(estimator)
        raise InterruptedError

    def fit(settings):
        with pytest.raises(InterruptedError):
            training.fit(settings)

    monkeypatch.setattr(GBTClassifier, "fit", wait_and_fail)
    bytes_per_core = int(
        room_for
        * training.counts.total
        * len(FEATURES)
        * 8
        / spark.sparkContext.defaultParallelism
    )
    with session_settings(
        spark, {"spark.cartcast.fitCacheBytesPerCore": str(bytes_per_core)}
    ):
        map_concurrently(spark, fit, [SMALL_ENSEMBLE_SETTINGS] * 4)
    assert (len(concurrency_levels), max(concurrency_levels)) == (4, most_at_once)


def test_rare_indicator_with_twenty_rows_gets_own_leaf(spark):
    visits = spark.range(60_000).selectExpr(
        "id AS sequence_id",
        "int(id < 20) AS label",
        "1L AS category_id",
        "CASE WHEN id < 20 THEN 'cart' WHEN id < 39 THEN 'view' ELSE 'one_view' END AS seq",
        *[f"1D AS {name}" for name in CATEGORY_MEASURES],
    )
    model = fit_category_trees(visits, replace(SEQUENCE_BOOSTING, n_trees=1))
    assert model.stages[1].slots == [0, 1, 2]
    assert sorted(
        node.n_rows for node in model.classifier.to_ensemble(spark).nodes
    ) == [20, 59_980, 60_000]


@pytest.mark.parametrize(
    ("history", "best"),
    [([1], 1), ([1, 2, 2, 2], 2), ([1, 0, 3], 3), ([1, 0, 0, 9], 1), ([1, 2, 3, 4], 4)],
)
def test_best_iteration_stops_after_two_rounds_without_improvement(history, best):
    assert boosting.best_iteration(history, patience=2) == best


def test_logistic_fit_partition_count_scales_with_row_count(spark, monkeypatch):
    encoded = spark.range(40_000).selectExpr(
        "int(id % 7 < id % 3) AS label",
        "array(id / 4e4) AS measures",
        "array(int(id % 3)) AS slots",
        "array(1D) AS weights",
    )
    task_counts, fit = [], LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda self, df: task_counts.append(df.rdd.getNumPartitions()) or fit(self, df),
    )
    single_partition = SparseLogistic.fit(encoded, 4).fitted
    assert task_counts == [1]
    monkeypatch.setattr("cartcast.models.logistic._ROWS_PER_PASS_TASK", 15_000)
    multi_partition = SparseLogistic.fit(encoded, 4).fitted
    assert task_counts == [1, 3]
    assert multi_partition.coefficients.toArray() == pytest.approx(
        single_partition.coefficients.toArray(), abs=1e-6
    )


def test_logistic_fit_scans_input_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    encoded = spark.range(300).selectExpr(
        "int(id < 30) AS label",
        "array(1D) AS measures",
        "array(int(id % 3)) AS slots",
        "array(1D) AS weights",
    )
    model = SparseLogistic.fit(encoded.mapInArrow(count_rows, encoded.schema), 4)
    assert n_read.value == 300
    # No feature predicts the label, so balanced class weights give zero log-odds.
    assert [
        row.margin for row in model.with_margin(encoded).collect()
    ] == pytest.approx([0] * 300, abs=1e-6)


def test_single_class_training_data_raises(planted):
    with pytest.raises(OneClassError, match="0 positive"):
        fit_boosted_trees(
            planted.where("label = 0"), "id", FEATURES, SMALL_ENSEMBLE_SETTINGS
        )
    with pytest.raises(OneClassError, match="0 negative"):
        fit_logistic(planted.where("label = 1"), FEATURES)


def test_registry_retains_all_versions_and_loads_latest_or_requested(spark, tmp_path):
    registry = linear_registry(spark, f"{tmp_path}/not/yet/there")
    with pytest.raises(ModelNotFoundError):
        registry.load()
    models = [replace(LINEAR_MODEL, intercept=float(i)) for i in range(3)]
    for model, day in zip(models, (2, 2, 1), strict=True):
        registry.save(model, at=datetime(2020, 1, day, 3, 4, 5))
    assert registry.load().model == models[1]
    assert registry.load("20200101_030405").model == models[2]
    assert {saved.model for saved in registry.load_all()} == set(models)
    with pytest.raises(ModelNotFoundError, match="19990101_000000"):
        registry.load("19990101_000000")


def test_single_file_registry_appends_versions_and_isolates_feature_sets(
    spark, small_dir, tmp_path
):
    shutil.copyfile(
        f"{small_dir}/tree_models.parquet", tmp_path / "tree_models.parquet"
    )
    base_registry, full_registry = (
        tree_registry(spark, str(tmp_path), name) for name in ("base", "full")
    )
    existing = set(base_registry.load_all())
    base_version = base_registry.save(generate_tree_ensemble(1, ["total_views"]))
    full_version = full_registry.save(generate_tree_ensemble(2, ["price_range"]))
    assert set(base_registry.load_all()) == {*existing, base_version} and list(
        full_registry.load_all()
    ) == [full_version]
    assert (
        full_version.model_id
        > base_version.model_id
        > max(saved.model_id for saved in existing)
    )
    assert (
        scoring.score_users(spark, small_dir, models_dir=str(tmp_path)).first().model_id
        == base_version.model_id
    )


def test_scoring_error_names_missing_feature(spark, awkward_dir, tmp_path):
    tree_registry(spark, str(tmp_path)).save(
        generate_tree_ensemble(1, ["total_views", "shoe_size"])
    )
    with pytest.raises(MissingColumnsError, match="shoe_size"):
        scoring.score_users(spark, awkward_dir, models_dir=str(tmp_path))


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir", "empty_dir"])
def test_sigmoid_calibration_minimises_smoothed_cross_entropy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fits = {
        row.model_name: row
        for row in evaluation.sigmoid_calibration(spark, data_dir).collect()
    }
    for name, rows in (
        read_holdout_scores(spark, data_dir).toPandas().groupby("model_name")
    ):
        if rows.label.nunique() < 2 or rows.score.nunique() < 2:
            continue
        fit = fits.pop(name)
        scores = rows.score.to_numpy()
        n_positive = rows.label.sum()
        targets = np.where(
            rows.label == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(rows) - n_positive + 2),
        )
        z_scores = (scores - scores.mean()) / scores.std()
        intercept, slope = brute_force.logistic(
            z_scores[:, None], targets, np.ones(len(rows)), penalty=0
        )
        margins = intercept + slope * z_scores
        assert fit.slope * scores + fit.intercept == pytest.approx(margins, abs=1e-6)
        assert fit.loss == pytest.approx(
            np.mean(np.logaddexp(0, margins) - targets * margins)
        )
        assert fit.n_rows == len(rows)
    assert not fits
