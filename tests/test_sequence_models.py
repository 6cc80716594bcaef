"""Tests for the sequence resampling and training jobs, using NumPy reference implementations and holdout metrics."""

import json
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from cartcast.models import boosting
from cartcast.models.base import predict
from cartcast.models.calibration import CalibratedModel
from cartcast.models.logistic import SparseLogistic
from cartcast.models.sequence import (
    CATEGORY_CLASSIFIERS,
    SEQUENCE_BOOSTING,
    SequenceModel,
)
from cartcast.operators.sequences import CATEGORY_INDICATORS, CATEGORY_MEASURES
from cartcast.operators.splits import OneClassError
from cartcast.plans import (
    explanation,
    preparation_sql,
    resampling,
    scoring,
    scoring_sql,
    sequence_models,
)
from cartcast.plans.common import TEST_FILTER, split_sequences, split_short_sequences
from cartcast.runtime import materialise
from tests import brute_force
from tests.compare import to_sorted_pandas, assert_same_rows, read_report, run_sql


@pytest.fixture(scope="module")
def examples(medium_dir):
    return to_sorted_pandas(
        run_sql(preparation_sql.SPLIT_SEQUENCES, medium_dir), "sequence_id"
    )


@pytest.fixture(scope="module")
def training(examples):
    rows = examples[examples.split != "test"]
    return rows.assign(
        fold=rows.index.map(brute_force.assign_folds(rows.label.to_dict()))
    )


@pytest.fixture(scope="module")
def held_out(examples):
    return examples[examples.split == "test"]


@pytest.fixture(scope="module")
def logistic_run(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("logistic")
    scored = sequence_models.category_sequence_model(
        spark, medium_dir, output_dir=str(output_dir)
    )
    return to_sorted_pandas(scored, "sequence_id"), f"{output_dir}/model"


@pytest.fixture(scope="module")
def trees_run(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trees")
    settings = replace(SEQUENCE_BOOSTING, n_trees=5)
    scored = sequence_models.sequence_boosting(
        spark, medium_dir, settings=settings, output_dir=str(output_dir)
    )
    return to_sorted_pandas(scored, "sequence_id"), f"{output_dir}/model"


def encode(training, rows):
    return brute_force.encode(training, rows, CATEGORY_INDICATORS, CATEGORY_MEASURES)


def compute_reference_scores(training, rows):
    labels = training.label.to_numpy()
    return brute_force.balanced_logistic_scores(
        encode(training, training), labels, encode(training, rows)
    )


def test_logistic_model_matches_reference_solver(logistic_run, training, held_out):
    scored, _ = logistic_run
    assert scored.probability.to_numpy() == pytest.approx(
        compute_reference_scores(training, held_out), abs=0.01
    )


@pytest.mark.parametrize("run", ["logistic_run", "trees_run"])
def test_model_meets_holdout_auc_and_scores_match_after_reload(
    spark, medium_dir, held_out, request, run
):
    scored, model_dir = request.getfixturevalue(run)
    assert scored.label.equals(held_out.label)
    assert brute_force.roc_auc(scored.label, scored.probability) > 0.85
    rescored = predict(
        SequenceModel.load(spark, model_dir),
        split_sequences(spark, medium_dir).where(TEST_FILTER),
    )
    assert to_sorted_pandas(
        rescored, "sequence_id"
    ).probability.to_numpy() == pytest.approx(scored.probability.to_numpy())


@pytest.mark.parametrize(
    ("run", "job"),
    [
        ("logistic_run", explanation.sequence_linear_attributions),
        ("trees_run", explanation.sequence_tree_attributions),
    ],
)
def test_attributions_sum_to_margin_per_sequence(spark, medium_dir, request, run, job):
    scored, model_dir = request.getfixturevalue(run)
    attributions = to_sorted_pandas(
        job(spark, medium_dir, model_dir=model_dir), ["sequence_id", "feature"]
    )
    by_feature = attributions.attribution.unstack()
    assert set(by_feature.columns) == {*CATEGORY_INDICATORS, *CATEGORY_MEASURES}
    margins = (
        by_feature.sum(axis=1).to_numpy() + attributions.base_value.unique().item()
    )
    assert brute_force.sigmoid(margins) == pytest.approx(scored.probability.to_numpy())


def test_permutation_importance_matches_numpy(
    spark, medium_dir, logistic_run, training, held_out
):
    scored, model_dir = logistic_run
    importances = explanation.sequence_permutation_importance(
        spark, medium_dir, model_dir=model_dir, repeats=20
    )
    seq_importance = to_sorted_pandas(importances, "feature").loc["seq"]
    assert seq_importance.base_auc == pytest.approx(
        brute_force.roc_auc(scored.label, scored.probability)
    )
    permuted = held_out.loc[held_out.index.repeat(20)]
    permuted = permuted.assign(seq=np.random.default_rng(0).permutation(permuted.seq))
    expected = seq_importance.base_auc - brute_force.roc_auc(
        permuted.label, compute_reference_scores(training, permuted)
    )
    assert seq_importance.mean_drop == pytest.approx(expected, abs=0.04)


def test_cross_validation_metrics_match_reference_solver(spark, medium_dir, training):
    actual = to_sorted_pandas(
        sequence_models.cross_validate_sequences(spark, medium_dir), ["fold", "metric"]
    )
    for fold, rows in training.groupby("fold"):
        scores = compute_reference_scores(training[training.fold != fold], rows)
        predicted = scores >= 0.5
        n_positive = rows.label.sum()
        true_positives = rows.label[predicted].sum()
        expected = {
            "precision": true_positives / predicted.sum(),
            "recall": true_positives / n_positive,
            "f1": 2 * true_positives / (predicted.sum() + n_positive),
            "accuracy": (predicted == rows.label).mean(),
            "average_precision": brute_force.average_precision(rows.label, scores),
        }
        assert actual.loc[fold].value.to_dict() == pytest.approx(expected, abs=0.01)
        assert (set(actual.loc[fold].n_rows), set(actual.loc[fold].n_positive)) == (
            {len(rows)},
            {n_positive},
        )
    by_metric = actual.value.groupby("metric")
    assert actual.mean_value.to_numpy() == pytest.approx(
        by_metric.transform("mean").to_numpy()
    )
    assert actual.std_value.to_numpy() == pytest.approx(
        by_metric.transform("std", ddof=0).to_numpy()
    )


def test_calibrated_probabilities_match_purchase_rate(spark, medium_dir, tmp_path):
    result = sequence_models.calibrated_sequence_model(
        spark, medium_dir, output_dir=str(tmp_path)
    )
    scored = to_sorted_pandas(result, "sequence_id")
    brier_scores = (
        scored[["raw_probability", "calibrated_probability"]].sub(scored.label, axis=0)
        ** 2
    ).mean()
    assert scored.calibrated_probability.mean() == pytest.approx(
        scored.label.mean(), abs=0.015
    )
    assert brier_scores.calibrated_probability < brier_scores.raw_probability
    assert {row["stage"] for row in read_report(tmp_path / "calibration_curves")} == {
        "before",
        "after",
    }
    model = CalibratedModel.load(spark, f"{tmp_path}/model")
    test_df = split_sequences(spark, medium_dir).where(TEST_FILTER)
    rescored = to_sorted_pandas(model.with_probability(test_df), "sequence_id")
    assert rescored.probability.to_numpy() == pytest.approx(
        scored.calibrated_probability.to_numpy()
    )


def test_boosting_is_calibrated_on_out_of_fold_scores(
    spark, medium_dir, training, held_out, tmp_path
):
    options = {
        "settings": replace(SEQUENCE_BOOSTING, n_trees=2),
        "output_dir": str(tmp_path),
    }
    scored = to_sorted_pandas(
        sequence_models.calibrated_sequence_boosting(spark, medium_dir, **options),
        "sequence_id",
    )
    test_rows = scored[scored.fold.isna()]
    assert (
        scored.fold.dropna().to_dict() == training.fold.to_dict()
        and test_rows.label.equals(held_out.label)
    )
    assert test_rows.calibrated_probability.mean() == pytest.approx(
        test_rows.label.mean(), abs=0.015
    )
    reported = {
        row["fold"]: row["average_precision"] for row in read_report(tmp_path / "folds")
    }
    for fold, rows in scored.groupby("fold"):
        raw_scores = rows[["raw_probability"]].to_numpy()
        n_positive = rows.label.sum()
        targets = np.where(
            rows.label == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(rows) - n_positive + 2),
        )
        intercept, slope = brute_force.logistic(
            raw_scores, targets, np.ones(len(rows)), penalty=0
        )
        expected = brute_force.sigmoid(intercept + slope * raw_scores[:, 0])
        assert rows.calibrated_probability.to_numpy() == pytest.approx(
            expected, abs=1e-5
        )
        assert reported[fold] == pytest.approx(
            brute_force.average_precision(rows.label, raw_scores[:, 0])
        )


def test_tree_cross_validation_excludes_validation_fold_from_training(
    spark, medium_dir, training, monkeypatch
):
    fit = partial(
        CATEGORY_CLASSIFIERS["trees"], settings=replace(SEQUENCE_BOOSTING, n_trees=1)
    )
    monkeypatch.setitem(CATEGORY_CLASSIFIERS, "trees", fit)
    actual = sequence_models.cross_validate_sequences(
        spark, medium_dir, classifier="trees"
    )
    visits = spark.createDataFrame(training.reset_index())
    scored = (
        fit(visits.where("fold != 3")).with_margin(visits.where("fold = 3")).toPandas()
    )
    expected = brute_force.average_precision(scored.label, scored.margin)
    assert to_sorted_pandas(actual, ["fold", "metric"]).value[
        3, "average_precision"
    ] == pytest.approx(expected)


def test_model_fitted_on_capped_sample_scores_full_test_set(
    spark, medium_dir, held_out, logistic_run, tmp_path
):
    result = sequence_models.category_sequence_model(
        spark, medium_dir, max_fitted_rows=1000, output_dir=str(tmp_path)
    )
    scored = to_sorted_pandas(result, "sequence_id")
    assert (
        scored.label.equals(held_out.label)
        and brute_force.roc_auc(scored.label, scored.probability) > 0.8
    )
    model_dirs = (tmp_path / "model", logistic_run[1])
    n_sample_slots, n_full_slots = (
        spark.read.parquet(f"{path}/stage-0/slots").count() for path in model_dirs
    )
    assert n_sample_slots < 0.7 * n_full_slots


def test_prefix_model_matches_reference_solver_and_scores_open_visits(
    spark, medium_dir, examples, tmp_path
):
    result = sequence_models.prefix_sequence_model(
        spark, medium_dir, output_dir=str(tmp_path)
    )
    scored = to_sorted_pandas(result, "sequence_id").assign(
        category_id=examples.category_id
    )
    assert scored[["split", "label", "seq"]].equals(examples[["split", "label", "seq"]])
    assert (scored.nb_product == examples.nb_product - 1).all()
    expected = compute_reference_scores(scored[scored.split != "test"], scored)
    assert scored.probability.to_numpy() == pytest.approx(expected, abs=0.01)
    open_visits = scoring.score_open_sequences(
        spark, medium_dir, models_dir=str(tmp_path)
    ).toPandas()
    assert len(open_visits) == len(examples) and set(open_visits.model_id) == {1}


def test_open_visit_scores_match_sql(spark, medium_dir):
    expected = run_sql(scoring_sql.OPEN_SEQUENCE_SCORES, medium_dir)
    assert_same_rows(scoring.score_open_sequences(spark, medium_dir), expected)


def test_product_model_trains_on_undersampled_visits(spark, medium_dir, tmp_path):
    scored = sequence_models.product_sequence_model(
        spark, medium_dir, output_dir=str(tmp_path)
    ).toPandas()
    counts = json.loads((tmp_path / "undersampled_counts.json").read_text())
    assert counts["negatives"] == 2 * counts["positives"]
    assert brute_force.roc_auc(scored.label, scored.probability) > 0.85


def test_product_folds_are_evaluated_at_original_class_balance(spark, medium_dir):
    actual = to_sorted_pandas(
        sequence_models.cross_validate_product_sequences(spark, medium_dir),
        ["metric", "fold"],
    )
    folds = actual.loc["average_precision"]
    assert (folds.n_positive / folds.n_rows).max() < 0.1 < folds.value.min()


def test_step_models_tune_threshold_on_validation_and_scores_match_after_reload(
    spark, medium_dir, tmp_path
):
    settings = replace(sequence_models.STEP_BOOSTING, n_trees=3)
    result = sequence_models.step_sequence_model(
        spark, medium_dir, settings=settings, output_dir=str(tmp_path)
    )
    scored = to_sorted_pandas(result, ["variant", "split", "sequence_id"])
    test_df = split_short_sequences(spark, medium_dir).where(TEST_FILTER)
    assert (scored.prediction == (scored.probability >= scored.threshold)).all()
    for variant in ("events", "events_and_times"):
        validation = scored.loc[variant, "validation"]
        test = scored.loc[variant, "test"]
        assert set(test.threshold) == {
            brute_force.best_f1_threshold(validation.label, validation.probability)
        }
        assert brute_force.roc_auc(test.label, test.probability) > 0.8
        rescored = to_sorted_pandas(
            predict(SequenceModel.load(spark, f"{tmp_path}/models/{variant}"), test_df),
            "sequence_id",
        )
        assert rescored.probability.to_numpy() == pytest.approx(
            test.probability.to_numpy()
        )


def test_early_stopping_flags_and_uses_best_iteration(
    spark, medium_dir, held_out, tmp_path
):
    settings = replace(boosting.EARLY_STOPPING, n_trees=8)
    history = sequence_models.early_stopped_boosting(
        spark, medium_dir, settings=settings, patience=2, output_dir=str(tmp_path)
    )
    history = to_sorted_pandas(history, "round_no")
    best_round = history.validation_auc.idxmax()
    assert history.is_best.to_dict() == {
        n: int(n == best_round) for n in range(1, min(best_round + 2, 8) + 1)
    }
    assert (
        max(
            node.tree_no
            for node in SequenceModel.load(spark, f"{tmp_path}/model").classifier.nodes
        )
        == best_round - 1
    )
    assert spark.read.parquet(f"{tmp_path}/predictions").count() == len(held_out)


def test_early_stopping_uses_full_validation_set_when_training_rows_are_capped(
    spark, medium_dir, examples, tmp_path
):
    options = {
        "settings": SINGLE_TREE_SETTINGS,
        "max_fitted_rows": 600,
        "output_dir": str(tmp_path),
    }
    (round_metrics,) = sequence_models.early_stopped_boosting(
        spark, medium_dir, **options
    ).collect()
    model = SequenceModel.load(spark, f"{tmp_path}/model")
    validation_df = spark.createDataFrame(
        examples[examples.split == "validation"].reset_index()
    )
    scored = model.with_margin(validation_df).toPandas()
    assert round_metrics.validation_auc == pytest.approx(
        brute_force.roc_auc(scored.label, scored.margin)
    )
    # Per-class sample sizes are rounded up, so the total can exceed the cap by one row.
    assert model.classifier.nodes[0].n_rows in (600, 601)


def test_learning_curve_final_recall_matches_reference_solver(
    spark, medium_dir, training
):
    (point,) = sequence_models.sequence_learning_curve(
        spark, medium_dir, n_sizes=1
    ).collect()
    positives = training[training.label == 1].groupby("fold")
    recalls = [
        np.mean(compute_reference_scores(training[training.fold != fold], rows) >= 0.5)
        for fold, rows in positives
    ]
    assert (point.fraction, point.n_folds, point.validation_mean) == pytest.approx(
        (1, 5, np.mean(recalls)), abs=0.01
    )


def test_learning_curve_ignores_default_training_row_cap(
    spark, medium_dir, training, monkeypatch
):
    training_sizes = []

    def count_and_fail(encoded, _):
        training_sizes.append(encoded.count())
        raise OneClassError

    monkeypatch.setitem(
        CATEGORY_CLASSIFIERS,
        "logistic",
        partial(CATEGORY_CLASSIFIERS["logistic"], max_rows=100),
    )
    monkeypatch.setattr(SparseLogistic, "fit", count_and_fail)
    sequence_models.sequence_learning_curve(spark, medium_dir, n_sizes=2)
    full_sizes = [int((training.fold != fold).sum()) for fold in range(5)]
    assert sorted(training_sizes) == sorted(
        [*full_sizes, *(n // 10 for n in full_sizes)]
    )


SINGLE_TREE_SETTINGS = replace(
    sequence_models.SAMPLER_BOOSTING, n_trees=1, row_fraction=1.0, feature_fraction=1.0
)


def test_samplers_are_compared_on_every_fold(spark, medium_dir):
    result = sequence_models.compare_samplers(
        spark, medium_dir, samplers=["none", "smote"], settings=SINGLE_TREE_SETTINGS
    )
    comparison = to_sorted_pandas(result, "sampler")
    assert comparison.n_folds.to_dict() == {"none": 5, "smote": 5}
    assert comparison.roc_auc_mean.min() > 0.8 and comparison.ap_mean.is_unique


@pytest.fixture(scope="module")
def five_nearest(training):
    return brute_force.find_nearest_neighbours(
        training.index, encode(training, training), 5
    )


def test_edited_nearest_neighbours_match_brute_force(spark, medium_dir, five_nearest):
    actual = resampling.edited_neighbours(spark, medium_dir).collect()
    assert {row.sequence_id: row.neighbour_ids for row in actual} == {
        seq_id: [other_id for _, other_id in neighbours[:3]]
        for seq_id, neighbours in five_nearest.items()
    }


def test_tomek_links_are_mutual_nearest_neighbours_of_different_labels(
    spark, medium_dir, training, five_nearest
):
    nearest = {seq_id: neighbours[0][1] for seq_id, neighbours in five_nearest.items()}
    labels = training.label
    linked = {
        seq_id
        for seq_id, other_id in nearest.items()
        if nearest[other_id] == seq_id and labels[seq_id] != labels[other_id]
    }
    assert linked and sorted(resampling.tomek_links(spark, medium_dir).collect()) == [
        (
            seq_id,
            label,
            nearest[seq_id],
            seq_id in linked,
            label == 1 or seq_id not in linked,
        )
        for seq_id, label in labels.items()
    ]


def test_undersampling_keeps_all_positives_and_twice_as_many_negatives(
    spark, medium_dir, training
):
    flagged = to_sorted_pandas(
        resampling.undersample_majority(spark, medium_dir), "sequence_id"
    )
    assert flagged.label.equals(training.label)
    assert flagged.groupby("label").kept.sum().to_dict() == {
        0: 2 * training.label.sum(),
        1: training.label.sum(),
    }
    assert np.flatnonzero(flagged.kept > flagged.label).mean() == pytest.approx(
        len(flagged) / 2, rel=0.15
    )


def test_smote_interpolates_between_positive_nearest_neighbours(
    spark, medium_dir, training
):
    positives = training[training.label == 1]
    nearest = brute_force.find_nearest_neighbours(
        positives.index, encode(training, positives), 5
    )
    scaled = to_sorted_pandas(
        run_sql(preparation_sql.ROBUST_SCALED_SEQUENCES, medium_dir), "sequence_id"
    )
    synthetic = sorted(resampling.smote_examples(spark, medium_dir).collect())
    assert [row.example_no for row in synthetic] == list(
        range(1, (len(training) - len(positives)) // 5 - len(positives) + 1)
    )
    for row in synthetic:
        source, neighbour = scaled.loc[
            [row.source_id, row.neighbour_id], list(CATEGORY_MEASURES)
        ].to_numpy()
        assert (
            row.neighbour_id in [other_id for _, other_id in nearest[row.source_id]]
            and 0 <= row.gap <= 1
        )
        assert [row[name] for name in CATEGORY_MEASURES] == pytest.approx(
            source + row.gap * (neighbour - source)
        )


def test_approximate_nearest_neighbours_have_high_recall(
    spark, medium_dir, five_nearest
):
    actual = resampling.approx_neighbours(spark, medium_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (seq_id, rank) for seq_id in five_nearest for rank in range(1, 6)
    ]
    assert (
        np.mean(
            [
                row.distance <= five_nearest[row.sequence_id][-1][0] + 1e-9
                for row in actual
            ]
        )
        > 0.95
    )


def test_resampled_datasets_are_written_with_features(spark, small_dir, tmp_path):
    copy_counts = resampling.oversample_minority(
        spark, small_dir, output_dir=str(tmp_path)
    ).toPandas()
    resampled = spark.read.parquet(f"{tmp_path}/resampled").toPandas()
    assert (
        resampled.sequence_id.value_counts().to_dict()
        == copy_counts.set_index("sequence_id").n_copies.to_dict()
    )
    assert {*CATEGORY_INDICATORS, *CATEGORY_MEASURES} < set(resampled.columns)
    flagged = resampling.smote_enn(
        spark, small_dir, output_dir=str(tmp_path)
    ).toPandas()
    retained_rows = spark.read.parquet(f"{tmp_path}/kept").toPandas()
    assert flagged.label.mean() == 0.5 and len(retained_rows) == flagged.kept.sum()
    assert retained_rows.weights.map(sum).to_numpy() == pytest.approx(
        len(CATEGORY_INDICATORS)
    )


@pytest.mark.parametrize(
    "job",
    [
        sequence_models.category_sequence_model,
        sequence_models.product_sequence_model,
        sequence_models.sequence_boosting,
        sequence_models.early_stopped_boosting,
        sequence_models.step_sequence_model,
        sequence_models.calibrated_sequence_model,
        sequence_models.calibrated_sequence_boosting,
        sequence_models.prefix_sequence_model,
        explanation.sequence_tree_attributions,
        resampling.smote_examples,
    ],
)
def test_jobs_return_empty_result_without_purchases(spark, no_buyers_dir, job):
    assert job(spark, no_buyers_dir).isEmpty()
