"""Tests for Shapley values against a brute-force reference, and permutation importance against expected values."""

import random
from dataclasses import replace

import numpy as np
import pytest

from cartcast.kernels import trees
from cartcast.operators.features import BASE_FEATURES
from cartcast.plans import evaluation_sql, explanation, scoring_sql
from cartcast.runtime import create_small_dataframe
from tests import brute_force
from tests.compare import to_sorted_pandas, read_report, run_sql
from tests.samples import generate_tree_ensemble


def test_wide_model_yields_one_shapley_value_per_feature_group(spark):
    rng = random.Random(6)
    split_features = ["a", "b", "c", "d"]
    unused_features = [f"slot_{slot}" for slot in range(50)]
    model = replace(
        generate_tree_ensemble(2, split_features),
        features=(*unused_features, *split_features),
    )
    rows = [
        {name: float(rng.randint(0, 4)) for name in split_features} for _ in range(6)
    ]
    schema = "id int, " + ", ".join(
        f"{name} double" for name in (*split_features, *unused_features)
    )
    features_df = create_small_dataframe(
        spark,
        [
            (i, *row.values(), *[1.0] * len(unused_features))
            for i, row in enumerate(rows)
        ],
        schema,
    )
    reference_model = replace(model, features=tuple(split_features))
    a, b, c, d = np.array(
        [
            [brute_force.shapley_value(reference_model, row, name) for row in rows]
            for name in split_features
        ]
    )

    def compute_attributions(*groups):
        return np.stack(
            to_sorted_pandas(
                model.with_shapley_values(features_df, *groups), "id"
            ).attributions
        ).T

    grouped_attributions = compute_attributions(
        [["d", "a", *unused_features[:20]], unused_features[20:], ["b", "c"]]
    )
    assert grouped_attributions == pytest.approx(np.array([d + a, 0 * a, b + c]))
    assert compute_attributions() == pytest.approx(
        np.array([*[0 * a] * len(unused_features), a, b, c, d])
    )


def test_shapley_values_are_exact_for_path_with_thirty_features():
    tree = 1.0
    for feature in range(30):
        tree = trees.Split(feature, 0.5, True, 0.1, 0.0, tree)
    columns = np.column_stack(
        [np.ones(30), np.random.default_rng(0).random((30, 50)) > 0.05]
    )
    values = trees.shapley_values([tree], columns)
    assert values[:, 0] == pytest.approx([(1 - 0.9**30) / 30] * 30)
    assert values.sum(axis=0) + 0.9**30 == pytest.approx(
        columns.all(axis=0).astype(float)
    )


def test_tree_attributions_sum_to_margin_per_user(spark, small_dir, tmp_path):
    attributions = to_sorted_pandas(
        explanation.tree_attributions(spark, small_dir, output_dir=str(tmp_path)),
        ["user_id", "feature"],
    )
    by_feature = attributions.attribution.unstack()
    assert set(by_feature.columns) == set(BASE_FEATURES)
    margins = (
        by_feature.sum(axis=1).to_numpy() + attributions.base_value.unique().item()
    )
    scores = to_sorted_pandas(run_sql(scoring_sql.USER_SCORES, small_dir), "user_id")
    assert brute_force.sigmoid(margins) == pytest.approx(scores.probability.to_numpy())
    means = {
        row["feature"]: row["mean_abs_attribution"]
        for row in read_report(tmp_path / "mean_attributions")
    }
    assert means == pytest.approx(by_feature.abs().mean().to_dict())


def test_permutation_importance_baseline_matches_saved_model_roc_auc(
    spark, awkward_dir
):
    metrics = to_sorted_pandas(
        run_sql(evaluation_sql.SAVED_MODEL_METRICS, awkward_dir), ["kind", "model_id"]
    )
    importances = explanation.permutation_importance(spark, awkward_dir).collect()
    assert [row.base_auc for row in importances] == pytest.approx(
        [metrics.roc_auc["linear", 1]] * 3
    )


def test_permutation_importance_is_null_without_buyers(spark, no_buyers_dir):
    assert [
        row[1:]
        for row in explanation.permutation_importance(spark, no_buyers_dir).collect()
    ] == [(None,) * 4] * 3
