"""Tests for user-level training jobs: parity with exact NumPy fits, saved artifacts and reports."""

import json
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from cartcast.models.base import predict
from cartcast.models.registry import tree_registry
from cartcast.operators.features import BASE_FEATURES
from cartcast.plans import evaluation
from cartcast.plans.users import training_set_base
from cartcast.settings import Windows
from tests import brute_force


def test_backtest_matches_scoring_each_cutoff_independently(
    spark, medium_dir, tmp_path
):
    cutoffs = [datetime(2019, 9, 1), datetime(2019, 10, 3), datetime(2019, 10, 6)]
    report = sorted(
        evaluation.backtest_daily_scoring(
            spark, medium_dir, cuts=cutoffs, output_dir=str(tmp_path)
        ).collect()
    )
    saved_model = tree_registry(spark, medium_dir).load()
    assert report[0] == (cutoffs[0], saved_model.model_id, 0, 0, 0, 0, 0, None, None)
    for cutoff, row in zip(cutoffs[1:], report[1:], strict=True):
        users = training_set_base(
            spark,
            medium_dir,
            windows=Windows(cutoff, cutoff.replace(day=cutoff.day + 2)),
        )
        users = predict(saved_model.model, users).toPandas()
        true_positives = (users.label & users.prediction).sum()
        margins = users.margin.round(9)
        counts = (len(users), users.label.sum(), users.prediction.sum())
        auc_metrics = (
            brute_force.roc_auc(users.label, margins),
            brute_force.average_precision(users.label, margins),
        )
        assert row[2:] == pytest.approx(
            (
                *counts,
                true_positives / counts[2],
                true_positives / counts[1],
                *auc_metrics,
            )
        )
    assert spark.read.parquet(f"{tmp_path}/predictions").count() == sum(
        row.n_users for row in report
    )
