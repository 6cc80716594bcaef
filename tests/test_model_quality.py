"""Holdout quality tests for the models at default settings, on datasets large enough for reliable metrics."""

import numpy as np
import pytest
from cartcast.plans import sequence_models
from tests.brute_force import roc_auc
from tests.compare import to_sorted_pandas

pytestmark = pytest.mark.slow


@pytest.mark.parametrize(
    ("job", "variants", "least"),
    [
        (sequence_models.category_sequence_model, None, 0.85),
        (sequence_models.product_sequence_model, None, 0.85),
        (sequence_models.sequence_boosting, None, 0.85),
        (sequence_models.step_sequence_model, "variant", 0.8),
    ],
)
def test_held_out_roc_auc(spark, large_dir, record_property, job, variants, least):
    scored = job(spark, large_dir).toPandas()
    for name, rows in scored.groupby(variants) if variants else [("model", scored)]:
        auc = roc_auc(rows.label, rows.probability)
        record_property(name, auc)
        assert auc >= least


def test_early_stopping_stops_fifty_rounds_after_best_auc(
    spark, large_dir, record_property
):
    history = to_sorted_pandas(
        sequence_models.early_stopped_boosting(spark, large_dir), "round_no"
    ).validation_auc
    record_property("best", (history.idxmax(), history.max()))
    assert len(history) == min(history.idxmax() + 50, 500)
    assert history.max() >= 0.85


def test_calibration_matches_purchase_rate_and_retains_high_auc(spark, large_dir):
    scored = sequence_models.calibrated_sequence_model(spark, large_dir).toPandas()
    assert scored.calibrated_probability.mean() == pytest.approx(
        scored.label.mean(), abs=0.015
    )
    assert roc_auc(scored.label, scored.calibrated_probability) >= 0.85
