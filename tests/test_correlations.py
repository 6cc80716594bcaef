"""Correlations computed from pooled batch moments match those computed over the full table."""

import numpy as np
import pandas as pd
import pytest

from cartcast.operators.profiling import correlations
from cartcast.runtime import session_settings


def test_pooled_moments_handle_missing_values_constants_and_large_offsets(spark):
    row_index = np.arange(600.0)
    noise = np.random.default_rng(0).normal(size=600)
    input_pdf = pd.DataFrame(
        {
            "rising": row_index + 100 * noise,
            "far_from_zero": 1.5e9 + noise,
            "steps": row_index // 300,
            "early": np.where(row_index < 200, noise**3, np.nan),
            "late": np.where(row_index >= 400, -noise, np.inf),
            "constant": 0.1,
        }
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        matrix = correlations(
            spark.createDataFrame(input_pdf), list(input_pdf)
        ).collect()
    assert len(matrix) == 36
    for row in matrix:
        x = input_pdf[row.column_a]
        y = input_pdf[row.column_b]
        both_finite = np.isfinite(x) & np.isfinite(y)
        both_vary = x[both_finite].nunique() > 1 and y[both_finite].nunique() > 1
        assert row.n_pairs == both_finite.sum()
        assert row.correlation == (
            pytest.approx(np.corrcoef(x[both_finite], y[both_finite])[0, 1], abs=1e-6)
            if both_vary
            else None
        )
