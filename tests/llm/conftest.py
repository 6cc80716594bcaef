"""Fixtures that force large-corpus query plans on small test corpora."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cartcast.llm import quality, secret_scan
from cartcast.operators import skew
from cartcast.runtime import session_settings


@pytest.fixture
def nothing_is_small(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins and lower the hot key threshold to a few rows."""
    for module in (skew, quality, secret_scan):
        monkeypatch.setattr(module, "BROADCAST_BYTES", -1)
    with session_settings(
        spark,
        {skew.HOT_KEY_ROWS_SETTING: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
