"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

import numpy as np
import pytest

from cartcast.operators.sketches import estimate_cardinalities
from cartcast.plans import events_sql, profiling, users
from tests.compare import run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, q):
    if not values:
        assert estimate is None
        return
    values = np.array(values)
    assert (values < estimate).sum() <= (q + 0.002) * len(values) + 1
    assert (values <= estimate).sum() >= (q - 0.002) * len(values) - 1


def test_small_cardinalities_are_exact(spark, data_dir):
    columns = (
        "user_id",
        "user_session",
        "product_id",
        "category_id",
        "category_code",
        "brand",
    )
    count_exprs = ", ".join(f"count(DISTINCT {name}) AS {name}" for name in columns)
    sql = f"SELECT {count_exprs}, count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers FROM shop_events"
    assert [dict(profiling.approx_cardinalities(spark, data_dir).collect())] == run_sql(
        sql, data_dir
    ).to_pylist()


def test_large_cardinality_is_within_tolerance_and_ignores_order_and_duplicates(spark):
    ids = spark.range(2 * 10**18, 2 * 10**18 + 300_000)
    baseline, duplicated = (
        estimate_cardinalities(df, {"id": "id"}).first()
        for df in (ids, ids.union(ids).repartition(3))
    )
    assert baseline.estimate == duplicated.estimate == pytest.approx(300_000, rel=0.03)


def test_price_quartiles_are_within_rank_error(spark, data_dir):
    sql = "SELECT category_code, list(price) AS prices FROM shop_events WHERE isfinite(price) GROUP BY 1"
    prices_by_category = {
        row["category_code"]: row["prices"]
        for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates = profiling.approx_price_quartiles(spark, data_dir).collect()
    assert len(estimates) == len(prices_by_category)
    for row in estimates:
        values = prices_by_category[row.category_code]
        assert (row.n, row.min_price, row.max_price) == (
            len(values),
            min(values),
            max(values),
        )
        for estimate, q in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert_near_quantile(estimate, values, q)


def test_approx_user_features_are_within_tolerance(spark, data_dir, busy_users):
    from_clause = (
        f"FROM ({events_sql.CLEAN_EVENTS}) WHERE event_time < {events_sql.CUTOFF}"
    )
    sql = f"""
    FROM (SELECT user_id, [count(*), count(DISTINCT user_session), count(DISTINCT product_id)] AS counts,
                 list(price) FILTER (price IS NOT NULL) AS prices {from_clause} GROUP BY 1)
    LEFT JOIN (SELECT user_id, list(session_duration) AS durations FROM ({events_sql.session_stats_sql(from_clause)}) GROUP BY 1)
    USING (user_id)
    """
    exact_by_user = {row["user_id"]: row for row in run_sql(sql, data_dir).to_pylist()}
    estimates = users.approx_user_features(spark, data_dir).collect()
    assert sorted(row.user_id for row in estimates) == sorted(exact_by_user)
    for row in estimates:
        assert [row.n_events, row.n_sessions, row.unique_products] == exact_by_user[
            row.user_id
        ]["counts"]
        assert_near_quantile(
            row.median_price, exact_by_user[row.user_id]["prices"], 0.5
        )
        assert_near_quantile(
            row.median_session_duration, exact_by_user[row.user_id]["durations"], 0.5
        )
