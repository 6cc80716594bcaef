"""Scalability tests covering physical plans, hot keys, fallback paths and shared checkpoint directories."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cartcast import runtime
from cartcast.operators import features, labels, sequences, skew, steps
from cartcast.operators.cleaning import standardise_and_deduplicate
from cartcast.operators.encoding import Indicators
from cartcast.operators.per_user import per_session, per_user, per_user_from_start
from cartcast.plans import (
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    users,
    users_sql,
)
from cartcast.plans import sequences as sequence_jobs
from cartcast.runtime import create_small_dataframe
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_event, create_log_df


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with runtime.session_settings(
            spark, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        users.user_session_features,
        users.user_price_features,
        users.user_diversity_features,
        sequence_jobs.category_sequences,
        sequence_jobs.session_transitions,
        sequence_jobs.session_cart_features,
    ],
)
def test_per_user_jobs_shuffle_once_and_stay_in_the_jvm(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(user_id"]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.fixture
def small_tasks(spark):
    with runtime.session_settings(spark, {"spark.cartcast.taskRows": "50"}):
        yield


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize(
    "apply",
    [
        per_session,
        per_user,
        lambda log_df, build: per_user_from_start(log_df, lambda _: build),
    ],
    ids=["sessions", "users", "users_from_start"],
)
def test_partition_size_stays_bounded_as_log_grows(spark, small_tasks, apply):
    for n_rows in (600, 1800):
        log_df = create_log_df(
            spark,
            [
                make_event("2019-10-01 10:00:00", user_id=user_id)
                for user_id in range(n_rows)
            ],
        )
        events = runtime.materialise(apply(log_df, lambda df, _: df))
        assert events.count() == n_rows and get_max_partition_size(events) <= 75


def test_partition_size_stays_bounded_with_many_cutoffs(
    spark, small_tasks, monkeypatch
):
    input_dfs, build = [], features.base_features
    monkeypatch.setattr(
        features,
        "base_features",
        lambda df, *args, **kwargs: input_dfs.append(df) or build(df, *args, **kwargs),
    )
    log_df = create_log_df(
        spark,
        [make_event("2019-10-01 10:00:00", user_id=user_id) for user_id in range(300)],
    )
    cutoffs = [datetime(2019, 10, day) for day in range(2, 9)]
    assert (
        labels.rolling_training_sets(log_df, cutoffs, timedelta(days=2)).count() == 2100
    )
    assert get_max_partition_size(runtime.materialise(input_dfs[0])) <= 125


@pytest.mark.parametrize("max_listed", [0, 1, 2])
def test_hot_key_detection_returns_total_row_count(
    spark, busy_users, monkeypatch, max_listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    df = create_small_dataframe(
        spark, [(1,)] * 12 + [(2,)] * 13 + [(None,)] * 30, "key int"
    )
    regular_df, hot_df, n_rows = skew.split_hot_keys_with_count(df, "key")
    assert (regular_df.count(), hot_df.count(), n_rows) == (12, 43, 55)


def test_category_and_time_filters_are_pushed_down(spark, small_dir, plan_of):
    feature_filters, label_filters = re.findall(
        r"PushedFilters: (.*)", plan_of(users.training_set_base(spark, small_dir))
    )
    assert (
        "In(category_code" in feature_filters
        and "LessThan(event_time,2019-10-06" in feature_filters
    )
    assert (
        "EqualTo(event_type,purchase)" in label_filters
        and "GreaterThanOrEqual(event_time,2019-10-06" in label_filters
    )
    assert "brand" not in label_filters


@pytest.mark.parametrize("max_listed", [0, 500])
@pytest.mark.parametrize("n_nulls", [3, 30])
def test_split_hot_keys_assigns_each_row_to_exactly_one_output(
    spark, busy_users, monkeypatch, max_listed, n_nulls
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    key_counts = {1: 12, 2: 13, None: n_nulls}
    df = create_small_dataframe(
        spark, [(key,) for key, n in key_counts.items() for _ in range(n)], "key int"
    )
    regular, hot = (
        dict(split_df.groupBy("key").count().collect())
        for split_df in skew.split_hot_keys(df, "key")
    )
    assert regular == {key: n for key, n in key_counts.items() if n <= 12}
    assert hot == {key: n for key, n in key_counts.items() if n > 12}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (scoring.score_picked_users, scoring_sql.PICKED_USER_SCORES),
        (preparation.one_hot_sequences, preparation_sql.ONE_HOT_SEQUENCES),
        (preparation.padded_sequences, preparation_sql.PADDED_SEQUENCES),
    ],
    ids=["picks", "slots", "tokens"],
)
def test_results_match_sql_when_broadcast_is_disabled(
    spark, awkward_dir, busy_users, monkeypatch, job, sql
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(steps, "MAX_INLINE_TOKENS", 0)
    with runtime.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_same_rows(job(spark, awkward_dir), run_sql(sql, awkward_dir))


def test_results_match_sql_when_bot_accounts_exceed_max_listed_keys(
    spark, awkward_dir, busy_users, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    assert_same_rows(
        users.training_set_base(spark, awkward_dir),
        run_sql(users_sql.TRAINING_SET_BASE, awkward_dir),
    )


def test_small_lookup_is_broadcast_and_large_lookup_isolates_hot_key(
    spark, plan_of, monkeypatch
):
    visits = spark.range(3000).selectExpr(
        "id % 3 AS category_id", "if(id < 2000, 'one_view', string(id)) AS seq"
    )
    indicators = Indicators.fit(
        visits := runtime.materialise(visits), ["category_id", "seq"]
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        skew.HOT_KEY_ROWS_SETTING: "500",
    }
    with runtime.session_settings(spark, settings):
        encoded = indicators.transform(visits)
        plan = plan_of(encoded)
        assert (
            encoded.where(
                "seq_slot IS NOT NULL AND category_id_slot = category_id"
            ).count()
            == 3000
        )
    joins = set(re.findall(r"(\w+)Join \[([a-z_]+)", plan))
    assert joins == {
        ("BroadcastHash", "category_id"),
        ("BroadcastHash", "seq"),
        ("SortMerge", "seq"),
    }
    assert re.search(r"NOT \(seq#\d+ = one_view\)", plan)


def test_numeric_features_can_exclude_target_event(spark):
    events = [
        (0, "view", 10.0, "a"),
        (6, "cart", 30.0, "a"),
        (50, "purchase", 999.0, "a"),
        (0, "purchase", 5.0, "b"),
    ]
    rows = [
        make_event(f"2019-10-01 10:00:{s:02}", kind, price=price, user_session=session)
        for s, kind, price, session in events
    ]
    for bounded in (True, False):
        examples = sequences.category_examples(
            standardise_and_deduplicate(create_log_df(spark, rows)),
            bounded,
            exclude_target=True,
        )
        assert sorted(
            examples.select("seq", "label", *sequences.CATEGORY_MEASURES).collect()
        ) == [
            ("one_view", 1, 1, 0, 0, None, None),
            ("view cart", 1, 2, 3, 2, 10 / 20, 20),
        ]


def test_long_sequences_share_digest_iff_text_matches(spark, busy_users, monkeypatch):
    monkeypatch.setattr(sequences, "SPELT_STEPS", 20)
    visits = {
        "viewed": ["view"] * 20 + ["cart", "view"],
        "bought": ["view"] * 20 + ["cart", "purchase"],
        "reordered": ["cart"] + ["view"] * 21,
        "longer": ["view"] * 22 + ["cart", "view"],
        "short": ["view", "cart", "view"],
        "spelt": ["view"] * 21,
    }
    rows = [
        make_event(
            f"2019-10-01 10:00:{second:02}",
            kind,
            user_session=session,
            price=float(second),
        )
        for session, event_types in visits.items()
        for second, kind in enumerate(event_types)
    ]
    examples = runtime.materialise(
        per_user(create_log_df(spark, rows), sequences.category_examples)
    )
    seq_by_session = dict(examples.select("user_session", "seq").collect())
    assert (seq_by_session.pop("short"), seq_by_session.pop("spelt")) == (
        "view cart",
        " ".join(["view"] * 20),
    )
    assert seq_by_session.pop("bought") == seq_by_session["viewed"]
    assert len(set(seq_by_session.values())) == 3 and not any(
        "view" in seq for seq in seq_by_session.values()
    )
    full_sequences = per_user(create_log_df(spark, rows), sequences.category_sequences)
    assert_same_rows(
        examples, full_sequences.withColumn("seq", F.expr(sequences.seq_key("seq")))
    )
    # Features must not depend on the hot-key split, so that a saved model produces the same scores either way.
    with runtime.session_settings(spark, {skew.HOT_KEY_ROWS_SETTING: "1000"}):
        assert_same_rows(
            per_user(create_log_df(spark, rows), sequences.category_examples), examples
        )


def test_scratch_paths_are_under_configured_shared_dir(spark, monkeypatch):
    runtime.get_shared_dir(spark)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: "hdfs://cluster/shared/")
    assert runtime.new_scratch_path(spark, "job").startswith(
        "hdfs://cluster/shared/cartcast/job-"
    )


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(spark)
