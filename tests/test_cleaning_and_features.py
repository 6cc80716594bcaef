"""Tests for cleaning, time windows and features, using synthetic rows with hand-computed expected results."""

import math
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cartcast.models.serving import compute_current_features
from cartcast.operators import cleaning, features, labels, selection, transitions
from cartcast.plans import events, users
from cartcast.settings import Windows
from cartcast.sources.csv_log import read_inferred_csv
from cartcast.sources.schema import MissingColumnsError
from cartcast.sources.tables import read_event_log
from tests.compare import assert_same_rows
from tests.samples import make_edge_case_events, make_event, create_log_df, write_tables

BROWSER_AND_BUYER_EVENTS = [
    make_event("2019-10-02 12:00:00"),
    make_event("2019-10-02 12:00:35 UTC"),
    make_event("2019-10-05 21:00:00", user_id=2, user_session="b"),
    make_event("2019-10-05 21:01:30", "cart", user_id=2, user_session="b"),
    make_event("2019-10-07 06:00:00", user_id=2, user_session="c"),
    make_event("2019-10-07 06:01:00", user_id=2, user_session="c"),
    make_event("2019-10-07 06:08:20", "purchase", user_id=2, user_session="c"),
    make_event("2019-10-08 09:00:00", user_id=2, user_session="d"),
    make_event("2019-10-09 09:00:00", user_id=2, user_session=None),
]


def test_training_set_uses_history_for_features_and_next_two_days_for_labels(spark):
    assert sorted(
        labels.base_training_set(
            create_log_df(spark, BROWSER_AND_BUYER_EVENTS)
        ).collect()
    ) == [
        (1, 2, 2, 0, 0, 1, 1, 0, 0, 0, 0, 35, 35, 35, 2, 2, 0),
        (2, 2, 1, 1, 0, 1, 1, 1, 0, 1, 0, 90, 90, 90, 2, 2, 1),
    ]


def test_scoring_features_cover_the_whole_log(spark):
    buyer_features = (
        compute_current_features(create_log_df(spark, BROWSER_AND_BUYER_EVENTS))
        .filter("user_id = 2")
        .first()
    )
    assert buyer_features == pytest.approx(
        (2, 7, 5, 1, 1, 3, 4, 1, 1, 1 / 5, 1, 590 / 3, 90, 500, 2, 3)
    )


def test_positive_label_requires_modelled_category_purchase_in_prediction_window(spark):
    log_df = create_log_df(
        spark,
        [
            *(
                make_event("2019-10-01 00:00:00", user_id=user_id)
                for user_id in (1, 2, 3, 4)
            ),
            make_event("2019-10-05 23:59:59 UTC", "purchase", user_id=1),
            make_event("2019-10-06 00:00:00", "purchase", user_id=2),
            make_event("2019-10-08 00:00:00", "purchase", user_id=3),
            make_event(
                "2019-10-07 00:00:00", "purchase", user_id=4, category_code="garden"
            ),
            make_event("2019-10-07 00:00:00", "purchase", user_id=5),
        ],
    )

    def get_buyer_ids(windows):
        return {
            row.user_id
            for row in labels.base_training_set(log_df, windows).collect()
            if row.label
        }

    assert get_buyer_ids(Windows()) == {2}
    assert get_buyer_ids(Windows(end=None)) == {2, 3}
    assert get_buyer_ids(
        Windows(datetime(2019, 10, 6, 1, tzinfo=timezone(timedelta(hours=2))))
    ) == {1, 2}


def test_prediction_window_must_end_after_cutoff():
    with pytest.raises(ValueError, match="must end after"):
        Windows(datetime(2019, 10, 9, tzinfo=UTC))


def test_events_at_or_after_cutoff_do_not_leak_into_features(spark):
    rows = make_edge_case_events()
    past_rows = [row for row in rows if (row["event_time"] or "") < "2019-10-06"]
    with_future_df, past_only_df = (
        labels.full_training_set(create_log_df(spark, log)).drop("label")
        for log in (rows, past_rows)
    )
    assert_same_rows(with_future_df, past_only_df)


def test_session_of_exactly_18_hours_is_measured_but_excludes_user_from_mid_features(
    spark,
):
    cleaned_df = cleaning.standardise_and_deduplicate(
        create_log_df(
            spark,
            [make_event("2019-10-01 00:00:00"), make_event("2019-10-01 18:00:00")],
        )
    )
    assert (
        features.session_features(cleaned_df, bounded=True).first().max_session_duration
        == 18 * 3600
    )
    assert features.mid_features(cleaned_df, Windows().cut, bounded=True).isEmpty()


def test_cart_features_for_single_abandoned_cart(spark):
    event_types = ["view", "view", "cart", "view"]
    cleaned_df = cleaning.standardise_and_deduplicate(
        create_log_df(
            spark,
            [
                make_event(f"2019-10-01 10:00:0{i}", event_type)
                for i, event_type in enumerate(event_types)
            ],
        )
    )
    assert transitions.cart_features(cleaned_df, bounded=True).first()[
        2:
    ] == pytest.approx((0, 1, 0, 0, 1, 1, 0.5, 0.5, 0.811278, 1, 0, 1), abs=1e-6)


def test_deduplicates_equivalent_events_keeping_lowest_id(spark):
    duplicates = [
        make_event("2019-10-01 10:00:00 UTC", brand="nan", price=math.nan, event_id=8),
        make_event("2019-10-01 10:00:00", brand=None, price=math.inf, event_id=3),
        make_event("2019-10-01 10:00:00", brand="unknown", price=None, event_id=5),
    ]
    cleaned_df = cleaning.clean(create_log_df(spark, duplicates)).select(
        "event_id", "brand", "price", "has_brand", "has_valid_price"
    )
    assert cleaned_df.collect() == [(3, "unknown", None, 0, 0)]


def test_cleaning_is_idempotent_with_and_without_time_zone(spark, awkward_dir):
    cleaned_df = cleaning.clean(read_event_log(spark, awkward_dir))
    tz_aware_df = cleaned_df.withColumn(
        "event_time", F.expr("timestamp(concat(string(event_time), 'Z'))")
    )
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)
    assert_same_rows(cleaning.clean(tz_aware_df), cleaned_df)


def test_rows_with_invalid_timestamps_are_quarantined_unchanged(spark, tmp_path):
    invalid_times = [
        None,
        "",
        "2019-02-29 10:00:00",
        "2019-10-01 24:00:00",
        "2019-10-01 23:59:60",
        "2019-10-01",
    ]
    invalid_times += [
        "2019-10-01T10:00:00",
        " 2019-10-01 10:00:00",
        "2019-10-01 10:00:00.5",
        "2019-10-01 10:00:00 utc",
    ]
    data_dir = write_tables(
        tmp_path / "data",
        [make_event(time) for time in [*invalid_times, "2020-02-29 10:00:00"]],
    )
    cleaned_df = events.clean_events(spark, data_dir, output_dir=str(tmp_path))
    assert [row.event_time for row in cleaned_df.collect()] == [
        datetime(2020, 2, 29, 10)
    ]
    assert [
        row.event_time
        for row in sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect())
    ] == invalid_times


def test_missing_columns_error_lists_column_names(spark):
    with pytest.raises(MissingColumnsError, match="brand, price"):
        cleaning.clean(
            create_log_df(spark, BROWSER_AND_BUYER_EVENTS).drop("price", "brand")
        )


def test_exported_features_round_trip(spark, awkward_dir, tmp_path):
    features_df = users.user_features_base(spark, awkward_dir, output_dir=str(tmp_path))
    assert sorted(read_inferred_csv(spark, f"{tmp_path}/features").collect()) == sorted(
        features_df.collect()
    )


@pytest.mark.parametrize("n", [0, 1, 1234, 2999, 5000])
def test_first_rows_selects_lowest_ids_with_large_id_values(spark, n):
    log_df = spark.range(2**62, 2**62 + 9000, 3, numPartitions=4).toDF("event_id")
    ids = list(range(2**62, 2**62 + 9000, 3))
    assert (
        sorted(row.event_id for row in selection.first_rows(log_df, n).collect())
        == ids[:n]
    )


def test_log_prefix_skips_last_rows_and_rejects_unknown_presets(spark, awkward_dir):
    prefix_rows = events.log_prefix(
        spark, awkward_dir, size="all", skip_last=100
    ).collect()
    assert (
        sorted(row.event_id for row in prefix_rows)
        == sorted(row["event_id"] for row in make_edge_case_events())[:-100]
    )
    with pytest.raises(ValueError, match="200k, 1M, 10M, all"):
        events.log_prefix(spark, awkward_dir, size="2k")
