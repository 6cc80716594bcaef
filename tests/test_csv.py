"""Tests for loading CSV exports. All files are synthetic, including the malformed ones."""

import csv
from datetime import datetime

import pytest

from cartcast.plans import scoring, users, users_sql
from cartcast.runtime import session_settings
from cartcast.sources import csv_log
from cartcast.sources.schema import EVENT_COLUMNS, LOG_COLUMNS, MissingColumnsError
from cartcast.sources.tables import read_event_log, read_quarantine
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_event, create_log_df

TIME = "2019-10-01 10:00:00"
BRANDS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "two\r\nlines",
    "cr\ronly",
    "back\\slash\\",
    '\\"',
    "#1",
]
BRANDS += ["é\U0001f600", "null", "x" * 5000, "\t", "event_time,user_id\n"]


def write_csv_file(path, columns, rows, header=None, encoding="utf-8"):
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows(
            [
                header or columns,
                *([row.get(name, "extra") for name in columns] for row in rows),
            ]
        )


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    prices = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, None]
    rows = [
        make_event(TIME, brand=brand, user_session=brand, price=prices[i % 5])
        for i, brand in enumerate(BRANDS)
    ]
    log_df = create_log_df(
        spark, [*rows, make_event(None, None, brand=None, category_id=2**63 - 1)]
    )
    csv_log.write_csv(log_df, f"{tmp_path}/export")
    assert_same_rows(
        csv_log.read_event_csv(spark, f"{tmp_path}/export"), log_df, tolerance=0
    )


def test_large_file_is_split_into_partitions_unless_multiline(spark, tmp_path):
    for name, brand in {"plain": 'a "b", c', "broken": 'a "b",\nc'}.items():
        rows = [
            make_event(TIME, event_id=i, brand=brand if i % 700 == 699 else "acme")
            for i in range(2000)
        ]
        write_csv_file(tmp_path / f"{name}.csv", LOG_COLUMNS, rows)
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
            log_df = csv_log.read_event_csv(spark, f"{tmp_path}/{name}.csv")
            assert (log_df.rdd.getNumPartitions() > 5) == (name == "plain")
            assert (
                log_df.inputFiles()
            ), "the log should be read from its files, not from a checkpoint"
            assert_same_rows(log_df, create_log_df(spark, rows))


@pytest.mark.parametrize("brand", ["a,b", "a\nb"])
def test_files_with_different_headers_are_unioned_by_name_with_sequential_ids(
    spark, tmp_path, brand
):
    rows = [make_event(TIME, user_id=user_id, brand=brand) for user_id in range(9)]
    reordered_columns = ["", *reversed(EVENT_COLUMNS), "has_brand"]
    write_csv_file(tmp_path / "a.csv", EVENT_COLUMNS, rows[:3], encoding="utf-8-sig")
    write_csv_file(
        tmp_path / "b [1] 100%.csv",
        reordered_columns,
        rows[3:],
        [f" {name.upper()} " for name in reordered_columns],
    )
    write_csv_file(tmp_path / "c.csv", EVENT_COLUMNS, [])
    assert_same_rows(
        csv_log.read_event_csv(spark, str(tmp_path)), create_log_df(spark, rows)
    )


def test_missing_columns_error_includes_file_name(spark, tmp_path):
    write_csv_file(tmp_path / "good.csv", EVENT_COLUMNS, [make_event(TIME)])
    write_csv_file(tmp_path / "short.csv", EVENT_COLUMNS[:-1], [make_event(TIME)])
    with pytest.raises(
        MissingColumnsError, match="short.csv lacks the columns: user_session"
    ):
        csv_log.read_event_csv(spark, str(tmp_path))


def test_load_fails_on_malformed_number(spark, tmp_path):
    write_csv_file(
        tmp_path / "a.csv", LOG_COLUMNS, [make_event(TIME, event_id=1, price="cheap")]
    )
    with pytest.raises(Exception, match="a.csv"):
        csv_log.read_event_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(("nan", "infinity"), [("nan", "inf"), ("NaN", "-Infinity")])
def test_every_exported_row_is_loaded_or_quarantined(spark, tmp_path, nan, infinity):
    rows = [
        make_event(f"{TIME} UTC", price=nan),
        make_event(TIME, price=infinity, brand=""),
        make_event("soon"),
        make_event(None),
    ]
    write_csv_file(tmp_path / "a.csv", EVENT_COLUMNS, rows)
    loaded_df = csv_log.load_event_log(spark, f"{tmp_path}/a.csv", f"{tmp_path}/data")
    event_time = datetime.fromisoformat(TIME)
    assert sorted(
        loaded_df.select("event_id", "event_time", "brand", "price").collect()
    ) == [
        (0, event_time, "acme", None),
        (1, event_time, None, None),
    ]
    quarantined_df = read_quarantine(spark, f"{tmp_path}/data").select(
        "event_id", "event_time"
    )
    assert sorted(quarantined_df.collect()) == [(2, "soon"), (3, None)]


@pytest.mark.parametrize("n_unreadable", [0, 2])
def test_export_without_valid_rows_loads_as_empty_log(spark, tmp_path, n_unreadable):
    write_csv_file(
        tmp_path / "a.csv",
        LOG_COLUMNS,
        [make_event("soon", event_id=i) for i in range(n_unreadable)],
    )
    loaded_df = csv_log.load_event_log(spark, f"{tmp_path}/a.csv", f"{tmp_path}/data")
    assert loaded_df.isEmpty() and loaded_df.columns == list(LOG_COLUMNS)
    assert read_quarantine(spark, f"{tmp_path}/data").count() == n_unreadable


def test_job_results_are_unchanged_after_csv_round_trip(spark, small_dir, tmp_path):
    csv_log.write_csv(read_event_log(spark, small_dir), f"{tmp_path}/export")
    csv_log.load_event_log(spark, f"{tmp_path}/export", f"{tmp_path}/data")
    expected = run_sql(users_sql.TRAINING_SET_FULL, small_dir)
    assert_same_rows(users.training_set_full(spark, f"{tmp_path}/data"), expected)


def test_inferred_csv_normalises_column_names_and_drops_index_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(", User_ID ,Price\n0,5,1.5\n")
    assert csv_log.read_inferred_csv(spark, str(tmp_path)).first().asDict() == {
        "user_id": 5,
        "price": 1.5,
    }


def test_duplicate_picked_users_are_exported_once(spark, awkward_dir, tmp_path):
    scoring.score_picked_users(spark, awkward_dir, output_dir=str(tmp_path))
    expected = run_sql(
        "SELECT event_id FROM shop_events SEMI JOIN picked_users USING (user_id)",
        awkward_dir,
    )
    assert_same_rows(
        csv_log.read_event_csv(spark, f"{tmp_path}/events").select("event_id"), expected
    )


def test_exemplars_are_exported_without_label_column(spark, small_dir, tmp_path):
    exemplars_df = scoring.export_class_exemplars(
        spark, small_dir, output_dir=str(tmp_path)
    )
    assert csv_log.read_inferred_csv(spark, f"{tmp_path}/events").columns == list(
        LOG_COLUMNS
    )
    assert_same_rows(
        csv_log.read_event_csv(spark, f"{tmp_path}/events"), exemplars_df.drop("label")
    )
