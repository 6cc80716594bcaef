"""Tests for upload parsing and scoring, checked against Python's CSV reader and a pure-Python scorer."""

import json

import pytest

from cartcast.models.registry import tree_registry
from cartcast.plans import scoring
from cartcast.sources import uploads
from cartcast.sources.schema import EVENT_COLUMNS
from cartcast.sources.tables import read_uploads
from tests import brute_force
from tests.compare import read_report
from tests.samples import make_event, write_tables

HEADER = ",".join(EVENT_COLUMNS)


def make_csv_line(**overrides):
    record = make_event("2019-10-01 10:00:00 UTC") | overrides
    return ",".join(str(record[name]) for name in EVENT_COLUMNS)


# Synthetic, deliberately malformed file contents, each mapped to its expected rejection reason.
INVALID_UPLOADS = {
    None: "the file is empty",
    "\r\n\n": "the file is empty",
    HEADER.replace("brand", "make"): "the header lacks brand",
    f"{HEADER}\n{make_csv_line()}\n{make_csv_line()},more": "record 2 has 10 fields instead of 9",
    f"{HEADER}\n{make_csv_line()}\n ": "record 2 has 1 fields instead of 9",
    f"{HEADER}\n{make_csv_line(user_session='"cut short')}": "record 1 has broken quoting",
    f"{HEADER}\n{make_csv_line(event_time='2019-10-32 10:00:00')}": "record 1 has an unreadable event_time",
    f"{HEADER}\n{make_csv_line(user_id='')}": "record 1 has an unreadable user_id",
    f"{HEADER}\n{make_csv_line(product_id='7.0')}": "record 1 has an unreadable product_id",
    f"{HEADER}\n{make_csv_line(category_id=2**63)}": "record 1 has an unreadable category_id",
    **{
        f"{HEADER}\n{make_csv_line(price=price)}": "record 1 has an unreadable price"
        for price in ("NaN", "1e999", "1d", " 1")
    },
}
VALID_UPLOADS = [
    HEADER,
    f"\n{HEADER}\r\n\r\n{make_csv_line()}\r\n{make_csv_line()}\n{make_csv_line(event_type='cart', user_id=2**40, price='')}\n\n",
    f",{HEADER.upper().replace(',', ' , ')},Brand\n0,{make_csv_line(user_session='', price='-.5e1')},ignored",
    f"{HEADER}\n{make_csv_line(brand='" a,""b""\r\n\nc "', user_session='""', user_id='"3"')}\n{make_csv_line(brand='15" wide')}",
    f"{HEADER}\n{make_csv_line(category_code='garden')}",
    f"{HEADER}\n{make_csv_line(brand='"' + 'long, ""quoted"" ' * 3000 + '"')}",
]


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory):
    upload_rows = [
        {"upload_id": i, "body": body}
        for i, body in enumerate([*INVALID_UPLOADS, *VALID_UPLOADS, *VALID_UPLOADS])
    ]
    return write_tables(tmp_path_factory.mktemp("uploads"), uploads=upload_rows)


@pytest.fixture(params=["made_up_dir", "small_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_records_by_upload(spark, data_dir):
    return {
        row.upload_id: brute_force.read_upload(row.body)
        for row in read_uploads(spark, data_dir).collect()
    }


@pytest.mark.parametrize("large_file_bytes", [300, uploads.LARGE_FILE_BYTES])
def test_parsed_records_match_python_csv_reader(
    spark, data_dir, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(uploads, "LARGE_FILE_BYTES", large_file_bytes)
    expected = read_records_by_upload(spark, data_dir)
    actual = scoring.read_upload_files(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    assert [row.asDict() for row in sorted(actual)] == [
        {"upload_id": upload_id, "record_no": record_no, **record}
        for upload_id, records in sorted(expected.items())
        for record_no, record in enumerate(records or [], start=1)
    ]
    rejected_ids = sorted(
        row["upload_id"] for row in read_report(tmp_path / "rejected")
    )
    assert rejected_ids == sorted(
        upload_id for upload_id, records in expected.items() if records is None
    )


def test_rejected_uploads_report_expected_reason(spark, made_up_dir, tmp_path):
    scoring.read_upload_files(spark, made_up_dir, output_dir=str(tmp_path))
    reasons = {
        row["upload_id"]: row["reason"] for row in read_report(tmp_path / "rejected")
    }
    assert reasons == dict(enumerate(INVALID_UPLOADS.values()))


def test_responses_are_computed_independently_per_upload(spark, data_dir, tmp_path):
    model = tree_registry(spark, data_dir).load().model
    expected = read_records_by_upload(spark, data_dir)
    responses = scoring.upload_responses(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    assert sorted(row.upload_id for row in responses) == sorted(expected)
    assert len(read_report(tmp_path / "responses")) == len(expected)
    for row in responses:
        records = expected[row.upload_id]
        scores = sorted(
            brute_force.predict_user_probabilities(model, records or []).items()
        )
        if not scores:
            assert row[1:] == (
                "rejected" if records is None else "empty",
                0,
                0,
                None,
                None,
                None,
            )
            continue
        expected_predictions = [
            {"user_id": i, "prediction": int(p >= 0.5), "probability": pytest.approx(p)}
            for i, p in scores
        ]
        assert json.loads(row.response) == expected_predictions
        n_predicted = sum(entry["prediction"] for entry in expected_predictions)
        assert row[1:6] == (
            "scored",
            len(scores),
            n_predicted,
            scores[0][0],
            round(100 * scores[0][1], 2),
        )
