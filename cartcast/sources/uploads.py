"""Validate and parse uploaded CSV files stored in a string column."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartcast.functions import named_columns
from cartcast.functions.numbers import finite_or_null
from cartcast.functions.times import parse_time
from cartcast.runtime import materialise, ensure_parallelism
from cartcast.sources.schema import EVENT_COLUMNS

# Records from files above this size are repartitioned across tasks before parsing.
LARGE_FILE_BYTES = 4 * 1024 * 1024

# RFC 4180 fields and records. The quantifiers are possessive, so matching never backtracks.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_VALID_QUOTING_PATTERN = rf'\A(?:,(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+))++\z'

_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_ID_COLUMNS = ("product_id", "category_id", "user_id")


@dataclass(frozen=True)
class ParsedUploads:
    """Parse result: `events` holds records from accepted uploads, `rejected` holds one reason per rejected upload."""

    events: DataFrame
    rejected: DataFrame


def parse_uploads(uploads: DataFrame) -> ParsedUploads:
    """Parse each `body` as CSV using its own header, and accept or reject the entire file.

    A file is rejected if it is empty, is missing an event column, or has a record with malformed quoting,
    the wrong number of fields, or an invalid timestamp, ID or price. Records are numbered from 1.
    """
    files = uploads.select("upload_id", "body")
    is_large = f"coalesce(octet_length(body), 0) > {LARGE_FILE_BYTES}"
    small_file_records = _split_records(
        ensure_parallelism(files.filter(f"NOT {is_large}"))
    )
    large_file_records = _split_records(files.filter(is_large)).repartition(
        "upload_id", "record_no"
    )
    records = materialise(
        _validate_records(small_file_records.unionByName(large_file_records))
    )
    invalid_records = records.filter("problem IS NOT NULL")
    rejected = materialise(
        invalid_records.groupBy("upload_id").agg(
            *named_columns(reason="min_by(problem, record_no)")
        )
    )
    events = (
        records.filter("record_no > 0")
        .drop("problem")
        .join(rejected, "upload_id", "left_anti")
    )
    return ParsedUploads(events, rejected)


def _fields(record_expr: str) -> str:
    """Return a SQL expression that splits a CSV record into unquoted fields."""
    unquote_expr = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return f"""if(
        contains({record_expr}, '"'),
        transform(regexp_extract_all(concat(',', {record_expr}), r',({_FIELD_PATTERN})'), f -> {unquote_expr}),
        split({record_expr}, ','))"""


def _split_records(uploads: DataFrame) -> DataFrame:
    """Explode uploads into records with their file's layout. Record 0, the header, exists even for an empty file."""
    lines_expr = f"""if(contains(body, '"'), regexp_extract_all(body, r'{_RECORD_PATTERN}', 0), split(body, r'\\r?\\n'))"""
    required_columns = "array(" + ", ".join(f"'{name}'" for name in EVENT_COLUMNS) + ")"
    header_expr = (
        f"transform({_fields('get(lines, 0)')}, name -> lower(btrim(name, ' \\t')))"
    )
    return (
        uploads.selectExpr("upload_id", f"array_remove({lines_expr}, '') AS lines")
        .selectExpr("upload_id", "lines", f"{header_expr} AS names")
        .selectExpr(
            "upload_id",
            "lines",
            "size(names) AS width",
            f"transform({required_columns}, name -> int(array_position(names, name)) - 1) AS places",
            f"array_join(array_except({required_columns}, names), ', ') AS absent",
        )
        .selectExpr(
            "upload_id",
            "width",
            "places",
            "absent",
            "posexplode_outer(lines) AS (record_no, record)",
        )
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Parse records into typed columns and set `problem` on those that cause their file to be rejected."""
    raw_exprs = {
        f"{name}_text": f"nullif(get(fields, places[{i}]), '')"
        for i, name in enumerate(EVENT_COLUMNS)
    }
    typed_exprs = {name: f"{name}_text" for name in EVENT_COLUMNS}
    typed_exprs["event_time"] = parse_time("event_time_text")
    typed_exprs["price"] = (
        f"if(price_text RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null('try_cast(price_text AS DOUBLE)')}, NULL)"
    )
    for name in _ID_COLUMNS:
        typed_exprs[name] = (
            f"if({name}_text RLIKE r'{_INTEGER_PATTERN}', try_cast({name}_text AS BIGINT), NULL)"
        )
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'an unreadable {name}'"
        for name in ("event_time", *_ID_COLUMNS)
    )
    error_expr = f"""CASE
        WHEN record IS NULL THEN 'the file is empty'
        WHEN absent != '' THEN concat('the header lacks ', absent)
        WHEN record_no > 0 THEN concat('record ', record_no, ' has ', CASE
            WHEN contains(record, '"') AND concat(',', record) NOT RLIKE r'{_VALID_QUOTING_PATTERN}' THEN 'broken quoting'
            WHEN size(fields) != width THEN concat(size(fields), ' fields instead of ', width)
            {null_checks}
            WHEN price IS NULL AND price_text IS NOT NULL THEN 'an unreadable price'
        END)
    END"""
    return (
        records.selectExpr("*", f"{_fields('record')} AS fields")
        .select("*", *named_columns(raw_exprs))
        .select("*", *named_columns(typed_exprs))
        .selectExpr(
            "upload_id",
            "bigint(coalesce(record_no, 0)) AS record_no",
            *EVENT_COLUMNS,
            f"{error_expr} AS problem",
        )
    )
