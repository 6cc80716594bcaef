"""Read CSV exports of the event log and write CSV output for downstream consumers."""

import csv
import re
from collections import defaultdict
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import literals, named_columns
from cartcast.functions.numbers import finite_or_null
from cartcast.operators.cleaning import with_parsed_time
from cartcast.operators.ranking import running_totals
from cartcast.operators.skew import prepare_lookup_table
from cartcast.runtime import materialise, session_settings, union_all
from cartcast.sources import quarantine
from cartcast.sources.schema import EVENT_COLUMNS, LOG_COLUMN_TYPES, require_columns
from cartcast.sources.tables import read_event_log, table_path

# RFC 4180: include a header, escape quotes by doubling them and preserve surrounding whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Use Python's non-finite float representations. Spark's 'NaN' and 'Infinity' are still accepted on read.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

# Matches zero or more complete fields, quoted or unquoted, followed by an unterminated quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header and no index column."""
    df.write.options(**CSV_DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(path)


def normalise_name(name: str) -> str:
    """Trim and lowercase a header name for comparison."""
    return name.strip().lower()


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a layout, inferring the schema and dropping unnamed index columns."""
    df = spark.read.options(**CSV_DIALECT, multiLine=True, inferSchema=True).csv(path)
    df = df.toDF(*map(normalise_name, df.columns))
    return df.drop(*[name for name in df.columns if re.fullmatch(r"_c\d+", name)])


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as an event log, resolving each file's columns by header name.

    Timestamps remain strings. Extra columns are ignored; missing columns and malformed numbers raise
    an error. Unless every file has an `event_id` column, IDs are assigned by file name and row position.

    Large files are split across tasks. Only files with multiline values are read by a single task,
    because Spark cannot locate their record boundaries.
    """
    events = _scan_csv_files(spark, path)
    return (
        events
        if "event_id" in events.columns
        else _assign_event_ids(materialise(events))
    )


def load_event_log(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Load a CSV export into the typed `shop_events` table in `output_dir` and return the accepted rows.

    Rows with invalid timestamps are quarantined in the same pass (see `tables.read_quarantine`). Non-finite
    prices become null and duplicates are kept. Any job can then use `output_dir` as its data directory.
    """
    path = table_path(output_dir, "shop_events")
    parsed_df = quarantine.parse_with_quarantine(
        read_event_csv(spark, csv_path), with_parsed_time
    )
    # Concurrent writers keep one file open per outcome, which avoids a sort on the partition column.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        parsed_df.withColumn(
            "price", F.expr(finite_or_null("price"))
        ).write.partitionBy(quarantine.OUTCOME_COLUMN).parquet(path)
    if not spark.read.schema(parsed_df.schema).parquet(path).inputFiles():
        # An empty partitioned write produces no data files, so write one to preserve the schema.
        parsed_df.drop(quarantine.OUTCOME_COLUMN).limit(0).write.parquet(
            f"{path}/{quarantine.OUTCOME_COLUMN}=accepted"
        )
    return read_event_log(spark, output_dir)


class _Layout(NamedTuple):
    names: tuple[str, ...]
    has_line_breaks: bool


def _scan_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read events with their `event_id` if every file has one, or with their source position otherwise."""
    files_by_layout = _group_files_by_layout(spark, path)
    position_columns = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line",
    ]
    id_columns = (
        ["event_id"]
        if all("event_id" in layout.names for layout in files_by_layout)
        else position_columns
    )
    return union_all(
        spark.read.options(
            **CSV_DIALECT, multiLine=layout.has_line_breaks, mode="FAILFAST"
        )
        .schema(_build_positional_schema(layout.names))
        .csv([re.sub(r"([*?\[\]{}\\])", r"\\\1", file) for file in sorted(files)])
        .selectExpr(*id_columns, *EVENT_COLUMNS)
        for layout, files in files_by_layout.items()
    )


def _assign_event_ids(events: DataFrame) -> DataFrame:
    """Assign sequential event IDs. Line numbers are consecutive within a file block, so only blocks need sorting."""
    block_keys = ["file_path", "file_block_start"]
    block_stats = events.groupBy(*block_keys).agg(
        *named_columns(n="count(*)", last_line="max(line)")
    )
    offsets = running_totals(block_stats, block_keys, {"so_far": "n"}).selectExpr(
        *block_keys, "so_far - 1 - last_line AS shift"
    )
    return events.join(prepare_lookup_table(offsets), block_keys).selectExpr(
        "line + shift AS event_id", *EVENT_COLUMNS
    )


def _group_files_by_layout(spark: SparkSession, path: str) -> dict[_Layout, set[str]]:
    """Group the files under `path` by header and by whether they contain multiline values.

    Both are detected in a single distributed scan that reads every file as splittable plain text.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    # Cheap case-insensitive prefilter that matches names like event_time and user_id but few data rows.
    header_filter = " OR ".join(f"contains(value, '_{letter}')" for letter in "tTiI")
    flag_columns = named_columns(
        may_be_header=f"_metadata.file_block_start = 0 AND ({header_filter})",
        is_cut_short=f"contains(value, '\"') AND value RLIKE {literals.text(_UNCLOSED_QUOTE_PATTERN)}",
    )
    file_groups = (
        lines.select("_metadata.file_path", "value", *flag_columns)
        .filter("may_be_header OR is_cut_short")
        .withColumn("line", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(
            *named_columns(
                header="min_by(value, if(may_be_header, line, NULL))",
                has_line_breaks="bool_or(is_cut_short)",
            )
        )
        .groupBy("header", "has_line_breaks")
        .agg(F.collect_list("file_path"))
    )
    files_by_layout = defaultdict(set)
    for header, has_line_breaks, files in file_groups.collect():
        column_names = tuple(map(normalise_name, next(csv.reader([header or ""]))))
        require_columns(column_names, EVENT_COLUMNS, _normalize_uri(min(files)))
        files_by_layout[_Layout(column_names, has_line_breaks)].update(
            map(_normalize_uri, files)
        )
    if headerless_files := set(map(_normalize_uri, lines.inputFiles())).difference(
        *files_by_layout.values()
    ):
        require_columns((), EVENT_COLUMNS, min(headerless_files))
    if not files_by_layout:
        raise FileNotFoundError(f"no CSV files in {path}")
    return files_by_layout


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _build_positional_schema(column_names: tuple[str, ...]) -> str:
    """Build a DDL schema in the file's column order, using the first occurrence of any duplicate name."""
    return ", ".join(
        (
            f"{name} {LOG_COLUMN_TYPES[name]}"
            if name in LOG_COLUMN_TYPES and column_names.index(name) == position
            else f"_c{position} string"
        )
        for position, name in enumerate(column_names)
    )
