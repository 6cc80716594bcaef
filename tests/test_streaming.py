"""Tests that streaming results match batch results regardless of chunking, restarts and crashes before a commit."""

from collections import Counter

import pytest

from cartcast.models.registry import tree_registry
from cartcast.models.serving import compute_current_features, score_uploads
from cartcast.operators.cleaning import standardise_and_deduplicate, get_invalid_rows
from cartcast.runtime import session_settings
from cartcast.sources.csv_log import write_csv
from cartcast.sources.tables import read_event_log, read_uploads
from cartcast.sources.uploads import parse_uploads
from cartcast.streaming import features, ingest, scoring
from cartcast.streaming.arrivals import Arrivals, backfill, write_chunks
from tests.compare import assert_same_rows
from tests.samples import make_event, create_log_df


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def await_queries(*queries):
    for query in queries:
        assert query.awaitTermination(300)


def simulate_crash_before_last_commit(output_dir):
    """Delete each checkpoint's latest commit, as if the query crashed after writing the batch but before committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def split_by_hash(df, id_column):
    return [df.filter(f"int(hash({id_column}) < 0) = {bucket}") for bucket in (0, 1)]


def test_ingestion_writes_each_event_exactly_once(spark, awkward_dir, tmp_path):
    log = read_event_log(spark, awkward_dir)
    source = Arrivals(f"{tmp_path}/arrivals")
    for split_df in split_by_hash(log, "event_id"):
        write_chunks(split_df, source.folder, chunk_rows=700)
        await_queries(ingest.start_ingestion(spark, source, str(tmp_path)))
        simulate_crash_before_last_commit(tmp_path)
    assert_same_rows(
        ingest.read_events(spark, str(tmp_path)),
        standardise_and_deduplicate(log).drop("event_id"),
    )
    quarantined_df = ingest.read_quarantine(spark, str(tmp_path))
    invalid_df = get_invalid_rows(log).drop("event_id")
    assert Counter(map(repr, quarantined_df.collect())) == Counter(
        map(repr, invalid_df.collect())
    )


def test_ingestion_reads_each_row_once_and_keeps_duplicates_in_quarantine(
    spark, tmp_path
):
    source = Arrivals(f"{tmp_path}/arrivals")
    rows = [make_event("2019-10-01 10:00:00"), make_event("soon", brand=None)] * 3
    write_chunks(create_log_df(spark, rows).coalesce(1), source.folder, chunk_rows=4)
    await_queries(query := ingest.start_ingestion(spark, source, str(tmp_path)))
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)
    assert ingest.read_events(spark, str(tmp_path)).count() == 1
    assert (
        ingest.read_quarantine(spark, str(tmp_path))
        .select("event_time", "brand")
        .collect()
        == [("soon", None)] * 3
    )


def test_ingestion_backfill_groups_chunks_into_few_batches(spark, tmp_path):
    log = create_log_df(
        spark, [make_event("2019-10-01 10:00:00", user_id=n % 70) for n in range(120)]
    )
    source = backfill(log.coalesce(1), f"{tmp_path}/arrivals", chunk_rows=10)
    await_queries(query := ingest.start_ingestion(spark, source, str(tmp_path)))
    assert len(spark.read.parquet(source.folder).inputFiles()) == 12
    assert [progress.numInputRows for progress in query.recentProgress] == [40] * 3
    assert_same_rows(
        ingest.read_events(spark, str(tmp_path)),
        standardise_and_deduplicate(log).drop("event_id"),
    )


def test_ingestion_reads_csv_chunks(spark, small_dir, tmp_path):
    log = read_event_log(spark, small_dir)
    write_csv(log.drop("event_id").repartition(2), f"{tmp_path}/arrivals")
    await_queries(
        ingest.start_ingestion(
            spark, Arrivals(f"{tmp_path}/arrivals", "csv"), str(tmp_path)
        )
    )
    assert_same_rows(
        ingest.read_events(spark, str(tmp_path)),
        standardise_and_deduplicate(log.replace("", None)).drop("event_id"),
    )


@pytest.mark.parametrize("n_chunks", [5, pytest.param(40, marks=pytest.mark.slow)])
def test_batch_reads_only_affected_users_regardless_of_history_size(
    spark, tmp_path, n_chunks
):
    source = Arrivals(f"{tmp_path}/arrivals")
    log = create_log_df(
        spark,
        [
            make_event("2019-10-01 10:00:00", user_id=user_id)
            for user_id in range(10 * n_chunks)
        ],
    )
    write_chunks(log.coalesce(1), source.folder, chunk_rows=10)
    queries = features.start_feature_updates(spark, source, str(tmp_path))
    await_queries(*queries)
    for query, rows_per_user in zip(queries, (1, 2), strict=True):
        batch_metrics = [
            (progress.numInputRows, progress.stateOperators[0].numRowsUpdated)
            for progress in query.recentProgress
        ]
        assert batch_metrics == [(10 * rows_per_user, 10)] * n_chunks
    assert spark.read.parquet(f"{tmp_path}/features").count() == 10 * n_chunks


def test_feature_backfill_groups_chunks_into_few_batches(spark, tmp_path):
    log = create_log_df(
        spark,
        [
            make_event(f"2019-10-01 10:{n % 50:02}:00", user_id=n % 4)
            for n in range(120)
        ],
    )
    source = backfill(log.coalesce(1), f"{tmp_path}/arrivals", chunk_rows=10)
    await_queries(
        *(queries := features.start_feature_updates(spark, source, str(tmp_path)))
    )
    assert [len(query.recentProgress) for query in queries] == [3, 3]
    assert_same_rows(
        features.read_features(spark, str(tmp_path)), compute_current_features(log)
    )


@pytest.mark.parametrize("n_waves", [1, 2])
def test_backfill_state_store_count_scales_with_batch_size(spark, tmp_path, n_waves):
    n_stores = n_waves * spark.sparkContext.defaultParallelism
    log = create_log_df(
        spark,
        [
            make_event(f"2019-10-01 10:{n % 50:02}:00", user_id=n % 40)
            for n in range(15 * n_stores)
        ],
    )
    source = backfill(log.coalesce(1), f"{tmp_path}/arrivals")
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(3 * n_stores),
            "spark.cartcast.taskRows": "5",
        },
    ):
        queries = features.start_feature_updates(spark, source, str(tmp_path))
        queries.append(ingest.start_ingestion(spark, source, str(tmp_path)))
        await_queries(*queries)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * n_stores)
    assert [
        query.lastProgress.stateOperators[0].numShufflePartitions for query in queries
    ] == [n_stores] * 3
    assert_same_rows(
        features.read_features(spark, str(tmp_path)), compute_current_features(log)
    )


def test_features_match_batch_results_across_restarts(spark, awkward_dir, tmp_path):
    source = Arrivals(f"{tmp_path}/arrivals")
    assert features.read_features(spark, str(tmp_path)).isEmpty()
    for split_df in split_by_hash(read_event_log(spark, awkward_dir), "event_id"):
        write_chunks(split_df, source.folder, chunk_rows=700)
        await_queries(*features.start_feature_updates(spark, source, str(tmp_path)))
        cumulative_log = spark.read.parquet(source.folder)
        assert_same_rows(
            features.read_features(spark, str(tmp_path)),
            compute_current_features(cumulative_log),
        )
        simulate_crash_before_last_commit(tmp_path)


def test_high_volume_user_gets_exact_features_with_bounded_state(spark, tmp_path):
    source = Arrivals(f"{tmp_path}/arrivals")
    max_state_sizes = []
    for hour in (10, 11):
        times = [f"2019-10-01 {hour}:{n * hour % 60:02}:00" for n in range(1200)]
        hot_key_events = [
            make_event(time, user_id=0, user_session=f"s{n:04}")
            for n, time in enumerate(times)
        ]
        other_events = [
            make_event(times[user_id], user_id=user_id) for user_id in range(1, 20)
        ]
        write_chunks(
            create_log_df(spark, hot_key_events + other_events).coalesce(1),
            source.folder,
        )
        await_queries(*features.start_feature_updates(spark, source, str(tmp_path)))
        state = spark.read.format("statestore").load(f"{tmp_path}/checkpoints/features")
        max_state_sizes.append(state.selectExpr("max(length(value.buf))").first()[0])
        simulate_crash_before_last_commit(tmp_path)
    assert_same_rows(
        features.read_features(spark, str(tmp_path)),
        compute_current_features(spark.read.parquet(source.folder)),
    )
    assert max_state_sizes[1] < 1.1 * max_state_sizes[0]
    last_summaries = spark.read.parquet(f"{tmp_path}/summaries").filter("batch_id = 1")
    assert last_summaries.select("_metadata.file_name").distinct().count() == 2


def test_each_upload_is_scored_or_rejected_exactly_once(spark, medium_dir, tmp_path):
    uploads = read_uploads(spark, medium_dir)
    source = Arrivals(f"{tmp_path}/arrivals")
    model = tree_registry(spark, medium_dir).load().model
    for split_df in split_by_hash(uploads, "upload_id"):
        write_chunks(split_df, source.folder)
        await_queries(scoring.start_upload_scoring(spark, source, model, str(tmp_path)))
        simulate_crash_before_last_commit(tmp_path)
    parsed = parse_uploads(uploads)
    assert not parsed.rejected.isEmpty()
    assert_same_rows(scoring.read_rejections(spark, str(tmp_path)), parsed.rejected)
    assert_same_rows(
        scoring.read_predictions(spark, str(tmp_path)),
        score_uploads(model, parsed.events),
    )
