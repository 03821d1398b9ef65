"""Streaming results match batch results despite out-of-order input, restarts and replays."""

import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskmill.operators.preprocessing import Preprocessor
from riskmill.operators.stages import ModelNotFoundError
from riskmill.plans import preparation_sql, scoring_sql, streams_sql
from riskmill.plans.preparation import ROW_KEYS, SCALED_NAMES, history
from riskmill.plans.scoring import IN_SERVICE
from riskmill.schema import CATEGORY_COLUMNS, MONEY_COLUMNS
from riskmill.sources.tables import table_path, read_transaction_table
from riskmill.streaming.base import StreamJob
from riskmill.streaming.requests import (
    LatestScoreStream,
    ScoringMonitorStream,
    ScoringStream,
)
from riskmill.streaming.transactions import (
    DailyFraudStream,
    ExportIngestStream,
    PreprocessStream,
    RfmStream,
)
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_duckdb_query,
)
from tests.support.rows import body


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("data"))


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "in").mkdir()
    return str(tmp_path / "in"), str(tmp_path / "out")


def _run_with_lost_commit(
    job: StreamJob, input_path: str, kept_whole: str | None = None
):
    """Stream ``input_path`` in two shuffled batches, deleting the first commit to force a replay.

    If ``kept_whole`` names a column, rows sharing a value in it go into the same batch.
    """
    table = pq.read_table(input_path)
    table = table.take(np.random.default_rng(0).permutation(len(table)))
    batch_ids = (
        table[kept_whole].to_numpy() if kept_whole else np.arange(len(table))
    ) % 2
    pq.write_table(table.filter(batch_ids == 0), f"{job.source_path}/first.parquet")
    job.start().awaitTermination()
    for commit_file in Path(job.output_dir, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    pq.write_table(table.filter(batch_ids == 1), f"{job.source_path}/second.parquet")
    return job.catch_up()


@pytest.mark.parametrize(
    "stream, definition",
    [(RfmStream, "CUSTOMER_RFM_STREAM"), (DailyFraudStream, "DAILY_FRAUD_STREAM")],
)
def test_transaction_aggregates_match_batch(spark, tables, folders, stream, definition):
    actual = _run_with_lost_commit(
        stream(spark, *folders), table_path(tables, "raw_transactions")
    )
    assert_tables_equal(
        actual, run_duckdb_query(getattr(streams_sql, definition), tables)
    )


@pytest.mark.parametrize(
    "stream, definition",
    [
        (LatestScoreStream, "LATEST_CUSTOMER_SCORE_STREAM"),
        (ScoringMonitorStream, "SCORING_MONITOR_STREAM"),
    ],
)
def test_request_aggregates_match_batch(spark, tables, folders, stream, definition):
    job = stream(spark, *folders, table_path(tables, "model_terms"), IN_SERVICE)
    actual = _run_with_lost_commit(job, table_path(tables, "score_requests"))
    assert_tables_equal(
        actual, run_duckdb_query(getattr(streams_sql, definition), tables)
    )


def test_each_request_is_scored_or_rejected_exactly_once(spark, tables, folders):
    job = ScoringStream(spark, *folders, table_path(tables, "model_terms"), IN_SERVICE)
    actual = _run_with_lost_commit(job, table_path(tables, "score_requests"))
    assert_tables_equal(
        actual, run_duckdb_query(streams_sql.SCORE_REQUESTS_STREAM, tables)
    )
    violations = job.output("rejections").selectExpr("request_id", "inline(violations)")
    assert_tables_equal(
        violations, run_duckdb_query(scoring_sql.REQUEST_VIOLATIONS, tables)
    )


def test_backlog_is_processed_in_bounded_batches(spark, tables, folders):
    requests = pq.read_table(table_path(tables, "score_requests"))
    for part, indices in enumerate(np.array_split(np.arange(len(requests)), 3)):
        pq.write_table(requests.take(indices), f"{folders[0]}/{part}.parquet")
    terms_path = table_path(tables, "model_terms")
    job = ScoringStream(spark, *folders, terms_path, IN_SERVICE, max_bytes_per_batch=1)
    job.start().awaitTermination()
    (uncommitted_dir := Path(folders[1], "responses", "batch_no=3")).mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("half-written")
    assert len(list(uncommitted_dir.parent.glob("*/_SUCCESS"))) == 3
    assert_tables_equal(
        job.result(), run_duckdb_query(streams_sql.SCORE_REQUESTS_STREAM, tables)
    )


def test_compacted_output_supersedes_earlier_batch_files(spark, tables, folders):
    requests = pq.read_table(table_path(tables, "score_requests"))
    parts = [
        requests.take(indices)
        for indices in np.array_split(np.arange(len(requests)), 5)
    ]
    terms_path = table_path(tables, "model_terms")
    job = ScoringStream(
        spark, *folders, terms_path, IN_SERVICE, max_files_per_batch=1, compact_every=2
    )
    for i in range(3):
        pq.write_table(parts[i], f"{folders[0]}/{i}.parquet")
    job.start().awaitTermination()
    # Delete the commit of the batch that triggered compaction to force its replay.
    for commit_file in Path(folders[1], "checkpoint", "commits").glob("*2*"):
        commit_file.unlink()
    for i in range(3, 5):
        pq.write_table(parts[i], f"{folders[0]}/{i}.parquet")
    job.start().awaitTermination()

    compacted_dir = Path(folders[1], "responses-compacted")
    assert len(list(compacted_dir.glob("*/*.parquet"))) == 2
    (uncommitted_dir := compacted_dir / "before_batch=000000000005").mkdir()
    superseded_files = Path(folders[1], "responses").glob("batch_no=[0-3]/*.parquet")
    for ignored_file in [*superseded_files, uncommitted_dir / "part-0.parquet"]:
        ignored_file.write_text("damage made up for the test")
    assert_tables_equal(
        job.result(), run_duckdb_query(streams_sql.SCORE_REQUESTS_STREAM, tables)
    )
    violations = job.output("rejections").selectExpr("request_id", "inline(violations)")
    assert_tables_equal(
        violations, run_duckdb_query(scoring_sql.REQUEST_VIOLATIONS, tables)
    )


def test_scoring_stream_fails_to_start_without_model(spark, folders, tmp_path):
    with pytest.raises(ModelNotFoundError):
        ScoringStream(spark, *folders, str(tmp_path / "absent")).start()
    assert not Path(folders[1]).exists()


def test_preprocess_stream_matches_batch(spark, tables, folders, tmp_path):
    preprocessor = Preprocessor(MONEY_COLUMNS, CATEGORY_COLUMNS, "minmax", ROW_KEYS)
    preprocessor.fit_and_save(
        history(read_transaction_table(spark, tables)), f"{tmp_path}/stage"
    )
    job = PreprocessStream(spark, *folders, f"{tmp_path}/stage")
    actual = _run_with_lost_commit(job, table_path(tables, "raw_transactions"))
    expected = run_duckdb_query(streams_sql.PREPROCESS_STREAM, tables)
    assert_tables_equal(actual.withColumnsRenamed(SCALED_NAMES), expected)


def test_exports_are_ingested_exactly_once(spark, tables, folders):
    job = ExportIngestStream(spark, *folders)
    file_stats = _run_with_lost_commit(
        job, table_path(tables, "export_lines"), kept_whole="file_id"
    )
    assert_tables_equal(
        file_stats, run_duckdb_query(streams_sql.CSV_INGEST_STREAM, tables)
    )
    assert_tables_equal(
        job.output("transactions"), run_duckdb_query(preparation_sql.CSV_INGEST, tables)
    )
    assert job.output("quarantine").count() == sum(
        r.quarantined_count for r in file_stats.collect()
    )


def test_export_ingest_supports_csv_source(spark, folders):
    # Synthetic export with a truncated last line.
    Path(folders[0], "till.csv").write_text(
        'amount,customer_id\n2.5,ann\n\n4,"cut of\n'
    )
    file_stats = ExportIngestStream(spark, *folders, source_format="csv").catch_up()
    assert_rows_equal(file_stats.drop("file_id"), [(3, 1, 1, 1, 1, 2.5)])


def test_running_stream_scores_json_files_on_arrival(spark, tables, folders, tmp_path):
    terms_path = table_path(tables, "model_terms")
    job = ScoringStream(spark, *folders, terms_path, IN_SERVICE, source_format="json")
    query = job.start(interval="100 milliseconds")
    try:
        for request_id in (1, 2):
            request = {"request_id": request_id, "requested_at": "2024-01-01T09:00:00"}
            staged_file = tmp_path / f"{request_id}.json"
            staged_file.write_text(json.dumps(request | {"request_body": body()}))
            staged_file.rename(Path(job.source_path, staged_file.name))
            query.processAllAvailable()
    finally:
        query.stop()
    timestamp = datetime(2024, 1, 1, 9)
    assert_rows_equal(
        job.result().select("request_id", "requested_at"),
        [(1, timestamp), (2, timestamp)],
    )
