"""Tests for resuming batch jobs after an interruption."""

from datetime import date

import pytest

from riskmill.functions.sql import with_columns
from riskmill.jobs import end_to_end
from riskmill.jobs.end_to_end import STAGES, StageNotFinishedError, RiskScoringPipeline
from riskmill.jobs.incremental import FeatureTable
from riskmill.operators.features import customer_features
from riskmill.operators.training import LogisticTrainer
from riskmill.sources.keyed_table import KeyedTable
from riskmill.sources.tables import read_table
from tests.support.brute_force import pairwise_auc
from tests.support.compare import assert_tables_equal, to_sorted_rows
from tests.support.rows import make_payment, transactions

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def _raise_interrupted(*args, **kwargs):
    raise InterruptedError


def test_incremental_features_match_full_recompute(spark, tmp_path, monkeypatch):
    first_batch = [
        make_payment("ann", 1.0),
        make_payment("ann", 9.0),
        make_payment("idle"),
    ]
    second_batch = [
        make_payment("ann", 2.0, "2023-12-01T00:00:00Z"),
        make_payment("new"),
        make_payment(None),
    ]
    table = FeatureTable(spark, str(tmp_path))
    assert table.read().count() == 0
    table.apply(transactions(spark, first_batch), JANUARY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", _raise_interrupted)
        table.apply(transactions(spark, second_batch), FEBRUARY)
    for payments, batch_date in (
        (first_batch, JANUARY),
        (second_batch, FEBRUARY),
        (second_batch, FEBRUARY),
    ):
        table.apply(transactions(spark, payments), batch_date)

    stored_df = table.read()
    expected_df = customer_features(transactions(spark, first_batch + second_batch))
    assert_tables_equal(stored_df.drop("last_delivery"), expected_df)
    last_batch_dates = to_sorted_rows(stored_df.select("customer_id", "last_delivery"))
    assert last_batch_dates == [("ann", FEBRUARY), ("idle", JANUARY), ("new", FEBRUARY)]
    with pytest.raises(ValueError, match="older than the last"):
        table.apply(transactions(spark, first_batch), date(2024, 1, 15))


def test_batch_replay_accepts_reordered_rows_and_rejects_changed_rows(spark, tmp_path):
    payments = [make_payment("ann", 1.0), make_payment("bo", 2.0, batch_id=None)]
    table = FeatureTable(spark, str(tmp_path))
    table.apply(transactions(spark, payments), JANUARY)
    paths_before_replay = sorted(tmp_path.rglob("*"))
    table.apply(transactions(spark, payments[::-1]), JANUARY)
    with pytest.raises(ValueError, match="other rows is stored under 2024-01-01"):
        table.apply(
            transactions(spark, [payments[0], make_payment("bo", 3.0)]), JANUARY
        )
    assert sorted(tmp_path.rglob("*")) == paths_before_replay


def _count_input_records(spark, job_group: str) -> int:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def test_small_batch_avoids_full_history_scan(spark, tmp_path):
    base_df = transactions(spark, [make_payment()]).crossJoin(
        spark.range(200_000, numPartitions=2)
    )
    customer_id_expr = "IF(id < 3000, 'heavy', concat('c', id % 10000))"
    history_df = with_columns(
        base_df, customer_id=customer_id_expr, amount="double(id % 997)"
    ).drop("id")
    batch_df = transactions(
        spark,
        [make_payment("c7", 5.0), make_payment("heavy", 5.0), make_payment("new")],
    )
    table = FeatureTable(spark, str(tmp_path), heavy_rows=3000)
    table.apply(history_df, JANUARY)

    spark.sparkContext.setJobGroup("small delivery", "")
    table.apply(batch_df, FEBRUARY)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert 0 < _count_input_records(spark, "small delivery") < 50_000
    expected_df = customer_features(history_df.unionByName(batch_df))
    assert_tables_equal(table.read().drop("last_delivery"), expected_df)


def test_pipeline_resumes_and_ignores_incomplete_stage_output(
    spark, data_dir, tmp_path, monkeypatch
):
    source_df = read_table(spark, data_dir, "raw_transactions")
    source_df.write.parquet(f"{tmp_path}/in")
    pipeline = RiskScoringPipeline(
        spark, f"{tmp_path}/in", f"{tmp_path}/work", "parquet", [LogisticTrainer()]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "train_and_select", _raise_interrupted)
        pipeline.run()
    assert [pipeline.is_finished(stage) for stage in STAGES] == [True, False, False]
    with pytest.raises(StageNotFinishedError):
        pipeline.run_stage("score")

    monkeypatch.setattr(end_to_end, "build_labelled_dataset", _raise_interrupted)
    scores = pipeline.run().toPandas()

    assert (
        scores["customer_id"].is_unique
        and scores["risk_probability"].between(0, 1).all()
    )
    assert set(scores["model_version"]) == {"LogisticRegression_v1"}
    assert scores["proxy_label"].isna().any()
    assert pairwise_auc(scores["proxy_label"], scores["risk_probability"]) >= 0.95

    source_df.limit(1).write.parquet(f"{tmp_path}/in", mode="append")
    assert not any(pipeline.is_finished(stage) for stage in STAGES)
