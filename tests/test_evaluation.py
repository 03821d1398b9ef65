import numpy as np
import pandas as pd
import pytest

from riskmill.jobs.comparison import write_model_comparison
from riskmill.operators import evaluation
from riskmill.plans import estimates, evaluation_sql
from riskmill.schema import HOLDOUT_SCORE_TYPES, MODEL_RUN_TYPES
from tests.support.brute_force import pairwise_auc
from tests.support.compare import assert_rows_equal, collect_by_key, run_duckdb_query
from tests.support.rows import create_df, parse_utc

SCHEMA = "is_high_risk int, probability double"


def test_binary_metrics_use_high_risk_as_positive_class(spark):
    rows = [(1, 0.9)] * 22 + [(0, 0.6)] + [(0, 0.5)] * 726
    metrics_df = evaluation.binary_metrics(create_df(spark, SCHEMA, rows))
    assert_rows_equal(metrics_df, [(22, 1, 0, 726, 0.9987, 0.9565, 1, 0.9778)])


def test_roc_auc_counts_tied_pairs_as_half(spark):
    rows = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]
    assert_rows_equal(
        evaluation.roc_auc(create_df(spark, SCHEMA, rows)), [(2, 2, 0.875)]
    )


@pytest.mark.parametrize(
    "middle_crowd", [False, True], ids=["binned", "too close for bins"]
)
def test_roc_auc_is_accurate_for_clustered_scores(spark, middle_crowd):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 600)
    signal = (rng.random(600) + 0.3 * labels) / 1.3
    scores_by_run = {
        "even": signal,
        "near 0": signal**40,
        "near 1": 1 - 1e-9 * signal,
        "tied": signal.round(1),
    }
    if middle_crowd:
        scores_by_run["middle"] = 0.5 + 1e-13 * signal
    rows = [
        (run, int(y), p)
        for run, scores in scores_by_run.items()
        for y, p in zip(labels, scores)
    ]
    scored_df = create_df(
        spark, f"run string, {SCHEMA}", [*rows, ("one class", 1, 0.5)]
    )

    exact = collect_by_key(evaluation.roc_auc(scored_df, ["run"]), "run")
    estimated = collect_by_key(evaluation.approx_roc_auc(scored_df, ["run"]), "run")

    assert (
        exact["one class"].roc_auc is None
        and estimated["one class"].auc_estimate is None
    )
    for run, scores in scores_by_run.items():
        assert exact[run].roc_auc == pytest.approx(
            pairwise_auc(labels, scores), abs=5.01e-5
        )
        assert estimated[run].auc_estimate == pytest.approx(
            pairwise_auc(labels, scores), abs=0.005
        )


def test_approx_roc_auc_falls_back_to_exact_only_for_runs_with_clustered_scores(spark):
    label_ranks = [(0, 1), (1, 2), (0, 3), (0, 4)]
    rows = [("spread", label, rank / 5) for label, rank in label_ranks]
    rows += [(None, label, 0.5 + rank / 1e9) for label, rank in label_ranks]
    auc_df = evaluation.approx_roc_auc(
        create_df(spark, f"run string, {SCHEMA}", rows), ["run"]
    )
    assert_rows_equal(auc_df, [(None, 1, 3, 0.3333), ("spread", 1, 3, 1 / 3)])


def test_approx_roc_auc_matches_reference_sql_for_stored_runs(spark, data_dir):
    actual = collect_by_key(estimates.approx_roc_auc(spark, data_dir), "run_id")
    expected = run_duckdb_query(evaluation_sql.ROC_AUC, data_dir).to_pylist()
    assert len(actual) == len(expected)
    for run in expected:
        assert tuple(actual[run["run_id"]]) == pytest.approx(
            tuple(run.values()), abs=0.005
        )


def test_classification_report_omits_absent_class(spark):
    counts = evaluation.confusion_counts(create_df(spark, SCHEMA, [(0, 0.1), (0, 0.2)]))
    assert_rows_equal(
        evaluation.classification_report(counts),
        [
            ("0", 1, 1, 1, 2),
            ("accuracy", None, None, 1, 2),
            ("macro avg", 1, 1, 1, 2),
            ("weighted avg", 1, 1, 1, 2),
        ],
    )


def test_model_comparison_breaks_ties_by_earliest_run_and_sorts_by_rank(
    spark, tmp_path
):
    day_by_run = {7: "03", 8: "01", 9: "02"}
    runs = [
        (run, 1, f"model {run}", parse_utc(f"2024-01-{day}"))
        for run, day in day_by_run.items()
    ]
    scores = [
        (run, f"c{label}", label, float(label))
        for run in day_by_run
        for label in (0, 1)
    ]
    input_dfs = create_df(spark, HOLDOUT_SCORE_TYPES, scores), create_df(
        spark, MODEL_RUN_TYPES, runs
    )
    comparison_df = write_model_comparison(*input_dfs, str(tmp_path))
    assert_rows_equal(
        evaluation.select_best_runs(comparison_df), [(1, 8, "model 8", 1, 1, 3)]
    )
    report_pdf = pd.concat(map(pd.read_csv, sorted(tmp_path.glob("*.csv"))))
    assert list(report_pdf["run_id"]) == [8, 9, 7]
