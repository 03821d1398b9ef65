"""DuckDB reference SQL for the queries in ``evaluation``."""

from riskmill.plans.shared_sql import round_half_even

_SCORES = (
    "(FROM holdout_scores WHERE is_high_risk IN (0, 1) AND probability BETWEEN 0 AND 1)"
)

_PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
_RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"


def _confusion_counts_sql(actual_positive: str, predicted_positive: str) -> str:
    return f"""
        count(*) FILTER (({actual_positive}) AND ({predicted_positive})) AS tp,
        count(*) FILTER (NOT ({actual_positive}) AND ({predicted_positive})) AS fp,
        count(*) FILTER (({actual_positive}) AND NOT ({predicted_positive})) AS fn,
        count(*) FILTER (NOT ({actual_positive}) AND NOT ({predicted_positive})) AS tn"""


def metrics_sql(scores_table: str, group_key: str, score_expr: str) -> str:
    """Build SQL for confusion counts, rounded metrics and rank-sum ROC AUC per ``group_key``."""
    return f"""(
    SELECT {group_key}, {_confusion_counts_sql("is_high_risk = 1", "probability > 0.5")},
        tp + fn AS positives, fp + tn AS negatives,
        {round_half_even("(tp + tn) / count(*)", 4)} AS accuracy,
        {round_half_even(_PRECISION, 4)} AS "precision",
        {round_half_even(_RECALL, 4)} AS recall,
        {round_half_even(_F1, 4)} AS f1,
        sum(mid_rank * is_high_risk) - positives * (positives + 1) / 2 AS wins,
        {round_half_even("wins / nullif(positives * negatives, 0)", 4)} AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY {score_expr})
            + (count(*) OVER (PARTITION BY {group_key}, {score_expr}) - 1) / 2 AS mid_rank
        FROM {scores_table})
    GROUP BY {group_key})"""


_RUN_METRICS = metrics_sql(_SCORES, "run_id", "probability")

BINARY_METRICS = f"""
SELECT run_id, tp, fp, fn, tn, accuracy, "precision", recall, f1 FROM {_RUN_METRICS}"""

ROC_AUC = f"SELECT run_id, positives, negatives, roc_auc FROM {_RUN_METRICS}"

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, c, {_confusion_counts_sql("is_high_risk = c", "(probability > 0.5)::INT = c")},
        {_PRECISION} AS p, {_RECALL} AS r, {_F1} AS f, tp + fn AS n
    FROM (SELECT *, unnest([0, 1]) AS c FROM {_SCORES})
    GROUP BY run_id, c HAVING tp + fp + fn > 0)
SELECT run_id, c::VARCHAR AS entry, p AS "precision", r AS recall, f AS f1, n AS support
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
    sum(n)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(tp) / sum(n), sum(n)::BIGINT FROM classes GROUP BY run_id
"""

MODEL_COMPARISON = f"""
SELECT run_id, round_id, model_name, accuracy, "precision", recall, f1, roc_auc,
    (row_number() OVER (
        PARTITION BY round_id ORDER BY roc_auc DESC NULLS LAST, started_at, run_id))::INT AS rank_no
FROM {_RUN_METRICS} JOIN model_runs USING (run_id)"""

BEST_MODEL = f"""
SELECT round_id, run_id, model_name, roc_auc,
    lead(roc_auc) OVER (PARTITION BY round_id ORDER BY rank_no) AS runner_up_auc,
    count(*) OVER (PARTITION BY round_id) AS candidate_count
FROM ({MODEL_COMPARISON}) QUALIFY rank_no = 1"""

THRESHOLD_SWEEP = f"""
SELECT run_id, cut::INT AS threshold_percent,
    {_confusion_counts_sql("is_high_risk = 1", "probability >= cut / 100")},
    {_PRECISION} AS "precision", {_RECALL} AS recall, {_F1} AS f1
FROM (SELECT *, unnest(range(1, 100)) AS cut FROM {_SCORES}) GROUP BY run_id, cut"""

SCORE_CALIBRATION = f"""
SELECT run_id, band::INT AS band_no,
    count(*) FILTER (inside) AS row_count,
    count(*) FILTER (inside AND is_high_risk = 1) AS positive_count,
    avg(probability) FILTER (inside) AS avg_probability,
    positive_count / nullif(row_count, 0) AS observed_rate
FROM (
    SELECT *, band = least(floor(10 * probability), 9) AS inside
    FROM (SELECT *, unnest(range(10)) AS band FROM {_SCORES}))
GROUP BY run_id, band"""
