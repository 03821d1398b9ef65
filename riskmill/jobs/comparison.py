"""Model comparison report that ranks previous training runs."""

from pyspark.sql import DataFrame

from riskmill.operators.evaluation import compare_runs, filter_valid_scores
from riskmill.sources.scratch import checkpoint_df
from riskmill.sources.tables import write_table


def write_model_comparison(
    holdout_scores_df: DataFrame, runs_df: DataFrame, path: str
) -> DataFrame:
    """Write per-run metrics to CSV, sorted by ``round_id`` and rank, and return the metrics."""
    comparison_df = checkpoint_df(
        compare_runs(filter_valid_scores(holdout_scores_df), runs_df)
    )
    write_table(comparison_df.orderBy("round_id", "rank_no"), path)
    return comparison_df
