"""Jobs for explainable models: a scorecard, and boosted trees with Shapley values."""

from pyspark.sql import DataFrame

from riskmill.functions.numbers import logistic
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    literal,
    over,
    project,
)
from riskmill.jobs.training import write_runs_report, run_experiment
from riskmill.operators.evaluation import IS_PREDICTED_POSITIVE
from riskmill.operators.explanations import tree_nodes, with_contributions
from riskmill.operators.models import TreeModel
from riskmill.operators.scorecard import Scorecard
from riskmill.operators.stacking import with_column_names
from riskmill.operators.training import (
    GBTTrainer,
    get_feature_columns,
    compute_task_count,
)
from riskmill.schema import CUSTOMER_ID, LABEL
from riskmill.sources.tables import write_and_reload, write_table

_PASSTHROUGH_COLUMNS = (CUSTOMER_ID, LABEL, "split")
# Each task first builds tree lookup tables, which takes about as long as explaining this many rows.
_MIN_EXPLAINED_ROWS = 25_000


def build_scorecard(
    labelled: DataFrame, output_dir: str, trainer: Scorecard = Scorecard()
) -> DataFrame:
    """Fit a scorecard on the training split and return each customer's WoE values and probability.

    Writes the ``model``, a human-readable ``scorecard`` CSV and ``runs.json`` to ``output_dir``.
    """
    experiment = run_experiment(labelled, [trainer])
    write_runs_report(experiment, output_dir)
    model = experiment.models[trainer.name]
    model.write().overwrite().save(f"{output_dir}/model")
    write_table(model.card(labelled.sparkSession), f"{output_dir}/scorecard")
    return project(
        model.transform(experiment.split),
        *_PASSTHROUGH_COLUMNS,
        woe_values=array_of(map(model.encoder.woe, model.features)),
        probability="probability",
        prediction=f"int({IS_PREDICTED_POSITIVE})",
    )


def explain_boosted_model(
    labelled: DataFrame, output_dir: str, trainer: GBTTrainer = GBTTrainer()
) -> DataFrame:
    """Fit boosted trees and return per-feature contributions to each customer's log-odds.

    Writes the ``model``, ``tree_nodes``, ``contributions``, a feature importance CSV
    (``influence``) and ``runs.json`` to ``output_dir``. An auditor can recompute the contributions
    from the tree nodes.
    """
    experiment = run_experiment(labelled, [trainer])
    feature_cols = get_feature_columns(labelled)
    write_runs_report(experiment, output_dir)
    model = experiment.models[trainer.name]
    split_df = experiment.split
    model.write().overwrite().save(f"{output_dir}/model")
    if isinstance(model, TreeModel):
        nodes_df = write_and_reload(
            tree_nodes(labelled.sparkSession, model), f"{output_dir}/tree_nodes"
        )
        repartitioned_df = split_df.repartition(
            compute_task_count(split_df.count(), _MIN_EXPLAINED_ROWS), CUSTOMER_ID
        )
        explained_df = with_contributions(
            repartitioned_df, model, nodes_df, feature_cols, *_PASSTHROUGH_COLUMNS
        )
    else:
        intercept = literal(model.terms[0].weight)
        zeros = f"array_repeat(0D, {len(feature_cols)})"
        explained_df = with_columns(
            split_df, log_odds=intercept, base_value=intercept, contributions=zeros
        )
    output_cols = ("probability", "log_odds", "base_value", "contributions")
    explained_df = project(
        with_columns(explained_df, probability=logistic("log_odds")),
        *_PASSTHROUGH_COLUMNS,
        *output_cols,
    )
    explained_df = write_and_reload(explained_df, f"{output_dir}/contributions")

    contributions_df = explained_df.selectExpr(
        "posexplode(contributions) AS (column_no, part)"
    )
    importance_df = aggregate(
        contributions_df, "column_no", mean_contribution="avg(abs(part))"
    )
    rank_expr = f"row_number() {over([], 'mean_contribution DESC, feature')}"
    write_table(
        with_columns(
            with_column_names(importance_df, feature_cols, "feature"), rank_no=rank_expr
        ),
        f"{output_dir}/influence",
    )
    return explained_df
