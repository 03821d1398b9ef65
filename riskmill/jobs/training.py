"""Train classifiers on a shared train/test split, compare them and save the best model."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import (
    EPOCH,
    array_of,
    with_columns,
    create_inline_table,
    literal,
    over,
    project,
)
from riskmill.operators import evaluation
from riskmill.operators.models import RiskModel, with_probabilities
from riskmill.operators.splitting import (
    SEED,
    TEST_SHARE,
    compute_label_distribution,
    stratified_split,
)
from riskmill.operators.stacking import with_column_names, unpivot_numeric
from riskmill.operators.stages import require_stage_location
from riskmill.operators.training import (
    TRAINERS,
    Trainer,
    TrainingSet,
    get_feature_columns,
)
from riskmill.parallel import map_concurrently
from riskmill.schema import CUSTOMER_ID, HOLDOUT_SCORE_TYPES, LABEL, MODEL_RUN_TYPES
from riskmill.sources import files
from riskmill.sources.scratch import checkpoint_df
from riskmill.sources.tables import (
    InputFormat,
    read_labelled_dataset,
    table_path,
    write_table,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Experiment:
    """Models trained on the same split, with a ``comparison`` of their test set metrics."""

    split: DataFrame
    trainers: Sequence[Trainer]
    models: Mapping[str, RiskModel]
    comparison: DataFrame

    def winner(self) -> RiskModel:
        """Return the model with the highest rounded AUC, breaking ties by trainer order."""
        best_row = self.comparison.filter("is_best").first()
        if best_row is None:
            raise ValueError("there are no labelled rows to choose a model on")
        return self.models[best_row.model_name]

    def predictions(self, model: RiskModel) -> DataFrame:
        """Return the model's probability and prediction for each training and test customer."""
        scored_df = project(
            model.transform(self.split), CUSTOMER_ID, LABEL, "split", "probability"
        )
        return with_columns(
            scored_df, prediction=f"int({evaluation.IS_PREDICTED_POSITIVE})"
        )


def evaluate_models(
    labelled_df: DataFrame, models: Mapping[str, RiskModel]
) -> DataFrame:
    """Compute metrics per ``model_name`` in a single scan of ``labelled_df``."""
    scored_df = unpivot_numeric(
        with_probabilities(labelled_df, models), list(models), LABEL
    )
    metrics_df = evaluation.evaluate(
        scored_df.withColumnRenamed("value", "probability"), ["column_no"]
    )
    return with_column_names(metrics_df, list(models), "model_name")


def run_experiment(
    labelled_df: DataFrame,
    trainers: Sequence[Trainer] = TRAINERS,
    exclude: Sequence[str] = (),
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> Experiment:
    """Split the labelled customers, fit all ``trainers`` concurrently and compare their models."""
    split_df = checkpoint_df(stratified_split(labelled_df, test_fraction, seed))
    training_set = TrainingSet.of(
        split_df.filter("split = 'train'"), get_feature_columns(labelled_df, exclude)
    )
    fitted_models = map_concurrently(
        labelled_df.sparkSession, lambda t: t.fit(training_set), trainers
    )
    models = {trainer.name: model for trainer, model in zip(trainers, fitted_models)}

    tie_breaker = f"array_position({array_of(map(literal, models))}, model_name)"
    ranked_df = with_columns(
        evaluate_models(split_df.filter("split = 'test'"), models),
        train_rows=f"{sum(training_set.class_counts.values())}L",
        test_rows="positives + negatives",
        is_best=f"row_number() {over([], f'roc_auc DESC NULLS LAST, {tie_breaker}')} = 1",
    )
    metric_columns = (*evaluation.CONFUSION_COLUMNS, *evaluation.METRICS, "roc_auc")
    comparison_df = project(
        ranked_df, "model_name", "train_rows", "test_rows", *metric_columns, "is_best"
    )
    return Experiment(split_df, trainers, models, checkpoint_df(comparison_df))


def write_runs_report(experiment: Experiment, report_dir: str) -> None:
    """Write ``runs.json``: class balance, and each model's parameters, metrics and class report."""
    class_balance = [
        row.asDict() for row in compute_label_distribution(experiment.split).collect()
    ]
    for entry in class_balance:
        logger.info("Class balance: %s", entry)

    runs = {}
    for trainer in experiment.trainers:
        runs[trainer.name] = {
            "parameters": asdict(trainer) | {"class_weight": trainer.class_weight},
            "features": experiment.models[trainer.name].features,
            "class_report": [],
        }
    for row in experiment.comparison.collect():
        runs[row.model_name]["metrics"] = row.asDict()
        logger.info("Hold-out metrics: %s", row.asDict())
    for row in evaluation.classification_report(
        experiment.comparison, ["model_name"]
    ).collect():
        runs[row.model_name]["class_report"].append(row.asDict())

    report_json = json.dumps({"class_balance": class_balance, "runs": runs}, indent=2)
    files.write_text(
        experiment.split.sparkSession, f"{report_dir}/runs.json", report_json
    )


def log_runs(experiment: Experiment, data_dir: str) -> None:
    """Append the runs to ``model_runs`` and ``holdout_scores``, which the evaluation queries read.

    Run IDs start from the current timestamp and increase in trainer order. Scores are written
    first, so every run in ``model_runs`` has a complete set of scores.
    """
    spark = experiment.split.sparkSession
    now = datetime.now(timezone.utc)
    first_run_id = (now - EPOCH) // timedelta(microseconds=1)
    model_names = list(experiment.models)
    holdout_df = with_probabilities(
        experiment.split.filter("split = 'test'"), experiment.models
    )
    scores_df = with_columns(
        unpivot_numeric(holdout_df, model_names, CUSTOMER_ID, LABEL),
        run_id=f"{first_run_id}L + column_no",
        probability="value",
    )
    runs = [
        (first_run_id + i, first_run_id, name, now)
        for i, name in enumerate(model_names)
    ]
    for table_name, df in (
        ("holdout_scores", project(scores_df, *HOLDOUT_SCORE_TYPES)),
        ("model_runs", create_inline_table(spark, MODEL_RUN_TYPES, runs)),
    ):
        df.write.parquet(table_path(data_dir, table_name), mode="append")


def train_model(labelled_df: DataFrame, trainer: Trainer, output_dir: str) -> DataFrame:
    """Train one model, save it and its run report to ``output_dir``, and return its predictions."""
    experiment = run_experiment(labelled_df, [trainer])
    write_runs_report(experiment, output_dir)
    model = experiment.models[trainer.name]
    model.write().overwrite().save(f"{output_dir}/model")
    return experiment.predictions(model)


def train_and_select(
    spark: SparkSession,
    dataset_path: str,
    report_dir: str,
    model_path: str,
    dataset_format: InputFormat = "csv",
    trainers: Sequence[Trainer] = TRAINERS,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Train the classifiers, save the best model, and write and return their comparison.

    Selection and reporting use the same holdout set, so the best model's metrics are slightly
    optimistic.
    """
    comparison_path = f"{report_dir}/model_comparison"
    files.validate_no_input_overwrite(spark, dataset_path, comparison_path, model_path)
    files.validate_no_input_overwrite(spark, report_dir, model_path)
    require_stage_location(spark, model_path)
    labelled_df = read_labelled_dataset(spark, dataset_path, dataset_format)
    experiment = run_experiment(labelled_df, trainers, exclude)
    write_runs_report(experiment, report_dir)
    log_runs(experiment, report_dir)
    ranked_df = experiment.comparison.sort(["roc_auc", "is_best"], ascending=False)
    write_table(ranked_df.coalesce(1), comparison_path)
    best_model = experiment.winner()
    best_model.write().overwrite().save(model_path)
    logger.info("Saved %s to %s", best_model.version, model_path)
    return experiment.comparison
