"""Score customers from raw transactions in three stages, persisting each stage's output."""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import project
from riskmill.jobs.datasets import build_labelled_dataset
from riskmill.jobs.training import train_and_select
from riskmill.operators.models import load_model
from riskmill.operators.scoring import DECISION_COLUMNS, score
from riskmill.operators.training import TRAINERS, Trainer
from riskmill.schema import CUSTOMER_ID, LABEL, RFM_FEATURES
from riskmill.sources import files
from riskmill.sources.tables import InputFormat, read_labelled_dataset, write_table

logger = logging.getLogger(__name__)

STAGES = ("label", "train", "score")


class StageNotFinishedError(RuntimeError):
    """Raised when a required stage output is missing, incomplete or stale."""


@dataclass(frozen=True)
class RiskScoringPipeline:
    """Resumable labelling, training and scoring pipeline that stores all outputs in ``work_dir``.

    Each stage invalidates its completion marker (under ``receipts``) before writing, then writes a
    new marker recording its input ID. Output is used only if that ID matches the current upstream
    state.
    """

    spark: SparkSession
    input_path: str
    work_dir: str
    input_format: InputFormat = "csv"
    trainers: Sequence[Trainer] = TRAINERS

    def run(self) -> DataFrame:
        """Run any incomplete or stale stages and return the scores."""
        for stage in STAGES:
            if self.is_finished(stage):
                logger.info("The stage %s is finished already", stage)
            else:
                self.run_stage(stage)
        return self.scores()

    def run_stage(self, stage: str) -> None:
        """Run or rerun one stage, invalidating later ones. The upstream stage must be complete."""
        if stage not in STAGES:
            raise ValueError(f"the stage must be one of {STAGES}, not {stage!r}")
        input_id = self._source_of(stage)
        if input_id is None:
            raise StageNotFinishedError(f"the stage before {stage} has not finished")
        files.write_text(self.spark, self._receipt_path(stage), "{}")
        {"label": self._label, "train": self._train, "score": self._score}[stage]()
        marker = {"made_from": input_id, "output_id": uuid.uuid4().hex}
        files.write_text(self.spark, self._receipt_path(stage), json.dumps(marker))

    def is_finished(self, stage: str) -> bool:
        """Return whether a stage's output is complete and was built from the current input."""
        return self._output_id(stage) is not None

    def scores(self) -> DataFrame:
        """Return the RFM features, proxy label and decision for each customer."""
        if not self.is_finished("score"):
            raise StageNotFinishedError("the stage score has not finished")
        return self.spark.read.parquet(f"{self.work_dir}/scores")

    def _label(self) -> None:
        build_labelled_dataset(
            self.spark,
            self.input_path,
            f"{self.work_dir}/dataset",
            self.input_format,
            "parquet",
        )

    def _train(self) -> None:
        dataset_path, report_dir, model_path = (
            f"{self.work_dir}/{name}" for name in ("dataset", "report", "model")
        )
        train_and_select(
            self.spark, dataset_path, report_dir, model_path, "parquet", self.trainers
        )

    def _score(self) -> None:
        model = load_model(self.spark, f"{self.work_dir}/model")
        customers_df = read_labelled_dataset(
            self.spark, f"{self.work_dir}/dataset", "parquet"
        )
        decisions_df = score(
            customers_df.withColumnRenamed(LABEL, "proxy_label"), model
        )
        scores_df = project(
            decisions_df, CUSTOMER_ID, *RFM_FEATURES, "proxy_label", *DECISION_COLUMNS
        )
        write_table(scores_df, f"{self.work_dir}/scores", "parquet")
        logger.info("Scored all customers with %s", model.version)

    def _receipt_path(self, stage: str) -> str:
        return f"{self.work_dir}/receipts/{stage}.json"

    def _source_of(self, stage: str) -> str | None:
        stage_index = STAGES.index(stage)
        if stage_index == 0:
            return files.compute_fingerprint(self.spark, self.input_path)
        return self._output_id(STAGES[stage_index - 1])

    def _output_id(self, stage: str) -> str | None:
        if not files.exists(self.spark, self._receipt_path(stage)):
            return None
        try:
            marker = json.loads(files.read_text(self.spark, self._receipt_path(stage)))
        except json.JSONDecodeError:
            return None
        is_current = marker and marker["made_from"] == self._source_of(stage)
        return marker["output_id"] if is_current else None
