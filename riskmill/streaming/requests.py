"""Streaming jobs for scoring requests. Each loads its model at startup and fails if it's missing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskmill.operators.models import load_model
from riskmill.operators.monitoring import hourly_activity, latest_decisions
from riskmill.operators.scoring import answer_requests, rejections, responses
from riskmill.schema import CUSTOMER_ID, REQUEST_TYPES
from riskmill.streaming.base import AppendingStreamJob, KeyedStreamJob, StreamJob


@dataclass(frozen=True)
class RequestStream(StreamJob):
    """Base job that scores requests with the model at ``model_path``; see ``models.load_model``."""

    source_types = REQUEST_TYPES

    model_path: str
    model_version: str | None = None

    def _answers(self, requests_df: DataFrame) -> DataFrame:
        model = load_model(self.spark, self.model_path, self.model_version)
        return answer_requests(requests_df, model)


@dataclass(frozen=True)
class ScoringStream(RequestStream, AppendingStreamJob):
    """Scores incoming requests and writes the ``responses`` and ``rejections`` outputs."""

    def result(self) -> DataFrame:
        return self.output("responses")

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return self._answers(source_df).writeStream.foreachBatch(self._deliver)

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        outputs = {"responses": responses(batch_df), "rejections": rejections(batch_df)}
        try:
            self._append(outputs, batch_id)
        finally:
            batch_df.unpersist()


@dataclass(frozen=True)
class LatestScoreStream(RequestStream, KeyedStreamJob):
    """Maintains each customer's most recent risk decision."""

    keys = (CUSTOMER_ID,)

    def _aggregate(self, source_df: DataFrame) -> DataFrame:
        return latest_decisions(responses(self._answers(source_df)))


@dataclass(frozen=True)
class ScoringMonitorStream(RequestStream, KeyedStreamJob):
    """Counts requests, rejections and high-risk decisions per hour.

    Requests are deduplicated without a watermark, so the state retains every request ID.
    """

    keys = ("hour_start",)

    def _aggregate(self, source_df: DataFrame) -> DataFrame:
        return hourly_activity(self._answers(source_df))
