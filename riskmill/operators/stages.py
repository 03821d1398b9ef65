"""Base classes and persistence for the library's ``pyspark.ml`` stages.

A fitted stage is a dataclass of plain values. It is serialised as one human-readable JSON document
at the metadata path ``PipelineModel`` expects, so it can also be saved as part of a pipeline.
"""

import importlib
import json
from dataclasses import dataclass, fields
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from riskmill.sources import files

_METADATA_FILE = "metadata/part-00000"
_ATTACHMENTS = "attachments"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no fully saved model exists at the given path."""


def require_stage_location(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is unused or holds a saved stage. Long jobs call this to fail fast."""
    files.validate_safe_to_overwrite(spark, path, "metadata", _ATTACHMENTS)


@dataclass(eq=False)
class Learner(Estimator):
    """An estimator whose parameters are its dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)

    def fit_and_save(self, df: DataFrame, path: str) -> "Stage":
        """Fit on ``df`` and save the fitted stage to ``path``, overwriting any existing stage."""
        fitted = self.fit(df)
        fitted.write().overwrite().save(path)
        return fitted


@dataclass(eq=False)
class Stage(Model, MLWritable, MLReadable):
    """A transformer whose state is its dataclass fields."""

    _classes: ClassVar[dict[str, type["Stage"]]] = {}

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        Stage._classes[cls._class_name()] = cls

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    def to_document(self, path: str) -> dict[str, Any]:
        """Serialise the stage to a JSON-compatible dict, saving non-JSON state under ``path``."""
        return {"class": self._class_name(), "state": self._state(path)}

    @staticmethod
    def from_document(document: dict[str, Any], path: str) -> "Stage":
        """Deserialise a stage from the output of ``to_document``."""
        module = document["class"].rpartition(".")[0]
        if module.startswith(f"{__package__}."):
            importlib.import_module(module)
        return Stage._classes[document["class"]]._from_state(document["state"], path)

    def _state(self, path: str) -> dict[str, Any]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @classmethod
    def _from_state(cls, state: dict[str, Any], path: str) -> "Stage":
        return cls(**state)

    @classmethod
    def _class_name(cls) -> str:
        return f"{cls.__module__}.{cls.__name__}"


@dataclass(eq=False)
class Chain(Stage):
    """A sequence of stages applied in order and saved as a single JSON document."""

    stages: list[Stage]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for stage in self.stages:
            dataset = stage.transform(dataset)
        return dataset

    def _state(self, path: str) -> dict[str, Any]:
        return {
            "stages": [s.to_document(f"{path}/{i}") for i, s in enumerate(self.stages)]
        }

    @classmethod
    def _from_state(cls, state: dict[str, Any], path: str) -> "Chain":
        return cls(
            [
                Stage.from_document(s, f"{path}/{i}")
                for i, s in enumerate(state["stages"])
            ]
        )


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def save(self, path: str) -> None:
        require_stage_location(self.sparkSession, path)
        super().save(path)

    def saveImpl(self, path: str) -> None:
        if files.exists(self.sparkSession, path):
            raise FileExistsError(
                f"{path} exists; use write().overwrite() to replace it"
            )
        # Write the metadata file last, so an incomplete save is treated as a missing model.
        document = json.dumps(self.stage.to_document(f"{path}/{_ATTACHMENTS}"))
        files.write_text(self.sparkSession, f"{path}/{_METADATA_FILE}", document)


class _StageReader(MLReader):
    def __init__(self, expected_type: type[Stage]) -> None:
        super().__init__()
        self.expected = expected_type

    def load(self, path: str) -> Stage:
        if not files.exists(self.sparkSession, f"{path}/{_METADATA_FILE}"):
            raise ModelNotFoundError(f"no saved model at {path}")
        document = json.loads(
            files.read_text(self.sparkSession, f"{path}/{_METADATA_FILE}")
        )
        stage = Stage.from_document(document, f"{path}/{_ATTACHMENTS}")
        if not isinstance(stage, self.expected):
            actual_name = type(stage).__name__
            expected_name = self.expected.__name__
            raise TypeError(f"{path} holds a {actual_name}, not a {expected_name}")
        return stage
