"""Risk models, each bundled with its version, feature order and preprocessing parameters."""

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import Any, NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, get, lit

from riskmill.functions.numbers import logistic
from riskmill.functions.sql import array_of, with_columns, create_inline_table, literal
from riskmill.operators.preprocessing import filled_number
from riskmill.operators.stages import ModelNotFoundError, Stage
from riskmill.schema import MODEL_FEATURES, MODEL_TERM_TYPES, to_ddl
from riskmill.sources import files

MAX_MODEL_TERMS = 100_000

# Intermediate columns used only by the tree ensembles.
FEATURE_VECTOR = "feature_vector"
ENSEMBLE_OUTPUTS = {
    "probabilityCol": "class_probabilities",
    "rawPredictionCol": "class_votes",
    "predictionCol": "predicted_class",
}

_ENSEMBLES = {
    model_cls.__name__: model_cls
    for model_cls in (RandomForestClassificationModel, GBTClassificationModel)
}
# Terms are scaled down by this factor before summing so that extreme values don't overflow to
# opposite infinities. Scaling by a power of two preserves precision.
_OVERFLOW_SCALE = 2.0**64


@dataclass(eq=False)
class RiskModel(Stage):
    """Base class for models that add a high-risk ``probability`` column.

    ``RiskModel.load`` loads any model type.
    """

    version: str

    @property
    @abstractmethod
    def features(self) -> list[str]:
        """The input column names, in the order the model expects."""


def with_probabilities(df: DataFrame, models: Mapping[str, RiskModel]) -> DataFrame:
    """Add one probability column per model, named after its key in ``models``."""
    for column, model in models.items():
        df = model.transform(df).withColumnRenamed("probability", column)
    return df


class Term(NamedTuple):
    """One additive term of a logistic model: ``weight * (x - centre) / spread``."""

    feature: str
    fill_value: float
    centre: float
    spread: float
    weight: float


def intercept_term(weight: float) -> Term:
    """Create an intercept term with the given weight."""
    return Term("intercept", 1.0, 0.0, 1.0, weight)


@dataclass(eq=False)
class LogisticModel(RiskModel):
    """A logistic model defined by its terms and evaluated as a single column expression.

    A term whose feature is not in ``inputs``, such as the intercept, always uses its fill value.
    """

    terms: Sequence[Term]
    inputs: Sequence[str] = MODEL_FEATURES

    @property
    def features(self) -> list[str]:
        return [term.feature for term in self.terms if term.feature in self.inputs]

    def value(self, term: Term) -> str:
        """Return the SQL expression for the term's input, with missing values imputed."""
        if term.feature in self.inputs:
            return filled_number(term.feature, term.fill_value)
        return literal(term.fill_value)

    def contribution(self, term: Term) -> str:
        """Return the SQL expression for the term's contribution to the log-odds."""
        centred = f"({self.value(term)} - {literal(term.centre)})"
        return f"{literal(term.weight)} * {centred} / {literal(term.spread or 1.0)}"

    def log_odds(self) -> str:
        """Return the SQL expression for the log-odds, the sum of all term contributions."""
        scaled_terms = (
            term._replace(weight=term.weight / _OVERFLOW_SCALE) for term in self.terms
        )
        return f"({' + '.join(map(self.contribution, scaled_terms))}) * {literal(_OVERFLOW_SCALE)}"

    def covering(self, features: Sequence[str]) -> "LogisticModel":
        """Return a copy with a zero-weight term for each of ``features`` that the model lacks."""
        missing_features = [name for name in features if name not in self.features]
        terms = [
            *self.terms,
            *(Term(name, 0.0, 0.0, 1.0, 0.0) for name in missing_features),
        ]
        return LogisticModel(self.version, terms, [*self.features, *missing_features])

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per term, readable by ``collect_logistic_models``."""
        rows = [
            (self.version, t.feature, index, *t[1:])
            for index, t in enumerate(self.terms)
        ]
        return create_inline_table(spark, MODEL_TERM_TYPES, rows)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_columns(dataset, probability=logistic(self.log_odds()))

    def _state(self, path: str) -> dict[str, Any]:
        return super()._state(path) | {"terms": [term._asdict() for term in self.terms]}

    @classmethod
    def _from_state(cls, state: dict[str, Any], path: str) -> "LogisticModel":
        return cls(**state | {"terms": [Term(**term) for term in state["terms"]]})


def collect_logistic_models(terms_df: DataFrame) -> dict[str, LogisticModel]:
    """Collect a table of terms to the driver and return its models, keyed by version."""
    rows = terms_df.take(MAX_MODEL_TERMS + 1)
    if len(rows) > MAX_MODEL_TERMS:
        raise ValueError(
            f"over {MAX_MODEL_TERMS} model terms; select the versions to use first"
        )
    terms_by_version = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row.model_version, row.feature_no, row.feature)
    ):
        terms_by_version[row.model_version].append(
            Term(*(row[name] for name in Term._fields))
        )
    return {
        version: LogisticModel(version, terms)
        for version, terms in terms_by_version.items()
    }


def get_logistic_model(terms_df: DataFrame, version: str) -> LogisticModel:
    """Return the model with the given version from a table of terms."""
    models = collect_logistic_models(
        terms_df.filter(f"model_version = {literal(version)}")
    )
    if version not in models:
        raise ModelNotFoundError(f"there are no terms for the model {version}")
    return models[version]


def load_model(spark: SparkSession, path: str, version: str | None = None) -> RiskModel:
    """Load a model from ``path``, which is a Parquet table of terms if ``version`` is given.

    Raises ``ModelNotFoundError`` if the model does not exist.
    """
    if version is None:
        return RiskModel.read().session(spark).load(path)
    if not files.exists(spark, path):
        raise ModelNotFoundError(f"no table of model terms at {path}")
    return get_logistic_model(
        spark.read.schema(to_ddl(MODEL_TERM_TYPES)).parquet(path), version
    )


def with_feature_vector(df: DataFrame, feature_exprs: Iterable[str]) -> DataFrame:
    """Assemble double-typed SQL expressions into an MLlib feature vector column."""
    return df.withColumn(FEATURE_VECTOR, array_to_vector(expr(array_of(feature_exprs))))


@dataclass(eq=False)
class TreeModel(RiskModel):
    """An MLlib tree ensemble with the fill values of its features, in feature order."""

    fill_values: Mapping[str, float]
    ensemble: RandomForestClassificationModel | GBTClassificationModel

    @property
    def features(self) -> list[str]:
        return list(self.fill_values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_exprs = starmap(filled_number, self.fill_values.items())
        predictions_df = self.ensemble.transform(
            with_feature_vector(dataset, imputed_exprs)
        )
        class_probs = vector_to_array(col(ENSEMBLE_OUTPUTS["probabilityCol"]))
        # A forest trained without high-risk customers has no probability for the positive class.
        scored_df = predictions_df.withColumn(
            "probability", coalesce(get(class_probs, 1), lit(0.0))
        )
        return scored_df.drop(FEATURE_VECTOR, *ENSEMBLE_OUTPUTS.values())

    def _state(self, path: str) -> dict[str, Any]:
        self.ensemble.save(f"{path}/ensemble")
        return super()._state(path) | {"ensemble": type(self.ensemble).__name__}

    @classmethod
    def _from_state(cls, state: dict[str, Any], path: str) -> "TreeModel":
        return cls(
            **state
            | {"ensemble": _ENSEMBLES[state["ensemble"]].load(f"{path}/ensemble")}
        )
