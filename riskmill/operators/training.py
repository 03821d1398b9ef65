"""Train logistic regression, random forest and gradient-boosted tree classifiers with MLlib."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from riskmill.functions.sql import aggregate, project, quoted
from riskmill.operators.models import (
    ENSEMBLE_OUTPUTS,
    FEATURE_VECTOR,
    LogisticModel,
    RiskModel,
    Term,
    TreeModel,
    intercept_term,
    with_feature_vector,
)
from riskmill.operators.preprocessing import MedianImputer, Scaler, filled_number
from riskmill.operators.quantiles import exact_quantiles
from riskmill.operators.splitting import (
    CLASSES,
    SEED,
    balanced_weight,
    class_counts,
    filter_labelled,
    ratio_weight,
)
from riskmill.operators.stacking import unpivot_numeric
from riskmill.schema import CUSTOMER_ID, LABEL, SEGMENT
from riskmill.sources.scratch import checkpoint_df

# The segment leaks the label; the others identify a row or its split or fold assignment.
NON_FEATURE_COLUMNS = (CUSTOMER_ID, SEGMENT, LABEL, "split", "fold_no")

MAX_TASK_ROWS = 500_000
# Training uses more tasks than this only to stay within MAX_TASK_ROWS. At every level of every
# tree, each task shuffles full histograms and reports to the driver, regardless of its row count.
TARGET_TASKS = 12
# Log-odds for single-class training data: finite, but with a probability that rounds to 1.
SATURATED_LOG_ODDS = 40.0

_COLUMN_PARAMS = {
    "featuresCol": FEATURE_VECTOR,
    "labelCol": LABEL,
    "weightCol": "weight",
}


def get_feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the candidate feature columns in schema order.

    The proxy label is derived from recency, frequency and monetary value, which are included by
    default. They leak the label, so near-perfect metrics say little about real credit risk.
    """
    return [name for name in df.columns if name not in (*NON_FEATURE_COLUMNS, *exclude)]


def compute_task_count(row_count: int, min_task_rows: int) -> int:
    """Return the number of tasks for ``row_count`` rows, independent of cluster size."""
    return max(
        min(math.ceil(row_count / min_task_rows), TARGET_TASKS),
        math.ceil(row_count / MAX_TASK_ROWS),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with the feature medians and class counts that all trainers need."""

    rows: DataFrame
    medians: dict[str, float]
    class_counts: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "TrainingSet":
        """Build a training set from the labelled rows. All-missing features are not trained on."""
        df = project(filter_labelled(df), CUSTOMER_ID, LABEL, *features)
        medians = MedianImputer(features).fit(df).values
        return cls(df, dict(medians), class_counts(df))

    @classmethod
    def outside_each_fold(
        cls, df: DataFrame, features: Sequence[str], num_folds: int
    ) -> list["TrainingSet"]:
        """Build one training set per held-out ``fold_no``, computing statistics in shared passes."""
        labelled_df = project(
            filter_labelled(df), CUSTOMER_ID, LABEL, *features, "fold_no"
        )
        long_df = unpivot_numeric(labelled_df, features, "fold_no")
        medians_df = exact_quantiles(
            long_df, ["column_no", "fold_no"], {"median": 0.5}, folds=num_folds
        )
        medians = sorted(medians_df.collect())
        fold_counts = aggregate(
            labelled_df, "fold_no", LABEL, size="count(1)"
        ).collect()

        def build_training_set(fold: int) -> TrainingSet:
            train_counts = [row for row in fold_counts if row.fold_no != fold]
            return cls(
                labelled_df.filter(f"fold_no != {fold}").drop("fold_no"),
                {
                    features[row.column_no]: row.median
                    for row in medians
                    if row.fold_no == fold
                },
                {
                    c: sum(row.size for row in train_counts if row[LABEL] == c)
                    for c in CLASSES
                },
            )

        return [build_training_set(fold) for fold in range(num_folds)]

    @property
    def features(self) -> list[str]:
        """All feature columns, including those with only missing values."""
        return get_feature_columns(self.rows)

    def without(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy with the given features dropped."""
        medians = {
            name: median
            for name, median in self.medians.items()
            if name not in features
        }
        return replace(self, rows=self.rows.drop(*features), medians=medians)

    def filled_features(self) -> dict[str, str]:
        """Return a median-imputation SQL expression for each feature."""
        return {
            name: filled_number(name, median) for name, median in self.medians.items()
        }

    def vectors(
        self, feature_exprs: Iterable[str], weight_expr: str, min_task_rows: int
    ) -> DataFrame:
        """Assemble and checkpoint the MLlib input, partitioned and sorted by customer ID.

        A fit runs hundreds of short jobs, so tasks under ``min_task_rows`` aren't worth the overhead.
        Tree estimators sample per partition; fixed partitioning and order make that reproducible.
        """
        num_tasks = compute_task_count(sum(self.class_counts.values()), min_task_rows)
        sorted_df = self.rows.repartition(num_tasks, CUSTOMER_ID).sortWithinPartitions(
            CUSTOMER_ID
        )
        assembled_df = with_feature_vector(sorted_df, feature_exprs)
        return checkpoint_df(
            project(assembled_df, FEATURE_VECTOR, LABEL, weight=weight_expr)
        )


class Trainer(Protocol):
    """A dataclass of hyperparameters that fits one model type."""

    name: ClassVar[str]
    class_weight: ClassVar[str]

    def fit(self, training_set: TrainingSet) -> RiskModel: ...


def get_initial_version(trainer: Trainer) -> str:
    """Return the version string for a newly trained model."""
    return f"{trainer.name}_v1"


def fit_constant_model(trainer: Trainer, training_set: TrainingSet) -> LogisticModel:
    """Fit an intercept-only model. Balanced weights give even odds unless a class is absent."""
    has_negatives, has_positives = (
        training_set.class_counts[label] > 0 for label in CLASSES
    )
    log_odds = SATURATED_LOG_ODDS * (has_positives - has_negatives)
    return LogisticModel(get_initial_version(trainer), [intercept_term(log_odds)], [])


@dataclass(frozen=True)
class LogisticTrainer:
    """L2-penalised logistic regression on standardised features, the interpretable baseline.

    It minimises ``c`` times the summed weighted log loss plus half the squared coefficients.
    """

    name: ClassVar[str] = "LogisticRegression"
    class_weight: ClassVar[str] = "balanced"

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-6

    def fit(self, training_set: TrainingSet) -> LogisticModel:
        if not training_set.medians:
            return fit_constant_model(self, training_set)
        medians = training_set.medians
        counts = training_set.class_counts
        features = list(medians)
        # Impute before the shuffle and scale after it. Doing both in one stage generates a method
        # too large for the JVM to compile.
        imputed_df = project(
            training_set.rows, CUSTOMER_ID, LABEL, **training_set.filled_features()
        )
        scaler = Scaler(features).fit(imputed_df)
        # MLlib averages the loss over the total weight, which here is the number of rows.
        estimator = LogisticRegression(
            **_COLUMN_PARAMS,
            family="binomial",
            regParam=1 / (self.c * sum(counts.values())),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        scaled_exprs = (scaler.applied(name, quoted(name)) for name in features)
        weight_expr = balanced_weight(counts)
        train_df = replace(training_set, rows=imputed_df).vectors(
            scaled_exprs, weight_expr, min_task_rows=100_000
        )
        model = estimator.fit(train_df)
        terms = [
            Term(
                name,
                medians[name],
                scaler.centres[name],
                scaler.spreads[name],
                coefficient,
            )
            for name, coefficient in zip(
                features, model.coefficients.toArray().tolist()
            )
        ]
        terms.insert(0, intercept_term(model.intercept))
        return LogisticModel(get_initial_version(self), terms, features)


@dataclass(frozen=True)
class RandomForestTrainer:
    """A random forest with balanced class weights."""

    name: ClassVar[str] = "RandomForest"
    class_weight: ClassVar[str] = "balanced"

    trees: int = 100
    max_depth: int = 10
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> RiskModel:
        if not training_set.medians:
            return fit_constant_model(self, training_set)
        estimator = RandomForestClassifier(
            **_COLUMN_PARAMS,
            **ENSEMBLE_OUTPUTS,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )
        weight_expr = balanced_weight(training_set.class_counts)
        train_df = training_set.vectors(
            training_set.filled_features().values(), weight_expr, min_task_rows=4000
        )
        # Copy to drop the training summary, which would be serialised with every scoring task.
        return TreeModel(
            get_initial_version(self),
            training_set.medians,
            estimator.fit(train_df).copy(),
        )


@dataclass(frozen=True)
class GBTTrainer:
    """Gradient-boosted trees on log loss, with the minority class upweighted to match the majority."""

    name: ClassVar[str] = "GradientBoostedTrees"
    class_weight: ClassVar[str] = "negatives / positives"

    trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    seed: int = SEED

    def fit(self, training_set: TrainingSet) -> RiskModel:
        if not training_set.medians:
            return fit_constant_model(self, training_set)
        estimator = GBTClassifier(
            **_COLUMN_PARAMS,
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=self.seed,
        )
        counts = training_set.class_counts
        weight_expr = ratio_weight(counts) if counts[0] else "1D"
        train_df = training_set.vectors(
            training_set.filled_features().values(), weight_expr, min_task_rows=8000
        )
        ensemble = estimator.fit(train_df)
        for parameter, column in ENSEMBLE_OUTPUTS.items():
            ensemble.set(ensemble.getParam(parameter), column)
        return TreeModel(get_initial_version(self), training_set.medians, ensemble)


# In order of preference: ties are broken in favour of the simpler model.
TRAINERS: tuple[Trainer, ...] = (LogisticTrainer(), RandomForestTrainer(), GBTTrainer())
