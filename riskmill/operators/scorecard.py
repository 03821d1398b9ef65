"""Weight-of-evidence (WoE) binning and a logistic regression scorecard built on it.

Each feature is binned at its deciles, with a separate bin for missing values. A bin's WoE is the
log of its share of good customers divided by its share of bad customers. Binning depends only on
the order of values, so long tails and missing values need no preprocessing.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.numbers import as_double, logistic
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    create_inline_table,
    literal,
    quoted,
)
from riskmill.operators.models import RiskModel
from riskmill.operators.quantiles import get_values_at_ranks
from riskmill.operators.splitting import filter_labelled
from riskmill.operators.stacking import unpivot_numeric
from riskmill.operators.stages import Learner, Stage
from riskmill.operators.training import (
    LogisticTrainer,
    TrainingSet,
    get_initial_version,
)
from riskmill.schema import LABEL
from riskmill.sources.scratch import checkpoint_df

BINS = 10
MISSING_BIN = -1
# Added to the good and bad counts of every bin, so that a single-class bin has a finite WoE.
SMOOTHING = 0.5

_BIN_TYPES = {
    "feature": "string",
    "bin_no": "int",
    "upper_edge": "double",
    "good_count": "bigint",
    "bad_count": "bigint",
    "woe": "double",
    "information_value": "double",
}


class Bin(NamedTuple):
    """Statistics for a bin that was non-empty at fit time, with its feature's information value."""

    feature: str
    bin_no: int
    upper_edge: float | None
    good_count: int
    bad_count: int
    woe: float
    information_value: float


@dataclass(eq=False)
class WoeEncoder(Stage):
    """Replaces each feature value with the WoE of its bin, or 0 if the bin was empty at fit time.

    ``counts`` maps each feature to its ``(bin_no, good_count, bad_count)`` entries.
    """

    edges: Mapping[str, Sequence[float]]
    counts: Mapping[str, Sequence[Sequence[int]]]

    def bins(self, feature: str) -> list[Bin]:
        """Return the feature's non-empty bins in order, with the missing-value bin first."""
        counts = self.counts.get(feature, ())
        upper_edges = dict(enumerate(self.edges[feature]))
        total_good, total_bad = (
            sum(row[i] + SMOOTHING for row in counts) for i in (1, 2)
        )
        shares = [
            ((good + SMOOTHING) / total_good, (bad + SMOOTHING) / total_bad)
            for _, good, bad in counts
        ]
        information_value = sum(
            (good - bad) * math.log(good / bad) for good, bad in shares
        )
        return [
            Bin(
                feature,
                bin_no,
                upper_edges.get(bin_no),
                *class_counts,
                math.log(good / bad),
                information_value,
            )
            for (bin_no, *class_counts), (good, bad) in zip(counts, shares)
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per feature and non-empty bin."""
        return create_inline_table(
            spark, _BIN_TYPES, (b for name in self.edges for b in self.bins(name))
        )

    def weights(self, feature: str) -> Mapping[int, float]:
        """Return a mapping from bin number to WoE, defaulting to 0."""
        return defaultdict(float, {b.bin_no: b.woe for b in self.bins(feature)})

    def woe(self, feature: str) -> str:
        """Return a SQL expression that maps the feature's value to its WoE."""
        x = as_double(quoted(feature))
        edges = self.edges[feature]
        weights = self.weights(feature)
        upper_edges = enumerate(map(literal, edges))
        cases = (
            f"WHEN {x} <= {edge} THEN {literal(weights[bin_no])}"
            for bin_no, edge in upper_edges
        )
        missing_woe = literal(weights[MISSING_BIN])
        last_bin_woe = literal(weights[len(edges)])
        return f"CASE WHEN {x} IS NULL THEN {missing_woe} {' '.join(cases)} ELSE {last_bin_woe} END"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_columns(dataset, **{name: self.woe(name) for name in self.edges})


@dataclass(eq=False)
class WoeBinner(Learner):
    """Fits up to ``bins`` equal-frequency bins per feature on the rows labelled 0 or 1.

    Edges are values at exact ranks, and each bin includes its upper edge. Equal values therefore
    share a bin, and a low-cardinality feature has few bins.
    """

    features: Sequence[str]
    bins: int = BINS

    def _fit(self, dataset: DataFrame) -> WoeEncoder:
        unpivoted_df = unpivot_numeric(filter_labelled(dataset), self.features, LABEL)
        edge_numbers = range(1, self.bins)
        rank_exprs = {
            f"edge_{k}": f"({k} * value_count - 1) DIV {self.bins}"
            for k in edge_numbers
        }
        edges = {name: [] for name in self.features}
        for row in get_values_at_ranks(
            unpivoted_df, ["column_no"], rank_exprs
        ).collect():
            edges[self.features[row.column_no]] = sorted(
                {row[name] for name in rank_exprs}
            )

        edges_expr = array_of(
            array_of(map(literal, feature_edges)) for feature_edges in edges.values()
        )
        with_edges_df = with_columns(
            unpivoted_df, edges=f"CAST({edges_expr} AS ARRAY<ARRAY<DOUBLE>>)[column_no]"
        )
        bin_expr = " + ".join(
            f"IF(value > get(edges, {i}), 1, 0)" for i in range(self.bins - 1)
        )
        bin_counts_df = aggregate(
            with_columns(
                with_edges_df, bin_no=f"IF(value IS NULL, {MISSING_BIN}, {bin_expr})"
            ),
            "column_no",
            "bin_no",
            good=f"count_if({LABEL} = 0)",
            bad=f"count_if({LABEL} = 1)",
        )
        counts = {name: [] for name in self.features}
        for column_no, *bin_counts in sorted(bin_counts_df.collect()):
            counts[self.features[column_no]].append(bin_counts)
        return WoeEncoder(edges, counts)


@dataclass(eq=False)
class ScorecardModel(RiskModel):
    """Scores unencoded features: the log-odds are the intercept plus one contribution per feature.

    Each feature contributes ``slope * (woe - centre)``, using the WoE of the value's bin.
    """

    encoder: WoeEncoder
    intercept: float
    centres: Mapping[str, float]
    slopes: Mapping[str, float]

    @property
    def features(self) -> list[str]:
        return list(self.encoder.edges)

    def card(self, spark: SparkSession) -> DataFrame:
        """Return a table of the intercept and each bin's ``contribution``, for manual scoring.

        A bin covers the interval ``(lower_edge, upper_edge]``, where a null edge means unbounded.
        Bins with no training rows are included, with a WoE of 0.
        """
        rows = [("intercept", None, None, None, None, self.intercept)]
        for name, slope in self.slopes.items():
            edges = dict(enumerate(self.encoder.edges[name]))
            weights = self.encoder.weights(name)
            for bin_no in range(MISSING_BIN, len(edges) + 1):
                contribution = slope * (weights[bin_no] - self.centres[name])
                rows.append(
                    (
                        name,
                        bin_no,
                        edges.get(bin_no - 1),
                        edges.get(bin_no),
                        weights[bin_no],
                        contribution,
                    )
                )
        numeric_types = dict.fromkeys(
            ("lower_edge", "upper_edge", "woe", "contribution"), "double"
        )
        return create_inline_table(
            spark, {"feature": "string", "bin_no": "int", **numeric_types}, rows
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [
            f"{literal(slope)} * ({self.encoder.woe(name)} - {literal(self.centres[name])})"
            for name, slope in self.slopes.items()
        ]
        return with_columns(
            dataset, probability=logistic(" + ".join([literal(self.intercept), *terms]))
        )

    def _state(self, path: str) -> dict[str, Any]:
        return super()._state(path) | {"encoder": self.encoder.to_document(path)}

    @classmethod
    def _from_state(cls, state: dict[str, Any], path: str) -> "ScorecardModel":
        return cls(**state | {"encoder": Stage.from_document(state["encoder"], path)})


@dataclass(frozen=True)
class Scorecard:
    """Fits WoE bins on the training rows, then a ``LogisticTrainer`` on the encoded features."""

    name: ClassVar[str] = "WoeScorecard"
    class_weight: ClassVar[str] = LogisticTrainer.class_weight

    bins: int = BINS
    regression: LogisticTrainer = LogisticTrainer()

    def fit(self, training: TrainingSet) -> ScorecardModel:
        encoder = WoeBinner(training.features, self.bins).fit(training.rows)
        # WoE values are never null, so there is no need to compute medians for imputation.
        placeholder_medians = {
            name: 0.0 for name in training.features if encoder.counts[name]
        }
        encoded_df = checkpoint_df(encoder.transform(training.rows))
        intercept, *terms = self.regression.fit(
            replace(training, rows=encoded_df, medians=placeholder_medians)
        ).terms
        return ScorecardModel(
            get_initial_version(self),
            encoder,
            intercept.weight,
            centres={term.feature: term.centre for term in terms},
            slopes={term.feature: term.weight / term.spread for term in terms},
        )
