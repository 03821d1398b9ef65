"""Exact Shapley (SHAP) values for a gradient-boosted model's log-odds (Lundberg et al., 2020).

The value of a feature coalition is the expected log-odds when splits on those features use the
customer's values and other splits weight both branches by training row count. That value is a sum
over leaves, where each term is a product with one factor per feature on the leaf's path. A leaf's
Shapley values therefore depend only on which of its few conditions a customer satisfies, and are
precomputed in a lookup table. Adjacent leaves share most splits, so their tables are pre-summed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession

from riskmill.functions.sql import array_of, with_columns, literal, project
from riskmill.operators.models import TreeModel
from riskmill.operators.preprocessing import filled_number
from riskmill.sources.scratch import new_scratch_path
from riskmill.workers import Batches, map_batches

# A tree's lookup tables grow 4x with each level; at this depth they exceed 2 MB.
MAX_DEPTH = 8

# Leaves share a lookup table if their thresholds split feature space into at most this many cells.
_MAX_CELLS = 256
_ROWS_PER_BATCH = 10_000


def tree_nodes(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return one row per node of a boosted model, with its unweighted ``training_rows`` count.

    A customer goes to ``left_node`` if ``feature`` is at most ``threshold``; missing values are
    imputed with ``fill_value``. The ``log_odds`` of the leaves reached sum to the model's
    log-odds.
    """
    if not isinstance(model.ensemble, GBTClassificationModel):
        raise TypeError("only the trees of a boosted model add up to log-odds")
    # MLlib only exposes tree nodes to Python through the saved model's data files.
    model.ensemble.save(path := new_scratch_path(spark, "ensemble"))
    nodes = spark.read.parquet(f"{path}/data").selectExpr("treeID", "nodeData.*")

    def get_by_feature_index(values: Sequence[object]) -> str:
        return f"get({array_of(map(literal, values))}, split.featureIndex)"

    tree_weight = f"{array_of(map(literal, model.ensemble.treeWeights))}[treeID]"
    return project(
        nodes,
        tree_no="treeID",
        node_no="id",
        feature=get_by_feature_index(model.features),
        fill_value=get_by_feature_index(model.fill_values.values()),
        threshold="get(split.leftCategoriesOrThreshold, 0)",
        left_node="nullif(leftChild, -1)",
        right_node="nullif(rightChild, -1)",
        # MLlib's margin is half the log-odds.
        log_odds=f"IF(leftChild < 0, 2 * {tree_weight} * prediction, NULL)",
        training_rows="rawCount",
    )


def with_contributions(
    df: DataFrame,
    model: TreeModel,
    nodes: DataFrame,
    features: Sequence[str],
    *passthrough_cols: str,
) -> DataFrame:
    """Return ``passthrough_cols``, ``log_odds``, ``base_value`` and per-feature ``contributions``.

    ``nodes`` is the model's ``tree_nodes`` output. The base value is the mean training log-odds,
    and the contributions sum to ``log_odds - base_value``. Features no tree splits on contribute 0.
    """
    nodes_by_tree = groupby(
        sorted(nodes.collect(), key=lambda node: node.tree_no), lambda n: n.tree_no
    )
    trees = [
        list(_leaves({node.node_no: node for node in group}, features))
        for _, group in nodes_by_tree
    ]
    if any(len(leaf.conditions) > MAX_DEPTH for leaves in trees for leaf in leaves):
        raise ValueError(
            f"paths that test over {MAX_DEPTH} features are too long to tabulate"
        )
    feature_array = array_of(
        filled_number(name, model.fill_values.get(name, 0.0)) for name in features
    )
    input_df = project(df, *passthrough_cols, feature_values=feature_array)
    output_cols = {
        "log_odds": "0D",
        "base_value": "0D",
        "contributions": "feature_values",
    }
    schema = (
        with_columns(input_df, **output_cols).drop("feature_values").schema.toNullable()
    )
    return map_batches(input_df, partial(_explain, trees), schema)


class _PathCondition(NamedTuple):
    """A feature's bounds along a decision path, and the fraction of rows passing its splits."""

    above: float = np.nan
    at_most: float = np.inf
    share: float = 1.0


class _Leaf(NamedTuple):
    log_odds: float
    conditions: dict[int, _PathCondition]


def _leaves(nodes: Mapping[int, Row], features: Sequence[str]) -> Iterator[_Leaf]:
    stack: list[tuple[Row, dict[int, _PathCondition]]] = [(nodes[0], {})]
    while stack:
        node, conditions = stack.pop()
        if node.left_node is None:
            yield _Leaf(node.log_odds, conditions)
            continue
        feature = features.index(node.feature)
        left = nodes[node.left_node]
        right = nodes[node.right_node]
        lower, upper, fraction = conditions.get(feature, _PathCondition())
        fraction /= node.training_rows
        left_cond = _PathCondition(
            lower, min(upper, node.threshold), fraction * left.training_rows
        )
        right_cond = _PathCondition(
            np.fmax(lower, node.threshold), upper, fraction * right.training_rows
        )
        stack += [
            (left, conditions | {feature: left_cond}),
            (right, conditions | {feature: right_cond}),
        ]


def _thresholds(leaves: Sequence[_Leaf]) -> dict[int, list[float]]:
    """Return the sorted split thresholds for each feature on the paths to these leaves."""
    thresholds_by_feature = defaultdict(set)
    for leaf in leaves:
        for feature, (lower, upper, _) in leaf.conditions.items():
            thresholds_by_feature[feature].update(
                bound for bound in (lower, upper) if bound < np.inf
            )
    return {
        feature: sorted(thresholds)
        for feature, thresholds in thresholds_by_feature.items()
    }


def _group_leaves(leaves: Sequence[_Leaf]) -> Iterator[list[_Leaf]]:
    """Yield groups of consecutive leaves that can share a lookup table."""
    group: list[_Leaf] = []
    for leaf in leaves:
        num_cells = math.prod(
            len(thresholds) + 1 for thresholds in _thresholds([*group, leaf]).values()
        )
        if group and num_cells > _MAX_CELLS:
            yield group
            group = []
        group.append(leaf)
    yield group


@cache
def _quadrature(degree: int) -> list[tuple[float, float]]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for polynomials of ``degree``."""
    points, weights = np.polynomial.legendre.leggauss(degree // 2 + 1)
    return list(zip((points + 1) / 2, weights / 2))


def _shapley_values(leaf: _Leaf) -> np.ndarray:
    """Compute a leaf's Shapley values, indexed by condition and bitmask of satisfied conditions.

    The first condition is the most significant bit.
    """
    depth = len(leaf.conditions)
    fractions = np.array([condition.share for condition in leaf.conditions.values()])[
        :, None
    ]
    satisfied = np.arange(2**depth) >> np.arange(depth)[::-1, None] & 1
    # A Shapley value is the mean marginal contribution when each other feature is present with the
    # same probability (Owen, 1972). Quadrature integrates the resulting polynomial exactly.
    integrals = np.zeros(satisfied.shape)
    for probability, weight in _quadrature(depth):
        factors = fractions + probability * (satisfied - fractions)
        integrals += weight * factors.prod(axis=0) / factors
    return (satisfied - fractions) * integrals * leaf.log_odds


class _CellTable:
    """Lookup table of a leaf group's log-odds and Shapley values per cell of its threshold grid."""

    def __init__(self, leaves: Sequence[_Leaf]):
        self._thresholds = _thresholds(leaves)
        # All points in a cell satisfy the same conditions, so evaluate only its upper corner.
        axes = ([*thresholds, np.inf] for thresholds in self._thresholds.values())
        corners = dict(
            zip(self._thresholds, map(np.ravel, np.meshgrid(*axes, indexing="ij")))
        )
        num_cells = math.prod(
            len(thresholds) + 1 for thresholds in self._thresholds.values()
        )
        self.base_value = 0.0
        self._log_odds = np.zeros(num_cells)
        self._values = {feature: np.zeros(num_cells) for feature in corners}
        for leaf in leaves:
            bitmask = np.zeros(num_cells, np.intp)
            for feature, (lower, upper, _) in leaf.conditions.items():
                satisfied = ~(corners[feature] <= lower) & (corners[feature] <= upper)
                bitmask = 2 * bitmask + satisfied
            for feature, values in zip(leaf.conditions, _shapley_values(leaf)):
                self._values[feature] += values[bitmask]
            self._log_odds[bitmask == 2 ** len(leaf.conditions) - 1] = leaf.log_odds
            self.base_value += leaf.log_odds * math.prod(
                c.share for c in leaf.conditions.values()
            )

    def add(
        self,
        feature_matrix: np.ndarray,
        log_odds: np.ndarray,
        contributions: np.ndarray,
    ) -> None:
        """Add this table's values to ``log_odds`` and ``contributions`` in place.

        ``feature_matrix`` and ``contributions`` both have shape ``(num_features, num_rows)``.
        """
        cell_indices = np.zeros(len(log_odds), np.min_scalar_type(len(self._log_odds)))
        for feature, thresholds in self._thresholds.items():
            cell_indices *= len(thresholds) + 1
            for threshold in thresholds:
                cell_indices += (feature_matrix[feature] > threshold).view(np.uint8)
        cell_indices = cell_indices.astype(np.intp)
        # Indices are always in range; mode="wrap" only avoids NumPy's slower bounds check.
        log_odds += self._log_odds.take(cell_indices, mode="wrap")
        for feature, values in self._values.items():
            contributions[feature] += values.take(cell_indices, mode="wrap")


def _explain(trees: Sequence[Sequence[_Leaf]], batches: Batches) -> Batches:
    tables = [_CellTable(group) for leaves in trees for group in _group_leaves(leaves)]
    base_value = sum(table.base_value for table in tables)
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
            chunk = batch.slice(offset, _ROWS_PER_BATCH)
            values = chunk["feature_values"].flatten().to_numpy()
            feature_matrix = values.reshape(chunk.num_rows, -1).T.copy()
            log_odds = np.zeros(chunk.num_rows)
            contributions = np.zeros_like(feature_matrix)
            for table in tables:
                table.add(feature_matrix, log_odds, contributions)
            yield (
                chunk.drop_columns("feature_values")
                .append_column("log_odds", pa.array(log_odds))
                .append_column(
                    "base_value", pa.array(np.full(chunk.num_rows, base_value))
                )
                .append_column("contributions", pa.array(list(contributions.T)))
            )
