"""Check the scorecard and Shapley values against NumPy and Python reference implementations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Row

from riskmill.jobs.explaining import build_scorecard, explain_boosted_model
from riskmill.operators import explanations
from riskmill.operators.models import load_model
from riskmill.operators.scorecard import WoeBinner
from riskmill.operators.training import GBTTrainer
from riskmill.schema import MODEL_FEATURES
from riskmill.sources.tables import read_table
from tests.support.brute_force import ExactLogistic, sigmoid
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.rows import NAN, create_df


def _read_csv(directory) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(f, float_precision="round_trip") for f in directory.glob("*.csv")
    )


def _weights_of_evidence(
    values: pd.Series, labels: pd.Series, is_training: pd.Series
) -> pd.Series:
    train_values = np.sort(values[is_training].dropna())
    edges = np.unique(
        [train_values[math.ceil(k * len(train_values) / 10) - 1] for k in range(1, 10)]
    )
    bins = pd.Series(np.where(values.isna(), -1, np.searchsorted(edges, values)))
    counts = pd.crosstab(bins[is_training], labels[is_training]) + 0.5
    proportions = counts / counts.sum()
    return bins.map(np.log(proportions[0] / proportions[1])).fillna(0)


def test_scorecard_matches_exact_fit_and_export_reproduces_scores(
    spark, small_dir, tmp_path
):
    labelled_df = read_table(spark, small_dir, "labelled_customers")
    scored_df = build_scorecard(labelled_df, str(tmp_path))

    scored_pdf = scored_df.toPandas().merge(
        labelled_df.toPandas(), validate="one_to_one"
    )
    labels = scored_pdf["is_high_risk"]
    is_training = scored_pdf["split"] == "train"
    woe_pdf = scored_pdf[list(MODEL_FEATURES)].apply(
        _weights_of_evidence, args=(labels, is_training)
    )
    assert np.stack(scored_pdf["woe_values"]) == pytest.approx(woe_pdf.to_numpy())
    reference_model = ExactLogistic(
        woe_pdf.assign(is_high_risk=labels)[is_training], MODEL_FEATURES
    )
    assert scored_pdf["probability"].to_numpy() == pytest.approx(
        reference_model.predict(woe_pdf), abs=0.01
    )

    intercept, *bins = _read_csv(tmp_path / "scorecard").itertuples()
    log_odds = intercept.contribution
    for bin_row in bins:
        x = scored_pdf[bin_row.feature]
        in_bin = x.notna() & ~(x <= bin_row.lower_edge) & ~(x > bin_row.upper_edge)
        log_odds += (
            bin_row.contribution
            * (x.isna() if bin_row.bin_no == -1 else in_bin).to_numpy()
        )
    assert sigmoid(log_odds) == pytest.approx(scored_pdf["probability"].to_numpy())

    rescored_df = load_model(spark, f"{tmp_path}/model").transform(labelled_df)
    rescored_df = rescored_df.where("is_high_risk IN (0, 1)")
    assert_tables_equal(
        *(df.select("customer_id", "probability") for df in (rescored_df, scored_df))
    )


def test_woe_is_zero_for_bins_without_training_rows(spark):
    train_df = create_df(
        spark, "x double, is_high_risk int", [(1.0, 0), (1.0, 0), (2.0, 1), (9.0, None)]
    )
    test_df = create_df(spark, "x double", [(NAN,), (3.0,), (1.5,)])
    encoded_df = WoeBinner(["x"]).fit(train_df).transform(test_df)
    assert_rows_equal(encoded_df, [(math.log((0.5 / 3) / (1.5 / 2)),), (0,), (0,)])


def _expected_tree_value(
    nodes: dict, key: tuple[int, int], row: dict, coalition: set[str]
) -> float:
    node = nodes[key]
    if node.feature is None:
        return node.log_odds
    children = [(key[0], node.left_node), (key[0], node.right_node)]
    if node.feature in coalition:
        value = node.fill_value if pd.isna(row[node.feature]) else row[node.feature]
        return _expected_tree_value(
            nodes, children[value > node.threshold], row, coalition
        )
    weighted_values = (
        nodes[child].training_rows * _expected_tree_value(nodes, child, row, coalition)
        for child in children
    )
    return sum(weighted_values) / node.training_rows


def _shapley_value(
    nodes: dict, row: dict, feature: str, other_features: list[str]
) -> float:
    roots = [key for key in nodes if key[1] == 0]
    return sum(
        (
            _expected_tree_value(nodes, root, row, {*coalition, feature})
            - _expected_tree_value(nodes, root, row, set(coalition))
        )
        / ((len(other_features) + 1) * math.comb(len(other_features), size))
        for size in range(len(other_features) + 1)
        for coalition in combinations(other_features, size)
        for root in roots
    )


def test_contributions_match_shapley_values_of_saved_trees(spark, tmp_path):
    rng = np.random.default_rng(1)
    features = ["none", "a", "b", "c", "d", "constant"]
    rows = [
        (
            f"c{n}",
            None,
            NAN if n % 20 == 0 else a,
            b,
            c,
            d,
            1.0,
            int(a * b + 0.3 * c * noise > 0.5),
        )
        for n, (a, b, c, d, noise) in enumerate(rng.random((400, 5)).tolist())
    ]
    schema = {
        "customer_id": "string",
        **dict.fromkeys(features, "double"),
        "is_high_risk": "int",
    }
    customers_df = create_df(spark, schema, rows)

    explained_df = explain_boosted_model(
        customers_df, str(tmp_path), GBTTrainer(trees=3)
    )

    result_pdf = explained_df.toPandas().merge(
        customers_df.toPandas(), validate="one_to_one"
    )
    contributions = np.stack(result_pdf["contributions"])
    assert (
        result_pdf["base_value"] + contributions.sum(axis=1) - result_pdf["log_odds"]
    ).abs().max() < 1e-9
    training_mean = result_pdf[result_pdf["split"] == "train"]["log_odds"].mean()
    assert result_pdf["base_value"].tolist() == pytest.approx(
        [training_mean] * len(result_pdf)
    )
    assert not contributions[:, [0, -1]].any()
    nodes_df = spark.read.parquet(f"{tmp_path}/tree_nodes")
    nodes = {(node.tree_no, node.node_no): node for node in nodes_df.collect()}
    for row in pd.concat(
        [result_pdf[:10], result_pdf[result_pdf["a"].isna()][:2]]
    ).to_dict("records"):
        expected = [
            _shapley_value(nodes, row, f, [g for g in features if g != f])
            for f in features
        ]
        assert row["contributions"] == pytest.approx(expected, abs=1e-12)

    rescored_df = load_model(spark, f"{tmp_path}/model").transform(customers_df)
    assert_tables_equal(
        *(df.select("customer_id", "probability") for df in (rescored_df, explained_df))
    )
    importance_pdf = _read_csv(tmp_path / "influence")
    assert set(importance_pdf["feature"][:2]) == {"a", "b"}
    assert list(importance_pdf["rank_no"]) == [*range(1, 7)]


@pytest.mark.parametrize("job", [build_scorecard, explain_boosted_model])
@pytest.mark.parametrize(
    "labels", [[None], [0, 0, 0, 1, 1]], ids=["no labels", "no values"]
)
def test_labelled_customers_score_one_half_without_usable_training_data(
    spark, tmp_path, job, labels
):
    rows = [(f"c{i}", None, label) for i, label in enumerate(labels)]
    scored_df = job(
        create_df(spark, "customer_id string, x double, is_high_risk int", rows),
        str(tmp_path),
    )
    assert_rows_equal(
        scored_df.select("probability"),
        [(0.5,) for label in labels if label is not None],
    )


def test_grouping_adjacent_leaves_preserves_exact_shapley_values():
    rng = np.random.default_rng(2)
    features = ["a", "b", "c", "d"]
    make_node = Row(
        "feature", "threshold", "left_node", "right_node", "log_odds", "training_rows"
    )
    nodes = {
        n: make_node(None, None, None, None, rng.normal(), n % 7 + 1)
        for n in range(63, 127)
    }
    for n in reversed(range(63)):
        left, right = 2 * n + 1, 2 * n + 2
        row_count = nodes[left].training_rows + nodes[right].training_rows
        nodes[n] = make_node(
            rng.choice(features), float(rng.integers(9)), left, right, None, row_count
        )
    leaves = list(explanations._leaves(nodes, features))
    rows = [
        *rng.integers(10, size=(10, 4)).astype(float).tolist(),
        [math.inf, -math.inf] * 2,
    ]

    (result_batch,) = explanations._explain(
        [leaves], [pa.record_batch({"feature_values": rows})]
    )

    assert len(list(explanations._group_leaves(leaves))) <= len(leaves) / 4
    nodes_by_key = {(0, n): node for n, node in nodes.items()}
    for values, contributions in zip(rows, result_batch["contributions"].to_pylist()):
        row = dict(zip(features, values))
        expected = [
            _shapley_value(nodes_by_key, row, f, [g for g in features if g != f])
            for f in features
        ]
        assert contributions == pytest.approx(expected, abs=1e-12)
