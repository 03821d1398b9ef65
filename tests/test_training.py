import json

import numpy as np
import pandas as pd
import pytest
from riskmill.jobs.training import train_model
from riskmill.operators.models import load_model
from riskmill.operators.training import (
    GBTTrainer,
    RandomForestTrainer,
    LogisticTrainer,
    TrainingSet,
    get_feature_columns,
    compute_task_count,
)
from riskmill.parallel import map_concurrently
from riskmill.plans import training
from riskmill.schema import LABELLED_TYPES, MODEL_FEATURES
from riskmill.sources.tables import read_table, table_path
from tests.support.brute_force import ExactLogistic, pairwise_auc
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.rows import NAN, make_customer, create_df, write_parquet


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return read_table(spark, small_dir, "labelled_customers")


def _join_features(predictions, data_dir: str) -> pd.DataFrame:
    customers = pd.read_parquet(table_path(data_dir, "labelled_customers"))
    customers = customers[customers["is_high_risk"].isin([0, 1])]
    joined_pdf = predictions.toPandas().merge(customers, validate="one_to_one")
    assert len(joined_pdf) == len(customers)
    return joined_pdf


@pytest.fixture(scope="module")
def fits(spark, data_dir):
    """Train the full-size ensembles concurrently and return their predictions by query name."""

    def predict(name: str) -> pd.DataFrame:
        return _join_features(getattr(training, name)(spark, data_dir), data_dir)

    names = ["train_forest", "train_boosted"]
    return dict(zip(names, map_concurrently(spark, predict, names)))


def _read_csv(directory) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(directory.glob("*.csv"))))


def _assert_probabilities_close(actual: pd.Series, expected: np.ndarray) -> None:
    assert np.mean(np.abs(actual - expected) <= 0.01) >= 0.99


def test_feature_columns_exclude_id_and_segment(labelled):
    assert get_feature_columns(labelled) == list(MODEL_FEATURES)


def test_logistic_model_matches_reference_fit_on_training_split(spark, data_dir):
    pdf = _join_features(training.train_logistic(spark, data_dir), data_dir)
    reference = ExactLogistic(pdf[pdf["split"] == "train"], MODEL_FEATURES)
    _assert_probabilities_close(pdf["probability"], reference.predict(pdf))
    assert list(pdf["prediction"]) == list(pdf["probability"] > 0.5)


def test_logistic_coefficients_minimise_objective(spark, small_dir, labelled):
    terms = (
        training.logistic_coefficients(spark, small_dir).toPandas().set_index("feature")
    )
    reference = ExactLogistic(
        labelled.where("is_high_risk IN (0, 1)").toPandas(), MODEL_FEATURES
    )
    assert list(terms.loc["intercept", ["fill_value", "centre", "spread"]]) == [1, 0, 1]
    stats = terms.loc[
        list(MODEL_FEATURES), ["fill_value", "centre", "spread"]
    ].to_numpy()
    assert stats == pytest.approx(
        np.c_[reference.medians, reference.means, reference.spreads]
    )
    weights = terms.loc[["intercept", *MODEL_FEATURES], "weight"].to_numpy()
    assert reference.objective(weights) <= 1.001 * reference.objective(
        reference.weights
    )


@pytest.mark.parametrize(
    "trainer",
    [RandomForestTrainer(trees=20), GBTTrainer(trees=5)],
    ids=lambda t: t.name,
)
def test_tree_models_learn_nonlinear_boundary_and_match_after_reload(
    spark, tmp_path, trainer
):
    rng = np.random.default_rng(4)
    rows = [
        (f"c{n}", NAN if n % 50 == 0 else x, rng.random(), None, label, label)
        for n, x in enumerate(rng.random(600))
        for label in [int(0.7 < x < 0.85 and n % 50 > 0)]
    ]
    schema = "customer_id string, x double, noise double, none int, cluster_no int, is_high_risk int"
    customers = create_df(spark, schema, rows)

    predictions = train_model(customers, trainer, str(tmp_path))

    test_pdf = predictions.where("split = 'test'").toPandas()
    assert pairwise_auc(test_pdf["is_high_risk"], test_pdf["probability"]) > 0.97
    reloaded = load_model(spark, f"{tmp_path}/model")
    assert (reloaded.version, reloaded.features) == (
        f"{trainer.name}_v1",
        ["x", "noise"],
    )
    columns = ["customer_id", "probability"]
    assert_tables_equal(
        reloaded.transform(customers).select(columns), predictions.select(columns)
    )
    run = json.loads((tmp_path / "runs.json").read_text())["runs"][trainer.name]
    assert run["parameters"]["trees"] == trainer.trees and len(run["class_report"]) == 5


@pytest.mark.parametrize(
    "query, test_margin", [("train_forest", 0.1), ("train_boosted", 0.2)]
)
def test_full_size_ensemble_auc_meets_baseline_within_margin(fits, query, test_margin):
    assert (RandomForestTrainer(), GBTTrainer()) == (
        RandomForestTrainer(100, 10, seed=42),
        GBTTrainer(200, 6, 0.1, seed=42),
    )
    pdf = fits[query]
    baseline = ExactLogistic(pdf[pdf["split"] == "train"], MODEL_FEATURES)
    for split, margin in (("train", 0.01), ("test", test_margin)):
        split_pdf = pdf[pdf["split"] == split]
        min_auc = (
            pairwise_auc(split_pdf["is_high_risk"], baseline.predict(split_pdf))
            - margin
        )
        assert (
            pairwise_auc(split_pdf["is_high_risk"], split_pdf["probability"]) >= min_auc
        )


def test_random_forest_is_independent_of_partition_count(spark):
    def fit_and_predict(num_partitions: int):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        df = session.range(70_000, numPartitions=num_partitions).selectExpr(
            "string(id) AS customer_id",
            "id % 101 AS x",
            "int(id % 101 > id % 89) AS is_high_risk",
        )
        model = RandomForestTrainer(trees=3, max_depth=3).fit(TrainingSet.of(df, ["x"]))
        return model.transform(df.select("x").distinct())

    assert_tables_equal(*map_concurrently(spark, fit_and_predict, [4, 16]))


def test_trainers_handle_single_class_and_constant_features(spark):
    customers = create_df(
        spark, LABELLED_TYPES, [make_customer(f"c{n}", 0) for n in range(4)]
    )
    training_set = TrainingSet.of(customers, ["recency", "monetary"])
    for trainer in (
        LogisticTrainer(),
        RandomForestTrainer(trees=2),
        GBTTrainer(trees=2),
    ):
        assert (
            0
            <= trainer.fit(training_set).transform(customers).first().probability
            < 0.5
        )


def test_train_model_returns_no_predictions_without_labelled_rows(spark, tmp_path):
    unlabelled = create_df(spark, LABELLED_TYPES, [make_customer("ann", None)])
    assert train_model(unlabelled, LogisticTrainer(), str(tmp_path)).count() == 0


def test_all_null_features_produce_intercept_only_model(spark, tmp_path):
    rows = [{"customer_id": f"c{n}", "is_high_risk": int(n == 0)} for n in range(5)]
    write_parquet(tmp_path / "labelled_customers.parquet", LABELLED_TYPES, rows)
    expected = [
        ("intercept", 1, 0, 1, 0),
        *((name, 0, 0, 1, 0) for name in MODEL_FEATURES),
    ]
    assert_rows_equal(
        training.logistic_coefficients(spark, str(tmp_path)), sorted(expected)
    )


@pytest.fixture(scope="module")
def many_rows(spark):
    df = spark.range(160_000, numPartitions=4).selectExpr(
        "string(id) AS customer_id", "id % 101 AS x", "int(id % 2) AS is_high_risk"
    )
    return TrainingSet(df, {"x": 50.0}, {0: 80_000, 1: 80_000})


def _get_max_stage_tasks(spark, trainer, training_set: TrainingSet) -> int:
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setJobGroup(trainer.name, "")
    trainer.fit(training_set)
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(trainer.name))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_random_forest_limits_tasks_per_stage(spark, many_rows):
    assert (
        _get_max_stage_tasks(
            spark, RandomForestTrainer(trees=2, max_depth=1), many_rows
        )
        == 12
    )


def test_gbt_limits_tasks_per_stage(spark, many_rows):
    assert (
        _get_max_stage_tasks(spark, GBTTrainer(trees=1, max_depth=1), many_rows) == 12
    )


def test_task_count_exceeds_cap_only_to_bound_rows_per_task():
    row_counts = [24_000, 240_000, 2_400_000, 14_400_000, 1_000_000_000]
    assert [compute_task_count(count, 8000) for count in row_counts] == [
        3,
        12,
        12,
        29,
        2000,
    ]


def test_fold_training_sets_exclude_held_out_fold(spark):
    rng = np.random.default_rng(5)
    features = ["spread", "crowded", "in_one_fold"]
    rows = [
        (
            f"c{n}",
            x + n % 3 if n % 7 else NAN,
            1e6 + x,
            None if n % 3 else x,
            int(x > 1),
            n % 3,
        )
        for n, x in enumerate(rng.normal(size=200).tolist())
    ]
    schema = {"customer_id": "string", **dict.fromkeys(features, "double")}
    df = create_df(spark, schema | {"is_high_risk": "int", "fold_no": "int"}, rows)
    pdf = df.toPandas()
    for fold, training_set in enumerate(TrainingSet.outside_each_fold(df, features, 4)):
        train_pdf = pdf[pdf["fold_no"] != fold]
        expected_medians = train_pdf[features].median().dropna().to_dict()
        assert training_set.medians == pytest.approx(expected_medians, rel=1e-14)
        assert (
            training_set.class_counts
            == train_pdf["is_high_risk"].value_counts().to_dict()
        )
        assert (training_set.features, training_set.rows.count()) == (
            features,
            len(train_pdf),
        )
