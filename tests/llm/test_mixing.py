import random
from collections import Counter

import numpy as np
import pytest

from riskmill.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    mix_documents,
    plan_mix,
    cycle_weights,
)
from tests.llm.brute_force import split_words
from tests.llm.corpus import documents, get_executed_plan

MIX = MixConfig(cycle_weights(5, 2, 1), total_share=1.5)

_rng = random.Random(3)
_SOURCES = ["Z"] * 10 + ["a"] * 240 + ["é"] * 250 + [None] * 600
ROWS = [
    (i, "w " * _rng.randint(1, 80), "en", source) for i, source in enumerate(_SOURCES)
]
ROWS += [(-1, None, None, "a"), (-2, " ", "en", "a"), (-3, "w " * 400, "en", "é")]
ROWS += [(None, "no id", "en", "a"), ROWS[20], ROWS[20]]


@pytest.fixture(scope="module")
def plan(divided):
    return plan_mix(documents(divided, ROWS), MIX).toPandas().fillna({"source": "null"})


def test_excess_over_cap_is_redistributed():
    targets = allocate_capped_targets(
        np.array([5.0, 2, 1, 0]), np.array([10, 50, 1000, 1000]), 100
    )
    assert targets.tolist() == [10, 50, 40, 0]
    assert allocate_capped_targets(np.ones(2), np.array([1, 0]), 100).tolist() == [1, 0]


def test_source_weights_are_assigned_in_code_point_order_nulls_last(plan):
    sources = plan.groupby("source")[["source_size", "target"]].first()
    assert sources["source_size"].sum() == sum(len(split_words(row[1])) for row in ROWS)
    assert sources["target"]["Z"] == 2 * sources["source_size"]["Z"]
    remaining = 1.5 * sources["source_size"].sum() - sources["target"]["Z"]
    expected = allocate_capped_targets(
        np.array([2.0, 1, 5]),
        2 * sources["source_size"][["a", "é", "null"]].to_numpy(),
        remaining,
    )
    assert sources["target"][["a", "é", "null"]].tolist() == pytest.approx(expected)


def test_sampling_rates_follow_exponential_tilt_and_meet_targets(plan):
    num_tilted_sources = 0
    for _, rows in plan[plan["size"] > 0].groupby("source"):
        assert (rows["rate"] * rows["size"]).sum() == pytest.approx(
            rows["target"].iloc[0], 1e-5
        )
        if len(uncapped := rows[rows["rate"] < 2]):
            multiplier = np.log(uncapped["rate"].iloc[0]) / uncapped["size"].iloc[0]
            expected = np.minimum(np.exp(multiplier * rows["size"].to_numpy()), 2)
            assert rows["rate"].tolist() == pytest.approx(expected)
            num_tilted_sources += 1
    assert num_tilted_sources >= 2


def test_rounding_error_is_bounded_per_document_and_source(plan):
    assert len(plan) == len(ROWS) and ((plan["copies"] - plan["rate"]).abs() < 1).all()
    assert (plan["taken"] == plan["size"] * plan["copies"]).all() and plan[
        "copies"
    ].max() == 2
    assert not plan[plan["size"] == 0]["copies"].any()
    assert plan[plan["doc_id"] == 20]["copies"].nunique() == 1
    for _, rows in plan.groupby("source"):
        assert (
            abs(rows["taken"].sum() - rows["target"].iloc[0]) <= rows["size"].max() / 2
        )


def test_mix_matches_plan_regardless_of_row_order_without_shuffle(spark, plan):
    docs_df = documents(spark, ROWS[::-1])
    mixed_df = mix_documents(docs_df, MIX)
    assert (
        mixed_df.columns == docs_df.columns
        and "Exchange hash" not in get_executed_plan(mixed_df)
    )
    expected = plan[plan["copies"] > 0].groupby("doc_id")["copies"].sum().to_dict()
    assert (
        Counter(row.doc_id for row in mixed_df.collect() if row.doc_id is not None)
        == expected
    )


def test_zero_size_power_gives_uniform_rate_and_unweighted_source_is_excluded(spark):
    rows = [
        (1, "w " * 10, "en", "a"),
        (2, "w " * 30, "en", "a"),
        (3, "w " * 40, "en", "b"),
    ]
    plan_df = plan_mix(
        documents(spark, rows), MixConfig({"a": 1}, total_share=0.25, size_power=0)
    )
    rates = [row.rate for row in plan_df.sort("doc_id").collect()]
    assert rates == pytest.approx([0.5, 0.5, 0], 1e-5)


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), MIX).count() == 0
