import numpy as np
import pytest
from pyspark.sql.functions import asc, desc_nulls_last

from riskmill.operators.quantiles import exact_quantiles
from riskmill.operators.ranking import with_rank
from riskmill.sources import scratch
from tests.support.compare import assert_tables_equal, collect_by_key
from tests.support.rows import create_df

QUANTILE_LEVELS = {"lowest": 0, "tail": 0.01, "q1": 0.25, "median": 0.5, "highest": 1}


def _generate_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "long tails": rng.standard_cauchy(3000),
        "crowded": 1e9 + rng.integers(0, 500, 1000) * 2.0**-22,
        "on the edge of a cell": np.r_[
            np.ones(400), 1028 + np.arange(-50, 550) * 2.0**-30
        ],
        "mostly one value": np.r_[np.full(900, 7.0), rng.normal(7, 1, 100)],
        "around zero": np.array([-0.0, 0.0, 5e-324, -5e-324, 1e300, -1e300]),
        "single": np.array([4.0]),
    }


@pytest.mark.parametrize(
    "sortable, broadcast_bytes",
    [(1_000_000, scratch.BROADCAST_BYTES), (2, scratch.BROADCAST_BYTES), (50, 0)],
    ids=["two passes", "all passes", "without broadcast"],
)
def test_exact_quantiles_match_numpy(spark, monkeypatch, sortable, broadcast_bytes):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(scratch, "BUSY_KEYS", 3)
    groups = _generate_distributions()
    rows = [(name, x) for name, values in groups.items() for x in values]
    df = create_df(
        spark, "name string, value double", [*rows, ("single", None), ("empty", None)]
    )

    actual = collect_by_key(
        exact_quantiles(df, ["name"], QUANTILE_LEVELS, sortable), "name"
    )

    assert set(actual) == set(groups)
    for name, samples in groups.items():
        assert actual[name].value_count == len(samples)
        expected = np.quantile(samples, list(QUANTILE_LEVELS.values()))
        assert [actual[name][q] for q in QUANTILE_LEVELS] == pytest.approx(
            expected, rel=2e-16, abs=1e-12
        )


def test_range_partitioned_rank_matches_single_window_rank(spark):
    rows = [("big" if n % 3 else "small", n % 5 or None, f"id{n}") for n in range(300)]
    df = create_df(spark, "name string, size int, id string", rows)
    order_by = [desc_nulls_last("size"), asc("id")]
    for keys in ([], ["name"]):
        assert_tables_equal(
            with_rank(df, keys, order_by, window_rows=10), with_rank(df, keys, order_by)
        )
