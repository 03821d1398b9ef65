import numpy as np
import pyarrow as pa
import pytest

from riskmill.llm.neighbours import CodeBlock, build_index
from tests.llm.corpus import get_executed_plan
from tests.support.compare import assert_rows_equal


def _create_embeddings_df(spark, ids, vectors):
    embeddings = pa.array(list(vectors), pa.list_(pa.float64()))
    ids = pa.array(ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embeddings, "code": ids})
    )


@pytest.fixture(scope="module")
def units():
    vectors = np.random.default_rng(5).normal(0.3, 1, (3000, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def table(spark, units):
    return _create_embeddings_df(
        spark, range(len(units)), units * np.arange(1, len(units) + 1)[:, None]
    )


@pytest.fixture(scope="module")
def index(table):
    return build_index(table)


def test_estimates_are_unbiased_and_error_bounds_allow_pruning(index, units):
    codes = CodeBlock(index.quantiser, index.table.toArrow().sort_by("vec_id"))
    (estimates, stddev), exact_scores = (
        codes.estimate(units[:100]),
        units[:100] @ units.T,
    )
    z_scores = (estimates - exact_scores) / stddev
    assert abs(z_scores.mean()) < 0.05 and np.mean(np.abs(z_scores) < 2.5) > 0.98
    assert np.mean(estimates + 2.5 * stddev >= np.sort(exact_scores)[:, [-6]]) < 0.05


@pytest.mark.parametrize("stripe_blocks", [None, 3, 8])
def test_recall_against_brute_force_with_multiple_blocks(
    index, table, units, stripe_blocks
):
    queries_df = table.where("vec_id % 5 = 0")
    result_df = index.search(
        queries_df, k=5, block_bytes=8 * 48 * 400, stripe_blocks=stripe_blocks
    )
    assert "embedding" not in get_executed_plan(result_df)
    result_pdf = result_df.toPandas()
    exact_scores = units @ units.T
    np.fill_diagonal(exact_scores, -np.inf)
    expected = {
        (q, v)
        for q in range(0, len(units), 5)
        for v in np.argsort(-exact_scores[q])[:5]
    }
    assert len(result_pdf) == len(expected)
    assert len(
        expected & set(zip(result_pdf["query_id"], result_pdf["vec_id"]))
    ) >= 0.99 * len(expected)
    assert (
        result_pdf["score"] - exact_scores[result_pdf["query_id"], result_pdf["vec_id"]]
    ).abs().max() < 1e-12
    ranked_scores = result_pdf.sort_values(["query_id", "rank"]).groupby("query_id")[
        "score"
    ]
    assert ranked_scores.is_monotonic_decreasing.all()


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [3e300, 4e300]),
        (2, [3e300, 4e300]),
        (2, [3, 4]),
        (1, [-1e-300, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf], [1, 0, 0]]
    table = _create_embeddings_df(
        spark, *zip(*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0]))
    )
    result_df = build_index(table).search(
        table.where("vec_id = 0 OR vec_id >= 10"), k=5
    )
    assert_rows_equal(result_df, [(0, 1, 2, 0.6), (0, 2, 3, 0.6), (0, 3, 1, -1)])


@pytest.mark.parametrize("stripe_blocks", [None, 3])
def test_duplicate_vectors_return_lowest_ids_excluding_self(spark, stripe_blocks):
    table = _create_embeddings_df(spark, range(300), [[0.1, 0.2, 0.7]] * 300)
    block_options = {"block_bytes": 8 * 3 * 100, "stripe_blocks": stripe_blocks}
    result_df = build_index(table).search(
        table.where("vec_id = 1"), k=3, **block_options
    )
    assert_rows_equal(result_df, [(1, 1, 0, 1), (1, 2, 2, 1), (1, 3, 3, 1)])


def test_returns_all_candidates_when_blocks_are_empty_or_smaller_than_k(spark, units):
    table = _create_embeddings_df(spark, range(12), units[:12])
    result_df = build_index(table).search(
        table.where("vec_id < 2"), 20, block_bytes=1, stripe_blocks=5
    )
    exact_scores = units[:2] @ units[:12].T
    neighbours = [
        enumerate(np.argsort(-scores)[1:].tolist(), 1) for scores in exact_scores
    ]
    assert_rows_equal(
        result_df,
        [
            (q, rank, v, exact_scores[q, v])
            for q in range(2)
            for rank, v in neighbours[q]
        ],
    )


def test_empty_queries_return_no_rows(index, table):
    assert index.search(table.where("vec_id < 0"), k=5).count() == 0


def test_empty_index_returns_no_rows(spark):
    assert (
        build_index(_create_embeddings_df(spark, [], []))
        .search(_create_embeddings_df(spark, [1], [[1]]), k=5)
        .count()
        == 0
    )
