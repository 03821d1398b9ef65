"""Pearson correlations over pairwise-complete observations.

A small number of pairs is computed in one SQL aggregation. Many pairs would need thousands of
accumulators per row, and MLlib's correlation does not support pairwise null deletion. In that case,
each task reduces its partition with a few matrix products, and Spark merges the partial moments.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.functions.numbers import as_double, divide_or_null, round_half_even
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    create_inline_table,
    literal,
    over,
    project,
    quoted,
    build_struct,
)
from riskmill.operators.stacking import pad_missing_columns
from riskmill.schema import to_ddl
from riskmill.workers import Batches

PLACES = 2
SQL_PAIRS = 21

_PAIR = {"column_a": "string", "column_b": "string"}
_MOMENTS = {
    **_PAIR,
    "n": "double",
    "products": "double",
    **{
        f"{name}_{side}": "double"
        for side in "ab"
        for name in ("mean", "squares", "low", "high")
    },
}


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``pair_count`` and the rounded ``correlation`` for each column pair in one scan.

    The correlation is null if either column is constant over the pair's complete rows.
    """
    if not pairs:
        schema = {**_PAIR, "pair_count": "bigint", "correlation": "double"}
        return create_inline_table(df.sparkSession, schema, [])
    columns = sorted({name for pair in pairs for name in pair})
    numeric_df = project(df, **{name: as_double(quoted(name)) for name in columns})
    if len(set(map(frozenset, pairs))) <= SQL_PAIRS:
        return _correlate_with_aggregates(numeric_df, pairs)
    return _correlate_with_matrix_products(numeric_df, pairs)


def _correlate_with_aggregates(
    numeric_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute correlations grouped by pair, since one wide aggregation is too large for codegen."""
    # (a, b) and (b, a) share a group.
    labels_by_pair = defaultdict(list)
    for pair in pairs:
        labels_by_pair[tuple(sorted(pair))].append(
            build_struct(**dict(zip(_PAIR, map(literal, pair))))
        )
    values = array_of(build_struct(x=quoted(a), y=quoted(b)) for a, b in labels_by_pair)
    unpivoted = numeric_df.selectExpr(f"posexplode({values}) AS (column_no, pair)")
    pearson = divide_or_null(
        "regr_sxy(x, y)", "sqrt(regr_sxx(x, y)) * sqrt(regr_syy(x, y))"
    )
    complete_rows = unpivoted.select("column_no", "pair.*").filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    # Rounding error can give a constant column a nonzero variance, so compare min and max.
    both_vary = "min(x) < max(x) AND min(y) < max(y)"
    pair_stats = aggregate(
        pad_missing_columns(complete_rows, list(labels_by_pair)),
        "column_no",
        pair_count="regr_count(x, y)",
        correlation=f"IF({both_vary}, {as_double(round_half_even(pearson, PLACES))}, NULL)",
    )
    labels = array_of(map(array_of, labels_by_pair.values()))
    return pair_stats.selectExpr(
        f"inline({labels}[column_no])", "pair_count", "correlation"
    )


def _correlate_with_matrix_products(
    numeric_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    moments = numeric_df.mapInArrow(
        _make_moments_reducer(numeric_df.columns, pairs), to_ddl(_MOMENTS)
    )
    all_pairs = create_inline_table(numeric_df.sparkSession, _PAIR, pairs)

    def centre_mean(mean: str) -> str:
        window = over(list(_PAIR))
        return f"{mean} - {divide_or_null(f'sum(n * {mean}) {window}', f'sum(n) {window}')}"

    partial_moments = moments.unionByName(all_pairs, allowMissingColumns=True)
    pearson = divide_or_null(
        "sum(products + n * offset_a * offset_b)",
        " * ".join(
            f"sqrt(sum(squares_{s} + n * offset_{s} * offset_{s}))" for s in "ab"
        ),
    )
    both_vary = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    return aggregate(
        with_columns(
            partial_moments,
            offset_a=centre_mean("mean_a"),
            offset_b=centre_mean("mean_b"),
        ),
        *_PAIR,
        pair_count="bigint(coalesce(sum(n), 0))",
        correlation=f"IF({both_vary}, {as_double(round_half_even(pearson, PLACES))}, NULL)",
    )


def _make_moments_reducer(
    columns: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> Callable[[Batches], Batches]:
    """Return a function that reduces a partition to one row of centred moments per pair."""
    names_a, names_b = map(list, zip(*pairs))
    a, b = (
        np.array([columns.index(name) for name in names])
        for names in (names_a, names_b)
    )

    def reduce_partition(batches: Batches) -> Batches:
        # Entry [i, j] describes column i over the rows where column j is not null.
        counts, sums, squares, products = np.zeros((4, len(columns), len(columns)))
        low = np.full_like(counts, np.inf)
        high = np.full_like(counts, -np.inf)
        # Shift each column by its first available batch mean to avoid catastrophic cancellation.
        shift = np.zeros(len(columns))
        for batch in filter(len, batches):
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            not_null = ~np.isnan(values)
            is_first = (counts.diagonal() == 0) & not_null.any(axis=1)
            shift[is_first] = np.nanmean(values[is_first], axis=1)
            shifted = np.where(not_null, values - shift[:, None], 0)
            mask = not_null.astype(float)
            counts += mask @ mask.T
            sums += shifted @ mask.T
            squares += np.square(shifted) @ mask.T
            products += shifted @ shifted.T
            for j in np.flatnonzero(not_null.any(axis=1)):
                rows = (
                    values
                    if not_null[j].all()
                    else values.compress(not_null[j], axis=1)
                )
                low[:, j] = np.fmin(low[:, j], np.fmin.reduce(rows, axis=1))
                high[:, j] = np.fmax(high[:, j], np.fmax.reduce(rows, axis=1))

        means = sums / np.maximum(counts, 1)
        moments = {"column_a": names_a, "column_b": names_b, "n": counts[a, b]}
        moments["products"] = (products - means * sums.T)[a, b]
        for side, indices in (("a", (a, b)), ("b", (b, a))):
            moments[f"mean_{side}"] = (means + shift[:, None])[indices]
            moments[f"squares_{side}"] = (squares - means * sums)[indices]
            moments[f"low_{side}"], moments[f"high_{side}"] = (
                low[indices],
                high[indices],
            )
        yield pa.record_batch(moments)

    return reduce_partition


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every ordered pair of ``columns``, including the diagonal."""
    return correlations(df, list(product(columns, repeat=2)))


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each pair of distinct ``columns`` once, in the given order."""
    return correlations(df, list(combinations(columns, 2)))


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank ``columns`` by their signed correlation with ``target``."""
    return rank_by_target_correlation(
        correlations(df, [(name, target) for name in columns]), target
    )


def rank_by_target_correlation(pairs: DataFrame, target: str) -> DataFrame:
    """Rank columns by their precomputed ``correlations`` with ``target``, nulls last."""
    target_pairs = pairs.filter(f"column_b = {literal(target)}")
    return with_columns(
        project(target_pairs, column_name="column_a", correlation="correlation"),
        rank_no=f"row_number() {over([], 'correlation DESC NULLS LAST, column_name')}",
    )
