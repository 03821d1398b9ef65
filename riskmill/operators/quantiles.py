"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. This module uses
iterative bucket refinement instead: count the values in coarse buckets, keep the few buckets that
contain a target rank, and subdivide only those. Each pass is a scan with partial aggregation before
the shuffle. Two passes handle groups of up to a few hundred million values, and no input needs more
than four.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskmill.functions.numbers import DOUBLE_BITS, round_to_significant_bits
from riskmill.functions.sql import (
    aggregate,
    with_columns,
    literal,
    over,
    project,
    quoted,
)
from riskmill.sources.scratch import SizedCheckpoint, checkpoint_with_stats

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Bucket precision per pass, in significant bits: each bucket splits into 65,536 finer ones.
BUCKET_BITS = (8, 24, 40)
# A bucket with at most this many values is sorted in a single task instead of being split again.
MAX_SORT_VALUES = 1_000_000


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    quantiles: Mapping[str, float],
    max_sort_values: int = MAX_SORT_VALUES,
    folds: int = 0,
) -> DataFrame:
    """Compute named quantiles of the double column ``value``, interpolated at ``p * (n - 1)``.

    Returns the ``group_by`` columns, ``value_count`` and one column per quantile. Nulls are ignored,
    and groups with no values or a null key are omitted.

    If ``folds`` is set, the last ``group_by`` column is a fold index from 0 to ``folds - 1``. Each
    fold then gets the quantiles of the values in all other folds, with scans shared across folds.
    """
    ranks, quantile_exprs = {}, {}
    for i, (name, probability) in enumerate(quantiles.items()):
        position = f"({literal(float(probability))} * (value_count - 1))"
        low, high = f"low_{i}", f"high_{i}"
        ranks |= {low: f"floor({position})", high: f"ceil({position})"}
        interpolated = f"{low} + ({high} - {low}) * ({position} - floor({position}))"
        quantile_exprs[name] = f"IF({low} = {high}, {low}, {interpolated})"
    rank_values_df = get_values_at_ranks(df, group_by, ranks, max_sort_values, folds)
    return project(rank_values_df, *group_by, "value_count", **quantile_exprs)


def get_values_at_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    ranks: Mapping[str, str],
    max_sort_values: int = MAX_SORT_VALUES,
    folds: int = 0,
) -> DataFrame:
    """Return each group's keys, ``value_count`` and the ``value`` at each named rank.

    Ranks are zero-based in ascending order and given as SQL expressions over ``value_count``.
    """
    df = project(df, *group_by, "value").filter("value IS NOT NULL")
    buckets = None
    for bits in BUCKET_BITS:
        buckets = checkpoint_with_stats(
            _find_rank_buckets(ranks, df, group_by, bits, buckets, folds),
            bits=literal(bits),
            largest_mixed="coalesce(max(IF(low < high, size, NULL)), 0)",
        )
        if buckets.facts.largest_mixed <= max_sort_values:
            break
    if buckets.facts.largest_mixed == 0:
        exact_buckets_df = buckets.table
    else:
        exact_buckets_df = _find_rank_buckets(
            ranks, df, group_by, DOUBLE_BITS, buckets, folds
        )
    value_exprs = {
        name: f"max(IF({_contains_rank(rank)}, low, NULL))"
        for name, rank in ranks.items()
    }
    return aggregate(
        exact_buckets_df, *group_by, value_count="max(value_count)", **value_exprs
    )


def _contains_rank(rank: str) -> str:
    return f"({rank}) BETWEEN below AND below + size - 1"


def _find_rank_buckets(
    ranks: Mapping[str, str],
    df: DataFrame,
    group_by: Sequence[str],
    bits: int,
    parent_buckets: SizedCheckpoint | None,
    folds: int,
) -> DataFrame:
    """Return the buckets containing a target rank, with their bounds, size and offset (``below``).

    After the first pass, only the values within ``parent_buckets`` are counted.
    """
    if parent_buckets is None:
        buckets_df = _count_buckets(df, group_by, bits)
        offsets_df = with_columns(
            (
                _aggregate_other_folds(buckets_df, group_by, folds)
                if folds
                else buckets_df
            ),
            value_count=f"sum(size) {over(group_by)}",
            below=f"sum(size) {over(group_by, 'cell')} - size",
        )
    else:
        bucketed_df = with_columns(
            df, cell=round_to_significant_bits("value", parent_buckets.facts.bits)
        )
        if folds:
            bucketed_df = bucketed_df.withColumnRenamed(group_by[-1], "own_fold")
            matched_df = parent_buckets.looked_up_by(
                bucketed_df, [*group_by[:-1], "cell"]
            )
            matched_df = matched_df.filter(f"own_fold != {quoted(group_by[-1])}")
        else:
            matched_df = parent_buckets.looked_up_by(bucketed_df, [*group_by, "cell"])
        # A bucket can span two buckets of the preceding pass, so filter on its min and max to keep
        # only the part that was counted.
        in_range_df = matched_df.filter("value BETWEEN low AND high")
        buckets_df = _count_buckets(
            in_range_df, [*group_by, "value_count", "below"], bits
        ).repartition(*group_by)
        offsets_df = with_columns(
            buckets_df,
            below=f"below + sum(size) {over([*group_by, 'below'], 'cell')} - size",
        )
    return offsets_df.filter(" OR ".join(map(_contains_rank, ranks.values())))


def _count_buckets(df: DataFrame, group_by: Sequence[str], bits: int) -> DataFrame:
    bucketed_df = with_columns(df, cell=round_to_significant_bits("value", bits))
    return aggregate(
        bucketed_df,
        *group_by,
        "cell",
        size="count(1)",
        low="min(value)",
        high="max(value)",
    )


def _aggregate_other_folds(
    buckets_df: DataFrame, group_by: Sequence[str], folds: int
) -> DataFrame:
    other_folds = (
        f"explode(array_remove(sequence(0, {folds - 1}), {quoted(group_by[-1])}))"
    )
    exploded_df = with_columns(buckets_df, **{group_by[-1]: other_folds})
    return aggregate(
        exploded_df,
        *group_by,
        "cell",
        size="sum(size)",
        low="min(low)",
        high="max(high)",
    )
