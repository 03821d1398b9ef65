"""Exact-size stratified splits, class distributions and class weights.

Each customer's sort key is a hash of the seed and customer ID. Only the keys at split boundaries
are collected, by counting rows per hash bucket and ranking within the buckets that contain a
boundary. Split assignment is then a row-level comparison, so it needs no global sort and is
independent of row order.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from riskmill.functions.numbers import divide_or_null
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    literal,
    over,
    project,
    build_struct,
)
from riskmill.schema import CUSTOMER_ID, LABEL

CLASSES = (0, 1)
TEST_SHARE = 0.2
FOLDS = 5
SEED = 42

# Each pass splits boundary buckets into 1,024 sub-buckets, until each can be ranked in one task.
_BUCKET_BITS = 10
SORTABLE_DRAWS = 1_000_000

ClassCounts = Mapping[int, int]


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows labelled 0 or 1."""
    return df.filter(f"{LABEL} IN (0, 1)")


def class_counts(df: DataFrame) -> dict[int, int]:
    """Return the row count for each class."""
    (row,) = aggregate(
        df, counts=array_of(f"count_if({LABEL} = {c})" for c in CLASSES)
    ).collect()
    return dict(zip(CLASSES, row.counts))


def allocate_holdout_counts(
    counts: ClassCounts, test_fraction: float
) -> dict[int, int]:
    """Allocate test rows to classes by the largest remainder method, rounding the total up."""
    total_rows = sum(counts.values())
    test_size = math.ceil(Fraction(str(test_fraction)) * total_rows)
    quotas = {
        label: divmod(test_size * counts[label], max(total_rows, 1))
        for label in CLASSES
    }
    unallocated = test_size - sum(quotient for quotient, _ in quotas.values())
    rounded_up_labels = sorted(CLASSES, key=lambda label: -quotas[label][1])[
        :unallocated
    ]
    return {label: quotas[label][0] + (label in rounded_up_labels) for label in CLASSES}


def stratified_split(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a 'train' or 'test' ``split``, exactly stratified by class."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not at {test_fraction}"
        )

    def get_boundaries(counts: ClassCounts) -> dict[int, list[int]]:
        return {
            label: [quota]
            for label, quota in allocate_holdout_counts(counts, test_fraction).items()
        }

    labelled_df = filter_labelled(df)
    return with_columns(
        labelled_df,
        split=f"IF({_split_index_expr(labelled_df, seed, get_boundaries)} = 0, 'test', 'train')",
    )


def assign_stratified_folds(
    df: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return labelled rows with a 0-based ``fold_no``; per-class fold sizes differ by at most 1."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")

    def get_boundaries(counts: ClassCounts) -> dict[int, list[int]]:
        return {
            label: [k * n // folds for k in range(1, folds)]
            for label, n in counts.items()
        }

    labelled_df = filter_labelled(df)
    return with_columns(
        labelled_df, fold_no=_split_index_expr(labelled_df, seed, get_boundaries)
    )


class _BucketPosition(NamedTuple):
    """A 1-based ``position`` among the ``size`` rows of one class in one hash bucket."""

    label: int
    bucket: int
    size: int
    position: int


def _split_index_expr(
    rows: DataFrame,
    seed: int,
    get_boundaries: Callable[[ClassCounts], Mapping[int, Sequence[int]]],
) -> str:
    """Return a SQL expression for a row's split index: the number of boundaries before it.

    ``get_boundaries`` returns, per class, the number of rows preceding each boundary.
    """
    # Hash twice to decorrelate nearby seeds; the customer ID breaks ties on hash collisions.
    sort_key = build_struct(
        hashed=f"xxhash64(xxhash64({int(seed)}L, {CUSTOMER_ID}))", id=CUSTOMER_ID
    )
    hashed_df = project(rows, LABEL, draw=sort_key)

    bits = _BUCKET_BITS
    buckets = _count_buckets(hashed_df, bits)
    buckets_by_class = {
        label: [row for row in buckets if row[LABEL] == label] for label in CLASSES
    }
    ranks = get_boundaries(
        {
            label: sum(row.size for row in group)
            for label, group in buckets_by_class.items()
        }
    )
    boundaries = [
        _locate_position(buckets_by_class[label], rank)
        for label in CLASSES
        for rank in ranks[label]
        if rank
    ]
    while (
        any(boundary.size > SORTABLE_DRAWS for boundary in boundaries)
        and bits + _BUCKET_BITS <= 64
    ):
        buckets = _count_buckets(
            _filter_to_buckets(hashed_df, boundaries, bits), bits + _BUCKET_BITS
        )
        boundaries = [
            _locate_position(_get_sub_buckets(boundary, buckets), boundary.position)
            for boundary in boundaries
        ]
        bits += _BUCKET_BITS

    index_terms = {label: [str(ranks[label].count(0))] for label in CLASSES}
    for boundary, boundary_key in zip(
        boundaries, _collect_draws_at(hashed_df, boundaries, bits)
    ):
        boundary_expr = build_struct(
            hashed=f"{boundary_key.hashed}L", id=literal(boundary_key.id)
        )
        index_terms[boundary.label].append(f"int({sort_key} > {boundary_expr})")
    return (
        f"IF({LABEL} = 0, {' + '.join(index_terms[0])}, {' + '.join(index_terms[1])})"
    )


def _with_bucket(hashed_df: DataFrame, bits: int) -> DataFrame:
    return with_columns(hashed_df, bucket=f"shiftright(draw.hashed, {64 - bits})")


def _count_buckets(hashed_df: DataFrame, bits: int) -> list[Row]:
    return sorted(
        aggregate(
            _with_bucket(hashed_df, bits), LABEL, "bucket", size="count(1)"
        ).collect()
    )


def _get_sub_buckets(place: _BucketPosition, sub_buckets: Sequence[Row]) -> list[Row]:
    return [
        row
        for row in sub_buckets
        if (row[LABEL], row.bucket >> _BUCKET_BITS) == place[:2]
    ]


def _locate_position(buckets: Sequence[Row], position: int) -> _BucketPosition:
    """Map a 1-based ``position`` across consecutive buckets to a bucket and a position within it."""
    offsets = [0, *accumulate(row.size for row in buckets)]
    index = bisect_left(offsets, position) - 1
    return _BucketPosition(*buckets[index], position - offsets[index])


def _bucket_predicate(place: _BucketPosition) -> str:
    return f"{LABEL} = {place.label} AND bucket = {place.bucket}"


def _filter_to_buckets(
    hashed_df: DataFrame, places: Sequence[_BucketPosition], bits: int
) -> DataFrame:
    return _with_bucket(hashed_df, bits).filter(
        " OR ".join(map(_bucket_predicate, places))
    )


def _collect_draws_at(
    hashed_df: DataFrame, places: Sequence[_BucketPosition], bits: int
) -> list[Row]:
    if not places:
        return []
    rank_expr = f"row_number() {over([LABEL, 'bucket'], 'draw')}"
    ranked_df = with_columns(
        _filter_to_buckets(hashed_df, places, bits), position=rank_expr
    )
    predicate = " OR ".join(
        f"{_bucket_predicate(p)} AND position = {p.position}" for p in places
    )
    sort_keys = {
        (r[LABEL], r.bucket, r.position): r.draw
        for r in ranked_df.filter(predicate).collect()
    }
    return [sort_keys[p.label, p.bucket, p.position] for p in places]


def compute_label_distribution(df: DataFrame) -> DataFrame:
    """Return each class's count and share overall ('all') and per ``split``, if present."""
    split_predicates = {"all": "true"}
    if "split" in df.columns:
        split_predicates |= {split: f"split = '{split}'" for split in ("train", "test")}
    entries = []
    for name, predicate in split_predicates.items():
        for label in CLASSES:
            count = f"count_if({predicate} AND {LABEL} = {label})"
            share = divide_or_null(count, f"count_if({predicate})")
            entries.append(
                build_struct(
                    split=literal(name),
                    **{LABEL: str(label)},
                    customer_count=count,
                    share=share,
                )
            )
    return aggregate(filter_labelled(df), entries=array_of(entries)).selectExpr(
        "inline(entries)"
    )


def balanced_weight(counts: ClassCounts) -> str:
    """Return a SQL expression for the balanced class weight, ``n / (2 * class size)``."""
    negative_weight, positive_weight = (
        sum(counts.values()) / (2 * max(counts[label], 1)) for label in CLASSES
    )
    return f"IF({LABEL} = 1, {literal(positive_weight)}, {literal(negative_weight)})"


def ratio_weight(counts: ClassCounts) -> str:
    """Return a SQL weight expression: 1 for negatives, ``negatives / positives`` for positives."""
    return f"IF({LABEL} = 1, {literal(counts[0] / max(counts[1], 1))}, 1D)"


def with_class_weights(df: DataFrame) -> DataFrame:
    """Return the labelled rows with ``balanced_weight`` and ``ratio_weight`` columns."""
    counts = class_counts(df)
    return with_columns(
        filter_labelled(df),
        balanced_weight=balanced_weight(counts),
        ratio_weight=ratio_weight(counts),
    )
