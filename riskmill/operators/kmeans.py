"""Euclidean K-Means in which all runs (restarts) share each pass over the data.

MLlib's ``KMeans`` fits one run at a time and does not accept initial centres, so ten runs of thirty
iterations scan the customers 300 times. Here every run is initialised and fitted on the full
dataset, and a single pass updates all runs that have not yet converged.

Features are expected to be scaled to roughly unit variance.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.functions.numbers import is_finite
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    literal,
    format_column_list,
    project,
    quoted,
)
from riskmill.sources.scratch import checkpoint_df
from riskmill.workers import Batches, map_batches

STARTS = 10
MAX_ITERATIONS = 300
# A run has converged once the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-5
# Shifts below this are floating-point noise: no point changed cluster.
UNCHANGED = 1e-24
# Over-relaxation factor. Any step under twice the distance to the cluster mean still lowers the
# cost. This saves about 40% of passes while a run converges slowly in one direction.
STRIDE = 1.9
# Above this many partitions, partial results are merged in two stages.
MERGED_AT_ONCE = 256


@dataclass(frozen=True)
class Clustering:
    """Per-cluster statistics after assigning each point to the nearest of ``centres``."""

    centres: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    squared_distances: np.ndarray

    @property
    def cost(self) -> float:
        return float(self.squared_distances.sum())


def prepare_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate the finite points in ``df`` and checkpoint them with their counts and hashes."""
    coord_exprs = {
        f"axis_{i}": f"double({quoted(name)})" for i, name in enumerate(columns)
    }
    points = aggregate(
        project(df.filter(is_valid_point(columns)), **coord_exprs),
        *coord_exprs,
        weight="count(1)",
    )
    return checkpoint_df(
        with_columns(points, key=f"xxhash64({format_column_list(coord_exprs)})")
    )


def is_valid_point(columns: Sequence[str]) -> str:
    """Build a SQL predicate that checks that all coordinates are finite."""
    return " AND ".join(is_finite(quoted(name)) for name in columns)


def with_nearest_centre(
    df: DataFrame, columns: Sequence[str], centres: np.ndarray, name: str
) -> DataFrame:
    """Add the index of each row's nearest centre (lowest on ties), or null for invalid points."""
    distances_df = with_columns(df, to_centres=squared_distances(columns, centres))
    nearest = "int(array_position(to_centres, array_min(to_centres))) - 1"
    assigned_df = with_columns(
        distances_df, **{name: f"IF({is_valid_point(columns)}, {nearest}, NULL)"}
    )
    return assigned_df.drop("to_centres")


def squared_distances(columns: Sequence[str], centres: np.ndarray) -> str:
    """Build a SQL array expression of a row's squared distance to each centre."""
    centres_array = array_of(array_of(map(literal, centre)) for centre in centres)
    diffs = (f"({quoted(name)} - centre[{i}])" for i, name in enumerate(columns))
    distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
    return f"transform(CAST({centres_array} AS ARRAY<ARRAY<DOUBLE>>), centre -> {distance})"


def fit_kmeans(
    points: DataFrame, configs: Sequence[tuple[int, int]], starts: int = STARTS
) -> list[Clustering]:
    """Fit ``starts`` runs per ``(k, seed)`` config and return the lowest-cost fit for each.

    ``points`` is the output of ``prepare_points``. Clusters are sorted by centre in ascending
    order. A fit has fewer than ``k`` clusters only if there are too few distinct points.
    """
    if any(k < 1 for k, _ in configs) or starts < 1:
        raise ValueError("K-Means needs at least one cluster and one start")
    k_values = [k for k, _ in configs for _ in range(starts)]
    rngs = [
        rng for _, seed in configs for rng in np.random.default_rng(seed).spawn(starts)
    ]
    fits = iterate(
        points, _init_kmeans_plus_plus(points, k_values, rngs), stride=STRIDE
    )
    fits_by_config = (
        fits[offset : offset + starts] for offset in range(0, len(fits), starts)
    )
    return [
        _sort_clusters(min(group, key=lambda fit: fit.cost)) for group in fits_by_config
    ]


def iterate(
    points: DataFrame,
    starts: Sequence[np.ndarray],
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    stride: float = 1.0,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres. Empty clusters keep their centre.

    An update in the same direction as the previous one is scaled by ``stride`` (over-relaxation).
    """
    active_runs = dict(enumerate(starts))
    results, prev_shifts = {}, {}
    for _ in range(max_iterations):
        results |= zip(
            active_runs, _assign_clusters(points, list(active_runs.values()))
        )
        shifts = {i: results[i].means - results[i].centres for i in active_runs}
        active_runs = {
            i: results[i].means
            + (stride - 1) * shift * (np.sum(shift * prev_shifts.get(i, 0)) > 0)
            for i, shift in shifts.items()
            if np.square(shift).sum() > tolerance
        }
        prev_shifts = shifts
        if not active_runs:
            break
    return [results[i] for i in range(len(starts))]


def _sort_clusters(fit: Clustering) -> Clustering:
    order = np.lexsort(fit.centres.T[::-1])
    return Clustering(*(values[order] for values in vars(fit).values()))


def _count_dimensions(points: DataFrame) -> int:
    return len(points.columns) - 2


def _assign_clusters(
    points: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Compute each cluster's count, mean and sum of squared distances in a single pass."""
    zeros = np.zeros((sum(map(len, centre_sets)), 2 + _count_dimensions(points)))
    all_totals = _map_reduce_points(
        points, partial(_compute_cluster_totals, centre_sets), np.add, zeros
    )
    results = []
    split_indices = np.cumsum([len(centres) for centres in centre_sets])
    for centres, totals in zip(centre_sets, np.split(all_totals, split_indices)):
        counts = totals[:, [0]]
        means = np.divide(totals[:, 2:], counts, out=centres.copy(), where=counts > 0)
        results.append(
            Clustering(centres, totals[:, 0].astype(np.int64), means, totals[:, 1])
        )
    return results


def _compute_cluster_totals(
    centre_sets: Sequence[np.ndarray], batch: pa.RecordBatch
) -> np.ndarray:
    *coords, weights, _ = (column.to_numpy() for column in batch.columns)
    weighted_coords = [weights * x for x in coords]
    totals = []
    for centres in centre_sets:
        distances = _squared_distances(centres, coords)
        nearest = distances.argmin(axis=0)
        point_stats = [weights, weights * distances.min(axis=0), *weighted_coords]
        totals.append(
            [np.bincount(nearest, values, len(centres)) for values in point_stats]
        )
    return np.concatenate(totals, axis=1).T


def _init_kmeans_plus_plus(
    points: DataFrame, sizes: Sequence[int], rngs: Sequence[np.random.Generator]
) -> list[np.ndarray]:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each pass computes the cost of every run's candidate centres and samples the next candidates for
    each, favouring distant points. The lowest-cost candidate is kept. Sampling depends only on the
    seed and the points, not on partitioning.
    """
    num_dimensions = _count_dimensions(points)
    num_trials = 2 + int(math.log(max(sizes)))
    initial_centres = [np.zeros((0, num_dimensions))] * len(sizes)
    candidates = {run: [centres] for run, centres in enumerate(initial_centres)}
    while candidates:
        salts = {
            run: rngs[run].bit_generator.random_raw(num_trials) for run in candidates
        }
        requests = [
            (centres, salts[run]) for run in candidates for centres in candidates[run]
        ]
        zero_value = np.full((len(requests), num_trials, 2 + num_dimensions), np.inf)
        zero_value[:, :, 0] = 0
        results = iter(
            _map_reduce_points(
                points,
                partial(_sample_candidates, requests),
                _merge_candidate_samples,
                zero_value,
            )
        )
        for run in list(candidates):
            scored_candidates = [
                (centres, next(results)) for centres in candidates.pop(run)
            ]
            initial_centres[run], samples = min(
                scored_candidates, key=lambda candidate: candidate[1][0, 0]
            )
            sampled_points = samples[np.isfinite(samples[:, 1]), 2:]
            if len(sampled_points) and len(initial_centres[run]) < sizes[run]:
                trial_points = (
                    sampled_points if len(initial_centres[run]) else sampled_points[:1]
                )
                candidates[run] = [
                    np.vstack([initial_centres[run], point]) for point in trial_points
                ]
    return initial_centres


def _sample_candidates(
    asked: Sequence[tuple[np.ndarray, np.ndarray]], batch: pa.RecordBatch
) -> np.ndarray:
    """Return the cost, minimum sampling key and sampled point for each centre set and salt.

    Uses weighted random sampling: each point draws an exponential key whose rate is its weighted
    squared distance, so its probability of having the smallest key is proportional to that rate.
    """
    *coords, weights, hashes = (column.to_numpy() for column in batch.columns)
    results = []
    for centres, salts in asked:
        rates = weights * (
            _squared_distances(centres, coords).min(axis=0) if len(centres) else 1.0
        )
        uniform = ((hashes.view(np.uint64) * (salts[:, None] | 1) >> 12) + 0.5) / 2**52
        sampling_keys = np.divide(
            -np.log(uniform), rates, out=np.full_like(uniform, np.inf), where=rates > 0
        )
        sampled_indices = sampling_keys.argmin(axis=1)
        costs = np.full(len(salts), rates.sum())
        results.append(
            np.column_stack(
                [
                    costs,
                    sampling_keys.min(axis=1),
                    *(x[sampled_indices] for x in coords),
                ]
            )
        )
    return np.array(results)


def _merge_candidate_samples(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    merged = np.where(one[:, :, [1]] <= other[:, :, [1]], one, other)
    merged[:, :, 0] = one[:, :, 0] + other[:, :, 0]
    return merged


def _squared_distances(centres: np.ndarray, coords: Sequence[np.ndarray]) -> np.ndarray:
    return sum(np.square(x - centres[:, [i]]) for i, x in enumerate(coords))


def _map_reduce_points(
    points: DataFrame,
    map_func: Callable[[pa.RecordBatch], np.ndarray],
    reduce_func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Map each batch of points to an array shaped like ``zero_value`` and reduce the results."""

    def reduce_to_batch(arrays: Iterator[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            {"part": [reduce(reduce_func, arrays, zero_value).tobytes()]}
        )

    def deserialise(data: bytes) -> np.ndarray:
        return np.frombuffer(data).reshape(zero_value.shape)

    def aggregate_partition(batches: Batches) -> Batches:
        yield reduce_to_batch(map(map_func, filter(len, batches)))

    def merge_partials(batches: Batches) -> Batches:
        yield reduce_to_batch(
            deserialise(data) for batch in batches for data in batch["part"].to_pylist()
        )

    partials_df = map_batches(points, aggregate_partition, "part binary")
    if points.rdd.getNumPartitions() > MERGED_AT_ONCE:
        partials_df = map_batches(
            partials_df.repartition(MERGED_AT_ONCE), merge_partials, "part binary"
        )
    return reduce(
        reduce_func,
        (deserialise(row.part) for row in partials_df.collect()),
        zero_value,
    )
