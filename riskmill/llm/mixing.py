"""Resample sources to target sizes using entropy balancing.

Each document gets a sampling rate, its expected number of copies. Rates stay as close to 1 as
possible in relative entropy, subject to a rate limit and each source's expected size meeting its
target. The solution is an exponential tilt, ``rate = min(limit, exp(multiplier * size))``, whose
multipliers minimise a convex dual. Its gradient is each source's expected size minus its target and
its Hessian is diagonal, so one distributed aggregation gives a Newton step for all sources.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, expr

from riskmill.functions.sql import aggregate, with_columns, literal, project
from riskmill.llm.frames import stored, with_prefix_sum
from riskmill.llm.words import WORD_PATTERN
from riskmill.sources.scratch import leaves_only_its_result

MAX_SOURCES = 100_000
MAX_ITERATIONS = 100
TOLERANCE = 1e-6
WORD_COUNT_EXPR = f"regexp_count(text, r'{WORD_PATTERN}')"

Source = str | None
WeightFunction = Callable[[Sequence[Source]], Mapping[Source, float]]


def cycle_weights(*weights: float) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for sampling a data mix from a corpus.

    ``weights`` maps sources to relative weights, or is a function that builds this mapping from the
    sorted sources. Omitted sources get weight 0. The weights split a budget of ``total_share``
    times the corpus size. ``size`` is a SQL expression for a document's size.

    ``size_power`` controls how the entropy is weighted. At 1, documents are weighted equally, so
    the longest ones' rates change most. At 0, words are weighted equally, so all documents in a
    source get the same rate.
    """

    weights: Mapping[Source, float] | WeightFunction
    total_share: float = 1.0
    max_copies: int = 2
    size: str = WORD_COUNT_EXPR
    size_power: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.max_copies < 1 or self.total_share < 0 or not 0 <= self.size_power <= 1:
            raise ValueError(
                "a mix needs max_copies >= 1, total_share >= 0, size_power in [0, 1]"
            )


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to uncapped entries."""
    targets = np.zeros(len(caps))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        if not (exceeds_cap := targets > caps).any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def plan_mix(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute the sampling rate and number of copies for each row of ``documents``.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (per source), ``taken`` (``size``
    times ``copies``), ``source``, ``rate`` and ``copies``. Rates are rounded up or down by hash, so
    results are deterministic and each source is within half a document of its target.

    Null is treated as a regular source. Null or empty texts have size 0 and no copies; long texts
    are not truncated. Rows with the same id (including null), source and size get the same number
    of copies. Empty input returns no rows. Other columns are ignored. Raises ``ValueError`` if
    there are more than ``MAX_SOURCES`` sources.
    """
    sized = stored(_with_sizes(documents, mix).drop("document"))
    plan = with_columns(
        _with_copy_counts(sized, _fit_sampling_params(sized, mix), mix),
        taken="size * copies",
    )
    size_columns = ("size", "source_size", "target", "taken")
    return plan.select("doc_id", *size_columns, "source", "rate", "copies")


def mix_documents(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """Resample ``documents`` using the copy counts from ``plan_mix``, preserving all columns.

    Copy counts are derived from a few parameters per source, so the texts are never shuffled.
    """
    sized = _with_sizes(documents, mix)
    plan = _with_copy_counts(
        sized, _fit_sampling_params(stored(sized.drop("document")), mix), mix
    )
    return plan.selectExpr("inline(array_repeat(document, copies))")


def _with_sizes(documents: DataFrame, mix: MixConfig) -> DataFrame:
    return project(
        documents,
        document="struct(*)",
        doc_id="bigint(doc_id)",
        source="string(source)",
        size=f"greatest(bigint({mix.size}), 0)",
    )


@leaves_only_its_result
def _fit_sampling_params(sized: DataFrame, mix: MixConfig) -> DataFrame:
    """Return one row per source with its target, multiplier and rounding cutoff."""
    spark = sized.sparkSession
    size_histogram = stored(aggregate(sized, "source", "size", documents="count(1)"))
    source_params = _compute_source_targets(size_histogram, mix)
    source_params["multiplier"] = _solve_dual(size_histogram, source_params, mix)
    rates = _with_sampling_rates(sized, _create_source_table(spark, source_params), mix)
    cutoffs = _compute_rounding_cutoffs(rates, mix.seed)
    source_params["cut"] = np.array(
        [cutoffs.get(i, -1.0) for i in range(len(source_params["target"]))]
    )
    return _create_source_table(spark, source_params)


def _compute_source_targets(
    size_histogram: DataFrame, mix: MixConfig
) -> dict[str, Sequence]:
    totals = aggregate(size_histogram, "source", total="sum(size * documents)")
    source_rows = (
        totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"there are over {MAX_SOURCES} sources; group them into fewer")
    names = [row["source"] for row in source_rows]
    sizes = np.array([row["total"] for row in source_rows], dtype=np.int64)
    weights_by_source = mix.weights(names) if callable(mix.weights) else mix.weights
    weights = np.array([weights_by_source.get(name, 0) for name in names], dtype=float)
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("weights must be finite and not negative")
    targets = allocate_capped_targets(
        weights, sizes * mix.max_copies, mix.total_share * sizes.sum()
    )
    return {"source_key": names, "source_size": sizes, "target": targets}


def _create_source_table(
    spark: SparkSession, source_params: Mapping[str, Sequence]
) -> DataFrame:
    names = pa.array(source_params["source_key"], pa.string())
    indices = np.arange(len(names), dtype=np.int32)
    return spark.createDataFrame(
        pa.table({**source_params, "source_key": names, "source_no": indices})
    )


def _with_sampling_rates(
    sized: DataFrame, source_params: DataFrame, mix: MixConfig
) -> DataFrame:
    df = sized.join(broadcast(source_params), expr("source <=> source_key"))
    df = with_columns(df, tilt=f"pow(size, {literal(float(mix.size_power))})")
    rate_expr = f"IF(size = 0, 0D, least({mix.max_copies}D, exp(multiplier * tilt)))"
    return with_columns(df, rate=rate_expr)


def _solve_dual(
    size_histogram: DataFrame, source_params: Mapping[str, Sequence], mix: MixConfig
) -> np.ndarray:
    """Solve for the multipliers by Newton's method, bisecting when a step leaves the bracket."""
    target = source_params["target"]
    size = source_params["source_size"]
    # The optimum is infinite for a source whose target is zero or at its cap.
    multiplier = np.select(
        [target <= 0, target >= size * mix.max_copies], [-np.inf, np.inf], 0.0
    )
    is_active = np.isfinite(multiplier)
    # Tilts are at least 1, so every rate is below the required mean at `low` and above it at `high`.
    low = (
        np.minimum(
            np.log(target / np.maximum(size, 1), where=is_active, out=0 * target), 0
        )
        - 1
    )
    high = np.full(len(target), math.log(mix.max_copies) + 1)
    for _ in range(MAX_ITERATIONS):
        if not is_active.any():
            return multiplier
        expected_size, hessian = _compute_moments(
            size_histogram, {**source_params, "multiplier": multiplier}, mix
        )
        gradient = expected_size - target
        is_active &= np.abs(gradient) > TOLERANCE * target
        low = np.where(gradient < 0, multiplier, low)
        high = np.where(gradient > 0, multiplier, high)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            newton = multiplier - gradient / hessian
            next_multiplier = np.where(
                (low < newton) & (newton < high), newton, (low + high) / 2
            )
        multiplier = np.where(is_active, next_multiplier, multiplier)
    raise RuntimeError(f"the rates did not settle in {MAX_ITERATIONS} iterations")


def _compute_moments(
    size_histogram: DataFrame, source_params: Mapping[str, Sequence], mix: MixConfig
) -> np.ndarray:
    """Compute each source's expected size and its derivative with respect to the multiplier."""
    moments = aggregate(
        _with_sampling_rates(
            size_histogram,
            _create_source_table(size_histogram.sparkSession, source_params),
            mix,
        ),
        "source_no",
        rated_size="sum(rate * size * documents)",
        hessian=f"""sum(IF(multiplier * tilt <= ln({mix.max_copies}),
            rate * tilt * size * documents, 0))""",
    )
    return np.array(sorted(moments.collect()), dtype=float)[:, 1:].T


def _with_priority(rates: DataFrame, seed: int) -> DataFrame:
    """Add a Pareto order sampling priority.

    Lower values round up first, with probability close to the fractional part of the rate.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(doc_id, size, {seed}), 12) + 0.5D) / {1 << 52}"
    )
    inverse_odds_expr = "try_divide(ceil(rate) - rate, rate - floor(rate))"
    return with_columns(
        with_columns(rates, draw=uniform_expr),
        priority=f"draw / (1 - draw) * {inverse_odds_expr}",
    )


def _with_copy_counts(
    sized: DataFrame, source_params: DataFrame, mix: MixConfig
) -> DataFrame:
    df = _with_priority(_with_sampling_rates(sized, source_params, mix), mix.seed)
    return with_columns(df, copies="int(IF(priority <= cut, ceil(rate), floor(rate)))")


def _compute_rounding_cutoffs(rates: DataFrame, seed: int) -> dict[int, float]:
    """Find the priority cutoff for rounding up that brings each source closest to its target."""
    shortfalls = aggregate(
        rates, "source_no", owed="any_value(target) - sum(size * floor(rate))"
    )
    fractional_rates = _with_priority(rates, seed).filter("priority IS NOT NULL")
    sizes_by_priority = aggregate(
        fractional_rates, "source_no", "priority", size="sum(size)"
    )
    cumulative_sizes = with_prefix_sum(
        sizes_by_priority, "size", ["priority"], by=["source_no"]
    )
    rounded_up = cumulative_sizes.join(broadcast(shortfalls), "source_no").filter(
        "total_before + size / 2 <= owed"
    )
    return dict(aggregate(rounded_up, "source_no", cut="max(priority)").collect())
