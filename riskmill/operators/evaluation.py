"""Binary classification metrics for DataFrames with ``is_high_risk`` and ``probability`` columns.

Evaluation predicts high risk when the probability is strictly greater than 0.5. Scoring, and the
threshold sweep used to tune it, flag probabilities greater than or equal to the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmill.functions.numbers import (
    round_to_significant_bits,
    divide_or_null,
    divide_or_zero,
    round_half_even,
)
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    literal,
    over,
    project,
    quoted,
    build_struct,
)
from riskmill.schema import LABEL
from riskmill.sources.scratch import checkpoint_with_stats

DECIMAL_PLACES = 4
IS_PREDICTED_POSITIVE = "probability > 0.5D"
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "recall", "f1")

CALIBRATION_BANDS = 10
AUC_TOLERANCE = 0.005

# Significant bits per score bin level, fine to coarse. Each bin holds at most 2 ** 22 finer bins.
_AUC_CELL_BITS = (31, 9)

_CLASS_COUNTS = {
    "positives": f"count_if({LABEL} = 1)",
    "negatives": f"count_if({LABEL} = 0)",
}
_PREDICTED_POSITIVE_COUNTS = {
    "tp": f"count_if({LABEL} = 1 AND {IS_PREDICTED_POSITIVE})",
    "fp": f"count_if({LABEL} = 0 AND {IS_PREDICTED_POSITIVE})",
}
_PREDICTED_NEGATIVE_COUNTS = {"fn": "positives - tp", "tn": "negatives - fp"}
_PAIR_COUNT = "double(positives) * negatives"
_ACCURACY = divide_or_zero("tp + tn", "tp + fp + fn + tn")


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability in [0, 1]."""
    return df.filter(f"{LABEL} IN (0, 1) AND probability >= 0D AND probability <= 1D")


def _class_metrics(
    tp_col: str = "tp", fp_col: str = "fp", fn_col: str = "fn"
) -> dict[str, str]:
    return {
        "precision": divide_or_zero(tp_col, f"{tp_col} + {fp_col}"),
        "recall": divide_or_zero(tp_col, f"{tp_col} + {fn_col}"),
        "f1": divide_or_zero(f"2 * {tp_col}", f"2 * {tp_col} + {fp_col} + {fn_col}"),
    }


def _rounded_metrics() -> dict[str, str]:
    metrics = {"accuracy": _ACCURACY, **_class_metrics()}
    return {name: round_half_even(sql, DECIMAL_PLACES) for name, sql in metrics.items()}


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count true and false positives and negatives per group."""
    counts = aggregate(scored, *by, **_CLASS_COUNTS, **_PREDICTED_POSITIVE_COUNTS)
    return project(
        counts, *by, *_PREDICTED_POSITIVE_COUNTS, **_PREDICTED_NEGATIVE_COUNTS
    )


def binary_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, and the high-risk class's precision, recall and F1."""
    return with_columns(confusion_counts(scored, by), **_rounded_metrics())


def evaluate(
    scored: DataFrame, by: Sequence[str] = (), score_col: str = "probability"
) -> DataFrame:
    """Compute class counts, ``binary_metrics`` and exact ``roc_auc`` of ``score_col`` in one scan.

    The AUC counts concordant positive-negative pairs. To avoid ranking a whole group in one task,
    pairs are counted hierarchically: within fine score bins, then across the fine bins of each
    coarse bin, and finally across coarse bins. This bounds the size of every window partition,
    regardless of group size or score skew.
    """
    count_exprs = {**_CLASS_COUNTS, **_PREDICTED_POSITIVE_COUNTS}
    bins = aggregate(
        with_columns(scored, cell=f"double({score_col})"), *by, "cell", **count_exprs
    )
    bins = with_columns(bins, wins=f"{_PAIR_COUNT} / 2")
    for bits in _AUC_CELL_BITS:
        bins = _coarsen_cells(bins, by, bits, count_exprs)
    totals = with_columns(
        _merge_cells(bins, by, count_exprs), **_PREDICTED_NEGATIVE_COUNTS
    )
    auc = round_half_even(divide_or_null("wins", _PAIR_COUNT), DECIMAL_PLACES)
    return project(
        totals,
        *by,
        *_CLASS_COUNTS,
        *CONFUSION_COLUMNS,
        **_rounded_metrics(),
        roc_auc=auc,
    )


def _coarsen_cells(
    bins: DataFrame, by: Sequence[str], bits: int, sum_cols: Sequence[str]
) -> DataFrame:
    rebinned = with_columns(bins, wider_cell=round_to_significant_bits("cell", bits))
    # A window and an aggregate can share a shuffle on an integer key, but not on a double key.
    repartitioned = with_columns(rebinned, slot="hash(wider_cell)").repartition(
        *by, "slot"
    )
    merged = _merge_cells(repartitioned, [*by, "slot", "wider_cell"], sum_cols)
    return merged.withColumnRenamed("wider_cell", "cell")


def _merge_cells(
    bins: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Sum bins per key, adding the concordant pairs of positives with negatives in lower bins."""
    cumulative = with_columns(
        bins, negatives_below=f"sum(negatives) {over(keys, 'cell')} - negatives"
    )
    concordant_pairs = "sum(wins + double(positives) * negatives_below)"
    return aggregate(
        cumulative,
        *keys,
        wins=concordant_pairs,
        **{name: f"sum({name})" for name in sum_cols},
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as 0.5. The AUC is null if a class is absent."""
    return project(evaluate(scored, by), *by, *_CLASS_COUNTS, "roc_auc")


def approx_roc_auc(
    scored: DataFrame, by: Sequence[str] = (), tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Compute ``auc_estimate`` within ``tolerance``, using a histogram to avoid shuffling scores.

    Bins are evenly spaced in log-odds, which preserves resolution near 0 and 1. Only pairs in the
    same bin contribute error; groups whose error bound exceeds the tolerance use the exact AUC.
    """
    odds = "IF(probability < 1D, probability / (1D - probability), double('inf'))"
    binned = with_columns(
        with_columns(scored, odds=odds),
        cell=round_to_significant_bits("odds", _AUC_CELL_BITS[-1]),
    )
    bins = aggregate(
        binned,
        *by,
        "cell",
        **_CLASS_COUNTS,
        is_mixed="min(probability) < max(probability)",
    )
    bins = with_columns(
        bins, wins=f"{_PAIR_COUNT} / 2", doubt=f"IF(is_mixed, {_PAIR_COUNT} / 2, 0D)"
    )
    exceeds_tolerance = f"doubt > {literal(tolerance)} * {_PAIR_COUNT}"
    totals = checkpoint_with_stats(
        _merge_cells(bins, by, [*_CLASS_COUNTS, "doubt"]),
        doubtful=f"count_if({exceeds_tolerance})",
    )
    within_tolerance = totals.table.filter(f"({exceeds_tolerance}) IS NOT TRUE")
    estimates = project(
        within_tolerance,
        *by,
        *_CLASS_COUNTS,
        auc_estimate=divide_or_null("wins", _PAIR_COUNT),
    )
    if not totals.facts.doubtful:
        return estimates
    join_key = {"scored_group": f"struct({', '.join(['true', *map(quoted, by)])})"}
    fallback_groups = checkpoint_with_stats(
        project(totals.table.filter(exceeds_tolerance), **join_key)
    )
    exact_auc = roc_auc(
        fallback_groups.looked_up_by(with_columns(scored, **join_key), list(join_key)),
        by,
    )
    return estimates.unionByName(exact_auc.withColumnRenamed("roc_auc", "auc_estimate"))


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages.

    ``counts`` holds confusion counts. A class is included if it appears in labels or predictions.
    """
    low_risk_metrics = _class_metrics("tn", "fn", "fp")
    high_risk_metrics = _class_metrics()
    class_stats = project(
        counts,
        *by,
        **{f"low_{name}": sql for name, sql in low_risk_metrics.items()},
        **{f"high_{name}": sql for name, sql in high_risk_metrics.items()},
        low_support="tn + fp",
        high_support="tp + fn",
        has_low="tn + fp + fn > 0",
        has_high="tp + fp + fn > 0",
        all_support="tp + fp + fn + tn",
        accuracy=_ACCURACY,
    )

    def build_entry(
        name: str, template: str, support: str = "all_support", include_if: str = "true"
    ) -> str:
        metrics = {metric: template.format(m=metric) for metric in high_risk_metrics}
        return build_struct(
            entry=literal(name), **metrics, support=support, is_listed=include_if
        )

    weighted_sum = "low_{m} * low_support + high_{m} * high_support"
    entries = [
        build_entry("0", "low_{m}", "low_support", "has_low"),
        build_entry("1", "high_{m}", "high_support", "has_high"),
        build_entry("accuracy", "IF('{m}' = 'f1', accuracy, NULL)"),
        build_entry(
            "macro avg",
            divide_or_null("low_{m} + high_{m}", "int(has_low) + int(has_high)"),
        ),
        build_entry("weighted avg", divide_or_null(weighted_sum, "all_support")),
    ]
    report = class_stats.selectExpr(*map(quoted, by), f"inline({array_of(entries)})")
    return report.filter("is_listed").drop("is_listed")


def compare_runs(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute metrics for each scored run and rank runs by AUC within each holdout set.

    ``runs`` has ``run_id, round_id, model_name, started_at``. Ties go to the earliest run.
    """
    order_by = "roc_auc DESC NULLS LAST, started_at, run_id"
    return project(
        evaluate(scored, ["run_id"]).join(runs, "run_id"),
        "run_id",
        "round_id",
        "model_name",
        *METRICS,
        "roc_auc",
        rank_no=f"row_number() {over(['round_id'], order_by)}",
    )


def select_best_runs(comparison: DataFrame) -> DataFrame:
    """Return the top-ranked run for each holdout set, along with the runner-up's AUC."""
    best_run_exprs = {
        c: f"max(IF(rank_no = 1, {c}, NULL))"
        for c in ("run_id", "model_name", "roc_auc")
    }
    return aggregate(
        comparison,
        "round_id",
        **best_run_exprs,
        runner_up_auc="max(IF(rank_no = 2, roc_auc, NULL))",
        candidate_count="count(1)",
    )


def _fill_missing_bands(
    bands: DataFrame, by: Sequence[str], last_band: int
) -> DataFrame:
    """Return one row per group and ``band_no`` from 0, with a null ``tally`` for empty bands."""
    band_map_expr = "map_from_entries(collect_list(struct(band_no, tally)))"
    band_maps = aggregate(bands, *by, tallies=band_map_expr)
    all_bands = band_maps.selectExpr(
        "*", f"explode(sequence(0, {last_band})) AS band_no"
    )
    return project(all_bands, *by, "band_no", tally="tallies[band_no]")


def threshold_sweep(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and metrics at each whole-percent threshold from 1 to 99."""
    # 100 * 0.29 is just under 29 in floating point, so round first, then compare as scoring does.
    nearest_percent = "rint(probability * 100)"
    max_threshold_met = (
        f"int({nearest_percent}) - int(probability < {nearest_percent} / 100)"
    )
    bands = aggregate(
        with_columns(scored, band_no=max_threshold_met),
        *by,
        "band_no",
        tally=build_struct(**_CLASS_COUNTS),
    )
    descending_window = over(by, "band_no DESC")
    cumulative = project(
        _fill_missing_bands(bands, by, 100),
        *by,
        threshold_percent="band_no",
        tp=f"coalesce(sum(tally.positives) {descending_window}, 0)",
        fp=f"coalesce(sum(tally.negatives) {descending_window}, 0)",
        **{
            name: f"coalesce(sum(tally.{name}) {over(by)}, 0)" for name in _CLASS_COUNTS
        },
    )
    counts = with_columns(
        cumulative.filter("threshold_percent BETWEEN 1 AND 99"),
        **_PREDICTED_NEGATIVE_COUNTS,
    )
    return project(
        counts, *by, "threshold_percent", *CONFUSION_COLUMNS, **_class_metrics()
    )


def calibration(
    scored: DataFrame, by: Sequence[str] = (), num_bands: int = CALIBRATION_BANDS
) -> DataFrame:
    """Compute mean predicted and observed risk per equal-width band, including empty bands."""
    band_stats = build_struct(
        rows="count(1)", positives=f"sum({LABEL})", mean="avg(probability)"
    )
    banded = with_columns(
        scored, band_no=f"least(int(floor({num_bands} * probability)), {num_bands - 1})"
    )
    return project(
        _fill_missing_bands(
            aggregate(banded, *by, "band_no", tally=band_stats), by, num_bands - 1
        ),
        *by,
        "band_no",
        row_count="coalesce(tally.rows, 0)",
        positive_count="coalesce(tally.positives, 0)",
        avg_probability="tally.mean",
        observed_rate="tally.positives / tally.rows",
    )
