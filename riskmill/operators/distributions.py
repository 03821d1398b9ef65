"""Distributions of numeric columns: summary statistics, box plots and histograms.

Every operator processes all of its columns together, sharing the same table scans.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from riskmill.functions.numbers import as_double, divide_or_null, round_half_even
from riskmill.functions.sql import (
    aggregate,
    with_columns,
    create_inline_table,
    literal,
    project,
    quoted,
)
from riskmill.operators.quantiles import QUARTILES, exact_quantiles
from riskmill.operators.stacking import (
    with_column_names,
    with_column_numbers,
    unpivot_numeric,
    unpivot,
    pad_missing_columns,
)

STATISTICS = ("mean", "std", "minimum", *QUARTILES, "maximum")
FENCES = ("lower_fence", "upper_fence")
IS_OUTLIER = "(value < lower_fence OR value > upper_fence)"

# Fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5
# Absolute skewness above this threshold calls for a log transform.
SKEW_LIMIT = 1


def column_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named exact quantiles per ``column_name``, omitting columns with no values."""
    return with_column_names(
        exact_quantiles(unpivot_numeric(df, columns), ["column_no"], quantiles), columns
    )


def numeric_summary(
    df: DataFrame,
    columns: Sequence[str],
    groups: Mapping[str, Sequence] | None = None,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Return ``numeric_moments`` joined with the exact quartiles of each column.

    Pass ``moments`` to reuse precomputed moments for these columns or a superset of them.
    """
    groups = groups or {}
    if moments is None:
        moments = numeric_moments(df, columns, groups)
    else:
        moments = moments.filter(col("column_name").isin(*columns))
    raw_quartiles = exact_quantiles(
        _select_group_values(df, columns, groups), ["column_no", *groups], QUARTILES
    )
    # Safe to broadcast: one row per column and reported group, regardless of table size.
    quartiles = broadcast(with_column_names(raw_quartiles.drop("value_count"), columns))
    return moments.join(quartiles, ["column_name", *groups], "left")


def numeric_moments(
    df: DataFrame, columns: Sequence[str], groups: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Compute count, mean, sample stddev, adjusted skewness, min and max per column in one pass.

    ``groups`` maps grouping columns to the values to report on, such as ``{"label": (0, 1)}``.
    """
    groups = groups or {}
    n = "count(value)"
    has_variance = "min(value) < max(value)"
    moments = aggregate(
        pad_missing_columns(_select_group_values(df, columns, groups), columns, groups),
        "column_no",
        *groups,
        value_count=n,
        mean="avg(value)",
        std=f"CASE WHEN {has_variance} THEN stddev_samp(value) WHEN {n} > 1 THEN 0D END",
        skewness=f"""CASE
            WHEN {n} < 3 THEN NULL
            WHEN {has_variance} THEN skewness(value) * sqrt({n} * ({n} - 1D)) / ({n} - 2)
            ELSE 0D
        END""",
        minimum="min(value)",
        maximum="max(value)",
    )
    return with_column_names(moments, columns)


def _select_group_values(
    df: DataFrame, columns: Sequence[str], groups: Mapping[str, Sequence]
) -> DataFrame:
    for name, group_values in groups.items():
        df = df.filter(f"{quoted(name)} IN ({', '.join(map(literal, group_values))})")
    return unpivot_numeric(df, columns, *groups)


def describe(summary: DataFrame, places: int | None = 2) -> DataFrame:
    """Select descriptive statistics from a ``numeric_summary``, rounded unless ``places`` is None."""
    keys = summary.columns[: summary.columns.index("value_count")]
    stat_exprs = {
        name: name if places is None else round_half_even(name, places)
        for name in STATISTICS
    }
    return project(summary, *keys, "value_count", **stat_exprs)


def skew_profile(summary: DataFrame) -> DataFrame:
    """Return the skewness and distribution shape label of each column in a ``numeric_summary``."""
    shape = f"""CASE
        WHEN skewness > {SKEW_LIMIT} THEN 'right-skewed'
        WHEN skewness < -{SKEW_LIMIT} THEN 'left-skewed'
        ELSE 'roughly normal'
    END"""
    return project(
        summary, "column_name", "skewness", "median", "mean", "std", shape=shape
    )


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add the lower and upper Tukey fences, beyond which a value is an outlier."""
    fence_offset = f"{literal(IQR_MULTIPLIER)} * (q3 - q1)"
    return with_columns(
        quartiles,
        lower_fence=f"q1 - {fence_offset}",
        upper_fence=f"q3 + {fence_offset}",
    )


def box_summary(
    df: DataFrame, columns: Sequence[str], quartiles: DataFrame | None = None
) -> DataFrame:
    """Compute quartiles, fences, whiskers and outlier counts per column, without capping values.

    Pass ``quartiles`` to reuse precomputed or approximate quartiles, one row per ``column_name``.
    """
    if quartiles is None:
        quartiles = column_quantiles(df, columns, QUARTILES)
    box_stats = with_column_numbers(
        with_fences(project(quartiles, "column_name", *QUARTILES)), columns
    )
    values = pad_missing_columns(unpivot_numeric(df, columns), columns)
    summary = aggregate(
        values.join(broadcast(box_stats), "column_no", "left"),
        "column_no",
        value_count="count(value)",
        **{name: f"max({name})" for name in (*QUARTILES, *FENCES)},
        lower_whisker="least(max(q1), min(IF(value >= lower_fence, value, NULL)))",
        upper_whisker="greatest(max(q3), max(IF(value <= upper_fence, value, NULL)))",
        outlier_count=f"count_if({IS_OUTLIER})",
        outlier_share=divide_or_null(f"count_if({IS_OUTLIER})", "count(value)"),
    )
    return with_column_names(summary, columns)


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int, moments: DataFrame | None = None
) -> DataFrame:
    """Count values in ``bins`` equal-width bins per ``series`` (column), including empty bins.

    The last bin includes the maximum. A constant column's range is widened by 0.5 on each side,
    and a column with no values has no bins. Pass precomputed ``numeric_moments`` as ``moments``
    to skip the min/max scan.
    """
    value_exprs = {name: as_double(quoted(name)) for name in columns}
    if moments is None:
        bounds = {
            name: f"array(min({sql}), max({sql}))" for name, sql in value_exprs.items()
        }
        min_max = aggregate(df, **bounds).collect()[0].asDict()
    else:
        min_max = {
            row.column_name: (row.minimum, row.maximum) for row in moments.collect()
        }
    ranges = {}
    for name, (low, high) in min_max.items():
        is_constant = low is not None and low == high
        ranges[name] = (low - 0.5, high + 0.5) if is_constant else (low, high)

    def build_bin_expr(name: str) -> str:
        low, high = map(literal, ranges[name])
        bin_index = f"floor({bins} * ({value_exprs[name]} - {low}) / ({high} - {low}))"
        return f"IF({bin_index} >= {bins}, {bins - 1}, int({bin_index}))"

    binned = unpivot(df, map(build_bin_expr, columns)).filter("value IS NOT NULL")
    bounds = create_inline_table(
        df.sparkSession,
        {"column_no": "int", "low": "double", "high": "double"},
        [(column_no, *ranges[name]) for column_no, name in enumerate(columns)],
    )
    all_bins = bounds.filter("low IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no", "0L AS row_count"
    )
    observations = project(binned, "column_no", bin_no="value", row_count="1L")
    counts = aggregate(
        observations.unionByName(all_bins, allowMissingColumns=True),
        "column_no",
        "bin_no",
        lower_edge=f"max(low) + max(high - low) * bin_no / {bins}",
        upper_edge=f"max(low) + max(high - low) * (bin_no + 1) / {bins}",
        row_count="sum(row_count)",
    )
    return with_column_names(counts, columns, "series")
