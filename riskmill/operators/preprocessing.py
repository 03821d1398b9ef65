"""Preprocessing stages for column selection, imputation, scaling and encoding.

Each fit is a distributed aggregation, and each fitted stage is a plain projection that works on
both batch and streaming DataFrames. The MLlib equivalents are not used because they approximate
medians, scale by the sample standard deviation and order categories by frequency.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.functions.numbers import as_double
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    literal,
    project,
    quoted,
    build_struct,
)
from riskmill.operators import features
from riskmill.operators.distributions import column_quantiles, with_fences
from riskmill.operators.quantiles import QUARTILES, exact_quantiles
from riskmill.operators.stacking import unpivot_numeric
from riskmill.operators.stages import Chain, Learner, Stage
from riskmill.parallel import map_concurrently
from riskmill.schema import FEATURE_INPUTS
from riskmill.sources.tables import clean_transactions

# Every encoded row has an entry per category, so exceeding this indicates a wrong column list.
MAX_CATEGORIES = 100_000
# Whole-stage codegen supports up to 100 aggregation buffer fields, and each column needs seven.
_MAX_WIDE_AGG_COLUMNS = 14


@dataclass(eq=False)
class TimeFeatures(Stage):
    """Cleans transactions and adds their time features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return features.with_time_features(clean_transactions(dataset))


@dataclass(eq=False)
class SignedLog(Stage):
    """Applies a signed log transform to ``columns``."""

    columns: Sequence[str] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return features.apply_signed_log(dataset, self.columns)


@dataclass(eq=False)
class CustomerFeatures(Stage):
    """Aggregates transactions into per-customer behavioural features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return features.customer_features(clean_transactions(dataset))


@dataclass(eq=False)
class DropColumns(Stage):
    """Drops ``columns``, ignoring any that do not exist."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.columns)


@dataclass(eq=False)
class KeepColumns(Stage):
    """Selects ``columns`` in order."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return project(dataset, *self.columns)


@dataclass(eq=False)
class ConstantColumnFinder(Learner):
    """Finds columns with at most one distinct non-null value, excluding those in ``keep``."""

    keep: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> DropColumns:
        columns = [name for name in dataset.columns if name not in self.keep]
        # Different hashes prove that a column is not constant, and min/max is far cheaper on hashes
        # than on strings. Only the remaining candidates are compared by value.
        candidates = _find_constant_columns(
            dataset, columns, "IF({0} IS NULL, NULL, xxhash64({0}))"
        )
        return DropColumns(_find_constant_columns(dataset, candidates, "{0}"))


def _find_constant_columns(
    df: DataFrame, columns: Sequence[str], expr_template: str
) -> list[str]:
    if not columns:
        return []
    value_exprs = {name: expr_template.format(quoted(name)) for name in columns}
    constant_checks = {
        name: f"min({expr}) <=> max({expr})" for name, expr in value_exprs.items()
    }
    (is_constant,) = aggregate(df, **constant_checks).collect()
    return [name for name in columns if is_constant[name]]


@dataclass(eq=False)
class FillNumeric(Stage):
    """Casts ``columns`` to double and imputes null and NaN with the fitted ``values``.

    A column without a fitted value keeps its missing values, or is dropped if ``drop_empty`` is set.
    """

    columns: Sequence[str]
    values: Mapping[str, float]
    drop_empty: bool = False

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_df = with_columns(
            dataset, **{c: filled_number(c, self.values.get(c)) for c in self.columns}
        )
        empty_columns = [name for name in self.columns if name not in self.values]
        return imputed_df.drop(*empty_columns) if self.drop_empty else imputed_df


def filled_number(column: str, fill_value: float | None) -> str:
    """Return SQL that casts ``column`` to double and replaces null and NaN with ``fill_value``."""
    return f"coalesce({as_double(quoted(column))}, {literal(fill_value)})"


@dataclass(eq=False)
class MedianImputer(Learner):
    """Fits the exact interpolated median of each column."""

    columns: Sequence[str]
    drop_empty: bool = False

    def _fit(self, dataset: DataFrame) -> FillNumeric:
        values_df = unpivot_numeric(dataset, self.columns)
        median_rows = exact_quantiles(
            values_df, ["column_no"], {"median": 0.5}
        ).collect()
        medians = {
            self.columns[row.column_no]: row.median for row in sorted(median_rows)
        }
        return FillNumeric(self.columns, medians, self.drop_empty)


@dataclass(eq=False)
class Rescale(Stage):
    """Scales each column as ``(x - centre) / spread``; columns empty at fit time become null."""

    columns: Sequence[str]
    centres: Mapping[str, float]
    spreads: Mapping[str, float]

    def applied(self, column: str, expr: str) -> str:
        """Return SQL that scales ``expr`` with the parameters fitted for ``column``."""
        centre = literal(self.centres.get(column))
        spread = literal(self.spreads.get(column))
        return f"({expr} - {centre}) / {spread}"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_columns(
            dataset, **{c: self.applied(c, as_double(quoted(c))) for c in self.columns}
        )


Scales = dict[str, tuple[float, float]]


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str], *agg_funcs: str
) -> dict[str, list[float]]:
    """Compute ``agg_funcs`` for each column in a single scan, omitting columns with no values."""
    if len(columns) > _MAX_WIDE_AGG_COLUMNS:
        agg_exprs = array_of(f"{f}(value)" for f in agg_funcs)
        rows = aggregate(
            unpivot_numeric(df, columns), "column_no", measures=agg_exprs
        ).collect()
        return {columns[index]: stats for index, stats in rows if stats[0] is not None}
    numeric_df = project(df, **{name: as_double(quoted(name)) for name in columns})
    agg_exprs = {
        name: array_of(f"{f}({quoted(name)})" for f in agg_funcs) for name in columns
    }
    (stats_row,) = aggregate(numeric_df, **agg_exprs).collect()
    return {
        name: stats
        for name, stats in stats_row.asDict().items()
        if stats[0] is not None
    }


def _fit_standard_scale(df: DataFrame, columns: Sequence[str]) -> Scales:
    stats = _compute_column_stats(
        df, columns, "avg", "stddev_pop", "min", "max"
    ).items()
    # Detect constant columns by min/max, as rounding error can give them a tiny nonzero stddev.
    return {
        name: (mean, std) if low < high else (low, 0)
        for name, (mean, std, low, high) in stats
    }


def _fit_minmax_scale(df: DataFrame, columns: Sequence[str]) -> Scales:
    stats = _compute_column_stats(df, columns, "min", "max").items()
    return {name: (low, high - low) for name, (low, high) in stats}


def _fit_robust_scale(df: DataFrame, columns: Sequence[str]) -> Scales:
    quartiles = column_quantiles(df, columns, QUARTILES).collect()
    return {row.column_name: (row.median, row.q3 - row.q1) for row in quartiles}


SCALINGS = {
    "standard": _fit_standard_scale,
    "minmax": _fit_minmax_scale,
    "robust": _fit_robust_scale,
}


def _check_scaling(scaling: str) -> None:
    if scaling not in SCALINGS:
        raise ValueError(
            f"the scaling must be one of {list(SCALINGS)}, not {scaling!r}"
        )


@dataclass(eq=False)
class Scaler(Learner):
    """Fits a centre and spread per column. A zero spread is replaced by 1; values are not clipped.

    'standard' uses the mean and population standard deviation, 'minmax' the minimum and range, and
    'robust' the median and interquartile range.
    """

    columns: Sequence[str]
    scaling: str = "standard"

    def __post_init__(self) -> None:
        super().__post_init__()
        _check_scaling(self.scaling)

    def _fit(self, dataset: DataFrame) -> Rescale:
        scales = SCALINGS[self.scaling](dataset, self.columns)
        fitted_columns = [name for name in self.columns if name in scales]
        return Rescale(
            self.columns,
            centres={name: scales[name][0] for name in fitted_columns},
            spreads={name: scales[name][1] or 1.0 for name in fitted_columns},
        )


@dataclass(eq=False)
class CapOutliers(Stage):
    """Clips each column to its lower and upper fences; NaN becomes null.

    ``<column>_is_outlier`` flags the clipped values. A column without ``fences`` is not clipped.
    """

    columns: Sequence[str]
    fences: Mapping[str, Sequence[float]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        capped_exprs, flag_exprs = {}, {}
        for name in self.columns:
            x = as_double(quoted(name))
            low, high = (
                as_double(literal(fence))
                for fence in self.fences.get(name, (None, None))
            )
            capped_exprs[name] = (
                f"IF({x} < {low}, {low}, IF({x} > {high}, {high}, {x}))"
            )
            flag_exprs[f"{name}_is_outlier"] = f"({x} < {low} OR {x} > {high}) IS TRUE"
        return with_columns(dataset, **capped_exprs, **flag_exprs)


@dataclass(eq=False)
class OutlierCapper(Learner):
    """Fits the IQR fences of each column from its exact quartiles."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> CapOutliers:
        fence_rows = with_fences(
            column_quantiles(dataset, self.columns, QUARTILES)
        ).collect()
        fences = {
            row.column_name: [row.lower_fence, row.upper_fence]
            for row in sorted(fence_rows)
        }
        return CapOutliers(self.columns, fences)


@dataclass(eq=False)
class FillCategories(Stage):
    """Imputes nulls in categorical columns with the fitted ``values``."""

    values: Mapping[str, Any]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_exprs = {
            c: f"coalesce({quoted(c)}, {literal(v)})" for c, v in self.values.items()
        }
        return with_columns(dataset, **imputed_exprs)


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per column, using grouping sets to preserve data types.

    Each row holds one column's value and its count; the other columns are null.
    """
    keys = [F.expr(quoted(name)) for name in columns]
    return df.groupingSets([[key] for key in keys], *keys).agg(
        F.expr("count(1) AS value_tally")
    )


@dataclass(eq=False)
class ModeImputer(Learner):
    """Fits the most frequent value of each column, breaking ties by the smallest value."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> FillCategories:
        mode_exprs = {}
        for name in self.columns:
            sort_key = build_struct(rarity="-value_tally", value=quoted(name))
            mode_exprs[name] = (
                f"min(IF({quoted(name)} IS NULL, NULL, {sort_key})).value"
            )
        (modes,) = aggregate(
            _count_categories(dataset, self.columns), **mode_exprs
        ).collect()
        return FillCategories(
            {c: mode for c, mode in modes.asDict().items() if mode is not None}
        )


@dataclass(eq=False)
class OneHotEncoderModel(Stage):
    """Adds one-hot arrays for the fitted categories; null and unseen values encode as all zeros.

    ``outputs`` maps each output column to the input columns whose encodings it concatenates.
    """

    categories: Mapping[str, Sequence]
    outputs: Mapping[str, Sequence[str]]

    def entry_names(self, output: str) -> list[str]:
        """Return the ``column=category`` feature name for each element of an output array."""
        return [
            f"{c}={value}" for c in self.outputs[output] for value in self.categories[c]
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_exprs = {}
        for output, columns in self.outputs.items():
            arrays = [self._block(name) for name in columns if self.categories[name]]
            output_exprs[output] = (
                f"concat({', '.join(arrays)})" if arrays else "array_repeat(0, 0)"
            )
        return with_columns(dataset, **output_exprs)

    def _block(self, column: str) -> str:
        # Slice the one-hot encoding from a constant array holding a single 1 padded with zeros.
        # If no category matches, the offset is 0 and the slice contains only zeros.
        size = len(self.categories[column])
        padded_array = (
            f"concat(array_repeat(0, {size}), array(1), array_repeat(0, {size}))"
        )
        reversed_categories = array_of(map(literal, reversed(self.categories[column])))
        offset = (
            f"coalesce(int(array_position({reversed_categories}, {quoted(column)})), 0)"
        )
        return f"slice({padded_array}, {offset} + 1, {size})"


def _collect_category_counts(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, dict]:
    """Collect each column's category counts, sorted by category.

    Raises ``ValueError`` if the total number of categories exceeds ``limit``.
    """
    has_value = " OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    rows = _count_categories(df, columns).filter(has_value).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{', '.join(columns)} hold over {limit} categories, too many to encode"
        )
    return {
        name: dict(
            sorted(
                (row[name], row.value_tally) for row in rows if row[name] is not None
            )
        )
        for name in columns
    }


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """Fits the sorted categories of each column, without dropping a reference category.

    ``outputs`` maps each input column to the name of its one-hot array column.
    """

    outputs: Mapping[str, str]
    max_categories: int = MAX_CATEGORIES

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        counts_by_column = _collect_category_counts(
            dataset, list(self.outputs), self.max_categories
        )
        categories = {name: list(counts) for name, counts in counts_by_column.items()}
        return OneHotEncoderModel(
            categories, {output: [name] for name, output in self.outputs.items()}
        )


@dataclass(eq=False)
class Preprocessor(Learner):
    """Prepares model input: the ``keep`` columns, the scaled numeric columns, then ``flags``.

    Numeric columns are median-imputed and scaled. Categorical columns are mode-imputed and one-hot
    encoded into the single ``flags`` array. Other columns are dropped.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    scaling: str = "standard"
    keep: Sequence[str] = ()
    max_categories: int = MAX_CATEGORIES

    def __post_init__(self) -> None:
        super().__post_init__()
        _check_scaling(self.scaling)

    def _fit(self, dataset: DataFrame) -> Chain:
        fit_funcs = [self._fit_numbers, self._fit_categories]
        numeric_stages, categorical_stages = map_concurrently(
            dataset.sparkSession, lambda fit: fit(dataset), fit_funcs
        )
        return Chain(
            [
                *numeric_stages,
                *categorical_stages,
                KeepColumns([*self.keep, *self.numeric, "flags"]),
            ]
        )

    def _fit_numbers(self, dataset: DataFrame) -> list[Stage]:
        if not self.numeric:
            return []
        imputer = MedianImputer(self.numeric).fit(dataset)
        return [
            imputer,
            Scaler(self.numeric, self.scaling).fit(imputer.transform(dataset)),
        ]

    def _fit_categories(self, dataset: DataFrame) -> list[Stage]:
        columns = self.categorical
        counts_by_column = (
            _collect_category_counts(dataset, columns, self.max_categories)
            if columns
            else {}
        )
        modes = {
            name: max(counts, key=counts.get)
            for name, counts in counts_by_column.items()
            if counts
        }
        categories = {name: list(counts) for name, counts in counts_by_column.items()}
        return [
            FillCategories(modes),
            OneHotEncoderModel(categories, {"flags": columns}),
        ]


def build_feature_pipeline() -> Pipeline:
    """Build an extensible ``pyspark.ml`` pipeline from raw transactions to customer features.

    The aggregation's input columns are kept even if constant, so a batch with no fraud or a single
    channel still works. Without custom stages, ``features.customer_features`` returns the same
    result and needs no fitting.
    """
    constant_finder = ConstantColumnFinder(keep=FEATURE_INPUTS)
    return Pipeline(stages=[TimeFeatures(), constant_finder, CustomerFeatures()])
