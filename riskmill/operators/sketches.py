"""Approximate statistics from mergeable sketches, in one pass with bounded state per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskmill.functions.numbers import as_double, total
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    literal,
    project,
    quoted,
    build_struct,
)
from riskmill.operators.distributions import FENCES, box_summary
from riskmill.operators.quantiles import QUARTILES
from riskmill.schema import CUSTOMER_ID

# The rank error of a customer's median is at most the number of values divided by this.
QUANTILE_ACCURACY = 2000
# The size of a column's KLL sketch. Its rank error has a standard deviation below 0.01%.
QUANTILE_SKETCH_SIZE = 16_000
# Base-2 logarithms of the sketch sizes, giving standard errors of 0.55% and 0.8% respectively.
COLUMN_SKETCH_BITS = 15
CUSTOMER_SKETCH_BITS = 14

_SKETCH_MERGE_PARTITIONS = 128


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` per column and ``percent``: an observed value within 0.05% in rank."""
    quantiles_df = _estimate_quantile_arrays(
        df, columns, [percent / 100 for percent in percents]
    )
    exploded_df = quantiles_df.selectExpr(
        "*", "posexplode(" + array_of(map(literal, percents)) + ")"
    )
    return project(
        exploded_df,
        "column_name",
        percent="col",
        value_count="value_count",
        estimate="estimates[pos]",
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per column with ``value_count`` and an estimate of each named quantile."""
    quantiles_df = _estimate_quantile_arrays(df, columns, list(quantiles.values()))
    estimate_exprs = {name: f"estimates[{i}]" for i, name in enumerate(quantiles)}
    return project(quantiles_df, "column_name", "value_count", **estimate_exprs)


def approx_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count of values outside its approximate IQR fences."""
    summary_df = box_summary(df, columns, approx_quantiles(df, columns, QUARTILES))
    return project(
        summary_df, "column_name", "value_count", *QUARTILES, *FENCES, "outlier_count"
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_count`` and ``distinct_estimate`` for each string column.

    A theta sketch keeps the smallest hashes, so the estimate depends only on the set of values,
    not on row order, duplicates or partitioning.
    """
    partial_aggs, merge_exprs = {}, []
    for i, name in enumerate(columns):
        partial_aggs[f"count_{i}"] = f"count({quoted(name)})"
        partial_aggs[f"sketch_{i}"] = (
            f"theta_sketch_agg({quoted(name)}, {COLUMN_SKETCH_BITS})"
        )
        merged_sketch = f"theta_union_agg(sketch_{i}, {COLUMN_SKETCH_BITS})"
        merge_exprs.append(
            build_struct(
                column_name=literal(name),
                value_count=total(f"count_{i}"),
                distinct_estimate=f"theta_sketch_estimate({merged_sketch})",
            )
        )
    return _merge_sketches_two_stage(df, partial_aggs, merge_exprs)


def approx_customer_features(transactions_df: DataFrame) -> DataFrame:
    """Estimate each customer's median amount and distinct batch and product counts."""

    def approx_distinct_expr(column: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({column}, {CUSTOMER_SKETCH_BITS}))"

    return aggregate(
        transactions_df.filter(f"{CUSTOMER_ID} IS NOT NULL"),
        CUSTOMER_ID,
        total_transactions="count(transaction_id)",
        amount_count="count(amount)",
        median_amount=f"percentile_approx(amount, 0.5, {QUANTILE_ACCURACY})",
        unique_batches=approx_distinct_expr("batch_id"),
        unique_products=approx_distinct_expr("product_id"),
    )


def _estimate_quantile_arrays(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    probabilities_expr = array_of(
        literal(float(probability)) for probability in probabilities
    )
    partial_aggs, merge_exprs = {}, []
    for i, name in enumerate(columns):
        value = as_double(quoted(name))
        partial_aggs[f"count_{i}"] = f"count({value})"
        partial_aggs[f"sketch_{i}"] = (
            f"kll_sketch_agg_double({value}, {QUANTILE_SKETCH_SIZE})"
        )
        merged_sketch = f"kll_merge_agg_double(sketch_{i}, {QUANTILE_SKETCH_SIZE})"
        estimates = (
            f"kll_sketch_get_quantile_double({merged_sketch}, {probabilities_expr})"
        )
        merge_exprs.append(
            build_struct(
                column_name=literal(name),
                value_count=total(f"count_{i}"),
                estimates=f"IF(sum(count_{i}) > 0, {estimates}, NULL)",
            )
        )
    return _merge_sketches_two_stage(df, partial_aggs, merge_exprs)


def _merge_sketches_two_stage(
    df: DataFrame, partial_aggs: Mapping[str, str], merge_exprs: Sequence[str]
) -> DataFrame:
    """Aggregate sketches and return one row per struct in ``merge_exprs``.

    Sketches are large, so they are merged in two stages to avoid sending them all to one task.
    """
    keyed_df = with_columns(
        df, merger=f"spark_partition_id() % {_SKETCH_MERGE_PARTITIONS}"
    )
    sketches_df = aggregate(keyed_df, "merger", **partial_aggs)
    return aggregate(sketches_df, rows=array_of(merge_exprs)).selectExpr("inline(rows)")
