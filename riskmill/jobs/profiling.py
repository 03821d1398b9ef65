"""Generate an exploratory data profiling report for a transactions table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators import correlation, distributions, portfolio, profiling
from riskmill.parallel import map_concurrently
from riskmill.schema import CATEGORY_COLUMNS, CUSTOMER_ID, MONEY_COLUMNS
from riskmill.sources import files
from riskmill.sources.scratch import checkpoint_df
from riskmill.sources.tables import InputFormat, write_and_reload, read_transactions

logger = logging.getLogger(__name__)

REPORT_INPUTS = (
    CUSTOMER_ID,
    "transaction_id",
    "fraud_result",
    *MONEY_COLUMNS,
    *CATEGORY_COLUMNS,
)

ReportTables = dict[str, DataFrame]


def _build_overview_section(transactions: DataFrame) -> ReportTables:
    overview_df = checkpoint_df(profiling.profile_table(transactions))
    return {
        "overview": overview_df,
        "missing_report": profiling.missing_report(overview_df),
    }


def _build_summary_section(transactions: DataFrame) -> ReportTables:
    return {
        "portfolio_facts": portfolio.portfolio_facts(transactions),
        "category_counts": profiling.value_counts(transactions, CATEGORY_COLUMNS),
    }


def _build_amounts_section(transactions: DataFrame) -> ReportTables:
    amounts_df = portfolio.select_amount_series(transactions)
    moments_df = checkpoint_df(
        distributions.numeric_moments(amounts_df, amounts_df.columns)
    )
    summary_df = checkpoint_df(
        distributions.numeric_summary(amounts_df, MONEY_COLUMNS, moments=moments_df)
    )
    return {
        "describe_amounts": distributions.describe(summary_df),
        "skew_profile": distributions.skew_profile(summary_df),
        "box_outlier_summary": distributions.box_summary(
            transactions, MONEY_COLUMNS, summary_df
        ),
        "amount_histograms": portfolio.amount_histograms(
            transactions, moments=moments_df
        ),
    }


def _build_correlations_section(transactions: DataFrame) -> ReportTables:
    numeric_columns = profiling.get_columns_of_kind(transactions, "number")
    matrix_df = checkpoint_df(
        correlation.correlation_matrix(transactions, numeric_columns)
    )
    return {
        "correlation_matrix": matrix_df,
        "fraud_correlations": correlation.rank_by_target_correlation(
            matrix_df, "fraud_result"
        ),
    }


def _build_customers_section(transactions: DataFrame) -> ReportTables:
    activity_df = portfolio.compute_customer_activity(transactions)
    summary_df = checkpoint_df(
        distributions.numeric_summary(activity_df, portfolio.ACTIVITY_MEASURES)
    )
    stats_df = distributions.describe(summary_df).withColumnRenamed(
        "column_name", "measure"
    )
    return {
        "customer_behavior_summary": stats_df,
        "customer_histograms": portfolio.customer_histograms(activity_df, summary_df),
    }


def _build_fraud_section(transactions: DataFrame) -> ReportTables:
    return {
        "fraud_comparison": portfolio.fraud_comparison(transactions),
        "fraud_rate_by_category": portfolio.fraud_rate_by(transactions),
    }


# Tables within a section share scans of the data; sections run concurrently.
_SECTION_BUILDERS = (
    _build_overview_section,
    _build_summary_section,
    _build_amounts_section,
    _build_correlations_section,
    _build_customers_section,
    _build_fraud_section,
)


def write_profile_report(
    spark: SparkSession,
    input_path: str,
    report_dir: str,
    input_format: InputFormat = "csv",
) -> ReportTables:
    """Write the report tables as Parquet under ``report_dir`` and return them keyed by name."""
    files.validate_no_input_overwrite(spark, input_path, report_dir)
    transactions = read_transactions(spark, input_path, input_format, REPORT_INPUTS)

    def write_section(
        build_section: Callable[[DataFrame], ReportTables],
    ) -> ReportTables:
        tables = build_section(transactions)
        return {
            name: write_and_reload(table, f"{report_dir}/{name}")
            for name, table in tables.items()
        }

    sections = map_concurrently(spark, write_section, _SECTION_BUILDERS)
    report = {name: table for tables in sections for name, table in tables.items()}
    logger.info("Wrote %s to %s", ", ".join(report), report_dir)
    return report
