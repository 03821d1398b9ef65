"""Queries that ingest, clean, impute, scale and encode data. Each saves any stage it fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import create_inline_table, literal, project
from riskmill.functions.times import utc_instant
from riskmill.jobs.ingest import ingest_lines
from riskmill.operators import features
from riskmill.operators.preprocessing import (
    ConstantColumnFinder,
    MedianImputer,
    ModeImputer,
    OneHotEncoder,
    OutlierCapper,
    Preprocessor,
    Scaler,
)
from riskmill.operators.stages import Learner, Stage
from riskmill.schema import (
    CATEGORY_COLUMNS,
    CUSTOMER_ID,
    MODEL_FEATURES,
    MONEY_COLUMNS,
    RECEIVED_AT,
    START_TIME,
)
from riskmill.sources.scratch import new_scratch_path
from riskmill.sources.tables import (
    replace_blanks_with_null,
    clean_transactions,
    read_table,
    read_transaction_table,
    write_table,
)

# Exclusive cutoff on the received date for transforms fitted on historical data.
HISTORY_END = "2024-03-01"

ROW_KEYS = ("transaction_id", RECEIVED_AT)
SCALED_NAMES = {"amount": "amount_scaled", "txn_value": "value_scaled"}
FLAG_NAMES = {
    "product_category": "category_flags",
    "channel_id": "channel_flags",
    "provider_id": "provider_flags",
}


def history(transactions: DataFrame) -> DataFrame:
    """Return the transactions received before ``HISTORY_END``."""
    return transactions.filter(f"{RECEIVED_AT} < {literal(utc_instant(HISTORY_END))}")


def _fit_stage(estimator: Learner, df: DataFrame) -> Stage:
    return estimator.fit_and_save(df, new_scratch_path(df.sparkSession, "fitted-stage"))


def _read_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(
        read_table(spark, data_dir, "labelled_customers"), CUSTOMER_ID, *MODEL_FEATURES
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed transactions and quarantine malformed lines."""
    return ingest_lines(
        read_table(spark, data_dir, "export_lines"), new_scratch_path(spark, "ingest")
    )


def transaction_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour, day, month, year, weekday and weekend flag from each UTC start time."""
    times_df = project(read_transaction_table(spark, data_dir), *ROW_KEYS, START_TIME)
    return features.with_time_features(times_df).withColumnRenamed(
        START_TIME, "start_time"
    )


def purchase_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract purchases, excluding credits and refunds."""
    purchases_df = clean_transactions(
        features.filter_purchases(read_table(spark, data_dir, "raw_transactions"))
    )
    passthrough_columns = (*ROW_KEYS, CUSTOMER_ID, "product_category")
    return project(
        purchases_df, *passthrough_columns, start_time=START_TIME, amount="amount"
    )


def signed_log_amounts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """Apply a signed log transform to compress the long tails of amounts and values."""
    amounts_df = project(
        read_transaction_table(spark, data_dir), *ROW_KEYS, *MONEY_COLUMNS
    )
    return features.apply_signed_log(amounts_df, columns)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each transaction's amount and value at the IQR outlier bounds."""
    transactions_df = read_transaction_table(spark, data_dir)
    return project(
        _fit_stage(OutlierCapper(MONEY_COLUMNS), transactions_df).transform(
            transactions_df
        ),
        "transaction_id",
        CUSTOMER_ID,
        RECEIVED_AT,
        amount_capped="amount",
        value_capped="txn_value",
        amount_is_outlier="amount_is_outlier",
        value_is_outlier="txn_value_is_outlier",
    )


def constant_column_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions without constant columns and report which were kept or dropped."""
    transactions_df = replace_blanks_with_null(
        read_table(spark, data_dir, "raw_transactions")
    )
    reduced_df = _fit_stage(ConstantColumnFinder(), transactions_df).transform(
        transactions_df
    )
    positions = {
        name: position for position, name in enumerate(reduced_df.columns, start=1)
    }
    if positions:
        write_table(
            reduced_df, new_scratch_path(spark, "reduced-transactions"), "parquet"
        )
    return create_inline_table(
        spark,
        {"column_name": "string", "is_constant": "boolean", "kept_no": "int"},
        [
            (name, name not in positions, positions.get(name))
            for name in transactions_df.columns
        ],
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the labelled customers' features with each feature's median."""
    customers_df = _read_customer_features(spark, data_dir)
    return _fit_stage(MedianImputer(MODEL_FEATURES), customers_df).transform(
        customers_df
    )


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the labelled customers' features to zero mean and unit variance."""
    customers_df = _read_customer_features(spark, data_dir)
    return _fit_stage(Scaler(MODEL_FEATURES, "standard"), customers_df).transform(
        customers_df
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in categorical transaction columns with each column's mode."""
    categories_df = project(
        read_transaction_table(spark, data_dir), *ROW_KEYS, *CATEGORY_COLUMNS
    )
    return _fit_stage(ModeImputer(CATEGORY_COLUMNS), categories_df).transform(
        categories_df
    )


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale amounts and values by their historical range; newer ones may fall outside [0, 1]."""
    amounts_df = project(
        read_transaction_table(spark, data_dir), *ROW_KEYS, *MONEY_COLUMNS
    )
    scaler = _fit_stage(Scaler(MONEY_COLUMNS, "minmax"), history(amounts_df))
    return scaler.transform(amounts_df).withColumnsRenamed(SCALED_NAMES)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all transactions using historical categories; unseen ones encode as zeros."""
    transactions_df = read_transaction_table(spark, data_dir)
    encoder = _fit_stage(OneHotEncoder(FLAG_NAMES), history(transactions_df))
    return project(encoder.transform(transactions_df), *ROW_KEYS, *FLAG_NAMES.values())


def preprocess_transactions(
    spark: SparkSession,
    data_dir: str,
    numeric: Sequence[str] = MONEY_COLUMNS,
    categorical: Sequence[str] = CATEGORY_COLUMNS,
    scaling: str = "standard",
) -> DataFrame:
    """Impute and scale numeric columns, and impute and encode categorical ones, for modelling."""
    transactions_df = read_transaction_table(spark, data_dir)
    stage = _fit_stage(
        Preprocessor(numeric, categorical, scaling, ROW_KEYS), transactions_df
    )
    return stage.transform(transactions_df).withColumnsRenamed(SCALED_NAMES)
