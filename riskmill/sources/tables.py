"""Read and write the lender's tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskmill import schema
from riskmill.functions.sql import with_columns, project, quoted
from riskmill.functions.times import parse_timestamp
from riskmill.sources.csv_files import CSV_DIALECT, Csv, normalize_headers, read_csv
from riskmill.sources.files import validate_table_location
from riskmill.sources.scratch import staged

# 'parquet', 'csv', or a Csv instance for CSV with custom options.
InputFormat = str | Csv

TABLE_TYPES = {
    "raw_transactions": schema.TRANSACTION_TYPES,
    "export_lines": schema.EXPORT_LINE_TYPES,
    "labelled_customers": schema.LABELLED_TYPES,
    "score_requests": schema.REQUEST_TYPES,
    "model_terms": schema.MODEL_TERM_TYPES,
    "model_runs": schema.MODEL_RUN_TYPES,
    "holdout_scores": schema.HOLDOUT_SCORE_TYPES,
}

# Multiline CSV files are not splittable, so cap each part file at a size one task can handle.
MAX_CSV_PART_ROWS = 250_000

WRITE_OPTIONS = {
    "csv": {**CSV_DIALECT, "maxRecordsPerFile": str(MAX_CSV_PART_ROWS)},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": CSV_DIALECT["timestampFormat"],
        "timeZone": "UTC",
    },
    # Write _SUCCESS regardless of the cluster default: resumed jobs use it to detect completion.
    "parquet": {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"},
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without cleaning it."""
    return spark.read.schema(schema.to_ddl(TABLE_TYPES[name])).parquet(
        table_path(data_dir, name)
    )


def read_transaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw transactions table in ``data_dir``."""
    return clean_transactions(read_table(spark, data_dir, "raw_transactions"))


def replace_blanks_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, so missing values are always null downstream."""
    cleaned = {}
    for name, dtype in df.dtypes:
        if dtype == "string":
            cleaned[name] = f"IF({quoted(name)} = '', NULL, {quoted(name)})"
        elif dtype in ("double", "float"):
            cleaned[name] = f"nanvl({quoted(name)}, NULL)"
    return with_columns(df, **cleaned)


def parse_timestamps(df: DataFrame, column: str = schema.START_TIME) -> DataFrame:
    """Parse ``column`` as a UTC timestamp (null if invalid). Timestamp columns are unchanged."""
    dtype = dict(df.dtypes)[column]
    if dtype == "timestamp":
        return df
    cast_template = (
        "string({})" if dtype == "string" else "string(CAST({} AS TIMESTAMP_NTZ))"
    )
    return with_columns(
        df, **{column: parse_timestamp(cast_template.format(quoted(column)))}
    )


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Parse the start time and replace blanks with null, as the operators expect."""
    return replace_blanks_with_null(parse_timestamps(raw_df))


def read_transactions(
    spark: SparkSession,
    path: str,
    file_format: InputFormat = "csv",
    required_columns: Sequence[str] = (),
    keep_others: bool = True,
) -> DataFrame:
    """Read and clean CSV or Parquet transactions; raise if a required column is missing.

    CSV is parsed once and staged in the shared directory, because every job makes several passes.
    """
    columns = dict.fromkeys((*required_columns, schema.START_TIME))
    df = clean_transactions(
        _read(spark, path, file_format, schema.TRANSACTION_TYPES, columns)
    )
    if not keep_others:
        df = project(df, *columns)
    return df if file_format == "parquet" else staged(df)


def read_feature_inputs(
    spark: SparkSession, path: str, file_format: InputFormat = "csv"
) -> DataFrame:
    """Read only the transaction columns needed to build customer features."""
    return read_transactions(
        spark, path, file_format, schema.FEATURE_INPUTS, keep_others=False
    )


def read_labelled_dataset(
    spark: SparkSession, path: str, file_format: InputFormat = "csv"
) -> DataFrame:
    """Read the CSV or Parquet training dataset; raise if its key or label column is missing."""
    df = _read(
        spark,
        path,
        file_format,
        schema.LABELLED_TYPES,
        (schema.CUSTOMER_ID, schema.LABEL),
    )
    return df if file_format == "parquet" else staged(df)


def _read(
    spark: SparkSession,
    path: str,
    file_format: InputFormat,
    types: Mapping[str, str],
    required_columns: Sequence[str],
) -> DataFrame:
    if isinstance(options := Csv() if file_format == "csv" else file_format, Csv):
        return read_csv(spark, path, types, required_columns, options)
    if file_format != "parquet":
        raise ValueError(f"the format must be csv or parquet, not {file_format!r}")
    df = spark.read.parquet(path)
    df = df.toDF(*normalize_headers(df.columns, types))
    schema.validate_required_columns(df.columns, required_columns, path)
    casts = {
        name: f"CAST({name} AS {types[name]})"
        for name, dtype in df.dtypes
        if types.get(name, dtype) != dtype
        and name not in (schema.START_TIME, schema.RECEIVED_AT)
    }
    return with_columns(replace_blanks_with_null(df), **casts) if casts else df


def write_table(df: DataFrame, path: str, file_format: str = "csv", **options) -> None:
    """Write ``df`` as a directory of CSV, JSON or Parquet files, overwriting existing output."""
    if file_format not in WRITE_OPTIONS:
        raise ValueError(
            f"the format must be one of {list(WRITE_OPTIONS)}, not {file_format!r}"
        )
    validate_table_location(df.sparkSession, path)
    df.write.save(
        path, file_format, mode="overwrite", **WRITE_OPTIONS[file_format], **options
    )


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and read it back."""
    write_table(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)
