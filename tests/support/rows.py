"""Test data builders. All customers, payments and requests are synthetic."""

import json
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskmill.schema import (
    LABELLED_TYPES,
    MODEL_FEATURES,
    TRANSACTION_TYPES,
    camel_case,
)
from riskmill.sources.tables import clean_transactions

NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(column_types: dict[str, str], rows) -> pa.Table:
    """Create an Arrow table from rows given as tuples or dicts."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, schema: dict[str, str] | str, rows):
    """Create a DataFrame. ``schema`` is a dict or a DDL string such as 'x double, name string'."""
    if isinstance(schema, str):
        schema = dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_parquet(path: Path, column_types: dict[str, str], rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(column_types, rows), path)
    return str(path)


def make_payment(
    customer_id="ann", amount=10.0, time="2024-01-10T12:00:00Z", **fields
) -> dict:
    return {
        "transaction_id": "t",
        "batch_id": "b",
        "account_id": "a",
        "customer_id": customer_id,
        "currency_code": "XTS",
        "country_code": 999,
        "provider_id": "v",
        "product_id": "p",
        "product_category": "food",
        "channel_id": "web",
        "amount": amount,
        "txn_value": 10,
        "transaction_start_time": time,
        "pricing_strategy": 1,
        "fraud_result": 0,
        "received_at": parse_utc("2024-01-10T12:00:05"),
    } | fields


def transactions(spark, payments):
    return clean_transactions(create_df(spark, TRANSACTION_TYPES, payments))


def make_customer(customer_id: str, label, **fields) -> dict:
    features = {
        name: 1 if LABELLED_TYPES[name] == "bigint" else 1.0 for name in MODEL_FEATURES
    }
    return {
        "customer_id": customer_id,
        **features,
        "cluster_no": 0,
        "is_high_risk": label,
    } | fields


def body(**fields: str | None) -> str:
    """Build a request body from valid defaults and raw JSON overrides. None omits a field."""
    json_fields = {camel_case(name): "1" for name in MODEL_FEATURES} | fields
    return (
        "{"
        + ", ".join(
            f"{json.dumps(k)}: {v}" for k, v in json_fields.items() if v is not None
        )
        + "}"
    )
