"""Column names and declared types of the tables that the jobs read and write."""

from collections.abc import Iterable, Mapping

CUSTOMER_ID = "customer_id"
START_TIME = "transaction_start_time"
RECEIVED_AT = "received_at"
SEGMENT = "cluster_no"
LABEL = "is_high_risk"

TRANSACTION_TYPES = {
    "transaction_id": "string",
    "batch_id": "string",
    "account_id": "string",
    CUSTOMER_ID: "string",
    "currency_code": "string",
    "country_code": "int",
    "provider_id": "string",
    "product_id": "string",
    "product_category": "string",
    "channel_id": "string",
    "amount": "double",
    "txn_value": "bigint",
    START_TIME: "string",
    "pricing_strategy": "int",
    "fraud_result": "int",
    RECEIVED_AT: "timestamp",
}
MONEY_COLUMNS = ("amount", "txn_value")
CATEGORY_COLUMNS = ("product_category", "channel_id", "provider_id", "pricing_strategy")

# The transaction columns that customer features are built from.
FEATURE_INPUTS = (
    CUSTOMER_ID,
    "transaction_id",
    "batch_id",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
    "amount",
    "txn_value",
    START_TIME,
    "fraud_result",
)

# Customer behavioural features, in the order the model expects.
BEHAVIOUR_TYPES = {
    "total_transactions": "bigint",
    "unique_batches": "bigint",
    "total_amount": "double",
    "avg_amount": "double",
    "std_amount": "double",
    "max_amount": "double",
    "min_amount": "double",
    "median_amount": "double",
    "total_value": "bigint",
    "avg_value": "double",
    "max_value": "bigint",
    "unique_products": "bigint",
    "unique_categories": "bigint",
    "unique_providers": "bigint",
    "unique_channels": "bigint",
    "fraud_count": "bigint",
    "positive_count": "bigint",
    "negative_count": "bigint",
    "fraud_rate": "double",
    "positive_amount_ratio": "double",
    "tenure_days": "bigint",
    "transaction_velocity": "double",
}
RFM_TYPES = {"recency": "bigint", "frequency": "bigint", "monetary": "double"}

BEHAVIOUR_FEATURES = tuple(BEHAVIOUR_TYPES)
RFM_FEATURES = tuple(RFM_TYPES)
MODEL_FEATURES = BEHAVIOUR_FEATURES + RFM_FEATURES

LABELLED_TYPES = {
    CUSTOMER_ID: "string",
    **BEHAVIOUR_TYPES,
    **RFM_TYPES,
    SEGMENT: "int",
    LABEL: "int",
}
REQUEST_TYPES = {
    "request_id": "bigint",
    CUSTOMER_ID: "string",
    "requested_at": "timestamp",
    "request_body": "string",
}
EXPORT_LINE_TYPES = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
MODEL_TERM_TYPES = {
    "model_version": "string",
    "feature": "string",
    "feature_no": "int",
    "fill_value": "double",
    "centre": "double",
    "spread": "double",
    "weight": "double",
}
MODEL_RUN_TYPES = {
    "run_id": "bigint",
    "round_id": "bigint",
    "model_name": "string",
    "started_at": "timestamp",
}
HOLDOUT_SCORE_TYPES = {
    "run_id": "bigint",
    CUSTOMER_ID: "string",
    LABEL: "int",
    "probability": "double",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def validate_required_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``source``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"{source} lacks the column(s): {', '.join(missing)}")


def camel_case(name: str) -> str:
    """Convert ``total_amount`` to ``TotalAmount``, the style of request keys and some exports."""
    return name.title().replace("_", "")


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
