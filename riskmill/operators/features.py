"""Transaction-level features and customer-level behavioural features."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskmill.functions.numbers import as_double, divide_or_null, signed_log, total
from riskmill.functions.sql import aggregate, array_of, with_columns, project, quoted
from riskmill.functions.times import (
    TimestampLike,
    utc_date,
    utc_hour,
    whole_days_between,
)
from riskmill.operators.quantiles import exact_quantiles
from riskmill.operators.rfm import (
    RFM_AGGREGATES,
    with_snapshot_recency,
    expand_by_snapshot,
    snapshot_time,
    with_recency,
)
from riskmill.operators.stacking import unpivot_text
from riskmill.schema import (
    BEHAVIOUR_FEATURES,
    CUSTOMER_ID,
    FEATURE_INPUTS,
    MODEL_FEATURES,
    START_TIME,
)
from riskmill.sources.scratch import (
    SizedCheckpoint,
    checkpoint_df,
    checkpoint_with_stats,
    staged,
)

# Customers with more rows than this are skewed keys and are never collected into a single task.
HEAVY_CUSTOMER_ROW_THRESHOLD = 50_000

# Aggregates with a fixed-size buffer, regardless of a customer's row count.
_BASE_AGGREGATES = {
    "total_transactions": "count(transaction_id)",
    "total_amount": total("amount"),
    "avg_amount": "avg(amount)",
    "std_amount": "IF(min(amount) < max(amount), stddev_samp(amount), 0D)",
    "max_amount": "max(amount)",
    "min_amount": "min(amount)",
    "total_value": total("txn_value"),
    "avg_value": "avg(txn_value)",
    "max_value": "max(txn_value)",
    "fraud_count": total("fraud_result"),
    "positive_count": "count_if(amount > 0)",
    "negative_count": "count_if(amount < 0)",
    "first_transaction": f"min({START_TIME})",
    **RFM_AGGREGATES,
}
_DISTINCT_COUNTS = {
    "unique_batches": "batch_id",
    "unique_products": "product_id",
    "unique_categories": "product_category",
    "unique_providers": "provider_id",
    "unique_channels": "channel_id",
}
_TENURE_DAYS = whole_days_between("first_transaction", "last_transaction")
_SATURDAY = 5


def with_time_features(transactions: DataFrame) -> DataFrame:
    """Add the UTC hour, day, month, year, weekday (Monday=0) and weekend flag of the start time."""
    start_date = utc_date(START_TIME)
    return with_columns(
        transactions,
        transaction_hour=utc_hour(START_TIME),
        transaction_day=f"day({start_date})",
        transaction_month=f"month({start_date})",
        transaction_year=f"year({start_date})",
        transaction_day_of_week=f"weekday({start_date})",
        is_weekend=f"IF(weekday({start_date}) >= {_SATURDAY}, 1, 0)",
    )


def apply_signed_log(df: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Apply a signed log transform to ``columns``, skipping any that are not in ``df``."""
    existing_cols = [name for name in columns if name in df.columns]
    return with_columns(
        df, **{name: signed_log(as_double(quoted(name))) for name in existing_cols}
    )


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Keep only debits. Apply before cleaning so the filter is pushed down to the Parquet scan."""
    return transactions.filter("amount > 0 AND NOT isnan(amount)")


def customer_features(
    transactions: DataFrame, heavy_rows: int = HEAVY_CUSTOMER_ROW_THRESHOLD
) -> DataFrame:
    """Return ``customer_id`` and the 22 behavioural features."""
    customers = aggregate_customers(transactions, heavy_rows=heavy_rows)
    return project(customers, CUSTOMER_ID, *BEHAVIOUR_FEATURES)


def build_model_features(
    transactions: DataFrame, snapshot: TimestampLike | None = None
) -> DataFrame:
    """Return ``customer_id``, the 25 model features and ``snapshot_time`` from one aggregation.

    The customer aggregates are checkpointed, so the result is cheap to reuse.
    """
    customers = checkpoint_df(aggregate_customers(transactions))
    if snapshot is None:
        # The aggregates already cover all timestamps except those of rows with a null customer ID.
        anonymous_times = project(
            transactions.filter(f"{CUSTOMER_ID} IS NULL"), last_transaction=START_TIME
        )
        candidate_times = anonymous_times.unionByName(
            project(customers, "last_transaction")
        )
        snapshot = snapshot_time(candidate_times, "last_transaction")
    return project(
        with_snapshot_recency(customers, snapshot),
        CUSTOMER_ID,
        *MODEL_FEATURES,
        "snapshot_time",
    )


def build_model_features_as_of(
    transactions: DataFrame, snapshots: Sequence[TimestampLike]
) -> DataFrame:
    """Compute the 25 features per customer and ``snapshot_time`` from earlier transactions only."""
    customers = aggregate_customers(
        expand_by_snapshot(transactions, snapshots), by=["snapshot_time"]
    )
    return project(
        with_recency(customers), CUSTOMER_ID, *MODEL_FEATURES, "snapshot_time"
    )


def aggregate_customers(
    transactions: DataFrame,
    by: Sequence[str] = (),
    heavy_rows: int = HEAVY_CUSTOMER_ROW_THRESHOLD,
) -> DataFrame:
    """Compute all exact per-customer aggregates within each ``by`` group.

    Transactions are scanned up to three times: once for IDs only, to detect heavy (skewed)
    customers; once for regular customers' rows; and once for heavy customers' rows, if any.
    """
    row_counts = aggregate(
        transactions.filter(f"{CUSTOMER_ID} IS NOT NULL"),
        CUSTOMER_ID,
        row_count="count(1)",
    )
    heavy_customers = checkpoint_with_stats(
        project(row_counts.filter(f"row_count > {heavy_rows}"), CUSTOMER_ID)
    )
    return aggregate_with_skew_handling(transactions, heavy_customers, transactions, by)


def aggregate_with_skew_handling(
    transactions: DataFrame,
    heavy_customers: SizedCheckpoint,
    heavy_source: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``aggregate_customers`` result given a known set of ``heavy_customers``.

    ``heavy_source`` must also contain those customers' rows. Medians and distinct counts need a
    customer's values co-located, which takes one shuffle for regular customers. Heavy customers'
    rows are staged and aggregated in multiple passes so that no task holds them all. If there are
    too many heavy customers to broadcast, all customers take the multi-pass path.
    """
    input_df = _prepare_feature_inputs(transactions, by)
    keys = [CUSTOMER_ID, *by]
    if heavy_customers.rows == 0:
        customers = _aggregate_regular_customers(input_df, keys)
    elif heavy_customers.is_small:
        heavy_ids = broadcast(heavy_customers.table)
        heavy_df = staged(
            _prepare_feature_inputs(heavy_source, by).join(
                heavy_ids, CUSTOMER_ID, "left_semi"
            )
        )
        regular_aggregates = _aggregate_regular_customers(
            input_df.join(heavy_ids, CUSTOMER_ID, "left_anti"), keys
        )
        customers = regular_aggregates.unionByName(
            _aggregate_heavy_customers(heavy_df, keys)
        )
    else:
        customers = _aggregate_heavy_customers(staged(input_df), keys)
    return with_tenure(with_ratios(customers))


def _prepare_feature_inputs(transactions: DataFrame, by: Sequence[str]) -> DataFrame:
    input_df = project(transactions, *FEATURE_INPUTS, *by).filter(
        f"{CUSTOMER_ID} IS NOT NULL"
    )
    # Transaction IDs are only counted, so replace them with a flag to reduce shuffle size.
    return with_columns(
        input_df, transaction_id="IF(transaction_id IS NULL, NULL, true)"
    )


def _aggregate_regular_customers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate customers with a single shuffle of the raw rows.

    A customer's rows are scattered across partitions, so map-side aggregation would not shrink it.
    """
    aggregated = aggregate(
        df.repartition(CUSTOMER_ID),
        *keys,
        **_BASE_AGGREGATES,
        **{
            name: f"bigint(size(collect_set({c})))"
            for name, c in _DISTINCT_COUNTS.items()
        },
        amounts="sort_array(collect_list(amount))",
    )
    lower, upper = (
        f"get(amounts, int((size(amounts) - {offset}) DIV 2))" for offset in (1, 0)
    )
    return with_columns(aggregated, median_amount=f"({lower} + {upper}) / 2").drop(
        "amounts"
    )


def _aggregate_heavy_customers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate skewed customers with the work distributed across all tasks.

    Distinct counts are shuffled by value, and medians are found by iterative range narrowing.
    """
    distinct_values = unpivot_text(
        df, list(_DISTINCT_COUNTS.values()), *keys
    ).distinct()
    count_exprs = {
        n: f"count(IF(column_no = {i}, value, NULL))"
        for i, n in enumerate(_DISTINCT_COUNTS)
    }
    amounts = project(df, *keys, value="double(amount)")
    medians = exact_quantiles(amounts, keys, {"median_amount": 0.5}).drop("value_count")
    return (
        aggregate(df, *keys, **_BASE_AGGREGATES)
        .join(aggregate(distinct_values, *keys, **count_exprs), list(keys))
        .join(medians, list(keys), "left")
    )


def with_ratios(customers: DataFrame) -> DataFrame:
    """Add each customer's fraud rate and fraction of debit transactions."""
    return with_columns(
        customers,
        fraud_rate=divide_or_null("fraud_count", "total_transactions"),
        positive_amount_ratio=divide_or_null("positive_count", "total_transactions"),
    )


def with_tenure(customers: DataFrame) -> DataFrame:
    """Add tenure (whole days from first to last transaction) and transactions per tenure day."""
    return with_columns(
        with_columns(customers, tenure_days=_TENURE_DAYS),
        transaction_velocity="total_transactions / IF(tenure_days = 0, 1, tenure_days)",
    )


def summarise_customer_behavior(transactions: DataFrame) -> DataFrame:
    """Build a per-customer summary for analysts. Here ``unique_products`` counts categories."""
    shared_metrics = (
        "total_amount",
        "avg_amount",
        "last_transaction",
        "first_transaction",
    )
    customers = aggregate(
        transactions.filter(f"{CUSTOMER_ID} IS NOT NULL"),
        CUSTOMER_ID,
        transaction_count=_BASE_AGGREGATES["total_transactions"],
        **{name: _BASE_AGGREGATES[name] for name in shared_metrics},
        unique_products="count(DISTINCT product_category)",
        fraud_count=_BASE_AGGREGATES["fraud_count"],
    )
    return with_columns(customers, tenure_days=_TENURE_DAYS)


def summarise_customer_time_patterns(transactions: DataFrame) -> DataFrame:
    """Compute each customer's active days, most frequent hour and weekday, and weekend share."""
    transaction_times = project(
        transactions.filter(f"{CUSTOMER_ID} IS NOT NULL"),
        CUSTOMER_ID,
        day=utc_date(START_TIME),
        hour=utc_hour(START_TIME),
    )
    time_counts = aggregate(
        with_columns(transaction_times, weekday="weekday(day)"),
        CUSTOMER_ID,
        timed_count="count(day)",
        active_days="count(DISTINCT day)",
        hours=array_of(f"count_if(hour = {hour})" for hour in range(24)),
        weekdays=array_of(f"count_if(weekday = {weekday})" for weekday in range(7)),
    )

    def build_mode_expr(counts_col: str) -> str:
        return f"IF(timed_count > 0, int(array_position({counts_col}, array_max({counts_col}))) - 1, NULL)"

    return project(
        time_counts,
        CUSTOMER_ID,
        "timed_count",
        "active_days",
        usual_hour=build_mode_expr("hours"),
        usual_day_of_week=build_mode_expr("weekdays"),
        weekend_share=divide_or_null(
            f"weekdays[{_SATURDAY}] + weekdays[{_SATURDAY + 1}]", "timed_count"
        ),
    )
