"""Customer recency, frequency and monetary value (RFM).

All three metrics use partial aggregation before the shuffle, so each task emits one row per
customer regardless of how many transactions that customer has.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from riskmill.functions.numbers import total
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    literal,
    project,
    quoted,
    build_struct,
)
from riskmill.functions.times import (
    TimestampLike,
    add_one_day,
    utc_date,
    utc_instant,
    to_utc_micros,
    whole_days_between,
)
from riskmill.schema import CUSTOMER_ID, RFM_FEATURES, START_TIME
from riskmill.sources.scratch import checkpoint_df

logger = logging.getLogger(__name__)

RFM_AGGREGATES = {
    "last_transaction": f"max({START_TIME})",
    "frequency": "count(1)",
    "monetary": total("IF(amount > 0, amount, NULL)"),
}


def rfm(transactions: DataFrame, snapshot: TimestampLike | None = None) -> DataFrame:
    """Return ``snapshot_time``, ``recency``, ``frequency`` and ``monetary`` per ``customer_id``.

    The snapshot defaults to 24 hours after the latest transaction, including those with no customer
    ID. An explicit snapshot does not filter the input, so recency is negative for customers with
    later transactions; see ``compute_rfm_history`` for point-in-time metrics.
    """
    totals_df = aggregate_rfm_totals(transactions)
    if snapshot is None:
        totals_df = checkpoint_df(totals_df)
    return project(
        rfm_from_totals(totals_df, snapshot),
        CUSTOMER_ID,
        "snapshot_time",
        *RFM_FEATURES,
    )


def aggregate_rfm_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate batch or streaming input into per-customer totals, keeping the null-ID group."""
    return aggregate(transactions, CUSTOMER_ID, **RFM_AGGREGATES)


def rfm_from_totals(
    totals_df: DataFrame, snapshot: TimestampLike | None = None
) -> DataFrame:
    """Add ``snapshot_time`` and ``recency`` to precomputed totals and drop the null customer ID."""
    customers = totals_df.filter(f"{CUSTOMER_ID} IS NOT NULL")
    return with_snapshot_recency(
        customers, snapshot or snapshot_time(totals_df, "last_transaction")
    )


def snapshot_time(df: DataFrame, column: str = START_TIME) -> int | None:
    """Return the latest timestamp in ``column`` plus 24 hours, or None if there is none.

    The result is in epoch microseconds, because adding a day to a sentinel date in year 9999 can
    exceed the ``datetime`` range.
    """
    snapshot_df = aggregate(
        df, micros=f"unix_micros({add_one_day(f'max({quoted(column)})')})"
    )
    return snapshot_df.first().micros


def with_snapshot_recency(
    customers: DataFrame, snapshot: TimestampLike | int | None
) -> DataFrame:
    """Add ``snapshot_time`` and ``recency`` as of ``snapshot`` (timestamp or epoch microseconds)."""
    micros = (
        to_utc_micros(snapshot) if isinstance(snapshot, TimestampLike) else snapshot
    )
    logger.info("Snapshot date: %s UTC", np.datetime64(micros, "us"))
    snapshot_expr = f"timestamp_micros(bigint({literal(micros)}))"
    return with_recency(with_columns(customers, snapshot_time=snapshot_expr))


def with_recency(customers: DataFrame) -> DataFrame:
    """Add ``recency``, the number of whole days from ``last_transaction`` to ``snapshot_time``."""
    return with_columns(
        customers, recency=whole_days_between("last_transaction", "snapshot_time")
    )


def expand_by_snapshot(
    transactions: DataFrame, snapshots: Sequence[TimestampLike]
) -> DataFrame:
    """Explode each transaction into one row per ``snapshot_time`` later than its start time."""
    snapshot_exprs = (
        f"IF({START_TIME} < {snapshot}, {snapshot}, NULL)"
        for snapshot in _snapshot_literals(snapshots)
    )
    exploded_df = transactions.selectExpr(
        "*", f"explode({array_of(snapshot_exprs)}) AS snapshot_time"
    )
    return exploded_df.filter("snapshot_time IS NOT NULL")


def compute_rfm_history(
    transactions: DataFrame, snapshots: Sequence[TimestampLike]
) -> DataFrame:
    """Compute point-in-time RFM for each ``snapshot_date`` in a single shuffle.

    Each snapshot uses only the transactions that precede it.
    """
    snapshot_structs = []
    for snapshot in _snapshot_literals(snapshots):
        is_before_snapshot = f"{START_TIME} < {snapshot}"
        snapshot_structs.append(
            build_struct(
                snapshot_time=snapshot,
                last_transaction=f"max(IF({is_before_snapshot}, {START_TIME}, NULL))",
                frequency=f"count_if({is_before_snapshot})",
                monetary=total(
                    f"IF({is_before_snapshot} AND amount > 0, amount, NULL)"
                ),
            )
        )
    valid_df = transactions.filter(f"{CUSTOMER_ID} IS NOT NULL")
    history_df = aggregate(valid_df, CUSTOMER_ID, standings=array_of(snapshot_structs))
    active_df = history_df.selectExpr(CUSTOMER_ID, "inline(standings)").filter(
        "frequency > 0"
    )
    rfm_df = with_columns(
        with_recency(active_df), snapshot_date=utc_date("snapshot_time")
    )
    return project(rfm_df, "snapshot_date", CUSTOMER_ID, *RFM_FEATURES)


def _snapshot_literals(snapshots: Sequence[TimestampLike]) -> list[str]:
    return [literal(snapshot) for snapshot in sorted(set(map(utc_instant, snapshots)))]
