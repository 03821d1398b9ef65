"""Incrementally update the customer feature table from batches of transactions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from riskmill.functions.sql import (
    aggregate,
    with_columns,
    create_inline_table,
    literal,
    project,
)
from riskmill.functions.times import utc_date, utc_instant
from riskmill.operators.features import (
    HEAVY_CUSTOMER_ROW_THRESHOLD,
    aggregate_with_skew_handling,
)
from riskmill.schema import (
    BEHAVIOUR_TYPES,
    CUSTOMER_ID,
    FEATURE_INPUTS,
    RECEIVED_AT,
    START_TIME,
    TRANSACTION_TYPES,
    to_ddl,
)
from riskmill.sources import files
from riskmill.sources.keyed_table import KeyedTable
from riskmill.sources.scratch import checkpoint_with_stats
from riskmill.sources.tables import write_table

logger = logging.getLogger(__name__)

NUM_SLOTS = 1 << 16
PAGE_ROWS = 1_000
# Maximum slot ranges in a scan filter. The closest ranges are merged to stay within the limit.
MAX_SLOT_RANGES = 64

_SLOT_EXPR = f"int(pmod(xxhash64({CUSTOMER_ID}), {NUM_SLOTS}))"
_INPUT_TYPES = {name: TRANSACTION_TYPES[name] for name in FEATURE_INPUTS}
_STORED_TYPES = {
    "history": _INPUT_TYPES | {START_TIME: "timestamp_ltz"},
    "sizes": {CUSTOMER_ID: "string", "rows": "bigint"},
}


@dataclass(frozen=True)
class FeatureTable:
    """Per-customer behavioural features, stored in ``folder`` with their transaction history.

    Exact medians and distinct counts cannot be updated from running totals, so the required columns
    of every batch are retained, along with its row count per customer. Both are sorted by ``slot``,
    a hash bucket of the customer ID. A new batch re-aggregates only the affected customers, and the
    Parquet page index is used to skip the other slots.
    """

    spark: SparkSession
    folder: str
    heavy_rows: int = HEAVY_CUSTOMER_ROW_THRESHOLD

    def read(self) -> DataFrame:
        """Return the features and ``last_delivery`` date for each customer."""
        if self._features.last_version() is None:
            schema = {CUSTOMER_ID: "string", **BEHAVIOUR_TYPES, "last_delivery": "date"}
            return create_inline_table(self.spark, schema, [])
        return self._features.read()

    def apply(self, batch_df: DataFrame, batch_date: date) -> None:
        """Idempotently store a batch of transactions and merge it into the feature table.

        Batches are identified by date and must arrive in order. Replaying the same rows, in any
        order, is a no-op; different rows for an existing date are rejected. Any batch that an
        interrupted run stored but did not merge is merged first.
        """
        stored_dates = self._stored_deliveries()
        cast_exprs = {
            name: f"CAST({name} AS {data_type})"
            for name, data_type in _STORED_TYPES["history"].items()
        }
        typed_df = project(batch_df.filter(f"{CUSTOMER_ID} IS NOT NULL"), **cast_exprs)
        if batch_date in stored_dates:
            if _compute_checksum(typed_df) != _compute_checksum(
                self._stored("history", [batch_date])
            ):
                raise ValueError(
                    f"a delivery with other rows is stored under {batch_date}"
                )
            logger.info("The delivery of %s has been stored before", batch_date)
        elif stored_dates and batch_date < stored_dates[-1]:
            raise ValueError(
                f"the delivery of {batch_date} is older than the last one applied"
            )
        else:
            self._store("history", batch_date, with_columns(typed_df, slot=_SLOT_EXPR))
            stored_dates.append(batch_date)

        last_merged_version = self._features.last_version() or 0
        for num_batches, stored_date in enumerate(stored_dates, start=1):
            if _date_to_version(stored_date) > last_merged_version:
                self._merge(stored_dates[:num_batches])

    def apply_monthly(self, transactions_df: DataFrame) -> None:
        """Apply the rows received in each UTC calendar month as one batch, oldest first."""
        months_df = project(
            transactions_df, month=f"trunc({utc_date(RECEIVED_AT)}, 'MONTH')"
        ).distinct()
        for (month,) in sorted(months_df.collect()):
            start = utc_instant(month)
            end = (start + timedelta(days=31)).replace(day=1)
            month_filter = (
                f"{RECEIVED_AT} >= {literal(start)} AND {RECEIVED_AT} < {literal(end)}"
            )
            self.apply(transactions_df.filter(month_filter), month)

    def _merge(self, batch_dates: Sequence[date]) -> None:
        """Recompute and upsert features for the customers in the last batch of ``batch_dates``."""
        *previous_dates, latest_date = batch_dates
        batch_counts = checkpoint_with_stats(
            aggregate(
                self._stored("history", [latest_date]),
                CUSTOMER_ID,
                "slot",
                rows="count(1)",
            ),
            slots="collect_set(slot)",
        )

        def read_previous_for_batch_customers(table_name: str) -> DataFrame:
            pruned_df = self._stored(table_name, previous_dates).filter(
                _build_slot_filter(batch_counts.facts.slots)
            )
            customer_ids_df = project(batch_counts.table, CUSTOMER_ID)
            customer_ids_df = (
                broadcast(customer_ids_df) if batch_counts.is_small else customer_ids_df
            )
            return pruned_df.join(customer_ids_df, CUSTOMER_ID, "left_semi")

        self._store("sizes", latest_date, batch_counts.table)
        row_counts_df = batch_counts.table
        history_df = self._stored("history", [latest_date])
        if previous_dates:
            row_counts_df = row_counts_df.unionByName(
                read_previous_for_batch_customers("sizes")
            )
            history_df = history_df.unionByName(
                read_previous_for_batch_customers("history")
            )
        skewed_counts_df = aggregate(
            row_counts_df, CUSTOMER_ID, rows="sum(rows)"
        ).filter(f"rows > {self.heavy_rows}")
        skewed_keys = checkpoint_with_stats(
            project(skewed_counts_df, CUSTOMER_ID), slots=f"collect_set({_SLOT_EXPR})"
        )
        skewed_source_df = self._stored("history", batch_dates).filter(
            _build_slot_filter(skewed_keys.facts.slots)
        )
        customers_df = aggregate_with_skew_handling(
            history_df, skewed_keys, skewed_source_df
        )
        features_df = project(
            customers_df,
            CUSTOMER_ID,
            *BEHAVIOUR_TYPES,
            last_delivery=literal(latest_date),
        )
        self._features.upsert(features_df, _date_to_version(latest_date))
        logger.info("Merged the delivery of %s", latest_date)

    @property
    def _features(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/features", [CUSTOMER_ID])

    def _store(self, table_name: str, batch_date: date, df: DataFrame) -> None:
        path = f"{self.folder}/{table_name}/{batch_date}"
        write_options = {"parquet.page.row.count.limit": PAGE_ROWS}
        write_table(df.sortWithinPartitions("slot"), path, "parquet", **write_options)

    def _stored(self, table_name: str, batch_dates: Sequence[date]) -> DataFrame:
        paths = (
            f"{self.folder}/{table_name}/{batch_date}" for batch_date in batch_dates
        )
        return self.spark.read.schema(
            to_ddl(_STORED_TYPES[table_name] | {"slot": "int"})
        ).parquet(*paths)

    def _stored_deliveries(self) -> list[date]:
        batch_dirs = files.list_completed_folders(self.spark, f"{self.folder}/history")
        return sorted(
            date.fromisoformat(batch_dir.rpartition("/")[2]) for batch_dir in batch_dirs
        )


def _date_to_version(batch_date: date) -> int:
    return int(batch_date.strftime("%Y%m%d"))


def _compute_checksum(df: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    # xxhash64 skips nulls, so include a flag per column to distinguish which one was null.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in FEATURE_INPUTS)
    hash_sum_expr = f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(38)))"
    return aggregate(df, rows="count(1)", hashes=hash_sum_expr).first()


def _build_slot_filter(slots: Sequence[int]) -> str:
    """Build a predicate matching a superset of ``slots``, for Parquet min/max page skipping."""
    if not slots:
        return "false"
    slots = np.sort(slots)
    split_indices = np.sort(np.argsort(-np.diff(slots))[: MAX_SLOT_RANGES - 1]) + 1
    ranges = [(group[0], group[-1]) for group in np.split(slots, split_indices)]
    if sum(upper - lower for lower, upper in ranges) > NUM_SLOTS / 2:
        return "true"
    return " OR ".join(
        f"slot >= {lower} AND slot <= {upper}" for lower, upper in ranges
    )
