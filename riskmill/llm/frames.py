"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from riskmill.functions.sql import aggregate, over, project
from riskmill.sources.scratch import staged

BROADCAST_IDS = 4_000_000

_WRITE_SETTINGS = {
    # Clean up shuffle files as soon as a write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Intermediate tables grow with the corpus and compress so well that file size is a poor
    # estimate of in-memory size. Only broadcast a join side whose row count is bounded or known.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Split skewed join keys across tasks even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with columns operators add."""
    return project(documents, doc_id="bigint(doc_id)", text="string(text)")


def select_versioned_texts(documents: DataFrame, /, **extra_columns: str) -> DataFrame:
    """Extend ``select_id_and_text`` with a ``version`` hash to distinguish texts sharing an ID."""
    text_expr = "string(text)"
    return project(
        documents,
        doc_id="bigint(doc_id)",
        version=f"hash({text_expr})",
        text=text_expr,
        **extra_columns,
    )


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the Spark config for intermediate writes, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in _WRITE_SETTINGS}
    changed_keys = [
        key for key, value in _WRITE_SETTINGS.items() if original_conf[key] != value
    ]
    for key in changed_keys:
        spark.conf.set(key, _WRITE_SETTINGS[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_conf[key])


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    with write_settings(df.sparkSession):
        return staged(_limit_output_files(df))


def _limit_output_files(df: DataFrame) -> DataFrame:
    """Repartition a small table to avoid tiny files when AQE partition coalescing is disabled.

    The output has one file per input split. Upstream stages keep their parallelism.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    if (
        sql_conf.adaptiveExecutionEnabled()
        and sql_conf.coalesceShufflePartitionsEnabled()
    ):
        return df
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    num_splits = input_bytes // sql_conf.filesMaxPartitionBytes() + 1
    return (
        df.repartition(num_splits)
        if num_splits < sql_conf.numShufflePartitions()
        else df
    )


def materialise_with_metrics(
    df: DataFrame, /, **facts: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``df`` like ``stored``, also returning the ``facts`` aggregates observed on write."""
    observation = Observation()
    metric_columns = [expr(sql).alias(name) for name, sql in facts.items()]
    with write_settings(df.sparkSession):
        return (
            staged(_limit_output_files(df).observe(observation, *metric_columns)),
            observation.get,
        )


def select_ids_for_join(rows: DataFrame) -> DataFrame:
    """Select ``doc_id`` from materialised ``rows`` for use in semi and anti joins.

    Broadcasts the IDs if there are at most ``BROADCAST_IDS``, to avoid shuffling the document text
    on the other side of the join.
    """
    ids_df = rows.select("doc_id")
    return (
        broadcast(ids_df) if ids_df.count() <= BROADCAST_IDS else ids_df.hint("merge")
    )


def with_prefix_sum(
    df: DataFrame, amount: str, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``amount`` within each ``by`` group.

    Rows are range-partitioned. Each partition is summed independently and offset by the totals of
    preceding partitions, so large groups are spread across tasks. ``by`` columns must not be null.
    """
    partition_keys = [*by, "range_no"]
    partitioned_df = df.repartitionByRange(*by, *order_by)
    staged_df = stored(partitioned_df.withColumn("range_no", spark_partition_id()))
    totals_df = aggregate(staged_df, *partition_keys, total=f"sum({amount})")
    offsets_df = project(
        totals_df, *partition_keys, base=f"sum(total) {over(by, 'range_no')} - total"
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("base") + F.sum(amount).over(running_window) - col(amount)
    return staged_df.join(offsets_df, partition_keys).select(
        *df.columns, prefix_sum.alias("total_before")
    )
