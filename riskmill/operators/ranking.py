"""Row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from riskmill.functions.sql import aggregate, with_columns, over, project
from riskmill.sources.scratch import checkpoint_df, checkpoint_with_stats

MAX_WINDOW_ROWS = 1_000_000


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``rank_no``, the one-based row number within each group, sorted by ``order_by``.

    The ``group_by`` keys must be non-null. A window function sorts each group in a single task, so
    inputs with more than ``window_rows`` rows are range-partitioned instead. Each partition is
    numbered independently, then offset by the group's row count in the preceding partitions.
    """
    checkpoint = checkpoint_with_stats(df)
    if checkpoint.rows <= window_rows:
        group_window = Window.partitionBy(*group_by).orderBy(*order_by)
        return checkpoint.table.withColumn("rank_no", row_number().over(group_window))

    partitioned_df = checkpoint.table.repartitionByRange(*group_by, *order_by)
    checkpointed_df = checkpoint_df(
        with_columns(partitioned_df, range_no="spark_partition_id()")
    )
    keys = [*group_by, "range_no"]
    counts_df = aggregate(checkpointed_df, *keys, size="count(1)")
    offsets_df = project(
        counts_df, *keys, rows_before=f"sum(size) {over(group_by, 'range_no')} - size"
    )
    local_rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    rank = (col("rows_before") + local_rank).cast("int")
    return checkpointed_df.join(offsets_df, keys).select(
        *df.columns, rank.alias("rank_no")
    )
