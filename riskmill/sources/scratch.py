"""Store intermediate results in the shared directory set by ``spark.checkpoint.dir``.

Data stored there survives executor loss, so a job that reads it repeatedly never has to recompute
it from the raw transactions.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, desc

from riskmill.functions.sql import aggregate, quoted
from riskmill.sources.files import is_within

BROADCAST_BYTES = 32 * 1024 * 1024
BUSY_KEYS = 10_000

_FIELD_BYTES = 8
_setup_lock = threading.Lock()
_staged_paths: ContextVar[list[str]] = ContextVar("staged_paths")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    If that is unset, a local session falls back to a temporary directory. A cluster session raises
    an error, because its executors could not access a driver-local directory.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        current_dir = context.getCheckpointDir()
        if root and not (current_dir and is_within(spark, current_dir, root)):
            context.setCheckpointDir(root)
        elif current_dir is None:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="riskmill-"))
        return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet so later reads benefit from column pruning and predicate pushdown."""
    path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    _staged_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def leaves_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to delete its ``staged`` tables on return, unless its result reads them."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _staged_paths.set(created_paths := [])
        try:
            result = step(*args, **kwargs)
        finally:
            _staged_paths.reset(token)
        spark = result.sparkSession
        referenced_dirs = {file.split("/")[-2] for file in result.inputFiles()}
        for path in created_paths:
            table_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            if table_path.getName() in referenced_dirs:
                _staged_paths.get([]).append(path)
            else:
                table_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                    table_path, True
                )
        return result

    return wrapper


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with its size statistics."""

    table: DataFrame
    facts: Row

    @property
    def rows(self) -> int:
        return self.facts["row_total"]

    @property
    def is_small(self) -> bool:
        return self.facts["byte_total"] <= BROADCAST_BYTES

    def looked_up_by(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` ('inner' or 'left') to this lookup table, which has a row or two per key.

        A small table is broadcast in full. For a large table, only the hot keys are broadcast to
        limit skew, so no shuffled key accounts for more than ``1 / BUSY_KEYS`` of the rows.
        """
        keys = list(keys)
        if self.is_small:
            return rows.join(broadcast(self.table), keys, how)
        key_counts = aggregate(rows, *keys, key_rows="count(1)").orderBy(
            desc("key_rows")
        )
        hot_keys = broadcast(checkpoint_df(key_counts.limit(BUSY_KEYS)))
        hot_lookup = broadcast(self.table.join(hot_keys, keys, "left_semi"))
        broadcast_joined = rows.join(hot_keys, keys, "left_semi").join(
            hot_lookup, keys, how
        )
        shuffle_joined = rows.join(hot_keys, keys, "left_anti").join(
            self.table.hint("merge"), keys, how
        )
        return broadcast_joined.unionByName(shuffle_joined)


def checkpoint_with_stats(df: DataFrame, /, **facts: str) -> SizedCheckpoint:
    """Checkpoint ``df`` and compute its row count, estimated size and any ``facts`` aggregates."""
    table = checkpoint_df(df)
    size_exprs = []
    for name, dtype in table.dtypes:
        size_exprs.append(f"{_FIELD_BYTES}L")
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(
                f"{_FIELD_BYTES} * coalesce(array_size({quoted(name)}), 0)"
            )
    byte_total = f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    (stats,) = aggregate(
        table, row_total="count(1)", byte_total=byte_total, **facts
    ).collect()
    return SizedCheckpoint(table, stats)
