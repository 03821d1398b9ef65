"""A Parquet table that supports upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import with_columns, over
from riskmill.sources import files
from riskmill.sources.tables import write_table

_VERSION = "table_version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of versioned directories, resolved to the latest row per key.

    An upsert writes only the changed rows and never modifies earlier versions, so its cost scales
    with the change, and an interrupted write leaves the table unchanged. A full snapshot is written
    every ``snapshot_every`` upserts; reads start from it, and older directories may be expired.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    snapshot_every: int = 32

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes``, which must have one row per key. The last version may be replayed."""
        parts = self._current_parts()
        if parts and version < max(parts):
            raise ValueError(
                f"{self.path} is at version {max(parts)}, past version {version}"
            )
        self._write(changes, "changes", version)
        # Skip the snapshot on replay, since it could overwrite the snapshot it reads from.
        if len(parts) >= self.snapshot_every and version not in parts:
            self._write(self.read(), "snapshot", version)

    def last_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self._current_parts(), default=None)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self._current_parts()
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        base_path, *change_paths = (parts[version] for version in sorted(parts))
        df = self.spark.read.parquet(base_path)
        if change_paths:
            changes = self.spark.read.schema(df.schema).parquet(*change_paths)
            rank = f"row_number() {over(self.keys, f'{_VERSION} DESC')}"
            latest = (
                with_columns(changes, version_age=rank)
                .filter("version_age = 1")
                .drop("version_age")
            )
            # Unlike a window over both, an anti-join avoids shuffling the base for small changes.
            join_condition = [df[key].eqNullSafe(changes[key]) for key in self.keys]
            df = df.join(changes, join_condition, "left_anti").unionByName(latest)
        return df.drop(_VERSION)

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        versioned = with_columns(df, **{_VERSION: f"{version}L"})
        write_table(versioned, f"{self.path}/{version:012}-{kind}", "parquet")

    def _current_parts(self) -> dict[int, str]:
        """Map versions to paths for the latest committed snapshot and later committed changes."""
        parts = {}
        for directory in files.iter_matching_paths(self.spark, self.path, "[0-9]*-*"):
            version, kind = directory.rpartition("/")[2].split("-")
            if files.is_finished(self.spark, directory):
                parts[int(version)] = directory
                if kind == "snapshot":
                    break
        return parts
