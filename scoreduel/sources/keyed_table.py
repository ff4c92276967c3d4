"""Merge-on-read upserts on plain Parquet.

A table is a folder of numbered versions. A ``snapshot`` version contains all rows, while a ``changes`` version
contains only inserts, updates and deletes, so write volume scales with the changes rather than the table size.
A version is committed once Spark writes its ``_SUCCESS`` marker: partial writes are invisible to readers, and
rewriting the latest version replaces it. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.errors import DataError
from scoreduel.operators.frames import get_max_row_per_key, union_all
from scoreduel.sources.files import Folder
from scoreduel.workspace import OwnFolder

RETENTION_SETTING = "spark.scoreduel.dropOldVersions"

_CLUSTERED_PAGE_ROWS = 2_000
_VERSION_NAME = re.compile(r"(\d{10})-(changes|snapshot)")


class _Version(NamedTuple):
    number: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.number:010}-{self.kind}"


class KeyedTable:
    """A versioned Parquet table with one row per non-null ``key``.

    Reads merge the latest snapshot with subsequent change versions. Once there are ``max_pending`` of those, an
    upsert compacts them into a new snapshot. Snapshots are sorted across files by ``cluster_by``, so lookups on
    those columns can use Parquet statistics for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_pending: int = 16,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._key = list(key)
        self._max_pending = max_pending
        self._cluster_by = list(cluster_by)
        self._own_versions: set[str] = set()

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a full snapshot at ``version`` (default: the next) and return the written rows."""
        if self._cluster_by:
            # Include the key in the range partitioning so that skewed values are spread across write tasks.
            df = df.repartitionByRange(
                *self._cluster_by, *self._key
            ).sortWithinPartitions(*self._cluster_by)
        return self._write(df, _Version(self._number_to_write(version), "snapshot"))

    def upsert(
        self,
        df: DataFrame,
        deleted_keys: DataFrame | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Atomically upsert ``df`` and delete ``deleted_keys``, then return the upserted rows as stored.

        Creates the table if it does not exist. Streaming jobs pass their batch ID as ``version``, so that a
        replayed batch overwrites its previous attempt.
        """
        version_number = self._number_to_write(version)
        prior_versions = self._live(as_of=version_number - 1)
        if not prior_versions:
            return self.replace(df, version_number)
        change_dfs = [df.withColumn("_deleted", F.lit(False))]
        if deleted_keys is not None:
            change_dfs.append(
                deleted_keys.select(*self._key, F.lit(True).alias("_deleted"))
            )
        written_df = self._write(
            union_all(change_dfs), _Version(version_number, "changes")
        )
        if len(prior_versions) >= self._max_pending:
            self.snapshot()
        return written_df.filter(~F.col("_deleted")).drop("_deleted")

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at version ``as_of`` (default: the latest).

        ``matching`` contains a subset of the key columns and filters rows by semi join before versions are merged.
        """
        versions = self._live(as_of)
        if not versions:
            raise FileNotFoundError(f"No table has been stored in {self._folder.path}")
        snapshot_df = self._spark.read.parquet(self._path(versions[0]))
        change_reader = self._spark.read.schema(
            f"{snapshot_df.schema.toDDL()}, _deleted boolean"
        )
        change_dfs = [
            change_reader.parquet(self._path(version)) for version in versions[1:]
        ]

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return df.join(matching, matching.columns, "left_semi").select(*df.columns)

        if not change_dfs:
            return filter_by_keys(snapshot_df)
        pending_df = filter_by_keys(
            union_all(
                df.withColumn("_order", F.lit(i)) for i, df in enumerate(change_dfs)
            )
        )
        latest_df = (
            get_max_row_per_key(pending_df, self._key, ["_order"])
            if len(change_dfs) > 1
            else pending_df
        )
        unchanged_df = filter_by_keys(snapshot_df).join(
            pending_df, self._key, "left_anti"
        )
        return union_all([unchanged_df, latest_df.filter(~F.col("_deleted"))]).select(
            *snapshot_df.columns
        )

    def snapshot(self) -> str:
        """Compact any pending changes and return the path of the current snapshot, a plain Parquet folder."""
        versions = self._live()
        if len(versions) != 1:
            self.replace(self.read(), versions[-1].number)
        return self._path(_Version(versions[-1].number, "snapshot"))

    def superseded(self) -> list[str]:
        """Return the paths of versions no longer needed for new reads or batch replays.

        With ``spark.scoreduel.dropOldVersions`` enabled, those created by this instance are deleted after its next
        write. This is disabled by default because a long-running reader may still be using them. Other versions
        are left to the table owner's retention policy.
        """
        required = self._live(as_of=self._latest_number() - 1)
        return [
            self._path(version)
            for version in self._listed()
            if required and version < required[0]
        ]

    def _listed(self) -> list[_Version]:
        matches = filter(None, map(_VERSION_NAME.fullmatch, self._folder.names()))
        return [_Version(int(match[1]), match[2]) for match in matches]

    def _live(self, as_of: int | None = None) -> list[_Version]:
        """Return the latest committed snapshot and subsequent committed changes, oldest first."""
        active_versions: list[_Version] = []
        for version in reversed(self._listed()):
            if (as_of is None or version.number <= as_of) and self._folder.has(
                f"{version.name}/_SUCCESS"
            ):
                active_versions.insert(0, version)
                if version.kind == "snapshot":
                    break
        return active_versions

    def _latest_number(self) -> int:
        return max((version.number for version in self._live()), default=-1)

    def _number_to_write(self, version: int | None) -> int:
        latest = self._latest_number()
        if version is not None and version < latest:
            raise DataError(
                f"{self._folder.path} is already past version {version}; was a stream's progress lost?"
            )
        return latest + 1 if version is None else version

    def _path(self, version: _Version) -> str:
        return f"{self._folder.path}/{version.name}"

    def _write(self, df: DataFrame, version: _Version) -> DataFrame:
        path = self._path(version)
        is_new = not self._folder.has(version.name)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if self._cluster_by:
            writer = writer.option("parquet.page.row.count.limit", _CLUSTERED_PAGE_ROWS)
        writer.mode("overwrite").parquet(path)
        if is_new:
            self._own_versions.add(path)
        if self._spark.conf.get(RETENTION_SETTING, "false").lower() == "true":
            for stale_path in self._own_versions.intersection(self.superseded()):
                OwnFolder(self._spark, stale_path).remove()
                self._own_versions.remove(stale_path)
        return self._spark.read.schema(df.schema).parquet(path)
