"""Shared streaming infrastructure: job lifecycle, output folders and exactly-once writes.

Late data is never dropped, so no job sets a watermark. Unbounded state is stored off-heap in RocksDB.
Writes are keyed by batch ID to make them idempotent: a batch replayed after a restart overwrites its
previous attempt.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreduel.sources.files import Folder
from scoreduel.sources.parquet import replace_folder

_PROGRESS = "progress"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

LARGE_STATE_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric requires an extra lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents jobs that start concurrently from picking up each other's session settings.
_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their output and checkpoint under one folder."""

    # State store settings applied at query start, unless the session already configures a provider.
    state_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the job's stream writer with its sink configured."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="5 minutes"``."""
        writer = self.writer().option(
            "checkpointLocation", f"{self.folder}/{_PROGRESS}"
        )
        with _query_start_lock, _state_store_settings(self.spark, self.state_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the stored output."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


class BatchFolder:
    """An append-only Parquet folder with a partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's partition, overwriting any previous attempt, and return the written rows."""
        return replace_folder(df, f"{self._path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        return self._spark.read.parquet(self._path)


def has_started(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a checkpoint from a previously started job."""
    return Folder(spark, folder).has(_PROGRESS)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how far apart duplicates arrive.

    Streaming deduplication shuffles every row, so exact duplicates are first dropped within each Arrow batch.
    This prevents a burst of redeliveries from overloading a single state partition.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates([key])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


@contextmanager
def _state_store_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any unset settings, unless the session already configures a state store provider.

    A query clones the session when it starts, so the settings are only needed until then.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    if _STATE_STORE not in unset_keys:
        unset_keys = []
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
