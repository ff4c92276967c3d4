"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from scoreduel.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")

_BYTES_PER_CORE = 8 << 20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to process if their scan is too small to use every core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        rows.repartition(num_cores)
        if estimated_bytes < num_cores * _BYTES_PER_CORE
        else rows
    )


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster without it is an error, because
    no other machine could read that folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="scoreduel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/scoreduel/{purpose}-{uuid.uuid4().hex}"


class OwnFolder(Folder):
    """A directory created by the current run. The library never deletes any other directory."""

    @classmethod
    def create(cls, spark: SparkSession, purpose: str) -> "OwnFolder":
        """Create a uniquely named directory under the shared root."""
        folder = cls(spark, new_folder(spark, purpose))
        folder._file_system.mkdirs(folder._root)
        return folder

    def remove(self) -> int:
        """Delete the directory and return the number of bytes freed."""
        size_bytes = self.size()
        self._file_system.delete(self._root, True)
        return size_bytes

    def remove_after_use(self) -> None:
        """Schedule deletion for the end of the enclosing :func:`scratch_scope`, or application exit if there is none."""
        scope = _scope.get()
        if scope is None:
            self._file_system.deleteOnExit(self._root)
        else:
            scope.callback(self._file_system.delete, self._root, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for reuse. Its files have the same lifetime as a :func:`scratch_path`."""
    shared_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    OwnFolder(df.sparkSession, checkpoint_path.get()).remove_after_use()
    return checkpointed_df


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path, deleted when the enclosing :func:`scratch_scope` (or else the application) exits."""
    folder = OwnFolder.create(spark, purpose)
    folder.remove_after_use()
    return f"{folder.path}/rows"


def scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise rows as Parquet at a :func:`scratch_path`, enabling pruning and size estimates downstream."""
    path = scratch_path(rows.sparkSession, purpose)
    # Small row groups let multiple tasks read a single task's output in parallel.
    rows.write.option("parquet.block.size", 8 << 20).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables and checkpoints created in a block or function when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's scope and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
