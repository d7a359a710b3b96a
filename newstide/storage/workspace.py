"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A table written there outlives any executor, cuts the lineage behind it, and tells the planner
its true size.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from newstide.storage.paths import FileSystem, join_path

SHARED_DIR_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.newstide.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
# Per-row overhead in a broadcast hash table, and the minimum row size on disk, in bytes.
_BYTES_PER_ROW, _SMALLEST_ROW = 32, 4

_temporary_workspace: ContextVar[str | None] = ContextVar(
    "temporary_workspace", default=None
)


@cache
def _get_local_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="newstide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    return _get_local_dir()


def get_application_dir(spark: SparkSession) -> str:
    """Return the active temporary workspace, or this application's shared subdirectory."""
    app_dir = join_path(
        get_shared_dir(spark), f"newstide-{spark.sparkContext.applicationId}"
    )
    return _temporary_workspace.get() or app_dir


def new_scratch_path(spark: SparkSession, parent_dir: str | None = None) -> str:
    """Return a unique path under ``parent_dir``, which defaults to the application directory."""
    return join_path(parent_dir or get_application_dir(spark), uuid.uuid4().hex)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory on shared storage and delete it on exit."""
    app_dir = get_application_dir(spark)
    with FileSystem(spark, app_dir).temporary_folder(app_dir) as scratch_dir:
        yield scratch_dir


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to one scratch directory and delete it on exit.

    Intermediate tables are otherwise retained, because a returned DataFrame may still read them.
    Write or collect results inside the block.
    """
    with scratch_folder(spark) as scratch_dir:
        token = _temporary_workspace.set(scratch_dir)
        try:
            yield
        finally:
            _temporary_workspace.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each query's shuffle files as soon as it finishes.

    Otherwise they remain until the next garbage collection and accumulate across loop iterations.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Compute the rows once, write them to the shared directory and return the stored table."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, parent_dir))


def materialize_uncompressed(
    rows: DataFrame, parent_dir: str | None = None
) -> DataFrame:
    """Materialize without compression, for incompressible data such as packed numbers."""
    return _write_and_read(
        rows,
        new_scratch_path(rows.sparkSession, parent_dir),
        **_UNCOMPRESSED_PARQUET_OPTIONS,
    )


@contextmanager
def latest_table(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints loop state uncompressed and deletes the previous table."""
    with ExitStack() as retained_stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with ExitStack() as new_stack:
                table = materialize_uncompressed(
                    rows, new_stack.enter_context(scratch_folder(spark))
                )
                retained_stack.close()
                retained_stack.push(new_stack.pop_all())
            return table

        yield checkpoint


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows as a table that is deleted on exit."""
    with scratch_folder(rows.sparkSession) as scratch_dir:
        yield materialize(rows, scratch_dir)


def materialize_and_check_size(
    rows: DataFrame, parent_dir: str | None = None
) -> tuple[DataFrame, bool]:
    """Materialize the rows, and return the table and whether it fits the broadcast limit.

    The table is written without compression or dictionary encoding, so that its size on disk
    reflects its size in memory. Rows are counted only if their overhead could push it over the limit.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, parent_dir)
    table = _write_and_read(rows, path, **_UNCOMPRESSED_PARQUET_OPTIONS)
    max_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    size_bytes = FileSystem(spark, path).size(path)
    if size_bytes <= max_bytes < size_bytes * (1 + _BYTES_PER_ROW // _SMALLEST_ROW):
        size_bytes += _BYTES_PER_ROW * table.count()
    return table, size_bytes <= max_bytes


def materialize_for_join(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize one side of a join, hinting a broadcast join if it fits and sort-merge if not."""
    table, can_broadcast = materialize_and_check_size(rows, parent_dir)
    return table.hint("broadcast" if can_broadcast else "merge")
