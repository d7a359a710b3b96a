"""Distribute the library to executors so that their Python workers can import it."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

import newstide
from newstide.storage.paths import FileSystem, join_path
from newstide.storage.workspace import get_shared_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors, once per application.

    The zip stays in the shared directory so that executors that start later can fetch it too. If
    the library was itself imported from an archive, ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(newstide.__file__).parent
    with _lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        zip_path = join_path(
            get_shared_dir(spark), f"newstide-{sc.applicationId}", "newstide.zip"
        )
        fs = FileSystem(spark, zip_path)
        fs.write_bytes(zip_path, _zip_package(package_dir))
        sc.addPyFile(fs.qualified(zip_path))
        _shipped_contexts.add(sc)


def apply_to_groups(
    grouped: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run any library callable on each group with ``applyInArrow``. Group sizes must be bounded."""
    ship_library(grouped.session)

    def apply_func(group: pa.Table) -> pa.Table:
        return func(group)

    return grouped.applyInArrow(apply_func, schema)


def apply_to_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``apply_to_groups``, but for two DataFrames cogrouped by key."""
    ship_library(left.session)

    def apply_func(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return func(left_group, right_group)

    return left.cogroup(right).applyInArrow(apply_func, schema)
