"""Parquet table sinks: overwrites, idempotent appends and exactly-once batch merges."""

import json
import logging
from collections.abc import Callable, Iterable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, raise_error, when
from pyspark.sql.types import ArrayType, StructType

from newstide.storage.paths import FileSystem, join_path

log = logging.getLogger(__name__)

CombineFn = Callable[[DataFrame], DataFrame]


def encode_batch_name(batch: str) -> str:
    """Percent-encode a batch name into a safe file or directory name."""
    return f"batch={quote(batch, safe='')}"


def overwrite_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a table without repartitioning the rows, and return the stored table."""
    writer = rows.write.option("partitionOverwriteMode", "STATIC")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame, path: str, *columns: str, keep_others: bool = False
) -> None:
    """Overwrite a partitioned table or, with ``keep_others``, only the partitions in ``rows``.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    (
        rows.hint("rebalance", *columns)
        .write.option("partitionOverwriteMode", "DYNAMIC" if keep_others else "STATIC")
        .parquet(path, mode="overwrite", partitionBy=list(columns))
    )


def append_batch(rows: DataFrame, folder: str, batch: str) -> None:
    """Append a batch to a log table idempotently: a retry overwrites the batch's own directory."""
    rows.write.parquet(join_path(folder, encode_batch_name(batch)), mode="overwrite")


def read_log_table(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all batches of a log table."""
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)


class PartitionedTable:
    """A single-writer, partitioned Parquet table with atomic, idempotent merges of named batches.

    A merge rewrites only the affected partitions, so its cost scales with the batch rather than
    the table's history. Plain Parquet has no transactions, so each partition is double-buffered in
    two slots. A merge reads the active slots, overwrites the inactive ones, and commits by
    replacing the ``_current.json`` manifest, which lists the active slots. An interrupted merge
    needs no recovery, and ``read`` never sees a partial batch. Always read the table through this
    class rather than directly from its directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str = "date",
    ):
        self._spark = spark
        self._path = str(path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = partition
        self._files = FileSystem(spark, path)
        self._current = join_path(path, "_current.json")
        self._applied = join_path(path, "_applied")

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a committed snapshot of all or the given partitions. It survives the next merge."""
        slots = self._state()["slots"]
        partition_paths = [
            join_path(self._path, f"slot={slots[name]}", f"{self._partition}={name}")
            for name in (
                slots if partitions is None else sorted(slots.keys() & set(partitions))
            )
        ]
        reader = self._spark.read.schema(
            StructType([*self._schema]).add("filler", "boolean")
        )
        if partition_paths:
            reader = reader.option("basePath", self._path)
        return (
            reader.parquet(*partition_paths)
            .where("filler IS NULL")
            .selectExpr(*self._schema.names)
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._state()["batch"] is not None

    def partitions(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        return sorted(self._state()["slots"])

    def partitions_of(
        self, rows: DataFrame, during: Callable[[DataFrame], None] | None = None
    ) -> list[str]:
        """Return the sorted, distinct partition values in ``rows``.

        To avoid an extra scan, pass an action that already reads every row as ``during``. It is
        run on ``rows`` while an Observation collects the partition values, ignoring nulls.
        """
        if during is not None:
            observation = Observation()
            values = collect_set(self._partition).cast("array<string>")
            during(rows.observe(observation, values.alias("names")))
            return sorted(observation.get["names"])
        partition_values = rows.select(self._partition).distinct().select(self._name())
        return sorted(row[0] for row in partition_values.collect())

    def has_applied(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return self._touched_by(batch) is not None

    def merge(
        self,
        batch: str,
        changes: DataFrame,
        combine_fn: CombineFn,
        partitions: Iterable[str] | None = None,
    ) -> list[str]:
        """Merge a batch unless it was already applied, and return the affected partitions.

        ``changes`` must have the table's columns. ``combine_fn`` receives the union of ``changes``
        and the existing rows in ``partitions``, and returns the new contents of those partitions.
        If ``partitions`` is omitted, it is derived from ``changes``, which is then evaluated twice.
        """
        if (affected := self._touched_by(batch)) is not None:
            log.info("batch %s is already in %s", batch, self._path)
            return affected
        affected = (
            self.partitions_of(changes)
            if partitions is None
            else sorted(set(partitions))
        )
        state = self._state()
        inactive_slots = {name: 1 - state["slots"].get(name, 1) for name in affected}
        self._write(
            combine_fn(self.read(affected).unionByName(changes)), inactive_slots
        )
        if state["batch"] is not None:
            self._files.write_marker(
                self._receipt(state["batch"]), json.dumps(state["touched"])
            )
        new_state = {
            "batch": batch,
            "touched": affected,
            "slots": state["slots"] | inactive_slots,
        }
        self._files.write_marker(self._current, json.dumps(new_state))
        log.info(
            "batch %s changed %d partitions of %s", batch, len(affected), self._path
        )
        return affected

    def _write(self, rows: DataFrame, slots: dict[str, int]) -> None:
        # Dynamic overwrite skips empty partitions, so give each a filler row that reads filter out.
        partition_values = lit(list(slots)).cast(
            ArrayType(self._schema[self._partition].dataType)
        )
        filler_rows = self._spark.sql("SELECT true AS filler").withColumn(
            self._partition, explode(partition_values)
        )
        padded = rows.to(self._schema).unionByName(
            filler_rows, allowMissingColumns=True
        )
        slot = raise_error("a merge gave a row outside of the partitions that it names")
        for slot_id in (0, 1):
            slot_partitions = [name for name in slots if slots[name] == slot_id]
            slot = when(self._name().isin(slot_partitions), slot_id).otherwise(slot)
        write_partitioned(
            padded.withColumn("slot", slot),
            self._path,
            "slot",
            self._partition,
            keep_others=True,
        )

    def _name(self) -> Column:
        return col(self._partition).cast("string")

    def _state(self) -> dict:
        if self._files.exists(self._current):
            return json.loads(self._files.read_marker(self._current))
        # Without atomic renames, a crash can leave only the ``.draft`` copy of the new manifest.
        if self._files.exists(self._applied):
            raise FileNotFoundError(
                f"{self._current} is missing; restore it from its draft"
            )
        return {"batch": None, "touched": [], "slots": {}}

    def _touched_by(self, batch: str) -> list[str] | None:
        state = self._state()
        marker_path = self._receipt(batch)
        if state["batch"] == batch:
            return state["touched"]
        return (
            json.loads(self._files.read_marker(marker_path))
            if self._files.exists(marker_path)
            else None
        )

    def _receipt(self, batch: str) -> str:
        return join_path(self._applied, encode_batch_name(batch))
