"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newstide.storage.paths import join_path
from newstide.storage.workspace import temporary_table


def expand_day_partitions(
    days: list[str], before: int = 0, after: int = 0
) -> list[str]:
    """Return the sorted ``yyyy-MM-dd`` partition names for the given and surrounding days."""
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in range(-before, after + 1)
    }
    valid_range = range(date.min.toordinal(), date.max.toordinal() + 1)
    return [
        date.fromordinal(day).isoformat()
        for day in sorted(ordinals)
        if day in valid_range
    ]


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one ``output`` directory.

    Records arrive weeks late and none may be dropped, so a watermark could never evict entries
    from Spark's state store. State is kept in tables partitioned by day instead, and each
    micro-batch reads and rewrites only the affected partitions. After a restart, Spark replays the
    unfinished batch with the same batch ID, which the tables use to apply it exactly once.
    """

    output: str

    # Spark cannot prune columns through foreachBatch, so each job declares the columns it reads.
    columns: ClassVar[tuple[str, ...]] = ("date_text", "all_names")

    # Materialize the batch for jobs that scan it more than once, so it is parsed only once.
    rereads_batch: ClassVar[bool] = True

    @abstractmethod
    def apply_batch(self, records: DataFrame, batch_id: str) -> None:
        """Process one micro-batch. Must be idempotent, including after a partial failure."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` or, if unset, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            records.select(*self.columns)
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", self.path("progress"))
            .trigger(**trigger)
            .start()
        )

    def _take(self, records: DataFrame, batch_id: int) -> None:
        with (
            temporary_table(records) if self.rereads_batch else nullcontext(records)
        ) as batch_df:
            self.apply_batch(batch_df, str(batch_id))

    def path(self, name: str) -> str:
        return join_path(self.output, name)
