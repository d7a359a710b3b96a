"""Replay archived rows as the files and batches they originally arrived in.

The file and streaming jobs read from directories. These helpers allow rerunning them over
historical data stored in tables. Every row is emitted exactly once, unchanged.
"""

import uuid
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    lit,
    percentile_approx,
    regexp_replace,
    trunc,
    when,
)

from newstide.functions.times import day_start, to_utc_date
from newstide.schema import RECORD_FILE_SUFFIX
from newstide.storage.paths import FileSystem, join_path


def export_lines(lines: DataFrame, root: str) -> None:
    """Write ``line_text`` to new, uniquely named record files in ``root``, without a shuffle."""
    fs = FileSystem(lines.sparkSession, root)
    with fs.temporary_folder(root) as temp_dir:
        staging_dir = join_path(temp_dir, "lines")
        lines.select("line_text").write.text(staging_dir, compression="none")
        for part_file in fs.matching(join_path(staging_dir, "part-*")):
            fs.move(part_file, join_path(root, uuid.uuid4().hex + RECORD_FILE_SUFFIX))


def with_record_file_suffix(lines: DataFrame) -> DataFrame:
    """Append the record file suffix to any ``file_name`` that lacks it."""
    file_name = col("file_name")
    suffix = when(file_name.endswith(RECORD_FILE_SUFFIX), "").otherwise(
        RECORD_FILE_SUFFIX
    )
    return lines.withColumn("file_name", concat(file_name, suffix))


def restore_files(
    lines: DataFrame, root: str, line_end: str = "\n", order: Sequence[str] = ()
) -> None:
    """Write ``line_text`` to the files named by ``file_name``, sorted by the ``order`` columns.

    A very large file is split across several tasks; the additional parts keep the file name and
    go into subdirectories. Characters that are invalid in a path are percent-encoded, and a name
    that readers would treat as a hidden file is prefixed with ``~``.
    """
    named_lines = lines.select(
        regexp_replace("file_name", r"\A(?=[._]|\z)", "~").alias("name"),
        "line_text",
        *order,
    )
    fs = FileSystem(lines.sparkSession, root)
    with fs.temporary_folder(root) as temp_dir:
        staging_dir = join_path(temp_dir, "lines")
        sorted_lines = (
            named_lines.hint("rebalance", "name")
            .sortWithinPartitions("name", *order)
            .drop(*order)
        )
        sorted_lines.write.partitionBy("name").text(
            staging_dir, compression="none", lineSep=line_end
        )
        part_counts = Counter()
        for part_file in fs.matching(join_path(staging_dir, "name=*", "part-*")):
            file_name = part_file.split("/")[-2].removeprefix("name=")
            target_dir = root
            if part_counts[file_name]:
                target_dir = join_path(root, f"piece-{part_counts[file_name]}")
                fs.make_folder(target_dir)
            fs.move(part_file, join_path(target_dir, file_name))
            part_counts[file_name] += 1


def split_by_arrival_month(records: DataFrame) -> dict[str, DataFrame]:
    """Split records by the UTC month of ``arrived_at``, keyed by ``yyyy-MM``, oldest first."""
    month = trunc(to_utc_date(col("arrived_at")), "month").cast("string")
    batches = {}
    for (first_day,) in sorted(records.select(month).distinct().collect()):
        month_start = lit(first_day).cast("date")
        batches[first_day.removesuffix("-01")] = records.where(
            (col("arrived_at") >= day_start(month_start))
            & (col("arrived_at") < day_start(add_months(month_start, 1)))
        )
    return batches


def split_into_ordered_batches(
    df: DataFrame, column: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split rows into two or more similarly sized batches by ascending range of a non-null column."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = df.agg(percentile_approx(column, quantiles, 100)).first()[0]
    if not bounds:
        return [df]
    value = col(column)
    inner_ranges = [(value > low) & (value <= high) for low, high in pairwise(bounds)]
    return [
        df.where(predicate)
        for predicate in (value <= bounds[0], *inner_ranges, value > bounds[-1])
    ]
