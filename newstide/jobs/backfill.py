"""Resumable backfill that checkpoints by month, so a failure loses at most one month of work."""

import json
import logging
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newstide.operators.counting import add_counts, count_records_by_topic
from newstide.operators.ranking import top_topics
from newstide.operators.records import parse_record_lines, with_date
from newstide.operators.results import nest_ranked_lists
from newstide.schema import DAILY_COUNTS_SCHEMA, DEFAULT_TOP_K
from newstide.sinks.results import write_results
from newstide.sinks.tables import encode_batch_name
from newstide.sources.record_files import file_names, read_lines
from newstide.storage.paths import FileSystem, join_path

log = logging.getLogger(__name__)

# Length of the yyyyMM prefix in file names.
_MONTH_LENGTH = 6


def run_backfill(
    spark: SparkSession,
    input_root: str,
    output: str,
    max_months: int | None = None,
    length: int = DEFAULT_TOP_K,
    any_line_end: bool = False,
) -> list[str]:
    """Backfill topic counts month by month, skipping months completed by an earlier run.

    Months are derived from the file listing, so files from completed months are never opened.
    """
    lines = read_lines(spark, input_root, any_line_end=any_line_end)
    return backfill_months(lines, file_names(lines), output, max_months, length)


def group_files_by_month(filenames: Iterable[str]) -> dict[str, list[str]]:
    """Group sorted file names by month prefix, oldest month first."""
    groups = groupby(sorted(filenames), lambda name: name[:_MONTH_LENGTH])
    return {month: list(files) for month, files in groups}


def backfill_months(
    lines: DataFrame,
    filenames: Iterable[str],
    output: str,
    max_months: int | None = None,
    length: int = DEFAULT_TOP_K,
) -> list[str]:
    """Count topics for the files' pending months, oldest first, and return the months processed.

    Each month's full counts are written to ``<output>/counts``, because late-arriving records can
    spread one date across several months. A completion marker listing the month's files is then
    written to ``<output>/finished``. Partial output from a month without a marker is overwritten,
    and a month whose file list has changed is reprocessed. At most ``max_months`` are processed
    per run. Once all months are complete, the daily lists are written to ``<output>/lists``.
    """
    spark = lines.sparkSession
    manifests = {
        month: json.dumps(files)
        for month, files in group_files_by_month(filenames).items()
    }
    fs = FileSystem(spark, output)
    counts_paths = {
        month: join_path(output, "counts", encode_batch_name(month))
        for month in manifests
    }
    marker_paths = {
        month: join_path(output, "finished", encode_batch_name(month))
        for month in manifests
    }
    pending_months = [
        month
        for month, marker_path in marker_paths.items()
        if not fs.exists(marker_path) or fs.read_marker(marker_path) != manifests[month]
    ]

    log.info("%d of %d months are unfinished", len(pending_months), len(manifests))
    months_to_process = pending_months[:max_months]
    for month in months_to_process:
        counts = count_records_by_topic(
            with_date(parse_record_lines(_filter_lines_by_month(lines, month)))
        )
        counts.write.parquet(counts_paths[month], mode="overwrite")
        fs.write_marker(marker_paths[month], manifests[month])
        log.info("finished month %s", month)

    if months_to_process == pending_months:
        stored_counts = spark.read.schema(DAILY_COUNTS_SCHEMA).parquet(
            *counts_paths.values()
        )
        results = nest_ranked_lists(top_topics(add_counts(stored_counts), length))
        write_results(results, join_path(output, "lists"), overwrite=True)
    return months_to_process


def _filter_lines_by_month(lines: DataFrame, month: str) -> DataFrame:
    """Filter lines to one month. Both predicates push down to prune other files or row groups."""
    file_name = col("file_name")
    return lines.where(
        file_name.startswith(month)
        if len(month) == _MONTH_LENGTH
        else file_name == month
    )
