"""Jobs that consolidate and repair the JSON Lines output and feeds of legacy runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from newstide.operators.archives import validate_archive_lines, get_latest_history
from newstide.operators.feeds import repaired_feeds
from newstide.sinks.tables import overwrite_table
from newstide.storage.paths import join_path
from newstide.storage.workspace import temporary_table


def consolidate_archive(lines: DataFrame, output: str) -> DataFrame:
    """Write the latest list for each date to ``<output>/history`` and return that table.

    Invalid lines are written to ``<output>/quarantine`` with their run and rejection reason.
    """
    validated = validate_archive_lines(lines)
    rejected = validated.where(col("reason").isNotNull()).drop("date")
    overwrite_table(rejected, join_path(output, "quarantine"))
    return overwrite_table(get_latest_history(validated), join_path(output, "history"))


def repair_feeds(feeds: DataFrame, output: str, day_field: str = "data") -> DataFrame:
    """Convert stored feeds to the format the timeline page expects, and return them.

    Repaired feeds are written to ``<output>/feeds`` with all their entries. Unparseable bodies and
    objects with an invalid or duplicate date go to ``<output>/set_aside`` to avoid data loss.
    """
    with temporary_table(repaired_feeds(feeds, day_field)) as repaired:
        rejected = repaired.select("feed_id", inline("set_aside"))
        overwrite_table(rejected, join_path(output, "set_aside"))
        valid_feeds = repaired.where(col("body").isNotNull()).drop("set_aside")
        return overwrite_table(valid_feeds, join_path(output, "feeds"))
