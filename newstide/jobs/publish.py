"""Jobs that publish the timeline page's feed document and the table it renders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newstide.jobs.daily_top import run_top_topics
from newstide.operators.counting import count_records_by_topic, count_total_records
from newstide.operators.feeds import build_zoomed_view
from newstide.operators.ranking import top_topics
from newstide.operators.records import with_date
from newstide.operators.results import nest_ranked_lists
from newstide.operators.timeline import build_date_spine, timeline
from newstide.schema import DEFAULT_TOP_K
from newstide.sinks.results import write_feed, write_results
from newstide.sinks.tables import overwrite_table
from newstide.sources.results import read_feed, read_feed_documents, read_results
from newstide.storage.paths import join_path

# JSON key from which the timeline page reads each object's date.
PAGE_DAY_FIELD = "data"


def publish_feed(
    records: DataFrame,
    output: str,
    day_field: str = "date",
    length: int = DEFAULT_TOP_K,
) -> str:
    """Write all daily top lists to ``<output>/output.json`` and return that path.

    ``day_field`` is the JSON key for each object's date; the timeline page expects ``data``.
    """
    ranked_topics = top_topics(count_records_by_topic(with_date(records)), length)
    return write_feed(nest_ranked_lists(ranked_topics), output, day_field)


def run_timeline(
    spark: SparkSession,
    input_root: str,
    selector: str,
    output: str,
    length: int = DEFAULT_TOP_K,
    day_field: str = "date",
    any_line_end: bool = False,
) -> DataFrame:
    """Build ``results``, ``feed`` and ``timeline`` from record files under one output root.

    Each step reads the previous step's written output, so the returned timeline matches exactly
    what was published. Set ``day_field`` to ``data`` for the page to render the feed.
    """
    results_dir, feed_dir, timeline_dir = (
        join_path(output, name) for name in ("results", "feed", "timeline")
    )
    run_top_topics(
        spark, input_root, selector, results_dir, length, any_line_end=any_line_end
    )
    feed_path = write_feed(read_results(spark, results_dir), feed_dir, day_field)
    return overwrite_table(
        timeline(read_feed(spark, feed_path, day_field), length), timeline_dir
    )


def publish_page(
    records: DataFrame, output: str, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Write a ``feed`` that the page can render directly, and the matching ``timeline`` table.

    Return the timeline, which has one row per day in the feed's date range, with that day's
    ``records`` count and ``result``.
    """
    feed_path = publish_feed(records, join_path(output, "feed"), PAGE_DAY_FIELD, length)
    feed_df = read_feed(records.sparkSession, feed_path, PAGE_DAY_FIELD)
    timeline_df = (
        build_date_spine(feed_df)
        .join(feed_df, "date", "left")
        .join(count_total_records(with_date(records)), "date", "left")
        .selectExpr(
            "date", "nvl(records, 0) AS records", "nvl(result, array()) AS result"
        )
    )
    return overwrite_table(timeline_df, join_path(output, "timeline"))


def run_zoom(
    spark: SparkSession,
    feed: str,
    first: datetime,
    last: datetime,
    output: str,
    ticks: int = 10,
) -> None:
    """Write a published feed's axis ticks and topics for the visible time range as JSON Lines."""
    write_results(
        build_zoomed_view(read_feed_documents(spark, feed), first, last, ticks), output
    )
