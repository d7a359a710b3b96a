"""Jobs that compute daily top topics from raw record files and write one JSON line per date.

The three jobs have different semantics and are intentionally kept separate:

================  ==========  =========================  ===================  ================
job               counts      ranking                    invalid timestamps   existing output
================  ==========  =========================  ===================  ================
run_top_mentions  mentions    top k, including ties      grouped under null   raises an error
run_top_levels    articles    k highest distinct counts  truncated as is      overwritten
run_top_topics    articles    exactly k                  dropped              overwritten
================  ==========  =========================  ===================  ================
"""

from typing import Literal

from pyspark.sql import SparkSession

from newstide.operators.counting import count_mentions_by_topic, count_records_by_topic
from newstide.operators.ranking import top_levels, top_topics, get_top_k_with_ties
from newstide.operators.records import (
    parse_record_lines,
    with_unvalidated_date,
    with_date,
)
from newstide.operators.results import encode_entries, nest_ranked_lists
from newstide.schema import DEFAULT_TOP_K
from newstide.sinks.results import write_results
from newstide.sources.record_files import read_lines, read_records
from newstide.storage.paths import ensure_input_not_overwritten


def run_top_mentions(
    spark: SparkSession,
    input_root: str,
    selector: str,
    output: str,
    length: int = DEFAULT_TOP_K,
    quoted: bool = False,
    any_line_end: bool = False,
) -> None:
    """Write each day's most mentioned topics, including ties. The output path must not exist."""
    records = read_records(spark, input_root, selector, quoted, any_line_end)
    dated_records = with_date(records, keep_undated=True)
    write_results(
        nest_ranked_lists(
            get_top_k_with_ties(count_mentions_by_topic(dated_records), length)
        ),
        output,
    )


def run_top_levels(
    spark: SparkSession,
    input_root: str,
    selector: str,
    destination: Literal["local", "remote"] = "local",
    local_output: str = "json",
    remote_output: str | None = None,
    length: int = DEFAULT_TOP_K,
    any_line_end: bool = False,
) -> None:
    """Write each day's highest distinct article counts, one topic per count, as ``results``.

    ``destination`` selects the local output path, for single-machine test runs, or the remote
    output path that a cluster publishes to.
    """
    output = {"local": local_output, "remote": remote_output}.get(destination)
    if not output:
        raise ValueError(
            f"no output folder is given for the destination {destination!r}"
        )
    ensure_input_not_overwritten(spark, input_root, output)
    dated_records = with_unvalidated_date(
        parse_record_lines(read_lines(spark, input_root, selector, any_line_end))
    )
    results = nest_ranked_lists(
        top_levels(count_records_by_topic(dated_records), length), field="results"
    )
    write_results(results, output, overwrite=True)


def run_top_topics(
    spark: SparkSession,
    input_root: str,
    selector: str,
    output: str,
    length: int = DEFAULT_TOP_K,
    encoded: bool = False,
    any_line_end: bool = False,
) -> None:
    """Write exactly ``length`` topics per day, ranked by article count.

    If ``encoded`` is set, each entry is serialized as a JSON string for legacy consumers.
    """
    ensure_input_not_overwritten(spark, input_root, output)
    dated_records = with_date(
        parse_record_lines(read_lines(spark, input_root, selector, any_line_end))
    )
    results = nest_ranked_lists(
        top_topics(count_records_by_topic(dated_records), length)
    )
    write_results(
        encode_entries(results) if encoded else results, output, overwrite=True
    )
