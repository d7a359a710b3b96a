"""Command-line interface, run as ``python -m newstide COMMAND ...`` or via ``spark-submit``."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newstide.jobs.archives import consolidate_archive, repair_feeds
from newstide.jobs.backfill import run_backfill
from newstide.jobs.counts import merge_counts, rebuild_counts, rebuild_sketches
from newstide.jobs.daily_top import run_top_levels, run_top_mentions, run_top_topics
from newstide.jobs.ingest import run_ingest, read_stored_records
from newstide.jobs.publish import publish_feed, publish_page, run_timeline, run_zoom
from newstide.jobs.refresh import refresh_lists
from newstide.jobs.repack import run_repack
from newstide.jobs.upsert import upsert_records
from newstide.plans.catalog import discover_queries
from newstide.schema import DEFAULT_TOP_K
from newstide.session import build_session
from newstide.sources.record_files import read_records, with_arrival
from newstide.sources.streams import watch_files, watch_records
from newstide.sources.tables import read_table_at
from newstide.storage.workspace import temporary_workspace
from newstide.streaming.alerts import TopicAlerts
from newstide.streaming.counts import GracePeriodCounts, CorrectedCounts, DailyCounts
from newstide.streaming.episodes import TopicEpisodes
from newstide.streaming.top_lists import DailyTopLists, SlidingTopLists

log = logging.getLogger(__name__)

# Jobs that read raw record files or a published feed.
FILE_JOBS = {
    "top-mentions": run_top_mentions,
    "top-levels": run_top_levels,
    "top-topics": run_top_topics,
    "timeline": run_timeline,
    "ingest": run_ingest,
    "backfill": run_backfill,
    "repack": run_repack,
    "zoom": run_zoom,
}

# Jobs that take a DataFrame, each paired with the table that defines its input schema.
TABLE_JOBS = {
    "publish-feed": (publish_feed, "news_records"),
    "publish-page": (publish_page, "news_records"),
    "rebuild-counts": (rebuild_counts, "news_records"),
    "rebuild-sketches": (rebuild_sketches, "news_records"),
    "merge-counts": (merge_counts, "news_records"),
    "refresh-lists": (refresh_lists, "news_records"),
    "upsert-records": (upsert_records, "news_records"),
    "consolidate-archive": (consolidate_archive, "archive_lines"),
    "repair-feeds": (repair_feeds, "archive_feeds"),
}

STREAM_JOBS = {
    "top-lists": DailyTopLists,
    "sliding-lists": SlidingTopLists,
    "counts": DailyCounts,
    "corrected-counts": CorrectedCounts,
    "closed-counts": GracePeriodCounts,
    "episodes": TopicEpisodes,
    "alerts": TopicAlerts,
}

# argparse settings for each job parameter. Defaults come from the job's signature.
OPTIONS = {
    "input_root": {"help": "folder or URI that holds the record files"},
    "selector": {"help": "file name without its suffix; * stands for any characters"},
    "output": {"help": "folder or URI to write to"},
    "length": {"type": int, "help": f"topics per list (default {DEFAULT_TOP_K})"},
    "quoted": {"action": "store_true", "help": "honour double quotes, as old runs did"},
    "encoded": {"action": "store_true", "help": "write each entry as a string of JSON"},
    "destination": {
        "choices": ["local", "remote"],
        "help": "which output folder to use",
    },
    "local_output": {"help": "output folder of the local destination"},
    "remote_output": {"help": "output folder of the remote destination"},
    "max_months": {"type": int, "help": "stop after this many months"},
    "day_field": {"help": "name of the day in each object of the feed"},
    "batch": {"help": "name of this delivery; a name is applied only once"},
    "any_line_end": {"action": "store_true", "help": "let CRLF and CR end a line too"},
    "target_bytes": {"type": int, "help": "size that an output file should have"},
    "feed": {"help": "path or URI of a published feed document"},
    "first": {"type": datetime.fromisoformat, "help": "start of the visible range"},
    "last": {"type": datetime.fromisoformat, "help": "end of the visible range"},
    "ticks": {"type": int, "help": "about how many dates to show"},
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_job_subparser(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        name, help=_get_doc_summary(job), description=inspect.getdoc(job)
    )
    for option in _get_job_options(job):
        kwargs = (
            {"required": True}
            if option.default is option.empty
            else {"default": option.default}
        )
        subparser.add_argument(
            "--" + option.name.replace("_", "-"), **OPTIONS[option.name], **kwargs
        )
    return subparser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="newstide", description="Daily topics of a news corpus."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in FILE_JOBS.items():
        _add_job_subparser(subparsers, name, job)
    for name, (job, table_name) in TABLE_JOBS.items():
        subparser = _add_job_subparser(subparsers, name, job)
        subparser.add_argument(
            "--input", required=True, help=f"Parquet data laid out like {table_name}"
        )
        if table_name == "news_records":
            subparser.add_argument(
                "--raw",
                metavar="SELECTOR",
                help="read these record files from --input instead",
            )
            subparser.add_argument("--any-line-end", **OPTIONS["any_line_end"])

    watch_parser = subparsers.add_parser(
        "watch", help="Keep a result current as files appear in a folder."
    )
    watch_parser.add_argument("job", choices=STREAM_JOBS)
    watch_parser.add_argument("--input-root", required=True, help="folder to watch")
    watch_parser.add_argument(
        "--output", required=True, help="folder for the tables and saved progress"
    )
    watch_parser.add_argument(
        "--raw", action="store_true", help="read raw record files, not Parquet"
    )
    watch_parser.add_argument("--any-line-end", **OPTIONS["any_line_end"])
    watch_parser.add_argument(
        "--interval", help="such as '15 minutes'; without it, catch up and stop"
    )
    watch_parser.add_argument(
        "--files-per-batch", type=int, help="most files to take into one batch"
    )

    query_parser = subparsers.add_parser(
        "query", help="Run a named query and write its result."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--tables", required=True, help="folder that holds the archive's tables"
    )
    query_parser.add_argument(
        "--output", required=True, help="folder to write; it must not exist"
    )
    query_parser.add_argument(
        "--format", choices=["parquet", "json"], default="parquet"
    )

    for subparser in (watch_parser, query_parser):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a parameter from its default; lists are separated by commas",
        )

    list_parser = subparsers.add_parser(
        "queries", help="List the named queries, or describe one."
    )
    list_parser.add_argument(
        "name", nargs="?", choices=discover_queries(), metavar="NAME"
    )
    return parser


def _parse_param_value(default: object, text: str) -> object:
    """Parse a string into the type of the parameter's default. Naive datetimes are read as UTC."""
    if isinstance(default, tuple):
        return tuple(_parse_param_value(default[0], item) for item in text.split(","))
    if isinstance(default, datetime):
        parsed = datetime.fromisoformat(text)
        return parsed.replace(tzinfo=parsed.tzinfo or UTC)
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )


def _get_param_defaults(func: Callable) -> dict[str, object]:
    params = inspect.signature(func).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.default is not param.empty
    }


def _parse_settings(func: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` settings into keyword arguments for a query or streaming job."""
    defaults, kwargs = _get_param_defaults(func), {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise SystemExit(
                f"no parameter {name}; there are: {', '.join(defaults) or 'none'}"
            )
        try:
            kwargs[name] = _parse_param_value(defaults[name], text)
        except ValueError as error:
            raise SystemExit(f"bad value for {name}: {error}") from error
    return kwargs


def _run_job(
    job: Callable, source: SparkSession | DataFrame, args: argparse.Namespace
) -> None:
    job(
        source,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)},
    )


def _run_stream_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class = STREAM_JOBS[args.job]
    job = job_class(args.output, **_parse_settings(job_class, args.set))
    read_stream = (
        partial(watch_files, any_line_end=args.any_line_end)
        if args.raw
        else watch_records
    )
    stream = read_stream(spark, args.input_root, args.files_per_batch)
    job.start(stream, args.interval).awaitTermination()


def _read_input_table(
    spark: SparkSession, table_name: str, args: argparse.Namespace
) -> DataFrame:
    if selector := getattr(args, "raw", None):
        records = read_records(
            spark, args.input, selector, any_line_end=args.any_line_end
        )
        return with_arrival(records)
    if table_name == "news_records":
        return read_stored_records(spark, args.input)
    return read_table_at(spark, args.input, table_name)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command in the given Spark session."""
    if args.command in FILE_JOBS:
        _run_job(FILE_JOBS[args.command], spark, args)
    elif args.command in TABLE_JOBS:
        job, table_name = TABLE_JOBS[args.command]
        _run_job(job, _read_input_table(spark, table_name, args), args)
    elif args.command == "watch":
        _run_stream_job(spark, args)
    else:
        query = discover_queries()[args.name]
        with temporary_workspace(spark):
            result = query(spark, args.tables, **_parse_settings(query, args.set))
            result.write.save(args.output, format=args.format)


def _describe_query(query_name: str | None) -> list[str]:
    queries = discover_queries()
    if query_name is None:
        return [
            f"{name:32}{_get_doc_summary(query)}" for name, query in queries.items()
        ]
    defaults = _get_param_defaults(queries[query_name])
    settings = [f"--set {name} (default {value})" for name, value in defaults.items()]
    return [inspect.getdoc(queries[query_name]), *settings]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        print(*_describe_query(args.name), sep="\n")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("newstide").setLevel(logging.INFO)
    with build_session(f"newstide {args.command}") as spark:
        spark.sparkContext.setLogLevel("WARN")
        start = time.monotonic()
        run(spark, args)
        log.info("%s finished in %.1f s", args.command, time.monotonic() - start)
