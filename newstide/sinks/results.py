"""Write daily results as JSON Lines, date-partitioned files or the timeline page's feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from newstide.storage.paths import FileSystem, join_path

FEED_FILE = "output.json"


def write_results(results: DataFrame, output_dir: str, overwrite: bool = False) -> None:
    """Write results as JSON Lines. Fail if the directory exists, unless ``overwrite`` is set."""
    # Fail fast: Spark only checks the output path after running all stages but the last.
    if not overwrite and FileSystem(results.sparkSession, output_dir).exists(
        output_dir
    ):
        raise FileExistsError(f"the output folder {output_dir} already exists")
    mode = "overwrite" if overwrite else "errorifexists"
    results.write.json(output_dir, mode=mode, ignoreNullFields=False)


def overwrite_date_partitions(
    rankings: DataFrame, output_dir: str, file_format: str = "json"
) -> None:
    """Overwrite only the ``day=...`` partitions for the dates in ``rankings``.

    Intended for rankings with a few rows per date: each date gets one file, and the files are
    written in parallel. The ``date`` column is retained so that each file is self-contained.
    """
    num_partitions = rankings.sparkSession.sparkContext.defaultParallelism
    (
        rankings.repartition(num_partitions, "date")
        .withColumn("day", col("date"))
        .write.partitionBy("day")
        .option("partitionOverwriteMode", "DYNAMIC")
        .save(output_dir, format=file_format, mode="overwrite")
    )


def write_feed(results: DataFrame, output_dir: str, date_field: str = "date") -> str:
    """Write ``date, result`` rows as one JSON array in ascending date order and return its path.

    A single output file requires a single task, which only has to stream out one line per day,
    already ranked and truncated. The finished file replaces the previous one with an atomic
    rename, so the page never loads a partial document.
    """
    daily_json = results.where(col("date").isNotNull()).select(
        lit(1).alias("part"),
        "date",
        to_json(struct(col("date").alias(date_field), "result")).alias("text"),
    )
    brackets = results.sparkSession.sql("VALUES (0, '['), (2, ']')").toDF(
        "part", "text"
    )
    # In a single partition the generated IDs are line numbers: 0 is "[" and 1 is the first day.
    needs_comma = (col("part") == 1) & (col("line") > 1)
    lines = (
        daily_json.unionByName(brackets, allowMissingColumns=True)
        .repartition(1)
        .sortWithinPartitions("part", "date")
        .withColumn("line", monotonically_increasing_id())
        .select(concat(when(needs_comma, ",").otherwise(""), "text"))
    )
    path = join_path(output_dir, FEED_FILE)
    fs = FileSystem(results.sparkSession, output_dir)
    with fs.temporary_folder(output_dir) as temp_dir:
        staging_dir = join_path(temp_dir, "feed")
        lines.write.text(staging_dir, compression="none")
        (part_file,) = fs.matching(join_path(staging_dir, "part-*"))
        fs.move(part_file, path)
    return path
