"""Readers for published JSON results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode

from newstide.schema import ENTRIES_TYPE, RESULT_SCHEMA


def read_results(
    spark: SparkSession, results_dir: str, schema: str = RESULT_SCHEMA
) -> DataFrame:
    """Read JSON Lines results from a flat or date-partitioned directory."""
    return spark.read.json(
        results_dir, schema=schema, mode="FAILFAST", recursiveFileLookup=True
    )


def read_feed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read published feeds as ``feed_id, body``, like archived feeds. The ID is the file path."""
    documents = spark.read.text(path, wholetext=True)
    return documents.selectExpr("_metadata.file_path AS feed_id", "value AS body")


def read_feed(
    spark: SparkSession,
    path: str,
    date_field: str = "date",
    entries: str = ENTRIES_TYPE,
) -> DataFrame:
    """Parse a feed into one row per day, with a 1-based ``position``, ``date`` and ``result``."""
    schema = f"array<struct<`{date_field}`:date,result:{entries}>>"
    daily_results = from_json("value", schema, {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(posexplode(daily_results).alias("index", "day"))
        .select(
            (col("index") + 1).alias("position"),
            col("day")[date_field].alias("date"),
            "day.result",
        )
    )
