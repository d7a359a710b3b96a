"""Data quality reports on input that the jobs would drop, parse incorrectly or double count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    regexp_count,
    size,
    when,
)

from newstide.functions.fields import fingerprint, split_line_fields, null_if_empty
from newstide.functions.names import split_list_items, named_topics
from newstide.functions.times import cut_day, iso_day, record_day
from newstide.schema import FIELD_SEPARATOR, NAMES_INDEX, RECORD_FIELDS, TIME_INDEX


def count_line_defects(lines: DataFrame) -> DataFrame:
    """Count the lines with each type of defect per ``file_name``.

    Duplicates are detected by a digest of each line, so the text itself is never shuffled.
    """
    line = col("line_text")
    field_count = size("fields")
    has_names_field = field_count > NAMES_INDEX
    checks = {
        "too_short": ~has_names_field,
        "incomplete": has_names_field & (field_count < len(RECORD_FIELDS)),
        "complete": field_count == len(RECORD_FIELDS),
        "too_long": field_count > len(RECORD_FIELDS),
        "bad_time": has_names_field & record_day(get("fields", TIME_INDEX)).isNull(),
        "no_names": has_names_field & (get("fields", NAMES_INDEX) == ""),
        "leading_quote": line.startswith('"') | line.contains(FIELD_SEPARATOR + '"'),
    }
    distinct_lines = (
        lines.withColumn("fields", split_line_fields(line))
        .withColumns({"digest": fingerprint(line), **checks})
        .groupBy("file_name", "digest", *checks)
        .agg(count("*").alias("copies"))
    )
    return distinct_lines.groupBy("file_name").agg(
        F.sum("copies").alias("lines"),
        *[F.sum(col(name).cast("int") * col("copies")).alias(name) for name in checks],
        F.sum(col("copies") - 1).alias("repeats"),
    )


def summarize_date_parsing(records: DataFrame) -> DataFrame:
    """Count records by raw date substring, timestamp parse status and parsed date."""
    date_text = col("date_text")
    parse_status = (
        when(null_if_empty(date_text).isNull(), "missing")
        .when(col("cut_date") == "", "too_short")
        .when(col("parsed_date").isNotNull(), "valid")
        .when(iso_day(col("cut_date")).isNotNull(), "day_only")
        .otherwise("no_day")
    )
    parsed_records = records.withColumns(
        {
            "cut_date": coalesce(cut_day(date_text), lit("")),
            "parsed_date": record_day(date_text),
        }
    )
    return parsed_records.groupBy(
        "cut_date", parse_status.alias("verdict"), "parsed_date"
    ).agg(count("*").alias("records"))


def count_name_list_defects(dated_records: DataFrame) -> DataFrame:
    """Count items per date that are empty, duplicate a topic in their list or lack a numeric suffix."""
    names = null_if_empty(col("all_names"))
    name_lists = dated_records.select(
        "date",
        array_size(split_list_items(names)).alias("items"),
        named_topics(names).alias("topics"),
        regexp_count(names, lit(",[0-9]{1,9}(?![^;])")).alias("numbered"),
    )
    item_count = col("items")
    topic_count = array_size("topics")
    return (
        name_lists.groupBy("date")
        .agg(
            count("*").alias("records"),
            count_if(item_count.isNull()).alias("no_list"),
            F.sum(item_count).alias("items"),
            F.sum(item_count - topic_count).alias("empty_topics"),
            F.sum(topic_count - array_size(array_distinct("topics"))).alias("repeats"),
            F.sum(item_count - col("numbered")).alias("no_number"),
            F.max(item_count).alias("longest_list"),
        )
        .fillna(0)
    )
