"""Parse and validate raw lines as records, and derive each record's date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, when

from newstide.functions.fields import evaluate_once, split_line_fields, strict_integer
from newstide.functions.times import cut_day, record_day
from newstide.schema import COLLECTION_INDEX, NAMES_INDEX, RECORD_FIELDS, TIME_INDEX


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Extract ``date_text`` and ``all_names`` from each ``line_text`` by field position.

    A line that ends before the name list gets a null list, so it contributes to no counts.
    """
    fields = evaluate_once(split_line_fields(col("line_text"), first=NAMES_INDEX + 1))
    return lines.select(fields.alias("fields")).select(
        get("fields", TIME_INDEX).alias("date_text"),
        get("fields", NAMES_INDEX).alias("all_names"),
    )


def with_date(records: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Add the ``date`` column, parsed from ``date_text``.

    Records without a valid timestamp are dropped, or get a null date if ``keep_undated`` is set.
    Typed records already have ``date`` instead of ``date_text``, and keep it.
    """
    is_typed = ("date", "date") in records.dtypes and "date_text" not in records.columns
    parsed_date = evaluate_once(record_day(col("date_text")))
    dated_records = records if is_typed else records.withColumn("date", parsed_date)
    return (
        dated_records if keep_undated else dated_records.where(col("date").isNotNull())
    )


def with_unvalidated_date(records: DataFrame) -> DataFrame:
    """Add ``date`` as an unvalidated substring; drop records whose timestamp is too short."""
    dated_records = records.withColumn("date", cut_day(col("date_text")))
    return dated_records.where(col("date").isNotNull())


def to_typed_records(records: DataFrame) -> DataFrame:
    """Replace ``date_text`` with the parsed ``date``, which is null for an invalid timestamp."""
    parsed_records = records.withColumn("date_text", record_day(col("date_text")))
    return parsed_records.withColumnRenamed("date_text", "date")


def _get_rejection_reason(fields: Column) -> Column:
    collection = get(fields, COLLECTION_INDEX)
    return (
        when(size(fields) < len(RECORD_FIELDS), "too_few_fields")
        .when(size(fields) > len(RECORD_FIELDS), "too_many_fields")
        .when(record_day(get(fields, TIME_INDEX)).isNull(), "bad_time")
        .when(
            (collection != "") & strict_integer(collection).isNull(),
            "bad_source_collection",
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each line's file name with its typed fields if valid, else its text and ``reason``.

    A valid line has exactly 27 fields, a valid timestamp, and an empty or integer third field.
    """
    fields = evaluate_once(split_line_fields(col("line_text")))
    validated_lines = lines.withColumn("fields", fields).withColumn(
        "reason", _get_rejection_reason(col("fields"))
    )
    records = validated_lines.selectExpr(
        *[
            f"if(reason IS NULL, nullif(get(fields, {index}), ''), NULL) AS {name}"
            for index, name in enumerate(RECORD_FIELDS)
        ],
        "file_name",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
    )
    collection = col("source_collection").try_cast("int")
    return to_typed_records(records.withColumn("source_collection", collection))
