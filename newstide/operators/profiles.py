"""Data profiling of record fields, and aggregation of the packed content scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    trunc,
    try_element_at,
    when,
)

from newstide.functions.fields import evaluate_once, fingerprint
from newstide.functions.times import to_utc_date
from newstide.operators.counting import flag_first_mentions
from newstide.operators.lookups import LookupTable
from newstide.schema import RECORD_FIELDS
from newstide.storage.workspace import materialize

_VALUE_PREFIX_LENGTH = 48
_SCORE_ITEM_PATTERN = r"(?<![^,])({code}):(-?[0-9]++(?:\.[0-9]++)?+)(?![^,])"


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each field's completeness, cardinality, size and top value per UTC arrival month.

    Long values are grouped by their prefix (``head``) and a digest, which keeps most of the data
    out of the shuffle. Prefixes sort in the same order as their values, so the first scan finds the
    top value's prefix and a second scan counts only the values with that prefix.
    """
    keys = ["month", "field"]
    byte_length = octet_length("value").cast("bigint").alias("bytes")
    stack_args = ", ".join(
        f"'{name}', nullif(string({name}), '')" for name in RECORD_FIELDS
    )
    field_values = (
        records.withColumn("month", trunc(to_utc_date(col("arrived_at")), "month"))
        .selectExpr(
            "month", f"stack({len(RECORD_FIELDS)}, {stack_args}) AS (field, value)"
        )
        .withColumn("head", col("value").substr(1, _VALUE_PREFIX_LENGTH))
    )
    digest = when(col("head") != col("value"), fingerprint(col("value")))
    profiles = LookupTable.of(
        field_values.groupBy(*keys, "head", digest, byte_length)
        .count()
        .groupBy(*keys)
        .agg(
            expr("sum(count) AS records"),
            expr("sum(if(head IS NULL, count, 0)) AS missing"),
            expr("count(head) AS distinct_values"),
            expr("coalesce(sum(bytes * count), 0) AS total_bytes"),
            expr("coalesce(max(bytes), 0) AS longest_bytes"),
            expr(
                "(min(struct(-count, head)) FILTER (WHERE head IS NOT NULL)).head AS head"
            ),
            expr("max(if(head IS NULL, 0, count)) AS top_count"),
        )
    )
    top_values = (
        profiles.join(field_values, [*keys, "head"], "left_semi")
        .groupBy(*keys, "value")
        .count()
        .groupBy(*keys)
        .agg(expr("min(struct(-count, value)).value AS top_value"))
    )
    metric_columns = [
        "records",
        "missing",
        "distinct_values",
        "total_bytes",
        "longest_bytes",
    ]
    return profiles.table.join(top_values, keys, "left").select(
        *keys, *metric_columns, "top_value", "top_count"
    )


def aggregate_content_scores(dated_records: DataFrame) -> DataFrame:
    """Compute the record count, total score and score per thousand words by date and ``code``.

    Scores are packed as ``code:value,...`` with the word count under ``wc``. Records without a
    positive word count are skipped. If a record repeats a code, the last valid item is used.
    """

    def extract_valid_items(code_pattern: str, group_index: int) -> Column:
        return regexp_extract_all(
            "gcam", lit(_SCORE_ITEM_PATTERN.format(code=code_pattern)), group_index
        )

    word_count = try_element_at(extract_valid_items("wc", 2), lit(-1)).cast("double")
    score_lists = dated_records.where(word_count > 0).select(
        "date",
        evaluate_once(extract_valid_items("[^,:]++", 1)).alias("topic"),
        extract_valid_items("[^,:]++", 2).cast("array<double>").alias("value"),
    )
    reverse_positions = sequence(size("topic"), lit(1)).alias("from_the_end")
    daily_totals = materialize(
        flag_first_mentions(
            score_lists, arrays_zip("topic", reverse_positions, "value"), "date"
        )
        .where("is_first")
        .groupBy("date", col("topic").alias("code"))
        .agg(count("*").alias("records"), F.sum("value").alias("total"))
    )
    daily_word_counts = LookupTable.of(
        daily_totals.where("code = 'wc'").selectExpr("date", "total AS words")
    )
    return daily_word_counts.join(
        daily_totals.where("code != 'wc'"), "date"
    ).selectExpr(
        "date", "code", "records", "total", "1000 * total / words AS per_thousand_words"
    )
