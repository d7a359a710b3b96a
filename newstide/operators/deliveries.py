"""Feed delivery metrics: daily completeness under late arrivals, and file volume anomalies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    percentile,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from newstide.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    late_arrival_cutoff,
    record_time,
    time_bucket_index,
)
from newstide.operators.counting import explode_record_topics
from newstide.operators.ranking import top_topics
from newstide.schema import DEFAULT_TOP_K, RECORD_FILE_SUFFIX

# Grace periods compared in the reports, in hours after the end of a day.
GRACE_HOURS = (0, 6, 24, 48, 168)


def _count_by_grace_period(grace_hours: Sequence[int | None]) -> Column:
    """Aggregate an array of on-time row counts, one per grace period; None counts all rows."""

    def count_on_time(hours: int | None) -> Column:
        if hours is None:
            return count("*")
        return count_if(col("arrived_at") < late_arrival_cutoff(col("date"), hours))

    return array(
        *[
            struct(
                lit(hours).cast("int").alias("grace_hours"),
                count_on_time(hours).alias("count"),
            )
            for hours in grace_hours
        ]
    )


def compute_completeness(
    dated_records: DataFrame, grace_hours: Sequence[int] = GRACE_HOURS
) -> DataFrame:
    """Return the number and share of records that arrived on time, per date and grace period."""
    return (
        dated_records.groupBy("date")
        .agg(
            count("*").alias("records"),
            _count_by_grace_period(grace_hours).alias("waits"),
        )
        .select("date", "records", inline("waits"))
        .select(
            "date",
            "grace_hours",
            "records",
            col("count").alias("arrived"),
            (col("count") / col("records")).alias("share"),
        )
    )


def compute_list_convergence(
    dated_records: DataFrame,
    grace_hours: Sequence[int] = GRACE_HOURS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compare each date's provisional top-k list after each grace period with its final list.

    Of the ``listed`` topics in the final list, ``found`` were in the provisional list and
    ``in_place`` already had their final rank. All grace periods are counted in a single pass.
    """
    counts = (
        explode_record_topics(dated_records, "date", "arrived_at")
        .groupBy("date", "topic")
        .agg(_count_by_grace_period([*grace_hours, None]).alias("waits"))
        .select("date", "topic", inline("waits"))
        .where(col("count") > 0)
    )
    is_final = col("grace_hours").isNull()
    final_rank = F.max(when(is_final, col("rank"))).over(
        Window.partitionBy("date", "topic")
    )

    def count_matches(hours: int) -> Column:
        is_found = col("grace_hours") == hours
        return struct(
            lit(hours).alias("grace_hours"),
            count_if(is_final).alias("listed"),
            count_if(is_found).alias("found"),
            count_if(is_found & (col("rank") == col("final_rank"))).alias("in_place"),
        )

    return (
        top_topics(counts, k, ["date", "grace_hours"])
        .withColumn("final_rank", final_rank)
        .where(col("final_rank").isNotNull())
        .groupBy("date")
        .agg(array(*map(count_matches, grace_hours)).alias("outcomes"))
        .select("date", inline("outcomes"))
    )


def compute_delivery_volumes(
    lines: DataFrame,
    period_hours: int = 6,
    baseline_days: int = 7,
    anomaly_factor: int = 4,
) -> DataFrame:
    """Return ``lines`` and ``status`` for every delivery period from the first file to the last.

    The baseline, ``usual``, is the median line count for the same period on the preceding
    ``baseline_days``, or null if those had no deliveries. A period is ``missing`` if it has no
    lines, and ``thin`` or ``flood`` if it is below or above the baseline by more than
    ``anomaly_factor``. Files whose names are not valid timestamps are ignored.
    """
    period_seconds = period_hours * HOUR_SECONDS
    if period_seconds <= 0 or DAY_SECONDS % period_seconds:
        raise ValueError(f"a day is not a whole number of {period_hours}-hour periods")
    stem = col("file_name").substr(1, 14)
    is_record_file = col("file_name") == concat(stem, lit(RECORD_FILE_SUFFIX))
    file_time = when(is_record_file, record_time(stem))
    line_counts = (
        lines.groupBy("file_name")
        .count()
        .groupBy(time_bucket_index(file_time, period_seconds).alias("period"))
        .agg(F.sum("count").alias("lines"))
    )
    period_range = sequence(F.min("period"), F.max("period"))
    periods = line_counts.select(explode(period_range).alias("period"))
    baseline_window = (
        Window.partitionBy(pmod("period", DAY_SECONDS // period_seconds))
        .orderBy("period")
        .rowsBetween(-baseline_days, -1)
    )
    status = (
        when(col("lines") == 0, "missing")
        .when(col("lines") * anomaly_factor < col("usual"), "thin")
        .when(col("lines") > col("usual") * anomaly_factor, "flood")
        .otherwise("normal")
    )
    return (
        periods.join(line_counts, "period", "left")
        .withColumn("usual", percentile("lines", 0.5).over(baseline_window))
        .fillna({"lines": 0})
        .select(
            timestamp_seconds(col("period") * period_seconds).alias("period_start"),
            "lines",
            "usual",
            status.alias("status"),
        )
    )
