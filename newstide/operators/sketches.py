"""Approximate aggregations with fixed-size sketches, trading a known error for a cheaper run.

Each task builds its own sketches and only those are shuffled. A date can span any number of
tasks, so its sketches are merged in two stages to avoid sending them all to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    regexp_replace,
    shiftrightunsigned,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from newstide.functions.fields import null_if_empty, normalize_outlet_name
from newstide.functions.names import named_topics
from newstide.operators.counting import count_records_by_topic, explode_record_topics
from newstide.operators.periods import PERIOD_COLUMNS, get_min_date, with_periods
from newstide.operators.ranking import top_topics
from newstide.operators.records import with_date
from newstide.schema import DEFAULT_TOP_K
from newstide.storage.paths import FileSystem

# 8,192 counters at a 0.75 load factor: an error of at most 3.5 / 8,192 of the total mentions.
MAX_TRACKED_TOPICS = 6144

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB. Small sets are exact.
HLL_LG_CONFIG_K = 14

# Quantiles have a relative rank error of at most 1 / 2,000.
QUANTILE_ACCURACY = 2000

TASKS_PER_MERGE = 256


def _group_by_date_and_salt(df: DataFrame) -> GroupedData:
    salt = floor(spark_partition_id() / TASKS_PER_MERGE)
    return df.withColumn("merge", salt).groupBy("date", "merge")


def estimate_top_topics(dated_records: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Estimate each date's k most mentioned topics, each ``estimate`` within ``total / 1000``.

    The sketch omits topics that it cannot distinguish from noise, so it may return fewer than k on
    a date with very many rare topics. Such lists are padded with one fallback topic per hash
    bucket, with an estimate of 1.
    """
    mentions = dated_records.select(
        "date", explode(named_topics(col("all_names"))).alias("topic")
    )
    mentions = mentions.withColumn("hash_class", pmod(F.hash("topic"), k))
    fallback_columns = [f"stand_in_{index}" for index in range(k)]
    partial_sketches = _group_by_date_and_salt(mentions).agg(
        expr(f"approx_top_k_accumulate(topic, {MAX_TRACKED_TOPICS}) AS sketch"),
        count("*").alias("total"),
        *[
            expr(f"min(topic) FILTER (WHERE hash_class = {index}) AS {name}")
            for index, name in enumerate(fallback_columns)
        ],
    )
    heavy_hitters = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_TOPICS}), {k})"
    )
    fallback_topics = array(
        *[
            expr(f"struct(min({name}) AS item, 1L AS count)")
            for name in fallback_columns
        ]
    )
    estimates = (
        partial_sketches.groupBy("date")
        .agg(
            concat(heavy_hitters, fallback_topics).alias("found"),
            F.sum("total").alias("total"),
        )
        .select("date", "total", inline("found"))
        .where(col("item").isNotNull())
        .groupBy("date", col("item").alias("topic"))
        .agg(F.max("count").alias("count"), F.max("total").alias("total"))
    )
    return top_topics(estimates, k).withColumnRenamed("count", "estimate")


def build_daily_topic_sketches(dated_records: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog ``sketch`` of the distinct topics per date."""
    sketch = hll_sketch_agg("topic", HLL_LG_CONFIG_K).alias("sketch")
    partial_sketches = _group_by_date_and_salt(
        explode_record_topics(dated_records, "date")
    ).agg(sketch)
    return partial_sketches.groupBy("date").agg(hll_union_agg("sketch").alias("sketch"))


def estimate_distinct_topics_by_period(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month", "all")
) -> DataFrame:
    """Estimate the number of distinct topics per period using only the stored daily sketches."""
    return (
        with_periods(sketches, grains, get_min_date(sketches))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").cast("int").alias("days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("topics"),
        )
    )


def _hash_text(text: Column) -> Column:
    """Hash non-null text to eight bytes, to avoid copying it for each topic of its record."""
    return when(text.isNotNull(), xxhash64(text))


def _estimate_distinct_count(name: str) -> Column:
    # Unlike approx_count_distinct, this sketch takes only a few bytes for the many rare topics.
    return hll_sketch_estimate(hll_sketch_agg(name, HLL_LG_CONFIG_K))


def estimate_topic_reach(records: DataFrame) -> DataFrame:
    """Return each topic's exact record count and approximate distinct article and outlet counts."""
    article_hash = _hash_text(null_if_empty(col("document_identifier"))).alias(
        "article"
    )
    outlet_hash = _hash_text(normalize_outlet_name(col("source_common_name"))).alias(
        "outlet"
    )
    return (
        explode_record_topics(records, article_hash, outlet_hash)
        .groupBy("topic")
        .agg(
            count("*").alias("records"),
            _estimate_distinct_count("article").alias("articles"),
            _estimate_distinct_count("outlet").alias("outlets"),
        )
    )


def estimate_count_quantiles(
    counts: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the topic counts, with one row per date and ``percent``."""
    quantiles = percentile_approx(
        "count", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        counts.groupBy("date")
        .agg(count("*").alias("topics"), quantiles.alias("value"))
        .withColumn("percent", lit(list(percentiles)))
        .select("date", "topics", inline(arrays_zip("percent", "value")))
        .select("date", "percent", "topics", "value")
    )


def _is_sampled(root: str, fraction: float, seed: int) -> Column:
    """Return a sampling predicate that hashes the file path relative to ``root`` and the row index."""
    root_depth = len([segment for segment in root.split("/") if segment])
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]++/*+){{{root_depth}}}", ""
    )
    row_hash = xxhash64(lit(seed), relative_path, "_metadata.row_index")
    return shiftrightunsigned(row_hash, 11) < round(fraction * 2**53)


def estimate_monthly_top_topics(
    records: DataFrame,
    path: str,
    fraction: float = 0.1,
    seed: int = 0,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Estimate each month's top k topics from a sample of the Parquet table at ``path``.

    Rows are sampled independently, including duplicates, and counts are scaled by ``1 / fraction``.
    The same seed and files give the same sample on a cluster of any size, unlike
    ``DataFrame.sample``, whose result depends on the file splits.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    root = FileSystem(records.sparkSession, path).qualified(path)
    sampled_records = with_date(records.where(_is_sampled(root, fraction, seed)))
    counts = count_records_by_topic(
        sampled_records.withColumn("month", trunc("date", "month")), ["month"]
    )
    estimate = F.round(col("count") / fraction).cast("bigint").alias("estimate")
    return top_topics(counts, k, ["month"]).select("month", "rank", "topic", estimate)
