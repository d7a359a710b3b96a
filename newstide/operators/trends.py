"""Day-over-day trends in topic counts and rankings.

These reports take daily counts or rankings with at most one row per topic and date. A window
partitioned by topic is therefore bounded by the number of dates, regardless of article volume.
Functions that scan their input more than once note that it should be materialized.
``totals`` has columns ``date, records`` and counts all articles per date, with or without topics.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from newstide.operators.partitioning import spread
from newstide.operators.ranking import get_top_k_per_group, top_topics
from newstide.operators.timeline import build_date_spine
from newstide.schema import DEFAULT_TOP_K
from newstide.storage.workspace import materialize_for_join


def _get_previous_dates(rankings: DataFrame) -> DataFrame:
    """Pair each ``date`` except the first with the latest ``previous_date`` that has a ranking."""
    dates = rankings.agg(sort_array(collect_set("date")).alias("previous_date"))
    next_dates = F.slice("previous_date", 2, size("previous_date")).alias("date")
    return dates.select(inline(arrays_zip(next_dates, "previous_date"))).dropna()


def compute_rank_changes(rankings: DataFrame) -> DataFrame:
    """Label each topic as new, up, down, same or out relative to the previous ranking.

    ``rankings`` should be materialized.
    """
    date_pairs = _get_previous_dates(rankings)
    current = rankings.select("date", "topic", "rank").join(date_pairs, "date")
    previous = rankings.select(
        col("date").alias("previous_date"), "topic", col("rank").alias("previous_rank")
    ).join(date_pairs, "previous_date")
    rank = col("rank")
    previous_rank = col("previous_rank")
    movement = (
        when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "out")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    joined = current.join(previous, ["date", "topic", "previous_date"], "full")
    return joined.withColumn("movement", movement)


def find_ranking_streaks(rankings: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive calendar days on which a topic is ranked."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("topic").orderBy("date"))
    return (
        rankings.withColumn("run", unix_date("date") - row_number)
        .groupBy("topic", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.min("rank").alias("best_rank"),
            F.sum("count").alias("total"),
        )
        .drop("run")
    )


def get_top_count_changes(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the k largest day-over-day increases and k largest decreases for each date.

    A date is excluded unless both it and the previous day have topics, so a gap in the feed is
    not reported as a change. ``counts`` should be materialized.
    """
    previous_counts = counts.select(
        date_add("date", 1).alias("date"), "topic", col("count").alias("previous_count")
    )
    changes = (
        counts.join(previous_counts, ["date", "topic"], "full")
        .fillna(0)
        .withColumn("change", col("count") - col("previous_count"))
        .where(col("change") != 0)
        .withColumn("direction", when(col("change") > 0, "up").otherwise("down"))
    )
    comparable_dates = (
        counts.select("date")
        .distinct()
        .intersect(previous_counts.select("date").distinct())
    )
    return (
        get_top_k_per_group(
            changes, ["date", "direction"], [F.abs("change").desc(), "topic"], k
        )
        .join(comparable_dates, "date", "left_semi")
        .select(
            "date", "direction", "rank", "topic", "count", "previous_count", "change"
        )
    )


def detect_bursts(
    counts: DataFrame,
    totals: DataFrame,
    baseline_days: int = 14,
    min_count: int = 5,
    min_factor: int = 3,
) -> DataFrame:
    """Find dates on which a topic reaches at least ``min_factor`` times its expected count.

    The expected count is based on the topic's share of articles in the previous ``baseline_days``.
    """
    target_date = explode(
        sequence(date_add("date", 1), date_add("date", baseline_days))
    )
    baselines = (
        totals.select(target_date.alias("date"), "records")
        .groupBy("date")
        .agg(F.sum("records").alias("baseline_records"))
    )
    topic_window = Window.partitionBy("topic").orderBy(unix_date("date"))
    baseline_window = topic_window.rangeBetween(-baseline_days, -1)
    # Use decimals: products of counts can overflow 64 bits, and the comparison must be exact.
    count = col("count").cast("decimal(18,0)")
    scaled_baseline = col("baseline_count").cast("decimal(18,0)") * col("records")
    return (
        counts.withColumn(
            "baseline_count", coalesce(F.sum("count").over(baseline_window), lit(0))
        )
        .where(col("count") >= min_count)
        .join(materialize_for_join(totals.join(baselines, "date")), "date")
        .where(count * col("baseline_records") >= scaled_baseline * min_factor)
        .withColumn(
            "expected", scaled_baseline.cast("double") / col("baseline_records")
        )
        .select("date", "topic", "count", "expected")
    )


def get_distinctive_topics(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each date's top k topics by count, weighted by the date's share of the topic total."""
    total = F.sum("count").over(Window.partitionBy("topic"))
    score = col("count").cast("double") * col("count") / col("total")
    scored = counts.withColumn("total", total).withColumn("score", score)
    ranked = get_top_k_per_group(
        scored, ["date"], [desc("score"), desc("count"), "topic"], k
    )
    return ranked.select("date", "rank", "topic", "count", "total", "score")


def compute_topic_lifetimes(counts: DataFrame) -> DataFrame:
    """Return each topic's first, last and peak dates, total count and longest gap in days."""
    previous_date = lag("date").over(Window.partitionBy("topic").orderBy("date"))
    return (
        counts.withColumn("gap", coalesce(datediff("date", previous_date) - 1, lit(0)))
        .withColumn("peak_count", F.max("count").over(Window.partitionBy("topic")))
        .groupBy("topic")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("active_days"),
            F.sum("count").alias("total"),
            F.min(when(col("count") == col("peak_count"), col("date"))).alias(
                "peak_date"
            ),
            F.max("count").alias("peak_count"),
            F.max("gap").alias("longest_gap"),
        )
    )


def zero_fill_series(
    counts: DataFrame, topics: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return ``topic, date, count`` for every given topic and date, filling missing counts with 0."""
    topics = materialize_for_join(topics.select("topic").distinct())
    date_array = dates.agg(collect_set("date")).scalar()
    grid = spread(topics, "topic").withColumn("days", date_array)
    return (
        grid.select("topic", explode("days").alias("date"))
        .join(counts.join(topics, "topic", "left_semi"), ["topic", "date"], "left")
        .fillna({"count": 0})
    )


def build_top_topic_series(
    counts: DataFrame, totals: DataFrame, k: int = DEFAULT_TOP_K, window_days: int = 7
) -> DataFrame:
    """Build a zero-filled daily time series for every topic that ever ranked in the top k.

    ``counts`` should be materialized.
    """
    trailing_window = (
        Window.partitionBy("topic").orderBy("date").rowsBetween(1 - window_days, 0)
    )
    return (
        zero_fill_series(counts, top_topics(counts, k), build_date_spine(totals))
        .withColumn("week_mean", avg("count").over(trailing_window))
        .join(totals, "date", "left")
        .withColumn("share", col("count") / col("records"))
        .select("topic", "date", "count", "share", "week_mean")
    )


def summarize_daily_attention(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Summarize article volume, new topics and topic concentration for each date.

    ``effective_topics`` is the inverse Simpson index: the number of equally frequent topics that
    would give the same concentration. ``counts`` should be materialized.
    """
    daily_stats = counts.groupBy("date").agg(
        F.count("*").alias("topics"),
        count_if(col("count") == 1).alias("single_topics"),
        F.sum("count").cast("double").alias("mass"),
        F.sum(F.pow("count", 2)).alias("squares"),
    )
    new_topic_counts = (
        counts.groupBy("topic")
        .agg(F.min("date").alias("date"))
        .groupBy("date")
        .agg(F.count("*").alias("new_topics"))
    )
    top_topic_totals = (
        top_topics(counts).groupBy("date").agg(F.sum("count").alias("listed"))
    )
    return (
        daily_stats.join(totals, "date")
        .join(top_topic_totals, "date")
        .join(new_topic_counts, "date", "left")
        .select(
            "date",
            "records",
            "topics",
            coalesce("new_topics", lit(0)).alias("new_topics"),
            "single_topics",
            (col("listed") / col("mass")).alias("top_ten_share"),
            (F.pow("mass", 2) / col("squares")).alias("effective_topics"),
        )
    )
