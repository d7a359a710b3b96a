"""Top topics over multi-day periods, rolled up from a stored table of daily counts.

Each count is replicated for every period that contains it. A topic has only one row per date, so
the counts are repartitioned by topic first and the replicated rows are summed without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    inline,
    lit,
    struct,
    trunc,
)

from newstide.operators.counting import add_counts
from newstide.operators.ranking import top_topics
from newstide.schema import DEFAULT_TOP_K

PERIOD_COLUMNS = ("grain", "period_start")
GRAINS = ("day", "week", "month", "quarter", "year", "all")


def get_min_date(df: DataFrame) -> Column:
    """Return the earliest ``date`` as a scalar subquery."""
    return df.agg(F.min("date")).scalar()


def with_periods(df: DataFrame, grains: Sequence[str], first_day: Column) -> DataFrame:
    """Explode each row into one row per ``grain``, with the ``period_start`` for its date.

    Weeks start on Monday. The ``all`` grain has a single period that starts on ``first_day``.
    """
    if unknown_grains := set(grains) - set(GRAINS):
        raise ValueError(
            f"unknown grains {sorted(unknown_grains)}; choose from {GRAINS}"
        )
    start_overrides = {"day": col("date"), "all": col("first_day")}
    periods = [
        struct(
            lit(grain).alias("grain"),
            start_overrides.get(grain, trunc("date", grain)).alias("period_start"),
        )
        for grain in grains
    ]
    with_first_day = df.withColumn("first_day", first_day)
    return with_first_day.select(inline(array(*periods)), *df.columns)


def get_top_topics_by_period(
    counts: DataFrame,
    grains: Sequence[str] = ("week", "month", "year", "all"),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top k topics for every period of each grain."""
    exploded_counts = with_periods(
        counts.repartition("topic"), grains, get_min_date(counts)
    )
    return top_topics(add_counts(exploded_counts, PERIOD_COLUMNS), k, PERIOD_COLUMNS)


def get_rolling_top_topics(
    counts: DataFrame, days: int = 7, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top k topics in the rolling window for each ``end_date`` up to the latest date."""
    exploded_counts = (
        counts.repartition("topic")
        .withColumn(
            "end_date", explode(array(*[date_add("date", n) for n in range(days)]))
        )
        .where(col("end_date") <= counts.agg(F.max("date")).scalar())
    )
    return top_topics(add_counts(exploded_counts, ["end_date"]), k, ["end_date"])
