"""Forecast the next day's article count for topics that have appeared in the top rankings.

A topic's count is modeled as the daily article volume times the topic's share of that volume.
Volume has weekly seasonality, so it is estimated as the median of recent values for the same
weekday, which is robust to outages and spikes. The share is a learned linear combination of the
topic's shares over several lookback windows.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    sequence,
    try_divide,
    unix_date,
    when,
)

from newstide.operators.ranking import top_topics
from newstide.operators.timeline import build_date_range
from newstide.operators.trends import zero_fill_series
from newstide.storage.workspace import materialize

# Window lengths in days, longest first, used to compute a topic's recent share.
LOOKBACK_WINDOWS = (28, 7, 3, 1)
VOLUME_LOOKBACK_DAYS = 56

_FEATURES = [f"expected_{window_days}" for window_days in LOOKBACK_WINDOWS]


def _estimate_daily_volumes(totals_df: DataFrame) -> DataFrame:
    """Return ``date, volume``: the expected article count per date, using earlier dates only."""
    lagged_df = totals_df.withColumn(
        "age", explode(sequence(lit(1), lit(VOLUME_LOOKBACK_DAYS)))
    )
    weekday_median = median(when(col("age") % 7 == 0, col("records")))
    return lagged_df.groupBy(date_add("date", "age").alias("date")).agg(
        coalesce(weekday_median, median("records")).alias("volume")
    )


def _add_forecast_features(series_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the expected count per lookback window. Empty windows fall back to the next longer."""
    topic_window = Window.partitionBy("topic").orderBy(unix_date("date"))
    features, share = {}, lit(0.0)
    for name, window_days in zip(_FEATURES, LOOKBACK_WINDOWS, strict=True):
        lookback = topic_window.rangeBetween(-window_days, -1)
        window_share = try_divide(
            F.sum("count").over(lookback), F.sum("records").over(lookback)
        )
        share = coalesce(window_share, share)
        features[name] = share * coalesce("volume", lit(0.0))
    previous_count = coalesce(
        F.sum("count").over(topic_window.rangeBetween(-1, -1)), lit(0)
    )
    return (
        series_df.join(totals_df, "date", "left")
        .join(_estimate_daily_volumes(totals_df), "date", "left")
        .withColumns({**features, "previous": previous_count})
    )


def _fit_ensemble(history_df: DataFrame) -> Column:
    """Fit a linear model as a column expression, or use the feature mean if history is lacking."""
    mean = sum(col(name) for name in _FEATURES) / len(_FEATURES)
    volume_ratio = col("records") / col("volume")
    # Normalize counts to the expected volume, and down-weight large counts, which are noisier.
    train_df = history_df.where(col("records").isNotNull() & (mean > 0)).withColumns(
        {
            "label": col("count") / volume_ratio,
            "weight": least(volume_ratio, lit(1.0)) / (mean + 1),
        }
    )
    if train_df.agg(count_distinct("label")).first()[0] < 2:
        return mean
    regression = LinearRegression(
        weightCol="weight",
        fitIntercept=False,
        regParam=1e-3,
        standardization=False,
        solver="normal",
    )
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    weights = regression.fit(assembled_df).coefficients
    return sum(
        float(weight) * col(name)
        for weight, name in zip(weights, _FEATURES, strict=True)
    )


def forecast_counts(
    counts_df: DataFrame, totals_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one-day-ahead forecasts for a date range, with the actual and previous day's counts.

    Topic selection and training use the stored ``counts_df`` rows before ``start_date``. Each
    forecast uses only data from earlier dates.
    """
    is_history = col("date") < start_date
    dates_df = totals_df.select("date").union(
        build_date_range(counts_df.sparkSession, start_date, end_date)
    )
    top_topics_df = top_topics(counts_df.where(is_history))
    series_df = zero_fill_series(
        counts_df, top_topics_df, dates_df.where(col("date") <= end_date)
    )
    features_df = materialize(_add_forecast_features(series_df, totals_df))
    mean = greatest(_fit_ensemble(features_df.where(is_history)), lit(0.0))
    # The median minimizes absolute error, and the Poisson median is about floor(mean + 1/3).
    forecast = floor(mean + 1 / 3).cast("double")
    return features_df.where(~is_history).select(
        "topic",
        "date",
        col("count").alias("actual"),
        "previous",
        forecast.alias("forecast"),
    )
