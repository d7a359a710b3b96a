"""Predict which of a day's top topics will remain in the next day's ranking."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    exp,
    explode,
    lead,
    lit,
    log,
    sequence,
    unix_date,
)

from newstide.storage.workspace import materialize

LOOKBACK_DAYS = 28

_FEATURES = ["log_rank", "log_lead", "habit"]


def _build_examples(rankings_df: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``stayed`` label for rows with a next-day ranking.

    ``log_lead`` is the log ratio of the count to the lowest count in that day's ranking. ``habit``
    is the smoothed fraction of recent rankings that included the topic.
    """
    dates_df = rankings_df.select("date").distinct()
    window_end_date = explode(sequence("date", date_add("date", LOOKBACK_DAYS - 1)))
    window_ends_df = dates_df.select(window_end_date.alias("date"))
    ranking_counts_df = window_ends_df.groupBy("date").agg(count("*").alias("lists"))
    topic_window = Window.partitionBy("topic").orderBy(unix_date("date"))
    appearances = count("*").over(topic_window.rangeBetween(1 - LOOKBACK_DAYS, 0))
    features_df = rankings_df.join(ranking_counts_df, "date").select(
        "date",
        "topic",
        "rank",
        lead("date").over(topic_window).eqNullSafe(date_add("date", 1)).alias("stayed"),
        log("rank").alias("log_rank"),
        log(col("count") / F.min("count").over(Window.partitionBy("date"))).alias(
            "log_lead"
        ),
        (appearances / (col("lists") + 1)).alias("habit"),
    )
    return features_df.join(
        dates_df.select(date_sub("date", 1).alias("date")), "date", "left_semi"
    )


def _fit_logistic_model(history_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the smoothed base rate unless both classes are present.
    """
    num_examples, num_positives = history_df.agg(count("*"), count_if("stayed")).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    train_df = history_df.withColumn("label", col("stayed").cast("double"))
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=0.02, tol=1e-5).fit(assembled_df)
    terms = zip(model.coefficients, _FEATURES, strict=True)
    margin = model.intercept + sum(float(weight) * col(name) for weight, name in terms)
    return 1 / (1 + exp(-margin))


def predict_retention(rankings_df: DataFrame, start_date: date) -> DataFrame:
    """Predict the ``probability`` of ``stayed`` for stored ranking rows from ``start_date`` on.

    The day before ``start_date`` is excluded from training to avoid leakage, since its label
    depends on data in the prediction range.
    """
    examples_df = materialize(_build_examples(rankings_df))
    probability = _fit_logistic_model(
        examples_df.where(date_add("date", 1) < start_date)
    )
    return examples_df.where(col("date") >= start_date).select(
        "date", "topic", "rank", "stayed", probability.alias("probability")
    )
