"""Cluster topics by how their mentions are distributed across weeks."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    trunc,
)
from pyspark.sql.types import StructType

from newstide.operators.counting import count_records_by_topic
from newstide.operators.lookups import LookupTable
from newstide.storage.workspace import materialize

_MAX_FIT_ATTEMPTS = 5


def build_weekly_profiles(dated_df: DataFrame, min_total: int) -> DataFrame:
    """Return ``topic, total, features``, with each topic's weekly shares as a sparse vector."""
    weekly_counts_df = materialize(
        count_records_by_topic(
            dated_df.withColumn("week", trunc("date", "week")), ["week"]
        )
    )
    calendar_df = weekly_counts_df.agg(sort_array(collect_set("week")).alias("weeks"))
    week_index_df = calendar_df.select(
        posexplode("weeks").alias("index", "week"), F.size("weeks").alias("size")
    )
    # Spark has no SQL function to build a sparse vector, but it can parse one from JSON.
    sparse_struct = struct(
        lit(0).alias("type"),
        "size",
        col("entries.index").alias("indices"),
        transform("entries.count", lambda count: count / col("total")).alias("values"),
    )
    vector = from_json(
        to_json(struct(sparse_struct.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    return (
        LookupTable.of(week_index_df)
        .join(weekly_counts_df, "week")
        .groupBy("topic", "size")
        .agg(
            F.sum("count").alias("total"),
            sort_array(collect_list(struct("index", "count"))).alias("entries"),
        )
        .where(col("total") >= min_total)
        .select("topic", "total", vector["features"].alias("features"))
    )


def _fit_kmeans(profiles_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a different initialization if any cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=100,
            tol=5e-4,
        )
        model = kmeans.fit(profiles_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in {_MAX_FIT_ATTEMPTS} starts; try another seed"
    )


def cluster_topic_profiles(
    dated_df: DataFrame, num_clusters: int = 8, min_total: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``topic, total, cluster`` for topics mentioned at least ``min_total`` times.

    Topics with steady coverage share a flat profile; short-lived stories cluster by the week in
    which they broke.
    """
    profiles_df = materialize(build_weekly_profiles(dated_df, min_total))
    effective_k = profiles_df.select("features").distinct().limit(num_clusters).count()
    if effective_k < 2:
        return profiles_df.select("topic", "total", lit(0).alias("cluster"))
    predictions_df = _fit_kmeans(profiles_df, effective_k, seed).transform(profiles_df)
    return predictions_df.select("topic", "total", col("prediction").alias("cluster"))
