"""Label each duplicate group with its smallest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from newstide.operators.lookups import LookupTable


def label_duplicate_groups(
    df: DataFrame, id_column: str, nodes: DataFrame, components: LookupTable
) -> DataFrame:
    """Replace each row's ``digest`` with its ``component_id`` and a ``kept`` flag.

    ``nodes`` has one ``digest, node, least_id, copies`` row per set of exact duplicates, and
    ``components`` maps connected nodes to a ``component``. The lookup table contains only
    duplicates; every other row forms a singleton group.
    """
    nodes = components.join(
        nodes.select("digest", "node", "least_id", "copies"), "node", "left"
    )
    nodes = nodes.where("component IS NOT NULL OR copies > 1")
    labels = nodes.where("component IS NOT NULL").groupBy("component")
    labels = LookupTable.of(labels.agg(F.min("least_id").alias("name")))
    digest_labels = labels.join(nodes, "component", "left").selectExpr(
        "digest", "coalesce(name, least_id) AS component_id"
    )
    labelled = LookupTable.of(digest_labels).join(df, "digest", "left").drop("digest")
    labelled = labelled.withColumn("component_id", coalesce("component_id", id_column))
    return labelled.withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
