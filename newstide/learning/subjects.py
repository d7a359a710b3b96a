"""Learn broad subjects from the co-occurrence of topic names in articles.

An article mentions only a handful of topics, too few to infer a mixture of subjects, so the model
assigns one subject per article (a mixture of unigrams; Nigam et al., 2000). It is fitted by
tempered expectation maximization: each iteration soft-assigns articles to subjects based on their
names, then recomputes each subject's name counts. The counts are stored in a table sharded by name,
so the vocabulary size is unbounded.
"""

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from newstide.learning.incidence import Incidence, values_in
from newstide.learning.packed import unit_rows
from newstide.learning.vectors import vector_sum
from newstide.operators.lists import set_members, topic_sets
from newstide.operators.ranking import get_top_k_per_group
from newstide.storage.workspace import (
    latest_table,
    materialize,
    scratch_folder,
    short_lived_shuffles,
)

log = logging.getLogger(__name__)

# A name carries little weight until it appears in roughly this many articles.
_SMOOTHING = 15.0

# Each article's score vector is scaled to this norm. A small norm keeps early assignments soft,
# so the model does not get stuck near its random initialization.
_EVIDENCE = 1.5


def _compute_name_weights(sizes: np.ndarray, counts: pa.Table) -> np.ndarray:
    """Return each name's weight per subject, normalized for subject size."""
    return np.log1p(values_in(counts) * (sizes.sum() / sizes / _SMOOTHING))


def _compute_soft_assignments(
    scores: np.ndarray, _: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    """Distribute each topic set's article count across subjects using a tempered softmax."""
    scores -= scores.mean(axis=1, keepdims=True)
    assignments = unit_rows(scores)
    assignments *= _EVIDENCE
    np.exp(assignments, out=assignments)
    assignments *= (copies / assignments.sum(axis=1))[:, None]
    return assignments


def _compute_hard_assignments(scores: np.ndarray, *_: np.ndarray) -> np.ndarray:
    return scores.argmax(axis=1)


def _compute_convergence_stats(counts: np.ndarray) -> np.ndarray:
    """Return the subject sizes, followed by the concentration of name counts across subjects."""
    squared_norms = np.einsum("ij,ij->i", counts, counts)
    return np.append(counts.sum(axis=0), np.sum(squared_norms / counts.sum(axis=1)))


def assign_subjects(
    dated_df: DataFrame, subjects: int = 12, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Assign each day's distinct topic sets to their most likely subject.

    Returns ``date, topics, copies, subject``. Training stops once the concentration of names,
    measured against a uniform distribution over subjects, fails to improve on its best value by
    the relative ``tolerance`` for two consecutive iterations.
    """
    initial_counts = [
        F.abs(xxhash64("topic", lit(seed), lit(i)) / 2.0**63) for i in range(subjects)
    ]
    totals = vector_sum("summary[{i}]", subjects + 1).alias("totals")
    spark = dated_df.sparkSession
    with short_lived_shuffles(spark), scratch_folder(
        spark
    ) as scratch_dir, latest_table(spark) as checkpoint:
        topic_sets_df = materialize(topic_sets(dated_df, ["date"]), scratch_dir)
        incidence = Incidence.of(topic_sets_df, subjects, scratch_dir)
        counts_df, sizes = checkpoint(
            incidence.values_of(array(*initial_counts))
        ), np.ones(subjects)
        best_score, num_stalls, has_articles = 0.0, 0, not topic_sets_df.isEmpty()
        while has_articles and num_stalls < 2:
            updated_counts_df = incidence.topic_sums(
                counts_df,
                partial(_compute_name_weights, sizes),
                _compute_soft_assignments,
                _compute_convergence_stats,
            )
            observation = Observation()
            counts_df = checkpoint(updated_counts_df.observe(observation, totals))
            sizes, concentration = (
                np.array(observation.get["totals"][:-1]),
                observation.get["totals"][-1],
            )
            score = subjects * concentration / sizes.sum() - 1
            log.info("subjects have a concentration of %.4f", score)
            best_score, num_stalls = max(best_score, score), (
                0 if score > best_score * (1 + tolerance) else num_stalls + 1
            )
        labels_df = incidence.set_labels(
            counts_df, partial(_compute_name_weights, sizes), _compute_hard_assignments
        )
        assignments_df = topic_sets_df.join(labels_df.hint("merge"), "list")
        return materialize(
            assignments_df.selectExpr("date", "topics", "copies", "label AS subject")
        )


def label_subjects(assignments_df: DataFrame, num_names: int = 3) -> DataFrame:
    """Label each subject with the names that are both frequent in it and specific to it."""
    counts_df = (
        set_members(assignments_df)
        .groupBy("subject", "topic")
        .agg(F.sum("copies").alias("count"))
    )
    scored_df = counts_df.withColumn(
        "score", F.pow("count", 2) / F.sum("count").over(Window.partitionBy("topic"))
    )
    top_names = sort_array(collect_list(struct("rank", "topic")))["topic"]
    return (
        get_top_k_per_group(scored_df, ["subject"], [desc("score"), "topic"], num_names)
        .groupBy("subject")
        .agg(array_join(top_names, "; ").alias("label"))
    )


def rank_daily_subjects(assignments_df: DataFrame) -> DataFrame:
    """Rank each date's subjects by article count, including their share and label."""
    date_window = Window.partitionBy("date")
    return (
        assignments_df.groupBy("date", "subject")
        .agg(F.sum("copies").alias("count"))
        .join(label_subjects(assignments_df), "subject")
        .select(
            "date",
            row_number()
            .over(date_window.orderBy(desc("count"), "subject"))
            .alias("rank"),
            "subject",
            "label",
            "count",
            (col("count") / F.sum("count").over(date_window)).alias("share"),
        )
    )
