"""Tests for the ML models, evaluated on held-out days and synthetic data with known clusters."""

import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, split_part, xxhash64

from newstide.functions.names import distinct_topics
from newstide.learning import subjects
from newstide.learning.shapes import cluster_topic_profiles
from newstide.operators.ranking import top_topics
from newstide.operators.records import with_date
from newstide.plans.inputs import dated_records
from newstide.plans.sql import RECORD_CTES_SQL
from tests.support import (
    names,
    record,
    make_records_df,
    collect_sorted_rows,
    run_sql,
    write_archive,
)

ONE_DAY = timedelta(1)


def query_exact_rows(archive, select_sql):
    return run_sql(f"{RECORD_CTES_SQL} {select_sql}", archive)[1]


def get_shuffle_write_metrics(spark):
    """Return the shuffle records and bytes written by each recent stage, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    no_filter = gateway.jvm.java.util.ArrayList()
    quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages = context.statusStore().stageList(
        no_filter, False, False, quantiles, no_filter
    )
    recent_stages = (stages.apply(index) for index in range(min(stages.size(), 400)))
    return {
        stage.stageId(): (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
        for stage in recent_stages
    }


@pytest.fixture(scope="module")
def beats(spark, tmp_path_factory):
    """Write articles that each sample topics from one of three subjects; day n favors subject n."""
    rng, rows = random.Random(0), []
    for index in range(900):
        day = index % 3
        subject = day if rng.random() < 0.8 else rng.randrange(3)
        topics = [f"{subject}-{topic_id}" for topic_id in rng.sample(range(12), 5)]
        rows.append(record(f"2020010{day + 1}000000", names(*topics, "Everywhere")))
    rows += [
        record("20200101000000", None),
        record("20200101000000", ";"),
        record(None, "Alone"),
    ]
    return write_archive(tmp_path_factory.mktemp("beats"), news_records=rows)


@pytest.mark.parametrize("shapes", [1, 3, 8])
def test_few_distinct_profiles_each_get_their_own_cluster(spark, shapes):
    rows = [
        record(
            f"2020{month:02}01000000",
            names(*(f"{month}-{n}" for n in range(num_topics))),
        )
        for month, num_topics in enumerate([200, 1, 1, 2, 1, 1, 1, 1][:shapes], 1)
    ]
    assignments = collect_sorted_rows(
        cluster_topic_profiles(with_date(make_records_df(spark, rows * 5)))
    )
    month_clusters = {(topic[0], cluster) for topic, _, cluster in assignments}
    assert sorted(cluster for _, cluster in month_clusters) == list(range(shapes))


def test_subject_assignments_match_with_and_without_broadcast(
    spark, spread_spark, beats
):
    with_broadcast, without_broadcast = (
        collect_sorted_rows(
            subjects.assign_subjects(dated_records(session, beats), tolerance=100)
        )
        for session in (spark, spread_spark)
    )
    assert with_broadcast == without_broadcast


def test_recovers_synthetic_subjects_with_large_vocabulary(spark):
    subject_topic_expr = "concat(id % 3, '-', pmod(xxhash64(id, n), 40))"
    topics_expr = f"transform(sequence(1, 12), n -> if(n <= 4, {subject_topic_expr}, concat('Once ', id, ' ', n)))"
    records_df = spark.range(9000).selectExpr(
        "date_add(DATE '2020-01-01', int(id % 3)) AS date",
        f"array_join({topics_expr}, ';') AS all_names",
    )
    assignments_df = subjects.assign_subjects(records_df, subjects=6, tolerance=0.05)
    assert assignments_df.select(explode("topics")).distinct().count() > 72_000
    contingency = (
        assignments_df.crosstab("date", "subject").toPandas().iloc[:, 1:].to_numpy()
    )
    assert contingency.max(axis=0).sum() >= 0.99 * 9000


def test_subjects_recover_article_sections(spark, archive):
    records_df = dated_records(spark, archive)
    sections_df = records_df.select(
        distinct_topics(col("all_names")).alias("topics"),
        split_part("document_identifier", lit("/"), lit(4)).alias("section"),
    )
    assignments_df = (
        subjects.assign_subjects(records_df).select("topics", "subject").distinct()
    )
    labeled_df = sections_df.join(assignments_df, "topics")
    contingency = (
        labeled_df.crosstab("section", "subject").toPandas().iloc[:, 1:].to_numpy()
    )
    purity = contingency.max(axis=0).sum()
    majority_baseline = contingency.sum(axis=1).max()
    assert purity > 3 * majority_baseline


def test_subjects_match_dense_numpy_reference(spread_spark, beats):
    assignments_df = subjects.assign_subjects(
        dated_records(spread_spark, beats), 4, tolerance=100
    )
    rows = collect_sorted_rows(assignments_df)
    init_cols = [F.abs(xxhash64("topic", lit(0), lit(i)) / 2.0**63) for i in range(4)]
    topics_df = assignments_df.select(explode("topics").alias("topic")).distinct()
    init_rows = collect_sorted_rows(topics_df.select("topic", *init_cols))
    doc_term_matrix = np.array(
        [[topic in row[1] for topic, *_ in init_rows] for row in rows], float
    )
    counts = np.array([row[1:] for row in init_rows])
    subject_totals = np.ones(4)
    for _ in range(4):
        scores = doc_term_matrix @ np.log1p(
            counts * subject_totals.sum() / subject_totals / 15
        )
        scores -= scores.mean(axis=1, keepdims=True)
        exp_scores = np.exp(
            1.5 * scores / np.linalg.norm(scores, axis=1, keepdims=True)
        )
        counts = (
            doc_term_matrix.T
            * [row[2] for row in rows]
            @ (exp_scores / exp_scores.sum(axis=1, keepdims=True))
        )
        subject_totals = counts.sum(axis=0)
    assert [row[3] for row in rows] == scores.argmax(axis=1).tolist()


def test_subject_training_iteration_does_not_shuffle_per_article_rows(
    spark, beats, monkeypatch
):
    snapshots = []
    monkeypatch.setattr(
        subjects.log,
        "info",
        lambda *_: snapshots.append(get_shuffle_write_metrics(spark)),
    )
    subjects.assign_subjects(dated_records(spark, beats), tolerance=100)
    last_iteration_counts = [
        num_rows
        for stage_id, (num_rows, _) in snapshots[-1].items()
        if stage_id > max(snapshots[-2])
    ]
    assert 0 < sum(last_iteration_counts) < 90
