import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, expr, lit

from newstide.llm.queries import read_corpus_table, shuffled_shards
from newstide.llm.sharding import (
    fisher_yates_permutation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    get_executed_plan,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


def test_permutation_matches_reference_fisher_yates(spark):
    sizes_df = (
        spark.range(1, 60).union(spark.range(5000, 5001)).selectExpr("int(id) AS size")
    )
    swap_indices_expr = expr(
        "transform(sequence(0L, size - 1), i -> pmod(xxhash64(size, i), i + 1))"
    )
    for swap_indices, positions in sizes_df.select(
        swap_indices_expr, fisher_yates_permutation(*[col("size")] * 2)
    ).collect():
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert positions == np.argsort(items).tolist()


def test_permutations_are_uniformly_distributed(spark):
    permutations = (
        spark.range(12_000)
        .select(fisher_yates_permutation(lit(4), col("id")))
        .collect()
    )
    counts = Counter(tuple(permutation) for (permutation,) in permutations)
    # 49.7 is the 99.9th percentile of chi-square with 23 degrees of freedom.
    assert (
        len(counts) == 24
        and sum((count - 500) ** 2 / 500 for count in counts.values()) < 49.7
    )


def test_shuffle_order_depends_only_on_contents_and_seed(spark, spread_spark):
    def shuffle_range(session, num_partitions, seed):
        df = session.range(0, 3000, 1, num_partitions)
        return shuffle_into_shards(df, 7, seed, bucket_bytes=10_000)

    baseline_df = shuffle_range(spark, 1, seed=1)
    assert not re.search("Python|Arrow|Pandas|RDD", get_executed_plan(baseline_df))
    rows = baseline_df.collect()
    assert_balanced_and_contiguous(rows, 7)
    assert sorted(row.id for row in rows) == list(range(3000))
    assert np.abs(np.corrcoef(np.array(rows).T)[0, 1:]).max() < 0.06
    assert to_sorted_tuples(shuffle_range(spread_spark, 5, seed=1)) == to_sorted_tuples(
        rows
    )
    assert len(set(shuffle_range(spark, 1, seed=2).collect()) & set(rows)) < 10


def test_distributes_duplicates_evenly_and_preserves_edge_case_rows(spread_spark):
    rows = [(1, "same")] * 9000 + [(doc_id, "") for doc_id in range(9000)]
    rows += [
        (None, None),
        (None, None),
        (None, "5"),
        (5, None),
        (6, "long " * 1_000_000),
    ]
    documents_df = with_conflicting_columns(
        table(spread_spark, rows), "key", "record", "bucket", "slot", "a.b"
    )
    documents_df = documents_df.withColumn("tags", create_map(lit("k"), "doc_id"))
    shuffled_rows = shuffle_into_shards(documents_df, 4, bucket_bytes=100_000).collect()
    assert_balanced_and_contiguous(shuffled_rows, 4)
    assert to_sorted_tuples(row[:2] for row in shuffled_rows) == to_sorted_tuples(rows)
    duplicates_per_shard = Counter(
        row.shard for row in shuffled_rows if row.text == "same"
    )
    assert all(2100 < duplicates_per_shard[shard] < 2400 for shard in range(4))


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    assert_balanced_and_contiguous(
        write_shards(spark.range(500), str(tmp_path / "out"), 3).collect(), 3
    )
    for file in (tmp_path / "out").glob("shard=*/*.parquet"):
        assert set(np.diff(pq.read_table(file)["slot"].to_numpy())) <= {1}


def test_handles_small_and_empty_inputs_and_rejects_zero_shards(spark, tmp_path):
    assert_balanced_and_contiguous(
        shuffle_into_shards(spark.range(3), 16).collect(), 16
    )
    assert write_shards(table(spark, []), str(tmp_path / "out"), 16).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        shuffle_into_shards(spark.range(3), 0)


def test_query_returns_every_document(spark, archive):
    documents = read_corpus_table(spark, archive, "documents").collect()
    contents = {row.doc_id: row.text.encode() for row in documents}
    rows = shuffled_shards(spark, archive).collect()
    assert_balanced_and_contiguous(rows, 16)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in contents.items()
    ]
    assert to_sorted_tuples(row[:4] for row in rows) == to_sorted_tuples(expected)
