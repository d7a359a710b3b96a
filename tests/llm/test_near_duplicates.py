import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newstide.llm import near_duplicates
from newstide.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from newstide.llm.queries import read_corpus_table, text_duplicates
from newstide.llm.shingles import TensoredBanding
from tests.llm.support import (
    generate_text,
    find_connected_components,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_duplicates(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    roots = find_connected_components(list(sets), edges)
    return to_sorted_tuples(
        (doc_id, len(sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in sets
    )


def make_near_duplicate_corpus():
    """Build a corpus of duplicates and partially overlapping texts.

    It includes edited copies above and below the similarity threshold, a transitive chain of
    near-duplicates, and texts that share a passage.
    """
    rng = random.Random(1)
    original = words(rng, 120)
    chain = words(rng, 400)
    passage = generate_text(rng, 60)
    texts = [" ".join(original)] * 30
    for _ in range(120):
        edited = list(original)
        for position in rng.sample(range(0, 120, 10), rng.randint(2, 5)):
            edited[position] = "edit"
        texts.append(" ".join(edited))
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    texts += [f"{passage} {generate_text(rng, rng.randint(6, 30))}" for _ in range(120)]
    return list(enumerate(rng.sample(texts, len(texts))))


def test_oversized_buckets_match_brute_force(spread_spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SETS_PER_TILE", 16)
    rows = make_near_duplicate_corpus()
    assert to_sorted_tuples(
        find_near_duplicate_groups(table(spread_spark, rows))
    ) == brute_force_duplicates(rows)


def test_links_members_that_do_not_match_bucket_leader(spark, monkeypatch):
    """Force all texts into one bucket so that nearly every edge must come from the exact search."""

    def assign_single_bucket(df):
        return df.drop("halves").selectExpr("*", "0L AS bucket", "1 AS at_most")

    monkeypatch.setattr(near_duplicates, "_table_keys", assign_single_bucket)
    monkeypatch.setattr(near_duplicates, "SETS_PER_TILE", 16)
    rows = make_near_duplicate_corpus()
    assert to_sorted_tuples(
        find_near_duplicate_groups(table(spark, rows))
    ) == brute_force_duplicates(rows)


def test_handles_threshold_boundary_short_texts_and_edge_case_rows(spark):
    rng = random.Random(2)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    long_doc = words(rng, 100_000)
    texts = [None, "", " \t\n", None]
    texts += ["One two", "one\x0bTWO ", "two one", "É a", "é a", "one\xa0two"]
    texts += map(
        " ".join,
        [
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
            long_doc,
            long_doc[9000:],
            long_doc[:50_000],
        ],
    )
    rows = list(enumerate(texts))
    edge_cases = [
        (4, "One two"),
        (None, "one two"),
        (None, "no id at all"),
        (None, "no id at all"),
    ]
    documents_df = with_conflicting_columns(
        table(spark, rows + edge_cases), "row", "kept", "digest", "record", "node"
    )
    expected_edge_cases = [
        (4, 1, 4, True),
        (None, 1, 4, False),
        (None, 1, None, True),
        (None, 1, None, True),
    ]
    expected = brute_force_duplicates(rows)
    assert {row[0] for row in expected if not row[3]} == {5, 11, 15}
    assert to_sorted_tuples(
        find_near_duplicate_groups(documents_df)
    ) == to_sorted_tuples(expected + expected_edge_cases)

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected_rows = [row for row in rows if row[0] not in (5, 11, 15)] + edge_cases[-1:]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_half_band_collision_rate_matches_theory():
    rng, banding = random.Random(3), TensoredBanding()
    documents = [words(rng, 104) for _ in range(1000)]
    texts = [" ".join(document[:size]) for document in documents for size in (104, 79)]
    half_bands = np.array(banding.sketches(pa.array(texts)).field("halves").to_pylist())
    collisions = (half_bands[::2] == half_bands[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(24 * 0.75**3, rel=0.03)
    assert collisions.var() == pytest.approx(24 * 0.75**3 * (1 - 0.75**3), rel=0.15)
    assert banding.chance_of_missing(0.75) < 5e-5


def test_query_matches_brute_force(spark, archive):
    rows = (
        read_corpus_table(spark, archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(text_duplicates(spark, archive)) == brute_force_duplicates(
        rows
    )
