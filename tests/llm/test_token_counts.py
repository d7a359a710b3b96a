import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newstide.llm import transducer
from newstide.llm.queries import read_corpus_table, token_counts
from newstide.llm.token_counts import (
    TokenCounter,
    count_tokens,
    prefix_scan_transitions,
)
from tests.llm.support import (
    EDGE_CASE_FRAGMENTS,
    get_executed_plan,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def counter(definition):
    """Return a counter with tiny chunks, so most words are split and many entry states are mispredicted."""
    return TokenCounter(definition, chunk_bytes=5, look_back=1)


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(st.text(max_size=30), max_size=5))
def test_unicode_counts_match_reference_tokenizer(counter, library_ids, texts):
    counts = counter(pa.array(texts, pa.string())).to_pylist()
    assert counts == [len(library_ids(text)) for text in texts]


def test_counts_contractions_whitespace_and_special_strings(counter, library_ids):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(10)))
        for _ in range(3000)
    ]
    assert counter(pa.array(texts)).to_pylist() == [
        len(library_ids(text)) for text in texts
    ]


def test_counts_words_spanning_many_chunks(definition, library_ids):
    letters = "".join(random.Random(2).choices("etaoinshr", k=50_000))
    texts = [
        "x" + "a" * 100_001,
        "-" * 30_003,
        "ab" * 9000,
        " " * 999 + "x",
        "0" * 7777,
        letters,
    ]
    texts.append("".join("-=*."[n % 4] * (n * 37 % 900) for n in range(300)))
    counts = TokenCounter(definition)(pa.array(texts)).to_pylist()
    assert counts == [len(library_ids(text)) for text in texts]


def test_state_eviction_does_not_change_counts(counter, library_ids, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_STATES", 3)
    for text in ("unbelievably", "transducers", "unbelievably"):
        assert counter(pa.array([text])).to_pylist() == [len(library_ids(text))]


def test_prefix_scan_matches_sequential_transitions():
    rng = np.random.default_rng(0)
    targets = rng.integers(0, 4, (37, 4))
    emitted = rng.integers(-2, 9, (37, 4))
    for start_state in range(4):
        state, counts = start_state, []
        for target, count in zip(targets, emitted):
            counts.append(count[state])
            state = target[state]
        end_states, totals = prefix_scan_transitions(targets, emitted)
        assert end_states[-1, start_state] == state
        assert totals[:, start_state].tolist() == np.cumsum(counts).tolist()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(transducer.read_tokenizer("word_bpe_49k.json"))


def test_handles_edge_case_rows_without_shuffle(spark, definition):
    rows = [(1, None), (2, ""), (None, "é<|endoftext|>"), (3, "a b"), (3, "a b")]
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows), "n_bytes", "n_tokens"), definition
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    expected = [(1, 0, 0), (2, 0, 0), (3, 3, 2), (3, 3, 2), (None, 15, 2)]
    assert (
        to_sorted_tuples(counts_df.select("doc_id", "n_bytes", "n_tokens")) == expected
    )
    assert count_tokens(table(spark, []), definition).count() == 0


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, definition, library_ids
):
    # Synthetic text, deliberately corrupted for this test.
    corrupt_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert count_tokens(corrupt_df, definition).first().n_tokens == len(
        library_ids("a\ufffdb")
    )


def test_query_matches_reference_tokenizer(spark, archive, library_ids):
    documents = read_corpus_table(spark, archive, "documents").collect()
    counts = [
        (row.doc_id, len(row.text.encode()), len(library_ids(row.text)))
        for row in documents
    ]
    assert to_sorted_tuples(token_counts(spark, archive)) == to_sorted_tuples(
        (*row, row[2] > 512) for row in counts
    )
