import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from newstide.llm import packing
from newstide.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
)
from newstide.llm.pieces import TokenEncoder, tokenize_into_pieces
from newstide.llm.queries import packed_sequences, read_corpus_table
from newstide.llm.transducer import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_FRAGMENTS,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def encode_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def split_into_chunks(doc_id, ids, capacity):
    ids = [*ids, 2]
    ends = list(range(len(ids), 0, -capacity))[::-1]
    spans = enumerate(zip([0, *ends], ends))
    return [
        (doc_id, i, start, end - start, encode_token_ids(ids[start:end]))
        for i, (start, end) in spans
    ]


def compute_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = [
        (*loads[:i], load + first, *loads[i + 1 :]) for i, load in enumerate(loads)
    ]
    options = [option for option in placements if max(option) <= capacity] + [
        (*loads, first)
    ]
    return min(compute_min_bins(rest, capacity, option) for option in options)


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_library_regardless_of_cache_state(name, monkeypatch):
    monkeypatch.setattr("newstide.llm.pieces._REMEMBERED_BYTES", 20_000)
    definition = read_tokenizer(name)
    rng = random.Random(1)
    encoder = TokenEncoder(definition)
    reference_tokenizer = Tokenizer.from_str(definition)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    for batch in ([""], texts[:100], texts[:100], texts, texts[::-1]):
        ids, offsets = encoder(pa.array(batch))
        expected = reference_tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [1, 0, 1, 1]


def test_lower_bound_never_exceeds_optimum():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.randint(2, 30)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        best_fit_bins = best_fit_decreasing(np.array(lengths), capacity).max() + 1
        assert (
            bin_count_lower_bound(np.array(lengths), capacity)
            <= compute_min_bins(lengths, capacity)
            <= best_fit_bins
        )


@pytest.mark.parametrize(("length", "bins"), [(51, 30), (34, 15), (26, 10)])
def test_lower_bound_is_tighter_than_total_length_bound(length, bins):
    assert (
        bin_count_lower_bound(np.full(30, length), 100) == bins > 30 * length / 100 + 1
    )


def test_repacking_suboptimal_partition_pair_reduces_sequence_count():
    def pack_lengths(partition, lengths):
        row_ids = np.arange(len(lengths)) + 100 * partition
        columns = {
            "row": row_ids,
            "draw": row_ids,
            "length": lengths,
            "partition": row_ids // 100,
        }
        return packing._pack_partition(20, pa.table(columns))

    before = pa.concat_tables(
        [pack_lengths(0, [9, 9, 6, 6, 5, 5]), pack_lengths(1, [8, 8, 7, 7, 5, 3, 2])]
    )
    after = packing._repack_partition_pair(20, before)
    assert [len(packed["sequence_id"].unique()) for packed in (before, after)] == [6, 5]
    assert set(before["gap"].to_pylist()) == {1}
    assert sorted(after["row"].to_pylist()) == sorted(before["row"].to_pylist())


def test_each_partition_reports_correct_optimality_gap(spread_spark):
    lengths = [random.Random(seed).randint(20, 45) for seed in range(2000)]
    pieces_df = table(
        spread_spark, list(enumerate(lengths)), "doc_id long, length long"
    )
    rows = pack_pieces(pieces_df, 100, pieces_per_partition=250).collect()
    assert sorted(row.doc_id for row in rows) == list(range(2000))
    unpartitioned_bins = best_fit_decreasing(np.array(lengths), 100).max() + 1
    assert count_gapless_sequences(rows, 100) <= unpartitioned_bins + 4
    for partition in range(8):
        partition_rows = [row for row in rows if row.partition == partition]
        lower_bound = bin_count_lower_bound(
            np.array([row.length for row in partition_rows]), 100
        )
        assert {row.gap for row in partition_rows} == {
            count_gapless_sequences(partition_rows, 100) - lower_bound
        }
        assert len(partition_rows) < 350


def test_edge_case_documents_round_trip(spark, definition, library_ids):
    texts = [
        None,
        "",
        " a" * 14,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(random.Random(3), 3000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "")]
    documents_df = with_conflicting_columns(table(spark, rows), "ids", "length")
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(documents_df, definition, 16, 2), "row", "gap", "offset"
    )
    packed_df = pack_pieces(pieces_df, 16)
    expected = [
        piece
        for doc_id, text in rows
        for piece in split_into_chunks(doc_id, library_ids(text), 16)
    ]
    assert to_sorted_tuples(
        packed_df.select("doc_id", "piece", "start", "length", "ids")
    ) == to_sorted_tuples(expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(packed_df.collect(), 16)
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_handles_invalid_piece_lengths_and_empty_inputs(spark, definition):
    packed_df = pack_pieces(table(spark, [(None,), (0,), (17,)], "length long"), 16)
    assert [row.sequence_id for row in packed_df.collect()] == [None] * 3
    assert (
        pack_pieces(
            tokenize_into_pieces(table(spark, []), definition, 16, 2), 16
        ).count()
        == 0
    )
    (piece,) = tokenize_into_pieces(
        table(spark, [(1, None)]), definition, 16, 2
    ).collect()
    assert piece.ids == encode_token_ids([2])


def test_query_packs_all_tokens_near_optimally(spark, archive, library_ids):
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for row in read_corpus_table(spark, archive, "documents").collect()
        for piece in split_into_chunks(row.doc_id, library_ids(row.text), 1024)
    ]
    rows = packed_sequences(spark, archive).collect()
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    lower_bound = bin_count_lower_bound(np.array([row.length for row in rows]), 1024)
    assert count_gapless_sequences(rows, 1024) <= 1.005 * lower_bound
