"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from newstide.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    configure_workers,
    concat_ranges,
    release_memory,
    iter_chunk_slices,
    to_utf8_buffer,
    sanitize_text,
)
from newstide.llm.transducer import is_plain_byte_bpe

_WORD_CHUNK_BYTES = 2 * CHUNK_BYTES
_REMEMBERED_BYTES = 6 << 20
_BYTES_PER_CALL = 1 << 18
_WORDS_PER_STRING = 256


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where byte-level BPE tokenizes both sides independently.

    These are the offsets where a space or line feed follows a character known not to be
    whitespace: visible ASCII, or U+00C0 to U+07FF.
    """
    is_visible = (data > ord(" ")) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return is_boundary


class TokenEncoder:
    """Encode Arrow strings to the same token ids as ``tokenizers``, given a JSON definition."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_word = is_plain_byte_bpe(json.loads(tokenizer_json))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def encode(chunk: pa.Array) -> pa.Array:
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )

        chunks = iter_chunk_slices(texts, _BYTES_PER_CALL)
        ids = pa.concat_arrays([encode(texts[chunk]) for chunk in chunks])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return token ids per word. Words are concatenated because long strings encode faster."""
        data, offsets = to_utf8_buffer(words)
        is_split = ~_find_word_boundaries(data)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_STRING == 0
        )
        ids, _ = self._encode_each(
            to_binary_array(data, offsets[is_split]).view(pa.string())
        )
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them.

        Byte-level BPE never merges across words, so in that case each word is encoded once and
        cached. When the cache is full, its newer half is evicted, since it holds the rarer words.
        """
        if not self._by_word:
            return self._encode_each(texts)
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        # Use the system allocator so Arrow can reuse memory freed by NumPy and the tokenizer.
        n_cached = len(self._words)
        pool = pa.system_memory_pool()
        words = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)], pool
        )
        words = pc.dictionary_encode(words, memory_pool=pool)
        ids_by_word = pa.concat_arrays(
            [self._ids, self._encode_words(words.dictionary[n_cached:])], pool
        )
        n_retained = len(ids_by_word) // (
            1 + words.dictionary.nbytes // _REMEMBERED_BYTES
        )
        self._words, self._ids = words.dictionary[:n_retained], ids_by_word[:n_retained]
        ids = pc.take(ids_by_word, words.indices[n_cached:], memory_pool=pool)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )


def _split_token_ids(
    ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, dict]:
    """Split token ids into pieces and return each piece's document index and the piece columns."""
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return doc_indices, {
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": to_binary_array(
            ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
        ),
    }


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_json: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into ``doc_id, piece, start, length, ids``.

    ``tokenizer_json`` is the tokenizer definition, and ``ids`` holds little-endian unsigned 32-bit
    integers. Only documents longer than ``capacity`` are split, and only their first piece can be
    shorter than that. A null text is treated as empty and yields only ``eos_id``. Every row is a
    separate document, even if its id is null or duplicated. Other columns are ignored, and no
    shuffle is needed.
    """
    spark = documents.sparkSession
    configure_workers(spark)
    encoder = spark.sparkContext.broadcast(TokenEncoder(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so the tokenizer's thread pool would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _WORD_CHUNK_BYTES):
                ids, offsets = encoder.value(batch["text"][chunk])
                doc_lengths = np.diff(offsets).astype(np.int64) + 1
                doc_indices, columns = _split_token_ids(
                    np.insert(ids, offsets[1:], eos_id), doc_lengths, capacity
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk].take(doc_indices), **columns}
                )
        release_memory()

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text(col("text")).alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
