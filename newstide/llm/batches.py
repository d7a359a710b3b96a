"""Utilities for processing Arrow text batches inside tasks, in chunks of a few megabytes.

Most words in a text are common ones, so operators split each chunk once, compute their results per
distinct word, and look those up for every occurrence.
"""

import ctypes
import platform
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from newstide.storage.shipping import ship_library

CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BOUNDARY_BYTE = ord(" ")

TextFunction = Callable[[Column], Column]


def configure_workers(spark: SparkSession) -> None:
    """Distribute the library to the Python workers and limit the Arrow batch size.

    Both the JVM and the worker hold several copies of a batch. The limit is a session config, and
    is not overridden if already set.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS at the end of a task, since Python workers are reused."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over slices of whole texts, each exceeding ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // chunk_bytes)) + 1
    )
    offsets = [0, *split_points.tolist(), len(texts)]
    return map(slice, offsets, offsets[1:])


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> TextFunction:
    """Build an Arrow UDF that applies ``func`` to text chunks, broadcasting it with its model."""
    configure_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                broadcast_func.value(texts[rows])
                for rows in iter_chunk_slices(texts, chunk_bytes)
            ]
            yield pa.concat_arrays(results)
        release_memory()

    return lambda text: apply_in_chunks(sanitize_text(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum along the last axis between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets in that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``data``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each segment of ``values``."""
    positions = np.arange(1, len(values) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return mix64(
        segment_sums(
            mix64(values + positions.astype(np.uint64) * _GOLDEN_GAMMA), offsets
        )
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return hash_segments(*to_utf8_buffer(strings))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, truncating at the end."""
    window_hashes = hashes.copy()
    for shift in range(1, width):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes[:-shift] += hashes[shift:]
    return window_hashes


class Words(NamedTuple):
    """Dictionary-encoded words: text i has ``distinct[codes[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def only(self, mask: np.ndarray) -> "Words":
        """Filter the words of each text using a boolean ``mask`` over the distinct words."""
        indices = np.flatnonzero(mask[self.codes])
        return Words(
            self.distinct, self.codes[indices], np.searchsorted(indices, self.bounds)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.flatten())
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    return words.only(pc.binary_length(words.distinct).to_numpy() > 0)


class Spelling(NamedTuple):
    """Concatenated lowercase code points of words, with spaces for non-letters and boundaries."""

    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spelling":
        """Convert words to code points. The words must not contain spaces."""
        text = " ".join(["", *pc.utf8_lower(words).to_numpy(zero_copy_only=False), ""])
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_letter = np.char.isalpha(code_points.view("<U1"))
        word_indices = np.cumsum(code_points == _BOUNDARY_BYTE, dtype=np.int32) - 1
        return cls(
            np.where(is_letter, code_points, _BOUNDARY_BYTE).astype(np.uint64),
            word_indices,
        )

    def ngrams(
        self, lengths: range, hash_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the word index and hash bucket of every character n-gram.

        An n-gram contains at least one letter and may have spaces only at its start or end.
        """
        is_letter = self.points != _BOUNDARY_BYTE
        hashes = self.points * _GOLDEN_GAMMA
        is_interior_valid = np.ones(len(is_letter), bool)
        is_valid = is_letter
        for length in range(1, lengths.stop):
            if length > 1:
                hashes = (hashes[:-1] ^ self.points[length - 1 :]) * _GOLDEN_GAMMA
                is_interior_valid = (
                    is_interior_valid[:-1] & is_letter[length - 2 : -1]
                    if length > 2
                    else is_interior_valid[:-1]
                )
                is_valid = (
                    is_interior_valid if length > 2 else is_letter[:-1] | is_letter[1:]
                )
            if length in lengths:
                starts = np.flatnonzero(is_valid)
                buckets = mix64(hashes[starts]) >> np.uint64(64 - hash_bits)
                yield self.owners[starts], buckets.astype(np.int32)
