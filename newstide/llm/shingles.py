"""Word shingling and MinHash sketches for tensored LSH banding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from newstide.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    mix64,
    concat_ranges,
    split_words,
    hash_strings,
    hash_windows,
)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets.

    Only ASCII letters are lowercased. A non-empty text with fewer than ``width`` words produces a
    single shingle containing all of them.
    """
    words = split_words(pc.ascii_lower(texts))
    sizes = np.diff(words.bounds)
    starts = sizes_to_offsets(np.maximum(sizes, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = hash_strings(words.distinct)[
        words.codes
    ]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    shingles = mix64(hash_windows(padded, width)[concat_ranges(starts[:-1], counts)])
    offsets = sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


@dataclass(frozen=True)
class TensoredBanding:
    """LSH scheme with one hash table for every pair of half keys (Andoni and Indyk, 2006).

    The defaults give 276 tables with keys of six minhashes, from 72 minhashes instead of 1,656.
    The false negative rate is 4 in 100,000 at similarity 0.75, and under one in a million at 0.8.
    """

    shingle_words: int = 5
    halves: int = 24
    minhashes_per_half: int = 3

    def chance_of_missing(self, similarity: float) -> float:
        """Return the probability that two texts share under two half keys, and so no bucket."""
        p_match = similarity**self.minhashes_per_half
        return (1 - p_match) ** (self.halves - 1) * (
            1 - p_match + self.halves * p_match
        )

    def sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's full set of shingle hashes."""
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's ``size``, 128-bit ``digest`` and half keys (``halves``)."""
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        non_empty = np.flatnonzero(np.diff(offsets))
        hashes = shingles.astype(np.uint32)
        seeds = mix64(
            np.arange(1, self.halves * self.minhashes_per_half + 1, dtype=np.uint64)
        )
        half_keys = np.zeros((len(texts), self.halves), np.uint64)
        for half_index, half_seeds in enumerate(seeds.reshape(self.halves, -1)):
            key = np.full(len(non_empty), half_seeds[0])
            for multiplier in half_seeds.astype(np.uint32) | 1:
                key = mix64(
                    key ^ np.minimum.reduceat(hashes * multiplier, offsets[non_empty])
                )
            half_keys[non_empty, half_index] = key
        columns = [
            np.diff(offsets),
            pa.array(
                map(xxh3_128_digest, np.split(shingles, offsets[1:])[:-1]), pa.binary()
            ),
            to_list_array(
                half_keys.view(np.int64).ravel(),
                np.arange(len(texts) + 1) * self.halves,
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "halves"])
