"""Exact token counts without materializing tokens, using a data-parallel transducer.

Texts are split into fixed-size chunks, regardless of word boundaries. Each chunk becomes a
transition map from its possible entry states to an exit state and the number of tokens emitted.
The maps compose associatively, so a parallel prefix scan gives the running count at every chunk
(Ladner and Fischer, 1980; Mytkowicz, Musuvathi and Schulte, 2014).
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from newstide.llm.batches import (
    sizes_to_offsets,
    segment_sums,
    make_text_udf,
    to_utf8_buffer,
)
from newstide.llm.transducer import (
    START_STATE,
    WordBoundaryAutomaton,
    compile_tokenizer,
)

_UNREACHED_STATE = -1


def prefix_scan_transitions(
    targets: np.ndarray, emitted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the chunks' transition maps with an inclusive prefix scan.

    From its k-th entry state, chunk i emits ``emitted[i, k]`` tokens and moves to the next chunk's
    entry state at index ``targets[i, k]``. Each pass doubles the number of chunks a map covers.
    """
    targets = targets.copy()
    emitted = emitted.copy()
    stride = 1
    while stride < len(targets):
        mid_states = targets[:-stride]
        emitted[stride:] = emitted[:-stride] + np.take_along_axis(
            emitted[stride:], mid_states, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], mid_states, axis=1)
        stride *= 2
    return targets, emitted


class TokenCounter:
    """Counts tokens in Arrow string arrays with a tokenizer compiled from ``tokenizer_json``."""

    def __init__(
        self, tokenizer_json: str, chunk_bytes: int = 192, look_back: int = 16
    ):
        self._transducer, added_tokens = compile_tokenizer(tokenizer_json)
        self._added = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._word_starts = WordBoundaryAutomaton()
        self._chunk_bytes = chunk_bytes
        self._look_back = look_back

    def _run(
        self, states: np.ndarray, symbols: np.ndarray, mid_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run chunks, one per column, in lockstep. The state resets where ``mid_word`` is false."""
        total = np.zeros(len(states), np.int64)
        for row, continues_word in zip(symbols, mid_word):
            states, emitted = self._transducer.step(states * continues_word, row)
            total += emitted
        return states, total

    def _running_counts(self, symbols: np.ndarray, mid_word: np.ndarray) -> np.ndarray:
        """Return the cumulative token count per chunk, evaluating only the entry states needed.

        A chunk's initial entry state is guessed from the preceding bytes, and is exact if a word
        starts among them. When the scan reaches a state missing from a chunk's map, that state is
        added and the scan is repeated. The state is also added to other chunks with the same
        guess, so a long repetitive word takes a few passes instead of one per chunk.
        """
        chunk_ids = np.arange(symbols.shape[1])
        tail = slice(-self._look_back, None)
        tail_states, _ = self._run(
            np.full(len(chunk_ids), START_STATE), symbols[tail], mid_word[tail]
        )
        guesses = np.roll(tail_states, 1) * mid_word[0]
        is_uncertain = mid_word[0] & np.roll(mid_word[tail].all(axis=0), 1)
        transitions = [(guesses, *self._run(guesses, symbols, mid_word))]
        while True:
            entries, exits, emitted = (
                np.stack(column, axis=1) for column in zip(*transitions)
            )
            exits = exits * np.roll(mid_word[0], -1)[:, None]
            matches = exits[:, :, None] == np.roll(entries, -1, axis=0)[:, None, :]
            targets, totals = prefix_scan_transitions(matches.argmax(axis=2), emitted)
            path = np.append(0, targets[:-1, 0])
            unmatched = np.flatnonzero(~matches[chunk_ids, path].any(axis=1))
            if not len(unmatched):
                return totals[:, 0]
            state_by_guess = np.full(guesses.max() + 1, _UNREACHED_STATE)
            state_by_guess[guesses[unmatched + 1]] = exits[unmatched, path[unmatched]]
            new_entries = np.where(
                is_uncertain, state_by_guess[guesses], _UNREACHED_STATE
            )
            new_entries[unmatched + 1] = exits[unmatched, path[unmatched]]
            new_exits = new_entries.copy()
            new_emitted = np.zeros_like(new_entries)
            mask = new_entries != _UNREACHED_STATE
            new_exits[mask], new_emitted[mask] = self._run(
                new_entries[mask], symbols[:, mask], mid_word[:, mask]
            )
            transitions.append((new_entries, new_exits, new_emitted))

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffer(texts)
        sizes = np.diff(offsets)
        if not len(data):
            return sizes
        # Pad each text to a multiple of the chunk size with one-byte words of one token each.
        padding = -sizes % self._chunk_bytes
        is_data = np.tile([True, False], len(sizes)).repeat(
            np.stack([sizes, padding], 1).ravel()
        )
        symbols = np.zeros(len(is_data), np.uint8)
        mid_word = np.zeros(len(is_data), bool)
        symbols[is_data], mid_word[is_data] = data, ~self._word_starts.mark(
            data, offsets
        )
        chunked = [
            array.reshape(-1, self._chunk_bytes).T.copy()
            for array in (symbols, mid_word)
        ]
        totals = np.append(0, self._running_counts(*chunked))
        return (
            np.diff(totals[sizes_to_offsets(sizes + padding) // self._chunk_bytes])
            - padding
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        self._transducer.make_room()
        if not self._added:
            return pa.array(self._count_plain(texts))
        segments = pc.split_pattern_regex(texts, self._added)
        num_segments = pc.list_value_length(segments).to_numpy()
        counts = segment_sums(
            self._count_plain(segments.flatten()), sizes_to_offsets(num_segments)
        )
        return pa.array(counts + num_segments - 1)


def count_tokens(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns computed over each row's full ``text``.

    ``tokenizer_json`` is the JSON definition of a byte-level BPE tokenizer. Counts match the
    ``tokenizers`` library with ``add_special_tokens=False``; a special token that appears in a text
    counts as one token. A null text is treated as empty and counts as 0. Existing ``n_bytes`` and
    ``n_tokens`` columns are replaced, duplicate rows are preserved, and no shuffle is needed.
    """
    count_udf = make_text_udf(
        documents.sparkSession, TokenCounter(tokenizer_json), "long"
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_udf(col("text"))}
    )
