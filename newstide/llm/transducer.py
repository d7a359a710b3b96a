"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

The BPE output for a word is the unique token sequence in which no adjacent pair would merge
(Berglund and van der Merwe, 2023). A state is therefore the set of partially matched tokens, each
with its previous token and relative token count. Reading a byte completes exactly one of them, and
the transition stores the change in the number of tokens emitted, which is negative when the byte
merges earlier tokens. The state space is finite but far larger than a corpus ever visits, so each
transition is determinized on first use, as in a lazy DFA regex engine.
"""

import json
import os
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

START_STATE = 0
MAX_STATES = 250_000

_NO_TOKEN = -1
_TABLE_BITS = 21
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Suffixes that the byte-level pre-tokenizer splits off together with a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_TRANSITION_DTYPE = np.dtype(
    [("key", np.int64), ("target", np.int32), ("emitted", np.int32)]
)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def is_plain_byte_bpe(config: dict) -> bool:
    """Check that a tokenizer is byte-level BPE with default pre-tokenization and no extras."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and _build_byte_decoder().keys() <= model["vocab"].keys()
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported)
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map base symbols to bytes. Printable bytes keep their code point; the rest start at 256."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in unprintable}
    return printable | {
        chr(256 + offset): byte for offset, byte in enumerate(unprintable)
    }


class WordBoundaryAutomaton:
    """First stage of the cascade: marks the word boundaries at which BPE restarts.

    The pre-tokenizer regex needs only a few characters of context, so the automaton's state is a
    short window and all positions are evaluated in one vectorized pass.
    """

    def __init__(self) -> None:
        self._classes = np.zeros(0x110000, np.uint8)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return character classes, probed from ``tokenizers`` and cached.

        Probing the library keeps the result consistent with its Unicode version.
        """
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER))
        for code_point in np.unique(code_points[classes == _UNKNOWN]).tolist():
            matches = (
                kind
                for probe, kind in probes
                if len(split(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes.take(code_points)

    def mark(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of word-start bytes for the UTF-8 texts in ``data`` at ``offsets``."""
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_lead_byte = np.append((data & 0xC0) != 0x80, True)
        mask = np.zeros(len(data) + 1, bool)
        mask[offsets] = True
        is_text_start = mask[is_lead_byte]
        classes = self._classify(code_points)
        is_word_start = is_text_start.copy()
        is_space = classes == _SPACE
        # A space attaches to the next word, so the last character of a whitespace run is split off.
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, char in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + i]]
                matches = matches[code_points[matches + i] == ord(char)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        mask[is_lead_byte] = is_word_start
        return mask[:-1]


class MergeTransducer:
    """Second stage: transitions over the bytes of a word. Token IDs follow merge rank."""

    def __init__(self, merges: list[list[str] | str]):
        self._parts: list[tuple[int, int]] = [(byte, byte) for byte in range(256)]
        self._merged: dict[tuple[int, int], int] = {}
        self._children = {byte: byte + 1 for byte in range(256)}
        self._token_at = [_NO_TOKEN, *range(256)]
        vocab = _build_byte_decoder()
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in vocab or right not in vocab:
                raise ValueError(
                    f"the merge {merge!r} comes before those that make its parts"
                )
            pair = vocab[left], vocab[right]
            if self._stay_apart(*pair):
                self._add_to_trie(
                    [vocab[symbol] for symbol in left + right], len(self._parts)
                )
                vocab[left + right] = self._merged[pair] = len(self._parts)
                self._parts.append(pair)
        self._inner_nodes = {edge >> 8 for edge in self._children}
        self._states: list[tuple[int, ...]] = []

    def _add_to_trie(self, token_bytes: list[int], token: int) -> None:
        node = 0
        for byte in token_bytes:
            node = self._children.setdefault(node << 8 | byte, len(self._token_at))
            if node == len(self._token_at):
                self._token_at.append(_NO_TOKEN)
        self._token_at[node] = token

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge spans two tokens, by undoing their merges in reverse rank order."""
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def make_room(self) -> None:
        """Reset the state cache if it is empty or exceeds ``MAX_STATES``. Call between texts."""
        if not 0 < len(self._states) <= MAX_STATES:
            self._states = [(0, _NO_TOKEN, 0)]
            self._numbers = {self._states[START_STATE]: START_STATE}
            self._table = np.full(1 << _TABLE_BITS, -1, _TRANSITION_DTYPE)

    def _determinize(self, key: int) -> tuple[int, int, int]:
        """Compute the transition for the state and byte packed into ``key``.

        A state is a flat tuple of (trie node, previous token, relative token count) triples.
        """
        candidates, completed_token, emitted, byte = [], _NO_TOKEN, 0, key & 0xFF
        fields = iter(self._states[key >> 8])
        for node, prev_token, delta in zip(fields, fields, fields):
            child = self._children.get(node << 8 | byte)
            if child is None:
                continue
            if child in self._inner_nodes:
                candidates += child, prev_token, delta
            token = self._token_at[child]
            if completed_token == _NO_TOKEN != token:
                if prev_token == _NO_TOKEN or self._stay_apart(prev_token, token):
                    completed_token, emitted = token, delta + 1
        candidates[2::3] = [delta - emitted for delta in candidates[2::3]]
        state = (*candidates, 0, completed_token, 0)
        target = self._numbers.setdefault(state, len(self._states))
        if target == len(self._states):
            self._states.append(state)
        return key, target, emitted

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte and return the next states and token count deltas."""
        keys = states.astype(np.int64) << 8 | symbols
        slots = (keys * 0x1E3779B97F4A7C15 >> 40) & (len(self._table) - 1)
        transitions = self._table.take(slots)
        misses = np.flatnonzero(transitions["key"] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = np.array(
                [self._determinize(key) for key in new_keys.tolist()], _TRANSITION_DTYPE
            )
            transitions[misses] = self._table[slots[misses]] = computed[inverse]
        return transitions["target"], transitions["emitted"]


def compile_tokenizer(tokenizer_json: str) -> tuple[MergeTransducer, list[str]]:
    """Compile a tokenizer's JSON definition and return its transducer and added tokens."""
    config = json.loads(tokenizer_json)
    if not is_plain_byte_bpe(config):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return MergeTransducer(config["model"]["merges"]), added_tokens
