"""Hashed sliding windows over a text's terms, both verbatim and as a template with typed slots.

Terms are runs of letters, digits or unit symbols; case, whitespace and punctuation are ignored. In
the template, numbers, units and capitalised words are replaced with placeholders, so "Ann walks
3 km" and "Joe walks 12 miles" both normalize to "<name> walks <number> <unit>".
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newstide.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    mix64,
    concat_ranges,
    hash_segments,
    split_words,
    hash_windows,
)

# A term is a 64-bit hash whose two lowest bits encode its kind.
WORD, NUMBER, UNIT, NAME = range(4)
KIND_MASK = 3
WILDCARD_VALUE = 0
FILTER_BITS = 26
WINDOWS_SCHEMA = (
    "array<struct<key: long, place: long, width: int, is_template: boolean, slots: array<long>, "
    "kinds: array<tinyint>>>"
)

# English number words, and common units of length, area, mass, volume, time, speed and money.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
UNIT_WORDS = """
    mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers kilometres
    inch inches foot feet ft yard yards mile miles acre acres hectare hectares
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonnes
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees percent cent cents dollar dollars euro euros yen
"""
UNIT_SIGNS = "%°$€£¥"

# One (width, start positions, keys) tuple per width, describing the selected windows.
WindowSelections = Iterator[tuple[int, np.ndarray, np.ndarray]]


class Terms(NamedTuple):
    """Flattened terms of a batch of texts: text i has ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray


def _to_code_points(words: pa.Array) -> np.ndarray:
    text = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _extract_untyped_terms(words: pa.Array) -> tuple[Terms, np.ndarray]:
    """Split each word into terms and return them with the kinds inferred from their characters."""
    original = _to_code_points(words)
    lowered = _to_code_points(pc.utf8_lower(words))
    is_letter = np.char.isalpha(lowered.view("<U1"))
    is_digit = np.char.isdigit(lowered.view("<U1"))
    is_digit[1:-1] |= (
        is_digit[:-2] & is_digit[2:] & np.isin(lowered[1:-1], [ord("."), ord(",")])
    )
    is_sign = np.isin(lowered, [ord(sign) for sign in UNIT_SIGNS])
    classes = np.select(
        [is_letter, is_digit, is_sign], np.int8([WORD, NUMBER, UNIT]), np.int8(-1)
    )
    edges = np.flatnonzero(np.diff(classes)) + 1
    is_term = classes[edges[:-1]] >= 0
    starts = edges[:-1][is_term]
    sizes = np.diff(edges)[is_term]
    hashes = hash_segments(lowered[classes >= 0], sizes_to_offsets(sizes)) & ~np.uint64(
        KIND_MASK
    )
    is_upper = original != lowered
    kinds = np.where(is_upper[starts] & ~is_upper[starts + 1], NAME, classes[starts])
    return (
        Terms(hashes, np.searchsorted(starts, np.flatnonzero(lowered == ord(" ")))),
        kinds,
    )


@cache
def _hash_word_list(word_list: str) -> np.ndarray:
    return _extract_untyped_terms(pa.array(word_list.split()))[0].values


def extract_typed_terms(texts: pa.Array) -> Terms:
    """Return the term hashes of each text, with each term's kind encoded in the low bits."""
    words = split_words(texts)
    (hashes, offsets), kinds = _extract_untyped_terms(words.distinct)
    kinds[np.isin(hashes, _hash_word_list(NUMBER_WORDS))] = NUMBER
    kinds[np.isin(hashes, _hash_word_list(UNIT_WORDS))] = UNIT
    sizes = np.diff(offsets)[words.codes]
    values = (hashes | kinds.astype(np.uint64))[
        concat_ranges(offsets[words.codes], sizes)
    ]
    return Terms(values, sizes_to_offsets(sizes)[words.bounds])


def _build_template(terms: Terms) -> tuple[Terms, np.ndarray]:
    """Replace slot terms with placeholders, returning the template and the original values.

    Adjacent slots of the same kind, as in "Mary Ann" or "twenty five", are merged into a single
    wildcard slot that matches any value.
    """
    kinds = terms.values & np.uint64(KIND_MASK)
    is_continuation = np.zeros(len(kinds) + 1, bool)
    is_continuation[1:-1] = (kinds[1:] == kinds[:-1]) & (kinds[1:] != WORD)
    is_continuation[terms.bounds] = False
    starts = np.flatnonzero(~is_continuation[:-1])
    values = terms.values[starts]
    kinds = kinds[starts]
    template = Terms(
        np.where(kinds == WORD, values, kinds), np.searchsorted(starts, terms.bounds)
    )
    return template, np.where(
        is_continuation[starts + 1], np.uint64(WILDCARD_VALUE), values
    )


@dataclass(frozen=True)
class BenchmarkWindowExtractor:
    """Extracts all windows of benchmark items. An item shorter than ``width`` is one window.

    A window needs at least ``min_words`` terms, including placeholders, to avoid false positives.
    """

    width: int
    min_words: int

    def _choose(self, terms: Terms, is_template: bool) -> WindowSelections:
        sizes = np.diff(terms.bounds)
        widths = np.minimum(sizes, self.width)
        for width in range(self.min_words, self.width + 1):
            starts = concat_ranges(
                terms.bounds[:-1], np.where(widths == width, sizes - width + 1, 0)
            )
            yield width, starts, _keys(terms, width, is_template)[starts]

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _extract_windows(texts, self._choose)


@dataclass(frozen=True)
class CandidateWindowExtractor:
    """Extracts document windows whose key passes ``known``, a Bloom filter of benchmark keys."""

    widths: tuple[int, ...]
    known: np.ndarray

    def _passing(self, positions: np.ndarray) -> np.ndarray:
        positions = positions.astype(np.uint32) & np.uint32((1 << FILTER_BITS) - 1)
        return np.flatnonzero(self.known.take(positions >> 3) >> (positions & 7) & 1)

    def _choose(self, terms: Terms, is_template: bool) -> WindowSelections:
        for width in self.widths:
            keys = _keys(terms, width, is_template)
            starts = self._passing(keys)
            starts = starts[self._passing(keys[starts] >> np.uint64(FILTER_BITS))]
            text_ends = terms.bounds[
                np.searchsorted(terms.bounds, starts, side="right")
            ]
            starts = starts[starts + width <= text_ends]
            yield width, starts, keys[starts]

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _extract_windows(texts, self._choose)


def _keys(terms: Terms, width: int, is_template: bool) -> np.ndarray:
    return mix64(hash_windows(terms.values, width) + np.uint64(is_template))


def _extract_windows(
    texts: pa.Array, selector: Callable[[Terms, bool], WindowSelections]
) -> pa.Array:
    """Return the windows that ``selector`` picks from each text's verbatim and template forms."""
    terms = extract_typed_terms(texts)
    verbatim = Terms(terms.values & ~np.uint64(KIND_MASK), terms.bounds)
    forms = {False: (verbatim, verbatim.values), True: _build_template(terms)}
    text_ids = []
    windows = []
    for is_template, (form, values) in forms.items():
        for width, starts, keys in selector(form, is_template):
            text_ids.append(np.searchsorted(form.bounds, starts, side="right") - 1)
            term_indices = starts[:, None] + np.arange(width)
            is_slot = form.values[term_indices] <= KIND_MASK
            slots = values[term_indices[is_slot]].view(np.int64)
            kinds = np.where(
                is_slot, form.values[term_indices], np.uint64(WORD)
            ).astype(np.int8)
            columns = {
                "key": keys.view(np.int64),
                "place": starts - form.bounds[text_ids[-1]],
                "width": np.full(len(starts), width, np.int32),
                "is_template": np.full(len(starts), is_template),
                "slots": to_list_array(slots, sizes_to_offsets(is_slot.sum(axis=1))),
                "kinds": to_list_array(
                    kinds.ravel(), np.arange(len(starts) + 1) * width
                ),
            }
            windows.append(pa.record_batch(columns).to_struct_array())
    text_ids = np.concatenate(text_ids)
    sorted_windows = pa.concat_arrays(windows).take(np.argsort(text_ids, kind="stable"))
    return to_list_array(
        sorted_windows, sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    )
