"""Token windows, hashed both verbatim and as templates with typed placeholders.

Tokens are runs of letters, numbers, and single ideographs or unit symbols. Case and punctuation are
ignored. In a template, numbers, names and units are *slots*: only their type contributes to the
window hash, and their values are stored separately.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from tidetally.llm.blocks import to_list_array
from tidetally.llm.characters import (
    CharacterBuffer,
    SpanHashes,
    class_table,
    mix64,
    expand_groups,
)

# English words for numbers and units, and the pronouns that change along with a name.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety"
    " hundred thousand million billion dozen"
).split()
UNITS = (
    "% percent $ € £ ¥ cent cents dollar dollars euro euros yen"
    " mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer"
    " kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph"
    " mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons"
    " ml liter liters litre litres cup cups pint pints gallon gallons ° degree degrees"
    " second seconds minute minutes hour hours day days week weeks month months year years"
).split()
PRONOUNS = (
    "he him his himself she her hers herself they them their theirs themselves".split()
)

_WINDOW_FIELDS = (
    "key: bigint, verbatim: boolean, position: bigint, length: bigint, start: bigint, end: bigint,"
    " slots: array<bigint>"
)
WINDOWS_SCHEMA = f"array<struct<{_WINDOW_FIELDS}>>"
PATTERNED_WINDOWS_SCHEMA = f"array<struct<{_WINDOW_FIELDS}, pattern: bigint>>"
_CHARACTER_CLASSES = (
    r"[\p{L}\p{M}]",
    r"\p{N}",
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Sc}%°]",
    r"[.,]",
)
_GAP, _LETTER, _DIGIT, _SINGLE, _POINT = range(len(_CHARACTER_CLASSES) + 1)
_CASE_CLASSES = (r"\p{Ll}", r"\p{Lu}")
_LOWER, _UPPER = 1, 2
_WORD, _PRONOUN, _NUMBER, _NAME, _UNIT = range(5)
_PLACEHOLDERS = mix64(np.arange(_UNIT + 1, dtype=np.uint64))


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: the span, hashed value and type of every token."""

    characters: CharacterBuffer
    verbatim: bool
    starts: np.ndarray
    ends: np.ndarray
    values: np.ndarray
    types: np.ndarray

    @cached_property
    def firsts(self) -> np.ndarray:
        """The index of each text's first token, followed by the total token count."""
        return self.characters.firsts(self.starts)

    def keys(self, window_starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash each window. Verbatim and template hashes differ even when there are no slots."""
        return self._hashes.of(window_starts, window_starts + lengths) + np.uint64(
            self.verbatim
        )

    def owners(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given token."""
        return np.searchsorted(self.firsts, token_indices, side="right") - 1

    def fixed_words(self, window_starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the non-placeholder tokens in each window."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.types == _WORD)])
        return prefix_sums[window_starts + lengths] - prefix_sums[window_starts]

    def describe(
        self, window_starts: np.ndarray, lengths: np.ndarray
    ) -> pa.StructArray:
        """Build `WINDOWS_SCHEMA` structs, with offsets relative to each window's own text."""
        text_indices = self.owners(window_starts)
        text_offsets = self.characters.bounds[text_indices]
        window_indices, token_offsets = expand_groups(lengths)
        token_indices = window_starts[window_indices] + token_offsets
        is_slot = self.types[token_indices] > _PRONOUN
        slot_counts = np.bincount(window_indices[is_slot], minlength=len(window_starts))
        fields = {
            "key": self.keys(window_starts, lengths).view(np.int64),
            "verbatim": np.full(len(window_starts), self.verbatim),
            "position": window_starts - self.firsts[text_indices],
            "length": lengths,
            "start": self.starts[window_starts] - text_offsets,
            "end": self.ends[window_starts + lengths - 1] - text_offsets,
            "slots": to_list_array(
                self.values[token_indices[is_slot]].view(np.int64), slot_counts
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def describe_patterned(
        self, window_starts: np.ndarray, lengths: np.ndarray
    ) -> pa.StructArray:
        """Build a `PATTERNED_WINDOWS_SCHEMA` struct for each window.

        `pattern` hashes the distance from each slot to the previous occurrence of its value in the
        text, so it is the same for all consistent substitutions into a template.
        """
        slots = np.flatnonzero(self.types > _PRONOUN)
        slots = slots[np.argsort(self.values[slots], kind="stable")]
        previous, current = slots[:-1], slots[1:]
        is_repeat = self.values[previous] == self.values[current]
        is_repeat &= self.owners(previous) == self.owners(current)
        distances = np.zeros(len(self.values), np.uint64)
        distances[current[is_repeat]] = (current - previous)[is_repeat]
        patterns = (
            SpanHashes(mix64(distances))
            .of(window_starts, window_starts + lengths)
            .view(np.int64)
        )
        windows = self.describe(window_starts, lengths)
        names = [field.name for field in windows.type]
        return pa.StructArray.from_arrays(
            [*windows.flatten(), patterns], [*names, "pattern"]
        )

    @cached_property
    def _hashes(self) -> SpanHashes:
        placeholders = _PLACEHOLDERS.take(self.types)
        return SpanHashes(np.where(self.types == _WORD, self.values, placeholders))


def tokenize_texts(texts: list[str]) -> tuple[Tokens, Tokens]:
    """Return the verbatim tokens and the template tokens of the texts.

    Any capitalised word is treated as a name, so a passage tokenizes the same way in any context.
    Multi-word names or numbers, such as "Ann Lee" or "twenty-one", are merged into one slot.
    """
    characters = CharacterBuffer(texts)
    starts, ends, is_numeral = _token_spans(characters)
    hashes = SpanHashes(characters.lowered)
    values = hashes.of(starts, ends)
    verbatim = Tokens(
        characters, True, starts, ends, values, np.zeros(len(values), np.uint8)
    )

    codes = characters.codes
    cases = class_table(_CASE_CLASSES)
    types = _lookup_token_types(values)
    is_capitalised = (cases[codes[starts]] == _UPPER) & (
        cases[codes[starts + 1]] == _LOWER
    )
    types[is_capitalised & (types == _WORD)] = _NAME
    types[is_numeral] = _NUMBER

    candidates = np.flatnonzero((types[1:] == types[:-1]) & (types[1:] > _PRONOUN))
    is_joined = (starts[candidates + 1] == ends[candidates] + 1) & np.isin(
        codes[ends[candidates]], list(b" -")
    )
    merge_indices = candidates[is_joined]
    starts = np.delete(starts, merge_indices + 1)
    types = np.delete(types, merge_indices + 1)
    ends = np.delete(ends, merge_indices)
    return verbatim, Tokens(
        characters, False, starts, ends, hashes.of(starts, ends), types
    )


def _token_spans(
    characters: CharacterBuffer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    classes = characters.classes(_CHARACTER_CLASSES)
    separators = np.flatnonzero(classes == _POINT)
    in_number = (classes[separators - 1] == _DIGIT) & (
        classes[separators + 1] == _DIGIT
    )
    classes[separators] = np.where(in_number, _DIGIT, _GAP)
    boundaries = (
        np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _SINGLE)) + 1
    )
    start_indices = np.flatnonzero(classes[boundaries] != _GAP)
    starts = boundaries[start_indices]
    return starts, boundaries[start_indices + 1], classes[starts] == _DIGIT


def _lookup_token_types(hashes: np.ndarray) -> np.ndarray:
    word_hashes, word_types, prefilter = _build_word_lookup()
    types = np.zeros(len(hashes), np.uint8)
    candidates = np.flatnonzero(prefilter.take(hashes.astype(np.uint16)))
    positions = np.searchsorted(word_hashes, hashes[candidates]) % len(word_hashes)
    types[candidates] = np.where(
        word_hashes[positions] == hashes[candidates], word_types[positions], _WORD
    )
    return types


@cache
def _build_word_lookup() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the known words' sorted hashes, their types, and a prefilter on the low 16 bits."""
    words_by_type = {_NUMBER: NUMBER_WORDS, _UNIT: UNITS, _PRONOUN: PRONOUNS}
    characters = CharacterBuffer(
        [word for words in words_by_type.values() for word in words]
    )
    hashes = SpanHashes(characters.lowered).of(
        characters.bounds[:-1], characters.bounds[1:] - 1
    )
    types = np.repeat(list(words_by_type), list(map(len, words_by_type.values())))
    prefilter = np.bincount(hashes.astype(np.uint16), minlength=2**16) > 0
    order = np.argsort(hashes)
    return hashes[order], types[order], prefilter
