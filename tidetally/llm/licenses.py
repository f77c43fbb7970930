"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. At least one seed must match exactly, so a
single Aho-Corasick pass finds all candidate positions. The fuzzy regex runs only on those.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import Column

from tidetally.llm.blocks import map_texts

# Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_RESULT_SCHEMA = (
    "struct<n_words: bigint, matches: array<struct<label: string, phrase: string, word: bigint,"
    " start: int, end: int, edits: int, similarity: double>>>"
)


class Notice(NamedTuple):
    """A phrase that identifies a license, with its maximum edit distance.

    Words written in uppercase or digits distinguish licenses, so they must match without edits.
    """

    label: str
    phrase: str
    max_edits: int = 0


LICENSE_NAMES = (
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
    Notice("mit", "MIT License"),
)
# Phrases from the license texts and from the notices recommended by the license stewards.
NOTICES = (
    *LICENSE_NAMES,
    Notice("agpl", "GNU Affero General Public License", 2),
    Notice("agpl", "SPDX-License-Identifier: AGPL", 2),
    Notice("apache", "Apache License, Version 2.0", 2),
    Notice("apache", "Licensed under the Apache License", 3),
    Notice("apache", "SPDX-License-Identifier: Apache", 2),
    Notice("bsd", "BSD 2-Clause License", 1),
    Notice("bsd", "BSD 3-Clause License", 1),
    Notice("bsd", "Redistribution and use in source and binary forms", 3),
    Notice("bsd", "SPDX-License-Identifier: BSD", 2),
    Notice("bsd", "under the BSD License", 1),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by", "Creative Commons Attribution 4.0", 3),
    Notice("cc-by", "Creative Commons Attribution License", 3),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 3),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    Notice("cc0", "CC0 1.0 Universal", 1),
    Notice("epl", "Eclipse Public License", 2),
    Notice("gfdl", "GNU Free Documentation License", 2),
    Notice("gpl", "GNU General Public License", 2),
    Notice("gpl", "SPDX-License-Identifier: GPL", 2),
    Notice(
        "isc", "Permission to use, copy, modify, and/or distribute this software", 2
    ),
    Notice("isc", "under the ISC License", 1),
    Notice("lgpl", "GNU Lesser General Public License", 2),
    Notice("lgpl", "SPDX-License-Identifier: LGPL", 2),
    Notice("mit", "Licensed under the MIT License", 3),
    Notice("mit", "Permission is hereby granted, free of charge", 3),
    Notice("mit", "Released under the MIT License", 3),
    Notice("mit", "SPDX-License-Identifier: MIT", 2),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("proprietary", "All rights reserved", 2),
    Notice("public-domain", "released into the public domain", 3),
)


def scan_licenses(text: Column | str, notices: Sequence[Notice] = NOTICES) -> Column:
    """Return a struct of `n_words` and `matches`, sorted by position and label, for each full text.

    Texts and phrases are normalised to words separated by single spaces, so line breaks,
    punctuation and comment markers do not count as edits. Each match has the notice's `label` and
    `phrase`, the zero-based index of its first `word`, the `start` and `end` offsets of its words,
    the edit distance (`edits`), and a `similarity` of 1 - edits / length. When matches of the same
    notice overlap, the one with the fewest edits is kept, or the earliest on a tie. Null or empty
    text has no words and no matches. Duplicate texts get identical matches, no other column is
    read, and empty input produces no rows.
    """
    notices = tuple(dict.fromkeys(notices))
    if not notices:
        raise ValueError("there are no notices to look for")
    for _, phrase, max_edits in notices:
        if len(b"".join(_split_normalised_words(phrase))) <= 2 * max_edits:
            raise ValueError(f"{phrase!r} is too short for {max_edits} edits")
    return map_texts(
        text, lambda texts: list(map(_get_scanner(notices).scan, texts)), _RESULT_SCHEMA
    )


class _Pattern:
    """A compiled notice. The phrase is padded with spaces so matches include word boundaries."""

    def __init__(self, notice: Notice) -> None:
        self.notice = notice
        self.plain = _join_and_pad(_split_normalised_words(notice.phrase))
        self._fixed = set(
            _split_normalised_words(
                " ".join(re.findall(r"\b[A-Z0-9]+\b", notice.phrase))
            )
        )
        self._by_edits = [
            regex.compile(f"(?:{regex.escape(self.plain)}){{e<={edits}}}")
            for edits in range(notice.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed with its end offset in the normalised phrase."""
        num_seeds = self.notice.max_edits + 1
        boundaries = [len(self.plain) * i // num_seeds for i in range(num_seeds + 1)]
        return ((self.plain[start:end], end) for start, end in pairwise(boundaries))

    def verify(self, normalised_text: str, start: int) -> tuple[int, int, int] | None:
        """Return the start, end and edit distance of the best match near `start`, or None."""
        max_edits = self.notice.max_edits
        window = max(0, start - max_edits), start + len(self.plain) + max_edits
        if not self._fixed.issubset(normalised_text[slice(*window)].encode().split()):
            return None
        for edits, pattern in enumerate(self._by_edits):
            if match := pattern.search(normalised_text, *window):
                # Treat the first and last characters as word boundaries, even if they are not spaces.
                inner = match[0][1:-1]
                match_start = match.end() - 1 - len(inner.lstrip(" "))
                return match_start, match_start + len(inner.strip(" ")), edits
        return None


class _Scanner:
    """An Aho-Corasick automaton over the seeds of all notices."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._patterns = list(map(_Pattern, notices))
        self._seeds = ahocorasick.Automaton()
        for pattern_index, pattern in enumerate(self._patterns):
            for seed, end in pattern.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (pattern_index, end)]
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and matches for one text. See `scan_licenses`."""
        words = _split_normalised_words(text)
        hits = self._places(_join_and_pad(words))
        if not hits:
            return len(words), []
        spans = [word.span() for word in _WORD.finditer(text)]
        normalised_starts = list(
            accumulate((end - start + 1 for start, end in spans), initial=1)
        )
        matches = []
        for pattern, start, end, edits in hits:
            first_word, last_word = (
                bisect_right(normalised_starts, offset) - 1
                for offset in (start, end - 1)
            )
            label, phrase, _ = pattern.notice
            similarity = 1 - edits / len(pattern.plain.strip())
            span = spans[first_word][0], spans[last_word][1]
            matches.append((label, phrase, first_word, *span, edits, similarity))
        return len(words), sorted(matches, key=lambda match: (match[2], match))

    def _places(self, normalised_text: str) -> list[tuple[_Pattern, int, int, int]]:
        candidates = {
            (pattern_index, last_index + 1 - seed_end)
            for last_index, seed_entries in self._seeds.iter(normalised_text)
            for pattern_index, seed_end in seed_entries
        }
        hits: list[tuple[_Pattern, int, int, int]] = []
        for pattern_index, candidate_start in sorted(candidates):
            pattern = self._patterns[pattern_index]
            if match := pattern.verify(normalised_text, candidate_start):
                start, end, edits = match
                if not hits or hits[-1][0] is not pattern or hits[-1][2] <= start:
                    hits.append((pattern, start, end, edits))
                elif edits < hits[-1][3]:
                    hits[-1] = (pattern, start, end, edits)
        return hits


@cache
def _get_scanner(notices: tuple[Notice, ...]) -> _Scanner:
    return _Scanner(notices)


def _split_normalised_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode()} "
