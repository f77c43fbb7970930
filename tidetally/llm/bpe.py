"""Byte-pair encoding (BPE) and decoding with a pretrained word-based or byte-level vocabulary.

The `tokenizers` library is used only to normalise and pre-tokenize text as the tokenizer file
specifies, because token IDs depend on its Unicode tables. This module implements merging and
decoding.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from string import punctuation
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tidetally.llm.blocks import to_list_array, map_texts
from tidetally.session import add_library_to_worker_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_MAX_FILE_BYTES = 64 * 2**20
# A full cache uses about 90 MB per Python worker.
_MAX_CACHE_ENTRIES = 690_000
_MAX_CACHE_KEY_LENGTH = 32
# End of the Latin, Greek and Cyrillic blocks, whose letters never combine with adjacent letters.
_ALPHABETS_END = 0x530
_TOMBSTONE = -1
# Byte-level vocabularies map these bytes to themselves and the rest to code points from 256 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SINGLE_SPACE_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")

# Maps a pair of token IDs to (merge rank, merged token ID).
Merges = dict[tuple[int, int], tuple[int, int]]


class BytePairCodec:
    """BPE column functions for a tokenizer file, which is loaded once per Python worker.

    The file is read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    Texts are encoded without truncation or added special tokens. Null is treated as an empty string
    and produces no token IDs. Duplicate texts get identical encodings, only the input column is
    read, and empty input produces empty output.
    """

    def __init__(
        self, spark: SparkSession, file_name: str, tokenizer_dir: str | None = None
    ) -> None:
        path = Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        add_library_to_worker_path(spark)
        self._shared = spark.sparkContext.broadcast(
            read_vocabulary(json.loads(path.read_bytes()))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token IDs."""
        vocab_broadcast = self._shared
        return map_texts(
            text, lambda texts: vocab_broadcast.value.encode(texts), "array<int>"
        )

    def decode(self, ids: Column | str, separator: str | None = None) -> Column:
        """Decode token IDs and join the tokens with `separator`, skipping null and unknown IDs.

        `separator` defaults to a space for word-based vocabularies and to an empty string for
        byte-level ones, which therefore round-trip losslessly. Invalid UTF-8 becomes U+FFFD.
        """
        vocab_broadcast = self._shared

        @arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (vocab_broadcast.value.decode(batch, separator) for batch in batches)

        return decode_udf(ids)

    def encode_and_decode(
        self, text: Column | str, separator: str | None = None
    ) -> Column:
        """Encode and decode each text in one pass, returning a struct of `ids` and `decoded`."""
        vocab_broadcast = self._shared

        def round_trip(texts: list[str]) -> pa.Array:
            ids = vocab_broadcast.value.encode(texts)
            decoded = vocab_broadcast.value.decode(ids, separator)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return map_texts(text, round_trip, "struct<ids: array<int>, decoded: string>")


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols in O(n log n) time, lowest rank first and leftmost on ties.

    Symbols are stored in a doubly linked list and candidate merges in a priority queue. Entries
    invalidated by an adjacent merge are deleted lazily, by skipping them when popped.
    """
    num_symbols = len(symbols)
    get_merge = merges.get
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    # Append a sentinel that acts as the neighbour of both ends and never merges.
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = list(range(-1, num_symbols))
    next_pos = list(range(1, num_symbols + 2))
    while heap:
        merge, pos = heappop(heap)
        successor = next_pos[pos]
        if get_merge((symbols[pos], symbols[successor])) is not merge:
            continue
        symbols[pos] = merged_id = merge[1]
        symbols[successor] = _TOMBSTONE
        left = prev_pos[pos]
        right = next_pos[pos] = next_pos[successor]
        prev_pos[right] = pos
        if merge := get_merge((symbols[left], merged_id)):
            heappush(heap, (merge, left))
        if merge := get_merge((merged_id, symbols[right])):
            heappush(heap, (merge, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def read_vocabulary(config: dict) -> "Vocabulary":
    """Build a vocabulary from a parsed tokenizer file. Unsupported options raise ValueError."""
    _check_supported(config)
    end_of_word_suffix = config["model"].get("end_of_word_suffix")
    return WordVocabulary(config) if end_of_word_suffix else ByteVocabulary(config)


class Vocabulary(ABC):
    """A tokenizer's lookup tables and its executor-side encoding and decoding logic."""

    separator: str

    def __init__(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._ids = vocab = model["vocab"]
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges: Merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        empty_model_config = {
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(config | empty_model_config))
        self._normaliser = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        packed_ids = [self._encode_text(text) for text in texts]
        ids = np.frombuffer(b"".join(packed_ids), np.intc)
        return to_list_array(
            ids, [len(encoded) // ids.itemsize for encoded in packed_ids]
        )

    def decode(self, ids: pa.ListArray, separator: str | None = None) -> pa.Array:
        """Decode each list of token IDs into a string of tokens joined by `separator`."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._strings))
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        lengths = np.diff(
            ends - np.searchsorted(np.flatnonzero(~in_vocab), ends), prepend=0
        )
        sep = (self.separator if separator is None else separator).encode()
        joined = pc.binary_join(
            to_list_array(self._strings.take(flat_ids[in_vocab]), lengths), sep
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )

    def _encode_text(self, text: str) -> bytes:
        packed_ids: list[bytes] = []
        for part in self._special_pattern.split(text):
            if part in self._special_ids:
                packed_ids.append(_pack([self._special_ids[part]]))
            else:
                packed_ids += map(self._memo.__getitem__, self._pieces(part))
        return b"".join(packed_ids)

    @abstractmethod
    def _pieces(self, text: str) -> list[str]:
        """Split text cheaply at boundaries that no token can span."""

    @abstractmethod
    def _encode_piece(self, piece: str) -> bytes:
        """Encode one piece returned by `_pieces` as packed token IDs."""

    def _bytes_of(self, token: str) -> bytes:
        return token.encode()

    def _merged(self, symbols: Iterable[str]) -> bytes:
        known_ids = [
            token_id for token_id in map(self._ids.get, symbols) if token_id is not None
        ]
        return _pack(merge_symbols(known_ids, self._merges))

    def _words(self, piece: str) -> list[str]:
        if self._normaliser is not None:
            piece = self._normaliser.normalize_str(piece)
        return [word for word, _ in self._splitter.pre_tokenize_str(piece)]

    @cached_property
    def _memo(self) -> dict[str, bytes]:
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _strings(self) -> pa.Array:
        id_to_bytes = {
            token_id: (
                token.encode() if token in self._special_ids else self._bytes_of(token)
            )
            for token, token_id in (self._ids | self._special_ids).items()
        }
        return pa.array([id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)])


class WordVocabulary(Vocabulary):
    """Word-based vocabulary that drops whitespace and adds an end-of-word suffix to each word."""

    separator = " "

    def __init__(self, config: dict) -> None:
        super().__init__(config)
        self._word_end = config["model"]["end_of_word_suffix"]
        if self._splitter is None or self._words("a \nb") != ["a", "b"]:
            raise ValueError("a vocabulary that marks word ends must drop white space")

    def _pieces(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def _encode_piece(self, piece: str) -> bytes:
        """Encode a space-delimited piece as packed token IDs.

        Most pieces reuse the cached IDs of the lowercased word without trailing punctuation.
        """
        plain_match = self._plain_piece.fullmatch(piece)
        if not plain_match:
            return b"".join(map(self._encode_word, self._words(piece)))
        lowercase_word = plain_match[1].lower()
        if lowercase_word != piece:
            return self._memo[lowercase_word] + self._memo[plain_match[2]]
        return self._encode_word(lowercase_word.translate(self._plain_letters))

    def _encode_word(self, word: str) -> bytes:
        return self._merged([*word[:-1], word[-1] + self._word_end])

    @cached_property
    def _plain_letters(self) -> dict[int, str]:
        """Normalised forms of the letters that are case-insensitive and never split a word."""
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            normalised = "".join(self._words(letter))
            sample = f"{letter}a{letter}"
            if (
                self._words(sample)
                == self._words(sample.lower())
                == [f"{normalised}a{normalised}"]
            ):
                translation_table[ord(letter)] = normalised
        return translation_table

    @cached_property
    def _plain_piece(self) -> re.Pattern:
        """Regex for `_plain_letters` plus any trailing punctuation the pre-tokenizer splits off."""
        marks = (mark for mark in punctuation if self._words(f"a{mark}") == ["a", mark])
        return re.compile(
            f"({_build_character_class(map(chr, self._plain_letters))}+)({_build_character_class(marks)}*)"
        )


class ByteVocabulary(Vocabulary):
    """Lossless byte-level vocabulary that encodes every byte, including whitespace."""

    separator = ""

    def __init__(self, config: dict) -> None:
        super().__init__(config)
        remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
        self._hidden_bytes = dict(enumerate(remapped_bytes, 256))
        is_byte_level = (config["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        words = self._words("a b") if is_byte_level and self._normaliser is None else []
        if list(map(self._bytes_of, words)) != [b"a", b" b"]:
            raise ValueError(
                "a vocabulary must mark word ends, or split unchanged bytes by word"
            )

    def _pieces(self, text: str) -> list[str]:
        return _SINGLE_SPACE_BOUNDARY.split(text)

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self._merged, self._words(piece)))

    def _bytes_of(self, token: str) -> bytes:
        return token.translate(self._hidden_bytes).encode("latin-1")


class _BoundedCache(dict):
    """Cache of a method's results for short string keys. Evicts all entries when full."""

    def __init__(self, method: Callable[[str], bytes]) -> None:
        # Avoid a reference cycle, which would keep a full cache alive in a reused worker long
        # after its vocabulary is released.
        self._method = WeakMethod(method)

    def __missing__(self, key: str) -> bytes:
        value = self._method()(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def _build_character_class(characters: Iterable[str]) -> str:
    # The space only keeps the character class non-empty; pieces never contain spaces.
    return f"[ {re.escape(''.join(characters))}]"


def _pack(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model.get("type", "BPE") != "BPE" or "merges" not in model:
        raise ValueError("only byte-pair vocabularies are known")
    options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    token_flags = ["single_word", "lstrip", "rstrip"]
    if config["normalizer"]:
        token_flags.append("normalized")
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in token_flags if any(token.get(flag) for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"these tokenizer options are not supported: {', '.join(unsupported)}"
        )
