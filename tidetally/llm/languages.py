"""Language identification for texts that may mix languages.

Candidate languages for each word are filtered by script and scored by character n-grams. Viterbi
decoding over the words, with a penalty for each language switch, then labels the spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidetally.llm.blocks import map_texts, iter_text_blocks
from tidetally.llm.characters import CharacterBuffer, runs
from tidetally.session import add_library_to_worker_path

UNDETERMINED = "und"
# Recognised Unicode scripts. Letters from all other scripts share one fallback class.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han"
    " Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Myanmar Oriya Sinhala"
    " Tamil Telugu Thai Tibetan"
).split()
_CHARACTER_CLASSES = (
    r"\p{M}",
    r"\p{L}",
    *(rf"[\p{{Script={name}}}&&\p{{L}}]" for name in SCRIPTS),
)
_MARK = 1
_CLASS_COUNT = len(_CHARACTER_CLASSES) + 1
# A language uses a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.01
# N-grams are hashed into as many buckets as fit within the model's size limit.
_MAX_BUCKET_BITS = 18
_MODEL_CELLS = 2**24
_BACKGROUND_WEIGHT = 0.02
_NGRAM_ORDERS = 3
# Scores are fixed-point integers in thousandths of a nat, so sums and ties are exact.
_UNITS = 1000
_CHUNK_WORDS = 1024
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket weights and script usage flags."""

    languages: tuple[str, ...]
    weights: np.ndarray
    scripts: np.ndarray

    def identify(self, text: Column | str, switch_penalty: float = 10.0) -> Column:
        """Return a struct of `lang`, a `score` from 0 to 1 and labelled `spans` for each full text.

        `lang` is the language whose spans cover the most letters, with ties broken by name. `score`
        is its share of the letters times its probability given those spans. Each language switch
        costs `switch_penalty` nats. The result is `und` with score 0 and no spans if the text is
        null or has no letters, or if the model has no languages. Duplicate texts get identical
        labels, no other column is read, and empty input produces no rows.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        penalty = int(switch_penalty * _UNITS)
        return map_texts(
            text,
            lambda texts: broadcast_model.value._label(texts, penalty),
            _RESULT_SCHEMA,
        )

    def _label(self, texts: list[str], penalty: int) -> list[tuple]:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        words = _Words(texts)
        if not self.languages or not len(words.starts):
            return results
        scores, allowed = self._word_scores(words, penalty)
        word_offsets = words.characters.firsts(words.starts)
        for text_index in np.flatnonzero(np.diff(word_offsets)):
            word_slice = slice(word_offsets[text_index], word_offsets[text_index + 1])
            candidates = np.flatnonzero(allowed[:, word_slice].any(axis=1))
            text_scores = scores[candidates, word_slice]
            starts, ends, states = viterbi_path(text_scores, penalty)
            labels = np.repeat(states, ends - starts)
            letter_counts = np.bincount(labels, words.lengths[word_slice])
            top_label = letter_counts.argmax()
            logits = text_scores @ (labels == top_label) / _UNITS
            odds = np.exp(logits - logits.max())
            text_offset = words.characters.bounds[text_index]
            spans = zip(
                (words.starts[word_slice][starts] - text_offset).tolist(),
                (words.ends[word_slice][ends - 1] - text_offset).tolist(),
                (self.languages[language] for language in candidates[states]),
            )
            score = (
                letter_counts[top_label]
                / letter_counts.sum()
                * odds[top_label]
                / odds.sum()
            )
            results[text_index] = (
                self.languages[candidates[top_label]],
                float(score),
                list(spans),
            )
        return results

    def _word_scores(
        self, words: _Words, penalty: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return scores and a script compatibility mask, both indexed by language and word."""
        buckets = words.buckets(self.weights.shape[1])
        letter_offsets = np.cumsum(words.lengths) - words.lengths
        allowed = self.scripts.take(words.classes[words.starts], axis=1)
        scores = np.zeros(allowed.shape, np.int64)
        for language in np.flatnonzero(allowed.any(axis=1)):
            letter_scores = (
                self.weights[language].take(buckets).sum(axis=0, dtype=np.int16)
            )
            scores[language] = np.add.reduceat(
                letter_scores, letter_offsets, dtype=np.int64
            )
        if allowed.all():
            return scores, allowed
        # A word in a script that no language uses is neutral: it scores 0 and allows every language.
        is_unknown_script = ~allowed.any(axis=0)
        scores[:, is_unknown_script], allowed[:, is_unknown_script] = 0, True
        # A disallowed language must cost more than switching to any allowed language and back.
        disallowed_scores = (
            scores.min(axis=0, where=allowed, initial=0) - 2 * penalty - 1
        )
        return np.where(allowed, scores, disallowed_scores), allowed


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a model on the full `text` of rows with a non-null `lang`; other columns are ignored.

    Counts are pre-aggregated per task, so each task emits at most one row per model cell. Duplicate
    rows are counted each time, and languages whose texts are all null or contain no letters are
    omitted. Empty input produces a model with no languages.
    """
    add_library_to_worker_path(documents.sparkSession)
    examples = documents.select("lang", "text").filter(col("lang").isNotNull())
    cells_per_language = _MODEL_CELLS // max(
        1, examples.select("lang").distinct().count()
    )
    if cells_per_language < 2**10:
        raise ValueError(
            "there are too many different values of lang for them to be languages"
        )
    num_buckets = 2 ** min(_MAX_BUCKET_BITS, cells_per_language.bit_length() - 1)
    totals = (
        examples.filter(col("text").isNotNull())
        .mapInArrow(
            partial(_count_features, num_buckets),
            "lang string, cell bigint, cnt bigint",
        )
        .groupBy("lang", "cell")
        .agg(F.sum("cnt").alias("cnt"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), num_buckets + _CLASS_COUNT), np.float32)
    language_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[language_indices, totals["cell"].to_numpy()] = totals["cnt"].to_numpy()

    ngram_freqs, script_freqs = (
        part / part.sum(axis=1)[:, None] for part in np.hsplit(counts, [num_buckets])
    )
    background = ngram_freqs.sum(axis=0) / max(1, len(languages))
    lift = np.divide(
        ngram_freqs, background, out=np.ones_like(ngram_freqs), where=background > 0
    )
    # Each letter is scored once per n-gram order, so divide the weight by the number of orders.
    weights = np.log((1 - _BACKGROUND_WEIGHT) * lift + _BACKGROUND_WEIGHT) * (
        _UNITS / _NGRAM_ORDERS
    )
    return LanguageModel(
        tuple(languages.to_pylist()),
        weights.astype(np.int16),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def viterbi_path(scores: np.ndarray, penalty: int) -> np.ndarray:
    """Return the Viterbi path of a state-by-step score matrix as rows of run starts, ends and states.

    The switch penalty is uniform, so a state's best predecessor is either itself or the top-scoring
    state. The recurrence therefore reduces to a running maximum, which is iterated until an
    additional switch no longer improves the scores.
    """
    trellis = np.empty_like(scores)
    prev_chunk_scores = np.zeros(len(scores), scores.dtype)
    for chunk_start in range(0, scores.shape[1], _CHUNK_WORDS):
        chunk = slice(chunk_start, chunk_start + _CHUNK_WORDS)
        prefix_sums = scores[:, chunk].cumsum(axis=1)
        entry_scores = np.empty_like(prefix_sums)
        entry_scores[:, 0] = np.maximum(
            prev_chunk_scores, prev_chunk_scores.max() - penalty
        )
        max_scores = (prefix_sums + entry_scores[:, :1]).max(axis=0)
        while True:
            entry_scores[:, 1:] = max_scores[:-1] - penalty - prefix_sums[:, :-1]
            path_scores = prefix_sums + np.maximum.accumulate(entry_scores, axis=1)
            prev_max_scores = max_scores
            max_scores = path_scores.max(axis=0)
            if (prev_max_scores == max_scores).all():
                break
        trellis[:, chunk], prev_chunk_scores = path_scores, path_scores[:, -1]

    run_starts = np.zeros_like(trellis)
    run_starts[:, 1:] = (trellis < trellis.max(axis=0) - penalty)[:, :-1] * np.arange(
        1, trellis.shape[1]
    )
    run_starts = np.maximum.accumulate(run_starts, axis=1)
    path, end = [], trellis.shape[1]
    while end:
        state = trellis[:, end - 1].argmax()
        path.append((run_starts[state, end - 1], end, state))
        end = path[-1][0]
    return np.array(path[::-1]).T


class _Words:
    """Word spans for a block of texts. A word is a run of letters and their combining marks."""

    def __init__(self, texts: list[str]) -> None:
        self.characters = CharacterBuffer(texts)
        self.classes = self.characters.classes(_CHARACTER_CLASSES)
        is_mark = self.classes == _MARK
        mark_starts, mark_ends = runs(is_mark)
        self.classes[is_mark] = np.repeat(
            self.classes[mark_starts - 1], mark_ends - mark_starts
        )
        self.inside = self.classes > 0
        self.starts, self.ends = runs(self.inside)
        self.lengths = self.ends - self.starts

    def buckets(self, num_buckets: int) -> np.ndarray:
        """Return unigram, bigram and trigram hash buckets, indexed by n-gram order and letter."""
        # Word boundaries are encoded as 1. The multipliers are arbitrary odd, well-mixed constants.
        symbols = self.characters.lowered * self.inside + np.uint32(1)
        unigrams = symbols[1:-1] * np.uint32(0x9E3779B1)
        bigrams = unigrams + symbols[:-2] * np.uint32(0x85EBCA77)
        trigrams = bigrams + symbols[2:] * np.uint32(0xC2B2AE3D)
        hashes = np.stack([unigrams, bigrams, trigrams]).take(
            np.flatnonzero(self.inside) - 1, axis=1
        )
        return (hashes >> np.uint32(33 - num_buckets.bit_length())).astype(np.intp)


def _count_features(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language: n-gram buckets first, then letters per script."""
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(buckets + _CLASS_COUNT, np.int64)
    )
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            feature_counts = counts[lang.as_py()]
            for texts in iter_text_blocks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                words = _Words(texts)
                np.add.at(feature_counts, words.buckets(buckets).ravel(), 1)
                np.add.at(
                    feature_counts[buckets:], words.classes[words.starts], words.lengths
                )
    for lang, feature_counts in counts.items():
        nonzero = np.flatnonzero(feature_counts)
        columns = {
            "lang": pa.repeat(lang, len(nonzero)),
            "cell": nonzero,
            "cnt": feature_counts[nonzero],
        }
        yield pa.record_batch(columns)
