"""Language identification for mixed-language texts.

Each word's script determines its candidate languages, which are scored on character n-grams. Viterbi decoding then
finds the best label sequence, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firstsight.functions.frames import collect_bounded
from firstsight.llm.arrays import (
    GOLDEN_RATIO_64,
    Groups,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    segment_sums,
)
from firstsight.llm.batches import (
    Columns,
    to_list_array,
    map_slabs,
    with_computed_columns,
)
from firstsight.llm.corpus import materialize_and_clean_shuffle
from firstsight.llm.scripts import NO_LETTER, SCRIPT_COUNT, build_script_lookup
from firstsight.llm.viterbi import viterbi
from firstsight.llm.words import SPACE, TokenizedTexts

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
FEATURE_BITS = 17
NO_FEATURE = 1 << FEATURE_BITS
FIRST_SCRIPT_FEATURE = NO_FEATURE + 1
# The model takes half a megabyte per language and is broadcast.
MAX_LANGUAGES = 200
# A language uses a script if that script accounts for more than this fraction of its letters.
MIN_SCRIPT_RATIO = 0.01
# Weight of the cross-language mean frequencies when smoothing each language's frequencies.
SMOOTHING = 0.01
# The maximum per-word penalty for a candidate language, and the penalty for a language that does not use the script.
WORD_EVIDENCE_LIMIT = 8.0
EXCLUSION_PENALTY = 1000.0
# Batch size limit for labelling: bytes of text times the number of languages.
LABELLING_BUDGET = 24 << 20

RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


class WordCodePoints:
    """The distinct words of a batch, lowercased and stored as a flat code point array with a space around each word."""

    def __init__(self, words: TokenizedTexts, script_of: np.ndarray):
        self.groups = Groups(words.hashes())
        code_points = np.frombuffer(
            f" {words.spelled(self.groups.examples)}".lower().encode("utf-32-le"),
            np.uint32,
        )
        self.offsets = np.flatnonzero(code_points == SPACE)
        self.scripts = script_of[code_points[:-1]]
        # Keep non-ASCII non-letters, because many scripts encode vowels as combining marks.
        self._points = np.where(
            (self.scripts != NO_LETTER) | (code_points[:-1] > 127),
            code_points[:-1],
            SPACE,
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield the hashed n-gram at each position, one array per size. N-grams with an interior space are masked."""
        size = len(self._points)
        padded = np.pad(self._points, (0, MAX_NGRAM_SIZE), constant_values=SPACE)
        hashes = np.zeros(size, np.uint64)
        has_inner_space = np.zeros(size, bool)
        is_blank = np.ones(size, bool)
        for shift in range(MAX_NGRAM_SIZE):
            last_chars = padded[shift : shift + size]
            hashes += last_chars
            hashes *= GOLDEN_RATIO_64
            is_blank &= last_chars == SPACE
            yield np.where(
                has_inner_space | is_blank,
                NO_FEATURE,
                (hashes >> 64 - FEATURE_BITS).view(np.int64),
            )
            has_inner_space |= (last_chars == SPACE) & (shift > 0)


@dataclass(frozen=True)
class LanguageProfiles:
    """Model parameters with one column per language: log ``priors``, ``ngrams`` log frequencies and a script mask."""

    languages: list[str]
    priors: np.ndarray
    ngrams: np.ndarray
    writes: np.ndarray
    script_of: np.ndarray

    def word_scores(self, vocab: WordCodePoints) -> np.ndarray:
        """Return each distinct word's log-likelihood score per language, relative to its best candidate language."""
        position_scores = sum(
            self.ngrams.take(features, axis=0) for features in vocab.features()
        )
        scores = segment_sums(position_scores, vocab.offsets) / MAX_NGRAM_SIZE
        candidates = self.writes[np.maximum.reduceat(vocab.scripts, vocab.offsets[:-1])]
        candidates |= ~candidates.any(axis=1, keepdims=True)
        scores -= np.where(candidates, scores, -np.inf).max(axis=1, keepdims=True)
        return np.where(
            candidates, np.maximum(scores, -WORD_EVIDENCE_LIMIT), -EXCLUSION_PENALTY
        )


def train_language_profiles(examples: DataFrame) -> LanguageProfiles:
    """Count character n-grams and scripts in every ``text`` labelled with a ``lang``. Rows are not deduplicated."""
    script_lookup = build_script_lookup()
    scripts_broadcast = examples.sparkSession.sparkContext.broadcast(script_lookup)

    def count_batch_features(rows: pa.RecordBatch) -> Columns:
        langs = pc.unique(rows["lang"])
        texts_by_lang = (
            rows["text"].filter(pc.equal(rows["lang"], lang)) for lang in langs
        )
        features, counts = zip(
            *(
                _count_features(texts, scripts_broadcast.value)
                for texts in texts_by_lang
            )
        )
        lang_indices = offsets_to_parent_indices(
            lengths_to_offsets(list(map(len, features)))
        )
        return (
            langs.take(lang_indices),
            np.concatenate(features),
            np.concatenate(counts),
        )

    labelled = examples.select("lang", "text").where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    partial_counts = map_slabs(
        labelled,
        count_batch_features,
        "lang string, feature int, count double",
        slab_bytes=12 << 20,
    )
    totals = materialize_and_clean_shuffle(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count")),
        "ngram-counts",
    )
    langs_with_letters = (
        totals.where(col("feature") >= FIRST_SCRIPT_FEATURE).select("lang").distinct()
    )
    languages = sorted(
        row.lang
        for row in collect_bounded(langs_with_letters, "languages", MAX_LANGUAGES)
    ) or [UNDETERMINED]

    table = totals.where(col("lang").isin(languages)).toArrow()
    counts = np.zeros((FIRST_SCRIPT_FEATURE + SCRIPT_COUNT, len(languages)), np.float32)
    counts[
        table["feature"].to_numpy(),
        pc.index_in(table["lang"], pa.array(languages)).to_numpy(),
    ] = table["count"]
    ngram_counts = counts[:FIRST_SCRIPT_FEATURE]
    letter_counts = counts[FIRST_SCRIPT_FEATURE:]
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    mean_frequencies = frequencies.mean(axis=1, keepdims=True)
    return LanguageProfiles(
        languages,
        priors=np.log((letter_counts.sum(axis=0) + 1) / (letter_counts.sum() + 1)),
        ngrams=np.log(
            frequencies / np.where(mean_frequencies > 0, mean_frequencies, 1)
            + SMOOTHING
        ),
        writes=letter_counts > MIN_SCRIPT_RATIO * letter_counts.sum(axis=0),
        script_of=script_lookup,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, replacing any existing columns with those names.

    ``spans`` lists the single-language segments as end-exclusive character offsets. ``lang_pred`` is the language with
    the most letters, with ties broken alphabetically. ``score`` is its fraction of the letters times the confidence in
    its spans. A text without letters, or any text if the profiles are empty, gets "und", 0 and no spans.
    Each row is classified on ``text`` alone, so duplicate rows and nulls in other columns pass through.
    """
    profiles_broadcast = docs.sparkSession.sparkContext.broadcast(vars(profiles))

    def identify(texts: pa.Array) -> Columns:
        return _identify_batch(
            texts, LanguageProfiles(**profiles_broadcast.value), switch_penalty
        )

    return with_computed_columns(
        docs,
        "text",
        identify,
        RESULT_SCHEMA,
        LABELLING_BUDGET // max(len(profiles.languages), 4),
    )


def _count_features(
    texts: pa.Array, script_of: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vocab = WordCodePoints(TokenizedTexts(texts), script_of)
    weights = np.repeat(vocab.groups.sizes.astype(float), np.diff(vocab.offsets))
    ngram_counts = sum(
        np.bincount(features, weights, FIRST_SCRIPT_FEATURE)
        for features in vocab.features()
    )
    counts = np.concatenate(
        [ngram_counts, np.bincount(vocab.scripts, weights, SCRIPT_COUNT)]
    )
    counts[[NO_FEATURE, FIRST_SCRIPT_FEATURE + NO_LETTER]] = 0
    return np.flatnonzero(counts), counts[counts > 0]


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> Columns:
    words = TokenizedTexts(texts)
    vocab = WordCodePoints(words, profiles.script_of)
    letter_counts = segment_sums(vocab.scripts != NO_LETTER, vocab.offsets)
    words_with_letters = np.flatnonzero(letter_counts[vocab.groups.inverse])
    vocab_ids = vocab.groups.inverse[words_with_letters]
    offsets = np.searchsorted(words_with_letters, words.offsets)
    scores = profiles.word_scores(vocab).take(vocab_ids, axis=0)
    labels = viterbi(scores, offsets, profiles.priors, switch_penalty)

    text_indices = offsets_to_parent_indices(offsets)
    langs = np.array(profiles.languages, object)
    letters_by_lang = np.bincount(
        text_indices * len(langs) + labels,
        letter_counts[vocab_ids],
        len(texts) * len(langs),
    )
    letters_by_lang = letters_by_lang.reshape(len(texts), len(langs))
    predicted = letters_by_lang.argmax(axis=1)
    scores[labels != predicted[text_indices]] = 0
    logits = segment_sums(scores, offsets).astype(float) + profiles.priors
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(texts)), predicted] / odds.sum(axis=1)
    letter_ratio = (
        letters_by_lang.max(axis=1)
        / np.maximum(letters_by_lang.sum(axis=1), 1)
        * profiles.writes.any()
    )

    first_words = find_run_starts(text_indices, labels)
    last_words = np.append(first_words, len(labels))[1:] - 1
    first_words, last_words = (
        indices[letter_ratio[text_indices[indices]] > 0]
        for indices in (first_words, last_words)
    )
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            words.text_starts[text_indices[first_words]],
            words.starts[words_with_letters[first_words]],
            words.ends[words_with_letters[last_words]],
        )
    )
    fields = (
        starts - text_starts,
        ends - text_starts,
        pa.array(langs[labels[first_words]], pa.string()),
    )
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    span_offsets = np.searchsorted(first_words, offsets)
    return (
        np.where(letter_ratio > 0, langs[predicted], UNDETERMINED),
        letter_ratio * confidence,
        to_list_array(spans, span_offsets),
    )
