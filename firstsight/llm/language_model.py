"""Score texts with an unpruned Kneser-Ney n-gram model of the corpus, represented as a weighted backoff automaton.

The model grows with the corpus, so it stays distributed. Counts are aggregated across blocks of documents, highest
order first. Each block then builds and traverses only the states and arcs that are reachable from its own texts.
The smoothing is the interpolated form in Chen and Goodman, "An empirical study of smoothing techniques", 1998.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from firstsight.llm.arrays import (
    GOLDEN_RATIO_64,
    Groups,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from firstsight.llm.backoff_automaton import ROOT_STATE, BackoffAutomaton
from firstsight.llm.batches import Columns, flat_map_rows
from firstsight.llm.tallies import (
    Values,
    unpack_block,
    pack_blocks,
    decode_responses,
    aggregate_by_key,
)
from firstsight.llm.words import LOWERCASE_TABLE, TokenizedTexts

# Hashes of the start- and end-of-text markers. START is only used as context; END is a regular token.
START, END = mix_hash64(np.arange(2))
FALLBACK_DISCOUNT = 0.75

RESULT_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


class NgramCounts(NamedTuple):
    """The counts aggregated for each n-gram.

    ``count`` is the occurrence count at the highest order, and the continuation count (distinct preceding tokens) at
    lower orders. ``followers`` and ``mass`` are the number and the summed counts of the n-grams that extend this one.
    To avoid double counting, each extension is reported only by the block that owns it.
    """

    count: np.ndarray
    followers: np.ndarray | None = None
    mass: np.ndarray | None = None
    occurrences: np.ndarray | None = None


class NgramSummary(NamedTuple):
    """Summary statistics over all training n-grams of one size."""

    distinct: int
    mass: int
    once: int
    twice: int
    occurrences: int

    @property
    def discount(self) -> float:
        return (
            self.once / (self.once + 2 * self.twice)
            if self.once and self.twice
            else FALLBACK_DISCOUNT
        )


def score_texts(docs: DataFrame, trains: Column, order: int = 3) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the rows where ``trains`` is true, and score every row.

    Tokens are the ASCII-lowercased words of ``text`` plus an end marker; a null or empty text has only the marker.
    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10
    probabilities: ``base_score`` under an add-one smoothed unigram model and ``score`` under the n-gram model. All
    out-of-vocabulary words are treated as the same unknown token.

    Rows are counted and scored individually, even with duplicate or null ids, and no other column is read. Without
    training rows both scores are 0. N-grams are identified by 64-bit hashes.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    input_df = docs.select(
        "doc_id", "text", coalesce(trains, lit(False)).alias("trains")
    )
    blocks = pack_blocks(
        input_df, lambda rows: len(TokenizedTexts(rows["text"])) + 2 * len(rows)
    )
    summaries = {}
    for size in range(order, 0, -1):
        aggregated = aggregate_by_key(
            blocks,
            partial(_get_local_counts, size=size, order=order),
            _merge_counts,
            _summarize_counts,
        )
        summaries[size] = NgramSummary(*aggregated.summary(len(NgramSummary._fields)))
        blocks = aggregated.attach(blocks, f"answers_{size}")
    return flat_map_rows(
        blocks, partial(_score_block, summaries=summaries), RESULT_SCHEMA
    )


class BlockNgrams:
    """The distinct n-grams of each size in a block, indexed in hash order.

    ``prefixes`` and ``suffixes`` hold the index of each n-gram without its last and its first token, respectively.
    N-grams are truncated at the start marker.
    """

    def __init__(self, block: dict, order: int):
        self.block, self.order = block, order
        rows = unpack_block(block)
        words = TokenizedTexts(rows["text"], LOWERCASE_TABLE)
        self.doc_ids = rows["doc_id"]
        self.offsets = lengths_to_offsets(words.counts + 2)
        starts = self.offsets[:-1]
        tokens = np.full(self.offsets[-1], END)
        tokens[concat_ranges(starts + 1, words.counts)] = words.hashes()
        tokens[starts] = START
        train_mask = np.repeat(
            rows["trains"].to_numpy(zero_copy_only=False), words.counts + 2
        )
        train_mask[starts] = False

        self.keys = {}
        self.occurrences = {}
        self.starts = {}
        self.prefixes = {}
        self.suffixes = {}
        hashes = tokens
        ngram_ids = np.zeros(len(tokens), np.int32)
        for size in range(1, order + 1):
            groups = Groups(hashes)
            self.keys[size], self.starts[size] = groups.keys, groups.inverse[0]
            self.prefixes[size], self.suffixes[size] = (
                ngram_ids[groups.examples - 1],
                ngram_ids[groups.examples],
            )
            ngram_ids = groups.inverse.astype(np.int32)
            if size == 1:
                self.labels = ngram_ids
            if size in (1, order):
                self.occurrences[size] = np.bincount(
                    groups.inverse[train_mask], minlength=len(groups)
                )
            if size < order:
                hashes = mix_hash64(np.roll(hashes, 1) * GOLDEN_RATIO_64 + tokens)
                hashes[starts] = START
        self._answers = {}

    def own_counts(self, size: int) -> Values:
        """Return this block's partial ``NgramCounts``. Lower orders require the totals of the next higher order."""
        if size == self.order:
            return [self.occurrences[size]]
        ngram_count = len(self.keys[size])
        higher_order = self.totals(size + 1)
        owned = np.flatnonzero(self._answers[size + 1].owned & (higher_order.count > 0))
        prefixes = self.prefixes[size + 1][owned]
        suffixes = self.suffixes[size + 1][owned]
        mass = np.bincount(prefixes, higher_order.count[owned], ngram_count).astype(
            np.int64
        )
        counts = [
            np.bincount(suffixes, minlength=ngram_count),
            np.bincount(prefixes, minlength=ngram_count),
            mass,
        ]
        return [*counts, self.occurrences[1]] if size == 1 else counts

    def totals(self, size: int) -> NgramCounts:
        if size not in self._answers:
            self._answers[size] = decode_responses(
                self.own_counts(size), self.block[f"answers_{size}"]
            )
        return NgramCounts(*self._answers[size].totals)


def _get_local_counts(block: dict, size: int, order: int) -> tuple[np.ndarray, Values]:
    ngrams = BlockNgrams(block, order)
    return ngrams.keys[size], ngrams.own_counts(size)


def _merge_counts(groups: Groups, shares: Values) -> Values:
    return list(map(groups.total, shares))


def _summarize_counts(totals: Values) -> list[int]:
    counts = NgramCounts(*totals)
    occurrences = 0 if counts.occurrences is None else counts.occurrences
    terms = NgramSummary(
        counts.count > 0,
        counts.count,
        counts.count == 1,
        counts.count == 2,
        occurrences,
    )
    return [int(np.sum(term)) for term in terms]


def _build_automaton(
    ngrams: BlockNgrams, summaries: dict[int, NgramSummary]
) -> BackoffAutomaton:
    """Build the part of the automaton reachable from a block. States are ordered root first, then by n-gram size."""
    order = ngrams.order
    label_count = len(ngrams.keys[1])
    state_offsets = lengths_to_offsets(
        [1, *(len(ngrams.keys[size]) for size in range(1, order))]
    )
    arcs = []
    arc_targets = []
    arc_weights = []
    failure_targets = [[ROOT_STATE]]
    failure_weights = []
    followers = np.array([summaries[1].distinct])
    mass = np.array([summaries[1].mass])
    probabilities = 1 / (followers + 1)
    labels = np.arange(label_count)
    for size in range(1, order + 1):
        counts = ngrams.totals(size)
        discount = summaries[size].discount
        prefixes = ngrams.prefixes[size]
        suffixes = ngrams.suffixes[size]
        backoff_weights = np.where(
            mass > 0, discount * followers / np.maximum(mass, 1), 1
        )
        discounted = (
            np.maximum(counts.count - discount, 0) / np.maximum(mass, 1)[prefixes]
        )
        probabilities = discounted + backoff_weights[prefixes] * probabilities[suffixes]
        labels = labels if size == 1 else labels[suffixes]
        seen = np.flatnonzero((counts.count > 0) | (size == 1))
        arcs.append(
            (state_offsets[size - 1] + prefixes[seen]) * label_count + labels[seen]
        )
        arc_targets.append(
            state_offsets[size] + seen
            if size < order
            else state_offsets[size - 1] + suffixes[seen]
        )
        arc_weights.append(np.log10(probabilities[seen]))
        failure_weights.append(np.log10(backoff_weights))
        if size < order:
            failure_targets.append(state_offsets[size - 1] + suffixes)
        followers, mass = counts.followers, counts.mass
    start = ngrams.starts[1], state_offsets[order - 1] + ngrams.starts[order - 1]
    tables = map(
        np.concatenate, (arc_targets, arc_weights, failure_targets, failure_weights)
    )
    return BackoffAutomaton(
        order - 1, label_count, *start, pd.Index(np.concatenate(arcs)), *tables
    )


def _score_block(block: dict, summaries: dict[int, NgramSummary]) -> Columns:
    ngrams = BlockNgrams(block, len(summaries))
    unigrams = summaries[1]
    occurrences = ngrams.totals(1).occurrences
    unigram_log_probs = np.log10(
        (occurrences + 1) / (unigrams.occurrences + unigrams.distinct + 1)
    )
    unigram_log_probs[ngrams.starts[1]] = 0
    sum_per_text = partial(segment_sums, offsets=ngrams.offsets)
    return (
        ngrams.doc_ids,
        np.diff(ngrams.offsets) - 1,
        sum_per_text((occurrences > 0)[ngrams.labels]),
        np.full(len(ngrams.doc_ids), unigrams.occurrences),
        sum_per_text(unigram_log_probs[ngrams.labels]),
        sum_per_text(_build_automaton(ngrams, summaries).traverse(ngrams.labels)),
    )
