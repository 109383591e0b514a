"""Text quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Uses the FTRL-Proximal update from McMahan et al., "Ad click prediction: a view from the trenches", 2013. One model is
trained per shard of the examples in parallel, and their weights are averaged.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from firstsight.llm.arrays import (
    mix_hash64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
)
from firstsight.llm.batches import (
    Columns,
    to_list_array,
    computed,
    with_computed_columns,
)
from firstsight.llm.corpus import materialize_and_clean_shuffle
from firstsight.llm.words import TokenizedTexts, ngram_hashes
from firstsight.operators.joins import prefilter_by_keys

FEATURE_BITS = 20
BIAS_INDEX = 1 << FEATURE_BITS
NGRAM_SIZES = (1, 2)
EXAMPLES_PER_SHARD = 1000
QUALITY_THRESHOLD = 0.7

# Character classes for word shape features. Other ASCII bytes map to "#", and non-ASCII bytes map to "a".
SHAPE_CLASSES = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "0": string.digits,
    ".": ".,;:",
    "!": "!?",
}
BYTE_SHAPES = np.array(
    [
        ord(
            next(
                (shape for shape, chars in SHAPE_CLASSES.items() if chr(byte) in chars),
                "#",
            )
        )
        for byte in range(128)
    ]
    + [ord("a")] * 128,
    np.uint8,
)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a per-coordinate learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 6

    def weights(
        self, linear_acc: np.ndarray, squared_grad_acc: np.ndarray
    ) -> np.ndarray:
        """Return the weights that minimise the linearised past losses plus the regularisation terms."""
        soft_thresholded = np.clip(linear_acc, -self.l1, self.l1) - linear_acc
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_acc)) / self.alpha + self.l2
        )

    def learn(self, examples: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
        """Train on sparse (label, feature indices, values) examples for ``epochs`` passes and return the weights."""
        linear_acc = np.zeros(BIAS_INDEX + 1)
        squared_grad_acc = np.zeros(BIAS_INDEX + 1)
        for label, features, values in examples * self.epochs:
            z = linear_acc[features]
            n = squared_grad_acc[features]
            weights = self.weights(z, n)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            squared_grad_acc[features] = new_n = n + gradient**2
            linear_acc[features] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
        return self.weights(linear_acc, squared_grad_acc)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hashed feature plus the bias: 4 MB regardless of training set size."""

    weights: Broadcast
    example_count: int

    def scored(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability of label 1.

        The score depends only on ``text``, so duplicate rows get the same score and nulls in other columns have no
        effect. A text with no words is scored on the bias alone. A model with no training examples always returns 0.5.
        """
        return with_computed_columns(
            docs, "text", _make_scorer(self.weights), "score double"
        )

    def accepts(self, threshold: float = QUALITY_THRESHOLD) -> Column:
        """Return a predicate for ``text`` scoring at least ``threshold``. With no training examples, all rows pass."""
        if not self.example_count:
            return lit(True)
        return (
            computed("text", _make_scorer(self.weights), "score double")["score"]
            >= threshold
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a model to predict ``label`` (0 or 1) from ``text``, joining ``docs`` to ``labels`` on ``doc_id``.

    At most ``max_examples`` labelled ids are sampled, by hash. Null ids and labels are ignored. Duplicate ids are
    reduced to one example using the minimum label and the maximum text.
    """
    id_hash = xxhash64("doc_id")
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sample = materialize_and_clean_shuffle(
        valid_labels.orderBy(id_hash).limit(max_examples), "labels"
    )
    num_shards = max(1, math.ceil(sample.count() / EXAMPLES_PER_SHARD))
    sampled_docs = prefilter_by_keys(
        docs.select("doc_id", "text"), sample, ["doc_id"], at_most=max_examples
    )
    texts = sampled_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    vectors = with_computed_columns(
        texts,
        "text",
        _build_sparse_vectors,
        "features array<int>, strengths array<float>",
    ).drop("text")
    examples = vectors.join(sample, "doc_id").withColumns(
        {"draw": id_hash, "shard": pmod(id_hash, lit(num_shards))}
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        rows = zip(
            shard["label"].to_pylist(),
            shard["features"].to_numpy(),
            shard["strengths"].to_numpy(),
        )
        weights = optimizer.learn(list(rows))
        features = np.union1d(np.flatnonzero(weights), [BIAS_INDEX])
        example_counts = np.full(len(features), len(shard))
        return pa.table(
            {
                "feature": features,
                "weight": weights[features] * len(shard),
                "votes": example_counts,
            }
        )

    shard_weights = examples.groupBy("shard").applyInArrow(
        train_shard, "feature bigint, weight double, votes bigint"
    )
    sums = (
        shard_weights.groupBy("feature")
        .agg(F.sum("weight").alias("weight"), F.sum("votes").alias("votes"))
        .toArrow()
    )
    example_count = int(sums["votes"].to_numpy().max(initial=0))
    avg_weights = np.zeros(BIAS_INDEX + 1, np.float32)
    avg_weights[sums["feature"].to_numpy()] = sums["weight"].to_numpy() / max(
        example_count, 1
    )
    return QualityModel(
        docs.sparkSession.sparkContext.broadcast(avg_weights), example_count
    )


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _hash_word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: leading and trailing byte classes, length bucket, and whether it repeats the prior word.

    Shape features let a few examples of all-caps text, symbol runs or repeated words generalise to other words.
    """
    first, last = words.starts, words.ends - 1
    shape_features = np.zeros((len(words), 8), np.uint8)
    for column, position in enumerate(
        (first, np.minimum(first + 1, last), np.maximum(last - 1, first), last)
    ):
        shape_features[:, column] = BYTE_SHAPES[words.data[position]]
    shape_features[:, 4] = np.minimum((last - first + 3) // 4, 3)
    shape_features[1:, 5] = hashes[1:] == hashes[:-1]
    shape_features[words.offsets[:-1][words.counts > 0], 5] = 0
    return mix_hash64(shape_features.view(np.uint64)[:, 0])


def _extract_feature_families(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text index, feature index, value) arrays for each word and shape n-gram family, L2-normalised per text."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    shapes = _hash_word_shapes(words, hashes)
    for size in NGRAM_SIZES:
        counts = words.window_counts(size)
        starts = words.window_starts(size)
        text_bits = (
            offsets_to_parent_indices(lengths_to_offsets(counts)) << FEATURE_BITS
        )
        for tokens in (hashes, shapes):
            keys = np.sort(
                text_bits
                | (ngram_hashes(tokens, size)[starts] >> 64 - FEATURE_BITS).view(
                    np.int64
                )
            )
            run_starts = find_run_starts(keys)
            text_idx = keys[run_starts] >> FEATURE_BITS
            feature_idx = keys[run_starts] & BIAS_INDEX - 1
            yield text_idx, feature_idx, np.sqrt(
                np.diff(run_starts, append=len(keys)) / counts[text_idx]
            )


def _build_sparse_vectors(texts: pa.Array) -> Columns:
    biases = np.arange(len(texts)), np.full(len(texts), BIAS_INDEX), np.ones(len(texts))
    text_idx, feature_idx, values = map(
        np.concatenate, zip(biases, *_extract_feature_families(texts))
    )
    keys, inverse = np.unique(
        text_idx * (BIAS_INDEX + 1) + feature_idx, return_inverse=True
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * (BIAS_INDEX + 1))
    return to_list_array(keys % (BIAS_INDEX + 1), offsets), to_list_array(
        np.bincount(inverse, values), offsets
    )


def _make_scorer(weights: Broadcast):
    def score_batch(texts: pa.Array) -> Columns:
        dot_products = (
            np.bincount(text_idx, weights.value[feature_idx] * values, len(texts))
            for text_idx, feature_idx, values in _extract_feature_families(texts)
        )
        return [_sigmoid(sum(dot_products) + weights.value[BIAS_INDEX])]

    return score_batch
