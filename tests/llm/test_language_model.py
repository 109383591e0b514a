import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from firstsight.llm.language_model import FALLBACK_DISCOUNT, score_texts
from firstsight.llm.queries import text_likelihoods
from tests.compare import collect_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_words,
    read_sample_table,
    text_of,
)

START, END = "start of text", "end of text"


def tokenize_text(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), END]


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated Kneser-Ney that follows the recursive definition directly."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(ngram[1:] for ngram in self.counts[size + 1])
        self.after = defaultdict(list)
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.after[ngram[:-1]].append(count)
        counts_of_counts = {
            size: Counter(counts.values()) for size, counts in self.counts.items()
        }
        self.discounts = {
            size: n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else FALLBACK_DISCOUNT
            for size, n in counts_of_counts.items()
        }

    def ngrams(self, text: str) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize_text(text)
        return list(zip(*(padded[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        successor_counts = self.after[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not successor_counts:
            return lower_order_prob
        return (
            max(self.counts[len(ngram)][ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        ) / sum(successor_counts)

    def score(self, text: str) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_kneser_ney_model(spark, order):
    rng = random.Random(8)
    vocabulary = ["The", "the", "É", "é", *generate_words("vocabulary", 150)]
    weights = [1 / (rank + 1) ** 1.5 for rank in range(len(vocabulary))]
    texts = [
        text_of(rng.choices(vocabulary, weights, k=rng.choice([0, 1, 2, 30, 200])))
        for _ in range(60)
    ]
    model = ReferenceKneserNeyModel(texts[:40], order)
    outcomes = [word for (word,) in model.counts[1]] + ["unknown"]
    assert sum(
        model.probability((b"the",) * (order - 1) + (word,)) for word in outcomes
    ) == pytest.approx(1)

    actual = collect_by_id(
        score_texts(make_documents(spark, enumerate(texts)), col("doc_id") < 40, order)
    )
    assert [actual[doc_id].score for doc_id in range(60)] == pytest.approx(
        list(map(model.score, texts))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "A c"),
        (4, text_of(generate_words("long", 300_000))),
    ]
    actual = collect_rows(score_texts(make_documents(spark, rows), col("doc_id") < 4))
    expected_counts = [
        (1, 1, 1, 8),
        (2, 1, 1, 8),
        (3, 3, 3, 8),
        (3, 3, 3, 8),
        (4, 300_001, 1, 8),
        (None, 3, 2, 8),
    ]
    assert [row[:4] for row in actual] == expected_counts
    assert actual[0][4] == pytest.approx(math.log10(5 / 12))
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_handles_empty_training_set_and_empty_input(spark):
    assert collect_rows(
        score_texts(make_documents(spark, [(1, "a b")]), lit(False), 2)
    ) == [(1, 3, 0, 0, 0.0, 0.0)]
    assert score_texts(make_documents(spark, []), lit(True), 2).collect() == []


def test_sample_corpus_unigram_stats_match_and_model_beats_baseline(spark, sample_dir):
    tokens_by_id = {
        doc["doc_id"]: tokenize_text(doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    actual = collect_by_id(text_likelihoods(spark, sample_dir))
    for doc_id, tokens in tokens_by_id.items():
        baseline_score = pytest.approx(
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            )
        )
        assert actual[doc_id][1:6] == (
            doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            baseline_score,
        )
    assert (
        sum(actual[doc_id].score - actual[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )
