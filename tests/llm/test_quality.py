import math
import zlib

import numpy as np
import pytest

from firstsight.functions.frames import create_local_df
from firstsight.llm.quality import FtrlOptimizer, train_quality_model
from firstsight.llm.queries import quality_scores
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_words,
    read_sample_table,
    text_of,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def make_corrupted_text(seed: object) -> str:
    """Return synthetic text, deliberately corrupted by repeating each word."""
    return text_of(*([word] * 12 for word in generate_words(seed, 8)))


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (
            doc_id,
            (
                text_of(generate_words(doc_id, 80))
                if doc_id % 3
                else make_corrupted_text(doc_id)
            ),
        )
        for doc_id in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)] + [
        (None, 1),
        (5, None),
        (7, 1),
        (999, 0),
    ]
    return make_documents(spark, rows), create_local_df(spark, labels, LABEL_SCHEMA)


def test_ftrl_follows_per_coordinate_update_rule():
    optimizer = FtrlOptimizer(alpha=0.3, beta=1.0, l1=0.1, l2=0.5, epochs=3)
    labeled_vectors = [
        (1, {0: 1.0, 1: 0.5}),
        (0, {0: 1.0, 2: 2.0}),
        (1, {1: 1.0, 3: 0.01}),
    ]
    z, n = [0.0] * 4, [0.0] * 4

    def weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.1
            else -(z[i] - math.copysign(0.1, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.3 + 0.5)
        )

    for label, vector in labeled_vectors * 3:
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in vector.items()))) - label
        )
        for i, x in vector.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.3 * weight(i)
            n[i] += (error * x) ** 2

    learned_weights = optimizer.learn(
        [
            (label, np.array(list(v)), np.array(list(v.values())))
            for label, v in labeled_vectors
        ]
    )
    assert learned_weights[:4] == pytest.approx([weight(i) for i in range(4)])
    assert learned_weights[3] == 0


def test_predicts_held_out_labels(spark, large_sample_dir):
    scored = collect_by_id(quality_scores(spark, large_sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    held_out = [
        label
        for label in read_sample_table(large_sample_dir, "labels")
        if scored[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            scored[label["doc_id"]].predicted == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.98


def test_edge_case_rows_are_scored_by_text(spark, examples):
    clean_text = text_of(generate_words("new", 60))
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, make_corrupted_text("new")),
        (2, None),
        (3, " "),
        (4, text_of(generate_words("long", 300_000))),
    ]
    scored_df = train_quality_model(*examples).scored(make_documents(spark, rows))
    assert scored_df.columns.count("score") == 1 and "a.b" in scored_df.columns
    scores = [row.score for row in scored_df.collect()]
    assert scores[0] == scores[1] > 0.7 > 0.3 > scores[2]
    assert 0 < scores[3] == scores[4] < 1 and scores[5] > 0.7


def test_training_sample_size_is_bounded(examples):
    docs_df, labels_df = examples
    assert train_quality_model(docs_df.union(docs_df), labels_df).example_count == 90
    assert 19 <= train_quality_model(*examples, max_examples=20).example_count <= 20


def test_model_without_training_data_gives_neutral_scores_and_accepts_all(
    spark, examples
):
    model = train_quality_model(
        make_documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert {row.score for row in model.scored(examples[0]).collect()} == {0.5}
    assert examples[0].where(model.accepts()).count() == 90
    assert model.scored(make_documents(spark, [])).collect() == []
