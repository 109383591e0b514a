from itertools import pairwise, product

import numpy as np
import pytest

from firstsight.llm.arrays import lengths_to_offsets
from firstsight.llm.languages import identify_languages, train_language_profiles
from firstsight.llm.queries import language_labels
from firstsight.llm.viterbi import viterbi
from tests.llm.corpora import collect_by_id, make_documents, read_sample_table

LABELLED_SCHEMA = "lang string, text string"
ENGLISH = "The weather was thoroughly nice, and they walked through the town with their children that night."
GERMAN = "Das Wetter war sehr schön, und sie gingen mit ihren Kindern abends durch die kleine Stadt zurück."
RUSSIAN = "Погода была хорошая, и они гуляли по городу с детьми."
JAPANESE = "天気が良かったので、子供たちと町を歩きました。"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN), ("ja", JAPANESE)]
    rows += [(None, "ohne"), ("en", None), ("xx", "1")]
    return train_language_profiles(make_documents(spark, rows, LABELLED_SCHEMA))


@pytest.mark.parametrize("penalty", [0.0, 0.7, 2.0, 50.0])
def test_viterbi_finds_highest_scoring_path(penalty):
    offsets = lengths_to_offsets([5, 0, 1, 7, 5, 2])
    priors = np.log([0.5, 0.3, 0.2])
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 3))
    labels = viterbi(scores, offsets, priors, penalty)

    def score_path(path, start: int) -> float:
        switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            priors[path[0]]
            + scores[np.arange(len(path)) + start, list(path)].sum()
            - penalty * switches
        )

    for start, end in pairwise(np.unique(offsets)):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == pytest.approx(best_score)


@pytest.mark.parametrize("penalty", [0.0, 3.0, 1000.0])
@pytest.mark.parametrize("lane", [1, 7, 64])
def test_viterbi_labels_are_independent_of_chunk_size(penalty, lane):
    offsets = lengths_to_offsets([300, 0, 64, 1, 129])
    priors = np.log([0.5, 0.3, 0.2])
    scores = np.random.default_rng(2).normal(size=(offsets[-1], 3))
    unchunked_labels = viterbi(scores, offsets, priors, penalty, lane=300)
    assert (
        viterbi(scores, offsets, priors, penalty, lane).tolist()
        == unchunked_labels.tolist()
    )


def test_segments_multilingual_text_into_language_spans(spark, profiles):
    segments = [
        ("de", GERMAN),
        ("en", f"{ENGLISH} Stadt {ENGLISH}"),
        ("ru", "незнакомое"),
        ("ja", JAPANESE),
    ]
    text = "12 " + "\n".join(segment for _, segment in segments)
    (row,) = identify_languages(make_documents(spark, [(1, text)]), profiles).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "en" and 0.5 < row.score < 0.7


def test_handles_edge_case_rows(spark, profiles):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … !?"),
        (None, RUSSIAN),
        (4, GERMAN),
        (4, GERMAN),
        (5, f"{ENGLISH} " * 3000),
    ]
    actual = identify_languages(
        make_documents(spark, [*rows, (6, "ελληνικά")]), profiles
    ).collect()
    assert [row.lang_pred for row in actual[:-1]] == [
        "und",
        "und",
        "und",
        "ru",
        "de",
        "de",
        "en",
    ]
    assert [(row.score, row.spans) for row in actual[:3]] == [(0, [])] * 3
    assert actual[-1].lang_pred in profiles.languages and actual[-1].score < 0.5
    assert profiles.languages == ["de", "en", "ja", "ru"]


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = train_language_profiles(make_documents(spark, [], LABELLED_SCHEMA))
    (row,) = identify_languages(
        make_documents(spark, [(1, ENGLISH)]), empty_profiles
    ).collect()
    assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert identify_languages(make_documents(spark, []), profiles).collect() == []


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions = collect_by_id(language_labels(spark, sample_dir))
    held_out_docs = [
        doc
        for doc in read_sample_table(sample_dir, "documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]].lang_pred == doc["lang"]
                for doc in held_out_docs
            ]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
