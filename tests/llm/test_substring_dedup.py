import random

import pytest

from firstsight.functions.frames import create_local_df
from firstsight.llm.queries import repeated_span_removal
from firstsight.llm.statements import REPEATED_SPAN_REMOVAL_SQL
from firstsight.llm.substring_dedup import remove_repeated_spans, build_unitigs
from tests.compare import collect_rows
from tests.llm.corpora import (
    assert_matches_statement,
    collect_by_id,
    make_documents,
    generate_words,
    text_of,
)


def deduplicate_by_brute_force(docs: list[list[str]], k: int) -> list[list[str]]:
    seen, results = set(), []
    for words in docs:
        windows = [tuple(words[pos : pos + k]) for pos in range(len(words) - k + 1)]
        duplicate_positions = {
            pos + offset
            for pos, window in enumerate(windows)
            if window in seen
            for offset in range(k)
        }
        results.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
        seen.update(windows)
    return results


@pytest.mark.parametrize("fingerprint_bits", [56, 9], ids=["distinct", "colliding"])
def test_result_matches_brute_force_regardless_of_fingerprint_collisions(
    spark, fingerprint_bits
):
    rng = random.Random(7)
    docs = [
        rng.choices("abcdeF", [6, 3, 2, 1, 1, 1], k=rng.randint(0, 45))
        for _ in range(80)
    ]
    rows = [(3 * i - 100, text_of(words)) for i, words in enumerate(docs)]
    actual = collect_by_id(
        remove_repeated_spans(
            make_documents(spark, rng.sample(rows, len(rows))), 5, fingerprint_bits
        )
    )
    for (doc_id, _), words, expected in zip(
        rows, docs, deduplicate_by_brute_force(docs, 5)
    ):
        assert (actual[doc_id].text.split(), *actual[doc_id][2:4]) == (
            expected,
            len(words),
            len(words) - len(expected),
        )


def test_unitigs_end_at_gaps_and_branches_but_not_where_a_walk_leaves_the_graph(spark):
    walks = [
        (10, 0, 1, 0, 20),
        (11, 7, 1, 5, 5),
        (12, 0, 1, 12, 3),
        (12, 3, 2, 4, 6),
        (13, 0, 1, 30, 2),
    ]
    walks_df = create_local_df(
        spark,
        walks,
        "doc_id bigint, start int, source bigint, source_start int, edges int",
    )
    unitigs_df = build_unitigs(walks_df.selectExpr("*", "0 AS section"))
    assert collect_rows(unitigs_df, "source", "head", "tail") == [
        (1, 0, 15),
        (1, 15, 20),
        (1, 30, 32),
        (2, 4, 10),
    ]


def test_edge_case_rows(spark):
    passage = generate_words("passage", 13)
    long_doc = generate_words("long", 100_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, text_of(passage, passage)),
        (3, text_of(passage, passage)),
        (None, "nameless"),
    ]
    rows += [
        (4, "Before\t" + "\n".join(passage) + "  after\n"),
        (5, text_of(passage[:12])),
    ]
    rows += [
        (6, text_of(passage).upper()),
        (7, text_of(long_doc)),
        (8, text_of(["new"], long_doc[1:])),
    ]
    actual = collect_by_id(remove_repeated_spans(make_documents(spark, rows)))
    assert {doc_id: row[1:] for doc_id, row in actual.items() if row.n_removed} == {
        4: ("Before\tafter\n", 15, 13, [(1, 13)]),
        8: ("new ", 100_000, 99_999, [(1, 99_999)]),
    }
    assert all(
        actual[doc_id].text == (text or "")
        for doc_id, text in rows
        if doc_id not in (None, 4, 8)
    )
    assert None not in actual


def test_empty_table(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        repeated_span_removal(spark, sample_dir), REPEATED_SPAN_REMOVAL_SQL, sample_dir
    )
