import random
from os.path import commonprefix

import pytest

from firstsight.functions.frames import create_local_df
from firstsight.llm.line_dedup import remove_repeated_runs
from firstsight.llm.suffix_array import (
    find_longest_previous_matches,
    compute_suffix_ranks,
)
from tests.compare import sort_rows, collect_rows
from tests.llm.corpora import collect_by_id, make_documents

LONG_LINE = "This line is long enough to be deleted on its own."


def all_suffixes(sequences: list[list]) -> list[tuple[int, int, list]]:
    return [
        (doc_id, pos, symbols[pos:])
        for doc_id, symbols in enumerate(sequences)
        for pos in range(len(symbols))
    ]


def duplicates_by_brute_force(sequences: list[list]) -> list[tuple[int, int, int]]:
    suffixes = all_suffixes(sequences)
    return [
        (doc_id, pos, length)
        for index, (doc_id, pos, suffix) in enumerate(suffixes)
        if (
            length := max(
                (len(commonprefix([suffix, other])) for *_, other in suffixes[:index]),
                default=0,
            )
        )
    ]


@pytest.fixture(scope="module")
def sequences() -> list[list[int]]:
    rng = random.Random(5)
    return [
        rng.choices(range(4), [8, 3, 1, 1], k=rng.randint(1, 12)) for _ in range(70)
    ]


@pytest.fixture(scope="module")
def sequence_frame(spark, sequences):
    rows = [(doc_id, 0, symbols) for doc_id, symbols in enumerate(sequences)]
    return create_local_df(spark, rows, "doc_id bigint, start int, symbols array<int>")


def test_suffix_rank_equals_number_of_smaller_suffixes(sequences, sequence_frame):
    ranked = compute_suffix_ranks(sequence_frame, sum(map(len, sequences))).collect()
    alphabet = list(
        dict.fromkeys(row.symbol for row in sorted(ranked, key=lambda row: row.rank))
    )
    suffixes = all_suffixes(
        [list(map(alphabet.index, symbols)) for symbols in sequences]
    )
    expected = [
        (doc_id, pos, sum(other < suffix for *_, other in suffixes))
        for doc_id, pos, suffix in suffixes
    ]
    assert sorted((row.doc_id, row.position, row.rank) for row in ranked) == expected


def test_finds_longest_previous_matches_across_chunk_boundaries(
    sequences, sequence_frame
):
    assert collect_rows(
        find_longest_previous_matches(sequence_frame, chunk=5)
    ) == sort_rows(duplicates_by_brute_force(sequences))


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(6)
    choices = ["a", "b", "twenty characters ...", LONG_LINE, None]
    docs = [
        [
            rng.choice(choices) or f"only {doc_id} {pos}"
            for pos in range(rng.randint(1, 9))
        ]
        for doc_id in range(60)
    ]
    removed = {
        (doc_id, line_index)
        for doc_id, pos, length in duplicates_by_brute_force(docs)
        if length >= 3 or len("".join(docs[doc_id][pos : pos + length])) >= 40
        for line_index in range(pos, pos + length)
    }
    boilerplate = [
        (doc_id, pos)
        for doc_id, lines in enumerate(docs)
        for pos, line in enumerate(lines)
        if line == choices[2]
    ]
    removed.update(boilerplate[1:])
    actual = collect_by_id(
        remove_repeated_runs(make_documents(spark, enumerate(map("\n".join, docs))))
    )
    for doc_id, lines in enumerate(docs):
        expected_lines = [
            text
            for line_index, text in enumerate(lines)
            if (doc_id, line_index) not in removed
        ]
        assert actual[doc_id][1:4] == (
            "\n".join(expected_lines),
            len(lines),
            len(lines) - len(expected_lines),
        )


def test_frequent_short_footers_are_kept_only_in_first_document(spark):
    # The pages and footers are synthetic test data.
    footers = [
        "All rights reserved.",
        "Contact us\nLog in",
        "版权所有",
        "Read\u00a0more",
    ]
    pages = {
        doc_id: f"Yes.\nbody {doc_id}\n{footers[doc_id % 4]}" for doc_id in range(100)
    }
    expected = {
        doc_id: text if doc_id < 4 else f"Yes.\nbody {doc_id}"
        for doc_id, text in pages.items()
    }
    cases = [
        ("Home\nin three", "Home\nin three"),
        ("Home\n in three\r", "Home"),
        ("in three\nbetween\nin three", "between"),
        ("in two\nfirst\nin two", "in two\nfirst\nin two"),
        ("in two\nsecond", "in two\nsecond"),
        (f"Log in\n{LONG_LINE}", LONG_LINE),
        (f"Log in\n{LONG_LINE}", ""),
    ]
    for doc_id, (text, expected_text) in enumerate(cases, 100):
        pages[doc_id], expected[doc_id] = text, expected_text
    actual = collect_by_id(remove_repeated_runs(make_documents(spark, pages.items())))
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert [actual[doc_id][2:] for doc_id in (4, 5, 106)] == [
        (3, 1, [(2, 1)]),
        (4, 2, [(2, 1), (3, 1)]),
        (2, 2, [(0, 2)]),
    ]


def test_edge_case_rows(spark):
    many_lines = "\n".join(f"line {i}" for i in range(100_000))
    rows = [
        (1, None),
        (2, "\n \n"),
        (3, "x\ny\nz"),
        (3, "x\ny\nz"),
        (None, "x\ny\nz"),
        (4, "new\n x\r\n\ny\nz\nx\ny"),
    ]
    rows += [(5, f"{LONG_LINE}\n{many_lines}\n{LONG_LINE}"), (6, "w\n" * 5)]
    actual = collect_by_id(remove_repeated_runs(make_documents(spark, rows)))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        1: ("", 0, 0, []),
        2: ("\n \n", 0, 0, []),
        3: ("x\ny\nz", 3, 0, []),
        4: ("new\n\nx\ny", 6, 3, [(1, 3)]),
        5: (f"{LONG_LINE}\n{many_lines}", 100_002, 1, [(100_001, 1)]),
        6: ("w\n", 5, 4, [(1, 4)]),
    }


def test_empty_table(spark):
    assert remove_repeated_runs(make_documents(spark, [])).collect() == []
