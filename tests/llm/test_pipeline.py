import pytest

from corpus_pipeline import STAGES, run
from firstsight.functions.frames import create_local_df
from firstsight.llm.corpus import SCHEMAS
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_words,
    replace_words,
    text_of,
)

ITEM = generate_words("item", 30)
ORIGINAL = generate_words("original", 200)
# Synthetic, deliberately corrupted text.
JUNK = [
    text_of(f"{word.upper()}!!" for word in generate_words(("junk", i), 50))
    for i in range(21)
]
CLEAN = [text_of(generate_words(i, 90)) for i in range(40)]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = dict(enumerate(CLEAN + JUNK[:20]))
    texts |= {
        100: JUNK[20],
        101: text_of(ORIGINAL),
        102: text_of(replace_words(ORIGINAL, [50])),
        103: text_of(ORIGINAL),
    }
    texts |= {104: text_of(generate_words("host", 80), replace_words(ITEM, [9, 19]))}
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        "labels": [(doc_id, int(doc_id < 40), 0) for doc_id in range(60)],
        "benchmark": [(1, text_of(ITEM))],
    }
    corpus_path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(corpus_path / f"{name}.parquet")
        )
    return str(corpus_path)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    actual = collect_by_id(run(spark, corpus_dir))
    # Exact dedup keeps 103, the later of 101 and 103. Near dedup then drops it in favor of 102.
    assert sorted(actual) == [*range(40), 102]
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0
        for row in actual.values()
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_classifier", [None, 3, 3, 4]),
        ("exact_dedup", [2, 3, 4]),
        ("minhash_near_dedup", [1, 2, 3, 4]),
        ("benchmark_decontamination", [None, 1, 2, 3, 3, 4]),
        ("byte_pair_encoding", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, expected
):
    stage = dict(STAGES)[name]
    texts = [
        (1, None),
        (2, ""),
        (3, CLEAN[0]),
        (3, CLEAN[0]),
        (None, CLEAN[1]),
        (4, text_of(generate_words("long", 50_000))),
    ]
    docs_df = make_documents(
        spark,
        [(*row, None, None, None) for row in texts],
        SCHEMAS["documents"].replace("source", "site"),
    )
    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.columns == docs_df.columns or name == STAGES[-1][0]
    assert (
        sorted(
            (row.doc_id for row in result_df.collect()), key=lambda doc_id: doc_id or 0
        )
        == expected
    )
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
