import hashlib
import random

import pytest
from pyspark.sql.functions import col

from firstsight.functions.frames import create_local_df
from firstsight.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from firstsight.llm.queries import exact_duplicate_groups
from firstsight.llm.statements import EXACT_DUPLICATE_GROUPS_SQL
from tests.compare import get_query_plan, collect_rows
from tests.llm.corpora import (
    assert_matches_statement,
    collect_by_id,
    make_documents,
    generate_words,
)

STORY = ". ".join(generate_words("story", 600))


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [STORY, f"One more sentence. {STORY}", "", "..\n\n!", "🙂" * 50_000]
    chunked = [
        row[0]
        for row in make_documents(spark, enumerate(texts))
        .select(content_defined_chunks(col("text")))
        .collect()
    ]
    assert list(map("".join, chunked)) == texts
    assert len(chunked[0]) > 20 and len(set(chunked[0]) - set(chunked[1])) <= 1


@pytest.mark.parametrize("fingerprint_bits", [64, 2], ids=["distinct", "colliding"])
def test_groups_match_brute_force_regardless_of_fingerprint_collisions(
    spark, fingerprint_bits
):
    variants = [
        STORY,
        STORY + " ",
        STORY.upper(),
        STORY[:-1] + "?",
        *generate_words("short", 12),
        "é",
        "é",
        "",
    ]
    texts = random.Random(13).choices(variants, k=90)
    actual = collect_by_id(
        find_exact_duplicates(make_documents(spark, enumerate(texts)), fingerprint_bits)
    )
    for doc_id, text in enumerate(texts):
        duplicate_ids = [other_id for other_id in range(90) if texts[other_id] == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert actual[doc_id] == (
            doc_id,
            duplicate_ids[-1],
            len(duplicate_ids),
            doc_id == duplicate_ids[-1],
            digest,
        )


def test_handles_edge_case_rows(spark):
    long_text = ". ".join(generate_words("long", 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, long_text),
        (5, long_text),
        (6, long_text + "!"),
    ]
    docs_df = make_documents(spark, rows)
    expected = [(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 5, 2), (5, 5, 2), (6, 6, 1)]
    assert (
        collect_rows(find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size")
        == expected
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_rows(
        deduplicated_df, "doc_id"
    ) == [(2,), (3,), (5,), (6,)]
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []


def test_texts_differing_only_in_invalid_utf8_bytes_are_not_duplicates(spark):
    # Synthetic invalid UTF-8.
    invalid_df = create_local_df(
        spark,
        [(1, b"a\xffb"), (2, b"a\xfeb"), (3, b"a\xffb")],
        "doc_id bigint, text binary",
    )
    groups_df = find_exact_duplicates(
        invalid_df.withColumn("text", col("text").cast("string"))
    )
    assert collect_rows(groups_df, "doc_id", "keep_id") == [(1, 3), (2, 2), (3, 3)]


def test_sample_corpus_matches_reference_sql_without_python_udfs(spark, sample_dir):
    groups_df = exact_duplicate_groups(spark, sample_dir)
    assert_matches_statement(groups_df, EXACT_DUPLICATE_GROUPS_SQL, sample_dir)
    assert "Python" not in get_query_plan(groups_df) and "Arrow" not in get_query_plan(
        groups_df
    )
