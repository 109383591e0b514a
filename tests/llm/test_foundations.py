"""Tests for word tokenization, batching and corpus-wide aggregation."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstsight.llm.arrays import Groups
from firstsight.llm.batches import flat_map_rows, iter_slab_slices
from firstsight.llm.corpus import deduplicate_by_id
from firstsight.llm.tallies import (
    unpack_block,
    pack_blocks,
    compress_blocks,
    decode_responses,
    aggregate_by_key,
    decompress_blocks,
)
from firstsight.llm.words import WORD_PATTERN, TokenizedTexts
from tests.compare import collect_rows
from tests.llm.corpora import make_documents


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\r\0é ", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spelled(np.arange(len(words))).split(" ")[:-1] == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == 100


def test_grouping_distinguishes_hashes_differing_only_in_low_bits():
    groups = Groups(np.array([2**63 + 1, 2**63, 2**63 + 1, 5], np.uint64))
    assert (groups.inverse.tolist(), groups.sizes.tolist()) == ([2, 1, 2, 0], [1, 1, 2])


def test_slab_slices_cover_all_rows_and_stay_near_target_size():
    texts = pa.array(["x" * 100] * 500 + [None, "y" * 50_000, ""])
    slabs = list(iter_slab_slices(texts, 10_000))
    assert [row for slab in slabs for row in range(slab.start, slab.stop)] == list(
        range(len(texts))
    )
    assert max(slab.stop - slab.start for slab in slabs) <= 100


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 3), st.just(0)),
        min_size=2,
        max_size=30,
    )
)
def test_block_compression_round_trips(rows):
    columns = [np.array(column, np.int64) for column in zip(*rows)]
    offsets = np.array([0, len(rows) // 2, len(rows)])
    actual_columns, actual_offsets = decompress_blocks(
        compress_blocks(columns, offsets)
    )
    assert np.array_equal(actual_columns, columns) and np.array_equal(
        actual_offsets, offsets
    )


@pytest.mark.parametrize(
    "fan_out", [1024, 3], ids=["direct", "through two levels of relays"]
)
def test_each_block_receives_global_word_counts(spark, fan_out):
    texts = [f"hot w{i % 7} hot u{i}" for i in range(200)] + [None]

    def count_block_words(block):
        groups = Groups(TokenizedTexts(unpack_block(block)["text"]).hashes())
        return groups.keys, [groups.sizes]

    def merge_counts(groups, values):
        return [groups.total(values[0])]

    def decode_global_counts(block):
        words = TokenizedTexts(unpack_block(block)["text"])
        groups = Groups(words.hashes())
        responses = decode_responses([groups.sizes], block["answers"])
        return (
            words.spelled(groups.examples).split(),
            *responses.totals,
            responses.owned,
        )

    blocks = pack_blocks(
        make_documents(spark, enumerate(texts)).select("text"),
        lambda rows: 4 * len(rows),
        block_bytes=500,
    )
    totals = aggregate_by_key(
        blocks,
        count_block_words,
        merge_counts,
        lambda counts: [len(counts[0])],
        keys_per_shard=40,
        fan_out=fan_out,
    )
    expected = Counter(" ".join(texts[:-1]).split())
    actual = flat_map_rows(
        totals.attach(blocks),
        decode_global_counts,
        "word string, total bigint, owned boolean",
    ).collect()
    assert {(row.word, row.total) for row in actual} == set(expected.items())
    assert sorted(row.word for row in actual if row.owned) == sorted(expected)
    assert totals.summary(1) == [len(expected)]


def test_deduplicate_by_id_keeps_max_text_and_drops_null_ids(spark):
    docs_df = make_documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")],
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (1, "b"),
        (2, None),
        (3, "d"),
    ]
