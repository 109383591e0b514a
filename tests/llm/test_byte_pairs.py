import hashlib
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from firstsight.llm.byte_pairs import (
    Tokenizer,
    apply_edits,
    decode_tokens,
    encode_texts,
)
from firstsight.llm.pieces import (
    SPLIT_PATTERN,
    pretokenize_with_regex,
    pretokenize_vectorized,
)
from firstsight.llm.prefix_table import PrefixTable, Vocabulary
from firstsight.llm.queries import load_default_tokenizer, token_round_trip
from tests.llm.corpora import collect_by_id, make_documents, read_sample_table

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "merging", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def merged(tokenizer):
    return make_reference_encoder(tokenizer.ranks)


@settings(database=None, deadline=None, max_examples=300)
@given(text=st.text(st.characters(codec="utf-8")) | st.text("ab's 0-\n\t\x1c\x85  "))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, merged, text):
    ids = tokenizer.encode(pa.array([text]))
    assert ids.to_pylist() == [merged(text)]
    assert tokenizer.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken(pattern):
    text = "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    (pieces,) = Tokenizer(SINGLE_BYTES, pattern).split(pa.array([text])).to_pylist()
    assert "".join(pieces).encode() == bytes(
        make_reference_encoder(SINGLE_BYTES, pattern)(text)
    )


@settings(database=None, deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.text("'strevmld \n\xa0é7-") | st.text("'sl "), max_size=6
    )
)
def test_vectorized_pretokenizer_matches_per_text_regex(texts):
    sliced = pa.array(["it'", *texts, "s"], pa.string())[1:-1]
    assert pretokenize_vectorized(sliced).to_pylist() == [
        regex.findall(SPLIT_PATTERN, text or "") for text in texts
    ]


@pytest.mark.parametrize("neighbour", "a7-")
def test_vectorized_pretokenizer_matches_regex_for_every_character(neighbour):
    texts = pa.array(
        [
            neighbour.join(map(chr, range(sys.maxunicode + 1)))
            .encode(errors="ignore")
            .decode()
        ]
    )
    assert pretokenize_vectorized(texts).equals(
        pretokenize_with_regex(texts, SPLIT_PATTERN)
    )


def test_encoding_matches_tiktoken_across_piece_lengths(tokenizer, merged):
    texts = [
        (unit * 70)[:length]
        for unit in ("-", "=-", " ", "0", "thestate", "日本語")
        for length in range(70)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(map(merged, texts))


@pytest.mark.parametrize("seed", range(25))
def test_supports_merge_ranks_in_arbitrary_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, start=256)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(300)]
    assert Tokenizer(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_prefix_table_encodes_prefixes_and_updates_incrementally(tokenizer):
    encode_unsplit = make_reference_encoder(tokenizer.ranks, r"(?s).+")
    table = PrefixTable(Vocabulary(tokenizer.ranks))
    text = "internationalisation" * 300
    for start in range(0, len(text), 7):
        table.append(text[start : start + 7].encode())
    assert all(
        table.tokens(length) == encode_unsplit(text[:length])
        for length in [*range(60), len(text)]
    )

    for start, end, replacement in [
        (3000, 3004, "xyz"),
        (0, 0, "pre"),
        (100, 900, ""),
        (5200, 5202, "end"),
    ]:
        text = text[:start] + replacement + text[end:]
        assert table.replace(start, end, replacement.encode()) < 500
        assert table.tokens() == encode_unsplit(text)
    table.append(b"ally")
    assert table.tokens() == encode_unsplit(text + "ally")


def test_edge_case_rows_round_trip(spark, tokenizer, merged):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|> 日本語 🙂"),
        (3, "twice"),
        (3, "twice"),
        (4, "a" * 20_000),
    ]
    rows.append((5, "so many words " * 200_000))
    actual = decode_tokens(
        encode_texts(make_documents(spark, rows), tokenizer), tokenizer
    ).collect()
    assert [(row.doc_id, row.token_ids, row.decoded) for row in actual] == [
        (doc_id, merged(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert (
        decode_tokens(
            encode_texts(make_documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_unknown_ids_decode_to_null(tokenizer):
    ids = pa.array([[64], None, [64, 10**6], [-1], [None], []], pa.list_(pa.int32()))
    assert tokenizer.decode(ids).to_pylist() == [b"a", b"", None, None, None, b""]


def test_apply_edits_matches_full_reencoding(spark, tokenizer, merged):
    text = "The café isn't  open today."
    ids = merged(text)
    cases = [
        ((text, ids, 4, 8, "shop"), "The shop isn't  open today."),
        ((text, ids, 14, 16, None), "The café isn'topen today."),
        ((text, ids, None, None, ".."), text + ".."),
        ((text, ids, 0, None, "So"), "So" + text),
        ((text, None, 3, 99, "n"), "Then"),
        ((None, None, None, None, "new"), "new"),
    ]
    schema = "doc_id bigint, text string, token_ids array<int>, start bigint, end bigint, replacement string"
    edits_df = spark.createDataFrame(
        [(doc_id, *edit) for doc_id, (edit, _) in enumerate(cases)], schema
    )
    assert [row[1:] for row in apply_edits(edits_df, tokenizer).collect()] == [
        (expected, merged(expected)) for _, expected in cases
    ]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer({b"a": 0})


def test_sample_corpus_digests_match_reference(spark, sample_dir, merged):
    actual = collect_by_id(token_round_trip(spark, sample_dir))
    for doc in read_sample_table(sample_dir, "documents"):
        ids = merged(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        ]
        assert actual[doc["doc_id"]][1:] == (len(ids), *digests)
