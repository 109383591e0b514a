import random
from itertools import combinations

import numpy as np
import pytest

from firstsight.functions.frames import create_local_df
from firstsight.llm.group_links import find_components, find_component_roots
from firstsight.llm.near_dedup import drop_near_duplicates, near_duplicates
from firstsight.llm.queries import near_duplicate_groups
from firstsight.llm.signatures import (
    MINHASH_DTYPE,
    NUM_PERMUTATIONS,
    HammingIndex,
    compute_minhash_signatures,
)
from firstsight.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.compare import collect_rows
from tests.llm.corpora import (
    assert_matches_statement,
    collect_by_id,
    make_documents,
    generate_words,
    replace_words,
    text_of,
)


def components_by_brute_force(docs: list[list[str]]) -> list[int]:
    shingles = [
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        for words in docs
    ]
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if 100 * len(shingles[i] & shingles[j]) >= 75 * len(shingles[i] | shingles[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "index",
    [HammingIndex.for_similarity(0.75), HammingIndex(50, 0), HammingIndex(89, 2)],
)
def test_signatures_within_max_distance_share_a_key_regardless_of_mismatch_positions(
    index,
):
    rng = np.random.default_rng(9)
    signature = rng.integers(0, 2**16, NUM_PERMUTATIONS).astype(MINHASH_DTYPE)
    round_robin_positions = np.argsort(
        np.arange(NUM_PERMUTATIONS) % index.chunk_length, kind="stable"
    )
    for positions in [
        round_robin_positions,
        *(rng.permutation(NUM_PERMUTATIONS) for _ in range(50)),
    ]:
        perturbed = signature.copy()
        perturbed[positions[: index.max_distance]] ^= 1
        keys = index.keys(np.stack([signature, perturbed]))
        assert (keys[0] == keys[1]).any() and index.may_have_partner(
            keys[:1] == keys[1:]
        ).all()


def test_minhash_match_counts_have_binomial_mean_and_variance():
    shingles = np.random.default_rng(10).integers(0, 2**64, (3000, 80), np.uint64)
    match_counts = (
        compute_minhash_signatures(list(shingles[:, :70]))
        == compute_minhash_signatures(list(shingles[:, 10:]))
    ).sum(axis=1)
    assert match_counts.mean() == pytest.approx(NUM_PERMUTATIONS * 0.75, rel=0.005)
    assert match_counts.var() == pytest.approx(NUM_PERMUTATIONS * 0.75 * 0.25, rel=0.1)


def test_duplicates_require_one_comparison_each():
    compared = []

    def matches(member, candidates):
        compared.extend(candidates)
        return np.ones(len(candidates), bool)

    assert not find_component_roots(np.arange(1000), matches).any()
    assert len(compared) == 999


def test_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(11).sample(range(500), 500)
    components_df = find_components(
        create_local_df(spark, zip(nodes, nodes[1:]), "source bigint, target bigint")
    )
    assert sorted(collect_rows(components_df)) == [(node, 0) for node in range(1, 500)]


@pytest.mark.parametrize(
    "tile_bytes",
    [64 << 20, 100_000, 6000],
    ids=["whole groups", "few tiles", "many tiles"],
)
def test_components_match_brute_force(spark, tile_bytes):
    rng = random.Random(12)
    base = generate_words("base", 100)
    passage = generate_words("passage", 60)
    window_source = generate_words("road", 300)
    docs = [
        replace_words(base, rng.sample(range(100), rng.randint(1, 4)), f"v{i}")
        for i in range(90)
    ]
    docs += [passage + generate_words(i, rng.randint(4, 30)) for i in range(70)]
    docs += [
        window_source[start : start + 74]
        for start in [*range(0, 100, 10), *range(101, 200, 10)]
    ]
    docs += docs[:10] + [generate_words(("alone", i), 30) for i in range(20)]
    rng.shuffle(docs)
    actual = collect_by_id(
        near_duplicates(
            make_documents(spark, enumerate(map(text_of, docs))), tile_bytes=tile_bytes
        )
    )
    assert [
        actual[doc_id].component_id for doc_id in range(len(docs))
    ] == components_by_brute_force(docs)


def test_edge_case_rows(spark):
    long_doc = generate_words("long", 300_000)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "Two words"),
        (5, "two\nWORDS"),
        (5, "two\nWORDS"),
        (None, "two words"),
    ]
    rows += [
        (6, "words two"),
        (7, "É"),
        (8, "é"),
        (9, "a " * 5),
        (10, "a " * 50),
        (11, "a " * 4),
    ]
    rows += [
        (12, text_of(long_doc)),
        (13, text_of(long_doc[20_000:])),
        (14, text_of(long_doc[:100_000])),
    ]
    actual = collect_by_id(near_duplicates(make_documents(spark, rows)))
    assert {
        doc_id: row.component_id for doc_id, row in actual.items() if not row.kept
    } == {5: 4, 10: 9, 13: 12}
    assert [actual[doc_id].n_shingles for doc_id in sorted(actual)] == [0] * 3 + [
        1
    ] * 8 + [299_996, 279_996, 99_996]


def test_empty_table(spark):
    docs_df = make_documents(spark, [])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns and deduplicated_df.collect() == []
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        near_duplicate_groups(spark, sample_dir), NEAR_DUPLICATE_GROUPS_SQL, sample_dir
    )
