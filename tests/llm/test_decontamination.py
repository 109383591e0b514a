import random
import re
from itertools import combinations, product

from firstsight.llm.decontamination import (
    SEED_MASKS,
    MIN_ITEM_WORDS,
    SUBSTITUTIONS,
    WINDOW,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from firstsight.llm.queries import benchmark_contamination
from tests.compare import collect_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_words,
    replace_words,
    read_sample_table,
    text_of,
)

ITEM_SCHEMA = "item_id bigint, text string"
ITEM_WORDS = generate_words("item", 40)


def overlaps_by_brute_force(doc: list[str], item: list[str]) -> bool:
    window_size = min(len(item), WINDOW)
    for shift in range(-len(item), len(doc)):
        matches = [
            0 <= pos + shift < len(doc) and doc[pos + shift] == word
            for pos, word in enumerate(item)
        ]
        if any(
            sum(matches[pos : pos + WINDOW])
            >= window_size - window_size * SUBSTITUTIONS // WINDOW
            for pos in range(len(item))
        ):
            return len(item) >= MIN_ITEM_WORDS
    return False


def test_seed_masks_cover_all_allowed_substitution_patterns():
    search_masks = re.compile(
        "|".join(mask.replace("0", ".") for mask in SEED_MASKS)
    ).search
    shortest_windows = [
        (WINDOW - SUBSTITUTIONS + mismatches, mismatches)
        for mismatches in range(SUBSTITUTIONS + 1)
    ]
    short_items = [
        (length, length * SUBSTITUTIONS // WINDOW)
        for length in range(MIN_ITEM_WORDS, WINDOW)
    ]
    for length, mismatches in shortest_windows + short_items:
        for positions in combinations(range(length), mismatches):
            assert search_masks(
                "".join("0" if pos in positions else "1" for pos in range(length))
            )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    items = [
        generate_words(item_id, length)
        for item_id, length in enumerate([5, 8, 11, 14, 16, 30, 90])
    ]
    docs = []
    for doc_id in range(200):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, rng.randrange(len(item))]) :][
            : rng.randint(10, 30)
        ]
        perturbed = replace_words(
            excerpt, (pos for pos in range(len(excerpt)) if rng.random() < 0.15)
        )
        docs.append(
            generate_words(("before", doc_id), rng.randint(0, 70))
            + perturbed
            + generate_words(("after", doc_id), doc_id % 3)
        )
    pairs = product(range(len(docs)), range(len(items)))
    expected = {
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if overlaps_by_brute_force(docs[doc_id], items[item_id])
    }
    benchmark_df = make_documents(spark, enumerate(map(text_of, items)), ITEM_SCHEMA)
    overlaps_df = find_overlaps(
        make_documents(spark, enumerate(map(text_of, docs))), benchmark_df
    )
    assert set(collect_rows(overlaps_df, "doc_id", "item_id")) == expected
    assert 40 < len(expected) < 160


def test_locates_overlap_despite_case_punctuation_and_substitutions(spark):
    perturbed = [
        f"{word.upper()}," for word in replace_words(ITEM_WORDS, range(4, 39, 5))
    ]
    docs_df = make_documents(
        spark,
        [
            (
                1,
                text_of(
                    generate_words("long", 200_000), perturbed, generate_words("end", 5)
                ),
            )
        ],
    )
    assert collect_rows(
        find_overlaps(
            docs_df, make_documents(spark, [(7, text_of(ITEM_WORDS))], ITEM_SCHEMA)
        )
    ) == [(1, 7, 200_000, 200_039)]


def test_handles_edge_case_rows(spark):
    item_text = text_of(ITEM_WORDS)
    benchmark_df = make_documents(
        spark,
        [
            (9, item_text),
            (4, item_text),
            (None, text_of(ITEM_WORDS[:20])),
            (5, None),
            (6, ""),
        ],
        ITEM_SCHEMA,
    )
    docs_df = make_documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, item_text),
            (3, item_text),
            (None, item_text),
            (4, text_of(ITEM_WORDS[:12])),
        ],
    )
    expected = [
        (1, False, 0, None, 0),
        (2, False, 0, None, 0),
        *[(3, True, 2, 4, 40)] * 2,
        (4, False, 0, None, 0),
    ]
    assert collect_rows(flag_contaminated(docs_df, benchmark_df)) == [
        *expected,
        (None, True, 2, 4, 40),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_rows(clean_df, "doc_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    (row,) = flag_contaminated(
        make_documents(spark, [(1, text_of(ITEM_WORDS))]),
        make_documents(spark, [], ITEM_SCHEMA),
    ).collect()
    assert row.contaminated is False
    assert (
        flag_contaminated(
            make_documents(spark, []),
            make_documents(spark, [(1, text_of(ITEM_WORDS))], ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_flags_verbatim_matches_in_sample_corpus_with_few_extras(spark, sample_dir):
    items = [
        " ".join(item["text"].split())
        for item in read_sample_table(sample_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: " ".join(doc["text"].split())
        for doc in read_sample_table(sample_dir, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_id(
            benchmark_contamination(spark, sample_dir)
        ).items()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
