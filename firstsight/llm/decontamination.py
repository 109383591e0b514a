"""Detect benchmark contamination in documents using spaced seeds, tolerating some word substitutions.

A seed is a hash of the words selected by a binary mask; see Ma, Tromp and Li, "PatternHunter", 2002. Document seeds are
joined with benchmark item seeds, and the words around each hit are compared. Case and ASCII punctuation are ignored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_or,
    col,
    count,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from firstsight.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from firstsight.llm.batches import (
    Columns,
    to_list_array,
    map_slabs,
    with_computed_columns,
)
from firstsight.llm.corpus import bind_once, materialize_and_clean_shuffle
from firstsight.llm.words import STRIP_PUNCTUATION_TABLE, TokenizedTexts, masked_hashes
from firstsight.operators.joins import null_safe_join

# An overlap is 13 matching words within 16 aligned positions. Shorter items must match in the same proportion.
WINDOW, SUBSTITUTIONS = 16, 3
# At least one of these masks produces a seed hit in any such overlap, regardless of where the substitutions occur.
SEED_MASKS = ("111011", "11001011")
MIN_ITEM_WORDS = max(map(len, SEED_MASKS))
# Hits carry only the words of their document segment, to avoid shuffling full texts.
SEGMENT_SIZE = 64
# Maximum number of 64-bit cells in the item seed Bloom filter (32 MB). More seeds only raise the false positive rate.
BLOOM_MAX_CELLS = 1 << 22
BLOOM_SHIFTS = (40, 46, 52)

SEEDED_WORDS_SCHEMA = "words array<string>, seeds array<struct<seed: bigint, at: int>>"


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per benchmark passage in a document: ``doc_id``, ``item_id``, ``first_word`` and ``last_word``.

    Items are deduplicated by text, keeping the smallest id. Items under eight words are inconclusive and never
    match, nor do null or empty texts. Only ``doc_id``, ``item_id`` and ``text`` are read; ids may be null.
    """
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    seeded_items = with_computed_columns(
        distinct_items, "text", _extract_item_seeds, SEEDED_WORDS_SCHEMA
    ).drop("text")
    items = materialize_and_clean_shuffle(
        seeded_items.withColumn("item", monotonically_increasing_id()), "items"
    )
    item_seeds = items.select("item", inline("seeds")).withColumnRenamed(
        "at", "item_at"
    )

    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    schema = f"doc_id bigint, start bigint, {SEEDED_WORDS_SCHEMA}"
    candidates = map_slabs(
        docs.select("doc_id", "text"),
        lambda batch: _find_candidate_segments(batch, bloom_filter.value),
        schema,
    )
    segments = materialize_and_clean_shuffle(
        candidates.withColumn("stretch", monotonically_increasing_id()), "stretches"
    )

    hits = null_safe_join(
        segments.select("stretch", inline("seeds")), item_seeds, ["seed"]
    )
    alignments = hits.select(
        "stretch", "item", (col("at") - col("item_at")).alias("shift")
    ).distinct()
    aligned = null_safe_join(alignments, segments.drop("seeds"), ["stretch"])
    aligned = null_safe_join(
        aligned,
        items.select("item", "item_id", col("words").alias("item_words")),
        ["item"],
    )
    diagonal = (col("start") + col("shift")).alias("diagonal")
    windows = aligned.select(
        "doc_id", "item", "item_id", diagonal, inline(_matching_windows())
    )
    passages = windows.groupBy("doc_id", "item_id", "item", "diagonal")
    return passages.agg(
        F.min("first").alias("first_word"), F.max("last").alias("last_word")
    ).drop("item", "diagonal")


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps``, and the longest overlap's ``item_id`` and length per row.

    Ties on length are broken by the smallest item id. Rows with the same id, including null, get the same result.
    """
    length = col("last_word") - col("first_word") + 1
    overlaps = find_overlaps(docs, benchmark).groupBy("doc_id")
    overlap_stats = overlaps.agg(
        count("*").alias("n_overlaps"),
        F.min(struct(-length, "item_id"))["item_id"].alias("item_id"),
        F.max(length).alias("overlap_words"),
    )
    doc_stats = null_safe_join(
        docs.select("doc_id"), overlap_stats, ["doc_id"], "left"
    ).fillna(0, ["n_overlaps", "overlap_words"])
    return doc_stats.select(
        "doc_id",
        (col("n_overlaps") > 0).alias("contaminated"),
        *overlap_stats.columns[1:],
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` marks as contaminated, preserving all columns."""
    contaminated = materialize_and_clean_shuffle(
        find_overlaps(docs, benchmark).select("doc_id").distinct(), "contaminated"
    )
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "left_anti"
    )


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), STRIP_PUNCTUATION_TABLE)


def _extract_seeds(
    words: TokenizedTexts, bloom_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return seed start positions and hashes, sorted by position and optionally prefiltered by a Bloom filter."""
    hashes, seeds_per_mask = words.hashes(), []
    for mask in SEED_MASKS:
        starts = words.window_starts(len(mask))
        seeds = masked_hashes(hashes, mask)[starts].view(np.int64)
        for shift in BLOOM_SHIFTS if bloom_filter is not None else ():
            hit_indices = np.flatnonzero(
                bloom_filter[seeds & len(bloom_filter) - 1] >> (seeds >> shift & 63) & 1
            )
            starts = starts[hit_indices]
            seeds = seeds[hit_indices]
        seeds_per_mask.append((starts, seeds))
    starts, seeds = map(np.concatenate, zip(*seeds_per_mask))
    order = np.argsort(starts, kind="stable")
    return starts[order], seeds[order]


def _slice_words_and_seeds(
    words: TokenizedTexts, starts, ends, seed_starts, seeds, seed_offsets
) -> Columns:
    """Return the words and seeds in each ``[start, end)`` range, with seed positions relative to the range start."""
    tokens = pa.array(
        words.spelled(concat_ranges(starts, ends - starts)).split(" ")[:-1], pa.string()
    )
    positions = (seed_starts - np.repeat(starts, np.diff(seed_offsets))).astype(
        np.int32
    )
    seed_structs = pa.StructArray.from_arrays([seeds, positions], ["seed", "at"])
    return to_list_array(tokens, lengths_to_offsets(ends - starts)), to_list_array(
        seed_structs, seed_offsets
    )


def _extract_item_seeds(texts: pa.Array) -> Columns:
    words = _tokenize_normalized(texts)
    seed_starts, seeds = _extract_seeds(words)
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    return _slice_words_and_seeds(
        words,
        starts,
        ends,
        seed_starts,
        seeds,
        np.searchsorted(seed_starts, words.offsets),
    )


def _find_candidate_segments(
    batch: pa.RecordBatch, bloom_filter: np.ndarray
) -> Columns:
    words = _tokenize_normalized(batch["text"])
    seed_starts, seeds = _extract_seeds(words, bloom_filter)
    doc_indices = np.searchsorted(words.offsets, seed_starts, side="right") - 1
    seed_offsets = np.append(
        find_run_starts(
            doc_indices, (seed_starts - words.offsets[doc_indices]) // SEGMENT_SIZE
        ),
        len(seed_starts),
    )
    doc_indices = doc_indices[seed_offsets[:-1]]
    starts = np.maximum(
        seed_starts[seed_offsets[:-1]] - WINDOW, words.offsets[doc_indices]
    )
    ends = np.minimum(
        seed_starts[seed_offsets[1:] - 1] + WINDOW, words.offsets[doc_indices + 1]
    )
    segment_columns = _slice_words_and_seeds(
        words, starts, ends, seed_starts, seeds, seed_offsets
    )
    return (
        batch["doc_id"].take(doc_indices),
        starts - words.offsets[doc_indices],
        *segment_columns,
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets three bits of one 64-bit cell."""
    num_cells = min(1 << item_seeds.count().bit_length(), BLOOM_MAX_CELLS)
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in BLOOM_SHIFTS
        )
    )
    cell_index = col("seed").bitwiseAND(num_cells - 1).alias("cell")
    nonzero_cells = (
        item_seeds.groupBy(cell_index).agg(bit_or(bits).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter


def _matching_windows() -> Column:
    """Return the first and last position of each overlap between ``words`` and ``item_words`` offset by ``shift``."""
    window_size = least(size("item_words"), lit(WINDOW))
    min_matches = window_size - floor(window_size * SUBSTITUTIONS / WINDOW).cast("int")
    match_positions = transform(
        "words",
        lambda word, pos: when(word == get("item_words", pos - col("shift")), pos),
    )

    def find_windows(positions: Column) -> Column:
        def build_window(first: Column, index: Column) -> Column:
            last = get(positions, index + min_matches - 1)
            return struct(
                (first + col("start")).alias("first"),
                (last + col("start")).alias("last"),
            )

        return F.filter(
            transform(positions, build_window),
            lambda window: window["last"] - window["first"] < WINDOW,
        )

    return bind_once(array_compact(match_positions), find_windows)
