"""Deduplicate substrings across documents by compacting the De Bruijn graph of word k-mers.

1. Each k-mer is an edge identified by a fingerprint. Its source is its first occurrence: a document and a word offset.
2. A run of edges whose source is an earlier document forms a walk through the graph of repeated edges.
3. Joining the walks finds the branch nodes. The paths between them (unitigs) are compacted to one row each.
4. Each unitig's words are extracted once from its source, and every walk over it is verified against them.

Fingerprints only generate candidates. Those that fail verification are rechecked word by word, so the result is exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from firstsight.functions.frames import union_by_name
from firstsight.llm.arrays import Groups, concat_ranges, find_run_starts
from firstsight.llm.batches import Columns, flat_map_rows, map_slabs
from firstsight.llm.corpus import deduplicate_by_id, materialize_and_clean_shuffle
from firstsight.llm.tallies import (
    Values,
    unpack_block,
    pack_blocks,
    decode_responses,
    aggregate_by_key,
)
from firstsight.llm.words import WORD_PATTERN, TokenizedTexts, ngram_hashes
from firstsight.operators.joins import null_safe_join, prefilter_by_keys

# Paths are also split at source offsets that are multiples of this value, to bound the size of rows and join groups.
SECTION_SIZE = 256

RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<word: int, length: int>>"


def remove_repeated_spans(
    docs: DataFrame, k: int = 13, fingerprint_bits: int = 56
) -> DataFrame:
    """Remove every sequence of ``k`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are compared verbatim. Repeats within a single document are kept, and texts under ``k`` words are unchanged.
    Returns ``doc_id``, the remaining ``text`` with whitespace preserved, ``n_words``, ``n_removed`` and the removed
    ``spans``. Null text becomes an empty string. Ids are handled by ``deduplicate_by_id``; other columns are not read.
    Lowering ``fingerprint_bits`` shrinks the largest shuffle but leaves more collisions to resolve by comparing words.
    """
    docs = deduplicate_by_id(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    )
    walks = materialize_and_clean_shuffle(
        _build_walks(docs, k, fingerprint_bits), "walks"
    )
    passages = materialize_and_clean_shuffle(
        _verify_passages(
            docs,
            walks,
            materialize_and_clean_shuffle(build_unitigs(walks), "unitigs"),
            k,
        ),
        "passages",
    )
    duplicates = passages.where("verified").select("doc_id", "start", "edges")
    unverified = passages.where("NOT verified")
    if not unverified.isEmpty():
        duplicates = duplicates.union(_resolve_kmer_collisions(docs, unverified, k))
    span = array("start", col("start") + col("edges") + k - 1)
    spans_by_doc = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("repeats")
    )
    return map_slabs(
        docs.join(spans_by_doc, "doc_id", "left"), _remove_spans, RESULT_SCHEMA
    )


class BlockEdges:
    """The document id and offset of every k-mer in a block, plus the first occurrence of each distinct fingerprint."""

    def __init__(self, block: dict, k: int, bits: int):
        rows = unpack_block(block)
        words = TokenizedTexts(rows["text"])
        counts = words.window_counts(k)
        self.doc_ids = np.repeat(rows["doc_id"].to_numpy().astype(np.int64), counts)
        self.offsets = concat_ranges(0, counts)
        self.groups = Groups(
            ngram_hashes(words.hashes(), k)[words.window_starts(k)]
            >> 64 - bits
            << 64 - bits
        )
        self.firsts = _merge_first_occurrences(
            self.groups, [self.doc_ids, self.offsets]
        )


def _merge_first_occurrences(groups: Groups, coordinates: Values) -> Values:
    doc_ids, offsets = coordinates
    first_doc = groups.least(doc_ids)
    return first_doc, groups.least(
        np.where(doc_ids == first_doc[groups.inverse], offsets, np.iinfo(np.int64).max)
    )


def _build_walks(docs: DataFrame, k: int, bits: int) -> DataFrame:
    """Find runs of repeated k-mers contiguous in one source section, with offset ``start`` and length ``edges``."""
    build_edges = partial(BlockEdges, k=k, bits=bits)

    def get_first_occurrences(block: dict) -> tuple[np.ndarray, Values]:
        edges = build_edges(block)
        return edges.groups.keys, edges.firsts

    def extract_walks(block: dict) -> Columns:
        edges = build_edges(block)
        first_occurrences = decode_responses(edges.firsts, block["answers"]).totals
        sources, source_offsets = (
            column[edges.groups.inverse] for column in first_occurrences
        )
        duplicate_idx = np.flatnonzero(sources < edges.doc_ids)
        coordinates = [
            column[duplicate_idx]
            for column in (edges.doc_ids, edges.offsets, sources, source_offsets)
        ]
        doc_ids, offsets, sources, source_offsets = coordinates
        row_idx = np.arange(len(duplicate_idx))
        run_starts = find_run_starts(
            doc_ids,
            offsets - row_idx,
            sources,
            source_offsets - row_idx,
            source_offsets // SECTION_SIZE,
        )
        return *(column[run_starts] for column in coordinates), np.diff(
            run_starts, append=len(duplicate_idx)
        )

    blocks = pack_blocks(docs, lambda rows: len(TokenizedTexts(rows["text"])))
    blocks_with_sources = aggregate_by_key(
        blocks, get_first_occurrences, _merge_first_occurrences
    ).attach(blocks)
    walks_df = flat_map_rows(
        blocks_with_sources,
        extract_walks,
        "doc_id bigint, start int, source bigint, source_start int, edges int",
    )
    return walks_df.withColumn("section", expr(f"source_start DIV {SECTION_SIZE}"))


def build_unitigs(walks: DataFrame) -> DataFrame:
    """Return the non-branching paths of repeated edges, each as an offset range ``[head, tail)`` in its ``source``.

    A path ends where the next edge in its source is not repeated, and at any node where a document moves between two
    repeated edges that are not consecutive in the source.
    """
    source_end = col("source_start") + col("edges")

    def make_endpoint(source_offset: Column, doc_offset: Column, delta: int) -> Column:
        return struct(
            source_offset.alias("head"),
            doc_offset.alias("turn"),
            lit(delta).alias("entering"),
        )

    endpoint_pair = array(
        make_endpoint(col("source_start"), col("start"), 1),
        make_endpoint(source_end, expr("start + edges"), -1),
    )
    endpoints = walks.select("doc_id", "source", "section", inline(endpoint_pair))
    continuations = endpoints.select(
        "doc_id",
        "turn",
        (-col("entering")).alias("entering"),
        lit(True).alias("branches"),
    )
    joined = endpoints.join(continuations, ["doc_id", "turn", "entering"], "left")
    nodes = joined.groupBy("source", "section", "head").agg(
        F.sum("entering").alias("entering"), (count("branches") > 0).alias("branches")
    )
    section_window = Window.partitionBy("source", "section").orderBy("head")
    coverage = nodes.withColumn("walkers", F.sum("entering").over(section_window))
    boundaries = coverage.where("branches OR walkers = 0 OR walkers = entering")
    paths = boundaries.withColumn("tail", lead("head").over(section_window))
    return paths.where("walkers > 0").select("source", "section", "head", "tail")


def _verify_passages(
    docs: DataFrame, walks: DataFrame, unitigs: DataFrame, k: int
) -> DataFrame:
    """Split walks at unitig boundaries and mark each passage as ``verified`` if its words match the source."""
    overlap_start = greatest("source_start", "head")
    overlap_end = least(expr("source_start + edges"), col("tail"))
    passages = (
        null_safe_join(walks, unitigs, ["source", "section"])
        .where(overlap_start < overlap_end)
        .select(
            "doc_id",
            (col("start") + overlap_start - col("source_start")).alias("start"),
            (overlap_end - overlap_start).alias("edges"),
            "source",
            "head",
            (overlap_start - col("head")).alias("skipped"),
        )
    )
    source_spans = unitigs.selectExpr(
        "source AS doc_id", "head AS start", "tail - head AS edges", "source", "head"
    )
    is_source = col("doc_id") == col("source")
    span_words = _with_span_words(
        docs, union_by_name([passages, source_spans]), k
    ).withColumns(
        {
            "digest": when(~is_source, _hash_words(col("words"))),
            "words": when(is_source, col("words")),
        }
    )
    span_words = materialize_and_clean_shuffle(span_words, "spelled")
    source_words = span_words.where(is_source).select("source", "head", "words")
    expected_digest = _hash_words(
        F.slice("words", col("skipped") + 1, col("edges") + k - 1)
    )
    joined = null_safe_join(
        span_words.where(~is_source).drop("words"), source_words, ["source", "head"]
    )
    return joined.select(
        "doc_id",
        "start",
        "edges",
        "source",
        (col("digest") == expected_digest).alias("verified"),
    )


def _hash_words(words: Column) -> Column:
    return unhex(sha2(array_join(words, " "), 256))


def _with_span_words(docs: DataFrame, spans: DataFrame, k: int) -> DataFrame:
    """Add the ``words`` covered by ``edges`` k-mers from ``start`` (to the end if null), tokenizing each text once."""
    span_cols = [name for name in spans.columns if name != "doc_id"]
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct(*span_cols)).alias("spans")
    )
    tokenized = docs.join(spans_by_doc, "doc_id").withColumn(
        "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    word_slice = F.slice(
        "words", col("start") + 1, coalesce(col("edges") + k - 1, size("words"))
    )
    return tokenized.select("doc_id", "words", inline("spans")).withColumn(
        "words", word_slice
    )


def _resolve_kmer_collisions(
    docs: DataFrame, unverified: DataFrame, k: int
) -> DataFrame:
    """Find the true duplicate k-mers in passages affected by fingerprint collisions.

    Any earlier occurrence is either in the candidate source, or was assigned that source and also failed verification.
    """
    sources = unverified.selectExpr("source AS doc_id", "0 AS start").distinct()
    spans = materialize_and_clean_shuffle(
        union_by_name([unverified.select("doc_id", "start", "edges"), sources]),
        "doubtful",
    )
    span_words = _with_span_words(prefilter_by_keys(docs, spans, ["doc_id"]), spans, k)
    kmers = span_words.withColumn(
        "at", explode(sequence(lit(0), size("words") - k))
    ).select(
        "doc_id",
        expr("start + at AS start"),
        array_join(F.slice("words", col("at") + 1, k), " ").alias("kmer"),
    )
    kmers = materialize_and_clean_shuffle(kmers, "kmers")
    kmers_with_source = null_safe_join(
        kmers, kmers.groupBy("kmer").agg(F.min("doc_id").alias("source")), ["kmer"]
    )
    return kmers_with_source.where("source < doc_id").select(
        "doc_id", "start", lit(1).alias("edges")
    )


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(rows["text"])
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    merged_spans = [
        _merged(duplicates or []) for duplicates in rows["repeats"].to_pylist()
    ]
    for i, spans in enumerate(merged_spans):
        first_word = words.offsets[i]
        text_start = words.text_starts[i]
        kept_chunks = []
        cursor = 0
        for start, end in spans:
            kept_chunks.append(
                texts[i][cursor : words.starts[first_word + start] - text_start]
            )
            cursor = (
                words.starts[first_word + end] - text_start
                if end < words.counts[i]
                else len(texts[i])
            )
        texts[i] = b"".join([*kept_chunks, texts[i][cursor:]])
    spans = [
        [(start, end - start) for start, end in doc_spans] for doc_spans in merged_spans
    ]
    return (
        rows["doc_id"],
        texts,
        words.counts,
        [sum(length for _, length in doc_spans) for doc_spans in spans],
        spans,
    )


def _merged(spans: list[list[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
