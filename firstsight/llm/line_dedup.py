"""Deduplicate runs of lines using a suffix array over each document's line hashes, keeping the first occurrence."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    posexplode,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from firstsight.llm.batches import Columns, map_slabs
from firstsight.llm.corpus import deduplicate_by_id, materialize_and_clean_shuffle
from firstsight.llm.suffix_array import SEQUENCE_KEY, find_longest_previous_matches
from firstsight.llm.words import WHITESPACE
from firstsight.operators.joins import null_safe_join

RESULT_SCHEMA = "doc_id bigint, text string, n_lines bigint, n_removed bigint, runs array<struct<line: int, length: int>>"
# Detects multiple words in a trimmed line: whitespace, or four letters of a script written without spaces.
MULTI_WORD_PATTERN = r"[\s\h]|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{4}"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 40, min_docs: int = 3
) -> DataFrame:
    """Remove each maximal run of lines that has an earlier occurrence and reaches ``min_lines`` or ``min_chars``.

    Occurrences are ordered by ``doc_id``, then start position, and the first is kept. Shorter runs only have their
    boilerplate removed: each multi-word line found in at least ``min_docs`` documents is treated as its own run. A short
    word such as "Yes." is therefore only removed as part of a longer duplicate. Leading and trailing whitespace is
    ignored; blank lines are not numbered, do not interrupt a run and are always kept.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the removed ``runs``, which may overlap.
    A null text becomes empty. Ids are handled as in ``deduplicate_by_id``, and no other column is read.
    """
    docs = deduplicate_by_id(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    )
    lines = materialize_and_clean_shuffle(_extract_lines(docs, min_chars), "lines")
    candidates = materialize_and_clean_shuffle(
        _find_candidate_sequences(lines), "stretches"
    )
    # Deduplicate identical sequences so that the suffix array indexes each only once.
    earliest = candidates.groupBy("symbols").agg(
        F.min(struct(*SEQUENCE_KEY)).alias("first")
    )
    sequences = materialize_and_clean_shuffle(
        earliest.select("first.*", "symbols"), "sequences"
    )
    exact_duplicates = candidates.join(sequences, SEQUENCE_KEY, "left_anti").select(
        *SEQUENCE_KEY, F.size("symbols")
    )
    duplicates = (
        find_longest_previous_matches(sequences)
        .union(exact_duplicates)
        .withColumn("boilerplate", lit(0))
    )
    duplicates = duplicates.union(
        _find_duplicate_boilerplate(lines, min_docs).selectExpr(
            "*", "1 AS length", "1 AS boilerplate"
        )
    )
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        collect_list(array("position", "length", "boilerplate")).alias("copies")
    )

    def deduplicate_batch(rows: pa.RecordBatch) -> Columns:
        pairs = zip(rows["text"].to_pylist(), rows["copies"].to_pylist())
        results = [
            _remove_duplicate_runs(text, matches or [], min_lines, min_chars)
            for text, matches in pairs
        ]
        return rows["doc_id"], *map(list, zip(*results))

    # Never broadcast the duplicates: they grow with the corpus and are far larger in memory than on disk.
    return map_slabs(
        docs.join(
            materialize_and_clean_shuffle(duplicates_by_doc, "copies").hint("merge"),
            "doc_id",
            "left",
        ),
        deduplicate_batch,
        RESULT_SCHEMA,
    )


def _extract_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each non-blank line to a ``symbol``, and flag multi-word lines shorter than ``min_chars`` as ``phrase``."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    lines = docs.select(
        "doc_id", posexplode(array_remove(trimmed, "")).alias("position", "line")
    )
    is_phrase = (F.length("line") < min_chars) & col("line").rlike(MULTI_WORD_PATTERN)
    return lines.select(
        "doc_id",
        "position",
        unhex(sha2("line", 256)).alias("symbol"),
        is_phrase.alias("phrase"),
    )


def _find_duplicate_boilerplate(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return ``doc_id`` and ``position`` of phrases in at least ``min_docs`` documents, excluding first occurrences."""
    phrases = lines.where("phrase")
    location = struct("doc_id", "position")
    phrase_stats = phrases.groupBy("symbol").agg(
        count_distinct("doc_id").alias("docs"), F.min(location).alias("first")
    )
    boilerplate = null_safe_join(
        phrases, phrase_stats.where(col("docs") >= min_docs), ["symbol"]
    )
    return boilerplate.where(location > col("first")).select("doc_id", "position")


def _find_candidate_sequences(lines: DataFrame) -> DataFrame:
    """Return the hash sequences of consecutive non-unique lines. A unique line cannot be part of a duplicate run."""
    repeated = null_safe_join(
        lines,
        lines.groupBy("symbol").count().where("count > 1"),
        ["symbol"],
        "left_semi",
    )
    sequence_id = col("position") - row_number().over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    symbols = sort_array(collect_list(struct("position", "symbol")))["symbol"]
    grouped = repeated.withColumn("stretch", sequence_id).groupBy("doc_id", "stretch")
    return grouped.agg(F.min("position").alias("start"), symbols.alias("symbols")).drop(
        "stretch"
    )


def _remove_duplicate_runs(
    text: str, duplicates: list[list[int]], min_lines: int, min_chars: int
) -> tuple:
    lines = text.split("\n")
    line_lengths = {
        i: size for i, line in enumerate(lines) if (size := len(line.strip(WHITESPACE)))
    }
    non_blank_indices = list(line_lengths)
    char_offsets = list(accumulate(line_lengths.values(), initial=0))
    runs, removed, prev_end = [], set(), 0
    for start, length, is_boilerplate in sorted(
        duplicates, key=lambda run: (run[0], -run[1])
    ):
        end = start + length
        if end > prev_end and (
            is_boilerplate
            or length >= min_lines
            or char_offsets[end] - char_offsets[start] >= min_chars
        ):
            runs.append((start, length))
            removed.update(non_blank_indices[max(start, prev_end) : end])
            prev_end = end
    return (
        "\n".join(line for i, line in enumerate(lines) if i not in removed),
        len(non_blank_indices),
        len(removed),
        runs,
    )
