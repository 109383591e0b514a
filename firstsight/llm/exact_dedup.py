"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Texts are split at content-defined boundaries, and each distinct chunk gets an id. Two texts are equal if and only if
their manifests (ordered lists of chunk ids) are equal. Chunks are deduplicated within each task and shuffled once to
check for fingerprint collisions; full texts are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    get,
    is_valid_utf8,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from firstsight.llm.corpus import (
    bind_once,
    deduplicate_by_id,
    materialize_and_clean_shuffle,
)
from firstsight.operators.joins import null_safe_join, prefilter_by_keys

# A chunk can end after a sentence or line, or after 1,024 characters without a delimiter.
PHRASE_PATTERN = r"[^\n.!?]{1,1024}+[\n.!?]?|[\n.!?]"
PHRASES_PER_CHUNK = 16


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Among documents with identical ``text``, the largest id is kept. Null and empty texts form one group. Ids are
    handled as in ``deduplicate_by_id``, and no other column is read. Lowering ``fingerprint_bits`` increases run time
    but does not change the result.
    """
    text = coalesce("text", lit(""))
    docs = deduplicate_by_id(docs.select("doc_id", text.alias("text")))
    manifests = materialize_and_clean_shuffle(
        _build_chunk_manifests(docs, fingerprint_bits), "recipes"
    )
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return null_safe_join(manifests, groups, ["recipe"]).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = materialize_and_clean_shuffle(
        find_exact_duplicates(docs).where("NOT kept").select("doc_id"), "copies"
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def content_defined_chunks(text: Column) -> Column:
    """Split text losslessly into chunks. A phrase's hash, not its position, determines whether it ends a chunk."""

    def chunk_phrases(phrases: Column) -> Column:
        def is_boundary(pos: Column) -> Column:
            return (
                (pos == 0)
                | (pos == size(phrases))
                | (xxhash64(get(phrases, pos - 1)) % PHRASES_PER_CHUNK == 0)
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            def build_chunk(end: Column, index: Column) -> Column:
                return array_join(
                    transform(
                        sequence(boundaries[index], end - 1), lambda pos: phrases[pos]
                    ),
                    "",
                )

            return transform(F.slice(boundaries, 2, size(boundaries) - 1), build_chunk)

        return bind_once(
            F.filter(sequence(lit(0), size(phrases)), is_boundary), split_at_boundaries
        )

    # Regex extraction would replace invalid UTF-8 bytes, so keep malformed text as a single chunk.
    phrases = when(
        is_valid_utf8(text), regexp_extract_all(text, lit(PHRASE_PATTERN), 0)
    ).otherwise(array(text))
    return bind_once(phrases, chunk_phrases)


def _build_chunk_manifests(docs: DataFrame, bits: int) -> DataFrame:
    """Build each document's list of chunk ids. An id is a fingerprint plus a variant number to resolve collisions."""

    def compute_fingerprint(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - bits).alias("fingerprint")

    chunk_array = content_defined_chunks(col("text"))
    chunks = docs.select("doc_id", posexplode(chunk_array).alias("number", "chunk"))
    chunks = chunks.withColumn("fingerprint", compute_fingerprint(col("chunk")))
    distinct_counts = (
        chunks.select("fingerprint", "chunk").distinct().groupBy("fingerprint").count()
    )
    collisions = materialize_and_clean_shuffle(
        distinct_counts.where("count > 1").select("fingerprint"), "ambiguous"
    )

    if collisions.isEmpty():
        docs = docs.withColumn("variants", lit(None).cast("map<int, int>"))
    else:
        colliding_chunks = prefilter_by_keys(chunks, collisions, ["fingerprint"]).join(
            collisions, "fingerprint", "left_semi"
        )
        docs = docs.join(
            _resolve_fingerprint_collisions(
                materialize_and_clean_shuffle(colliding_chunks, "clashing")
            ),
            "doc_id",
            "left",
        )

    def build_chunk_id(chunk: Column, index: Column) -> Column:
        return struct(
            compute_fingerprint(chunk),
            coalesce(try_element_at("variants", index), lit(0)).alias("variant"),
        )

    manifest = transform(chunk_array, build_chunk_id)
    return docs.select(
        "doc_id", manifest.alias("recipe"), sha2("text", 256).alias("text_sha256")
    )


def _resolve_fingerprint_collisions(colliding_chunks: DataFrame) -> DataFrame:
    """Return a per-document map from chunk index to variant number for chunks with colliding fingerprints."""
    variant_number = row_number().over(
        Window.partitionBy("fingerprint").orderBy("chunk")
    )
    variants = (
        colliding_chunks.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    variants_by_doc = null_safe_join(
        colliding_chunks, variants, ["fingerprint", "chunk"]
    ).groupBy("doc_id")
    return variants_by_doc.agg(
        map_from_entries(collect_list(struct("number", "variant"))).alias("variants")
    )
