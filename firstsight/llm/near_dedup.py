"""Near-duplicate detection: a multi-index Hamming join of MinHash signatures, verified on the full shingle sets.

1. Deduplicate documents with identical shingle sets.
2. Group signatures that share an index key under that key's smallest document id. Every close pair shares a group.
3. Prune documents with too many unique shingles to reach the threshold. Boilerplate produces many such candidates.
4. Within each group, link signatures within the Hamming distance limit into candidate clusters.
5. Within each cluster, link shingle sets that reach the similarity threshold into the final connected components.
"""

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct

from firstsight.llm.arrays import (
    Groups,
    lengths_to_offsets,
    find_run_starts,
    segment_sums,
)
from firstsight.llm.batches import Columns, flat_map_rows, map_slabs
from firstsight.llm.corpus import deduplicate_by_id, materialize_and_clean_shuffle
from firstsight.llm.group_links import (
    TILE_BYTES,
    find_components,
    find_links_within_groups,
)
from firstsight.llm.signatures import (
    SIGNATURE_BYTES,
    HammingIndex,
    unpack_signatures,
    jaccard_matcher,
    compute_minhash_signatures,
    compute_shingle_sets,
)
from firstsight.llm.tallies import (
    Values,
    unpack_block,
    pack_blocks,
    decode_responses,
    aggregate_by_key,
)
from firstsight.llm.words import TokenizedTexts
from firstsight.operators.joins import null_safe_join, prefilter_by_keys

# Small enough for a slab's shingles to stay in the CPU cache across all permutations.
SKETCH_SLAB_BYTES = 1 << 20
SIGNATURE_BLOCK_BYTES = 3 << 19


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked if the Jaccard similarity of their ASCII-lowercased word shingle sets is at least
    ``similarity``. Each component is identified by its smallest id, which is the document kept. There are no false
    positives; the false negative rate is one in a million at the threshold and far lower above it. Null texts and texts
    without words are never linked. Ids are handled as in ``deduplicate_by_id``, and no other column is read.
    """
    index = HammingIndex.for_similarity(similarity)
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    schema = "doc_id bigint, n_shingles bigint, set_id binary, payload binary"
    raw_sketches = map_slabs(
        docs,
        partial(_compute_sketches, size=shingle_words),
        schema,
        slab_bytes=SKETCH_SLAB_BYTES,
    )
    sketches = materialize_and_clean_shuffle(raw_sketches, "sketches")
    first_doc = F.min(struct("doc_id", "n_shingles", "payload")).alias("first")
    distinct_sets = materialize_and_clean_shuffle(
        sketches.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(first_doc)
        .select("set_id", "first.*"),
        "sets",
    )
    signatures = distinct_sets.select("doc_id", "payload")

    candidate_groups = materialize_and_clean_shuffle(
        _build_candidate_groups(signatures, index), "meetings"
    )
    candidate_docs = prefilter_by_keys(
        docs, candidate_groups.select("doc_id").distinct(), ["doc_id"]
    )
    candidate_groups = materialize_and_clean_shuffle(
        candidate_groups.join(
            _filter_by_shared_shingles(candidate_docs, shingle_words, threshold),
            "doc_id",
        ),
        "meetings",
    )
    candidate_links = find_links_within_groups(
        candidate_groups.withColumn("bytes", lit(SIGNATURE_BYTES)),
        signatures,
        index.matcher,
        tile_bytes,
    )
    cluster_members = find_components(candidate_links).select(
        col("component").alias("group"), explode(array("node", "component"))
    )
    centralities = candidate_groups.groupBy("doc_id").agg(
        F.max("centrality").alias("centrality")
    )
    clusters = materialize_and_clean_shuffle(
        cluster_members.toDF("group", "doc_id").distinct().join(centralities, "doc_id"),
        "candidates",
    )

    def serialize_shingle_sets(rows: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(rows["text"], shingle_words)
        return (
            rows["doc_id"],
            [shingles.tobytes() for shingles in shingle_sets],
            [shingles.nbytes for shingles in shingle_sets],
        )

    shingle_sets = map_slabs(
        prefilter_by_keys(docs, clusters, ["doc_id"]),
        serialize_shingle_sets,
        "doc_id bigint, payload binary, bytes bigint",
    )
    candidates = materialize_and_clean_shuffle(
        shingle_sets.join(clusters, "doc_id"), "shingles"
    )
    exact_matcher = partial(jaccard_matcher, threshold=threshold)
    verified_links = find_links_within_groups(
        candidates.drop("payload"),
        candidates.select("doc_id", "payload"),
        exact_matcher,
        tile_bytes,
    )

    linked_sets = distinct_sets.join(
        find_components(verified_links), col("doc_id") == col("node"), "left"
    )
    set_components = linked_sets.select(
        "set_id", coalesce("component", "doc_id").alias("component")
    )
    component_id = coalesce("component", "doc_id")
    return null_safe_join(
        sketches.drop("payload"), set_components, ["set_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all input columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = materialize_and_clean_shuffle(
        near_duplicates(docs, similarity, shingle_words)
        .where("NOT kept")
        .select("doc_id"),
        "copies",
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(rows: pa.RecordBatch, size: int) -> Columns:
    shingle_sets = compute_shingle_sets(rows["text"], size)
    set_ids = [hashlib.sha256(shingles).digest() for shingles in shingle_sets]
    return (
        rows["doc_id"],
        list(map(len, shingle_sets)),
        set_ids,
        [signature.tobytes() for signature in compute_minhash_signatures(shingle_sets)],
    )


def _build_candidate_groups(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """For each shared index key, assign its documents to a ``group`` identified by the key's smallest document id.

    Near-duplicates share many keys, but those map to few distinct ids, so a pair appears in a few groups instead of
    one per key. A document's ``centrality`` is the sum of the document counts of its keys.
    """

    def merge_key_stats(key_groups: Groups, key_stats: Values) -> Values:
        return key_groups.least(key_stats[0]), key_groups.total(key_stats[1])

    def index_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, Values]:
        rows = unpack_block(block)
        doc_ids = rows["doc_id"].to_numpy()
        keys = index.keys(unpack_signatures(rows["payload"].to_pylist()))
        key_groups = Groups(keys.ravel())
        key_stats = (
            key_groups.least(np.repeat(doc_ids, index.key_count)),
            key_groups.sizes,
        )
        return (
            doc_ids,
            key_groups.inverse.reshape(keys.shape),
            key_groups.keys,
            key_stats,
        )

    def assign_groups(block: dict) -> Columns:
        doc_ids, key_indices, _, key_stats = index_block(block)
        min_doc_ids, doc_counts = (
            total[key_indices]
            for total in decode_responses(key_stats, block["answers"]).totals
        )
        is_shared = doc_counts > 1
        is_shared[~index.may_have_partner(is_shared)] = False
        doc_indices = np.nonzero(is_shared)[0]
        group_ids = min_doc_ids[is_shared]
        order = np.lexsort((group_ids, doc_indices))
        unique_indices = order[find_run_starts(doc_indices[order], group_ids[order])]
        return (
            group_ids[unique_indices],
            doc_ids[doc_indices[unique_indices]],
            doc_counts.sum(axis=(1, 2))[doc_indices[unique_indices]],
        )

    blocks = pack_blocks(
        signatures,
        lambda rows: len(rows) * index.key_count,
        "payload",
        SIGNATURE_BLOCK_BYTES,
    )
    blocks_with_stats = aggregate_by_key(
        blocks, lambda block: index_block(block)[2:], merge_key_stats
    ).attach(blocks)
    return flat_map_rows(
        blocks_with_stats,
        assign_groups,
        "group bigint, doc_id bigint, centrality bigint",
    )


def _filter_by_shared_shingles(
    docs: DataFrame, size: int, threshold: Fraction
) -> DataFrame:
    """Return the ids of documents whose fraction of shared shingles reaches ``threshold``. No others can be linked."""

    def shingle_block(block: dict) -> tuple[pa.Array, np.ndarray, Groups]:
        rows = unpack_block(block)
        shingle_sets = compute_shingle_sets(rows["text"], size)
        return (
            rows["doc_id"],
            lengths_to_offsets(list(map(len, shingle_sets))),
            Groups(np.concatenate(shingle_sets)),
        )

    def get_local_counts(block: dict) -> tuple[np.ndarray, Values]:
        *_, shingles = shingle_block(block)
        return shingles.keys, [np.minimum(shingles.sizes, 2)]

    def merge_counts(shingles: Groups, doc_counts: Values) -> Values:
        return [np.minimum(shingles.total(doc_counts[0]), 2)]

    def filter_block(block: dict) -> Columns:
        doc_ids, offsets, shingles = shingle_block(block)
        (doc_counts,) = decode_responses(
            [np.minimum(shingles.sizes, 2)], block["answers"]
        ).totals
        shared_counts = segment_sums(doc_counts[shingles.inverse] > 1, offsets)
        return [
            doc_ids.filter(
                threshold.denominator * shared_counts
                >= threshold.numerator * np.diff(offsets)
            )
        ]

    blocks = pack_blocks(docs, lambda rows: len(TokenizedTexts(rows["text"])))
    return flat_map_rows(
        aggregate_by_key(blocks, get_local_counts, merge_counts).attach(blocks),
        filter_block,
        "doc_id bigint",
    )
