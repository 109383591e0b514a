"""Shingle sets, b-bit MinHash signatures, and an index for finding all signatures within a given Hamming distance.

See Li and König, "b-bit minwise hashing", 2010, and Norouzi, Punjani and Fleet, "Fast search in Hamming space with
multi-index hashing", 2012.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa

from firstsight.llm.arrays import (
    Groups,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from firstsight.llm.words import LOWERCASE_TABLE, TokenizedTexts, ngram_hashes

NUM_PERMUTATIONS = 240
# Keep the low 16 bits of each MinHash value. Four values form a key wide enough to make chance collisions negligible.
MINHASH_DTYPE = np.uint16
SIGNATURE_BYTES = NUM_PERMUTATIONS * np.dtype(MINHASH_DTYPE).itemsize
# The probability that two sets exactly at the similarity threshold have signatures beyond the maximum Hamming distance.
FALSE_NEGATIVE_RATE = 1e-6


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text of 1 to ``size`` words yields one shingle."""
    words = TokenizedTexts(texts, LOWERCASE_TABLE)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, size)
    shingle_sets = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count >= size:
            doc_shingles = np.sort(shingles[start : start + count - size + 1])
            shingle_sets.append(
                doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
            )
        else:
            shingle_sets.append(
                ngram_hashes(hashes[start : start + count], max(count, 1))
            )
    return shingle_sets


def compute_minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one signature per set, all zeros if empty. Each odd multiplier defines a permutation of 32-bit hashes."""
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes = np.concatenate(shingle_sets).astype(np.uint32)
    starts = offsets[non_empty]
    signatures = np.zeros((len(shingle_sets), NUM_PERMUTATIONS), MINHASH_DTYPE)
    permuted = np.empty_like(hashes)
    for i, multiplier in enumerate(
        mix_hash64(np.arange(NUM_PERMUTATIONS)).astype(np.uint32) | 1
    ):
        signatures[non_empty, i] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return signatures


def unpack_signatures(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), MINHASH_DTYPE).reshape(-1, NUM_PERMUTATIONS)


def _encode_with_positions(signatures: np.ndarray) -> np.ndarray:
    """Encode each MinHash value with its position so that values at different positions never compare equal."""
    return signatures.astype(np.int64) * NUM_PERMUTATIONS + np.arange(NUM_PERMUTATIONS)


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index hashing scheme in which any two signatures within Hamming distance ``max_distance`` share a key.

    Signatures are split into enough chunks that, by the pigeonhole principle, some chunk has at most ``errors``
    mismatches. Each chunk produces one key for every combination of ``errors`` omitted positions.
    """

    max_distance: int
    errors: int = 1

    def __post_init__(self):
        if self.chunk_length <= self.errors:
            raise ValueError(
                "the distance is too large, or the similarity too low, for these signatures"
            )

    @classmethod
    def for_similarity(cls, similarity: float) -> "HammingIndex":
        probabilities = (
            math.comb(NUM_PERMUTATIONS, distance)
            * (1 - similarity) ** distance
            * similarity ** (NUM_PERMUTATIONS - distance)
            for distance in range(NUM_PERMUTATIONS + 1)
        )
        return cls(
            sum(
                recall < 1 - FALSE_NEGATIVE_RATE for recall in accumulate(probabilities)
            )
        )

    @property
    def chunk_length(self) -> int:
        return NUM_PERMUTATIONS // (self.max_distance // (self.errors + 1) + 1)

    @property
    def key_count(self) -> int:
        return (
            NUM_PERMUTATIONS
            // self.chunk_length
            * math.comb(self.chunk_length, self.errors)
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the keys, indexed by signature, chunk and combination of omitted positions."""
        used_length = NUM_PERMUTATIONS - NUM_PERMUTATIONS % self.chunk_length
        hashes = mix_hash64(_encode_with_positions(signatures))[
            :, :used_length
        ].reshape(len(signatures), -1, self.chunk_length)
        omitted_positions = np.array(
            list(combinations(range(self.chunk_length), self.errors)), np.int64
        )
        return hashes.sum(axis=2, keepdims=True) - hashes[:, :, omitted_positions].sum(
            axis=3
        )

    def may_have_partner(self, is_shared: np.ndarray) -> np.ndarray:
        """Return whether each signature could be within ``max_distance`` of another, given which keys are shared.

        A chunk has at least one mismatch against every other signature unless all its keys are shared, and more than
        ``errors`` mismatches if none are.
        """
        min_errors = np.where(
            is_shared.any(axis=2), ~is_shared.all(axis=2), self.errors + 1
        )
        return min_errors.sum(axis=1) <= self.max_distance

    def matcher(self, packed: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a Hamming distance predicate. Signatures with too many unshared values are pruned before comparing."""
        signatures = unpack_signatures(packed)
        groups = Groups(_encode_with_positions(signatures).ravel())
        can_match = (groups.sizes[groups.inverse] == 1).reshape(
            -1, NUM_PERMUTATIONS
        ).sum(axis=1) <= self.max_distance

        def matches(query: int, candidates: np.ndarray) -> np.ndarray:
            is_match = can_match[candidates] & can_match[query]
            is_match[is_match] = (
                signatures[candidates[is_match]] != signatures[query]
            ).sum(axis=1) <= self.max_distance
            return is_match

        return matches


def jaccard_matcher(
    packed: list[bytes], threshold: Fraction
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return an exact Jaccard similarity predicate. Shingles unique to one set are counted but never compared."""
    sizes = np.array([len(shingles) // 8 for shingles in packed])
    shingles = Groups(np.frombuffer(b"".join(packed), np.uint64))
    is_shared = shingles.sizes[shingles.inverse] > 1
    shared_ids = shingles.inverse[is_shared]
    counts = segment_sums(is_shared, lengths_to_offsets(sizes))
    starts = lengths_to_offsets(counts)
    marked_by = np.full(len(shingles), -1)

    def meets_threshold(
        overlap: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            sizes[query] + sizes[candidates] - overlap
        )

    def matches(query: int, candidates: np.ndarray) -> np.ndarray:
        is_match = meets_threshold(
            np.minimum(counts[query], counts[candidates]), query, candidates
        )
        if len(candidates := candidates[is_match]):
            marked_by[shared_ids[starts[query] : starts[query + 1]]] = query
            in_query = (
                marked_by[
                    shared_ids[concat_ranges(starts[candidates], counts[candidates])]
                ]
                == query
            )
            is_match[is_match] = meets_threshold(
                segment_sums(in_query, lengths_to_offsets(counts[candidates])),
                query,
                candidates,
            )
        return is_match

    return matches
