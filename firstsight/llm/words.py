"""Tokenize batches of texts into words, and hash words and word n-grams."""

import string

import numpy as np
import pyarrow as pa

from firstsight.llm.arrays import (
    GOLDEN_RATIO_64,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

# Byte translation tables applied before splitting on spaces.
PRESERVE_CASE_TABLE = bytes.maketrans(WHITESPACE.encode(), b" " * len(WHITESPACE))
LOWERCASE_TABLE = PRESERVE_CASE_TABLE.lower()
STRIP_PUNCTUATION_TABLE = LOWERCASE_TABLE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text i spans words ``offsets[i]`` up to ``offsets[i + 1]``.

    ``starts``, ``ends`` and ``text_starts`` are positions in ``data``, the texts' translated bytes joined by spaces.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = PRESERVE_CASE_TABLE):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad with trailing spaces so that an 8-byte read from anywhere in a word stays in bounds.
        self.data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = self.data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            mix_hash64(chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(extra_chunk_counts),
        )
        return mix_hash64(hashes)

    def window_counts(self, size: int) -> np.ndarray:
        """Return the number of sliding windows of ``size`` words in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def window_starts(self, size: int) -> np.ndarray:
        return concat_ranges(self.offsets[:-1], self.window_counts(size))

    def spelled(self, word_indices: np.ndarray) -> str:
        """Decode the selected words into one string, with a space after each word."""
        starts = self.starts[word_indices]
        return (
            self.data[concat_ranges(starts, self.ends[word_indices] - starts + 1)]
            .tobytes()
            .decode(errors="replace")
        )


def masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash each sliding window, using only the elements at positions where ``mask`` is 1."""
    num_windows = max(len(hashes) - len(mask) + 1, 0)
    combined = np.full(num_windows, int(mask, 2) % 2**64, np.uint64)
    for shift, bit in enumerate(mask):
        if bit == "1":
            combined *= GOLDEN_RATIO_64
            combined += hashes[shift : shift + num_windows]
    return mix_hash64(combined)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive elements."""
    return masked_hashes(hashes, "1" * size)
