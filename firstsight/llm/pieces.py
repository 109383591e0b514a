"""Pre-tokenize batches of text into the pieces that byte pair encoding (BPE) encodes independently."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from firstsight.llm.batches import to_list_array, get_bytes_and_offsets

# The split pattern of the public 50,000-token byte-level vocabularies. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points of letters and digits added after Unicode 16. They are split as symbols to match tiktoken.
NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
NEWER_PATTERN = (
    "["
    + "".join(
        regex.sub(r"\w+", r"\\x{\g<0>}", char_range) for char_range in NEWER_CHARACTERS
    )
    + "]"
)

# The character classes and contraction suffixes that the split pattern distinguishes.
SIGN, LETTER, DIGIT, BLANK = range(4)
CHAR_CLASS_PATTERNS = {LETTER: r"\p{L}+", DIGIT: r"\p{N}+", BLANK: r"\s+"}
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def pretokenize(texts: pa.Array, pattern: str) -> pa.Array:
    """Return the list of ``pattern`` matches for each text. A null text yields an empty list."""
    return (
        pretokenize_vectorized(texts)
        if pattern == SPLIT_PATTERN
        else pretokenize_with_regex(texts, pattern)
    )


def pretokenize_with_regex(texts: pa.Array, pattern: str) -> pa.Array:
    """Find the matches of an arbitrary pattern, one text at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    pieces = [
        [
            text[match.start() : match.end()]
            for match in regex.finditer(pattern, masked_text)
        ]
        for text, masked_text in zip(
            texts.to_pylist(), _replace_newer_characters(texts).to_pylist()
        )
    ]
    return pa.array(pieces, pa.list_(pa.large_string()))


def pretokenize_vectorized(texts: pa.Array) -> pa.Array:
    """Find all ``SPLIT_PATTERN`` matches at once. This works because each boundary depends on only a few characters."""
    data, offsets = get_bytes_and_offsets(texts)
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_starts = np.searchsorted(char_offsets, offsets)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    piece_offsets = char_offsets.compress(_find_piece_starts(code_points, text_starts))
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )
    return to_list_array(pieces, np.searchsorted(piece_offsets, offsets))


def _find_piece_starts(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a piece, with a trailing ``True`` for the end of the last text."""
    char_classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next piece.
    is_last_blank = (
        (char_classes[:-1] == BLANK)
        & (char_classes[1:] != BLANK)
        & ~is_text_start[1:-1]
    )
    is_piece_start[:-2] |= is_last_blank
    is_piece_start[1:-1] &= ~(is_last_blank & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_text_start[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_piece_start[ends - len(suffix)], is_piece_start[ends] = False, True
    return is_piece_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, classifying each distinct value only once."""
    class_lookup = np.full(code_points.max(initial=127) + 1, SIGN, np.uint8)
    distinct = np.union1d(np.arange(128), code_points[code_points >= 128])
    characters = _replace_newer_characters(pa.array(["".join(map(chr, distinct))]))[
        0
    ].as_py()
    for char_class, pattern in CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            class_lookup[distinct[match.start() : match.end()]] = char_class
    return class_lookup[code_points]


def _replace_newer_characters(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, NEWER_PATTERN, "\N{REPLACEMENT CHARACTER}")
