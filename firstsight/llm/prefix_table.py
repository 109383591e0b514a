"""Byte pair encoding (BPE) of a single piece of text using dynamic programming over its prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own bytes. Each prefix
therefore has exactly one valid last token: the one compatible with the last token of the preceding prefix. See
van Antwerpen and Neubeck, "So many tokens, so little time", 2024.
"""

from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

NO_TOKEN = -1


class LazyDict(dict):
    """A dict that computes and caches missing values on first access."""

    __slots__ = ("compute",)

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class Vocabulary:
    """A ranked BPE vocabulary with a lazily built token-matching automaton.

    Each state represents the longest suffix of the input that is a prefix of some token. A state is a pair: the
    transitions by byte, and the tokens that end at this position, each with its length and valid-predecessor lookup.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.spellings = {NO_TOKEN: b""} | {
            rank: token for token, rank in ranks.items()
        }
        self.longest = max(map(len, ranks))
        self._beginnings = {
            token[:length] for token in ranks for length in range(len(token) + 1)
        }
        self._predecessors = LazyDict(
            lambda token: LazyDict(partial(self._may_follow, token))
        )
        self._states = LazyDict(self._new_state)

    def state_after(self, data: bytes) -> tuple[LazyDict, list]:
        suffix = data[-self.longest :]
        return self._states[
            next(
                suffix[i:]
                for i in range(len(suffix) + 1)
                if suffix[i:] in self._beginnings
            )
        ]

    def _new_state(self, suffix: bytes) -> tuple[LazyDict, list]:
        tokens = [
            self.ranks[suffix[i:]]
            for i in range(len(suffix))
            if suffix[i:] in self.ranks
        ]
        matches = [
            (token, len(self.spellings[token]), self._predecessors[token])
            for token in tokens
        ]
        return LazyDict(lambda byte: self.state_after(suffix + bytes([byte]))), matches

    def _may_follow(self, token: int, previous: int) -> bool:
        """Return whether merging the pair's bytes, lowest rank first, yields exactly these two tokens."""
        expected = [
            self.spellings[token_id]
            for token_id in (previous, token)
            if token_id != NO_TOKEN
        ]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while merges := [
            (self.ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in self.ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == expected


class PrefixTable:
    """The BPE encodings of all prefixes. ``last[i]`` is the last token in the encoding of the first i bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._empty_state = vocabulary.state_after(b"")
        self.clear()

    def clear(self) -> None:
        self.data, self.last, self._state = b"", [NO_TOKEN], self._empty_state

    def append(self, data: bytes) -> None:
        """Append bytes. Existing table entries are unchanged, though earlier tokens in the full encoding may differ."""
        (transitions, matches), last_tokens = self._state, self.last
        for byte in data:
            transitions, matches = transitions[byte]
            for token, length, is_valid_predecessor in matches:
                if is_valid_predecessor[last_tokens[-length]]:
                    last_tokens.append(token)
                    break
        self.data += data
        self._state = transitions, matches

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replace the byte range ``[start, end)`` and return the number of entries recomputed.

        An entry depends only on the previous N entries, where N is the maximum token length in bytes. Once N
        consecutive entries after the edit match the old ones, the remaining entries can be reused.
        """
        lookback = self.vocabulary.longest
        suffix = self.data[end:]
        old_entries = self.last[end + 1 :]
        self.data, self.last = self.data[:start], self.last[: start + 1]
        self._state = self.vocabulary.state_after(self.data)
        self.append(data)
        offset = 0
        while offset < len(suffix) and (
            offset == 0
            or self.last[-lookback:] != old_entries[offset - lookback : offset]
        ):
            chunk = suffix[offset : 2 * offset + lookback]
            self.append(chunk)
            offset += len(chunk)
        self.data += suffix[offset:]
        self.last += old_entries[offset:]
        self._state = self.vocabulary.state_after(self.data)
        return len(data) + offset

    def tokens(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first ``length`` bytes, or for all bytes by default."""
        last_tokens = self.last
        token_bytes = self.vocabulary.spellings
        tokens = []
        end = len(self.data) if length is None else length
        while end:
            tokens.append(token := last_tokens[end])
            end -= len(token_bytes[token])
        tokens.reverse()
        return tokens
