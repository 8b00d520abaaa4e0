"""Byte-level BPE by dynamic programming over prefixes.

Each prefix of a text has exactly one valid last token, and the bytes before that token encode as
they would on their own (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). A table
of last tokens therefore represents the encodings of all prefixes, and appending bytes never changes
existing entries.

Each new entry starts as a single-byte token and is extended by merging to the left. The merge
candidates are the intermediate tokens through which the preceding token was built from its last
byte. The entry merges with the earliest candidate for which that merge ranks before the one that
forms the next candidate. Ties go to the leftmost merge.
"""

import base64
import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from rollmatch.in_task import register_pickle_by_value
from rollmatch.llm.text_arrays import Lists

register_pickle_by_value(__name__)

# Vectorization is only faster when at least this many pieces are processed together.
MIN_VECTORIZED_PIECES = 32


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    entries = filter(None, map(bytes.split, lines))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Vocabulary(NamedTuple):
    """A BPE vocabulary stored as flat arrays, using about 100 bytes per token.

    ``spelt`` holds the concatenated token bytes. ``lengths`` and ``parents`` (the packed pair of
    ids a token was merged from) are indexed by token id, and their last entry is the no-token
    sentinel. ``merges`` is a linear-probing hash table from a parent pair to the merged token.
    """

    spelt: np.ndarray
    lengths: np.ndarray
    parents: np.ndarray
    merges: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build from ids that are also merge ranks. Every token must be reachable by earlier merges."""
        byte_ids = np.array([ranks.get(bytes([byte]), 256) for byte in range(256)])
        if byte_ids.max() > 255:
            raise ValueError("the first 256 ranks must be the single bytes")
        no_token = max(ranks.values()) + 1
        lengths = np.zeros(no_token + 1, np.int64)
        parents = np.full(no_token + 1, -1)
        merges = np.full(8 << no_token.bit_length(), no_token)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
            if len(token) > 1:
                parents[rank] = pair = _pack_pair(*_last_merge(token, ranks))
                slot = _hash_slot(pair, len(merges))
                while merges[slot] != no_token:
                    slot -= 1
                merges[slot] = rank
        token_bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        return cls(token_bytes, lengths, parents, merges, byte_ids)


def _pack_pair(left, right):
    return left << 32 | right


def _unpack_right(pair):
    return pair & 0xFFFFFFFF


def _hash_slot(pair, n_slots: int):
    return pair * 0x2545F4914F6CDD1D >> 38 & n_slots - 1


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    parts = [token[i : i + 1] for i in range(len(token))]
    prev_rank = 0
    while len(parts) > 2:
        pairs = enumerate(zip(parts, parts[1:]))
        rank, i = min(
            (ranks.get(left + right, math.inf), i) for i, (left, right) in pairs
        )
        if not prev_rank <= rank < ranks[token]:
            raise ValueError(
                f"merging in the order of the ranks does not lead to {token!r}"
            )
        parts[i : i + 2], prev_rank = [parts[i] + parts[i + 1]], rank
    return ranks[parts[0]], ranks[parts[1]]


class PrefixEncoder:
    """Builds and reads last-token tables for a single piece or a batch of pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._no_token = len(vocabulary.lengths) - 1
        # Scalar lookups are much faster through a memoryview, which returns plain Python ints.
        self._entries = Vocabulary(*map(memoryview, vocabulary))

    def last_tokens(self, piece: bytes, cached: Sequence[int] = ()) -> list[int]:
        """Return the last token of every prefix of ``piece``, resuming after the ``cached`` entries."""
        table = list(cached)
        lengths = self._entries.lengths
        for byte in piece[len(table) :]:
            last = self._entries.byte_ids[byte]
            while lengths[last] <= len(table):
                merged = self._grow(table[-lengths[last]], last)
                if merged == self._no_token:
                    break
                last = merged
            table.append(last)
        return table

    def tokens(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking from the end of a last-token table."""
        token_ids, end = [], len(table)
        while end:
            token_ids.append(table[end - 1])
            end -= self._entries.lengths[token_ids[-1]]
        return token_ids[::-1]

    def encode(self, pieces: Lists) -> Lists:
        """Encode a batch of pieces, filling their tables together one byte position at a time."""
        lengths = self._vocabulary.lengths
        starts = pieces.starts
        sizes = pieces.sizes
        table = self._vocabulary.byte_ids[pieces.values]
        is_token_end = np.zeros(len(table), bool)
        size_cutoff = (
            np.sort(sizes)[-MIN_VECTORIZED_PIECES]
            if len(sizes) >= MIN_VECTORIZED_PIECES
            else 0
        )
        for start, size in zip(starts[sizes > size_cutoff], sizes[sizes > size_cutoff]):
            token_ids = self.tokens(
                self.last_tokens(pieces.values[start : start + size].tobytes())
            )
            positions = start + np.cumsum(lengths[token_ids]) - 1
            table[positions], is_token_end[positions] = token_ids, True

        starts = starts[sizes <= size_cutoff]
        sizes = sizes[sizes <= size_cutoff]
        for offset in range(1, size_cutoff):
            positions = starts[sizes > offset] + offset
            last = table[positions]
            while len(positions):
                merged = self._grow_all(table[positions - lengths[last]], last)
                merged_idx = np.flatnonzero(merged != self._no_token)
                positions = positions[merged_idx]
                last = merged[merged_idx]
                table[positions] = last
                extendable_idx = np.flatnonzero(lengths[last] <= offset)
                positions = positions[extendable_idx]
                last = last[extendable_idx]
        positions = starts + sizes - 1
        while len(active_idx := np.flatnonzero(positions >= starts)):
            positions = positions[active_idx]
            starts = starts[active_idx]
            is_token_end[positions] = True
            positions -= lengths[table[positions]]
        return Lists(table.astype(np.int32), pieces.sizes).where(is_token_end)

    def _grow(self, left: int, right: int) -> int:
        """Merge ``right`` with ``left`` or one of its suffix tokens; return the sentinel if none fits."""
        parents = self._entries.parents
        merges = self._entries.merges
        merged = rank_limit = self._no_token
        # A candidate that was merged away before ``right`` was formed cannot merge with it.
        while rank_limit > max(right, 255):
            pair = _pack_pair(left, right)
            slot = _hash_slot(pair, len(merges))
            while parents[merges[slot]] not in (pair, -1):
                slot -= 1
            if merges[slot] < rank_limit:
                merged = merges[slot]
            rank_limit = left
            left = _unpack_right(parents[left])
        return merged

    def _grow_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of ``_grow``."""
        merged = self._merge_all(_pack_pair(left, right))
        positions = np.arange(len(right))
        while len(active_idx := np.flatnonzero(left > np.maximum(right, 255))):
            positions = positions[active_idx]
            rank_limit = left[active_idx]
            right = right[active_idx]
            left = _unpack_right(self._vocabulary.parents[rank_limit])
            candidates = self._merge_all(_pack_pair(left, right))
            valid_idx = np.flatnonzero(candidates < rank_limit)
            merged[positions[valid_idx]] = candidates[valid_idx]
        return merged

    def _merge_all(self, pairs: np.ndarray, n_probes: int = 0) -> np.ndarray:
        """Look up the merged token for each parent pair, or the sentinel if there is none."""
        parents = self._vocabulary.parents
        merges = self._vocabulary.merges
        token_ids = merges[_hash_slot(pairs, len(merges)) - n_probes]
        collisions = np.flatnonzero(
            (token_ids != self._no_token) & (parents[token_ids] != pairs)
        )
        if len(collisions):
            token_ids[collisions] = self._merge_all(pairs[collisions], n_probes + 1)
        return token_ids
