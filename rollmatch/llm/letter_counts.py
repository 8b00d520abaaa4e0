"""In-memory search for words at edit distance one, using letter-count vectors.

An edit removes at most one letter from a word and adds at most one, so the two letter-count vectors
have an L1 distance of at most two. Anagrams share a vector, which is queried only once. The
difference between two nearby vectors identifies the removed and added letters, leaving only the
letter order to verify. Each position of the removed letter gives one candidate word to look up, so
anagrams are never compared pairwise.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rollmatch.in_task import splitmix64, register_pickle_by_value
from rollmatch.llm.kd_tree import KdTree
from rollmatch.llm.text_arrays import Lists

register_pickle_by_value(__name__)

VECTORS_PER_LEAF = 8
# Number of query words per batched tree traversal.
SEARCH_BATCH_WORDS = 2048


def spell(words: pa.Array) -> np.ndarray:
    """Convert equal-length words to a matrix of code points."""
    return Lists.from_binary(words).code_points().reshape(len(words), -1)


def letter_counts(words: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Count each letter of the sorted ``alphabet`` in each word, ignoring all other letters."""
    counts = np.zeros(
        (len(words), len(alphabet)), np.min_scalar_type(-1 - words.shape[1])
    )
    letter_idx = np.searchsorted(alphabet, words).clip(max=len(alphabet) - 1)
    flat_idx = letter_idx + len(alphabet) * np.arange(len(words))[:, None]
    np.add.at(
        counts.ravel(), flat_idx[alphabet[letter_idx] == words], counts.dtype.type(1)
    )
    return counts


def _anagram_order(words: np.ndarray) -> np.ndarray:
    return np.argsort(splitmix64(words.astype(np.uint64)).sum(1))


def _group_equal_vectors(counts: np.ndarray) -> tuple[np.ndarray, Lists]:
    """Group consecutive equal vectors, returning each group's vector and row indices."""
    starts = np.flatnonzero(np.r_[True, (counts[1:] != counts[:-1]).any(1)])
    return counts[starts], Lists(
        np.arange(len(counts)), np.diff(starts, append=len(counts))
    )


def _positional_hashes(letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each (letter, position) pair. A word's hash is the sum of these hashes."""
    return splitmix64((positions << 21 | letters).view(np.uint64))


class WordIndex:
    """A k-d tree index of distinct, equal-length words by their counts of ``alphabet`` letters."""

    def __init__(self, words: np.ndarray, alphabet: np.ndarray) -> None:
        self._words, self._alphabet = words, alphabet
        self._vectors, _ = _group_equal_vectors(
            letter_counts(words[_anagram_order(words)], alphabet)
        )
        self._tree = KdTree.build(self._vectors, VECTORS_PER_LEAF)
        hashes = _positional_hashes(words, np.arange(words.shape[1])).sum(1)
        self._by_hash = np.argsort(hashes)
        self._hashes = hashes[self._by_hash]

    def neighbours(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of ``queries`` and indexed words at edit distance one, once per pair.

        Queries must use the same alphabet and be as long as the indexed words or one letter longer.
        """
        order = _anagram_order(queries)
        n_added = self._words.shape[1] + 1 - queries.shape[1]
        verify = self._replaced if n_added else self._shortened
        for batch_rows in np.split(
            order, range(SEARCH_BATCH_WORDS, len(order), SEARCH_BATCH_WORDS)
        ):
            words = queries[batch_rows]
            vectors, anagrams = _group_equal_vectors(
                letter_counts(words, self._alphabet)
            )
            query_idx, removed, added = self._near_vectors(vectors, n_added)
            candidates = anagrams.take(query_idx)
            edit_idx = candidates.owners
            candidate_idx, positions = np.nonzero(
                words[candidates.values] == removed[edit_idx, None]
            )
            rows, matches = verify(
                words,
                candidates.values[candidate_idx],
                positions,
                added[edit_idx[candidate_idx]],
            )
            yield batch_rows[rows], matches

    def _near_vectors(
        self, vectors: np.ndarray, n_added: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, removed letter and any added letter for each vector match."""
        query_idx, leaves = self._tree.leaves_near(vectors, 1, n_added)
        members = self._tree.members.take(leaves)
        query_idx = np.repeat(query_idx, members.sizes)
        diffs = vectors.take(query_idx, 0) - self._vectors.take(members.values, 0)
        hits = np.flatnonzero(np.abs(diffs).sum(1, np.int32) == 1 + n_added)
        return (
            query_idx[hits],
            *self._alphabet[[diffs[hits].argmax(1), diffs[hits].argmin(1)]],
        )

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in the index and the rows of their words."""
        positions = np.searchsorted(self._hashes, hashes).clip(
            max=len(self._hashes) - 1
        )
        hits = np.flatnonzero(self._hashes[positions] == hashes)
        return hits, self._by_hash[positions[hits]]

    def _replaced(
        self, words: np.ndarray, rows, positions, letters
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query rows and indexed-word rows that match after one substitution."""
        letter_hashes = _positional_hashes(words, np.arange(words.shape[1]))
        edited_hashes = (
            letter_hashes.sum(1)[rows]
            - letter_hashes[rows, positions]
            + _positional_hashes(letters, positions)
        )
        hits, matches = self._look_up(edited_hashes)
        is_match = (words[rows[hits]] != self._words[matches]).sum(1) == 1
        return rows[hits[is_match]], matches[is_match]

    def _shortened(
        self, words: np.ndarray, rows, positions, _
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query rows and indexed-word rows that match after one deletion."""
        # Deleting either letter of a repeated pair gives the same word, so try only the first.
        is_first = (positions == 0) | (
            words[rows, positions] != words[rows, positions - 1]
        )
        rows = rows[is_first]
        positions = positions[is_first]
        offsets = np.arange(words.shape[1] - 1)
        prefix_hashes = _positional_hashes(words[:, :-1], offsets)
        suffix_hashes = _positional_hashes(words[:, 1:], offsets)
        edited_hashes = np.c_[
            suffix_hashes.sum(1), prefix_hashes - suffix_hashes
        ].cumsum(1)
        hits, matches = self._look_up(edited_hashes[rows, positions])
        edited_words = words[
            rows[hits, None], offsets + (offsets >= positions[hits, None])
        ]
        is_match = (edited_words == self._words[matches]).all(1)
        return rows[hits[is_match]], matches[is_match]
