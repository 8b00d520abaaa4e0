"""Parity sketches of shingle sets, and the executor-side operations on them.

A sketch is a row of 64-bit segments in which every shingle flips one bit. Shingles that two sets
share cancel out, so the Hamming distance of two sketches is at most the size of the sets'
symmetric difference (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities
using Odd Sketches", 2014). For similar sets that size is less than the segment count, so by the
pigeonhole principle some of their segments are identical.

A *signature* is a hash of a segment's content. It covers the segment's bits and the XOR of its
shingles' full hashes, because in a large corpus 64 sparse bits alone would often collide.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollmatch.in_task import splitmix64, register_pickle_by_value
from rollmatch.llm.text_arrays import Lists, run_starts, hash_whitespace_tokens

register_pickle_by_value(__name__)

# A set belongs to the lowest size band b >= MIN_BAND for which it has at most 2**b shingles.
MIN_BAND = 7
MIN_SEGMENTS = 32
# Segments per shingle of allowed difference. The extra segments let a set skip frequent signatures.
SEGMENT_OVERHEAD_FACTOR = 1.35


class Signatures(NamedTuple):
    """Signatures for selected sets in a batch, each set sketched for one size band.

    For prefix filtering, a set may drop its last ``spare`` signatures under any global ordering.
    """

    rows: np.ndarray
    bands: np.ndarray
    spare: np.ndarray
    lists: Lists


@dataclass(frozen=True)
class ParitySketcher:
    """Sketches sets of ``width``-word shingles for a Jaccard similarity of ``percent`` or more."""

    width: int
    percent: int

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity is from 1 to 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> Lists:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = hash_whitespace_tokens(texts)
        remaining = words.remaining
        hashes = words.values.copy()
        for offset in range(1, self.width):
            hashes *= 0x9E3779B97F4A7C15
            hashes[:-offset] += words.values[offset:] * (remaining[:-offset] >= offset)
        is_shingle = remaining >= self.width - 1
        is_shingle[words.starts[words.sizes > 0]] = True
        shingles = Lists(splitmix64(hashes), words.sizes).where(is_shingle)
        for doc_shingles in shingles.split():
            doc_shingles.sort()
        is_first = np.zeros(len(shingles.values), bool)
        is_first[run_starts(shingles.values)] = is_first[
            shingles.starts[shingles.sizes > 0]
        ] = True
        return shingles.where(is_first)

    @staticmethod
    def band(sizes: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2(np.maximum(sizes, 1 << MIN_BAND))).astype(np.int64)

    def allowed_difference(self, combined_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which two sets still meet the threshold."""
        return combined_size * (100 - self.percent) // (100 + self.percent)

    def _segment_count(self, bands: np.ndarray) -> np.ndarray:
        required = self.allowed_difference(2 << bands) + 1
        return np.maximum(
            np.ceil(required * SEGMENT_OVERHEAD_FACTOR), MIN_SEGMENTS
        ).astype(np.int64)

    def _segments(
        self, sets: Lists, bands: np.ndarray
    ) -> tuple[Lists, np.ndarray, np.ndarray]:
        """Return the indices, parity bits and XORed hashes of the non-empty segments."""
        widths = self._segment_count(bands)
        ends = np.cumsum(widths)
        high_bits = (sets.values >> 32).view(np.int64)
        indices = (high_bits * np.repeat(widths, sets.sizes)) >> 32
        indices += np.repeat(ends - widths, sets.sizes)
        starts = run_starts(indices)
        bits = np.bitwise_xor.reduceat(np.uint64(1) << (sets.values & 63), starts)
        indices = indices[starts]
        counts = np.diff(np.searchsorted(indices, ends), prepend=0)
        return (
            Lists(indices, counts),
            bits,
            np.bitwise_xor.reduceat(sets.values, starts),
        )

    def sketches(self, sets: Lists) -> np.ndarray:
        """Return one row of segments per set, all sized for the largest set."""
        bands = np.full(len(sets.sizes), self.band(sets.sizes.max()))
        indices, bits, _ = self._segments(sets, bands)
        matrix = np.zeros((len(bands), self._segment_count(bands[0])), np.uint64)
        matrix.flat[indices.values] = bits
        return matrix

    def signatures(self, sets: Lists) -> Iterator[Signatures]:
        """Yield each non-empty set's signatures for its band, then for higher bands it can match.

        If all of a set's non-empty segments could differ from those of a match, the two may agree
        only on empty segments. The same then holds for the match, so both get the band's
        empty-segment signature.
        """
        bands = self.band(sets.sizes)
        max_match_size = sets.sizes * 100 // self.percent
        while (
            is_active := (sets.sizes > 0) & (bands <= self.band(max_match_size))
        ).any():
            rows = np.flatnonzero(is_active)
            active_sets = Lists(
                sets.values[np.repeat(is_active, sets.sizes)], sets.sizes[rows]
            )
            indices, bits, xor_hashes = self._segments(active_sets, bands[rows])
            empty_sigs = splitmix64(bands[rows].view(np.uint64))
            segment_sigs = splitmix64(
                splitmix64(bits ^ np.repeat(empty_sigs, indices.sizes)) ^ xor_hashes
            )
            match_size = np.minimum(max_match_size[rows], 1 << bands[rows])
            n_spare = (
                indices.sizes
                - self.allowed_difference(active_sets.sizes + match_size)
                - 1
            )
            is_sparse = n_spare < 0
            values = np.insert(
                segment_sigs, indices.starts[is_sparse], empty_sigs[is_sparse]
            )
            yield Signatures(
                rows,
                bands[rows],
                n_spare.clip(0),
                Lists(values, indices.sizes + is_sparse),
            )
            bands = bands + 1

    def merges(
        self, sets: Lists, labels: np.ndarray, n_probes: int
    ) -> Iterator[tuple[int, int]]:
        """Yield component label pairs to merge, for matches involving the first ``n_probes`` sets.

        Sets with the same label are already connected and are not compared. The rest are filtered
        by the Hamming distance of their sketches before their shingles are compared exactly.
        """
        sketches = self.sketches(sets)
        shingles = sets.split()
        labels = labels.copy()
        for probe in range(min(n_probes, len(labels) - 1)):
            candidates = (
                probe + 1 + np.flatnonzero(labels[probe + 1 :] != labels[probe])
            )
            max_diffs = self.allowed_difference(
                sets.sizes[probe] + sets.sizes[candidates]
            )
            is_close = (
                np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(1)
                <= max_diffs
            )
            for candidate, max_diff in zip(
                candidates[is_close].tolist(), max_diffs[is_close].tolist()
            ):
                probe_label = int(labels[probe])
                candidate_label = int(labels[candidate])
                if probe_label == candidate_label:
                    continue
                if (
                    len(
                        np.setxor1d(
                            shingles[probe], shingles[candidate], assume_unique=True
                        )
                    )
                    <= max_diff
                ):
                    labels[labels == candidate_label] = probe_label
                    yield probe_label, candidate_label
