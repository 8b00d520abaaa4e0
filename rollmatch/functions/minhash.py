"""MinHash signatures over character trigrams (Broder, "On the resemblance of documents", 1997)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count, bitwise_not

from rollmatch.in_task import splitmix64, register_pickle_by_value

register_pickle_by_value(__name__)

SEED = 1
SKETCH_WORDS = 3
# Generate at least this many hash functions so that most banding configurations use the same ones.
NUM_HASHES = 192
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Banding:
    """LSH banding: two texts are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, similarity: float, recall: float = 0.95) -> "Banding":
        """Choose the most rows per band that reach ``recall`` at ``similarity`` in ~200 hashes."""
        for rows in range(16, 0, -1):
            bands = int(
                np.ceil(np.log(1 - recall) / np.log1p(-min(similarity**rows, recall)))
            )
            if bands * rows <= 200:
                break
        return cls(bands, rows)


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated trigram hashes of all texts and the start offset of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    trigram_hashes = splitmix64(
        code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    )
    end_offsets = np.cumsum([len(text) for text in texts])
    trigram_hashes = np.delete(
        trigram_hashes, np.r_[end_offsets[:-1] - 2, end_offsets[:-1] - 1]
    )
    return trigram_hashes, np.r_[0, end_offsets[:-1]] - 2 * np.arange(len(texts))


def _compute_minhashes(
    trigram_hashes: np.ndarray, start_offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute ``num_hashes`` MinHash values over each text's trigrams."""
    trigram_hashes = trigram_hashes.astype(np.uint32)
    shape = 2, max(num_hashes, NUM_HASHES)
    coefficients = (
        np.random.default_rng(SEED)
        .integers(1 << 32, size=shape, dtype="u4")
        .T[:num_hashes]
    )
    minhashes = [
        np.minimum.reduceat(trigram_hashes * (a | 1) + b, start_offsets)
        for a, b in coefficients
    ]
    return splitmix64(np.stack(minhashes, axis=1).astype(np.uint64))


def _build_bit_sketches(
    trigram_hashes: np.ndarray, start_offsets: np.ndarray
) -> np.ndarray:
    """Build a bitmap of ``SKETCH_WORDS`` 64-bit words per text, setting one bit per trigram."""
    word_indices = (trigram_hashes >> 38) % SKETCH_WORDS
    bit_masks = np.uint64(1) << (trigram_hashes >> 32 & 63)
    sketch_words = [
        np.bitwise_or.reduceat(bit_masks * (word_indices == i), start_offsets)
        for i in range(SKETCH_WORDS)
    ]
    return np.stack(sketch_words, axis=1)


def signature(text: Column, banding: Banding) -> Column:
    """Return a struct of ``bands`` (one hash per band) and ``sketch`` (a trigram bitmap).

    Texts must have at least three characters. Hashes are only comparable within the same band.
    """
    bands, rows = banding.bands, banding.rows

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    @arrow_udf("bands array<int>, sketch array<bigint>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        trigram_hashes, start_offsets = _hash_trigrams(texts.to_pylist())
        minhashes = _compute_minhashes(trigram_hashes, start_offsets, bands * rows)
        band_hashes = (
            minhashes.reshape(-1, bands, rows)
            .sum(axis=2, dtype=np.uint64)
            .astype(np.int32)
        )
        sketches = _build_bit_sketches(trigram_hashes, start_offsets).view(np.int64)
        return pa.StructArray.from_arrays(
            [to_list_array(band_hashes), to_list_array(sketches)], ["bands", "sketch"]
        )

    return compute_signatures(text)


def may_reach_similarity(
    left: list[Column], right: list[Column], similarity: float
) -> Column:
    """Return whether two texts could reach the given Jaccard similarity.

    Each side is a trigram count followed by its sketch words. A bit set in only one sketch implies
    an unshared trigram, so there are no false negatives.
    """

    def max_overlap(side: list[Column], other: list[Column]) -> Column:
        unshared_counts = (
            bit_count(a.bitwiseAND(bitwise_not(b))) for a, b in zip(side[1:], other[1:])
        )
        return side[0] - sum(unshared_counts)

    min_overlap = (left[0] + right[0]) * (
        similarity / (1 + similarity) - ROUNDING_MARGIN
    )
    return (max_overlap(left, right) >= min_overlap) & (
        max_overlap(right, left) >= min_overlap
    )
