"""NumPy utilities for processing a partition's texts in bounded slices within a task."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollmatch.in_task import splitmix64, register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 1 << 20
SPACE = 0x20
# Padding between concatenated texts, so that an eight-byte read never overlaps the next text.
GAP_BYTES = 8

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Lists(NamedTuple):
    """A ragged array with one numeric list per text, stored as flat ``values`` and ``sizes``."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: type = np.uint8) -> "Lists":
        """View each string or binary value as a list of ``dtype``. Values must not be null."""
        array = array.cast(pa.large_binary())
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[array.offset :][
            : len(array) + 1
        ]
        values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, np.diff(offsets) // values.itemsize)

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def remaining(self) -> np.ndarray:
        """The number of values that follow each value in its list."""
        return np.repeat(np.cumsum(self.sizes) - 1, self.sizes) - np.arange(
            len(self.values)
        )

    def split(self) -> list[np.ndarray]:
        ends = np.cumsum(self.sizes).tolist()
        return [self.values[start:end] for start, end in zip([0, *ends], ends)]

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each list to a scalar with ``ufunc``. Empty lists reduce to 0."""
        result = np.zeros(len(self.sizes), dtype or self.values.dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(
            self.values, self.starts[non_empty], dtype=result.dtype
        )
        return result

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values of each list by a boolean ``mask``."""
        return Lists(
            self.values[mask], Lists(mask, self.sizes).reduce(np.add, np.int64)
        )

    def take(self, indices: np.ndarray) -> "Lists":
        """Select the lists at ``indices``, which may contain duplicates."""
        sizes = self.sizes[indices]
        shifts = np.repeat(self.starts[indices] - (np.cumsum(sizes) - sizes), sizes)
        return Lists(self.values[shifts + np.arange(len(shifts))], sizes)

    def to_arrow(self) -> pa.ListArray:
        offsets = pa.array(np.r_[0, np.cumsum(self.sizes)], pa.int32())
        return pa.ListArray.from_arrays(offsets, self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialise each list as the raw bytes of its values."""
        offsets = (np.r_[0, np.cumsum(self.sizes)] * self.values.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.sizes), buffers)

    def code_points(self) -> np.ndarray:
        """Decode lists of UTF-8 bytes into a flat array of code points."""
        return np.frombuffer(str(self.values, "utf-8").encode("utf-32-le"), np.uint32)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.r_[len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1]]
    )


def iter_slices(batch: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``limit`` bytes (for texts) or elements (for lists)."""
    lengths = (
        pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    )(batch)
    ends = np.cumsum(lengths.fill_null(0).to_numpy() + GAP_BYTES, dtype=np.int64)
    starts = run_starts(ends // limit).tolist()
    return map(slice, starts, [*starts[1:], len(batch)])


def _concatenated_offsets(texts: Sequence) -> np.ndarray:
    return np.cumsum([GAP_BYTES, *(len(text) + GAP_BYTES for text in texts)])


def _hash_words(
    code_units: np.ndarray, in_word: np.ndarray, text_starts: np.ndarray
) -> Lists:
    """Compute a 64-bit hash of each run of ``in_word`` code units, in eight-byte blocks."""
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    word_counts = np.diff(np.searchsorted(boundaries, text_starts)) // 2
    starts = boundaries[::2] * code_units.itemsize
    lengths = (boundaries[1::2] - boundaries[::2]) * code_units.itemsize
    uint64_view = np.ndarray(code_units.nbytes - 7, "<u8", code_units, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return splitmix64(blocks + remaining_bytes.view(np.uint64) * 0x9E3779B97F4A7C15)

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    extra_blocks = Lists(np.repeat(long_words, n_extra_blocks), n_extra_blocks)
    block_offsets = 8 * (extra_blocks.remaining + 1)
    word_indices = extra_blocks.values
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
    )
    return Lists(hashes, word_counts)


def hash_whitespace_tokens(texts: pa.Array) -> Lists:
    """Split each text on ASCII whitespace and hash the tokens, lowercasing only A to Z."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    padding = b" " * GAP_BYTES
    code_units = np.frombuffer(padding.join([b"", *encoded, b""]).lower(), np.uint8)
    in_word = (code_units != SPACE) & ((code_units < 0x09) | (code_units > 0x0D))
    return _hash_words(code_units, in_word, _concatenated_offsets(encoded))


def lines(texts: pa.Array) -> Lists:
    """Hash the non-empty lines of each text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    padding = b"\n" * GAP_BYTES
    code_units = np.frombuffer(padding.join([b"", *encoded, b""]), np.uint8)
    return _hash_words(
        code_units, code_units != padding[0], _concatenated_offsets(encoded)
    )


class Alphabet:
    """Encodes texts as 16-bit symbols.

    Characters in the given Unicode categories are lowercased, and all others become spaces.
    Characters outside the Basic Multilingual Plane share the 2,048 surrogate code points.
    """

    def __init__(self, categories: str = "LM") -> None:
        self._categories = categories
        self._known = np.zeros(0x110000, np.uint16)

    def _symbol(self, code_point: int) -> int:
        character = chr(code_point)
        if unicodedata.category(character)[0] not in self._categories:
            return SPACE
        lower = ord(character.lower()[0])
        return lower if lower <= 0xFFFF else 0xD800 + lower % 0x800

    def spell(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as one symbol array, padding each, and return it with their offsets."""
        joined = (" " * GAP_BYTES).join(["", *texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        symbols = self._known.take(code_points)
        if not symbols.all():
            uncached = np.flatnonzero(np.bincount(code_points[symbols == 0]))
            self._known[uncached] = [
                self._symbol(code_point) for code_point in uncached.tolist()
            ]
            symbols = self._known.take(code_points)
        return symbols, _concatenated_offsets(texts)

    def words(self, texts: Sequence[str]) -> Lists:
        """Hash the words of each text, where a word is a run of non-space symbols."""
        symbols, starts = self.spell(texts)
        return _hash_words(symbols, symbols != SPACE, starts)
