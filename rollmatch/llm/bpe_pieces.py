"""Pre-tokenization: split texts into the pieces that BPE encodes independently."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from rollmatch.in_task import register_pickle_by_value
from rollmatch.llm.text_arrays import SPACE, Lists

register_pickle_by_value(__name__)

# Pre-tokenization pattern for the 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)

# Letters and numbers added after Unicode 16, the version tiktoken uses for pattern matching.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to its character class in ``SPLIT_PATTERN``."""
    all_chars = "".join(map(chr, range(0x110000)))
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _WHITE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    for first, _, last in (
        hex_range.partition("-") for hex_range in _AFTER_UNICODE_16.split()
    ):
        classes[int(first, 16) : int(last or first, 16) + 1] = _OTHER
    return classes


class Splitter(NamedTuple):
    """Splits texts into the matches of ``pattern``.

    ``SPLIT_PATTERN`` uses a vectorized path that compares the ``classes`` of adjacent characters
    and avoids creating a Python object per match. Any other pattern runs through the ``regex``
    package and uses that package's Unicode version.
    """

    pattern: str
    classes: np.ndarray | None

    @classmethod
    def of(cls, pattern: str) -> "Splitter":
        return cls(pattern, _character_classes() if pattern == SPLIT_PATTERN else None)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into a list of UTF-8 encoded pieces."""
        if self.classes is None:
            matches_by_text = map(
                regex.compile(self.pattern).finditer, texts.to_pylist()
            )
            return pa.array(
                [[match[0] for match in matches] for matches in matches_by_text],
                pa.list_(pa.binary()),
            )
        text_bytes = Lists.from_binary(texts)
        char_offsets = np.flatnonzero(text_bytes.values & 0xC0 != 0x80)
        text_starts = np.searchsorted(char_offsets, text_bytes.starts)
        piece_starts = char_offsets[
            np.flatnonzero(self._starts_piece(text_bytes.code_points(), text_starts))
        ]
        pieces = Lists(
            text_bytes.values, np.diff(piece_starts, append=len(text_bytes.values))
        )
        n_pieces = np.diff(
            np.searchsorted(piece_starts, text_bytes.starts), append=len(piece_starts)
        )
        return Lists(pieces.to_binary(), n_pieces).to_arrow()

    def _starts_piece(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of piece starts for concatenated texts that begin at ``text_starts``."""
        classes = self.classes[code_points]
        is_space = code_points == SPACE
        is_text_start, is_piece_start = np.zeros((2, len(code_points) + 1), bool)
        is_text_start[text_starts] = is_text_start[-1] = True
        # A run of one character class forms a piece, including one optional leading space.
        is_piece_start[1:-1] = (classes[1:] != classes[:-1]) & ~is_space[:-1]
        # Split before the last character of a whitespace run, unless the run ends the text.
        is_piece_start[:-2] |= (
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_start[1:-1]
        )
        is_piece_start |= is_text_start
        apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_piece_start[:-1]
