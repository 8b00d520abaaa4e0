"""Numbers that describe the form of a text in any language: its size, characters and repetition."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollmatch.in_task import splitmix64, register_pickle_by_value
from rollmatch.llm.columns import clean_text_column
from rollmatch.llm.text_arrays import Alphabet, Lists, lines, run_starts, iter_slices
from rollmatch.llm.workers import tidy

register_pickle_by_value(__name__)

CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "comma",
    "punctuation",
    "symbol",
)
STATISTICS = (
    "log_characters",
    "log_word_length",
    "log_line_length",
    *(f"{kind}_characters" for kind in CHARACTER_KINDS),
    "doubled_characters",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "commonest_triple",
    "repeated_lines",
    "commonest_line",
)

# The marks that end a sentence or a clause, and the kinds of the other Unicode categories.
_STOPS = ".!?…。！？"
_COMMAS = ",;:、，；："
_KIND_BY_UNICODE_CATEGORY = {
    "Lu": "upper",
    "L": "lower",
    "M": "lower",
    "N": "digit",
    "P": "punctuation",
}
# A slice has fewer texts than fit into this many bits.
_TEXT_INDEX_BITS = 20


def character_kind(character: str) -> str:
    """One of ``CHARACTER_KINDS``. Letters without case count as lower case."""
    if character.isspace():
        return "space"
    if character in _STOPS + _COMMAS:
        return "stop" if character in _STOPS else "comma"
    category = unicodedata.category(character)
    return _KIND_BY_UNICODE_CATEGORY.get(category) or _KIND_BY_UNICODE_CATEGORY.get(
        category[0], "symbol"
    )


def _hash_word_trigrams(words: Lists) -> Lists:
    firsts = np.flatnonzero(words.remaining >= 2)
    mixed = (
        5 * words.values[firsts]
        + 3 * words.values[firsts + 1]
        + words.values[firsts + 2]
    )
    return Lists(splitmix64(mixed), np.maximum(words.sizes - 2, 0))


def _repetition_ratios(hashes: Lists) -> np.ndarray:
    """The shares of each list that repeat an earlier entry, and that repeat the commonest one."""
    shift = 64 - _TEXT_INDEX_BITS
    keys = np.sort(
        hashes.owners.view(np.uint64) << shift | hashes.values >> _TEXT_INDEX_BITS
    )
    firsts = run_starts(keys)
    n_distinct = np.bincount(
        (keys[firsts] >> shift).view(np.int64), minlength=len(hashes.sizes)
    )
    repeats = Lists(np.diff(firsts, append=len(keys)) - 1, n_distinct)
    return np.stack(
        [repeats.reduce(np.add), repeats.reduce(np.maximum)]
    ) / hashes.sizes.clip(1)


class _StatisticsExtractor:
    """Takes the ``STATISTICS`` of one slice of texts after another."""

    def __init__(self) -> None:
        self._alphabet = Alphabet("LMN")
        self._kinds = np.full(0x110000, -1, np.int8)

    def _count_kinds(self, characters: Lists) -> np.ndarray:
        for code in np.unique(
            characters.values[self._kinds[characters.values] < 0]
        ).tolist():
            self._kinds[code] = CHARACTER_KINDS.index(character_kind(chr(code)))
        n_kinds = len(CHARACTER_KINDS)
        cells = characters.owners * n_kinds + self._kinds[characters.values]
        return (
            np.bincount(cells, minlength=len(characters.sizes) * n_kinds)
            .reshape(-1, n_kinds)
            .T
        )

    def describe(self, texts: pa.Array) -> np.ndarray:
        strings = texts.to_pylist()
        codes = Lists.from_binary(texts).code_points()
        sizes = np.array([*map(len, strings)])
        characters = Lists(codes, sizes)
        words = self._alphabet.words(strings)
        own_lines = lines(texts)
        is_doubled = np.r_[False, codes[1:] == codes[:-1], False]
        is_doubled[characters.starts] = False
        counts = [
            *self._count_kinds(characters),
            Lists(is_doubled, sizes).reduce(np.add, np.int64),
        ]
        lengths = [sizes, sizes / words.sizes.clip(1), sizes / own_lines.sizes.clip(1)]
        shares = [
            counts / sizes.clip(1),
            *map(_repetition_ratios, (words, _hash_word_trigrams(words), own_lines)),
        ]
        return np.vstack([np.log1p(lengths), np.sqrt(np.vstack(shares))]).T


@tidy
def _compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    describer = _StatisticsExtractor()
    for texts in (batch[cut] for batch in batches for cut in iter_slices(batch)):
        values = describer.describe(texts).astype(np.float32).ravel()
        yield Lists(values, np.full(len(texts), len(STATISTICS))).to_arrow()


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``statistics`` of each whole ``text``, in the order of ``STATISTICS``.

    Lengths are in characters and come as ``log(1 + length)``. The rest are shares and come as their
    square roots, which evens out their noise. A null or empty text has all zeros.
    """
    called_once = arrow_udf(_compute_statistics, "array<float>").asNondeterministic()
    return docs.withColumn("statistics", called_once(clean_text_column()))
