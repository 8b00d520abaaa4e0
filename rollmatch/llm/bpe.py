"""Encode, re-encode and decode a text column with a byte-level BPE rank file.

Token ids match tiktoken without special tokens and are computed with the prefix tables in
``bpe_vocabulary``. The vocabulary is broadcast once and rows are processed without a shuffle. Each
worker holds the vocabulary (a few megabytes) and one slice of texts, and encodes each distinct
piece in that slice once.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from rollmatch.in_task import register_pickle_by_value
from rollmatch.llm.bpe_pieces import SPLIT_PATTERN, Splitter
from rollmatch.llm.bpe_vocabulary import PrefixEncoder, Vocabulary, read_ranks
from rollmatch.llm.columns import temp_column_names, clean_text_column
from rollmatch.llm.text_arrays import Lists, iter_slices
from rollmatch.llm.workers import tidy

register_pickle_by_value(__name__)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPES = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
    "round_trips": "boolean",
}


class _Codec:
    """Encodes and decodes slices of Arrow batches within a task."""

    def __init__(self, vocabulary: tuple, splitter: tuple) -> None:
        vocabulary = Vocabulary(*vocabulary)
        self.encoder = PrefixEncoder(vocabulary)
        self.split = Splitter(*splitter).split
        self._unknown = len(vocabulary.lengths) - 1
        token_bytes = Lists(vocabulary.spelt, vocabulary.lengths).to_binary()
        self._spellings = pc.if_else(vocabulary.lengths > 0, token_bytes, None)

    def _ids(self, texts: pa.Array) -> Lists:
        pieces = self.split(texts)
        distinct = pieces.values.dictionary_encode()
        encoded = self.encoder.encode(Lists.from_binary(distinct.dictionary))
        ids_by_piece = encoded.to_arrow().take(distinct.indices)
        text_offsets = ids_by_piece.offsets.to_numpy()[pieces.offsets.to_numpy()]
        return Lists(ids_by_piece.values.to_numpy(), np.diff(text_offsets))

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._ids(texts).to_arrow()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(self._unknown).to_numpy()
        tokens = self._spellings.take(
            np.where(ids < 0, self._unknown, ids.clip(max=self._unknown))
        )
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(Lists(tokens, sizes).to_arrow(), pa.scalar(b""))
        return pc.if_else(token_ids.is_valid(), joined, None)

    def round_trip(self, texts: pa.Array, results: Sequence[str]) -> pa.Array:
        ids = self._ids(texts)
        outputs = {"token_ids": ids.to_arrow(), "packed_ids": ids.to_binary()}
        outputs["decoded"] = self.decode(outputs["token_ids"])
        outputs["round_trips"] = pc.equal(outputs["decoded"], texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([outputs[name] for name in results], results)


def _with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    (temp_col,) = temp_column_names(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def update_last_token_table(
    encoder: PrefixEncoder,
    old_pieces: Sequence[bytes],
    table: Sequence[int],
    new_pieces: Sequence[bytes],
) -> list[int]:
    """Return the last-token table for ``new_pieces``, given the ``table`` for ``old_pieces``.

    Entries for unchanged pieces before and after the edit are reused. Encoding resumes at the
    first differing byte of the first changed piece.
    """
    n_prefix_pieces = len(commonprefix([old_pieces, new_pieces]))
    old_rest = old_pieces[n_prefix_pieces:]
    new_rest = new_pieces[n_prefix_pieces:]
    suffix_pieces = commonprefix([old_rest[::-1], new_rest[::-1]])
    new_table = list(table[: sum(map(len, old_pieces[:n_prefix_pieces]))])
    n_cached = (
        len(commonprefix([old_rest[0], new_rest[0]])) if old_rest and new_rest else 0
    )
    cached = table[len(new_table) : len(new_table) + n_cached]
    for piece in new_rest[: len(new_rest) - len(suffix_pieces)]:
        new_table += encoder.last_tokens(piece, cached)
        cached = ()
    return [*new_table, *table[len(table) - sum(map(len, suffix_pieces)) :]]


class Tokenizer:
    """BPE tokenizer for the local rank file at ``path``.

    Defaults to the multilingual rank file in TOKENIZER_DIR. Null text is treated as empty and has
    no tokens. Runtime is linear in text length, even for a single very long word. Duplicate rows
    get identical results, other columns pass through, and empty input gives empty output. The
    default ``pattern`` classifies letters and numbers according to Unicode 16.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> None:
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
        ) as rank_file:
            vocabulary = Vocabulary.from_ranks(read_ranks(rank_file))
        tables = tuple(vocabulary), tuple(Splitter.of(pattern))
        self._tables = spark.sparkContext.broadcast(tables)

    def _apply(
        self,
        func: Callable[[_Codec, pa.Array], pa.Array],
        column: Column,
        return_type: str,
    ) -> Column:
        tables = self._tables

        @tidy
        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(*tables.value)
            return (
                func(codec, batch[span])
                for batch in batches
                for span in iter_slices(batch)
            )

        # Mark as nondeterministic so the optimizer does not repeat the UDF call for each reference.
        return arrow_udf(apply_codec, return_type).asNondeterministic()(column)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` into a ``token_ids`` column."""
        return docs.withColumn(
            "token_ids", self._apply(_Codec.encode, clean_text_column(), "array<int>")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column; null if the ids are null or any is unknown.

        The result is binary because a token sequence may end in the middle of a character.
        """
        return df.withColumn(
            "decoded", self._apply(_Codec.decode, col("token_ids"), "binary")
        )

    def round_trip(
        self, docs: DataFrame, results: Sequence[str] = ("token_ids", "round_trips")
    ) -> DataFrame:
        """Encode and decode in one Python worker, adding only the columns listed in ``results``.

        The options are ``token_ids``, ``decoded``, ``round_trips`` (whether the decoded bytes match
        the text) and ``packed_ids`` (little-endian 32-bit integers, as stored in token files).
        """
        schema = ", ".join(f"{name} {_ROUND_TRIP_TYPES[name]}" for name in results)
        func = partial(_Codec.round_trip, results=list(results))
        return _with_struct_fields(docs, self._apply(func, clean_text_column(), schema))

    def with_prefix_tables(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and the ``last_tokens`` table (one id per byte) used by ``reencode``."""
        (old_text_col,) = temp_column_names(docs, "old")
        initial_df = docs.withColumns(
            {old_text_col: lit(""), "last_tokens": lit(None).cast("array<int>")}
        )
        return self.reencode(initial_df, old_text_col).drop(old_text_col)

    def reencode(self, docs: DataFrame, old_text_col: str = "old_text") -> DataFrame:
        """Incrementally update ``last_tokens`` and ``token_ids`` to match ``text``.

        The input ``last_tokens`` must correspond to ``old_text_col``. Only the bytes from the first
        difference to the end of the last changed piece are encoded, but the ids are identical to
        those from encoding ``text`` from scratch.
        """
        tables = self._tables

        @tidy
        def reencode_batches(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            codec = _Codec(*tables.value)
            encoder = codec.encoder

            def update_table(
                new: list[bytes], old: list[bytes], table: list[int] | None
            ) -> list[int]:
                if table is None or len(table) != sum(map(len, old)):
                    old, table = [], []
                return update_last_token_table(encoder, old, table, new)

            for texts, old_texts, old_tables in batches:
                for span in iter_slices(texts):
                    columns = (
                        codec.split(texts[span]),
                        codec.split(old_texts[span]),
                        old_tables[span],
                    )
                    new_tables = list(
                        map(update_table, *(column.to_pylist() for column in columns))
                    )
                    arrays = [
                        pa.array(new_tables, _TOKEN_IDS_TYPE),
                        pa.array(map(encoder.tokens, new_tables), _TOKEN_IDS_TYPE),
                    ]
                    yield pa.StructArray.from_arrays(
                        arrays, ["last_tokens", "token_ids"]
                    )

        schema = "last_tokens array<int>, token_ids array<int>"
        reencode_udf = arrow_udf(reencode_batches, schema).asNondeterministic()
        return _with_struct_fields(
            docs,
            reencode_udf(
                clean_text_column(), clean_text_column(old_text_col), "last_tokens"
            ),
        )
