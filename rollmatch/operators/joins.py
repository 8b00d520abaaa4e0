"""Many-to-one join helpers, and the size check that guards every broadcast."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, count, explode, expr, xxhash64

from rollmatch.functions.literals import create_literal_df
from rollmatch.session import materialize, measure

BROADCAST_CELLS = 4_000_000
# Up to this many keys are broadcast directly; larger sets use a Bloom filter of ~16 bits per key.
LISTED_KEYS = 100_000
KEYS_PER_WORD = 4
PAGE_WORDS = 256

_BLOOM_MASK_SQL = " | ".join(
    f"(1L << ((_draw >> {shift}) & 63))" for shift in (0, 6, 12, 18)
)


def prefix_columns(df: DataFrame, name: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Prefix columns for one side of a pair, except for those in ``exclude``.

    ``rec_no`` becomes ``<name>_id`` and other columns become ``<name>_<column>``.
    """
    overrides = {"rec_no": f"{name}_id"} | {column: column for column in exclude}
    return df.toDF(
        *(overrides.get(column, f"{name}_{column}") for column in df.columns)
    )


def join_pair_records(
    pairs: DataFrame, records: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Join both records' columns to pairs of ids, dropping pairs with an unknown id."""
    for side in ("left", "right"):
        pairs = pairs.join(
            prefix_columns(records, side, extra_join_keys),
            [f"{side}_id", *extra_join_keys],
        )
    return pairs


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether a table of ``n_rows`` rows and fixed-width columns holds at most 32 MB.

    The hash table built for a join takes up to about four times that.
    """
    return n_rows * len(df.columns) <= BROADCAST_CELLS


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if a fixed-width table fits; a larger one is shuffled as usual."""
    return broadcast(df) if fits_broadcast(df, n_rows) else df


class KeyFilter:
    """Shuffle-free prefilter that drops nearly all rows whose bigint key is not in ``keys``.

    Large key sets are packed into a Bloom filter of at most 32 MB. There are no false negatives,
    but a few false positives pass and must be removed by a subsequent join.
    """

    def __init__(self, keys: DataFrame, n_keys: int) -> None:
        (self._key,) = keys.columns
        self._table, self._n_words = keys, 0
        if n_keys > LISTED_KEYS or not fits_broadcast(keys, n_keys):
            self._n_words = max(
                min(math.ceil(n_keys / KEYS_PER_WORD), BROADCAST_CELLS), 1
            )
            self._table = materialize(self._pages(keys))

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key; the key column must be named as in ``keys``."""
        return self._join(df, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``apply`` drops, none of which matches a key."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        table = broadcast(self._table)
        if not self._n_words:
            return df.join(table, self._key, how)
        in_page = expr(f"_page = _word div {PAGE_WORDS}")
        all_bits_set = expr(
            f"(~_words[int(_word % {PAGE_WORDS})] & ({_BLOOM_MASK_SQL})) = 0"
        )
        hashed = df.selectExpr("*", *self._place())
        return hashed.join(table, in_page & all_bits_set, how).drop("_word", "_draw")

    def _place(self) -> list[str]:
        """Return SQL for a key's word index and the hash that selects its four bits in that word."""
        key = f"`{self._key}`"
        return [
            f"pmod(xxhash64({key}), {self._n_words}) AS _word",
            f"hash({key}) >>> 8 AS _draw",
        ]

    def _pages(self, keys: DataFrame) -> DataFrame:
        empty_words = keys.sparkSession.range(self._n_words).selectExpr("id", "NULL")
        return (
            keys.selectExpr(*self._place())
            .union(empty_words)
            .withColumn("_page", expr(f"_word div {PAGE_WORDS}"))
            .repartition("_page")
            .groupBy("_page", "_word")
            .agg(expr(f"coalesce(bit_or({_BLOOM_MASK_SQL}), 0) AS _bits"))
            .groupBy("_page")
            .agg(expr("sort_array(collect_list(struct(_word, _bits)))._bits AS _words"))
        )


class KeySet:
    """Exact semi and anti joins on keys of any type, shuffling only the rows likely to match."""

    def __init__(self, df: DataFrame, keys: DataFrame, n_keys: int) -> None:
        typed_keys = (col(name).cast(df.schema[name].dataType) for name in keys.columns)
        key_hash = xxhash64(*typed_keys).alias("_key_hash")
        self._rows = df.select("*", key_hash)
        self._keys = keys
        self._columns = df.columns
        self._filter = KeyFilter(keys.select(key_hash), n_keys)

    def rows_inside(self) -> DataFrame:
        """Return the rows that match one of the keys."""
        return self._checked("left_semi")

    def rows_outside(self) -> DataFrame:
        """Return the rows that match none of the keys."""
        rejected = self._filter.rejected(self._rows).select(self._columns)
        return rejected.union(self._checked("left_anti"))

    def _checked(self, how: str) -> DataFrame:
        prefiltered = self._filter.apply(self._rows)
        return prefiltered.join(self._keys, self._keys.columns, how).select(
            self._columns
        )


def filter_by_ids(
    records: DataFrame, id_source: DataFrame, *id_columns: str
) -> DataFrame:
    """Keep the ``records`` whose id occurs in the ``id_columns`` (default ``rec_no``) of ``id_source``.

    Labels and changes are small compared with a register. Counting their ids first allows a
    broadcast, so the scan drops all other records before any computation or shuffle.
    """
    exploded_ids = id_source.select(
        explode(array(*id_columns or ["rec_no"])).alias("rec_no")
    )
    ids, (n_ids,) = measure(exploded_ids.distinct(), count("*"))
    return records.join(broadcast_if_small(ids, n_ids), "rec_no", "left_semi")


def with_id_flag(records: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name``: whether ``rec_no`` is in ``ids``, with no false positives.

    Ids are packed into a bitmap of 64 consecutive ids per word, so far more fit in a broadcast than
    as rows. If the bitmap is still too large, only the records likely to match a word are shuffled.
    """
    word_index = expr("bigint(rec_no) >> 6").alias("_id_word")
    bit_mask_sql = "(1L << int(rec_no & 63))"
    bitmap = ids.groupBy(word_index).agg(expr(f"bit_or({bit_mask_sql}) AS _id_bits"))
    bitmap, (n_words,) = measure(bitmap, count("*"))
    indexed = records.select("*", word_index)
    if fits_broadcast(bitmap, n_words):
        indexed = indexed.join(broadcast(bitmap), "_id_word", "left")
    else:
        word_filter = KeyFilter(bitmap.select("_id_word"), n_words)
        prefiltered = word_filter.apply(indexed).join(bitmap, "_id_word", "left")
        indexed = prefiltered.unionByName(
            word_filter.rejected(indexed), allowMissingColumns=True
        )
    is_bit_set = expr(f"coalesce((_id_bits & {bit_mask_sql}) != 0, false)")
    return indexed.withColumn(name, is_bit_set).drop("_id_word", "_id_bits")


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the lookup ``table``, which has one row per key, using null-safe equality.

    Spark splits a skewed join only if both inputs come straight from a shuffle, and an aggregate
    by the same keys does not. Adding the keys' hash to the join condition forces a separate shuffle.
    """
    key_aliases = {key: f"_found_{key}" for key in keys}
    left_keys, right_keys = (
        [f"`{name}`" for name in names] for names in (key_aliases, key_aliases.values())
    )
    conditions = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    ]
    conditions += [
        f"{left_key} <=> {right_key}"
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    joined = df.join(
        table.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, without moving a group to one partition as a window would."""
    return join_lookup(df, df.groupBy(*keys).agg(*aggregates), keys)


def fill_missing_groups(
    results: DataFrame, group_column: str, values: Iterable
) -> DataFrame:
    """Return one row for each of ``values``, zero-filled if it is missing from ``results``.

    ``results`` must have at most one row per value.
    """
    column_types = {group_column: dict(results.dtypes)[group_column]}
    all_groups = create_literal_df(
        results.sparkSession, [[value] for value in values], **column_types
    )
    return all_groups.join(broadcast(results), group_column, "left").fillna(0)
