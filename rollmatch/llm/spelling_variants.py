"""Group spelling variants by linking each rare word to a much more frequent one at edit distance 1.

Neighbours are found by range searches in k-d trees over letter counts; see ``letter_counts``. There
is one tree per word length. Its top levels are built from a sample and partition the words into
*cells*; each task builds the subtree for its own cell. Every word is indexed in one home cell, and
also queries the cells of the same or next shorter length whose bounding boxes are within one edit.
The sample only affects load balancing, never the resulting pairs. A cell that is still too large,
for example because of many anagrams, is split into tiles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from rollmatch.in_task import register_pickle_by_value
from rollmatch.llm.columns import clean_text_column
from rollmatch.llm.kd_tree import KdTree
from rollmatch.llm.letter_counts import WordIndex, letter_counts, spell
from rollmatch.operators.joins import broadcast_if_small
from rollmatch.session import measure, store, get_partition_count

register_pickle_by_value(__name__)

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
# A word's preferred form must be at least this many times as frequent as the word.
DOMINANCE_RATIO = 10

# Approximate maximum number of words and of sampled words per cell. The sample has at most
# MAX_SAMPLE_SIZE words, none longer than MAX_SAMPLED_WORD_LENGTH; a word length with no sampled
# words gets a single cell.
CELL_WORDS = 100_000
CELL_SAMPLE = 64
MAX_SAMPLE_SIZE = 1 << 18
MAX_SAMPLED_WORD_LENGTH = 64
# Approximate maximum number of values (letters and letter counts) on each side of a tile.
TILE_NUMBERS = 1 << 23

# A word's roles: indexed in its home cell, a query in its home cell, or a query in another cell.
_INDEXED, _AT_HOME, _VISITING = range(3)
_CELL_KEYS = ["length", "leaf"]
_CELL_ASSIGNMENT_SCHEMA = (
    "word string, n bigint, length bigint, leaf bigint, role bigint, n_letters bigint"
)
_NEAR_PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"

# Maps each word length to the alphabet of its sample and the top levels of its k-d tree.
_PartitionTrees = dict[int, tuple[np.ndarray, KdTree]]


def word_occurrences(
    docs: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each run of at least ``min_length`` ``letters``.

    Only A to Z are lowercased. Texts are not truncated, and null or empty texts produce no rows.
    """
    tokens = regexp_extract_all(
        clean_text_column(), lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    token = col("run")
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(token) == F.length(token)
    word = when(is_ascii, lower(token)).otherwise(
        translate(token, uppercase, uppercase.lower())
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    counts = occurrences.where(F.length("word") >= min_length).groupBy("word").count()
    return counts.toDF("word", "n").where(col("n") >= min_count)


def _group_by_length(
    words: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows for each word length, together with their code points."""
    lengths = pc.utf8_length(words["word"]).to_numpy()
    groups = (words.filter(lengths == length) for length in np.unique(lengths))
    return ((group, spell(group["word"])) for group in groups)


def _build_partition_trees(words: DataFrame, n_words: int) -> _PartitionTrees:
    sample_rate = min(CELL_SAMPLE / CELL_WORDS, MAX_SAMPLE_SIZE / max(n_words, 1))
    is_sampled = shiftrightunsigned(xxhash64("word"), 11) < sample_rate * 2**53
    sample = words.where(
        is_sampled & (F.length("word") <= MAX_SAMPLED_WORD_LENGTH)
    ).select("word")
    trees = {}
    for batch in sample.limit(MAX_SAMPLE_SIZE).toArrow().combine_chunks().to_batches():
        for _, codes in _group_by_length(batch):
            alphabet = np.unique(codes)
            trees[codes.shape[1]] = alphabet, KdTree.build(
                letter_counts(codes, alphabet), CELL_SAMPLE
            )
    return trees


def _place(
    tops: _PartitionTrees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign words to cells, emitting one row per word, cell and role."""

    def find_cells(
        codes: np.ndarray, length: int, max_excess: int, max_deficit: int
    ) -> tuple[np.ndarray, ...]:
        if length not in tops:
            return np.arange(len(codes)), np.zeros(len(codes), np.int64)
        alphabet, tree = tops[length]
        return tree.leaves_near(letter_counts(codes, alphabet), max_excess, max_deficit)

    for group, codes in (item for batch in batches for item in _group_by_length(batch)):
        length, n_letters = codes.shape[1], len(np.unique(codes))
        home_rows, home_leaves = find_cells(codes, length, 0, 0)
        query_rows, query_leaves = find_cells(codes, length, 1, 1)
        # Matching is symmetric for words of equal length, so only replicate to higher-numbered cells.
        is_after_home = query_leaves > home_leaves[np.argsort(home_rows)][query_rows]
        for role, cell_length, row_indices, leaves in [
            (_INDEXED, length, home_rows, home_leaves),
            (_AT_HOME, length, home_rows, home_leaves),
            (_VISITING, length, query_rows[is_after_home], query_leaves[is_after_home]),
            (_VISITING, length - 1, *find_cells(codes, length - 1, 1, 0)),
        ]:
            repeat = partial(np.full, len(leaves))
            extra_columns = [
                repeat(cell_length),
                leaves,
                repeat(role),
                repeat(n_letters),
            ]
            names = [*group.column_names, *_CELL_KEYS, "role", "n_letters"]
            yield pa.record_batch(
                [*group.take(row_indices).columns, *extra_columns], names
            )


def _search_tile(tile: pa.Table) -> pa.Table:
    (batch,) = tile.select(["word", "n", "role"]).combine_chunks().to_batches()
    is_indexed = batch["role"].to_numpy() == _INDEXED
    indexed = batch.filter(is_indexed)
    query_groups = list(_group_by_length(batch.filter(~is_indexed)))

    def build_pairs(words: pa.RecordBatch, others: pa.RecordBatch) -> pa.RecordBatch:
        # Words in the same cell match in both directions; deduplicate by keeping word < other.
        should_emit = pc.or_(
            pc.equal(words["role"], _VISITING), pc.less(words["word"], others["word"])
        )
        columns = [words["word"], words["n"], others["word"], others["n"]]
        return pa.record_batch(columns, ["word", "n", "other", "other_n"]).filter(
            should_emit
        )

    pairs = [build_pairs(batch[:0], batch[:0])]
    if len(indexed) and query_groups:
        indexed_codes = spell(indexed["word"])
        alphabet = np.unique(
            np.concatenate(
                [indexed_codes, *(codes for _, codes in query_groups)], axis=None
            )
        )
        index = WordIndex(indexed_codes, alphabet)
        for group, codes in query_groups:
            matches = index.neighbours(codes)
            pairs += [
                build_pairs(group.take(query_rows), indexed.take(match_rows))
                for query_rows, match_rows in matches
            ]
    return pa.Table.from_batches(pairs)


def _find_near_pairs(words: DataFrame, n_words: int) -> DataFrame:
    assignments = words.mapInArrow(
        partial(_place, _build_partition_trees(words, n_words)), _CELL_ASSIGNMENT_SCHEMA
    )
    is_indexed = col("role") == _INDEXED

    def count_buckets(side_filter: Column) -> Column:
        return ceil(
            count_if(side_filter) * expr("max(length + n_letters)") / TILE_NUMBERS
        )

    def assign_buckets(axis: str, is_partitioned: Column) -> Column:
        hash_bucket = array(pmod(xxhash64("word"), axis))
        return explode(
            when(is_partitioned, hash_bucket).otherwise(sequence(lit(0), col(axis) - 1))
        )

    grids = assignments.groupBy(_CELL_KEYS).agg(
        count_buckets(is_indexed), count_buckets(~is_indexed)
    )
    grids = grids.toDF(*_CELL_KEYS, "row", "column").where("row > 0")
    grids, (n_cells, n_tiles) = measure(grids, count("*"), expr("sum(row * column)"))
    tile_keys = [*_CELL_KEYS, "row", "column"]
    return (
        assignments.drop("n_letters")
        .join(broadcast_if_small(grids, n_cells), _CELL_KEYS)
        .withColumn("row", assign_buckets("row", is_indexed))
        .withColumn("column", assign_buckets("column", ~is_indexed))
        .repartition(max(get_partition_count(words.sparkSession), n_tiles), *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(_search_tile, _NEAR_PAIR_SCHEMA)
    )


def _vocabulary(words: DataFrame) -> tuple[DataFrame, int]:
    counts = words.groupBy(clean_text_column("word")).agg(
        F.sum(col("n").cast("bigint"))
    )
    counts = counts.toDF("word", "n").where("word != '' AND n > 0")
    counts, (n_words,) = measure(counts, count("*"), keep=store)
    return counts, n_words


def find_near_words(words: DataFrame) -> DataFrame:
    """Return each (``word``, ``other``) pair at edit distance 1 once, with both word counts.

    An edit inserts, deletes or substitutes a code point. Takes the same input as
    ``group_variants``.
    """
    return _find_near_pairs(*_vocabulary(words))


def _resolve_root_forms(variants: DataFrame) -> DataFrame:
    """Map each ``form`` that has a form of its own to the ``root`` of its chain.

    Uses pointer jumping, which halves the chains in each iteration. Chains are short because counts
    grow geometrically along them.
    """
    edges = variants.where("form IS NOT NULL").selectExpr(
        "word AS form", "form AS root"
    )
    roots = edges.join(variants.select("form").distinct(), "form", "left_semi")
    roots, (n_updated,) = measure(roots, count("*"), keep=store)
    while n_updated:
        jumps = roots.join(roots.toDF("root", "further"), "root", "left")
        jumps, (n_updated,) = measure(jumps, count("further"), keep=store)
        roots = jumps.selectExpr("form", "coalesce(further, root) AS root")
    return roots


def group_variants(words: DataFrame, dominance: float = DOMINANCE_RATIO) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` counts the word's neighbours at edit distance 1. ``form`` is the most frequent
    neighbour, provided its count ``form_n`` is at least ``dominance`` times the word's ``n``; ties
    are broken by code point order. Following forms transitively gives the ``root``, which
    identifies the group. A word without a form is its own root.

    Words may contain any characters and be of any length. Counts of duplicate words are summed.
    Words that are null, empty or have no positive count are dropped. Other columns are ignored, and
    empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be commoner than its word, or forms could run in circles"
        )
    words, n_words = _vocabulary(words)
    form_candidate = when(
        col("other_n") >= dominance * col("n"), expr("(-other_n, other)")
    )
    neighbours = (
        _find_near_pairs(words, n_words)
        .selectExpr("stack(2, word, n, other, other_n, other, other_n, word, n)")
        .toDF("word", "n", "other", "other_n")
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min(form_candidate).alias("best"))
        .selectExpr("word", "n_near", "best.other AS form", "-best.col1 AS form_n")
    )
    variants = store(words.join(neighbours, "word", "left").fillna({"n_near": 0}))
    # Most words have no form, so fall back to the word as the join key to avoid skew on nulls.
    parent = coalesce("form", "word")
    roots = _resolve_root_forms(variants).toDF("parent", "root")
    return variants.join(roots, parent == col("parent"), "left").select(
        "word", "form", coalesce("root", parent).alias("root"), "n", "n_near", "form_n"
    )
