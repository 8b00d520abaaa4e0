"""Blocking operators: generate block keys, deduplicate blocks and compute per-record coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode_outer,
    posexplode,
    size,
    sort_array,
    substring_index,
    xxhash64,
)

from rollmatch.model import MatchModel, Rule
from rollmatch.operators.joins import join_lookup, with_group_aggregates
from rollmatch.operators.profiles import build_keyed_records
from rollmatch.operators.sequences import with_row_number

# Fingerprint of a block's member set, so blocks can be compared without collecting their members.
# A collision would require the same size, the same min and max ids, and the same 128 bits of hash.
_MEMBER_SET_COLUMNS = ["digest_a", "digest_b", "block_size", "first_id", "last_id"]


def extract_rule_id(block_key: Column) -> Column:
    """Return the id of the rule that generated a block key."""
    return substring_index(block_key, ":", 1).cast("bigint")


def block_keys(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build the blocking map, with one row per (``block_key``, ``rec_no``) pair."""
    return listed_keys(build_keyed_records(records, MatchModel(rules=tuple(rules))))


def listed_keys(keyed_records: DataFrame) -> DataFrame:
    """Explode a precomputed ``keys`` column into a blocking map."""
    # A plain explode would add a filter on the array's size, evaluating every array twice.
    exploded = keyed_records.select(explode_outer("keys").alias("block_key"), "rec_no")
    return exploded.where(col("block_key").isNotNull())


def build_hashed_blocking_map(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build the blocking map by ``key_hash``, enough to find records that may share a block."""
    return block_keys(records, rules).select(
        xxhash64("block_key").alias("key_hash"), "rec_no"
    )


def compute_block_sizes(
    blocking_map: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Return one row per ``block_key``, with its ``block_size`` and a digest of its members.

    If each row represents several records, ``weight_col`` names the column holding that count.
    """
    return blocking_map.groupBy("block_key").agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("block_size"),
        F.min("rec_no").alias("first_id"),
        F.max("rec_no").alias("last_id"),
        bit_xor(xxhash64("rec_no")).alias("digest_a"),
        bit_xor(xxhash64("rec_no", "rec_no")).alias("digest_b"),
    )


def find_non_singleton_blocks(blocking_map: DataFrame) -> DataFrame:
    """Return the blocks with at least two records, since singletons yield no candidate pairs."""
    return compute_block_sizes(blocking_map).where(col("block_size") > 1)


def deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Return the minimum ``block_key``, the ``block_size`` and ``n_keys`` for each member set."""
    return (
        blocks.groupBy(*_MEMBER_SET_COLUMNS)
        .agg(F.min("block_key").alias("block_key"), count("*").alias("n_keys"))
        .select("block_key", "block_size", "n_keys")
    )


def with_canonical_key(blocks: DataFrame) -> DataFrame:
    """Return each block with ``kept_key``, the minimum key among blocks with the same members."""
    annotated = with_group_aggregates(
        blocks, _MEMBER_SET_COLUMNS, F.min("block_key").alias("kept_key")
    )
    return annotated.select("block_key", "block_size", "kept_key")


def get_canonical_blocks(blocking_map: DataFrame) -> DataFrame:
    """Return ``block_key`` and ``block_size`` for deduplicated blocks that cover every pair."""
    return deduplicate_blocks(find_non_singleton_blocks(blocking_map)).drop("n_keys")


def assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Add a sequential ``block_id``, starting at 1."""
    return with_row_number(blocks, "block_id")


def get_block_members(blocking_map: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the blocking map rows that belong to ``blocks``, joined with the block columns."""
    return join_lookup(blocking_map, blocks, ["block_key"])


def collect_blocks_per_record(
    members: DataFrame, block_col: str = "block_id"
) -> DataFrame:
    """Collect each record's blocks into ``sorted_ids``, in ascending order."""
    return members.groupBy("rec_no").agg(
        sort_array(collect_list(block_col)).alias("sorted_ids")
    )


def smaller_coverage(coverage: DataFrame, block_col: str = "block_id") -> DataFrame:
    """Explode to one row per record and block, with the record's lower ids in ``smaller_ids``."""
    exploded = coverage.select("*", posexplode("sorted_ids").alias("place", block_col))
    return exploded.withColumns(
        {
            "n_blocks": size("sorted_ids").cast("bigint"),
            "smaller_ids": F.slice("sorted_ids", 1, col("place")),
        }
    ).drop("sorted_ids", "place")


def join_record_fields(df: DataFrame, records: DataFrame) -> DataFrame:
    """Join the record fields to ``df`` on ``rec_no``."""
    return df.join(records, "rec_no")


def collect_block_members(
    df: DataFrame, block_cols: Sequence[str], member: Column
) -> DataFrame:
    """Collect each block's ``members`` in ascending order. For display; no job depends on it."""
    return df.groupBy(*block_cols).agg(
        sort_array(collect_list(member)).alias("members")
    )
