"""Shard by rendezvous hashing, which minimises data movement when shards or weights change.

Each shard scores a record by hashing the record's key with the shard ID, and the record is assigned
to the highest-scoring shard (Thaler and Ravishankar, "Using Name-Based Mappings to Increase Hit
Rates", 1998). With scores of ``weight / -ln(u)``, a shard receives records in proportion to its
weight (Schindelhauer and Schomaker, "Weighted Distributed Hash Tables", 2005). Scores do not depend
on other shards, so adding a shard only moves records into it, and removing one only moves its own
records.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from rollmatch.functions.literals import array_literal
from rollmatch.llm.columns import let
from rollmatch.llm.offsets import HashOrderedOffsets

# A count of equally weighted shards, the weights of shards 0, 1, ..., or weights by shard ID.
Shards = int | Sequence[float] | Mapping[int, float]

ROWS_PER_FILE = 100_000


def _get_shard_weights(shards: Shards) -> dict[int, float]:
    raw_weights = [1.0] * shards if isinstance(shards, int) else shards
    weights = dict(
        raw_weights if isinstance(raw_weights, Mapping) else enumerate(raw_weights)
    )
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    return {shard: weight for shard, weight in weights.items() if weight > 0}


def _key_hash(key: Column, seed: int) -> Column:
    """Hash the key as a string, so widening an integer column does not reassign any rows."""
    return xxhash64(lit(seed).cast("bigint"), key.cast("string"))


def shard_for_key(key: Column, shards: Shards, seed: int = 0) -> Column:
    """Return the shard for a key. Zero-weight shards get no keys, and ties go to the higher ID."""

    def score_shard(key_hash: Column, candidate: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, candidate.shard), 12) + 0.5
        ) / 2.0**52
        return struct(
            (candidate.weight / -log(uniform)).alias("lot"),
            candidate.shard.alias("shard"),
        )

    shard_weights = [
        {"shard": shard, "weight": weight}
        for shard, weight in _get_shard_weights(shards).items()
    ]
    candidates = array_literal(
        shard_weights, "array<struct<shard: int, weight: double>>"
    )
    return let(
        _key_hash(key, seed),
        lambda key_hash: array_max(
            transform(candidates, lambda candidate: score_shard(key_hash, candidate))
        ).shard,
    )


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based, consecutive index within its shard.

    The shard depends only on the key, so texts may be null, empty or of any length. Any number of
    rows with the same key, including null, share a shard and get adjacent slots. Slots are ordered
    by key hash and are deterministic across clusters. Existing ``shard`` and ``slot`` columns are
    overwritten and other columns pass through. Empty input produces empty output.
    """
    sharded = df.withColumn("shard", shard_for_key(col(key), shards, seed))
    offsets = HashOrderedOffsets(
        sharded, col("shard"), _key_hash(col(key), seed), lit(1)
    )
    return offsets.with_offsets("slot")


def find_moved_rows(
    df: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows that resharding would move, with their ``old_shard`` and new ``shard``."""
    old, new = (
        shard_for_key(col(key), shards, seed) for shards in (old_shards, new_shards)
    )
    return df.where(old != new).withColumns({"old_shard": old, "shard": new})


def write_shards(sharded: DataFrame, path: str, file_rows: int = ROWS_PER_FILE) -> None:
    """Write a new Parquet table partitioned by shard, splitting each shard across tasks."""
    file_index = floor(col("slot") / file_rows)
    repartitioned = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    repartitioned.write.option("maxRecordsPerFile", file_rows).partitionBy(
        "shard"
    ).parquet(path)
