"""Count entity-term co-occurrences without a full cross join within each text.

In a text with few entities, every term is paired with every entity. That would be quadratic for a
*list*, a text with many entities. Lists are therefore bucketed into *tiers* by entity count, and a
pair is generated only in the lowest tier where it co-occurs. Within a tier, entities (or terms)
that appear in exactly the same lists of that tier and all higher tiers form an equivalence class.
Only the rarest member of each class, its *leader*, enters the tiled join, and the counts for two
leaders apply to all members of their classes. A long directory therefore has few leaders,
regardless of how its entries differ in shorter texts.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollmatch.operators.joins import with_group_aggregates
from rollmatch.operators.tiling import pairs_across
from rollmatch.session import measure, store

FEW_ENTITIES = 8
# The maximum number of entities per text grows by this factor from one tier to the next.
TIER_RATIO = 16

_PAIR_COLUMNS = ["entity", "with_entity", "term", "with_term"]
_LEADER_COLUMNS = ["entity_leader", "term_leader"]
# Counts per pair: rows including duplicates, distinct texts, and original (non-copy) texts.
_COUNT_COLUMNS = ["together", "n_texts", "n_originals"]


class _Tier(NamedTuple):
    """A tier's ``entities`` and ``terms``, with their leaders' co-occurrence counts in ``shared``."""

    entities: DataFrame
    terms: DataFrame
    shared: DataFrame


def text_ids_digest() -> Column:
    """Return an order-independent digest of a group's ``text_id`` values, which must be unique."""
    return struct(bit_xor("text_id"), bit_xor(xxhash64("text_id")))


def count_cooccurrences(
    mentions: DataFrame, occurrences: DataFrame, pair_filter: Column
) -> DataFrame:
    """Count the rows, texts and original texts in which each ``entity`` and ``term`` co-occur.

    ``mentions`` has one row per ``text_id`` and entity, with the text's ``copies`` and
    ``is_original``. ``occurrences`` has one row per text and term. They carry the item frequencies
    ``with_entity`` and ``with_term`` respectively, which ``pair_filter`` uses to select pairs.

    A pair that co-occurs only in lists may be omitted. In that case the term is paired with an
    entity that appears in the same lists and is at least as rare, so the term is at least as
    informative about that entity.
    """
    relative_size = count("*").over(Window.partitionBy("text_id")) / FEW_ENTITIES
    tier = ceil(log(float(TIER_RATIO), greatest(relative_size, lit(1.0)))).cast("int")
    weights = col("copies"), lit(1), when(col("is_original"), 1).otherwise(0)
    mentions = mentions.withColumns(
        {"tier": tier, **dict(zip(_COUNT_COLUMNS, weights))}
    )
    mentions, (tier_mask,) = measure(
        mentions, expr("bit_or(shiftleft(1L, tier))"), keep=store
    )
    direct_pairs = occurrences.join(mentions.where("tier = 0"), "text_id").select(
        *_PAIR_COLUMNS, *_COUNT_COLUMNS
    )
    levels = [
        level for level in range(1, tier_mask.bit_length()) if tier_mask >> level & 1
    ]
    tiers = _build_tiers(mentions.where("tier > 0"), occurrences, levels)
    tier_pairs = [
        _find_rarest_entities(current, tiers[i + 1 :])
        for i, current in enumerate(tiers)
    ]
    pairs = (
        reduce(lambda acc, df: acc.unionByName(df, True), tier_pairs, direct_pairs)
        .where(pair_filter)
        .groupBy(_PAIR_COLUMNS)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )
    return reduce(_add_tier_counts, tiers, pairs.withColumn("lists", lit(0))).drop(
        "lists"
    )


def _build_tiers(
    mentions: DataFrame, occurrences: DataFrame, levels: Sequence[int]
) -> list[_Tier]:
    """Build a ``_Tier`` for each of ``levels`` from the ``mentions`` that occur in lists."""
    if not levels:
        return []
    occurrences = store(
        occurrences.join(mentions.select("text_id", "tier").distinct(), "text_id")
    )
    tiers = []
    for level in levels:
        entities, leader_mentions = _with_leaders(mentions, "entity", level)
        terms, leader_occurrences = _with_leaders(occurrences, "term", level)
        tiers.append(
            _Tier(
                entities,
                terms,
                _count_leader_cooccurrences(leader_mentions, leader_occurrences),
            )
        )
    return tiers


def _with_leaders(
    df: DataFrame, item_col: str, level: int
) -> tuple[DataFrame, DataFrame]:
    """Return a tier's entities or terms with frequency and leader, and the leaders' rows in it."""
    items = (
        df.where(col("tier") >= level)
        .groupBy(item_col, f"with_{item_col}")
        .agg(text_ids_digest().alias("lists"), F.min("tier").alias("lowest"))
        .where(col("lowest") == level)
    )
    leader = F.min(struct(f"with_{item_col}", item_col))[item_col].alias(
        f"{item_col}_leader"
    )
    items = store(
        with_group_aggregates(items, ["lists"], leader).drop("lists", "lowest")
    )
    leaders = items.where(col(item_col) == col(f"{item_col}_leader"))
    leader_rows = df.where(col("tier") == level).join(leaders, item_col, "left_semi")
    return items, store(leader_rows.drop("tier").withColumnRenamed(item_col, "rec_no"))


def _count_leader_cooccurrences(
    mentions: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Aggregate the counts and ``lists`` digest for each pair of leader ``entity`` and ``term``."""
    sums = (F.sum(f"left_{name}") for name in _COUNT_COLUMNS)
    return store(
        pairs_across(mentions, occurrences, ["text_id"])
        .groupBy("left_id", "right_id", "left_with_entity")
        .agg(text_ids_digest(), *sums)
        .toDF("entity", "term", "with_entity", "lists", *_COUNT_COLUMNS)
    )


def _add_tier_counts(pairs: DataFrame, tier: _Tier) -> DataFrame:
    """Add the counts and ``lists`` digest of each pair's leaders in ``tier`` to the pair's own."""
    leader_counts = tier.shared.select(
        "entity", "term", struct("lists", *_COUNT_COLUMNS)
    )
    sums = {name: col(name) + zeroifnull(f"more.{name}") for name in _COUNT_COLUMNS}
    return (
        pairs.join(tier.entities.drop("with_entity"), "entity", "left")
        .join(tier.terms.drop("with_term"), "term", "left")
        # Items outside the tier are their own leaders; null join keys would skew into one task.
        .withColumns(
            {
                f"{name}_leader": coalesce(f"{name}_leader", name)
                for name in _PAIR_COLUMNS[::2]
            }
        )
        .join(leader_counts.toDF(*_LEADER_COLUMNS, "more"), _LEADER_COLUMNS, "left")
        .withColumns(
            {**sums, "lists": struct("lists", col("more.lists").alias("higher"))}
        )
        .select(pairs.columns)
    )


def _find_rarest_entities(tier: _Tier, higher_tiers: Sequence[_Tier]) -> DataFrame:
    """Pair each term with the rarest entity for each distinct set of lists they co-occur in.

    Each set contains at least one list from ``tier`` and may include lists from ``higher_tiers``.
    """
    rarest = F.min(struct("with_entity", col("entity").alias("rec_no")))
    leader_counts = reduce(_add_tier_counts, higher_tiers, tier.shared)
    rarest_df = leader_counts.groupBy(col("term").alias("term_leader"), "lists").agg(
        rarest.alias("rarest")
    )
    rarest_df = store(rarest_df.select("term_leader", "rarest.*"))
    pairs = pairs_across(
        rarest_df, tier.terms.withColumnRenamed("term", "rec_no"), ["term_leader"]
    )
    return pairs.select(
        "left_id", "left_with_entity", "right_id", "right_with_term"
    ).toDF(*_PAIR_COLUMNS)
