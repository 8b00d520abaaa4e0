"""Apportion a total across a ``parties`` DataFrame with ``votes`` and ``cap`` columns.

The parties stay distributed at any size. Only a few aggregates per total are collected.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from rollmatch.functions.arithmetic import total
from rollmatch.functions.literals import array_literal
from rollmatch.llm.corpus import partition_by_row_count
from rollmatch.operators.sequences import with_row_number

# Contested seats are exploded in chunks of this size, so array sizes do not grow with the input.
_RUN_SEATS = 10_000


def capped_share(level: Column) -> Column:
    """Return ``level * votes`` limited to ``cap``, or 0 for a party without positive votes."""
    return when(col("votes") > 0, least(level * col("votes"), "cap")).otherwise(0.0)


def water_filling_levels(parties: DataFrame, totals: Sequence[float]) -> list[float]:
    """Return the level at which capped shares sum to each total; infinity if the caps are too low.

    Each iteration subtracts the capped parties' shares from the total and distributes the
    remainder among the other parties in proportion to their votes.
    """
    levels = [0.0] * len(totals)
    votes = col("votes")
    cap_level = col("cap") / votes
    is_below_cap = cap_level > col("level")
    while True:
        stats_df = (
            parties.where(votes > 0)
            .select(
                "*",
                posexplode(array_literal(levels, "array<double>")).alias(
                    "place", "level"
                ),
            )
            .groupBy("place")
            .agg(
                total(col("cap"), ~is_below_cap),
                # Sum as decimals because floating-point sums depend on row order.
                total(votes.cast("decimal(38,18)"), is_below_cap),
                F.min(when(is_below_cap, cap_level).otherwise(math.inf)),
            )
        )
        converged = True
        for idx, capped_sum, uncapped_votes, next_cap_level in stats_df.collect():
            level = (
                (totals[idx] - capped_sum) / float(uncapped_votes)
                if uncapped_votes
                else math.inf
            )
            levels[idx] = max(levels[idx], level)
            converged &= level <= next_cap_level
        if converged:
            return levels


def sainte_lague(
    parties: DataFrame, n_parties: int, house_sizes: Sequence[int]
) -> DataFrame:
    """Return each ``party`` with an array of its Sainte-Laguë ``seats``, one per house size.

    Each seat goes to the party below its cap with the highest ``votes / (2 * seats + 1)``, with
    ties broken by the lower party (Balinski and Young, "Fair Representation", 1982). Rounded shares
    are a valid Sainte-Laguë allocation of their own sum, so a slightly smaller house gives a lower
    bound and a slightly larger one an upper bound. Only the contested seats between the bounds,
    about two per party, need to be sorted by quotient.
    """
    parties = partition_by_row_count(parties, n_rows := n_parties * len(house_sizes))
    size_bounds = [
        house + margin for margin in (-n_parties, n_parties) for house in house_sizes
    ]
    levels = array_literal(water_filling_levels(parties, size_bounds), "array<double>")
    house, min_seats, max_seats = map(col, ("house", "assured", "possible"))
    bounds_df = parties.withColumn(
        "house", explode(lit(list(range(len(house_sizes)))))
    ).withColumns(
        {
            "assured": floor(capped_share(levels[house]) + 0.5),
            "possible": floor(capped_share(levels[house + len(house_sizes)]) + 0.5),
        }
    )
    sums = sorted(
        bounds_df.groupBy("house")
        .agg(F.sum(min_seats), F.sum(max_seats - min_seats))
        .collect()
    )
    rank_offsets = accumulate((n_contested for *_, n_contested in sums), initial=0)
    rank_cutoffs = [
        offset + house_sizes[idx] - n for (idx, n, _), offset in zip(sums, rank_offsets)
    ]

    chunk_end = least(col("run") + _RUN_SEATS, max_seats)
    contested_df = (
        bounds_df.where(max_seats > min_seats)
        .withColumn("run", explode(sequence(min_seats, max_seats - 1, lit(_RUN_SEATS))))
        .withColumn("seats", explode(sequence("run", chunk_end - 1)))
        .selectExpr("house", "party", "votes / (2 * seats + 1) AS quotient")
    )
    ranked_df = with_row_number(
        contested_df.orderBy("house", desc("quotient"), "party"), "turn"
    )
    awarded_df = ranked_df.where(
        col("turn") <= array_literal(rank_cutoffs, "array<bigint>")[house]
    )
    base_seats_df = bounds_df.selectExpr("party", "house", "assured AS seats")
    return (
        partition_by_row_count(
            base_seats_df.union(awarded_df.selectExpr("party", "house", "1L")), n_rows
        )
        .groupBy("party", "house")
        .agg(F.sum("seats").alias("seats"))
        .groupBy("party")
        .agg(sort_array(collect_list(struct("house", "seats"))).seats.alias("seats"))
    )
