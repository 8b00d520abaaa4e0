"""Candidate pair generation and scoring.

Two records may share several blocks but are compared only in the first of them. Each block member
carries the keys that precede the current one in its key list, and a pair is skipped if those lists
overlap, since an earlier block covers it (Kolb, Thor and Rahm, "Don't Match Twice", 2013). Pairs
are therefore scored in the task that generates them, with no shuffle to deduplicate them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, expr, get, xxhash64

from rollmatch.functions.arithmetic import prevent_inlining, pairs_among
from rollmatch.functions.features import (
    MILLION,
    SIDE_PREFIXES,
    match_millionths,
    pair_features,
)
from rollmatch.functions.predicates import meets_conditions
from rollmatch.functions.screening import (
    may_exceed,
    passes_prefilter,
    with_prefilter_columns,
)
from rollmatch.model import Field, MatchModel
from rollmatch.operators.profiles import build_keyed_records
from rollmatch.operators.tiling import Tiling, pairs_across, tiled_self_join
from rollmatch.session import materialize


def _has_numeric_keys(keyed_df: DataFrame) -> bool:
    return dict(keyed_df.dtypes)["keys"] == "array<bigint>"


def explode_block_keys(keyed_df: DataFrame) -> DataFrame:
    """Explode ``keys`` into one row per block key, with the preceding keys in ``earlier``.

    Preceding keys are stored as 64-bit hashes, since long texts produce many long keys. The hashes
    are only compared between the two records of a pair.
    """
    hashes_expr = (
        "keys"
        if _has_numeric_keys(keyed_df)
        else "transform(keys, key -> xxhash64(key))"
    )
    return (
        keyed_df.selectExpr("*", f"{hashes_expr} AS hashes")
        .selectExpr("*", "posexplode(keys) AS (place, block_key)")
        .selectExpr(
            "* EXCEPT (keys, hashes, place)", "slice(hashes, 1, place) AS earlier"
        )
    )


def filter_first_shared_block(pairs: DataFrame) -> DataFrame:
    """Keep each pair only in its first shared block, and only if it meets the rule conditions."""
    is_first = ~arrays_overlap("left_earlier", "right_earlier")
    helper_columns = (
        side + name for side in SIDE_PREFIXES for name in ("earlier", "conditions")
    )
    return pairs.where(is_first & meets_conditions(pairs)).drop(*helper_columns)


def _count_blocks(keyed_df: DataFrame) -> Tiling:
    """Build a tiling of the blocks that can be a pair's first shared block.

    A block with the same members as an earlier one is redundant. Detecting such blocks is only
    worth the cost for numeric keys.
    """
    if not _has_numeric_keys(keyed_df):
        return Tiling.within(explode_block_keys(keyed_df), ["block_key"])
    fingerprinted = keyed_df.withColumn("mark", xxhash64("rec_no", "keys"))
    return Tiling.within_distinct(
        explode_block_keys(fingerprinted), "block_key", "mark"
    )


def generate_candidate_pairs(
    keyed_df: DataFrame,
    group_cols: Sequence[str] = (),
    max_group_size: int | None = None,
) -> DataFrame:
    """Pair rows that share a block key and match on ``group_cols``, with their first shared key."""
    if not group_cols and max_group_size is None:
        return filter_first_shared_block(
            _count_blocks(keyed_df).self_join(explode_block_keys(keyed_df))
        )
    return filter_first_shared_block(
        tiled_self_join(
            explode_block_keys(keyed_df), [*group_cols, "block_key"], max_group_size
        )
    )


def generate_cross_candidates(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct pairs of ``left`` and ``right`` rows that share a block key."""
    block_pairs = pairs_across(
        explode_block_keys(left), explode_block_keys(right), [*group_cols, "block_key"]
    )
    return filter_first_shared_block(block_pairs)


def generate_record_pairs(records: DataFrame, model: MatchModel) -> DataFrame:
    """Generate candidate pairs from raw ``records``, with the view columns of both sides."""
    return generate_candidate_pairs(materialize(build_keyed_records(records, model)))


def generate_weighted_pairs(profiles: DataFrame) -> DataFrame:
    """Generate candidate profile pairs, with the number of record pairs in each as ``n_pairs``.

    A profile with multiple copies is also paired with itself.
    """
    cross_pairs = generate_candidate_pairs(profiles).selectExpr(
        "*", "left_copies * right_copies AS n_pairs"
    )
    columns = profiles.drop("keys", "conditions").columns
    aliases = {name: "id" if name == "rec_no" else name for name in columns}
    self_pairs = profiles.where("copies > 1 AND size(keys) > 0").select(
        *(
            expr(f"`{old}` AS `{side}{new}`")
            for side in SIDE_PREFIXES
            for old, new in aliases.items()
        ),
        get("keys", 0).alias("block_key"),
        pairs_among(col("copies")).alias("n_pairs"),
    )
    return cross_pairs.unionByName(self_pairs)


def with_features(pairs: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a ``d_<field>`` column per field and a ``miss_<field>`` column per optional field."""
    return pairs.withColumns(pair_features(fields))


def score_pairs(pairs: DataFrame, model: MatchModel) -> DataFrame:
    """Add the match probability, as ``p`` and as the integer ``millionths``."""
    scored = pairs.withColumn("millionths", prevent_inlining(match_millionths(model)))
    return scored.withColumn("p", col("millionths") / MILLION)


def filter_likely_pairs(
    pairs: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    """Return pairs with ``p`` above ``threshold``, pruning those that cannot exceed it first."""
    viable_pairs = pairs.where(may_exceed(model, threshold))
    return score_pairs(viable_pairs, model).where(col("p") > threshold)


def find_links(keyed_df: DataFrame, model: MatchModel, threshold: float) -> DataFrame:
    """Generate and score candidate pairs, returning those with ``p`` above ``threshold``."""
    return prefilter_candidate_pairs(keyed_df, model, threshold).where(
        col("p") > threshold
    )


def prefilter_candidate_pairs(
    keyed_df: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    """Generate candidate pairs and score those that cheap checks show may exceed ``threshold``.

    The prefilter adds a per-record cost to reduce the per-pair cost, so it is only applied to
    large blocks.
    """
    tiling = _count_blocks(keyed_df)
    block_pairs = tiling.small_pairs(explode_block_keys(keyed_df))
    if tiling.has_large_groups:
        tiled_pairs = tiling.large_pairs(
            explode_block_keys(with_prefilter_columns(keyed_df, model, threshold))
        )
        block_pairs = block_pairs.union(
            tiled_pairs.where(passes_prefilter(model, threshold)).select(
                block_pairs.columns
            )
        )
    return score_pairs(
        filter_first_shared_block(block_pairs).where(may_exceed(model, threshold)),
        model,
    )
