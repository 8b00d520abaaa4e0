"""Cost and coverage metrics for blocking, by rule and by block size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    avg,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rollmatch.functions.arithmetic import prevent_inlining, pairs_among, total
from rollmatch.functions.features import match_millionths, to_millionths
from rollmatch.functions.screening import may_exceed
from rollmatch.model import MATCH_THRESHOLD, MatchModel, Rule
from rollmatch.operators.blocking import (
    block_keys,
    compute_block_sizes,
    deduplicate_blocks,
    extract_rule_id,
)
from rollmatch.operators.evaluation import with_candidate_flag
from rollmatch.operators.joins import join_lookup
from rollmatch.operators.labels import is_match
from rollmatch.operators.pairs import generate_weighted_pairs
from rollmatch.operators.profiles import (
    build_keyed_profiles,
    build_keyed_records,
    with_hashed_keys,
)
from rollmatch.session import materialize


def _is_link(model: MatchModel) -> Column:
    exceeds_threshold = match_millionths(model) > to_millionths(MATCH_THRESHOLD)
    return prevent_inlining(
        when(may_exceed(model, MATCH_THRESHOLD), exceeds_threshold).otherwise(False)
    )


def _cross_join_all(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined, *others = single_row_dfs
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def block_size_profile(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Summarize blocks by rule and power-of-two size class.

    Returns the block, member and comparison counts, and the key and size of the largest block.
    """
    size = col("block_size")
    size_class = call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin(size)) - 1
    )
    return (
        compute_block_sizes(block_keys(records, rules))
        .groupBy(
            extract_rule_id(col("block_key")).alias("rule_id"),
            size_class.alias("size_class"),
        )
        .agg(
            count("*").alias("n_blocks"),
            F.sum(size).alias("n_members"),
            F.sum(pairs_among(size)).alias("comparisons"),
            F.min(struct(-size, "block_key")).block_key.alias("largest_key"),
            F.max(size).alias("largest_size"),
        )
    )


def blocking_funnel(
    records: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row with the comparisons left after each pruning step and the blocking recall."""
    model = MatchModel(rules=tuple(rules))
    profiles = materialize(build_keyed_profiles(records, model))
    size = col("block_size")
    n_keys = col("n_keys")
    keys = profiles.select("rec_no", "copies", explode("keys").alias("block_key"))
    block_stats = deduplicate_blocks(compute_block_sizes(keys, "copies")).agg(
        total(n_keys).alias("n_blocks"),
        total(n_keys, size > 1).alias("n_plural"),
        count_if(size > 1).alias("n_kept"),
        total(n_keys * pairs_among(size)).alias("plural_comparisons"),
        total(pairs_among(size)).alias("kept_comparisons"),
    )
    pairs = generate_weighted_pairs(profiles.select("rec_no", "copies", "keys"))
    matches = with_candidate_flag(labels.where(is_match()), records, model)
    return _cross_join_all(
        profiles.agg(pairs_among(total(col("copies"))).alias("all_pairs")),
        block_stats,
        pairs.agg(total(col("n_pairs")).alias("n_candidates")),
        matches.agg(avg(col("is_candidate").cast("int")).alias("recall")),
    )


def rule_contribution(records: DataFrame, model: MatchModel) -> DataFrame:
    """Count the pairs and links each rule finds, both in total and exclusive to that rule."""

    def hash_rule_keys(rule: Rule) -> Column:
        rule_keys = F.filter("keys", lambda key: key.startswith(f"{rule.rule_id}:"))
        return transform(rule_keys, lambda key: xxhash64(key))

    rules_by_name = {f"rule{index}": rule for index, rule in enumerate(model.rules)}
    key_hashes = {name: hash_rule_keys(rule) for name, rule in rules_by_name.items()}
    profiles = materialize(
        with_hashed_keys(build_keyed_profiles(records, model).withColumns(key_hashes))
    )
    rule_flags = {
        name: arrays_overlap(f"left_{name}", f"right_{name}") for name in rules_by_name
    }
    pairs = (
        generate_weighted_pairs(profiles)
        .withColumn("is_link", _is_link(model))
        .withColumns(rule_flags)
    )

    is_exclusive = sum((col(name).cast("int") for name in rules_by_name), lit(0)) == 1
    n_pairs = col("n_pairs")
    is_link = col("is_link")
    rule_stats = [
        struct(
            lit(rule.rule_id).cast("bigint").alias("rule_id"),
            total(n_pairs, col(name)).alias("n_pairs"),
            total(n_pairs, col(name) & is_exclusive).alias("n_pairs_only"),
            total(n_pairs, col(name) & is_link).alias("n_links"),
            total(n_pairs, col(name) & is_link & is_exclusive).alias("n_links_only"),
        )
        for name, rule in rules_by_name.items()
    ]
    pattern_counts = pairs.groupBy(*rules_by_name, "is_link").agg(
        F.sum(n_pairs).alias("n_pairs")
    )
    return pattern_counts.agg(array(*rule_stats).alias("rows")).select(inline("rows"))


def block_cap_impact(
    records: DataFrame, model: MatchModel, limits: Sequence[int]
) -> DataFrame:
    """Report the blocks, pairs and links each block size limit would drop, without applying it.

    Each record's blocks are sorted by ascending size, so a pair is generated in its smallest shared
    block. That block's size determines which limits retain the pair.
    """
    profiles = materialize(build_keyed_profiles(records, model))
    members = profiles.select("rec_no", "copies", explode("keys").alias("block_key"))
    block_sizes = members.groupBy("block_key").agg(F.sum("copies").alias("size"))
    block_sizes = materialize(block_sizes.where(col("size") > 1))
    sorted_keys = (
        join_lookup(members, block_sizes, ["block_key"])
        .groupBy("rec_no")
        .agg(sort_array(collect_list(struct("size", "block_key"))).alias("keys"))
    )
    pairs = (
        generate_weighted_pairs(
            materialize(profiles.drop("keys").join(sorted_keys, "rec_no"))
        )
        .withColumn("is_link", _is_link(model))
        .select("block_key.size", "n_pairs", "is_link", lit(0).alias("n_blocks"))
    )
    blocks = block_sizes.select("size", lit(0), lit(False), lit(1))

    size, n_pairs = col("size"), col("n_pairs")
    limit_stats = [
        struct(
            lit(limit).alias("size_limit"),
            total(col("n_blocks"), size > limit).alias("blocks_dropped"),
            total(n_pairs, size <= limit).alias("pairs_kept"),
            total(n_pairs, size > limit).alias("pairs_lost"),
            total(n_pairs, (size > limit) & col("is_link")).alias("links_lost"),
        )
        for limit in limits
    ]
    return (
        pairs.union(blocks)
        .agg(array(*limit_stats).alias("rows"))
        .select(inline("rows"))
    )


def find_unmatchable_records(
    records: DataFrame, model: MatchModel, keep_columns: Sequence[str]
) -> DataFrame:
    """Return records that lack a block key or a required field, listing all their missing fields."""
    fields = sorted(model.fields, key=lambda field: field.name)
    missing_fields = [
        when(col(field.view.column).isNull(), field.name) for field in fields
    ]
    required_fields = lit([field.name for field in fields if not field.has_missing])
    diagnostics = struct(
        F.size("keys").cast("bigint").alias("n_keys"),
        array_compact(array(*missing_fields)).alias("missing_fields"),
    )
    return (
        build_keyed_records(records, model, keep_columns)
        .select("rec_no", *keep_columns, inline(array(diagnostics)))
        .where((col("n_keys") == 0) | arrays_overlap("missing_fields", required_fields))
    )
