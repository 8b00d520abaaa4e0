"""Exact string similarity self-join by edit distance.

If a string is split into k + 2 segments, k edits leave at least two segments intact, each shifted
by at most the number of preceding edits (based on Li, Deng, Wang and Feng, "Pass-Join", 2011).
Strings are indexed by every pair of segments and probed with every possible alignment of that pair.
Using two segments per signature keeps join groups small even when individual first names and
surnames are very common.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from rollmatch.functions.arithmetic import (
    prevent_inlining,
    is_distinct_from,
    ordered_id_pair,
)
from rollmatch.functions.literals import explode_literal_rows
from rollmatch.functions.text import fold, is_blank, lower_case
from rollmatch.operators.joins import join_pair_records, join_lookup
from rollmatch.operators.linking import PROFILE_PAIR_COLUMNS, expand_to_record_pairs
from rollmatch.operators.profiles import collapse_to_profiles
from rollmatch.operators.tiling import (
    expand_group_members,
    pairs_across,
    tiled_self_join,
)
from rollmatch.session import materialize


def _enumerate_alignments(max_edits: int) -> list[tuple[int, ...]]:
    """List possible alignments: two intact segments, their shifts, and the length difference."""
    segments = range(max_edits + 2)
    alignments = set()
    for first, second in combinations(segments, 2):
        edited_segments = [
            segment for segment in segments if segment not in (first, second)
        ]
        for length_deltas in product(
            range(-max_edits, max_edits + 1), repeat=len(edited_segments)
        ):
            if sum(map(abs, length_deltas)) <= max_edits and sum(length_deltas) >= 0:
                first_shift, second_shift = (
                    sum(
                        delta
                        for segment, delta in zip(edited_segments, length_deltas)
                        if segment < intact_segment
                    )
                    for intact_segment in (first, second)
                )
                alignments.add(
                    (first, first_shift, second, second_shift, sum(length_deltas))
                )
    return sorted(alignments)


def _build_segment_signatures(
    texts: DataFrame,
    group_columns: Sequence[str],
    alignments: Sequence[tuple],
    n_segments: int,
) -> DataFrame:
    """For each string and alignment, hash the two segments a shorter match would contain."""
    alignment_columns = ["first", "first_shift", "second", "second_shift", "longer"]
    shorter_length = col("length") - col("longer")

    def extract_segment(name: str) -> Column:
        start, end = (
            floor((col(name) + offset) * shorter_length / n_segments)
            for offset in (0, 1)
        )
        position = start + col(f"{name}_shift") + 1
        return substring("text", position.cast("int"), (end - start).cast("int"))

    signature = xxhash64(
        *group_columns,
        shorter_length,
        "first",
        "second",
        extract_segment("first"),
        extract_segment("second"),
    )
    return (
        texts.select("*", length("text").alias("length"))
        .select(
            "*",
            explode_literal_rows(alignments, **dict.fromkeys(alignment_columns, "int")),
        )
        .select("rec_no", signature.alias("signature"))
    )


def edit_distance_self_join(
    texts: DataFrame, group_columns: Sequence[str], max_edits: int
) -> DataFrame:
    """Return row pairs with equal ``group_columns`` and ``text`` within ``max_edits`` edits."""
    unshifted = [
        (first, 0, second, 0, 0)
        for first, second in combinations(range(max_edits + 2), 2)
    ]
    shifted = [
        alignment
        for alignment in _enumerate_alignments(max_edits)
        if alignment not in unshifted
    ]
    index, probes = (
        _build_segment_signatures(texts, group_columns, alignments, max_edits + 2)
        for alignments in (unshifted, shifted)
    )
    candidates = (
        tiled_self_join(index, ["signature"])
        .union(pairs_across(index, probes, ["signature"]).where("left_id != right_id"))
        .select(*ordered_id_pair())
        .distinct()
    )
    pairs = join_pair_records(candidates, texts)
    for name in group_columns:
        pairs = pairs.where(col(f"left_{name}") == col(f"right_{name}"))
    edit_distance = prevent_inlining(levenshtein("left_text", "right_text", max_edits))
    return pairs.withColumn("edits", edit_distance).where(col("edits") >= 0)


def find_similar_name_pairs(
    records: DataFrame,
    group_column: str,
    name_column: str,
    number_column: str,
    max_edits: int,
) -> DataFrame:
    """Find record pairs in the same group with similar normalized names and different numbers.

    The similarity join runs on distinct names. Name pairs are then expanded to their numbers, and
    only pairs with different numbers are expanded to records, so cost scales with the output size.
    """
    normalized = records.where(
        ~is_blank(col(group_column)) & ~is_blank(col(name_column))
    ).select(
        "rec_no",
        group_column,
        fold(col(name_column)).alias("text"),
        lower_case(col(number_column)).alias("number"),
    )
    profiles = materialize(collapse_to_profiles(normalized))
    distinct_names = materialize(
        collapse_to_profiles(profiles.select("rec_no", group_column, "text"))
    )

    pairs = edit_distance_self_join(distinct_names, [group_column], max_edits).select(
        col(f"left_{group_column}").alias(group_column),
        "edits",
        *(col(f"{side}_id").alias(f"{side}_name") for side in ("left", "right")),
        *(col(f"{side}_copies").alias(f"{side}_holders") for side in ("left", "right")),
    )
    with_name_ids = join_lookup(
        profiles,
        distinct_names.toDF(group_column, "text", "name", "holders"),
        [group_column, "text"],
    )
    for side in ("left", "right"):
        side_profiles = with_name_ids.select(
            "name", "holders", "rec_no", "number", "copies"
        ).toDF(
            *(
                f"{side}_{column}"
                for column in ("name", "holders", "id", "number", "copies")
            )
        )
        pairs = expand_group_members(
            pairs, f"{side}_name", f"{side}_holders", side_profiles, f"{side}_id"
        )
    same_name_pairs = tiled_self_join(profiles, [group_column, "text"]).withColumn(
        "edits", lit(0)
    )

    number_columns = ["left_number", "right_number"]
    columns = [*PROFILE_PAIR_COLUMNS, *number_columns, group_column, "edits"]
    profile_pairs = (
        pairs.select(columns)
        .union(same_name_pairs.select(columns))
        .where(is_distinct_from(*number_columns))
    )
    join_keys = [group_column, "text", "number"]
    members = join_lookup(
        normalized, profiles.withColumnRenamed("rec_no", "profile_id"), join_keys
    )
    members = materialize(members.drop(*join_keys))
    return expand_to_record_pairs(profile_pairs, members, members).select(
        *ordered_id_pair(), group_column, "edits"
    )
