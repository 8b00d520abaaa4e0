"""Record linkage between two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from rollmatch.functions.arithmetic import prevent_inlining, is_distinct_from
from rollmatch.functions.features import MILLION, match_millionths
from rollmatch.functions.screening import may_exceed
from rollmatch.model import MATCH_THRESHOLD, MatchModel
from rollmatch.operators.joins import join_lookup, filter_by_ids, prefix_columns
from rollmatch.operators.pairs import generate_cross_candidates, filter_likely_pairs
from rollmatch.operators.profiles import (
    select_views,
    build_keyed_profiles,
    build_keyed_records,
)
from rollmatch.operators.tiling import expand_group_members
from rollmatch.session import materialize

PROFILE_PAIR_COLUMNS = ["left_id", "right_id", "left_copies", "right_copies"]


class ProfiledTable:
    """A table deduplicated into keyed profiles for matching, with a lookup back to its records.

    Records that differ in a ``keep`` column get separate profiles.
    """

    def __init__(
        self, records: DataFrame, model: MatchModel, keep: Sequence[str] = ()
    ) -> None:
        model.require_standalone_keys()
        self._records = records
        self._model = model
        self._keep = keep
        self.profiles = materialize(build_keyed_profiles(records, model, keep))

    def members(
        self, df: DataFrame, *id_columns: str, carried: Sequence[str] = ()
    ) -> DataFrame:
        """Return the member records of the profiles referenced by ``id_columns`` in ``df``.

        The result has ``rec_no``, ``profile_id``, the profile's ``copies`` and the ``carried``
        columns.
        """
        views = select_views(self._records, self._model, [*self._keep, *carried])
        join_keys = [*self._model.view_columns, *self._keep]
        referenced_profiles = filter_by_ids(self.profiles, df, *id_columns)
        lookup = referenced_profiles.select(
            *join_keys, col("rec_no").alias("profile_id"), "copies"
        )
        return join_lookup(views, lookup, join_keys).select(
            "rec_no", "profile_id", "copies", *carried
        )


def expand_to_record_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Expand profile pairs into all pairs of their member records, including member columns."""
    for side, members in (("left", left), ("right", right)):
        profile_col = f"{side}_profile_id"
        pairs = pairs.withColumnRenamed(f"{side}_id", profile_col)
        pairs = expand_group_members(
            pairs,
            profile_col,
            f"{side}_copies",
            prefix_columns(members, side),
            f"{side}_id",
        )
    return pairs


def find_renumbered_matches(
    left: ProfiledTable,
    right: ProfiledTable,
    model: MatchModel,
    number_col: str,
    threshold: float,
) -> DataFrame:
    """Return the record pairs with ``p`` above ``threshold`` that differ in ``number_col``.

    Both tables must include ``number_col`` in ``keep``, so that pairs can be filtered before they
    are expanded.
    """
    pairs = generate_cross_candidates(left.profiles, right.profiles)
    renumbered = pairs.where(
        is_distinct_from(f"left_{number_col}", f"right_{number_col}")
    )
    matches = materialize(
        filter_likely_pairs(renumbered, model, threshold).select(
            *PROFILE_PAIR_COLUMNS, "p"
        )
    )
    members = left.members(matches, "left_id"), right.members(matches, "right_id")
    return expand_to_record_pairs(matches, *members).select("left_id", "right_id", "p")


def _top_two_per_group(
    df: DataFrame, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the first two rows of each group.

    Spark applies the window group limit in each task before the shuffle, so large groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where("place <= 2").drop("place")


def _rank_candidates(
    left: ProfiledTable, right: ProfiledTable, model: MatchModel, threshold: float
) -> DataFrame:
    """Return the left profiles with ``n_candidates`` and their top two matches as ``best``."""
    p_if_viable = when(may_exceed(model, threshold), match_millionths(model) / MILLION)
    link = when(col("p") > threshold, struct("right_id", "p"))
    counts_by_link = materialize(
        generate_cross_candidates(left.profiles, right.profiles)
        .withColumn("p", prevent_inlining(p_if_viable))
        .groupBy(col("left_id").alias("rec_no"), link.alias("link"))
        .agg(F.sum("right_copies").alias("n_candidates"))
    )
    links = counts_by_link.where("link IS NOT NULL").select("rec_no", "link.*")
    top_members = _top_two_per_group(
        right.members(links, "right_id"), "profile_id", "rec_no"
    )
    matches = links.join(
        top_members.selectExpr("profile_id right_id", "rec_no match_id"), "right_id"
    )
    top_matches = (
        _top_two_per_group(matches, "rec_no", desc("p"), "match_id")
        .groupBy("rec_no")
        .agg(sort_array(collect_list(struct(-col("p"), "match_id", "p"))).alias("best"))
    )
    counts = counts_by_link.groupBy("rec_no").agg(
        F.sum("n_candidates").alias("n_candidates")
    )
    return (
        left.profiles.join(counts, "rec_no", "left")
        .join(top_matches, "rec_no", "left")
        .drop("rec_no")
    )


def find_best_matches(
    incoming: DataFrame,
    register: DataFrame,
    model: MatchModel,
    number_col: str,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Return each incoming record's ``n_candidates`` and best register match above ``threshold``.

    A register record with the same ``rec_no`` is a previous version of the record, not a candidate.
    Such self-matches cannot be detected at profile level, so each profile keeps its top two matches
    and self-matches are excluded at the end.
    """
    tables = ProfiledTable(incoming, model), ProfiledTable(register, model)
    ranked_candidates = _rank_candidates(*tables, model, threshold)
    previous_versions = build_keyed_records(filter_by_ids(register, incoming), model)
    n_self_matches = coalesce(arrays_overlap("keys", "old_keys"), lit(False)).cast(
        "int"
    )
    best_match = get(
        F.filter("best", lambda candidate: candidate.match_id != col("rec_no")), 0
    )
    matched = materialize(
        join_lookup(
            select_views(incoming, model, [number_col]),
            ranked_candidates,
            model.view_columns,
        )
        .join(
            previous_versions.selectExpr("rec_no", "keys AS old_keys"), "rec_no", "left"
        )
        .select(
            "rec_no",
            number_col,
            (coalesce("n_candidates", lit(0)) - n_self_matches).alias("n_candidates"),
            best_match.match_id.alias("match_id"),
            best_match.p.alias("p"),
        )
    )
    match_numbers = prefix_columns(
        filter_by_ids(register.select("rec_no", number_col), matched, "match_id"),
        "match",
    )
    has_new_number = when(
        col("match_id").isNotNull(), is_distinct_from(number_col, f"match_{number_col}")
    )
    return matched.join(match_numbers, "match_id", "left").select(
        "rec_no", "n_candidates", "match_id", "p", has_new_number.alias("new_number")
    )
