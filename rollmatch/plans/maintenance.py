"""Incremental updates that keep stored tables in sync with changes to the register.

Each update rewrites only the affected buckets and is safe to retry after a failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from rollmatch.functions.arithmetic import is_distinct_from, ordered_id_pair
from rollmatch.functions.features import to_millionths
from rollmatch.model import MATCH_THRESHOLD, MatchModel, Rule
from rollmatch.operators.blocking import block_keys
from rollmatch.operators.changes import is_delete, latest_changes, filter_newer_changes
from rollmatch.operators.clustering import self_match_score_millionths
from rollmatch.operators.components import symmetrize_edges, connected_components
from rollmatch.operators.joins import join_pair_records, join_lookup, filter_by_ids
from rollmatch.operators.labels import PAIR_COLUMNS
from rollmatch.operators.pairs import (
    generate_cross_candidates,
    find_links,
    filter_likely_pairs,
)
from rollmatch.operators.profiles import select_views, with_hashed_keys, with_block_keys
from rollmatch.session import materialize
from rollmatch.sources.keyed_tables import KeyedTable


class StoredRegister:
    """A register that stores each record's latest change, including tombstones for deletes.

    This prevents a late-arriving older change from overwriting a newer one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["rec_no"])

    def start_from(self, records: DataFrame) -> None:
        """Overwrite the register with ``records`` as an initial snapshot with no changes applied."""
        initial_metadata = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
            "op": lit("insert"),
        }
        self.table.replace(records.withColumns(initial_metadata))

    def merge(self, changes: DataFrame, batch_id: str = "") -> None:
        """Apply ``changes`` atomically; they may contain duplicates and arrive out of order."""
        latest_df = latest_changes(changes.select(self.table.read().columns))
        applied_df = self.table.matching(changes).where(col("change_id").isNotNull())
        self.table.upsert(filter_newer_changes(latest_df, applied_df), batch=batch_id)

    def records(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the non-deleted records, each with its ``last_change_id`` if it has one.

        If ``keys_df`` is given, only the records matching its ``rec_no`` values are looked up.
        """
        stored_df = (
            self.table.read() if keys_df is None else self.table.matching(keys_df)
        )
        active_df = stored_df.where(~is_delete()).drop("changed_at", "op")
        return active_df.withColumnRenamed("change_id", "last_change_id")


def update_blocking_map(
    table: KeyedTable, latest_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Recompute block keys for changed records; return the keys added or removed (``effect``)."""
    MatchModel(rules=tuple(rules)).require_standalone_keys()
    stored_keys = (
        table.matching(latest_df)
        if table.keys[0] == "rec_no"
        else filter_by_ids(table.read(), latest_df)
    )
    old_keys = stored_keys.withColumn("sign", lit(-1))
    new_keys = block_keys(latest_df.where(~is_delete()), rules).withColumn(
        "sign", lit(1)
    )
    net_changes = (
        old_keys.unionByName(new_keys)
        .groupBy(*table.keys)
        .agg(F.sum("sign").alias("sign"))
    )
    changed_keys = materialize(net_changes.where(col("sign") != 0))
    is_added = col("sign") > 0
    table.upsert(
        changed_keys.where(is_added).drop("sign"), removed=changed_keys.where(~is_added)
    )
    effect = when(is_added, "added").otherwise("removed")
    return changed_keys.select("block_key", "rec_no", effect.alias("effect"))


class StoredComponents:
    """Stored links and connected components, maintained incrementally as the register changes.

    Links connect profiles, which are keyed by a hash of their values. A link therefore stays valid
    regardless of which records have those values. A change needs scoring only if it introduces a
    new profile, and exact duplicates need no links between them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: MatchModel,
        threshold: float = MATCH_THRESHOLD,
    ) -> None:
        model.require_standalone_keys()
        self.model = model
        self.threshold = threshold
        self.profiles = KeyedTable(spark, f"{folder}/profiles", ["profile"])
        self.links = KeyedTable(spark, f"{folder}/links", PAIR_COLUMNS)
        self.components = KeyedTable(spark, f"{folder}/components", ["rec_no"])

    def start_from(self, records: DataFrame) -> None:
        """Overwrite the tables with the links and components computed from ``records``."""
        members = materialize(self._with_profile(records))
        profiles = self.profiles.replace(self._keyed(members).drop("keys"))
        matched_pairs = find_links(self._as_nodes(profiles), self.model, self.threshold)
        links = self.links.replace(matched_pairs.select(PAIR_COLUMNS))
        self.components.replace(self._connect(members, profiles, links))

    def update(self, latest_df: DataFrame) -> DataFrame:
        """Apply each record's latest change and return the records whose component changed."""
        upserts = materialize(self._with_profile(latest_df.where(~is_delete())))
        self._link_new_profiles(upserts)
        links = self.links.read()
        before_df = materialize(self._affected(latest_df, upserts, links))
        unchanged_members = before_df.join(latest_df, "rec_no", "left_anti").select(
            "rec_no", "profile"
        )
        members = materialize(
            unchanged_members.union(upserts.select("rec_no", "profile"))
        )
        after_df = materialize(self._connect(members, self.profiles.read(), links))
        self.components.upsert(after_df, removed=latest_df)
        self._forget(
            before_df.join(after_df, "profile", "left_anti")
            .select("profile")
            .distinct(),
            links,
        )

        old_components = before_df.select(
            "rec_no", col("component_id").alias("old_component")
        )
        new_components = after_df.select(
            "rec_no", col("component_id").alias("new_component")
        )
        return old_components.join(new_components, "rec_no", "full").where(
            is_distinct_from("old_component", "new_component")
        )

    def _link_new_profiles(self, upserts: DataFrame) -> None:
        """Score profiles that are not yet stored, writing their links before the profiles."""
        stored_profiles = self.profiles.read()
        new_profiles = materialize(
            self._keyed(upserts.join(stored_profiles, "profile", "left_anti"))
        )
        new_nodes = self._as_nodes(new_profiles)
        all_nodes = self._as_nodes(stored_profiles).union(new_nodes)
        candidates = generate_cross_candidates(new_nodes, all_nodes).where(
            "left_id != right_id"
        )
        matched_pairs = filter_likely_pairs(candidates, self.model, self.threshold)
        self.links.upsert(matched_pairs.select(*ordered_id_pair()).distinct())
        self.profiles.upsert(new_profiles.select(stored_profiles.columns))

    def _affected(
        self, latest_df: DataFrame, upserts: DataFrame, links: DataFrame
    ) -> DataFrame:
        """Return the stored rows of components that a changed record leaves, duplicates or links to."""
        stored_components = self.components.read()
        neighbours = symmetrize_edges(links).toDF("profile", "neighbour")
        linked_profiles = neighbours.join(upserts, "profile", "left_semi").select(
            "neighbour"
        )
        linked_members = stored_components.join(
            upserts.select("profile").union(linked_profiles), "profile", "left_semi"
        )
        affected_members = stored_components.join(
            latest_df, "rec_no", "left_semi"
        ).unionByName(linked_members)
        return join_lookup(
            stored_components,
            affected_members.select("component_id").distinct(),
            ["component_id"],
        )

    def _with_profile(self, records: DataFrame) -> DataFrame:
        values_json = to_json(struct(*self.model.view_columns))
        return select_views(records, self.model).withColumn(
            "profile", unhex(sha2(values_json, 224))
        )

    def _keyed(self, members: DataFrame) -> DataFrame:
        keyed_profiles = with_block_keys(
            members.drop("rec_no").distinct(), self.model.rules
        )
        is_self_match = self_match_score_millionths(self.model) > to_millionths(
            self.threshold
        )
        return keyed_profiles.withColumn("copies_link", is_self_match)

    def _as_nodes(self, profiles: DataFrame) -> DataFrame:
        """Recompute block keys, which are not stored because they are larger than their source values."""
        views = profiles.select(
            col("profile").alias("rec_no"), *self.model.view_columns
        )
        return materialize(with_hashed_keys(with_block_keys(views, self.model.rules)))

    @staticmethod
    def _connect(
        members: DataFrame, profiles: DataFrame, links: DataFrame
    ) -> DataFrame:
        """Compute connected components of ``members``, which must include every record they link to."""
        representatives = materialize(
            members.groupBy("profile").agg(F.min("rec_no").alias("first_id"))
        )
        edges = join_pair_records(
            links, representatives.withColumnRenamed("profile", "rec_no")
        )
        components = connected_components(
            edges.select("left_first_id", "right_first_id").toDF(*PAIR_COLUMNS)
        )
        self_match_component_id = when(col("copies_link"), col("first_id"))
        profile_components = (
            representatives.join(profiles.select("profile", "copies_link"), "profile")
            .join(
                components.withColumnRenamed("rec_no", "first_id"), "first_id", "left"
            )
            .select(
                "profile",
                coalesce("component_id", self_match_component_id).alias("component_id"),
            )
        )
        return join_lookup(members, profile_components, ["profile"]).select(
            "rec_no",
            "profile",
            coalesce("component_id", "rec_no").alias("component_id"),
        )

    def _forget(self, orphaned_profiles: DataFrame, links: DataFrame) -> None:
        """Delete profiles that no record references any more, along with their links."""
        orphaned_profiles = materialize(orphaned_profiles)
        link_endpoints = links.select(
            "*", explode(array(*PAIR_COLUMNS)).alias("profile")
        )
        self.profiles.upsert(self.profiles.read().limit(0), removed=orphaned_profiles)
        self.links.upsert(
            links.limit(0), removed=link_endpoints.join(orphaned_profiles, "profile")
        )
