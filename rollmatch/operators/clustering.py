"""Resolve records into links, connected components and clusters with per-member confidence scores.

Graph nodes are profiles. Collapsing exact duplicates first does not change the result as long as no
record scores higher with another record than with its own duplicate: duplicates then tie in every
merge decision and always end up in the same cluster. If the model has a positive weight, each
record remains a separate profile.

Most components are cliques: all profiles are pairwise linked, so every mean score exceeds the
threshold and the component forms a single cluster. Only non-clique ("loose") components need the
graph algorithms.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    when,
)

from rollmatch.functions.features import MILLION, match_millionths, to_millionths
from rollmatch.functions.predicates import meets_conditions
from rollmatch.model import MATCH_THRESHOLD, MatchModel
from rollmatch.operators.components import symmetrize_edges, connected_components
from rollmatch.operators.joins import (
    KeyFilter,
    join_pair_records,
    broadcast_if_small,
    fits_broadcast,
    join_lookup,
    filter_by_ids,
    with_group_aggregates,
    with_id_flag,
)
from rollmatch.operators.linkage import EDGE_COLUMNS, average_linkage
from rollmatch.operators.pairs import (
    generate_candidate_pairs,
    prefilter_candidate_pairs,
    score_pairs,
)
from rollmatch.operators.profiles import (
    collapse_to_profiles,
    select_views,
    digest_columns,
    with_conditions,
    with_hashed_keys,
    with_block_keys,
)
from rollmatch.session import materialize, measure


def build_graph_nodes(
    records: DataFrame, model: MatchModel, extra_key_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one node per profile if the model allows deduplication, otherwise one per record.

    Records that differ in any of ``extra_key_columns`` are not treated as duplicates.
    """
    views = select_views(records, model, extra_key_columns)
    if model.favours_copies:
        return collapse_to_profiles(views)
    return views.withColumn("copies", lit(1).cast("bigint"))


def self_match_score_millionths(model: MatchModel) -> Column:
    """Score a row against its exact duplicate. Rows with no block key are never compared and get 0."""
    return when(size("keys") > 0, match_millionths(model, ("", ""))).otherwise(0)


def aggregate_edges(edges: DataFrame, *group_columns: str) -> DataFrame:
    """Compute edge statistics for each profile.

    ``degree`` counts adjacent profiles and ``reached`` counts their records. ``total`` and
    ``weakest`` are the sum and minimum of the scores against those records. ``circle`` is a hash of
    the closed neighbourhood (the profile and its neighbours), and ``first_id`` is its minimum id.
    ``group_columns`` must be constant across all edges of a profile.
    """
    neighbour_copies = "if(rec_no = left_id, right_copies, left_copies)"
    agg_exprs = [
        "count(*) AS degree",
        f"sum({neighbour_copies}) AS reached",
        f"sum({neighbour_copies} * millionths) AS total",
        "min(millionths) AS weakest",
        "least(rec_no, min(other_id)) AS first_id",
        "xxhash64(rec_no) ^ bit_xor(xxhash64(other_id)) AS circle",
    ]
    return (
        symmetrize_edges(edges, *EDGE_COLUMNS, *group_columns)
        .groupBy("rec_no", *group_columns)
        .agg(*map(expr, agg_exprs))
    )


class _LinkGraph:
    """Graph of linked profiles, split into cliques and non-clique (loose) components."""

    def __init__(self, links: DataFrame) -> None:
        # A component is a clique if all its profiles share the same closed neighbourhood. n such
        # profiles have n(n-1)/2 links, so window partitions stay around sqrt(input size) at most.
        n_same_neighbourhood = count("*").over(
            Window.partitionBy("circle", "first_id", "degree")
        )
        self._nodes, (self.n_nodes, n_loose, loose_degree_sum) = measure(
            aggregate_edges(links)
            .withColumn("is_loose", n_same_neighbourhood <= col("degree"))
            .drop("circle"),
            count("*"),
            count_if("is_loose"),
            F.sum(when(col("is_loose"), col("degree"))),
        )
        loose_ids = self._nodes.where("is_loose").selectExpr("rec_no AS left_id")
        loose_links = links.join(
            broadcast_if_small(loose_ids, n_loose), "left_id", "left_semi"
        )
        loose_components, (self.largest_loose,) = measure(
            connected_components(loose_links, loose_degree_sum // 2), F.max("n_nodes")
        )
        self.loose = broadcast_if_small(loose_components.drop("n_nodes"), n_loose)
        self.cliques = self._nodes.where("NOT is_loose")
        can_broadcast = fits_broadcast(self.loose, n_loose)
        self._loose_filter = (
            None
            if can_broadcast
            else KeyFilter(loose_components.select("rec_no"), n_loose)
        )

    def in_loose_components(self, profiles: DataFrame) -> DataFrame:
        """Return profiles in loose components with ``component_id``, without shuffling the rest."""
        prefiltered = (
            self._loose_filter.apply(profiles) if self._loose_filter else profiles
        )
        return prefiltered.join(self.loose, "rec_no")

    def with_link_flag(self, profiles: DataFrame) -> DataFrame:
        """Add ``is_linked``, which is true if the profile is linked to another profile."""
        return with_id_flag(profiles, self._nodes, "is_linked")

    def components(self) -> DataFrame:
        """Return each linked profile's ``component_id`` and adjacent record count (``reached``)."""
        return self._nodes.join(self.loose, "rec_no", "left").selectExpr(
            "rec_no", "coalesce(component_id, first_id) AS component_id", "reached"
        )


class Resolution:
    """Entity resolution for one table and one model. Each stage is computed on first use.

    ``covered_blocks`` (``rec_no``, ``sorted_ids``) supplies precomputed blocks; if omitted, the
    model's rules are applied on the fly. Methods that accept ``keep_columns`` pass those record
    columns through to the output.
    """

    # Additional deduplication key columns that the model itself does not read.
    _apart: Sequence[str] = ()

    def __init__(
        self,
        records: DataFrame,
        model: MatchModel,
        threshold: float = MATCH_THRESHOLD,
        covered_blocks: DataFrame | None = None,
    ) -> None:
        model.require_columns(records.columns)
        model.require_weights()
        self.records = records
        self.model = model
        self.threshold = threshold
        self._covered_blocks = covered_blocks

    def components(self, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Return every record with ``component_id``, the minimum id in its connected component."""
        assigned = self._to_records(self._graph.components(), keep_columns)
        return assigned.select("rec_no", *keep_columns, _group_id("component_id"))

    def linked_records(self) -> DataFrame:
        """Return each linked record with its ``component_id``, ``component_size`` and ``n_links``."""
        loose_profiles = self._graph.in_loose_components(self._profiles)
        with_sizes = with_group_aggregates(
            loose_profiles, ["component_id"], F.sum("copies").alias("size")
        )
        profile_stats = self._graph.components().join(
            with_sizes.select("rec_no", "size"), "rec_no", "left"
        )
        return self._to_records(profile_stats, plural_only=True).select(
            "rec_no",
            _group_id("component_id"),
            expr("coalesce(size, n_tied + 1) AS component_size"),
            col("n_tied").alias("n_links"),
        )

    def clusters(self, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Return every record with ``anchor_id`` (its cluster's minimum id) and ``cluster_size``.

        ``score`` and ``least_p`` are the mean and minimum match probability against the other
        members, counting pairs that share no block as 0. Both are null for singletons.
        """
        return _compute_member_scores(
            self._to_records(self._cluster_facts, keep_columns), keep_columns
        )

    def members(self, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Return the same output as ``clusters``, excluding singletons."""
        return _compute_member_scores(
            self._to_records(self._cluster_facts, keep_columns, plural_only=True),
            keep_columns,
        )

    def possible_anchors(self, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Return the anchors of all ``members``, plus a few false positives, without joining on id."""
        duplicate_profiles, _ = self._copied
        anchor_ids = self._cluster_facts.where("rec_no = anchor_id").select("rec_no")
        records = self.records.select("rec_no", *keep_columns)
        flagged = with_id_flag(
            records,
            anchor_ids.union(duplicate_profiles.select("profile_id")),
            "may_anchor",
        )
        return flagged.where("may_anchor").drop("may_anchor")

    @cached_property
    def _profiles(self) -> DataFrame:
        profiles = build_graph_nodes(self.records, self.model, self._apart)
        if self._covered_blocks is None:
            keyed = with_hashed_keys(with_block_keys(profiles, self.model.rules))
        else:
            stored_keys = self._covered_blocks.selectExpr(
                "rec_no", "sorted_ids AS keys"
            )
            keyed = self._with_rule_tests(profiles).join(stored_keys, "rec_no")
        return materialize(
            keyed.withColumn("own_millionths", self_match_score_millionths(self.model))
        )

    def _with_rule_tests(self, profiles: DataFrame) -> DataFrame:
        """Add the columns used to check whether a rule covers two profiles in a stored block."""
        return with_conditions(profiles, self.model.rules)

    def _loose_profiles(self) -> DataFrame:
        return self._graph.in_loose_components(self._profiles)

    @cached_property
    def _scored(self) -> DataFrame:
        """The materialized pairs scored during the link search."""
        return materialize(self._likely_edges())

    def _likely_edges(self) -> DataFrame:
        """Return scored edges between profiles, a superset of the links."""
        return prefilter_candidate_pairs(
            self._profiles, self.model, self.threshold
        ).select(EDGE_COLUMNS)

    @cached_property
    def _graph(self) -> _LinkGraph:
        return _LinkGraph(
            self._scored.where(col("millionths") / MILLION > self.threshold)
        )

    def _loose_edges(self) -> DataFrame:
        """Return all candidate pairs within loose components, as low scores also affect the mean.

        Only pairs skipped by the link search are scored here. Blocks are split by component and
        recounted, since most then become singletons or duplicates of another block.
        """
        graph = self._graph
        pair_keys = ["left_id", "right_id"]
        scored_edges, (n_scored,) = measure(
            join_pair_records(self._scored, graph.loose)
            .where("left_component_id = right_component_id")
            .select("left_component_id", *EDGE_COLUMNS),
            count("*"),
        )
        component_keys = expr(
            "sort_array(transform(keys, key -> xxhash64(component_id, key)))"
        )
        profiles = materialize(
            self._loose_profiles().withColumn("keys", component_keys)
        )
        # Use XOR because a plain equality would become a join key and reshuffle both sides.
        is_same_component = expr("(left_component_id ^ right_component_id) = 0")
        pairs = generate_candidate_pairs(profiles).where(is_same_component)
        pairs = pairs.withColumnRenamed("left_component_id", "component_id")
        unscored_pairs = pairs.join(
            broadcast_if_small(scored_edges.select(pair_keys), n_scored),
            pair_keys,
            "left_anti",
        )
        return (
            score_pairs(unscored_pairs, self.model)
            .select("component_id", *EDGE_COLUMNS)
            .union(scored_edges)
        )

    @cached_property
    def _cluster_facts(self) -> DataFrame:
        """Intra-cluster edge statistics for each profile in a multi-profile cluster.

        ``size`` is null for cliques, where it can be derived from any member's link count.
        """
        graph = self._graph
        cluster_edges = average_linkage(
            self._loose_edges(), self.threshold, graph.largest_loose
        )
        columns = ["rec_no", "anchor_id", "size", "reached", "total", "weakest"]
        loose_stats = materialize(
            aggregate_edges(cluster_edges, "anchor_id", "size").select(columns)
        )
        clique_stats = graph.cliques.selectExpr(
            "*", "first_id AS anchor_id", "NULL AS size"
        )
        return loose_stats.union(clique_stats.select(columns))

    @property
    def _digest(self) -> dict[str, Column]:
        return digest_columns([*self.model.view_columns, *self._apart])

    @cached_property
    def _copied(self) -> tuple[DataFrame, KeyFilter]:
        """Multi-record profiles keyed by digest, and a key filter that accepts their records."""
        threshold_millionths = to_millionths(self.threshold)
        digest = self._digest
        duplicate_profiles = self._profiles.where("copies > 1").withColumns(digest)
        duplicate_profiles, (n_duplicate_profiles,) = measure(
            duplicate_profiles.selectExpr(
                *digest,
                "rec_no AS profile_id",
                "own_millionths",
                f"if(own_millionths > {threshold_millionths}, copies - 1, 0) AS other_copies",
            ),
            count("*"),
        )
        return duplicate_profiles, KeyFilter(
            duplicate_profiles.select(min(digest)), n_duplicate_profiles
        )

    def _with_profiles(
        self, keep_columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split records into possibly linked ones, with their ``profile_id``, and singletons.

        Only duplicates need a join to find their profile; any other record is its own profile.
        """
        duplicate_profiles, duplicate_filter = self._copied
        digest = self._digest
        views = select_views(
            self.records, self.model, [*keep_columns, *self._apart]
        ).withColumns(digest)
        rows = views.select("rec_no", *keep_columns, *digest)
        unique_rows = self._graph.with_link_flag(duplicate_filter.rejected(rows))
        candidates = (
            join_lookup(
                duplicate_filter.apply(rows), duplicate_profiles, list(digest), "left"
            )
            .unionByName(unique_rows.where("is_linked"), allowMissingColumns=True)
            .withColumn("profile_id", coalesce("profile_id", "rec_no"))
            .fillna(0, ["own_millionths", "other_copies"])
            .drop(*digest, "is_linked")
        )
        return candidates, unique_rows.where("NOT is_linked").select(
            "rec_no", *keep_columns
        )

    def _to_records(
        self,
        profile_stats: DataFrame,
        keep_columns: Sequence[str] = (),
        plural_only: bool = False,
    ) -> DataFrame:
        """Join the statistics of linked profiles back to their records.

        ``other_copies`` counts the exact duplicates a record is linked to, and ``n_tied`` adds the
        records adjacent to its profile (``reached``). Singletons have null ``n_tied`` and
        ``profile_id``, and are dropped if ``plural_only`` is set.
        """
        profile_stats = profile_stats.withColumnRenamed("rec_no", "profile_id")
        profile_stats = broadcast_if_small(profile_stats, self._graph.n_nodes)
        candidates, singletons = self._with_profiles(keep_columns)
        joined = join_lookup(candidates, profile_stats, ["profile_id"], "left")
        joined = joined.withColumn(
            "n_tied", expr("coalesce(reached, 0) + other_copies")
        )
        has_neighbours = col("n_tied") > 0
        if plural_only:
            return joined.where(has_neighbours)
        masked_columns = {
            name: when(has_neighbours, col(name)) for name in ("n_tied", "profile_id")
        }
        return joined.withColumns(masked_columns).unionByName(
            singletons, allowMissingColumns=True
        )


class IndexedResolution(Resolution):
    """A ``Resolution`` over stored blocks that uses a prebuilt index for similarity rules.

    ``indexed`` holds the record views after ``with_index``, one row per ``rec_no``. Word vectors
    are wide, so they are excluded from the block join and looked up only for pairs that need them.
    """

    def __init__(
        self,
        records: DataFrame,
        model: MatchModel,
        threshold: float,
        covered_blocks: DataFrame,
        indexed: DataFrame,
    ) -> None:
        super().__init__(records, model, threshold, covered_blocks)
        self._indexed = indexed

    def _conditions(self, indexed: DataFrame) -> DataFrame:
        return materialize(
            with_block_keys(indexed, self.model.rules).select("rec_no", "conditions")
        )

    def _with_rule_tests(self, profiles: DataFrame) -> DataFrame:
        plain_rules = [rule for rule in self.model.rules if not rule.needs_index]
        return with_hashed_keys(
            with_block_keys(profiles, plain_rules)
        ).withColumnRenamed("keys", "plain_keys")

    def _loose_profiles(self) -> DataFrame:
        conditions = self._conditions(self._graph.in_loose_components(self._indexed))
        return super()._loose_profiles().drop("plain_keys").join(conditions, "rec_no")

    def _likely_edges(self) -> DataFrame:
        """Return pairs covered by a non-indexed rule, plus links covered by a similarity rule."""
        is_plain = arrays_overlap("left_plain_keys", "right_plain_keys").alias(
            "is_plain"
        )
        candidates = prefilter_candidate_pairs(
            self._profiles, self.model, self.threshold
        )
        candidates = materialize(candidates.select(*EDGE_COLUMNS, is_plain))
        unverified = candidates.where("NOT is_plain").where(
            col("millionths") / MILLION > self.threshold
        )
        conditions = self._conditions(
            filter_by_ids(self._indexed, unverified, "left_id", "right_id")
        )
        joined = join_pair_records(unverified, conditions)
        verified = joined.where(meets_conditions(joined))
        return (
            candidates.where("is_plain")
            .select(EDGE_COLUMNS)
            .union(verified.select(EDGE_COLUMNS))
        )


def _group_id(column: str) -> Column:
    """Return the id in ``column``, falling back to ``profile_id`` and then to ``rec_no``."""
    return coalesce(column, "profile_id", "rec_no").alias(column)


def _compute_member_scores(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Compute each record's scores from its edges to other profiles and to its own duplicates."""
    n_other_members = expr("coalesce(size - 1, n_tied)")
    score_sum = expr("coalesce(total, 0) + other_copies * own_millionths")
    min_score = expr("least(weakest, if(other_copies > 0, own_millionths, NULL))")
    return df.select(
        "rec_no",
        *keep_columns,
        _group_id("anchor_id"),
        coalesce(n_other_members + 1, lit(1)).alias("cluster_size"),
        (score_sum / (n_other_members * MILLION)).alias("score"),
        (when(col("n_tied") < n_other_members, 0).otherwise(min_score) / MILLION).alias(
            "least_p"
        ),
    )
