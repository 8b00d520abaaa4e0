"""Record matching on the change feed: duplicate warnings and an incrementally updated report."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    timestamp_diff,
)

from rollmatch.enrolment import NUMBER
from rollmatch.functions.arithmetic import is_distinct_from
from rollmatch.model import MATCH_THRESHOLD, REPORT_THRESHOLD, MatchModel
from rollmatch.operators.blocking import build_hashed_blocking_map
from rollmatch.operators.changes import VERSION_COLUMNS, is_delete
from rollmatch.operators.cleaning import lowercase
from rollmatch.operators.clustering import Resolution, build_graph_nodes
from rollmatch.operators.joins import join_lookup
from rollmatch.operators.labels import PAIR_COLUMNS
from rollmatch.operators.linking import ProfiledTable, find_renumbered_matches
from rollmatch.operators.pairs import (
    generate_cross_candidates,
    filter_first_shared_block,
    filter_likely_pairs,
    explode_block_keys,
)
from rollmatch.operators.profiles import (
    build_keyed_records,
    with_hashed_keys,
    with_block_keys,
)
from rollmatch.operators.report import duplicate_report
from rollmatch.operators.tiling import pairs_across
from rollmatch.plans.blocking import run_tag
from rollmatch.plans.maintenance import StoredRegister
from rollmatch.session import materialize
from rollmatch.sources.keyed_tables import KeyedTable
from rollmatch.sources.tables import StoredTable
from rollmatch.streaming.runner import StreamJob, deduplicate_changes

DOUBLE_ENTRY_WINDOW = timedelta(hours=24)

_BLOCK_KEY_COLUMNS = ["key_hash", "rec_no"]
_MEMBER_KEY_COLUMNS = ["component_id", "rec_no"]


def _select_match_columns(
    df: DataFrame, model: MatchModel, number: str, *extra_columns: str
) -> DataFrame:
    """Select the columns needed for matching and lowercase the ``number`` column."""
    model.require_columns(df.columns)
    fields = [name for name in model.field_names if name != number]
    return lowercase(df.select("rec_no", number, *fields, *extra_columns), [number])


def _key_by_change_id(changes_df: DataFrame) -> DataFrame:
    """Use ``change_id`` as the record key, keeping the original ``rec_no`` as ``record_id``."""
    return changes_df.withColumnRenamed("rec_no", "record_id").withColumnRenamed(
        "change_id", "rec_no"
    )


def _changed_at_micros() -> Column:
    """Return ``changed_at`` as epoch microseconds, independent of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_diff("MICROSECOND", epoch, col("changed_at"))


class ArrivalWarnings(StreamJob):
    """Warns when an insert or update matches a ``register`` record with a different ``number``.

    The register and its block keys are stored in bucketed tables, and each micro-batch is compared
    only with records that share a block key with it. A restart rebuilds these tables only if the
    register or the model changed.
    """

    def __init__(
        self,
        register: DataFrame,
        model: MatchModel,
        folder: str,
        number: str = NUMBER,
        threshold: float = REPORT_THRESHOLD,
    ) -> None:
        super().__init__(
            folder, StoredTable(register.sparkSession, f"{folder}/arrivals")
        )
        self.model = model
        self.number = number
        self.threshold = threshold
        tag = run_tag(register, model, number, also=[number])
        self.register = KeyedTable(self.spark, f"{folder}/known_records", ["rec_no"])
        self.keys = KeyedTable(self.spark, f"{folder}/known_keys", _BLOCK_KEY_COLUMNS)
        reference_df = self.register.ensure(
            tag, lambda: _select_match_columns(register, model, number)
        )
        self.keys.ensure(
            tag, lambda: build_hashed_blocking_map(reference_df, model.rules)
        )
        self.warnings = StoredTable(self.spark, f"{folder}/warnings")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        upserts_df = _select_match_columns(
            stream_df.where(~is_delete()), self.model, self.number, "change_id"
        )
        return deduplicate_changes(upserts_df)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        incoming_df = self.land(batch_df, batch)
        incoming = ProfiledTable(
            _key_by_change_id(incoming_df), self.model, [self.number]
        )
        shared_keys_df = self.keys.matching(
            build_hashed_blocking_map(incoming_df, self.model.rules)
        )
        candidates_df = materialize(self.register.matching(shared_keys_df))
        candidates = ProfiledTable(candidates_df, self.model, [self.number])
        matches_df = find_renumbered_matches(
            incoming, candidates, self.model, self.number, self.threshold
        )
        warnings_df = (
            matches_df.withColumnsRenamed(
                {"left_id": "change_id", "right_id": "match_id"}
            )
            .join(incoming_df.select("change_id", "rec_no"), "change_id")
            .where(col("rec_no") != col("match_id"))
            .select("change_id", "rec_no", "match_id", "p")
        )
        self.warnings.append(warnings_df, batch)

    def result(self) -> DataFrame:
        return self.warnings.read()


class DoubleEntries(StreamJob):
    """Detects duplicate inserts of the same person made within ``window`` of each other.

    Each micro-batch is compared with stored inserts from the same period, including its own. Event
    time is binned into slots one window wide, so an insert is joined only with those in its own
    slot and the two adjacent slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: MatchModel,
        folder: str,
        number: str = NUMBER,
        window: timedelta = DOUBLE_ENTRY_WINDOW,
    ) -> None:
        super().__init__(folder, StoredTable(spark, f"{folder}/arrivals"))
        model.require_standalone_keys()
        self.model, self.number = model, number
        self.span = window // timedelta(microseconds=1)
        self.inserts = KeyedTable(spark, f"{folder}/inserts", ["slot", "rec_no"])
        self.pairs = StoredTable(spark, f"{folder}/double_entries")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        inserts_df = stream_df.where(col("op") == "insert")
        return deduplicate_changes(
            _select_match_columns(inserts_df, self.model, self.number, *VERSION_COLUMNS)
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        inserts_df = _key_by_change_id(batch_df).withColumns(
            {"micros": _changed_at_micros(), "batch": lit(batch)}
        )
        extra_columns = ["record_id", self.number, "micros", "batch"]
        incoming_df = self.land(
            build_keyed_records(inserts_df, self.model, extra_columns), batch
        )
        slot = call_function("div", col("micros"), lit(self.span))
        candidate_slots = explode(array(slot - 1, slot, slot + 1))
        self.inserts.upsert(incoming_df.withColumn("slot", slot), batch=batch)
        candidates_df = self.inserts.matching(
            incoming_df.select(candidate_slots.alias("slot"))
        )
        blocked_pairs_df = pairs_across(
            explode_block_keys(incoming_df).withColumn("slot", candidate_slots),
            explode_block_keys(candidates_df),
            ["block_key", "slot"],
        )
        pairs_df = filter_first_shared_block(blocked_pairs_df).where(
            ((col("right_batch") != batch) | (col("left_id") < col("right_id")))
            & (col("left_record_id") != col("right_record_id"))
            & (F.abs(col("left_micros") - col("right_micros")) <= self.span)
        )
        matches_df = filter_likely_pairs(pairs_df, self.model, MATCH_THRESHOLD).select(
            least(*PAIR_COLUMNS).alias("left_change_id"),
            greatest(*PAIR_COLUMNS).alias("right_change_id"),
            "p",
            is_distinct_from(f"left_{self.number}", f"right_{self.number}").alias(
                "new_number"
            ),
        )
        self.pairs.append(matches_df, batch)

    def result(self) -> DataFrame:
        return self.pairs.read()


class LiveReport(StreamJob):
    """Incrementally maintains the duplicate report, matching a full recompute after each batch.

    Clusters never span connected components, so a micro-batch reclusters only the components that
    a changed record belonged to or now links to, and replaces only their report rows.

    Two index tables locate those records: ``keys`` by block key and ``members`` by component.
    Entries are never deleted and may be stale, so lookups are validated against the current state.
    Block keys of changed records go to ``added_keys``, so no batch rewrites the initial index.
    """

    def __init__(
        self, register: DataFrame, model: MatchModel, folder: str, number: str = NUMBER
    ) -> None:
        super().__init__(
            folder, StoredTable(register.sparkSession, f"{folder}/changes")
        )
        model.require_standalone_keys()
        self.model, self.number = model, number
        self.register = StoredRegister(self.spark, f"{folder}/register")
        self.affected = StoredTable(self.spark, f"{folder}/affected")
        self.components = KeyedTable(self.spark, f"{folder}/components", ["rec_no"])
        self.keys = KeyedTable(self.spark, f"{folder}/keys", _BLOCK_KEY_COLUMNS)
        self.added_keys = KeyedTable(
            self.spark, f"{folder}/added_keys", _BLOCK_KEY_COLUMNS
        )
        self.members = KeyedTable(self.spark, f"{folder}/members", _MEMBER_KEY_COLUMNS)
        self.report = KeyedTable(self.spark, f"{folder}/report", ["rec_no"])
        if not self.report.exists():
            self.register.start_from(_select_match_columns(register, model, number))
            resolution = Resolution(self.register.records(), model)
            self.components.replace(resolution.components())
            self.report.replace(self._report_of(resolution))
        if not self.members.exists():
            self.keys.replace(
                build_hashed_blocking_map(self.register.records(), model.rules)
            )
            self.members.replace(self.components.read().select(_MEMBER_KEY_COLUMNS))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_match_columns(
            stream_df, self.model, self.number, "op", *VERSION_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        changes_df = self.land(batch_df, batch)
        self.register.merge(changes_df, batch)
        # Persist first: a replay could not recompute this from partially updated components.
        affected_df = self.affected.ensure(batch, lambda: self._affected_by(changes_df))
        new_keys_df = build_hashed_blocking_map(
            changes_df.where(~is_delete()), self.model.rules
        )
        self.added_keys.upsert(new_keys_df.distinct(), batch=batch)
        resolution = Resolution(
            materialize(self.register.records(affected_df)), self.model
        )
        components_df = materialize(resolution.components())
        self.members.upsert(components_df.select(_MEMBER_KEY_COLUMNS), batch=batch)
        self.components.upsert(components_df, affected_df, batch)
        self.report.upsert(self._report_of(resolution), affected_df, batch)

    def result(self) -> DataFrame:
        return self.report.read()

    def _report_of(self, resolution: Resolution) -> DataFrame:
        return duplicate_report(resolution, self.number).select(
            "anchor_id", "rec_no", "score"
        )

    def _keyed_nodes(self, records_df: DataFrame) -> DataFrame:
        keyed_df = with_block_keys(
            build_graph_nodes(records_df, self.model), self.model.rules
        )
        return materialize(with_hashed_keys(keyed_df))

    def _block_mates(self, nodes_df: DataFrame) -> DataFrame:
        """Return the ``rec_no`` of each record that has ever had a block key in ``nodes_df``."""
        lookup_keys_df = nodes_df.select(explode("keys").alias("key_hash"))
        matches_df = self.keys.matching(lookup_keys_df)
        if self.added_keys.exists():
            matches_df = matches_df.union(self.added_keys.matching(lookup_keys_df))
        return matches_df.select("rec_no")

    def _affected_by(self, changes_df: DataFrame) -> DataFrame:
        """Return the IDs of changed records and all members of their old or newly linked components."""
        changed_ids_df = changes_df.select("rec_no").distinct()
        changed_nodes_df = self._keyed_nodes(self.register.records(changed_ids_df))
        candidates_df = self.register.records(
            self._block_mates(changed_nodes_df).join(
                changed_ids_df, "rec_no", "left_anti"
            )
        )
        pairs_df = generate_cross_candidates(
            changed_nodes_df, self._keyed_nodes(candidates_df)
        )
        # A profile with any link also links to its exact duplicates, so one record identifies its component.
        linked_ids_df = filter_likely_pairs(
            pairs_df, self.model, MATCH_THRESHOLD
        ).select("right_id")
        components_df = self.components.matching(changed_ids_df.union(linked_ids_df))
        components_df = materialize(components_df.select("component_id").distinct())
        indexed_members_df = self.components.matching(
            self.members.matching(components_df)
        )
        members_df = join_lookup(indexed_members_df, components_df, ["component_id"])
        return members_df.select("rec_no").union(changed_ids_df).distinct()
