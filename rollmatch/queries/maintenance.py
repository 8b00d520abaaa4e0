"""Queries that apply the schools' change feed to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.model import MatchModel
from rollmatch.operators.blocking import block_keys
from rollmatch.operators.changes import VERSION_COLUMNS, apply_changes, latest_changes
from rollmatch.operators.clustering import Resolution
from rollmatch.plans import maintenance
from rollmatch.plans.identities import PupilIdStore
from rollmatch.session import materialize, scratch_folder, store
from rollmatch.sources.dataset import Dataset
from rollmatch.sources.keyed_tables import KeyedTable


def _load_latest_changes(dataset: Dataset, model: MatchModel) -> DataFrame:
    changes = dataset.changes().select(
        "rec_no", "op", *VERSION_COLUMNS, *model.field_names
    )
    return materialize(latest_changes(changes))


def merge_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all inserts, updates and deletes into a stored copy of the register and return it."""
    dataset = Dataset(spark, data_dir)
    register = maintenance.StoredRegister(spark, scratch_folder(spark))
    register.start_from(dataset.register())
    register.merge(dataset.changes())
    return register.records()


def update_blocking_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changes to the stored blocking map and return the added and removed keys."""
    dataset = Dataset(spark, data_dir)
    rules = dataset.rules()
    table = KeyedTable(spark, scratch_folder(spark), ["rec_no", "block_key"])
    table.replace(block_keys(dataset.register(), rules))
    return maintenance.update_blocking_map(
        table, _load_latest_changes(dataset, MatchModel(rules=rules)), rules
    )


def update_match_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored connected components and return the records added, removed or moved."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    component_store = maintenance.StoredComponents(spark, scratch_folder(spark), model)
    component_store.start_from(dataset.register())
    return component_store.update(_load_latest_changes(dataset, model))


def carry_over_pupil_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's stable pupil ID after applying all changes, with its previous ID."""
    dataset = Dataset(spark, data_dir)
    id_store = PupilIdStore(spark, scratch_folder(spark))
    model = dataset.model()
    register = dataset.register().select("rec_no", *model.field_names)
    id_store.carry_over(Resolution(register, model).clusters())
    updated_register = store(
        apply_changes(register, _load_latest_changes(dataset, model))
    )
    return id_store.carry_over(Resolution(updated_register, model).clusters())
