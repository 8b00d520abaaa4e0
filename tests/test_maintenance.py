"""Tests that stored state matches a full recompute after batches, replays and write failures."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import array, col, lit

from rollmatch.operators.blocking import block_keys
from rollmatch.operators.changes import apply_changes, latest_changes
from rollmatch.operators.clustering import Resolution
from rollmatch.plans.maintenance import (
    StoredComponents,
    StoredRegister,
    update_blocking_map,
)
from rollmatch.queries import maintenance_sql
from rollmatch.sources.dataset import Dataset
from rollmatch.sources.keyed_tables import KeyedTable
from tests import brute_force
from tests.support import (
    MODEL,
    Stopped,
    assert_same_as_sql,
    to_multiset,
    people,
    fail_on_table_write,
)


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, odd_sql, tmp_path):
    dataset = Dataset(spark, odd_dir)
    register = StoredRegister(spark, str(tmp_path))
    register.start_from(dataset.register())
    for remainder in (2, 1, 0, 1):
        register.merge(dataset.changes().where(col("change_id") % 3 == remainder))
    assert_same_as_sql(register.records(), odd_sql, maintenance_sql.MERGED_REGISTER)


def test_incremental_blocking_map_matches_full_recompute(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    rules = dataset.rules()
    changes = latest_changes(dataset.changes())
    blocking_map = KeyedTable(spark, str(tmp_path), ["block_key", "rec_no"])
    blocking_map.replace(block_keys(dataset.register(), rules))
    assert not update_blocking_map(blocking_map, changes, rules).isEmpty()
    assert update_blocking_map(blocking_map, changes, rules).isEmpty()
    assert to_multiset(blocking_map.read()) == to_multiset(
        block_keys(apply_changes(dataset.register(), changes), rules)
    )


@pytest.mark.parametrize("stop", ["links", "profiles", "components"])
def test_incremental_components_match_full_recompute(spark, tmp_path, stop):
    model = replace(MODEL, weights=MODEL.weights | {"bias": 3.0})
    rows = brute_force.generate_overlapping_records(40, seed=len(stop))
    records = people(spark, rows)
    store = StoredComponents(spark, str(tmp_path), model)
    store.start_from(records)

    new_rows = brute_force.generate_overlapping_records(12, seed=99)
    updates = people(spark, [(old[0], *new[1:]) for old, new in zip(rows, new_rows)])
    deletes = people(spark, rows[12:24]).withColumn("op", lit("delete"))
    reinserts = people(spark, rows[6:18]).withColumn("op", lit("insert"))
    for changes in (updates.withColumn("op", lit("update")).union(deletes), reinserts):
        with fail_on_table_write(stop), pytest.raises(Stopped):
            store.update(changes)
        store.update(changes)
        records = apply_changes(records, changes)
    recomputed = StoredComponents(spark, f"{tmp_path}/fresh", model)
    recomputed.start_from(records)
    assert to_multiset(store.links.read()) == to_multiset(recomputed.links.read())
    components = store.components.read().select("rec_no", "component_id")
    assert to_multiset(components) == to_multiset(
        Resolution(records, model).components()
    )


@pytest.mark.parametrize("has_old_keys", [False, True])
def test_components_are_updated_without_stored_block_keys(
    spark, tmp_path, has_old_keys
):
    shared_values = ("1/1/2011", "f", "florusa")
    store = StoredComponents(spark, str(tmp_path), MODEL)
    store.start_from(people(spark, [(1, "zula bretelo", *shared_values)]))
    assert "keys" not in store.profiles.read().columns
    if has_old_keys:
        store.profiles.replace(
            store.profiles.read().withColumn("keys", array(lit("1:a")))
        )
    inserts = people(spark, [(2, "zula bretela", *shared_values)]).withColumn(
        "op", lit("insert")
    )
    assert to_multiset(store.update(inserts)) == to_multiset([(2, None, 1)])
