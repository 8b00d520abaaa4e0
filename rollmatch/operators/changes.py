"""Change data capture (CDC): apply inserts, updates and deletes with last-write-wins semantics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

VERSION_COLUMNS = ["changed_at", "change_id"]


def is_delete() -> Column:
    """Return whether a change is a delete. All other operations contain the full new row."""
    return col("op") == "delete"


def latest_changes(changes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest change per record, ordered by ``VERSION_COLUMNS``. Supports streaming."""
    payload_columns = [
        name for name in changes.columns if name not in ("rec_no", *VERSION_COLUMNS)
    ]
    latest = F.max(struct(*VERSION_COLUMNS, *payload_columns)).alias("latest")
    return (
        changes.groupBy("rec_no")
        .agg(latest, *extra_aggs)
        .select("*", "latest.*")
        .drop("latest")
    )


def filter_newer_changes(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the ``latest`` changes that are newer than their record's ``applied`` version, if any."""
    applied_versions = applied.select(
        "rec_no", struct(*VERSION_COLUMNS).alias("_applied")
    )
    is_newer = coalesce(struct(*VERSION_COLUMNS) > col("_applied"), lit(True))
    return (
        latest.join(applied_versions, "rec_no", "left").where(is_newer).drop("_applied")
    )


def apply_changes(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``latest`` to ``records``."""
    unchanged = records.join(latest, "rec_no", "left_anti")
    return unchanged.unionByName(latest.where(~is_delete()).select(records.columns))
