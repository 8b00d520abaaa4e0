"""Copy-on-write Parquet tables that support upserts, partitioned by a hash bucket of the key.

An upsert merges its rows into the affected buckets and rewrites only those. A lookup scans only
the buckets of the requested keys. The data stays plain Parquet, with no merge-on-read.
"""

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rollmatch.operators.constraints import require_unique
from rollmatch.operators.joins import KeySet
from rollmatch.session import measure, store
from rollmatch.sources.tables import StoredTable

BUCKETS_SETTING = "spark.rollmatch.buckets"

_SIZING_SETTINGS = (BUCKETS_SETTING, "spark.sql.shuffle.partitions")
_BUCKET_COLUMN = "key_bucket"
_MANIFEST_FILE = "_BUCKETS.json"


class _BucketManifest(NamedTuple):
    """A table snapshot: schema, bucket count and the write directory of each non-empty bucket."""

    schema: StructType
    n_buckets: int
    holders: dict[int, str]


class KeyedTable(StoredTable):
    """A table with a unique, non-null primary key ``keys``, bucketed by the first key column.

    ``replace`` sets the bucket count from ``spark.rollmatch.buckets``, falling back to the shuffle
    partitions if set, then to the default parallelism. More buckets make small upserts cheaper,
    but large upserts write more files.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        manifest = self._listing()
        return self._scan(manifest, manifest.holders)

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``lookup_df`` on the first key column. Nulls never match."""
        manifest, key = self._listing(), self.keys[0]
        keys_df, n_keys, buckets = self._locate(
            lookup_df.select(key).dropna().distinct(), manifest
        )
        return KeySet(self._scan(manifest, buckets), keys_df, n_keys).rows_inside()

    def replace(
        self, df: DataFrame, tag: str = "", unique: Sequence[str] = ()
    ) -> DataFrame:
        conf_values = (self.spark.conf.get(name, None) for name in _SIZING_SETTINGS)
        n_buckets = int(
            next(filter(None, conf_values), self.spark.sparkContext.defaultParallelism)
        )
        return self._write_buckets(
            df, _BucketManifest(df.schema, n_buckets, {}), "full", tag, unique
        )

    def append(self, df: DataFrame, batch: str = "") -> DataFrame:
        raise TypeError("a keyed table takes rows through upsert")

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, batch: str = ""
    ) -> None:
        """Atomically delete the keys in ``removed`` and insert or update the rows in ``df``.

        If a key is in both, the row from ``df`` is kept. Idempotent for a named ``batch``.
        """
        if batch and self.holds(batch):
            return
        if not self.exists():
            self.replace(df, batch)
            return
        manifest = self._listing()
        changes_df = df.withColumn("_is_new", lit(True))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.select(self.keys), allowMissingColumns=True
            )
        changes_df, n_changes, affected_buckets = self._locate(changes_df, manifest)
        existing_df = self._scan(manifest, affected_buckets)
        unchanged_df = KeySet(
            existing_df, changes_df.select(self.keys), n_changes
        ).rows_outside()
        merged_df = unchanged_df.unionByName(
            changes_df.where("_is_new").drop("_is_new")
        )
        unchanged_buckets = {
            bucket: name
            for bucket, name in manifest.holders.items()
            if bucket not in affected_buckets
        }
        merged_df = merged_df.select(
            *(col(field.name).cast(field.dataType) for field in unchanged_df.schema)
        )
        self._write_buckets(
            merged_df, manifest._replace(holders=unchanged_buckets), "part", batch
        )

    def obsolete_folders(self) -> list[str]:
        """Return unreferenced write directories, which can be deleted once no job reads them."""
        active_writes = [write.name for write in self._current()[-1:]]
        active_writes += self._listing().holders.values() if active_writes else []
        return [
            self._folder(write)
            for write in self._writes()
            if write.name not in active_writes
        ]

    def _bucket(self, manifest: _BucketManifest) -> Column:
        key = manifest.schema[self.keys[0]]
        return pmod(xxhash64(col(key.name).cast(key.dataType)), lit(manifest.n_buckets))

    def _locate(
        self, df: DataFrame, manifest: _BucketManifest
    ) -> tuple[DataFrame, int, set[int]]:
        """Materialize ``df`` and return it with its row count and the buckets its keys hash to."""
        metrics = count("*"), collect_set(self._bucket(manifest))
        stored_df, (n_rows, buckets) = measure(df, *metrics, keep=store)
        return stored_df, n_rows, set(buckets or [])

    def _scan(self, manifest: _BucketManifest, buckets: Collection[int]) -> DataFrame:
        locations = (
            (bucket, manifest.holders.get(bucket)) for bucket in sorted(buckets)
        )
        paths = [
            f"{self.path}/{name}/{_BUCKET_COLUMN}={bucket}"
            for bucket, name in locations
            if name
        ]
        return self.spark.read.schema(manifest.schema).parquet(*paths)

    def _listing(self) -> _BucketManifest:
        manifest_path = self._hadoop_path(
            f"{self._folder(self._readable()[-1])}/{_MANIFEST_FILE}"
        )
        stream = self._files.open(manifest_path)
        try:
            schema, n_buckets, bucket_locations = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        return _BucketManifest(
            StructType.fromJson(schema), n_buckets, dict(bucket_locations)
        )

    def _write_buckets(
        self,
        df: DataFrame,
        base_manifest: _BucketManifest,
        kind: str,
        tag: str,
        unique: Sequence[str] = (),
    ) -> DataFrame:
        """Write whole buckets and commit a manifest listing them and those in ``base_manifest``."""
        write = self._next_write(kind, tag)
        write_dir = self._folder(write)
        # Unlike a repartition, a rebalance can split a skewed bucket across several tasks.
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(base_manifest)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(write_dir)
        dir_entries = (name.partition("=") for name in self._names_in(write_dir))
        written_buckets = {
            int(bucket): write.name
            for name, _, bucket in dir_entries
            if name == _BUCKET_COLUMN
        }
        manifest = base_manifest._replace(
            holders=base_manifest.holders | written_buckets
        )
        stored_df = self._scan(manifest, written_buckets)
        if unique:
            require_unique(stored_df, unique)

        payload = (
            manifest.schema.jsonValue(),
            manifest.n_buckets,
            list(manifest.holders.items()),
        )
        stream = self._files.create(
            self._hadoop_path(f"{write_dir}/{_MANIFEST_FILE}"), False
        )
        try:
            stream.write(json.dumps(payload).encode())
        finally:
            stream.close()
        self._mark_complete(write)
        return stored_df
