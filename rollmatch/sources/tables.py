"""Versioned tables with atomic writes on shared storage.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker
exists. Nothing is overwritten or deleted, so readers and restarted jobs always see the last
committed state. Concurrent writers to a table are not supported.
"""

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollmatch.operators.constraints import require_unique

logger = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"

_WRITE_DIR_PATTERN = re.compile(r"(\d+)-(full|part)-([\w.-]*)")


class TableWrite(NamedTuple):
    """One write directory: a ``full`` snapshot of the table, or an incremental ``part``."""

    number: int
    kind: str
    tag: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.tag}"


class StoredTable:
    """A table that supports overwrite and append. Formats other than Parquet require a schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._format = file_format
        self._schemas = dict.fromkeys(["full", "part"], schema)
        # Commits are permanent, so cache them to avoid repeated marker lookups.
        self._complete: set[TableWrite] = set()
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return bool(self._current())

    def holds(self, tag: str) -> bool:
        """Return whether the current snapshot includes a write with this tag."""
        return bool(self._tagged(tag))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._load(self._readable())

    def replace(
        self, df: DataFrame, tag: str = "", unique: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and return the stored rows. Raise if ``unique`` is violated."""
        return self._write(df, "full", tag, unique)

    def ensure(
        self, tag: str, build_fn: Callable[[], DataFrame], unique: Sequence[str] = ()
    ) -> DataFrame:
        """Reuse the table if it was committed under ``tag``; otherwise rebuild and overwrite it."""
        return self.read() if self.holds(tag) else self.replace(build_fn(), tag, unique)

    def append(self, df: DataFrame, batch: str = "") -> DataFrame:
        """Append ``df`` and return the stored rows. Idempotent for a named ``batch``."""
        existing_writes = self._tagged(batch) if batch else []
        return (
            self._load(existing_writes)
            if existing_writes
            else self._write(df, "part", batch)
        )

    def obsolete_folders(self) -> list[str]:
        """Return superseded and uncommitted write directories, deletable once the table is idle."""
        active_writes = set(self._current())
        return [
            self._folder(write)
            for write in self._writes()
            if write not in active_writes
        ]

    def _folder(self, write: TableWrite) -> str:
        return f"{self.path}/{write.name}"

    def _marker(self, write: TableWrite):
        return self._hadoop_path(f"{self._folder(write)}/{COMPLETE_MARKER}")

    def _names_in(self, directory: str) -> list[str]:
        root = self._hadoop_path(directory)
        statuses = self._files.listStatus(root) if self._files.exists(root) else []
        return [status.getPath().getName() for status in statuses]

    def _writes(self) -> list[TableWrite]:
        matches = filter(
            None, map(_WRITE_DIR_PATTERN.fullmatch, self._names_in(self.path))
        )
        return sorted(
            TableWrite(int(match[1]), match[2], match[3]) for match in matches
        )

    def _current(self) -> list[TableWrite]:
        """Return the last committed full write and the committed parts after it, oldest first."""
        active_writes = []
        for write in reversed(self._writes()):
            if write in self._complete or self._files.exists(self._marker(write)):
                self._complete.add(write)
                active_writes.append(write)
                if write.kind == "full":
                    break
        return active_writes[::-1]

    def _readable(self) -> list[TableWrite]:
        if not (writes := self._current()):
            raise FileNotFoundError(f"no complete table at {self.path}")
        return writes

    def _tagged(self, tag: str) -> list[TableWrite]:
        return [write for write in self._current() if write.tag == tag]

    def _next_write(self, kind: str, tag: str) -> TableWrite:
        write = TableWrite(
            max((write.number for write in self._writes()), default=0) + 1, kind, tag
        )
        if not _WRITE_DIR_PATTERN.fullmatch(write.name):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        return write

    def _load(self, writes: Sequence[TableWrite]) -> DataFrame:
        paths = [self._folder(write) for write in writes]
        return self.spark.read.load(paths, self._format, self._schemas[writes[0].kind])

    def _write(
        self, df: DataFrame, kind: str, tag: str, unique: Sequence[str] = ()
    ) -> DataFrame:
        write = self._next_write(kind, tag)
        df.write.save(self._folder(write), self._format)
        self._schemas[kind] = df.schema
        stored_df = self._load([write])
        if unique:
            require_unique(stored_df, unique)
        self._mark_complete(write)
        return stored_df

    def _mark_complete(self, write: TableWrite) -> None:
        self._files.create(self._marker(write), False).close()
        logger.info("stored %s", self._folder(write))
