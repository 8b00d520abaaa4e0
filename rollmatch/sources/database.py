"""JDBC reads and writes for relational tables. Connection settings are never hard-coded.

Executors never write to a target table directly, because a task lost just after its commit would
insert duplicates on retry. They write to a staging table, whose row count is validated before it
is renamed or copied inside the database. Concurrent writers to a table are not supported.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, percentile_approx, sha2, xxhash64
from pyspark.sql.types import StructType

from rollmatch.session import MissingSetting, measure, is_local_mode, scratch_folder
from rollmatch.sources.chunks import CHUNK_ROWS, FIRST_ROW, Chunk, Ledger, Wave, Waves
from rollmatch.sources.jdbc import Jdbc

logger = logging.getLogger(__name__)

SETTING_PREFIX = "spark.rollmatch.jdbc."
MAX_WRITE_ATTEMPTS = 3
# If a table has these columns, they are populated from each appended row's ledger entry.
AUDIT_COLUMNS = {"chunk_no": "bigint", "run_no": "int"}

# Databases limit the length of indexed strings, and collation may treat distinct strings as equal.
# String key columns are therefore enforced through a digest column with this suffix.
_DIGEST_SUFFIX = "__sha256"

# Called after each chunk is written and before it commits. Raising rolls the chunk back.
ChunkCallback = Callable[[Chunk], None]


def log_progress(chunk: Chunk) -> None:
    """Log write progress. This is the default chunk callback and never aborts a commit."""
    rows_written = chunk.first_row + chunk.n_rows
    logger.info(
        "chunk %d: %d of %d rows", chunk.chunk_no, rows_written, chunk.batch_rows
    )


@dataclass(frozen=True)
class Database(Jdbc):
    """JDBC client with up to ``connections`` open at once and ``chunk_rows`` per transaction."""

    connections: int = 8
    chunk_rows: int = CHUNK_ROWS

    def __post_init__(self) -> None:
        if min(self.connections, self.chunk_rows) < 1:
            raise ValueError("a database needs a connection, and a chunk a row")

    @classmethod
    def from_session(
        cls,
        spark: SparkSession,
        embedded_if_unset: bool = False,
        chunk_rows: int = CHUNK_ROWS,
    ) -> "Database":
        """Create a client from the ``spark.rollmatch.jdbc.*`` config (``url``, ``user``, etc.).

        With ``embedded_if_unset``, a local session without a URL falls back to a new embedded
        Derby database that is visible only to its own process.
        """
        options = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        connections = int(options.pop("numPartitions", cls.connections))
        if "url" not in options:
            if not (embedded_if_unset and is_local_mode(spark)):
                raise MissingSetting(
                    f"set {SETTING_PREFIX}url to a database that executors reach"
                )
            options["url"] = _get_embedded_jdbc_url(spark)
        return cls(spark, options, connections, chunk_rows)

    def replace_table(
        self, df: DataFrame, table: str, key: Sequence[str] = ("rec_no",)
    ) -> None:
        """Overwrite ``table`` with ``df``, using ``key`` as the primary key.

        The existing table and its ledger are dropped only after all new rows are staged and the
        primary key constraint is added. Raises on a failed insert or a null or duplicate key.
        """
        dtypes = dict(df.dtypes)
        pk_columns = [
            name + _DIGEST_SUFFIX * (dtypes[name] == "string") for name in key
        ]
        df, (n_rows,) = measure(_add_digest_columns(df, pk_columns), F.count("*"))
        waves = Waves(df, 0, n_rows, self.chunk_rows, self.connections)
        with self._staged(table, df.schema, waves, pk_columns) as staging_table:
            if key:
                self.execute(
                    f"ALTER TABLE {staging_table} ADD PRIMARY KEY ({self.quoted(*pk_columns)})"
                )
            old_tables = [*Ledger(self, table).tables(), *filter(self.exists, [table])]
            drop_statements = (f"DROP TABLE {name}" for name in old_tables)
            self.execute(*drop_statements, self.renaming(staging_table, table))

    def append_table(
        self,
        df: DataFrame,
        table: str,
        batch: str = "",
        on_chunk: ChunkCallback = log_progress,
    ) -> None:
        """Append ``df`` to ``table`` in chunks, each committed atomically with its ledger entry.

        A failed chunk is rolled back and raises; earlier chunks stay committed. Retrying with the
        same data and ``batch`` name inserts only the missing rows, regardless of row order,
        cluster or chunk size. If the table does not exist, it is created without a primary key.
        """
        batch, ledger = batch or _generate_unique_name("batch"), Ledger(self, table)
        if not self.exists(table):
            self.replace_table(df.limit(0), table, key=())
        run_no = ledger.begin(batch)
        table_columns = self.scan(table).columns
        df = _add_digest_columns(df, table_columns)
        df, (n_rows, digest) = measure(df, F.count("*"), _content_digest(df.columns))
        start_row = ledger.committed_rows(batch, digest)
        audit_columns = [
            name
            for name in AUDIT_COLUMNS
            if name in table_columns and name not in df.columns
        ]
        chunk_numbers = count(ledger.next_chunk_no())

        def commit_chunk(chunk: Chunk, staging_table: str) -> None:
            select_exprs = [
                self.quoted(*df.columns),
                *(str(getattr(chunk, name)) for name in audit_columns),
            ]
            with self.transaction() as execute:
                execute(ledger.entry(chunk, batch, digest))
                execute(
                    f"INSERT INTO {table} ({self.quoted(*df.columns, *audit_columns)}) "
                    f"SELECT {', '.join(select_exprs)} FROM {staging_table} "
                    f"WHERE {self.quoted(FIRST_ROW)} = {chunk.first_row}"
                )
                on_chunk(chunk)

        sorted_df = df.orderBy(*df.columns)
        for wave in Waves(
            sorted_df, start_row, n_rows, self.chunk_rows, self.connections
        ):
            with self._staged(table, wave.rows.schema, [wave]) as staging_table:
                for first_row, size in wave.sizes.items():
                    commit_chunk(
                        Chunk(next(chunk_numbers), run_no, first_row, size, n_rows),
                        staging_table,
                    )

    def read_table(self, table: str, key: str = "rec_no") -> DataFrame:
        """Read ``table`` in parallel, range-partitioned on the integer column ``key``.

        IDs often fall in widely separated ranges, so partition bounds are set at quantiles of the
        key to avoid skew. The quantiles come from an initial scan of that column only.
        """
        quoted_key, predicates = self.quoted(key), None

        def build_range_predicates(bounds: Iterable[int]) -> list[str]:
            bounds = sorted(set(bounds))
            inner = [
                f"{quoted_key} >= {start} AND {quoted_key} < {end}"
                for start, end in pairwise(bounds)
            ]
            return [
                f"{quoted_key} IS NULL",
                f"{quoted_key} < {bounds[0]}",
                *inner,
                f"{quoted_key} >= {bounds[-1]}",
            ]

        low, high = self.first(
            f"SELECT MIN({quoted_key}) AS low, MAX({quoted_key}) AS high FROM {table}"
        )
        splits = range(1, self.connections)
        if low is not None and splits:
            uniform_predicates = build_range_predicates(
                low + (high - low) * n // self.connections for n in splits
            )
            quantiles = percentile_approx(key, [n / self.connections for n in splits])
            predicates = build_range_predicates(
                self.scan(table, uniform_predicates).agg(quantiles).first()[0]
            )
        df = self.scan(table, predicates)
        return df.drop(*(name for name in df.columns if name.endswith(_DIGEST_SUFFIX)))

    @contextmanager
    def _staged(
        self,
        table: str,
        schema: StructType,
        waves: Iterable[Wave],
        key: Sequence[str] = (),
    ) -> Iterator[str]:
        """Load ``waves`` into a new staging table in the namespace of ``table`` and yield its name.

        The load is retried on a row count mismatch, so that each row is staged exactly once.
        """
        namespace, dot, _ = table.rpartition(".")
        for _ in range(MAX_WRITE_ATTEMPTS):
            staging_table = namespace + dot + _generate_unique_name("staged")
            n_sent = 0
            self.execute(self.creation(staging_table, schema, key))
            try:
                for wave in waves:
                    self.insert(wave.rows.select(schema.names), staging_table)
                    n_sent += sum(wave.sizes.values())
                if (
                    self.first(f"SELECT COUNT(*) AS n FROM {staging_table}")[0]
                    == n_sent
                ):
                    yield staging_table
                    return
            finally:
                if self.exists(staging_table):
                    self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"the database does not hold the {n_sent} rows sent for {table}"
        )


def _add_digest_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a SHA-256 digest column for each name in ``columns`` that has the digest suffix."""
    digest_columns = [name for name in columns if name.endswith(_DIGEST_SUFFIX)]
    return df.withColumns(
        {n: sha2(n.removesuffix(_DIGEST_SUFFIX), 256) for n in digest_columns}
    )


def _content_digest(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum. Uses a sum, as duplicate rows cancel out under XOR."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return (F.sum(row_hash.cast("decimal(38,0)")) % (1 << 62)).cast("bigint")


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def _get_embedded_jdbc_url(spark: SparkSession) -> str:
    # Derby interprets a database name that starts with two slashes as a server address.
    db_path = re.sub(r"^(file:(//[^/]*)?)?/+", "/", scratch_folder(spark))
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_path}.log")
    return f"jdbc:derby:{db_path};create=true"
