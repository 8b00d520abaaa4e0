"""Write web pages as WARC archives, make whole-file gzip archives splittable, and read them.

An archive compressed as a single gzip stream can only be read sequentially, by one task.
``normalise_archives`` decompresses each such file once, writes every record as a separate gzip
member, and stores the member offsets in a sidecar index. The new archives are bounded in size, so
they can be distributed across tasks, and each task decompresses only the requested records.

All file I/O goes through Spark (see ``gzip_files``). A task streams its source files regardless of
their size, and holds one output archive in memory at a time.
"""

import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    left,
    lit,
    octet_length,
    sha1,
    sort_array,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollmatch.in_task import iter_rows, register_pickle_by_value
from rollmatch.llm.gzip_files import (
    ChunkedStream,
    file_path,
    list_non_empty_files,
    read_files,
    read_decompressed_chunks,
    write_files,
)
from rollmatch.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    CorruptArchiveError,
    WarcRecord,
    encode_base32,
    serialize_record,
    payload_digest,
    read_records,
)
from rollmatch.operators.joins import broadcast_if_small
from rollmatch.session import measure, store

register_pickle_by_value(__name__)

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl.gz"
COMPRESSION_LEVEL = 1
# Soft size limit: roll over to a new archive after the record that reaches it.
ARCHIVE_BYTES = 32 << 20

INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
# The last line of an index is a summary of the whole archive.
SUMMARY_SCHEMA = "source string, n_records bigint, n_bytes bigint, damage string"
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, page_id bigint, "
    "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)

_FILE_SCHEMA = "name string, content binary"
_BATCH_BYTES = 8 << 20
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
# Characters that are not percent-encoded in a URI (RFC 3986), besides letters and digits.
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches. A row's last value may be a large payload."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += 1024 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(iter_rows(batches)), arrow_schema),
        schema,
    )


def _make_record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest.hex()}').urn}>"


def _build_page_record(page: tuple, date: str) -> bytes:
    page_id, url, digest, size, refers_to, payload = page
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{encode_base32(digest)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(refers_to, digest)
        fields |= {"Refers-To-Page-ID": refers_to, "Payload-Length": size}
    return serialize_record(fields, _HTTP_HEAD % size + payload)


def _compress_archives(
    date: str, level: int, limit: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    for number, first_page in enumerate(pages):
        compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
        content = bytearray()
        for page in chain([first_page], pages):
            content += compressor.compress(_build_page_record(page, date))
            if len(content) >= limit:
                break
        name = (
            f"pages-{TaskContext.get().partitionId():06d}-{number:04d}{ARCHIVE_SUFFIX}"
        )
        yield name, b"".join([content, compressor.flush()])


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = COMPRESSION_LEVEL,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response, and the others as revisit records without a payload. Each archive is
    compressed as a single gzip stream.

    A null ``html`` becomes an empty payload, and payloads are never truncated. A missing ``url``
    becomes ``about:blank``, and characters that are invalid in a URI are percent-encoded. Null ids
    sort lowest. Rows that tie for the largest id are all responses. Other columns are ignored.
    Empty input produces no records.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        unhex(sha1(payload)).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    originals, (n_duplicate_groups,) = measure(
        hashed_pages.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1"),
        F.count("*"),
    )
    # For the broadcast size estimate, a digest is as wide as four numeric values.
    records = (
        hashed_pages.join(
            broadcast_if_small(originals, 2 * n_duplicate_groups), "digest", "left"
        )
        .selectExpr("*", "if(original <=> page_id, NULL, original) AS refers_to")
        .withColumn("payload", expr("if(refers_to IS NULL, payload, X'')"))
        .select("page_id", "url", "digest", "size", "refers_to", "payload")
    )
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    compress_fn = partial(
        _compress_archives, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", level, archive_bytes
    )
    write_files(_map_rows(records, compress_fn, _FILE_SCHEMA), folder)


class _NormalisedArchiveWriter:
    """Buffers an output archive, with one gzip member per record, along with its index."""

    def __init__(self, source: str, number: int, level: int) -> None:
        stem = posixpath.basename(source).removesuffix(ARCHIVE_SUFFIX)
        source_hash = uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:16]
        self._name = f"{stem}-{source_hash}-{number:05d}{ARCHIVE_SUFFIX}"
        self._source, self._level = source, level
        self.content, self._lines = bytearray(), []

    def add(self, record: WarcRecord) -> None:
        member = zlib.compress(record.content, self._level, _GZIP_WINDOW)
        entry = {
            "offset": len(self.content),
            "length": len(member),
            "record_type": record.fields.get("warc-type"),
            "record_id": record.fields.get("warc-record-id"),
            "url": record.fields.get("warc-target-uri"),
        }
        self._lines.append(json.dumps(entry))
        self.content += member

    def files(self, error_message: str | None = None) -> Iterator[tuple[str, bytes]]:
        sizes = {"n_records": len(self._lines), "n_bytes": len(self.content)}
        summary = json.dumps({"source": self._source, **sizes, "damage": error_message})
        index = "\n".join([*self._lines, summary, ""]).encode()
        yield self._name, bytes(self.content)
        yield self._name + INDEX_SUFFIX, zlib.compress(index, self._level, _GZIP_WINDOW)


def _normalise_streams(
    level: int, limit: int, pieces: Iterator[tuple]
) -> Iterator[tuple]:
    for source, chunks in groupby(pieces, key=itemgetter(0)):
        writers = (
            _NormalisedArchiveWriter(source, number, level) for number in count()
        )
        writer, error_message = next(writers), None
        try:
            for record in read_records(
                io.BufferedReader(ChunkedStream(map(itemgetter(1), chunks)))
            ):
                if len(writer.content) >= limit:
                    yield from writer.files()
                    writer = next(writers)
                writer.add(record)
        except CorruptArchiveError as error:
            error_message = str(error)
        yield from writer.files(error_message)


def normalise_archives(
    spark: SparkSession,
    source: str,
    folder: str,
    level: int = COMPRESSION_LEVEL,
    salvage: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Rewrite every ``.warc.gz`` file under ``source`` into a new ``folder``, with sidecar indexes.

    Record bytes and order are preserved regardless of the source's gzip member boundaries. A large
    source is split into several numbered archives. Returns each archive's ``source``, ``path``,
    ``n_records``, ``n_bytes`` and ``damage``. For a corrupt file, the records before the corruption
    are kept; if nothing can be decompressed, its ``path`` is null. Corruption also raises
    ``CorruptArchiveError`` unless ``salvage`` is set.
    """
    normalise_fn = partial(_normalise_streams, level, archive_bytes)
    write_files(
        _map_rows(
            read_decompressed_chunks(spark, source, ARCHIVE_SUFFIX),
            normalise_fn,
            _FILE_SCHEMA,
        ),
        folder,
    )
    summaries = _read_index_lines(spark, folder, SUMMARY_SCHEMA).dropna(subset="source")
    report = (
        list_non_empty_files(spark, source, ARCHIVE_SUFFIX)
        .toDF("source")
        .join(summaries, "source", "left")
        .withColumn(
            "damage", expr("if(path IS NULL, 'nothing can be inflated', damage)")
        )
        .select("source", "path", "n_records", "n_bytes", "damage")
    )
    report, (n_corrupt,) = measure(report.fillna(0), F.count("damage"))
    if n_corrupt and not salvage:
        first_corrupt = report.where("damage IS NOT NULL").first()
        raise CorruptArchiveError(
            f"{n_corrupt} damaged, such as {first_corrupt.source}: {first_corrupt.damage}"
        )
    return report


def _read_index_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    lines = spark.read.json(folder, schema, pathGlobFilter=f"*{INDEX_SUFFIX}")
    return lines.withColumn(
        "path", left(file_path(), F.length(file_path()) - len(INDEX_SUFFIX))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index entry and archive ``path`` of each record in the normalised archives."""
    return _read_index_lines(spark, folder, INDEX_SCHEMA).dropna(subset="offset")


def _record_to_row(record: WarcRecord) -> tuple:
    get_field = record.fields.get

    def get_int_field(name: str) -> int | None:
        return (
            int(get_field(name))
            if get_field(name, "").removeprefix("-").isdecimal()
            else None
        )

    if get_field("warc-type") == "revisit":
        declared_digest = (
            get_field("warc-payload-digest", "").rpartition(":")[2] or None
        )
        payload_values = get_int_field("payload-length"), declared_digest, None
    else:
        payload = record.payload
        payload_values = len(payload), payload_digest(payload), payload
    header_values = map(
        get_field, ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
    )
    return (
        *header_values,
        get_int_field("page-id"),
        get_int_field("refers-to-page-id"),
        *payload_values,
    )


def _extract_records(archives: Iterator[tuple]) -> Iterator[tuple]:
    for content, members in archives:
        for offset, length in members:
            record = zlib.decompress(content[offset : offset + length], _GZIP_WINDOW)
            yield _record_to_row(next(read_records(io.BytesIO(record))))


def fetch_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by the output of ``read_index``, or any subset of its rows.

    Size and digest are computed from the payload as read. A revisit record has no payload, and
    reports the size and digest of the payload it ``refers_to``. Only archives containing requested
    records are read. The index entries are broadcast if small enough, and shuffle-joined otherwise.
    """
    members = sort_array(collect_list(array("offset", "length"))).alias("members")
    estimated_cells = 3 * F.size("members") + octet_length("path") / 16
    members_by_path, (n_cells,) = measure(
        index.groupBy("path").agg(members), F.sum(estimated_cells), keep=store
    )
    archives = read_files(
        index.sparkSession,
        (row.path for row in members_by_path.select("path").collect()),
    )
    joined = archives.join(broadcast_if_small(members_by_path, n_cells), "path")
    return _map_rows(
        joined.select("content", "members"), _extract_records, RECORD_SCHEMA
    )
