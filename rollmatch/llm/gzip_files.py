"""Gzip file I/O through Spark's built-in readers and writers, on any file system Spark supports.

Python workers cannot access Hadoop file systems or their credentials. The text source and sink
can, and they pass bytes through unchanged, apart from the line separator.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    endswith,
    expr,
    lit,
    replace,
    url_decode,
    when,
)

from rollmatch.in_task import register_pickle_by_value

register_pickle_by_value(__name__)

RENAME_THREADS = 32

# Decompressed streams are split in the middle of each blank line. A truncated stream loses its last
# chunk, so it can never appear to end with a complete blank line.
_CHUNK_DELIMITER = "\r\n\r"
# An empty gzip stream is short, and its trailer has a zero checksum and a zero length.
_EMPTY_STREAM_CONDITION = "length <= 1024 AND endswith(content, X'0000000000000000')"


def file_path() -> Column:
    """Return each scanned row's source file path, URL-decoded so that Spark accepts it as input."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def read_decompressed_chunks(
    spark: SparkSession, folder: str, suffix: str
) -> DataFrame:
    """Read the files under ``folder`` as decompressed chunks, with columns ``path`` and ``piece``.

    Use ``ChunkedStream`` to reassemble the chunks. Each task streams whole files, in order. A
    corrupt file yields the chunks that precede the corruption.
    """
    reader = spark.read.options(lineSep=_CHUNK_DELIMITER, ignoreCorruptFiles=True)
    chunks_df = reader.text(
        folder, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    return chunks_df.select(
        file_path().alias("path"), col("value").cast("binary").alias("piece")
    )


def list_non_empty_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return the ``path`` of each file under ``folder``, excluding empty gzip streams."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    path = file_path().alias("path")
    return files_df.select(path).join(
        files_df.where(_EMPTY_STREAM_CONDITION).select(path), "path", "left_anti"
    )


def read_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the ``path`` and compressed ``content`` of files written by ``write_files``."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return spark.read.load(escaped_paths, "binaryFile").select(
        file_path().alias("path"), "content"
    )


class ChunkedStream(io.RawIOBase):
    """A readable stream that reassembles one file from its chunks, restoring the delimiters."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        delimited_chunks = (_CHUNK_DELIMITER.encode() + chunk for chunk in pieces)
        self._parts = filter(None, chain(islice(pieces, 1), delimited_chunks))
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        unread = self._unread or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(unread))
        buffer[:size], self._unread = unread[:size], unread[size:]
        return size


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's gzip ``content``, of bounded size, to the file ``name`` in a new folder.

    Spark commits the files to a hidden staging directory, so a failed task leaves no partial output.
    They are then renamed, fewest suffixes first, so a sidecar never appears before its data file.
    """
    spark = files_df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.exists(hadoop_path(folder)):
        raise FileExistsError(f"archives go into a new folder, but {folder} exists")

    # The text sink appends a separator to every row, so strip the content's trailing zero byte (the
    # high byte of gzip's length field) and let the separator restore it. If the last member is too
    # long for that byte to be zero, append an empty gzip member without its final byte instead.
    empty_member = lit(gzip.compress(b"", mtime=0)[:-1])
    unterminated_content = when(
        endswith("content", lit(b"\0")),
        expr("substring(content, 1, length(content) - 1)"),
    ).otherwise(concat("content", empty_member))
    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    writer = files_df.select(
        "name", unterminated_content.cast("string").alias("value")
    ).write
    writer.partitionBy("name").text(staging_dir, compression="none", lineSep="\0")

    def publish(name: str, partition_dir) -> None:
        (part_file,) = file_system.listStatus(partition_dir)
        if not file_system.rename(part_file.getPath(), hadoop_path(f"{folder}/{name}")):
            raise OSError(f"could not publish {folder}/{name}")

    partition_dirs = (
        status.getPath() for status in file_system.listStatus(hadoop_path(staging_dir))
    )
    dirs_by_name = {
        unquote(path.getName().partition("=")[2]): path for path in partition_dirs
    }
    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        for n_suffixes in sorted({name.count(".") for name in dirs_by_name if name}):
            names = [
                name for name in dirs_by_name if name and name.count(".") == n_suffixes
            ]
            list(pool.map(publish, names, map(dirs_by_name.get, names)))
    file_system.delete(hadoop_path(staging_dir), True)
