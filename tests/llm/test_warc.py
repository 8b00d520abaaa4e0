"""Test WARC round trips and byte-level output. Pages are synthetic and corruption is deliberate."""

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from rollmatch.llm.warc import (
    INDEX_SUFFIX,
    fetch_records,
    normalise_archives,
    read_index,
    write_archives,
)
from rollmatch.llm.warc_records import CorruptArchiveError
from tests.llm.support import create_df
from tests.support import to_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc"


def build_resource_record(block):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\ncontent-length: %d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, min_bytes
):
    htmls = [
        (1, "same é"),
        (9, "same é"),
        (9, "same é"),
        (None, "same é"),
        (2, None),
        (3, ""),
    ]
    htmls += [(4, FAKE_WARC_RECORD), (-5, "long " * 400_000)]
    rows = [
        (page_id, "http://a.test/é\r\nX: y" if html else None, html)
        for page_id, html in htmls
    ]
    pages_df = (
        create_df(spark, rows, PAGE_SCHEMA)
        .withColumn("digest", lit("clash"))
        .repartition(2)
    )
    raw_dir = str(tmp_path / "whole files")
    normalised_dir = f"file://{tmp_path}/one + one"
    write_archives(pages_df, raw_dir, min_bytes)
    normalise_archives(spark, raw_dir, normalised_dir)
    records = fetch_records(read_index(spark, normalised_dir)).collect()

    original_ids = {1: 9, None: 9} | ({2: 3} if min_bytes == 0 else {})
    expected = []
    for page_id, html in htmls:
        payload = (html or "").encode()
        original_id = original_ids.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (record_type, page_id, original_id, len(payload), digest, stored_payload)
        )
    assert to_multiset((row.record_type, *row[4:]) for row in records) == to_multiset(
        expected
    )
    assert {row.url for row in records} == {
        "http://a.test/%C3%A9%0D%0AX:%20y",
        "about:blank",
    }


def test_each_record_is_one_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [
        build_resource_record(block)
        for block in (b"", FAKE_WARC_RECORD.encode(), bytes(range(256)) * 999)
    ]
    stream = b"".join(records)
    for name, split_offset in [("one", len(stream)), ("two", 100)]:
        (tmp_path / "in" / name).mkdir(parents=True)
        content = gzip.compress(stream[:split_offset]) + gzip.compress(
            stream[split_offset:]
        )
        (tmp_path / "in" / name / "crawl.warc.gz").write_bytes(content)
    report = normalise_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).collect()
    assert len({row.path for row in report}) == 2
    for row in report:
        path = row.path.removeprefix("file:")
        content = Path(path).read_bytes()
        with gzip.open(path + INDEX_SUFFIX) as index_file:
            *entries, _ = map(json.loads, index_file)
        members = [content[entry["offset"] :][: entry["length"]] for entry in entries]
        assert list(map(gzip.decompress, members)) == records
        assert b"".join(members) == content and (row.n_records, row.n_bytes) == (
            3,
            len(content),
        )
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.web.link./crawl", tmp_path.as_uri()
    )
    root = "viewfs://web/crawl"
    # Cover all line ending combinations, as the decompressed stream is split and rejoined on them.
    htmls = [
        "".join(random.Random(seed).choices("\r\r\n\n\0a", k=9_000))
        for seed in range(60)
    ]
    pages_df = create_df(
        spark, [(n, None, html) for n, html in enumerate(htmls)], PAGE_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, f"{root}/whole", archive_bytes=100_000)
    report_df = normalise_archives(
        spark, f"{root}/whole", f"{root}/members", archive_bytes=30_000
    )
    n_sources, n_archives, max_bytes = report_df.selectExpr(
        "count(DISTINCT source)", "count(path)", "max(n_bytes)"
    ).first()
    assert 1 < n_sources < n_archives and max_bytes < 35_000
    assert len([*(tmp_path / "members").glob("[!.]*")]) == 2 * n_archives

    index_df = read_index(spark, f"{root}/members")
    records_df = fetch_records(index_df).selectExpr("page_id", "string(payload)")
    assert to_multiset(records_df) == to_multiset(enumerate(htmls))
    assert fetch_records(index_df.where("offset = 0")).count() == n_archives


def test_preserves_large_gzip_member(spark, tmp_path):
    write_archives(
        create_df(spark, [(1, None, "x" * 17_000_000)], PAGE_SCHEMA),
        f"{tmp_path}/whole",
    )
    normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/members")
    first, second = (
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/p*.warc.gz")
    )
    assert first == second and len(first) > 17_000_000


def test_non_gzip_file_is_corrupt_but_empty_stream_is_valid(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "empty.warc.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "in" / "plain.warc.gz").write_bytes(
        build_resource_record(b"not compressed")
    )
    report_df = normalise_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", salvage=True
    )
    ((source, *details),) = report_df.collect()
    assert source.endswith("plain.warc.gz") and details == [
        None,
        0,
        0,
        "nothing can be inflated",
    ]


def test_corrupt_archives_raise_unless_salvage_is_enabled(spark, tmp_path):
    valid_record = build_resource_record(b"fine")
    corrupt_archives = {
        "cut-stream": gzip.compress(valid_record) + gzip.compress(valid_record)[:15],
        "cut-record": gzip.compress(valid_record + valid_record[:-7]),
        "no-length": gzip.compress(valid_record + b"WARC/1.1\r\n\r\n"),
        "no-record": gzip.compress(valid_record + b"<html>"),
    }
    (tmp_path / "in").mkdir()
    for name, content in corrupt_archives.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
    with pytest.raises(CorruptArchiveError, match="4 damaged"):
        normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "strict"))
    report_df = normalise_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "kind"), salvage=True
    )
    assert [(row.n_records, bool(row.damage)) for row in report_df.collect()] == [
        (1, True)
    ] * 4


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "whole"))
    normalise_archives(spark, str(tmp_path / "whole"), str(tmp_path / "members"))
    assert fetch_records(read_index(spark, str(tmp_path / "members"))).count() == 0
