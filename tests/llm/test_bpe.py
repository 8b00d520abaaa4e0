"""Tests for prefix-table BPE encoding, using tiktoken as the reference."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col, lit

from rollmatch.llm import queries
from rollmatch.llm.bpe import RANK_FILE, Tokenizer
from rollmatch.llm.bpe_pieces import SPLIT_PATTERN, Splitter
from rollmatch.llm.bpe_vocabulary import PrefixEncoder, Vocabulary, read_ranks
from rollmatch.llm.corpus import read_table
from tests.llm.support import collect_by_id, create_df, create_docs_df, generate_text

TEXT_FRAGMENTS = [
    *"aaeeinst  \n\t'.-=01",
    "'ll",
    "'re",
    "é",
    "漢",
    "😀",
    " ",
    "\x1c",
    "\0",
    "the",
    "ing",
]


def generate_random_text(seed, length):
    return "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=length))


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return read_ranks(lines)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def test_prefix_table_encodes_every_prefix(ranks):
    encoder = PrefixEncoder(Vocabulary.from_ranks(ranks))
    unsplit_encoding = tiktoken.Encoding(
        "own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    for text in [
        "a" * 70,
        " " * 70,
        "=-" * 40,
        "." * 70,
        *(generate_random_text(n, 40) for n in range(300)),
    ]:
        table = encoder.last_tokens(text.encode())
        for end in range(len(text) + 1):
            prefix = text[:end]
            assert encoder.tokens(
                table[: len(prefix.encode())]
            ) == unsplit_encoding.encode_ordinary(prefix)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer, expected_ids):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "ab" * 30_000,
        generate_text(0, 20_000),
        "twice",
        "twice",
    ]
    texts += [generate_random_text(seed, 200) for seed in range(200)]
    docs_df = create_docs_df(spark, texts).withColumn("token_ids", lit("clash"))
    for doc_id, row in collect_by_id(
        tokenizer.decode(tokenizer.encode(docs_df))
    ).items():
        assert row.token_ids == expected_ids(texts[doc_id])
        assert row.decoded == (texts[doc_id] or "").encode()


def test_splitter_matches_regex_findall():
    fragments = [*"'s'd't'mlrve   \n\t.1", "ll", "re", "ve", "é", "\xa0", "😀"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 9))
        for seed in range(30_000)
    ]
    expected = [
        [piece.encode() for piece in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    for pattern in (SPLIT_PATTERN, f"({SPLIT_PATTERN})"):
        assert Splitter.of(pattern).split(pa.array(texts)).to_pylist() == expected


def test_all_code_points_match_tiktoken(spark, tokenizer, expected_ids):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    texts = [
        "'s".join([*characters[i : i + 4096], ""])
        for i in range(0, len(characters), 4096)
    ]
    result_df = tokenizer.round_trip(
        create_docs_df(spark, texts), ["packed_ids", "round_trips"]
    )
    for row in result_df.drop("text").collect():
        assert np.frombuffer(row.packed_ids, "<u4").tolist() == expected_ids(
            texts[row.doc_id]
        )
        assert row.round_trips


def test_unknown_and_null_ids_decode_to_null(spark, tokenizer):
    df = create_df(
        spark,
        [([64],), ([],), (None,), ([None],), ([-1],), ([10**6],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in tokenizer.decode(df).collect()] == [
        b"a",
        b"",
        *[None] * 4,
    ]


def test_reencode_matches_tiktoken_after_edits_and_appends(
    spark, tokenizer, expected_ids
):
    rng = random.Random(0)
    rows = [(None, "new"), ("old", None), ("we'l", "we'll"), ("a  ", "a  b")]
    for seed in range(300):
        old_text = generate_random_text(seed, 60)
        start, end = sorted(rng.choices(range(len(old_text) + 10), k=2))
        rows.append(
            (
                old_text,
                old_text[:start]
                + generate_random_text(-seed, rng.randrange(4))
                + old_text[end:],
            )
        )
    encoded_df = tokenizer.with_prefix_tables(
        create_df(spark, rows, "text string, new string")
    )
    edited_df = encoded_df.withColumns({"old_text": col("text"), "text": col("new")})
    for row in tokenizer.reencode(edited_df).collect():
        assert row.token_ids == expected_ids(row.text)
        assert len(row.last_tokens) == len((row.text or "").encode())


def test_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="does not lead"):
        Vocabulary.from_ranks(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
        )


def test_round_trip_query_returns_expected_digests(spark, small_dir, expected_ids):
    actual = collect_by_id(queries.token_round_trip(spark, small_dir))
    for doc_id, doc in collect_by_id(read_table(spark, small_dir, "documents")).items():
        ids = np.array(expected_ids(doc.text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, doc.text.encode())
        )
        assert actual[doc_id] == (doc_id, len(ids), *digests)
