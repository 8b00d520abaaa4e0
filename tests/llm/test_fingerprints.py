"""Tests for Order MinHash: agreement with a reference implementation, and sensitivity to edits."""

import random
import re
from bisect import bisect_left
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from rollmatch.llm.fingerprints import (
    CHARACTER_TOKEN_PATTERN,
    WORD_TOKEN_PATTERN,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.support import (
    collect_by_id,
    replace_random_words,
    create_df,
    create_docs_df,
    generate_text,
    uses_python_udf,
)


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` of the given byte strings as a signed integer."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def raw(value, n_bytes=8):
    return value.to_bytes(n_bytes, "little", signed=True)


def reference_fingerprint(text, k, tuple_size, n_entries, pattern):
    tokens = [token.encode() for token in re.findall(pattern, text or "", re.ASCII)]
    hashes = [
        spark_hash(*tokens[i : i + k]) for i in range(max(len(tokens) - k, 0) + 1)
    ]
    counts, ring = Counter(), []
    for position, shingle_hash in enumerate(hashes):
        prefix = shingle_hash >> 28 << 28
        rank = (
            spark_hash(raw(prefix), raw(counts[prefix], 4))
            if counts[prefix]
            else prefix
        )
        ring.append((rank >> 28 << 28, position))
        counts[prefix] += 1
    ring.sort()
    entries = []
    for entry in range(n_entries):
        start, state = bisect_left(ring, (entry * (2**64 // n_entries) - 2**63, 0)), 0
        for position in sorted(
            ring[(start + n) % len(ring)][1] for n in range(tuple_size)
        ):
            state = spark_hash(raw(state), raw(hashes[position]))
        entries.append(f"{state % 2**64 >> 32:08X}")
    return "".join(entries)


@pytest.mark.parametrize(
    "settings", [(2, 2, 64, WORD_TOKEN_PATTERN), (4, 3, 10, CHARACTER_TOKEN_PATTERN)]
)
def test_fingerprints_match_reference(spark, settings):
    texts = [
        None,
        "",
        " ",
        "a",
        "a b",
        "a b",
        "a b a b a b c",
        "la " * 3000,
        "x" * 5000,
    ]
    texts += [
        "漢字のテキスト 😀 mixed",
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(3, 70)),
    ]
    actual = collect_by_id(
        with_fingerprint(create_docs_df(spark, texts), "text", "print", *settings)
    )
    assert [actual[n].print for n in sorted(actual)] == [
        reference_fingerprint(t, *settings) for t in texts
    ]


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    text = generate_text(1, 2000)
    chunks = re.findall(r"(?:\S+ ){100}", text + " ")
    shuffled = "".join(random.Random(0).sample(chunks, len(chunks)))
    variants = [
        text,
        replace_random_words(text, 40, 0),
        replace_random_words(text, 300, 0),
        generate_text(2, 2000),
        shuffled,
    ]
    variants += [" ".join([text] * 3)]
    pairs_df = create_df(
        spark, [(text, variant) for variant in variants], "text string, other string"
    )
    pairs_df = with_fingerprint(
        with_fingerprint(pairs_df, n_entries=256), "other", "b", n_entries=256
    )
    similarity_df = pairs_df.select(
        fingerprint_similarity(col("fingerprint"), col("b"))
    )
    identical, few_edits, many_edits, unrelated, reordered, repeated = (
        score for (score,) in similarity_df.collect()
    )
    assert 1 == identical > few_edits > 0.7 > many_edits > 0.15 > unrelated
    assert 0.3 < reordered < 0.7
    assert repeated < 0.3
    assert not uses_python_udf(similarity_df)


def test_conflicting_columns_are_preserved_or_overwritten(spark):
    docs_df = create_docs_df(spark, ["a b c"]).withColumns(
        {"_ring": lit(1), "fingerprint": lit(2)}
    )
    (row,) = with_fingerprint(docs_df).collect()
    assert row == (
        0,
        "a b c",
        1,
        reference_fingerprint("a b c", 2, 2, 64, WORD_TOKEN_PATTERN),
    )
    assert with_fingerprint(docs_df.limit(0)).count() == 0
