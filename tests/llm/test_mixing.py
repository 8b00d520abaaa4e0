"""Tests for apportionment against a sequential reference, and source mixing against its targets."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from rollmatch.llm import apportionment, offsets, queries
from rollmatch.llm.apportionment import water_filling_levels, sainte_lague, capped_share
from rollmatch.llm.mixing import mix_sources, extract_mixed_texts, word_count
from rollmatch.session import store
from tests.llm.support import create_df
from tests.support import to_multiset, settings

SCHEMA = "doc_id bigint, source string, text string"
PARTY_SCHEMA = "party bigint, votes double, cap bigint"


def reference_apportionment(n_seats, votes, caps):
    seats = [0] * len(votes)
    for _ in range(n_seats):
        eligible_parties = [
            n for n in range(len(votes)) if votes[n] and seats[n] < caps[n]
        ]
        if eligible_parties:
            seats[
                max(eligible_parties, key=lambda n: (votes[n] / (2 * seats[n] + 1), -n))
            ] += 1
    return seats


@pytest.mark.parametrize("n_parties", [0, 1, 7, 25])
def test_apportionment_matches_sequential_reference(spark, monkeypatch, n_parties):
    monkeypatch.setattr(apportionment, "_RUN_SEATS", 3)
    rng = random.Random(n_parties)
    seat_totals = [*range(100), 400, 10_000]
    votes = rng.choices([0, 1, 1, 3, 5, 40], k=n_parties)
    caps = rng.choices([0, 2, 9, 100], k=n_parties)
    parties_df = create_df(spark, zip(range(n_parties), votes, caps), PARTY_SCHEMA)
    expected = zip(
        *(reference_apportionment(n_seats, votes, caps) for n_seats in seat_totals)
    )
    assert to_multiset(sainte_lague(parties_df, n_parties, seat_totals)) == to_multiset(
        enumerate(expected)
    )


def test_redistributes_excess_until_no_cap_is_exceeded(spark):
    parties_df = create_df(
        spark, zip(range(4), [5, 2, 1, 0], [10, 40, 100, 5]), PARTY_SCHEMA
    )
    shares = (
        capped_share(lit(level))
        for level in water_filling_levels(parties_df, [80, 500])
    )
    assert [*zip(*parties_df.select(*shares).collect())] == [
        (10, 40, 30, 0),
        (10, 40, 100, 0),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", None, "unlisted"], [6, 2, 1, 1], k=300)
    rows = [
        (n, source, " ".join(f"{n}.{word}" for word in range(rng.randint(1, 60))))
        for n, source in enumerate(sources)
    ]
    rows += [
        (300, "hot", "w\t" * 5000),
        (301, "b", None),
        (302, "silent", ""),
        (None, "b", "x y"),
    ]
    return create_df(spark, [*rows, rows[-1]], SCHEMA).withColumns(
        {"_plan": lit(1), "size": lit("?")}
    )


def run_mix_sources(docs, seed=0):
    weights = {"hot": 2, "b": 1, None: 3, "silent": 1}
    return mix_sources(
        docs, weights, word_count(), 0.9, 2, n_shards=4, block_tokens=50, seed=seed
    )


@pytest.fixture(scope="module")
def mixed(docs):
    return store(run_mix_sources(docs))


def assert_quotas_match_reference(rows, n_shards, get_quotas):
    source_stats = {row.source: row for row in rows}
    sources = [
        source_stats[name]
        for name in sorted(source_stats, key=lambda name: (name is None, name))
    ]
    (block_size,), targets = {row.block_tokens for row in rows}, [
        row.target for row in sources
    ]
    caps = [-(-2 * row.source_size // block_size) for row in sources]
    seat_totals = [
        round(sum(targets) / block_size) * (shard + 1) // n_shards
        for shard in range(n_shards)
    ]
    expected = zip(
        *(reference_apportionment(n_seats, targets, caps) for n_seats in seat_totals)
    )
    for source, seats in zip(sources, expected):
        assert tuple(accumulate(get_quotas(source))) == seats
        sampled_tokens = sum(row.taken for row in rows if row.source == source.source)
        assert sampled_tokens == min(seats[-1] * block_size, 2 * source.source_size)


def test_each_shard_meets_its_quota_of_fixed_size_blocks(mixed):
    rows, token_counts = mixed.collect(), Counter()
    for row in rows:
        assert row.size == len((row.text or "").split()) and row._plan == 1
        assert (
            row.taken
            == sum(piece.end - piece.start for piece in row.pieces)
            <= 2 * row.size
        )
        for piece in row.pieces:
            token_counts[row.source, piece.shard] += piece.end - piece.start
    source_stats = {row.source: row for row in rows}
    assert (
        source_stats[None].target == 2 * source_stats[None].source_size
        and source_stats["unlisted"].target == 0
    )
    n_blocks = sum(sum(row.quotas) for row in source_stats.values())
    assert n_blocks == round(0.9 * sum(row.size for row in rows) / 50)
    for source, row in source_stats.items():
        expected = [
            min(50 * seats, 2 * row.source_size) for seats in accumulate(row.quotas)
        ]
        assert [
            *accumulate(token_counts[source, shard] for shard in range(4))
        ] == expected
    assert_quotas_match_reference(rows, 4, lambda row: row.quotas)


def test_sampling_depends_on_seed_not_input_partitioning(docs, mixed):
    assert (
        to_multiset(run_mix_sources(docs.repartition(5)))
        == to_multiset(mixed)
        != to_multiset(run_mix_sources(docs, seed=1))
    )


def test_mix_is_independent_of_shuffle_partition_count(spark, docs, mixed):
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert to_multiset(run_mix_sources(docs)) == to_multiset(mixed)


def test_full_sort_fallback_produces_same_mix(docs, mixed, monkeypatch):
    monkeypatch.setattr(offsets, "BROADCAST_CELLS", 0)
    assert to_multiset(run_mix_sources(docs)) == to_multiset(mixed)


def test_extracted_texts_are_whole_documents_or_contiguous_spans(mixed):
    original_texts = {row.doc_id: row.text for row in mixed.collect()}
    token_counts = Counter()
    for row in extract_mixed_texts(mixed).collect():
        assert (
            row.text in original_texts[row.doc_id]
            and len(row.text.split()) == row.taken
        )
        token_counts[row.doc_id] += row.taken
    assert token_counts == dict(
        mixed.where("taken > 0").groupBy("doc_id").sum("taken").collect()
    )


@pytest.mark.parametrize("weight", [1, 0.001])
def test_tiny_source_meets_its_target(spark, weight):
    rows = [(n, "ab"[n % 2], "w " * 101) for n in range(60)] + [
        (60, None, "x y z " * 5)
    ]
    weights = {"a": 5, "b": 2, None: weight}
    mixed_df = store(
        mix_sources(create_df(spark, rows, SCHEMA), weights, word_count(), 1.5, 2)
    )
    token_counts = Counter()
    for row in extract_mixed_texts(mixed_df).collect():
        token_counts[row.source] += len(row.text.split())
    assert token_counts[None] > 0
    assert token_counts == pytest.approx(
        {row.source: row.target for row in mixed_df.collect()}, abs=1
    )


def test_meets_targets_with_200k_sources(spark):
    docs_df = spark.range(200_000).selectExpr("id doc_id", "concat('host', id) source")
    mixed_df = queries.standard_mix(docs_df, 1 + col("doc_id") % 900)
    metric_exprs = (
        "count(*)",
        "max(abs(taken - target))",
        "abs(sum(taken) - 1.5 * sum(size))",
    )
    assert tuple(
        map(float, mixed_df.selectExpr(*metric_exprs).first())
    ) == pytest.approx((200_000, 0, 0), abs=0.99)


def test_source_mix_query_meets_quotas_and_targets(spark, small_dir):
    rows = queries.source_mix(spark, small_dir).collect()
    token_counts = defaultdict(int)
    for row in rows:
        token_counts[row.source_size, row.target] += row.taken
    assert sum(target for _, target in token_counts) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(
        n == pytest.approx(target, rel=0.01) for (_, target), n in token_counts.items()
    )
    assert_quotas_match_reference(rows, 8, lambda row: map(int, row.quotas.split(",")))
