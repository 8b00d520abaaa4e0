"""Tests for hard negative mining with threshold joins, against brute-force scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollmatch.llm import hard_negatives
from rollmatch.llm.corpus import read_table
from rollmatch.llm.hard_negatives import mine_hard_negatives
from rollmatch.llm.queries_sql import HARD_NEGATIVES_SQL
from rollmatch.llm.threshold_join import BANDS, AnchorIndex
from tests.llm.support import create_df, connect_duckdb
from tests.support import assert_same_as_sql, to_multiset

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_hard_negatives(rows, is_anchor):
    quantized = {
        n: ([math.floor(256 * x) for x in vector], label) for n, vector, label in rows
    }
    for anchor in filter(is_anchor, quantized):
        anchor_vector, label = quantized[anchor]
        scores = {
            n: sum(a * b for a, b in zip(anchor_vector, other))
            for n, (other, _) in quantized.items()
        }
        ranked = sorted(quantized.keys() - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if quantized[n][1] == label][:5]:
            positive_score = scores[positive]
            candidates = [
                n
                for n in ranked
                if 80 * positive_score <= 100 * scores[n] <= 100 * positive_score
            ]
            for rank, n in enumerate(
                [n for n in candidates if quantized[n][1] != label][:5], 1
            ):
                yield anchor, positive, rank, n, positive_score, scores[n]


def test_index_skips_bands_without_pruning_in_range_pairs():
    rng = np.random.default_rng(0)
    anchors, vectors = rng.integers(-50, 51, (2, 400, 32))
    scores = anchors @ vectors.T
    thresholds, upper_bounds = np.sort(scores)[:, [-6, -2]].T
    index = AnchorIndex(anchors, thresholds, np.linalg.norm(vectors, axis=1).max())
    is_candidate = np.zeros(scores.shape, bool)
    is_candidate[index.candidates(vectors, upper_bounds)] = True
    assert is_candidate[
        (scores >= thresholds[:, None]) & (scores <= upper_bounds[:, None])
    ].all()
    assert (index.depths < BANDS).mean() > 0.3 and is_candidate.mean() < 0.1


@pytest.mark.parametrize("in_blocks", [False, True], ids=["one block", "blocks"])
def test_mining_matches_brute_force(spark, monkeypatch, in_blocks):
    if in_blocks:
        for name, value in {
            "BLOCK_NUMBERS": 1500,
            "JOIN_WINDOWS": 7,
            "JOIN_ROWS": 16,
        }.items():
            monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(1)

    def generate_vector():
        values = [
            rng.randint(-3, 3) / 7 for _ in range(rng.choice([0, 3, 10, 10, 10, 10]))
        ]
        return [0.25] * 10 if rng.random() < 1 / 3 else values

    ids = rng.sample(range(-50, 250), 240)
    rows = [
        (n, generate_vector(), rng.choice([0, 0, 0, 1, 2, rng.randrange(30)]))
        for n in ids
    ]
    # These rows score near 2**61, where a double would lose the low-order bits.
    rows += [(300 + n, [6e6 + 1 / 256, n / 256], 40 + n % 2) for n in range(12)]
    expected = list(reference_hard_negatives(rows, lambda n: n % 5 == 0))
    result_df = mine_hard_negatives(
        create_df(spark, rows, VECTOR_SCHEMA), col("vec_id") % 5 == 0
    )
    assert len(expected) > 500 and to_multiset(result_df) == to_multiset(expected)


def test_ignores_invalid_rows_and_counts_duplicates_once(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [0.5, 0.5], 1),
        (2, [0.5], 2),
        (3, [0.41, 9.0], 3),
    ]
    edge_cases = [
        (4, None, 2),
        (5, [0.5, None], 2),
        (6, [0.5, math.nan], 2),
        (7, [0.5, -math.inf], 2),
    ]
    edge_cases += [
        (8, [0.5, 1e30], 2),
        (9, [0.5], None),
        (None, [0.5], 2),
        valid_rows[2],
        (3, [0.5], 4),
    ]
    vectors_df = create_df(spark, valid_rows + edge_cases, VECTOR_SCHEMA).withColumns(
        {"rank": lit(""), "norm": lit(0)}
    )
    result_df = mine_hard_negatives(vectors_df, col("vec_id") == 0)
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 1, 2, 32768, 32768), (0, 1, 2, 3, 32768, 26624)]
    )
    assert mine_hard_negatives(vectors_df.limit(0), lit(True)).collect() == []
    with pytest.raises(ValueError, match="percents"):
        mine_hard_negatives(vectors_df, lit(True), percents=(90, 80))


def test_hard_negatives_match_sql(spark, medium_dir):
    vectors_df = read_table(spark, medium_dir, "embeddings")
    result_df = mine_hard_negatives(vectors_df, col("vec_id") % 100 == 0)
    assert_same_as_sql(
        result_df, connect_duckdb(vectors=vectors_df), HARD_NEGATIVES_SQL
    )
