"""Tests for binary-code cosine estimates and near-duplicate search, against exact results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollmatch.llm import embedding_dedup, queries
from rollmatch.llm.binary_codes import Quantizer, l2_normalize
from rollmatch.llm.corpus import read_table
from rollmatch.llm.embedding_dedup import find_near_duplicate_vectors, plan_lsh_tables
from rollmatch.llm.queries_sql import EXACT_EMBEDDING_GROUPS_SQL
from tests.llm.support import collect_by_id, create_df, connect_duckdb
from tests.support import assert_same_as_sql, to_multiset

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_vector_pairs(cosine, count, dimension=64, seed=0):
    base, noise = np.random.default_rng(seed).normal(size=(2, count, dimension))
    base = l2_normalize(base)
    orthogonal = l2_normalize(noise - (noise * base).sum(1, keepdims=True) * base)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_df(spark, *arrays):
    return create_df(spark, list(enumerate(np.concatenate(arrays).tolist())), SCHEMA)


@pytest.mark.parametrize("dimension", [3, 64, 300])
@pytest.mark.parametrize("cosine", [0.3, 0.95])
def test_estimates_are_unbiased_with_calibrated_standard_errors(cosine, dimension):
    z_scores = []
    for seed in range(30 if dimension < 100 else 3):
        quantizer = Quantizer(dimension, seed)
        left, right = map(
            quantizer.encode, generate_vector_pairs(cosine, 200, dimension, seed)
        )
        errors = quantizer.estimates(left, right).diagonal() - cosine
        z_scores.append(
            errors / quantizer.standard_errors(left, right, cosine).diagonal()
        )
    assert abs(np.mean(z_scores)) < 0.15
    assert 0.85 < np.std(z_scores) < 1.15


def test_finds_pairs_just_above_threshold_and_none_just_below(spark):
    vectors_df = create_embeddings_df(
        spark,
        *generate_vector_pairs(0.950001, 1500),
        *generate_vector_pairs(0.949999, 500, seed=1)
    )
    actual = collect_by_id(find_near_duplicate_vectors(vectors_df), "vec_id")
    recall = np.mean([actual[1500 + n].component_id == n for n in range(1500)])
    assert recall >= 0.995
    assert all(actual[n].n_links == 0 and actual[n].kept for n in range(3000, 4000))


def test_tiled_dense_cluster_and_edge_case_vectors_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=16)
    vectors = [
        *(centroid + 0.2 * rng.normal(size=(150, 16))).tolist(),
        *[centroid.tolist()] * 60,
    ]
    vectors += rng.normal(size=(100, 16)).tolist()
    vectors += [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
    ]
    vectors += [
        [math.inf, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0],
        [5.0, -0.0],
        [-1.0, 0.0],
        [2.0],
        [3.0],
    ]
    vectors_df = create_df(spark, list(enumerate(vectors)), SCHEMA).withColumn(
        "digest", lit("own")
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, recall=1 - 1e-7, standard_errors=6
    )
    assert_same_as_sql(
        result_df, connect_duckdb(embeddings=vectors_df), EXACT_EMBEDDING_GROUPS_SQL
    )


def test_handles_duplicate_rows_null_ids_and_extreme_norms(spark):
    rows = [
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (None, [1e-300, 0.0]),
        (2, [0.0, 1.0]),
    ]
    expected = [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (2, 0, 2, True)]
    assert to_multiset(
        find_near_duplicate_vectors(create_df(spark, rows, SCHEMA))
    ) == to_multiset(expected)


def test_lsh_bucket_size_stays_constant_as_row_count_grows():
    (base_bits, base_tables), (bits, tables) = (
        plan_lsh_tables(n, 0.95, 0.999) for n in (2**16, 2**32)
    )
    assert bits == base_bits + 16
    assert base_tables < tables < 100


def test_embedding_groups_query_matches_sql(spark, small_dir):
    connection = connect_duckdb(embeddings=read_table(spark, small_dir, "embeddings"))
    result_df = queries.embedding_groups(spark, small_dir)
    assert_same_as_sql(result_df, connection, EXACT_EMBEDDING_GROUPS_SQL)
