"""Tests that the trigram sketch retains all similar text pairs with few false positives."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, concat, expr, size

from rollmatch.functions.minhash import (
    SKETCH_WORDS,
    Banding,
    may_reach_similarity,
    signature,
)
from rollmatch.functions.text import trigrams
from rollmatch.operators import joins
from rollmatch.operators.joins import prefix_columns
from rollmatch.operators.trigram_join import find_similar_texts
from tests.brute_force import trigram_set
from tests.support import count_shuffled_rows, table


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_sketch_retains_similar_pairs_and_prunes_dissimilar_pairs(spark, threshold):
    # Generate names from a small vocabulary so that many share one or two words.
    rng = random.Random(5)
    words = [
        "".join(rng.choices("abcdefghilmnoprstu\U0001d49c", k=8)) for _ in range(12)
    ]
    names = sorted(
        {" ".join(rng.sample(words, 3)) for _ in range(150)} | {"aaa", "aaaaaa"}
    )
    text = col("text")
    sketch = signature(text, Banding.for_threshold(threshold)).sketch
    parts = concat(array(size(trigrams(text))), sketch).alias("parts")
    names_df = table(spark, list(enumerate(names)), "rec_no bigint, text string")
    sketches_df = names_df.select("rec_no", parts).checkpoint()
    pairs_df = prefix_columns(sketches_df, "left").join(
        prefix_columns(sketches_df, "right"), expr("left_id < right_id")
    )
    indices = range(SKETCH_WORDS + 1)
    sides = ([col(f"{side}_parts")[i] for i in indices] for side in ("left", "right"))
    candidates_df = pairs_df.where(may_reach_similarity(*sides, threshold)).select(
        "left_id", "right_id"
    )
    candidate_pairs = set(map(tuple, candidates_df.collect()))

    trigram_set_pairs = combinations(enumerate(map(trigram_set, names)), 2)
    jaccard = {(i, j): len(a & b) / len(a | b) for (i, a), (j, b) in trigram_set_pairs}
    similar_pairs = {pair for pair, score in jaccard.items() if score >= threshold}
    dissimilar_candidates = {
        pair for pair in candidate_pairs if jaccard[pair] < threshold - 0.15
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(dissimilar_candidates) < len(similar_pairs) / 5


def test_singleton_bands_are_not_shuffled_when_shared_bands_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_CELLS", 150)
    # Use MD5 digests as names; twenty have a near-duplicate with one extra character.
    name_expr = "concat(md5(string(id % 2000)), if(id < 2000, '', 'x')) name"
    matches_df = find_similar_texts(
        spark.range(2_020).selectExpr("id rec_no", name_expr), "name", 0.7
    )
    assert count_shuffled_rows(matches_df) < 3 * 2_020
    assert matches_df.count() == 20
