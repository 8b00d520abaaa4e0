"""Test k-d tree searches against brute-force word comparison. The words are synthetic."""

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollmatch.llm import spelling_variants
from rollmatch.llm.corpus import read_table
from rollmatch.llm.kd_tree import KdTree
from rollmatch.llm.queries_sql import VARIANT_GROUPS_SQL, WORD_OCCURRENCES_SQL
from rollmatch.llm.spelling_variants import (
    count_words,
    group_variants,
    find_near_words,
    word_occurrences,
)
from tests.llm.support import create_df, create_docs_df, connect_duckdb
from tests.support import assert_same_as_sql, to_multiset

WORD_COUNT_SCHEMA = "word string, n bigint"


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_variant_groups(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(matches, key=lambda w: (-counts[w], w))
        for word, matches in neighbours.items()
        if matches
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


@pytest.mark.parametrize("over, under", [(0, 0), (1, 0), (1, 1)])
def test_kd_tree_finds_all_neighbours_with_few_false_positives(over, under):
    points, queries = np.random.default_rng(0).poisson(0.8, (2, 1500, 9))
    tree = KdTree.build(points, 4)
    query_indices, leaves = tree.leaves_near(queries, over, under)
    members = tree.members.take(leaves)
    hit_counts = np.zeros((1500, 1500), int)
    np.add.at(hit_counts, (np.repeat(query_indices, members.sizes), members.values), 1)
    diffs = queries[:, None] - points
    is_near = (diffs.clip(0).sum(2) <= over) & ((-diffs).clip(0).sum(2) <= under)
    assert (
        is_near.any() and (hit_counts[is_near] == 1).all() and hit_counts.mean() < 0.1
    )


@pytest.mark.parametrize("crowded", [False, True], ids=["one cell", "cells and tiles"])
def test_variant_groups_match_brute_force_reference(spark, monkeypatch, crowded):
    if crowded:
        for name, value in {
            "CELL_WORDS": 60,
            "CELL_SAMPLE": 20,
            "TILE_NUMBERS": 1200,
        }.items():
            monkeypatch.setattr(spelling_variants, name, value)
    rng = random.Random(0)
    random_words = [
        "".join(rng.choices("aabcé😀￮", k=rng.randint(1, 6))) for _ in range(900)
    ]
    anagrams = map("".join, permutations("aabcéz"))
    counts = {
        word: 10 ** rng.randrange(5) for word in sorted({*random_words, *anagrams})
    }
    expected = reference_variant_groups(counts)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert to_multiset(
        group_variants(create_df(spark, counts.items(), WORD_COUNT_SCHEMA))
    ) == to_multiset(expected)


def test_long_variant_chain_resolves_to_single_root(spark):
    words_df = create_df(
        spark,
        [("a" * length, 10**length) for length in range(1, 12)],
        WORD_COUNT_SCHEMA,
    )
    assert {row.root for row in group_variants(words_df).collect()} == {"a" * 11}


def test_handles_edge_case_words(spark):
    long_word = "ab" * 50_000
    rows = [
        (None, 9),
        ("", 9),
        ("nil", None),
        ("nix", 0),
        ("x", 1),
        (long_word, 5),
        (long_word, 5),
    ]
    rows += [(long_word[1:], 1), (long_word[:-1] + "a", 2), (long_word[::-1], 2)]
    words_df = create_df(spark, rows, WORD_COUNT_SCHEMA).withColumns(
        {"form": lit(1), "length": lit("own")}
    )
    assert to_multiset(group_variants(words_df)) == to_multiset(
        [
            ("x", None, "x", 1, 0, None),
            (long_word, None, long_word, 10, 2, None),
            (long_word[1:], long_word, long_word, 1, 2, 10),
            (long_word[:-1] + "a", None, long_word[:-1] + "a", 2, 1, None),
            (long_word[::-1], None, long_word[::-1], 2, 1, None),
        ]
    )
    assert (
        find_near_words(words_df).count() == 3
        and group_variants(words_df.limit(0)).collect() == []
    )
    with pytest.raises(ValueError, match="circles"):
        group_variants(words_df, dominance=1)


def test_lowercases_only_ascii_letters(spark):
    texts = [
        None,
        "",
        "ÉcolierS×,short 7Écoliers× ÉCOLIERS×",
        "y" * 500_000,
        "y" * 500_000,
    ]
    counts_df = count_words(
        word_occurrences(create_docs_df(spark, texts).withColumn("word", lit(1)))
    )
    assert to_multiset(counts_df) == to_multiset([("Écoliers×", 3), ("y" * 500_000, 2)])


def test_corpus_variant_groups_match_reference_sql(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    connection = connect_duckdb(documents=docs_df)
    connection.execute(f"CREATE VIEW occurrences AS {WORD_OCCURRENCES_SQL}")
    groups_df = group_variants(count_words(word_occurrences(docs_df)))
    assert_same_as_sql(groups_df, connection, VARIANT_GROUPS_SQL)
