"""Tests for the parity-sketch Jaccard similarity join, against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollmatch.llm import jaccard_join, queries
from rollmatch.llm.corpus import read_table
from rollmatch.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from rollmatch.llm.parity_sketch import ParitySketcher
from rollmatch.llm.queries_sql import TEXT_GROUPS_SQL
from rollmatch.llm.text_arrays import Lists
from tests.llm.support import (
    replace_random_words,
    create_df,
    create_docs_df,
    generate_text,
    connect_duckdb,
)
from tests.support import assert_same_as_sql, to_multiset


def as_lists(*sets):
    values = np.concatenate([np.array(sorted(items), np.uint64) for items in sets])
    return Lists(values, np.array([len(items) for items in sets]))


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_sets_at_threshold_share_a_signature_under_worst_case_ordering(percent):
    sketcher = ParitySketcher(5, percent)
    rng = random.Random(percent)
    for union_size in [*range(2, 60), *rng.sample(range(60, 1500), 150)]:
        shingles = [rng.getrandbits(64) for _ in range(union_size)]
        n_common = -(-union_size * percent // 100)
        split_index = rng.choice([n_common, rng.randint(n_common, union_size)])
        sets = as_lists(
            shingles[:split_index], shingles[:n_common] + shingles[split_index:]
        )
        left_sketch, right_sketch = sketcher.sketches(sets)
        assert (
            np.bitwise_count(left_sketch ^ right_sketch).sum() <= union_size - n_common
        )
        band_signatures = [
            (set(signatures.tolist()), spare)
            for batch in sketcher.signatures(sets)
            for signatures, band, spare in zip(
                batch.lists.split(), batch.bands, batch.spare
            )
            if band == sketcher.band(sets.sizes.max())
        ]
        (left, left_spare), (right, right_spare) = band_signatures
        assert len(left & right) > max(left_spare, right_spare)


def test_edge_case_and_near_threshold_texts_match_brute_force(spark):
    long_text = generate_text(1, 30_000)
    base = generate_text(2, 104)
    footer = generate_text(3, 60)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE ",
        "one two",
        "É",
        "é",
        "a b",
        "a b",
        "x" * 50_000,
    ]
    texts += [
        "x" * 49_999 + "y",
        "la " * 5,
        "la " * 500,
        "la " * 4,
        long_text,
        replace_random_words(long_text, 500, 0),
    ]
    texts += [long_text[: len(long_text) // 2] + " " + generate_text(4, 15_000)]
    texts += [
        base,
        " ".join(base.split()[:84]),
        " ".join(base.split()[-83:]),
        base.upper(),
    ]
    texts += [
        f"{generate_text(seed, 5 + seed % 40)}\n{footer}" for seed in range(10, 90)
    ]
    texts += [
        replace_random_words(generate_text(size, size), n, n)
        for size in range(100, 300, 9)
        for n in range(8)
    ]
    chain_words = generate_text(5, 600).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 400, 11)]
    docs_df = create_docs_df(spark, texts).repartition(3)
    assert_same_as_sql(
        find_near_duplicate_groups(docs_df),
        connect_duckdb(documents=docs_df),
        TEXT_GROUPS_SQL,
    )


def test_slicing_and_tiling_large_cluster_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_TEXTS", 16)
    variants = [
        replace_random_words(generate_text(7, 150), 1 + seed % 5, seed)
        for seed in range(160)
    ]
    near_duplicates = [
        replace_random_words(text, 1, -seed)
        for seed, text in enumerate(variants[4::5], 1)
    ]
    docs_df = create_docs_df(spark, [*variants, *near_duplicates, *[variants[0]] * 100])
    assert_same_as_sql(
        find_near_duplicate_groups(docs_df),
        connect_duckdb(documents=docs_df),
        TEXT_GROUPS_SQL,
    )


def test_task_count_scales_with_corpus_and_rows_are_deduplicated_before_search(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 20_000)
    original_search = jaccard_join._search
    original_tasks_for = jaccard_join._tasks_for
    row_counts = []
    task_counts = []

    def spy_search(df, *args):
        row_counts.append(df.count())
        return original_search(df, *args)

    def spy_tasks_for(*args):
        task_counts.append(original_tasks_for(*args))
        return task_counts[-1]

    monkeypatch.setattr(jaccard_join, "_search", spy_search)
    monkeypatch.setattr(jaccard_join, "_tasks_for", spy_tasks_for)
    text = generate_text(1, 84)
    docs_df = create_df(spark, [(1, text)] * 3_000 + [(2, text + " more")])
    assert to_multiset(find_near_duplicate_groups(docs_df)) == {
        (1, 80, 1): 3_000,
        (2, 81, 1): 1,
    }
    assert row_counts == [2] and task_counts[0] == 12


def test_keeps_one_row_per_group_and_preserves_input_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1, 0)),
        (None, text),
        (None, other_text),
    ]
    rows += [(None, other_text), (5, None), (6, None), (7, "")]
    docs_df = create_df(spark, rows).withColumns(
        {name: lit("own") for name in ("_key", "rec_no", "stays")}
    )
    expected = [(3, text), (None, other_text), (5, None), (6, None), (7, "")]
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        [(*row, "own", "own", "own") for row in expected]
    )


def test_text_groups_query_matches_sql(spark, small_dir):
    connection = connect_duckdb(documents=read_table(spark, small_dir, "documents"))
    assert_same_as_sql(
        queries.text_groups(spark, small_dir), connection, TEXT_GROUPS_SQL
    )
