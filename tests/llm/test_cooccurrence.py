"""Tests for entity-term co-occurrence counts: correctness against set intersections, and cost."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from rollmatch.llm import cooccurrence
from rollmatch.llm.cooccurrence import count_cooccurrences
from tests.llm.support import create_df, spark_hash

MENTION_SCHEMA = "entity bigint, with_entity bigint, text_id bigint, copies bigint, is_original boolean"
OCCURRENCE_SCHEMA = "term bigint, with_term bigint, text_id bigint"


def evidence(text_ids):
    """Return the number of copies, distinct texts and originals for the given text IDs.

    Text n has 1 + n % 3 copies, and is an original if n is odd.
    """
    return (
        sum(1 + text_id % 3 for text_id in text_ids),
        len(text_ids),
        sum(text_id % 2 for text_id in text_ids),
    )


def build_inverted_index(items_per_text):
    index = defaultdict(set)
    for text_id, items in enumerate(items_per_text):
        for item in items:
            index[item].add(text_id)
    return index


def collect_shared_texts(spark, entities, terms):
    def to_rows(index):
        return [
            (
                item,
                evidence(text_ids)[0],
                spark_hash(b"%d" % text_id),
                1 + text_id % 3,
                text_id % 2 == 1,
            )
            for item, text_ids in index.items()
            for text_id in text_ids
        ]

    mentions_df = create_df(spark, to_rows(entities), MENTION_SCHEMA)
    occurrences_df = create_df(
        spark, [row[:3] for row in to_rows(terms)], OCCURRENCE_SCHEMA
    )
    rows = count_cooccurrences(mentions_df, occurrences_df, lit(True)).collect()
    counts = {
        (row.entity, row.term): (row.together, row.n_texts, row.n_originals)
        for row in rows
    }
    assert len(counts) == len(rows)
    return counts


def test_returned_pairs_have_exact_counts_and_dominate_pruned_pairs(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "FEW_ENTITIES", 2)
    monkeypatch.setattr(cooccurrence, "TIER_RATIO", 4)
    rng = random.Random(0)
    sizes = [1, 2] * 10 + [3, 8] * 6 + [9, 32] * 2 + [33, 80, 80]
    entities, terms = (
        build_inverted_index([rng.sample(range(90), n) for n in sizes])
        for _ in range(2)
    )
    counts = collect_shared_texts(spark, entities, terms)

    def dominates(other, entity, term):
        is_at_least_as_rare = (
            evidence(entities[other])[0] <= evidence(entities[entity])[0]
        )
        covers_shared_texts = entities[other] >= entities[entity] & terms[term]
        return (other, term) in counts and is_at_least_as_rare and covers_shared_texts

    pairs = [(entity, term) for entity in entities for term in terms]
    pairs = [(entity, term) for entity, term in pairs if entities[entity] & terms[term]]
    assert set(counts) < set(pairs)
    assert counts == {
        pair: evidence(entities[pair[0]] & terms[pair[1]]) for pair in counts
    }
    assert all(any(dominates(other, *pair) for other in entities) for pair in pairs)


def test_pair_count_is_linear_for_long_text_with_distinct_posting_lists(
    spark, monkeypatch
):
    pair_counts = []
    original_pairs_across = cooccurrence.pairs_across

    def spy_pairs_across(*args):
        pairs_df = original_pairs_across(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(cooccurrence, "pairs_across", spy_pairs_across)
    long_text = range(3000)
    short_texts = [long_text[start : start + 10] for start in long_text[::10]]
    short_texts += [long_text[start::300] for start in range(300)]
    index = build_inverted_index([long_text, *short_texts])
    assert len(set(map(frozenset, index.values()))) == len(long_text)
    counts = collect_shared_texts(spark, index, index)
    assert all(counts[item, item] == evidence(index[item]) for item in long_text)
    assert sum(pair_counts) <= 25 * len(long_text)


@pytest.mark.parametrize("entities", [{}, build_inverted_index([range(20)])])
def test_returns_no_pairs_without_terms(spark, entities):
    assert collect_shared_texts(spark, entities, {}) == {}
