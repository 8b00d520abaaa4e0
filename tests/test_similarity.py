"""Tests for similarity joins against brute-force results. All names are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from rollmatch.model import MatchModel, Predicate, Rule
from rollmatch.operators import tiling, word_index
from rollmatch.operators.edit_join import (
    find_similar_name_pairs,
    edit_distance_self_join,
)
from rollmatch.operators.pairs import generate_record_pairs
from rollmatch.operators.profiles import build_keyed_records
from rollmatch.operators.word_index import get_distinct_values, find_similar_values
from rollmatch.queries import similarity
from rollmatch.queries.common_sql import fold_text_sql
from tests import brute_force
from tests.support import to_multiset, table


def generate_random_texts(count, alphabet, max_tokens, seed, joiner=""):
    rng = random.Random(seed)
    texts = {
        joiner.join(rng.choices(alphabet, k=rng.randint(1, max_tokens)))
        for _ in range(count)
    }
    return list(enumerate(sorted(texts)))


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    texts = generate_random_texts(250, "a \U0001d400", 11, seed=max_edits)
    actual = edit_distance_self_join(
        table(spark, texts, "rec_no bigint, text string"), [], max_edits
    )
    distances = [
        (i, j, brute_force.edit_distance(a, b))
        for (i, a), (j, b) in combinations(texts, 2)
    ]
    assert to_multiset(actual.select("left_id", "right_id", "edits")) == to_multiset(
        pair for pair in distances if pair[2] <= max_edits
    )


def test_similar_names_expand_to_all_record_pairs_across_slices(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 2)
    rng = random.Random(1)
    names = ["zulara", "zulira", "xelira", "bretelo"]
    numbers = ["1", "1", "2", "3", None]
    rows = [
        (n, rng.choice("ab"), rng.choice(names), rng.choice(numbers)) for n in range(70)
    ]
    records = table(
        spark, rows, "rec_no bigint, school string, name string, number string"
    )
    expected = [
        (a[0], b[0], a[1], edits)
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
        and a[3] != b[3]
        and (edits := brute_force.edit_distance(a[2], b[2])) <= 2
    ]
    assert to_multiset(
        find_similar_name_pairs(records, "school", "name", "number", 2)
    ) == to_multiset(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_cosine_join_matches_brute_force(spark, threshold):
    texts = generate_random_texts(150, "aaaabbbccdefghijklmnop", 6, seed=5, joiner=" ")
    values = get_distinct_values(
        table(spark, texts, "rec_no bigint, name string"), ["name"]
    )
    actual = find_similar_values(values, threshold)
    cosines = brute_force.tfidf_cosine_similarities(text for _, text in texts)
    assert to_multiset(
        actual.select("left_field_value", "right_field_value", "cosine")
    ) == to_multiset(
        (*pair, cosine) for pair, cosine in cosines.items() if cosine >= threshold
    )


def test_similarity_rule_pairs_exactly_the_similar_records(spark):
    texts = [
        text
        for _, text in generate_random_texts(60, "aaabbcdefgh", 4, seed=6, joiner=" ")
    ]
    rows = [
        (n, text, "fm"[n % 2])
        for n, text in enumerate([*texts, *texts[:9], None, None])
    ]
    rule = Rule(1, (Predicate("name", "cosine70"), Predicate("sex", "whole")))
    records = table(spark, rows, "rec_no bigint, name string, sex string")
    cosines = brute_force.tfidf_cosine_similarities(texts) | {
        (text, text): 1 for text in texts
    }
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows[:-2], 2)
        if a[2] == b[2] and cosines[min(a[1], b[1]), max(a[1], b[1])] >= 0.7
    ]
    actual = generate_record_pairs(records, MatchModel(rules=(rule,)))
    assert to_multiset(actual.select("left_id", "right_id")) == to_multiset(expected)


@pytest.mark.parametrize("paired_words", [3, word_index.PAIRED_WORDS])
def test_combined_exact_and_similarity_rules_emit_each_pair_once(
    spark, monkeypatch, paired_words
):
    monkeypatch.setattr(word_index, "PAIRED_WORDS", paired_words)
    rng = random.Random(2)
    texts = [
        text
        for _, text in generate_random_texts(
            45, "aaabbcdefghijklmn", 4, seed=7, joiner=" "
        )
    ]
    rows = [(n, *rng.sample(texts, 2), str(n % 30)) for n in range(80)]
    name_cosines, mother_cosines = (
        brute_force.tfidf_cosine_similarities({row[index] for row in rows})
        for index in (1, 2)
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[3] == b[3]
        or name_cosines.get(tuple(sorted((a[1], b[1]))), 1) >= 0.4
        and mother_cosines.get(tuple(sorted((a[2], b[2]))), 1) >= 0.6
    ]
    rules = (
        Rule(1, (Predicate("name", "cosine40"), Predicate("mother", "cosine60"))),
        Rule(2, (Predicate("code", "whole"),)),
    )
    records = table(
        spark, rows, "rec_no bigint, name string, mother string, code string"
    )
    actual = generate_record_pairs(records, MatchModel(rules=rules))
    assert to_multiset(actual.select("left_id", "right_id")) == to_multiset(expected)


def test_block_key_count_is_bounded_with_many_similar_values(spark):
    name_expr = "concat(repeat('zula bretelo ', 20), id) AS name"
    records = spark.range(5_000).selectExpr(
        "id AS rec_no", name_expr, "string(id div 2) AS code"
    )
    model = MatchModel().with_rule(
        Predicate("name", "cosine80"), Predicate("code", "whole")
    )
    assert (
        build_keyed_records(records, model).selectExpr("max(size(keys))").first()[0]
        <= 3
    )
    actual = generate_record_pairs(records, model).select("left_id", "right_id")
    assert to_multiset(actual) == to_multiset((n, n + 1) for n in range(0, 5_000, 2))


class ReferenceNameIndex:
    """Trigram index for exact Jaccard search over register names, with each name's minimum ID."""

    def __init__(self, conn):
        names_sql = f"SELECT {fold_text_sql('nome')} AS n, min(rec_no) FROM enrolments WHERE length(n) > 2"
        self.first_id = dict(conn.sql(f"{names_sql} GROUP BY n").fetchall())
        self._grams = {name: brute_force.trigram_set(name) for name in self.first_id}
        self._holders = defaultdict(set)
        for name, grams in self._grams.items():
            for gram in grams:
                self._holders[gram].add(name)

    def close_to(self, text, threshold):
        grams = brute_force.trigram_set(text)
        grams_by_frequency = sorted(grams, key=lambda gram: len(self._holders[gram]))
        prefix_grams = grams_by_frequency[: int(len(grams) * (1 - threshold)) + 2]
        candidates = set().union(*(self._holders[gram] for gram in prefix_grams))
        scores = {
            name: brute_force.jaccard(grams, self._grams[name]) for name in candidates
        }
        return {name: score for name, score in scores.items() if score >= threshold}


@pytest.fixture(params=["odd", "medium"])
def data(request):
    return [
        request.getfixturevalue(f"{request.param}_{suffix}")
        for suffix in ("dir", "sql")
    ]


def test_similar_names_have_no_false_positives_and_high_recall(spark, data):
    data_dir, conn = data
    name_index = ReferenceNameIndex(conn)
    expected = to_multiset(
        (a, b, score)
        for a in name_index.first_id
        for b, score in name_index.close_to(a, 0.7).items()
        if a < b
    )
    actual = to_multiset(similarity.approx_similar_names(spark, data_dir))
    assert actual <= expected
    assert actual.total() >= 0.9 * expected.total() > 0


def test_nearest_names_have_high_top_three_recall(spark, data):
    data_dir, conn = data
    name_index = ReferenceNameIndex(conn)
    inserts_sql = f"SELECT change_id, {fold_text_sql('nome')} AS n FROM enrolment_changes WHERE op = 'insert'"
    inserts = conn.sql(inserts_sql).fetchall()
    neighbours = {
        change_id: name_index.close_to(name or "", 0.5) for change_id, name in inserts
    }
    top_scores = {
        change_id: sorted(scores.values())[-3:]
        for change_id, scores in neighbours.items()
    }
    actual = similarity.approx_nearest_names(spark, data_dir).collect()
    assert max(to_multiset((row.change_id,) for row in actual).values()) <= 3
    assert len(set(actual)) == len(actual)
    for row in actual:
        assert row.similarity == neighbours[row.change_id][row.register_name]
        assert row.first_id == name_index.first_id[row.register_name]
    n_hits = sum(row.similarity >= top_scores[row.change_id][0] for row in actual)
    assert n_hits >= 0.9 * sum(map(len, top_scores.values()))
    high_similarity_ids = {
        change_id
        for change_id, scores in top_scores.items()
        if max(scores, default=0) > 0.8
    }
    assert high_similarity_ids <= {row.change_id for row in actual}
