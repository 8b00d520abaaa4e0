"""Tests for text functions, blocking keys and pair features against hand-computed results."""

import math
import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollmatch.functions import text
from rollmatch.functions.arithmetic import pairs_among
from rollmatch.model import Field, MatchModel, ModelError, Predicate, Rule
from rollmatch.operators import tiling
from rollmatch.operators.blocking import block_keys
from rollmatch.operators.joins import join_pair_records
from rollmatch.operators.pairs import (
    generate_candidate_pairs,
    find_links,
    filter_likely_pairs,
    generate_record_pairs,
    score_pairs,
    with_features,
)
from rollmatch.operators.profiles import select_views, build_keyed_records
from tests import brute_force
from tests.support import FIELDS, MODEL, WEIGHTS, to_multiset, people, table


def apply(spark, function, values, sql_type="string"):
    df = table(spark, [[value] for value in values], f"value {sql_type}")
    return {
        value: result for value, result in df.select("*", function(df.value)).collect()
    }


def test_folding_ignores_case_accents_and_trailing_spaces_only(spark):
    cases = {
        " ÍRIS  CONCEIÇÃO  ": " iris  conceicao",
        "Ý\t": "ý\t",
        "  ": None,
        None: None,
    }
    assert apply(spark, text.fold, cases) == cases


def test_lower_case_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    df = spark.range(1).selectExpr("explode(array('ÍRIS')) AS name")
    lowercased = df.select(text.lower_case(col("name")))
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert lowercased.first()[0] == "íris"
    finally:
        locale.setDefault(original_locale)


def test_parse_date_accepts_only_valid_day_first_dates(spark):
    valid = {
        " 3/4/2011 ": date(2011, 4, 3),
        "29/02/2012": date(2012, 2, 29),
        "1/1/0001": date.min,
    }
    invalid = [
        "31/02/2009",
        "4/13/2011",
        "2011-04-03",
        "1/1/0000",
        "1/1/11",
        "1/1/2011\n",
        "",
    ]
    assert apply(spark, text.parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    cases = {
        " 007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "+1": None,
        "1\t": None,
    }
    assert apply(spark, lambda value: text.parse_integer(value, "int"), cases) == cases


def test_trigrams_count_characters_not_code_units(spark):
    cases = {
        "aaaa b": ["aaa", "aa ", "a b"],
        "\U0001d400bcd": ["\U0001d400bc", "bcd"],
        "ab": [],
    }
    assert apply(spark, text.trigrams, cases) == cases


def test_pair_counts_avoid_intermediate_overflow(spark):
    cases = {n: math.comb(n, 2) for n in (0, 1, 2, 3, 4, 4_000_000_000, 4_000_000_001)}
    assert apply(spark, pairs_among, cases, "bigint") == cases


@pytest.mark.parametrize(
    "predicates, pieces",
    [
        ([("nome", "whole")], [" zulara  da bretelo da"]),
        ([("nome", "first3")], [" zu"]),
        ([("nome", "last13")], ["da bretelo da"]),
        ([("sexo", "last13")], ["fem"]),
        ([("nome", "first_word"), ("birth_date", "year_month")], ["zulara|2011-04"]),
        ([("nome", "last_word"), ("birth_date", "year_only")], ["da|2011"]),
        ([("nome", "sorted_words")], ["bretelo da da zulara"]),
        ([("nome", "each_word")], ["bretelo", "da", "zulara"]),
        ([("sexo", "whole"), ("m_name", "each_word")], ["fem|a", "fem|b"]),
        (
            [("m_name", "each_word"), ("matricula", "each_word")],
            ["a|1", "a|2", "b|1", "b|2"],
        ),
        ([("nome", "each_word"), ("sexo", "full_date")], []),
    ],
)
def test_block_keys(spark, predicates, pieces):
    records = people(
        spark, [(1, " ZULÁRA  DA BRETELO DA ", "3/4/2011", "Fem", "A B", "1 2"), (2,)]
    )
    keys = block_keys(
        records, [Rule(7, tuple(Predicate(*args) for args in predicates))]
    )
    assert to_multiset(keys) == to_multiset([(f"7:{suffix}", 1) for suffix in pieces])


def test_features_and_probability(spark):
    records = people(
        spark,
        [
            (1, "JOÃO", "1/1/2011", "m", "ab"),
            (2, "joao", "15/03/2011", "M", "abcd"),
            (3, " ", "1/1/2020", None, ""),
        ],
    )
    ids = table(spark, [(1, 2), (1, 3)], "left_id bigint, right_id bigint")
    pairs = score_pairs(
        with_features(join_pair_records(ids, select_views(records, MODEL)), FIELDS),
        MODEL,
    )
    assert to_multiset(
        pairs.select("right_id", *MODEL.feature_names, "p")
    ) == to_multiset(
        [
            (2, 0.25, 0.2, 0.0, 0.5, 0.0, 0.0, round(1 / (1 + math.exp(2.6)), 6)),
            (3, 1.0, 1.0, 1.0, 0.0, 0.0, 1.0, 0.0),
        ]
    )


@pytest.mark.parametrize("threshold", [0.0, 0.1, 0.5, 0.9])
@pytest.mark.parametrize(
    "changed", [{}, {"d_sexo": 4.0, "miss_m_name": 2.0}, {"d_nome": -0.001}]
)
def test_prefilter_keeps_all_pairs_above_threshold(
    spark, monkeypatch, threshold, changed
):
    monkeypatch.setattr(tiling, "TILE_ROWS", 30)
    model = replace(MODEL, weights=WEIGHTS | changed)
    rng = random.Random(1)
    names = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(60)]
    rows = [
        (2000 + n, f"{name} x", "1/1/2011", "f", "m") for n, name in enumerate(names)
    ]
    records = people(spark, rows + brute_force.generate_overlapping_records(60, seed=1))
    keyed = build_keyed_records(records, model).checkpoint()
    scored = score_pairs(generate_candidate_pairs(keyed), model).select(
        "left_id", "right_id", "p"
    )
    actual = find_links(keyed, model, threshold).select(scored.columns)
    assert to_multiset(actual) == to_multiset(
        row for row in scored.collect() if row.p > threshold
    )


def test_score_equal_to_threshold_is_excluded(spark):
    shared_values = ("1/1/2011", "f", "florusa")
    records = people(
        spark, [(1, "abc eeeeee", *shared_values), (2, "xyz eeeeee", *shared_values)]
    )
    pairs = generate_record_pairs(records, MODEL)
    assert score_pairs(pairs, MODEL).agg(F.max("p")).first()[0] == 0.5
    assert filter_likely_pairs(pairs, MODEL, 0.5).isEmpty()


@pytest.mark.parametrize(
    "build",
    [
        lambda: Field("nome", "sound"),
        lambda: Predicate("nome", "middle"),
        lambda: Rule(1, ()),
        lambda: replace(MODEL, weights={"bias": 1.0}).require_weights(),
        lambda: replace(MODEL, weights=WEIGHTS | {"bias": math.nan}).require_weights(),
        lambda: MODEL.require_columns(["rec_no", "nome"]),
        lambda: MatchModel(
            (), (Rule(1, (Predicate("a", "cosine80"),)),)
        ).require_standalone_keys(),
        lambda: MatchModel.from_json(MODEL.to_json()[:-9]),
    ],
)
def test_invalid_models_raise_model_error(build):
    with pytest.raises(ModelError):
        build()
