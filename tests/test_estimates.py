"""Tests that approximate queries and samples stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollmatch.operators.cleaning import lowercase
from rollmatch.operators.estimates import estimate_duplicate_rates
from rollmatch.operators.field_analysis import estimate_frequent_values
from rollmatch.queries import fields, labelling, matching, similarity
from rollmatch.queries.blocking_sql import CANDIDATE_PAIRS
from rollmatch.queries.common_sql import with_ctes
from rollmatch.queries.fields_sql import FOLDED_CELLS
from rollmatch.sources.dataset import Dataset
from tests.support import to_multiset, table


def test_distinct_value_estimates(spark, medium_dir, medium_sql):
    exact = f"SELECT field, [count(v), count(DISTINCT v)] FROM {FOLDED_CELLS} GROUP BY field"
    exact = dict(medium_sql.sql(exact).fetchall())
    actual = fields.approx_distinct_values(spark, medium_dir).collect()
    assert len(actual) == 26
    for field, n_filled, n_values in actual:
        assert [n_filled, n_values] == [
            exact[field][0],
            pytest.approx(exact[field][1], 0.05, 2),
        ]


def test_frequent_value_estimates(spark, medium_dir, medium_sql):
    exact = medium_sql.sql(f"""
        SELECT field, v, count(*) AS n, greatest(sum(n) OVER (PARTITION BY field) / 1000, 10)
        FROM {FOLDED_CELLS} WHERE v IS NOT NULL GROUP BY field, v""").fetchall()
    actual = {
        row[:2]: row[2]
        for row in fields.approx_frequent_values(spark, medium_dir).collect()
    }
    for field, value, count, threshold in exact:
        if (field, value) in actual:
            assert (
                count >= threshold / 2
                and abs(actual.pop((field, value)) - count) <= threshold / 2
            )
        else:
            assert count < threshold
    assert not actual


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(600_000).selectExpr(f"{value_expr} AS name")
    actual = dict(estimate_frequent_values(df, ["name"]).drop("field").collect())
    assert actual == {
        "hot": pytest.approx(200_000, abs=120),
        "warm": pytest.approx(1000, abs=120),
    }


def test_score_quantiles(spark, odd_dir, odd_sql):
    scores_sql = (
        "SELECT miss_birth_date = 1, miss_m_name = 1, list(p) FROM scored GROUP BY ALL"
    )
    expected = [
        (
            missing_date,
            missing_mother,
            pct,
            len(scores),
            float(np.percentile(scores, pct, method="inverted_cdf")),
        )
        for missing_date, missing_mother, scores in odd_sql.sql(
            with_ctes(scores_sql)
        ).fetchall()
        for pct in matching.PERCENTILES
    ]
    assert to_multiset(matching.approx_score_quantiles(spark, odd_dir)) == to_multiset(
        expected
    )


DUPLICATE_RATES_SQL = with_ctes("""
SELECT ano, count(*), avg((rec_no IN (
    SELECT unnest([left_id, right_id]) FROM (
        SELECT left_id, right_id, a.matricula IS DISTINCT FROM b.matricula AS renumbered
        FROM scored JOIN compared_values a ON a.rec_no = left_id
        JOIN compared_values b ON b.rec_no = right_id WHERE p > 0.7 OFFSET 0)
    WHERE renumbered))::INTEGER)
FROM enrolments WHERE ano IS NOT NULL GROUP BY ano ORDER BY ano
""")


def test_duplicate_rate_is_exact_for_small_years(spark, odd_dir, odd_sql):
    actual = matching.approx_duplicate_rate(spark, odd_dir)
    assert to_multiset(actual) == to_multiset(
        odd_sql.sql(DUPLICATE_RATES_SQL).fetchall()
    )


def test_sampled_duplicate_rate_is_within_tolerance(spark, medium_dir, medium_sql):
    dataset = Dataset(spark, medium_dir)
    register = lowercase(dataset.register(), ["matricula"])
    actual = estimate_duplicate_rates(
        register, dataset.model(), "ano", "matricula", tolerance=0.12
    )
    exact = medium_sql.sql(DUPLICATE_RATES_SQL).fetchall()
    errors = np.abs(np.array(sorted(actual.collect())) - np.array(exact))
    assert 0 < errors.max() <= 0.12


def test_training_sample_is_representative_of_both_populations(
    spark, medium_dir, medium_sql
):
    sample = labelling.sample_training_pairs(spark, medium_dir).collect()
    candidates = {row[:2] for row in medium_sql.sql(CANDIDATE_PAIRS).fetchall()}
    assert len({row[:2] for row in sample}) == 10_000
    assert all(
        a < b and ((a, b) in candidates) == (origin == "blocked")
        for a, b, origin in sample
    )
    for column in ("ano", "inep"):
        value_by_id = dict(
            medium_sql.sql(f"SELECT rec_no, {column} FROM enrolments").fetchall()
        )
        populations = {
            "blocked": [n for pair in candidates for n in pair],
            "random": value_by_id,
        }
        for origin, population in populations.items():
            sample_counts = Counter(
                value_by_id[n]
                for row in sample
                if row.origin == origin
                for n in row[:2]
            )
            assert sample_counts.total() == 10_000
            for value, count in Counter(map(value_by_id.get, population)).items():
                assert (
                    abs(sample_counts[value] / 10_000 - count / len(population)) < 0.05
                )


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (fields.approx_distinct_values, 26),
        (fields.approx_frequent_values, 0),
        (labelling.sample_training_pairs, 0),
        (labelling.next_labelling_round, 0),
        (labelling.active_labelling_session, 0),
        (matching.approx_duplicate_rate, 0),
        (matching.approx_score_quantiles, 0),
        (similarity.approx_nearest_names, 0),
        (similarity.approx_similar_names, 0),
    ],
)
def test_estimates_on_empty_tables(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
