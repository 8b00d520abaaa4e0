"""Tests that the shuffle size for word vectors is linear in each value's word count."""

from rollmatch.operators import word_index
from tests.support import sum_shuffle_metric, table


def test_long_value_is_not_shuffled_once_per_word(spark):
    text = " ".join(f"word{n}" for n in range(500))
    records_df = table(spark, [(1, text), (2, "word7")], "rec_no bigint, name string")
    vectors_df = word_index._vectors(
        word_index.get_distinct_values(records_df.repartition(2), ["name"])
    )
    assert 0 < sum_shuffle_metric(vectors_df, "dataSize") < 100 * len(text)
    assert {row.field_value: len(row.terms) for row in vectors_df.collect()} == {
        text: 500,
        "word7": 1,
    }
