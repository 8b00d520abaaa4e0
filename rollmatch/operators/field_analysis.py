"""Profile fields for matching: completeness, cardinality and agreement on labelled pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
)

from rollmatch.functions.arithmetic import prevent_inlining, total
from rollmatch.functions.features import date_distance, text_distance
from rollmatch.functions.text import blank_to_empty, fold, is_blank, lowered, parse_date
from rollmatch.model import Field
from rollmatch.operators.joins import fill_missing_groups
from rollmatch.operators.labels import PAIR_COLUMNS, is_match
from rollmatch.operators.word_index import unpivot_folded_values

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch has an error of at most 3.5 N / size; this factor keeps the error under
# a fifth of the frequency threshold.
SKETCH_SIZE_FACTOR = 20


def profile_fields(
    records: DataFrame, group_column: str, fields: Sequence[str]
) -> DataFrame:
    """Count records, blanks and distinct folded values, and find the mode, per group and field."""
    value = col("field_value")
    value_count = col("count")
    most_frequent = F.min(when(value.isNotNull(), struct(-value_count, value)))
    return (
        unpivot_folded_values(
            records.withColumn(group_column, blank_to_empty(col(group_column))),
            fields,
            [group_column],
        )
        .groupBy(group_column, "field", "field_value")
        .count()
        .groupBy(group_column, "field")
        .agg(
            F.sum(value_count).alias("n_records"),
            total(value_count, value.isNull()).alias("n_blank"),
            count(value).alias("n_values"),
            most_frequent.field_value.alias("top_value"),
            F.max(when(value.isNotNull(), value_count).otherwise(0)).alias("top_count"),
        )
    )


def estimate_distinct_values(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each field's exact ``n_filled`` and a HyperLogLog estimate of ``n_values``."""
    sketch = hll_sketch_agg("field_value", DISTINCT_SKETCH_BITS)
    counts = (
        unpivot_folded_values(records, fields)
        .groupBy("field")
        .agg(
            count("field_value").alias("n_filled"),
            hll_sketch_estimate(sketch).alias("n_values"),
        )
    )
    return fill_missing_groups(counts, "field", fields)


def estimate_frequent_values(
    records: DataFrame,
    fields: Sequence[str],
    inverse_support: int = 1000,
    min_count: int = 10,
) -> DataFrame:
    """Return the folded values that occur in at least 1 / ``inverse_support`` of non-blank records.

    A value must also occur at least ``min_count`` times. A single scan builds a fixed-size sketch
    per field, which can only overestimate counts. No frequent value is missed, and no returned
    value is more than a fifth below the threshold.
    """
    max_items_tracked = lit(SKETCH_SIZE_FACTOR * inverse_support)
    top_k = call_function(
        "approx_top_k", col("field_value"), lit(2 * inverse_support), max_items_tracked
    )
    return (
        unpivot_folded_values(records, fields)
        .where(col("field_value").isNotNull())
        .groupBy("field")
        .agg(count("*").alias("n_filled"), top_k.alias("top"))
        .select("field", "n_filled", inline("top").alias("field_value", "n_records"))
        .where(
            col("n_records")
            >= greatest(col("n_filled") / inverse_support, lit(min_count))
        )
        .drop("n_filled")
    )


def _unpivot_field_pairs(pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot to one row per pair and field, with the raw values as ``left`` and ``right``."""
    value_arrays = [
        array(*(f"{side}_{name}" for name in fields)) for side in ("left", "right")
    ]
    field_values = inline(arrays_zip(lit(list(fields)), *value_arrays)).alias(
        "field", "left", "right"
    )
    return pairs.select(*PAIR_COLUMNS, "answer", field_values)


def compare_fields(pairs: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per labelled pair and field, with ``distance`` and ``is_missing``."""

    def is_field_in(subset: Sequence[Field]) -> Column:
        return col("field").isin([field.name for field in subset])

    left, right = col("left"), col("right")
    is_date = is_field_in([field for field in fields if field.comparator == "date"])
    is_optional = is_field_in([field for field in fields if field.has_missing])
    raw_distance = when(
        is_date, date_distance(parse_date(left), parse_date(right))
    ).otherwise(text_distance(left, right))
    return (
        _unpivot_field_pairs(pairs, [field.name for field in fields])
        .withColumns({"left": lowered(left), "right": lowered(right)})
        .withColumn("measured", prevent_inlining(raw_distance))
        .select(
            *PAIR_COLUMNS,
            "field",
            "answer",
            coalesce("measured", (~is_optional).cast("double")).alias("distance"),
            col("measured").isNull().alias("is_missing"),
        )
    )


def field_agreement(pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count per-field agreement among matching and distinct pairs.

    ``evidence`` is the ratio of the two Laplace-smoothed agreement rates.
    """
    left, right = col("left"), col("right")
    is_equal = col("equal")
    counts = (
        _unpivot_field_pairs(pairs, fields)
        .where(~is_blank(left) & ~is_blank(right))
        .withColumn("equal", (left == right) | (fold(left) == fold(right)))
        .groupBy("field")
        .agg(
            count_if(is_match()).alias("match_filled"),
            count_if(is_match() & is_equal).alias("match_equal"),
            count_if(~is_match()).alias("distinct_filled"),
            count_if(~is_match() & is_equal).alias("distinct_equal"),
        )
    )
    match_rate, distinct_rate = (
        (col(f"{answer}_equal") + 1) / (col(f"{answer}_filled") + 2)
        for answer in ("match", "distinct")
    )
    return fill_missing_groups(counts, "field", fields).withColumn(
        "evidence", match_rate / distinct_rate
    )
