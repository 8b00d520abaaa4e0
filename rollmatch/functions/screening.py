"""Cheap prefilters that keep every pair above a threshold and prune most others.

Date distances and missing flags are cheap to compute. The remaining log-odds margin bounds the edit
distance of the most heavily weighted text field, and checking that bound is far cheaper than
computing the full distance. In a large block of unrelated records, this prunes nearly every pair.
"""

import math
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    octet_length,
)

from rollmatch.functions.features import (
    SIDE_PREFIXES,
    pair_columns,
    log_odds,
    pair_features,
)
from rollmatch.model import Field, MatchModel

PREFILTER_COLUMNS = ("sieve0", "sieve1")


def _text_weights(model: MatchModel) -> dict[Field, float]:
    model.require_weights()
    text_fields = [field for field in model.fields if field.comparator == "text"]
    return {field: model.weights[field.distance_feature] for field in text_fields}


def _select_prefilter_field(model: MatchModel, threshold: float) -> Field | None:
    """Return the text field with the most negative weight, or None if edits cannot prune a pair."""
    negative_weights = {
        field: weight for field, weight in _text_weights(model).items() if weight < 0
    }
    return (
        min(negative_weights, key=negative_weights.get)
        if negative_weights and 0 < threshold < 1
        else None
    )


@lru_cache
def _max_allowed_edits(model: MatchModel, threshold: float, field: Field) -> Column:
    """Return an upper bound on the edits allowed in ``field``; negative if no match is possible."""
    weights = _text_weights(model)
    text_features = {text_field.distance_feature for text_field in weights}
    cheap_features = {
        name: col
        for name, col in pair_features(model.fields).items()
        if name not in text_features
    }
    max_text_contribution = sum(max(weight, 0) for weight in weights.values())
    margin = log_odds(model.weights, cheap_features) + (
        max_text_contribution - math.log(threshold / (1 - threshold))
    )
    max_length = greatest(*map(octet_length, pair_columns(field)), lit(1))
    return least(margin / -weights[field], lit(1.0)) * max_length


@lru_cache
def may_exceed(model: MatchModel, threshold: float) -> Column:
    """Check the edit bound with a Levenshtein distance that exits early once it is exceeded."""
    field = _select_prefilter_field(model, threshold)
    if field is None:
        return lit(True)
    left, right = pair_columns(field)
    max_edits = _max_allowed_edits(model, threshold, field)
    limit = greatest(max_edits.cast("int"), lit(0))
    is_within_limit = (left == right) | (
        call_function("levenshtein", left, right, limit) >= 0
    )
    return (max_edits >= 0) & coalesce(is_within_limit, lit(True))


def with_prefilter_columns(
    df: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    """Add the 128-bit bitmap of hashed bigrams that ``passes_prefilter`` needs for each record."""
    field = _select_prefilter_field(model, threshold)
    if field is None:
        return df
    text_col = f"`{field.view.column}`"
    bit_index_sql = (
        f"pmod(hash(substring({text_col}, place, 2)), {64 * len(PREFILTER_COLUMNS)})"
    )
    bit_indices_sql = (
        f"transform(sequence(1, length({text_col})), place -> {bit_index_sql})"
    )
    bitmap_columns = {
        name: expr(
            f"aggregate(_bits, 0L, (word, b) -> word | (bigint(b div 64 = {n}) << b))"
        )
        for n, name in enumerate(PREFILTER_COLUMNS)
    }
    return (
        df.withColumn("_bits", expr(bit_indices_sql))
        .withColumns(bitmap_columns)
        .drop("_bits")
    )


def passes_prefilter(model: MatchModel, threshold: float) -> Column:
    """Check the edit bound with bitwise operations, given that one edit removes at most two bigrams."""
    field = _select_prefilter_field(model, threshold)
    if field is None:
        return lit(True)
    unshared_counts = (
        expr(
            " + ".join(
                f"bit_count({prefix}{name} & ~{other_prefix}{name})"
                for name in PREFILTER_COLUMNS
            )
        )
        for prefix, other_prefix in (SIDE_PREFIXES, SIDE_PREFIXES[::-1])
    )
    return greatest(*unshared_counts, lit(0)) <= 2 * _max_allowed_edits(
        model, threshold, field
    )
