"""Field comparators and the logistic match probability.

Probabilities are rounded to integer millionths before use. Integer sums are exact, so thresholds
and ties are deterministic regardless of Spark's aggregation order.

Larger expressions are cached because building one takes hundreds of JVM calls.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    expr,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    when,
)

from rollmatch.functions.text import lowered, parse_date
from rollmatch.model import BIAS, Field, MatchModel, FieldView

MILLION = 1_000_000
MAX_DATE_DIFF_DAYS = 365
SIDE_PREFIXES = ("left_", "right_")


@lru_cache
def read_view(view: FieldView, prefix: str = "") -> Column:
    """Parse or lowercase a raw field for the model; ``prefix`` selects one side of a pair."""
    convert = parse_date if view.reading == "date" else lowered
    return convert(col(prefix + view.field)).alias(prefix + view.column)


def text_distance(left: Column, right: Column) -> Column:
    """Return the Levenshtein distance divided by the longer length; null if either text is null."""
    max_length = greatest(length(left), length(right))
    return when(left == right, 0.0).otherwise(levenshtein(left, right) / max_length)


def date_distance(left: Column, right: Column) -> Column:
    """Return the absolute date difference in years, capped at 1; null if either date is null."""
    days = F.abs(datediff(left, right))
    return when(days > MAX_DATE_DIFF_DAYS, 1.0).otherwise(days / MAX_DATE_DIFF_DAYS)


def pair_columns(
    field: Field, prefixes: tuple[str, str] = SIDE_PREFIXES
) -> list[Column]:
    """Return a field's left and right view columns in a DataFrame of pairs."""
    return [col(prefix + field.view.column) for prefix in prefixes]


@lru_cache
def _field_distance(field: Field, prefixes: tuple[str, str]) -> Column:
    distance_fn = date_distance if field.comparator == "date" else text_distance
    missing_distance = 0.0 if field.has_missing else 1.0
    return coalesce(distance_fn(*pair_columns(field, prefixes)), lit(missing_distance))


@lru_cache
def _missing_flag(field: Field, prefixes: tuple[str, str]) -> Column:
    left, right = (prefix + field.view.column for prefix in prefixes)
    return expr(f"double(`{left}` IS NULL OR `{right}` IS NULL)")


def pair_features(
    fields: Sequence[Field], prefixes: tuple[str, str] = SIDE_PREFIXES
) -> dict[str, Column]:
    """Build non-null features: a distance per field, then a missing flag per optional field.

    A missing value has distance 1 in a required field. In an optional field it has distance 0 and
    sets the flag, so the model can weight missingness separately.
    """
    optional_fields = [field for field in fields if field.has_missing]
    distances = {
        field.distance_feature: _field_distance(field, prefixes) for field in fields
    }
    return distances | {
        field.missing_feature: _missing_flag(field, prefixes)
        for field in optional_fields
    }


def log_odds(weights: Mapping[str, float], features: Mapping[str, Column]) -> Column:
    """Return the bias plus the weighted sum of ``features``."""
    return sum(
        (value * weights[name] for name, value in features.items()), lit(weights[BIAS])
    )


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-logit))


def to_millionths(probability: float) -> int:
    """Convert a probability to the integer scale used by ``match_millionths``."""
    return round(probability * MILLION)


@lru_cache
def match_millionths(
    model: MatchModel, prefixes: tuple[str, str] = SIDE_PREFIXES
) -> Column:
    """Return a pair's match probability in integer millionths."""
    model.require_weights()
    probability = sigmoid(
        log_odds(model.weights, pair_features(model.fields, prefixes))
    )
    return floor(probability * MILLION + 0.5)
