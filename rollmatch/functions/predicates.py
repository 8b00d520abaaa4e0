"""Blocking predicates and rules as array expressions."""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    forall,
    get,
    lit,
    ltrim,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollmatch.functions.text import normalize_lowercased, words
from rollmatch.model import SIMILARITY_KINDS, Predicate, Rule, FieldView

_CONDITION_VECTORS_TYPE = (
    "array<struct<words: array<string>, weights: array<double>, least: double>>"
)

_SINGLE_KEY_EXTRACTORS: dict[str, Callable[[Column], Column]] = {
    "whole": lambda value: value,
    "first3": lambda value: substring(value, 1, 3),
    "last13": lambda value: substring(value, -13, 13),
    "first_word": lambda value: substring_index(ltrim(value), " ", 1),
    "last_word": lambda value: substring_index(value, " ", -1),
    "sorted_words": lambda value: array_join(sort_array(words(value)), " "),
    "full_date": lambda value: value,
    "year_month": lambda value: substring(value, 1, 7),
    "year_only": lambda value: substring(value, 1, 4),
}


def _empty_string_array() -> Column:
    return array().cast("array<string>")


def folded_column_name(view: FieldView) -> str:
    """Return the column name under which ``pieces`` expects the ``folded_view`` output."""
    return f"{view.column}_folded"


@lru_cache
def folded_view(view: FieldView) -> Column:
    """Return the string that blocking keys are extracted from: normalized text or an ISO date."""
    value = col(view.column)
    return (
        value.cast("string") if view.reading == "date" else normalize_lowercased(value)
    )


@lru_cache
def pieces(predicate: Predicate) -> Column:
    """Extract a predicate's key part, or an array of them for ``each_word``; nulls propagate."""
    value = col(folded_column_name(predicate.view))
    if predicate.kind == "each_word":
        return array_distinct(words(value))
    return _SINGLE_KEY_EXTRACTORS[predicate.kind](value)


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two unit vectors, rounded to 6 decimals.

    Each vector is a struct of ``words`` and ``weights``.
    """

    def multiply_weights(word: Column, weight: Column) -> Column:
        position = array_position(right.words, word).cast("int")
        return weight * coalesce(get(right.weights, position - 1), lit(0.0))

    products = zip_with(left.words, left.weights, multiply_weights)
    return F.round(aggregate(products, lit(0.0), lambda acc, x: acc + x), 6)


def matches_predicate(predicate: Predicate) -> Column:
    """Return whether a pair shares a key part or meets the predicate's similarity threshold."""
    if predicate.needs_index:
        vectors = (
            col(f"{side}_{predicate.vector_column}") for side in ("left", "right")
        )
        return coalesce(
            cosine(*vectors) >= SIMILARITY_KINDS[predicate.kind], lit(False)
        )
    left = f"`left_{predicate.column}`"
    right = f"`right_{predicate.column}`"
    condition_sql = (
        f"arrays_overlap({left}, {right})"
        if predicate.has_many_pieces
        else f"{left} = {right}"
    )
    return expr(f"coalesce({condition_sql}, false)")


def rule_keys(rule: Rule) -> Column:
    """Return a record's distinct ``rule_id:a|b`` blocking keys, one per key part combination."""

    def build_key(a: Column, b: Column | None = None) -> Column:
        suffix = [] if b is None else [lit("|"), b]
        return concat(lit(f"{rule.rule_id}:"), a, *suffix)

    columns = [col(predicate.column) for predicate in rule.predicates]
    first, last = columns[0], columns[-1]
    match [predicate.has_many_pieces for predicate in rule.predicates]:
        case [True]:
            keys = transform(first, lambda a: build_key(a))
        case [True, False]:
            keys = transform(first, lambda a: build_key(a, last))
        case [False, True]:
            keys = transform(last, lambda b: build_key(first, b))
        case [True, True]:
            nested_keys = transform(
                first, lambda a: transform(last, lambda b: build_key(a, b))
            )
            keys = array_distinct(flatten(nested_keys))
        case _:
            keys = array(build_key(*columns))
    return when(first.isNotNull() & last.isNotNull(), keys).otherwise(
        _empty_string_array()
    )


@lru_cache
def all_keys(rules: tuple[Rule, ...]) -> Column:
    """Return a record's blocking keys for all ``rules``, sorted by code point."""
    return sort_array(concat(_empty_string_array(), *map(rule_keys, rules)))


def rule_conditions(rules: Sequence[Rule]) -> Column:
    """Return one struct per rule with a record's hashed ``keys`` and similarity ``vectors``."""

    def build_condition(rule: Rule) -> Column:
        vectors = [
            col(predicate.vector_column).withField(
                "least", lit(SIMILARITY_KINDS[predicate.kind])
            )
            for predicate in rule.predicates
            if predicate.needs_index
        ]
        return struct(
            transform(rule_keys(rule), lambda key: xxhash64(key)).alias("keys"),
            array(*vectors).cast(_CONDITION_VECTORS_TYPE).alias("vectors"),
        )

    return array(*map(build_condition, rules))


def meets_conditions(pairs: DataFrame) -> Column:
    """Return whether two records that share a blocking key satisfy at least one rule.

    Always true unless the records carry ``rule_conditions``. Under a similarity rule a shared key
    only means the values may be similar, so the threshold must still be checked.
    """

    def satisfies_rule(left: Column, right: Column) -> Column:
        similarity_checks = zip_with(
            left.vectors, right.vectors, lambda a, b: cosine(a, b) >= a.least
        )
        return arrays_overlap(left.keys, right.keys) & forall(
            similarity_checks, lambda passed: passed
        )

    if "left_conditions" not in pairs.columns:
        return lit(True)
    return exists(
        zip_with("left_conditions", "right_conditions", satisfies_rule),
        lambda satisfied: satisfied,
    )


def is_covered(pairs: DataFrame) -> Column:
    """Return whether two records share a blocking key and satisfy a rule (a candidate pair)."""
    return arrays_overlap("left_keys", "right_keys") & meets_conditions(pairs)
