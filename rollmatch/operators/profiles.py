"""Model views of records, block keys, and profiles (groups of records with identical views).

Records in a profile have the same block keys and the same score against any other record.
Deduplicating them into one weighted row makes a million copies of a record cost the same as one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, xxhash64

from rollmatch.functions.features import SIDE_PREFIXES, read_view
from rollmatch.functions.predicates import (
    all_keys,
    folded_column_name,
    folded_view,
    pieces,
    rule_conditions,
)
from rollmatch.model import MatchModel, Predicate, Rule, get_distinct_predicates
from rollmatch.operators.word_index import with_similarity_tokens


def select_views(
    records: DataFrame, model: MatchModel, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``rec_no``, the model's view columns, and ``extra_cols`` unchanged."""
    model.require_columns(records.columns)
    return records.select("rec_no", *map(read_view, model.views), *extra_cols)


def with_pair_views(pairs: DataFrame, model: MatchModel) -> DataFrame:
    """Add the model's view columns to pairs that contain both records' raw fields."""
    return pairs.select(
        "*", *(read_view(view, side) for side in SIDE_PREFIXES for view in model.views)
    )


def collapse_to_profiles(views: DataFrame) -> DataFrame:
    """Deduplicate on all columns but ``rec_no``, keeping its minimum and a ``copies`` count."""
    group_cols = [name for name in views.columns if name != "rec_no"]
    return views.groupBy(*group_cols).agg(
        F.min("rec_no").alias("rec_no"), count("*").alias("copies")
    )


def digest_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of ``columns`` as two named 64-bit columns.

    ``xxhash64`` skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_inputs = [*map(col, columns), *map(isnull, columns)]
    return {f"digest{seed}": xxhash64(lit(seed), *hash_inputs) for seed in range(2)}


def with_index(views: DataFrame, predicates: Sequence[Predicate]) -> DataFrame:
    """Add the tokens that depend on the whole table, so rows can then be keyed independently."""
    unindexed = [
        predicate
        for predicate in predicates
        if predicate.needs_index and predicate.column not in views.columns
    ]
    return with_similarity_tokens(views, unindexed)


def with_predicate_tokens(
    views: DataFrame, predicates: Sequence[Predicate]
) -> DataFrame:
    """Add each predicate's token column. Only fields without similarity tokens are indexed."""
    simple_predicates = [
        predicate for predicate in predicates if not predicate.needs_index
    ]
    normalized_cols = {
        folded_column_name(predicate.view): folded_view(predicate.view)
        for predicate in simple_predicates
    }
    indexed = with_index(views, predicates)
    tokenized = indexed.withColumns(normalized_cols).withColumns(
        {predicate.column: pieces(predicate) for predicate in simple_predicates}
    )
    return tokenized.drop(*normalized_cols)


def with_block_keys(views: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each row's sorted block ``keys``, and ``conditions`` if any rule tests similarity."""
    blocking_cols = [all_keys(tuple(rules)).alias("keys")]
    if any(rule.needs_index for rule in rules):
        blocking_cols.append(rule_conditions(rules).alias("conditions"))
    return with_predicate_tokens(views, get_distinct_predicates(rules)).select(
        *views.columns, *blocking_cols
    )


def with_hashed_keys(keyed_df: DataFrame) -> DataFrame:
    """Replace ``keys`` with sorted 64-bit hashes, for jobs that never output block keys."""
    return keyed_df.withColumn(
        "keys", expr("sort_array(transform(keys, key -> xxhash64(key)))")
    )


def with_conditions(views: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add only the ``conditions`` column, for rows whose blocks are already stored."""
    needs_conditions = any(rule.needs_index for rule in rules)
    return with_block_keys(views, rules).drop("keys") if needs_conditions else views


def build_keyed_records(
    records: DataFrame, model: MatchModel, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record with its view columns and block keys."""
    return with_block_keys(select_views(records, model, extra_cols), model.rules)


def build_keyed_profiles(
    records: DataFrame, model: MatchModel, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per profile with its view columns, ``copies`` and block keys.

    Records that differ in ``extra_cols`` get separate profiles.
    """
    return with_block_keys(
        collapse_to_profiles(select_views(records, model, extra_cols)), model.rules
    )
