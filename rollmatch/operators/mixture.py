"""Unsupervised estimation of match probabilities.

Candidate pairs are modelled as a mixture of matches and non-matches with conditionally independent
field agreement (Fellegi and Sunter, "A Theory for Record Linkage", 1969). Spark aggregates the
pairs into counts per agreement pattern, and expectation maximisation (EM) fits the two classes to
those counts.
"""

from collections.abc import Callable
from functools import partial
from itertools import repeat
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_distinct,
    lit,
    posexplode,
    when,
    xxhash64,
    zip_with,
)

from rollmatch.functions.features import sigmoid
from rollmatch.functions.literals import array_literal
from rollmatch.model import Field, MatchModel
from rollmatch.operators.labels import PAIR_COLUMNS
from rollmatch.operators.pairs import generate_record_pairs, with_features
from rollmatch.session import materialize, measure

# A distance's comparison level is the number of bounds it exceeds. Missing values get an extra level.
LEVEL_BOUNDS = (0.0, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.99)
MISSING_LEVEL = len(LEVEL_BOUNDS) + 1
# Maximum number of patterns to collect to the driver. Above this, each E-step runs in Spark.
LOCAL_PATTERNS = 200_000
ITERATIONS = 200


def _level(field: Field) -> Column:
    level = sum(
        (col(field.distance_feature) > bound).cast("int") for bound in LEVEL_BOUNDS
    )
    if field.has_missing:
        level = when(col(field.missing_feature) == 1, MISSING_LEVEL).otherwise(level)
    return level


def _isotonic_ratios(top: np.ndarray, bottom: np.ndarray) -> list[float]:
    """Return ``top / bottom``, made non-increasing by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for pool in zip(top, bottom, repeat(1)):
        while pools and pools[-1][0] * pool[1] < pool[0] * pools[-1][1]:
            pool = tuple(map(add, pools.pop(), pool))
        pools.append(pool)
    return [
        numerator / denominator
        for numerator, denominator, n_levels in pools
        for _ in range(n_levels)
    ]


def _match_probability(levels: Column, prior: float, evidence: np.ndarray) -> Column:
    field_weights = array_literal(evidence.tolist(), "array<array<double>>")
    terms = zip_with(
        field_weights, levels, lambda level_weights, level: level_weights[level]
    )
    return sigmoid(aggregate(terms, lit(prior), lambda acc, term: acc + term))


def _expected_counts_distributed(
    votes: DataFrame, prior: float, evidence: np.ndarray
) -> np.ndarray:
    """Compute the expected match and non-match counts per field and level (the E-step) in Spark."""
    matches = col("count") * _match_probability(col("levels"), prior, evidence)
    exploded = votes.withColumn("matches", matches).select(
        posexplode("levels"), "matches", "count"
    )
    expected_counts = np.zeros((2, *evidence.shape))
    for field_idx, level, n_matches, count in (
        exploded.groupBy("pos", "col").sum("matches", "count").collect()
    ):
        expected_counts[:, field_idx, level] = n_matches, count - n_matches
    return expected_counts


def _expected_counts_local(
    table: np.ndarray, prior: float, evidence: np.ndarray
) -> np.ndarray:
    patterns, counts = table[:, :-1], table[:, -1]
    log_odds = prior + evidence[np.arange(len(evidence)), patterns].sum(axis=1)
    matches = counts / (1 + np.exp(-log_odds))
    return np.array(
        [
            [np.bincount(levels, weights, MISSING_LEVEL + 1) for levels in patterns.T]
            for weights in (matches, counts - matches)
        ]
    )


def _fit(
    sums: Callable[[float, np.ndarray], np.ndarray], n_fields: int
) -> tuple[float, np.ndarray]:
    """Run EM and return the prior log-odds of a match and the match weight per field and level.

    Missing values have zero weight, and weights never increase with distance.
    """
    match_smoothing = 0.5 ** np.arange(MISSING_LEVEL)
    non_match_smoothing = np.full(MISSING_LEVEL, match_smoothing.mean())

    def level_probs(counts: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        smoothed = counts[:, :-1] + smoothing
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    matches = non_matches = np.zeros((n_fields, MISSING_LEVEL + 1))
    for _ in range(ITERATIONS):
        ratios = map(
            _isotonic_ratios,
            level_probs(matches, match_smoothing),
            level_probs(non_matches, non_match_smoothing),
        )
        evidence = np.log([[*level_ratios, 1.0] for level_ratios in ratios])
        class_log_odds = np.log((matches[0].sum() + 1) / (non_matches[0].sum() + 1))
        # Floor the prior so that full agreement is a likely match regardless of class balance.
        prior = float(max(class_log_odds, 1 - evidence[:, 0].sum()))
        matches, non_matches = sums(prior, evidence)
    return prior, evidence


def compute_unsupervised_scores(records: DataFrame, model: MatchModel) -> DataFrame:
    """Estimate each candidate pair's ``probability`` using only the model's fields and rules.

    Each pattern is counted once per block, so that one huge block of duplicates or placeholder
    values cannot dominate a class.
    """
    n_fields = len(model.fields)
    levels = array(*map(_level, model.fields)).alias("levels")
    pairs_with_features = with_features(
        generate_record_pairs(records, model), model.fields
    )
    pairs = materialize(
        pairs_with_features.select(
            *PAIR_COLUMNS, xxhash64("block_key").alias("block"), levels
        )
    )
    pattern_counts, (n_patterns,) = measure(
        pairs.groupBy("levels").agg(count_distinct("block").alias("count")),
        F.count("*"),
    )
    e_step = partial(_expected_counts_distributed, pattern_counts)
    if n_patterns <= LOCAL_PATTERNS:
        rows = sorted([*pattern, count] for pattern, count in pattern_counts.collect())
        e_step = partial(
            _expected_counts_local, np.array(rows, np.int64).reshape(-1, n_fields + 1)
        )
    probability = _match_probability(col("levels"), *_fit(e_step, n_fields))
    return pairs.select(*PAIR_COLUMNS, probability.alias("probability"))
