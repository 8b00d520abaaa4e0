"""Summary statistics of match scores that avoid the cost of storing pairs or clustering."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rollmatch.functions.features import MILLION, pair_features
from rollmatch.model import REPORT_THRESHOLD, MatchModel
from rollmatch.operators.joins import join_lookup
from rollmatch.operators.pairs import (
    generate_cross_candidates,
    filter_likely_pairs,
    score_pairs,
    generate_weighted_pairs,
)
from rollmatch.operators.profiles import (
    select_views,
    build_keyed_profiles,
    with_block_keys,
)
from rollmatch.session import materialize

# Upper bound on the probability that the error of a single estimated rate exceeds its tolerance.
FAILURE_PROBABILITY = 1e-6


def compute_score_quantiles(
    records: DataFrame,
    model: MatchModel,
    flags: Mapping[str, str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute percentiles of ``p`` over candidate pairs, grouped by missing-value features.

    ``flags`` maps output column names to those features. Pairs are aggregated on the fly into a
    histogram with one bin per millionth, limiting each window partition to about a million rows.
    """
    features = pair_features(model.fields)
    flag_columns = [
        (features[feature] == 1).alias(name) for name, feature in flags.items()
    ]
    pairs = score_pairs(
        generate_weighted_pairs(materialize(build_keyed_profiles(records, model))),
        model,
    )
    histogram = pairs.groupBy(*flag_columns, "millionths").agg(
        F.sum("n_pairs").alias("height")
    )
    window = Window.partitionBy(*flags)
    return (
        histogram.withColumns(
            {
                "so_far": F.sum("height").over(window.orderBy("millionths")),
                "n_pairs": F.sum("height").over(window),
            }
        )
        .withColumn("pct", explode(lit(list(percentiles))))
        .where(col("so_far") >= col("n_pairs") / 100 * col("pct"))
        .groupBy(*flags, "pct", "n_pairs")
        .agg((F.min("millionths") / MILLION).alias("p"))
    )


def estimate_duplicate_rates(
    records: DataFrame,
    model: MatchModel,
    group_column: str,
    number_column: str,
    tolerance: float,
    threshold: float = REPORT_THRESHOLD,
) -> DataFrame:
    """Estimate the fraction of records per group with a likely duplicate under a different number.

    The sample size per group is derived from Hoeffding's bound to keep the error within
    ``tolerance``; smaller groups are used in full. Sampled records are matched against the whole
    table.
    """
    sample_size = math.log(2 / FAILURE_PROBABILITY) / (2 * tolerance**2)
    views = select_views(records, model, [group_column, number_column])
    group_sizes = (
        records.groupBy(group_column).agg(count("*").alias("n_records")).dropna()
    )
    uniform_hash = shiftrightunsigned(xxhash64("rec_no"), 1) / 2.0**63
    sample = materialize(
        join_lookup(views, group_sizes, [group_column]).where(
            uniform_hash * col("n_records") < sample_size
        )
    )

    profile_keys = model.view_columns
    number_struct = struct(number_column)
    profiles = views.groupBy(*profile_keys).agg(
        F.min("rec_no").alias("rec_no"),
        F.min(number_struct).alias("low"),
        F.max(number_struct).alias("high"),
    )
    profiles = materialize(with_block_keys(profiles, model.rules))
    probes = materialize(
        join_lookup(profiles.drop("low", "high"), sample, profile_keys, "left_semi")
    )
    matched_number_ranges = (
        filter_likely_pairs(
            generate_cross_candidates(probes, profiles), model, threshold
        )
        .groupBy(*(col(f"left_{name}").alias(name) for name in profile_keys))
        .agg(F.min("right_low").alias("low"), F.max("right_high").alias("high"))
    )
    has_duplicate = (col("low") != number_struct) | (col("high") != number_struct)
    return (
        join_lookup(sample, matched_number_ranges, profile_keys, "left")
        .groupBy(group_column, "n_records")
        .agg((count_if(has_duplicate) / count("*")).alias("doubled_share"))
    )
