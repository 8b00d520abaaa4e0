"""Approximate text joins on trigram Jaccard similarity.

MinHash bands generate candidate pairs. A bit sketch prunes nearly all false positives before the
pairs are shuffled, without dropping any true match, and the remaining pairs are verified exactly.
Recall is about 95% at the threshold and higher for more similar pairs. No pair below the
threshold is returned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    length,
    posexplode,
    row_number,
    size,
)

from rollmatch.functions.arithmetic import prevent_inlining
from rollmatch.functions.minhash import (
    SKETCH_WORDS,
    Banding,
    may_reach_similarity,
    signature,
)
from rollmatch.functions.text import trigrams
from rollmatch.operators.band_counts import count_shared_bands
from rollmatch.operators.joins import prefix_columns
from rollmatch.operators.tiling import Tiling, pairs_across
from rollmatch.operators.word_index import get_distinct_values
from rollmatch.session import materialize

_SKETCH_COLUMNS = [f"sketch{word}" for word in range(SKETCH_WORDS)]
_BAND_SQL = "(bigint(pos) << 32) + hash AS band"


def _build_value_signatures(
    records: DataFrame, field: str, banding: Banding
) -> DataFrame:
    """Compute a signature for each distinct folded value with a trigram, keyed by lowest ``rec_no``."""
    values = get_distinct_values(records, [field]).select(
        "rec_no", col("field_value").alias("text")
    )
    eligible_values = values.where(length("text") >= 3)
    text = col("text")
    signature_struct = signature(text, banding).withField(
        "n_grams", size(trigrams(text))
    )
    return materialize(eligible_values.withColumn("signed", signature_struct))


def _explode_bands(signatures: DataFrame) -> DataFrame:
    sketch_columns = [
        col("signed.sketch")[word].alias(name)
        for word, name in enumerate(_SKETCH_COLUMNS)
    ]
    exploded_bands = posexplode("signed.bands").alias("pos", "hash")
    band_hashes = signatures.select(
        "rec_no", "signed.n_grams", *sketch_columns, exploded_bands
    )
    return band_hashes.selectExpr("* EXCEPT (pos, hash)", _BAND_SQL)


def _verify_candidates(
    candidates: DataFrame, left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    sketch_fields = ["n_grams", *_SKETCH_COLUMNS]
    sketches = (
        [col(f"{side}_{name}") for name in sketch_fields] for side in ("left", "right")
    )
    intersection_size = size(array_intersect("left_grams", "right_grams"))
    similarity = intersection_size / (
        size("left_grams") + size("right_grams") - intersection_size
    )
    return (
        candidates.where(may_reach_similarity(*sketches, threshold))
        .select("left_id", "right_id")
        .distinct()
        .join(prefix_columns(left.drop("signed"), "left").hint("merge"), "left_id")
        .join(prefix_columns(right.drop("signed"), "right").hint("merge"), "right_id")
        .withColumn("left_grams", trigrams(col("left_text")))
        .withColumn("right_grams", trigrams(col("right_text")))
        .withColumn("similarity", prevent_inlining(similarity))
        .where(col("similarity") >= threshold)
        .drop("left_grams", "right_grams")
    )


def find_similar_texts(records: DataFrame, field: str, threshold: float) -> DataFrame:
    """Return similar pairs of distinct folded values: ``left_text``, ``right_text``, ``similarity``."""
    signatures = _build_value_signatures(
        records, field, Banding.for_threshold(threshold)
    )
    band_counts = count_shared_bands(
        signatures.select("signed.bands"), signatures.count()
    ).selectExpr(_BAND_SQL, "count")
    candidates = Tiling.of_counts(band_counts, ["band"]).self_join(
        _explode_bands(signatures)
    )
    return _verify_candidates(candidates, signatures, signatures, threshold)


def find_nearest_texts(
    queries: DataFrame, register: DataFrame, field: str, threshold: float, top_k: int
) -> DataFrame:
    """Return the ``top_k`` nearest ``register`` values for each ``queries`` value (``left_text``).

    ``right_id`` is the lowest ``rec_no`` with the value ``right_text``. Within each table, rows
    with the same ``rec_no`` must have the same value.
    """
    banding = Banding.for_threshold(threshold)
    left, right = (
        _build_value_signatures(df, field, banding) for df in (queries, register)
    )
    matches = _verify_candidates(
        pairs_across(_explode_bands(left), _explode_bands(right), ["band"]),
        left,
        right,
        threshold,
    )
    rank_window = Window.partitionBy("left_id").orderBy(desc("similarity"), "right_id")
    ranked = matches.withColumn("place", row_number().over(rank_window))
    return ranked.where(col("place") <= top_k).drop("place")
