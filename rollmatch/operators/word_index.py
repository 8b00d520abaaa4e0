"""A TF-IDF inverted index over field values, and an exact cosine similarity join built on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from rollmatch.functions.arithmetic import prevent_inlining
from rollmatch.functions.predicates import cosine
from rollmatch.functions.text import fold, words
from rollmatch.model import SIMILARITY_KINDS, Predicate
from rollmatch.operators.joins import join_pair_records, join_lookup
from rollmatch.operators.tiling import expand_group_members, tiled_self_join
from rollmatch.session import materialize

# Cosines are rounded to 6 decimals, so filters must accept values slightly below the threshold.
ROUNDING_MARGIN = 1e-6
# Values with more distinct words than this are keyed by single words instead of word pairs.
PAIRED_WORDS = 64


def unpivot_folded_values(
    records: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per record and ``field``, with the folded ``field_value`` (null if blank)."""
    unpivoted_df = records.unpivot(list(keep), list(fields), "field", "field_value")
    return unpivoted_df.withColumn(
        "field_value", prevent_inlining(fold(col("field_value")))
    )


def get_distinct_values(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each field's distinct folded values, with ``n_records`` and their lowest ``rec_no``."""
    return (
        unpivot_folded_values(records, fields, ["rec_no"])
        .where(col("field_value").isNotNull())
        .groupBy("field", "field_value")
        .agg(count("*").alias("n_records"), F.min("rec_no").alias("rec_no"))
    )


def build_inverted_index(values: DataFrame) -> DataFrame:
    """Return one row per distinct value and word, with ``tf``, ``df`` and an L2-normalized TF-IDF weight.

    ``longest`` is the maximum number of distinct words in any value that contains the word.
    """
    value_columns = ["field", "rec_no", "field_value"]
    n_other_words = size(array_remove("words", col("word")))
    postings = (
        values.select(*value_columns, words(col("field_value")).alias("words"))
        .withColumn("n_words", size(array_distinct("words")))
        .withColumn("word", explode(array_distinct("words")))
        .select(
            *value_columns,
            "word",
            "n_words",
            (size("words") - n_other_words).alias("tf"),
        )
    )
    # One row per indexed field, so it is safe to broadcast.
    document_counts = values.groupBy("field").agg(count("*").alias("n_values"))
    term_stats = (
        postings.groupBy("field", "word")
        .agg(count("*").alias("df"), F.max("n_words").alias("longest"))
        .join(broadcast(document_counts), "field")
        .withColumn("idf", log(1 + col("n_values") / col("df")))
    )
    tf_idf = col("tf") * col("idf")
    l2_norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("field", "rec_no")))
    return join_lookup(postings, term_stats, ["field", "word"]).select(
        *value_columns,
        "word",
        "tf",
        "df",
        (tf_idf / l2_norm).alias("weight"),
        "longest",
    )


def _vectors(values: DataFrame) -> DataFrame:
    """Collect each value's terms, rarest first; ``tail`` is the suffix sum of squared weights.

    The text is joined last to avoid shuffling it with every word.
    """
    suffix_window = (
        Window.partitionBy("field", "rec_no")
        .orderBy(desc("df"), desc("word"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    term = struct("df", "word", "weight", "tail", "longest")
    return (
        build_inverted_index(values)
        .withColumn("tail", F.sum(col("weight") ** 2).over(suffix_window))
        .groupBy("field", "rec_no")
        .agg(sort_array(collect_list(term)).alias("terms"))
        .join(values.select("field", "rec_no", "field_value"), ["field", "rec_no"])
    )


def _signature_array(min_cosine: float) -> Column:
    """Return signatures for word pairs that could be the two rarest shared with a similar value.

    ``reach`` is the norm of the part of the vector that can still be shared given that pair; the
    product of two ``reach`` values is an upper bound on the cosine. A word paired with itself
    represents sharing only that word. Keying on two words keeps groups small even when every
    individual word is common. A word that occurs in only one value, or in a very long value, gets
    a single signature that covers all of its pairs.
    """

    def build_term_signatures(first: Column, index: Column) -> Column:
        is_unpaired = (first.df == 1) | (first.longest > PAIRED_WORDS)
        max_second_terms = (
            when(first.tail < min_cosine**2, 0)
            .when(is_unpaired, 1)
            .otherwise(size("terms"))
        )

        def build_pair_signature(second: Column) -> Column:
            second_tail = when(first.word == second.word, 0.0).otherwise(second.tail)
            squared_norm = when(is_unpaired, first.tail).otherwise(
                first.weight**2 + second_tail
            )
            signature = xxhash64(first.word, second.word)
            return struct(
                signature.alias("signature"), sqrt(squared_norm).alias("reach")
            )

        return transform(
            F.slice("terms", index + 1, max_second_terms), build_pair_signature
        )

    return F.filter(
        flatten(transform("terms", build_term_signatures)),
        lambda pair: pair.reach >= min_cosine,
    )


def _explode_signatures(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return one row per value and element of its ``_signature_array``."""
    return vectors.select("field", "rec_no", inline(_signature_array(min_cosine)))


def _signature_tokens(min_cosine: float) -> Column:
    eligible_signatures = F.filter("signatures", lambda pair: pair.reach >= min_cosine)
    return transform(eligible_signatures, lambda pair: F.hex(pair.signature))


def _unit_vector() -> Column:
    vector_fields = col("terms.word").alias("words"), col("terms.weight").alias(
        "weights"
    )
    return struct(*vector_fields).alias("vector")


def find_similar_values(values: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of distinct ``values`` in a field whose ``cosine`` is at least ``threshold``."""
    min_cosine = threshold - ROUNDING_MARGIN
    vectors = materialize(_vectors(values))
    candidates = (
        tiled_self_join(
            _explode_signatures(vectors, min_cosine), ["field", "signature"]
        )
        .where(col("left_reach") * col("right_reach") >= min_cosine)
        .select("field", "left_id", "right_id")
        .distinct()
    )
    return (
        join_pair_records(
            candidates, vectors.select("*", _unit_vector()).drop("terms"), ["field"]
        )
        .withColumn(
            "cosine", prevent_inlining(cosine(col("left_vector"), col("right_vector")))
        )
        .where(col("cosine") >= threshold)
        .drop("left_vector", "right_vector")
    )


def build_similarity_block_keys(
    records: DataFrame, field: str, threshold: float
) -> DataFrame:
    """Return one row per similar pair ``value_a <= value_b`` and record that has either value."""
    values = materialize(get_distinct_values(records, [field]))
    value_counts = values.select("field_value", "n_records")
    record_values = (
        unpivot_folded_values(records, [field], ["rec_no"]).dropna().drop("field")
    )
    value_columns = ["left_field_value", "right_field_value"]
    blocks = find_similar_values(values, threshold).select(
        least(*value_columns).alias("value_a"),
        greatest(*value_columns).alias("value_b"),
        "cosine",
        explode(array(*value_columns)).alias("field_value"),
    )
    blocks, records_with_counts = (
        df.join(value_counts, "field_value") for df in (blocks, record_values)
    )
    similar_blocks = expand_group_members(
        blocks, "field_value", "n_records", records_with_counts, "rec_no"
    )
    exact_blocks = record_values.select(
        "field_value", "field_value", "rec_no", lit(1.0)
    )
    return similar_blocks.select("value_a", "value_b", "rec_no", "cosine").union(
        exact_blocks
    )


def with_similarity_tokens(
    views: DataFrame, predicates: Sequence[Predicate]
) -> DataFrame:
    """Add blocking tokens for each similarity predicate, and the unit vector for each field used.

    The tokens are a value's signatures; similar values always share at least one. The token count
    depends on the value's own words, not on how many values are similar to it, and no values are
    compared here. A rule's other predicate can therefore shrink the blocks before any cosine is
    computed.
    """
    if not predicates:
        return views
    columns = list(dict.fromkeys(predicate.view.column for predicate in predicates))
    min_cosines = {
        predicate.kind: SIMILARITY_KINDS[predicate.kind] - ROUNDING_MARGIN
        for predicate in predicates
    }
    vectors = _vectors(materialize(get_distinct_values(views, columns)))
    signatures_df = vectors.withColumn(
        "signatures", _signature_array(min(min_cosines.values()))
    )
    token_columns = [
        _signature_tokens(min_cosine).alias(kind)
        for kind, min_cosine in min_cosines.items()
    ]
    tokens_df = materialize(
        signatures_df.select("field", "field_value", _unit_vector(), *token_columns)
    )
    for column in columns:
        field_predicates = [
            predicate for predicate in predicates if predicate.view.column == column
        ]
        field_tokens = tokens_df.where(col("field") == column).select(
            "field_value",
            col("vector").alias(field_predicates[0].vector_column),
            *(
                col(predicate.kind).alias(predicate.column)
                for predicate in field_predicates
            ),
        )
        joined_df = views.join(
            field_tokens, fold(col(column)) == col("field_value"), "left"
        )
        views = joined_df.drop("field_value")
    return views
