"""Fuzzy name matching queries for records that share no exact join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from rollmatch.enrolment import NAME_FIELDS, NUMBER
from rollmatch.functions.text import fold
from rollmatch.operators.edit_join import find_similar_name_pairs
from rollmatch.operators.evaluation import with_candidate_flag
from rollmatch.operators.labels import PAIR_COLUMNS
from rollmatch.operators.trigram_join import find_nearest_texts, find_similar_texts
from rollmatch.operators.word_index import (
    get_distinct_values,
    build_similarity_block_keys,
)
from rollmatch.plans.results import store_word_index
from rollmatch.session import materialize, scratch_folder
from rollmatch.sources.dataset import Dataset

MIN_BLOCK_COSINE = 0.8
MAX_EDIT_DISTANCE = 2
MIN_VARIANT_SIMILARITY = 0.7
MIN_SUGGESTION_SIMILARITY = 0.5
MAX_SUGGESTIONS = 3


def distinct_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalized names of pupils and mothers, with their record counts."""
    return get_distinct_values(Dataset(spark, data_dir).register(), NAME_FIELDS).drop(
        "rec_no"
    )


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the TF-IDF index of the words in pupils' and mothers' names."""
    return store_word_index(
        Dataset(spark, data_dir).register(), NAME_FIELDS, scratch_folder(spark)
    )


def similarity_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block records whose names have a cosine similarity of at least 0.8; no pair is missed."""
    return build_similarity_block_keys(
        Dataset(spark, data_dir).register(), "nome", MIN_BLOCK_COSINE
    )


def same_school_near_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all same-school pairs with names within two edits and different enrolment numbers."""
    dataset = Dataset(spark, data_dir)
    register = dataset.register()
    pairs = materialize(
        find_similar_name_pairs(register, "inep", "nome", NUMBER, MAX_EDIT_DISTANCE)
    )
    flagged_pairs = with_candidate_flag(pairs, register, dataset.model("rules"))
    return flagged_pairs.select(*PAIR_COLUMNS, "inep", "edits", "is_candidate")


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants: pairs of names with a trigram similarity of at least 0.7."""
    similar_pairs = find_similar_texts(
        Dataset(spark, data_dir).register(), "nome", MIN_VARIANT_SIMILARITY
    )
    name_columns = ["left_text", "right_text"]
    return similar_pairs.select(
        least(*name_columns).alias("name_a"),
        greatest(*name_columns).alias("name_b"),
        "similarity",
    )


def approx_nearest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three of the most similar register names for each inserted pupil."""
    dataset = Dataset(spark, data_dir)
    inserts = dataset.changes().where(col("op") == "insert")
    probes = inserts.select(col("change_id").alias("rec_no"), "nome")
    nearest_names = find_nearest_texts(
        probes, dataset.register(), "nome", MIN_SUGGESTION_SIMILARITY, MAX_SUGGESTIONS
    )
    inserted_names = inserts.select(
        "change_id", fold(col("nome")).alias("left_text")
    ).distinct()
    return inserted_names.join(nearest_names, "left_text").select(
        "change_id",
        col("right_text").alias("register_name"),
        col("right_id").alias("first_id"),
        "similarity",
    )
