"""Queries that profile the personal fields and measure how well they predict a match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollmatch.enrolment import (
    CORE_FIELDS,
    DOCUMENT_FIELDS,
    NUMBER,
    PERSONAL_FIELDS,
    compared_field,
)
from rollmatch.functions.text import is_blank
from rollmatch.operators import exact_matches, field_analysis
from rollmatch.operators.labels import build_training_pairs
from rollmatch.sources.dataset import Dataset


def _load_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return build_training_pairs(
        dataset.labels(), dataset.register().select("rec_no", *PERSONAL_FIELDS)
    )


def field_profile_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each personal field's blank count, distinct count and top value per school."""
    register = Dataset(spark, data_dir).register()
    return field_analysis.profile_fields(register, "inep", PERSONAL_FIELDS)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each personal field's non-blank count and approximate distinct count."""
    register = Dataset(spark, data_dir).register()
    return field_analysis.estimate_distinct_values(register, PERSONAL_FIELDS)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values, such as placeholders, that cause block skew and spurious agreement."""
    register = Dataset(spark, data_dir).register()
    return field_analysis.estimate_frequent_values(register, PERSONAL_FIELDS)


def compare_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training pair distances on all personal fields, as features for an extended model."""
    fields = [compared_field(name) for name in PERSONAL_FIELDS]
    return field_analysis.compare_fields(_load_training_pairs(spark, data_dir), fields)


def field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well agreement on each personal field separates matches from non-matches."""
    return field_analysis.field_agreement(
        _load_training_pairs(spark, data_dir), PERSONAL_FIELDS
    )


def identical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a non-blank name that are exact duplicates on the four core fields."""
    named_records = Dataset(spark, data_dir).register().where(~is_blank(col("nome")))
    return exact_matches.find_exact_duplicates(
        named_records, list(map(compared_field, CORE_FIELDS)), NUMBER
    )


def shared_document_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax, social security and health numbers shared by multiple enrolment numbers."""
    register = Dataset(spark, data_dir).register()
    return exact_matches.find_shared_document_numbers(
        register, DOCUMENT_FIELDS, NUMBER, "nome"
    )
