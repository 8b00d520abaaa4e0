"""Reports on pupils, schools and enrolment numbers, derived from the final clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollmatch.enrolment import NUMBER, REPORTED_FIELDS, compared_field
from rollmatch.functions.text import blank_to_empty
from rollmatch.operators import pupils
from rollmatch.operators.cleaning import lowercase
from rollmatch.operators.clustering import Resolution
from rollmatch.operators.labels import get_decided_pairs
from rollmatch.plans.results import store_number_crosswalk, store_pupils
from rollmatch.session import scratch_folder
from rollmatch.sources.dataset import Dataset


def _build_resolution(spark: SparkSession, data_dir: str) -> Resolution:
    dataset = Dataset(spark, data_dir)
    return Resolution(lowercase(dataset.register(), [NUMBER]), dataset.model())


def duplicates_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, distinct pupils and duplicates per school; blank codes form one group."""
    dataset = Dataset(spark, data_dir)
    school_code = blank_to_empty(col("inep"))
    register = lowercase(dataset.register(), [NUMBER]).withColumn("inep", school_code)
    return pupils.count_duplicates_by_school(Resolution(register, dataset.model()))


def cross_school_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pupils enrolled at both schools in the same school year, per pair of schools."""
    clusters = _build_resolution(spark, data_dir).clusters(["ano", "inep", NUMBER])
    return pupils.count_cross_school_duplicates(clusters)


def enrolment_number_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each redundant enrolment number to the pupil's canonical number."""
    return store_number_crosswalk(
        _build_resolution(spark, data_dir), scratch_folder(spark)
    )


def shared_enrolment_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolment numbers that appear to be shared by multiple pupils."""
    return pupils.find_shared_numbers(
        _build_resolution(spark, data_dir).clusters([NUMBER])
    )


def merged_pupil_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per pupil, and store the record-to-pupil mapping alongside it."""
    fields = [compared_field(name) for name in REPORTED_FIELDS]
    return store_pupils(
        _build_resolution(spark, data_dir), fields, scratch_folder(spark)
    )


def pupil_enrolment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each pupil's records by school year, flagging school and number changes."""
    clusters = _build_resolution(spark, data_dir).members(["ano", "inep", NUMBER])
    return pupils.build_enrolment_history(clusters)


def cluster_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters that need manual review before they are merged."""
    labelled_pairs = get_decided_pairs(Dataset(spark, data_dir).labels())
    return pupils.find_suspect_clusters(
        _build_resolution(spark, data_dir), labelled_pairs
    )
