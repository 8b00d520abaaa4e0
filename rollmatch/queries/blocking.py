"""Queries that apply the saved blocking rules to the register and measure their cost and recall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from rollmatch.enrolment import CORE_FIELDS, ENROLMENT_SCHEMA, PERSONAL_FIELDS
from rollmatch.operators import blocking, blocking_analysis
from rollmatch.operators.cleaning import prepare_match_records
from rollmatch.operators.labels import PAIR_COLUMNS, get_decided_pairs
from rollmatch.operators.pairs import generate_record_pairs
from rollmatch.plans import blocking as jobs
from rollmatch.session import materialize, scratch_folder
from rollmatch.sources.dataset import Dataset
from rollmatch.sources.tables import StoredTable

SIZE_LIMITS = (5, 10, 100, 1000)


def write_blocking_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every record's block keys to an empty table in batches and return the result."""
    dataset = Dataset(spark, data_dir)
    table = StoredTable(spark, scratch_folder(spark))
    return jobs.append_blocking_map(dataset.register(), dataset.rules(), table)


def plural_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-singleton blocks with their members, flagging those kept after deduplication."""
    dataset = Dataset(spark, data_dir)
    keys = materialize(blocking.block_keys(dataset.register(), dataset.rules()))
    members = blocking.get_block_members(
        keys, blocking.with_canonical_key(blocking.find_non_singleton_blocks(keys))
    )
    blocks = blocking.collect_block_members(
        members, ["block_key", "block_size", "kept_key"], col("rec_no")
    )
    is_canonical = (col("block_key") == col("kept_key")).alias("is_kept")
    return blocks.select("block_key", "members", "block_size", "kept_key", is_canonical)


def build_blocking_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blocking tables and return canonical block members with their earlier block IDs."""
    dataset = Dataset(spark, data_dir)
    tables = jobs.build_blocking_tables(
        dataset.register(), dataset.rules(), scratch_folder(spark)
    )
    coverage = tables["smaller_coverage"].join(tables["plural_key"], "block_id")
    return coverage.select(
        "block_key", "rec_no", "block_id", "block_size", "n_blocks", "smaller_ids"
    )


def export_block_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export canonical blocks with all personal fields and return their members' core fields."""
    dataset = Dataset(spark, data_dir)
    records = prepare_match_records(
        dataset.register(), ENROLMENT_SCHEMA, PERSONAL_FIELDS
    )
    exported_df = jobs.export_blocks(records, dataset.rules(), scratch_folder(spark))
    member_struct = struct("rec_no", *CORE_FIELDS, "smaller_keys")
    return blocking.collect_block_members(exported_df, ["block_key"], member_struct)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct record pairs that share a block, each with its smallest shared key."""
    dataset = Dataset(spark, data_dir)
    return generate_record_pairs(dataset.register(), dataset.model("rules")).select(
        *PAIR_COLUMNS, "block_key"
    )


def blocking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair counts at each blocking stage and the recall on labelled matches."""
    dataset = Dataset(spark, data_dir)
    labelled_pairs = get_decided_pairs(dataset.labels())
    return blocking_analysis.blocking_funnel(
        dataset.register(), labelled_pairs, dataset.rules()
    )


def block_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's block size histogram, with the key of the largest block per bucket."""
    dataset = Dataset(spark, data_dir)
    return blocking_analysis.block_size_profile(dataset.register(), dataset.rules())


def rule_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and links found by each rule, and those found by that rule alone."""
    dataset = Dataset(spark, data_dir)
    return blocking_analysis.rule_contribution(dataset.register(), dataset.model())


def block_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and links that would be lost at each block size limit in ``SIZE_LIMITS``."""
    dataset = Dataset(spark, data_dir)
    return blocking_analysis.block_cap_impact(
        dataset.register(), dataset.model(), SIZE_LIMITS
    )


def unmatchable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records too incomplete to block or compare, with their school and missing fields."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model("fields", "rules")
    return blocking_analysis.find_unmatchable_records(
        dataset.register(), model, ["inep"]
    )
