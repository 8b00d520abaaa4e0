"""Queries that store and validate labelled pairs and select the next pairs to label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollmatch.enrolment import CORE_FIELDS, ENROLMENT_SCHEMA
from rollmatch.operators import labels, sampling
from rollmatch.operators.cleaning import prepare_match_records
from rollmatch.operators.joins import join_pair_records, filter_by_ids
from rollmatch.operators.labels import PAIR_COLUMNS
from rollmatch.plans import labelling
from rollmatch.session import scratch_folder
from rollmatch.sources.dataset import Dataset
from rollmatch.sources.training_files import TrainingFiles


def merge_label_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the earlier rounds, upsert the latest round and return the latest label per pair."""
    labels_df = Dataset(spark, data_dir).labels()
    is_latest_round = col("round_no") == labels_df.agg(F.max("round_no")).first()[0]
    label_store = labelling.LabelStore(spark, scratch_folder(spark))
    label_store.merge(labels_df.where(~is_latest_round))
    label_store.merge(labels_df.where(is_latest_round))
    return label_store.labels.read()


def store_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training pairs with both records' core fields to JSON and read them back."""
    dataset = Dataset(spark, data_dir)
    records = prepare_match_records(dataset.register(), ENROLMENT_SCHEMA, CORE_FIELDS)
    training_files = TrainingFiles(spark, scratch_folder(spark), CORE_FIELDS)
    training_files.write_labels(labels.build_training_pairs(dataset.labels(), records))
    return training_files.read_labels().drop("label_id")


def label_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest labels as of each ``round_no`` and flag when there are enough to train."""
    dataset = Dataset(spark, data_dir)
    return labels.label_readiness(dataset.labels(), dataset.register())


def label_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs labelled distinct whose records are transitively connected by match labels."""
    dataset = Dataset(spark, data_dir)
    return labels.find_label_contradictions(dataset.labels(), dataset.register())


def sample_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample a labelling pool of 5,000 candidate pairs and 5,000 other pairs."""
    dataset = Dataset(spark, data_dir)
    return sampling.sample_pairs(
        dataset.register(), dataset.rules(), labelling.POOL_PAIRS
    )


def uncertain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 unlabelled candidate pairs that the saved model is most uncertain about."""
    dataset = Dataset(spark, data_dir)
    register = dataset.register()
    queue = sampling.uncertain_pairs(
        register, dataset.labels(), dataset.model(), labelling.QUESTIONS
    )
    pairs_with_names = join_pair_records(
        queue, filter_by_ids(register.select("rec_no", "nome"), queue, *PAIR_COLUMNS)
    )
    return pairs_with_names.select(
        "place", *PAIR_COLUMNS, "p", "left_nome", "right_nome"
    )


def next_labelling_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the scorer on all labels, score every candidate pair and mark the next 100 to label."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark)
    model = dataset.model("fields", "rules")
    return labelling.queue_questions(
        dataset.register(), dataset.labels(), model, output_dir
    )


def active_labelling_session(
    spark: SparkSession,
    data_dir: str,
    label_budget: int | None = labelling.LABEL_BUDGET,
) -> DataFrame:
    """Simulate an active learning session from scratch, using the stored labels as the oracle.

    The pool is a sample of the register plus the labelled pairs; only the latter are queried. The
    session ends after ``label_budget`` match or distinct labels or, if the budget is None, when the
    stored labels are exhausted. Returns the pool with the final probabilities and the label of
    each queried pair.
    """
    dataset = Dataset(spark, data_dir)
    session_args = (
        dataset.fields(),
        list(dataset.predicates().values()),
        scratch_folder(spark),
    )
    return labelling.replayed_session(
        dataset.register(), dataset.labels(), *session_args, label_budget
    )
