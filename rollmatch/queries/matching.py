"""Queries that compare, score and cluster register records and report duplicates."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.enrolment import ENROLMENT_SCHEMA, NUMBER
from rollmatch.model import Predicate
from rollmatch.operators import estimates
from rollmatch.operators.cleaning import clean_records, lowercase
from rollmatch.operators.clustering import Resolution
from rollmatch.operators.labels import PAIR_COLUMNS
from rollmatch.operators.linking import find_best_matches
from rollmatch.operators.pairs import generate_record_pairs, with_features
from rollmatch.operators.report import run_totals
from rollmatch.plans.deduplication import (
    ask_train_and_deduplicate,
    deduplicate,
    deduplicate_table,
    relearn_and_deduplicate,
    train_and_deduplicate,
)
from rollmatch.plans.labelling import LABEL_BUDGET, LabelStore, replayed_session
from rollmatch.plans.loading import ParsedExport
from rollmatch.plans.results import (
    store_cluster_members,
    store_final_anchors,
    store_pair_scores,
)
from rollmatch.plans.training import with_similarity_predicates
from rollmatch.session import scratch_folder
from rollmatch.sources.database import Database
from rollmatch.sources.dataset import Dataset

PERCENTILES = (5, 25, 50, 75, 95)
RATE_TOLERANCE = 0.02


def deduplicate_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pupils registered under more than one enrolment number, using the saved model."""
    dataset = Dataset(spark, data_dir)
    return deduplicate(
        clean_records(dataset.register(), ENROLMENT_SCHEMA),
        dataset.model(),
        scratch_folder(spark),
    )


def deduplicate_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates from a register in the session's database, and write block keys to it."""
    dataset = Dataset(spark, data_dir)
    database = Database.from_session(spark, embedded_if_unset=True)
    database.replace_table(
        clean_records(dataset.register(), ENROLMENT_SCHEMA), "clean_enrolments"
    )
    return deduplicate_table(
        database, "clean_enrolments", dataset.model(), scratch_folder(spark)
    )


def deduplicate_with_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates with an extra blocking rule: name cosine similarity of at least 0.8.

    This finds pupils whose name lost or gained a word and whose records share no exact block key.
    """
    dataset = Dataset(spark, data_dir)
    model = dataset.model().with_rule(Predicate("nome", "cosine80"))
    records = clean_records(dataset.register(), ENROLMENT_SCHEMA)
    return deduplicate(records, model, scratch_folder(spark), shown=())


def train_then_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model from the existing labels, save it, and use it to report duplicates."""
    dataset = Dataset(spark, data_dir)
    return train_and_deduplicate(
        clean_records(dataset.register(), ENROLMENT_SCHEMA),
        dataset.labels(),
        dataset.fields(),
        list(dataset.predicates().values()),
        scratch_folder(spark),
        shown=(),
    )


def relearn_blocking_then_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relearn blocking rules with word similarity, then report duplicates with the saved weights."""
    dataset = Dataset(spark, data_dir)
    candidate_predicates = [
        *dataset.predicates().values(),
        *dataset.predicates("similarity_predicates").values(),
    ]
    records = clean_records(dataset.register(), ENROLMENT_SCHEMA)
    scorer = dataset.model("fields", "weights")
    return relearn_and_deduplicate(
        records, dataset.labels(), scorer, candidate_predicates, scratch_folder(spark)
    )


def label_train_and_report(
    spark: SparkSession, data_dir: str, label_budget: int | None = LABEL_BUDGET
) -> DataFrame:
    """Collect labels until ``label_budget`` pairs are decided, train, and report duplicates."""
    dataset = Dataset(spark, data_dir)
    return ask_train_and_deduplicate(
        clean_records(dataset.register(), ENROLMENT_SCHEMA),
        dataset.labels(),
        dataset.fields(),
        list(dataset.predicates().values()),
        scratch_folder(spark),
        label_budget,
    )


def label_train_and_deduplicate(
    spark: SparkSession, data_dir: str, label_budget: int | None = LABEL_BUDGET
) -> DataFrame:
    """Run a labelling session, train a model on its answers only, and report duplicates.

    The session replays the stored labels until ``label_budget`` pairs are decided. The learned
    blocking rules may use word similarity.
    """
    dataset = Dataset(spark, data_dir)
    folder = scratch_folder(spark)
    records = clean_records(dataset.register(), ENROLMENT_SCHEMA)
    fields = dataset.fields()
    predicates = list(dataset.predicates().values())
    replayed_session(
        records, dataset.labels(), fields, predicates, folder, label_budget
    )
    answers = LabelStore(spark, folder).read_answers()
    candidate_predicates = with_similarity_predicates(predicates)
    return train_and_deduplicate(
        records, answers, fields, candidate_predicates, folder, shown=()
    )


def compare_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field distances and missing-value flags for each candidate pair."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model("fields", "rules")
    pairs = with_features(
        generate_record_pairs(dataset.register(), model), model.fields
    )
    return pairs.select(*PAIR_COLUMNS, *model.feature_names)


def score_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate pair's match probability and whether it is classified as a link."""
    dataset = Dataset(spark, data_dir)
    return store_pair_scores(dataset.register(), dataset.model(), scratch_folder(spark))


def match_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linked records by connected component, before weakly linked components are split."""
    dataset = Dataset(spark, data_dir)
    return Resolution(dataset.register(), dataset.model()).linked_records()


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each final cluster of two or more records, with confidence scores."""
    dataset = Dataset(spark, data_dir)
    return store_cluster_members(
        Resolution(dataset.register(), dataset.model()), scratch_folder(spark)
    )


def apply_reviewer_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all records with labels overriding the model; pairs labelled distinct never merge."""
    dataset = Dataset(spark, data_dir)
    return store_final_anchors(
        dataset.register(), dataset.labels(), dataset.model(), scratch_folder(spark)
    )


def duplicate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row with counts of records, pupils, clusters and reported duplicates."""
    dataset = Dataset(spark, data_dir)
    return run_totals(
        Resolution(lowercase(dataset.register(), [NUMBER]), dataset.model()), NUMBER
    )


def link_export_to_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each export record's best match in the register and flag new enrolment numbers."""
    dataset = Dataset(spark, data_dir)
    incoming = lowercase(ParsedExport(dataset.export_lines()).records(), [NUMBER])
    return find_best_matches(
        incoming, lowercase(dataset.register(), [NUMBER]), dataset.model(), NUMBER
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match probability percentiles, grouped by missing birth date and mother's name."""
    dataset = Dataset(spark, data_dir)
    missing_flags = {"date_missing": "miss_birth_date", "mother_missing": "miss_m_name"}
    return estimates.compute_score_quantiles(
        dataset.register(), dataset.model(), missing_flags, PERCENTILES
    )


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of records duplicated under another enrolment number, per school year."""
    dataset = Dataset(spark, data_dir)
    register = lowercase(dataset.register(), [NUMBER])
    return estimates.estimate_duplicate_rates(
        register, dataset.model(), "ano", NUMBER, RATE_TOLERANCE
    )
