"""Jobs that overwrite a result table in a given directory and return the stored result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollmatch.enrolment import NUMBER
from rollmatch.functions.literals import create_literal_df
from rollmatch.model import MATCH_THRESHOLD, Field, MatchModel
from rollmatch.operators.clustering import Resolution
from rollmatch.operators.labels import PAIR_COLUMNS
from rollmatch.operators.pairs import generate_record_pairs, score_pairs
from rollmatch.operators.pupils import build_golden_records, number_crosswalk
from rollmatch.operators.report import is_confident
from rollmatch.operators.verdicts import ConstrainedResolution
from rollmatch.operators.word_index import get_distinct_values, build_inverted_index
from rollmatch.plans.training import fit_scorer
from rollmatch.session import materialize
from rollmatch.sources.tables import StoredTable


def _replace(df: DataFrame, path: str) -> DataFrame:
    return StoredTable(df.sparkSession, path).replace(df)


def store_pair_scores(
    records: DataFrame, model: MatchModel, output_dir: str
) -> DataFrame:
    """Write ``pair_scores``: each candidate pair's match probability and link flag."""
    scored_pairs = score_pairs(generate_record_pairs(records, model), model)
    is_link = (col("p") > MATCH_THRESHOLD).alias("is_link")
    return _replace(
        scored_pairs.select(*PAIR_COLUMNS, "p", is_link), f"{output_dir}/pair_scores"
    )


def store_cluster_members(resolution: Resolution, output_dir: str) -> DataFrame:
    """Write ``cluster_members``: the records in non-singleton clusters, with their confidence."""
    members = (
        resolution.members().drop("least_p").withColumn("confident", is_confident())
    )
    return _replace(members, f"{output_dir}/cluster_members")


def store_number_crosswalk(resolution: Resolution, output_dir: str) -> DataFrame:
    """Write ``number_crosswalk``, which maps redundant enrolment numbers to canonical ones."""
    return _replace(
        number_crosswalk(resolution.clusters([NUMBER])),
        f"{output_dir}/number_crosswalk",
    )


def store_pupils(
    resolution: Resolution, fields: Sequence[Field], output_dir: str
) -> DataFrame:
    """Write golden records to ``pupils`` and the record-to-pupil mapping to ``record_anchors``."""
    clusters = resolution.clusters().select("rec_no", "anchor_id")
    records = _replace(clusters, f"{output_dir}/record_anchors").join(
        resolution.records, "rec_no"
    )
    return _replace(build_golden_records(records, fields), f"{output_dir}/pupils")


def store_final_anchors(
    records: DataFrame, labels: DataFrame, model: MatchModel, output_dir: str
) -> DataFrame:
    """Write ``final_anchors``: each record's cluster, with the latest labels overriding the model.

    The result also includes ``n_unmet``, each record's count of unsatisfied match labels, for
    manual review.
    """
    resolution = ConstrainedResolution(records, labels, model)
    clusters = resolution.clusters().select("rec_no", "anchor_id", "cluster_size")
    return resolution.with_unmet_matches(
        _replace(clusters, f"{output_dir}/final_anchors")
    )


def store_word_index(
    records: DataFrame, fields: Sequence[str], output_dir: str
) -> DataFrame:
    """Write ``word_index``: the TF-IDF weight of each word in each distinct field value."""
    distinct_values = materialize(get_distinct_values(records, fields))
    return _replace(
        build_inverted_index(distinct_values).drop("rec_no", "longest"),
        f"{output_dir}/word_index",
    )


def store_scorer_weights(
    records: DataFrame, labels: DataFrame, fields: Sequence[Field], output_dir: str
) -> DataFrame:
    """Write ``scorer_weights``: the feature weights fitted to the training pairs."""
    weights = fit_scorer(records, labels, fields).weights.items()
    weights_df = create_literal_df(
        records.sparkSession, weights, feature="string", weight="double"
    )
    return _replace(weights_df, f"{output_dir}/scorer_weights")
