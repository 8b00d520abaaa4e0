"""Constrained clustering in which manual labels override the model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, when

from rollmatch.functions.features import MILLION
from rollmatch.model import MATCH_THRESHOLD, MatchModel
from rollmatch.operators.clustering import Resolution
from rollmatch.operators.components import symmetrize_edges
from rollmatch.operators.joins import (
    join_pair_records,
    broadcast_if_small,
    filter_by_ids,
    with_id_flag,
)
from rollmatch.operators.labels import PAIR_COLUMNS, is_match, build_training_pairs
from rollmatch.operators.linkage import CANNOT_LINK
from rollmatch.session import measure


class ConstrainedResolution(Resolution):
    """A ``Resolution`` constrained by the current ``labels``.

    A pair labelled as a match scores 1, whether or not it shares a block. Two records labelled as
    distinct are never assigned to the same cluster. A label applies only to its two records, so
    they are not merged with their exact duplicates, which still collapse into one profile.
    """

    _apart = ("answered_id",)

    def __init__(
        self,
        records: DataFrame,
        labels: DataFrame,
        model: MatchModel,
        threshold: float = MATCH_THRESHOLD,
    ) -> None:
        labelled_pairs = build_training_pairs(labels, records.select("rec_no")).select(
            *PAIR_COLUMNS, "answer"
        )
        self._verdicts, (self._n_verdicts,) = measure(labelled_pairs, count("*"))
        flagged_df = with_id_flag(
            records, symmetrize_edges(self._verdicts), "is_answered"
        )
        tagged_df = flagged_df.withColumn(
            "answered_id", expr("if(is_answered, rec_no, NULL)")
        )
        super().__init__(tagged_df.drop("is_answered"), model, threshold)

    def with_unmet_matches(self, clusters: DataFrame) -> DataFrame:
        """Add ``n_unmet``: how many of a record's labelled matches have a different anchor."""
        matches = self._verdicts.where(is_match())
        anchors = filter_by_ids(
            clusters.select("rec_no", "anchor_id"), matches, *PAIR_COLUMNS
        )
        unmet_matches = join_pair_records(matches, anchors).where(
            "left_anchor_id != right_anchor_id"
        )
        counts = (
            symmetrize_edges(unmet_matches)
            .groupBy("rec_no")
            .agg(count("*").alias("n_unmet"))
        )
        counts, (n_counts,) = measure(counts, count("*"))
        counts = broadcast_if_small(counts, n_counts)
        return clusters.join(counts, "rec_no", "left").fillna({"n_unmet": 0})

    def _likely_edges(self) -> DataFrame:
        labelled_pairs = broadcast_if_small(
            self._verdicts.select(PAIR_COLUMNS), self._n_verdicts
        )
        edge_weight = when(is_match(), MILLION).otherwise(CANNOT_LINK)
        override_edges = self._verdicts.select(
            *PAIR_COLUMNS, lit(1), lit(1), edge_weight
        )
        return (
            super()
            ._likely_edges()
            .join(labelled_pairs, PAIR_COLUMNS, "left_anti")
            .union(override_edges)
        )
