"""Model monitoring against a stream of labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, trunc

from rollmatch.model import MatchModel
from rollmatch.operators.components import symmetrize_edges
from rollmatch.operators.evaluation import (
    join_keyed_records,
    confusion_matrix_aggs,
    with_link_predictions,
)
from rollmatch.operators.labels import DISTINCT, MATCH, PAIR_COLUMNS, get_latest_labels
from rollmatch.operators.profiles import build_keyed_records
from rollmatch.plans.blocking import run_tag
from rollmatch.session import materialize
from rollmatch.sources.keyed_tables import KeyedTable
from rollmatch.sources.tables import StoredTable
from rollmatch.streaming.runner import StreamJob


def _aggregate_weekly_confusion(predictions_df: DataFrame) -> DataFrame:
    labelled_df = predictions_df.where(col("answer").isin(MATCH, DISTINCT))
    return labelled_df.groupBy("week_start").agg(*confusion_matrix_aggs(col("is_link")))


class LabelMonitor(StreamJob):
    """Maintains a weekly confusion matrix of model predictions against the latest labels.

    The state store holds each pair's latest label. Only pairs with a new label are rescored, and
    they count towards the week of their latest label. The keyed register is built once and
    bucketed by record ID; a restart rebuilds it only if the register or the model changed.
    """

    mode = "update"

    def __init__(self, register: DataFrame, model: MatchModel, folder: str) -> None:
        super().__init__(
            folder, StoredTable(register.sparkSession, f"{folder}/answer_updates")
        )
        self.model = model
        self.keyed = KeyedTable(self.spark, f"{folder}/keyed_register", ["rec_no"])
        self.keyed.ensure(
            run_tag(register, model), lambda: build_keyed_records(register, model)
        )
        self.verdicts = KeyedTable(self.spark, f"{folder}/verdicts", PAIR_COLUMNS)
        self.weeks = StoredTable(self.spark, f"{folder}/weekly_agreement")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        week_start = trunc(col("labelled_at").cast("date"), "week")
        return get_latest_labels(stream_df).select(
            *PAIR_COLUMNS, "answer", week_start.alias("week_start")
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        labels_df = self.land(batch_df, batch)
        records_df = self.keyed.matching(symmetrize_edges(labels_df))
        scored_df = with_link_predictions(
            join_keyed_records(labels_df, records_df), self.model
        )
        predictions_df = materialize(
            scored_df.select(*PAIR_COLUMNS, "answer", "week_start", "is_link")
        )
        # Update the weekly counts first: their delta depends on the predictions before the upsert.
        self.weeks.ensure(batch, lambda: self._weeks_after(predictions_df))
        self.verdicts.upsert(predictions_df, batch=batch)

    def _weeks_after(self, predictions_df: DataFrame) -> DataFrame:
        """Return the weekly counts with new predictions added and superseded ones subtracted."""
        counts_df = _aggregate_weekly_confusion(predictions_df)
        count_columns = counts_df.columns[1:]
        if self.verdicts.exists():
            superseded_df = self.verdicts.matching(predictions_df).join(
                predictions_df, PAIR_COLUMNS, "left_semi"
            )
            retractions_df = _aggregate_weekly_confusion(superseded_df).select(
                "week_start", *(-col(name) for name in count_columns)
            )
            counts_df = counts_df.union(retractions_df).union(self.weeks.read())
        totals_df = counts_df.groupBy("week_start").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        return totals_df.where(greatest(*count_columns) > 0)

    def result(self) -> DataFrame:
        return self.weeks.read()
