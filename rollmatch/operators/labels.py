"""Deduplicate and validate same-person labels on record pairs, and build training data from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    max_by,
    struct,
)

from rollmatch.operators.components import connected_components
from rollmatch.operators.joins import join_pair_records, filter_by_ids
from rollmatch.session import materialize, measure

MATCH = "match"
DISTINCT = "distinct"
UNSURE = "unsure"
MIN_ANSWERS_PER_CLASS = 10
PAIR_COLUMNS = ["left_id", "right_id"]
LABEL_TYPES = {
    "left_id": "bigint",
    "right_id": "bigint",
    "answer": "string",
    "round_no": "int",
    "label_id": "bigint",
}
LABEL_COLUMNS = list(LABEL_TYPES)


class TooFewLabels(ValueError):
    """Raised when there are too few match or distinct labels to train on."""


def is_match() -> Column:
    """Return whether a pair is labelled as the same person."""
    return col("answer") == MATCH


def canonicalize_pairs(labels: DataFrame) -> DataFrame:
    """Put the lower id on the left, and drop records paired with themselves."""
    ordered_ids = {"left_id": least(*PAIR_COLUMNS), "right_id": greatest(*PAIR_COLUMNS)}
    return labels.where(col("left_id") != col("right_id")).withColumns(ordered_ids)


def get_latest_labels(labels: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each pair's latest label, by ``round_no`` then ``label_id``; also works on a stream."""
    other_columns = [
        name
        for name in labels.columns
        if name not in (*PAIR_COLUMNS, "round_no", "label_id")
    ]
    latest = F.max(struct("round_no", "label_id", *other_columns)).alias("latest")
    merged = canonicalize_pairs(labels).groupBy(*PAIR_COLUMNS).agg(latest, *extra_aggs)
    return merged.select("*", "latest.*").drop("latest")


def merge_labels(labels: DataFrame) -> DataFrame:
    """Return each pair's latest label, its number of answers and whether the answer ever changed."""
    return get_latest_labels(
        labels.distinct(),
        count("*").alias("n_answers"),
        (F.min("answer") != F.max("answer")).alias("changed"),
    ).select(*PAIR_COLUMNS, "answer", "round_no", "label_id", "n_answers", "changed")


def get_decided_pairs(labels: DataFrame) -> DataFrame:
    """Return the pairs whose latest label is match or distinct."""
    return get_latest_labels(labels).where(col("answer").isin(MATCH, DISTINCT))


def build_training_pairs(labels: DataFrame, records: DataFrame) -> DataFrame:
    """Join both records' columns to the decided pairs, dropping pairs with an unknown id."""
    return join_pair_records(
        get_decided_pairs(labels), filter_by_ids(records, labels, *PAIR_COLUMNS)
    )


def require_min_labels(n_matches: int, n_distinct: int) -> None:
    """Raise unless each class has at least ``MIN_ANSWERS_PER_CLASS`` training pairs."""
    if min(n_matches, n_distinct) < MIN_ANSWERS_PER_CLASS:
        raise TooFewLabels(
            f"training needs {MIN_ANSWERS_PER_CLASS} pairs of each answer, "
            f"but has {n_matches} matches and {n_distinct} distinct pairs"
        )


def label_readiness(labels: DataFrame, records: DataFrame) -> DataFrame:
    """Count the latest labels by answer as of each ``round_no``, and flag if they suffice to train."""
    label_history = (
        join_pair_records(
            canonicalize_pairs(labels),
            filter_by_ids(records.select("rec_no"), labels, *PAIR_COLUMNS),
        )
        .groupBy(*PAIR_COLUMNS, "round_no")
        .agg(max_by("answer", "label_id").alias("answer"))
        .withColumn(
            "before",
            lag("answer").over(Window.partitionBy(*PAIR_COLUMNS).orderBy("round_no")),
        )
        .drop(*PAIR_COLUMNS)
    )
    all_rounds = labels.select("round_no").distinct()
    answer = col("answer")
    previous_answer = col("before")
    count_columns = {f"n_{label}": label for label in (MATCH, DISTINCT, UNSURE)}
    round_deltas = (
        label_history.unionByName(all_rounds, allowMissingColumns=True)
        .groupBy("round_no")
        .agg(
            *(
                (count_if(answer == label) - count_if(previous_answer == label)).alias(
                    name
                )
                for name, label in count_columns.items()
            ),
            count_if(answer.isNotNull() & previous_answer.isNull()).alias("n_new"),
        )
    )
    cumulative_window = Window.orderBy("round_no")
    running_totals = round_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in count_columns}
    )
    return running_totals.withColumn(
        "ready", least("n_match", "n_distinct") >= MIN_ANSWERS_PER_CLASS
    )


def find_label_contradictions(labels: DataFrame, records: DataFrame) -> DataFrame:
    """Return the pairs labelled distinct whose records are transitively connected by match labels."""
    pairs, (n_matches,) = measure(
        build_training_pairs(labels, records.select("rec_no")), count_if(is_match())
    )
    components = materialize(connected_components(pairs.where(is_match()), n_matches))
    return (
        join_pair_records(pairs.where(~is_match()), components)
        .where("left_component_id = right_component_id")
        .withColumnsRenamed(
            {"left_component_id": "group_id", "left_n_nodes": "group_size"}
        )
        .select(*PAIR_COLUMNS, "label_id", "group_id", "group_size")
    )
