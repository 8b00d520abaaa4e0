"""Evaluate a model, and each stage built on it, against labelled pairs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from rollmatch.functions.arithmetic import prevent_inlining, ordered_id_pair
from rollmatch.functions.features import (
    MILLION,
    match_millionths,
    read_view,
    to_millionths,
)
from rollmatch.functions.predicates import is_covered
from rollmatch.functions.screening import may_exceed
from rollmatch.model import BIAS, MATCH_THRESHOLD, MatchModel
from rollmatch.operators.clustering import Resolution
from rollmatch.operators.joins import (
    join_pair_records,
    fill_missing_groups,
    filter_by_ids,
)
from rollmatch.operators.labels import PAIR_COLUMNS, is_match
from rollmatch.operators.linking import ProfiledTable, expand_to_record_pairs
from rollmatch.operators.pairs import score_pairs, generate_weighted_pairs
from rollmatch.operators.profiles import build_keyed_records
from rollmatch.session import materialize


def with_candidate_flag(
    pairs: DataFrame,
    records: DataFrame,
    model: MatchModel,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join both records' views to pairs of known ids and flag the pairs that share a block."""
    if not any(rule.needs_index for rule in model.rules):
        records = filter_by_ids(records, pairs, *PAIR_COLUMNS)
    return join_keyed_records(pairs, build_keyed_records(records, model, extra_columns))


def join_keyed_records(pairs: DataFrame, keyed_records: DataFrame) -> DataFrame:
    """Like ``with_candidate_flag``, for records that already have views and blocking keys."""
    joined = join_pair_records(pairs, materialize(keyed_records))
    blocking_columns = [
        "left_keys",
        "right_keys",
        "left_conditions",
        "right_conditions",
    ]
    return joined.withColumn("is_candidate", is_covered(joined)).drop(*blocking_columns)


def predict_pairs(
    pairs: DataFrame,
    records: DataFrame,
    model: MatchModel,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_candidate``, ``p`` and ``is_link`` to pairs of known ids.

    Non-candidate pairs are scored too.
    """
    return with_link_predictions(
        with_candidate_flag(pairs, records, model, extra_columns), model
    )


def with_link_predictions(pairs: DataFrame, model: MatchModel) -> DataFrame:
    """Add ``p`` and ``is_link`` to pairs that have both views and ``is_candidate``."""
    scored = score_pairs(pairs, model)
    return scored.withColumn(
        "is_link", col("is_candidate") & (col("p") > MATCH_THRESHOLD)
    )


def confusion_matrix_aggs(predicted_match: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates over decided pairs."""
    return [
        count_if(predicted_match & is_match()).alias("tp"),
        count_if(predicted_match & ~is_match()).alias("fp"),
        count_if(~predicted_match & is_match()).alias("fn"),
        count_if(~predicted_match & ~is_match()).alias("tn"),
    ]


def _with_precision_recall(counts: DataFrame) -> DataFrame:
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return counts.withColumns(
        {
            "pair_precision": try_divide(tp, tp + fp),
            "pair_recall": try_divide(tp, tp + fn),
        }
    )


def threshold_sweep(predictions: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Compute precision, recall and F1 at each threshold.

    ``is_best`` marks the lowest threshold with the highest F1.
    """
    predicted_match = col("is_candidate") & (
        col("millionths") * 100 > col("pct") * MILLION
    )
    tp = col("tp")
    counts = (
        predictions.withColumn("pct", explode(lit(list(threshold_pcts))))
        .groupBy(col("pct").alias("threshold_pct"))
        .agg(*confusion_matrix_aggs(predicted_match))
    )
    metrics = _with_precision_recall(
        fill_missing_groups(counts, "threshold_pct", threshold_pcts)
    ).withColumn("f1", try_divide(2 * tp, 2 * tp + col("fp") + col("fn")))
    sort_key = struct(coalesce("f1", lit(-1.0)), -col("threshold_pct"))
    return (
        metrics.agg(
            collect_list(struct("*")).alias("rows"),
            max_by("threshold_pct", sort_key).alias("best"),
        )
        .select(inline("rows"), "best")
        .select(
            *metrics.columns, (col("threshold_pct") == col("best")).alias("is_best")
        )
    )


def find_misclassified_pairs(predictions: DataFrame) -> DataFrame:
    """Return the decided pairs that the model misclassifies, with the ``cause``."""
    cause = (
        when(~is_match(), "false_link")
        .when(col("is_candidate"), "low_score")
        .otherwise("not_blocked")
    )
    return predictions.where(is_match() != col("is_link")).withColumn("cause", cause)


def evaluate_stages(pairs: DataFrame, resolution: Resolution) -> DataFrame:
    """Compute precision and recall on decided ``pairs`` after each entity resolution stage."""
    predictions = predict_pairs(pairs, resolution.records, resolution.model)
    predictions = materialize(
        predictions.select(*PAIR_COLUMNS, "answer", "is_candidate", "p")
    )
    components, clusters = (
        filter_by_ids(assignments, predictions, *PAIR_COLUMNS)
        for assignments in (
            resolution.components(),
            resolution.clusters().select("rec_no", "anchor_id"),
        )
    )
    clustered_pairs = join_pair_records(
        predictions, materialize(components.join(clusters, "rec_no"))
    )
    stage_conditions = {
        "candidates": col("is_candidate"),
        "links": col("is_candidate") & (col("p") > resolution.threshold),
        "components": col("left_component_id") == col("right_component_id"),
        "clusters": col("left_anchor_id") == col("right_anchor_id"),
    }
    counts = (
        clustered_pairs.withColumns(stage_conditions)
        .unpivot("answer", list(stage_conditions), "stage", "accepted")
        .groupBy("stage")
        .agg(*confusion_matrix_aggs(col("accepted")))
    )
    return _with_precision_recall(
        fill_missing_groups(counts, "stage", stage_conditions).drop("tn")
    )


def _build_bounding_model(
    model: MatchModel, excluded: MatchModel, bound_fn: Callable
) -> MatchModel:
    """Drop the fields of ``excluded`` from ``model`` and add a bound on their effect to the bias.

    ``bound_fn`` is ``min`` for a lower bound on the score, or ``max`` for an upper bound.
    """
    weights = dict(model.weights)
    weights[BIAS] += sum(
        bound_fn(weights.pop(name), 0) for name in excluded.feature_names
    )
    fields = tuple(field for field in model.fields if field not in excluded.fields)
    return MatchModel(fields, model.rules, weights)


def find_changed_links(
    records: DataFrame, old_model: MatchModel, new_model: MatchModel
) -> DataFrame:
    """Return the candidate pairs linked by exactly one of two models with the same blocking rules.

    Features lie between 0 and 1, which bounds the contribution of the fields that only
    ``new_model`` compares. Profiles are expanded to records, and those fields read, only for pairs
    whose prediction could change.
    """
    new_model.require_weights()
    added = MatchModel(
        tuple(field for field in new_model.fields if field not in old_model.fields)
    )
    lower_model, upper_model = (
        _build_bounding_model(new_model, added, bound_fn) for bound_fn in (min, max)
    )
    was_link, is_link = (col(name) > MATCH_THRESHOLD for name in ("old_p", "new_p"))
    cutoff = to_millionths(MATCH_THRESHOLD)
    may_lose_link = match_millionths(lower_model) <= cutoff
    may_gain_link = match_millionths(upper_model) > cutoff
    table = ProfiledTable(records, old_model)
    borderline_pairs = materialize(
        generate_weighted_pairs(table.profiles)
        .where(
            may_exceed(old_model, MATCH_THRESHOLD)
            | may_exceed(upper_model, MATCH_THRESHOLD)
        )
        .withColumn("old_p", prevent_inlining(match_millionths(old_model) / MILLION))
        .where(when(was_link, may_lose_link).otherwise(may_gain_link))
    )
    new_views = [read_view(view) for view in added.views if view not in old_model.views]
    members = table.members(borderline_pairs, *PAIR_COLUMNS, carried=added.field_names)
    members = materialize(members.select("rec_no", "profile_id", "copies", *new_views))
    return (
        expand_to_record_pairs(borderline_pairs, members, members)
        .where("left_profile_id != right_profile_id OR left_id < right_id")
        .withColumn("new_p", prevent_inlining(match_millionths(new_model) / MILLION))
        .where(was_link != is_link)
        .select(
            *ordered_id_pair(),
            "old_p",
            "new_p",
            when(is_link, "gained").otherwise("lost").alias("effect"),
        )
    )
