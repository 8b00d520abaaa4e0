"""Reports on pupils, schools and enrolment numbers, derived from clusters.

``clusters`` has one row per record, with its ``anchor_id`` and the columns each operator requires.
``matricula`` is expected in lower case.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    min_by,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from rollmatch.enrolment import NUMBER
from rollmatch.functions.arithmetic import is_distinct_from
from rollmatch.functions.features import read_view
from rollmatch.functions.text import is_blank, parse_date
from rollmatch.model import Field
from rollmatch.operators.clustering import Resolution
from rollmatch.operators.joins import (
    KeyFilter,
    join_pair_records,
    broadcast_if_small,
    join_lookup,
    filter_by_ids,
    with_group_aggregates,
)
from rollmatch.operators.labels import PAIR_COLUMNS, is_match
from rollmatch.operators.report import with_verdict
from rollmatch.operators.sequences import with_previous_row
from rollmatch.operators.tiling import TASK_ROWS, tiled_self_join
from rollmatch.session import materialize, measure, get_partition_count

# Clusters with up to this many records are aggregated into a golden record in a single task.
MAX_COLLECTED_RECORDS = 1_000


def count_duplicates_by_school(resolution: Resolution) -> DataFrame:
    """Count records, pupils, reported members and those anchored at another school per ``inep``."""
    is_reported = col("is_reported")
    duplicate_counts = (
        with_verdict(resolution, NUMBER, ["inep"], plural_only=True)
        .groupBy("inep")
        .agg(
            (count("*") - count_distinct("anchor_id")).alias("n_surplus"),
            count_if(is_reported).alias("n_reported"),
            count_if(is_reported & is_distinct_from("inep", "anchor_inep")).alias(
                "n_elsewhere"
            ),
        )
    )
    record_counts = resolution.records.groupBy("inep").agg(
        count("*").alias("n_records")
    )
    n_pupils = expr("n_records - n_surplus AS n_pupils")
    schools = (
        join_lookup(record_counts, duplicate_counts, ["inep"], "left")
        .fillna(0, duplicate_counts.drop("inep").columns)
        .select("inep", "n_records", n_pupils, "n_reported", "n_elsewhere")
    )
    return schools.withColumn("reported_share", col("n_reported") / col("n_records"))


def _drop_singletons(clusters: DataFrame) -> DataFrame:
    """Drop single-record clusters if the ``cluster_size`` column is present."""
    return (
        clusters.where("cluster_size > 1")
        if "cluster_size" in clusters.columns
        else clusters
    )


def count_cross_school_duplicates(clusters: DataFrame) -> DataFrame:
    """Count shared pupils, and those with differing enrolment numbers, per year and school pair."""
    number_struct = struct(NUMBER)
    enrolments = materialize(
        _drop_singletons(clusters)
        .where(col("ano").isNotNull() & ~is_blank(col("inep")))
        .groupBy("anchor_id", "ano", "inep")
        .agg(
            F.min("rec_no").alias("rec_no"),
            F.min(number_struct).alias("low"),
            F.max(number_struct).alias("high"),
        )
    )
    school_cols = ["left_inep", "right_inep"]
    numbers_differ = least("left_low", "right_low") != greatest(
        "left_high", "right_high"
    )
    return (
        tiled_self_join(enrolments, ["anchor_id", "ano"])
        .groupBy(
            "ano",
            least(*school_cols).alias("inep_a"),
            greatest(*school_cols).alias("inep_b"),
        )
        .agg(
            count("*").alias("n_pupils"),
            count_if(numbers_differ).alias("n_two_numbers"),
        )
    )


def number_crosswalk(clusters: DataFrame) -> DataFrame:
    """Map each cluster's redundant enrolment numbers to its canonical number.

    The canonical number is the first non-blank one by ``rec_no``. ``is_shared`` flags redundant
    numbers that another cluster also uses.
    """
    canonical_col = f"kept_{NUMBER}"
    input_cols = ("rec_no", "anchor_id", "cluster_size", NUMBER)
    numbered_records = clusters.select(
        [name for name in input_cols if name in clusters.columns]
    )
    numbered_records = materialize(numbered_records.where(~is_blank(col(NUMBER))))
    canonical_number = min_by(NUMBER, "rec_no").alias(canonical_col)
    crosswalk, (n_redundant,) = measure(
        with_group_aggregates(
            _drop_singletons(numbered_records), ["anchor_id"], canonical_number
        )
        .where(is_distinct_from(NUMBER, canonical_col))
        .groupBy("anchor_id", NUMBER, canonical_col)
        .agg(count("*").alias("n_records")),
        count("*"),
    )
    number_hash = xxhash64(NUMBER).alias("number_hash")
    redundant_filter = KeyFilter(crosswalk.select(number_hash), n_redundant)
    number_counts = (
        redundant_filter.apply(numbered_records.select(NUMBER, number_hash))
        .groupBy(NUMBER)
        .count()
    )
    is_shared = (col("count") > col("n_records")).alias("is_shared")
    return join_lookup(crosswalk, number_counts, [NUMBER]).select(
        *crosswalk.columns, is_shared
    )


def find_shared_numbers(clusters: DataFrame) -> DataFrame:
    """Return enrolment numbers used by multiple clusters, with those clusters' anchor ids."""
    return (
        clusters.where(~is_blank(col(NUMBER)))
        .groupBy(NUMBER)
        .agg(
            count("*").alias("n_records"),
            sort_array(collect_set("anchor_id")).alias("anchor_ids"),
        )
        .select(
            NUMBER,
            "n_records",
            expr("bigint(size(anchor_ids)) AS n_pupils"),
            "anchor_ids",
        )
        .where(col("n_pupils") > 1)
    )


def build_golden_records(clusters: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per cluster with each field's most frequent value.

    Ties go to the newest record. Records are shuffled once, by cluster. To avoid skew, large
    clusters are instead partitioned by value, which takes two shuffles of one row per field.
    """
    is_large = col("count") > MAX_COLLECTED_RECORDS
    large_clusters, (n_records, n_large) = measure(
        clusters.groupBy("anchor_id").count(),
        F.sum("count"),
        count_if(is_large),
        keep=lambda sizes: materialize(sizes.where(is_large).select("anchor_id")),
    )
    string_cols = [
        read_view(field.view).cast("string").alias(field.name) for field in fields
    ]
    values = clusters.select("anchor_id", "rec_no", *string_cols)
    n_partitions = max(
        get_partition_count(clusters.sparkSession),
        math.ceil(n_records * len(fields) / TASK_ROWS),
    )
    if not n_large:
        return _most_frequent_values(
            values.repartition(n_partitions, "anchor_id"), fields
        )
    large_clusters = broadcast_if_small(large_clusters.toDF("large_id"), n_large)
    join_condition = expr("anchor_id <=> large_id")
    small_cluster_rows, large_cluster_rows = (
        values.join(large_clusters, join_condition, how) for how in ("anti", "semi")
    )
    golden_records = _most_frequent_values(
        small_cluster_rows.repartition(n_partitions, "anchor_id"), fields
    )
    return golden_records.union(_most_frequent_values(large_cluster_rows, fields))


def _most_frequent_values(values: DataFrame, fields: Sequence[Field]) -> DataFrame:
    field_names = [field.name for field in fields]
    # Unlike unpivot, stack lets Spark see that rows are still partitioned by cluster.
    stack_args = (arg for name in field_names for arg in (lit(name), col(name)))
    stacked_fields = stack(lit(len(field_names)), *stack_args).alias("field", "value")
    value_counts = (
        values.select("anchor_id", "rec_no", stacked_fields)
        .groupBy("anchor_id", "field", "value")
        .agg(count("*").alias("votes"), F.max("rec_no").alias("newest"))
    )
    mode_cols = []
    for field in fields:
        is_field_value = (col("field") == field.name) & col("value").isNotNull()
        mode = F.max(when(is_field_value, struct("votes", "newest", "value"))).value
        mode_cols.append(mode.cast("date" if field.comparator == "date" else "string"))
    n_records = F.sum(when(col("field") == field_names[0], col("votes")))
    aggregated = value_counts.groupBy("anchor_id").agg(n_records, *mode_cols)
    return aggregated.toDF("anchor_id", "n_records", *field_names)


def build_enrolment_history(members: DataFrame) -> DataFrame:
    """Sequence each cluster's records by school year and flag changes of number or school."""
    order_by = [col("ano").asc_nulls_last(), col("rec_no")]
    enrolments = materialize(
        members.select("rec_no", "anchor_id", "ano", NUMBER, "inep")
    )
    history = with_previous_row(
        enrolments, "anchor_id", order_by, ["rec_no", NUMBER, "inep"]
    )
    has_previous = col("previous").isNotNull()
    return history.select(
        "rec_no",
        "anchor_id",
        "ano",
        col("place").cast("int").alias("step_no"),
        col("previous.rec_no").alias("previous_id"),
        when(has_previous, is_distinct_from(NUMBER, f"previous.{NUMBER}")).alias(
            "number_changed"
        ),
        when(has_previous, is_distinct_from("inep", "previous.inep")).alias(
            "school_changed"
        ),
    )


def find_suspect_clusters(
    resolution: Resolution, labelled_pairs: DataFrame
) -> DataFrame:
    """Return clusters with a low-scoring pair, multiple birth dates or a labelled non-match."""
    members = materialize(resolution.members(["birth_date"]))
    cluster_stats = members.groupBy("anchor_id", "cluster_size").agg(
        F.min("least_p").alias("least_p"),
        count_distinct(parse_date(col("birth_date"))).alias("n_birth_dates"),
    )
    non_matches = materialize(labelled_pairs.where(~is_match()).select(PAIR_COLUMNS))
    labelled_members = materialize(
        filter_by_ids(members.select("rec_no", "anchor_id"), non_matches, *PAIR_COLUMNS)
    )
    conflict_counts = (
        join_pair_records(non_matches, labelled_members)
        .where(col("left_anchor_id") == col("right_anchor_id"))
        .groupBy(col("left_anchor_id").alias("anchor_id"))
        .agg(count("*").alias("n_refused"))
    )
    return (
        cluster_stats.join(conflict_counts, "anchor_id", "left")
        .fillna({"n_refused": 0})
        .where(
            (col("least_p") <= resolution.threshold)
            | (col("n_birth_dates") > 1)
            | (col("n_refused") > 0)
        )
    )
