"""Tests for running-total offsets against a plain sort, with uniform and skewed keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rollmatch.llm import offsets
from rollmatch.llm.offsets import HashOrderedOffsets
from tests.support import settings

N_ROWS = 12_000


@pytest.mark.parametrize(
    "key", ["id", "if(id % 2 = 0, NULL, id)"], ids=["even", "hot key"]
)
def test_offsets_are_contiguous_in_rank_order_without_partition_skew(
    spark, monkeypatch, key
):
    monkeypatch.setattr(offsets, "RUN_BITS", 6)
    df = spark.range(N_ROWS).selectExpr(
        "id",
        f"xxhash64({key}) AS rank",
        "if(id % 5 = 0, 'few', NULL) AS own",
        "id % 7 + 1 AS _run",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        offsets_df = HashOrderedOffsets(df, df.own, df.rank, col("_run")).with_offsets(
            "offset"
        )
        rows = offsets_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(N_ROWS))
    running_totals = Counter()
    for row in sorted(rows, key=lambda row: (row.rank, row.offset)):
        assert row.offset == running_totals[row.own]
        running_totals[row.own] += row["_run"]
    assert max(Counter(row.task for row in rows).values()) < N_ROWS / 3
