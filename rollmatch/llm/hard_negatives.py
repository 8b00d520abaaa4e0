"""Hard negative mining: find rows of other labels that score nearly as high as an anchor's positives.

The positive and negative searches both run top-k queries over *windows*, which are score ranges
for an anchor. A threshold join first searches the top of each window, where its bounds prune best.
Only windows with fewer than k hits continue to a lower threshold, and finally to their floor, so
the result is exact. The searches do not shuffle corpus rows, regardless of label distribution.
Instead, windows are broadcast in blocks of bounded size, and each task returns at most k rows per
window.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from rollmatch.in_task import register_pickle_by_value
from rollmatch.llm.text_arrays import Lists, run_starts
from rollmatch.llm.threshold_join import AnchorIndex, exact_scores
from rollmatch.operators.sequences import with_row_number
from rollmatch.session import measure, scratch_folder, store

register_pickle_by_value(__name__)

# Maximum number of values per broadcast block of windows. A block always holds at least one window.
BLOCK_NUMBERS = 1 << 22
# Batch sizes for the window and row sides of the join within a task.
JOIN_WINDOWS = 512
JOIN_ROWS = 1024
# Thresholds to try before the floor. For positives, these are cosine similarities to a row of
# average norm; for negatives, fractions of the window's score range.
POSITIVE_STEPS = (0.6, 0.25)
NEGATIVE_STEPS = (0.75,)

_WINDOW_KEYS = ["anchor_id", "positive_id"]
_HITS_SCHEMA = "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint"
# Inner products of vectors below this norm fit in 64 bits with headroom.
_MAX_NORM = 2.0**31
_SCORE_SENTINEL = 2**62 + 2**61


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


class _OpenWindows:
    """Task-local state for a batch of windows sorted by anchor, with the running top-k of each."""

    def __init__(self, windows: pa.RecordBatch, width: int, same_label: bool) -> None:
        anchor_starts = run_starts(windows["anchor_id"].to_numpy())
        self._names = windows.select(_WINDOW_KEYS)
        self._same_label = same_label
        self._anchors = _to_padded_matrix(windows["vector"].take(anchor_starts), width)
        self._labels = windows["label"].take(anchor_starts).dictionary_encode()
        self._by_anchor = Lists(
            np.arange(len(windows)), np.diff(anchor_starts, append=len(windows))
        )
        self._thresholds, self._ceilings, self._wanted = (
            np.array(windows[name].to_numpy())
            for name in ("threshold", "ceiling", "wanted")
        )
        # Rows with a higher id than this lose the tie-break, so they must exceed the threshold.
        self._last_ids = np.full(len(windows), np.iinfo(np.int64).max)
        self._hits = np.empty((3, 0), np.int64)

    def meet(self, ids: np.ndarray, labels: pa.Array, vectors: np.ndarray) -> None:
        """Join the windows with a batch of rows."""
        label_codes = (
            pc.index_in(labels, self._labels.dictionary).fill_null(-1).to_numpy()
        )
        eligible = np.flatnonzero((label_codes >= 0) | (not self._same_label))
        for chunk in (
            eligible[start : start + JOIN_ROWS]
            for start in range(0, len(eligible), JOIN_ROWS)
        ):
            self._join(ids[chunk], label_codes[chunk], vectors[chunk])

    def _join(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        thresholds = self._thresholds + (self._last_ids < ids.min())
        sizes = self._by_anchor.sizes
        min_thresholds = Lists(thresholds, sizes).reduce(np.minimum)
        index = AnchorIndex(
            self._anchors, min_thresholds, np.linalg.norm(rows, axis=1).max()
        )
        anchor_idx, row_idx = index.candidates(
            rows, Lists(self._ceilings, sizes).reduce(np.maximum)
        )
        labels_match = self._labels.indices.to_numpy()[anchor_idx] == labels[row_idx]
        anchor_idx = anchor_idx[labels_match == self._same_label]
        row_idx = row_idx[labels_match == self._same_label]
        windows = self._by_anchor.take(anchor_idx)
        ids_and_scores = [
            ids[row_idx],
            exact_scores(self._anchors, rows, anchor_idx, row_idx),
        ]
        window_idx, _, scores = hits = np.vstack(
            [windows.values, np.repeat(ids_and_scores, windows.sizes, 1)]
        )
        self._keep_first(
            hits[
                :,
                (scores >= thresholds[window_idx])
                & (scores <= self._ceilings[window_idx]),
            ]
        )

    def _keep_first(self, new_hits: np.ndarray) -> None:
        """Merge hits into each window's top-k; a full window's k-th score becomes its threshold."""
        windows, ids, scores = hits = np.hstack([self._hits, new_hits])
        windows, ids, scores = hits = hits[:, np.lexsort((ids, -scores, windows))]
        ranks = 1 + np.arange(len(windows)) - np.searchsorted(windows, windows)
        self._hits, is_kth = (
            hits[:, ranks <= self._wanted[windows]],
            ranks == self._wanted[windows],
        )
        self._thresholds[windows[is_kth]], self._last_ids[windows[is_kth]] = (
            scores[is_kth],
            ids[is_kth],
        )

    def hits(self) -> pa.RecordBatch:
        windows, ids, scores = map(pa.array, self._hits)
        return (
            self._names.take(windows)
            .append_column("vec_id", ids)
            .append_column("score", scores)
        )


def _search(
    block: Broadcast, width: int, same_label: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    states = [
        _OpenWindows(windows, width, same_label)
        for windows in block.value.to_batches(JOIN_WINDOWS)
    ]
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = _to_padded_matrix(batch["vector"], width)
        for state in states:
            state.meet(ids, batch["label"], vectors)
    yield from (state.hits() for state in states)


def _top_k_hits(hits_df: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(_WINDOW_KEYS).orderBy(desc("score"), "vec_id")
    )
    return hits_df.withColumn("rank", rank).where(col("rank") <= count)


class _Corpus:
    """The valid, deduplicated ``rows``, materialized with an integer ``vector`` and its ``norm``."""

    def __init__(self, vectors: DataFrame, is_anchor: Column, scale: float) -> None:
        # Null, NaN and infinite elements propagate to the norm, so the norm filter drops those rows.
        scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
        valid_df = vectors.select(
            col("vec_id").cast("bigint"),
            col("label").cast("string"),
            transform(scaled, lambda x: floor(x)).alias("vector"),
            sqrt(aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)).alias("norm"),
            is_anchor.eqNullSafe(True).alias("is_anchor"),
        ).where(f"vec_id IS NOT NULL AND label IS NOT NULL AND norm < {_MAX_NORM}")
        deduped_df = valid_df.groupBy("vec_id").agg(
            F.min(struct(valid_df.columns[1:])).alias("row")
        )
        metrics = F.max(size("vector")), avg("norm"), F.max(octet_length("label"))
        self.rows, (self._width, self.mean_norm, label_bytes) = measure(
            deduped_df.select("vec_id", "row.*"), *metrics, keep=store
        )
        self._block_windows = max(
            BLOCK_NUMBERS // (self._width + label_bytes // 8 + 8), 1
        )

    def fill(
        self,
        windows_df: DataFrame,
        count: int,
        steps: Sequence[Column],
        same_label: bool,
    ) -> DataFrame:
        """Return the top ``count`` rows scoring between each window's ``floor`` and ``ceiling``."""
        spark = self.rows.sparkSession
        scratch_dir = scratch_folder(self.rows.sparkSession)
        thresholds = [
            *(greatest(step.cast("bigint"), "floor") for step in steps),
            col("floor"),
        ]
        windows_df = windows_df.withColumns(
            {"thresholds": array(thresholds), "wanted": lit(count)}
        )
        hits_df = spark.read.schema(_HITS_SCHEMA).parquet()
        for step in range(len(thresholds)):
            windows_df = windows_df.withColumn("threshold", col("thresholds")[step])
            windows_df, (n_windows,) = measure(windows_df, F.count("*"), keep=store)
            if n_windows == 0:
                break
            for block in self._blocks(windows_df, n_windows):
                broadcast_block = spark.sparkContext.broadcast(block)
                search = partial(_search, broadcast_block, self._width, same_label)
                block_hits_df = self.rows.select(
                    "vec_id", "label", "vector"
                ).mapInArrow(search, _HITS_SCHEMA)
                _top_k_hits(block_hits_df, count).write.parquet(scratch_dir, "append")
                broadcast_block.destroy()
            hits_df = spark.read.schema(_HITS_SCHEMA).parquet(scratch_dir)
            windows_df = (
                windows_df.join(
                    hits_df.groupBy(_WINDOW_KEYS).count(), _WINDOW_KEYS, "left"
                )
                .withColumn("wanted", count - zeroifnull("count"))
                .withColumn("ceiling", least("ceiling", col("threshold") - 1))
                .where("wanted > 0 AND floor <= ceiling")
                .drop("count")
            )
        return _top_k_hits(hits_df, count)

    def _blocks(self, windows_df: DataFrame, n_windows: int) -> Iterator[pa.Table]:
        """Yield the windows in blocks of bounded size, sorted by label and then by anchor."""
        sort_cols = ["label", "anchor_id"]
        block_size = self._block_windows
        windows_df = windows_df.select(
            *_WINDOW_KEYS, "label", "vector", "threshold", "ceiling", "wanted"
        )
        blocks = [windows_df]
        if n_windows > block_size:
            numbered_df = with_row_number(windows_df.orderBy(sort_cols), "turn")
            block_ids = range(math.ceil(n_windows / block_size))
            blocks = (
                numbered_df.where(f"(turn - 1) div {block_size} = {block_id}")
                for block_id in block_ids
            )
        for block in blocks:
            yield block.toArrow().sort_by([(name, "ascending") for name in sort_cols])


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percents: tuple[int, int] = (80, 100),
    scale: float = 256,
) -> DataFrame:
    """Return the top negatives that score nearly as high as each positive of each anchor.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding`` columns. Each embedding element x is
    quantized to ``floor(scale * x)``. Rows are ranked by inner product with the anchor, with ties
    going to the lower id. An anchor's positives are the top ``n_positives`` other rows with the same
    label. For each positive, the top ``n_negatives`` rows with a different label whose score is
    between the two ``percents`` of the positive's score are returned with their ``rank``; there may
    be fewer, or none.

    A row is excluded if its id, label, vector or any element is null, or if the scaled vector is
    not finite or has a norm of 2**31 or more. Short and empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the one with the smallest label and vector. Other columns are
    ignored, and empty input returns an empty result.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= percents[0] <= percents[1] <= 100:
        raise ValueError(
            "ask for at least one row of each kind, and for percents from 0 to 100"
        )
    corpus = _Corpus(vectors, is_anchor, scale)
    anchors_df = corpus.rows.where("is_anchor").withColumnRenamed("vec_id", "anchor_id")
    full_range = {"floor": lit(-_SCORE_SENTINEL), "ceiling": lit(_SCORE_SENTINEL)}
    # Fetch one extra row, because the anchor may appear in its own top-k.
    same_label_df = corpus.fill(
        anchors_df.withColumns({"positive_id": col("anchor_id"), **full_range}),
        n_positives + 1,
        [col("norm") * (cosine * corpus.mean_norm) for cosine in POSITIVE_STEPS],
        same_label=True,
    )
    positives_df = _top_k_hits(same_label_df.where("vec_id != anchor_id"), n_positives)
    positives_df = positives_df.selectExpr(
        "anchor_id", "vec_id positive_id", "score positive_score"
    )

    low, high = (
        col("positive_score").cast("decimal(19,0)") * percent / 100
        for percent in percents
    )
    negative_range = {
        "floor": ceil(low).cast("bigint"),
        "ceiling": floor(high).cast("bigint"),
    }
    negatives_df = corpus.fill(
        positives_df.withColumns(negative_range)
        .where("floor <= ceiling")
        .join(anchors_df, "anchor_id"),
        n_negatives,
        [
            expr(f"floor + {fraction} * (ceiling - floor)")
            for fraction in NEGATIVE_STEPS
        ],
        same_label=False,
    )
    return negatives_df.join(positives_df, _WINDOW_KEYS).selectExpr(
        *_WINDOW_KEYS,
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
