"""Quality scoring by kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007). The regression is then linear, and its normal equations are a
fixed-size sum over the examples. Each partition computes a partial sum, so all labels are used.

Isotonic regression turns the ridge score into a probability (Zadrozny and Elkan, "Transforming
Classifier Scores into Accurate Multiclass Probability Estimates", 2002). It is fitted to
leave-one-out scores, which the same equations give in closed form.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, expr, stddev_pop

from rollmatch.in_task import register_pickle_by_value
from rollmatch.llm.text_statistics import STATISTICS
from rollmatch.operators.joins import join_lookup
from rollmatch.session import measure, store

register_pickle_by_value(__name__)

# For calibration, ridge scores are clipped to [-1, 2] and binned in steps of 1 / SCORE_STEPS.
SCORE_STEPS = 1024
# Rows a task featurizes at a time, and rows per task needed to amortize its partial Gram matrix.
SLICE_ROWS = 2048
EXAMPLES_PER_TASK = 100_000

# Standardization clips z-scores and puts a floor on each statistic's standard deviation.
_MAX_Z_SCORE = 4.0
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class Kernel:
    """Hyperparameters for a Gaussian kernel with ``n_features`` features and a ``ridge`` penalty.

    ``width`` is the bandwidth in standard deviations, as the root mean square over all statistics.
    """

    n_features: int = 512
    width: float = 1.0
    ridge: float = 0.1
    seed: int = 0


class FourierFeatures(NamedTuple):
    """Maps statistics to features whose inner products approximate the kernel."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, kernel: Kernel, means: np.ndarray, stddevs: np.ndarray
    ) -> "FourierFeatures":
        samples = np.random.default_rng(kernel.seed).normal(
            size=(len(means), kernel.n_features // 2)
        )
        frequencies = samples / (kernel.width * math.sqrt(len(means)))
        return cls(means, np.maximum(stddevs, _MIN_STDDEV), frequencies)

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1]

    def of(self, statistics: pa.Array) -> np.ndarray:
        points = (
            statistics.flatten().to_numpy().reshape(len(statistics), len(self.means))
        )
        z_scores = ((points - self.means) / self.deviations).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


class QualityModel(NamedTuple):
    """A ridge model with intercept ``base``, calibrated to probabilities ``chances`` at ``knots``."""

    features: FourierFeatures
    weights: np.ndarray
    base: float
    knots: np.ndarray
    chances: np.ndarray


def isotonic_fit(
    scores: np.ndarray, totals: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing function to ``totals / counts`` at ``scores``; return knots and values.

    Uses the pool adjacent violators algorithm (PAVA), with a knot at each end of every pool.
    """
    pools: list[tuple[float, float, float, float]] = []
    for upper, total, count in zip(scores, totals, counts):
        lower = upper
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            lower, _, prev_total, prev_count = pools.pop()
            total, count = total + prev_total, count + prev_count
        pools.append((lower, upper, total, count))
    knot_values = {
        knot: total / count for *bounds, total, count in pools for knot in bounds
    }
    return np.array([*knot_values]), np.array([*knot_values.values()])


def _iter_slices(batches: Iterator) -> Iterator:
    return (
        batch[i : i + SLICE_ROWS]
        for batch in batches
        for i in range(0, len(batch), SLICE_ROWS)
    )


def _partial_gram_entries(
    features: FourierFeatures, base: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a partition's Gram matrix of features and centered label."""
    gram = np.zeros((features.size + 1, features.size + 1))
    for batch in _iter_slices(batches):
        augmented = np.c_[
            features.of(batch["statistics"]), batch["label"].to_numpy() - base
        ]
        gram += augmented.T @ augmented
    indices = np.ravel_multi_index(np.triu_indices_from(gram), gram.shape)
    yield pa.record_batch({"cell": indices, "product": gram.flat[indices]})


def _normal_equations(
    examples_df: DataFrame, features: FourierFeatures, base: float
) -> np.ndarray:
    """Return the augmented matrix ``[X'X | X'y]`` for features ``X`` and centered labels ``y``."""
    compute_partial_gram = partial(_partial_gram_entries, features, base)
    partials_df = examples_df.mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    indices, sums = map(
        np.asarray, partials_df.groupBy("cell").sum("product").toArrow().columns
    )
    upper = np.zeros((features.size + 1, features.size + 1))
    upper.flat[indices] = sums
    return (upper + np.triu(upper, 1).T)[:-1]


def _leave_one_out_scores(
    model: QualityModel, inverse: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_slices(batches):
        design = model.features.of(batch["statistics"])
        labels = batch["label"].to_numpy()
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        scores = (model.base + design @ model.weights - leverage * labels) / (
            1 - leverage
        )
        yield pa.record_batch({"score": scores, "label": labels})


def train_quality(
    stats_df: DataFrame, labels_df: DataFrame, kernel: Kernel = Kernel()
) -> QualityModel:
    """Train on all ``with_statistics`` rows whose ``doc_id`` has a ``quality`` in ``labels_df``.

    Null ids and null labels are dropped. An id with several labels gets their mean. Texts with
    identical statistics, such as duplicates, are merged into one example with their mean label.
    With no labelled texts, the model scores everything 0.5.
    """
    if kernel.n_features < 2 or min(kernel.width, kernel.ridge) <= 0:
        raise ValueError("a kernel needs two features, and a positive width and ridge")
    doc_labels = labels_df.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        avg(col("quality").cast("boolean").cast("int")).alias("label")
    )
    examples_df = join_lookup(
        stats_df.select("doc_id", "statistics"), doc_labels, ["doc_id"]
    )
    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    examples_df, (n_examples, base, *moments) = measure(
        examples_df.groupBy("statistics").agg(avg("label").alias("label")),
        F.count("*"),
        avg("label"),
        *map(avg, stat_cols),
        *map(stddev_pop, stat_cols),
        keep=store,
    )
    features = FourierFeatures.draw(kernel, *np.reshape(moments, (2, -1)))
    model = QualityModel(
        features, np.zeros(features.size), base, np.zeros(1), np.full(1, 0.5)
    )
    if n_examples == 0:
        return model

    n_cores = stats_df.sparkSession.sparkContext.defaultParallelism
    examples_df = examples_df.coalesce(max(n_cores, n_examples // EXAMPLES_PER_TASK))
    equations = _normal_equations(examples_df, features, base)
    inverse = np.linalg.inv(equations[:, :-1] + kernel.ridge * np.eye(features.size))
    model = model._replace(weights=inverse @ equations[:, -1])
    bins_df = (
        examples_df.mapInArrow(
            partial(_leave_one_out_scores, model, inverse), "score double, label double"
        )
        .groupBy(expr(f"round(least(greatest(score, -1), 2) * {SCORE_STEPS}) AS step"))
        .agg(F.sum("label"), F.count("*"))
    )
    bins, totals, counts = map(np.asarray, bins_df.toArrow().sort_by("step").columns)
    knots, probabilities = isotonic_fit(bins / SCORE_STEPS, totals, counts)
    return model._replace(knots=knots, chances=probabilities)


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, to ``with_statistics`` rows.

    Only the statistics are read, so identical texts get the same score, null scores like an empty
    text, and long texts are not truncated. Texts that the labels cannot distinguish tie. An
    existing ``score`` column is replaced and others pass through. Empty input gives empty output.
    """

    def predict_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for statistics in _iter_slices(batches):
            ridge_scores = model.base + model.features.of(statistics) @ model.weights
            yield pa.array(np.interp(ridge_scores, model.knots, model.chances).round(6))

    # Marked nondeterministic so that the optimizer does not duplicate the UDF call.
    score_udf = arrow_udf(predict_scores, "double").asNondeterministic()
    return stats_df.withColumn("score", score_udf("statistics"))
