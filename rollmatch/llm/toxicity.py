"""Toxicity scoring with sparse logistic regression over hashed unigrams, bigrams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Per-feature learning rates let the model learn a rare insult from a few texts, and L1 regularization
keeps all but a few weights at exactly zero. The labelled texts are hashed once and stored as
mini-batches. For each mini-batch, tasks compute partial gradients with the same weights, and their
sum updates a single optimizer state, so the model is identical on any cluster. Scoring is a single
scan with the non-zero weights broadcast.

In a large mini-batch, the hundreds of common words that the texts share would all correct the same
error and collectively overshoot. Each feature is therefore scaled by how unevenly it is distributed
between the two classes (following Wang and Manning, "Baselines and Bigrams", 2012), which
down-weights such words.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, lit, pmod, xxhash64

from rollmatch.in_task import splitmix64, register_pickle_by_value
from rollmatch.llm.columns import clean_text_column
from rollmatch.llm.text_arrays import Alphabet, Lists, run_starts, iter_slices
from rollmatch.llm.workers import tidy
from rollmatch.session import materialize, measure, store

register_pickle_by_value(__name__)

# 2**HASH_BITS hash slots bound the model size. Slot 0 is the intercept, present in every text.
HASH_BITS = 24
MAX_LABELS = 200_000
# Minimum number of distinct toxic texts that must contain a slot for it to become a feature.
MIN_TOXIC_TEXTS = 3
# Maximum number of partial sums collected per step across all tasks, unless one task exceeds it.
MAX_COLLECTED_SUMS = 1 << 23
# Residuals are rounded to multiples of this, so that their sums are exact in any order.
_ERROR_UNIT = 2.0**-24

# Word offsets used to form pairs: 1 for bigrams, 2 for skip-grams.
PAIR_DISTANCES = (1, 2)
# Pairs use the odd slots. They are down-weighted so that the model prefers unigrams where possible.
PAIR_FEATURE_VALUE = 0.5


class ToxicityModel(NamedTuple):
    """A sparse model: the hash slots with non-zero weights, and those weights."""

    slots: np.ndarray
    weights: np.ndarray


def _extract_features(words: Lists, slot_mask: np.ndarray | None = None) -> Lists:
    """Return each text's distinct slots in ascending order, filtered by ``slot_mask`` if given."""
    text_indices = words.owners
    remaining = words.remaining
    key_chunks = [np.arange(len(words.sizes)) << HASH_BITS]
    for distance in (0, *PAIR_DISTANCES):
        starts = np.flatnonzero(remaining >= distance)
        hashes = splitmix64(
            words.values[starts] * (2 * distance) + words.values[starts + distance]
        )
        slots = (hashes >> (65 - HASH_BITS)).view(np.int64) * 2 + (distance > 0)
        selected = slice(None) if slot_mask is None else slot_mask[slots]
        key_chunks.append(text_indices[starts[selected]] << HASH_BITS | slots[selected])
    keys = np.sort(np.concatenate(key_chunks))
    keys = keys[run_starts(keys)]
    sizes = np.bincount(keys >> HASH_BITS, minlength=len(words.sizes))
    return Lists((keys % (1 << HASH_BITS)).astype(np.int32), sizes)


def _feature_values(slots: np.ndarray) -> np.ndarray:
    return np.where(slots & 1, PAIR_FEATURE_VALUE, 1.0)


def _build_slot_mask(slots: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << HASH_BITS, bool)
    mask[slots] = True
    return mask


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters.

    A feature's learning rate is ``alpha / (beta + norm)``, where ``norm`` is the L2 norm of its
    past gradients.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 2.0
    epochs: int = 8
    batches: int = 2

    def weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) * self.alpha / (self.beta + norm)

    def learn(
        self, gradient_fn: Callable[[int, np.ndarray], np.ndarray], n_features: int
    ) -> np.ndarray:
        """Train for all epochs using ``gradient_fn(batch, weights)`` and return the weights."""
        z, norm = np.zeros((2, n_features))
        for step in range(self.epochs * self.batches):
            weights = self.weights(z, norm)
            gradient = gradient_fn(step % self.batches, weights)
            new_norm = np.hypot(norm, gradient)
            z = z + gradient - (new_norm - norm) / self.alpha * weights
            norm = new_norm
        return self.weights(z, norm)


def _hash_features(texts: DataFrame, slots: np.ndarray | None = None) -> DataFrame:
    """Deduplicate the labelled texts and replace each text with its hashed ``features``.

    Features are indices into ``slots`` if it is given, and raw hash slots otherwise.
    """

    @tidy
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet("LMN")
        slot_mask = None if slots is None else _build_slot_mask(slots)
        for chunk in (
            batch[span] for batch in batches for span in iter_slices(batch["text"])
        ):
            features = _extract_features(
                alphabet.words(chunk["text"].to_pylist()), slot_mask
            )
            if slots is not None:
                features = features._replace(
                    values=np.searchsorted(slots, features.values).astype(np.int32)
                )
            yield chunk.drop_columns("text").append_column(
                "features", features.to_binary()
            )

    return texts.distinct().mapInArrow(
        hash_texts, "text_id bigint, toxic int, features binary"
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Lists, np.ndarray]]:
    for chunk in (
        batch[span] for batch in batches for span in iter_slices(batch["features"])
    ):
        yield Lists.from_binary(chunk["features"], np.int32), chunk["toxic"].to_numpy()


def _find_frequent_slots(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-intercept slots in at least ``MIN_TOXIC_TEXTS`` examples, and their counts."""

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, _ in _unpack_batches(batches):
            yield pa.record_batch(
                list(np.unique_counts(features.values)), ["slot", "n"]
            )

    counts = (
        examples.mapInArrow(count_slots, "slot int, n bigint").groupBy("slot").sum("n")
    )
    frequent = counts.toDF("slot", "n").where(f"slot > 0 AND n >= {MIN_TOXIC_TEXTS}")
    return tuple(
        column.to_numpy() for column in frequent.toArrow().sort_by("slot").columns
    )


def _sum_by_feature(
    examples: DataFrame,
    feature_mask: np.ndarray,
    value_fn: Callable[[Lists, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``value_fn`` over the examples containing each feature; 0 outside ``feature_mask``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(feature_mask))
        for features, toxic in _unpack_batches(batches):
            np.add.at(
                sums,
                features.values,
                np.repeat(value_fn(features, toxic), features.sizes),
            )
        yield pa.record_batch({"sums": [sums[feature_mask].tobytes()]})

    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    coalesced = examples.coalesce(
        max(min(parallelism, MAX_COLLECTED_SUMS // int(feature_mask.sum())), 1)
    )
    totals = np.zeros(len(feature_mask))
    for row in coalesced.mapInArrow(sum_partition, "sums binary").collect():
        totals[feature_mask] += np.frombuffer(row.sums)
    return totals


def _make_residual_fn(margins: np.ndarray) -> Callable[[Lists, np.ndarray], np.ndarray]:
    """Return a function that computes score minus label, given each feature's margin contribution.

    Nearly all ``margins`` are zero, so only the non-zero entries are serialized to the tasks.
    """
    n_features = len(margins)
    indices = np.flatnonzero(margins)
    nonzero = margins[margins != 0]

    def compute_residuals(features: Lists, toxic: np.ndarray) -> np.ndarray:
        contributions = np.bincount(indices, nonzero, n_features)[features.values]
        scores = _sigmoid(Lists(contributions, features.sizes).reduce(np.add))
        return np.round((scores - toxic) / _ERROR_UNIT) * _ERROR_UNIT

    return compute_residuals


def _class_imbalance_score(
    counts: np.ndarray, toxic_counts: np.ndarray, base_rate: float
):
    """Score from 0 to 1 how far a feature's toxic rate differs from ``base_rate`` beyond chance."""
    std_dev = np.sqrt(counts * base_rate * (1 - base_rate))
    excess = np.maximum(np.abs(toxic_counts - base_rate * counts) - std_dev, 0)
    return excess / (counts + 1) / max(base_rate, 1 - base_rate)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: FtrlConfig = FtrlConfig(),
    max_labels: int = MAX_LABELS,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label in ``labels``.

    At most ``max_labels`` ids are used, sampled deterministically by hash. Null ids and null labels
    are dropped, an id with conflicting labels is toxic, and texts are deduplicated per label.
    With no labelled texts the model has no weights, and every score is 0.5.
    """
    sampled_labels = materialize(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    text = clean_text_column()
    texts = texts.select(xxhash64(text).alias("text_id"), "toxic", text.alias("text"))
    slots, toxic_counts = _find_frequent_slots(_hash_features(texts.where("toxic = 1")))
    slots = np.r_[0, slots].astype(np.int32)
    examples, (n_texts, n_toxic) = measure(
        _hash_features(texts, slots).withColumn(
            "batch", pmod("text_id", lit(ftrl.batches))
        ),
        count("*"),
        F.sum("toxic"),
        keep=lambda df: store(df, "batch"),
    )
    base_rate = (n_toxic + 0.5) / (n_texts + 1)
    all_features = np.ones(len(slots), bool)
    counts = _sum_by_feature(
        examples, all_features, lambda _, toxic: np.ones(len(toxic))
    )
    values = (
        _feature_values(slots)
        * np.r_[1, _class_imbalance_score(counts[1:], toxic_counts, base_rate)]
    )
    prior = np.where(slots == 0, math.log(base_rate / (1 - base_rate)), 0)

    def compute_gradient(batch: int, weights: np.ndarray) -> np.ndarray:
        residual_fn = _make_residual_fn(prior + weights * values)
        return values * _sum_by_feature(
            examples.where(col("batch") == batch), values > 0, residual_fn
        )

    weights = (
        prior + ftrl.learn(compute_gradient, len(slots)) * values
    ) / _feature_values(slots)
    return ToxicityModel(slots[weights != 0], weights[weights != 0].round(9))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` as a whole is toxic.

    Each feature counts once regardless of position, so a long text does not dilute an insult. Null
    or empty texts are scored on the intercept alone, and identical texts get the same score. Other
    columns pass through and are never read. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @tidy
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (slots, weights), alphabet = broadcast_model.value, Alphabet("LMN")
        has_weight = _build_slot_mask(slots)
        terms = np.r_[weights * _feature_values(slots), 0.0]
        for texts in (
            batch[span].to_pylist() for batch in batches for span in iter_slices(batch)
        ):
            features = _extract_features(alphabet.words(texts), has_weight)
            contributions = (
                terms[np.searchsorted(slots, features.values)]
                * has_weight[features.values]
            )
            yield pa.array(
                _sigmoid(Lists(contributions, features.sizes).reduce(np.add))
            )

    # Marked non-deterministic so that the optimizer does not evaluate the UDF more than once.
    score_udf = arrow_udf(score_batches, "double").asNondeterministic()
    return docs.withColumn("score", score_udf(clean_text_column()))
