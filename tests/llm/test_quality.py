"""Test text statistics, the kernel, ridge regression and calibration against reference versions.

Also checks accuracy on held-out texts. The low-quality texts are deliberately corrupted.
"""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import lit

from rollmatch.llm import queries
from rollmatch.llm.corpus import read_table
from rollmatch.llm.quality import (
    SCORE_STEPS,
    FourierFeatures,
    Kernel,
    isotonic_fit,
    score_quality,
    train_quality,
)
from rollmatch.llm.text_statistics import (
    CHARACTER_KINDS,
    character_kind,
    with_statistics,
)
from rollmatch.session import store
from tests.llm.support import collect_by_id, create_df, create_docs_df, generate_text
from tests.support import area_under_roc, settings

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_statistics(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    lines = list(filter(None, text.split("\n")))
    kind_counts = Counter(map(character_kind, text))
    counts = [
        *(kind_counts[kind] for kind in CHARACTER_KINDS),
        sum(map(str.__eq__, text, text[1:])),
    ]
    ratios = [count / max(len(text), 1) for count in counts]
    for items in (words, list(zip(words, words[1:], words[2:])), lines):
        duplicate_ratios = [
            (count - 1) / len(items) for count in Counter(items).values()
        ]
        ratios += [sum(duplicate_ratios), max(duplicate_ratios, default=0)]
    lengths = [len(text) / max(count, 1) for count in (1, len(words), len(lines))]
    return [*map(math.log1p, lengths), *map(math.sqrt, ratios)]


def sample(seed):
    """Return a text and its quality label. Good texts are mid-length, so not linearly separable."""
    text = generate_text(seed, [4, 60, 60, 900, 60, 60][seed % 6] + seed % 7)
    corrupted = {4: text.upper(), 5: text.replace(" ", "### ")}
    return corrupted.get(seed % 6, text), int(seed % 6 in (1, 2))


def test_statistics_match_reference(spark):
    fragments = [*"ab É7 \n.,#+漢😀", "word ", "a b c ", "line\n", "\t"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 90))
        for seed in range(300)
    ]
    texts += [None, "", "aa", "a", generate_text(0, 40_000)]
    docs_df = create_docs_df(spark, texts).withColumn("statistics", lit("clash"))
    for doc_id, row in collect_by_id(with_statistics(docs_df)).items():
        assert row.statistics == pytest.approx(
            reference_statistics(texts[doc_id] or ""), rel=1e-6
        )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(40, 6))
    feature_map = FourierFeatures.draw(
        Kernel(20_000, width=0.7), np.zeros(6), np.ones(6)
    )
    features = feature_map.of(pa.array(list(points)))
    mean_sq_diffs = np.square(points[:, None] - points).mean(2)
    assert features @ features.T == pytest.approx(
        np.exp(-mean_sq_diffs / (2 * 0.7**2)), abs=0.03
    )


def test_isotonic_fit_matches_max_min_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 5, 30)
    totals = rng.binomial(counts, np.linspace(0.1, 0.9, 30))
    scores = np.arange(30.0)

    def min_mean(start, i):
        return min(
            totals[start:end].sum() / counts[start:end].sum()
            for end in range(i + 1, 31)
        )

    expected = [max(min_mean(start, i) for start in range(i + 1)) for i in range(30)]
    assert np.interp(scores, *isotonic_fit(scores, totals, counts)) == pytest.approx(
        expected
    )


def test_training_matches_local_ridge_and_leave_one_out_calibration(spark):
    texts, labels = zip(*map(sample, range(90)))
    texts = [text + "0" * i for i, text in enumerate(texts)]
    labels, kernel = np.array(labels) ^ (np.arange(90) % 11 == 0), Kernel(n_features=32)
    stats_df = store(with_statistics(create_docs_df(spark, texts)))
    assert stats_df.select("statistics").distinct().count() == 90
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        model = train_quality(
            stats_df, create_df(spark, enumerate(labels.tolist()), LABEL_SCHEMA), kernel
        )
    features = model.features.of(
        pa.array(row.statistics for row in sorted(stats_df.collect()))
    )

    def fit_ridge(subset):
        x_train = features[subset]
        penalty = kernel.ridge * np.eye(32)
        return np.linalg.solve(
            x_train.T @ x_train + penalty, x_train.T @ (labels[subset] - labels.mean())
        )

    assert model.weights == pytest.approx(fit_ridge(slice(None)))
    loo_scores = [
        labels.mean() + features[n] @ fit_ridge(np.arange(90) != n) for n in range(90)
    ]
    bins, bin_indices = np.unique_inverse(
        np.round(np.multiply(loo_scores, SCORE_STEPS))
    )
    expected = isotonic_fit(
        bins / SCORE_STEPS, np.bincount(bin_indices, labels), np.bincount(bin_indices)
    )
    assert np.allclose((model.knots, model.chances), expected)


def test_scores_held_out_and_edge_case_texts(spark):
    texts, labels = zip(*map(sample, range(600)))
    rows = [
        *enumerate([*texts, None, "", generate_text(1, 50_000)]),
        (None, texts[1]),
        (1, texts[1]),
    ]
    label_rows = [
        *enumerate(labels[:400]),
        (1, 1),
        (2, 0),
        (None, 0),
        (599, None),
        (600, 0),
        (999, 1),
    ]
    stats_df = store(
        with_statistics(create_df(spark, rows).withColumn("score", lit("clash")))
    )
    scored_df = score_quality(
        stats_df, train_quality(stats_df, create_df(spark, label_rows, LABEL_SCHEMA))
    )
    actual = collect_by_id(scored_df)
    assert (
        np.mean([(actual[n].score >= 0.5) == labels[n] for n in range(400, 600)]) > 0.98
    )
    assert (
        actual[600].score == actual[601].score < 0.5
        and actual[None].score == actual[1].score
    )
    assert all(
        0 <= row.score <= 1 for row in actual.values()
    ) and scored_df.count() == len(rows)

    for train_labels, expected_score in [([], 0.5), ([(1, 1)], 1.0)]:
        model = train_quality(stats_df, create_df(spark, train_labels, LABEL_SCHEMA))
        assert {row.score for row in score_quality(stats_df, model).collect()} == {
            expected_score
        }


def test_query_ranks_held_out_documents(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir).where("held_out")
    rows = scored_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert (
        area_under_roc([row.score for row in rows], [row.quality for row in rows])
        > 0.95
    )
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95
