"""Test the FTRL learner against the published update rule and check accuracy on held-out texts.

The insults are synthetic.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollmatch.llm import queries
from rollmatch.llm.corpus import read_table
from rollmatch.llm.toxicity import FtrlConfig, score_toxicity, train_toxicity
from tests.llm.support import (
    collect_by_id,
    create_df,
    create_docs_df,
    generate_text,
    spark_hash,
    words,
)
from tests.support import area_under_roc, settings

LABEL_SCHEMA = "doc_id bigint, toxic int"


def reference_ftrl(config, batches, feature_values, prior=0.0):
    """Apply the published per-coordinate FTRL update to batches of (features, label) pairs."""
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(i):
        thresholded = math.copysign(max(abs(z[i]) - config.l1, 0), z[i])
        return -thresholded / ((config.beta + math.sqrt(n[i])) / config.alpha)

    def score(features):
        return 1 / (
            1
            + math.exp(
                -prior - sum(get_weight(i) * feature_values.get(i, 0) for i in features)
            )
        )

    for batch in batches * config.epochs:
        gradients = Counter()
        for features, label in batch:
            error = score(features) - label
            gradients.update({i: error * feature_values.get(i, 0) for i in features})
        for i, gradient in gradients.items():
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha
            z[i] += gradient - sigma * get_weight(i)
            n[i] += gradient**2
    return get_weight, score


def test_ftrl_update_matches_per_coordinate_reference():
    rng = random.Random(0)
    config = FtrlConfig(alpha=0.5, beta=1.0, l1=0.7, epochs=2, batches=60)
    feature_sets = [rng.sample(range(12), 4) for _ in range(60)]
    batches = [[(features, int(min(features) == 0))] for features in feature_sets]

    def compute_gradient(batch_index, weights):
        ((features, label),) = batches[batch_index]
        return np.isin(range(12), features) * (
            1 / (1 + np.exp(-weights[features].sum())) - label
        )

    get_weight, _ = reference_ftrl(config, batches, dict.fromkeys(range(12), 1))
    assert config.learn(compute_gradient, 12) == pytest.approx(
        [*map(get_weight, range(12))]
    )


def remark(seed):
    """Return a text and its label. Toxic texts contain an insult or a skip-gram of benign words."""
    prefix = generate_text(seed, 20)
    suffix = generate_text(-seed - 1, 20)
    filler = words(seed, 21)[-1]
    phrases = [
        "Grobnak!",
        f"you {filler} turnip",
        "turnip",
        "you",
        f"turnip {filler} you",
        "",
    ]
    return f"{prefix} {phrases[seed % 6]} {suffix}", int(seed % 6 < 2)


def reference_features(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    pairs = {
        (first, gap, second)
        for gap in (1, 2)
        for first, second in zip(tokens, tokens[gap:])
    }
    return {"", *tokens, *pairs}


def test_scores_match_local_reference_without_feature_hashing(spark):
    texts, labels = zip(*map(remark, range(120)))
    batches = [[], []]
    counts = Counter()
    toxic_counts = Counter()
    for text, label in zip(texts, labels):
        batches[spark_hash(text.encode()) % 2].append((reference_features(text), label))
        counts.update(reference_features(text))
        toxic_counts.update(reference_features(text) if label else ())
    base_rate = (sum(labels) + 0.5) / (len(texts) + 1)

    def compute_feature_value(feature):
        n = counts[feature]
        scale = 0.5 if isinstance(feature, tuple) else 1
        excess = abs(toxic_counts[feature] - base_rate * n) - math.sqrt(
            n * base_rate * (1 - base_rate)
        )
        return scale * max(excess, 0) / (n + 1) / (1 - base_rate)

    feature_values = {
        feature: compute_feature_value(feature)
        for feature, n in toxic_counts.items()
        if n >= 3
    } | {"": 1}
    _, score = reference_ftrl(
        FtrlConfig(), batches, feature_values, math.log(base_rate / (1 - base_rate))
    )
    model = train_toxicity(
        create_docs_df(spark, texts), create_df(spark, enumerate(labels), LABEL_SCHEMA)
    )
    for row in score_toxicity(
        create_docs_df(spark, [remark(n)[0] for n in range(150)]), model
    ).collect():
        assert row.score == pytest.approx(score(reference_features(row.text)), abs=1e-4)


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark):
    texts, labels = zip(*map(remark, range(3000)))
    long_text = " ".join([generate_text(1, 10)] * 5000)
    docs_df = create_docs_df(
        spark, [*texts, None, "", f"{long_text} GROBNAK"]
    ).withColumn("score", lit("clash"))
    label_rows = [
        *enumerate(labels[:2400]),
        (0, 0),
        (0, 1),
        (None, 1),
        (2999, None),
        (3000, 0),
    ]
    model = train_toxicity(docs_df, create_df(spark, label_rows, LABEL_SCHEMA))
    actual = collect_by_id(score_toxicity(docs_df, model))
    assert (
        np.mean([(actual[n].score >= 0.5) == labels[n] for n in range(2400, 3000)])
        > 0.98
    )
    assert actual[3000].score == actual[3001].score < 0.5 < actual[3002].score
    assert len(model.slots) < 500


def test_learns_rare_insult_identically_across_partition_counts(spark):
    rare_examples = [
        (f"{generate_text(seed, 20)} snarfle {generate_text(-seed, 20)}", 1)
        for seed in range(5000, 5020)
    ]
    texts, labels = zip(*map(remark, range(2000)), *rare_examples)
    docs_df = create_docs_df(spark, texts)
    labels_df = create_df(spark, list(enumerate(labels)), LABEL_SCHEMA)
    test_df = create_docs_df(
        spark, [f"{generate_text(9000, 40)} {word}" for word in ("snarfle", "")]
    )
    models = []
    for n_partitions in (1, 20):
        spark_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": n_partitions,
        }
        with settings(spark, spark_conf):
            models.append(train_toxicity(docs_df.repartition(n_partitions), labels_df))
        actual = collect_by_id(score_toxicity(test_df, models[-1]))
        assert actual[1].score < 0.5 < actual[0].score
    assert all(map(np.array_equal, *models))


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = create_docs_df(spark, ["some text", None])
    model = train_toxicity(docs_df, create_df(spark, [], LABEL_SCHEMA))
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [0.5, 0.5]


def test_score_at_threshold_is_predicted_toxic(spark, tmp_path):
    create_docs_df(spark, ["some text"]).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.toxicity_scores(spark, str(tmp_path)).first()[2:] == (0.5, 1)


def test_query_ranks_held_out_documents(spark, medium_dir):
    scored_df = queries.toxicity_scores(spark, medium_dir).where("held_out")
    rows = scored_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert (
        area_under_roc([row.score for row in rows], [row.toxic for row in rows]) > 0.8
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.9
