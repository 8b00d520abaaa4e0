"""Queries that run each corpus operator on a full corpus table and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    transform,
)

from rollmatch.llm.bpe import Tokenizer
from rollmatch.llm.corpus import is_held_out, read_documents, read_table
from rollmatch.llm.embedding_dedup import find_near_duplicate_vectors
from rollmatch.llm.jaccard_join import find_near_duplicate_groups
from rollmatch.llm.language_id import identify_languages, train_languages
from rollmatch.llm.mixing import mix_sources, word_count
from rollmatch.llm.personal_data import DETECTORS
from rollmatch.llm.quality import score_quality, train_quality
from rollmatch.llm.sanitisation import sanitise
from rollmatch.llm.sharding import assign_shards, shard_for_key
from rollmatch.llm.text_statistics import with_statistics
from rollmatch.llm.toxicity import score_toxicity, train_toxicity
from rollmatch.session import store

N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MIX_MAX_REPEATS = 2
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine >= 0.95, its group, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized_df = Tokenizer(spark).round_trip(
        read_documents(spark, data_dir), ["packed_ids", "decoded"]
    )
    return tokenized_df.select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, and all spans that would be redacted.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` covers the regex-detected spans.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    kinds = [detector.kind for detector in DETECTORS]
    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs_df = read_documents(spark, data_dir)
    model = train_toxicity(
        docs_df, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return _select_predictions(score_toxicity(docs_df, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    stats_df = with_statistics(read_documents(spark, data_dir))
    stats_df = store(stats_df.select("doc_id", "statistics"))
    model = train_quality(
        stats_df, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return _select_predictions(score_quality(stats_df, model), QUALITY_THRESHOLD)


def standard_mix(docs_df: DataFrame, size: Column) -> DataFrame:
    """Resample to 1.5x the corpus size, cycling source weights 5, 2, 1, with at most two epochs."""
    weight = lit(list(SOURCE_WEIGHTS))[(col("source_no") - 1) % len(SOURCE_WEIGHTS)]
    return mix_sources(docs_df, weight, size, MIX_SCALE, MIX_MAX_REPEATS, N_SHARDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix samples from each document, with its source's target.

    ``quotas`` lists how many blocks of ``block_tokens`` words the source contributes to each shard.
    """
    docs_df = read_documents(spark, data_dir)
    sizes_df = store(docs_df.select("doc_id", "source", word_count().alias("size")))
    quotas = array_join(col("quotas").cast("array<string>"), ",").alias("quotas")
    return standard_mix(sizes_df, col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "block_tokens",
        quotas,
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, and report each one's shard after resharding to nine."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = shard_for_key(col("doc_id"), N_SHARDS + 1)
    return assign_shards(docs_df, N_SHARDS).withColumn("grown_shard", new_shard)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained without the held-out documents."""
    docs_df = read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs_df, train_languages(docs_df.where(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )
