"""Five-stage pipeline that turns raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous one. Results are written as Parquet to the shared
folder, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, returns an empty DataFrame for empty input, and
passes extra columns through unchanged, even if an operator outputs a column of the same name.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from rollmatch.llm.bpe import Tokenizer
from rollmatch.llm.corpus import is_held_out, repartition_small_scan, read_table
from rollmatch.llm.jaccard_join import drop_near_duplicates
from rollmatch.llm.language_id import identify_languages, train_languages
from rollmatch.llm.mixing import extract_mixed_texts, word_count
from rollmatch.llm.queries import standard_mix
from rollmatch.llm.sanitisation import sanitise
from rollmatch.session import start_session, store

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    """Repartition a small input, and cap the Arrow batch size unless it is already configured.

    Spark reads the setting when the stage's result is written, so it must stay set after this call.
    ``run`` unsets it at the end.
    """
    if docs.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        docs.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    return repartition_small_scan(docs)


def _passthrough_aliases(docs: DataFrame) -> dict[str, str]:
    """Map each column to an alias that cannot collide with an operator's output columns."""
    return {name: f"given_{index}" for index, name in enumerate(docs.columns)}


def _select_operator_inputs(docs: DataFrame, *names: str) -> DataFrame:
    """Select an operator's input columns, plus every column under its passthrough alias."""
    aliases = _passthrough_aliases(docs)
    return (
        _prepare_stage_input(docs)
        .toDF(*aliases.values())
        .withColumns({name: col(aliases[name]) for name in names})
    )


def _passthrough_columns(docs: DataFrame) -> dict[str, Column]:
    """Return the aliased passthrough columns, keyed by original name."""
    return {name: col(alias) for name, alias in _passthrough_aliases(docs).items()}


def _select_outputs(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.select(*(column.alias(name) for name, column in columns.items()))


def _replace_text(df: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Restore the columns of ``docs``, replacing ``text`` and updating ``n_chars`` if present."""
    columns = _passthrough_columns(docs)
    if "n_chars" in columns:
        is_unchanged = col(text_col).eqNullSafe(columns["text"])
        n_chars = when(is_unchanged, columns["n_chars"]).otherwise(length(text_col))
        columns["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return _select_outputs(df, columns | {"text": col(text_col)})


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Texts that are null, empty or have no letters are dropped. Classification uses only the text, so
    duplicate rows get the same result and nulls in other columns are harmless. If no language can
    be trained from ``lang``, every text containing a letter is kept.
    """
    input_df = _select_operator_inputs(docs, "doc_id", "lang", "text")
    languages = train_languages(input_df.where(~is_held_out()))
    if not languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return _select_outputs(
        identify_languages(input_df, languages).where("NOT rejected"),
        _passthrough_columns(docs),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each group.

    Null, empty and blank texts are not treated as duplicates. Null ids sort after ordinary ids.
    """
    return drop_near_duplicates(_prepare_stage_input(docs))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that reveal it, and update ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return _replace_text(
        sanitise(_select_operator_inputs(docs, "text")), docs, "sanitised"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match the target source weights. Repeats keep their id.

    A null source counts as a separate source, texts without words are dropped, and rows with a
    duplicate or null id count as separate documents. Quota ties go to the source that sorts first.
    """
    mixed_df = standard_mix(
        _select_operator_inputs(docs, "doc_id", "source", "text"), word_count()
    )
    return _replace_text(extract_mixed_texts(mixed_df), docs, "text")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Existing columns with these names are replaced. All rows are kept; a null or empty text has no
    tokens.
    """
    encoded_df = Tokenizer(spark).round_trip(_select_operator_inputs(docs, "text"))
    token_columns = {
        "token_ids": col("token_ids"),
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col("round_trips"),
    }
    passthrough = {
        name: column
        for name, column in _passthrough_columns(docs).items()
        if name.lower() not in token_columns
    }
    return _select_outputs(encoded_df, passthrough | token_columns)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus folder's ``documents`` table. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(ARROW_BATCH_BYTES_KEY, None)
    try:
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
    finally:
        if original_batch_bytes is None:
            spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded mix")
    arguments = parser.parse_args()
    run(start_session(), arguments.corpus).write.parquet(arguments.output)
