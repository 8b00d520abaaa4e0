"""Test the pipeline stages in sequence and every query on empty tables. Added rows are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rollmatch.llm import queries
from rollmatch.llm.bpe import Tokenizer
from rollmatch.llm.corpus import read_table
from rollmatch.session import store
from tests.llm.support import collect_by_id, create_df, generate_text


@pytest.fixture(scope="module")
def stages(spark, small_dir, tmp_path_factory):
    """Return the pipeline input followed by the output of each stage."""
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    english_rows = [
        row for row in rows if row["lang"] == "en" and "|" not in row["text"]
    ]
    words = max(english_rows, key=lambda row: len(set(row["text"].split())))[
        "text"
    ].split()
    injected_texts = {
        1000: None,
        1001: "1234 5678",
        1002: "совсем другой язык и совсем другие буквы " * 5,
        1003: " ".join(words[::-1]),
        1004: " ".join(words[:2:-1]),
        1005: " ".join([*words[::2], "jo@mail.test"]),
    }
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    rows = [row | {"score": "own", "row": 1, "size": None} for row in [*rows, rows[-1]]]
    schema = pq.read_schema(f"{small_dir}/documents.parquet").remove_metadata()
    schema = pa.schema(
        [*schema, ("score", pa.string()), ("row", pa.int8()), ("size", pa.string())]
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(rows, schema), corpus_dir / "documents.parquet")
    stage_dfs = [read_table(spark, str(corpus_dir), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], str(corpus_dir))))
    return stage_dfs


def test_all_stages_except_last_preserve_input_schema(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[1:-1])
    assert {row.score for row in stages[-1].collect()} == {"own"}


def test_drops_rejected_texts_and_duplicates(stages):
    input_ids, filtered_ids, deduped_ids = (
        Counter(row.doc_id for row in df.collect()) for df in stages[:3]
    )
    assert {1000, 1001, 1002} <= set(input_ids - filtered_ids) and len(
        input_ids - filtered_ids
    ) <= 5
    assert (
        deduped_ids[1003],
        deduped_ids[1004],
        filtered_ids[1005],
        deduped_ids[1005],
    ) == (1, 0, 2, 1)


def test_masks_pii_and_leaves_other_texts_unchanged(stages):
    before = collect_by_id(stages[2])
    after = collect_by_id(stages[3])
    assert after[1005].text.endswith(" [EMAIL]") and after[1005].n_chars == len(
        after[1005].text
    )
    clean_ids = [
        n for n, row in before.items() if not set(row.text) & set("@0123456789")
    ]
    assert before.keys() == after.keys() and all(
        before[n] == after[n] for n in clean_ids
    )


def test_mix_meets_target_size_and_tokens_round_trip(spark, stages):
    input_texts, mixed_texts = (
        [row.text for row in df.collect()] for df in stages[3:5]
    )
    assert len(" ".join(mixed_texts).split()) == pytest.approx(
        1.5 * len(" ".join(input_texts).split()), rel=0.01
    )
    decoded_rows = Tokenizer(spark).decode(stages[5]).collect()
    assert Counter(row.decoded.decode() for row in decoded_rows) == Counter(mixed_texts)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in decoded_rows
    )


EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: generate_text(3, 60_000),
    4: "a repeated row",
    None: "it has no id",
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return documents with null lang, a duplicate row and two columns the last stage also adds."""
    rows = [
        (n, EDGE_CASE_TEXTS[n], None, None if n == 3 else "a", "own", "own")
        for n in [*EDGE_CASE_TEXTS, 4]
    ]
    base_schema = "doc_id bigint, text string, lang string, source string"
    return create_df(spark, rows, f"{base_schema}, token_ids string, n_tokens string")


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 4, 4, None]),
        ("near_duplicates", [1, 2, 3, 4, None]),
        ("personal_data", [1, 2, 3, 4, 4, None]),
    ],
)
def test_cleaning_stages_handle_edge_case_rows(spark, odd_docs, name, kept):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "")
    input_by_id = collect_by_id(odd_docs)
    assert Counter(result_df.collect()) == Counter(map(input_by_id.get, kept))


def test_mix_handles_edge_case_rows(spark, odd_docs):
    word_counts = Counter()
    for row in corpus_pipeline.mix_to_weights(spark, odd_docs, "").collect():
        assert row.text in EDGE_CASE_TEXTS[row.doc_id] and row.n_tokens == "own"
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == {4: 12, None: 8, 3: 1.5 * 60_010 - 20}


def test_encoding_handles_edge_case_rows(spark, odd_docs):
    encoded_rows = corpus_pipeline.encode_tokens(spark, odd_docs, "").collect()
    assert Counter(row[:4] for row in encoded_rows) == Counter(
        row[:4] for row in odd_docs.collect()
    )
    for row in encoded_rows:
        assert row.round_trips and row.n_tokens == len(row.token_ids)
        assert bool(row.token_ids) == bool(row.text)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_groups,
        queries.text_groups,
        queries.token_round_trip,
        queries.personal_data_spans,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.source_mix,
        queries.shard_assignment,
        queries.language_predictions,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, small_dir, tmp_path, query):
    for name in ("documents", "embeddings", "labels"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    # Earlier tests call stages directly, which leaves the Arrow batch size limit set on the session.
    spark.conf.unset(corpus_pipeline.ARROW_BATCH_BYTES_KEY)
    assert query(spark, str(tmp_path)).collect() == []
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_BYTES_KEY, None) is None
