"""Synthetic text generators and brute-force helpers for the corpus tests."""

import random

import duckdb
import pyarrow as pa
import xxhash
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka ri to mu sen ha ki no ta ru shi ma".split(),
    "south": "ble cor dé fle gné lou pré que sou vè ille eau".split(),
    "east": "zy wsz prz dło ść cie gdz rze ów ną ży ał".split(),
}


def create_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from tuples via Arrow, supporting large inputs and NaN values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )


def create_docs_df(spark, texts):
    return create_df(spark, list(enumerate(texts)))


def words(seed, count, language="north"):
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed, count, language="north"):
    return " ".join(words(seed, count, language))


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` of the given byte strings."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def connect_duckdb(**tables):
    """Open a DuckDB connection with the given DataFrames registered as tables."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow"))
