"""Interpolated Kneser-Ney character n-gram models, estimated in Spark and applied within tasks.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling", 1998. An n-gram packs up to four 16-bit symbols into one integer, with the last symbol in
the highest bits. Shifting drops the first symbol and masking drops the last.

Models are never pruned. A model that is too large to broadcast stays in a materialized table, and
the entries needed to score a set of texts are fetched with a join.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftrightunsigned,
)

from rollmatch.functions.literals import create_literal_df
from rollmatch.in_task import splitmix64, register_pickle_by_value
from rollmatch.llm.text_arrays import SPACE, Alphabet, Lists
from rollmatch.operators.joins import join_lookup
from rollmatch.session import store

register_pickle_by_value(__name__)

NGRAM_ORDER = 4
SYMBOL_BITS = 16
# Discounts are clipped because counts of counts can be skewed in small or very regular corpora.
DISCOUNT_RANGE = (0.1, 0.9)


class CharacterModel(NamedTuple):
    """An in-memory model: sorted n-gram and context hashes with their values.

    ``shares`` holds each n-gram's discounted probability given its context. ``leftovers`` holds
    each context's backoff weight, which scales the next lower order.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray


class StoredModel(NamedTuple):
    """A model stored as the rows of ``entries`` where ``model`` equals ``name``.

    Each row has a ``key`` and a ``value``. The value is a backoff weight if ``is_context`` is true,
    and a discounted n-gram probability otherwise.
    """

    entries: DataFrame
    name: str


def extract_ngrams(alphabet: Alphabet, texts: Sequence[str]) -> Lists:
    """Return the n-gram ending at each symbol of each text, collapsing word gaps to one space."""
    symbols, starts = alphabet.spell(texts)
    is_predicted = symbols != SPACE
    is_predicted[1:] |= symbols[:-1] != SPACE
    sizes = np.add.reduceat(is_predicted, starts[:-1], dtype=np.int64)
    keep_mask = is_predicted.copy()
    for offset in range(1, NGRAM_ORDER):
        keep_mask[starts - offset] = True
    symbols = symbols[keep_mask]
    ngrams = np.ndarray(
        len(symbols) - NGRAM_ORDER + 1, "<u8", symbols, strides=(symbols.itemsize,)
    )
    return Lists(ngrams.copy()[is_predicted[keep_mask][NGRAM_ORDER - 1 :]], sizes)


def _lookup_values(
    hashes: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    if len(hashes) == 0:
        return np.full(len(queries), default)
    indices = np.searchsorted(hashes, queries).clip(max=len(hashes) - 1)
    return np.where(hashes[indices] == queries, values[indices], default)


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray, order: int = NGRAM_ORDER
):
    """Return the probability of the last symbol given its context, per model and n-gram."""
    if order == 0:
        return np.full((len(models), len(ngrams)), 2.0**-SYMBOL_BITS)
    suffixes, inverse = np.unique(ngrams >> SYMBOL_BITS, return_inverse=True)
    probs = ngram_probabilities(models, suffixes, order - 1)[:, inverse]
    contexts, inverse = np.unique(
        ngrams % (1 << SYMBOL_BITS * (order - 1)), return_inverse=True
    )
    hashes = splitmix64(ngrams)
    contexts = splitmix64(contexts)
    for model, model_probs in zip(models, probs):
        model_probs *= _lookup_values(model.contexts, model.leftovers, contexts, 1.0)[
            inverse
        ]
        model_probs += _lookup_values(model.grams, model.shares, hashes, 0.0)
    return probs


def cross_entropies(models: Sequence[CharacterModel], ngrams: Lists) -> np.ndarray:
    """Return the cross-entropy in bits per symbol, per text and model; 0 if a text has no symbols."""
    encoded = pc.dictionary_encode(pa.array(ngrams.values))
    bits, indices = (
        -np.log2(ngram_probabilities(models, encoded.dictionary.to_numpy())),
        encoded.indices,
    )
    indices = indices.to_numpy().astype(np.intp)
    sums = [
        Lists(model_bits.take(indices), ngrams.sizes).reduce(np.add)
        for model_bits in bits
    ]
    return (
        np.reshape(sums, (len(models), len(ngrams.sizes))).T
        / ngrams.sizes.clip(1)[:, None]
    )


def _add_lower_order_counts(counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding symbols)."""
    extended_expr = f"shiftrightunsigned(gram, {SYMBOL_BITS} * ({NGRAM_ORDER - 1} - n))"
    lower_order_df = (
        counts.selectExpr(
            "model", "gram", f"explode(sequence(1, {NGRAM_ORDER - 1})) AS n"
        )
        .selectExpr("model", "n", f"{extended_expr} AS extended")
        .distinct()
        .groupBy(
            "model", "n", shiftrightunsigned("extended", SYMBOL_BITS).alias("gram")
        )
        .count()
    )
    context = expr(f"gram & (shiftleft(1L, {SYMBOL_BITS} * (n - 1)) - 1)")
    return (
        counts.withColumn("n", lit(NGRAM_ORDER))
        .unionByName(lower_order_df)
        .withColumn("context", context)
    )


def _sort_by_hash(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(keys.view(np.uint64))
    order = np.argsort(hashes)
    return hashes[order], values[order]


def build_model_from_entries(entries: pa.Table) -> CharacterModel:
    """Build an in-memory model from ``entries``.

    The model is exact for every n-gram whose ``required_lookup_keys`` were used to fetch them.
    """
    arrays = []
    for is_context in (False, True):
        subset = entries.filter(pc.equal(entries["is_context"], is_context))
        arrays += _sort_by_hash(subset["key"].to_numpy(), subset["value"].to_numpy())
    return CharacterModel(*arrays)


def required_lookup_keys(ngrams: np.ndarray) -> pa.Table:
    """Return ``is_context`` and ``key`` for every entry that may be needed to score ``ngrams``."""
    suffixes, contexts = [], []
    for order in range(NGRAM_ORDER, 0, -1):
        suffixes.append(pc.unique(ngrams).to_numpy())
        contexts.append(
            pc.unique(suffixes[-1] % (1 << SYMBOL_BITS * (order - 1))).to_numpy()
        )
        ngrams = suffixes[-1] >> SYMBOL_BITS
    keys = np.concatenate(suffixes + contexts).view(np.int64)
    return pa.table(
        {"is_context": np.arange(len(keys)) >= sum(map(len, suffixes)), "key": keys}
    )


def union_model_entries(models: dict[int, StoredModel]) -> DataFrame:
    """Union the stored models' entries, tagged with the model ``number``, scanning each table once."""
    dfs = []
    for entries in {
        id(model.entries): model.entries for model in models.values()
    }.values():
        rows = [
            (model.name, number)
            for number, model in models.items()
            if model.entries is entries
        ]
        numbers_df = create_literal_df(
            entries.sparkSession, rows, model="string", number="int"
        )
        dfs.append(entries.join(broadcast(numbers_df), "model").drop("model"))
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _entries(ngrams_df: DataFrame, discounts_df: DataFrame) -> DataFrame:
    """Compute discounted n-gram probabilities and context backoff weights from per-order discounts."""
    ngrams_df = ngrams_df.join(broadcast(discounts_df), ["model", "n"])
    contexts_df = ngrams_df.groupBy("model", "context").agg(
        F.sum("count").alias("total"), (count("*") * F.max("discount")).alias("spared")
    )
    probs_df = join_lookup(ngrams_df, contexts_df, ["model", "context"]).selectExpr(
        "model",
        "false AS is_context",
        "gram AS key",
        "(count - discount) / total AS value",
    )
    return probs_df.union(
        contexts_df.selectExpr("model", "true", "context", "spared / total")
    )


def estimate_models(
    counts: DataFrame, max_ngrams: int
) -> dict[str, CharacterModel | StoredModel]:
    """Estimate one model per ``model`` name from the ``count`` of each highest-order ``gram``.

    No n-grams are pruned. In name order, each model is collected to the driver if it fits in what
    remains of the shared ``max_ngrams`` budget. The rest are returned as ``StoredModel`` instances.
    """
    ngrams_df = store(_add_lower_order_counts(store(counts)))
    agg_exprs = count("*"), count_if(col("count") == 1), count_if(col("count") == 2)
    sizes, discounts = Counter(), []
    for name, n, size, n_singletons, n_doubletons in (
        ngrams_df.groupBy("model", "n").agg(*agg_exprs).collect()
    ):
        sizes[name] += size
        discount = np.clip(
            n_singletons / max(n_singletons + 2 * n_doubletons, 1), *DISCOUNT_RANGE
        )
        discounts.append((name, n, float(discount)))
    discounts_df = create_literal_df(
        counts.sparkSession, discounts, model="string", n="int", discount="double"
    )
    entries = store(_entries(ngrams_df, discounts_df))

    names_to_collect, budget = [], max_ngrams
    for name in sorted(sizes):
        if sizes[name] <= budget:
            names_to_collect.append(name)
            budget -= sizes[name]
    table = entries.where(col("model").isin(names_to_collect)).toArrow()
    collected = {
        name: build_model_from_entries(table.filter(pc.equal(table["model"], name)))
        for name in names_to_collect
    }
    return {name: StoredModel(entries, name) for name in sorted(sizes)} | collected
