"""Language identification by the character model with the lowest cross-entropy.

Some language always wins, so a text is also held against two limits for the winner: on its
cross-entropy, which catches unknown languages, and on its lead over the runner-up, which catches
mixtures. To calibrate them, trial models are estimated without a tenth of the training texts. Those
texts show what is typical of unseen writing in the language, and read backwards, of foreign writing
in the same letters. Only medians are used, which junk among the training texts does not move.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rollmatch.in_task import register_pickle_by_value
from rollmatch.llm.character_models import (
    SYMBOL_BITS,
    CharacterModel,
    StoredModel,
    cross_entropies,
    estimate_models,
    build_model_from_entries,
    required_lookup_keys,
    union_model_entries,
    extract_ngrams,
)
from rollmatch.llm.columns import temp_column_names, clean_text_column
from rollmatch.llm.text_arrays import SLICE_BYTES, Alphabet, iter_slices
from rollmatch.llm.workers import tidy
from rollmatch.session import store

register_pickle_by_value(__name__)

UNDETERMINED = "und"
# The grams that are broadcast, at 16 to 32 bytes each. Models beyond that are read by a join,
MAX_GRAMS = 2_000_000
# which fetches an entry once for each bundle of texts of about this size.
BUCKET_BYTES = 8 << 20
# How far the limits lie from typical texts (0) towards foreign ones and dead heats (1).
TOLERANCE = 0.7
# A language with fewer set-aside texts rejects only what it predicts worse than blind guessing.
MIN_CALIBRATION_SAMPLES = 5
# Each text is judged as if it had this many typical symbols more, which spares short ones.
SMOOTHING_SYMBOLS = 20

_HOLDOUT_MODULUS = 10
_FINAL, _TRIAL = "final ", "trial "
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, lead double, rejected boolean"


class Calibration(NamedTuple):
    """A language's typical cross-entropy and lead, in bits per symbol, and the limits on both."""

    entropy: float = 0.0
    lead: float = 0.0
    highest_entropy: float = SYMBOL_BITS
    lowest_lead: float = 0.0


class Language(NamedTuple):
    model: CharacterModel | StoredModel
    calibration: Calibration = Calibration()


@tidy
def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet = Alphabet()
    for batch in batches:
        table = pa.table(batch)
        for group in table.group_by(["lang", "is_aside"]).aggregate([]).to_pylist():
            lang, is_aside = (pc.field(name) == value for name, value in group.items())
            texts = table.filter(lang & is_aside)["text"].combine_chunks()
            for cut in iter_slices(texts, 4 * SLICE_BYTES):
                grams = extract_ngrams(alphabet, texts[cut].to_pylist()).values.view(
                    np.int64
                )
                grams, counts = pc.value_counts(grams).flatten()
                labels = {
                    name: pa.repeat(value, len(grams)) for name, value in group.items()
                }
                yield pa.record_batch({**labels, "gram": grams, "count": counts})


def _predict_languages(
    entropies: np.ndarray, sizes: np.ndarray, calibrations: np.ndarray
) -> list[np.ndarray]:
    """Per text the winner's number, score, cross-entropy and lead, and whether it is rejected."""
    best = entropies.argmin(1)
    ranked = np.sort(entropies)
    entropy = ranked[:, 0]
    lead = ranked[:, :2].max(1) - ranked[:, 0]
    # Neighbouring symbols are far from independent, so evidence counts by its root.
    odds = np.exp2((entropy[:, None] - entropies) * np.sqrt(sizes)[:, None])
    own = Calibration(*calibrations[best].T)
    trust = sizes / (sizes + SMOOTHING_SYMBOLS)
    is_foreign = own.entropy + trust * (entropy - own.entropy) > own.highest_entropy
    is_mixed = own.lead + trust * (lead - own.lead) < own.lowest_lead
    return [best, 1 / odds.sum(1), entropy, lead, is_foreign | is_mixed]


def _make_predictor(
    docs: DataFrame, languages: dict[str, Language]
) -> Callable[..., Iterator[pa.Array]]:
    """What a task runs on batches of texts, given their ``entries`` of the stored models."""
    names = list(languages)
    calibrations = np.array([own.calibration for own in languages.values()])
    arrays = [
        None if isinstance(own, StoredModel) else tuple(own)
        for own, _ in languages.values()
    ]
    shared = docs.sparkSession.sparkContext.broadcast(arrays)
    result = to_arrow_type(StructType.fromDDL(_PREDICTION_SCHEMA))

    def verdicts(
        batches: Iterable[pa.Array], entries: pa.Table | None
    ) -> Iterator[pa.Array]:
        alphabet = Alphabet()
        models = [
            (
                CharacterModel(*own)
                if own
                else build_model_from_entries(entries.filter(pc.field("number") == at))
            )
            for at, own in enumerate(shared.value)
        ]
        for texts in (
            b[cut].to_pylist()
            for b in batches
            for cut in iter_slices(b, 2 * SLICE_BYTES)
        ):
            found = [(UNDETERMINED, 0.0, None, None, True)] * len(texts)
            rows = [
                row for row, text in enumerate(texts) if any(map(str.isalpha, text))
            ]
            if rows and models:
                grams = extract_ngrams(alphabet, [texts[row] for row in rows])
                judged = _predict_languages(
                    cross_entropies(models, grams), grams.sizes, calibrations
                )
                for row, best, *figures in zip(
                    rows, *(column.tolist() for column in judged)
                ):
                    found[row] = (names[best], *figures)
            yield pa.array(found, result)

    return verdicts


def _bucket_lookup_keys(bundle: pa.Table) -> pa.Table:
    alphabet = Alphabet()
    texts = bundle["text"].combine_chunks()
    grams = (
        extract_ngrams(alphabet, texts[cut].to_pylist()).values
        for cut in iter_slices(texts)
    )
    keys = required_lookup_keys(
        np.concatenate([pc.unique(own).to_numpy() for own in grams])
    )
    return keys.append_column("bundle", pa.repeat(bundle["bundle"][0], len(keys)))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _predict_via_join(
    docs: DataFrame, entries: DataFrame, judging: Callable
) -> DataFrame:
    """Each different text's digest and verdict, with only its bundle's entries in memory.

    Texts are shuffled once, into their bundles, and every task merges its copies before that.
    """

    def judge_bundle(bundle: pa.Table, own: pa.Table) -> pa.Table:
        verdicts = pa.chunked_array(judging([bundle["text"].combine_chunks()], own))
        return pa.table({"digest": bundle["digest"], "verdict": verdicts})

    texts = docs.select(clean_text_column().alias("text"))
    n_bundles = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // BUCKET_BYTES + 1
    bundles = (
        texts.withColumn("bundle", pmod(xxhash64("text"), lit(n_bundles)))
        .groupBy("bundle")
        .agg(collect_set("text").alias("texts"))
        .select("bundle", explode_outer("texts").alias("text"))
    )
    fetched = (
        bundles.groupBy("bundle")
        .applyInArrow(
            _bucket_lookup_keys, "is_context boolean, key bigint, bundle bigint"
        )
        .join(entries, ["is_context", "key"])
    )
    return store(
        bundles.withColumn("digest", _digest(col("text")))
        .groupBy("bundle")
        .cogroup(fetched.groupBy("bundle"))
        .applyInArrow(
            judge_bundle, f"digest binary, verdict struct<{_PREDICTION_SCHEMA}>"
        )
    )


def _with_predictions(
    docs: DataFrame, languages: dict[str, Language], name: str
) -> DataFrame:
    judging = _make_predictor(docs, languages)
    models = enumerate(own.model for own in languages.values())
    if stored := {
        number: own for number, own in models if isinstance(own, StoredModel)
    }:
        (digest,) = temp_column_names(docs, "digest")
        found = _predict_via_join(docs, union_model_entries(stored), judging).toDF(
            digest, name
        )
        # With the digest as a column, a text goes through the join only if it is read afterwards.
        keyed = docs.withColumn(digest, _digest(clean_text_column()))
        return keyed.join(found, digest, "left").drop(digest)

    @tidy
    def verdicts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from judging(batches, None)

    return docs.withColumn(
        name,
        arrow_udf(verdicts, _PREDICTION_SCHEMA).asNondeterministic()(
            clean_text_column()
        ),
    )


def _fit_calibrations(
    aside: DataFrame, trial: dict[str, Language], tolerance: float
) -> dict[str, Calibration]:
    both_ways = "stack(2, false, text, true, reverse(text)) AS (back, text)"
    medians = (
        identify_languages(aside.selectExpr("lang", both_ways), trial)
        .groupBy("lang")
        .agg(
            expr("median(round(cross_entropy, 2)) FILTER (WHERE NOT back)"),
            expr("median(round(cross_entropy, 2)) FILTER (WHERE back)"),
            expr("median(round(lead, 2)) FILTER (WHERE NOT back)"),
            expr("count(cross_entropy) FILTER (WHERE NOT back)"),
        )
    )
    return {
        lang: Calibration(
            own, lead, own + tolerance * (foreign - own), (1 - tolerance) * lead
        )
        for lang, own, foreign, lead, n_trials in medians.collect()
        if n_trials >= MIN_CALIBRATION_SAMPLES and foreign > own
    }


def train_languages(
    docs: DataFrame, tolerance: float = TOLERANCE, max_grams: int = MAX_GRAMS
) -> dict[str, Language]:
    """Learn each value of ``lang`` from the whole ``text`` of all its rows.

    Rows with a null in either teach nothing, and repeated rows count each time.
    """
    texts = docs.select(
        col("lang").cast("string"), clean_text_column().alias("text")
    ).dropna()
    texts = texts.withColumn("is_aside", xxhash64("text") % _HOLDOUT_MODULUS == 0)
    kinds = f"if(is_aside, array('{_FINAL}'), array('{_FINAL}', '{_TRIAL}'))"
    counts = (
        texts.mapInArrow(
            _count_ngrams, "lang string, is_aside boolean, gram bigint, count bigint"
        )
        .selectExpr("*", f"explode({kinds}) AS kind")
        .groupBy(concat("kind", "lang").alias("model"), "gram")
        .agg(F.sum("count").alias("count"))
    )
    models = estimate_models(counts, max_grams)
    final, trial = (
        {
            name[len(kind) :]: Language(models[name])
            for name in models
            if name.startswith(kind)
        }
        for kind in (_FINAL, _TRIAL)
    )
    aside = texts.where(col("is_aside") & col("lang").isin(list(trial)))
    for lang, calibration in _fit_calibrations(aside, trial, tolerance).items():
        final[lang] = Language(final[lang].model, calibration)
    return final


def identify_languages(docs: DataFrame, languages: dict[str, Language]) -> DataFrame:
    """Add the verdict on each whole ``text``, of which only the letters count, in any case.

    ``lang_pred`` has the lowest ``cross_entropy``, in bits per symbol; on a tie the first by name.
    ``lead`` is its distance from the runner-up, and ``score``, from 0 to 1, its chance against all
    others. ``rejected`` says that the text is too unlike the winner, or too evenly mixed. A text
    that is null or has no letter is ``und``, with score 0, and rejected; so is every text if no
    language was learned. Equal texts get equal verdicts. Other columns pass through and are never
    read. An empty table stays empty.
    """
    (name,) = temp_column_names(docs, "verdict")
    judged = _with_predictions(docs, languages, name)
    fields = judged.schema[name].dataType.names
    return judged.withColumns({field: col(name)[field] for field in fields}).drop(name)
