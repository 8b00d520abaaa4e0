"""Redact personal data and the terms that could disclose it.

The protected *entities* are the values detected by ``personal_data``. Masking an address is not
enough if a name that always co-occurs with it remains. In a corpus of N texts, an entity c has
information content ``log(N / df(c))``, and its pointwise mutual information (PMI) with a term t is
``log(N * df(c, t) / (df(c) * df(t)))``. The ratio of PMI to information content is the term's
*disclosure*, which is 1 if the term never occurs without the entity (Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016). A term is generalised
to its initial above one threshold and removed above a second.

All three frequencies are document frequencies. A single text, or duplicates of it, gives all its
rare words a high disclosure. Such evidence therefore only affects texts that contain the entity;
redacting a term from any other text requires evidence from several non-duplicate texts.

All steps are DataFrame operations. Only terms from texts that contain an entity are shuffled; their
counts in the rest of the corpus are aggregated map-side. The cost of a text with many entities,
such as an address directory, is linear in its length; see ``cooccurrence``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    first,
    get,
    left,
    length,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from rollmatch.functions.arithmetic import prevent_inlining
from rollmatch.llm.columns import (
    count_at_most,
    let,
    temp_column_names,
    clean_text_column,
)
from rollmatch.llm.cooccurrence import count_cooccurrences, text_ids_digest
from rollmatch.llm.personal_data import (
    DETECTORS,
    Detector,
    detect_spans,
    matches,
    replace_spans,
    drop_nested_spans,
)
from rollmatch.operators.joins import broadcast_if_small, join_lookup
from rollmatch.session import measure, store

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A text is original (not a near-duplicate) if at least this fraction of its bigrams first occur in
# it, among the texts that have the same most frequent entity.
_NOVELTY_THRESHOLD = 0.5
# Pseudocount for low-support pairs, as if the term also occurred in this many texts without the
# entity.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class Policy:
    """The entity detectors and disclosure thresholds used for redaction.

    A term co-occurs with an entity if a text contains both, at any distance. If they co-occur in
    fewer than ``min_texts`` distinct texts, their disclosure is smoothed. If they co-occur in at
    least that many original texts (excluding near-duplicates), the disclosure is confirmed and also
    applies to texts without the entity.
    """

    detectors: Sequence[Detector] = DETECTORS
    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_texts: int = 3


def _term_id(term: Column) -> Column:
    return xxhash64(lower(term))


def _entity_id(span: Column) -> Column:
    return xxhash64(span.kind, lower(regexp_replace(span.value, r"[ ()-]", "")))


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(prevent_inlining(clean_text_column()).alias("text"))
    return texts.withColumn("text_id", xxhash64("text"))


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``, an ordered array of its term hashes."""
    words = transform(regexp_extract_all("text", lit(_TERM_PATTERN), 0), _term_id)
    return texts.withColumn("words", words).drop("text")


def _explode_distinct_terms(tokenized: DataFrame) -> DataFrame:
    """Explode ``words`` into one (``text_id``, ``term``) row per distinct term."""
    return tokenized.select("text_id", explode(array_distinct("words")).alias("term"))


def _holders(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return the distinct texts containing ``entities``, with ``words`` and a ``copies`` count."""
    entities = array_distinct(
        transform(detect_spans(col("text"), policy.detectors), _entity_id)
    )
    texts = _prepare_texts(docs).withColumn("entities", prevent_inlining(entities))
    return store(
        _tokenize_texts(texts.where(size("entities") > 0))
        .groupBy("text_id")
        .agg(first("entities"), first("words"), count("*"))
        .toDF("text_id", "entities", "words", "copies")
    )


def _extract_entity_mentions(entity_texts: DataFrame) -> DataFrame:
    """Return one row per ``entity`` and distinct text, with the entity's row and text counts.

    Entities that occur in exactly the same texts have the same revealing terms, so they are
    deduplicated to the one with the smallest ID.
    """
    mentions = entity_texts.select(
        "text_id", "copies", explode("entities").alias("entity")
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            count("*").alias("n_holders"),
            text_ids_digest().alias("digest"),
        )
        .groupBy("with_entity", "n_holders", "digest")
        .agg(F.min("entity").alias("entity"))
    )
    return join_lookup(mentions, entities.drop("digest"), ["entity"])


def _flag_original_texts(entity_texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute the ``is_original`` flag for each text that has at least one novel bigram."""
    top_entity = F.max(struct("n_holders", "entity")).entity.alias("entity")
    bigrams_sql = "array_distinct(transform(words, (word, at) -> xxhash64(word, get(words, at + 1))))"
    return (
        entity_texts.join(mentions.groupBy("text_id").agg(top_entity), "text_id")
        .select("entity", "text_id", prevent_inlining(expr(bigrams_sql)).alias("pairs"))
        .withColumn("n_pairs", size("pairs"))
        .select("entity", "text_id", "n_pairs", explode("pairs").alias("pair"))
        .groupBy("entity", "pair")
        .agg(
            F.min("text_id").alias("text_id"),
            min_by("n_pairs", "text_id").alias("n_pairs"),
        )
        .groupBy("text_id")
        .agg((count("*") >= _NOVELTY_THRESHOLD * F.max("n_pairs")).alias("is_original"))
    )


def _compute_revealing_terms(
    docs: DataFrame, entity_texts: DataFrame, policy: Policy
) -> DataFrame:
    n_docs = docs.count()
    threshold = min(policy.generalise_at, policy.remove_at)
    entity_freq = col("with_entity")

    def disclosure(joint_freq: Column, entity_freq: Column) -> Column:
        information_content = log(try_divide(lit(n_docs), entity_freq))
        pmi = information_content + log(joint_freq / col("with_term"))
        return F.round(try_divide(pmi, information_content), 9)

    mentions, (max_entity_freq,) = measure(
        _extract_entity_mentions(entity_texts).where(entity_freq < n_docs),
        F.max(entity_freq),
        keep=store,
    )
    # The joint frequency is at most the entity's, so prune terms too frequent to reveal any entity.
    term_freqs, (n_terms,) = measure(
        _explode_distinct_terms(
            _tokenize_texts(_prepare_texts(docs.where(lit(max_entity_freq > 0))))
        )
        .groupBy("term")
        .agg(count("*").alias("with_term"))
        .where(disclosure(lit(max_entity_freq), lit(max_entity_freq)) >= threshold),
        count("*"),
        keep=store,
    )
    original_flags = _flag_original_texts(
        entity_texts, mentions.where(col("n_holders") >= policy.min_texts)
    )
    cooccurrences = count_cooccurrences(
        mentions.join(original_flags, "text_id", "left"),
        _explode_distinct_terms(entity_texts).join(
            broadcast_if_small(term_freqs, n_terms), "term"
        ),
        disclosure(entity_freq, entity_freq) >= threshold,
    )
    n_texts = col("n_texts")
    is_confirmed = col("n_originals") >= policy.min_texts
    discount = when(
        n_texts < policy.min_texts, n_texts / (n_texts + _SMOOTHING)
    ).otherwise(1.0)
    return (
        cooccurrences.withColumn(
            "disclosure", disclosure(discount * col("together"), entity_freq)
        )
        .where(col("disclosure") >= threshold)
        .withColumn("confirmed", when(is_confirmed, col("disclosure")))
        .select("entity", "term", "disclosure", "confirmed")
    )


def find_revealing_terms(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return the hashed (``entity``, ``term``) pairs whose ``disclosure`` reaches a threshold.

    ``confirmed`` equals the disclosure if enough original texts support it, and is null otherwise.
    Entities that occur in exactly the same texts are deduplicated. Among entities that co-occur
    with a term only in the same long entity lists, the one with the highest disclosure is returned.
    """
    return _compute_revealing_terms(docs, _holders(docs, policy), policy)


def _find_terms_to_redact(
    docs: DataFrame, entity_texts: DataFrame, terms: DataFrame, policy: Policy
) -> DataFrame:
    """Return sorted ``changed`` and ``removed`` term arrays for each ``text_id`` to redact."""
    terms, (n_terms, n_confirmed) = measure(
        terms, count("*"), count("confirmed"), keep=store
    )
    mentions = entity_texts.select("text_id", explode("entities").alias("entity"))
    cooccurring_matches = (
        _explode_distinct_terms(entity_texts)
        .join(broadcast_if_small(terms.drop("confirmed"), n_terms), "term")
        .join(mentions, ["text_id", "entity"], "left_semi")
        .drop("entity")
    )
    confirmed_terms = (
        terms.dropna().groupBy("term").agg(F.max("confirmed").alias("disclosure"))
    )
    confirmed_matches = _explode_distinct_terms(
        _tokenize_texts(_prepare_texts(docs.where(lit(n_confirmed > 0))))
    ).join(broadcast_if_small(confirmed_terms, n_confirmed), "term")
    removed_term = when(col("disclosure") >= policy.remove_at, col("term"))
    return (
        cooccurring_matches.unionByName(confirmed_matches)
        .unionByName(entity_texts.select("text_id"), allowMissingColumns=True)
        .groupBy("text_id")
        .agg(
            sort_array(collect_set("term")).alias("changed"),
            sort_array(collect_set(removed_term)).alias("removed"),
        )
    )


def _term_spans(
    text: Column,
    detected_spans: Column,
    changed_terms: Column,
    removed_terms: Column,
    max_terms: int,
) -> Column:
    """Return the spans of up to ``max_terms`` changed terms, except those inside detected spans."""

    def contains_term(terms: Column, span: Column) -> Column:
        return let(
            _term_id(span.value),
            lambda term: term.eqNullSafe(
                get(terms, count_at_most(terms, term, max_terms) - 1)
            ),
        )

    def classify_span(span: Column) -> Column:
        kind = when(contains_term(removed_terms, span), REMOVED).otherwise(GENERALISED)
        return span.withField("kind", kind)

    matched_spans = F.filter(
        matches(text, _TERM_PATTERN, GENERALISED),
        lambda span: contains_term(changed_terms, span),
    )
    outer_spans = drop_nested_spans(
        concat(detected_spans, transform(matched_spans, classify_span))
    )
    return F.filter(outer_spans, lambda span: span.kind.isin(GENERALISED, REMOVED))


def _replacement(span: Column) -> Column:
    initial = concat(left(span.value, lit(1)), lit("."))
    placeholder = concat(lit("["), upper(span.kind), lit("]"))
    return when(
        (span.kind == GENERALISED) & (length(span.value) > 1), initial
    ).otherwise(placeholder)


def sanitise(
    docs: DataFrame, policy: Policy = Policy(), terms: DataFrame | None = None
) -> DataFrame:
    """Add the ``spans`` to redact in each full ``text``, and the resulting ``sanitised`` text.

    Detected spans come first, ordered by detector and start offset, and are replaced with
    placeholders such as ``[EMAIL]``. Term spans follow, ``generalised`` before ``removed``.
    ``terms`` may be the output of ``find_revealing_terms`` for a corpus that includes ``docs``; by
    default it is computed from ``docs``.

    Null or empty texts have no spans and are unchanged. Runtime is close to linear in text length.
    Duplicate rows count towards the frequencies, but only once towards ``min_texts``. An entity
    that occurs in every text has no information content and no revealing terms. If two spans cover
    the same range, the kind that sorts first is used. Other columns pass through, and empty input
    produces empty output.
    """
    entity_texts = _holders(docs, policy)
    terms = (
        _compute_revealing_terms(docs, entity_texts, policy) if terms is None else terms
    )
    size_aggs = F.sum(size("changed") + 2), F.max(size("changed"))
    redactions = _find_terms_to_redact(docs, entity_texts, terms, policy)
    redactions, (total_size, max_terms) = measure(redactions, *size_aggs, keep=store)
    redaction_lookup = broadcast_if_small(redactions, total_size)
    temp_cols = temp_column_names(
        docs, "text", "detected", "text_id", "changed", "removed"
    )
    text, detected, text_id, changed, removed = map(col, temp_cols)
    term_spans = sort_array(_term_spans(text, detected, changed, removed, max_terms))
    spans = when(size(changed) > 0, concat(detected, term_spans)).otherwise(detected)
    # Every text has been scanned once already, so only rerun detection on those that need redaction.
    redetected = when(
        changed.isNotNull(), detect_spans(text, policy.detectors)
    ).otherwise(array())
    sanitised = replace_spans(text, col("spans"), _replacement)
    return (
        docs.withColumn(temp_cols[0], prevent_inlining(clean_text_column()))
        .join(redaction_lookup.toDF(*temp_cols[2:]), xxhash64(text) == text_id, "left")
        .withColumn(temp_cols[1], prevent_inlining(redetected))
        .withColumn("spans", prevent_inlining(spans))
        .withColumn("sanitised", when(col("text").isNotNull(), sanitised))
        .drop(*temp_cols)
    )
