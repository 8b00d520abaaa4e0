"""Test PII detection against reference regexes and disclosure scores against manual counts.

All names, addresses and numbers are synthetic.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import zip_longest

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from rollmatch.llm import cooccurrence, queries
from rollmatch.llm.corpus import read_table
from rollmatch.llm.personal_data import detect_spans, replace_spans
from rollmatch.llm.sanitisation import Policy, find_revealing_terms, sanitise
from rollmatch.session import store
from tests.llm.support import (
    collect_by_id,
    replace_random_words,
    create_docs_df,
    generate_text,
    uses_python_udf,
    spark_hash,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"0125 ..--+@()a",
    "255",
    "256",
    "00",
    "4111111111111111",
    "😀",
    "é",
    "﻿",
    "\n",
]
TEXT_FRAGMENTS += ["b@c.d", "+1 555", "1.2.3", "99999999999"]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (kind, *match.span(), match[0])
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_span_detection_and_replacement_match_reference(spark):
    texts = [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=60))
        for seed in range(1500)
    ]
    texts += [
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "é a@b.c " * 5000,
        "7" * 3000,
        "a@b" + ".c" * 9000,
    ]
    texts += ["1 " * 50_000]
    docs_df = create_docs_df(spark, texts).withColumn(
        "spans", detect_spans(col("text"))
    )
    actual = collect_by_id(
        docs_df.withColumn(
            "rest", replace_spans(col("text"), col("spans"), lambda _: lit(""))
        )
    )
    assert {
        span[0] for text in texts[:1500] for span in reference_pii_spans(text)
    } == set(PATTERNS)
    for doc_id, text in enumerate(texts):
        spans = reference_pii_spans(text)
        masked_offsets = {i for _, start, end, _ in spans for i in range(start, end)}
        assert actual[doc_id].spans == spans
        assert actual[doc_id].rest == "".join(
            c for i, c in enumerate(text) if i not in masked_offsets
        )


def test_detection_runs_in_linear_time_on_very_long_words(spark):
    docs_df = create_docs_df(
        spark, ["a" * 2_000_000 + " @ b@c.d", "1" * 2_000_000 + " 1.2.3.4"]
    )
    assert [
        len(spans) for (spans,) in docs_df.select(detect_spans(col("text"))).collect()
    ] == [1, 1]


@pytest.fixture(scope="module")
def corpus():
    template = f"{generate_text(0, 30)} Quibbleton 10.1.2.3 {generate_text(1, 30)}"
    texts = [
        "Yesterday ZORVATH came by.",
        "Quibbleton is far.",
        None,
        "",
        "Olm, Zorvath: zv@mail.test",
    ]
    texts += [
        f"{generate_text(n, 20)} Olm Zorvath zv@mail.test {generate_text(n + 50, 20)}"
        for n in range(9)
    ]
    texts += [
        replace_random_words(template, 1, seed).replace("x", "Quibbleton ")
        for seed in (1, 2, 3, 4, 6, 7, 8, 9)
    ]
    texts += [
        f"{generate_text(seed, 40)} mail test 10 1 2 3" for seed in range(100, 278)
    ]
    return texts


@pytest.fixture(scope="module")
def terms(spark, corpus):
    return store(find_revealing_terms(create_docs_df(spark, corpus)))


def test_disclosure_is_pmi_divided_by_information_content(spark, corpus, terms):
    names_df = create_docs_df(spark, ["olm", "zorvath", "quibbleton", "mail"])
    actual = collect_by_id(
        names_df.join(terms, xxhash64("text") == col("term")), "text"
    )
    expected = math.log(len(corpus) * 10 / (10 * 11)) / math.log(len(corpus) / 10)
    assert actual["olm"].confirmed == 1
    assert actual["zorvath"].confirmed == pytest.approx(expected)
    assert (
        actual["quibbleton"].disclosure > 0.9 and actual["quibbleton"].confirmed is None
    )
    assert "mail" not in actual


def test_masks_revealing_terms_and_leaves_clean_texts_unchanged(spark, corpus, terms):
    docs_df = create_docs_df(spark, corpus).withColumns(
        {"_text": lit(1), "spans": lit(2), "term": lit(3)}
    )
    result_df = sanitise(docs_df, terms=terms)
    actual = collect_by_id(result_df)
    assert actual[0].sanitised == "Yesterday Z. came by."
    assert actual[4].sanitised == "[REMOVED], Z.: [EMAIL]"
    assert [span[:3] for span in actual[4].spans] == [
        ("email", 14, 26),
        ("generalised", 5, 12),
        ("removed", 0, 3),
    ]
    assert "Q. [IP]" in actual[14].sanitised
    assert all(
        actual[n].sanitised == corpus[n] for n in [1, 2, 3, *range(22, len(corpus))]
    )
    assert (actual[0]._text, actual[0].term) == (1, 3)
    assert not uses_python_udf(result_df)


def test_entity_in_every_row_and_duplicate_rows_add_no_term_spans(spark):
    texts = ["Olm a@b.test"] * 5 + [f"Olm a@b.test {suffix}" for suffix in "uvw"]
    assert all(
        len(row.spans) == 1 for row in sanitise(create_docs_df(spark, texts)).collect()
    )


def test_removes_name_far_from_its_entity(spark):
    texts = [f"Olm {generate_text(seed, 900)} zv@mail.test" for seed in range(6)]
    texts += [f"{generate_text(seed, 900)} Olm zv@mail.test" for seed in range(6, 10)]
    texts += [generate_text(seed, 200) for seed in range(10, 100)]
    actual = collect_by_id(sanitise(create_docs_df(spark, texts)))
    assert texts[0].index("@") > 5000
    assert all(actual[n].sanitised.startswith("[REMOVED] ") for n in range(6))
    assert all(actual[n].sanitised.endswith(" [REMOVED] [EMAIL]") for n in range(6, 10))


def test_masks_rare_entity_terms_only_in_texts_containing_the_entity(spark):
    expected_by_text = {
        "ask Olm at a@mail.test or 10.1.2.3": "ask O. at [EMAIL] or [IP]",
        "ask Zorvath at +1 555 010 0199": "ask Z. at [PHONE]",
        "Zorvath at +1 555 010 0199": "Z. at [PHONE]",
        "ask Quib at b@mail.test": "ask Q. at [EMAIL]",
        "Quib at b@mail.test": "Q. at [EMAIL]",
        "ask Zorvath": "ask Zorvath",
        "ask Quib or c@mail.test": "ask Quib or [EMAIL]",
    }
    clean_texts = [
        f"ask at {generate_text(seed, 5)} or"
        for seed in range(10_000 - len(expected_by_text))
    ]
    docs_df = create_docs_df(spark, [*expected_by_text, *clean_texts])
    terms_df = store(find_revealing_terms(docs_df))
    (zorvath,) = terms_df.where(col("term") == xxhash64(lit("zorvath"))).collect()
    assert zorvath.disclosure == pytest.approx(
        1 + math.log(2 / 3 * 2 / 2.5) / math.log(10_000 / 2)
    )
    actual = collect_by_id(sanitise(docs_df, terms=terms_df))
    assert [actual[n].sanitised for n in range(len(actual))] == [
        *expected_by_text.values(),
        *clean_texts,
    ]


def test_address_list_is_paired_with_each_term_once(spark):
    address_list = " ".join(f"Name{n} box{n}@mail.test" for n in range(2000))
    docs_df = create_docs_df(spark, [address_list, *["mail test"] * 200])
    terms_df = store(find_revealing_terms(docs_df))
    assert terms_df.count() == 4000
    assert collect_by_id(sanitise(docs_df, terms=terms_df))[0].sanitised == " ".join(
        ["N. [EMAIL]"] * 2000
    )


def reference_term_spans(texts, policy):
    """Compute the term spans that sanitisation should add by scoring every entity-term pair."""
    text_counts = Counter(sorted(texts, key=lambda text: spark_hash(text.encode())))
    words = {text: re.findall(r"[^\W_]+", text.lower()) for text in text_counts}
    entities = {
        text: {span[3] for span in reference_pii_spans(text)} for text in text_counts
    }
    postings = defaultdict(set)
    seen_bigrams = defaultdict(set)
    original_texts = set()
    for text in text_counts:
        for item in (*words[text], *entities[text]):
            postings[item].add(text)

    def entity_sort_key(entity):
        equivalents = (
            other for other in all_entities if postings[other] == postings[entity]
        )
        return len(postings[entity]), min(
            spark_hash(b"email", email.encode()) for email in equivalents
        )

    all_entities = set().union(*entities.values())
    for text in filter(entities.get, text_counts):
        top_entity_key = max(map(entity_sort_key, entities[text]))
        bigrams = set(zip_longest(words[text], words[text][1:]))
        if 2 * len(bigrams - seen_bigrams[top_entity_key]) >= len(bigrams):
            original_texts.add(text)
        seen_bigrams[top_entity_key] |= bigrams

    def compute_disclosure(entity, term, text):
        shared_texts = postings[entity] & postings[term]
        if (
            text not in shared_texts
            and len(shared_texts & original_texts) < policy.min_texts
        ):
            return 0
        discount = (
            len(shared_texts) / (len(shared_texts) + 0.5)
            if len(shared_texts) < policy.min_texts
            else 1
        )
        groups = shared_texts, postings[entity], postings[term]
        joint_count, entity_count, term_count = (
            sum(map(text_counts.get, group)) for group in groups
        )
        return 1 + math.log(discount * joint_count / term_count) / math.log(
            len(texts) / entity_count
        )

    def iter_spans(text):
        masked_text = re.sub(PATTERNS["email"], lambda match: " " * len(match[0]), text)
        for term in re.finditer(r"[^\W_]+", masked_text.lower()):
            max_disclosure = max(
                compute_disclosure(entity, term[0], text) for entity in all_entities
            )
            if max_disclosure >= policy.generalise_at:
                yield (
                    "removed" if max_disclosure >= policy.remove_at else "generalised"
                ), *term.span()

    return [sorted(iter_spans(text)) for text in texts]


def test_term_spans_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "FEW_ENTITIES", 2)
    rng, policy, texts = random.Random(0), Policy(generalise_at=0.8, remove_at=0.95), []
    for seed in range(150):
        person_ids = rng.sample(range(120), rng.choice([1] * 12 + [2, 2, 4, 25]))
        tokens = [f"Name{n}" for n in person_ids if rng.random() < 0.9] + generate_text(
            seed, 4
        ).split()
        tokens += [f"box{n}@mail.test" for n in person_ids if rng.random() < 0.8]
        texts += [" ".join(rng.sample(tokens, len(tokens)))] * rng.choice([1, 1, 1, 3])
    texts += [f"{text} again" for text in texts[::9]] + ["nothing"] * 2000
    expected = reference_term_spans(texts, policy)
    assert {span[0] for spans in expected for span in spans} == {
        "generalised",
        "removed",
    }
    for doc_id, row in collect_by_id(
        sanitise(create_docs_df(spark, texts), policy)
    ).items():
        assert [span[:3] for span in row.spans if span.kind != "email"] == expected[
            doc_id
        ]


def test_pair_count_is_linear_when_listed_addresses_also_occur_elsewhere(
    spark, monkeypatch
):
    pair_counts = []
    original_pairs_across = cooccurrence.pairs_across

    def pairs_across_spy(*args):
        pairs_df = original_pairs_across(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(cooccurrence, "pairs_across", pairs_across_spy)
    entries = [f"Name{n} box{n}@mail.test" for n in range(20_000)]
    address_lists = [" ".join(entries), " ".join(reversed(entries))]
    actual = collect_by_id(
        sanitise(create_docs_df(spark, address_lists + entries)).select(
            "doc_id", "sanitised"
        )
    )
    assert actual[0].sanitised == " ".join([actual[2].sanitised] * 20_000)
    assert actual[2].sanitised == "[REMOVED] [EMAIL]" and sum(pair_counts) <= 3 * len(
        entries
    )


def test_query_spans_match_reference(spark, small_dir):
    actual = collect_by_id(queries.personal_data_spans(spark, small_dir))
    for doc_id, doc in collect_by_id(read_table(spark, small_dir, "documents")).items():
        spans = reference_pii_spans(doc.text)
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert actual[doc_id][:6] == (
            doc_id,
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
        )
        assert (
            actual[doc_id].spans.startswith(serialised)
            if spans
            else actual[doc_id].spans == ""
        )
