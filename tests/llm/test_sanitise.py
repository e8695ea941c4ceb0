"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from marquee.llm.identifiers import IDENTIFIER_TYPES, entity_type_from_phrases
from marquee.llm.sanitise import (
    RedactionPolicy,
    find_personal_data,
    revealing_terms,
    sanitise,
)
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    prose,
    split_words,
)
from tests.support import sort_rows, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def spans_of(text: str) -> list[tuple]:
    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifier_spans_match_reference_regexes(spark):
    fragments = ["a@b.cd", *"@x_.- +😀é1\n", "007.", "10.0.0.", "256"]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "30569309025904",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1500)]
    texts.append("é a@b.cd 1.2.3.4 " * 3000)
    expected = [*map(spans_of, texts), [], [], []]
    texts += [None, "7" * 300_000, "x" * 300_000 + "@"]
    spans_column = (
        find_personal_data(make_documents_df(spark, texts))
        .toArrow()
        .sort_by("doc_id")["spans"]
    )
    actual = [
        [(s["kind"], s["start"], s["end"]) for s in spans]
        for spans in spans_column.to_pylist()
    ]
    assert [
        [span for span in spans if span[0] != "term"] for spans in actual
    ] == expected


def test_disclosure_scores_match_corpus_wide_pmi(spark):
    texts = [f"{prose(n, 6)} {'qa' * (n % 3)} 10.0.0.{n % 3}" for n in range(30)] * 2
    texts += [prose(-n, 6) for n in range(1, 200)]
    terms = {
        text: {t for w in split_words(text) for t in (w, f"{w[:2]}*")} for text in texts
    }
    term_counts = Counter(term for text in texts for term in terms[text])
    pair_counts = Counter(
        (f"ip:{text[-8:]}", term) for text in texts[:60] for term in terms[text]
    )
    pmi = {
        p: math.log2(n * len(texts) / 20 / term_counts[p[1]])
        for p, n in pair_counts.items()
    }
    threshold = math.log2(len(texts) / 20) / 2
    expected = {pair: score for pair, score in pmi.items() if score >= threshold}
    actual = collect_rows(
        revealing_terms(make_documents_df(spark, texts), RedactionPolicy(strictness=2))
    )
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected)
    assert ("ip:10.0.0.2", "qaqa") in expected


def test_generalises_or_redacts_revealing_terms(spark, capsys):
    padding = "ka " * 60
    pii_texts = [
        f"the Karvex Zq note {n} to jo@example.org {padding}elsewhere" for n in "abc"
    ]
    clean_texts = [f"the note {n} to {prose(n, 20)} ka" for n in "abc" * 20] + [
        None,
        "",
    ]
    overlapping = "😀 +4111111111111111@example.net, Dr. Ünal, 30569309025904 1.2.3.4"
    texts = [*pii_texts, pii_texts[0], overlapping, *clean_texts]
    docs_df = make_documents_df(
        spark, texts, [1, 2, None, 1, *range(5, len(texts) + 1)]
    )
    sanitised_df = sanitise(
        docs_df,
        RedactionPolicy(
            (*IDENTIFIER_TYPES, entity_type_from_phrases("name", ["dr. ünal"]))
        ),
    )
    expected = [
        f"the ka* [REMOVED] note {n} to [EMAIL] {padding}[REMOVED]" for n in "abca"
    ]
    expected += ["😀 [EMAIL], [NAME], [REMOVED] [IP]", *clean_texts]
    assert sanitised_df.columns == docs_df.columns
    assert collect_rows(sanitised_df, "text", "spans") == sort_rows(
        (text, "extra") for text in expected
    )
    assert_no_python_udfs(sanitised_df, capsys)


@pytest.mark.parametrize("copies", [1, 50])
def test_redacts_revealing_terms_for_identifier_in_one_distinct_text(spark, copies):
    clean_texts = [f"write to {prose(n, 5)} at home" for n in range(200)]
    docs_df = make_documents_df(
        spark, ["write to Zqarvex at jo@example.org"] * copies + clean_texts
    )
    expected = ["write to [REMOVED] at [EMAIL]"] * copies + clean_texts
    assert collect_rows(sanitise(docs_df), "text") == sort_rows(
        (text,) for text in expected
    )


def test_counts_terms_regardless_of_position(spark):
    texts = [
        f"Zq{n % 4} {prose(n, n * 5)} 10.0.0.{n % 4} 10.0.1.{n % 4} 10.0.2.{n % 15} signed{n % 2}"
        for n in range(24)
    ]
    texts += texts[:5] + [prose(-n, 60) for n in range(1, 200)]
    terms = {
        text: {t for w in split_words(text) for t in (w, f"{w[:2]}*")} for text in texts
    }
    entities = {
        text: {f"ip:{text[a:b]}" for _, a, b in spans_of(text)} for text in texts
    }
    term_counts = Counter(term for text in texts for term in terms[text])
    entity_counts = Counter(entity for text in texts for entity in entities[text])
    pair_counts = Counter(
        (e, t) for text in texts for e in entities[text] for t in terms[text]
    )
    info_content = {
        entity: math.log2(len(texts) / n) for entity, n in entity_counts.items()
    }
    pmi = {
        (e, t): info_content[e] + math.log2(n / term_counts[t])
        for (e, t), n in pair_counts.items()
    }
    expected = {
        pair: score
        for pair, score in pmi.items()
        if score >= info_content[pair[0]] / RedactionPolicy.strictness
    }
    docs_df = make_documents_df(spark, texts)
    assert {
        row[:2]: row[2] for row in collect_rows(revealing_terms(docs_df))
    } == pytest.approx(expected)
    assert ("ip:10.0.0.3", "zq3") in expected
    spans_per_doc = (
        find_personal_data(docs_df).toArrow().sort_by("doc_id")["spans"].to_pylist()
    )
    for text, spans in zip(texts, spans_per_doc, strict=True):
        words = split_words(re.sub(PATTERNS["ip"], "", text))
        flagged_terms = [
            text[s["start"] : s["end"]].lower() for s in spans if s["kind"] == "term"
        ]
        assert flagged_terms == [
            w for w in words if any((e, w) in expected for e in entities[text])
        ]


def test_fully_redacts_long_contact_list(spark):
    contact_list = "\n".join(f"Zq{n} at user{n}@example.org" for n in range(10_000))
    sanitised_df = sanitise(make_documents_df(spark, [contact_list, *["at home"] * 20]))
    expected = "\n".join(["[REMOVED] at [EMAIL]"] * 10_000)
    assert collect_rows(sanitised_df.filter("doc_id = 0"), "text") == [(expected,)]


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0
