"""Test PII detection against reference regexes, and disclosure scoring on known associations."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product
from math import log

import pyarrow.parquet as pq
import pytest

from marketloom.llm.personal_data import (
    PATTERN_KINDS,
    RedactionPolicy,
    find_personal_data,
    personal_data_spans,
)
from tests.comparing import assert_rows_equal
from tests.llm.building import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

# All addresses, names and numbers in this file are synthetic test data.
FRAGMENTS = [
    *(
        "ann@mail.example",
        "a.b",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "😀",
        "é",
        "\n",
        "x",
        "_",
    ),
    *(
        "10.0.0.1",
        "256",
        "0255",
        "7",
        "4111 1111 1111 1111",
        "378282246310005",
        "+1 555 010 9999",
    ),
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_expected_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_reports_pii_in_supplied_documents_without_flagging_clean_text(spark, supplied):
    data_dir = supplied("sf0.01")
    reports = {
        row.doc_id: row for row in personal_data_spans(spark, data_dir).collect()
    }
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans, report = find_expected_spans(row["text"]), reports.pop(row["doc_id"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert report[1:6] == (
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(report.spans.split(",")) and bool(
            serialized_spans
        ) == bool(report.spans)
    assert not reports


def test_spans_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(1500)),
    ]
    expected = [find_expected_spans(text) for text in texts]
    texts += ["1" * 300_000, "a" * 300_000 + "@", "é 1.2.3.4," * 20_000]
    expected += [[], [], [("ip", 10 * i + 2, 10 * i + 9) for i in range(20_000)]]
    actual = (
        find_personal_data(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, spans in zip(actual, expected, strict=True):
        assert [
            (span.kind, span.start, span.end)
            for span in row.personal_data
            if span.kind in PATTERNS
        ] == spans


def test_quasi_identifiers_are_generalised_or_removed(spark):
    cases = {
        # Wexford co-occurs only with this address, but many words share its initial.
        "write to Wexford at w@mail.example": "write to w* at [EMAIL]",
        # Quill has a unique initial, so even the initial would disclose the phone number.
        "write to Quill at +1 555 010 9999": "write to [REMOVED] at [PHONE]",
        "write to ADA LOVE at home": "write to [PROTECTED] at home",
        "write to me at home": "write to me at home",
        None: "",
    }
    texts = [*cases, *["write to me at home"] * 20]
    conflicting_cols = ("row", "spans", "places", "text_key")
    df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]),
        *conflicting_cols,
        "sanitised",
    )
    result_df = find_personal_data(df, RedactionPolicy(protected=["Ada Love"]))
    assert result_df.columns == [
        "doc_id",
        "text",
        *conflicting_cols,
        "personal_data",
        "sanitised",
    ]
    assert_rows_equal(
        result_df.select("text", "sanitised"), [(text, cases[text]) for text in texts]
    )


def test_term_cooccurring_with_entity_in_many_passages_is_masked_globally(spark):
    fillers = ["hi", "ok", "so", "now", "then", "here", "we", "too"]
    texts = [f"{filler} Tanglewood t@mail.example" for filler in fillers]
    texts += ["Hollybush h@mail.example"] * 8 + [" ".join(fillers)] * 100
    documents = [*enumerate(texts), (-1, "Tanglewood and Hollybush")]
    result_df = find_personal_data(make_documents(spark, documents))
    assert result_df.filter("doc_id = -1").first().sanitised == "t* and Hollybush"


def test_term_from_duplicated_passage_is_masked_only_when_entity_is_present(spark):
    texts = ["Hollybush h@mail.example"] * 20 + ["hello there"] * 100 + ["Hollybush"]
    result_df = find_personal_data(make_documents(spark, enumerate(texts)))
    assert {row.sanitised for row in result_df.collect()} == {
        "h* [EMAIL]",
        "hello there",
        "Hollybush",
    }


def test_quasi_identifiers_are_detected_at_any_distance_from_entity(spark):
    filler = "and so on " * 50
    cases = {
        f"Wexford {filler}w@mail.example": f"[REMOVED] {filler}[EMAIL]",
        "4111 1111 1111 1111 exp 12/27 Jane Quill": "[CARD] exp 12/27 [REMOVED] [REMOVED]",
    }
    texts = [*cases, *[f"{filler}exp 12/27"] * 20]
    result_df = find_personal_data(make_documents(spark, enumerate(texts)))
    assert_rows_equal(
        result_df.select("text", "sanitised"),
        [(text, cases.get(text, text)) for text in texts],
    )


@pytest.mark.parametrize("max_disclosure", [0.63, 0.9])
def test_quasi_identifier_spans_match_brute_force_scoring(spark, max_disclosure):
    rng, texts = random.Random(8), []
    for person_id in rng.choices(range(25), range(1, 26), k=200):
        words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(12)]
        identifiers = [
            f"name{person_id}",
            f"p{person_id}@mail.example 10.0.0.{person_id}",
            f"q{person_id}@b.example",
        ]
        words += [word for word in identifiers if rng.random() < 0.7]
        texts += [" , ".join(rng.sample(words, len(words)))] * rng.choice([1, 1, 3])
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    mask_globally = defaultdict(bool)
    for doc_id, text in enumerate(texts):
        for term in re.findall(r"\w+", text):
            docs_by_term[term].add(doc_id)
        for _, start, end in find_expected_spans(text):
            docs_by_entity[text[start:end]].add(doc_id)
    for (term, term_docs), entity_docs in product(
        docs_by_term.items(), docs_by_entity.values()
    ):
        shared_docs, self_information = term_docs & entity_docs, log(
            len(texts) / len(entity_docs)
        )
        if (
            shared_docs
            and self_information + log(len(shared_docs) / len(term_docs))
            >= max_disclosure * self_information
        ):
            mask_globally[term] |= len({texts[doc_id] for doc_id in shared_docs}) >= 3

    policy = RedactionPolicy(max_disclosure=max_disclosure)
    for row in find_personal_data(
        make_documents(spark, enumerate(texts)), policy
    ).collect():
        entities = find_expected_spans(row.text)
        assert [
            (span.start, span.end)
            for span in row.personal_data
            if span.kind == "revealing"
        ] == [
            term.span()
            for term in re.finditer(r"\w+", row.text)
            if term[0] in mask_globally and (entities or mask_globally[term[0]])
            if not any(
                start <= term.start() and term.end() <= end
                for _, start, end in entities
            )
        ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents(spark, [])).isEmpty()
