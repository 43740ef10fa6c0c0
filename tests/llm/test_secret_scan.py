"""Test secret scanning against reference regexes and on random keys and placeholders."""

import random
import re
import string
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from marketloom.llm.secret_scan import (
    MIN_NOVELTY,
    PATTERN_KINDS,
    SecretScanner,
    find_secrets,
    frequent_identifiers,
    redact_secrets,
    secret_spans,
)
from tests.comparing import assert_rows_equal
from tests.llm.building import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

# All credentials in this file are synthetic test data.
FRAGMENTS = [
    *"\"' :=\né😀x",
    "Token",
    "API_KEY",
    "paſſwd",
    "AKIA",
    "ABCDEFGH",
    "0123456789ab",
]
CONTEXTS = [
    'signing_key = "{}"',
    "Authorization: Bearer {}",
    "postgres://app:{}@db.example/shop",
    "the passphrase is {} for now",
]
ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = {
    "assign": (ASSIGNMENT, 6),
    "access": (r"()(AKIA[A-Z0-9]+)", 20),
    "hex": (r"()([0-9a-f]+)", 24),
}


def find_expected_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_reports_secrets_in_supplied_documents_without_flagging_clean_text(
    spark, supplied
):
    data_dir, expected = supplied("sf0.01"), []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans = find_expected_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_rows_equal(secret_spans(spark, data_dir), expected)


def test_spans_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1000)),
    ]
    result_df = find_secrets(
        with_conflicting_columns(make_documents(spark, enumerate(texts)), "secrets")
    )
    for row in result_df.collect():
        assert [
            span[:3] for span in row.secrets if span.kind != "novel"
        ] == find_expected_spans(row.text)


@pytest.mark.parametrize("context", CONTEXTS)
def test_flags_random_keys_and_ignores_placeholders(context):
    rng = random.Random(13)
    scanner = SecretScanner()
    start = context.index("{")
    for length in range(16, 100):
        key = "7" + "".join(
            rng.choices(string.ascii_letters + string.digits, k=length - 1)
        )
        (finding,) = scanner.scan(context.format(key))
        assert finding[:3] == ("novel", start, start + length)
    for placeholder in (
        "YOUR_ACCESS_TOKEN_GOES_HERE",
        "x" * 31 + "1",
        "default_credentials_1",
    ):
        assert scanner.scan(context.format(placeholder)) == []


@pytest.mark.parametrize("context", CONTEXTS)
@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_letters])
def test_long_values_without_digits_are_classified_by_novelty_only(context, letters):
    rng = random.Random(14)
    scanner = SecretScanner()
    start = context.index("{")
    for length in range(16, 100):
        text, end = (
            context.format("".join(rng.choices(letters, k=length))),
            start + length,
        )
        is_novel = scanner.novelty(text, start, end) >= MIN_NOVELTY
        assert [span[:3] for span in scanner.scan(text)] == [
            ("novel", start, end)
        ] * is_novel
    for key in ("qzvkxjwpfhbtmgrd", "qZvKxJwP!#$%^&*~"):
        (finding,) = scanner.scan(context.format(key))
        assert finding[:3] == ("novel", start, start + len(key))


@pytest.mark.parametrize(
    "lead", ["token authentication_token ", "auth:\n  signingpassphrase = "]
)
def test_detects_key_after_long_identifier(lead):
    key = "Zq8vLm2Xr5Tb9Kw4"
    findings = SecretScanner().scan(lead + key)
    assert [finding.end - finding.start for finding in findings] == [len(key)]


def test_ignores_identifiers_seen_in_surrounding_code_or_corpus(spark):
    name = "jwks_xfwd_qzvk_pbkdf"
    line = f"signing_key = {name}"
    corpus = [(1, f"({name}) k3yword")] * 20 + [(2, "rarely")]
    identifiers = frequent_identifiers(make_documents(spark, corpus))
    assert identifiers == [name]
    assert SecretScanner().scan(line)
    assert not SecretScanner(identifiers).scan(line)
    assert not SecretScanner().scan(f"import jwksXfwdQzvkPbkdf\n{line}")


def test_redaction_masks_secrets_and_preserves_other_content(spark):
    cases = [
        (text, text)
        for text in (*EDGE_CASE_TEXTS, "Zq8vLm2Xr5Tb9Kw4 without any context")
    ]
    cases += [(f"😀 token={'ab12' * 8}; done", "😀 [REDACTED]; done")] * 2
    cases.append(("é password: hunter22 " * 5000, "é [REDACTED] " * 5000))
    df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text, _ in cases]), "secrets"
    )
    assert_rows_equal(
        redact_secrets(df), [(None, redacted, "secrets") for _, redacted in cases]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert redact_secrets(empty_df, frequent_identifiers(empty_df)).collect() == []
