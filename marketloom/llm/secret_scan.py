"""Detect credentials in text using regex patterns and compression-based scoring.

Three patterns match assignments, access keys and long hexadecimal strings. Any other string in a
sensitive context is a candidate, scored by how many bytes it adds when compressed with the
surrounding text. Compression uses a Zstandard dictionary of identifiers from common code and the
corpus, so names and placeholders compress well. Incompressible candidates are reported.

Null text is treated as empty and has no findings. Texts are scanned in full, and rows are
processed independently. Findings may overlap; ties are broken by the order of ``KINDS``. Output
columns overwrite existing columns of the same name. Empty input produces no rows.
"""

import random
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.batches import sliced_udf
from marketloom.llm.spans import replace_spans, span_summary_columns
from marketloom.llm.tables import read_table, text_or_empty
from marketloom.llm.words import Terms, count_terms

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")
MIN_NOVELTY = 0.6
CONTEXT_CHARACTERS = 256

# Common words in identifiers and placeholders in code and configuration.
COMMON_IDENTIFIERS = """
    access account admin api application auth authentication authorization bearer cache
    certificate change client config configuration connection context credentials current data
    database default demo development dummy encryption environ environment example fake file
    generate getenv goes hash header here insert local login manager name none null options
    parameter password path placeholder private process production provider public random redacted
    refresh replace request required response sample secret secure server service session settings
    signing staging storage string test this token undefined user username value variable your
""".split()
# Character sequences used as placeholder keys in examples.
FILLERS = ("abcdefghijklmnopqrstuvwxyz", "01234567890")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

# Sensitive context patterns. Each has one capture group: the candidate. A candidate that may be
# a plain word is matched with a lookahead, since it can also be the next candidate's context.
_SENSITIVE_WORD_PATTERN = (
    r"(?:pass(?:w|phrase)|pwd|secret|token|credential|auth(?!or(?!i[sz]ation))|key)"
)
_VALUE_CHARACTER = r"[A-Za-z0-9+/_.=~!@#$%^&*-]"
_LONG_VALUE_PATTERN = rf"{_VALUE_CHARACTER}{{16,}}+"
_CONTEXT_PATTERNS = {
    "assigned": rf"""(?i:{_SENSITIVE_WORD_PATTERN})[\w.-]{{0,32}}+["'\]]*+\s*+(?:=>|:=|[:=>])\s*+["'`]?+"""
    rf"(?=({_VALUE_CHARACTER}{{10,}}+))(?:(?![A-Z]?[a-z]*+[.!]*+(?!{_VALUE_CHARACTER}))\1|(?={_LONG_VALUE_PATTERN}))",
    "mentioned": rf"(?i:{_SENSITIVE_WORD_PATTERN}|bearer|basic)\w{{0,8}}+"
    r"(?:[ :]++[A-Za-z]{1,8}+\b){0,3}"
    rf"""[ :(]++["'`]?+(?={_LONG_VALUE_PATTERN}|{_VALUE_CHARACTER}*[0-9])"""
    rf"(?=({_VALUE_CHARACTER}{{11,}}[\w=]|{_LONG_VALUE_PATTERN}))",
    "in a URL": r"://[^\s:/@]{0,64}+:([^\s/@]{8,}+)@",
    "vendor prefix": r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|hf_|AIza|eyJ)"
    r"[\w.-]{15,}\w)",
    "key block": r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=]{16,}+(?:\r?\n[A-Za-z0-9+/=]++)*+)",
}
_CANDIDATE_PATTERNS = [
    re.compile(pattern, re.ASCII) for pattern in _CONTEXT_PATTERNS.values()
]

# Every pattern above requires one of these substrings, which Arrow finds much faster than Python.
_PREFILTER_PATTERN = (
    r"(?i:pass[wp]|pwd|secret|token|credential|auth|key|bearer|basic)|://|AKIA|[0-9a-f]{24}"
    r"|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|hf_|AIza|eyJ"
)
_IDENTIFIER_PATTERN = r"^[A-Za-z_]{5,40}$"
_COMPRESSION_LEVEL = 19
_LONG_KEY_CHARACTERS = 64
# Shuffled letters yield no matches but prime the entropy coder with identifier letter frequencies.
_LETTERS = "".join(COMMON_IDENTIFIERS).encode()
_COMPRESSION_PREFIX = bytes(random.Random(0).sample(_LETTERS, len(_LETTERS)))
_CAPITALISED_WORD_PATTERN = re.compile(rb"[A-Z][a-z]{2,}|(?<![a-z])[A-Z]{2,}(?![a-z])")


class Finding(NamedTuple):
    """A span in code points (end exclusive) and its marginal compressed bytes per character."""

    kind: str
    start: int
    end: int
    novelty: float


class SecretScanner:
    """Scans individual texts for secrets."""

    def __init__(
        self, identifiers: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
    ):
        # Put the most frequent words at the end of the dictionary, where references are cheapest.
        content = _normalise_identifiers(
            "_".join([*reversed(identifiers), *FILLERS, *COMMON_IDENTIFIERS])
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_content_size=False
        ).compress
        self._min_novelty = min_novelty

    def scan(self, text: str) -> list[Finding]:
        """Return findings sorted by start offset, skipping candidates that are already covered."""
        findings = [
            Finding(kind, *match.span(), self.novelty(text, *match.span()))
            for kind, match in _pattern_matches(text)
        ]
        covered = bytearray(len(text))
        for _, start, end, _ in findings:
            covered[start:end] = b"\1" * (end - start)
        for pattern in _CANDIDATE_PATTERNS:
            for start, end in (match.span(1) for match in pattern.finditer(text)):
                if all(covered[start:end]):
                    continue
                if (novelty := self.novelty(text, start, end)) >= self._min_novelty:
                    findings.append(Finding("novel", start, end, novelty))
                    covered[start:end] = b"\1" * (end - start)
        return sorted(
            findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds to its context.

        Copies of the span are removed from the context so that repetition cannot lower its score.
        The compressor adapts to the alphabet of a long span, so the denominator is capped at the
        length of a long key.
        """
        candidate = text[start:end]
        preceding = text[max(0, start - CONTEXT_CHARACTERS) : start]
        surrounding = (text[end : end + CONTEXT_CHARACTERS] + preceding).replace(
            candidate, ""
        )
        context = _COMPRESSION_PREFIX + _normalise_identifiers(surrounding)
        added_bytes = len(
            self._compress(context + _normalise_identifiers(candidate))
        ) - len(self._compress(context))
        return added_bytes / min(len(candidate), _LONG_KEY_CHARACTERS)


def frequent_identifiers(
    documents: DataFrame, limit: int = 4096, min_count: int = 20
) -> list[str]:
    """Return the most frequent identifiers in the corpus for the compression dictionary.

    Strings containing digits are excluded to keep widely copied keys out of the dictionary.
    """
    counts = count_terms(documents, _extract_identifiers).filter(
        F.col("count") >= min_count
    )
    return [
        row.term
        for row in counts.orderBy(F.desc("count"), "term").limit(limit).collect()
    ]


def find_secrets(
    documents: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Add a ``secrets`` column with each text's findings as an array of ``Finding`` structs."""
    scan_udf = _make_scanner_udf(documents.sparkSession, identifiers, min_novelty)
    return documents.withColumn("secrets", scan_udf(text_or_empty()))


def redact_secrets(
    documents: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each group of overlapping findings with ``mask``, leaving other rows unchanged."""
    secrets = _make_scanner_udf(documents.sparkSession, identifiers, min_novelty)(
        text_or_empty()
    )
    masked = replace_spans(text_or_empty(), secrets, lambda _: F.lit(mask))
    original = F.col("text").cast("string")
    return documents.withColumn(
        "text", F.when(F.size(secrets) > 0, masked).otherwise(original)
    )


def secret_spans(
    spark: SparkSession, corpus: str, min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Return each document's credential spans and their counts by kind."""
    documents = read_table(spark, corpus, "documents")
    scanned = find_secrets(documents, frequent_identifiers(documents), min_novelty)
    return scanned.select(
        "doc_id", *span_summary_columns(F.col("secrets"), PATTERN_KINDS, "novel")
    )


def _make_scanner_udf(
    spark: SparkSession, identifiers: Sequence[str], min_novelty: float
) -> Callable[[Column], Column]:
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "novelty": pa.float64(),
    }

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(identifiers, min_novelty)
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
        ).to_pylist()
        findings = [scanner.scan(text) if text else [] for text in prefiltered]
        return pa.array(findings, pa.list_(pa.struct(fields)))

    return sliced_udf(
        spark,
        scan_batch,
        "array<struct<kind:string, start:int, end:int, novelty:double>>",
    )


def _pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", match
    for kind, pattern in _KEY_PATTERNS.items():
        yield from ((kind, match) for match in pattern.finditer(text))


def _normalise_identifiers(text: str) -> bytes:
    """Normalise ``API_KEY`` and ``apiKey`` to one form. Irregular case is kept and scores higher."""
    lowercased = _CAPITALISED_WORD_PATTERN.sub(
        lambda match: match[0].lower(), text.encode()
    )
    return lowercased.translate(None, b"_.-")


def _extract_identifiers(texts: pa.Array) -> Terms:
    words = Terms.of(pc.ascii_split_whitespace(texts))
    tokens = Terms.of(pc.split_pattern_regex(words.distinct, r"[^\pL\pN_]+"))
    identifiers = tokens.distinct.filter(
        pc.match_substring_regex(tokens.distinct, _IDENTIFIER_PATTERN)
    )
    return words.expand(tokens.within(identifiers))
