"""Detect personal data (PII) and the terms that could reveal it after masking.

Regular expressions match the protected entities: email and IP addresses, card and phone numbers,
and any caller-supplied phrases. Following Sánchez and Batet (2016), a term's disclosure risk is
its pointwise mutual information with an entity, relative to the entity's information content.
In terms of document counts, for a corpus of N documents::

    disclosure = log(N * together / (with_term * with_entity)) / log(N / with_entity)

A high-risk term is generalised, or removed if its generalisation is also high-risk.

All three counts are document frequencies. Two optimisations reduce the number of pairs without
changing the result: entities that occur in the same documents are scored once, and a term is not
paired with an entity if it is too frequent to disclose it. All steps use built-in Spark functions.

Null texts are treated as empty and have no spans. Texts are not truncated. Duplicate rows are
counted separately and get identical results, regardless of id. Spans may overlap, with ties broken
by the order of ``KINDS``. A term inside an entity is masked with it and gets no separate span.
Output columns overwrite columns of the same name. Empty input returns no rows.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.arrays import let, prefix_scan
from marketloom.llm.spans import (
    locate,
    find_matches,
    replace_spans,
    span_summary_columns,
)
from marketloom.llm.tables import (
    pack_row,
    read_table,
    materialise_with_broadcast_hint,
    text_or_empty,
    unpack_row,
)
from marketloom.operators.joins import lookup_join
from marketloom.runtime import materialize

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "protected", "revealing")
REMOVED = "[REMOVED]"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = _TERM_CHARACTER + "+"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic
# runtime and stack overflows on long runs of digits or letters.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Prefilter on a character that every match must contain, which is much cheaper than the regex.
_REQUIRED_CHARACTERS = {"email": "@", "phone": "+"}


def initial(term: Column) -> Column:
    """Mask all but the first character of a term, as is common for names and postal codes."""
    return F.concat(F.substring(term, 1, 1), F.lit("*"))


class RedactionPolicy(NamedTuple):
    """Settings for what to redact and how strictly.

    ``protected`` lists phrases to mask case-insensitively, in addition to the built-in patterns.
    A term co-occurs with every entity in its document, and is masked if its disclosure risk is at
    least ``max_disclosure``. In documents without entities, it is masked only if it co-occurs in
    at least ``min_contexts`` differently worded documents, since duplicates add no evidence.
    ``generalise`` maps a lowercase term to a broader one, or to null if there is none.
    """

    protected: Sequence[str] = ()
    max_disclosure: float = 0.9
    min_contexts: int = 3
    generalise: Callable[[Column], Column] = initial


DEFAULT_POLICY = RedactionPolicy()


def find_personal_data(
    documents: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``personal_data`` spans (``start, end, kind, replacement``) and the ``sanitised`` text.

    The sanitised text replaces each entity with its kind, such as ``[EMAIL]``, and each revealing
    term with its generalisation or ``[REMOVED]``.
    """
    text = F.col("text")
    texts = documents.select(text_or_empty().alias("text"))
    texts_with_entities = materialize(
        texts.filter(F.size(_find_entities(text, policy)) > 0).select(
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64(_extract_terms(text)).alias("context"),
            "text",
        )
    )
    terms = materialize(_revealing_terms(texts, texts_with_entities, policy))
    positions = (
        _term_positions(texts_with_entities, terms.filter(~F.col("everywhere")))
        .union(_term_positions(texts, terms.filter("everywhere")))
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("number", "replacement")).alias("places"))
    )
    keyed = pack_row(documents, text=text_or_empty()).withColumn(
        "text_key", F.sha1(text)
    )
    with_spans = lookup_join(
        keyed, materialise_with_broadcast_hint(positions), "text_key"
    ).withColumn("spans", _all_spans(policy))
    spans = F.col("spans")
    masked = replace_spans(text, spans, lambda span: span["replacement"])
    sanitised = F.when(F.size(spans) > 0, masked).otherwise(text)
    return unpack_row(with_spans, personal_data=spans, sanitised=sanitised)


def personal_data_spans(
    spark: SparkSession,
    corpus: str,
    max_disclosure: float = DEFAULT_POLICY.max_disclosure,
) -> DataFrame:
    """Summarise the location and amount of personal data and revealing terms in each document."""
    documents = read_table(spark, corpus, "documents").select("doc_id", "text")
    with_spans = find_personal_data(
        documents, RedactionPolicy(max_disclosure=max_disclosure)
    )
    return with_spans.select(
        "doc_id",
        *span_summary_columns(F.col("personal_data"), PATTERN_KINDS, "revealing"),
    )


def _revealing_terms(
    texts: DataFrame, texts_with_entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``term, replacement, everywhere`` for terms at high risk of disclosing an entity."""
    n_texts = texts.count()
    information_content = F.log(F.lit(n_texts) / F.col("with_entity"))
    # Since together <= with_entity, a term in more documents than this cannot reach the threshold.
    max_doc_frequency = F.ceil(
        F.col("with_entity") * F.exp((1 - policy.max_disclosure) * information_content)
    )
    mentions = materialize(_entity_mentions(texts_with_entities, policy))
    unique_mentions = materialize(
        _deduplicate_by_document_set(mentions).withColumn("reach", max_doc_frequency)
    )
    doc_frequencies = (
        texts.select(
            F.explode(
                _terms_with_generalisations(_extract_terms(F.col("text")), policy)
            ).alias("form")
        )
        .groupBy("form")
        .agg(F.count("*").alias("with_term"))
    )
    forms = texts_with_entities.select(
        "row",
        F.explode(
            _terms_with_generalisations(_extract_terms(F.col("text")), policy)
        ).alias("form"),
    )
    rare_forms = doc_frequencies.filter(
        F.col("with_term") <= (unique_mentions.select(F.max("reach")).first()[0] or 0)
    )
    cooccurrences = (
        lookup_join(forms, rare_forms, "form", "inner")
        .join(unique_mentions, "row")
        .filter(F.col("with_term") <= F.col("reach"))
        .groupBy("form", "entity", "with_term", "with_entity")
        .agg(
            F.count("*").alias("together"),
            F.count_distinct("context").alias("contexts"),
        )
    )

    mutual_information = information_content + F.log(
        F.col("together") / F.col("with_term")
    )
    occurs_without_entity = F.col("together") < F.col("with_term")
    risky_forms = materialize(
        cooccurrences.filter(
            mutual_information >= policy.max_disclosure * information_content
        )
        .filter(information_content > 0)
        .groupBy("form")
        .agg(
            F.bool_or(
                occurs_without_entity & (F.col("contexts") >= policy.min_contexts)
            ).alias("everywhere")
        )
    )
    term = F.col("term")
    terms = risky_forms.filter(~F.col("form").startswith(" ")).withColumnRenamed(
        "form", "term"
    )
    removals = risky_forms.select("form", F.lit(REMOVED).alias("removal"))
    with_removals = lookup_join(
        terms.withColumn("form", _generalise_term(term, policy)), removals, "form"
    )
    replacement = F.coalesce("removal", policy.generalise(term), F.lit(REMOVED))
    return with_removals.select("term", replacement.alias("replacement"), "everywhere")


def _entity_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``row, context, entity``, with one row per document and distinct entity hash."""

    def hash_entity(match: Column) -> Column:
        digits = F.when(match["kind"].isin("card", "phone"), _digits(match["value"]))
        return F.xxhash64(match["kind"], F.coalesce(digits, F.lower(match["value"])))

    entities = F.array_distinct(
        F.transform(_find_entities(F.col("text"), policy), hash_entity)
    )
    return texts.select("row", "context", F.explode(entities).alias("entity"))


def _deduplicate_by_document_set(mentions: DataFrame) -> DataFrame:
    """Keep one entity's mentions per distinct document set, adding the ``with_entity`` count."""
    row_set_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in range(2)]
    representatives = (
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("with_entity"),
            F.array(*row_set_hashes).alias("rows_digest"),
        )
        .groupBy("with_entity", "rows_digest")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup_join(mentions, representatives.drop("rows_digest"), "entity", "inner")


def _term_positions(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``text_key, number, replacement`` for each occurrence of ``terms`` in the texts."""
    keyed = texts.select(F.sha1("text").alias("text_key"), "text")
    words = keyed.select(
        "text_key", F.posexplode(_extract_terms(F.col("text"))).alias("number", "term")
    )
    replacements = materialise_with_broadcast_hint(terms.select("term", "replacement"))
    return lookup_join(words, replacements, "term", "inner").drop("term")


def _all_spans(policy: RedactionPolicy) -> Column:
    """Return sorted spans for the entities in ``text`` and the revealing terms at ``places``."""

    def build_span(match: Column, kind: Column, replacement: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            F.array_position(F.lit(list(KINDS)), kind).alias("rank"),
            match["end"].alias("end"),
            kind.alias("kind"),
            replacement.alias("replacement"),
        )

    def build_term_spans(words: Column) -> Column:
        return F.transform(
            "places",
            lambda x: build_span(
                words[x["number"]], F.lit("revealing"), x["replacement"]
            ),
        )

    def drop_nested_terms(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda x, i: (x["kind"] != "revealing")
                | (x["end"] > F.zeroifnull(F.get(max_ends, i - 1))),
            )

        return let(filter_by_end, prefix_scan(spans["end"], F.greatest))

    entity_spans = F.transform(
        _find_entities(F.col("text"), policy),
        lambda x: build_span(
            x, x["kind"], F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))
        ),
    )
    term_spans = F.when(
        F.isnotnull("places"),
        let(build_term_spans, locate(F.col("text"), _TERM_PATTERN)),
    )
    sorted_spans = F.sort_array(F.concat(entity_spans, term_spans.otherwise(F.array())))
    return F.transform(
        let(drop_nested_terms, sorted_spans), lambda x: x.dropFields("rank")
    )


def _find_entities(text: Column, policy: RedactionPolicy) -> Column:
    """Return all valid entity matches as ``locate`` structs with an added ``kind`` field."""
    patterns = dict(_PATTERNS)
    if phrases := sorted(filter(None, policy.protected), key=len, reverse=True):
        alternation = "|".join(map(re.escape, phrases))
        patterns["protected"] = (
            f"(?iu)(?<!{_TERM_CHARACTER})(?:{alternation})(?!{_TERM_CHARACTER})"
        )

    def find_by_kind(kind: str, pattern: str) -> Column:
        valid = F.filter(
            locate(text, pattern), lambda match: _is_valid(kind, match["value"])
        )
        labelled = F.transform(
            valid, lambda match: match.withField("kind", F.lit(kind))
        )
        has_match = text.contains(_REQUIRED_CHARACTERS.get(kind, "")) & text.rlike(
            pattern
        )
        return F.when(has_match, labelled).otherwise(F.array())

    return F.concat(
        *[find_by_kind(kind, pattern) for kind, pattern in patterns.items()]
    )


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled_digit_sums = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    weighted = F.transform(
        F.split(F.reverse(digits), "").cast("array<int>"),
        lambda digit, i: F.when(i % 2 == 1, doubled_digit_sums[digit]).otherwise(digit),
    )
    return F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _extract_terms(text: Column) -> Column:
    return F.transform(find_matches(text, _TERM_PATTERN), lambda term: F.lower(term))


def _terms_with_generalisations(terms: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct terms and their distinct generalisations, to count both in one pass."""

    def append_generalisations(distinct_terms: Column) -> Column:
        generalisations = F.transform(
            distinct_terms, lambda term: _generalise_term(term, policy)
        )
        return F.concat(distinct_terms, F.array_distinct(generalisations))

    return let(append_generalisations, F.array_distinct(terms))


def _generalise_term(term: Column, policy: RedactionPolicy) -> Column:
    """Return a term's generalisation, marked with a leading space, which no term can have."""
    return F.concat(F.lit(" "), policy.generalise(term))
