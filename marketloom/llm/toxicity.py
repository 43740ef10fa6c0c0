"""Score document toxicity using ordinal regression on sparse text features.

The features are words and their stems, so inflected forms of an insult are also matched. Spark
counts them over the labelled examples and selects those correlated with the grade. A regression
fitted on these features then scores any number of documents in one pass without a shuffle.

Null text is treated as empty, and text without words is always clean. Texts are not truncated.
Rows are scored independently, regardless of id. Output columns overwrite existing columns of the
same name. Empty input produces no rows.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.batches import (
    map_slices,
    offsets,
    sizes,
    sliced_udf,
    make_struct_array,
)
from marketloom.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from marketloom.llm.tables import (
    read_table,
    materialise_with_broadcast_hint,
    text_or_empty,
)
from marketloom.llm.words import Terms, split_words
from marketloom.operators.joins import lookup_join, deduplicate_by_key
from marketloom.runtime import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Thresholds on the fraction of abusive words that separate mild, strong and severe toxicity.
SEVERITY_SHARES = (0.05, 0.1)
# Below 0.5 because keeping a toxic text costs more than dropping a clean one.
CUTOFF = 0.3

_NON_ALPHANUMERIC_PATTERN = r"[^\pL\pM\pN]+"
_STEM_MARK = "-"
_MIN_EXAMPLES_PER_TERM = 3
_MIN_EFFECT, _MIN_DEVIATIONS = 0.25, 4.0
_ABUSIVE_TERM_PRECISION = 0.8
_PADDING_WORDS = 20
_LASSO, _RIDGE = 0.3, 0.01
_RESULT_TYPES = {
    "severity": "double",
    "grade": "int",
    "toxic_probability": "double",
    "toxic": "boolean",
}


class ToxicityModel(NamedTuple):
    """The feature vocabulary, the grade for each ordinal level, and the fitted regression."""

    terms: pa.Array
    grades: np.ndarray
    regression: OrdinalModel


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    severity_shares: Sequence[float] = SEVERITY_SHARES,
    max_examples: int = 50_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a label, where 0 is clean and higher is more toxic.

    Binary labels are expanded into grades: a toxic text gains one grade for each threshold in
    ``severity_shares`` that its fraction of abusive words reaches. Pass ``()`` to keep two grades.

    Training uses at most ``max_examples`` distinct texts, sampled by id hash, and ``max_terms``
    features. Null labels are ignored, and conflicting labels resolve to the highest.
    If no label is above 0, the model classifies everything as clean.
    """
    examples = materialize(
        _training_examples(documents, labels, label_col, max_examples)
    )
    term_stats = _select_informative_terms(examples, max_terms)
    terms = term_stats["term"].combine_chunks()
    term_counts, word_counts, grades = _collect_counts(examples, terms)
    if grades.max(initial=0) == 1:
        is_whole_word = ~pc.ends_with(terms, _STEM_MARK).to_numpy(zero_copy_only=False)
        is_abusive = is_whole_word & (
            term_stats["mean_grade"].to_numpy() >= _ABUSIVE_TERM_PRECISION
        )
        abusive_shares = term_counts.row_sums(is_abusive) / np.maximum(word_counts, 1)
        grades = grades * (
            1 + np.searchsorted(severity_shares, abusive_shares, side="right")
        )
    distinct_grades = np.union1d([0], grades)
    levels = np.searchsorted(distinct_grades, grades)
    regression = fit_ordinal(
        _build_features(term_counts, word_counts),
        levels,
        len(distinct_grades),
        _LASSO,
        _RIDGE,
    )
    is_nonzero = regression.weights != 0
    return ToxicityModel(
        terms.filter(is_nonzero),
        distinct_grades,
        regression._replace(weights=regression.weights[is_nonzero]),
    )


def grade_toxicity(
    documents: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Add the ``severity``, ``grade``, ``toxic_probability`` and ``toxic`` columns.

    ``severity`` is the expected grade and ``grade`` is the median. A document is toxic when
    the probability of a grade above 0 exceeds ``cutoff``.
    """
    prediction = _toxicity_column(documents.sparkSession, model, cutoff)
    return documents.withColumns({name: prediction[name] for name in _RESULT_TYPES})


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Filter out rows that ``grade_toxicity`` classifies as toxic, leaving the rest unchanged."""
    return documents.filter(
        ~_toxicity_column(documents.sparkSession, model, cutoff)["toxic"]
    )


def corpus_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents of a corpus."""
    return train_toxicity_model(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "labels")
    )


def toxicity_grades(
    spark: SparkSession, corpus: str, cutoff: float = CUTOFF
) -> DataFrame:
    """Return the toxicity scores and ``toxic`` flag for every document."""
    documents = read_table(spark, corpus, "documents")
    graded = grade_toxicity(documents, corpus_toxicity_model(spark, corpus), cutoff)
    return graded.select("doc_id", *_RESULT_TYPES)


def _training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample ``text, grade`` examples, deduplicated by text so copies do not bias term statistics."""
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("grade")
    ).filter("grade >= 0")
    sampled_labels = (
        deduplicate_by_key(valid_labels, "doc_id", "grade")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    labelled = lookup_join(
        texts, materialise_with_broadcast_hint(sampled_labels), "doc_id", "inner"
    )
    return deduplicate_by_key(
        deduplicate_by_key(labelled, "doc_id", "text", "grade"), "text", "grade"
    )


def _select_informative_terms(examples: DataFrame, limit: int) -> pa.Table:
    """Return ``term, mean_grade`` for the terms most significantly associated with the grade.

    In a large sample, even a common word's small effect is significant. Such terms make the matrix
    denser while adding little signal, so a minimum effect size is also required.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize_words(batch["text"])
        terms = words.expand(_with_stems(words.distinct))
        text_indices, codes, _ = terms.frequencies()
        n_terms = len(terms.distinct)
        grades = batch["grade"].to_numpy()[text_indices]
        return pa.record_batch(
            {
                "term": terms.distinct,
                "texts": np.bincount(codes, minlength=n_terms),
                "grades": np.bincount(codes, grades, n_terms).astype(np.int64),
            }
        )

    mean, stddev = examples.select(F.avg("grade"), F.stddev_pop("grade")).first()
    effect_size = F.abs(F.col("mean_grade") - F.lit(mean)) / (stddev or 1.0)
    z_score = effect_size * F.sqrt("texts")
    return (
        map_slices(examples, aggregate_batch, "term string, texts long, grades long")
        .groupBy("term")
        .agg(
            F.sum("texts").alias("texts"),
            (F.sum("grades") / F.sum("texts")).alias("mean_grade"),
        )
        .filter(F.col("texts") >= _MIN_EXAMPLES_PER_TERM)
        .filter((effect_size >= _MIN_EFFECT) & (z_score >= _MIN_DEVIATIONS))
        .orderBy(z_score.desc(), "term")
        .limit(limit)
        .toArrow()
    )


def _collect_counts(
    examples: DataFrame, terms: pa.Array
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the examples' term counts, word counts and grades in a deterministic order."""

    def count_batch(texts: pa.Array) -> pa.Array:
        term_counts, word_counts = _count_terms(texts, terms)
        row_offsets = offsets(np.bincount(term_counts.rows, minlength=len(texts)))
        return make_struct_array(
            words=word_counts,
            columns=pa.ListArray.from_arrays(
                row_offsets, term_counts.columns.astype(np.int32)
            ),
            counts=pa.ListArray.from_arrays(
                row_offsets, term_counts.values.astype(np.int32)
            ),
        )

    schema = "words long, columns array<int>, counts array<int>"
    counts_struct = sliced_udf(examples.sparkSession, count_batch, schema)(
        "text"
    ).alias("counted")
    counts_df = examples.select(
        F.xxhash64("text").alias("order"), "grade", counts_struct
    )
    table = counts_df.select("order", "grade", "counted.*").toArrow().sort_by("order")
    columns = table["columns"].combine_chunks()
    counts = table["counts"].combine_chunks()
    matrix = SparseMatrix(
        (len(table), len(terms)),
        np.repeat(np.arange(len(table)), sizes(columns)),
        columns.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    )
    return matrix, table["words"].to_numpy(), table["grade"].to_numpy()


def _toxicity_column(
    spark: SparkSession, model: ToxicityModel, cutoff: float
) -> Column:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    return sliced_udf(spark, partial(_grade_texts, model, cutoff), schema)(
        text_or_empty()
    )


def _grade_texts(model: ToxicityModel, cutoff: float, texts: pa.Array) -> pa.Array:
    term_counts, word_counts = _count_terms(texts, model.terms)
    probabilities = model.regression.probabilities(
        _build_features(term_counts, word_counts)
    )
    probabilities[word_counts == 0] = model.grades == 0
    return make_struct_array(
        severity=probabilities @ model.grades,
        grade=model.grades[(probabilities.cumsum(axis=1) < 0.5).sum(axis=1)].astype(
            np.int32
        ),
        toxic_probability=1 - probabilities[:, 0],
        toxic=1 - probabilities[:, 0] > cutoff,
    )


def _build_features(term_counts: SparseMatrix, word_counts: np.ndarray) -> SparseMatrix:
    """Return the square root of each term's frequency per 100 words, smoothed for short texts."""
    rates = 100 * term_counts.values / (word_counts[term_counts.rows] + _PADDING_WORDS)
    return term_counts._replace(values=np.sqrt(rates))


def _count_terms(texts: pa.Array, terms: pa.Array) -> tuple[SparseMatrix, np.ndarray]:
    words = _tokenize_words(texts)
    matched_terms = words.expand(_with_stems(words.distinct).within(terms))
    return (
        SparseMatrix((len(texts), len(terms)), *matched_terms.frequencies()),
        words.lengths,
    )


def _tokenize_words(texts: pa.Array) -> Terms:
    """Split texts into lowercase alphanumeric tokens."""
    words = split_words(texts)
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(words.distinct), _NON_ALPHANUMERIC_PATTERN
    )
    return words.expand(Terms.of(tokens))


def _with_stems(words: pa.Array) -> Terms:
    """Return each word followed by its prefixes with lengths in ``STEM_LENGTHS``."""
    word_lengths, marker, empty = pc.utf8_length(words), *pa.array(
        [_STEM_MARK, ""], words.type
    )
    forms = [words]
    for length in STEM_LENGTHS:
        stem = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), marker, empty
        )
        forms.append(pc.if_else(pc.greater_equal(word_lengths, length), stem, empty))
    indices_by_word = (
        np.arange(len(forms) * len(words)).reshape(len(forms), len(words)).T.ravel()
    )
    word_offsets = len(forms) * np.arange(len(words) + 1)
    return Terms.of(
        pa.ListArray.from_arrays(
            word_offsets, pa.concat_arrays(forms).take(indices_by_word)
        )
    )
