"""Word tokenization and corpus-level term counts."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.batches import map_slices, offsets, concat_ranges, sizes
from marketloom.llm.tables import text_or_empty


class Terms(NamedTuple):
    """Terms from a batch of texts, dictionary-encoded so each distinct term is processed once.

    ``codes`` holds indices into ``distinct``, concatenated in text order. ``lengths`` holds the
    number of codes per text.
    """

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> Self:
        """Dictionary-encode the token lists, dropping empty strings."""
        tokens = token_lists.flatten()
        non_empty = sizes(tokens) > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        lengths = np.diff(offsets(non_empty)[offsets(sizes(token_lists))])
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each code."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def expand(self, subterms: Self) -> Self:
        """Replace each term with its subterms, given one subterm list per distinct term."""
        counts = subterms.lengths[self.codes]
        codes = subterms.codes[
            concat_ranges(offsets(subterms.lengths)[self.codes], counts)
        ]
        return type(self)(
            subterms.distinct, codes, np.diff(offsets(counts)[offsets(self.lengths)])
        )

    def within(self, vocabulary: pa.Array) -> Self:
        """Drop out-of-vocabulary terms and re-encode the rest as vocabulary indices."""
        codes = vocabulary_indices(self.distinct, vocabulary)[self.codes]
        lengths = np.diff(offsets(codes >= 0)[offsets(self.lengths)])
        return type(self)(vocabulary, codes[codes >= 0], lengths)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as arrays of text indices, term codes and counts."""
        pairs, counts = np.unique(self.owners() << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def split_words(texts: pa.Array) -> Terms:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return Terms.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def vocabulary_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's vocabulary index, or -1 if it is out of vocabulary."""
    return pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()


def count_terms(
    documents: DataFrame, tokenize: Callable[[pa.Array], Terms]
) -> DataFrame:
    """Return corpus-wide ``term, count``, pre-aggregating each slice to avoid hot keys."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = tokenize(batch["text"])
        counts = np.bincount(terms.codes, minlength=len(terms.distinct))
        return pa.record_batch({"term": terms.distinct, "count": counts})

    texts = documents.select(text_or_empty().alias("text"))
    partial_counts = map_slices(texts, count_batch, "term string, count long")
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))
