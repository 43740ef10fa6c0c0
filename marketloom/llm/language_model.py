"""Score documents with a hidden Markov language model trained on the corpus.

Each text is tokenised into ASCII-lowercased words followed by an end token. Every training word has
its own emission probability in each hidden state. While the HMM is fitted, all but the most
frequent words are pooled into one symbol. A final pass splits that symbol's probability among them
by their expected counts in each state. One pseudocount is reserved for all unseen words, so
probabilities sum to 1.

Word counts and weights are stored in a distributed table. Only a bounded set of the most frequent
words (the head) is broadcast to the workers. The remaining words (the tail) are looked up with a
join, so frequent words are never join keys.

Null texts are treated as empty and contain only the end token. Texts are not truncated, and
duplicate rows are counted and scored separately. With no training texts, all tokens are unseen and
equally likely. Empty input produces no rows, and columns that are not requested are ignored.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.batches import (
    concat_bytes,
    map_slices,
    offsets,
    sizes,
    sliced_udf,
    make_struct_array,
)
from marketloom.llm.hidden_markov import HmmParameters, expected_counts, log_likelihoods
from marketloom.llm.tables import read_table, text_or_empty
from marketloom.llm.words import Terms, count_terms, vocabulary_indices, split_words
from marketloom.operators.joins import lookup_join
from marketloom.runtime import ScratchTable, materialize

HEAD_WORDS = 1 << 18
HEAD_WORD_BYTES = 64
FOLDS, HELD_OUT_FOLD = 7, 2

_END, _OTHER, _FIRST_WORD = range(3)
_SYMBOL = np.dtype("<u2")
_WIDE_SYMBOL = np.dtype("<u4")
_INITIAL_PULL, _RING_STATES = 0.9, 3
_LOOKUP_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, symbols binary, tail array<string>"
)


class HeadVocabulary(NamedTuple):
    """The most frequent words and their counts. The first ``n_symbols`` have their own symbol."""

    words: pa.Array
    counts: np.ndarray
    n_symbols: int


class LanguageModel(NamedTuple):
    """A trained model: the vocabulary, corpus totals and HMM parameters.

    ``vocabulary`` has ``term, count, weights`` for every training word. The weights are the word's
    per-state likelihood ratios relative to an unseen word. ``chain`` holds the emission
    probabilities of the end token, an unseen word and each head word.
    """

    vocabulary: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int
    head: HeadVocabulary
    chain: HmmParameters


def train_language_model(
    documents: DataFrame,
    states: int = 8,
    iterations: int = 6,
    max_symbols: int = 1 << 15,
    seed: int = 0,
) -> LanguageModel:
    """Count all words, then run ``iterations`` rounds of Baum-Welch over all texts.

    Each round computes expected counts per partition and aggregates them in Spark, so the driver
    only collects a ``max_symbols`` by ``states`` matrix. One more pass computes the expected counts
    of the remaining words and aggregates them into the vocabulary table.
    """
    if not _FIRST_WORD <= max_symbols <= 1 << 8 * _SYMBOL.itemsize:
        raise ValueError(f"Cannot store {max_symbols} symbols")
    spark = documents.sparkSession
    term_counts = ScratchTable(count_terms(documents, split_words))
    n_words, n_distinct = term_counts.rows.select(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    head = _build_head_vocabulary(term_counts.rows, max_symbols - _FIRST_WORD)
    term_counts.discard()
    encode = partial(_encode_texts, spark.sparkContext.broadcast(head))
    symbols = sliced_udf(spark, encode, "binary")(text_or_empty())
    encoded = ScratchTable(documents.select(symbols.alias("symbols")))
    n_texts = encoded.rows.count()

    top_counts = head.counts[: head.n_symbols]
    observed_counts = np.concatenate(
        [[n_texts, n_words - top_counts.sum()], top_counts]
    )
    pseudocounts = np.concatenate(
        [[1, n_distinct - len(top_counts) + 1], np.ones(len(top_counts))]
    )
    hmm = _initialise_hmm(observed_counts + pseudocounts, states, seed)
    for _ in range(iterations):
        hmm = _estimate_parameters(_expectation_step(encoded.rows, hmm), pseudocounts)
    encoded.discard()
    vocabulary, hmm = _estimate_word_weights(documents, head, hmm)
    return LanguageModel(vocabulary, n_texts, n_words, n_distinct, head, hmm)


def score_documents(
    documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each document with the language model.

    Returns the ``keep`` columns and ``n_tokens, n_known, train_tokens, base_score, score,
    perplexity``. ``score`` is the base-10 log probability of the whole text. ``base_score`` is the
    same under an add-one smoothed unigram model of the same counts, equivalent to a one-state HMM.
    """
    spark = documents.sparkSession
    head_bc, hmm_bc = map(spark.sparkContext.broadcast, (model.head, model.chain))
    head_lookup = sliced_udf(
        spark, partial(_look_up_head_words, head_bc, model.n_texts), _LOOKUP_SCHEMA
    )(text_or_empty())
    # Row IDs depend on the partitioning, so materialise them before they are read twice.
    encoded = materialize(
        documents.select(
            F.struct(*keep).alias("kept"), head_lookup.alias("found")
        ).select(F.monotonically_increasing_id().alias("row"), "kept", "found.*")
    )
    tail_words = encoded.select("row", F.posexplode("tail").alias("number", "term"))
    matched_words = lookup_join(tail_words, model.vocabulary, "term", "inner")
    tail_stats = matched_words.groupBy("row").agg(
        F.count("*").alias("tail_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("tail_logs"),
        F.collect_list(F.struct("number", "weights")).alias("tail_weights"),
    )

    @F.arrow_udf("double")
    def score_with_hmm(symbols: pa.Array, tail_weights: pa.Array) -> pa.Array:
        return _score_symbols(hmm_bc.value, symbols, tail_weights)

    train_tokens = model.n_words + model.n_texts
    smoothed_total = train_tokens + model.n_distinct_words + (model.n_texts > 0) + 1
    tail_log_counts = F.coalesce("tail_logs", F.lit(0.0))
    base_score = (
        F.col("log_counts")
        + tail_log_counts
        - F.col("n_tokens") * F.log10(F.lit(smoothed_total))
    )
    score = score_with_hmm("symbols", "tail_weights")
    return encoded.join(tail_stats, "row", "left").select(
        "kept.*",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("tail_known")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def language_scores(
    spark: SparkSession, corpus: str, states: int = 8, iterations: int = 6
) -> DataFrame:
    """Train a model on six of seven folds and return the log probability of every document."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    documents = read_table(spark, corpus, "documents").select(
        "doc_id", "text", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    )
    model = train_language_model(
        documents.filter(~F.col("held_out")), states, iterations
    )
    return score_documents(documents, model, keep=["doc_id", "held_out"])


def _build_head_vocabulary(vocabulary: DataFrame, max_symbols: int) -> HeadVocabulary:
    """Collect up to ``HEAD_WORDS`` most frequent short words. Ties are all kept or all dropped."""
    short_terms = vocabulary.filter(F.octet_length("term") <= HEAD_WORD_BYTES)
    words_per_count = short_terms.groupBy("count").agg(F.count("*").alias("words"))
    histogram = words_per_count.orderBy(F.desc("count")).limit(HEAD_WORDS).toArrow()
    eligible_counts = histogram["count"].to_numpy()[
        histogram["words"].to_numpy().cumsum() <= HEAD_WORDS
    ]
    min_count = int(eligible_counts.min(initial=np.iinfo(np.int64).max))
    table = short_terms.filter(F.col("count") >= min_count).toArrow()
    table = table.sort_by([("count", "descending"), ("term", "ascending")])
    counts = table["count"].to_numpy()
    return HeadVocabulary(
        table["term"].combine_chunks(),
        counts,
        min(max_symbols, int((counts > 1).sum())),
    )


def _initialise_hmm(frequencies: np.ndarray, states: int, seed: int) -> HmmParameters:
    """Initialise an HMM with randomly perturbed word frequencies so states diverge in a few rounds.

    Most states favour self-transitions and learn languages or topics. A few form a transition
    cycle and learn word order.
    """
    noise = np.random.default_rng(seed).lognormal(size=(len(frequencies), states))
    emission = frequencies[:, None] * noise
    start = np.full(states, 1 / states)
    successors = np.arange(states)
    cycle_length = min(states // 2, _RING_STATES)
    successors[:cycle_length] = np.roll(successors[:cycle_length], 1)
    transition = (
        _INITIAL_PULL * np.eye(states)[successors] + (1 - _INITIAL_PULL) * start
    )
    return HmmParameters(start, transition, emission / emission.sum(axis=0))


def _estimate_parameters(counts: HmmParameters, added: np.ndarray) -> HmmParameters:
    """Normalise smoothed counts, splitting each symbol's ``added`` pseudocount by state occupancy."""
    start = counts.start + 1
    transition = counts.transition + 1
    occupancy = counts.emission.sum(0) + 1
    emission = counts.emission + np.outer(added, occupancy / occupancy.sum())
    return HmmParameters(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def _expectation_step(encoded: DataFrame, hmm: HmmParameters) -> HmmParameters:
    """Run one E-step. The three count arrays are stacked for aggregation, one column per state."""
    state_cols = [f"state_{state}" for state in range(len(hmm.start))]
    hmm_float32 = HmmParameters(*(param.astype(np.float32) for param in hmm))
    shape = np.vstack(hmm).shape

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            symbols = concat_bytes(batch["symbols"]).view(_SYMBOL)
            lengths = sizes(batch["symbols"]) // _SYMBOL.itemsize
            counts += np.vstack(expected_counts(hmm_float32, symbols, lengths))
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["line", *state_cols]
        )

    schema = ", ".join(["line long", *[f"{column} double" for column in state_cols]])
    sums = (
        encoded.mapInArrow(count_partition, schema)
        .groupBy("line")
        .sum(*state_cols)
        .toArrow()
    )
    stacked = np.zeros(shape)
    stacked[sums["line"].to_numpy()] = np.column_stack(sums.columns[1:])
    return HmmParameters(
        stacked[0], stacked[1 : 1 + len(state_cols)], stacked[1 + len(state_cols) :]
    )


def _estimate_word_weights(
    documents: DataFrame, head: HeadVocabulary, hmm: HmmParameters
) -> tuple[DataFrame, HmmParameters]:
    """Return the vocabulary with per-word ``weights`` and the HMM extended to all head words."""
    spark = documents.sparkSession
    states = len(hmm.start)
    state_cols = [f"state_{state}" for state in range(states)]
    schema = ", ".join(
        ["term string, count long", *[f"{column} float" for column in state_cols]]
    )
    top_words = {
        "term": head.words[: head.n_symbols],
        "count": head.counts[: head.n_symbols],
    }
    hmm_float32 = HmmParameters(*(param.astype(np.float32) for param in hmm))
    count_batch = partial(
        _count_pooled_words,
        spark.sparkContext.broadcast((top_words["term"], hmm_float32)),
    )
    partial_counts = map_slices(
        documents.select(text_or_empty().alias("text")), count_batch, schema
    )
    state_aggs = [F.sum(column).cast("float").alias(column) for column in state_cols]
    pooled_counts = ScratchTable(
        partial_counts.groupBy("term").agg(F.sum("count").alias("count"), *state_aggs)
    )

    sums = [F.zeroifnull(F.sum(column)) for column in state_cols]
    n_pooled, totals = pooled_counts.rows.select(F.count("*"), F.array(*sums)).first()
    pseudocounts = np.add(totals, 1) / (sum(totals) + states)
    unseen_probs = (
        hmm.emission[_OTHER] * pseudocounts / (totals + (n_pooled + 1) * pseudocounts)
    )
    weights = F.array(
        *[
            F.col(x) / y + 1
            for x, y in zip(state_cols, pseudocounts.tolist(), strict=True)
        ]
    )
    pooled_vocab = pooled_counts.rows.select(
        "term", "count", weights.cast("array<float>").alias("weights")
    )
    top_words["weights"] = pa.array(
        list(hmm.emission[_FIRST_WORD:] / unseen_probs), pa.list_(pa.float64())
    )
    top_vocab = spark.createDataFrame(pa.table(top_words))
    top_vocab = top_vocab.withColumn("weights", F.col("weights").cast("array<float>"))
    vocabulary = materialize(pooled_vocab.union(top_vocab))
    pooled_counts.discard()

    min_count = int(head.counts.min(initial=np.iinfo(np.int64).max))
    short_terms = vocabulary.filter(F.octet_length("term") <= HEAD_WORD_BYTES)
    table = short_terms.filter(F.col("count") >= min_count).toArrow()
    pooled_head = table.take(
        vocabulary_indices(head.words[head.n_symbols :], table["term"].combine_chunks())
    )
    pooled_head_probs = unseen_probs * pooled_head[
        "weights"
    ].combine_chunks().flatten().to_numpy().reshape(-1, states)
    emission = np.vstack(
        [
            hmm.emission[_END],
            unseen_probs,
            hmm.emission[_FIRST_WORD:],
            pooled_head_probs,
        ]
    )
    return vocabulary, hmm._replace(emission=emission)


def _count_pooled_words(shared: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the count and per-state expected counts of each word without a dedicated symbol."""
    (top_words, hmm), words = shared.value, split_words(batch["text"])
    symbols = vocabulary_indices(words.distinct, top_words) + _FIRST_WORD
    n_symbols = len(hmm.emission)
    pooled_indices = np.flatnonzero(symbols < _FIRST_WORD)
    # Copy the shared symbol for each pooled word to get separate counts with the same posteriors.
    symbols[pooled_indices] = n_symbols + np.arange(len(pooled_indices))
    emission = np.vstack(
        [hmm.emission, np.tile(hmm.emission[_OTHER], (len(pooled_indices), 1))]
    )
    observations = np.insert(symbols[words.codes], words.lengths.cumsum(), _END)
    counts = expected_counts(
        hmm._replace(emission=emission), observations, words.lengths + 1
    )
    counts_by_state = counts.emission[n_symbols:].astype(np.float32).T
    state_cols = {
        f"state_{state}": column for state, column in enumerate(counts_by_state)
    }
    totals = np.bincount(words.codes, minlength=len(symbols))[pooled_indices]
    return pa.record_batch(
        {"term": words.distinct.take(pooled_indices), "count": totals, **state_cols}
    )


def _encode(words: Terms, head_indices: np.ndarray, dtype: np.dtype) -> pa.Array:
    """Encode each text's symbols as bytes, given each word's head index (-1 if absent)."""
    symbols = np.where(head_indices >= 0, head_indices + _FIRST_WORD, _OTHER).astype(
        dtype
    )
    terminated = np.insert(symbols, words.lengths.cumsum(), _END)
    sequences = np.split(terminated, (words.lengths + 1).cumsum()[:-1])
    return pa.array([sequence.tobytes() for sequence in sequences], pa.binary())


def _encode_texts(shared: Broadcast, texts: pa.Array) -> pa.Array:
    head, words = shared.value, split_words(texts)
    head_indices = vocabulary_indices(words.distinct, head.words[: head.n_symbols])[
        words.codes
    ]
    return _encode(words, head_indices, _SYMBOL)


def _look_up_head_words(shared: Broadcast, n_texts: int, texts: pa.Array) -> pa.Array:
    """Return counts and symbols from the head vocabulary, with unmatched words in ``tail``."""
    head, words = shared.value, split_words(texts)
    head_indices = vocabulary_indices(words.distinct, head.words)[words.codes]
    text_indices = words.owners()
    in_tail = head_indices < 0
    log_counts = np.log10(np.append(head.counts, 0) + 1)[head_indices]
    tail_lengths = np.bincount(text_indices[in_tail], minlength=len(texts))
    tail_words = words.distinct.take(words.codes[in_tail])
    return make_struct_array(
        n_tokens=words.lengths + 1,
        n_known=words.lengths - tail_lengths + (n_texts > 0),
        log_counts=np.bincount(text_indices, log_counts, len(texts))
        + np.log10(n_texts + 1),
        symbols=_encode(words, head_indices, _WIDE_SYMBOL),
        tail=pa.ListArray.from_arrays(offsets(tail_lengths), tail_words),
    )


def _score_symbols(
    hmm: HmmParameters, encoded: pa.Array, tail_weights: pa.Array
) -> pa.Array:
    """Return each text's log probability, given ``number, weights`` for its known tail words."""
    symbols = concat_bytes(encoded).view(_WIDE_SYMBOL).copy()
    lengths = sizes(encoded) // _WIDE_SYMBOL.itemsize
    matched_words = tail_weights.flatten()
    tail_positions = np.flatnonzero(symbols == _OTHER)
    tail_starts = np.searchsorted(tail_positions, offsets(lengths)[:-1])
    positions = tail_positions[
        np.repeat(tail_starts, sizes(tail_weights))
        + matched_words.field("number").to_numpy()
    ]
    symbols[positions] = len(hmm.emission) + np.arange(len(positions))
    weights = (
        matched_words.field("weights").flatten().to_numpy().reshape(-1, len(hmm.start))
    )
    extended_hmm = hmm._replace(
        emission=np.vstack([hmm.emission, weights * hmm.emission[_OTHER]])
    )
    return pa.array(log_likelihoods(extended_hmm, symbols, lengths))
