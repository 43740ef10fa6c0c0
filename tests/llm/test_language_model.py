"""Test the hidden Markov model against brute-force path enumeration and on held-out documents."""

import random
import re
from collections import Counter
from itertools import pairwise, product
from math import log10, prod
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketloom.llm import hidden_markov, language_model
from marketloom.llm.hidden_markov import HmmParameters, expected_counts, log_likelihoods
from marketloom.llm.language_model import (
    language_scores,
    score_documents,
    train_language_model,
)
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

UNIGRAM_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def tokens(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b" "]


def expected_unigram_rows(train_docs: list, eval_docs: list) -> list[tuple]:
    counts = Counter(token for _, text in train_docs for token in tokens(text))
    total, expected = counts.total(), []
    for doc_id, text in eval_docs:
        frequencies = [counts[token] for token in tokens(text)]
        base_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        expected.append(
            (doc_id, len(frequencies), sum(map(bool, frequencies)), total, base_score)
        )
    return expected


def compute_path_probabilities(
    hmm: HmmParameters, sequence: list[int]
) -> dict[tuple, float]:
    return {
        path: hmm.start[path[0]]
        * prod(hmm.transition[step] for step in pairwise(path))
        * prod(hmm.emission[sequence, path])
        for path in product(range(len(hmm.start)), repeat=len(sequence))
    }


@pytest.mark.parametrize("segment_length", [2, 1024])
def test_forward_backward_matches_brute_force(monkeypatch, segment_length):
    monkeypatch.setattr(hidden_markov, "SEGMENT_LENGTH", segment_length)
    monkeypatch.setattr(hidden_markov, "LOCKSTEP_SYMBOLS", 5)
    dirichlet = np.random.default_rng(0).dirichlet
    hmm = HmmParameters(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )
    sequences = [[0], [1, 2, 3, 0, 2, 2, 1], [3, 3], [2, 0, 1, 1]]

    log_probs = []
    counts = HmmParameters(*(np.zeros(param.shape) for param in hmm))
    for sequence in sequences:
        path_probs = compute_path_probabilities(hmm, sequence)
        log_probs.append(log10(total := sum(path_probs.values())))
        for path, prob in path_probs.items():
            counts.start[path[0]] += prob / total
            np.add.at(counts.transition, (path[:-1], path[1:]), prob / total)
            np.add.at(counts.emission, (sequence, path), prob / total)

    args = hmm, np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    assert log_likelihoods(*args) == pytest.approx(log_probs)
    assert np.vstack(expected_counts(*args)) == pytest.approx(np.vstack(counts))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, supplied):
    data_dir = supplied("sf0.01")
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    documents = list(zip(columns["doc_id"], columns["text"], strict=True))
    train_docs = [
        (doc_id, text)
        for doc_id, text in documents
        if crc32(str(doc_id).encode()) % 7 != 2
    ]
    scores = language_scores(spark, data_dir).collect()
    assert_rows_equal(
        [[row[name] for name in UNIGRAM_COLUMNS] for row in scores],
        expected_unigram_rows(train_docs, documents),
    )
    held_out = [row for row in scores if row.held_out]
    assert len(held_out) == len(documents) - len(train_docs)
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.25


def test_single_state_model_matches_unigram_score_including_tail_words(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 40)
    rng = random.Random(5)
    train_docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 5000)]),
        (7, "Ba ba"),
        (7, "Ba ba"),
    ]
    eval_docs = [*train_docs, (None, "never seen"), (9, generate_text(rng, 200_000))]
    model = train_language_model(
        make_documents(spark, train_docs), states=1, iterations=1, max_symbols=12
    )
    eval_df = with_conflicting_columns(
        make_documents(spark, eval_docs), "score", "row", "term", "count"
    )
    scores_df = score_documents(eval_df, model).select(*UNIGRAM_COLUMNS, "score")
    assert_rows_equal(
        scores_df,
        [(*row, row[-1]) for row in expected_unigram_rows(train_docs, eval_docs)],
    )


def test_model_learns_word_order(spark):
    model = train_language_model(
        make_documents(spark, [(1, "a b " * 300)]), states=4, iterations=12
    )
    eval_df = make_documents(spark, [(1, "a b a b a b"), (2, "a a a b b b")])
    ordered, shuffled = score_documents(eval_df, model).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > shuffled.score


@pytest.mark.parametrize("head_words", [2, 100])
def test_rare_word_emissions_depend_on_state_including_tail_words(
    spark, monkeypatch, head_words
):
    monkeypatch.setattr(language_model, "HEAD_WORDS", head_words)
    train_df = make_documents(
        spark, enumerate(["a a a x a a " * 20, "b b b y b b " * 20] * 3)
    )
    model = train_language_model(train_df, states=2, iterations=4, max_symbols=4)
    texts = ["a x a new b y b", "", "a y a new b x b"]
    scores = (
        score_documents(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert scores[0].base_score == pytest.approx(scores[2].base_score)
    assert scores[0].score > scores[2].score + 1

    eos_probs, oov_probs = model.chain.emission[:2]
    emissions = {
        row.term.encode(): oov_probs * row.weights for row in model.vocabulary.collect()
    }
    emissions |= {b" ": eos_probs, b"new": oov_probs}
    hmm = model.chain._replace(emission=np.array(list(emissions.values())))
    assert hmm.emission.sum(axis=0) == pytest.approx(1)
    for text, row in zip(texts, scores, strict=True):
        path_probs = compute_path_probabilities(
            hmm, [list(emissions).index(token) for token in tokens(text)]
        )
        assert row.score == pytest.approx(log10(sum(path_probs.values())))


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents(spark, []), iterations=1)
    assert score_documents(make_documents(spark, []), model).isEmpty()
    scores_df = score_documents(make_documents(spark, [(1, "new")]), model)
    assert_rows_equal(scores_df.drop("perplexity"), [(1, 2, 0, 0, 0.0, 2 * log10(0.5))])
