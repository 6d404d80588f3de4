"""Test the GRU against a reference implementation and document scores against unigram counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coinstrata.llm.arrays import to_offsets
from coinstrata.llm.gru import END_SYMBOL, GruNetwork, NetworkShape
from coinstrata.llm.language_model import language_model_scores, score_documents
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.tables import values

SMALL_SHAPE = NetworkShape(hidden=3, classes=2, members=4, window=5)
TOKEN_STATS_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture
def network():
    n_weights = len(
        GruNetwork.from_counts(SMALL_SHAPE, np.ones(SMALL_SHAPE.symbols)).weights
    )
    return GruNetwork(SMALL_SHAPE, np.random.default_rng(0).normal(0, 0.6, n_weights))


def reference_log_likelihood(network, sequence):
    """Compute a sequence's log-likelihood step by step with the standard GRU recurrence."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(SMALL_SHAPE.hidden), 0
    for previous, symbol in zip([END_SYMBOL, *sequence], sequence):
        input_proj = (network.from_input @ network.embeddings[previous]).reshape(3, -1)
        state_proj = (network.from_state @ np.append(state, 1)).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + state_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(symbol, SMALL_SHAPE.members)
        total += log_softmax(network.to_class @ np.append(state, 1))[class_id]
        total += log_softmax(network.to_member[class_id] @ np.append(state, 1))[
            member_id
        ]
    return total


def expected_token_stats(rows, is_held_out):
    def tokenize(text):
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()

    def compute_stats(doc_id, text):
        freqs = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in freqs
        )
        n_known = sum(count > 0 for count in freqs)
        return (
            doc_id,
            is_held_out(doc_id),
            len(freqs),
            n_known,
            total,
            pytest.approx(base_score, abs=1e-6),
        )

    return [compute_stats(*row) for row in sorted(rows, key=lambda row: row[0])]


def test_hidden_state_persists_through_full_sequences(network):
    rng = np.random.default_rng(1)
    lengths = [0, 9000, 1, 700, *rng.integers(0, 20, 600)]
    sequences = [
        [*rng.integers(1, SMALL_SHAPE.symbols, length), END_SYMBOL]
        for length in lengths
    ]
    symbols = np.concatenate(sequences).astype(np.uint16)
    actual = network.log_likelihoods(symbols, to_offsets(np.array(lengths) + 1))
    expected = [reference_log_likelihood(network, sequence) for sequence in sequences]
    assert actual == pytest.approx(expected, rel=1e-4)


def test_gradient_matches_finite_differences(network):
    batch = [[3, 5, END_SYMBOL, 7, END_SYMBOL], [1, 2, 6, 4, END_SYMBOL]]
    targets = np.array(batch, np.uint16).T
    actual = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((SMALL_SHAPE.hidden, 2))
    )

    def loss(delta):
        perturbed = GruNetwork(SMALL_SHAPE, network.weights + delta)
        sequences = ([3, 5, END_SYMBOL], [7, END_SYMBOL], batch[1])
        return -sum(
            reference_log_likelihood(perturbed, sequence) for sequence in sequences
        )

    expected = [
        (loss(step) - loss(-step)) / 2e-5 for step in 1e-5 * np.eye(len(actual))
    ]
    assert actual == pytest.approx(expected, abs=1e-4)


def test_training_learns_dependency_requiring_hidden_state():
    shape = NetworkShape(hidden=8, classes=2, members=4)
    starts = np.random.default_rng(0).integers(1, 3, 8000)
    symbols = np.array(
        [[start, 3, 3, start + 4, END_SYMBOL] for start in starts], np.uint16
    ).ravel()
    network = GruNetwork.from_counts(
        shape, np.bincount(symbols, minlength=shape.symbols)
    )
    network.train(symbols, 0.05)
    eval_symbols = np.array([1, 3, 3, 5, END_SYMBOL, 1, 3, 3, 6, END_SYMBOL], np.uint16)
    valid_score, invalid_score = network.log_likelihoods(
        eval_symbols, np.array([0, 5, 10])
    )
    assert valid_score > math.log(0.3) and invalid_score < valid_score - 3


def test_edge_case_texts_with_broadcast_and_joined_vocabulary(spread_out):
    rows = make_edge_case_rows()
    docs_df = make_documents_df(spread_out, rows)
    held_out = F.col("doc_id") % 4 == 0
    broadcast_df, joined_df = (
        score_documents(docs_df, held_out, broadcast_words=limit) for limit in (999, 3)
    )
    for scores_df in (broadcast_df, joined_df):
        assert values(scores_df, *TOKEN_STATS_COLUMNS) == expected_token_stats(
            rows, lambda doc_id: doc_id % 4 == 0
        )
        assert all(-math.inf < score < 0 for score in values(scores_df, "score"))


def test_untrained_network_matches_unigram_baseline(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 400)) for doc_id in range(60)]
    )
    scores_df = score_documents(
        docs_df, F.col("doc_id") < 5, rate=0.0, broadcast_words=2000
    )
    for base_score, score in values(scores_df, "base_score", "score"):
        assert score == pytest.approx(base_score, rel=1e-3)


def test_training_scores_are_independent_of_held_out_text_and_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(1, 30)]

    def compute_scores(held_out_text, n_partitions):
        docs_df = make_documents_df(spark, [(0, held_out_text), *rows]).repartition(
            n_partitions
        )
        scores_df = score_documents(docs_df, F.col("doc_id") == 0, shard_tokens=1000)
        return [score for _, score in values(scores_df, "doc_id", "score")[1:]]

    assert compute_scores("ka lo", 2) == pytest.approx(
        compute_scores(generate_text(99, 500), 5), rel=1e-6
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    scores_df = language_model_scores(spark, sample_dir)
    assert values(scores_df, *TOKEN_STATS_COLUMNS) == expected_token_stats(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
    )
    gains = values(
        scores_df.filter("held_out"), F.expr("(score - base_score) / n_tokens")
    )
    assert np.mean(gains) > 0.2


@pytest.mark.parametrize("rows", [[], [(None, "unseen words"), (1, None)]])
def test_empty_training_set(spark, rows):
    scores_df = score_documents(make_documents_df(spark, rows), F.col("doc_id") > 0)
    assert values(scores_df, "held_out", "n_known", "train_tokens") == [
        (True, 0, 0)
    ] * len(rows)
    assert all(math.isfinite(score) for score in values(scores_df, "score"))
