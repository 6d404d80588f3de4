"""Test the string kernel against a reference, and the filter on held-out and obfuscated insults.

All toxic sentences are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinstrata.llm import string_kernel
from coinstrata.llm.string_kernel import SubsequenceKernel, WordClassifier
from coinstrata.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_sentences,
    label_sentences,
    sample_labelled,
    score_toxicity,
    toxicity_scores,
)
from coinstrata.llm.words import WHITE_SPACE, split_words
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.tables import values

INSULTS = ("idiot", "stupid", "worthless", "crétin")
WORDS = ["idiot", "idxiot", "idiots", "iiiii", "crétin", "a", "toidi"]


def reference_kernel(left, right, kernel=SubsequenceKernel()):
    def featurize(word):
        weights, word = Counter(), f" {word} "
        for length in kernel.lengths:
            for indices in combinations(range(len(word)), length):
                if (
                    skipped := indices[-1] - indices[0] + 1 - length
                ) <= kernel.max_skipped:
                    weights["".join(word[i] for i in indices)] += kernel.decay**skipped
        return {
            subseq: value / math.hypot(*weights.values())
            for subseq, value in weights.items()
        }

    return sum(
        value * featurize(right).get(subseq, 0)
        for subseq, value in featurize(left).items()
    )


def generate_toxic_text(seed, insult, context_words=12):
    return f"{generate_text(seed, context_words)} {insult} {generate_text(seed + 10_000, context_words)}"


@pytest.fixture(scope="module")
def machine(spark):
    rows = [
        (generate_toxic_text(seed, INSULTS[seed % 4], 4), True) for seed in range(40)
    ]
    rows += [(generate_text(seed, 10), False) for seed in range(100, 500)] + [
        (None, True),
        ("idiot", None),
    ]
    return fit_sentences(spark.createDataFrame(rows, "text string, toxic boolean"))


def scores(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "score", score_toxicity(spark, model)
    )
    return [score for _, score in values(scored_df, "doc_id", "score")]


def test_kernel_counts_gapped_subsequences():
    actual = SubsequenceKernel().matrix(pa.array(WORDS), pa.array(WORDS[:5]))
    expected = [
        [reference_kernel(word, landmark) for landmark in WORDS[:5]] for word in WORDS
    ]
    assert actual == pytest.approx(np.array(expected), abs=1e-5)


def test_primal_weights_match_weighted_kernel_sum_over_landmarks():
    landmarks = {"idiot": 2.0, "iiii": 1.5, "idiots": -0.3}
    classifier = WordClassifier(
        SubsequenceKernel(),
        pa.array(list(landmarks)),
        np.array(list(landmarks.values())),
    )
    expected = [
        sum(
            weight * reference_kernel(word, landmark)
            for landmark, weight in landmarks.items()
        )
        for word in WORDS[:4]
    ]
    assert classifier.decide(pa.array(WORDS[:4])) + 1 == pytest.approx(
        expected, abs=1e-5
    )


def test_detects_obfuscated_insults(spark, machine):
    variants = [
        "IDIOT!",
        "i.d.i.o.t",
        "i d i o t",
        "s-t-u-p-i-d",
        "stu*pid",
        "idxiot",
        "stuupid",
        "wortthless",
        "id​iot",
        "“idiot”",
        "you,idiot,you",
        "CRÉTIN",
        "w o r t h l e s s",
    ]
    actual = scores(
        spark, machine, [generate_toxic_text(1000, variant) for variant in variants]
    )
    assert [word for word, score in zip(variants, actual) if score < THRESHOLD] == []


def test_detects_insults_split_by_space(spark, machine):
    splits = [f"{word[:i]} {word[i:]}" for word in INSULTS for i in range(1, len(word))]
    actual = scores(
        spark, machine, [generate_toxic_text(1000, split) for split in splits]
    )
    assert {"stu pid", "id iot"} <= set(splits)
    assert [split for split, score in zip(splits, actual) if score < THRESHOLD] == []


def test_learns_toxic_phrases_made_of_benign_words(spark):
    toxic_phrases = ["go kill yourself", "shut up"]
    benign_phrases = ["go kill time", "never kill yourself", "shut it", "look up"]
    rows = [
        (doc_id, generate_toxic_text(doc_id, toxic_phrases[doc_id % 2]))
        for doc_id in range(40)
    ]
    rows += [
        (doc_id, generate_toxic_text(doc_id, benign_phrases[doc_id % 4]))
        for doc_id in range(40, 240)
    ]
    labels_df = spark.range(10, 200).selectExpr("id AS doc_id", "int(id < 40) AS toxic")
    assert values(
        drop_toxic(make_documents_df(spark, rows), labels_df), "doc_id"
    ) == list(range(40, 240))


def test_windows_match_individual_scoring_and_respect_text_boundaries(machine):
    texts = [
        f"{'ka ' * 4095}stu pid {generate_text(1, 50)} id",
        "iot a b idiot",
        "",
        "worth less",
    ]
    words = split_words(pa.array(texts), WHITE_SPACE)
    for size, starts, decisions in machine.windows.decide_windows(words, 4):
        windows = {
            offset + i: " ".join(tokens[i : i + size])
            for offset, tokens in zip(words.offsets, map(str.split, texts))
            for i in range(len(tokens) - size + 1)
        }
        expected = dict(
            zip(windows, machine.windows.decide(pa.array(list(windows.values()))))
        )
        assert (
            {start for start, value in expected.items() if value > -0.5}
            <= set(starts)
            != set()
        )
        assert decisions == pytest.approx([expected[start] for start in starts])


def make_small_svm(kernel=SubsequenceKernel()):
    return WordClassifier(
        kernel, pa.array(["ab a b", "b é ab", "a日 aa"]), np.array([1.5, 1.0, -0.5])
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel((2, 5), 3, 0.5)]
)
def test_subsequences_span_short_words_within_window_boundaries(kernel, monkeypatch):
    monkeypatch.setattr(string_kernel, "_SPACES_AT_ONCE", 64)
    rng = random.Random(0)
    classifier = make_small_svm(kernel)
    tokens = ["".join(rng.choices("aabbé日𝐀", k=rng.randint(1, 6))) for _ in range(513)]
    words = split_words(pa.array([" ".join(tokens)]), WHITE_SPACE)
    for size, starts, _ in classifier.decide_windows(words, 4):
        windows = [
            " ".join(tokens[i : i + size]) for i in range(len(tokens) - size + 1)
        ]
        features, weights, offsets = kernel.occurrences(pa.array(windows))
        dot_products = np.add.reduceat(
            (classifier._weights[features] * weights).sum(0), offsets[:-1]
        )
        squared_norms = np.add.reduceat((weights**2).sum(0), offsets[:-1])
        assert 0 < len(starts) < len(windows)
        assert (
            starts.tolist()
            == np.flatnonzero(dot_products / np.sqrt(squared_norms) > 0.5).tolist()
        )


def test_looks_up_subsequences_once_per_distinct_word():
    def count_lookups(word):
        classifier = make_small_svm()
        classifier._weights = weights_spy = mock.MagicMock(wraps=classifier._weights)
        weights_spy.__getitem__.side_effect = weights_spy.take
        list(
            classifier.decide_windows(
                split_words(pa.array([f"{word} " * 2000]), WHITE_SPACE), 4
            )
        )
        return sum(call.args[0].size for call in weights_spy.take.call_args_list)

    assert 0 < count_lookups("incomprehensibilities") < 1.1 * count_lookups("short")


def test_prunes_windows_below_per_text_threshold(machine):
    words = split_words(
        pa.array(["you stu pid fool", "", "you stu pid fool"]), WHITE_SPACE
    )
    results = list(machine.windows.decide_windows(words, 4))
    max_decision = max(decisions.max(initial=-1) for *_, decisions in results)
    results = list(
        machine.windows.decide_windows(
            words, 4, np.array([max_decision + 1, -1, max_decision])
        )
    )
    assert {
        text_index for _, starts, _ in results for text_index in words.text_of(starts)
    } == {2}
    assert max(decisions.max(initial=-1) for *_, decisions in results) == max_decision


def test_score_is_max_over_words_and_windows_including_edge_cases(spark, machine):
    def compute_expected_score(text):
        tokens = (text or "").split()
        windows = [
            tokens[i : i + size]
            for size in (2, 3, 4)
            for i in range(len(tokens) - size + 1)
        ]
        word_scores = machine.words.decide(pa.array(tokens, pa.string()))
        window_scores = machine.windows.decide(
            pa.array(map(" ".join, windows), pa.string())
        )
        return 1 / (
            1
            + math.exp(
                -4 * max([-1, *word_scores, *window_scores[window_scores > -0.5]])
            )
        )

    texts = [
        None,
        "",
        " ",
        "a",
        "idiot",
        "an idiot",
        "so stu pid",
        "idiots worth less",
        "日本 語",
    ]
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in texts]
    scored_rows = (
        make_documents_df(spark, rows)
        .withColumn("score", score_toxicity(spark, machine))
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    assert [row.score for row in scored_rows] == pytest.approx(
        [compute_expected_score(row.text) for row in scored_rows]
    )


def test_flags_single_insult_in_long_text_but_not_clean_edge_cases(spark, machine):
    texts = [text for _, text in make_edge_case_rows()] + [
        "i d",
        "i o t",
        ".".join("ab" * 5000),
    ]
    *clean_scores, toxic_score = scores(
        spark, machine, [*texts, f"{generate_text(7, 60_000)} idiot"]
    )
    assert 0 < min(clean_scores) and max(clean_scores) < THRESHOLD <= toxic_score <= 1


def test_labels_only_insulting_sentences_as_toxic(spark):
    rng = random.Random(0)
    base_words = generate_toxic_text(500, "idiot. zorbu quaxel.", 100).split()
    rows = [(generate_toxic_text(seed, "idiot", 60), True) for seed in range(20)]
    rows += [(generate_text(seed, 120), False) for seed in range(100, 300)]
    # Add a mislabelled document, and near-duplicates whose benign words must not be learned as toxic.
    rows.append((generate_text(999, 100), True))
    rows += [
        (" ".join(w for w in base_words if rng.random() > 0.02), True)
        for _ in range(50)
    ]
    sentences_df = label_sentences(
        spark.createDataFrame(rows, "text string, toxic boolean")
    )
    toxic_sentences = values(sentences_df.filter("toxic"), "text")
    assert len(toxic_sentences) >= 20 and all(
        "idiot" in sentence for sentence in toxic_sentences
    )


def test_insult_quoted_in_clean_near_duplicates_is_still_learned(spark):
    rows = [(generate_toxic_text(seed, "idiot", 30), True) for seed in range(20)]
    rows += [(generate_text(seed, 60), False) for seed in range(100, 300)]
    rows += [(f"{generate_toxic_text(500, 'idiot', 50)} {i}", False) for i in range(40)]
    sentences_df = label_sentences(
        spark.createDataFrame(rows, "text string, toxic boolean")
    )
    toxic_sentences = values(sentences_df.filter("toxic"), "text")
    assert len(toxic_sentences) == 20 and all(
        "idiot" in sentence for sentence in toxic_sentences
    )


def test_learns_from_small_training_set(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id, "idiot")
                if doc_id < 8
                else generate_text(doc_id, 25)
            ),
        )
        for doc_id in range(40)
    ]
    labels_df = spark.range(2, 32).selectExpr("id AS doc_id", "int(id < 8) AS toxic")
    filtered_df = drop_toxic(make_documents_df(spark, rows), labels_df)
    assert values(filtered_df, "doc_id") == list(range(8, 40))


def test_sample_is_bounded_and_handles_null_conflicting_and_unmatched_labels(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(20)]
    )
    rows = [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (99, 1),
        *((doc_id, 0) for doc_id in range(2, 20)),
    ]
    sample_df = sample_labelled(
        documents_df, spark.createDataFrame(rows, "doc_id long, toxic int"), 3, 5
    )
    assert values(sample_df, "toxic") == [False] * 5 + [True]
    assert values(sample_df.filter("toxic"), "text") == ["text 0"]


def test_held_out_recall_and_false_positives_on_sample_corpus(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    english_flags_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", (F.col("lang") == "en").alias("in_english")
    )
    scored_df = (
        toxicity_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    counts = Counter(
        values(
            scored_df.join(english_flags_df, "doc_id"),
            "in_english",
            "toxic",
            "predicted",
        )
    )
    assert counts[True, 0, 1] + counts[False, 0, 1] == 0
    # Check English recall only: this corpus has too few labels to learn insults in other languages.
    assert counts[True, 1, 1] >= 0.9 * (counts[True, 1, 1] + counts[True, 1, 0]) > 0


def test_learns_insults_in_all_languages_with_more_labels(spark, larger_dir):
    labels_df = spark.read.parquet(f"{larger_dir}/labels.parquet")
    languages_df = spark.read.parquet(f"{larger_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    scored_df = (
        toxicity_scores(spark, larger_dir).filter("held_out").join(labels_df, "doc_id")
    )
    results = values(
        scored_df.join(languages_df, "doc_id"), "lang", "toxic", "predicted"
    )
    for language in ("de", "en", "es", "fr"):
        assert (
            np.mean(
                [
                    predicted
                    for doc_lang, toxic, predicted in results
                    if toxic and doc_lang == language
                ]
            )
            >= 0.8
        )
    assert np.mean([predicted for _, toxic, predicted in results if not toxic]) <= 0.03


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), (make_edge_case_rows(), []), (make_edge_case_rows(), [(3, 1), (4, 1)])],
)
def test_drops_nothing_when_a_label_class_is_missing(spark, rows, labels):
    documents_df = make_documents_df(spark, rows)
    filtered_df = drop_toxic(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (filtered_df.columns, filtered_df.count()) == (
        documents_df.columns,
        len(rows),
    )
