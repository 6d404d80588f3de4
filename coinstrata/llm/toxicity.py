"""Toxicity filtering with a string-kernel SVM trained on labelled sentences.

A text's score is the maximum over its sliding windows of one to four words, so a single insult is
not diluted by a long text. Windows overlap and cover the whole text. In training, the windows of a
clean sentence are negative examples. A toxic sentence contributes one positive example, the term
that best explains its label: an insulting word, or a phrase of harmless words (``shut up``).

Words obfuscated with separators (``i.d.i.o.t``, ``i d i o t``) are also scored in merged form, and
the kernel tolerates inserted letters (``idxiot``) and inserted spaces (``stu pid``).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.arrays import (
    HashTable,
    parent_indices,
    concat_ranges,
    row_sums,
    string_bytes,
    to_lists,
    to_offsets,
)
from coinstrata.llm.corpus import assign_fold, read_corpus, read_documents
from coinstrata.llm.string_kernel import (
    NEGATIVE_MARGIN,
    WordClassifier,
    fit_word_classifier,
)
from coinstrata.llm.tasks import map_texts, share
from coinstrata.llm.windows import hash_windows, join_window_words
from coinstrata.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    Words,
    normalize_text,
    split_words,
)
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.runtime import materialize

THRESHOLD = 0.7
WINDOW_WORDS = 4

# Upper limits on the labelled documents and distinct terms used for training.
MAX_TOXIC_DOCUMENTS = 2_500
MAX_CLEAN_DOCUMENTS = 10_000
MAX_TOXIC_TERMS = 3_000
MAX_CLEAN_WORDS = 400_000

# A stem indicates toxicity if it is this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 20
# Log-likelihood ratio threshold, reached by chance by about 1 in 100,000 stems.
_MIN_EVIDENCE = 11.5
_STEM_LENGTHS = (4, 5, 6)
# Maximum number of hard negative mining rounds over the clean sentences.
_CLEAN_SEARCHES = 2
# Sigmoid slope: maps the negative margin to a score of 0.02 and the positive margin to 0.98.
_STEEPNESS = 4.0
_SENTENCE_BREAK = r"(?<=[.!?])\s+|\n"
_LONG_TOKEN_PATTERN = r"(\S{100})"


class ToxicityClassifier(NamedTuple):
    """Separate classifiers for single words and multi-word windows.

    A classifier that tolerates spaces within insults gives false positives on similar single words.
    """

    words: WordClassifier
    windows: WordClassifier


def _candidate_words(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the tokens, the candidate words and each candidate's text index.

    Candidates are the tokens, followed by each merged run of tokens that may form a single word.
    """
    normalized = pc.replace_substring_regex(
        normalize_text(texts), _LONG_TOKEN_PATTERN, r"\1 "
    )
    tokens = split_words(normalized, NOT_ALPHANUMERIC)
    text_ids = parent_indices(tokens.offsets)

    gap_sizes = tokens.starts[1:] - tokens.ends[:-1]
    gap_bytes = string_bytes(normalized)[0][concat_ranges(tokens.ends[:-1], gap_sizes)]
    n_spaces = row_sums(
        np.isin(np.arange(256), list(WHITE_SPACE))[gap_bytes], to_offsets(gap_sizes)
    )
    is_letter = pc.utf8_length(tokens.values).to_numpy() == 1
    can_merge = ((n_spaces == 0) | is_letter[1:] & is_letter[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    starts, ends = (
        np.flatnonzero(np.diff(can_merge, prepend=False, append=False)).reshape(-1, 2).T
    )
    sizes = ends - starts + 1
    run_tokens = to_lists(
        tokens.values.take(concat_ranges(starts, sizes)), to_offsets(sizes)
    )
    runs = pc.binary_join(run_tokens, "")
    merged = split_words(
        pc.replace_substring_regex(runs, _LONG_TOKEN_PATTERN, r"\1 "), WHITE_SPACE
    )
    words = pa.concat_arrays([tokens.values, merged.values])
    return (
        tokens,
        words,
        np.append(text_ids, text_ids[starts][parent_indices(merged.offsets)]),
    )


def _distinct_per_text(
    chunks: list[tuple[pa.Array, np.ndarray]], n_texts: int
) -> pa.Array:
    """Group ``(values, text indices)`` chunks into a list of distinct values per text."""
    values, text_ids = zip(*chunks)
    values = pa.concat_arrays(values).dictionary_encode()
    pairs = np.sort(np.concatenate(text_ids) << 32 | values.indices.to_numpy())
    text_ids, codes = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
    offsets = np.searchsorted(text_ids, np.arange(n_texts + 1))
    return to_lists(values.dictionary.take(codes), offsets)


def _window_keys(texts: pa.Array) -> pa.Array:
    tokens = _candidate_words(texts)[0]
    windows = hash_windows(tokens, WINDOW_WORDS)
    chunks = [(pa.array(keys), tokens.text_of(starts)) for _, starts, keys in windows]
    return _distinct_per_text(chunks, len(texts))


def _words_and_phrases(toxic: DataFrame) -> Column:
    """Extract the distinct words of ``text``, plus its windows found in multiple ``toxic`` texts."""
    keys = toxic.select(
        F.explode_outer(map_texts("text", _window_keys, "array<bigint>"))
    )
    recurring = (
        keys.groupBy("col").count().filter("count > 1").dropna().toArrow()["col"]
    )
    phrases = share(toxic.sparkSession, HashTable(recurring.to_numpy()))

    def extract_terms(texts: pa.Array) -> pa.Array:
        tokens, words, text_ids = _candidate_words(texts)
        chunks = [(words, text_ids)]
        for size, starts, keys in hash_windows(tokens, WINDOW_WORDS):
            starts = starts[phrases.value.find(keys) >= 0]
            chunks.append(
                (join_window_words(tokens, starts, size), tokens.text_of(starts))
            )
        return _distinct_per_text(chunks, len(texts))

    return map_texts("text", extract_terms, "array<string>")


def _suspect_windows(spark: SparkSession, model: ToxicityClassifier) -> Column:
    """Extract the distinct windows of ``text`` that score higher than each of their words."""
    shared = share(spark, model)

    def extract_windows(texts: pa.Array) -> pa.Array:
        tokens, chunks = _candidate_words(texts)[0], []
        for size, starts, decisions in shared.value.windows.decide_windows(
            tokens, WINDOW_WORDS
        ):
            words = tokens.values.take(
                concat_ranges(starts, np.full(len(starts), size))
            ).dictionary_encode()
            word_decisions = shared.value.words.decide(words.dictionary)[
                words.indices.to_numpy()
            ]
            starts = starts[decisions > word_decisions.reshape(-1, size).max(1)]
            chunks.append(
                (join_window_words(tokens, starts, size), tokens.text_of(starts))
            )
        return _distinct_per_text(chunks, len(texts))

    return map_texts("text", extract_windows, "array<string>")


def _stem_prefixes(word: Column) -> Column:
    """Return a word's prefixes and its full form, marked by a trailing space.

    A phrase yields only its full form.
    """
    full_term = F.concat(word, F.lit(" "))
    stems = F.array(
        *(F.substring(full_term, 1, length) for length in _STEM_LENGTHS), full_term
    )
    return F.when(word.contains(" "), F.array(full_term)).otherwise(stems)


def _word_counts(texts: DataFrame, words: Column) -> DataFrame:
    """Compute the document frequency of each ``word`` in the array column ``words``."""
    exploded = texts.select(F.explode_outer(words).alias("word"))
    return materialize(exploded.groupBy("word").count().dropna())


def _log_likelihood(count: Column, texts: int) -> Column:
    """Return the maximum Bernoulli log-likelihood of ``count`` occurrences in ``texts`` trials."""
    outcome_counts = (count, texts - count)
    return sum(
        F.when(n > 0, n * F.ln(n / max(1, texts))).otherwise(0.0)
        for n in outcome_counts
    )


def _find_toxic_stems(
    toxic: DataFrame, clean_counts: DataFrame, n_clean: int
) -> DataFrame:
    """Return the stems that indicate toxicity, with their log-likelihood ratio as ``evidence``."""
    n_toxic = toxic.count()
    stems = F.array_distinct(F.flatten(F.transform("words", _stem_prefixes)))
    toxic_stems = toxic.select(F.explode(stems).alias("stem"), F.lit(1).alias("toxic"))
    stem = F.explode(F.array_distinct(_stem_prefixes(F.col("word")))).alias("stem")
    combined = toxic_stems.unionByName(
        clean_counts.select(stem, "count"), allowMissingColumns=True
    )
    totals = F.count("toxic").alias("toxic"), F.sum("count").alias("clean")
    counts = combined.groupBy("stem").agg(*totals)

    toxic_count = F.col("toxic")
    clean_count = F.least(F.coalesce("clean", F.lit(0)), F.lit(n_clean))
    evidence = (
        _log_likelihood(toxic_count, n_toxic)
        + _log_likelihood(clean_count, n_clean)
        - _log_likelihood(toxic_count + clean_count, n_toxic + n_clean)
    )
    has_min_lift = toxic_count * n_clean >= _MIN_LIFT * clean_count * n_toxic
    return counts.filter((toxic_count > 0) & has_min_lift).select(
        "stem", evidence.alias("evidence")
    )


def _select_strongest_terms(toxic: DataFrame, toxic_stems: DataFrame) -> DataFrame:
    """Select the ``word`` with the highest evidence for each distinct ``text`` with a toxic stem.

    The selected term may be a phrase. Ties go to the term with fewer words.
    """
    words = toxic.select(
        F.xxhash64("text").alias("key"), F.explode("words").alias("word")
    )
    stems = words.withColumn("stem", F.explode(_stem_prefixes(F.col("word"))))
    brevity = (-F.size(F.split("word", " "))).alias("brevity")
    top_term = F.max(F.struct("evidence", brevity, "word"))["word"].alias("word")
    return (
        stems.join(broadcast_if_small(toxic_stems), "stem").groupBy("key").agg(top_term)
    )


def _drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Drop near-duplicates, whose words would otherwise count as independent evidence.

    A text is kept if, for most of its word trigrams, it has the lowest hash among the texts
    containing that trigram.
    """
    texts = documents.select("text", F.xxhash64("text").alias("key")).distinct()
    words = texts.select(
        "key", F.explode(F.array(F.split(F.lower("text"), r"\s+"))).alias("words")
    )
    trigrams = F.transform(
        "words",
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    shingled = words.select(
        "key", F.explode(F.array(F.array_distinct(trigrams))).alias("trigrams")
    )
    with_size = shingled.select("key", F.size("trigrams").alias("size"), "trigrams")
    trigram_keys = with_size.select(
        "key", "size", F.explode_outer("trigrams").alias("trigram")
    )
    trigram_keys = trigram_keys.groupBy("trigram").agg(
        F.min("key").alias("key"), F.min_by("size", "key").alias("size")
    )
    canonical = (
        trigram_keys.groupBy("key", "size")
        .count()
        .filter(2 * F.col("count") > F.col("size"))
    )
    return texts.join(canonical, "key", "left_semi").select("text")


def sample_labelled(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC_DOCUMENTS,
    max_clean: int = MAX_CLEAN_DOCUMENTS,
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a bounded sample of each class, selected by id hash.

    Null labels and texts are dropped. A document with multiple labels is toxic if any label is.
    """
    doc_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
    by_hash = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    selected = (
        by_hash.filter("toxic")
        .limit(max_toxic)
        .union(by_hash.filter("!toxic").limit(max_clean))
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(selected), "doc_id")
    return materialize(sample.select("text", "toxic").dropna())


def label_sentences(documents: DataFrame) -> DataFrame:
    """Split documents (``text``, boolean ``toxic``) into labelled sentences with the same columns.

    All sentences of a clean document are labelled clean. A sentence of a toxic document is labelled
    toxic if it has a stem or phrase significantly associated with toxicity, and dropped otherwise.
    Near-duplicates are removed within each class, so a widely copied text cannot dominate.
    """
    sentence = F.explode(F.split("text", _SENTENCE_BREAK)).alias("text")
    clean = materialize(_drop_near_duplicates(documents.filter("!toxic")))
    toxic = materialize(_drop_near_duplicates(documents.filter("toxic")))
    words = _words_and_phrases(toxic)
    toxic = materialize(toxic.withColumn("words", words))
    stems = _find_toxic_stems(toxic, _word_counts(clean, words), clean.count())
    candidates = materialize(toxic.select(sentence).withColumn("words", words))
    matches = _select_strongest_terms(
        candidates, stems.filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    toxic_sentences = candidates.join(
        matches, F.xxhash64("text") == matches["key"], "left_semi"
    )
    clean_sentences = clean.select(sentence, F.lit(False).alias("toxic"))
    return clean_sentences.union(toxic_sentences.select("text", F.lit(True)))


def fit_sentences(
    sentences: DataFrame,
    max_toxic_terms: int = MAX_TOXIC_TERMS,
    max_clean_words: int = MAX_CLEAN_WORDS,
) -> ToxicityClassifier:
    """Fit the classifier on sentences (``text``, boolean ``toxic``), ignoring null labels.

    Training uses the ``max_toxic_terms`` most frequent toxic terms and the ``max_clean_words`` most
    frequent clean words. Each round of hard negative mining then scores all clean windows and refits
    with up to ``max_clean_words`` more negatives. If no toxic sentence yields a toxic term, the
    classifier flags nothing as toxic.
    """
    sentences = materialize(sentences.select("text", "toxic"))
    clean = sentences.filter("!toxic")
    toxic = sentences.filter("toxic")
    words = _words_and_phrases(toxic)
    toxic = materialize(toxic.withColumn("words", words))
    clean_counts = _word_counts(clean, words)
    toxic_terms = _select_strongest_terms(
        toxic, _find_toxic_stems(toxic, clean_counts, clean.count())
    )

    def collect_top_terms(counts: DataFrame, limit: int) -> pa.Table:
        return (
            counts.orderBy(F.desc("count"), F.xxhash64("word")).limit(limit).toArrow()
        )

    positives = collect_top_terms(toxic_terms.groupBy("word").count(), max_toxic_terms)
    negatives = collect_top_terms(clean_counts, max_clean_words)

    def anti_join(left: pa.Table, right: pa.Table) -> pa.Table:
        return left.filter(
            pc.invert(pc.is_in(left["word"], right["word"].combine_chunks()))
        )

    def fit_windows(clean_terms: pa.Table) -> WordClassifier:
        return fit_word_classifier(
            positives, anti_join(clean_terms, positives), also_inserted=" "
        )

    is_word = ~pc.match_substring(pc.field("word"), " ")
    word_model = fit_word_classifier(
        positives.filter(is_word), anti_join(negatives, positives).filter(is_word)
    )
    model = ToxicityClassifier(word_model, fit_windows(negatives))
    for _ in range(_CLEAN_SEARCHES):
        candidates = _word_counts(
            clean, _suspect_windows(sentences.sparkSession, model)
        )
        hard_negatives = anti_join(
            collect_top_terms(candidates, max_clean_words), negatives
        )
        if not len(hard_negatives):
            break
        negatives = pa.concat_tables([negatives, hard_negatives])
        model = ToxicityClassifier(word_model, fit_windows(negatives))
    return model


def fit_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC_DOCUMENTS,
    max_clean: int = MAX_CLEAN_DOCUMENTS,
) -> ToxicityClassifier:
    """Fit on sentences from at most ``max_toxic`` toxic and ``max_clean`` clean documents."""
    return fit_sentences(
        label_sentences(sample_labelled(documents, labels, max_toxic, max_clean))
    )


def score_toxicity(
    spark: SparkSession, model: ToxicityClassifier, text: Column | str = "text"
) -> Column:
    """Score each text from 0 to 1. Null texts and texts without words get the minimum, 0.02."""
    shared = share(spark, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens, words, text_ids = _candidate_words(texts)
        words = words.dictionary_encode()
        max_scores = np.full(len(texts), NEGATIVE_MARGIN)
        np.maximum.at(
            max_scores,
            text_ids,
            shared.value.words.decide(words.dictionary)[words.indices],
        )
        windows = shared.value.windows.decide_windows(
            tokens, WINDOW_WORDS, floors=max_scores
        )
        for _, starts, decisions in windows:
            np.maximum.at(max_scores, tokens.text_of(starts), decisions)
        return pa.array(1 / (1 + np.exp(-_STEEPNESS * max_scores)))

    return map_texts(text, score_batch, "double")


def drop_toxic(
    documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train on ``labels`` and keep the rows scoring below ``threshold``, preserving all columns."""
    model = fit_documents(documents, labels)
    return documents.filter(score_toxicity(documents.sparkSession, model) < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one third of the labels from training."""
    documents = read_documents(spark, data_dir)
    held_out = assign_fold(3) == 1
    model = fit_documents(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    score = score_toxicity(spark, model).alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
