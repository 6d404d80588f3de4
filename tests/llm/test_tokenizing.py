"""Tests for BPE encoding, decoding and token counts, using the tokenizers library as a reference."""

import hashlib
import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from coinstrata.llm import token_counts
from coinstrata.llm.bpe import BytePairModel
from coinstrata.llm.encoding import (
    TokenizerCodec,
    bpe_round_trip,
    encode_documents,
    round_trip_documents,
)
from coinstrata.llm.pretokens import (
    DEFAULT_TOKENIZER,
    PreTokenizer,
    byte_alphabet,
    read_tokenizer,
)
from coinstrata.llm.token_counts import (
    LengthLookup,
    count_tokens,
    document_token_counts,
)
from tests.comparing import get_physical_plan
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.tables import values


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def path(request):
    return get_tokenizer_path(request.param)


def encode_with_library(hf_tokenizer, texts):
    encodings = hf_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_encoding_matches_library(tokenizer_config, texts):
    words, word_indices, text_offsets = PreTokenizer(tokenizer_config).split(
        pa.array(texts)
    )
    ids, token_offsets = BytePairModel(tokenizer_config).encode(words)
    ids_by_word = [ids[start:end].tolist() for start, end in pairwise(token_offsets)]
    expected = encode_with_library(
        Tokenizer.from_str(json.dumps(tokenizer_config)), texts
    )
    for text, (start, end), expected_ids in zip(
        texts, pairwise(text_offsets), expected, strict=True
    ):
        actual_ids = [
            token for index in word_indices[start:end] for token in ids_by_word[index]
        ]
        assert actual_ids == expected_ids, ascii(text)


def test_encoding_matches_library_for_unicode_characters(path):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, 0x20000, 37),
    ]
    texts = [f"A{chr(code)}b {chr(code) * 2}. 1{chr(code)}" for code in code_points]
    assert_encoding_matches_library(read_tokenizer(path), texts)


def test_encoding_matches_library_for_random_strings_and_repeated_characters(path):
    rng = random.Random(0)
    alphabets = [
        "ab",
        "ahe ",
        "etaoinshrdlu",
        "!.-=' \n",
        "abcdefghijklmnopqrstuvwxyzé'S",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in [*range(40)] * 20 + [5000]
    ]
    runs = [char * length for char in "ao.!" for length in range(1, 70)]
    assert_encoding_matches_library(read_tokenizer(path), texts + runs)


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_library_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 60:
        left, right = rng.choices(tokens[:15], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append([left, right])
    vocabulary = {
        token: token_id for token_id, token in enumerate(byte_alphabet() + tokens[3:])
    }
    tokenizer_config = read_tokenizer(get_tokenizer_path("byte_bpe_50k.json")) | {
        "added_tokens": []
    }
    tokenizer_config["model"] |= {"vocab": vocabulary, "merges": merges}
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(3000)]
    assert_encoding_matches_library(tokenizer_config, tokens + texts)


def test_merges_only_words_that_fail_validation(monkeypatch):
    model = BytePairModel(read_tokenizer())
    merged_indices = []
    original_merge = model._merge
    monkeypatch.setattr(
        model,
        "_merge",
        lambda *args: merged_indices.extend(args[1]) or original_merge(*args),
    )
    words = ["the", "market", *set(generate_text(0, 500).replace(".", "").split())]
    model.encode(pa.array(words))
    assert 0 < len(set(merged_indices)) < len(words)
    assert not {0, 1} & set(merged_indices)


@pytest.mark.parametrize(
    "change",
    [
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"normalizer": {"type": "StripAccents"}},
    ],
)
def test_rejects_unsupported_tokenizer_steps(change):
    with pytest.raises(ValueError, match="unsupported"):
        PreTokenizer(read_tokenizer() | change)


def test_round_trip_matches_library_for_edge_cases(spark, path):
    rows = sorted(make_edge_case_rows(), key=lambda row: row[0])
    hf_tokenizer = Tokenizer.from_file(path)
    encoded_df = encode_documents(make_documents_df(spark, rows), path)
    decoded_df = encoded_df.withColumn(
        "decoded", TokenizerCodec(spark, path).decode("token_ids")
    )
    expected = [
        (doc_id, ids, len(ids), hf_tokenizer.decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(
            rows, encode_with_library(hf_tokenizer, [text for _, text in rows])
        )
    ]
    assert values(decoded_df, "doc_id", "token_ids", "n_tokens", "decoded") == expected


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(0, [320, None, 10**6, -1, 321]), (1, None), (2, [10**6]), (3, [322])]
    input_df = spark.createDataFrame(rows, "row int, ids array<int>")
    decoded_df = input_df.withColumn("text", TokenizerCodec(spark).decode("ids"))
    expected = Tokenizer.from_file(get_tokenizer_path()).decode_batch(
        [[320, 10**6, 321], [], [10**6], [322]]
    )
    assert values(decoded_df, "row", "text") == list(enumerate(expected))


def test_sample_corpus_digests_and_counts_match_library(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    texts = table["text"].to_pylist()
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    digests, counts = [], []
    for doc_id, text, ids in zip(
        table["doc_id"].to_pylist(), texts, encode_with_library(hf_tokenizer, texts)
    ):
        payloads = (
            np.array(ids, "<u4").tobytes(),
            hf_tokenizer.decode(ids, False).encode(),
        )
        digests.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
        counts.append((doc_id, len((text or "").encode()), len(ids), len(ids) > 2048))
    for query, expected in ((bpe_round_trip, digests), (document_token_counts, counts)):
        result_df = query(spark, sample_dir)
        assert values(result_df, *result_df.columns) == expected


@pytest.mark.parametrize(
    "tiers", [{}, {"table_entries": 5, "cache_entries": 3}, {"sample_documents": 0}]
)
def test_token_counts_are_independent_of_lookup_and_cache_settings(spark, tiers):
    rows = sorted(make_edge_case_rows(), key=lambda row: row[0])
    ids_by_doc = encode_with_library(
        Tokenizer.from_file(get_tokenizer_path()), [text for _, text in rows]
    )
    counts_df = count_tokens(make_documents_df(spark, rows), token_limit=2, **tiers)
    assert values(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 2)
        for (doc_id, text), ids in zip(rows, ids_by_doc)
    ]


def test_lookup_table_is_built_from_all_documents(spark, monkeypatch):
    lookup_tables = []

    def capture_lookup(model, frequent_words, cache_entries):
        lookup_tables.append(frequent_words.to_pylist())
        return LengthLookup(model, frequent_words, cache_entries)

    monkeypatch.setattr(token_counts, "LengthLookup", capture_lookup)
    monkeypatch.setattr(token_counts, "share", lambda *_: None)
    words = ["".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    count_tokens(make_documents_df(spark, enumerate([*words, *["often"] * 3])))
    assert lookup_tables == [["often", *words]]


def test_token_counts_match_sentencepiece(spark, sample_dir):
    rng = random.Random(0)
    path = get_tokenizer_path("piece_bpe_32k.model")
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [text for _, text in make_edge_case_rows()] + [
        " " * length for length in range(40)
    ]
    texts += ["".join(rng.choices([*"  ▁ae1.\né", "<s>"], k=12)) for _ in range(2000)]
    ids_by_doc = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in texts]
    )
    counts_df = count_tokens(
        make_documents_df(spark, enumerate(texts)), path, table_entries=500
    )
    assert values(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, ids_by_doc))
    )


def test_cache_is_bounded_and_stores_only_lookup_misses():
    lookup = LengthLookup(
        BytePairModel(read_tokenizer()), pa.array(["the"]), cache_entries=2
    )
    lookup.lengths(pa.array(["the", "kalomi", "x" * 500]))
    assert list(lookup.cache) == ["kalomi"]
    lookup.lengths(pa.array(["one", "two", "three"]))
    assert len(lookup.cache) == 2


def test_tokenization_uses_one_arrow_eval_and_no_shuffle(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for operator in (count_tokens, round_trip_documents, encode_documents):
        plan = get_physical_plan(operator(documents_df))
        assert "Exchange" not in plan
        assert plan.count(") ArrowEvalPython") == 1


def test_handles_empty_input_and_null_document(spark):
    assert count_tokens(make_documents_df(spark, [])).isEmpty()
    assert round_trip_documents(make_documents_df(spark, [])).isEmpty()
    assert values(
        round_trip_documents(make_documents_df(spark, [(None, None)])), "n_tokens"
    ) == [0]
