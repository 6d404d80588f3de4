"""Test weighted SimHash and block-table search against pure Python and brute-force references."""

import math
import re
from collections import Counter

import pytest
import regex
import xxhash

from coinstrata.llm.fingerprints import (
    find_near_pairs,
    summarize_neighbourhoods,
    term_fingerprints,
)
from tests.comparing import get_physical_plan
from tests.llm.test_near_duplicates import generate_random_walks, signed
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tests.tables import values


def reference_simhash(text):
    votes = [0] * 64
    for word, count in Counter(
        regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    ).items():
        length = min(len(word), 15)
        term_code = xxhash.xxh64_intdigest(word.encode(), 42) & ~15 | length
        term_hash = xxhash.xxh64_intdigest(term_code.to_bytes(8, "little"), 42)
        weight = int(length * (1 + math.log(count)))
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_edge_case_fingerprints_match_reference_without_python_udfs(spark):
    result_df = term_fingerprints(make_documents_df(spark, make_edge_case_rows()))
    expected = {
        doc_id: reference_simhash(text) for doc_id, text in make_edge_case_rows()
    }
    assert values(result_df, "doc_id", "fingerprint") == list(expected.items())
    assert not re.search("Python|Pandas|MapInArrow", get_physical_plan(result_df))


def test_distance_increases_with_fraction_of_changed_words(spark):
    words = generate_text(1, 1000).split()
    replacements = generate_text(2, 1000, "sa pe ti go nu bra el wy").split()
    texts = [
        " ".join(replacements[:n_changed] + words[n_changed:])
        for n_changed in (0, 3, 400, 1000)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    fingerprints = dict(values(term_fingerprints(docs_df), "doc_id", "fingerprint"))
    minor_dist, partial_dist, full_dist = (
        hamming_distance(fingerprints[0], fingerprints[i]) for i in (1, 2, 3)
    )
    assert minor_dist <= 3 < partial_dist < full_dist


@pytest.mark.parametrize("radius, blocks, tile_size", [(3, 6, 1024), (4, 5, 4)])
def test_radius_search_matches_brute_force(spread_out, radius, blocks, tile_size):
    hashes = list(map(signed, generate_random_walks(radius))) + [0] * 60
    rows = [*enumerate(hashes), (-1, None)]
    rows = spread_out.createDataFrame(rows, "doc_id long, fingerprint long")
    distinct = sorted(set(hashes))
    pairs = [
        (a, b, hamming_distance(a, b)) for a in distinct for b in distinct if a < b
    ]
    result_df = find_near_pairs(rows, radius, blocks, tile_size)
    assert values(result_df, *result_df.columns) == [
        pair for pair in pairs if pair[2] <= radius
    ]

    neighbours = [
        [i for i, b in enumerate(hashes) if hamming_distance(a, b) <= radius]
        for a in hashes
    ]
    expected = [(doc_id, len(ids) - 1, ids[0]) for doc_id, ids in enumerate(neighbours)]
    result_df = summarize_neighbourhoods(rows, radius, blocks, tile_size)
    assert values(result_df, "doc_id", "n_near", "first_near_id") == [
        (-1, None, None),
        *expected,
    ]


def test_block_count_must_exceed_radius(spark):
    with pytest.raises(ValueError):
        find_near_pairs(spark.range(1).toDF("fingerprint"), radius=4, blocks=4)


def test_empty_input(spark):
    assert summarize_neighbourhoods(
        term_fingerprints(make_documents_df(spark, []))
    ).isEmpty()
