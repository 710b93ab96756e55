import random
from itertools import combinations

import pytest
import xxhash

from ordertally.llm import simhash
from ordertally.llm.gray_index import link_fingerprints
from ordertally.workspace import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(3, 1 << 16), (3, 7), (0, 50), (6, 50)]
)
def test_index_components_match_all_pairs_comparison(spark, max_distance, page_size):
    rng = random.Random(max_distance)
    values = {0, 1, 2**63, 2**64 - 1, 2**63 - 1}
    for length in [*range(1, 30), 300]:
        value = rng.getrandbits(64)
        for _ in range(length):
            bits_to_flip = rng.sample(range(64), rng.randint(1, max_distance + 1))
            value ^= sum(1 << bit for bit in bits_to_flip)
            values.add(value)
    signed = [value - 2**64 * (value >> 63) for value in values]
    fingerprints = spark.createDataFrame(zip(signed), "fingerprint long")
    with Scratch(spark, "test") as scratch:
        edges = link_fingerprints(
            fingerprints, max_distance, scratch, page_size
        ).collect()
    expected_edges = [
        pair for pair in combinations(signed, 2) if distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected_edges)


def test_groups_match_brute_force(spark):
    near_duplicates = [
        f"{generate_text(i % 5, 400)} {generate_text(i, i // 5)}" for i in range(100)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *near_duplicates,
                near_duplicates[0].upper(),
                "ha " * 70_000,
            ],
            start=-3,
        )
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    links = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in links)
    rows = simhash.simhash_groups(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {
        row.doc_id: row.component_id for row in rows
    } == reference_connected_components(fingerprints, links)


def test_deduplicates_to_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
    ]
    docs = documents(
        spark, [*rows, (8, text_d, "en"), (8, text_d, None), (8, text_d.upper())]
    )
    groups = simhash.simhash_groups(docs).collect()
    assert len(groups) == 10
    expected = {(5, 5), (7, 5), (None, 5), (None, None), (8, 8)}
    assert {(row.doc_id, row.component_id) for row in groups} == expected
    deduplicated = simhash.drop_near_duplicates(docs).collect()
    assert len(deduplicated) == 4
    assert {row.text.lower(): row.doc_id for row in deduplicated} == {
        text_a: 5,
        text_b: None,
        text_c: 5,
        text_d: 8,
    }
