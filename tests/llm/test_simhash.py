import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from cartstrata.llm import queries
from cartstrata.llm.covering import build_covering_masks, find_near_duplicate_edges
from cartstrata.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    prose,
    create_docs_df,
    split_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: str | None) -> int:
    words = split_words(text and text.translate(LOWER_CASE))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_components(n_nodes: int, edges) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    component_ids = np.arange(n_nodes)
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids[component_ids == high] = low
    return component_ids.tolist()


def find_components_within_radius(fingerprints: list[int], radius: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return find_components(len(fingerprints), edges)


def test_every_four_bit_combination_has_a_disjoint_mask():
    masks = np.array(build_covering_masks(-1, 4)).view(np.uint64)
    bits = np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    assert len(masks) == 31
    assert (bits.sum(axis=1)[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize(("radius", "max_bucket"), [(0, 4096), (4, 4096), (2, 6)])
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, radius, max_bucket
):
    rng = random.Random(radius)
    fingerprints = set()
    for center, n_varying_bits in ((0, 64), (-1, 20), (rng.getrandbits(62), 9)):
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(n_varying_bits), rng.randint(0, 5))
            )
            fingerprints.add(((center ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints = sorted(fingerprints)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = [
        map(fingerprints.index, edge)
        for edge in find_near_duplicate_edges(
            fingerprints_df, radius, max_bucket
        ).collect()
    ]
    assert find_components(len(fingerprints), edges) == find_components_within_radius(
        fingerprints, radius
    )


def test_edge_case_long_and_near_duplicate_texts_match_brute_force(spark):
    base_text = prose(1, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text.upper(),
        f"{base_text} more",
        "a b c d e",
        prose(2, 140_000),
    ]
    rows = sorted(find_near_duplicate_groups(documents(spark, texts)).collect())
    expected = list(map(fingerprint, texts))
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == find_components_within_radius(
        expected, 4
    )
    assert [row.component_id for row in rows[-5:-2]] == [len(EDGE_CASE_TEXTS)] * 3


def test_keeps_one_row_per_group_with_null_ids_duplicates_and_column_conflicts(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (5, text_b),
        (None, text_c),
        (9, None),
        (8, ""),
    ]
    conflicting_columns = [
        "fingerprint",
        "group",
        "row",
        "id",
        "_checksum",
        "_right_doc_id",
        "component_id",
    ]
    docs_df = create_docs_df(spark, rows).withColumns(
        dict.fromkeys(conflicting_columns, lit("x"))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, text_a), (5, text_b), (None, text_c), (8, "")]
    assert Counter(deduplicated_df.collect()) == Counter(
        (*row, *"x" * len(conflicting_columns)) for row in expected
    )
    groups = find_near_duplicate_groups(docs_df).collect()
    assert Counter(row.component_id for row in groups) == {5: 5, None: 1, 8: 2}


def test_empty_input_yields_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force_on_sample_data(spark, small_data):
    texts = collect_ordered(queries.read_table(spark, small_data, "documents"), "text")
    expected = list(map(fingerprint, texts))
    rows = sorted(queries.near_duplicates(spark, small_data).collect())
    assert [row.fingerprint for row in rows] == [f"{value:016x}" for value in expected]
    assert [row.component_id for row in rows] == find_components_within_radius(
        expected, 4
    )
