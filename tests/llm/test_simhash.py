import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fraudsieve.llm import golay
from fraudsieve.llm.components import connected_components
from fraudsieve.llm.simhash import (
    _assign_buckets,
    fingerprint,
    group_fingerprints,
    find_near_duplicates,
)
from fraudsieve.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_components,
    documents,
    generate_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def flip_bits(value, bits):
    return (value ^ sum(1 << bit for bit in bits)) % 2**64 - 2**63


def test_golay_code_is_perfect_with_one_or_six_indices_per_word():
    assert sorted(np.bincount((golay.ERROR_PATTERNS >= 0).sum(axis=1)).tolist()) == [
        0
    ] * 5 + [1 + 23 + 253, 1771]


@pytest.mark.parametrize("seed", range(5))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    original = random.Random(seed).getrandbits(64) if seed else 2**63
    variants = np.array(
        [
            flip_bits(original, bits)
            for distance in range(4)
            for bits in combinations(range(64), distance)
        ]
    )
    row_indices, keys = golay.compute_fuzzy_keys(variants)
    assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(variants)


def test_unrelated_fingerprints_rarely_share_a_key():
    _, keys = golay.compute_fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) - len(np.unique(keys)) < 20


def test_fingerprints_match_reference_implementation():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        generate_text(0),
        "a b c " * 3 + "A B",
        "tie one two three",
    ]:
        assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_near_duplicate_clusters_match_brute_force(spark):
    long_text = generate_text(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " end",
        long_text.upper(),
        *[generate_text(2)] * 30,
        *(generate_text(seed) for seed in range(3, 9)),
    ]
    results = collect_by_id(
        find_near_duplicates(
            documents(spark, [*texts, (3, texts[3]), (None, long_text)])
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in results.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in results.items()
    } == brute_force_clusters(fingerprints)
    assert results[2].component_id == 0 and results[
        len(EDGE_CASE_TEXTS) + 1
    ].component_id == len(EDGE_CASE_TEXTS)


def test_splitting_oversized_buckets_preserves_clusters(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(0)
    varying_bits = [0, 63, *rng.sample(range(1, 63), 22)]
    fingerprints = {
        doc_id: flip_bits(12345, rng.sample(varying_bits, rng.randint(4, 6)))
        for doc_id in range(400)
    }
    fingerprints_df = create_small_dataframe(
        spark, fingerprints.items(), "doc_id long, fingerprint long"
    )
    clusters = {
        row.doc_id: row.component_id
        for row in group_fingerprints(fingerprints_df, bucket_size=32).collect()
    }
    assert (
        clusters == brute_force_clusters(fingerprints)
        and 10 < len(set(clusters.values())) < 200
    )

    distinct_df = (
        fingerprints_df.groupBy("fingerprint").min("doc_id").toDF("fingerprint", "node")
    )
    max_size_before = np.unique(
        golay.compute_fuzzy_keys(np.unique(list(fingerprints.values())))[1],
        return_counts=True,
    )[1].max()
    max_size_after = np.unique(
        _assign_buckets(distinct_df, bucket_size=16).toArrow()["key"],
        return_counts=True,
    )[1].max()
    assert max_size_before > 40 and max_size_after <= 16


def test_connected_components_label_chains_and_stars_with_min_node(spark):
    nodes = random.Random(1).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:80], nodes[1:80]),
        *((nodes[80], node) for node in nodes[81:190]),
    ]
    edges += zip(nodes[190::2], nodes[191::2])
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "a long, b long"), links_per_task=30
    )
    assert dict(components_df.collect()) == reference_components(nodes, edges)


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        group_fingerprints(documents(spark, []), max_distance=4)
