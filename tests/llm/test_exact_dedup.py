import hashlib

import numpy as np
import pytest

from fraudsieve.llm.exact_dedup import DigestIndex, find_exact_duplicates
from fraudsieve.llm.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def expected_groups(texts):
    normalized = [(text or "").encode().lower() for text in texts]
    keep_ids = {text: doc_id for doc_id, text in enumerate(normalized)}
    return {
        n: (keep_ids[text], normalized.count(text), keep_ids[text] == n)
        for n, text in enumerate(normalized)
    }


def collect_groups(df):
    return {
        doc_id: (row.keep_id, row.group_size, row.kept)
        for doc_id, row in collect_by_id(df).items()
    }


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash == PerfectHash.build(keys[::-1])
    assert 8 * sum(map(len, perfect_hash.levels)) <= 4 * count + 32


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_dedup_keeps_max_id_including_for_hot_keys(spark, as_if_large):
    long_text = generate_text(0, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one ",
        "éà İ ß 日本語 😀",
        long_text,
        long_text.upper(),
        long_text + ".",
        *["Hot", "hOT"] * 2500,
    ]
    rows = [*texts, (3, "one"), (4, "An earlier text under a taken id"), (None, "one")]
    assert collect_groups(
        find_exact_duplicates(documents(spark, rows))
    ) == expected_groups(texts)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = ["abc", "ABC", "xyz", "xyz", "other"]
    result_df = find_exact_duplicates(
        documents(spark, texts),
        digest=lambda text: hashlib.sha256(bytes(len(text))).digest(),
    )
    assert collect_groups(result_df) == expected_groups(texts)


def test_deduplicates_against_saved_index_and_within_batch(spark, output):
    corpus_df = documents(
        spark, ["old", "OLD", "other", *(generate_text(seed, 3) for seed in range(50))]
    )
    DigestIndex.build(corpus_df).save(output)
    batch_df = documents(
        spark, [(1, "Old"), (100, "old"), (2, "new"), (102, "New"), (103, None)]
    )
    result_df = find_exact_duplicates(
        batch_df, DigestIndex.load(output, corpus_df)
    ).drop("digest")
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, False, True),
        (2, 102, 2, False, False),
        (100, 1, 2, False, True),
        (102, 102, 2, True, False),
        (103, 103, 1, True, False),
    ]


def test_extended_index_matches_full_rebuild(spark):
    first_batch = [*EDGE_CASE_TEXTS, "old"]
    second_batch = [
        (100, "OLD"),
        (101, "new"),
        (101, "new"),
        (102, None),
        (None, "no id"),
    ]
    index = DigestIndex.build(documents(spark, first_batch))
    extended = index.extended(documents(spark, second_batch))
    rebuilt = DigestIndex.build(documents(spark, first_batch + second_batch))
    assert sorted(extended.shards.collect()) == sorted(rebuilt.shards.collect())

    third_batch_df = documents(spark, [(200, "New"), (201, "ONE"), (202, "newer")])
    assert collect_groups(find_exact_duplicates(third_batch_df, extended)) == {
        200: (101, 1, False),
        201: (3, 1, False),
        202: (202, 1, True),
    }
    with pytest.raises(ValueError, match="already uses"):
        index.extended(documents(spark, ["a text under a taken id"]))


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
