"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code keys.

Identical fingerprints are deduplicated first, so any number of copies becomes one row. Distinct
fingerprints are bucketed by their fuzzy keys, and Hamming distances are verified within each bucket.
Oversized buckets are split without losing matches, and each bucket emits a spanning forest instead
of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fraudsieve.llm.components import connected_components, union_sets
from fraudsieve.llm.documents import (
    doc_id,
    build_lookup,
    deduplicate_by_id,
    apply_row_udf,
    text_bytes,
    exclude_documents,
)
from fraudsieve.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from fraudsieve.operators.joins import join_lookups
from fraudsieve.storage.scratch import materialize

SHINGLE_WORDS = 3
SHINGLE_SEED = 42

# Buckets are split at roughly this many fingerprints. Bucket sizes are estimated from a sample.
BUCKET_SIZE = 1024
SAMPLES_PER_BUCKET = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash (the bitwise majority of the text's shingle hashes) as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Documents match when their fingerprints differ in at most ``max_distance`` bits, which cannot exceed three.
    Shingles are ASCII case-insensitive. A text with too few words forms a single shingle. Null and blank texts
    have fingerprint zero, so they match each other. Rows with a null id are dropped and the rest are
    deduplicated by id. Empty input produces an empty result.
    Long texts are not truncated, and other columns are ignored.
    """
    return _assign_components(deduplicate_by_id(docs), shingle_words, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` group, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        _assign_components(docs, shingle_words, max_distance).filter(
            "doc_id != component_id"
        ),
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash = apply_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "long", text_bytes()
    )
    return group_fingerprints(
        materialize(docs.select(doc_id(), simhash.alias("fingerprint"))), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    ``bucket_size`` controls how the work is partitioned and does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    buckets = (
        _assign_buckets(nodes.drop("copies"), bucket_size)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    edges = buckets.mapInArrow(
        partial(_find_verified_edges, max_distance=max_distance), "a long, b long"
    )
    components = (
        nodes.join(connected_components(edges).hint("merge"), "node", "left")
        .filter("copies > 1 OR component < node")
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    labelled = join_lookups(
        fingerprints, build_lookup(components, "fingerprint"), row_id=("doc_id",)
    )
    return labelled.select(
        "doc_id", "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )


def _assign_buckets(nodes: DataFrame, bucket_size: int) -> DataFrame:
    """Emit one row per fingerprint and bucket key, replacing oversized buckets with sub-buckets.

    Sampling only determines which buckets are split and on which bits. Any split preserves all matches.
    """
    schema = "key long, fingerprint long, node long"
    sampled_nodes = nodes.filter(
        F.pmod(
            F.xxhash64("fingerprint"), F.lit(max(1, bucket_size // SAMPLES_PER_BUCKET))
        )
        == 0
    )
    bucketed, sample = nodes.mapInArrow(_explode_fuzzy_keys, schema), materialize(
        sampled_nodes.mapInArrow(_explode_fuzzy_keys, schema)
    )
    while (
        oversized := build_lookup(_find_oversized_buckets(sample), "key")
    ).size_bytes:
        bucketed, sample = (
            _split_buckets(join_lookups(df, oversized, row_id=("node",)))
            for df in (bucketed, sample)
        )
    return bucketed


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, keys = compute_fuzzy_keys(batch["fingerprint"].to_numpy())
        yield batch.select(["fingerprint", "node"]).take(row_indices).add_column(
            0, "key", pa.array(keys)
        )


def _find_oversized_buckets(sample: DataFrame) -> DataFrame:
    """Return each oversized bucket's key and ``masks`` that partition the 64 bits, spreading its varying bits evenly."""
    num_masks = MAX_DISTANCE + 1
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    buckets = (
        sample.groupBy("key")
        .agg(F.count("*").alias("members"), varying_bits)
        .filter(f"members > {SAMPLES_PER_BUCKET}")
    )
    mask_index_expr = f"if(bit_get(varying, bit) = 1, bit_count(varying & ~shiftleft(-1L, bit)), bit) % {num_masks}"
    mask_expr = f"aggregate(sequence(0, 63), 0L, (mask, bit) -> mask | if({mask_index_expr} = part, shiftleft(1L, bit), 0L))"
    return buckets.selectExpr(
        "key", f"transform(sequence(0, {num_masks - 1}), part -> {mask_expr}) AS masks"
    )


def _split_buckets(df: DataFrame) -> DataFrame:
    """Split buckets by mask. Fingerprints within three bits match under one of four masks, so they share a sub-bucket."""
    subkeys_expr = "transform(masks, mask -> xxhash64(key, mask, fingerprint & mask))"
    return df.selectExpr(
        f"explode(coalesce({subkeys_expr}, array(key))) AS key", "fingerprint", "node"
    )


def _find_verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by key. Each batch's last bucket is buffered, as it may continue in the next."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                pending,
                [batch[name].to_numpy() for name in ("key", "fingerprint", "node")],
            ]
        )
        complete, pending = np.split(
            rows, [np.searchsorted(rows[0], rows[0, -1])], axis=1
        )
        yield _build_spanning_forest(*complete, max_distance)
    yield _build_spanning_forest(*pending, max_distance)


def _build_spanning_forest(
    keys: np.ndarray, fingerprints: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and link each row to its component's root (its first row)."""
    fingerprints = fingerprints.view(np.uint64)
    roots = np.arange(len(keys))
    bucket_ends = np.searchsorted(keys, keys, side="right")
    indices, offset = np.arange(len(keys)), 1
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        matches = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + offset])
            <= max_distance
        ]
        union_sets(roots, matches, matches + offset)
        offset += 1
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})
