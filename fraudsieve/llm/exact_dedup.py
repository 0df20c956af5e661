"""Exact deduplication using a minimal perfect hash index of text digests.

The index has one slot per distinct text in a corpus, holding its full SHA-256 digest and the id of the
canonical document (``winner``). A document is a duplicate only if both its digest and its text match
the canonical document's. Only digests and the texts of duplicates and their canonical documents are shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.llm.documents import (
    doc_id,
    join_by_id,
    build_lookup,
    deduplicate_by_id,
    apply_row_udf,
    text_bytes,
    text_of,
    exclude_documents,
)
from fraudsieve.llm.perfect_hash import PerfectHash
from fraudsieve.operators.joins import HotKeys, join_lookups
from fraudsieve.session import shuffle_partitions
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import materialize

DIGEST_WORDS = 4
DIGESTS_PER_SHARD = 2**18
SHARD_SCHEMA = "shard long, levels array<binary>, digests binary, winners binary"


def sha256(text: bytes) -> bytes:
    """Return the SHA-256 digest of the ASCII-lowercased text."""
    return hashlib.sha256(text.lower()).digest()


@dataclass(frozen=True)
class DigestIndex:
    """Index of the distinct texts in ``corpus``. Each row of ``shards`` holds a perfect hash and its slots."""

    shards: DataFrame
    shard_count: int
    corpus: DataFrame

    @classmethod
    def build(cls, corpus: DataFrame) -> DigestIndex:
        """Index a corpus. Among duplicates, the document with the largest id is canonical."""
        corpus = deduplicate_by_id(corpus)
        return cls.from_digests(_compute_digests(corpus, sha256), corpus)

    @classmethod
    def from_digests(cls, digests: DataFrame, corpus: DataFrame) -> DigestIndex:
        """Index a corpus from its materialized ``doc_id`` and ``digest`` columns."""
        shard_count = max(
            shuffle_partitions(digests.sparkSession),
            math.ceil(digests.count() / DIGESTS_PER_SHARD),
        )
        canonical_ids = (
            digests.groupBy("digest")
            .agg(F.max("doc_id").alias("winner"))
            .withColumn("shard", _shard_id(shard_count))
        )
        return cls(
            materialize(
                canonical_ids.groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA)
            ),
            shard_count,
            corpus,
        )

    def extended(self, new_docs: DataFrame) -> DigestIndex:
        """Return an index of the corpus plus ``new_docs``, whose ids must not already be in the corpus.

        Only the new texts are hashed; existing digests are read from the shards.
        """
        new_docs = deduplicate_by_id(new_docs)
        if (
            self.corpus.select(doc_id())
            .join(new_docs.select(doc_id()), "doc_id", "semi")
            .count()
        ):
            raise ValueError("the load has ids that the corpus already uses")
        existing_digests = self.shards.mapInArrow(
            _explode_shards, "doc_id long, digest binary"
        )
        existing_texts, new_texts = (
            docs.select(doc_id(), text_of().alias("text"))
            for docs in (self.corpus, new_docs)
        )
        return self.from_digests(
            existing_digests.union(_compute_digests(new_docs, sha256)),
            existing_texts.union(new_texts),
        )

    def save(self, folder: Folder) -> None:
        """Save the index so incremental loads can be deduplicated without rehashing the corpus."""
        folder.write_table("shards", self.shards)
        folder.write_json("index.json", {"shard_count": self.shard_count})

    @classmethod
    def load(cls, folder: Folder, corpus: DataFrame) -> DigestIndex:
        """Load a saved index of ``corpus``."""
        return cls(
            folder.read_table("shards"),
            folder.read_json("index.json")["shard_count"],
            deduplicate_by_id(corpus),
        )

    def probe(self, digests: DataFrame) -> DataFrame:
        """Add each digest's canonical id as ``winner``, or null if absent. Hot shards are salted to handle skew."""
        probes = digests.withColumn("shard", _shard_id(self.shard_count))
        hot_keys = HotKeys.find(probes, ["shard"], ["doc_id"])
        salted_probes = hot_keys.spread(probes, ["doc_id"], "salt").groupBy(
            "shard", "salt"
        )
        replicated_shards = hot_keys.copy(self.shards, "salt").groupBy("shard", "salt")
        return salted_probes.cogroup(replicated_shards).applyInArrow(
            _probe_shard, "doc_id long, digest binary, winner long"
        )


def find_exact_duplicates(
    docs: DataFrame,
    history: DigestIndex | None = None,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``in_history`` for every document.

    Texts are compared after ASCII lowercasing, with null treated as empty. A duplicate of a text in
    ``history`` is never kept, and its ``keep_id`` refers to the historical document. The remaining documents
    are deduplicated against each other, keeping the largest id. ``group_size`` counts the matching
    documents in ``docs``. ``digest`` must return 32 bytes; the result is exact even with hash collisions.

    Rows with a null id are dropped and duplicate ids count once. Empty input produces empty output.
    Long texts are not truncated, and other columns are ignored.
    """
    return _summarise_duplicates(
        _resolve_duplicates(deduplicate_by_id(docs), history, digest)
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, _resolve_duplicates(docs, history, sha256).filter("NOT kept")
    )


def _compute_digests(docs: DataFrame, digest: Callable[[bytes], bytes]) -> DataFrame:
    return materialize(
        docs.select(
            doc_id(), apply_row_udf(digest, "binary", text_bytes()).alias("digest")
        )
    )


def _resolve_duplicates(
    docs: DataFrame, history: DigestIndex | None, digest: Callable[[bytes], bytes]
) -> DataFrame:
    """Map each document to its canonical id, reindexing misses and hash collisions until none remain."""
    pending = _compute_digests(docs, digest)
    resolved = None
    while True:
        index = history or DigestIndex.from_digests(pending, docs)
        is_kept = F.lit(False) if history else F.col("winner") == F.col("doc_id")
        probed = materialize(index.probe(pending)).withColumns(
            {"kept": is_kept, "in_history": F.lit(bool(history))}
        )
        hits = probed.filter("winner IS NOT NULL")
        collisions = materialize(
            _find_hash_collisions(hits.filter("NOT kept"), docs, index.corpus)
        )
        pending = (
            probed.filter("winner IS NULL")
            .select("doc_id", "digest")
            .unionByName(collisions)
        )
        verified_hits = (
            hits.join(collisions, "doc_id", "anti") if collisions.count() else hits
        )
        resolved = (
            verified_hits if resolved is None else resolved.unionByName(verified_hits)
        )
        if not pending.count():
            return resolved
        history = None


def _find_hash_collisions(
    hits: DataFrame, docs: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Return the hits whose text differs from the canonical text in ``corpus``, ignoring ASCII case."""
    canonical_ids = hits.select(F.col("winner").alias("doc_id")).distinct()
    canonical_texts = join_by_id(
        corpus.select(doc_id(), text_of().alias("text")), canonical_ids, "semi"
    ).toDF("winner", "original")
    candidates = join_by_id(
        docs.select(doc_id(), text_of().alias("text")),
        hits.drop("kept", "in_history"),
        "inner",
    )
    pairs = join_lookups(
        materialize(candidates),
        build_lookup(canonical_texts, "winner"),
        row_id=("doc_id",),
    )
    text_lower, original_lower = (
        F.translate(name, ascii_uppercase, ascii_lowercase)
        for name in ("text", "original")
    )
    texts_match = F.col("text").eqNullSafe(F.col("original")) | text_lower.eqNullSafe(
        original_lower
    )
    return pairs.filter(~texts_match).select("doc_id", "digest")


def _summarise_duplicates(resolved: DataFrame) -> DataFrame:
    resolved = resolved.withColumn("group", F.struct("winner", "in_history"))
    duplicate_counts = build_lookup(
        resolved.filter("NOT kept").groupBy("group").agg(F.count("*").alias("repeats")),
        "group",
    )
    return join_lookups(resolved, duplicate_counts, row_id=("doc_id",)).selectExpr(
        "doc_id",
        "winner AS keep_id",
        "coalesce(repeats, 0) + if(in_history, 0, 1) AS group_size",
        "kept",
        "digest",
        "in_history",
    )


def _shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count))


def _words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, DIGEST_WORDS)


def _build_shard(winners: pa.Table) -> pa.Table:
    keys = _words(b"".join(winners["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "levels": [perfect_hash.levels],
            "digests": [keys[slot_order].tobytes()],
            "winners": [
                winners["winner"].to_numpy()[slot_order].astype("<i8").tobytes()
            ],
        }
    )


def _explode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed_digests, packed_ids in zip(batch["digests"], batch["winners"]):
            ids = np.frombuffer(packed_ids.as_py(), "<i8")
            keys = pa.Array.from_buffers(
                pa.binary(8 * DIGEST_WORDS),
                len(ids),
                [None, packed_digests.as_buffer()],
            )
            yield pa.record_batch({"doc_id": ids, "digest": keys.cast(pa.binary())})


def _probe_shard(probes: pa.Table, shards: pa.Table) -> pa.Table:
    canonical_ids = pa.nulls(len(probes), pa.int64())
    for shard in shards.to_pylist():
        keys = _words(b"".join(probes["digest"].to_pylist()))
        slots = PerfectHash(shard["levels"]).slots(keys)
        is_miss = (_words(shard["digests"])[slots] != keys).any(axis=1)
        canonical_ids = pa.array(
            np.frombuffer(shard["winners"], "<i8")[slots], mask=is_miss
        )
    return probes.select(["doc_id", "digest"]).append_column("winner", canonical_ids)
