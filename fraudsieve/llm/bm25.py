"""BM25 over a sharded corpus, using corpus-wide statistics and one inverted index per shard."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.llm.documents import text_bytes

K1, B = 1.2, 0.75

# Statistics are aggregated by hash bucket, so their size is independent of the corpus size.
NUM_BUCKETS = 2**18
COUNTERS = ("term_documents", "topic_documents", "topic_terms", "topic_bytes")

# Tokenisation lowercases A-Z and splits on ASCII punctuation and whitespace.
SEPARATORS = string.punctuation + string.whitespace
TERM_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + SEPARATORS).encode(),
    (string.ascii_lowercase + " " * len(SEPARATORS)).encode(),
)

# Fibonacci hashing constant (2**64 / golden ratio). Multiplying by it mixes the input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Per-document overhead added to the text size when sizing shards. It caps the documents per shard.
ROW_BYTES = 1024


def hash_terms(text: bytes) -> np.ndarray:
    """Return a 32-bit hash of each term's first and last eight bytes, including repeated terms."""
    padded = b" " + text.translate(TERM_TRANSLATION_TABLE) + b" " * 8
    in_term = np.frombuffer(padded, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_term[1:] != in_term[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    shingles = _byte_shingles(padded)
    shift = 8 * np.maximum(8 - lengths, 0).view(np.uint64)
    prefix = shingles[starts] << shift >> shift
    suffix = shingles[starts + np.maximum(lengths - 8, 0)] << shift
    return (
        ((prefix * HASH_MULTIPLIER).byteswap() ^ suffix) * HASH_MULTIPLIER >> 32
    ).view(np.int64)


def compute_topic_hash(text: bytes) -> int:
    """Return a MinHash bucket of the text's 8-byte shingles. Similar texts are more likely to share a bucket."""
    return (
        int(
            (
                _byte_shingles(text.translate(TERM_TRANSLATION_TABLE).ljust(8))
                * HASH_MULTIPLIER
            ).min()
            >> 24
        )
        % NUM_BUCKETS
    )


def _byte_shingles(text: bytes) -> np.ndarray:
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,))


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics. ``topic_edges`` holds the cumulative byte offsets of the topic buckets."""

    idf: np.ndarray
    mean_terms: float
    topic_edges: np.ndarray

    @classmethod
    def gather(cls, docs: DataFrame) -> CorpusStatistics:
        """Compute the statistics in a single pass. Each task emits at most one row per bucket."""
        schema = ", ".join(f"{name} long" for name in ("bucket", *COUNTERS))
        partial_counts_df = docs.select(text_bytes().alias("text")).mapInArrow(
            _count_bucket_statistics, schema
        )
        totals = (
            partial_counts_df.groupBy("bucket")
            .agg(*(F.sum(name).alias(name) for name in COUNTERS))
            .toArrow()
        )
        counters = np.zeros((len(COUNTERS), NUM_BUCKETS), np.int64)
        counters[:, totals["bucket"].to_numpy()] = [
            totals[name].to_numpy() for name in COUNTERS
        ]
        doc_freqs, doc_counts, term_counts, byte_counts = counters
        idf = np.log1p((doc_counts.sum() - doc_freqs + 0.5) / (doc_freqs + 0.5))
        topic_edges = np.append(0, np.cumsum(byte_counts + ROW_BYTES * doc_counts))
        return cls(
            idf.astype(np.float32),
            max(term_counts.sum(), 1) / max(doc_counts.sum(), 1),
            topic_edges,
        )

    def position(self, text: bytes, random_value: int) -> int:
        """Return an offset within the byte range of the text's topic.

        Offset ranges of equal width hold roughly the same amount of text.
        """
        topic = compute_topic_hash(text)
        start, end = self.topic_edges[topic : topic + 2].tolist()
        return start + random_value % max(end - start, 1)


def _count_bucket_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counters = np.zeros((len(COUNTERS), NUM_BUCKETS), np.int64)
    doc_freqs, doc_counts, term_counts, byte_counts = counters
    for batch in batches:
        for value in batch["text"]:
            text = value.as_py()
            terms = hash_terms(text)
            topic = compute_topic_hash(text)
            # NumPy fancy indexing increments a repeated bucket only once, giving document frequency.
            doc_freqs[terms & (NUM_BUCKETS - 1)] += 1
            doc_counts[topic] += 1
            term_counts[topic] += len(terms)
            byte_counts[topic] += len(text)
    nonempty_buckets = np.flatnonzero(counters.any(axis=0))
    yield pa.record_batch(
        [nonempty_buckets, *counters[:, nonempty_buckets]], ["bucket", *COUNTERS]
    )


class InvertedIndex:
    """BM25-weighted postings for one shard. Documents are identified by their index in ``texts``."""

    def __init__(self, texts: Sequence[bytes], stats: CorpusStatistics) -> None:
        self.size = len(texts)
        doc_terms = [hash_terms(text) for text in texts]
        doc_lengths = np.array([len(hashes) for hashes in doc_terms])
        term_doc_pairs = np.concatenate(doc_terms) << 31 | np.repeat(
            np.arange(self.size), doc_lengths
        )
        term_doc_pairs, tf = np.unique(term_doc_pairs, return_counts=True)
        terms = term_doc_pairs >> 31
        self.documents = term_doc_pairs & (2**31 - 1)
        length_norm = K1 * (1 - B + B * doc_lengths / stats.mean_terms)
        self.weights = (
            stats.idf[terms & (NUM_BUCKETS - 1)]
            * tf
            * (K1 + 1)
            / (tf + length_norm[self.documents])
        )

        # For each document, store the posting list range and weight of each term it shares with another document.
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        sizes = np.diff(starts, append=len(terms))
        shared_idx = np.flatnonzero(np.repeat(sizes > 1, sizes))
        shared_idx = np.sort(self.documents[shared_idx] << 32 | shared_idx) & (
            2**32 - 1
        )
        self.edges = np.searchsorted(
            self.documents[shared_idx], np.arange(self.size + 1)
        )
        self.starts = np.repeat(starts, sizes)[shared_idx]
        self.sizes = np.repeat(sizes, sizes)[shared_idx]
        self.own_weights = self.weights[shared_idx]

    def search(self, doc_idx: int, query_terms: int) -> np.ndarray:
        """Score all documents against the ``query_terms`` highest-weighted shared terms of document ``doc_idx``."""
        start = self.edges[doc_idx]
        end = self.edges[doc_idx + 1]
        query_idx = (
            start + self.own_weights[start:end].argsort(kind="stable")[-query_terms:]
        )
        starts = self.starts[query_idx]
        sizes = self.sizes[query_idx]
        postings = (starts + sizes - sizes.cumsum()).repeat(sizes)
        postings += np.arange(len(postings))
        return np.bincount(self.documents[postings], self.weights[postings], self.size)
