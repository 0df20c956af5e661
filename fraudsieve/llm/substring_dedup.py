"""Deduplicate repeated passages using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts at every word whose hash is a local
minimum. Boundaries depend only on the surrounding few words, so a passage is chunked the same way
wherever it appears, and an insertion affects only adjacent chunks. Runs of whitespace are normalized
to a single space, so line wrapping has no effect. Chunks are matched by digest, and the texts are
shuffled only once, to remove the duplicate spans.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh32_intdigest

from fraudsieve.llm.documents import (
    doc_id,
    deduplicate_by_id,
    apply_row_udf,
    text_bytes,
)
from fraudsieve.operators.joins import HotKeys
from fraudsieve.storage.scratch import materialize

# The hash update is (hash << 1) + GEAR_TABLE[byte] in 16 bits, so it depends only on the last 16 bytes.
HASH_BITS = 16
GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) >> (32 - HASH_BITS) for byte in range(256)],
    np.uint16,
)
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

# UTF-8 lead byte of U+3000, where CJK scripts begin. They don't use spaces, so each character counts as a word.
CJK_LEAD_BYTE = 0xE3

# 96 bits keep collisions unlikely among trillions of chunks.
DIGEST_BYTES = 12
RESULT_SCHEMA = """
    text string, n_chunks long, removed_chunks long, removed_chars long,
    removed_spans array<struct<start: long, end: long>>"""


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling hash after each byte. Each pass doubles the window size."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word."""
    data = np.frombuffer(text, np.uint8)
    is_word_start = ~IS_SPACE.take(data)
    is_word_start[1:] &= ~is_word_start[:-1]
    return np.flatnonzero(is_word_start | (data >= CJK_LEAD_BYTE))


def chunk_text(text: bytes, radius: int) -> tuple[list[bytes], list[int]]:
    """Return whitespace-normalized chunks and their boundaries as word indices, including the end of the last chunk."""
    normalized = b" ".join([*text.split(), b""])
    word_starts = find_word_starts(normalized)
    hashes = compute_gear_hashes(np.frombuffer(normalized, np.uint8))[word_starts]
    is_boundary = np.ones(len(word_starts), bool)
    for offset in range(1, radius + 1):
        is_boundary[offset:] &= hashes[offset:] <= hashes[:-offset]
        is_boundary[:-offset] &= hashes[:-offset] <= hashes[offset:]
    is_boundary[:1] = True
    chunks = [
        normalized[start:end]
        for start, end in pairwise(
            [*word_starts[is_boundary].tolist(), len(normalized)]
        )
    ]
    return chunks, [*np.flatnonzero(is_boundary).tolist(), len(word_starts)]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, radius: int = 3
) -> DataFrame:
    """Remove every run of duplicate chunks that is at least ``min_words`` words long.

    A chunk is a duplicate if it occurs in a document with a smaller id or earlier in the same document, so
    the first occurrence is always kept. Chunks average about 2 * ``radius`` + 1 words, and roughly one chunk
    remains at each end of a passage. The defaults target passages of 50 or more words and preserve common phrases.
    Chunks are compared by their words; a passage is removed along with its trailing whitespace.

    Returns ``doc_id``, the remaining ``text``, ``n_chunks``, ``removed_chunks``, ``removed_chars`` and
    ``removed_spans``, the half-open [``start``, ``end``) code point ranges in the original text. Every document
    produces a row, even if all its text is removed; null text becomes an empty string. Rows with a null id are
    dropped and the rest are deduplicated by id. Empty input produces an empty result.
    Long texts are not truncated, and other columns are ignored.
    """
    if min_words < 1 or radius < 0:
        raise ValueError("min_words must be positive, and radius must not be negative")
    texts = deduplicate_by_id(docs).select(doc_id(), text_bytes().alias("text"))
    digests = apply_row_udf(
        partial(_hash_chunks, radius=radius), "array<binary>", "text"
    )
    chunks = (
        materialize(texts.select("doc_id", digests.alias("digests")))
        .select("doc_id", F.posexplode("digests").alias("chunk", "digest"))
        .filter("digest IS NOT NULL")
    )
    digest_stats = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("holders")
    )
    shared_chunks = materialize(digest_stats.filter("holders > 1").drop("holders"))

    # Shared chunks and the documents containing them both scale with corpus size, so neither is broadcast.
    hot_keys = HotKeys.find(chunks, ["digest"], ["doc_id"])
    duplicates_by_doc = (
        hot_keys.spread(chunks, ["doc_id"], "salt")
        .join(hot_keys.copy(shared_chunks, "salt").hint("merge"), ["digest", "salt"])
        .filter("owner < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("chunk").alias("borrowed"))
    )
    result = apply_row_udf(
        partial(_remove_duplicate_spans, min_words=min_words, radius=radius),
        RESULT_SCHEMA,
        "text",
        "borrowed",
    )
    joined = texts.join(duplicates_by_doc.hint("merge"), "doc_id", "left")
    return joined.select("doc_id", result.alias("outcome")).select(
        "doc_id", "outcome.*"
    )


def _mask_repeated_chunks(chunks: list[bytes]) -> list[bytes | None]:
    """Replace each chunk that occurred earlier in the same text with None."""
    first_seen = {}
    return [
        chunk if first_seen.setdefault(chunk, idx) == idx else None
        for idx, chunk in enumerate(chunks)
    ]


def _hash_chunks(text: bytes, radius: int) -> list[bytes | None]:
    chunks, _ = chunk_text(text, radius)
    return [
        chunk and xxh3_128_digest(chunk)[:DIGEST_BYTES]
        for chunk in _mask_repeated_chunks(chunks)
    ]


def _remove_duplicate_spans(
    text: bytes, borrowed: list[int] | None, min_words: int, radius: int
) -> tuple:
    chunks, word_bounds = chunk_text(text, radius)
    is_duplicate = np.array(
        [chunk is None for chunk in _mask_repeated_chunks(chunks)], bool
    )
    is_duplicate[borrowed or []] = True
    runs = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False)).reshape(
            -1, 2
        )
        if is_duplicate.any()
        else ()
    )
    runs = [
        (run_start, run_end)
        for run_start, run_end in runs
        if word_bounds[run_end] - word_bounds[run_start] >= min_words
    ]
    byte_bounds = (
        [0, *find_word_starts(text)[word_bounds[1:-1]].tolist(), len(text)]
        if runs
        else []
    )
    retained_parts = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for run_start, run_end in runs:
        retained_parts.append(text[byte_offset : byte_bounds[run_start]].decode())
        span_start = char_offset + len(retained_parts[-1])
        byte_offset = byte_bounds[run_end]
        char_offset = span_start + len(
            text[byte_bounds[run_start] : byte_bounds[run_end]].decode()
        )
        removed_spans.append((span_start, char_offset))
    retained_parts.append(text[byte_offset:].decode())
    removed_chunks, removed_chars = (
        int(sum(end - start for start, end in ranges))
        for ranges in (runs, removed_spans)
    )
    return (
        "".join(retained_parts),
        len(is_duplicate),
        removed_chunks,
        removed_chars,
        removed_spans,
    )
