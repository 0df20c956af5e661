"""Pack related documents into training sequences using lexical retrieval.

Documents are assigned to equal-sized shards, grouped by lexical similarity. Within a shard, the first
document in a context window is the seed, and its top-scoring unused BM25 neighbours fill the window.
A document that overflows continues as the next window's seed, so only the last window of a shard
needs padding. Texts are shuffled once; tokens are never shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.llm.bm25 import CorpusStatistics, InvertedIndex
from fraudsieve.llm.documents import doc_id, build_lookup, apply_row_udf, text_bytes
from fraudsieve.llm.tokens import TOKEN_ID_DTYPE, Encoder
from fraudsieve.operators.joins import join_lookups
from fraudsieve.session import shuffle_partitions

SHARD_BYTES = 16 * 2**20
SEQUENCES_PER_SHARD = 2**32
PIECES_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Duplicate rows go to the same shard unless their count exceeds this threshold.
COPIES_PER_SHARD = 16


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    end_id: int = 0,
    tokenizer: str | None = None,
    query_terms: int = 32,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into pieces that fill context windows.

    Each piece has ``length`` tokens, starting at index ``start`` of the document's ``doc_tokens`` tokens,
    and is placed at ``offset`` in sequence ``sequence_id``. ``ids`` are little-endian unsigned 32-bit integers.
    Neighbours are retrieved using the seed document's ``query_terms`` highest-weighted terms.

    Every row is packed, including rows with a null id. Duplicates are preserved because source mixing
    upsamples intentionally; ``copy`` numbers the rows with the same id within a shard, and a seed never
    retrieves its own copies. Null text produces only ``end_id``. Score ties go to the smallest id.
    Long texts span as many windows as needed. Empty input produces no pieces, and other
    columns are ignored.
    """
    if min(window, query_terms, shard_bytes) < 1:
        raise ValueError("window, query_terms and shard_bytes must be positive")
    spark = docs.sparkSession
    statistics = spark.sparkContext.broadcast(CorpusStatistics.gather(docs))
    shard = apply_row_udf(
        lambda text, random_key: statistics.value.position(text, random_key)
        // shard_bytes,
        "int",
        "text",
        "draw",
    )
    packer = _ShardPacker(
        Encoder(spark, tokenizer), statistics, window, end_id, query_terms
    )
    sharded = _add_random_key(docs).select("doc_id", "text", shard.alias("shard"))
    # Assigning shards round-robin balances tasks better than hash partitioning.
    partitioned = sharded.repartitionById(shuffle_partitions(spark), "shard")
    return partitioned.groupBy("shard").applyInArrow(
        lambda table: packer.pack(table), PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``doc_ids``, ``offsets``, ``length`` and ``ids``.

    Token ids are padded to ``window`` unless the sequence length is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    padding = f"repeat('{np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()}', if(bit_count(length) = 1, 0, {window} - length))"
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").cast("int").alias("length"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "length",
            f"concat(aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)), unhex({padding})) AS ids",
        )
    )


def _add_random_key(docs: DataFrame) -> DataFrame:
    """Add a pseudorandom key, ``draw``. Null and heavily duplicated ids are salted by input partition to avoid skew."""
    df = docs.select(
        doc_id(), text_bytes().alias("text"), F.spark_partition_id().alias("part")
    )
    counts = docs.groupBy(doc_id()).agg(F.count("*").alias("copies"))
    hot_ids = build_lookup(counts.filter(f"copies > {COPIES_PER_SHARD}"), "doc_id")
    random_key_expr = "xxhash64(doc_id, text, if(doc_id IS NULL OR copies IS NOT NULL, part, 0)) AS draw"
    return join_lookups(df, hot_ids, row_id=("doc_id", "part")).selectExpr(
        "doc_id", "text", random_key_expr
    )


@dataclass(frozen=True)
class _ShardPacker:
    encoder: Encoder
    statistics: Broadcast
    window: int
    end_id: int
    query_terms: int

    def pack(self, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids = self.encoder.ids(table["text"].combine_chunks())
        lengths = np.array([len(tokens) + 1 for tokens in token_ids])
        # The index is built with NumPy, which can't reuse memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

        # Pack the n-th copies of all documents together. Rows with a null id aren't treated as duplicates.
        seen_counts = Counter()
        copy_groups = defaultdict(list)
        copy_numbers = np.zeros(len(table), np.int64)
        for row_idx, document_id in enumerate(table["doc_id"].to_pylist()):
            copy_groups[0 if document_id is None else seen_counts[document_id]].append(
                row_idx
            )
            copy_numbers[row_idx] = seen_counts[document_id]
            seen_counts[document_id] += 1
        order, window_offset = [], 0
        for group in copy_groups.values():
            index = InvertedIndex(
                table["text"].take(group).to_pylist(), self.statistics.value
            )
            order += [
                group[idx]
                for idx in self._retrieval_order(
                    index, lengths[group].tolist(), window_offset
                )
            ]
            window_offset = (window_offset + int(lengths[group].sum())) % self.window

        doc_bounds = np.append(0, np.cumsum(lengths[order]))
        piece_bounds = np.union1d(doc_bounds, np.arange(0, doc_bounds[-1], self.window))
        doc_positions = np.searchsorted(doc_bounds, piece_bounds[:-1], side="right") - 1
        source_rows = np.array(order)[doc_positions]
        end_token = np.array([self.end_id], TOKEN_ID_DTYPE)
        token_stream = np.concatenate(
            [part for row_idx in order for part in (token_ids[row_idx], end_token)]
        )
        return pa.table(
            {
                "doc_id": table["doc_id"].take(source_rows),
                "copy": copy_numbers[source_rows],
                "start": piece_bounds[:-1] - doc_bounds[doc_positions],
                "length": np.diff(piece_bounds),
                "doc_tokens": lengths[source_rows],
                "sequence_id": table["shard"][0].as_py() * SEQUENCES_PER_SHARD
                + piece_bounds[:-1] // self.window,
                "offset": piece_bounds[:-1] % self.window,
                "ids": pa.array(
                    (
                        token_stream[start:stop].tobytes()
                        for start, stop in pairwise(piece_bounds.tolist())
                    ),
                    pa.binary(),
                ),
            }
        )

    def _retrieval_order(
        self, index: InvertedIndex, lengths: list[int], window_offset: int
    ) -> list[int]:
        """Return document indices in packing order, starting ``window_offset`` tokens into the first window."""
        order = []
        scores = np.zeros(index.size)
        used_mask = np.zeros(index.size)
        for _ in lengths:
            best_idx = int(scores.argmax())
            used_mask[best_idx] = scores[best_idx] = -np.inf
            if (
                not order
                or not window_offset
                or window_offset + lengths[best_idx] > self.window
            ):
                scores = index.search(best_idx, self.query_terms) + used_mask
            order.append(best_idx)
            window_offset = (window_offset + lengths[best_idx]) % self.window
        return order
