"""Weighted source mixing that keeps source proportions nearly constant throughout the output.

Each source is a stream of shuffled documents, repeated as needed and split into fixed-size blocks. Output
slots are assigned to sources by a golden-ratio stride over the cumulative weights, and a source's k-th slot
gets its k-th block. Planning uses only DataFrame operations on ids and sizes; texts are joined on demand.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.llm.documents import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    doc_id,
    deduplicate_by_id,
    text_of,
)
from fraudsieve.llm.prefix_sums import add_prefix_sums
from fraudsieve.operators.ordering import add_running_sums
from fraudsieve.session import shuffle_partitions
from fraudsieve.storage.scratch import materialize

INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2

# Use decimals so that sums don't depend on task completion order.
WEIGHT_TYPE = "decimal(24, 12)"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class SourceMix:
    """A weighted mix of the sources in ``docs``.

    ``members`` holds each document's ``size`` and its source's ``source_size`` and ``target``. Each row of
    ``pieces`` is a span of ``words`` words from ``doc_id``, starting at ``first_word``, for a given ``epoch``.
    The span is placed at ``offset`` in the block of ``source`` assigned to ``slot``.
    """

    docs: DataFrame
    members: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with the number of words ``taken`` across all epochs and its ``first_slot``."""
        doc_usage = self.pieces.groupBy("doc_id").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.members.join(doc_usage, "doc_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "first_slot",
        )

    def blocks(self) -> DataFrame:
        """Return each block's ``source``, ``words``, ``doc_ids`` and ``texts``, to be read in ``slot`` order.

        Each text is the span of its document that falls in the block, including the whitespace before each word.
        """
        span = F.struct("slot", "source", "offset", "first_word", "words")
        spans_by_doc = self.pieces.groupBy("doc_id").agg(
            F.collect_list(span).alias("pieces")
        )
        texts = self.docs.select(doc_id(), text_of().alias("text")).join(
            spans_by_doc.hint("merge"), "doc_id"
        )
        tokenized = texts.select(
            "doc_id",
            "pieces",
            _split_words_with_whitespace(F.col("text")).alias("all_words"),
        )
        spans = tokenized.select("doc_id", "all_words", F.inline("pieces"))
        text = F.expr(
            "array_join(slice(all_words, int(first_word + 1), int(words)), '') AS text"
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", text))
        ).alias("parts")
        blocks = spans.groupBy("slot", "source").agg(
            F.sum("words").alias("words"), sorted_spans
        )
        return blocks.selectExpr(
            "slot", "source", "words", "parts.doc_id AS doc_ids", "parts.text AS texts"
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, preserving all columns. See ``pieces`` for their order.

        Each source's last document is truncated to meet the target, and its ``n_chars`` is updated.
        """
        cutoffs = self.pieces.groupBy("doc_id", "epoch").agg(
            F.expr("nullif(sum(words), max(size)) AS cut")
        )
        cutoffs = cutoffs.groupBy("doc_id").agg(
            F.collect_list(F.coalesce("cut", F.lit(0))).alias("cuts")
        )
        keyed_docs = self.docs.select(doc_id(), F.struct("*").alias("row"))
        sampled = keyed_docs.join(cutoffs.hint("merge"), "doc_id").select(
            "row", F.explode("cuts").alias("cut")
        )
        truncated_text = F.array_join(
            F.slice(
                _split_words_with_whitespace(text_of("row.text")),
                F.lit(1),
                F.col("cut").cast("int"),
            ),
            "",
        )
        truncated_row = F.col("row").withField("text", truncated_text)
        if "n_chars" in self.docs.columns:
            truncated_row = truncated_row.withField(
                "n_chars",
                F.length(truncated_text).cast(self.docs.schema["n_chars"].dataType),
            )
        return sampled.select(
            F.when(F.col("cut") > 0, truncated_row).otherwise(F.col("row")).alias("row")
        ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    seed: int = 0,
) -> SourceMix:
    """Build a mix of ``budget`` times the word count of ``docs``, weighted by the ``source`` column.

    ``weights`` maps each source to its weight; unlisted sources are not sampled. A sequence of weights
    is assigned round-robin to the sources in code point order, nulls last. Targets are capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. Each source then
    meets its target to the nearest word. The result depends on ``seed`` but not on partitioning.

    Null is treated as its own source. Null and blank texts have size 0 and are not sampled. Rows with a null
    id are dropped and duplicate ids count once. Long texts span multiple blocks. Empty input produces an
    empty mix, and other columns are preserved by ``SourceMix.documents``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, budget, max_epochs) < 0
        or block_words < 1
    ):
        raise ValueError(
            "weights must be given, block_words must be positive, and nothing may be negative"
        )
    docs = deduplicate_by_id(docs)
    source = F.col("source").cast("string")
    doc_sizes = materialize(
        docs.select(
            doc_id(),
            source.alias("source"),
            # Non-null key that sorts in source order, nulls last.
            F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("stream"),
            F.regexp_count(text_of(), F.lit(f"{NON_WHITESPACE_PATTERN}+"))
            .cast("long")
            .alias("size"),
        )
    )
    sources = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    plan = _allocate_quotas(
        materialize(_assign_source_weights(sources, weights)), budget, max_epochs
    )
    plan = materialize(
        add_running_sums(
            plan,
            [],
            ["stream"],
            {"blocks": f"(quota + {block_words - 1}) div {block_words}"},
        )
    )

    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 2)
    bucket = F.floor(sort_key / 2**62 * shuffle_partitions(docs.sparkSession))
    source_stats = plan.select("stream", "source_size", "target", "quota")
    members = materialize(
        add_prefix_sums(
            doc_sizes, "stream", bucket, [sort_key, "doc_id"], "size", source_stats
        )
    )
    pieces = _split_into_blocks(members, block_words).join(
        _schedule_blocks(plan, block_words), ["stream", "block"]
    )
    return SourceMix(docs, members, pieces.drop("stream"))


def find_golden_ratio_stride(slot_count: int) -> int:
    """Return a stride near ``slot_count`` / golden ratio that is coprime to it, so every slot is visited once.

    Smaller continued fraction terms of stride / slot_count give a more even distribution.
    """

    def sum_partial_quotients(stride: int) -> float:
        dividend, total = slot_count, 0
        while stride:
            dividend, stride, total = (
                stride,
                dividend % stride,
                total + dividend // stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(slot_count * INVERSE_GOLDEN_RATIO)
    return min(
        range(max(1, ideal - 100), ideal + 101),
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _split_words_with_whitespace(text: Column) -> Column:
    return F.split(text, f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})")


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        stream_keys = F.array(
            *(F.lit("1" if name is None else f"0{name}") for name in weights)
        )
        weight = F.try_element_at(
            F.map_from_arrays(stream_keys, _decimal_array(weights.values())), "stream"
        )
    else:
        sources = add_running_sums(materialize(sources), [], ["stream"], {"place": "1"})
        weight = F.get(
            _decimal_array(weights), ((F.col("place") - 1) % len(weights)).cast("int")
        )
    return sources.select(
        "stream",
        "source_size",
        F.coalesce(weight, F.lit(0)).cast(WEIGHT_TYPE).alias("weight"),
    )


def _decimal_array(values: Sequence[float]) -> Column:
    return F.array(*(F.lit(float(value)).cast(WEIGHT_TYPE) for value in values))


def _allocate_quotas(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count and ``quota``, the target rounded to whole words.

    Sources reach their caps in order of size / weight. Each source yields a candidate number of words per
    unit weight, assuming only the preceding sources are capped. The correct value is the largest candidate.
    """
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    order_by = [F.col("source_size") / F.col("weight").cast("double"), "stream"]
    cumulative = add_running_sums(
        sources.filter("weight > 0"),
        [],
        order_by,
        {"sizes": "source_size", "weights": "weight"},
    )
    remaining = float(budget * total_words) - float(max_epochs) * (
        F.col("sizes") - F.col("source_size")
    )
    words_per_weight = (
        cumulative.agg(
            F.max(remaining / F.expr("double(weights_total - weights + weight)"))
        ).first()[0]
        or 0.0
    )
    cap = float(max_epochs) * F.col("source_size")
    target = F.least(cap, words_per_weight * F.col("weight").cast("double"))
    return sources.withColumns(
        {"target": target, "quota": F.floor(F.least(cap, target + 0.5))}
    )


def _schedule_blocks(plan: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a ``stream`` and a ``block`` index within that stream.

    Slots map to a lattice with one point per block, so each source gets exactly as many slots as it has blocks.
    """
    spark = plan.sparkSession
    slot_count = plan.agg(F.max("blocks")).first()[0] or 0
    num_partitions = shuffle_partitions(spark)
    modulus = max(slot_count, 1)
    point_expr = f"bigint(cast(id AS decimal(19)) * {find_golden_ratio_stride(modulus)}BD % {modulus}BD)"
    points = spark.range(0, slot_count, numPartitions=num_partitions).selectExpr(
        "id AS slot", f"{point_expr} AS point"
    )
    # Bin the points to turn the range join into an equi-join.
    bin_size, bins_per_chunk = 256, 512
    ranges = plan.filter("quota > 0").selectExpr(
        "stream",
        f"blocks - (quota + {block_words - 1}) div {block_words} AS low",
        "blocks - 1 AS high",
    )
    # Explode the bins in chunks so that no single row holds all bins of a large source.
    chunks = ranges.withColumn(
        "run",
        F.expr(
            f"explode(sequence(low div {bin_size}, high div {bin_size}, {bins_per_chunk}))"
        ),
    )
    bins = chunks.withColumn(
        "cell",
        F.expr(
            f"explode(sequence(run, least(run + {bins_per_chunk - 1}, high div {bin_size})))"
        ),
    )
    assignments = points.withColumn("cell", F.expr(f"point div {bin_size}")).join(
        bins, "cell"
    )
    assignments = assignments.filter("point BETWEEN low AND high").select(
        "slot", "stream"
    )
    ranked = add_prefix_sums(
        assignments,
        "stream",
        F.expr(f"slot div {math.ceil(modulus / num_partitions)}"),
        ["slot"],
        F.lit(1),
    )
    return ranked.selectExpr("stream", "start AS block", "slot")


def _split_into_blocks(members: DataFrame, block_words: int) -> DataFrame:
    """Repeat each stream up to its quota and split its documents at block boundaries."""
    spans = (
        members.filter("size > 0 AND start < quota")
        .withColumn(
            "epoch",
            F.expr("explode(sequence(0L, (quota - 1 - start) div source_size))"),
        )
        .withColumn("begin", F.expr("epoch * source_size + start"))
        .withColumn("finish", F.expr("least(begin + size, quota)"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(begin div {block_words}, (finish - 1) div {block_words}))"
            ),
        )
    )
    span_start = f"greatest(begin, block * {block_words})"
    span_end = f"least(finish, (block + 1) * {block_words})"
    return spans.selectExpr(
        *("stream", "block", "source", "doc_id", "size", "epoch"),
        f"{span_start} - begin AS first_word",
        f"{span_end} - {span_start} AS words",
        f"{span_start} - block * {block_words} AS offset",
    )
