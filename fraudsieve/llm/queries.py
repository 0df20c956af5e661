"""Queries that run each operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.llm.chat import extract_loss_texts, parse_new_turns
from fraudsieve.llm.documents import read_documents, text_of
from fraudsieve.llm.exact_dedup import find_exact_duplicates
from fraudsieve.llm.language import LanguageModel
from fraudsieve.llm.licenses import scan_licenses
from fraudsieve.llm.mixing import mix_sources
from fraudsieve.llm.packing import pack_documents
from fraudsieve.llm.quality import POLICIES, QualityResults
from fraudsieve.llm.simhash import find_near_duplicates
from fraudsieve.llm.substring_dedup import remove_repeated_passages
from fraudsieve.llm.token_counts import count_section_tokens, split_head_body_tail

MIX_SETTINGS = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, policy: str = "v2"
) -> DataFrame:
    """Compute each document's quality metrics and evaluate them against the baseline rules and ``policy``."""
    results = QualityResults.record(read_documents(spark, data_dir))
    evaluated = results.apply(POLICIES[policy]).withColumn(
        "base_failed", ~results.passes(POLICIES["v1"])
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack related documents into 1,024-token sequences and return each piece with a checksum of its token ids."""
    pieces = pack_documents(read_documents(spark, data_dir), tokenizer=tokenizer)
    return piece_checksums(pieces).drop("copy", "ids")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages removed, along with the removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 3, 1, 2, ... to 150% of the corpus size and report per-document usage."""
    return mix_sources(read_documents(spark, data_dir), **MIX_SETTINGS).usage()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id retained from its exact-duplicate group."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the tokens in the first line, the body and the last line of each document."""
    return count_section_tokens(
        read_documents(spark, data_dir),
        split_head_body_tail(text_of()),
        tokenizer=tokenizer,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    predictions = LanguageModel.fit(docs.filter(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices in each document and identify the most restrictive one."""
    return scan_licenses(read_documents(spark, data_dir))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from language classifier training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC-32 checksum of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and hash each conversation's turns and the text selected by its loss mask.

    Used to audit the formatting. SHA-256 can't be merged from partial results, so unlike the formatter,
    this collects each conversation into a single row.
    """
    serialized_turns = F.transform(
        parse_new_turns(),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = windows.select(
        "conv_id",
        "is_long",
        "position",
        serialized_turns.alias("turns"),
        F.array_join(extract_loss_texts(), "").alias("loss"),
        F.length("text").alias("chars"),
    )
    sorted_windows = F.sort_array(
        F.collect_list(F.struct("position", "turns", "loss"))
    ).alias("windows")
    # Only long conversations need a shuffle; the rest are hashed in the task that formatted them.
    regular_convs, long_convs = (
        parsed.filter(predicate)
        .groupBy("conv_id")
        .agg(sorted_windows, F.sum("chars").alias("formatted_chars"))
        for predicate in ("NOT is_long", "is_long")
    )
    return regular_convs.union(long_convs).selectExpr(
        "conv_id",
        "bigint(size(flatten(windows.turns))) AS n_turns",
        "sha2(array_join(flatten(windows.turns), ''), 256) AS turns_sha256",
        "bigint(length(array_join(windows.loss, ''))) AS loss_chars",
        "sha2(array_join(windows.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(windows)) AS n_windows",
    )
