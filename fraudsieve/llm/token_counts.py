"""Token counts by field or section.

Tokenizing sections separately gives counts that don't sum to the document total, because tokens merge
across section boundaries. Instead, each document is tokenized once and tokens are attributed to sections
by character offset. The counts then sum exactly, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.llm.documents import doc_id, apply_batch_udf, text_of
from fraudsieve.llm.tokens import Encoder

# A token that crosses a boundary is attributed by its first character, its last, or the majority of them.
ATTRIBUTION_RULES = ("first", "last", "majority")
SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
COUNTS_SCHEMA = "array<struct<section: string, chars: long, tokens: long, crossing_tokens: long, doc_tokens: long>>"


def section(name: str, start: Column, end: Column) -> Column:
    """Build a section struct for the zero-based code point range ``[start, end)``."""
    return F.struct(
        F.lit(name).alias("name"),
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
    )


def split_head_body_tail(text: Column) -> Column:
    """Split text into sections for the first line, middle lines and last line. Lines include their line break."""
    length = F.length(text)
    head_end = F.least(F.length(F.substring_index(text, "\n", 1)) + 1, length)
    last_line = F.substring_index(F.rtrim(text, F.lit("\n")), "\n", -1)
    tail_start = F.greatest(
        F.length(F.rtrim(text, F.lit("\n"))) - F.length(last_line), head_end
    )
    return F.array(
        section("head", F.lit(0), head_end),
        section("body", head_end, tail_start),
        section("tail", tail_start, length),
    )


def count_field_tokens(
    docs: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Run ``count_section_tokens`` on ``fields`` concatenated with ``separator``, treating nulls as empty."""
    sections, start = [], F.lit(0)
    for name in fields:
        end = start + F.length(text_of(name))
        sections.append(section(name, start, end))
        start = end + len(separator)
    text = F.concat_ws(separator, *map(text_of, fields))
    concatenated_df = docs.select(
        "doc_id", text.alias("text"), F.array(*sections).alias("sections")
    )
    return count_section_tokens(concatenated_df, F.col("sections"), rule, tokenizer)


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``section``, ``chars``, ``tokens``, ``crossing_tokens`` and ``doc_tokens``.

    ``sections`` is an array of ``section`` structs. Each document produces one row per section name, plus
    a row with a null name if it has text outside the sections or has no sections. Where sections overlap,
    the first one listed takes precedence; a section with a null start or end is empty. ``crossing_tokens``
    is the subset of ``tokens`` that cross a section boundary and were attributed by ``rule``; "majority"
    breaks ties in favor of the earlier characters.

    Null text is treated as empty. Every row is counted, including duplicates and rows without an id. Empty
    input gives an empty result. Long texts are not truncated, and extra columns are ignored unless
    ``sections`` references them.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    encoder = Encoder(docs.sparkSession, tokenizer)

    def count_batch(texts: pa.Array, spans: pa.Array) -> Iterator[list[tuple]]:
        for length, offsets, doc_sections in zip(
            pc.utf8_length(texts).to_pylist(), encoder.offsets(texts), spans
        ):
            yield _attribute_tokens(length, *offsets, doc_sections.as_py(), rule)

    counts_df = docs.select(
        doc_id(),
        apply_batch_udf(
            count_batch, COUNTS_SCHEMA, text_of(), sections.cast(SECTIONS_SCHEMA)
        ).alias("counts"),
    )
    return counts_df.select("doc_id", F.inline("counts"))


def _attribute_tokens(
    length: int, starts: np.ndarray, ends: np.ndarray, sections: list | None, rule: str
) -> list[tuple]:
    sections = [sec for sec in sections or [] if sec]
    names = list(dict.fromkeys([None, *(sec["name"] for sec in sections)]))
    boundaries, section_ids = _split_section_intervals(sections, names, length)
    first = np.searchsorted(boundaries[:-1], starts, side="right") - 1
    last = np.maximum(np.searchsorted(boundaries[:-1], ends, side="left") - 1, first)
    assignments = section_ids[last if rule == "last" else first]
    crossing = np.flatnonzero(first != last)
    for token in crossing if rule == "majority" else ():
        candidates = section_ids[first[token] : last[token] + 1]
        overlaps = np.diff(
            np.clip(
                boundaries[first[token] : last[token] + 2], starts[token], ends[token]
            )
        )
        assignments[token] = candidates[
            np.bincount(candidates, overlaps)[candidates].argmax()
        ]
    char_counts, token_counts, crossing_counts = (
        np.bincount(labels, weights, len(names)).astype(int).tolist()
        for labels, weights in (
            (section_ids, np.diff(boundaries)),
            (assignments, None),
            (assignments[crossing], None),
        )
    )
    rows = [
        (*row, len(starts))
        for row in zip(names, char_counts, token_counts, crossing_counts)
    ]
    return rows if char_counts[0] or len(rows) == 1 else rows[1:]


def _split_section_intervals(
    sections: list[dict], names: list[str | None], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split a text wherever the section changes. Return the boundaries and each interval's index in ``names``."""
    name_to_index = {name: index for index, name in enumerate(names)}
    sections = [
        sec for sec in sections if sec["start"] is not None and sec["end"] is not None
    ]
    spans = np.clip(
        np.array([(sec["start"], sec["end"]) for sec in sections], int).reshape(-1, 2),
        0,
        length,
    )
    boundaries = np.unique([0, length, *spans.flat])
    section_ids = np.zeros(len(boundaries) - 1, int)
    for sec, (start, end) in zip(
        reversed(sections), np.searchsorted(boundaries, spans[::-1])
    ):
        section_ids[start:end] = name_to_index[sec["name"]]
    change_points = np.flatnonzero(np.diff(section_ids, prepend=-1))
    return np.append(boundaries[change_points], length), section_ids[change_points]
