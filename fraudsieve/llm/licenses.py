"""Licence detection by aligning texts with templates using patience diff.

Alignment tolerates line wrapping, comment markers, inserted names and small edits. The scan is a single
pass without a shuffle; the templates are serialized with the UDF.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.llm.documents import doc_id, apply_row_udf, text_of
from fraudsieve.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from fraudsieve.llm.patience import align_words

WORD_PATTERN = re.compile(r"[^\W_]+")

# Maximum length of a match, as a multiple of its template's word count.
MAX_SPAN_RATIO = 2
MATCHES_SCHEMA = "array<struct<license: string, category: string, coverage: double, start: long, end: long>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``category``, ``coverage`` and all ``matches`` for each document.

    A match must align at least ``min_coverage`` of a template's words, including all keywords, ignoring
    case and punctuation; ``start`` and ``end`` are code point offsets. When matches share words, the
    best-scoring one is kept, with ties going to the earlier template. The document's licence comes from the
    most restrictive match (latest in ``categories``), with ties broken by coverage, then earliest position.

    If nothing matches, as with null or empty text, licence and category are null and coverage is 0. Every
    row gets a result, including duplicates and rows with a null id. Empty input produces empty output.
    Long texts are not truncated, and other columns are ignored.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    if unknown := {template.category for template in templates} - set(categories):
        raise ValueError(f"categories lacks {', '.join(sorted(unknown))}")
    scanned = docs.select(
        doc_id(),
        apply_row_udf(
            _LicenseScanner(templates, min_coverage), MATCHES_SCHEMA, text_of()
        ).alias("matches"),
    )
    category_order = F.lit(list(categories)).cast("array<string>")
    ranked = F.transform(
        "matches",
        lambda match: F.struct(
            F.array_position(category_order, match["category"]),
            match["coverage"],
            -match["start"],
            match.alias("match"),
        ),
    )
    return scanned.withColumn("ruling", F.array_max(ranked)["match"]).selectExpr(
        "doc_id",
        "ruling.license",
        "ruling.category",
        "coalesce(ruling.coverage, 0D) AS coverage",
        "matches",
    )


def _words(text: str) -> list[str]:
    return list(map(str.lower, WORD_PATTERN.findall(text)))


class _Alignment(NamedTuple):
    template: LicenseTemplate
    coverage: float
    places: list[int]


class _TemplateMatcher:
    """Matches a single template against a tokenized text."""

    def __init__(self, template: LicenseTemplate, min_coverage: float) -> None:
        self.template = template
        self.words = _words(template.text)
        self.counts = Counter(self.words)
        self.key_words = frozenset(_words(template.key_words))
        self.needed = max(1, math.ceil(round(min_coverage * len(self.words), 9)))

    def could_match(self, doc_vocabulary: set[str]) -> bool:
        """Check whether these words could reach the minimum coverage. This prefilter has no false negatives."""
        return (
            self.key_words <= doc_vocabulary
            and sum(self.counts.get(word, 0) for word in doc_vocabulary) >= self.needed
        )

    def alignments(self, words: list[str]) -> Iterator[_Alignment]:
        """Yield an alignment for each window that starts at a template word and passes the coverage and keyword checks."""
        hits = [pos for pos, word in enumerate(words) if word in self.counts]
        for hit_index, start in enumerate(hits):
            end = start + MAX_SPAN_RATIO * len(self.words)
            if bisect_left(hits, end) - hit_index < self.needed:
                continue
            window = words[start:end]
            if (Counter(window) & self.counts).total() < self.needed:
                continue
            positions = [start + pos for pos, _ in align_words(window, self.words)]
            if len(positions) >= self.needed and self.key_words <= {
                words[pos] for pos in positions
            }:
                yield _Alignment(
                    self.template, len(positions) / len(self.words), positions
                )


class _LicenseScanner:
    """Matches all templates against a text."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self.matchers = [
            _TemplateMatcher(template, min_coverage) for template in templates
        ]
        self.vocabulary = {word for matcher in self.matchers for word in matcher.words}

    def __call__(self, text: str) -> list[tuple]:
        words = _words(text)
        doc_vocabulary = self.vocabulary.intersection(words)
        candidates = (
            matcher for matcher in self.matchers if matcher.could_match(doc_vocabulary)
        )
        alignments = [
            alignment
            for matcher in candidates
            for alignment in matcher.alignments(words)
        ]
        if not alignments:
            return []
        spans = [word.span() for word in WORD_PATTERN.finditer(text)]
        matched_positions = set()
        matches = []
        for template, coverage, positions in sorted(
            alignments, key=_score_alignment, reverse=True
        ):
            if matched_positions.isdisjoint(positions):
                matched_positions.update(positions)
                start = spans[positions[0]][0]
                end = spans[positions[-1]][1]
                matches.append(
                    (template.license, template.category, coverage, start, end)
                )
        return sorted(matches, key=lambda match: match[-2])


def _score_alignment(alignment: _Alignment) -> tuple[float, float]:
    """Score by aligned words, with a gap penalty of 0.5 per word so a match doesn't extend into an adjacent notice."""
    aligned_count = len(alignment.places)
    return (
        aligned_count
        - (alignment.places[-1] + 1 - alignment.places[0] - aligned_count) / 2,
        alignment.coverage,
    )
