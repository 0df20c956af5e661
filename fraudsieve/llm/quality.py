"""Rule-based document quality filtering with persisted results.

Texts are scanned once, storing each document's metrics and one failure bit per rule. Policies and
ablations are then evaluated with bitwise operations on that narrow table.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.llm.documents import doc_id, apply_row_udf, text_bytes
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import scratch_folder

SYMBOLS = b"#*$%&|<>"
NON_LETTERS = (string.digits + string.punctuation).encode()
BULLETS = tuple(bullet.encode() for bullet in "-*•‣▪")
ELLIPSES = (b"...", "…".encode())
REPEAT_NGRAM_SIZE = 3

# Each rule's failure condition, as a SQL predicate over the metrics. A rule's position is its bit index.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "shouting": "100 * n_upper_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}
MAX_RULES = 63


@dataclass(frozen=True)
class FilterPolicy:
    """A document passes if it fails no ``hard`` rule and at most ``tolerance`` of the ``soft`` rules."""

    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 0


# Never modify a policy version once it is in use, so that earlier selections remain reproducible.
POLICIES = {
    "v1": FilterPolicy(hard=("too_short", "repeated_phrases")),
    "v2": FilterPolicy(
        hard=("too_short", "repeated_phrases", "many_symbols", "shouting"),
        soft=(
            "repeated_lines",
            "few_letters",
            "odd_word_length",
            "bullet_list",
            "trailing_off",
        ),
        tolerance=1,
    ),
}


def measure(text: bytes) -> dict[str, int]:
    """Compute the text metrics used by the quality rules. Blank lines are not counted."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": len(lines),
        "n_upper_words": sum(map(bytes.isupper, words)),
        "n_letter_words": len(text.translate(None, NON_LETTERS).split()),
        "n_bullet_lines": sum(line.lstrip().startswith(BULLETS) for line in lines),
        "n_ellipsis_lines": sum(line.rstrip().endswith(ELLIPSES) for line in lines),
    }


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_NGRAM_SIZE))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64) > 1
    return int(np.convolve(is_repeated, np.ones(REPEAT_NGRAM_SIZE, bool)).sum())


@dataclass(frozen=True)
class QualityResults:
    """A persisted ``table`` of ``doc_id``, metrics and ``failure_bits``, with the ``rules`` in bit order."""

    table: DataFrame
    rules: Mapping[str, str]

    @classmethod
    def record(
        cls,
        docs: DataFrame,
        rules: Mapping[str, str] = RULES,
        folder: Folder | None = None,
    ) -> QualityResults:
        """Evaluate every rule on each document's full text and persist the results, in ``folder`` if given.

        Each input row produces one result row, including duplicates and null ids. Null text has no words.
        A rule that evaluates to null counts as passed. Empty input produces an empty result. Other columns are ignored.
        """
        schema = ", ".join(f"{name} long" for name in measure(b""))
        metrics = docs.select(
            doc_id(), apply_row_udf(measure, schema, text_bytes()).alias("measures")
        )
        return cls._judged(metrics.select("doc_id", "measures.*"), rules, folder)

    def with_rules(
        self, rules: Mapping[str, str], folder: Folder | None = None
    ) -> QualityResults:
        """Return new results with additional ``rules``, evaluated on the stored metrics without rereading the texts.

        Rule names must be new so that existing bits, and the policies that use them, keep their meaning.
        """
        if duplicate_names := rules.keys() & self.rules.keys():
            raise ValueError(
                f"the ledger already has a rule called {', '.join(sorted(duplicate_names))}"
            )
        return self._judged(self.table, {**self.rules, **rules}, folder)

    @classmethod
    def _judged(
        cls, metrics: DataFrame, rules: Mapping[str, str], folder: Folder | None
    ) -> QualityResults:
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"a ledger holds 1 to {MAX_RULES} rules")
        bitmask_expr = " | ".join(
            f"if({predicate}, {1 << bit}L, 0L)"
            for bit, predicate in enumerate(rules.values())
        )
        folder = folder or scratch_folder(metrics.sparkSession)
        table = folder.write_table(
            "ledger", metrics.withColumn("failure_bits", F.expr(bitmask_expr))
        )
        folder.write_json("rules.json", dict(rules))
        return cls(table, rules)

    @classmethod
    def load(cls, folder: Folder) -> QualityResults:
        """Load persisted results and the rules that produced them."""
        return cls(folder.read_table("ledger"), folder.read_json("rules.json"))

    def mask(self, rule_names: Iterable[str]) -> int:
        """Return the bitmask for the named rules."""
        rule_names = set(rule_names)
        if unknown_names := rule_names - self.rules.keys():
            raise ValueError(
                f"the ledger has no rule called {', '.join(sorted(unknown_names))}"
            )
        return sum(
            1 << bit for bit, name in enumerate(self.rules) if name in rule_names
        )

    def passes(
        self, policy: FilterPolicy, failure_bits: Column | None = None
    ) -> Column:
        """Return whether each row passes ``policy``. If given, ``failure_bits`` overrides the stored column."""
        failure_bits = F.col("failure_bits") if failure_bits is None else failure_bits
        soft_failures = F.bit_count(failure_bits.bitwiseAND(self.mask(policy.soft)))
        return (failure_bits.bitwiseAND(self.mask(policy.hard)) == 0) & (
            soft_failures <= policy.tolerance
        )

    def apply(self, policy: FilterPolicy) -> DataFrame:
        """Return the results with a ``kept`` column flagging the rows that pass ``policy``."""
        return self.table.withColumn("kept", self.passes(policy))

    def ablations(self, policy: FilterPolicy) -> DataFrame:
        """For each ``rule``, count the failing documents and the documents and words recovered by disabling it.

        An empty results table produces no rows.
        """
        rule_masks = F.create_map(
            *(F.lit(item) for name in self.rules for item in (name, self.mask([name])))
        )
        patterns = self._patterns().select(
            "*", F.explode(rule_masks).alias("rule", "bit")
        )
        ablated_bits = F.expr("failure_bits & ~bigint(bit)")
        is_recovered = self.passes(policy, ablated_bits) & ~self.passes(policy)
        return patterns.groupBy("rule").agg(
            _total("documents", ablated_bits != F.col("failure_bits")).alias(
                "failing_documents"
            ),
            _total("documents", is_recovered).alias("regained_documents"),
            _total("words", is_recovered).alias("regained_words"),
        )

    def compare(self, old_policy: FilterPolicy, new_policy: FilterPolicy) -> DataFrame:
        """Count ``documents`` and ``words`` for each combination of ``kept_before`` and ``kept_after``."""
        grouped = self._patterns().groupBy(
            self.passes(old_policy).alias("kept_before"),
            self.passes(new_policy).alias("kept_after"),
        )
        return grouped.agg(
            F.sum("documents").alias("documents"), F.sum("words").alias("words")
        )

    def _patterns(self) -> DataFrame:
        return self.table.groupBy("failure_bits").agg(
            F.count("*").alias("documents"), F.sum("n_words").alias("words")
        )


def _total(column: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
