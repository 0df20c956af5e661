import pytest

from fraudsieve.llm.quality import (
    POLICIES,
    RULES,
    QualityResults,
    FilterPolicy,
    measure,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

# Synthetic texts, keyed by the quality rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 49),
    "repeated_phrases": " ".join([generate_text(0, 30)] * 3),
    "many_symbols": generate_text(0).replace(" ", "### "),
    "shouting": generate_text(0).upper(),
    "repeated_lines": "\nMenu\n".join(generate_text(seed, 12) for seed in range(12)),
    "few_letters": generate_text(0) + " " + " ".join(map(str, range(1000, 1040))),
    "odd_word_length": " ".join(
        generate_text(seed, 4).replace(" ", "") for seed in range(60)
    ),
    "bullet_list": "\n".join(f"• {generate_text(seed, 12)}" for seed in range(8)),
    "trailing_off": "\n".join(f"{generate_text(seed, 12)}…" for seed in range(8)),
}
TWO_SOFT_VIOLATIONS_TEXT = "\n".join(
    f"• {generate_text(seed, 12)}..." for seed in range(8)
)


def test_metrics_match_hand_computed_example():
    metrics = measure("a b c é\n \na b c é\n \n<X\xa0Y> a b\r\n".encode())
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lines",
    )
    assert [metrics[name] for name in metric_names] == [11, 15, 2, 1, 8, 3]
    assert (
        measure(b"x x x x")["n_repeat_words"] == 4
        and measure(b"x x x")["n_repeat_words"] == 0
    )


def test_policies_and_ablations_use_stored_failure_bits(spark, output):
    QualityResults.record(
        documents(
            spark,
            [
                *LOW_QUALITY_TEXTS.values(),
                TWO_SOFT_VIOLATIONS_TEXT,
                generate_text(1, 50),
            ],
        ),
        folder=output,
    )
    results = QualityResults.load(output)
    verdicts = results.apply(POLICIES["v2"]).sort("doc_id").collect()
    assert [row.failure_bits for row in verdicts] == [
        *(1 << bit for bit in range(len(RULES))),
        0b110000000,
        0,
    ]
    assert [row.kept for row in verdicts] == [False] * 4 + [True] * 5 + [False, True]

    ablations = {
        row.rule: tuple(row[1:]) for row in results.ablations(POLICIES["v2"]).collect()
    }
    assert ablations["too_short"] == (1, 1, 49) and ablations["few_letters"] == (
        1,
        0,
        0,
    )
    assert ablations["bullet_list"] == (2, 1, 104) and len(ablations) == len(RULES)
    changes = {
        tuple(row[:2]): row.documents
        for row in results.compare(POLICIES["v1"], POLICIES["v2"]).collect()
    }
    assert changes == {(False, False): 2, (True, False): 3, (True, True): 6}
    with pytest.raises(ValueError, match="no rule called spam"):
        results.apply(FilterPolicy(hard=("spam",)))


def test_returns_one_verdict_per_edge_case_row(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (50, generate_text(0, 30_000)),
        (None, generate_text(1)),
        (51, generate_text(2)),
        (51, generate_text(2)),
    ]
    verdicts = (
        QualityResults.record(documents(spark, rows)).apply(POLICIES["v2"]).collect()
    )
    assert len(verdicts) == len(rows)
    assert sorted(row.doc_id or 0 for row in verdicts if row.kept) == [0, 50, 51, 51]
    assert (
        QualityResults.record(documents(spark, [])).ablations(POLICIES["v2"]).collect()
        == []
    )


def test_added_rule_uses_next_bit_and_preserves_existing_bits(spark, output):
    results = QualityResults.record(
        documents(spark, [None, generate_text(0, 60), generate_text(1, 200)])
    )
    results.with_rules({"under_100_words": "n_words < 100"}, output)
    extended_results = QualityResults.load(output)
    before = collect_by_id(results.table)
    after = collect_by_id(
        extended_results.apply(FilterPolicy(hard=("under_100_words",)))
    )
    bit = 1 << len(results.rules)
    assert [
        after[doc_id].failure_bits - before[doc_id].failure_bits for doc_id in range(3)
    ] == [bit, bit, 0]
    assert [after[doc_id].kept for doc_id in range(3)] == [False, False, True]
    with pytest.raises(ValueError, match="too_short"):
        results.with_rules({"too_short": "n_words < 10"})
