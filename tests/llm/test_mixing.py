import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fraudsieve.llm.mixing import find_golden_ratio_stride, mix_sources
from tests.comparing import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

SOURCES = ["hot", "hot", "hot", "b", "B", "é", None, ""]
ROWS = [(n, generate_text(n, n % 40), None, SOURCES[n % 8]) for n in range(400)]
ROWS += [(500 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [(600, None, None, "silent"), (601, generate_text(0, 20_000), None, "long")]


def size(text):
    return len((text or "").encode().split())


def redistributed_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= over_cap


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30_030, 1_000_003])
def test_stride_visits_every_slot_with_low_discrepancy(slots):
    stride = find_golden_ratio_stride(slots)
    in_first_third = np.arange(slots) * stride % slots < slots / 3
    assert math.gcd(stride, slots) == 1
    assert np.abs(np.cumsum(in_first_third - in_first_third.mean())).max() < 5


def test_sources_meet_redistributed_targets_in_evenly_interleaved_blocks(spark):
    mix = mix_sources(
        documents(spark, [*ROWS, ROWS[7], (None, "no id")]),
        (3, 1, 2),
        budget=1.5,
        block_words=16,
    )
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += size(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistributed_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
    )
    assert (
        1 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )

    usage = collect_by_id(mix.usage())
    sampled_words = Counter()
    for doc_id, text, _, source in ROWS:
        row = usage.pop(doc_id)
        assert (row.size, row.source_size, row.target) == (
            size(text),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken <= 2 * row.size
        sampled_words[source] += row.taken
    assert not usage and all(
        abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes
    )

    block_sizes = defaultdict(int)
    for piece in mix.pieces.sort("slot", "offset").collect():
        assert (
            piece.offset == block_sizes[piece.slot, piece.source]
            and piece.first_word + piece.words <= piece.size
        )
        block_sizes[piece.slot, piece.source] += piece.words
    assert [slot for slot, _ in block_sizes] == list(range(len(block_sizes)))
    assert sum(num_words != 16 for num_words in block_sizes.values()) <= len(sizes)
    for source in sizes:
        source_mask = np.array(
            [block_source == source for _, block_source in block_sizes]
        )
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 5
    assert not any(
        node in physical_plan(mix.usage()) for node in ("Python", "Arrow", "Pandas")
    )


def test_mixed_documents_match_word_targets_regardless_of_partitioning(
    spark, configure
):
    docs_df = documents(spark, ROWS)
    weights = {"b": 2.5, None: 0.5, "absent": 9}
    mixed_df = mix_sources(docs_df, weights, budget=0.05).documents()
    rows = mixed_df.collect()
    word_counts = Counter()
    original_texts = {row[0]: row[1] for row in ROWS}
    for row in rows:
        word_counts[row.source] += size(row.text)
        assert original_texts[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
    budget = 0.05 * sum(map(size, original_texts.values()))
    assert (
        word_counts == {"b": round(budget * 5 / 6), None: round(budget / 6)}
        and mixed_df.columns == docs_df.columns
    )
    assert max(Counter(row.doc_id for row in rows).values()) == 2

    configure({"spark.sql.shuffle.partitions": "5"})
    repartitioned_rows = (
        mix_sources(docs_df.repartition(4), weights, budget=0.05).documents().collect()
    )
    assert Counter(repartitioned_rows) == Counter(rows)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), [1]).usage().collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, []), [-1])


def test_blocks_contain_piece_texts_in_schedule_order(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f" \n{generate_text(0, 700)}\n",
        *(generate_text(seed, seed).replace(" ", " \t", 2) for seed in range(30)),
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, text, None, [None, "web"][doc_id % 2])
            for doc_id, text in enumerate(texts)
        ],
    )
    mix = mix_sources(docs_df, (1, 2), budget=1.5, block_words=50)
    expected = {}
    for piece in mix.pieces.sort("slot", "offset").collect():
        words = re.findall(r"\s*\S+", texts[piece.doc_id], re.ASCII)[
            piece.first_word :
        ][: piece.words]
        expected.setdefault((piece.slot, piece.source), []).append(
            (piece.doc_id, "".join(words))
        )
    blocks = mix.blocks().collect()
    assert {
        (row.slot, row.source): list(zip(row.doc_ids, row.texts)) for row in blocks
    } == expected
    assert all(row.words == len(" ".join(row.texts).encode().split()) for row in blocks)
    assert len(blocks) > 30 and sum(row.words != 50 for row in blocks) <= 2
