import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudsieve.llm.documents import text_of
from fraudsieve.llm.token_counts import (
    ATTRIBUTION_RULES,
    SECTIONS_SCHEMA,
    count_field_tokens,
    count_section_tokens,
    split_head_body_tail,
)
from fraudsieve.llm.tokens import Encoder
from fraudsieve.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0 aBé×ж日😀1.,'",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
]


def random_texts(count, fragment_limit):
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def test_ids_and_offsets_match_tokenizer(spark, tokenizer):
    texts = [
        *random_texts(5000, 12),
        generate_text(0, 5000, "fr"),
        generate_text(0, 100, "ru"),
    ]
    encoder = Encoder(spark)
    batch = pa.array(["not in the slice", *texts])[1:]
    for text, ids, offsets in zip(
        texts, encoder.ids(batch), encoder.offsets(batch), strict=True
    ):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert ids.tolist() == expected.ids and list(zip(*offsets)) == expected.offsets
    assert [ids.tolist() for ids in encoder.ids(pa.array(["", ""]))] == [[], []]


def test_encoder_supports_other_tokenizer_types(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Hello, wide  World"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False)
    encoder = Encoder(spark, path)
    assert encoder.ids(pa.array([text]))[0].tolist() == expected.ids
    assert list(zip(*next(encoder.offsets(pa.array([text]))))) == expected.offsets


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_counts_match_per_character_attribution(spark, tokenizer, rule):
    rng, rows, expected = random.Random(0), [], {}
    for doc_id, text in enumerate(
        [*random_texts(150, 30), *(generate_text(seed, 8) for seed in range(50))]
    ):
        spans = [
            (rng.choice("xyz"), rng.randrange(-3, 40), rng.randrange(60))
            for _ in range(rng.randrange(5))
        ]
        rows.append((doc_id, text, spans))
        char_sections = [
            next((name for name, start, end in spans if start <= i < end), None)
            for i in range(len(text))
        ]
        for start, end in tokenizer.encode(text, add_special_tokens=False).offsets:
            covered = char_sections[start:end]
            name = {
                "first": covered[0],
                "last": covered[-1],
                "majority": max(covered, key=covered.count),
            }[rule]
            tokens, crossing_tokens = expected.get((doc_id, name), (0, 0))
            expected[doc_id, name] = (
                tokens + 1,
                crossing_tokens + (len(set(covered)) > 1),
            )
    docs = create_small_dataframe(
        spark, rows, f"doc_id long, text string, spans {SECTIONS_SCHEMA}"
    )
    counts = count_section_tokens(docs, F.col("spans"), rule).collect()
    assert {
        (row.doc_id, row.section): (row.tokens, row.crossing_tokens)
        for row in counts
        if row.tokens
    } == expected
    assert sum(row.crossing_tokens for row in counts) > 30 and len(
        {row.doc_id for row in counts}
    ) == len(rows)


def test_head_body_tail_counts_sum_to_document_total_for_edge_cases(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "Title\nfirst\nsecond\nlast\n\n",
        generate_text(0, 30_000),
    ]
    docs = documents(spark, [*texts, (None, "twice"), (None, "twice")])
    counts = count_section_tokens(docs, split_head_body_tail(text_of())).collect()
    assert len(counts) == 3 * (len(texts) + 2)
    for doc_id, text in enumerate(texts):
        doc_rows, total = [row for row in counts if row.doc_id == doc_id], len(
            tokenizer.encode(text or "").ids
        )
        assert sum(row.tokens for row in doc_rows) == total and {
            row.doc_tokens for row in doc_rows
        } == {total}
    assert [row.chars for row in counts if row.doc_id == len(EDGE_CASE_TEXTS)] == [
        6,
        13,
        6,
    ]
    assert count_section_tokens(docs.limit(0), F.lit(None)).collect() == []


def test_field_tokens_are_counted_in_concatenated_text(spark):
    docs = create_small_dataframe(
        spark,
        [(1, "un", "believable", None)],
        "doc_id long, title string, body string, note string",
    )
    counts = count_field_tokens(
        docs, ["title", "body", "note"], separator=" ", rule="last"
    ).collect()
    assert {row.section: (row.chars, row.tokens) for row in counts} == {
        None: (2, 1),
        "title": (2, 1),
        "body": (10, 1),
        "note": (0, 0),
    }
