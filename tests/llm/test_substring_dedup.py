import re
import textwrap
from itertools import groupby, pairwise

import numpy as np

from fraudsieve.llm.substring_dedup import (
    GEAR_TABLE,
    chunk_text,
    compute_gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def split_chunks(text):
    """Split the text into (chunk, word count) pairs, preserving the original whitespace."""
    _, word_bounds = chunk_text(text.encode(), 3)
    word_starts = [
        match.start()
        for match in re.finditer(r"(?<!\S)\S|[^\x00-\u2fff]", text, re.ASCII)
    ]
    char_bounds = [0, *(word_starts[i] for i in word_bounds[1:-1]), len(text)]
    return [
        (text[a:b], d - c)
        for (a, b), (c, d) in zip(pairwise(char_bounds), pairwise(word_bounds))
    ] or [(text, 0)]


def sequential_dedup(texts):
    seen = set()
    for text in texts:
        flagged_chunks = []
        chunks = split_chunks(text or "")
        for position, (chunk, word_count) in enumerate(chunks, start=1):
            normalised = re.sub(
                r"\s+", " ", chunk + " " * (position == len(chunks)), flags=re.ASCII
            ).lstrip(" ")
            flagged_chunks.append((normalised in seen, chunk, word_count))
            seen.add(normalised)
        runs = [
            (repeated, list(run))
            for repeated, run in groupby(flagged_chunks, key=lambda part: part[0])
        ]
        yield "".join(
            part[1]
            for repeated, run in runs
            if not repeated or sum(p[2] for p in run) < 20
            for part in run
        )


def test_gear_hashes_match_rolling_reference():
    data = generate_text(0).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        )
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    prefix = generate_text(0, 500, "fr")
    suffix = generate_text(1, 500, "fr")
    before = split_chunks(f"{prefix} {suffix}")
    after = split_chunks(f"x{prefix} three new words {suffix}")
    assert "".join(chunk for chunk, _ in before) == f"{prefix} {suffix}"
    assert 120 < len(before) < 170 and len(set(before) - set(after)) <= 5


def test_removes_long_duplicates_at_any_offset_and_keeps_short_phrases(spark):
    passages = [generate_text(f"passage {n}", 51) for n in range(200)]
    phrase = generate_text("phrase", 15)
    texts = [
        f"{phrase}\n{generate_text(f'{copy} before {n}', 20 + n % 9)} {passage} {generate_text(f'{copy} after {n}', 30)}"
        for copy in range(2)
        for n, passage in enumerate(passages)
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert all(
        actual[n].text == texts[n] and not actual[n].removed_spans for n in range(200)
    )
    for n, passage in enumerate(passages, start=200):
        ((start, end),) = actual[n].removed_spans
        assert (
            texts[n][start:end].strip() in passage
            and actual[n].removed_chars == end - start
        )
        assert actual[n].text == texts[n][:start] + texts[n][end:]


def test_matches_sequential_deduplication(spark, as_if_large):
    cjk_text = "".join(chr(0x4E00 + n * n % 997) for n in range(200))
    long_text = generate_text(0, 30_000)
    shared = generate_text(1, 80, "ru")
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"é {long_text[50_000:90_000]}",
        cjk_text,
        f"😀{cjk_text}",
        "la " * 200,
        f"{shared} {shared}",
    ]
    texts += [shared] * 3000
    actual = collect_by_id(
        remove_repeated_passages(
            documents(spark, [*texts, (9, long_text), (None, long_text)])
        )
    )
    assert [actual[doc_id].text for doc_id in sorted(actual)] == list(
        sequential_dedup(texts)
    )
    assert (
        actual[9].text == long_text
        and actual[12].removed_chars > 150
        and actual[len(texts) - 1].text == ""
    )


def test_deduplication_ignores_line_wrapping_and_indentation(spark):
    passage = generate_text("passage", 60, "fr")
    wrapped = textwrap.indent("\r\n".join(textwrap.wrap(passage, 40)), "\t ")
    texts = [passage, wrapped, f"{generate_text(1)}\n\n{wrapped}\n\n{generate_text(2)}"]
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [actual[doc_id].text for doc_id in range(3)] == list(sequential_dedup(texts))
    ((start, end),) = actual[2].removed_spans
    assert (actual[0].text, actual[1].text) == (passage, "")
    assert (
        texts[2][start:end].strip() in wrapped
        and len(texts[2][start:end].split()) >= 35
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
