import math
import random
from collections import Counter, defaultdict

import numpy as np

from fraudsieve.llm.bm25 import CorpusStatistics, InvertedIndex
from fraudsieve.llm.packing import (
    SEQUENCES_PER_SHARD,
    assemble_sequences,
    pack_documents,
)
from tests.comparing import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_packs_every_token_exactly_once_without_gaps(spark, tokenizer):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 20_000),
                *(generate_text(seed, seed) for seed in range(150)),
            ]
        )
    )
    rows += [
        (None, "no id"),
        (None, None),
        rows[20],
        (20, "another text"),
        *[(999, generate_text(1, 5))] * 60,
    ]
    pieces = pack_documents(
        documents(spark, rows), window=64, shard_bytes=50_000
    ).collect()

    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = tokens_by_doc[
            piece.doc_id,
            piece.copy,
            piece.sequence_id // SEQUENCES_PER_SHARD,
            piece.doc_tokens,
        ]
        assert (piece.start, piece.offset, piece.length) == (
            len(token_ids),
            sequence_lengths[piece.sequence_id],
            len(decode_token_ids(piece)),
        )
        token_ids += decode_token_ids(piece)
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(len(token_ids) == key[-1] for key, token_ids in tokens_by_doc.items())
    expected = Counter(
        (doc_id, (*tokenizer.encode(text or "").ids, 0)) for doc_id, text in rows
    )
    assert (
        Counter((key[0], tuple(token_ids)) for key, token_ids in tokens_by_doc.items())
        == expected
    )
    shards = {sequence_id // SEQUENCES_PER_SHARD for sequence_id in sequence_lengths}
    assert max(sequence_lengths.values()) == 64 and 4 < sum(
        size < 64 for size in sequence_lengths.values()
    ) <= len(shards)


def test_packs_documents_on_the_same_topic_together(spark):
    rng = random.Random(0)
    topics = [generate_text(topic, 30).split() for topic in range(8)]
    texts = [
        " ".join([*rng.sample(topics[doc_id % 8], 8), "of", "the", "and"])
        for doc_id in range(320)
    ]
    sequences = assemble_sequences(
        pack_documents(documents(spark, texts), window=120), 120, pad_id=7
    ).collect()
    assert (
        np.mean([len({doc_id % 8 for doc_id in row.doc_ids}) == 1 for row in sequences])
        > 0.8
    )
    last = max(sequences, key=lambda row: row.sequence_id)
    assert {len(decode_token_ids(row)) for row in sequences} == {120} and set(
        decode_token_ids(last)[last.length :]
    ) == {7}


def test_packs_related_documents_with_null_ids_together(spark, tokenizer):
    texts = [
        f"{letter} {topic}"
        for letter, topic in zip("abcdef", ["red fox", "blue sea"] * 3)
    ]
    pieces_df = pack_documents(
        documents(spark, [(None, text) for text in texts]), window=12
    )
    windows = [
        tokenizer.decode(decode_token_ids(row))
        for row in assemble_sequences(pieces_df, 12).collect()
    ]
    assert sorted((window.count("fox"), window.count("sea")) for window in windows) == [
        (0, 3),
        (3, 0),
    ]


def test_bm25_scores_use_corpus_wide_statistics(spark):
    texts = [
        "Red fox, red hen",
        "a RED barn",
        "hen and fox and hen",
        "unrelated",
        "red elsewhere",
        None,
    ]
    doc_terms = [(text or "").lower().replace(",", "").split() for text in texts]
    avg_doc_length = sum(map(len, doc_terms)) / len(doc_terms)

    def score_term(term, words):
        doc_freq = sum(term in terms for terms in doc_terms)
        idf = math.log(1 + (len(doc_terms) - doc_freq + 0.5) / (doc_freq + 0.5))
        term_freq = words.count(term)
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / avg_doc_length))
        )

    index = InvertedIndex(
        [text.encode() for text in texts[:4]],
        CorpusStatistics.gather(documents(spark, texts)),
    )
    expected = [
        sum(score_term(term, words) for term in set(doc_terms[0]))
        for words in doc_terms[1:4]
    ]
    np.testing.assert_allclose(index.search(0, query_terms=32)[1:], expected, rtol=1e-6)


def test_skewed_topic_is_spread_across_shards_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        [generate_text(0, 20)] * 300 + [generate_text(seed, 20) for seed in range(300)],
    )
    input_dfs = (docs_df, docs_df.repartition(3))
    pieces, repartitioned_pieces = (
        sorted(pack_documents(df, shard_bytes=100_000).collect()) for df in input_dfs
    )
    docs_per_shard = Counter(
        piece.sequence_id // SEQUENCES_PER_SHARD for piece in pieces if piece.start == 0
    )
    assert pieces == repartitioned_pieces and max(docs_per_shard.values()) < 130


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_packing_shuffles_texts_once(spark):
    plan_tree = physical_plan(pack_documents(documents(spark, ["text"]))).split("\n\n")[
        0
    ]
    assert plan_tree.count("- Exchange") == 1
