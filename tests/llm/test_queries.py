"""End-to-end tests for the corpus queries and pipeline."""

import zlib
from collections import Counter
from itertools import pairwise

import duckdb
import pytest

import corpus_pipeline
from fraudsieve.llm import queries, queries_sql
from fraudsieve.llm.documents import read_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_data_dir(docs_df, data_dir):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.quality_verdicts]
)
def test_query_matches_reference_sql(spark, small_data, tmp_path, query):
    docs_df = read_documents(spark, small_data)
    edge_case_df = documents(
        spark, [(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    ).select(docs_df.columns)
    data_dir = write_data_dir(docs_df.union(edge_case_df), tmp_path)
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet/*.parquet'"
        )
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


def test_language_predictions_are_accurate_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(read_documents(spark, data_dir).select("doc_id", "lang").collect())
    rows = queries.language_predictions(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) > 0.98 * len(is_correct)


def test_passage_dedup_trims_repeats_over_fifty_words_and_preserves_unique_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        sorted(read_documents(spark, data_dir).select("doc_id", "text").collect())
    )

    def find_docs_with_repeats(ngram_size):
        seen = set()
        for doc_id, text in texts.items():
            words = text.split()
            ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
            previous_count = len(seen)
            seen.update(map(hash, ngrams))
            if len(seen) - previous_count < len(ngrams):
                yield doc_id

    trimmed_ids = {
        row.doc_id
        for row in queries.deduplicated_passages(spark, data_dir).collect()
        if row.removed_spans
    }
    assert (
        set()
        < set(find_docs_with_repeats(51))
        <= trimmed_ids
        <= set(find_docs_with_repeats(10))
    )


def test_each_stage_consumes_previous_stage_output(spark, tokenizer, tmp_path, output):
    long_text = generate_text(0, 20_000)
    rows = [
        (n, generate_text(n, 80, lang), lang, [None, "web"][n % 2])
        for n, lang in enumerate(["en", "fr", "ru"] * 10)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, "1 2 3"),
        (None, generate_text(50)),
        rows[1],
        (103, rows[0][1].upper(), None, "web"),
    ]
    rows += [(104, long_text, "en", "books"), (105, long_text + " end", "en", "books")]
    docs_df = documents(spark, rows)
    data_dir = write_data_dir(docs_df, tmp_path)
    pieces = corpus_pipeline.run(spark, data_dir, output.path).collect()

    stage_dfs = [output.latest(name).read_table("table") for name in STAGE_NAMES[:-1]]
    language_filtered, exact_deduped, near_deduped, mixed = (
        df.collect() for df in stage_dfs
    )
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    assert Counter(row.doc_id for row in language_filtered) == Counter(
        [*range(30), None, 1, 103, 104, 105]
    )
    assert sorted(row.doc_id for row in exact_deduped) == [*range(1, 30), 103, 104, 105]
    assert sorted(row.doc_id for row in near_deduped) == [*range(1, 30), 103, 104]
    assert sum(len(row.text.split()) for row in mixed) == 1.5 * sum(
        len(row.text.split()) for row in near_deduped
    )
    assert sum(piece.length for piece in pieces) == sum(
        len(tokenizer.encode(row.text).ids) + 1 for row in mixed
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    row_counts = pairwise(
        map(len, (rows, language_filtered, exact_deduped, near_deduped, mixed, pieces))
    )
    reports = [output.latest(name).read_json("rows.json") for name in STAGE_NAMES]
    assert reports == [
        {"read": read, "written": written} for read, written in row_counts
    ]

    assert corpus_pipeline.run(spark, data_dir, output.path).count() == len(pieces)
    assert [len(output.versions(name)) for name in STAGE_NAMES] == [1] * 5


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(documents(spark, []), tmp_path)
        ).collect()
        == []
    )
