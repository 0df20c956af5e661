import numpy as np
import pytest

from fraudsieve.llm.byte_cnn import FILTER_MASK, STRIDE, ByteNet, split_into_windows
from fraudsieve.llm.language import LanguageModel, _sample_excerpts
from tests.llm.corpus import SYLLABLES, documents, generate_text

LABELLED = [
    (n, generate_text(n, 300, lang), lang)
    for n, lang in enumerate(["en"] * 200 + ["fr", "ru"] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "en"),
        (900, "", "silent"),
        (901, "123", "digits"),
        (902, generate_text(0), None),
        *LABELLED[:1] * 5,
    ]
    return LanguageModel.fit(
        documents(spark, LABELLED + edge_case_rows), sample_size=300, steps=120
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = ByteNet(*(param.astype(float) for param in ByteNet.random(3, rng)))
    windows = split_into_windows(rng.bytes(600))[0]
    labels = np.arange(5) % 3
    gradients = net.gradients(windows, labels)
    for name, param in net._asdict().items():
        step = (
            1e-7
            * rng.normal(size=param.shape)
            * (FILTER_MASK if name == "filters" else 1)
        )
        probs_plus, probs_minus = (
            net._replace(**{name: param + delta}).probabilities(windows)
            for delta in (step, -step)
        )
        finite_difference = (
            np.log(probs_minus / probs_plus)[np.arange(5), labels].mean() / 2
        )
        assert (getattr(gradients, name) * step).sum() == pytest.approx(
            finite_difference, rel=1e-4
        )


@pytest.mark.parametrize("length", [0, STRIDE - 1, STRIDE, 1000])
def test_windows_cover_every_byte_once(length):
    text = np.random.default_rng(0).bytes(length)
    assert (
        b"".join(
            window[:size].tobytes() for window, size in zip(*split_into_windows(text))
        )
        == b" " + text
    )


def test_predicts_language_of_unseen_documents_from_full_text(spark, model, output):
    model.save(output)
    cases = [
        (generate_text(f"new {n}", 12, lang), lang)
        for n in range(30)
        for lang in SYLLABLES
    ]
    cases += [
        (generate_text(0, 2000) + generate_text(0, 20_000, "fr"), "fr"),
        (generate_text(1, 50, "ru").upper(), "ru"),
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 = 15 😀")]
    docs_df = documents(
        spark, [*(text for text, _ in cases), (None, None), (None, None)]
    )
    rows = LanguageModel.load(output).predict(docs_df).sort("doc_id").collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        *(lang for _, lang in cases),
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )
    assert model.languages == tuple(SYLLABLES)


def test_language_filter_drops_rejected_rows_and_preserves_columns(spark, model):
    docs_df = documents(
        spark,
        [
            generate_text(1),
            generate_text(1, lang="fr"),
            None,
            "42",
            generate_text(2) + " " + generate_text(2, lang="fr"),
        ],
    )
    assert model.keep(docs_df, min_score=0.8).collect() == docs_df.collect()[:2]
    assert (
        model.keep(docs_df, ["fr"], min_score=0.8).collect() == docs_df.collect()[1:2]
    )


def test_sample_is_bounded_keeps_rare_languages_and_ignores_partitioning(spark):
    docs_df = documents(spark, LABELLED)
    sample, repartitioned_sample = (
        sorted(_sample_excerpts(df, 45, seed=0).collect())
        for df in (docs_df, docs_df.repartition(3))
    )
    assert (
        sample == repartitioned_sample
        and [row.lang for row in sample] == ["en"] * 15 + ["fr"] * 10 + ["ru"] * 10
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    model = LanguageModel.fit(documents(spark, []))
    docs_df = documents(spark, ["word", "1"])
    assert [tuple(row) for row in model.predict(docs_df).collect()] == [
        (0, "und", 0),
        (1, "und", 0),
    ]
    assert [row.text for row in model.keep(docs_df).collect()] == ["word"]
    assert model.predict(docs_df.limit(0)).collect() == []
