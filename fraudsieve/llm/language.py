"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. Inference runs over the full text of every
document in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.llm.byte_cnn import ByteNet, split_into_windows
from fraudsieve.llm.documents import doc_id, apply_row_udf, text_of
from fraudsieve.session import collect_at_most, create_small_dataframe
from fraudsieve.storage.folder import Folder

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
EXCERPT_CHARS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Classifier over ``languages``. If there are none, ``net`` is None and every text is undetermined."""

    languages: tuple[str, ...]
    net: ByteNet | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_size: int = 16_000,
        steps: int = 1200,
        seed: int = 0,
    ) -> LanguageModel:
        """Train for ``steps`` batches to predict ``lang`` from ``text``, ignoring rows with a null label.

        The sample has at most ``sample_size`` excerpts of 1,024 characters taken at random offsets, with an
        equal quota per language. Sampling is hash-based, so it doesn't depend on partitioning.
        Excerpts are deduplicated, and those without letters are dropped.
        """
        excerpts = {}
        for language, excerpt in sorted(
            _sample_excerpts(docs, sample_size, seed).collect()
        ):
            excerpts.setdefault(language, []).append(_normalise_text(excerpt))
        return cls(
            tuple(excerpts),
            ByteNet.train(list(excerpts.values()), steps, seed) if excerpts else None,
        )

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, averaged over windows weighted by byte length."""
        if self.net is None or not _has_letter(text):
            return UNDETERMINED, 0.0
        windows, sizes = split_into_windows(_normalise_text(text))
        probabilities = sizes @ self.net.probabilities(windows) / sizes.sum()
        return self.languages[probabilities.argmax()], min(
            float(probabilities.max()), 1.0
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score``. Predictions depend only on the text.

        Null texts and texts without letters get "und" with score 0. Ties go to the first language in
        code point order. Every row gets a result, including duplicates and rows with a null id. Empty input
        produces empty output. Long texts are not truncated, and other columns are ignored.
        """
        prediction = apply_row_udf(
            self.identify, "lang_pred string, score double", text_of()
        )
        return docs.select(doc_id(), prediction.alias("found")).select(
            "doc_id", "found.*"
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: any) with a score of at least ``min_score``.

        Texts without letters are dropped. If the model is untrained and ``languages`` is None, all others are kept.
        """

        def should_keep(text: str) -> bool:
            if self.net is None:
                return languages is None and _has_letter(text)
            language, score = self.identify(text)
            return (
                score > 0
                and score >= min_score
                and (languages is None or language in languages)
            )

        return docs.filter(apply_row_udf(should_keep, "boolean", text_of()))

    def save(self, folder: Folder) -> None:
        """Save the languages and weights."""
        weights = self.net and {
            name: array.tolist() for name, array in self.net._asdict().items()
        }
        folder.write_json(
            "language_model.json", {"languages": self.languages, "weights": weights}
        )

    @classmethod
    def load(cls, folder: Folder) -> LanguageModel:
        """Load a saved model."""
        saved = folder.read_json("language_model.json")
        weights = {
            name: np.array(values, np.float32)
            for name, values in (saved["weights"] or {}).items()
        }
        return cls(tuple(saved["languages"]), ByteNet(**weights) if weights else None)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _normalise_text(text: str) -> bytes:
    return text.lower().encode()


def _sample_excerpts(docs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a stratified sample of ``lang`` and ``excerpt``, presampling twice each quota to limit the shuffle."""
    labelled = docs.filter("lang IS NOT NULL").select(
        doc_id(), F.col("lang").cast("string"), text_of().alias("text")
    )
    counts = collect_at_most(
        labelled.groupBy("lang").count(), min(MAX_LANGUAGES, sample_size), "languages"
    )
    quota = sample_size // max(len(counts), 1)
    rates = [(language, 2 * quota / count) for language, count in counts]
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2)
    start = 1 + sample_hash % F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    candidates = (
        labelled.join(
            F.broadcast(
                create_small_dataframe(
                    docs.sparkSession, rates, "lang string, rate double"
                )
            ),
            "lang",
        )
        .filter(sample_hash / 2**62 < F.col("rate"))
        .select(
            "lang",
            F.col("text")
            .substr(start.cast("int"), F.lit(EXCERPT_CHARS))
            .alias("excerpt"),
        )
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("excerpt"), "excerpt")
    )
    sampled = candidates.withColumn("place", row_number).filter(F.col("place") <= quota)
    return sampled.filter(F.col("excerpt").rlike(r"\p{L}")).drop("place")
