"""What training trees and training the net have in common: the rows fitted on, the measurements and the stop."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.columns import ROW_KEY
from fraudsieve.functions.metrics import safe_divide, sum_counts
from fraudsieve.functions.scores import draw, uniform
from fraudsieve.functions.vectors import to_binary_array, group_batches, to_matrix
from fraudsieve.models.binning import Binning
from fraudsieve.operators.balancing import count_rows_by_class
from fraudsieve.operators.evaluation import roc_auc, count_labels_by_score
from fraudsieve.storage.scratch import checkpointed

# The inputs of up to this many frauds are kept at hand, which spares each measurement a job for their margins.
KNOWN_FRAUDS = 10_000

# More frauds than that are scored on all cores, as far as each gets this many.
FRAUDS_PER_TASK = 2_000

# At most this many margins of frauds, 64 MB, are sent to the tasks that measure a model.
SENT_MARGINS = 2**23
TOTALS = ("frauds", "cleans", "fraud_loss", "clean_loss", "tp", "fp", "won")
TERMS_PER_LOGARITHM = 2**5

# Packed rows are stored again with their margins before a pass would have to repeat this many trees.
REPEATED_TREES = 400

# Given the steps of a training, how many of them to skip, and a matrix of inputs: the margins after each other step.
MarginsFn = Callable[[Sequence[Any], int, np.ndarray], Iterator[np.ndarray]]
StepMarginsFn = Callable[[np.ndarray], Iterator[np.ndarray]]


def sample_training_rows(
    training: DataFrame, inputs: Column, max_rows: int, balanced: bool
) -> DataFrame:
    """About ``max_rows`` rows to fit on, or all if they are fewer: ``order``, ``x``, ``target`` and ``cost``.

    Rows are drawn by a hash of their key, and the rarer class may fill half of the sample. The costs have
    a mean of 1. They give the classes equal totals if ``balanced``, and otherwise their true shares.
    """
    sizes = count_rows_by_class(training)
    if not sum(sizes):
        raise ValueError("there are no labelled training rows")
    drawn = [
        min(size, max(max_rows / 2, max_rows - other))
        for size, other in zip(sizes, sizes[::-1])
    ]
    shares = [0.5 if balanced else size / sum(sizes) for size in sizes]

    def by_class(dividends: Sequence[float], divisors: Sequence[float]) -> Column:
        clean, fraud = (
            dividend / max(divisor, 1) for dividend, divisor in zip(dividends, divisors)
        )
        return F.when(F.col("target") == 1, fraud).otherwise(clean)

    order = draw(
        "order", *ROW_KEY, *(["gap"] if "is_synthetic" in training.columns else [])
    )
    return training.filter(uniform(order) < by_class(drawn, sizes)).select(
        order.alias("order"),
        inputs.alias("x"),
        "target",
        (sum(drawn) * by_class(shares, drawn)).alias("cost"),
    )


class EvaluationMetrics(NamedTuple):
    """A model's figures on one set of rows. In ``balanced_loss`` both classes weigh the same."""

    loss: float | None = None
    balanced_loss: float | None = None
    auc: float | None = None
    precision: float | None = None
    recall: float | None = None


class TrainingHistory(NamedTuple):
    """The steps of a training that are ``kept``, up to the best one, and the quality after every step made."""

    kept: list
    train: list[EvaluationMetrics]
    val: list[EvaluationMetrics]


def train_with_early_stopping(
    rows: DataFrame,
    inputs: Column,
    next_steps: Callable[[], list],
    margins: MarginsFn,
    patience: int,
    limit: int,
    train_auc: bool = False,
    binning: Binning | None = None,
) -> TrainingHistory:
    """Make steps until ``patience`` in a row bring no higher ROC area on 'val', or ``limit`` are made.

    The best step is the earliest with the highest area, or the last if 'val' lacks a class. Steps that
    are due whatever their quality are measured together, in one pass over all 'val' rows. If the steps
    are trees, their ``binning`` keeps those rows in a fraction of the room.
    """
    examples = rows.filter("split = 'val'").select(inputs.alias("x"), "target")
    validation = StepEvaluator(
        examples, margins, ranked=True, binning=binning, keep=True
    )
    steps = []
    val = []
    best = 0
    due = min(patience, limit)
    while len(val) < due:
        while len(steps) < due:
            steps += next_steps()
        for quality in validation.measure(steps, len(val)):
            val.append(quality)
            if quality.auc is not None and (
                not best or quality.auc > val[best - 1].auc
            ):
                best = len(val)
                due = min(len(val) + patience, limit)
            if len(val) == due:
                break
    training = StepEvaluator(
        rows.filter("split = 'train'").select(inputs.alias("x"), "target"),
        margins,
        ranked=train_auc,
    )
    return TrainingHistory(steps[: best or due], training.measure(steps[:due], 0), val)


class StepEvaluator:
    """Measures many states of a model exactly, on rows of ``x`` and ``target``.

    A ROC area depends only on where each clean row stands on the ladder of the frauds' margins. Tasks that
    are sent the ladders hand back a few sums per step, and no row is shuffled. A pass covers as many steps
    as ``SENT_MARGINS`` has room for. If not even one ladder fits, the margins are ranked across the cluster.

    With ``keep`` the rows are computed once for all passes, and packed if there is a ``binning``.
    ``rank_by`` turns margins into what the ROC area compares.
    """

    def __init__(
        self,
        examples: DataFrame,
        margins: MarginsFn,
        ranked: bool,
        binning: Binning | None = None,
        keep: bool = False,
        rank_by: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> None:
        self.margins = binning.margins if binning else margins
        self.ranked = ranked
        self.rank_by = rank_by
        self.binning, self.stored_steps = binning, 0
        if binning:
            examples = _pack_features(examples, binning.pack)
        self._use(checkpointed(examples) if keep else examples)

    def _use(self, examples: DataFrame) -> None:
        self.examples, self.frauds, self.fraud_count, self.known = (
            examples,
            examples.filter("target = 1"),
            0,
            None,
        )
        if not self.ranked:
            return
        first = self.frauds.limit(KNOWN_FRAUDS + 1).toArrow()
        if len(first) > KNOWN_FRAUDS:
            self.frauds = checkpointed(self.frauds)
            self.fraud_count = self.frauds.count()
        elif len(first):
            self.fraud_count, self.known = len(first), to_matrix(first["x"])

    def measure(self, steps: Sequence[Any], skip: int) -> list[EvaluationMetrics]:
        """The quality after each of ``steps`` but the first ``skip``."""
        if self.fraud_count > SENT_MARGINS:
            of_steps = self._after(steps, skip)
            areas = self._ranked_areas(of_steps)
            unranked = self._qualities(
                of_steps, _empty_fraud_margins(len(steps) - skip)
            )
            return [
                quality._replace(auc=areas[step])
                for step, quality in enumerate(unranked)
            ]
        qualities = []
        per_pass = SENT_MARGINS // max(self.fraud_count, 1)
        for start in range(skip, len(steps), per_pass):
            so_far = steps[: start + per_pass]
            of_steps = self._after(so_far, start)
            qualities += self._qualities(
                of_steps, self._ladders(of_steps, len(so_far) - start)
            )
        return qualities

    def _after(self, steps: Sequence[Any], skip: int) -> StepMarginsFn:
        """The margins after each step but the first ``skip``, which must not fall from one call to the next."""
        if self.binning and skip - self.stored_steps >= REPEATED_TREES:
            advance = partial(self.binning.advance, steps[self.stored_steps : skip])
            self._use(checkpointed(_pack_features(self.examples, advance)))
            self.stored_steps = skip
        return partial(
            self.margins, steps[self.stored_steps :], skip - self.stored_steps
        )

    def _ladders(self, margins: StepMarginsFn, count: int) -> np.ndarray:
        """For each of ``count`` steps, the margins of all frauds in ascending order."""
        if not self.fraud_count:
            return _empty_fraud_margins(count)
        if self.known is not None:
            return np.sort(self.rank_by(np.array(list(margins(self.known)))))

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x, _ in _iter_blocks_frauds_first(batches):
                yield pa.record_batch(
                    {"margins": [np.array(list(margins(x)), float).tobytes()]}
                )

        tasks = min(
            -(-self.fraud_count // FRAUDS_PER_TASK),
            self.frauds.sparkSession.sparkContext.defaultParallelism,
        )
        blocks = (
            self.frauds.coalesce(tasks).mapInArrow(packed, "margins binary").toArrow()
        )
        ladders = np.hstack(
            [
                np.frombuffer(block.as_buffer()).reshape(count, -1)
                for block in blocks["margins"]
            ]
        )
        ladders = self.rank_by(ladders)
        ladders.sort()
        return ladders

    def _qualities(
        self, margins: StepMarginsFn, ladders: np.ndarray
    ) -> list[EvaluationMetrics]:
        """The figures of each step from one pass over the rows. Empty ladders give no ROC area."""
        (count, rungs), sent = (
            ladders.shape,
            self.examples.sparkSession.sparkContext.broadcast(ladders),
        )
        rank_by = self.rank_by

        def totals_by_step(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(TOTALS), count))
            for x, frauds in _iter_blocks_frauds_first(batches):
                for step, (margin, ladder) in enumerate(zip(margins(x), sent.value)):
                    totals[:, step] += _totals(
                        margin[:frauds], margin[frauds:], ladder, rank_by
                    )
            if totals.any():
                yield pa.record_batch([np.arange(count), *totals], ["step", *TOTALS])

        schema = f"step long, {', '.join(f'{name} double' for name in TOTALS)}"
        summed = (
            self.examples.mapInArrow(totals_by_step, schema)
            .groupBy("step")
            .agg(*sum_counts(*TOTALS))
        )
        by_class = "try_divide(fraud_loss, frauds)", "try_divide(clean_loss, cleans)"
        figures = summed.select(
            "step",
            F.expr("(fraud_loss + clean_loss) / (frauds + cleans)"),
            F.expr(f"coalesce(({' + '.join(by_class)}) / 2, {', '.join(by_class)})"),
            F.expr(f"try_divide(won, {rungs} * cleans)"),
            safe_divide("tp", "tp + fp"),
            safe_divide("tp", "frauds"),
        )
        try:
            found = {
                step: EvaluationMetrics(*values) for step, *values in figures.collect()
            }
        finally:
            sent.destroy()
        return [found.get(step, EvaluationMetrics()) for step in range(count)]

    def _ranked_areas(self, margins: StepMarginsFn) -> dict[int, float | None]:
        """The ROC area of each step, for any number of frauds."""
        rank_by = self.rank_by

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x, frauds in _iter_blocks_frauds_first(batches):
                labels = (np.arange(len(x)) < frauds).astype(np.int32)
                for step, margin in enumerate(margins(x)):
                    yield pa.record_batch(
                        {
                            "step": np.full(len(x), step),
                            "label": labels,
                            "score": rank_by(margin),
                        }
                    )

        counts = count_labels_by_score(
            self.examples.mapInArrow(scores, "step long, label int, score double"),
            ["step"],
        )
        return dict(roc_auc(counts, ["step"]).select("step", "roc_auc").collect())


def _pack_features(
    examples: DataFrame, pack: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """The examples with the bytes that ``pack`` makes of their ``x``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, frauds in _iter_blocks_frauds_first(batches):
            yield pa.record_batch(
                {
                    "x": to_binary_array(pack(x)),
                    "target": (np.arange(len(x)) < frauds).astype(np.int32),
                }
            )

    return examples.mapInArrow(packed, "x binary, target int")


def _empty_fraud_margins(count: int) -> np.ndarray:
    return np.empty((count, 0))


def _iter_blocks_frauds_first(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, int]]:
    """Blocks of inputs that begin with their frauds, each with the number of those."""
    for block in group_batches(batches):
        rows = pa.Table.from_batches(block)
        is_fraud = rows["target"].to_numpy() == 1
        yield to_matrix(rows["x"]).take(
            np.argsort(~is_fraud, kind="stable"), axis=0
        ), np.count_nonzero(is_fraud)


def _totals(
    fraud: np.ndarray,
    clean: np.ndarray,
    ladder: np.ndarray,
    rank_by: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> tuple[float, ...]:
    """The ``TOTALS`` of both classes' margins."""
    losses = [
        np.maximum(wrong, 0).sum() + _sum_log1p(np.exp(-np.abs(wrong)))
        for wrong in (-fraud, clean)
    ]
    alerts = np.count_nonzero(fraud >= 0), np.count_nonzero(clean >= 0)
    return (
        len(fraud),
        len(clean),
        *losses,
        *alerts,
        _mann_whitney_u(ladder, np.sort(rank_by(clean))) if len(ladder) else 0,
    )


def _sum_log1p(terms: np.ndarray) -> float:
    """The sum of ``log(1 + term)`` for terms from 0 to 1, with few logarithms.

    Two terms have the same sum as the one term ``a + b + ab``, which loses no digits however small they are.
    """
    rest = len(terms) % TERMS_PER_LOGARITHM
    merged = terms[rest:].reshape(TERMS_PER_LOGARITHM, -1)
    while half := len(merged) // 2:
        merged = merged[:half] * merged[half:] + merged[:half] + merged[half:]
    return np.log1p(merged).sum() + np.log1p(terms[:rest]).sum()


def _mann_whitney_u(ours: np.ndarray, theirs: np.ndarray) -> float:
    """In how many pairs from two ascending arrays ours is the higher, ties counting half."""
    if len(ours) > len(theirs):
        return len(ours) * len(theirs) - _mann_whitney_u(theirs, ours)
    below = theirs.searchsorted(ours)
    tied = theirs.take(below, mode="clip") == ours
    return (
        below.sum() + (theirs.searchsorted(ours[tied], "right") - below[tied]).sum() / 2
    )
