"""Exact order statistics without sorting or shuffling the values.

Spark's ``percentile`` collects every distinct value of a column in one task. Here each pass builds
a histogram with a bounded number of buckets instead, and the next pass refines only the buckets
that contain a target rank. The range shrinks 8192-fold per pass, so two passes handle millions
of rows and four handle a trillion, for all columns at once and regardless of duplicate values.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)

# The range is unknown on the first pass, so bucket by the 16th root: each of at most 32,769 buckets is
# about 1% wide up to 2**64. Square roots are several times cheaper than a logarithm on the JVM.
FIRST_BUCKET = "floor(signum(value) * least(sqrt(sqrt(sqrt(sqrt(abs(double(value)))))), 16) * 1024)"
BUCKETS_PER_RANGE = 8192


@dataclass
class RankedValues:
    """A column's value count and its values at selected 0-based ranks."""

    count: int = 0
    at: dict[int, float] = field(default_factory=dict)


@dataclass
class _SearchRange:
    """An interval from ``low`` to ``high`` that contains target ranks. ``before`` counts the values below it."""

    column: str
    low: float
    high: float
    before: int
    ranks: list[int]


def order_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    weight: str = "1",
) -> dict[str, RankedValues]:
    """Find the values at the ranks ``get_ranks(count)`` in each of ``columns``, ignoring nulls.

    ``columns`` are SQL expressions, either all finite doubles or all bigints. ``weight`` is each
    row's frequency weight. ``rows`` is scanned once per pass and should be cheap to read.
    """
    results = {column: RankedValues() for column in columns}
    if not columns:
        return results
    ranges = []
    for column_index, buckets in _histograms(
        _unpivot_values(rows, columns, weight), "series", FIRST_BUCKET
    ):
        column = columns[column_index]
        results[column].count = int(buckets["n"].sum())
        full_range = _SearchRange(
            column,
            -math.inf,
            math.inf,
            0,
            sorted(set(get_ranks(results[column].count))),
        )
        ranges += _narrow_range(full_range, buckets, results[column])
    while ranges:
        ranges = [
            subrange
            for search_range, buckets in _refine_histograms(rows, ranges, weight)
            for subrange in _narrow_range(
                search_range, buckets, results[search_range.column]
            )
        ]
    return results


def quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    weight: str = "1",
) -> dict[str, list[float | None]]:
    """Compute exact quantiles, linearly interpolated at position ``p * (count - 1)``; None if a column has no values."""

    def get_ranks(count: int) -> list[int]:
        return [
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(values: RankedValues, p: float) -> float | None:
        if not values.count:
            return None
        position = p * (values.count - 1)
        lower = values.at[math.floor(position)]
        upper = values.at[math.ceil(position)]
        fraction = position % 1
        return lower if lower == upper else lower * (1 - fraction) + upper * fraction

    ranked_values = order_statistics(rows, columns, get_ranks, weight)
    return {
        column: [interpolate(ranked_values[column], p) for p in probabilities]
        for column in columns
    }


def medians(
    rows: DataFrame, columns: Sequence[str], weight: str = "1"
) -> dict[str, float | None]:
    """Compute the exact median of each column, or None if it has no values."""
    return {
        column: median
        for column, (median,) in quantiles(rows, columns, [0.5], weight).items()
    }


def _unpivot_values(rows: DataFrame, columns: Sequence[str], weight: str) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null ``value``, with the column index as ``series``."""
    exploded = rows.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (series, value)",
        f"{weight} AS weight",
    )
    return exploded.where("value IS NOT NULL")


def _histograms(
    values: DataFrame, key: str, bucket_expr: str
) -> list[tuple[int, pd.DataFrame]]:
    """Compute a histogram per key. The driver collects at most one row per key and bucket."""
    counts = values.groupBy(key, F.expr(f"{bucket_expr} AS bucket")).agg(
        F.expr("sum(weight) AS n"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    return list(counts.toArrow().to_pandas().sort_values("bucket").groupby(key))


def _refine_histograms(
    rows: DataFrame, ranges: Sequence[_SearchRange], weight: str
) -> list[tuple[_SearchRange, pd.DataFrame]]:
    """Compute a finer histogram for each range. Ranges for the same column must be adjacent in ``ranges``."""
    # Look up the bounds in literal arrays: a condition per range would generate too much code for the JVM to compile.
    range_counts = Counter(search_range.column for search_range in ranges)
    offsets = _array_literal(itertools.accumulate(range_counts.values(), initial=0))
    lows = _array_literal(r.low for r in ranges)
    highs = _array_literal(r.high for r in ranges)
    index_exprs = (
        f"{offsets}[series] + {i}" for i in range(max(range_counts.values()))
    )
    when_clauses = " ".join(
        f"WHEN {index} < {offsets}[series + 1] AND value >= {lows}[{index}] AND value <= {highs}[{index}] THEN {index}"
        for index in index_exprs
    )
    values_in_range = (
        _unpivot_values(rows, list(range_counts), weight)
        .selectExpr("*", f"CASE {when_clauses} END AS part")
        .where("part >= 0")
    )
    bucket_expr = f"floor((value - {lows}[part]) / ({highs}[part] - {lows}[part]) * {BUCKETS_PER_RANGE})"
    return [
        (ranges[range_index], buckets)
        for range_index, buckets in _histograms(values_in_range, "part", bucket_expr)
    ]


def _narrow_range(
    search_range: _SearchRange, buckets: pd.DataFrame, result: RankedValues
) -> list[_SearchRange]:
    """Record the ranks resolved by the histogram in ``result`` and return subranges for the unresolved ranks."""
    counts, lows, highs = (buckets[name].tolist() for name in ("n", "low", "high"))
    cumulative_counts = search_range.before + np.cumsum(counts)
    subranges: dict[int, _SearchRange] = {}
    for rank in search_range.ranks:
        index = int(np.searchsorted(cumulative_counts, rank, side="right"))
        first_rank = int(cumulative_counts[index]) - counts[index]
        last_rank = int(cumulative_counts[index]) - 1
        if rank == first_rank or lows[index] == highs[index]:
            result.at[rank] = lows[index]
        elif rank == last_rank:
            result.at[rank] = highs[index]
        else:
            subrange = _SearchRange(
                search_range.column, lows[index], highs[index], first_rank, []
            )
            subranges.setdefault(index, subrange).ranks.append(rank)
    return list(subranges.values())


def _array_literal(numbers: Iterable[float]) -> str:
    literals = (
        f"{number}L" if isinstance(number, int) else f"{number!r}D"
        for number in numbers
    )
    return f"array({', '.join(literals)})"
