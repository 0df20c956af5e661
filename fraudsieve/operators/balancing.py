"""Handle class imbalance with class weights or SMOTE oversampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.columns import ROW_KEY
from fraudsieve.functions.scores import SEED, draw, uniform
from fraudsieve.operators.joins import Lookup, join_lookups
from fraudsieve.operators.neighbours import (
    NEIGHBOURS,
    to_points,
    find_nearest_neighbours,
    pair_keys,
)
from fraudsieve.operators.ordering import add_row_numbers
from fraudsieve.session import log, shuffle_partitions
from fraudsieve.storage.scratch import checkpointed

# Approximate maximum number of samples per stored segment row. Segments with more samples span several rows.
SAMPLES_PER_SEGMENT = 256


def count_rows_by_class(labelled_df: DataFrame) -> tuple[int, int]:
    """Return the clean and fraud row counts."""
    return tuple(
        labelled_df.selectExpr(
            "count_if(target = 0)", "count_if(target = 1)"
        ).collect()[0]
    )


def class_weight_columns(clean_count: int, fraud_count: int) -> dict[str, Column]:
    """Return weight columns for three weighting schemes, each giving both classes the same total weight."""
    class_count = f"if(target = 1, {fraud_count}D, {clean_count}D)"
    return {
        "half_total_weight": F.expr(
            f"try_divide({clean_count + fraud_count}D, 2 * {class_count})"
        ),
        "balanced_weight": F.expr(
            f"try_divide({max(clean_count, fraud_count)}D, {class_count})"
        ),
        "fraud_scale_weight": F.expr(f"try_divide({clean_count}D, {class_count})"),
    }


def oversample(
    labelled_df: DataFrame,
    features: Sequence[str],
    seed: int = SEED,
    reread: bool = False,
) -> DataFrame:
    """Add synthetic minority-class rows until the classes are balanced (SMOTE).

    Each synthetic row is interpolated at a random fraction ``gap`` between a random minority row and one of
    its three nearest neighbours, and includes the keys of both. ``labelled_df`` is scanned three times.

    With ``reread``, the result can be read repeatedly without a shuffle and without being materialized.
    """
    original_df = labelled_df.selectExpr(
        "target",
        "false AS is_synthetic",
        *ROW_KEY,
        *(f"bigint(NULL) AS neighbour_{column}" for column in ROW_KEY),
        "double(NULL) AS gap",
        *features,
    )
    clean_count, fraud_count = count_rows_by_class(labelled_df)
    minority_label, minority_count = (
        (1, fraud_count) if fraud_count < clean_count else (0, clean_count)
    )
    synthetic_count = abs(clean_count - fraud_count) if minority_count > 1 else 0
    fraud_rate = fraud_count / max(clean_count + fraud_count, 1)
    log.info(
        "oversampling: %d rows with fraud rate %.4f before, %d rows with %.4f after",
        *(
            clean_count + fraud_count,
            fraud_rate,
            clean_count + fraud_count + synthetic_count,
            0.5 if synthetic_count else fraud_rate,
        ),
    )
    if not synthetic_count:
        return original_df

    segments = _lines(
        to_points(labelled_df.filter(f"target = {minority_label}"), features)
    )
    segment_count = minority_count * min(NEIGHBOURS, minority_count - 1)
    # Generate samples from a range so that parallelism doesn't depend on the size of the minority class.
    samples = labelled_df.sparkSession.range(synthetic_count).select(
        F.col("id").alias("draw_no"),
        (F.pmod(draw("line", "id", seed=seed), F.lit(segment_count)) + 1).alias(
            "line_no"
        ),
        uniform(draw("gap", "id", seed=seed)).alias("gap"),
    )
    synthetic_df = _join_segments(samples, segments, segment_count, reread).selectExpr(
        f"{minority_label} AS target",
        "true AS is_synthetic",
        *pair_keys(),
        "gap",
        *(
            f"get(base, {i}) + gap * get(step, {i}) AS {name}"
            for i, name in enumerate(features)
        ),
    )
    return original_df.unionByName(synthetic_df)


def _join_segments(
    samples: DataFrame, segments: DataFrame, segment_count: int, reread: bool
) -> DataFrame:
    """Join each sample to its segment. A segment with a ``gaps`` array is far smaller than the exploded rows."""
    lookup = Lookup.measure(segments, "line_no")
    if lookup.is_small or not reread:
        return join_lookups(samples, lookup, row_id=["draw_no"])
    chunk_key = ["line_no", "lap"]
    chunked_df = samples.selectExpr(
        "line_no", f"draw_no DIV {segment_count * SAMPLES_PER_SEGMENT} AS lap", "gap"
    )
    chunked_df = chunked_df.repartition(
        shuffle_partitions(samples.sparkSession), *chunk_key
    )
    grouped_df = chunked_df.groupBy(*chunk_key).agg(F.collect_list("gap").alias("gaps"))
    return checkpointed(
        join_lookups(checkpointed(grouped_df), lookup, row_id=chunk_key)
    ).withColumn("gap", F.explode("gaps"))


def _lines(points: DataFrame) -> DataFrame:
    """Build numbered segments from each point (``base``) to its neighbours, with ``step`` as the difference vector."""
    base_lookup = Lookup.measure(points.toDF("id", "base"), "id")
    neighbour_lookup = Lookup(
        points.toDF("neighbour", "tip"), ("neighbour",), base_lookup.size_bytes
    )
    pairs = add_row_numbers(
        find_nearest_neighbours(points), "line_no", ["id", "neighbour_rank"]
    )
    segments = join_lookups(pairs, base_lookup, neighbour_lookup, row_id=["line_no"])
    return checkpointed(
        segments.withColumn(
            "step", F.zip_with("tip", "base", lambda end, start: end - start)
        ).drop("tip")
    )
