"""Split transactions into training, validation and test sets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.functions.metrics import safe_divide
from fraudsieve.functions.scores import SEED, draw, is_labelled
from fraudsieve.operators.joins import has_small_input_files, split_by_possible_match
from fraudsieve.operators.ordering import top_n
from fraudsieve.operators.quantiles import order_statistics
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import checkpointed

# Each fraction applies to the rows remaining after the preceding holdout sets. The remainder is 'train'.
TEST_AND_VALIDATION_FRACTIONS = {"test": 0.2, "val": 0.2}
VALIDATION_ONLY_FRACTIONS = {"val": 0.2}


@dataclass(frozen=True)
class StratifiedSplit:
    """A stratified random split with exact per-class sizes, stored as cutoffs on a hash of the ID.

    Applying it requires no join: any table with ``txn_id`` and ``target`` is split row by row, and
    all rows of a transfer are assigned to the same split.
    """

    cutoffs: list[tuple[int, int, str]]
    seed: int = SEED

    @classmethod
    def fit(
        cls,
        transfers: DataFrame,
        fractions: Mapping[str, float] | None = None,
        seed: int = SEED,
    ) -> StratifiedSplit:
        """Compute the hash cutoffs from a table with one row per ``txn_id``."""
        fractions = fractions or TEST_AND_VALIDATION_FRACTIONS

        def compute_boundary_ranks(row_count: int) -> dict[int, str]:
            assigned_count, split_by_rank = 0, {}
            for split_name, fraction in fractions.items():
                if split_size := int((row_count - assigned_count) * fraction + 0.5):
                    assigned_count += split_size
                    split_by_rank[assigned_count - 1] = split_name
            return split_by_rank

        hashed_df = transfers.select(
            "target", draw("split", "txn_id", seed=seed).alias("lot")
        )
        hash_exprs = {target: f"if(target = {target}, lot, NULL)" for target in (0, 1)}
        order_stats = order_statistics(
            hashed_df, list(hash_exprs.values()), compute_boundary_ranks
        )
        cutoffs = [
            (target, order_stats[hash_expr].at[rank], split_name)
            for target, hash_expr in hash_exprs.items()
            for rank, split_name in compute_boundary_ranks(
                order_stats[hash_expr].count
            ).items()
        ]
        return cls(cutoffs, seed)

    def column(self) -> Column:
        """Return a column with each row's split name, or 'new' for unlabelled rows."""
        split_hash = draw("split", "txn_id", seed=self.seed)
        split_expr = F.when(~is_labelled(), "new")
        for target, max_hash, split_name in self.cutoffs:
            split_expr = split_expr.when(
                (F.col("target") == target) & (split_hash <= max_hash), split_name
            )
        return split_expr.otherwise("train")

    def assign(self, rows: DataFrame) -> DataFrame:
        """Filter to labelled rows and add the ``split`` column."""
        return rows.filter(is_labelled()).withColumn("split", self.column())

    def save(self, folder: Folder) -> None:
        """Write the cutoffs and seed to ``split.json``."""
        folder.write_json("split.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> StratifiedSplit:
        """Load a split written by ``save``."""
        saved = folder.read_json("split.json")
        return cls([tuple(cutoff) for cutoff in saved["cutoffs"]], saved["seed"])


def with_logged_holdout(
    rows: DataFrame, score_log: DataFrame, number_as: str | None = None
) -> DataFrame:
    """Add each transfer's ``holdout`` from the scoring log, and an ``is_train`` flag.

    Training rows are labelled and absent from the log. A row with several logged holdouts is repeated
    for each; the ``number_as`` column numbers them from 1, and is null for unmatched rows. For large tables,
    only rows that may have a match in the log are shuffled.
    """
    # Repartition by the join key first so deduplication, row numbering and the join share one shuffle of the log.
    holdout_df = score_log.select("txn_id", "holdout").repartition("txn_id").distinct()
    if number_as:
        holdout_df = holdout_df.withColumn(
            number_as,
            F.row_number().over(Window.partitionBy("txn_id").orderBy("holdout")),
        )
    if not rows.inputFiles() or has_small_input_files(rows):
        joined_df = rows.join(holdout_df, "txn_id", "left")
    else:
        candidates_df, unmatched_df = split_by_possible_match(rows, score_log, "txn_id")
        joined_df = candidates_df.join(holdout_df, "txn_id", "left").unionByName(
            unmatched_df, allowMissingColumns=True
        )
    return joined_df.withColumn("is_train", is_labelled() & F.isnull("holdout"))


def logged_training_rows(rows: DataFrame, score_log: DataFrame) -> DataFrame:
    """Return the labelled rows that do not appear in the scoring log."""
    return rows.filter(is_labelled()).join(
        score_log.select("txn_id").distinct(), "txn_id", "anti"
    )


def split_sizes(rows: DataFrame) -> DataFrame:
    """Compute the size and fraud rate of each ``split``, and its share of total rows and total fraud."""
    counts_df = checkpointed(
        rows.groupBy("split").agg(
            F.count("*").alias("n_rows"), F.expr("count_if(target = 1) AS fraud_rows")
        )
    )
    total_rows, total_fraud = counts_df.agg(
        F.sum("n_rows"), F.sum("fraud_rows")
    ).collect()[0]
    return counts_df.withColumns(
        {
            "fraud_rate": safe_divide("fraud_rows", "n_rows"),
            "row_share": safe_divide("n_rows", f"{total_rows or 0}"),
            "fraud_share": safe_divide("fraud_rows", f"{total_fraud or 0}"),
        }
    )


def sample_exactly(rows: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Sample ``sample_size`` transfers without replacement (all if there are fewer), numbered in ``draw_no``."""
    return top_n(rows, sample_size, "draw_no", draw("sample", "txn_id", seed=seed))
