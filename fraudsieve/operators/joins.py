"""Skew-resistant left joins for tables where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.scores import draw, uniform
from fraudsieve.session import (
    run_concurrently,
    shuffle_partitions,
    create_small_dataframe,
)
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import checkpointed, materialize_bucketed

# A table up to this size may be broadcast, and can't overload a task regardless of key skew.
SMALL_TABLE_SETTING = "spark.fraudsieve.smallTableBytes"
SMALL_TABLE_BYTES = 16 * 2**20
FEW_FILES = 64

# Scales an approximate distinct count down to a safe lower bound; the sketch's standard error is 5%.
SKETCH_ALLOWANCE = 0.8

# A hot key gets one salt for every quarter of an average partition that it fills, estimated from a sample.
SAMPLE_SHARE = 0.01
SALTS_PER_TASK = 4
LEAST_SAMPLE_ROWS_PER_SALT = 20

# One task sorts a bucket in memory, so scale the bucket count (up to Spark's limit) rather than the bucket size.
ROWS_PER_BUCKET = 500_000
MAX_BUCKETS = 100_000

# Sizing for the bitset of hashed keys, which is stored in blocks of 64-bit words and takes at most 16 MB.
BITS_PER_KEY = 16
WORDS_PER_BLOCK = 16
MAX_BLOCKS = 95_000


def is_small(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this size fits comfortably into one task."""
    return size_bytes <= int(
        spark.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    )


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``table``, assuming its arrays and structs hold numbers."""
    size_exprs = [str(16 + 8 * len(table.columns))]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`) + 8L, 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"coalesce(array_size(`{name}`) * 8L + 16, 0)")
        elif dtype.startswith("struct"):
            size_exprs.append(str(8 + 8 * len(table.schema[name].dataType)))
    return F.expr(" + ".join(size_exprs))


def has_high_cardinality(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether there are too many distinct keys to broadcast, using a sketch to avoid shuffling them."""
    keys_df = rows.select(*keys)
    key_count, avg_bytes = keys_df.agg(
        F.approx_count_distinct(F.xxhash64(*keys)), F.avg(estimate_row_bytes(keys_df))
    ).first()
    return not is_small(
        rows.sparkSession, int(key_count * (avg_bytes or 0) * SKETCH_ALLOWANCE)
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one row per key, and its measured size.

    ``frequency`` optionally names a column with the expected row count for each key.
    """

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    frequency: str | None = None

    @classmethod
    def measure(
        cls, table: DataFrame, *keys: str, frequency: str | None = None
    ) -> Lookup:
        """Create a lookup by measuring ``table``, which is read again and should be materialized or checkpointed."""
        size_bytes = table.agg(F.sum(estimate_row_bytes(table))).collect()[0][0]
        return cls(table, keys, size_bytes or 0, frequency)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return is_small(self.table.sparkSession, self.size_bytes)

    def most_frequent(self) -> DataFrame | None:
        """Return the entries for the most frequent keys, up to the broadcast limit, or None if none qualify."""
        if self.frequency is None:
            return None
        entries = self.table.dropna(subset=list(self.keys))
        frequency_bin = F.floor(4 * F.log2(self.frequency))
        bin_sizes = (
            entries.filter(frequency_bin > 0)
            .groupBy(frequency_bin)
            .agg(F.sum(estimate_row_bytes(entries)))
            .collect()
        )
        min_bin, total_bytes = None, 0
        for bin_id, bin_bytes in sorted(bin_sizes, reverse=True):
            total_bytes += bin_bytes
            if is_small(entries.sparkSession, total_bytes):
                min_bin = bin_id
        return None if min_bin is None else entries.filter(frequency_bin >= min_bin)

    def narrowed_to(self, rows: DataFrame) -> Lookup:
        """Filter a large lookup to the keys in a small batch of rows, to avoid shuffling the lookup."""
        if self.is_small or has_high_cardinality(rows, self.keys):
            return self
        batch_keys = Lookup.measure(
            checkpointed(rows.select(*self.keys).distinct()), *self.keys
        )
        if not batch_keys.is_small:
            return self
        filtered = self.table.join(
            F.broadcast(batch_keys.table), list(self.keys), "semi"
        )
        return Lookup.measure(checkpointed(filtered), *self.keys)


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a task. ``table`` holds each ``_key`` struct and its salt count ``_salts``.

    Salts for hot keys start at 1. All other keys use salt 0.
    """

    table: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_id: Sequence[str]
    ) -> HotKeys:
        """Detect hot keys, including null, from a sample. There are at most ``SALTS_PER_TASK`` per shuffle task.

        Sampling only affects partitioning. A misclassified key is still joined correctly.
        """
        total_salts = SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
        sample = rows.filter(uniform(draw("hot keys", *row_id)) < SAMPLE_SHARE)
        # Emit an extra null per row, so the null group's count is the sample size.
        exploded_keys = sample.select(
            F.explode(F.array(F.struct(*keys), F.lit(None))).alias("_key")
        )
        key_counts = exploded_keys.groupBy("_key").agg(F.count("*").alias("_salts"))
        top_counts = dict(
            key_counts.orderBy(F.desc("_salts")).limit(total_salts + 1).collect()
        )
        rows_per_salt = max(
            top_counts.pop(None, 0) / total_salts, LEAST_SAMPLE_ROWS_PER_SALT
        )
        salt_counts = [
            (key, math.ceil(count / rows_per_salt))
            for key, count in top_counts.items()
            if count > rows_per_salt
        ]
        return cls(
            create_small_dataframe(rows.sparkSession, salt_counts, key_counts.schema),
            tuple(keys),
        )

    def spread(
        self, rows: DataFrame, row_id: Sequence[str], salt_column: str
    ) -> DataFrame:
        """Assign each row one of its key's salts, in ``salt_column``."""
        return self._salted(
            rows,
            salt_column,
            F.coalesce(F.pmod(draw("salt", *row_id), "_salts") + 1, F.lit(0)),
        )

    def copy(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once per salt of its key, with the salt in ``salt_column``."""
        return self._salted(
            rows, salt_column, F.expr("explode(nvl(sequence(1L, _salts), array(0L)))")
        )

    def _salted(self, rows: DataFrame, salt_column: str, salt: Column) -> DataFrame:
        with_salt_counts = rows.withColumn("_key", F.struct(*self.keys)).join(
            F.broadcast(self.table), "_key", "left"
        )
        return with_salt_counts.withColumn(salt_column, salt).drop("_key", "_salts")


def get_salt_column_name(keys: Sequence[str]) -> str:
    """Return the name of the salt column that marks a table as stored in a ``BucketLayout`` on ``keys``."""
    return f"_salt_of_{'_'.join(keys)}"


@dataclass(frozen=True)
class BucketLayout:
    """A bucketing scheme that co-locates a join's output by key to avoid later shuffles.

    Rows with a hot key are distributed over salts starting at 1. All other rows use salt 0.
    """

    hot: HotKeys
    count: int

    @classmethod
    def for_join(
        cls,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        left_id: Sequence[str],
        right_id: Sequence[str],
    ) -> BucketLayout:
        """Plan a join's buckets. ``keys`` must be a subset of the join keys, with the same types on both sides."""
        spark = left.sparkSession
        hot_left, hot_right, *row_counts = run_concurrently(
            spark,
            lambda: HotKeys.find(left, keys, left_id),
            lambda: HotKeys.find(right, keys, right_id),
            left.count,
            right.count,
        )
        cores = spark.sparkContext.defaultParallelism
        bucket_count = min(
            cores * (sum(row_counts) // (cores * ROWS_PER_BUCKET) + 1), MAX_BUCKETS
        )
        # Row counts multiply for a key that is hot on both sides, so multiply its salt counts too.
        salt_count = F.least(
            F.product("_salts").cast("bigint"), F.lit(SALTS_PER_TASK * bucket_count)
        ).alias("_salts")
        hot_keys_df = (
            hot_left.table.union(hot_right.table).groupBy("_key").agg(salt_count)
        )
        return cls(HotKeys(hot_keys_df, tuple(keys)), bucket_count)

    @property
    def salt(self) -> str:
        """The name of the salt column."""
        return get_salt_column_name(self.hot.keys)

    def deal(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Add the salt and repartition by ``_bucket``. Rows with equal ``join_keys`` are co-located."""
        bucket_id = F.pmod(F.hash(*self.hot.keys, self.salt), F.lit(self.count))
        bucketed = self.hot.spread(rows, join_keys, self.salt).withColumn(
            "_bucket", bucket_id
        )
        return bucketed.repartitionById(self.count, "_bucket")

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows partitioned by ``deal``, including their salt, as one file per bucket."""
        return materialize_bucketed(rows, self.count, *self.hot.keys, self.salt)


def join_lookups(
    rows: DataFrame, *lookups: Lookup, row_id: Sequence[str] = ("txn_id",)
) -> DataFrame:
    """Left-join each lookup to ``rows``. Lookup columns are null where the key is null or unmatched.

    A small lookup is broadcast, so ``rows`` are not shuffled. A large one uses a shuffle join
    with hot keys salted by ``row_id``. Even then, the entries for the most frequent keys are
    broadcast, and only rows with other keys are shuffled. Rows stored in a ``BucketLayout``
    on a lookup's keys are not shuffled for that lookup, regardless of its size.
    """
    joined, large_lookups = rows, []
    # Run shuffle joins last: they break the bucketing, and needn't carry key columns used only by earlier joins.
    for lookup in lookups:
        if lookup.is_small:
            joined = joined.join(F.broadcast(lookup.table), list(lookup.keys), "left")
        elif get_salt_column_name(lookup.keys) in rows.columns:
            joined = _join_bucketed(joined, rows, lookup)
        else:
            large_lookups.append(lookup)
    for lookup in large_lookups:
        hot_keys = HotKeys.find(rows, lookup.keys, row_id)
        frequent_entries = lookup.most_frequent()
        broadcast_matches = None
        remaining_entries = lookup.table
        if frequent_entries is not None:
            broadcast_matches, joined = _broadcast_join_and_split(
                joined, frequent_entries, lookup.keys
            )
            min_broadcast_frequency = frequent_entries.agg(
                F.min(lookup.frequency)
            ).first()[0]
            remaining_entries = remaining_entries.filter(
                f"nvl({lookup.frequency} < {min_broadcast_frequency}, true)"
            )
        salted = hot_keys.spread(joined, row_id, "_salt")
        replicated = hot_keys.copy(remaining_entries, "_salt")
        joined = salted.join(
            replicated.hint("merge"), [*lookup.keys, "_salt"], "left"
        ).drop("_salt")
        if broadcast_matches is not None:
            joined = joined.unionByName(broadcast_matches)
    return joined


def _join_bucketed(joined: DataFrame, rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Join a lookup to bucketed rows, replicating each hot key's entry for every salt it has in ``rows``."""
    keys = list(lookup.keys)
    salt_column = get_salt_column_name(lookup.keys)
    hot_key_salts = (
        rows.filter(F.col(salt_column) > 0).select(*keys, salt_column).distinct()
    )
    replicated = lookup.table.join(F.broadcast(hot_key_salts), keys, "left").fillna(
        {salt_column: 0}
    )
    return joined.join(replicated.hint("merge"), [*keys, salt_column], "left")


def _broadcast_join_and_split(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Broadcast-join ``entries`` and return the matched rows, with the lookup columns, and the unmatched rows."""
    keyed_entries = entries.select(
        F.struct(*keys).alias("_entry"), *entries.drop(*keys).columns
    )
    # The struct is never null, so no filter is inferred for one branch and both can reuse a shuffle upstream of ``rows``.
    joined = rows.withColumn("_wanted", F.struct(*keys)).join(
        F.broadcast(keyed_entries), F.expr("_wanted <=> _entry"), "left"
    )
    matched = joined.filter("_entry IS NOT NULL").drop("_wanted", "_entry")
    return matched, joined.filter("_entry IS NULL").select(*rows.columns)


def split_by_possible_match(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``table`` and definite non-matches, without shuffling them.

    Keys are hashed into a bounded, broadcast bitset (a single-hash Bloom filter) and must have the same type on both sides.
    """
    block_bits = 64 * WORDS_PER_BLOCK
    bit_index = f"pmod(xxhash64({key}), {block_bits * min(table.count() * BITS_PER_KEY // block_bits + 1, MAX_BLOCKS)})"
    block_index = F.expr(f"_bit DIV {block_bits}")
    word_index = f"int(_bit DIV 64 % {WORDS_PER_BLOCK})"
    words = (
        F.expr(f"bit_or(if({word_index} = {i}, shiftleft(1L, int(_bit % 64)), 0L))")
        for i in range(WORDS_PER_BLOCK)
    )
    bits = (
        table.selectExpr(f"{bit_index} AS _bit")
        .withColumn("_block", block_index)
        .repartition("_block")
    )
    bitset = bits.groupBy("_block").agg(F.array(*words).alias("_words"))
    joined = (
        rows.withColumn("_bit", F.expr(bit_index))
        .withColumn("_block", block_index)
        .join(F.broadcast(bitset), "_block", "left")
    )
    is_set = F.expr(f"getbit(_words[{word_index}], int(_bit % 64)) <=> 1")
    return joined.filter(is_set).select(*rows.columns), joined.filter(~is_set).select(
        *rows.columns
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str],
    buckets: BucketLayout | None = None,
) -> DataFrame:
    """Left-join two potentially large tables, either of which may have hot keys.

    Rows with a hot key are salted, and the matching rows on the other side are replicated per salt.
    The ids must not be null. Neither side is ever broadcast. With ``buckets``, the join's single
    shuffle also partitions the output by bucket, and the output includes the layout's salt column.
    """
    spark, right = left.sparkSession, right.dropna(subset=list(keys))
    if buckets is None and has_small_input_files(left) and has_small_input_files(right):
        return left.join(right.hint("merge"), list(keys), "left")
    hot_left, hot_right = run_concurrently(
        spark,
        lambda: HotKeys.find(left, keys, left_id),
        lambda: HotKeys.find(right, keys, right_id),
    )
    left = hot_right.copy(hot_left.spread(left, left_id, "_left_salt"), "_right_salt")
    right = hot_left.copy(
        hot_right.spread(right, right_id, "_right_salt"), "_left_salt"
    )
    join_keys = [*keys, "_left_salt", "_right_salt"]
    if buckets is not None:
        left, right = buckets.deal(left, join_keys), buckets.deal(
            right, join_keys
        ).drop(buckets.salt)
        join_keys.append("_bucket")
    joined = left.join(right.hint("merge"), join_keys, "left").drop("_bucket")
    # A key that is hot on the right always has matches, so drop left replicas whose salt matched nothing.
    return joined.filter(f"{right_id[0]} IS NOT NULL OR _right_salt = 0").drop(
        "_left_salt", "_right_salt"
    )


def has_small_input_files(table: DataFrame) -> bool:
    """Return whether the input files of ``table`` are small enough for one task to decompress and sort.

    This triggers no Spark job. It is only used to skip skew handling, never to decide on a broadcast.
    """
    spark = table.sparkSession
    files = table.inputFiles()
    return 0 < len(files) <= FEW_FILES and is_small(
        spark, sum(Folder(spark, unquote(file)).size() for file in files)
    )
