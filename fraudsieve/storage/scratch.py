"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.storage.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset.

    It then gets a temporary folder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        path = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not path:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            path = _create_temp_folder(
                Folder(spark, f"file://{tempfile.mkdtemp(prefix='fraudsieve-')}")
            ).path
        folder = Folder(spark, path)
        if not (checkpoint_dir or "").startswith(folder.qualified()):
            sc.setCheckpointDir(path)
    return folder


def output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the job's ``output`` folder, defaulting to a new subfolder of the shared folder."""
    if output is not None:
        return Folder(spark, str(output))
    return shared_folder(spark) / f"fraudsieve-output-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder for intermediate tables that is deleted on application exit."""
    return _create_temp_folder(
        shared_folder(spark) / f"fraudsieve-scratch-{uuid.uuid4().hex}"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame to compute it once and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that later reads benefit from column pruning."""
    return scratch_folder(df.sparkSession).write_table("table", df)


def materialize_bucketed(df: DataFrame, num_buckets: int, *keys: str) -> DataFrame:
    """Like ``materialize``, but bucketed so that joining or grouping on exactly ``keys`` avoids a shuffle.

    Each task writes one file per bucket it has rows for, so ``df`` should already be partitioned by bucket.
    """
    spark = df.sparkSession
    table_name = f"fraudsieve_scratch_{uuid.uuid4().hex}"
    path = (scratch_folder(spark) / "table").qualified()
    df.write.bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    # Spark reads bucketing metadata only from the catalog. The files and the resolved plan survive the DROP TABLE.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _create_temp_folder(folder: Folder) -> Folder:
    """Create ``folder`` and register it for deletion on application exit. Its name must be newly generated."""
    file_system, path = folder.on_hadoop()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder
