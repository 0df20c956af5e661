"""Tests for reading many small synthetic export files."""

from fraudsieve.session import shuffle_partitions
from fraudsieve.sources import exports
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import checkpointed


def test_small_files_are_coalesced_and_preserve_line_numbers(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    for file_no in range(60):
        (tmp_path / f"{file_no}.csv").write_text(
            f"title\nheader\n{file_no} 3\n{file_no} 4\n"
        )
    partition_counts = []

    def checkpoint_spy(df):
        checkpointed_df = checkpointed(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(exports, "checkpointed", checkpoint_spy)
    lines = (
        exports.ExportFiles(Folder(spark, str(tmp_path)))
        .lines()
        .drop("file_id")
        .collect()
    )
    assert sorted(lines) == sorted(
        (f"{n}.csv", line_no, f"{n} {line_no}") for n in range(60) for line_no in (3, 4)
    )
    assert max(partition_counts) <= shuffle_partitions(spark)
