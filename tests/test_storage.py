import pytest
from pyspark import SparkContext

from fraudsieve.session import collect_at_most, create_small_dataframe
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import (
    CHECKPOINT_SETTING,
    output_folder,
    shared_folder,
    materialize,
)
from tests.comparing import assert_same_rows
from tests.made_up import EDGE_CASE_STRINGS


def test_publish_replaces_output_only_on_success(output):
    with pytest.raises(FileNotFoundError):
        output.latest("config")
    for value in (1, 2):
        with output.publish("config") as folder:
            folder.write_json("config.json", {"value": value})
    with pytest.raises(RuntimeError), output.publish("config") as folder:
        folder.write_json("config.json", {"value": 3})
        raise RuntimeError("stopped")
    assert output.latest("config").read_json("config.json") == {"value": 2}


def test_stage_reruns_only_when_input_or_settings_change(spark, output, tmp_path):
    source, calls = tmp_path / "source.txt", []

    def run_stage(level):
        output.stage(
            "copy",
            lambda folder, input_folder, level: calls.append(level),
            Folder(spark, str(source)),
            level=level,
        )

    source.write_text("one")
    for level in (1, 1, 2, 2):
        run_stage(level)
    source.write_text("other")
    run_stage(2)
    assert calls == [1, 2, 2]


def test_same_size_overwrite_changes_fingerprint(spark, tmp_path):
    part_file = tmp_path / "day=1" / "part-0"
    fingerprints = set()
    part_file.parent.mkdir()
    for text in ("one", "two"):
        part_file.write_text(text)
        fingerprints |= {Folder(spark, str(tmp_path)).fingerprint() for _ in range(2)}
    assert len(fingerprints) == 2


def test_csv_and_json_exports_round_trip(spark, output):
    texts = [
        None,
        *EDGE_CASE_STRINGS,
        " padded ",
        '"',
        '""',
        "#note",
        "\\N",
        "null",
        "\n",
        "я" * 5000,
    ]
    df = create_small_dataframe(
        spark,
        [(i, text, i / 3) for i, text in enumerate(texts)],
        "id int, text string, x double",
    )
    output.write_csv("csv", df.coalesce(2))
    output.write_records("json", df)
    assert_same_rows(output.read_csv("csv", df.schema).toArrow(), df.toArrow())
    assert_same_rows(output.read_records("json", df.schema).toArrow(), df.toArrow())


def test_summaries_and_text_lines_round_trip(spark, output):
    summary_df = create_small_dataframe(
        spark,
        [("main", 3, 0.1 + 0.2), ("net", 0, None)],
        "model string, tp bigint, area double",
    )
    output.write_summary("metrics", summary_df)
    assert (
        output.read_csv("metrics.csv", summary_df.schema).collect()
        == summary_df.collect()
    )
    output.write_lines("list.txt", ["b", "a", "возраст"])
    assert output.read_lines("list.txt") == ["b", "a", "возраст"]


def test_intermediate_tables_and_default_outputs_use_shared_folder(spark):
    shared_path = spark.conf.get(CHECKPOINT_SETTING)
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())
    assert output_folder(spark, None).path.startswith(shared_path)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda self: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_folder(spark)


def test_collect_at_most_raises_when_row_limit_exceeded(spark):
    with pytest.raises(ValueError, match="at most 5 trees"):
        collect_at_most(spark.range(6), 5, "trees")
