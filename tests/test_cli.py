import pytest

from fraudsieve import cli


def test_job_applies_options_and_saves_result(spark, small_data, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "top_phone_models_and_systems",
            "--data-dir",
            small_data,
            "--count",
            "2",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 4


def test_every_job_has_help(capsys):
    for args in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "--target-share" in capsys.readouterr().out
