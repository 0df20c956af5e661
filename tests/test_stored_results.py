"""Tests for the outputs persisted by jobs that read the scoring log and saved trees."""

import pytest
from fraudsieve.models.trees import load_trees
from fraudsieve.plans import quality, review
from tests.comparing import assert_same_rows
from tests.made_up import tree


def test_flagged_csv_and_json_exports_match_returned_rows(spark, awkward_data, output):
    flagged_df = review.export_flagged_transactions(spark, awkward_data, output.path)
    export_folder = output.latest("flagged_export")
    expected = flagged_df.toArrow()
    assert len(expected) > 20
    assert_same_rows(
        export_folder.read_csv("csv", flagged_df.schema).toArrow(), expected
    )
    assert_same_rows(
        export_folder.read_records("json", flagged_df.schema).toArrow(), expected
    )


def test_replayed_model_is_saved_up_to_best_round(spark, small_data, output):
    history_df = quality.replay_boosting_rounds(spark, small_data, output.path)
    trees = load_trees(output.latest("replay").read_table("saved_trees"))["main"]
    assert [tree.round_no for tree in trees] == sorted(
        row.round_no for row in history_df.filter("kept").collect()
    )
