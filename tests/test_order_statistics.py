import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudsieve.operators import quantiles as exact
from fraudsieve.operators.ordering import add_row_numbers, add_running_sums
from fraudsieve.session import create_small_dataframe
from tests.comparing import largest_task_share

PROBABILITIES = (0, 0.25, 0.5, 0.75, 1)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.floats(-1e30, 1e30), st.integers(1, 4)), min_size=1, max_size=60
    )
)
def test_weighted_quantiles_match_quantiles_of_repeated_values(spark, weighted):
    df = create_small_dataframe(spark, weighted, "x double, n int")
    expected = np.quantile(np.repeat(*zip(*weighted)), PROBABILITIES)
    assert exact.quantiles(df, ["x"], PROBABILITIES, weight="n")["x"] == pytest.approx(
        expected, rel=1e-9
    )


def test_quantiles_handle_clustered_duplicate_and_null_values(spark, monkeypatch):
    monkeypatch.setattr(exact, "BUCKETS_PER_RANGE", 16)
    columns = {
        "crowded": "1 + id * 1e-15",
        "hot": "if(id % 3 = 0, 7D, sqrt(id))",
        "tiny": "-id * 1e-300",
        "sparse": "if(id % 1000 = 0, double(id), NULL)",
    }
    df = spark.range(20_001).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    actual = exact.quantiles(df, [*columns, "double(NULL)"], PROBABILITIES)
    values = df.toPandas()
    for name in columns:
        assert actual[name] == np.nanquantile(values[name], PROBABILITIES).tolist()
    assert actual["double(NULL)"] == [None] * len(PROBABILITIES)


def test_order_statistics_distinguish_integers_beyond_double_precision(spark):
    stats = exact.order_statistics(
        spark.range(2**62, 2**62 + 100), ["id"], lambda count: [37, count - 2]
    )["id"]
    assert (stats.count, stats.at) == (100, {37: 2**62 + 37, 98: 2**62 + 98})


def test_running_sums_span_range_partitions_without_skew(spark, as_if_large):
    df = spark.range(9_000).selectExpr(
        "id", "if(id % 9 = 0, 'small', 'large') AS kind", "id % 5 AS x"
    )
    running_sums_df = add_running_sums(df, ["kind"], [F.desc("id")], {"so_far": "x"})
    result = running_sums_df.toPandas().sort_values("id", ascending=False)
    assert result.so_far.tolist() == result.groupby("kind").x.cumsum().tolist()
    assert (
        result.so_far_total.tolist()
        == result.groupby("kind").x.transform("sum").tolist()
    )
    assert largest_task_share(running_sums_df) < 0.5


def test_row_numbers_order_strings_by_code_point(spark, as_if_large):
    words = ["", " ", "Z", "iOS", "nan", "Б", "～", "😀"]
    df = create_small_dataframe(
        spark, [(word,) for word in reversed(words)], "word string"
    )
    assert dict(add_row_numbers(df, "place", ["word"]).collect()) == {
        word: i + 1 for i, word in enumerate(words)
    }
