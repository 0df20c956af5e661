from collections import Counter

import numpy as np
import pytest

from fraudsieve.columns import FEATURES
from fraudsieve.operators import cells, neighbours
from fraudsieve.operators.balancing import oversample
from fraudsieve.operators.neighbours import to_points, find_nearest_neighbours
from fraudsieve.plans import preparation, preparation_sql
from fraudsieve.session import create_small_dataframe
from tests.comparing import assert_matches_sql, physical_plan, run_sql

FEATURE_COLUMNS = ["u", "v", "w", "x"]


def make_feature_rows(spark, matrix, targets=None):
    """Build a feature DataFrame with the row index as ``txn_id`` and a null ``profile_id`` on even rows."""
    targets = targets or [1] * len(matrix)
    rows = [
        (n, n if n % 2 else None, targets[n], *point)
        for n, point in enumerate(matrix.tolist())
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"txn_id long, profile_id long, target int, {' double, '.join(FEATURE_COLUMNS)} double",
    )


def brute_force_neighbours(matrix, k=3):
    distances = np.linalg.norm(matrix[:, None] - matrix, axis=2)
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(matrix) - 1)]
    return {
        (n, rank + 1): (m, distances[n, m]) for (n, rank), m in np.ndenumerate(nearest)
    }


def search(spark, matrix, **options):
    pairs = find_nearest_neighbours(
        to_points(make_feature_rows(spark, matrix), FEATURE_COLUMNS), **options
    ).collect()
    return {
        (pair.id.txn_id, pair.neighbour_rank): (pair.neighbour.txn_id, pair.distance)
        for pair in pairs
    }


def make_point_clouds():
    rng = np.random.default_rng(3)
    scattered = rng.lognormal(size=(900, 4)) * [1e5, 1e4, 1e4, 1]
    duplicates = scattered.copy()
    duplicates[::3] = duplicates[0]
    far_from_origin = rng.normal(size=(300, 4)) * 1e-3 + rng.choice([0, 1e9], (300, 1))
    return {
        "spread": scattered,
        "copies": duplicates,
        "ties": rng.integers(0, 4, (500, 4)) * 1.0,
        "far": far_from_origin,
    }


@pytest.mark.parametrize("cloud", make_point_clouds())
def test_multi_cell_search_matches_brute_force(spark, monkeypatch, cloud):
    monkeypatch.setattr(cells, "LEVELS_PER_PASS", 3)
    monkeypatch.setattr(cells, "MAX_FRONTIER", 200)
    monkeypatch.setattr(neighbours, "VISITORS_PER_GROUP", 100)
    matrix = make_point_clouds()[cloud]
    assert search(spark, matrix, cell_rows=16) == brute_force_neighbours(matrix)


@pytest.mark.parametrize("count", [1, 3, 9])
def test_search_expands_when_cell_has_too_few_points(spark, count):
    matrix = make_point_clouds()["spread"][:count]
    assert search(spark, matrix, cell_rows=2) == brute_force_neighbours(matrix)


def test_cells_are_balanced_when_most_points_are_duplicates(spark):
    matrix = np.random.default_rng(0).lognormal(size=(4000, 4)) * (
        np.arange(4000)[:, None] % 20 == np.arange(4)
    )
    points_df = to_points(make_feature_rows(spark, matrix), FEATURE_COLUMNS)
    cell_counts_df = (
        cells.KDTree.fit(points_df, 250).locate(points_df).groupBy("cell").count()
    )
    assert max(row["count"] for row in cell_counts_df.collect()) < 2 * 250


def test_probes_limit_cell_visits_per_point_regardless_of_dataset_size(spark):
    for count in (400, 4000):
        points_df = to_points(
            make_feature_rows(spark, np.random.default_rng(0).normal(size=(count, 4))),
            FEATURE_COLUMNS,
        )
        tree = cells.KDTree.fit(points_df, 16)
        visits_df = tree.others_in_reach(
            tree.locate(points_df).selectExpr("*", "double('inf') AS radius"), probes=4
        )
        assert 4 * count <= visits_df.count() <= 4.1 * count


def test_approximate_neighbours_reach_90_percent_recall_across_many_cells(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    join_keys = ["txn_id", "profile_id"]
    approx = preparation.approx_minority_neighbours(
        spark, data_dir, cell_rows=8
    ).toPandas()
    exact = run_sql(preparation_sql.MINORITY_NEIGHBOURS, data_dir).to_pandas()
    joined = approx.merge(exact[exact.neighbour_rank == 3], on=join_keys)
    assert (
        len(approx) == len(exact) > 3 * 16 * 8
        and (joined.distance_x <= joined.distance_y * (1 + 1e-9)).mean() >= 0.9
    )


def test_approximate_neighbours_are_exact_when_fraud_rows_fit_one_cell(
    spark, small_data
):
    neighbours_df = preparation.approx_minority_neighbours(spark, small_data)
    assert_matches_sql(neighbours_df, preparation_sql.MINORITY_NEIGHBOURS, small_data)


def test_oversampling_interpolates_uniformly_between_minority_neighbours(
    spark, as_if_large
):
    matrix = np.random.default_rng(5).normal(size=(3010, 4))
    df = make_feature_rows(spark, matrix, [0] * 10 + [1] * 3000)
    result = oversample(df, FEATURE_COLUMNS).toPandas()
    assert Counter(result.target) == {0: 3000, 1: 3000}
    np.testing.assert_array_equal(
        result[~result.is_synthetic].sort_values("txn_id")[FEATURE_COLUMNS], matrix
    )

    synthetic = result[result.is_synthetic]
    base = matrix[synthetic.txn_id]
    neighbour = matrix[synthetic.neighbour_txn_id.astype(int)]
    np.testing.assert_allclose(
        synthetic[FEATURE_COLUMNS],
        base + synthetic.gap.to_numpy()[:, None] * (neighbour - base),
    )
    pair_counts = Counter(zip(synthetic.txn_id, synthetic.neighbour_txn_id))
    assert set(pair_counts) == {
        (n, m) for (n, _), (m, _) in brute_force_neighbours(matrix[:10]).items()
    }
    assert 60 < min(pair_counts.values()) and max(pair_counts.values()) < 140
    assert (
        np.abs(np.sort(synthetic.gap) - np.linspace(0, 1, len(synthetic))).max() < 0.04
    )

    repartitioned = (
        oversample(df.repartition(5), FEATURE_COLUMNS).where("is_synthetic").toPandas()
    )
    assert sorted(zip(repartitioned.gap, repartitioned.u)) == sorted(
        zip(synthetic.gap, synthetic.u)
    )


@pytest.mark.parametrize("targets", [[0, 0, 0, 1], [0, 0, 1, 1], [0, 0, 0, 0]])
def test_oversampling_is_noop_with_balanced_classes_or_too_few_minority_rows(
    spark, targets
):
    assert (
        oversample(
            make_feature_rows(spark, np.eye(4), targets), FEATURE_COLUMNS
        ).count()
        == 4
    )


def test_oversampling_uses_only_training_fraud_rows_and_exact_neighbours(
    spark, small_data
):
    result = preparation.oversample_minority(spark, small_data).toArrow()
    assert result.column_names[7:] == list(FEATURES) and 2 * sum(
        result["target"].to_pylist()
    ) == len(result)
    keys = ["txn_id", "profile_id", "neighbour_txn_id", "neighbour_profile_id"]
    allowed_pairs = (
        run_sql(preparation_sql.MINORITY_NEIGHBOURS, small_data)
        .select(keys)
        .to_pylist()
    )
    assert all(
        pair in allowed_pairs
        for pair in result.filter(result["is_synthetic"]).select(keys).to_pylist()
    )


def test_oversampling_with_reread_returns_same_rows_without_further_shuffle(
    spark, as_if_large
):
    df = make_feature_rows(
        spark, np.random.default_rng(5).normal(size=(4003, 4)), [1] * 3 + [0] * 4000
    )
    oversampled_df = oversample(df, FEATURE_COLUMNS, reread=True)
    assert "Exchange" not in physical_plan(oversampled_df)
    assert Counter(oversampled_df.collect()) == Counter(
        oversample(df, FEATURE_COLUMNS).collect()
    )
