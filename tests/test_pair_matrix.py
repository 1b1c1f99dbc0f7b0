"""The pair plot table against NumPy, on small rows with gaps, a constant group and a group of one."""

import numpy as np
import pytest

from kwlens.operators.explore import bivariate_bins, pair_matrix


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    found = [(float(rng.normal(g, 1)) if rng.random() > 0.1 else None, float(rng.integers(0, 5)), float(rng.exponential()), g) for g in (0, 1) for _ in range(60)]
    return found + [(2.0, 3.0, 1.0, 2), (2.0, 3.0, 1.5, 2), (9.0, 1.0, 1.0, 3), (1.0, 1.0, 1.0, None)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "a double, b double, c double, cluster int").repartition(3)


def test_counts_total_the_pair_bins(table):
    found = pair_matrix(table, ["a", "b", "c"], "cluster").where("x != y").toPandas()
    whole = bivariate_bins(table.where("cluster is not null"), [("a", "b"), ("a", "c"), ("b", "c")]).toPandas()
    totals = found.groupby(["x", "y", "x_pos", "y_pos"])["value"].sum()
    assert totals.to_dict() == whole.set_index(["x", "y", "x_bin", "y_bin"])["count"].to_dict()
    a = table.where("cluster is not null and a is not null").toPandas()["a"]
    first = found[(found.x == "a") & (found.y == "b")]
    np.testing.assert_allclose(first.x_at, a.min() + (first.x_pos - 1) * (a.max() - a.min()) / 40)


def test_curves_equal_numpy(table, rows):
    found = pair_matrix(table, ["a", "b", "c"], "cluster").where("x = y").toPandas()
    assert set(zip(found.x, found.cluster)) == {(m, g) for m in "abc" for g in (0, 1)} | {("c", 2)}
    for column, metric in enumerate("abc"):
        values = [(r[column], r[3]) for r in rows if r[3] is not None and r[column] is not None]
        for group in (0, 1):
            own = np.array([v for v, g in values if g == group])
            width = own.std(ddof=1) * len(own) ** -0.2
            grid = np.linspace(own.min() - 3 * width, own.max() + 3 * width, 200)
            expected = np.exp(-((grid[:, None] - own) ** 2) / (2 * width**2)).sum(axis=1) / (len(values) * width * np.sqrt(2 * np.pi))
            curve = found[(found.x == metric) & (found.cluster == group)].sort_values("x_pos")
            np.testing.assert_allclose(curve.x_at, grid)
            np.testing.assert_allclose(curve.value, expected, atol=1e-15)
            assert np.trapezoid(curve.value, curve.x_at) == pytest.approx(len(own) / len(values), rel=0.01)


def test_without_groups_and_with_too_few_columns(table):
    found = pair_matrix(table, ["b", "c"]).toPandas()
    assert found[found.x == found.y].groupby("x")["value"].sum().to_dict() == {"b": 124, "c": 124}
    with pytest.raises(ValueError, match="two columns"):
        pair_matrix(table, ["a"])
    assert pair_matrix(table.limit(0), ["a", "b"], "cluster").count() == 0
