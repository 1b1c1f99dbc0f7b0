import numpy as np
import pandas as pd
import pytest

import kwlens.operators.stats as stats


def brute_ranks(values):
    return pd.Series(values).rank(method="average").to_numpy()


# A coarse sketch leaves many values between the brackets, as on a large table.
@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_exact_quantiles_match_numpy(spark, accuracy, monkeypatch):
    monkeypatch.setattr(stats, "SKETCH_ACCURACY", accuracy)
    monkeypatch.setattr(stats, "BRACKET", 4 / accuracy)
    rng = np.random.default_rng(3)
    a = np.round(rng.lognormal(3, 2, 3000), 1)
    b = np.concatenate([np.zeros(200), rng.normal(0, 1, 57)])
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("a", None), ("c", None)]
    df = spark.createDataFrame(rows, "column_name string, value double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r["column_name"]: [r[f"q_{i}"] for i in range(len(probs))] for r in stats.exact_quantiles(df, ["column_name"], probs).collect()}
    np.testing.assert_allclose(got["a"], np.quantile(a, probs), rtol=1e-12)
    np.testing.assert_allclose(got["b"], np.quantile(b, probs), rtol=1e-12)
    assert "c" not in got


@pytest.mark.parametrize("slice_rows", [1_000_000, 5])
def test_average_ranks_match_pandas(spark, slice_rows, monkeypatch):
    monkeypatch.setattr(stats, "SLICE_ROWS", slice_rows)
    values = [3.0, 1.0, 2.0, 2.0, 5.0, 2.0, 9.0, 1.0, 0.5, 7.0, 7.0]
    df = spark.createDataFrame([("s", v) for v in values] + [("s", None)], "s string, value double")
    ranks = {r["value"]: r["rank"] for r in stats.average_ranks(df, ["s"]).collect()}
    expected = dict(zip(values, brute_ranks(values)))
    assert ranks == pytest.approx(expected)


def test_dense_ranks_strings(spark, monkeypatch):
    monkeypatch.setattr(stats, "SLICE_ROWS", 3)
    words = ["b", "a", "c", "a", "Z", "é", "b", "aa"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["dense_rank"] for r in stats.dense_ranks(df, "w").collect()}
    order = sorted(set(words))
    assert got == {w: i + 1 for i, w in enumerate(order)}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 11, 400])
def test_column_quantiles_match_numpy(spark, n):
    x = np.random.default_rng(n).integers(0, 50, n).astype(float)
    df = spark.createDataFrame([(float(v), None) for v in x], "x double, y double")
    probs = [0.1, 0.5, 0.9]
    got = stats.column_quantiles(df, ["x", "y"], probs)
    np.testing.assert_allclose(got["x"], np.quantile(x, probs), rtol=1e-12)
    assert got["y"] == [None] * 3
