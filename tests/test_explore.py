import numpy as np
import pandas as pd
import pytest

from kwlens.operators.explore import (
    box_stats,
    categorical_summary,
    density_curve,
    histogram,
    long_tail_flags,
    numeric_summary,
    pearson_matrix,
    spearman_matrix,
    zero_shares,
)


def frame(spark, **cols):
    n = len(next(iter(cols.values())))
    rows = [(f"k{i:03d}", *[cols[c][i] for c in cols]) for i in range(n)]
    return spark.createDataFrame(rows, "keyword string, " + ", ".join(f"{c} double" for c in cols))


def test_numeric_summary_quartiles(spark):
    df = frame(spark, x=[1.0, 2.0, 3.0, 10.0], y=[None, None, None, 5.0], z=[None] * 4)
    rows = {r["column_name"]: r for r in numeric_summary(df, ["x", "y", "z"]).collect()}
    assert (rows["x"]["p25"], rows["x"]["p50"], rows["x"]["p75"]) == (1.75, 2.5, 4.75)
    assert rows["x"]["std"] == pytest.approx(np.std([1, 2, 3, 10], ddof=1))
    assert rows["y"]["count"] == 1 and rows["y"]["std"] is None and rows["y"]["p50"] == 5.0
    assert rows["z"]["count"] == 0 and rows["z"]["mean"] is None and rows["z"]["p25"] is None
    approx = {r["column_name"]: r for r in numeric_summary(df, ["x"], approx_accuracy=10000).collect()}
    assert approx["x"]["min"] == 1.0 and approx["x"]["max"] == 10.0


def test_box_stats(spark):
    df = frame(spark, x=[1.0, 2.0, 3.0, 10.0, None])
    stats, outliers = box_stats(df, ["x"])
    r = stats.collect()[0]
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 3.0, 1)
    assert [(o["metric"], o["value"]) for o in outliers.collect()] == [("x", 10.0)]


def test_spearman_pairwise_nulls(spark):
    df = frame(spark, x=[1.0, 2.0, 3.0, 4.0, 5.0], y=[10.0, None, 30.0, 20.0, 20.0])
    got = {(r["x"], r["y"]): r["corr"] for r in spearman_matrix(df, ["x", "y"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.316228, abs=1e-6)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")] == 1.0


def test_spearman_keeps_rows_with_equal_keys_apart(spark):
    rows = [("same", 1.0, 2.0), ("same", 2.0, 1.0), ("same", 3.0, 4.0), (None, 4.0, 3.0), (None, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "keyword string, a double, b double")
    got = {(r["x"], r["y"]): r["corr"] for r in spearman_matrix(df, ["a", "b"]).collect()}
    assert got["a", "b"] == pytest.approx(0.8)


def test_spearman_matches_pandas_without_nulls(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(0, 5, 60).astype(float)
    b = a * 2 + rng.integers(0, 3, 60)
    c = np.full(60, 7.0)
    df = frame(spark, a=[float(v) for v in a], b=[float(v) for v in b], c=[float(v) for v in c])
    got = {(r["x"], r["y"]): r["corr"] for r in spearman_matrix(df, ["a", "b", "c"]).collect()}
    want = pd.DataFrame({"a": a, "b": b}).corr(method="spearman").loc["a", "b"]
    assert got[("a", "b")] == pytest.approx(want)
    assert got[("a", "c")] is None and got[("c", "c")] is None


def test_pearson_constant_and_pairs(spark):
    df = frame(spark, a=[1.0, 2.0, 3.0, None], b=[2.0, 4.0, 7.0, 1.0], c=[5.0, 5.0, 5.0, 5.0])
    got = {(r["x"], r["y"]): r["corr"] for r in pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1])
    assert got[("b", "c")] is None and got[("a", "a")] == 1.0


def test_histogram_edges_and_counts(spark):
    df = frame(spark, x=[0.0, 5.0, 10.0], y=[3.0, 3.0, 3.0])
    h = {(r["metric"], r["bin"]): r for r in histogram(df, ["x", "y"], {"x": 2, "y": 4}).collect()}
    assert (h[("x", 1)]["count"], h[("x", 2)]["count"]) == (1, 2)
    assert h[("y", 1)]["lo"] == 2.5 and sum(h[("y", b)]["count"] for b in range(1, 5)) == 3
    rng = np.random.default_rng(2)
    v = np.round(rng.uniform(0, 1, 500), 2)
    df = frame(spark, v=[float(t) for t in v])
    got = [r["count"] for r in histogram(df, ["v"], 10).orderBy("bin").collect()]
    edges = v.min() + np.arange(11) * ((v.max() - v.min()) / 10)
    want = [int(((v >= edges[i]) & (v < edges[i + 1])).sum()) for i in range(10)]
    want[-1] += int((v == v.max()).sum() - ((v >= edges[9]) & (v < edges[10]) & (v == v.max())).sum())
    assert sum(got) == 500 and got == want


def test_density_matches_numpy(spark):
    x = np.array([1.0, 2.0, 2.0, 5.0, 9.0])
    df = frame(spark, x=[float(t) for t in x])
    rows = sorted(density_curve(df, ["x"], 40).collect(), key=lambda r: r["point"])
    assert len(rows) == 200
    h = x.std(ddof=1) * len(x) ** (-0.2)
    g = np.linspace(1.0, 9.0, 200)
    dens = np.exp(-0.5 * ((g[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert [r["density"] for r in rows] == pytest.approx(list(dens), rel=1e-9)
    assert rows[10]["count_scaled"] == pytest.approx(dens[10] * 5 * (8 / 40))
    constant = frame(spark, x=[3.0, 3.0])
    assert density_curve(constant, ["x"]).count() == 0


def test_tails_zero_shares_and_text(spark):
    df = frame(spark, a=[0.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 100.0, None, None], z=[0.0] * 10)
    flags = {r["column_name"]: r["long_tail"] for r in long_tail_flags(df, ["a", "z"]).collect()}
    assert flags == {"a": False, "z": False}
    shares = {r["column_name"]: (r["zero_share"], r["flagged"]) for r in zero_shares(df, ["a", "z"]).collect()}
    assert shares == {"a": (0.3, False), "z": (1.0, True)}
    t = spark.createDataFrame([("x", "a"), ("y", "b"), ("z", "b"), ("w", None), ("v", "a")], "keyword string, marca string")
    got = {r["column_name"]: tuple(r)[1:] for r in categorical_summary(t, ["keyword", "marca"]).collect()}
    assert got["marca"] == (4, 2, "a", 2) and got["keyword"] == (5, 5, "v", 1)


def test_explore_all_builds_every_table(spark, data_dir):
    from kwlens.plans.analysis import explore_all
    from kwlens.plans.consolidate import consolidated

    tables = explore_all(consolidated(spark, f"{data_dir}/sf0.001"))
    counts = {name: df.count() for name, df in tables.items()}
    assert counts["preview"] == 20 and counts["pearson"] == 36 and counts["spearman"] == 36
    assert counts["histograms"] == 100 + 5 * 40
