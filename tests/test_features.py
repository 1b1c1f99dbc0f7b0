import pytest
from pyspark.sql import functions as F

from kwlens.operators.features import (
    classify_columns,
    composite,
    distinct_first_seen,
    frequency_encode,
    one_hot,
    one_hot_long,
    ordinal_encode,
    top_k,
)


def test_encodings(spark):
    df = spark.createDataFrame([("k1", "a"), ("k2", "b"), ("k3", None), ("k4", "a")], "keyword string, c string")
    flags = {r["keyword"]: (r["c_a"], r["c_b"]) for r in one_hot(df, "c").collect()}
    assert flags == {"k1": (True, False), "k2": (False, True), "k3": (False, False), "k4": (True, False)}
    long_flags = one_hot_long(df, "c").where("keyword = 'k3'").collect()
    assert sorted((r["indicator"], r["flag"]) for r in long_flags) == [("c_a", False), ("c_b", False)]
    freq = {r["keyword"]: r["c_freq_enc"] for r in frequency_encode(df, "c").collect()}
    assert freq == {"k1": 2, "k2": 1, "k3": None, "k4": 2}
    codes = {r["keyword"]: r["c_num"] for r in ordinal_encode(df, "c", {"a": 3, "z": 3}).collect()}
    assert codes == {"k1": 3, "k2": 0, "k3": None, "k4": 3}


def test_classify_threshold(spark):
    rows10 = [(f"k{i}", "x", 1.0, True) for i in range(10)]
    df = spark.createDataFrame(rows10, "keyword string, c string, v double, b boolean")
    roles = {r["column_name"]: r["role"] for r in classify_columns(df).collect()}
    assert roles == {"keyword": "text", "c": "text", "v": "numeric"}
    df11 = spark.createDataFrame(rows10 + [("k10", "x", 2.0, False)], df.schema)
    assert {r["column_name"]: r["role"] for r in classify_columns(df11).collect()}["c"] == "categorical"


def test_first_seen(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "y"), ("c", "x"), ("d", None)], "keyword string, m string")
    got = {r["value"]: r["first_row"] for r in distinct_first_seen(df, ["m"]).collect()}
    assert got == {"y": 1, "x": 2}


def test_composites(spark):
    df = spark.createDataFrame([(3.0, None, 1.0), (None, None, None), (2.0, 2.0, 5.0), (1.0, 4.0, 6.0)], "a double, b double, c double")
    out = df
    for m in ("mean", "median", "mode"):
        out = composite(out, m, ["a", "b", "c"], m)
    out = composite(out, "spread", ["a", "b"], "spread")
    rows = [tuple(r) for r in out.select("mean", "median", "mode", "spread").collect()]
    assert rows[0] == (2.0, 2.0, 1.0, None)
    assert rows[1] == (None, None, None, None)
    assert rows[2] == (3.0, 2.0, 2.0, 0.0)
    assert rows[3] == (pytest.approx(11 / 3), 4.0, 1.0, -3.0)
    with pytest.raises(ValueError):
        composite(df, "spread", ["a", "b", "c"], "x")


def test_top_k_per_group_and_global(spark):
    df = spark.createDataFrame(
        [(1, "b", 0.5), (1, "a", 0.5), (1, "c", None), (1, "d", 0.9), (2, "x", 0.1)],
        "g long, keyword string, score double",
    )
    per = sorted((r["g"], r["rank"], r["keyword"]) for r in top_k(df, "score", 3, partition=["g"]).collect())
    assert per == [(1, 1, "d"), (1, 2, "a"), (1, 3, "b"), (2, 1, "x")]
    glob = [(r["rank"], r["keyword"]) for r in top_k(df, "score", 2).orderBy("rank").collect()]
    assert glob == [(1, "d"), (2, "a")]
