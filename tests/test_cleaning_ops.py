from kwlens.operators.cleaning import column_mode, mark_categorical, null_audit, sparse_column_report


def test_mark_categorical_keeps_values(spark):
    df = spark.createDataFrame([("a", 1)], "c string, n int")
    out = mark_categorical(df, ["c", "missing"])
    assert out.schema["c"].metadata == {"categorical": True}
    assert out.collect()[0]["c"] == "a"


def test_mode_and_sparse_columns(spark):
    df = spark.createDataFrame(
        [("g", 2.0, None), ("g", 2.0, None), ("g", 1.0, None), ("g", 1.0, None), ("g", 3.0, None), ("h", None, None),
         ("h", None, None), ("h", None, None), ("h", None, None), ("h", None, 1.0)],
        "g string, v double, s double",
    )
    modes = {r["g"]: r["mode"] for r in column_mode(df, "v", ["g"]).collect()}
    assert modes == {"g": 1.0, "h": None}
    report = {r["column_name"]: (r["null_share"], r["dropped"]) for r in sparse_column_report(df, ["v", "s"]).collect()}
    assert report == {"v": (0.5, False), "s": (0.9, False)}
    all_null = df.where("g = 'h'")
    assert {r["column_name"]: r["dropped"] for r in sparse_column_report(all_null, ["v"]).collect()} == {"v": True}
    audit = {r["column_name"]: r["n_null"] for r in null_audit(df).collect()}
    assert audit == {"g": 0, "v": 5, "s": 9, "*": 14}
