import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kwlens.sources.exports import read_table
from kwlens.streaming.lines import consolidate_stream, read_line_table, upsert_lines


def _split_lines(spark, data_dir, folder):
    """Copy the small line table into two files by ingestion time, with the
    catalogue beside them, to feed a stream in two steps."""
    lines = read_table(spark, f"{data_dir}/sf0.001", "kw_export_lines").toPandas()
    lines = lines.sort_values("ingested_at")
    cut = len(lines) // 2
    os.makedirs(folder, exist_ok=True)
    read_table(spark, f"{data_dir}/sf0.001", "keyword_exports").toPandas().to_parquet(
        f"{folder}/keyword_exports.parquet", coerce_timestamps="us", allow_truncated_timestamps=True
    )
    first, second = lines.iloc[:cut], pd.concat([lines.iloc[cut:], lines.iloc[:50]])
    return lines, first, second


def test_stream_restart_counts_each_line_once(spark, data_dir, scratch):
    from kwlens.plans.consolidate import raw_lines

    src = f"{scratch}/src"
    lines, first, second = _split_lines(spark, data_dir, src)
    first.to_parquet(f"{src}/kw_export_lines.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    target, ckpt = f"{scratch}/result", f"{scratch}/ckpt"
    consolidate_stream(spark, src, target, ckpt)
    second.to_parquet(f"{src}/kw_export_lines_2.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    result = consolidate_stream(spark, src, target, ckpt)
    again = consolidate_stream(spark, src, target, ckpt)
    got = result.toPandas().set_index("keyword").sort_index()
    assert again.toPandas().set_index("keyword").sort_index().equals(got)
    raw = raw_lines(spark, f"{data_dir}/sf0.001").where(F.col("keyword").isNotNull())
    want = raw.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_lines"), F.avg("avg_monthly_searches").alias("m")).toPandas().set_index("keyword").sort_index()
    assert list(got.index) == list(want.index)
    assert (got["n_lines"] == want["n_lines"]).all()
    assert got["avg_monthly_searches"].to_numpy() == pytest.approx(want["m"].to_numpy(), rel=1e-9, nan_ok=True)


def test_upsert_is_idempotent(spark, data_dir, scratch):
    lines = read_table(spark, f"{data_dir}/sf0.001", "kw_export_lines")
    target = f"{scratch}/lines"
    cut = lines.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    upsert_lines(lines.where(F.col("ingested_at") < cut), target, 0)
    upsert_lines(lines.where(F.col("ingested_at") >= cut), target, 1)
    before = sorted(tuple(r) for r in read_line_table(spark, target).collect())
    upsert_lines(lines.where(F.col("ingested_at") >= cut), target, 1)
    upsert_lines(lines, target, 2)
    after = sorted(tuple(r) for r in read_line_table(spark, target).collect())
    assert before == after
    keys = lines.select("export_id", "line_no").distinct().count()
    assert len(after) == keys
    earliest = lines.groupBy("export_id", "line_no").agg(F.min("ingested_at").alias("t")).collect()
    first_seen = {(r[0], r[1]): r[2] for r in earliest}
    assert all(first_seen[(r[0], r[1])] == r[2] for r in after)
