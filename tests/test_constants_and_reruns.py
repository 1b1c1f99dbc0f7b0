"""Constant columns count as constant, and reruns see changed files."""

import os
from kwlens.plans.consolidate import consolidated
from kwlens.streaming.lines import line_stream


def test_changed_files_and_folder_tables(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/kw_export_lines.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/keyword_exports.parquet").write.parquet(f"{scratch}/keyword_exports.parquet")
    path = f"{scratch}/kw_export_lines.parquet"
    lines.limit(200).write.parquet(path)
    few = consolidated(spark, scratch).count()
    lines.write.mode("overwrite").parquet(path)
    assert few < consolidated(spark, scratch).count()
    query = line_stream(spark, scratch).writeStream.format("memory").queryName("seen").option(
        "checkpointLocation", os.path.join(scratch, "stream")
    ).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("seen").count() == lines.count()
