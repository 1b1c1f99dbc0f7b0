"""Export lines as a stream: running per-keyword means and an idempotent line table.

Both jobs read the line table with Structured Streaming and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off.

Running means: the stream joins the static list of kept exports, drops repeated
deliveries of a line with streaming de-duplication on (export_id, line_no) (the
state store remembers every line key, so a copy arriving at any later time is
ignored), and keeps per-keyword counts and sums as streaming aggregation state.
Each micro-batch emits the keywords it changed; ``foreachBatch`` merges them
into a result table stored as one folder per batch id (``v=<batch>``). Rewriting
a batch's folder gives the same content, so a batch replayed after a failure
changes nothing, and readers take the highest complete version.

Line upsert: each micro-batch keeps the earliest copy of every new line key
and appends only keys that no earlier batch holds, into a folder per batch
id; replaying a batch overwrites its own folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlens.sources.exports import kept_exports, read_table

# Metrics whose running means are kept per keyword.
STREAM_METRICS = ("avg_monthly_searches", "top_of_page_bid_low_range", "top_of_page_bid_high_range")


def line_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The line table of ``base_dir`` as a streaming source : one or many
    parquet files, or folders of part files, whose names start with ``kw_export_lines``."""
    schema = read_table(spark, base_dir, "kw_export_lines").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir}/kw_export_lines*.parquet")


def running_keyword_means(lines: DataFrame, kept: DataFrame, metrics=STREAM_METRICS) -> DataFrame:
    """Streaming per-keyword line counts and metric sums over kept exports,
    each line counted once whenever its copies arrive."""
    nan_free = {m: F.when(~F.isnan(F.col(m)), F.col(m)) for m in metrics}
    unique = (
        lines.join(kept.select("export_id"), "export_id")
        .dropDuplicates(["export_id", "line_no"])
        .where(F.col("keyword").isNotNull())
        .withColumns(nan_free)
    )
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    for m in metrics:
        aggs += [F.sum(m).alias(f"_sum_{m}"), F.count(m).alias(f"_cnt_{m}")]
    return unique.groupBy("keyword").agg(*aggs)


def _means(df: DataFrame, metrics=STREAM_METRICS) -> DataFrame:
    return df.select(
        "keyword",
        F.col("n_lines").cast("long"),
        *[F.try_divide(F.col(f"_sum_{m}"), F.col(f"_cnt_{m}").cast("double")).alias(m) for m in metrics],
    )


def latest_version(spark: SparkSession, target_dir: str) -> int | None:
    """Highest complete batch version of a versioned result table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    best = None
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            v = int(name[2:])
            best = v if best is None or v > best else best
    return best


def read_result(spark: SparkSession, target_dir: str, metrics=STREAM_METRICS) -> DataFrame:
    """The current result table: per-keyword line counts and means."""
    v = latest_version(spark, target_dir)
    if v is None:
        schema = "keyword string, n_lines bigint, " + ", ".join(f"{m} double" for m in metrics)
        return spark.createDataFrame([], schema)
    return _means(spark.read.parquet(f"{target_dir}/v={v}"), metrics)


def merge_batch(target_dir: str):
    """foreachBatch function: merge the changed keywords of one micro-batch into
    the versioned result table (previous version without those keywords,
    plus their new totals), written as version ``batch_id``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = max((v for v in _versions(spark, target_dir) if v < batch_id), default=None)
        merged = batch
        if prev is not None:
            old = spark.read.parquet(f"{target_dir}/v={prev}")
            merged = old.join(batch.select("keyword"), "keyword", "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{target_dir}/v={batch_id}")

    return merge


def _versions(spark: SparkSession, target_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return out


def consolidate_stream(
    spark: SparkSession,
    base_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    exports: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every available line of ``base_dir`` into the result table at
    ``target_dir`` and return the current result.

    Progress and de-duplication state live in ``checkpoint_dir``; running it
    again (or after a stop) resumes without loss or double counting.
    """
    exports = exports if exports is not None else read_table(spark, base_dir, "keyword_exports")
    kept = kept_exports(exports)
    agg = running_keyword_means(line_stream(spark, base_dir, max_files_per_trigger), kept)
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge_batch(target_dir))
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_result(spark, target_dir)


# --- idempotent line table ---------------------------------------------------

UPSERT_COLUMNS = ("export_id", "line_no", "ingested_at", "keyword", "avg_monthly_searches")


def upsert_lines(batch: DataFrame, target_dir: str, batch_id: int, columns=UPSERT_COLUMNS) -> None:
    """Merge one batch of lines into the line table at ``target_dir``.

    Keeps the earliest copy of each (export_id, line_no) in the batch and
    writes the keys that no earlier batch holds as folder ``batch=<batch_id>``.
    Re-running the same batch id rewrites that folder with the same rows;
    re-delivering lines in a later batch adds nothing.
    """
    spark = batch.sparkSession
    values = [c for c in columns if c not in ("export_id", "line_no", "ingested_at")]
    fresh = batch.select(*columns).groupBy("export_id", "line_no", *values).agg(
        F.min("ingested_at").alias("ingested_at")
    )
    earlier = [v for v in _batches(spark, target_dir) if v < batch_id]
    if earlier:
        held = spark.read.parquet(*[f"{target_dir}/batch={v}" for v in earlier]).select("export_id", "line_no")
        fresh = fresh.join(held, ["export_id", "line_no"], "left_anti")
    fresh.select(*columns).write.mode("overwrite").parquet(f"{target_dir}/batch={batch_id}")


def _batches(spark: SparkSession, target_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for s in fs.listStatus(path):
        name = s.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")):
            out.append(int(name[6:]))
    return sorted(out)


def read_line_table(spark: SparkSession, target_dir: str, columns=UPSERT_COLUMNS) -> DataFrame:
    """The merged line table (all batch folders)."""
    batches = _batches(spark, target_dir)
    if not batches:
        return spark.createDataFrame([], "export_id bigint, line_no int, ingested_at timestamp, keyword string, avg_monthly_searches double")
    return spark.read.parquet(*[f"{target_dir}/batch={v}" for v in batches]).select(*columns)


def upsert_stream(spark: SparkSession, base_dir: str, target_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every available line of ``base_dir`` into the line table at
    ``target_dir`` batch by batch, and return the merged table."""
    stream = line_stream(spark, base_dir, max_files_per_trigger)
    (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, bid: upsert_lines(df, target_dir, bid))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_line_table(spark, target_dir)
