"""Runnable jobs over a folder of tables: exports, cleaning and features.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the tables as
``<name>.parquet`` and returns a DataFrame. Jobs that must leave something
behind (a quarantine list, a written table, a report) write it under
``out_dir``, by default a fresh folder under the session's shared working
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlens.functions.text import clean_label, percent_to_proportion
from kwlens.operators.cleaning import null_audit, shape, sparse_column_report
from kwlens.operators.features import (
    classify_columns,
    distinct_first_seen,
    frequency_encode,
    one_hot_long,
    ordinal_codes_for,
    ordinal_encode,
    row_mean,
    row_median,
    row_mode,
    row_spread,
    text_features,
    top_k,
)
from kwlens.plans.consolidate import (
    consolidate,
    consolidated,
    load_exports,
    monthly_columns,
    raw_lines,
)
from kwlens.plans.scoring import (
    enrich,
    enriched,
    rejected_weight_sets,
    scaled_long,
    weighted_scores_long,
)
from kwlens.session import new_output_dir
from kwlens.sources.exports import (
    brand_keys,
    ingest_lines,
    line_value_columns,
    normalize_headers,
    read_table,
    readability,
    resolve_column,
    stringify_lists,
    union_schema,
)

log = logging.getLogger("kwlens")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_output_dir(spark, name)


# --- exports -----------------------------------------------------------------


def export_readability(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readable and quarantined exports with the reason for each rejection;
    writes the quarantine list."""
    exports, lines = load_exports(spark, base_dir)
    checks = readability(exports, lines)
    checks.where(~F.col("readable")).write.mode("overwrite").parquet(f"{_out(spark, out_dir, 'quarantine')}/quarantine")
    return checks


def brand_key_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand key of each readable export and whether a later upload replaces it."""
    exports, _ = load_exports(spark, base_dir)
    return brand_keys(exports)


def header_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-blank raw header cell with its normalised column name."""
    exports, _ = load_exports(spark, base_dir)
    return normalize_headers(exports)


def keyword_column_resolution(spark: SparkSession, base_dir: str, target: str = "Keyword") -> DataFrame:
    """First header of each export matching ``target`` after strip and lower-case."""
    exports, _ = load_exports(spark, base_dir)
    return resolve_column(exports, target)


def header_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unioned schema of the kept exports."""
    exports, _ = load_exports(spark, base_dir)
    return union_schema(exports)


def raw_headers_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export catalogue with list-valued cells rendered as list text."""
    exports, _ = load_exports(spark, base_dir)
    return stringify_lists(exports)


def export_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw line table of kept exports. Writes the quarantine list, the
    superseded uploads per brand key and the line table; returns the table."""
    exports, lines = load_exports(spark, base_dir)
    out = _out(spark, out_dir, "ingest")
    checks = readability(exports)
    checks.where(~F.col("readable")).select("export_id", "reason").write.mode("overwrite").parquet(f"{out}/quarantine")
    brand_keys(exports, checks).where("superseded").write.mode("overwrite").parquet(f"{out}/superseded")
    ingest_lines(exports, lines).write.mode("overwrite").parquet(f"{out}/raw_lines")
    return spark.read.parquet(f"{out}/raw_lines")


# --- line-level cleaning -----------------------------------------------------


def sparse_columns_report(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """Null share of every raw value column over the kept lines and whether
    cleaning drops it."""
    exports, lines = load_exports(spark, base_dir)
    raw = ingest_lines(exports, lines)
    return sparse_column_report(raw, line_value_columns(lines), threshold)


def line_proportions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent-change texts of every kept line as proportions."""
    raw = raw_lines(spark, base_dir, ["three_month_change", "yoy_change"])
    return raw.select(
        "export_id",
        "line_no",
        percent_to_proportion("three_month_change").alias("three_month_change_proportion"),
        percent_to_proportion("yoy_change").alias("yoy_change_proportion"),
    )


def line_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned competition label of every kept line."""
    raw = raw_lines(spark, base_dir, ["competition"])
    return raw.select("export_id", "line_no", clean_label("competition").alias("competition_clean"))


def line_bids_converted(spark: SparkSession, base_dir: str, rate: float = 4000.0, suffix: str = "usd") -> DataFrame:
    """Top-of-page bids of every kept line divided by one exchange rate."""
    raw = raw_lines(spark, base_dir, ["top_of_page_bid_low_range", "top_of_page_bid_high_range"])
    return raw.select(
        "export_id",
        "line_no",
        (F.col("top_of_page_bid_low_range") / F.lit(rate)).alias(f"top_of_page_bid_low_{suffix}"),
        (F.col("top_of_page_bid_high_range") / F.lit(rate)).alias(f"top_of_page_bid_high_{suffix}"),
    )


def keyword_search_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent reported monthly searches per raw keyword (smallest on a tie).

    Two aggregations: counts per (keyword, value), then the best pair per
    keyword, so a head keyword is reduced map-side before any shuffle.
    """
    raw = raw_lines(spark, base_dir, ["keyword", "avg_monthly_searches"]).where(F.col("keyword").isNotNull())
    counts = raw.groupBy("keyword", "avg_monthly_searches").agg(F.count(F.lit(1)).alias("cnt"))
    present = F.col("avg_monthly_searches").isNotNull()
    rank_key = F.when(present, F.struct((-F.col("cnt")).alias("c"), F.col("avg_monthly_searches").alias("v")))
    return counts.groupBy("keyword").agg(
        F.min(rank_key)["v"].alias("mode_searches")
    )


# --- consolidation -----------------------------------------------------------


def keyword_consolidation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consolidated keyword table. Lists dropped sparse columns, reports the
    null cells left and writes the table; returns the written table."""
    result = consolidate(raw_lines(spark, base_dir))
    out = _out(spark, out_dir, "consolidated")
    result.table.write.mode("overwrite").parquet(f"{out}/consolidated")
    written = spark.read.parquet(f"{out}/consolidated")
    audit = {r["column_name"]: r["n_null"] for r in null_audit(written).collect()}
    log.info("dropped sparse columns: %s; null cells left: %s", result.dropped_columns, audit.get("*"))
    spark.createDataFrame(
        [(c, "dropped_sparse") for c in result.dropped_columns] + [("*", f"nulls_left={audit.get('*')}")],
        "column_name string, note string",
    ).write.mode("overwrite").parquet(f"{out}/report")
    return written


def median_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and number of filled cells of each numeric consolidated column."""
    from kwlens.operators.cleaning import double_columns, median_fill_values

    result = consolidate(raw_lines(spark, base_dir), fill=False)
    return median_fill_values(result.table, double_columns(result.table))


def consolidated_null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null cells left per consolidated column and in total."""
    return null_audit(consolidated(spark, base_dir))


def dataset_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and distinct keywords of the raw and consolidated tables."""
    raw = raw_lines(spark, base_dir)
    clean = consolidate(raw).table
    return shape(raw, "raw").unionByName(shape(clean, "clean"))


# --- features ----------------------------------------------------------------


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role (numeric, categorical, text) of each consolidated column."""
    return classify_columns(consolidated(spark, base_dir))


def first_seen_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct competition and brand values in order of first appearance."""
    return distinct_first_seen(consolidated(spark, base_dir), ["competition", "marca"])


def competition_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot competition flags per keyword, long form."""
    return one_hot_long(consolidated(spark, base_dir), "competition")


def brand_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of consolidated keywords sharing each keyword's brand."""
    return frequency_encode(consolidated(spark, base_dir), "marca").select("keyword", "marca_freq_enc")


def _competition_codes(spark: SparkSession, base_dir: str) -> dict[str, int]:
    return ordinal_codes_for(read_table(spark, base_dir, "ordinal_codes"), "competition")


def competition_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """User ordinal code of each keyword's competition level."""
    table = consolidated(spark, base_dir)
    return ordinal_encode(table, "competition", _competition_codes(spark, base_dir)).select("keyword", "competition_num")


def ordinal_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords per ordinal competition code, in code order."""
    coded = competition_codes(spark, base_dir)
    return (
        coded.where(F.col("competition_num").isNotNull())
        .groupBy("competition_num")
        .agg(F.count(F.lit(1)).alias("n_keywords"))
        .orderBy("competition_num")
    )


def keyword_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and word count of every consolidated keyword."""
    return text_features(consolidated(spark, base_dir), ["keyword"]).select("keyword", "keyword_length", "keyword_words")


def monthly_composites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-wise mean, median and mode of each keyword's monthly volumes."""
    table = consolidated(spark, base_dir)
    months = monthly_columns(table.columns)
    if not months:
        null = F.lit(None).cast("double")
        return table.select("keyword", null.alias("searches_mean"), null.alias("searches_median"), null.alias("searches_mode"))
    return table.select(
        "keyword",
        row_mean(months).alias("searches_mean"),
        row_median(months).alias("searches_median"),
        row_mode(months).alias("searches_mode"),
    )


def bid_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Converted high bid minus converted low bid per keyword."""
    table = consolidated(spark, base_dir)
    return table.select("keyword", row_spread("top_of_page_bid_high_usd", "top_of_page_bid_low_usd").alias("bid_spread"))


def minmax_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min-max scaled value of every numeric column of the enriched table."""
    table, _ = enriched(spark, base_dir, with_scores=False)
    return scaled_long(table)


def weighted_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every keyword under every valid weight set; writes the rejected sets."""
    table, _ = enriched(spark, base_dir, with_scores=False)
    scores, rejected = weighted_scores_long(table, read_table(spark, base_dir, "score_weights"))
    rejected_weight_sets(spark, rejected).write.mode("overwrite").parquet(f"{_out(spark, out_dir, 'weights')}/rejected")
    return scores


def score_top5(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k best keywords per valid weight set.

    The rank filter over a window partitioned by weight set plans with a
    partial per-task group limit before the shuffle, so each set moves at most
    k rows per task.
    """
    table, _ = enriched(spark, base_dir, with_scores=False)
    scores, _ = weighted_scores_long(table, read_table(spark, base_dir, "score_weights"))
    return top_k(scores, "score", k, partition=["weight_set_id"]).select("weight_set_id", "rank", "keyword", "score")


def keyword_enrichment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enriched keyword table; writes it and the rejected weight sets."""
    table = consolidated(spark, base_dir)
    codes = _competition_codes(spark, base_dir)
    df, rejected = enrich(table, codes, read_table(spark, base_dir, "score_weights"))
    out = _out(spark, out_dir, "enriched")
    rejected_weight_sets(spark, rejected).write.mode("overwrite").parquet(f"{out}/rejected")
    df.write.mode("overwrite").parquet(f"{out}/enriched")
    return spark.read.parquet(f"{out}/enriched")


def text_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every value of the keyword, brand and competition columns."""
    table = consolidated(spark, base_dir)
    cols = [c for c in ("keyword", "marca", "competition") if c in table.columns]
    long_df = table.select(*cols).unpivot([], cols, "column_name", "value")
    return (
        long_df.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


# --- text export, approximate counts, streams ---------------------------------


def csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the consolidated table as comma-separated UTF-8 text with a header
    and return the file read back with every column as text."""
    from kwlens.sources.text_files import read_text_table, write_text_table

    table = consolidated(spark, base_dir)
    path = f"{_out(spark, out_dir, 'csv_export')}/consolidated_csv"
    write_text_table(table, path)
    return read_text_table(spark, path)


def enriched_reload(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The enriched keywords written as text and read back, with missing values and types found
    from the text alone, as a user who reopens an export gets them. Writes the export and its ``types``."""
    from kwlens.sources.text_files import reload_table, write_text_table

    out = _out(spark, out_dir, "enriched_csv")
    write_text_table(keyword_enrichment(spark, base_dir, f"{out}/table"), f"{out}/csv")
    table = reload_table(spark, f"{out}/csv")
    spark.createDataFrame(table.dtypes, "column_name string, type string").coalesce(1).write.parquet(f"{out}/types")
    return table


def keyword_count_estimate(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact line count and approximate distinct keywords per brand key
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    raw = raw_lines(spark, base_dir, ["keyword"])
    return raw.groupBy("marca").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("keyword", rsd).cast("long").alias("n_keywords_approx"),
    )


def stream_consolidation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-keyword means of the line stream, merged into a result table."""
    from kwlens.streaming.lines import consolidate_stream

    out = _out(spark, out_dir, "stream_consolidate")
    return consolidate_stream(spark, base_dir, f"{out}/result", f"{out}/checkpoint")


def line_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the line stream into a line table keyed by (export_id, line_no)."""
    from kwlens.streaming.lines import upsert_stream

    out = _out(spark, out_dir, "line_upsert")
    return upsert_stream(spark, base_dir, f"{out}/lines", f"{out}/checkpoint")
