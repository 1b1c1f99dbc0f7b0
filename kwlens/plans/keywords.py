"""Jobs on the keywords of all brands: monthly demand, spellings, gaps and what uploads changed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kwlens.functions.text import brand_key
from kwlens.operators.cleaning import double_columns
from kwlens.operators.keywords import brand_gaps, merge_spellings, monthly_demand, upload_changes
from kwlens.plans.consolidate import MONTHS, load_exports, monthly_columns, raw_lines
from kwlens.session import new_output_dir
from kwlens.sources.exports import read_table, readability


def keyword_monthly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each keyword's search history by month, from exports whose time windows overlap."""
    columns = monthly_columns(read_table(spark, base_dir, "kw_export_lines").columns)
    months = {}
    for c in columns:
        _, month, year = c.split("_")
        months[c] = date(int(year), MONTHS.index(month) + 1, 1)
    return monthly_demand(raw_lines(spark, base_dir, ["keyword", *columns]), months)


def keyword_variants(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every spelling of a keyword with the one that stands for all of them.

    Writes under ``out_dir``: ``merged``, one row per group of spellings with every numeric column
    averaged over all lines of the group.
    """
    lines = raw_lines(spark, base_dir)
    spellings, merged = merge_spellings(lines, double_columns(lines, exclude=("export_id", "line_no", "file_pos")))
    merged.write.parquet(f"{out_dir or new_output_dir(spark, 'variants')}/merged")
    return spellings


def brand_keyword_gaps(spark: SparkSession, base_dir: str, most: int = 20) -> DataFrame:
    """The best keywords of other brands that each brand's exports lack."""
    return brand_gaps(raw_lines(spark, base_dir, ["keyword", "avg_monthly_searches"]), most)


def upload_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each repeated upload of a brand's export changed against the one before it."""
    exports, lines = load_exports(spark, base_dir)
    readable = readability(exports).where("readable").select("export_id")
    uploads = exports.join(readable, "export_id").select("export_id", brand_key("file_name").alias("marca"))
    measures = {
        "searches": "avg_monthly_searches",
        "bid_low": "top_of_page_bid_low_range",
        "bid_high": "top_of_page_bid_high_range",
    }
    return upload_changes(uploads, lines, measures)
