"""Exports to one clean row per keyword.

Steps, in order: keep readable, latest uploads of each brand key; drop value
columns whose null share over all kept lines is above the threshold; convert
percent texts to proportions; clean the competition label; convert bids with
one exchange rate; group by keyword (mean of numeric columns, first line's
competition and brand); fill remaining gaps with exact column medians.

Physical shape: a narrow projection, one shuffle to remove repeated
deliveries, one keyword aggregation with partial aggregation that also
counts nulls per column, and one rank job for the medians, whose result is
inlined as literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlens.operators.cleaning import (
    BID_COLUMNS as BID_SIDES,
    add_proportions,
    convert_currency,
    double_columns,
)
from kwlens.functions.text import clean_label
from kwlens.operators.stats import column_quantiles
from kwlens.session import stored
from kwlens.sources.exports import (
    ingest_lines,
    read_table,
)

# Leading columns of the consolidated table, in output order; other numeric
# columns that survive cleaning follow, monthly volumes last.
CONSOLIDATED_ORDER = (
    "keyword",
    "marca",
    "competition",
    "avg_monthly_searches",
    "competition_indexed_value",
    "top_of_page_bid_low_range",
    "top_of_page_bid_high_range",
    "top_of_page_bid_low_usd",
    "top_of_page_bid_high_usd",
    "three_month_change_proportion",
    "yoy_change_proportion",
)

# Month abbreviations in calendar order, to sort monthly volume columns.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


@dataclass
class CleanParams:
    """Cleaning parameters: null-share threshold and currency conversion."""

    threshold: float = 0.9
    rate: float | None = 4000.0
    suffix: str | None = "usd"
    percent_columns: tuple[str, ...] = ("three_month_change", "yoy_change")
    category_columns: tuple[str, ...] = ("competition",)


@dataclass
class Consolidation:
    """Result of a consolidation run and what it reports."""

    table: DataFrame
    dropped_columns: list[str] = field(default_factory=list)
    medians: dict[str, float] = field(default_factory=dict)
    unfilled: DataFrame | None = None


def monthly_columns(columns) -> list[str]:
    """``searches_<mon>_<year>`` columns in calendar order."""
    found = []
    for c in columns:
        parts = c.split("_")
        if len(parts) == 3 and parts[0] == "searches" and parts[1] in MONTHS and parts[2].isdigit():
            found.append((int(parts[2]), MONTHS.index(parts[1]), c))
    return [c for _, _, c in sorted(found)]


def order_consolidated(df: DataFrame) -> DataFrame:
    """Put the consolidated columns in their documented order."""
    lead = [c for c in CONSOLIDATED_ORDER if c in df.columns]
    months = monthly_columns(df.columns)
    rest = [c for c in df.columns if c not in lead and c not in months]
    return df.select(*lead, *rest, *months)


def load_exports(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The file catalogue and the line table from ``base_dir``."""
    return read_table(spark, base_dir, "keyword_exports"), read_table(spark, base_dir, "kw_export_lines")


def consolidate(raw: DataFrame, params: CleanParams | None = None, fill: bool = True) -> Consolidation:
    """Run the cleaning steps on a raw line table (see module docstring).

    Plan: one hash aggregate per keyword (the null-keyword group included)
    carries line counts, per-column value counts and sums; every buffer is fixed-width, so it runs in
    generated code with map-side partial aggregation, which absorbs a head
    keyword. The first line's competition and brand come from a second,
    narrow aggregate over (keyword, competition, brand) groups, already
    reduced map-side, joined back on keyword. Null shares then decide the
    dropped columns from the small grouped table, without another pass.
    Raises ValueError when there is no line or no keyword column.
    """
    params = params or CleanParams()
    if "keyword" not in raw.columns:
        raise ValueError("no keyword column in the readable exports")
    value_cols = [c for c in raw.columns if c not in ("export_id", "line_no", "file_pos", "marca")]
    lines = raw.withColumn("_order", F.col("file_pos").cast("long") * F.lit(1 << 32) + F.col("line_no").cast("long"))
    lines = add_proportions(lines, [c for c in params.percent_columns if c in lines.columns])
    if params.rate and params.suffix:
        lines = convert_currency(lines, params.rate, params.suffix)
    cats = {c: clean_label(c) for c in params.category_columns if c in lines.columns}
    nums = [c for c in double_columns(lines, exclude=("export_id", "line_no", "file_pos", "_order"))]
    aggs = [F.count(F.lit(1)).alias("_lines")]
    # Means share their counts with the null shares: fewer buffers to keep up with for each line.
    counted = list(dict.fromkeys([*value_cols, *nums]))
    aggs += [F.count(F.col(c)).alias(f"_n_{i}") for i, c in enumerate(counted)]
    aggs += [F.sum(F.col(c).cast("double")).alias(c) for c in nums]
    texts = ["marca", *cats]
    firsts = (
        lines.where(F.col("keyword").isNotNull())
        .select("keyword", "_order", "marca", *[e.alias(c) for c, e in cats.items()])
        .groupBy("keyword", *texts)
        .agg(F.min("_order").alias("_o"))
        .groupBy("keyword")
        .agg(F.min_by(F.struct(*texts), F.col("_o")).alias("_t"))
    )
    per_keyword = lines.groupBy("keyword").agg(*aggs).select(
        "keyword",
        "_lines",
        *[(F.col("_lines") - F.col(f"_n_{i}")).alias(f"_null_{i}") for i in range(len(value_cols))],
        *[F.try_divide(F.col(c), F.col(f"_n_{counted.index(c)}")).alias(c) for c in nums],
    )
    grouped = _computed_once(per_keyword.join(firsts, "keyword", "left"))
    totals = grouped.agg(
        F.sum("_lines").alias("_lines"),
        *[F.sum(f"_null_{i}").alias(f"_null_{i}") for i in range(len(value_cols))],
    ).first()
    if not totals["_lines"]:
        raise ValueError("no readable export line to consolidate")
    dropped = [
        c for i, c in enumerate(value_cols)
        if c != "keyword" and totals[f"_null_{i}"] / totals["_lines"] > params.threshold
    ]
    derived = set(dropped)
    for c in dropped:
        derived.add(f"{c}_proportion")
    if params.suffix:
        for side, name in BID_SIDES.items():
            if name in dropped:
                derived.add(f"top_of_page_bid_{side}_{params.suffix}")
    keep = [c for c in grouped.columns if not c.startswith("_") and c not in derived and c != "keyword"]
    table = order_consolidated(
        grouped.where(F.col("keyword").isNotNull()).select(
            "keyword", *keep, *[F.col(f"_t.{c}").alias(c) for c in texts if c not in derived]
        )
    )
    if not fill:
        return Consolidation(table, dropped, {}, table)
    fill_cols = double_columns(table)
    med = column_quantiles(table, fill_cols, [0.5])
    used = {c: med[c][0] for c in fill_cols if med[c][0] is not None}
    filled = table.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in used.items()})
    return Consolidation(filled, dropped, used, table)


def _computed_once(df: DataFrame) -> DataFrame:
    """Keep the grouped keyword table, which the null-share totals, the medians
    and the final projection all read, in the shared folder, by column. Unlike a
    cached plan it is never found again by a later run over changed files."""
    return stored(df, "keywords")


def raw_lines(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Raw line table of the kept exports under ``base_dir`` (optionally only
    the given value columns, which keeps the scan and the shuffle narrow)."""
    exports, lines = load_exports(spark, base_dir)
    return ingest_lines(exports, lines, columns)


def consolidated(spark: SparkSession, base_dir: str, params: CleanParams | None = None, fill: bool = True) -> DataFrame:
    """The consolidated keyword table for the exports under ``base_dir``."""
    return consolidate(raw_lines(spark, base_dir), params, fill).table
