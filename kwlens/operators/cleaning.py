"""Cleaning and consolidation operators over the raw line table.

Each operator is a ``DataFrame -> DataFrame`` function. Operators whose output
schema depends on the data (dropping sparse columns, median filling) first run
one small aggregate whose bounded result (one number per column) reaches the
driver, then apply a lazy projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from kwlens.functions.text import clean_label, percent_to_proportion
from kwlens.operators.stats import column_quantiles

# Percent-change columns of a planner export.
PERCENT_COLUMNS = ("three_month_change", "yoy_change")
# Categorical text columns kept through consolidation.
CATEGORY_COLUMNS = ("competition", "marca")
# Top-of-page bid columns, in the export's currency.
BID_COLUMNS = {"low": "top_of_page_bid_low_range", "high": "top_of_page_bid_high_range"}


def null_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null share of each column over all rows, in one pass.

    Columns: column_name, null_share. An empty string is not null.
    """
    if not columns:
        raise ValueError("no columns to measure")
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _z{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, n_null)", "_n").select(
        "column_name", F.try_divide(F.col("n_null").cast("double"), F.col("_n").cast("double")).alias("null_share")
    )


def sparse_column_report(df: DataFrame, columns: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Null share per column and whether cleaning drops it (share strictly
    above ``threshold``). Columns: column_name, null_share, dropped."""
    return null_shares(df, columns).withColumn(
        "dropped", F.coalesce(F.col("null_share") > F.lit(threshold), F.lit(False))
    )


def sparse_columns(df: DataFrame, columns: Sequence[str], threshold: float = 0.9) -> list[str]:
    """Names of the columns cleaning drops, in the given order."""
    report = {r["column_name"]: r["dropped"] for r in sparse_column_report(df, columns, threshold).collect()}
    return [c for c in columns if report.get(c)]


def add_proportions(df: DataFrame, columns: Sequence[str] = PERCENT_COLUMNS) -> DataFrame:
    """Add ``<c>_proportion`` for each percent-text column present."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({f"{c}_proportion": percent_to_proportion(c) for c in present})


def clean_categories(df: DataFrame, columns: Sequence[str] = ("competition",), null_as: str | None = "nan") -> DataFrame:
    """Strip and lower-case categorical text in place; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: clean_label(c, null_as) for c in present})


def mark_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to text and flag them as categorical in the
    column metadata; values are unchanged. Absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns(
        {c: F.col(c).cast("string").alias(c, metadata={"categorical": True}) for c in present}
    )


def column_mode(df: DataFrame, column: str, group: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-null value of a column (smallest on a tie), overall or
    per group; null when a group has no value. Counts per (group, value) are
    reduced map-side first, so a hot group never gathers its rows in one task.
    Columns: group..., mode."""
    counts = df.groupBy(*group, column).agg(F.count(F.lit(1)).alias("_cnt"))
    best = F.min(F.when(F.col(column).isNotNull(), F.struct((-F.col("_cnt")).alias("c"), F.col(column).alias("v"))))
    return counts.groupBy(*group).agg(best["v"].alias("mode"))


def convert_currency(df: DataFrame, rate: float, suffix: str, columns: dict[str, str] = BID_COLUMNS) -> DataFrame:
    """Add ``top_of_page_bid_<side>_<suffix>`` = bid / rate; originals are kept.

    Raises when a bid column is not numeric or the rate is not positive.
    """
    if not rate or rate <= 0 or not suffix:
        raise ValueError("currency conversion needs a positive rate and a non-empty suffix")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    new = {}
    for side, name in columns.items():
        if name not in types:
            continue
        if not isinstance(types[name], NumericType):
            raise TypeError(f"bid column {name} is not numeric")
        new[f"top_of_page_bid_{side}_{suffix}"] = F.col(name).cast("double") / F.lit(float(rate))
    return df.withColumns(new)


def double_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric (non-boolean) columns, in schema order."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def median_fill_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact median and null count of each numeric column.

    Columns: column_name, median, n_filled. The median is null for an all-null
    column. Medians come from ``column_quantiles`` (exact, no single-task sort
    of a large column).
    """
    columns = list(columns) if columns is not None else double_columns(df)
    spark = df.sparkSession
    med = column_quantiles(df, columns, [0.5])
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    rows = [(c, med[c][0], int(nulls[c])) for c in columns]
    return spark.createDataFrame(rows, "column_name string, median double, n_filled bigint")


def null_audit(df: DataFrame) -> DataFrame:
    """Null cells per column plus a ``*`` row with the total.

    Columns: column_name, n_null.
    """
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _z{i}" for i, c in enumerate(cols))
    per_col = wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, n_null)")
    total = wide.select(
        F.lit("*").alias("column_name"),
        sum((F.col(f"_z{i}") for i in range(len(cols))), F.lit(0)).alias("n_null"),
    )
    return per_col.unionByName(total).select("column_name", F.col("n_null").cast("long"))


def shape(df: DataFrame, stage: str, key: str = "keyword") -> DataFrame:
    """Rows, columns and distinct non-null keys of a table, as one row.

    Columns: stage, n_rows, n_columns, n_keywords.
    """
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.count_distinct(F.col(key)).cast("long").alias("n_keywords"),
    )
