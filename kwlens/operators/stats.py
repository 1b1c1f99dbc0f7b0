"""Exact order statistics without a single-partition sort.

A global ``Window.orderBy`` or the exact ``percentile`` aggregate gathers a
whole column into one task. Here values are first reduced to (value, count)
pairs and cut into contiguous value slices at approximate quantile split
points; running sums are taken inside each slice, and the slice totals (a few
hundred rows per series) supply the offsets. A value repeated by a third of all
rows is one row of the reduced table, so hot values cost nothing, and the split
points are fixed literals, so recomputing a lost partition gives the same
slices.

From that rank table come average ranks for Spearman correlation and dense
ranks. Exact quantiles (linear interpolation between order statistics, as in
numpy and pandas) only order the values near each quantile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from kwlens.session import stored


# Rank error of the quantile sketch is at most one in so many rows.
SKETCH_ACCURACY = 10_000
# Distance of a bracket's ends from its quantile, as a share of the rows.
BRACKET = 4 / SKETCH_ACCURACY
# Rows of one series that a single running-sum task may handle; larger series
# are cut into value slices of about this size.
SLICE_ROWS = 1_000_000
# Most slices per series.
MAX_SLICES = 4096


def _search_tree(value, splits: list, lo: int, hi: int):
    """Number of split points <= value, as a balanced CASE tree (log2 depth)."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value < F.lit(splits[mid]), _search_tree(value, splits, lo, mid)).otherwise(
        _search_tree(value, splits, mid + 1, hi)
    )


def range_slices(long_df: DataFrame, series: Sequence[str], value: str) -> Column:
    """Deterministic range slice of each value within its series.

    Split points are approximate quantiles of each series (one sketch
    aggregate; at most a few hundred numbers per series reach the driver), and
    the slice is found by a binary-search CASE expression that stays in
    generated code. Equal values always share a slice, and slice order follows
    value order.
    """
    present = long_df.where(F.col(value).isNotNull())
    sizes = present.groupBy(*series).agg(F.count(F.lit(1)).alias("_n")).collect()
    big = [r for r in sizes if r["_n"] > SLICE_ROWS]
    if not big:
        return F.lit(0)
    n_slices = max(2, min(MAX_SLICES, -(-max(r["_n"] for r in big) // SLICE_ROWS)))
    if isinstance(long_df.schema[value].dataType, NumericType):
        probs = [i / n_slices for i in range(1, n_slices)]
        rows = (
            present.groupBy(*series)
            .agg(F.percentile_approx(F.col(value), probs, 10000).alias("_splits"))
            .collect()
        )
    else:
        rows = _sampled_splits(present, series, value, n_slices)
    expr = F.lit(0)
    for row in rows:
        splits = sorted({x for x in row["_splits"] if x is not None})
        if not splits:
            continue
        cond = None
        for s_col in series:
            c = F.col(s_col).eqNullSafe(F.lit(row[s_col]))
            cond = c if cond is None else cond & c
        tree = _search_tree(F.col(value), splits, 0, len(splits))
        expr = tree if cond is None else F.when(cond, tree).otherwise(expr)
    return expr


def _sampled_splits(present: DataFrame, series: list, value: str, n_slices: int) -> list[dict]:
    """Split points of non-numeric values from a bounded random sample.

    About 4 sampled values per slice and series reach the driver, cut to
    their first 64 characters (a prefix is as good a split point as the whole
    value); their order (Python code-point order) equals Spark's binary
    string order.
    """
    counts = {tuple(r[c] for c in series): r["_n"] for r in present.groupBy(*series).agg(F.count(F.lit(1)).alias("_n")).collect()}
    if not counts:
        return []
    target = 4 * n_slices
    fraction = min(1.0, target / max(min(counts.values()), 1))
    sample = present.sample(fraction=fraction, seed=17).select(*series, F.substring(F.col(value), 1, 64).alias(value))
    per_series: dict[tuple, list] = {}
    for r in sample.limit(target * len(counts) * 2).collect():
        per_series.setdefault(tuple(r[c] for c in series), []).append(r[value])
    out = []
    for key, vals in per_series.items():
        vals = sorted(vals)
        step = max(1, len(vals) // n_slices)
        row = dict(zip(series, key))
        row["_splits"] = vals[step::step][: n_slices - 1]
        out.append(row)
    return out


def value_ranks(long_df: DataFrame, series: Sequence[str], value: str = "value") -> DataFrame:
    """Rank table of the non-null values of each series.

    One row per (series..., value) with ``cnt`` (rows holding the value),
    ``cum_before`` (rows of the series with a smaller value) and ``n`` (non-null
    rows of the series). Running sums run per (series, slice); slice totals
    (a few hundred rows per series) give each slice's offset.
    """
    series = list(series)
    vc = (
        long_df.where(F.col(value).isNotNull())
        .groupBy(*series, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    slices = vc.withColumn("_slice", range_slices(long_df, series, value))
    totals = slices.groupBy(*series, "_slice").agg(F.sum("cnt").alias("_tot"))
    by_series = Window.partitionBy(*series)
    totals = totals.select(
        *series,
        "_slice",
        (F.sum("_tot").over(by_series.orderBy("_slice")) - F.col("_tot")).alias("_offset"),
        F.sum("_tot").over(by_series).alias("n"),
    )
    in_slice = Window.partitionBy(*series, "_slice").orderBy(value)
    ranked = slices.withColumn("_run", F.sum("cnt").over(in_slice) - F.col("cnt"))
    return ranked.join(totals, [*series, "_slice"]).select(
        *series,
        value,
        "cnt",
        (F.col("_offset") + F.col("_run")).alias("cum_before"),
        "n",
    )


def average_ranks(long_df: DataFrame, series: Sequence[str], value: str = "value") -> DataFrame:
    """Average rank (1-based, ties share the mean of their positions) per
    distinct (series..., value). Columns: series..., value, rank."""
    r = value_ranks(long_df, series, value)
    return r.select(
        *series, value, (F.col("cum_before") + (F.col("cnt") + 1) / 2.0).alias("rank")
    )


def numbered(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number all rows from 1 in the given order, which should leave no ties.

    Rows are sorted over many tasks and stored; the sizes of the sorted parts give each part's first
    number. So no task ever holds more than its own part, however long the table.
    """
    rows = stored(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "numbered")
    # The upper bits of these ids name the part, the lower 33 count the rows within it.
    rows = rows.withColumn("_part", F.shiftright("_id", 33))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    within = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(before, "_part").select(*df.columns, (F.col("_before") + within + 1).alias(name))


def dense_ranks(values: DataFrame, value: str) -> DataFrame:
    """Dense rank (1-based) of each distinct non-null value of one column.

    Columns: value, dense_rank.
    """
    distinct = values.select(value).where(F.col(value).isNotNull()).distinct()
    r = value_ranks(distinct.withColumn("_s", F.lit(0)), ["_s"], value)
    return r.select(value, (F.col("cum_before") + 1).cast("int").alias("dense_rank"))


def exact_quantiles(
    long_df: DataFrame, series: Sequence[str], probs: Sequence[float], value: str = "value"
) -> DataFrame:
    """Exact quantiles per series with linear interpolation between the order
    statistics at position q·(n − 1).

    Returns a small DataFrame: series..., n, and one column ``q_<i>`` per
    probability in ``probs``; a series without non-null values has no row.
    A sketch brackets each quantile. Values inside a bracket are kept apart,
    all values between two brackets become one row with their number, and only
    these few rows are put in order.
    """
    series = list(series)
    present = long_df.select(*series, F.col(value).cast("double").alias("_v")).where("_v is not null")
    around = [min(max(q + side * BRACKET, 0.0), 1.0) for q in probs for side in (-1, 1)]
    sketch = present.groupBy(*series).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", around, SKETCH_ACCURACY).alias("_cuts")
    )
    # One row per series, held as a local table whose size the planner knows when it picks the join.
    sketch = long_df.sparkSession.createDataFrame(sketch.toArrow()).withColumnsRenamed({c: f"_of_{c}" for c in series})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in series]
    cuts = [F.col("_cuts")[k] for k in range(len(around))]
    inside = reduce(or_, [F.col("_v").between(lo, hi) for lo, hi in zip(cuts[::2], cuts[1::2])])
    gap = reduce(add, [(F.col("_v") > cut).cast("int") for cut in cuts])
    runs = (
        present.join(sketch, same)
        .groupBy(*series, "n", gap.alias("_gap"), F.when(inside, F.col("_v")).alias("_kept"))
        .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_v").alias("_first"), F.max("_v").alias("_last"))
        .withColumn("_end", F.sum("_cnt").over(Window.partitionBy(*series).orderBy("_first")))
    )

    def at(place: Column) -> Column:
        """The value at a 0-based place; of a row between brackets only the first and last are known."""
        here = (place >= F.col("_end") - F.col("_cnt")) & (place < F.col("_end"))
        known = F.when(place == F.col("_end") - 1, F.col("_last")).when(
            (place == F.col("_end") - F.col("_cnt")) | F.col("_kept").isNotNull(), F.col("_first")
        )
        return F.max(F.when(here, known))

    places = [(F.col("n") - 1) * F.lit(float(q)) for q in probs]
    ends = [at(side(place)).alias(f"_{name}{i}") for i, place in enumerate(places) for name, side in (("lo", F.floor), ("hi", F.ceil))]
    found = runs.groupBy(*series, "n").agg(*ends)
    outs = []
    for i, place in enumerate(places):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append(F.when(hi == lo, lo).otherwise(lo + (hi - lo) * (place - F.floor(place))).alias(f"q_{i}"))
    return found.select(*series, "n", *outs)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Long format (ids..., name, value) of the given columns, as doubles."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(ids), list(columns), name, value
    )



def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Exact quantiles of several columns of one table, returned to the driver.

    The result is bounded by len(columns) × len(probs) numbers; a column
    without non-null values gets None.
    """
    out = {c: [None] * len(probs) for c in columns}
    if columns:
        for r in exact_quantiles(unpivot_columns(df, [], columns), ["column_name"], probs).collect():
            out[r["column_name"]] = [r[f"q_{i}"] for i in range(len(probs))]
    return out


def clean_float(x):
    """None for NaN (Spark returns NaN for some empty aggregates)."""
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    return x
