"""Exploration tables: the numbers behind summary tables and charts.

Every operator returns a long-format DataFrame. Per-column statistics are one
aggregate whose few numbers per column are inlined as literals into the next
projection; exact quantiles and ranks come from the distributed rank table in
``kwlens.operators.stats``; histograms and 2-D bins are grouped counts with
partial aggregation, so their shuffle is bounded by the number of bins.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwlens.operators.stats import average_ranks, clean_float, exact_quantiles, unpivot_columns

SQRT_2PI = math.sqrt(2.0 * math.pi)


# --- summaries ---------------------------------------------------------------


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """count, mean, sample std, min, max of each column (one aggregate)."""
    if not columns:
        return {}
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).first()
    return {
        c: {
            "count": int(row[f"n{i}"]),
            "mean": clean_float(row[f"m{i}"]),
            "std": clean_float(row[f"s{i}"]),
            "min": row[f"lo{i}"],
            "max": row[f"hi{i}"],
        }
        for i, c in enumerate(columns)
    }


def numeric_summary(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column.

    Quartiles are exact (linear interpolation) unless ``approx_accuracy`` is
    given, in which case a quantile sketch with rank error at most
    count / accuracy is used.
    Columns: column_name, count, mean, std, min, p25, p50, p75, max.
    """
    spark = df.sparkSession
    columns = list(columns)
    mom = moments(df, columns)
    if approx_accuracy:
        row = df.agg(
            *[
                F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], approx_accuracy).alias(f"q{i}")
                for i, c in enumerate(columns)
            ]
        ).first()
        qs = {c: (row[f"q{i}"] or [None, None, None]) for i, c in enumerate(columns)}
    else:
        long_df = unpivot_columns(df, [], columns)
        qs = {c: [None, None, None] for c in columns}
        for r in exact_quantiles(long_df, ["column_name"], [0.25, 0.5, 0.75]).collect():
            qs[r["column_name"]] = [r["q_0"], r["q_1"], r["q_2"]]
    rows = []
    for c in columns:
        m = mom[c]
        std = m["std"] if m["count"] >= 2 else None
        rows.append((c, m["count"], m["mean"], std, m["min"], *[float(q) if q is not None else None for q in qs[c]], m["max"]))
    schema = "column_name string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"
    return spark.createDataFrame(rows, schema)


def categorical_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, distinct count, most frequent value (smallest on a tie) and its
    frequency of each text column. Columns: column_name, count, n_unique, top, freq."""
    long_df = df.select(*[F.col(c).cast("string") for c in columns]).unpivot([], list(columns), "column_name", "value")
    counts = long_df.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v")))
    out = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("n_unique"), best.alias("b")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(out, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("n_unique"), F.lit(0)).cast("long").alias("n_unique"),
        F.col("b.v").alias("top"),
        (-F.col("b.neg")).cast("long").alias("freq"),
    )


def preview(df: DataFrame, n: int = 20, key: str = "keyword") -> DataFrame:
    """The n rows with the smallest key, numbered 1..n (a bounded top-n)."""
    head = df.orderBy(F.col(key).asc()).limit(n)
    return head.select(F.row_number().over(Window.orderBy(F.col(key).asc())).cast("int").alias("row_no"), *df.columns)


def schema_report(df: DataFrame) -> DataFrame:
    """Name, position, Spark type name and null count of every column."""
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(df.columns)]).first()
    rows = [
        (f.name, i + 1, f.dataType.simpleString(), int(nulls[f"_z{i}"]))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, data_type string, n_null bigint")


# --- correlations ------------------------------------------------------------


def _varies(x, y):
    """Whether x takes two values where y is present; merged variances of a constant may miss 0."""
    seen = F.when(y.isNotNull(), x)
    return F.min(seen) < F.max(seen)


def _pair_corr(x, y):
    corr = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(_varies(x, y) & _varies(y, x), corr)


def _matrix(spark, names, values) -> DataFrame:
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            v = values.get((min(i, j), max(i, j)))
            if i == j and v is not None:
                v = 1.0
            rows.append((a, b, v))
    return spark.createDataFrame(rows, "x string, y string, corr double")


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are
    present; null with fewer than two rows or zero variance. One aggregate."""
    columns = list(columns)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    row = df.agg(
        *[_pair_corr(F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")).alias(f"c{i}_{j}") for i, j in pairs]
    ).first()
    values = {(i, j): clean_float(row[f"c{i}_{j}"]) for i, j in pairs}
    return _matrix(df.sparkSession, columns, values)


# Rows whose ranks meet in one group: 2 to this power.
ROWS_BITS = 14


def _pair_sums(ranked: DataFrame, size: int, center: float) -> tuple[np.ndarray, ...]:
    """Over the rows that have both series i and j, by (i, j): their number, the sums of i and of i², and the sum
    of i·j, of ranks less ``center``. ``ranked`` has one line per row and series: row, series, rank. Lines
    of neighbouring rows meet in one group, which returns one array per series."""

    def run(lines: pa.Table) -> pa.Table:
        _, row = np.unique(lines["row"].to_numpy(), return_inverse=True)
        rows = np.full((row.max() + 1, size), np.nan)
        rows[row, lines["series"].to_numpy()] = lines["rank"].to_numpy() - center
        there = (~np.isnan(rows)).astype(float)
        rows = np.nan_to_num(rows)
        total = np.stack([there.T @ there, rows.T @ there, (rows * rows).T @ there, rows.T @ rows], axis=1)
        return pa.table({"i": pa.array(range(size), pa.int64()), "sums": pa.array(total.reshape(size, -1).tolist(), pa.list_(pa.float64()))})

    groups = ranked.select(F.shiftright("row", ROWS_BITS).alias("group"), "row", "series", "rank").groupBy("group")
    entries = groups.applyInArrow(run, "i long, sums array<double>").select("i", F.posexplode("sums").alias("place", "value"))
    out = np.zeros((size, 4 * size))
    for i, place, value in entries.groupBy("i", "place").agg(F.sum("value")).collect():
        out[i, place] = value
    return tuple(out.reshape(size, 4, size).swapaxes(0, 1))


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spearman correlation of every ordered pair: Pearson on average ranks
    taken over the rows where both values are present.

    A column without nulls is ranked once for all its pairs; a pair involving
    a column with nulls is ranked over its own complete rows. Ranks come from
    the distributed rank table and are joined back to rows by value; rows and
    series travel as numbers.
    """
    columns = list(columns)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    series = {}  # series id -> (column, condition columns)
    pair_series = {}
    for i, j in itertools.combinations(range(len(columns)), 2):
        a, b = columns[i], columns[j]
        if nulls[a] == 0 and nulls[b] == 0:
            sa, sb = a, b
        else:
            sa, sb = f"{a}|{b}|x", f"{a}|{b}|y"
        series[sa] = (a, (a, b))
        series[sb] = (b, (a, b))
        pair_series[(i, j)] = (sa, sb)
    if not series:
        return _matrix(df.sparkSession, columns, {})
    ids = sorted(series)
    entries = []
    for number, sid in enumerate(ids):
        col, (a, b) = series[sid]
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        entries.append(F.when(both, F.struct(F.lit(number).alias("series"), F.col(col).cast("double").alias("value"))))
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    long_df = numbered.select(F.col("_row").alias("row"), F.explode(F.array_compact(F.array(*entries))).alias("_e")).select("row", "_e.*")
    ranks = average_ranks(long_df, ["series"], "value")
    n, x, xx, xy = _pair_sums(long_df.join(ranks, ["series", "value"]), len(ids), (df.count() + 1) / 2)
    values = {}
    for pair, (sa, sb) in pair_series.items():
        i, j = ids.index(sa), ids.index(sb)
        count = n[i, j]
        spread = [count * xx[p, q] - x[p, q] ** 2 for p, q in ((i, j), (j, i))]
        # What is left of a constant column is rounding.
        varies = count > 1 and spread[0] > 1e-12 * count * xx[i, j] and spread[1] > 1e-12 * count * xx[j, i]
        corr = float((count * xy[i, j] - x[i, j] * x[j, i]) / math.sqrt(spread[0] * spread[1])) if varies else None
        values[pair] = corr
    # Diagonal: 1 when the column has at least two values and is not constant.
    diag = df.agg(*[(F.min(c) < F.max(c)).alias(f"d{i}") for i, c in enumerate(columns)],
                  *[F.count(F.col(c)).alias(f"k{i}") for i, c in enumerate(columns)]).first()
    for i in range(len(columns)):
        ok = diag[f"k{i}"] >= 2 and bool(diag[f"d{i}"])
        values[(i, i)] = 1.0 if ok else None
    return _matrix(df.sparkSession, columns, values)


# --- box statistics ----------------------------------------------------------


def box_stats(df: DataFrame, columns: Sequence[str], group: str | None = None, key: str = "keyword") -> tuple[DataFrame, DataFrame]:
    """Quartiles, whiskers and outlier counts per column (and group).

    Whiskers are the last values within 1.5 × IQR of the quartiles; outliers
    lie beyond. Returns (statistics, outlier rows). The fences table (a few
    numbers per column and group) is joined back to the rows.
    Statistics columns: [group,] metric, q1, median, q3, whisker_low,
    whisker_high, n_outliers. Outlier columns: key, [group,] metric, value.
    """
    ids = [key, group] if group else [key]
    long_df = unpivot_columns(df, ids, columns, "metric", "value")
    if group:
        long_df = long_df.where(F.col(group).isNotNull())
    series = ([group] if group else []) + ["metric"]
    q = exact_quantiles(long_df, series, [0.25, 0.5, 0.75]).select(
        *series, F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3")
    )
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumns(
        {"_lf": F.col("q1") - 1.5 * F.col("_iqr"), "_uf": F.col("q3") + 1.5 * F.col("_iqr")}
    )
    # One row per series, held as a local table of known size, so that the planner need not shuffle all rows.
    q = df.sparkSession.createDataFrame(q.toArrow())
    rows = long_df.where(F.col("value").isNotNull()).join(q, series)
    outside = (F.col("value") < F.col("_lf")) | (F.col("value") > F.col("_uf"))
    stats = rows.groupBy(*series).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("whisker_high"),
        F.count_if(outside).cast("long").alias("n_outliers"),
    )
    outliers = rows.where(outside).select(key, *series, "value")
    return stats, outliers


# --- histograms and densities -----------------------------------------------


def bin_edges(lo, hi, bins: int) -> tuple[float, float]:
    """(start, width) of equal-width bins from min to max; a constant column
    spans min − 0.5 to min + 0.5."""
    if lo == hi:
        return lo - 0.5, 1.0 / bins
    return lo, (hi - lo) / bins


def bin_index(x, start: float, width: float, bins: int):
    """1-based bin of x: lo_i <= x < hi_i with edges start + i·width; the last
    bin also holds the maximum. The first guess from the division is
    corrected against the floating-point edges."""
    guess = F.floor((x - F.lit(start)) / F.lit(width)).cast("int") + 1
    b = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    lower = F.lit(start) + (b - 1).cast("double") * F.lit(width)
    upper = F.lit(start) + b.cast("double") * F.lit(width)
    return (
        F.when(x < lower, F.greatest(b - 1, F.lit(1)))
        .when((x >= upper) & (b < bins), b + 1)
        .otherwise(b)
    )


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: dict[str, int] | int = 40,
    group: str | None = None,
    groups: Sequence | None = None,
    bounds: dict[str, tuple] | None = None,
) -> DataFrame:
    """Equal-width histogram of each column, empty bins included.

    ``bounds`` (min, max per column) default to the column's own non-null range.
    With ``group``, counts are split by the group's values on shared edges and
    every (group value, bin) appears. Columns: metric, [group,] bin, lo, hi, count.
    """
    spark = df.sparkSession
    columns = list(columns)
    nb = {c: (bins if isinstance(bins, int) else bins[c]) for c in columns}
    if bounds is None:
        mom = moments(df, columns)
        bounds = {c: (mom[c]["min"], mom[c]["max"]) for c in columns}
    present = [c for c in columns if bounds[c][0] is not None]
    edges = {c: bin_edges(bounds[c][0], bounds[c][1], nb[c]) for c in present}
    ids = [group] if group else []
    if not present:
        return spark.createDataFrame([], "metric string, bin int, lo double, hi double, count bigint")
    entries = [
        F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("metric"), bin_index(F.col(c).cast("double"), *edges[c], nb[c]).alias("bin")))
        for c in present
    ]
    src = df.where(F.col(group).isNotNull()) if group else df
    counts = (
        src.select(*ids, F.explode(F.array_compact(F.array(*entries))).alias("_e"))
        .groupBy(*ids, "_e.metric", "_e.bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    bins_of = []
    for c in present:
        start, width = edges[c]
        for i in range(1, nb[c] + 1):
            bins_of.append(F.struct(F.lit(c).alias("metric"), F.lit(i).alias("bin"),
                                    F.lit(start + (i - 1) * width).alias("lo"), F.lit(start + i * width).alias("hi")))
    if group:
        # Every (group value, bin) pair: each distinct group value expands into
        # the bounded list of bins, in Spark rather than on the driver.
        keys = src.select(group).distinct() if groups is None else spark.createDataFrame([(g,) for g in groups], f"{group} {df.schema[group].dataType.simpleString()}")
    else:
        keys = spark.range(1).select()
    frame = keys.select(*ids, F.explode(F.array(*bins_of)).alias("_b")).select(*ids, "_b.*")
    out = frame.join(counts, ["metric", *ids, "bin"], "left").select(
        "metric", *ids, "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )
    return out


def kernel_sums(df: DataFrame, grids: dict[tuple, tuple[float, float, float]], group: str | None = None, points: int = 200) -> DataFrame:
    """Sums of Gaussian kernels over the rows of each column (and group), on a grid per series.

    ``grids`` holds (lowest, highest, bandwidth) by (column,) or (column, group value). Each task adds
    up its rows in one array per series, so ``points`` sums per series and task are all that moves.
    Columns: series (position in ``grids``), point, x, total = sum of exp(-(x - value)² / (2 bandwidth²)).
    """
    series = list(grids)
    columns = list(dict.fromkeys(key[0] for key in series))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(series), points))
        for batch in batches:
            groups = np.array(batch["group"].to_pylist(), object) if group else None
            for i, (column, *value) in enumerate(series):
                values = batch[f"x{columns.index(column)}"].to_numpy(zero_copy_only=False)
                values = values[~np.isnan(values) & (groups == value[0] if group else True)]
                low, high, width = grids[series[i]]
                grid = np.linspace(low, high, points)
                # Equal values share their kernel.
                values, counts = np.unique(values, return_counts=True)
                for part in np.array_split(np.arange(len(values)), max(1, len(values) // 1000)):
                    totals[i] += counts[part] @ np.exp(-0.5 * ((grid - values[part, None]) / width) ** 2)
        index = np.repeat(np.arange(len(series)), points), np.tile(np.arange(points), len(series))
        yield pa.RecordBatch.from_arrays([*map(pa.array, index), pa.array(totals.ravel())], ["series", "point", "total"])

    ids = [F.col(group).alias("group")] if group else []
    rows = df.select(*ids, *(F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)))
    sums = rows.mapInArrow(run, "series long, point long, total double").groupBy("series", "point").agg(F.sum("total").alias("total"))
    ends = F.array(*(F.array(F.lit(float(low)), F.lit(float(high))) for low, high, _ in grids.values()))
    low, high = F.get(F.get(ends, "series"), F.lit(0)), F.get(F.get(ends, "series"), F.lit(1))
    return sums.select("series", "point", (low + F.col("point") * (high - low) / (points - 1)).alias("x"), "total")


def density_curve(df: DataFrame, columns: Sequence[str], bins: dict[str, int] | int = 40, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each column on a grid of ``points`` values
    from min to max, with Scott's bandwidth s·n^(−1/5); ``count_scaled`` turns
    the density into histogram counts (× n × bin width).

    Columns: metric, point, x, density, count_scaled.
    """
    grids, factors = {}, []
    for c, m in moments(df, columns).items():
        if m["count"] < 2 or m["min"] == m["max"]:
            continue
        width = m["std"] * m["count"] ** (-0.2)
        grids[c,] = (m["min"], m["max"], width)
        nbins = bins if isinstance(bins, int) else bins[c]
        density = 1 / (m["count"] * width * SQRT_2PI)
        factors.append((c, density, density * m["count"] * (m["max"] - m["min"]) / nbins))
    if not grids:
        return df.sparkSession.createDataFrame([], "metric string, point int, x double, density double, count_scaled double")
    of_series = F.get(F.array(*(F.struct(*(F.lit(v) for v in f)) for f in factors)), "series")
    return kernel_sums(df, grids, points=points).withColumn("f", of_series).select(
        F.col("f.col1").alias("metric"),
        F.col("point").cast("int").alias("point"),
        "x",
        (F.col("total") * F.col("f.col2")).alias("density"),
        (F.col("total") * F.col("f.col3")).alias("count_scaled"),
    )


def pair_matrix(df: DataFrame, columns: Sequence[str], group: str | None = None, bins: int = 40, points: int = 200) -> DataFrame:
    """The table behind a pair plot of two or more columns, split by ``group`` if given.

    Each pair has one row per group and non-empty bin pair: ``value`` rows lie in bins ``x_pos`` and
    ``y_pos``, whose lower edges are ``x_at`` and ``y_at``; all groups share the edges. Where ``y`` is ``x``,
    the diagonal, the rows of a group draw a density curve from three bandwidths below its least value
    to three above its greatest: ``value`` at ``x_at``, scaled so that a curve's area is the group's share of
    all values. A group without two different values has no curve. Without ``group``, the diagonal is a histogram.
    Columns: x, y, [group,] x_pos, y_pos, x_at, y_at, value. Rows without a group are left out.
    """
    columns = list(columns)
    if len(columns) < 2:
        raise ValueError(f"a pair matrix needs two columns or more, not {len(columns)}")
    rows = df.where(F.col(group).isNotNull()) if group else df
    ids = [group] if group else []
    pairs = list(itertools.combinations(columns, 2))
    bounds = pair_bounds(rows, pairs)

    def edge(axis: int, position: str) -> Column:
        steps = [x for pair, b in bounds.items() for x in (F.lit("\0".join(pair)), F.array(*map(F.lit, bin_edges(*b[axis], bins))))]
        start_and_width = F.element_at(F.create_map(*steps), F.concat_ws("\0", "x", "y"))
        return F.get(start_and_width, F.lit(0)) + (F.col(position) - 1) * F.get(start_and_width, F.lit(1))

    counts = bivariate_bins(rows, pairs, bins, group, bounds)
    shape = ["x", "y", *ids, "x_pos", "y_pos", "x_at", "y_at", "value"]
    beside = counts.withColumnsRenamed({"x_bin": "x_pos", "y_bin": "y_pos"}).withColumn("value", F.col("count").cast("double"))
    if bounds:
        beside = beside.withColumns({"x_at": edge(0, "x_pos"), "y_at": edge(1, "y_pos")}).select(shape)
    else:
        nothing = F.lit(None).cast("double")
        beside = beside.withColumns({"x_at": nothing, "y_at": nothing}).select(shape)
    nothing = F.lit(None).cast("double").alias("y_at")
    if not group:
        bars = histogram(df, columns, bins)
        own = bars.select(F.col("metric").alias("x"), F.col("metric").alias("y"), F.col("bin").alias("x_pos"), F.lit(0).alias("y_pos"), F.col("lo").alias("x_at"), nothing, F.col("count").cast("double").alias("value"))
        return beside.unionByName(own)
    measured = rows.groupBy(group).agg(
        *(f(F.col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(columns) for name, f in (("n", F.count), ("s", F.stddev_samp), ("lo", F.min), ("hi", F.max)))
    ).collect()
    grids, factors = {}, []
    for i, c in enumerate(columns):
        n = sum(r[f"n{i}"] for r in measured)
        for r in measured:
            if r[f"n{i}"] > 1 and r[f"lo{i}"] < r[f"hi{i}"]:
                width = r[f"s{i}"] * r[f"n{i}"] ** (-0.2)
                grids[c, r[group]] = (r[f"lo{i}"] - 3 * width, r[f"hi{i}"] + 3 * width, width)
                factors.append(F.struct(F.lit(c), F.lit(r[group]).cast(df.schema[group].dataType), F.lit(1 / (n * width * SQRT_2PI))))
    if not grids:
        return beside
    curves = kernel_sums(rows, grids, group, points).withColumn("f", F.get(F.array(*factors), "series"))
    return beside.unionByName(
        curves.select(
            F.col("f.col1").alias("x"),
            F.col("f.col1").alias("y"),
            F.col("f.col2").alias(group),
            F.col("point").cast("int").alias("x_pos"),
            F.lit(0).alias("y_pos"),
            F.col("x").alias("x_at"),
            nothing,
            (F.col("total") * F.col("f.col3")).alias("value"),
        )
    )


def long_tail_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """p95, max and the long-tail flag (non-empty, min ≥ 0, p95 < max / 5) of
    each column. Columns: column_name, p95, max, long_tail."""
    spark = df.sparkSession
    columns = list(columns)
    mom = moments(df, columns)
    p95 = {c: None for c in columns}
    for r in exact_quantiles(unpivot_columns(df, [], columns), ["column_name"], [0.95]).collect():
        p95[r["column_name"]] = r["q_0"]
    rows = []
    for c in columns:
        m = mom[c]
        flag = bool(m["count"] > 0 and m["min"] >= 0 and p95[c] < m["max"] / 5) if m["count"] else False
        rows.append((c, p95[c], m["max"], flag))
    return spark.createDataFrame(rows, "column_name string, p95 double, max double, long_tail boolean")


def zero_shares(df: DataFrame, columns: Sequence[str], threshold: float = 0.30) -> DataFrame:
    """Share of exact zeros over all rows (nulls in the denominator) and
    whether it exceeds ``threshold``. Columns: column_name, zero_share, flagged."""
    columns = list(columns)
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c) == 0).alias(f"z{i}") for i, c in enumerate(columns)]).first()
    n = row["_n"]
    rows = []
    for i, c in enumerate(columns):
        share = row[f"z{i}"] / n if n else None
        rows.append((c, share, bool(share is not None and share > threshold)))
    return df.sparkSession.createDataFrame(rows, "column_name string, zero_share double, flagged boolean")


def pair_bounds(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> dict[tuple, tuple]:
    """Least and greatest value of both columns of each pair, over rows that have both; pairs without any are left out."""
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [f(F.when(both, F.col(c).cast("double"))).alias(f"{side}{k}") for side, c, f in (("xl", a, F.min), ("xh", a, F.max), ("yl", b, F.min), ("yh", b, F.max))]
    row = df.agg(*aggs).first() if aggs else {}
    return {
        pair: ((row[f"xl{k}"], row[f"xh{k}"]), (row[f"yl{k}"], row[f"yh{k}"])) for k, pair in enumerate(pairs) if row[f"xl{k}"] is not None
    }


def bivariate_bins(
    df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 40, group: str | None = None, bounds: dict[tuple, tuple] | None = None
) -> DataFrame:
    """2-D bin counts per column pair over rows where both are present, edges
    from those rows (``bounds``, as :func:`pair_bounds` gives them). With ``group``, counts are split by it on shared edges.
    Columns: x, y, [group,] x_bin, y_bin, count (non-empty bins only)."""
    spark = df.sparkSession
    bounds = pair_bounds(df, list(pairs)) if bounds is None else bounds
    entries = []
    for (a, b), (x_range, y_range) in bounds.items():
        xe, ye = bin_edges(*x_range, bins), bin_edges(*y_range, bins)
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        entries.append(
            F.when(both, F.struct(
                F.lit(a).alias("x"), F.lit(b).alias("y"),
                bin_index(F.col(a).cast("double"), *xe, bins).alias("x_bin"),
                bin_index(F.col(b).cast("double"), *ye, bins).alias("y_bin"),
            ))
        )
    ids = [group] if group else []
    if not entries:
        gtype = f", {group} {df.schema[group].dataType.simpleString()}" if group else ""
        return spark.createDataFrame([], f"x string, y string{gtype}, x_bin int, y_bin int, count bigint")
    src = df.where(F.col(group).isNotNull()) if group else df
    return (
        src.select(*ids, F.explode(F.array_compact(F.array(*entries))).alias("_e"))
        .groupBy("_e.x", "_e.y", *ids, "_e.x_bin", "_e.y_bin")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("x", "y", *ids, "x_bin", "y_bin", "count")
    )
