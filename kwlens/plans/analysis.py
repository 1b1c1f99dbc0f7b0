"""Exploration and segmentation jobs over the consolidated keyword table.

Each job takes ``(spark, base_dir)`` and returns a DataFrame. The exploration
jobs are independent summaries of one table; the segmentation jobs standardise
the core metrics, optionally project them on principal components, fit
k-means and measure the partition.

Where a partition is needed without a fit (quality measures, profiles), the
competition levels stand in as labels: cluster = 0-based dense rank of the
cleaned competition value in binary string order.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlens.operators.cleaning import double_columns
from kwlens.operators.cluster import (
    assign,
    calinski_harabasz,
    cluster_profile,
    covariance_matrix,
    explained_variance,
    lloyd,
    principal_components,
    project,
    quality_band,
    radar_profile,
    relabel_order,
    silhouette_exact,
    silhouette_sampled,
    standardize,
)
from kwlens.operators.explore import (
    bivariate_bins,
    box_stats,
    categorical_summary,
    density_curve,
    histogram,
    long_tail_flags,
    moments,
    numeric_summary,
    pair_matrix,
    pearson_matrix,
    preview,
    schema_report,
    spearman_matrix,
    zero_shares,
)
from kwlens.operators.kmeans import fit_together
from kwlens.operators.stats import dense_ranks
from kwlens.plans.consolidate import consolidate, consolidated, raw_lines
from kwlens.session import new_output_dir, stored, work_dir

log = logging.getLogger("kwlens")

# The core keyword metrics explored and clustered, in order.
CORE_METRICS = (
    "avg_monthly_searches",
    "competition_indexed_value",
    "top_of_page_bid_low_usd",
    "top_of_page_bid_high_usd",
    "three_month_change_proportion",
    "yoy_change_proportion",
)
# What the exports must hold for them. No other column of the exports changes their values.
CORE_SOURCES = (
    "keyword",
    "avg_monthly_searches",
    "competition_indexed_value",
    "top_of_page_bid_low_range",
    "top_of_page_bid_high_range",
    "three_month_change",
    "yoy_change",
)
# Text columns of the consolidated table.
TEXT_COLUMNS = ("keyword", "marca", "competition")


def histogram_bin_counts(columns) -> dict[str, int]:
    """Bins per metric: 100 for monthly searches, 40 otherwise."""
    return {c: (100 if c == "avg_monthly_searches" else 40) for c in columns}


def _table(spark: SparkSession, base_dir: str) -> DataFrame:
    return consolidated(spark, base_dir)


def core_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with only those values that the core metrics come from, so that no others are averaged."""
    return lines.select("export_id", "line_no", "file_pos", "marca", *(c for c in CORE_SOURCES if c in lines.columns))


def _metrics(df: DataFrame) -> list[str]:
    return [c for c in CORE_METRICS if c in df.columns]


# --- exploration -------------------------------------------------------------


def preview_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first n consolidated rows by keyword."""
    return preview(_table(spark, base_dir), n)


def schema_of_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, position, type and null count of every consolidated column."""
    return schema_report(_table(spark, base_dir))


def numeric_summary_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every numeric column."""
    df = _table(spark, base_dir)
    return numeric_summary(df, double_columns(df))


def numeric_summary_fast(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """As the exact summary, with sketch quartiles (rank error ≤ count/accuracy)."""
    df = _table(spark, base_dir)
    return numeric_summary(df, double_columns(df), approx_accuracy=accuracy)


def text_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, distinct count, top value and its frequency of each text column."""
    df = _table(spark, base_dir)
    return categorical_summary(df, [c for c in TEXT_COLUMNS if c in df.columns])


def pearson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation matrix of the core metrics."""
    df = _table(spark, base_dir)
    return pearson_matrix(df, _metrics(df))


def spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rank correlation matrix of the core metrics."""
    df = consolidate(core_lines(raw_lines(spark, base_dir))).table
    return spearman_matrix(df, _metrics(df))


def box_statistics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Box statistics of the core metrics; writes the outlier rows."""
    df = _table(spark, base_dir)
    stats, outliers = box_stats(df, _metrics(df))
    outliers.write.mode("overwrite").parquet(f"{out_dir or new_output_dir(spark, 'box')}/outliers")
    return stats


def box_statistics_by_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of the first three core metrics per competition level."""
    df = _table(spark, base_dir)
    stats, _ = box_stats(df, _metrics(df)[:3], group="competition")
    return stats


def histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of each core metric, empty bins included."""
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    return histogram(df, metrics, histogram_bin_counts(metrics))


def densities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density curve of each core metric, scaled to histogram counts."""
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    return density_curve(df, metrics, histogram_bin_counts(metrics))


def long_tails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-tail flag of every numeric column."""
    df = _table(spark, base_dir)
    return long_tail_flags(df, double_columns(df))


def zero_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of exact zeros per numeric column and whether it is high."""
    df = _table(spark, base_dir)
    return zero_shares(df, double_columns(df))


def nonzero_histograms(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    """Histograms of the non-zero values of columns with many zeros."""
    df = _table(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    flagged = [r["column_name"] for r in zero_shares(df, double_columns(df)).collect() if r["flagged"]]
    bins = min(max(bins, 10), 50)
    if not flagged:
        return spark.createDataFrame([], "metric string, bin int, lo double, hi double, count bigint")
    masked = df.select(*[F.when(F.col(c) != 0, F.col(c)).alias(c) for c in flagged])
    return histogram(masked, flagged, bins)


def bivariate(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    """2-D bin counts for every pair of core metrics."""
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    pairs = [(metrics[i], metrics[j]) for i in range(len(metrics)) for j in range(i + 1, len(metrics))]
    return bivariate_bins(df, pairs, bins)


# --- stand-in labels ---------------------------------------------------------


def competition_labels(df: DataFrame, name: str = "cluster") -> DataFrame:
    """Label rows by the dense rank (0-based) of their competition value, for any number of levels.

    The ranks are stored first, so their size is known: for a few levels rows stay in their partitions,
    while a shuffle would bring all rows of a level together.
    """
    ranks = dense_ranks(df, "competition").select("competition", (F.col("dense_rank") - 1).alias(name))
    return df.join(stored(ranks, "levels"), "competition", "left").select(*df.columns, name)


def _points(spark: SparkSession, base_dir: str):
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    z, _ = standardize(competition_labels(df), metrics)
    return z.where(F.col("cluster").isNotNull()), metrics


def silhouette_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean silhouette and band of the competition-level partition."""
    z, metrics = _points(spark, base_dir)
    n, k, s = silhouette_exact(z, metrics, "cluster")
    return spark.createDataFrame([(n, k, s, quality_band(s))], "n_rows bigint, n_clusters int, silhouette double, band string")


def silhouette_estimate(spark: SparkSession, base_dir: str, sample_size: int = 10_000) -> DataFrame:
    """Sampled mean silhouette (each sampled row against all rows) and band."""
    z, metrics = _points(spark, base_dir)
    m, s = silhouette_sampled(z, metrics, "cluster", "keyword", sample_size)
    return spark.createDataFrame([(m, s, quality_band(s))], "n_sampled bigint, silhouette double, band string")


def calinski_harabasz_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calinski-Harabasz index of the competition-level partition."""
    z, metrics = _points(spark, base_dir)
    n, k, ch = calinski_harabasz(z, metrics, "cluster")
    return spark.createDataFrame([(n, k, ch)], "n_rows bigint, n_clusters int, calinski_harabasz double")


def competition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded means of every numeric column per competition-level cluster."""
    df = competition_labels(_table(spark, base_dir)).where(F.col("cluster").isNotNull())
    return cluster_profile(df, "cluster", double_columns(df, exclude=("cluster",)))


def competition_radar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core-metric means per competition-level cluster, rescaled across clusters."""
    df = competition_labels(_table(spark, base_dir)).where(F.col("cluster").isNotNull())
    return radar_profile(df, "cluster", _metrics(df))


def cluster_scatter(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    """2-D bins of searches against converted low bid per cluster, with the
    long-tail flag of each axis over the rows that have both."""
    df = competition_labels(_table(spark, base_dir)).where(F.col("cluster").isNotNull())
    x, y = "avg_monthly_searches", "top_of_page_bid_low_usd"
    counts = bivariate_bins(df, [(x, y)], bins, group="cluster")
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    flags = {r["column_name"]: r["long_tail"] for r in long_tail_flags(both, [x, y]).collect()}
    return counts.select(
        "cluster", "x_bin", "y_bin", "count",
        F.lit(flags.get(x)).alias("long_tail_x"), F.lit(flags.get(y)).alias("long_tail_y"),
    )


def cluster_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of each core metric per cluster on the overall bin edges."""
    df = competition_labels(_table(spark, base_dir)).where(F.col("cluster").isNotNull())
    metrics = _metrics(df)
    mom = moments(df, metrics)
    bounds = {c: (mom[c]["min"], mom[c]["max"]) for c in metrics}
    h = histogram(df, metrics, histogram_bin_counts(metrics), group="cluster", bounds=bounds)
    return h.select("metric", "cluster", "bin", "count")


def pair_plot(spark: SparkSession, base_dir: str, include=None, exclude=()) -> DataFrame:
    """The table behind a pair plot of the core metrics by competition level: binned counts of every
    pair, and a density curve of every metric. ``include`` and ``exclude`` choose among the metrics."""
    df = competition_labels(_table(spark, base_dir))
    return pair_matrix(df, [c for c in include or _metrics(df) if c not in exclude], "cluster")


# --- standardisation, PCA and k-means ----------------------------------------


def standardized(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-scores of the core metrics per keyword, long form."""
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    z, _ = standardize(df, metrics)
    return z.select("keyword", *metrics).unpivot(["keyword"], metrics, "metric", "z")


def _pca(df: DataFrame, metrics, n_components: int = 3):
    z, _ = standardize(df, metrics)
    vals, vecs = principal_components(covariance_matrix(z, metrics), n_components)
    return z, vals, vecs


def pca_projection(spark: SparkSession, base_dir: str, n_components: int = 3) -> DataFrame:
    """Leading principal components of the standardised core metrics per keyword."""
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    z, _, vecs = _pca(df, metrics, n_components)
    return project(z, metrics, vecs).select("keyword", *[f"pca_{k + 1}" for k in range(vecs.shape[1])])


def pca_variance(spark: SparkSession, base_dir: str, n_components: int = 3) -> DataFrame:
    """Explained variance share of each leading principal component."""
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    _, vals, _ = _pca(df, metrics, n_components)
    ratios = explained_variance(vals, n_components)
    return spark.createDataFrame([(k + 1, r) for k, r in enumerate(ratios)], "component int, ratio double")


def segment(df: DataFrame, features, k: int = 4, n_init: int = 10) -> DataFrame:
    """Fit k-means on the given (already scaled) features and label rows,
    numbering clusters by ascending centre in feature order."""
    centers = fit_together(df, features, [k], n_init)[k].centers
    return assign(df, features, centers, "cluster", relabel_order(centers))


def cluster_quality(df: DataFrame, features, label: str) -> DataFrame:
    """Every quality measure of a partition in one row: n_rows, n_clusters, inertia, silhouette, band
    and calinski_harabasz, all exact over all rows and all pairs of rows."""
    features = list(features)
    n, k, ch = calinski_harabasz(df, features, label)
    _, _, silhouette = silhouette_exact(df, features, label)
    spread = df.groupBy(label).agg(*(F.var_pop(c) * F.count(F.lit(1)) for c in features)).drop(label)
    inertia = spread.agg(*(F.sum(F.col(f"`{c}`")) for c in spread.columns)).first()
    return df.sparkSession.createDataFrame(
        [(n, k, float(sum(inertia)), silhouette, quality_band(silhouette), ch)],
        "n_rows long, n_clusters int, inertia double, silhouette double, band string, calinski_harabasz double",
    )


def keyword_segment_quality(spark: SparkSession, base_dir: str, k: int = 4, n_init: int = 10, out_dir: str | None = None) -> DataFrame:
    """How good the k-means segments of the core metrics are.

    Writes the labels that were measured, so every figure can be checked against them.
    """
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    z, _ = standardize(df, metrics)
    path = f"{out_dir or new_output_dir(spark, 'segment_quality')}/labels"
    segment(z, metrics, k, n_init).select("keyword", "cluster", *metrics).write.parquet(path)
    return cluster_quality(spark.read.parquet(path), metrics, "cluster")


def keyword_segments(spark: SparkSession, base_dir: str, k: int = 4, n_init: int = 10, out_dir: str | None = None) -> DataFrame:
    """k-means segments of the standardised core metrics.

    Writes the labelled table and the cluster profile, and reports silhouette,
    band and Calinski-Harabasz of the fitted labels, exact over all keywords.
    Returns the labelled consolidated table.
    """
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    zcols = {c: f"{c}__z" for c in metrics}
    z, _ = standardize(df, metrics, suffix="__z")
    z = z.persist(StorageLevel.MEMORY_AND_DISK)
    labelled = segment(z, list(zcols.values()), k, n_init)
    out = out_dir or new_output_dir(spark, "segments")
    labelled.drop(*zcols.values()).write.mode("overwrite").parquet(f"{out}/labelled")
    result = spark.read.parquet(f"{out}/labelled")
    cluster_profile(result, "cluster", double_columns(result, exclude=("cluster",))).write.mode("overwrite").parquet(f"{out}/profile")
    cluster_quality(labelled, list(zcols.values()), "cluster").write.mode("overwrite").parquet(f"{out}/quality")
    z.unpersist()
    return result


def keyword_segments_pca(spark: SparkSession, base_dir: str, k: int = 4, n_init: int = 10, n_components: int = 3, out_dir: str | None = None) -> DataFrame:
    """k-means segments of re-standardised principal components; reports the
    explained variance per component."""
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    z, vals, vecs = _pca(df, metrics, n_components)
    pcs = [f"pca_{i + 1}" for i in range(vecs.shape[1])]
    proj = project(z, metrics, vecs).select("keyword", *pcs)
    proj, _ = standardize(proj, pcs)
    proj = proj.persist(StorageLevel.MEMORY_AND_DISK)
    ratios = explained_variance(vals, n_components)
    out = out_dir or new_output_dir(spark, "segments_pca")
    spark.createDataFrame([(i + 1, r) for i, r in enumerate(ratios)], "component int, ratio double").write.mode(
        "overwrite"
    ).parquet(f"{out}/explained_variance")
    log.info("explained variance per component: %s", ratios)
    labelled = segment(proj, pcs, k, n_init).select("keyword", "cluster")
    labelled.write.mode("overwrite").parquet(f"{out}/labelled")
    proj.unpersist()
    return spark.read.parquet(f"{out}/labelled")


def kmeans_elbow(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 10, n_init: int = 10) -> DataFrame:
    """Inertia of k-means on the standardised core metrics for each k in a range, both ends included
    and at most 50: the numbers behind an elbow chart. It does not choose k."""
    if not 1 <= k_min <= k_max <= 50:
        raise ValueError("the range must satisfy 1 <= k_min <= k_max <= 50")
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    z, _ = standardize(df, metrics)
    fits = fit_together(z, metrics, range(k_min, k_max + 1), n_init)
    return spark.createDataFrame([(k, fit.inertia) for k, fit in fits.items()], "k int, inertia double").orderBy("k")


def kmeans_from_fixed_start(spark: SparkSession, base_dir: str, k: int = 4, max_steps: int = 300) -> DataFrame:
    """Reproducible k-means: Lloyd steps from the first k distinct standardised
    vectors in keyword order. Each row gets its start index, its distance to
    the final centre and the number of steps."""
    df = _table(spark, base_dir)
    metrics = _metrics(df)
    z, _ = standardize(df, metrics)
    work_dir(spark)
    z = z.select("keyword", *metrics).checkpoint()
    starts = (
        z.groupBy(*metrics).agg(F.min("keyword").alias("_first"))
        .orderBy("_first").limit(k).collect()
    )
    centers0 = np.array([[r[c] for c in metrics] for r in starts], dtype=float)
    centers, steps = lloyd(z, metrics, centers0, max_steps)
    labelled = assign(z, metrics, centers)
    dist = None
    for i, c in enumerate(centers):
        sq = None
        for col, v in zip(metrics, c):
            d = (F.col(col) - F.lit(float(v))) * (F.col(col) - F.lit(float(v)))
            sq = d if sq is None else sq + d
        dist = F.when(F.col("cluster") == i, F.sqrt(sq)) if dist is None else dist.when(F.col("cluster") == i, F.sqrt(sq))
    return labelled.select("keyword", "cluster", dist.alias("distance"), F.lit(steps).cast("int").alias("n_steps"))


def explore_all(df: DataFrame, metrics=None) -> dict[str, DataFrame]:
    """Every exploration table of one (cached) consolidated table, by name.

    The summaries are independent; the input is persisted once so they share
    its scan. Statistics needed to build the plans (bounds, quantiles) run as
    small jobs when this is called; the returned tables are lazy.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    metrics = [c for c in (metrics or CORE_METRICS) if c in df.columns]
    numeric = double_columns(df)
    texts = [c for c in TEXT_COLUMNS if c in df.columns]
    pairs = [(metrics[i], metrics[j]) for i in range(len(metrics)) for j in range(i + 1, len(metrics))]
    box, outliers = box_stats(df, metrics)
    return {
        "preview": preview(df),
        "schema": schema_report(df),
        "numeric_summary": numeric_summary(df, numeric),
        "categorical_summary": categorical_summary(df, texts),
        "pearson": pearson_matrix(df, metrics),
        "spearman": spearman_matrix(df, metrics),
        "box_stats": box,
        "outliers": outliers,
        "box_stats_by_competition": box_stats(df, metrics[:3], group="competition")[0],
        "histograms": histogram(df, metrics, histogram_bin_counts(metrics)),
        "densities": density_curve(df, metrics, histogram_bin_counts(metrics)),
        "long_tails": long_tail_flags(df, numeric),
        "zero_shares": zero_shares(df, numeric),
        "bivariate": bivariate_bins(df, pairs),
    }
