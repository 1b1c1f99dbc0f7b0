"""What the keywords of many exports say together: demand by month, spellings, gaps and changes.

All operators start from raw export lines, in which one head keyword may hold a large share of all
rows. So each first adds up its lines in fixed-width aggregates, which tasks do before any shuffle.
"""

from __future__ import annotations

import unicodedata
from datetime import date
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kwlens.functions.text import strip_unicode
from kwlens.operators.stats import numbered
from kwlens.session import stored

# Means that differ by less than this share count as equal.
SAME = 1e-9


def monthly_demand(lines: DataFrame, months: dict[str, date]) -> DataFrame:
    """One row per keyword and month with a volume: its mean, growth, season index and whether it is the peak.

    ``months`` names the volume columns with the first day of their months. Growth compares with the
    month before and with the same month a year before, and is null where that one is missing or 0. The
    season index is the volume over the keyword's mean, null if that is 0. The earliest of equal peaks
    counts. Null keywords, and keywords without any volume, give no rows.

    A keyword's months lie side by side in one row after the only shuffle, so growth needs no window.
    """
    columns = sorted(months, key=months.get)
    if not columns:
        raise ValueError("no monthly volume columns")
    column_of = {(day.year, day.month): c for c, day in months.items()}
    table = lines.where(F.col("keyword").isNotNull()).groupBy("keyword").agg(*(F.avg(c).alias(c) for c in columns))
    volumes = F.array(*columns)
    known = reduce(add, (F.col(c).isNotNull().cast("int") for c in columns))
    total = reduce(add, (F.coalesce(F.col(c), F.lit(0.0)) for c in columns))
    table = table.where(known > 0).select(
        "keyword", *columns, (total / known).alias("_mean"), F.array_position(volumes, F.array_max(volumes)).alias("_peak")
    )

    def growth(column: str, year: int, month: int) -> Column:
        earlier = column_of.get((year, month))
        if earlier is None:
            return F.lit(None).cast("double")
        return F.col(column) / F.nullif(F.col(earlier), F.lit(0.0)) - 1

    rows = []
    for place, c in enumerate(columns, 1):
        day = months[c]
        last = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
        rows.append(
            F.struct(
                F.lit(day).alias("month"),
                F.col(c).alias("searches"),
                growth(c, *last).alias("month_change"),
                growth(c, day.year - 1, day.month).alias("year_change"),
                (F.col(c) / F.nullif(F.col("_mean"), F.lit(0.0))).alias("season_index"),
                (F.col("_peak") == place).alias("peak"),
            )
        )
    return table.select("keyword", F.inline(F.array(*rows))).where(F.col("searches").isNotNull())


def folded_words(keywords: pd.Series) -> pd.Series:
    """The words of each keyword without accents and case, in order of the alphabet."""

    def fold(keyword: str) -> str:
        if not keyword.isascii():
            keyword = "".join(c for c in unicodedata.normalize("NFD", keyword) if unicodedata.category(c) != "Mn")
        return " ".join(sorted(keyword.lower().split()))

    return keywords.map(fold)


def merge_spellings(lines: DataFrame, numbers: list[str]) -> tuple[DataFrame, DataFrame]:
    """Spellings that differ only in case, accents, spacing or word order, and their merged keywords.

    Returns one row per spelling (keyword, merged_keyword, n_spellings, n_lines, avg_monthly_searches) and
    one row per merged keyword with the mean of every column in ``numbers`` over all its lines. The merged
    keyword is the spelling with the most lines, the first in binary order on a tie. Keywords without words
    are merged with each other; null keywords are left out.
    """
    fold = F.pandas_udf(folded_words, StringType())
    sums = [F.sum(c).alias(f"sum_{c}") for c in numbers] + [F.count(c).alias(f"n_{c}") for c in numbers]
    spellings = stored(
        lines.where(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("n_lines"), *sums)
        .withColumn("words", fold("keyword")),
        "spellings",
    )
    merged = stored(
        spellings.groupBy("words").agg(
            F.min(F.struct(-F.col("n_lines"), "keyword"))["keyword"].alias("merged_keyword"),
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("n_lines").alias("n_lines"),
            *((F.sum(f"sum_{c}") / F.nullif(F.sum(f"n_{c}"), F.lit(0))).alias(c) for c in numbers),
        ),
        "merged",
    )
    named = merged.select("words", "merged_keyword", "n_spellings", "avg_monthly_searches")
    each = spellings.select("keyword", "words", "n_lines").join(named, "words")
    return (
        each.select("keyword", "merged_keyword", "n_spellings", "n_lines", "avg_monthly_searches"),
        merged.drop("words"),
    )


def brand_gaps(lines: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best terms that each brand lacks: those of most brands first, then those searched most.

    A term is a keyword in lower case with single spaces. Null and empty ones do not count, but a brand
    that has no others still gets its rows.

    No brand is paired with all terms. With terms numbered from the best, a brand's own term tells by its
    number how many better ones the brand lacks. Only own terms before the last wanted gap move the gaps
    behind them, so their counts, at most ``most`` per brand, give the numbers of the missing terms.
    """
    term = F.lower(strip_unicode(F.regexp_replace("keyword", r"(?U)\s+", " ")))
    owned = stored(
        lines.select("marca", term.alias("term"), "avg_monthly_searches")
        .where("term != ''")
        .groupBy("marca", "term")
        .agg(F.sum("avg_monthly_searches").alias("total"), F.count("avg_monthly_searches").alias("n")),
        "brand_terms",
    )
    terms = owned.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_brands"),
        (F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("avg_monthly_searches"),
    )
    best = [F.desc("n_brands"), F.desc_nulls_last("avg_monthly_searches"), F.asc("term")]
    ranked = numbered(terms, best)
    own = numbered(owned.join(ranked, "term").select("marca", "position"), ["marca", "position"], "place")
    firsts = own.groupBy("marca").agg(F.min("place").alias("first"))
    better = (F.col("position") - 1 - (F.col("place") - F.col("first"))).alias("lacked")
    counts = (
        own.join(firsts, "marca")
        .select("marca", better)
        .where(F.col("lacked") < most)
        .groupBy("marca", "lacked")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("marca")
        .agg(F.collect_list(F.struct("lacked", "n")).alias("own"))
    )
    brands = lines.select("marca").distinct().join(counts, "marca", "left")
    wanted = brands.select("marca", "own", F.explode(F.sequence(F.lit(1), F.lit(most))).alias("rank"))
    before = F.filter(F.coalesce("own", F.array()), lambda x: x["lacked"] < F.col("rank"))
    moved = F.aggregate(before, F.lit(0).cast("long"), lambda sum_, x: sum_ + x["n"])
    return (
        wanted.select("marca", "rank", (F.col("rank") + moved).alias("position"))
        .join(ranked, "position")
        .select("marca", "rank", "term", "n_brands", "avg_monthly_searches")
    )


def upload_changes(uploads: DataFrame, lines: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Keywords that each upload of a brand added, removed or changed against the brand's upload before it.

    ``uploads`` has export_id and marca; an upload without lines counts as empty. ``measures`` maps short
    names to columns of ``lines``, whose means per keyword are compared; a mean that is null on one side only
    has changed. Repeated deliveries of a line count once, null keywords not at all.

    Each upload's means serve twice, as the newer side and as the older side of the next upload, and
    meet in one aggregation instead of an outer join.
    """
    by_brand = Window.partitionBy("marca").orderBy("export_id")
    history = stored(
        uploads.select(
            "export_id",
            "marca",
            F.lag("export_id").over(by_brand).alias("previous_id"),
            F.lead("export_id").over(by_brand).alias("next_id"),
        ).where("previous_id is not null or next_id is not null"),
        "history",
    )
    numbers = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(name) for name, c in measures.items()]
    means = (
        lines.where(F.col("keyword").isNotNull())
        .join(history.select("export_id", "previous_id", "next_id"), "export_id")
        .select("export_id", "previous_id", "next_id", "line_no", "keyword", *numbers)
        .distinct()
        .groupBy("export_id", "previous_id", "next_id", "keyword")
        .agg(*(F.avg(name).alias(name) for name in measures))
    )
    newer = F.when(F.col("previous_id").isNotNull(), F.col("export_id"))
    sides = F.array(F.struct(newer.alias("of"), F.lit(True).alias("new")), F.struct(F.col("next_id").alias("of"), F.lit(False).alias("new")))
    values = F.struct(*measures)
    pairs = (
        means.select("keyword", values.alias("means"), F.inline(sides))
        .where(F.col("of").isNotNull())
        .groupBy(F.col("of").alias("export_id"), "keyword")
        .agg(F.max(F.when(~F.col("new"), F.col("means"))).alias("before"), F.max(F.when(F.col("new"), F.col("means"))).alias("after"))
    )

    def differs(name: str) -> Column:
        a, b = F.col(f"before.{name}"), F.col(f"after.{name}")
        far = F.abs(a - b) > SAME * F.greatest(F.abs(a), F.abs(b))
        return (a.isNull() != b.isNull()) | F.coalesce(far, F.lit(False))

    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(reduce(lambda a, b: a | b, map(differs, measures)), "changed")
    )
    both = [F.col(f"{side}.{name}").alias(f"{name}_{side}") for name in measures for side in ("before", "after")]
    return (
        pairs.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(history.select("export_id", "previous_id", "marca"), "export_id")
        .select("export_id", "previous_id", "marca", "keyword", "change", *both)
    )
