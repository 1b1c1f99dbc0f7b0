"""Mixing sources to target weights by entropy balancing.

Every source gets a budget of words. Among all ways to repeat or drop documents that meet the
budgets, the rates nearest to one in relative entropy are an exponential tilt of the document's
size, ``min(limit, exp(tilt * size))``, with one tilt per source. The tilts solve a convex dual
problem, found by Newton steps whose sums Spark computes; the rates are then rounded to copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kwlens.llm.text import settled, whole, words

WEIGHTS = (5.0, 2.0, 1.0)
# Words in the mix as a share of all words, and the most copies of one document.
MIX_SHARE = 1.5
MAX_COPIES = 2
# Newton stops when the rates of every source are this near its budget.
TOLERANCE = 1e-3
MAX_STEPS = 60
# Documents of one source and size are ranked in so many slices.
SLICE_BITS = 12


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, limit: int = MAX_COPIES) -> DataFrame:
    """Budgets for ``sizes``, one row per ``source`` with its ``source_size``; adds ``target``.

    Sources in code point order, null last, take ``weights`` in turn and share ``share`` of all
    words. No budget exceeds ``limit`` times its source; what is cut off goes to the others by
    weight. The sources with the lowest limit per weight are cut off first, so one ordered pass
    finds the level at which the rest share. The input has one row per source, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", cycle).withColumn("cap", F.lit(float(limit)) * F.col("source_size"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    levels = capped.withColumn("level", left / F.sum("weight").over(onward))
    # The level of the first source that stays below its limit holds for all that follow.
    level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)["level"]
    return levels.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), "cap"))).select(
        "source", "source_size", "target"
    )


def solve_tilts(classes: DataFrame, targets: DataFrame, limit: int = MAX_COPIES) -> DataFrame:
    """``targets`` with the ``tilt`` of each source, such that its rates take its budget of words.

    ``classes`` counts documents (``n``) by ``key`` (the source) and ``size``. All sources take each
    Newton step together; a step that leaves the bracket around the solution is halved instead.
    """
    cells = classes.where("size > 0").select("key", F.col("size").cast("double").alias("x"), F.col("n").cast("double").alias("n"))
    least = cells.groupBy("key").agg(F.min("x").alias("least"))
    grow = F.col("target") > F.col("source_size")
    state = targets.join(least, "key").select(
        "key",
        "target",
        F.lit(0.0).alias("tilt"),
        F.when(grow, 0.0).otherwise(F.log(F.col("target") / F.col("source_size")) / F.col("least")).alias("low"),
        F.when(grow, F.log(F.lit(float(limit))) / F.col("least")).otherwise(0.0).alias("high"),
    )
    state = settled(state)
    rate = F.exp(F.col("tilt") * F.col("x"))
    for _ in range(MAX_STEPS):
        sums = (
            cells.join(state, "key")
            .groupBy("key", "target", "tilt", "low", "high")
            .agg(
                F.sum(F.col("n") * F.col("x") * F.least(F.lit(float(limit)), rate)).alias("taken"),
                F.sum(F.when(rate < limit, F.col("n") * F.col("x") * F.col("x") * rate).otherwise(0.0)).alias("slope"),
            )
        )
        below = F.col("taken") < F.col("target")
        low, high = F.when(below, F.col("tilt")).otherwise(F.col("low")), F.when(below, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.nullif("slope", F.lit(0.0))
        near = F.abs(F.col("taken") / F.col("target") - 1) <= TOLERANCE
        step = F.when(near, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = settled(sums.select("key", "target", step.alias("tilt"), low.alias("low"), high.alias("high"), near.alias("near")))
        if state.where("not near").isEmpty():
            break
        state = state.drop("near")
    return state.select("key", "target", "tilt")


def round_copies(limit: int):
    """A function that turns the rates of one source into whole copies per size of document.

    Sizes go from large to small and each makes up for the rounding of those before, so the words
    taken end within a few of the budget. A source has few sizes: k of them hold k * k / 2 words.
    """

    def rounded(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ascending=False)
        due, copies = 0.0, []
        for size, n, rate in zip(cells["size"], cells["n"], cells["rate"]):
            due += size * n * rate
            take = min(limit * n, max(0, round(due / size)))
            due -= take * size
            copies.append(take)
        cells["copies"] = copies
        return cells[["key", "size", "n", "copies"]]

    return rounded


def with_copies(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    Size counts words; null and empty texts have none and are not taken. Null is a source of its
    own. The choice depends on ids, sizes and sources alone, so reruns agree and repeated rows are
    treated alike. Columns of the same names are replaced; rows are neither added nor dropped.
    """
    size = F.size(words(whole(text))).cast("long")
    key = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    sized = docs.withColumns({"size": size, "__key": key, "__order": F.xxhash64(doc_id)})
    order_slice = F.shiftright("order", 64 - SLICE_BITS)
    narrow = settled(sized.select(F.col(source).alias("source"), F.col("__key").alias("key"), "size", F.col("__order").alias("order")))
    classes = settled(narrow.groupBy("source", "key", "size").agg(F.count("*").alias("n")))
    sources = classes.groupBy("source", "key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = settled(source_targets(sources.drop("key")).withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    tilts = solve_tilts(classes, targets.where("target > 0"))
    rates = classes.where("size > 0").join(tilts, "key").select(
        "key", "size", "n", F.least(F.lit(float(MAX_COPIES)), F.exp(F.col("tilt") * F.col("size"))).alias("rate")
    )
    rounded = settled(
        rates.groupBy("key").applyInPandas(round_copies(MAX_COPIES), "key string, size long, n long, copies long").select(
            "key", "size", F.expr("copies div n").alias("each"), F.expr("copies % n").alias("extra")
        )
    )
    # Where some documents of a class get one copy more: those first in hash order, up to a cut.
    slices = narrow.groupBy("key", "size", order_slice.alias("slice")).count().join(rounded.where("extra > 0"), ["key", "size"])
    before = F.sum("count").over(Window.partitionBy("key", "size").orderBy("slice")) - F.col("count")
    last = slices.withColumn("rest", F.col("extra") - before).where("rest between 1 and count").select("key", "size", "slice", "rest")
    rank = F.row_number().over(Window.partitionBy("key", "size", "slice").orderBy("order"))
    cuts = (
        narrow.withColumn("slice", order_slice)
        .join(last, ["key", "size", "slice"])
        .withColumn("rank", rank)
        .where("rank = rest")
        .select("key", "size", F.col("order").alias("cut"))
    )
    plan = settled(
        rounded.join(cuts, ["key", "size"], "left").select(F.col("key").alias("__key"), "size", "each", "cut")
    )
    totals = targets.select(F.col("key").alias("__key"), "source_size", "target")
    one_more = F.coalesce((F.col("__order") <= F.col("cut")).cast("long"), F.lit(0))
    return (
        sized.drop("source_size", "target", "each", "cut", "copies")
        .join(plan, ["__key", "size"], "left")
        .join(totals, "__key", "left")
        .withColumn("copies", F.coalesce(F.col("each") + one_more, F.lit(0)))
        .select(*(c for c in docs.columns if c not in ("size", "source_size", "target", "copies")), "size", "source_size", "target", "copies")
    )


def mixed_words(spark, base_dir: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted, and the budget of its source."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies(docs).select("doc_id", "size", "source_size", "target", taken)
