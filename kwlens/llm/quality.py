"""Line-first cleaning: bad lines go first, then documents that lost too much of their text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlens.llm.text import whole, words

# Phrases of site notices; a line that holds one and is no longer than MAX_NOTICE_WORDS is boilerplate.
NOTICES = (
    "accept cookies",
    "all rights reserved",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
    "this site uses cookies",
    "use of cookies",
)
MAX_NOTICE_WORDS = 30
SEPARATORS = "|»›•·"
# A line is navigation if separators stand between most of its words.
MAX_SEPARATORS_PER_WORD = 0.3
# A line is noise if this share of its characters is neither letter, mark, digit nor space.
MAX_SYMBOL_SHARE = 0.2
# Short lines need a closing mark, else they are labels, buttons or menu entries.
MIN_UNCLOSED_WORDS = 4
CLOSE = ".!?…:;。！？"
AFTER_CLOSE = " \t\r\"'”’»)]"
# A document is rejected if removed lines held more than this share of its characters.
MAX_LOST_SHARE = 0.5
# Whole-text rules: fewest words, and the largest share of words in repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5


def line_facts(line: Column) -> Column:
    """What the line rules look at, computed once per line."""
    return F.struct(
        line.alias("line"),
        F.size(words(line)).alias("n_words"),
        F.length(F.regexp_replace(line, r"\s+", "")).alias("n_chars"),
        F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", "")).alias("n_symbols"),
        F.substring(F.rtrim(line, F.lit(AFTER_CLOSE)), -1, 1).alias("last"),
    )


def line_is_good(facts: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules; blank lines do."""
    line, n_words = facts["line"], facts["n_words"]
    separators = F.length(line) - F.length(F.translate(line, SEPARATORS, ""))
    notice = reduce(or_, (F.contains(F.lower(line), F.lit(phrase)) for phrase in NOTICES))
    return (
        (facts["n_symbols"] <= MAX_SYMBOL_SHARE * facts["n_chars"])
        & ((n_words >= MIN_UNCLOSED_WORDS) | facts["last"].isin(*CLOSE) | (facts["n_chars"] == 0))
        & ((facts["n_symbols"] == 0) | (separators <= MAX_SEPARATORS_PER_WORD * n_words))
        & ~((n_words <= MAX_NOTICE_WORDS) & notice)
    )


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its bad lines removed from ``text``, and ``lost_share``, the share of characters removed.

    Null and empty texts become empty and lose nothing. White space does not count, so blank
    lines and line ends do not blur the share. Rows are neither added nor dropped; columns
    ``text`` and ``lost_share`` are replaced, others kept.
    """
    chars = lambda lines: F.aggregate(lines, F.lit(0), lambda n, line: n + line["n_chars"])
    return (
        docs.withColumn("__lines", F.transform(F.split(whole(text), "\n", -1), line_facts))
        .withColumn("__good", F.filter("__lines", line_is_good))
        .withColumn("__full", chars("__lines"))
        .withColumn("lost_share", F.when(F.col("__full") > 0, 1 - chars("__good") / F.col("__full")).otherwise(0.0))
        .withColumn(text, F.array_join(F.col("__good")["line"], "\n"))
        .drop("__lines", "__good", "__full")
    )


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures`` about each whole text.

    It holds n_words, word_chars (characters in words), n_symbols (characters of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words (words inside
    3-word windows that the text has twice or more). All are 0 for null and empty texts.
    """
    kept = [F.col(c) for c in docs.columns if c != "measures"]
    split = docs.select(*kept, words(whole(text)).alias("__words"))
    window_hash = lambda i: F.xxhash64(F.get("__words", i), F.get("__words", i + 1), F.get("__words", i + 2))
    n = F.size("__words")
    windows = F.when(
        n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(window_hash(i).alias("h"), i.alias("i")))
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    ranked = split.withColumn("__windows", F.sort_array(windows))
    # Equal windows are neighbours now; their places, in text order, give the words they cover.
    same = lambda w, i: (F.get("__windows", i - 1)["h"] == w["h"]) | (F.get("__windows", i + 1)["h"] == w["h"])
    repeated = ranked.withColumn(
        "__repeated",
        F.sort_array(F.transform(F.filter("__windows", lambda w, i: F.coalesce(same(w, i), F.lit(False))), lambda w: w["i"])),
    )
    covered = F.aggregate(
        F.transform("__repeated", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("__repeated", i + 1) - p, F.lit(3)))),
        F.lit(0),
        lambda total, x: total + x,
    )
    worded = F.filter(F.split(whole(text), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole(text), r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(worded) - F.size(F.array_distinct(worded))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )
    return repeated.select(*kept, measures.alias("measures"))


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with cleaned text, ``lost_share``, ``measures`` of the text as it came, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repetition; ``kept`` is true for
    documents that pass this and kept enough of their lines.
    """
    measured = text_measures(docs, text)
    m = F.col("measures")
    base_failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED_SHARE * m["n_words"])
    # Always true, but not to the optimiser: it would move a filter on ``kept`` below the columns it
    # needs and then compute these anew for every array element.
    here = F.monotonically_increasing_id() >= 0
    return clean_lines(measured.withColumn("base_failed", base_failed), text).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST_SHARE) & here
    )


def document_quality(spark, base_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", "measures.*", "base_failed", "kept", "lost_share")
