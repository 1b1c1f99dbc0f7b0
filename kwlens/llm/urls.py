"""URL filters: listed rules first, then a character language model for all other URLs.

Two smoothed variable-order Markov models, one of accepted and one of rejected URLs, say how much
likelier each character is in an accepted URL. The mean over a URL's characters is its score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kwlens.llm.text import ascii_lower

# The model's characters: letters, one sign for any digit, URL marks, one sign for all else, the end and the start.
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SIGNS = LETTERS + "0./-_:?=&#%" + "~" + "$^"
BASE = len(SIGNS)
# Weight of the next shorter context against one observation in the longer one.
PRIOR = 4.0
# Of the labelled URLs, one in so many sets the threshold and takes no part in the counts.
CALIBRATE = 5


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains and paths with a prefix, as in ``example.com/de/``."""

    verdict: str
    where: str


RULES = (
    UrlRule("block", "net/"),
    UrlRule("allow", "example.net/en/"),
    UrlRule("block", "example.com/de/"),
    UrlRule("allow", "org/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule for a host and path, as a struct of ``where`` and ``verdict``; null if none fits.

    ``rules`` is a short list that a person keeps; every rule becomes one condition.
    """
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r.where), r.where)):
        domain, slash, prefix = rule.where.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        cases.append(F.when(fits, F.struct(F.lit(rule.where).alias("where"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*cases, F.lit(None).cast("struct<where:string,verdict:string>"))


def signs(url: Column) -> Column:
    """A URL in the model's characters, with two starts and an end around it."""
    plain = F.translate(ascii_lower(F.coalesce(url, F.lit(""))), "123456789", "000000000")
    known = F.regexp_replace(plain, r"[^a-z0./\-_:?=&#%]", "~")
    return F.concat(F.lit("^^"), known, F.lit("$"))


def char_weights(labelled: DataFrame) -> DataFrame:
    """For every three signs, how much likelier the third is in an accepted URL than in a rejected one.

    ``labelled`` has ``url`` and ``accepted``. Probabilities after two signs lean on those after
    one, these on those of single signs, and these on even odds, so unseen contexts fall back to
    shorter ones. The result has BASE ** 3 rows, whatever the input; without URLs all weights are 0.
    """
    grams = labelled.select(
        "accepted",
        F.explode(
            F.transform(F.sequence(F.lit(3), F.length(signs(F.col("url")))), lambda i: signs(F.col("url")).substr(i - 2, F.lit(3)))
        ).alias("gram"),
    )
    counts = grams.groupBy("gram").agg(
        F.count_if("accepted").alias("n_accepted"), F.count_if(~F.col("accepted")).alias("n_rejected")
    )
    spark = labelled.sparkSession
    sign = lambda i: F.substring(F.lit(SIGNS), F.pmod(F.floor(F.col("id") / BASE**i), F.lit(BASE)).cast("int") + 1, F.lit(1))
    every = spark.range(BASE**3).select("id", sign(2).alias("a"), sign(1).alias("b"), sign(0).alias("c"))
    cells = every.join(
        counts.select(F.substring("gram", 1, 1).alias("a"), F.substring("gram", 2, 1).alias("b"), F.substring("gram", 3, 1).alias("c"), "n_accepted", "n_rejected"),
        ["a", "b", "c"],
        "left",
    ).fillna(0, ["n_accepted", "n_rejected"])

    def log_p(n: str) -> Column:
        over = lambda *by: F.sum(n).over(Window.partitionBy(*by))
        p0 = (over("c") + PRIOR / BASE) / (over(F.lit(0)) + PRIOR)
        p1 = (over("b", "c") + PRIOR * p0) / (over("b") + PRIOR)
        return F.log((F.col(n) + PRIOR * p1) / (over("a", "b") + PRIOR))

    return cells.select("id", (log_p("n_accepted") - log_p("n_rejected")).alias("weight"))


def with_score(urls: DataFrame, weights: list[float], url: str = "url") -> DataFrame:
    """``urls`` with ``score``: the mean weight of the URL's characters."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    codes = F.transform(F.split(signs(F.col(url)), ""), lambda s: F.position(s, F.lit(SIGNS)) - 1)
    code = lambda i: F.get("__codes", i)
    total = F.aggregate(
        F.sequence(F.lit(2), F.size("__codes") - 1),
        F.lit(0.0),
        lambda acc, i: acc + F.get(table, (code(i - 2) * BASE + code(i - 1)) * BASE + code(i)),
    )
    return urls.withColumn("__codes", codes).withColumn("score", total / (F.size("__codes") - 2)).drop("__codes")


def page_verdicts(pages: DataFrame, rules=RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``score``.

    A rule decides where one fits. Elsewhere the model decides; it learns from the URLs that rules
    decide, and its threshold lies midway between the mean scores of accepted and rejected URLs
    held out of the counts. Without URLs of both kinds, the model allows. Null URLs are scored as
    empty ones; rows are neither added nor dropped, and columns of the same names are replaced.
    """
    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = judged.where("__rule is not null").select(
        F.col(url).alias("url"),
        (F.col("__rule.verdict") == "allow").alias("accepted"),
        (F.pmod(F.crc32(F.col(url)), F.lit(CALIBRATE)) == 0).alias("held_out"),
    )
    # BASE ** 3 numbers, however many URLs there are.
    weights = [r.weight for r in char_weights(labelled.where("not held_out")).orderBy("id").collect()]
    means = (
        with_score(labelled.where("held_out"), weights)
        .agg(F.avg(F.when(F.col("accepted"), F.col("score"))).alias("a"), F.avg(F.when(~F.col("accepted"), F.col("score"))).alias("r"))
        .first()
    )
    threshold = float("-inf") if means.a is None or means.r is None else (means.a + means.r) / 2
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return (
        with_score(judged, weights, url)
        .withColumn("rule", F.col("__rule.where"))
        .withColumn("verdict", F.coalesce("__rule.verdict", by_model))
        .drop("__rule")
    )


def url_verdicts(spark, base_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that fits, and whether its URL is let in."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    return page_verdicts(pages).select("page_id", "host", "path", "rule", "verdict", "score")
