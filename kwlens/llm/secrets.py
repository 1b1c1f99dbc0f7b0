"""Secret scans over a ledger of contents.

Every version of a file is addressed by the hash of its content. A ledger keeps which content was
scanned with which version of which rule, and what was found; a scan only reads contents and rule
versions that the ledger lacks. Findings are then joined back to every path with that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kwlens.llm.text import settled, whole


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0


ASSIGN = Rule(
    "assign",
    1,
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=6,
)
# A greedy run shorter than the least length cannot hold a longer match, so the length is in the pattern.
ACCESS = Rule("access", 1, r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", 1, r"[0-9a-f]{24,}")
# The whole key, up to its end line. Where that is missing: header lines, lines of base64 and a short last one.
# Line breaks may be written as \n, and lines may be quoted or indented. What repeats never gives back, so time is linear.
PRIVATE_KEY = Rule(
    "private_key",
    2,
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:\s++[A-Z][A-Za-z-]{1,20}:\x20[^\n]*+)*+"
    r"""(?:(?:\s|\\[nrt]|["'+,>])*+[A-Za-z0-9+/]{20,}+={0,2}+)++"""
    r"""(?:["'+,\x20]*+(?:\r?\n|\\n)["'>\x20\t]*+[A-Za-z0-9+/]{1,19}+={0,2}+(?=["'\\]|[\x20\t]*+[\r\n]|$))?+)?+""",
)
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)

LEDGER_SCHEMA = "blob string, kind string, version int, spans array<struct<start:bigint,end:bigint>>"


# Slots that contents fall into by hash; a list of slots is small enough to send to every executor.
SLOTS = 2**20


def blob_id(text: Column) -> Column:
    """The address of a content."""
    return F.sha2(text, 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """Ledger rows for every content and rule version that ``ledger`` lacks.

    ``versions`` has one row per version of a file. A content gets one row per rule, with an
    empty array where nothing was found. Spans count code points from 0, end exclusive. Null
    text is an empty content; repeated contents are scanned once; no rows give no rows.
    """
    blobs = (
        versions.select(whole(text).alias("text"))
        .select(blob_id(F.col("text")).alias("blob"), "text")
        .groupBy("blob")
        .agg(F.first("text").alias("text"))
    )
    seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "kind", "version")).alias("seen"))
    open_blobs = blobs.join(seen, "blob", "left")

    def scan(rule: Rule) -> Column:
        """Gaps between matches, matches and the characters to judge them by; null if already seen."""
        found = F.struct(
            F.transform(F.split("text", rule.pattern, -1), F.length).alias("gaps"),
            F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), F.length).alias("sizes"),
            F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("judged"),
        )
        nothing = F.struct(*(F.array().cast("array<int>").alias(n) for n in ("gaps", "sizes", "judged")))
        is_seen = F.array_contains(F.coalesce("seen", F.array().cast("array<string>")), f"{rule.kind}@{rule.version}")
        return F.when(
            ~is_seen,
            F.struct(
                F.lit(rule.kind).alias("kind"),
                F.lit(rule.version).alias("version"),
                F.lit(rule.least).alias("least"),
                F.when(F.col("text").rlike(rule.pattern), found).otherwise(nothing).alias("found"),
            ),
        )

    scanned = open_blobs.select("blob", F.explode(F.filter(F.array(*map(scan, rules)), F.isnotnull)).alias("s")).select(
        "blob", "s.kind", "s.version", "s.least", "s.found.*"
    )
    matches = scanned.select(
        "blob", "kind", "version", "least", F.posexplode_outer(F.arrays_zip("gaps", "sizes", "judged"))
    ).select("blob", "kind", "version", "least", "pos", "col.*")
    # A match begins after all earlier gaps and matches and its own gap.
    before = Window.partitionBy("blob", "kind", "version").orderBy("pos")
    end = F.sum(F.col("gaps") + F.coalesce("sizes", F.lit(0))).over(before)
    spans = matches.select(
        "blob",
        "kind",
        "version",
        F.when(
            F.col("judged") >= F.col("least"), F.struct((end - F.col("sizes")).alias("start"), end.alias("end"))
        ).alias("span"),
    )
    return spans.groupBy("blob", "kind", "version").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def path_findings(versions: DataFrame, ledger: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """Every row of ``versions`` with ``findings``: an array of structs start, rank, end and kind.

    Findings are ordered by start, then by the order of ``rules``; empty where there are none. A
    rule counts in the version that ``rules`` names. A column ``findings`` of the input is replaced.
    """
    rank = F.coalesce(*(F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), i) for i, r in enumerate(rules)))
    found = (
        ledger.select("blob", "kind", rank.alias("rank"), F.explode("spans").alias("s"))
        .where("rank is not null")
        .groupBy(F.col("blob").alias("__blob"))
        .agg(
            F.sort_array(F.collect_list(F.struct("s.start", "rank", "s.end", "kind"))).alias("__findings")
        )
    )
    # Kept first, so that the join below reads plain rows on both sides and a content with very many paths can be split.
    found = settled(found)
    empty = F.array().cast(found.schema["__findings"].dataType)
    blob = blob_id(whole(text))
    marked = versions.drop("findings").withColumns({"__blob": blob, "__slot": F.pmod(F.xxhash64(blob), F.lit(SLOTS))})
    # Contents without findings stay where they are, but for those that share a slot with one that has some.
    slots = F.broadcast(found.select(F.pmod(F.xxhash64("__blob"), F.lit(SLOTS)).alias("__slot")).distinct())
    joined = marked.join(slots, "__slot", "left_semi").join(found, "__blob", "left")
    return (
        marked.join(slots, "__slot", "left_anti")
        .withColumn("findings", empty)
        .unionByName(joined.withColumn("findings", F.coalesce("__findings", empty)).drop("__findings"))
        .drop("__blob", "__slot")
    )


def redacted(found: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``found``, as :func:`path_findings` gives it, with every finding in ``text`` replaced by ``mask``.

    Findings that overlap are replaced together. Column ``findings`` is dropped.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        more = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), more.alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    clean = F.when(F.size("findings") > 0, F.aggregate("findings", start, step, rest)).otherwise(F.col(text))
    return found.withColumn(text, clean).drop("findings")


def document_secrets(spark, base_dir: str) -> DataFrame:
    """Where secrets are in each document: counts by kind and all spans, as ``kind:start:end``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    ledger = scan_unseen(docs, spark.createDataFrame([], LEDGER_SCHEMA))
    found = path_findings(docs, ledger)
    base = (ASSIGN.kind, ACCESS.kind, HEX.kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(F.filter("findings", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )
