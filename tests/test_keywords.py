"""Keyword jobs on small tables made up for these tests, with odd rows, and on the shared tables by their laws."""

import unicodedata
from collections import Counter, defaultdict
from datetime import date

import pytest

from kwlens.operators.keywords import brand_gaps, merge_spellings, monthly_demand, upload_changes
from kwlens.operators.stats import numbered
from kwlens.plans.consolidate import raw_lines
from kwlens.plans.keywords import keyword_variants


def test_rows_are_numbered_in_order_over_many_parts(spark):
    rows = spark.range(0, 5000, numPartitions=7).selectExpr("id * 7919 % 5003 as x")
    got = [r["position"] for r in numbered(rows, ["x"]).orderBy("x").collect()]
    assert got == list(range(1, 5001))
    assert numbered(rows.where("x < 0"), ["x"]).count() == 0


def test_growth_never_bridges_gaps(spark):
    months = {"m1": date(2024, 12, 1), "m2": date(2025, 1, 1), "m3": date(2025, 2, 1), "m4": date(2025, 12, 1)}
    lines = spark.createDataFrame(
        [("a", 10.0, None, 30.0, 20.0), ("a", 30.0, None, 30.0, None), ("b", 0.0, 0.0, None, None), ("c", *[None] * 4), (None, 1.0, 1.0, 1.0, 1.0)],
        "keyword string, m1 double, m2 double, m3 double, m4 double",
    )
    got = {(r["keyword"], r["month"].isoformat()[:7]): tuple(r)[2:] for r in monthly_demand(lines, months).collect()}
    mean = (20 + 30 + 20) / 3
    assert got == {
        ("a", "2024-12"): (20.0, None, None, 20 / mean, False),
        ("a", "2025-02"): (30.0, None, None, 30 / mean, True),
        ("a", "2025-12"): (20.0, None, 0.0, 20 / mean, False),
        ("b", "2024-12"): (0.0, None, None, None, True),
        ("b", "2025-01"): (0.0, None, None, None, False),
    }
    with pytest.raises(ValueError):
        monthly_demand(lines, {})


def test_spellings_merge_by_words(spark):
    rows = [("Botas  NIÑO", 10.0), ("nino botas", 20.0), ("nino botas", None), ("bota nino", 5.0), ("", None), ("  ", 4.0), (None, 9.0)]
    rows += [("a a b", 1.0), ("b a", 2.0)]
    spellings, merged = merge_spellings(spark.createDataFrame(rows, "keyword string, avg_monthly_searches double"), ["avg_monthly_searches"])
    got = {r["keyword"]: tuple(r)[1:] for r in spellings.collect()}
    assert got == {
        "Botas  NIÑO": ("nino botas", 2, 1, 15.0),
        "nino botas": ("nino botas", 2, 2, 15.0),
        "bota nino": ("bota nino", 1, 1, 5.0),
        "": ("", 2, 1, 4.0),
        "  ": ("", 2, 1, 4.0),
        "a a b": ("a a b", 1, 1, 1.0),
        "b a": ("b a", 1, 1, 2.0),
    }
    assert sum(r["n_lines"] for r in merged.collect()) == 8


def test_spellings_of_the_exports_match_a_plain_count(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    groups, lines = defaultdict(Counter), defaultdict(list)
    for keyword, searches in raw_lines(spark, base, ["keyword", "avg_monthly_searches"]).select("keyword", "avg_monthly_searches").collect():
        if keyword is not None:
            plain = "".join(c for c in unicodedata.normalize("NFD", keyword) if unicodedata.category(c) != "Mn")
            words = tuple(sorted(plain.lower().split()))
            groups[words][keyword] += 1
            lines[words] += [] if searches is None else [searches]
    want = {}
    for words, spellings in groups.items():
        best = min(spellings, key=lambda k: (-spellings[k], k.encode()))
        mean = sum(lines[words]) / len(lines[words]) if lines[words] else None
        want |= {k: (best, len(spellings), n, None if mean is None else pytest.approx(mean)) for k, n in spellings.items()}
    assert {r["keyword"]: tuple(r)[1:] for r in keyword_variants(spark, base, scratch).collect()} == want
    assert spark.read.parquet(f"{scratch}/merged").count() == len(groups)


def test_gaps_of_a_brand_with_all_the_best_terms(spark):
    rows = [("big", f"Term\t{i:03d} ", float(i)) for i in range(60)] + [("small", f"term {i:03d}", 1.0) for i in range(0, 60, 2)]
    rows += [("other", f"x{i}", None) for i in range(3)] + [("empty", None, 1.0), ("empty", " ", 1.0)]
    got = defaultdict(list)
    lines = spark.createDataFrame(rows, "marca string, keyword string, avg_monthly_searches double")
    for r in brand_gaps(lines, 5).orderBy("marca", "rank").collect():
        got[r["marca"]].append((r["rank"], r["term"], r["n_brands"]))
    assert got == {
        "big": [(i + 1, f"x{i}", 1) for i in range(3)],
        "small": [(i + 1, f"term {59 - 2 * i:03d}", 1) for i in range(5)],
        "other": [(i + 1, f"term {58 - 2 * i:03d}", 2) for i in range(5)],
        "empty": [(i + 1, f"term {58 - 2 * i:03d}", 2) for i in range(5)],
    }


def test_changes_between_uploads(spark):
    uploads = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "a"), (9, "b")], "export_id long, marca string")
    lines = spark.createDataFrame(
        [(1, 1, "same", 5.0), (1, 2, "gone", 1.0), (1, 3, "lost", 2.0), (1, 4, None, 2.0)]
        + [(2, 1, "same", 4.0), (2, 2, "same", 6.0), (2, 2, "same", 6.0), (2, 3, "lost", float("nan")), (2, 4, "new", None)]
        + [(4, 1, "Same", 5.0), (9, 1, "same", 1.0)],
        "export_id long, line_no int, keyword string, volume double",
    )
    got = {tuple(r) for r in upload_changes(uploads, lines, {"searches": "volume"}).collect()}
    assert got == {
        (2, 1, "a", "gone", "removed", 1.0, None),
        (2, 1, "a", "lost", "changed", 2.0, None),
        (2, 1, "a", "new", "added", None, None),
        (3, 2, "a", "same", "removed", 5.0, None),
        (3, 2, "a", "lost", "removed", None, None),
        (3, 2, "a", "new", "removed", None, None),
        (4, 3, "a", "Same", "added", None, 5.0),
    }
