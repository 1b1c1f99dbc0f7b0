import duckdb
import pytest

from kwlens.plans import duckdb_sql
from kwlens.sources.exports import brand_keys, ingest_lines, normalize_headers, read_table, readability, resolve_column, union_schema


def _duck(base):
    con = duckdb.connect()
    for t in ("keyword_exports", "kw_export_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalogue_jobs_match_sql(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    con = _duck(base)
    exports = read_table(spark, base, "keyword_exports")
    lines = read_table(spark, base, "kw_export_lines")
    got = sorted(tuple(r) for r in readability(exports, lines).collect())
    want = sorted(tuple(r) for r in con.execute(duckdb_sql.EXPORT_READABILITY_SQL).fetchall())
    assert got == want
    got = sorted(tuple(r) for r in brand_keys(exports).collect())
    want = sorted(tuple(r) for r in con.execute(duckdb_sql.BRAND_KEY_SQL).fetchall())
    assert got == want
    got = sorted(tuple(r) for r in normalize_headers(exports).collect())
    want = sorted(tuple(r) for r in con.execute(duckdb_sql.HEADER_NORMALIZE_SQL).fetchall())
    assert got == want


def test_header_edge_cases(spark):
    # Made-up export headers with padding, blanks and a placeholder name.
    exports = spark.createDataFrame(
        [(1, "utf-16le", ["Keyword", " Avg. monthly searches ", "", "Unnamed: 3", "Searches: Jan 2025"]),
         (2, "UTF-8", ["Keyword"]),
         (3, "UTF-16", ["Currency", " keyword "]),
         (4, None, ["Keyword"])],
        "export_id bigint, encoding string, raw_headers array<string>",
    )
    heads = sorted(tuple(r) for r in normalize_headers(exports).where("export_id = 1").collect())
    assert heads == [(1, 1, "Keyword", "keyword"), (1, 2, " Avg. monthly searches ", "avg_monthly_searches"),
                     (1, 5, "Searches: Jan 2025", "searches_jan_2025")]
    checks = {r["export_id"]: (r["readable"], r["reason"]) for r in readability(exports).collect()}
    assert checks == {1: (True, None), 2: (False, "encoding"), 3: (True, None), 4: (False, "encoding")}
    found = {r["export_id"]: (r["matched"], r["position"]) for r in resolve_column(exports, "Keyword").collect()}
    assert found == {1: ("Keyword", 1), 2: ("Keyword", 1), 3: (" keyword ", 2), 4: ("Keyword", 1)}


def test_brand_replacement_and_union(spark):
    exports = spark.createDataFrame(
        [(1, "Brand A.csv", "UTF-16LE", ["Keyword", "Currency"]),
         (2, "b.csv", "UTF-16LE", ["Keyword", "Competition"]),
         (3, "brand a.CSV", "UTF-16LE", ["Keyword", "Avg. monthly searches"]),
         (4, "c.csv", "UTF-8", ["Keyword"])],
        "export_id bigint, file_name string, encoding string, raw_headers array<string>",
    )
    got = sorted(tuple(r) for r in brand_keys(exports).collect())
    assert got == [(1, "df_brand_a", True, 1), (2, "df_b", False, 2), (3, "df_brand_a", False, 1)]
    schema = {r["normalized"]: (r["n_files"], r["first_file_pos"], r["first_position"]) for r in union_schema(exports).collect()}
    assert schema == {"keyword": (2, 1, 1), "avg_monthly_searches": (1, 1, 2), "competition": (1, 2, 2)}


def test_lines_meet_the_kept_files_without_a_shuffle(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Less than the lines take, more than the list of kept files.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        lines = ingest_lines(read_table(spark, base, "keyword_exports"), read_table(spark, base, "kw_export_lines"))
        plan = lines._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
