"""Two small exports (made up for the test) through the whole cleaning job."""

import duckdb
import pytest
from pyspark.sql import functions as F

from kwlens.plans import analysis, duckdb_sql
from kwlens.plans.consolidate import CleanParams, consolidate, consolidated, monthly_columns

RAW_SCHEMA = (
    "export_id bigint, line_no int, file_pos int, marca string, keyword string, currency string, "
    "avg_monthly_searches double, three_month_change string, yoy_change string, competition string, "
    "top_of_page_bid_low_range double, top_of_page_bid_high_range double, in_account string"
)


def two_exports(spark):
    rows = [
        (1, 1, 1, "df_brand_a", "red shoes", "COP", 100.0, "10%", "∞", " High ", 4000.0, 8000.0, None),
        (1, 2, 1, "df_brand_a", "blue hat", "COP", 50.0, "-50%", "0%", None, 2000.0, None, None),
        (1, 3, 1, "df_brand_a", None, "COP", 999.0, None, None, None, None, None, None),
        (2, 1, 2, "df_b", "red shoes", "COP", 300.0, "30%", "100%", "Low", 8000.0, 16000.0, None),
        (2, 2, 2, "df_b", "blue hat", "COP", 150.0, "--", "20%", "Low", 2000.0, None, None),
        (2, 3, 2, "df_b", "green bag", "COP", None, "0%", "-100%", "Medium", None, 4000.0, None),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_two_exports_to_clean_table(spark):
    result = consolidate(two_exports(spark), CleanParams(threshold=0.9, rate=4000, suffix="usd"))
    assert result.dropped_columns == ["in_account"]
    got = {r["keyword"]: r.asDict() for r in result.table.collect()}
    assert set(got) == {"blue hat", "green bag", "red shoes"}
    assert "currency" not in result.table.columns
    bh, gb, rs = got["blue hat"], got["green bag"], got["red shoes"]
    assert (bh["avg_monthly_searches"], bh["top_of_page_bid_low_range"], bh["top_of_page_bid_high_range"]) == (100, 2000, 8000)
    assert (bh["three_month_change_proportion"], bh["yoy_change_proportion"]) == pytest.approx((-0.5, 0.1))
    assert (bh["top_of_page_bid_low_usd"], bh["top_of_page_bid_high_usd"]) == pytest.approx((0.5, 2.0))
    assert (bh["competition"], bh["marca"]) == ("nan", "df_brand_a")
    assert (gb["avg_monthly_searches"], gb["top_of_page_bid_low_range"], gb["top_of_page_bid_high_range"]) == (150, 4000, 4000)
    assert (gb["three_month_change_proportion"], gb["yoy_change_proportion"]) == (0.0, -1.0)
    assert (gb["competition"], gb["marca"]) == ("medium", "df_b")
    assert (rs["avg_monthly_searches"], rs["top_of_page_bid_low_range"], rs["top_of_page_bid_high_range"]) == (200, 6000, 12000)
    assert (rs["three_month_change_proportion"], rs["yoy_change_proportion"]) == pytest.approx((0.2, 1.0))
    assert (rs["competition"], rs["marca"]) == ("high", "df_brand_a")


def test_no_keyword_column_fails(spark):
    with pytest.raises(ValueError, match="keyword"):
        consolidate(two_exports(spark).drop("keyword"))


def test_no_lines_fails(spark):
    with pytest.raises(ValueError, match="no readable export line"):
        consolidate(two_exports(spark).where(F.lit(False)))


def _duck(data_dir):
    con = duckdb.connect()
    for t in ("keyword_exports", "kw_export_lines", "score_weights", "ordinal_codes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_consolidated_matches_sql(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    want = _duck(base).execute(duckdb_sql.CONSOLIDATED_SQL).df().set_index("keyword").sort_index()
    got = consolidated(spark, base).toPandas().set_index("keyword").sort_index()
    assert list(got.index) == list(want.index)
    for col in want.columns:
        if want[col].dtype == object:
            assert (got[col].fillna("<null>") == want[col].fillna("<null>")).all(), col
        else:
            assert got[col].astype(float).to_numpy() == pytest.approx(want[col].astype(float).to_numpy(), rel=1e-9, nan_ok=True), col


def test_rank_correlations_average_core_metrics_only(spark, data_dir, monkeypatch):
    base, given = f"{data_dir}/sf0.001", []
    monkeypatch.setattr(analysis, "spearman_matrix", lambda df, metrics: given.append(df))
    analysis.spearman(spark, base)
    wanted = consolidated(spark, base).select("keyword", *analysis.CORE_METRICS)
    assert not monthly_columns(given[0].columns)
    found = given[0].select(wanted.columns)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
