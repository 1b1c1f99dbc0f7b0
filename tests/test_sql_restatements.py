"""Each job against its DuckDB restatement on the shared test tables."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from kwlens.plans import analysis, duckdb_sql, jobs, keywords

CASES = {
    "percent": (jobs.line_proportions, duckdb_sql.LINE_PROPORTIONS_SQL, ["export_id", "line_no"]),
    "competition": (jobs.line_competition, duckdb_sql.LINE_COMPETITION_SQL, ["export_id", "line_no"]),
    "bids": (jobs.line_bids_converted, duckdb_sql.LINE_BIDS_USD_SQL, ["export_id", "line_no"]),
    "mode": (jobs.keyword_search_mode, duckdb_sql.KEYWORD_SEARCH_MODE_SQL, ["keyword"]),
    "frequencies": (jobs.text_frequencies, duckdb_sql.TEXT_FREQUENCIES_SQL, ["column_name", "value"]),
    "categorical": (analysis.text_summary, duckdb_sql.CATEGORICAL_SUMMARY_SQL, ["column_name"]),
    "marca_freq": (jobs.brand_frequency, duckdb_sql.MARCA_FREQUENCY_SQL, ["keyword"]),
    "codes": (jobs.competition_codes, duckdb_sql.COMPETITION_CODES_SQL, ["keyword"]),
    "code_counts": (jobs.ordinal_counts, duckdb_sql.ORDINAL_COUNTS_SQL, ["competition_num"]),
    "spread": (jobs.bid_spread, duckdb_sql.BID_SPREAD_SQL, ["keyword"]),
    "pearson": (analysis.pearson, duckdb_sql.PEARSON_SQL, ["x", "y"]),
    "text": (jobs.keyword_text, duckdb_sql.KEYWORD_TEXT_SQL, ["keyword"]),
    "one_hot": (jobs.competition_flags, duckdb_sql.COMPETITION_ONE_HOT_SQL, ["keyword", "indicator"]),
    "resolve": (jobs.keyword_column_resolution, duckdb_sql.KEYWORD_COLUMN_SQL, ["export_id"]),
    "union": (jobs.header_union, duckdb_sql.HEADER_UNION_SQL, ["normalized"]),
    "scores": (jobs.weighted_scores, duckdb_sql.WEIGHTED_SCORES_SQL, ["keyword", "weight_set_id"]),
    "top5": (jobs.score_top5, duckdb_sql.SCORE_TOP5_SQL, ["weight_set_id", "rank"]),
    "demand": (keywords.keyword_monthly_demand, duckdb_sql.MONTHLY_DEMAND_SQL, ["keyword", "month"]),
    "gaps": (keywords.brand_keyword_gaps, duckdb_sql.BRAND_GAPS_SQL, ["marca", "rank"]),
    "changes": (keywords.upload_revisions, duckdb_sql.UPLOAD_CHANGES_SQL, ["export_id", "keyword"]),
}


def _duck(base):
    con = duckdb.connect()
    for t in ("keyword_exports", "kw_export_lines", "score_weights", "ordinal_codes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def _same(got: pd.DataFrame, want: pd.DataFrame, keys):
    assert list(got.columns) == list(want.columns)
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    assert len(got) == len(want)
    for col in want.columns:
        a, b = got[col], want[col]
        if pd.api.types.is_float_dtype(b) or pd.api.types.is_float_dtype(a):
            np.testing.assert_allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-12, err_msg=col)
        else:
            if pd.api.types.is_datetime64_any_dtype(b):
                a = pd.to_datetime(a)
            assert [None if pd.isna(x) else x for x in a] == [None if pd.isna(x) else x for x in b], col


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_sql(spark, data_dir, case):
    fn, sql, keys = CASES[case]
    base = f"{data_dir}/sf0.01"
    got = fn(spark, base).toPandas()
    want = _duck(base).execute(sql).df()
    _same(got, want, keys)
