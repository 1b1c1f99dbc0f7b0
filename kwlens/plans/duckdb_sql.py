"""The cleaning and scoring jobs restated as DuckDB SQL over the same tables.

Each constant is one self-contained statement over views named after the
tables (``keyword_exports``, ``kw_export_lines``, ``score_weights``,
``ordinal_codes``). The tests run them in DuckDB and compare with the Spark
jobs. They state what a job returns; they are not how the jobs run.

Statements that end in the consolidated table spell out its fixed columns;
monthly volume columns, whose survival depends on the data, are left out.
"""

# Unicode whitespace for RE2, whose \s covers ASCII only.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _proportion(col: str) -> str:
    text = _strip(f"replace({col}, '%', '')")
    return (
        f"CASE WHEN strpos({col}, '∞') = 0 AND regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN CAST({text} AS DOUBLE) / 100 END"
    )


def _nan_to_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


# Normalised header cells of every export.
HEADER_NORMALIZE_SQL = f"""
SELECT export_id, CAST(pos AS INTEGER) AS position, raw_header,
       regexp_replace(regexp_replace(lower({_strip('raw_header')}), '[^\\pL\\pN_\\s\\x{{00A0}}\\x{{2000}}-\\x{{200A}}\\x{{3000}}]', '', 'g'),
                      '{_WS}', '_', 'g') AS normalized
FROM (SELECT export_id, unnest(raw_headers) AS raw_header,
             generate_subscripts(raw_headers, 1) AS pos
      FROM keyword_exports)
WHERE raw_header IS NOT NULL AND {_strip('raw_header')} <> '' AND strpos(raw_header, 'Unnamed') = 0
"""

# Readable exports with the reason for each rejection and distinct line counts.
EXPORT_READABILITY_SQL = f"""
WITH h AS ({HEADER_NORMALIZE_SQL}),
kw AS (SELECT DISTINCT export_id FROM h WHERE normalized = 'keyword'),
n AS (SELECT export_id, count(DISTINCT line_no) AS n_lines FROM kw_export_lines GROUP BY 1)
SELECT e.export_id,
       coalesce(starts_with(replace(lower(e.encoding), '-', ''), 'utf16'), false) AND kw.export_id IS NOT NULL AS readable,
       CASE WHEN NOT coalesce(starts_with(replace(lower(e.encoding), '-', ''), 'utf16'), false) THEN 'encoding'
            WHEN kw.export_id IS NULL THEN 'no_keyword_column' END AS reason,
       CAST(coalesce(n.n_lines, 0) AS BIGINT) AS n_lines
FROM keyword_exports e LEFT JOIN kw USING (export_id) LEFT JOIN n USING (export_id)
"""

# Brand key, replacement flag and file position of each readable export.
BRAND_KEY_SQL = f"""
WITH r AS ({EXPORT_READABILITY_SQL}),
f AS (SELECT e.export_id, 'df_' || replace(lower(regexp_replace(e.file_name, '\\.[^.]*$', '')), ' ', '_') AS marca
      FROM keyword_exports e JOIN r USING (export_id) WHERE r.readable),
b AS (SELECT marca, max(export_id) AS last_id, min(export_id) AS first_id FROM f GROUP BY 1)
SELECT f.export_id, f.marca, f.export_id < b.last_id AS superseded,
       CAST(dense_rank() OVER (ORDER BY b.first_id) AS INTEGER) AS file_pos
FROM f JOIN b USING (marca)
"""

# Raw line table of kept exports (fixed value columns).
KEPT_LINES_SQL = f"""
WITH k AS (SELECT * FROM ({BRAND_KEY_SQL}) WHERE NOT superseded),
l AS (SELECT DISTINCT ON (export_id, line_no) * FROM kw_export_lines ORDER BY export_id, line_no)
SELECT l.export_id, l.line_no, k.file_pos, k.marca, l.keyword,
       {_nan_to_null('l.avg_monthly_searches')} AS avg_monthly_searches,
       l.three_month_change, l.yoy_change, l.competition,
       {_nan_to_null('l.competition_indexed_value')} AS competition_indexed_value,
       {_nan_to_null('l.top_of_page_bid_low_range')} AS top_of_page_bid_low_range,
       {_nan_to_null('l.top_of_page_bid_high_range')} AS top_of_page_bid_high_range
FROM l JOIN k USING (export_id)
"""

# Consolidated keywords before median filling.
CONSOLIDATED_UNFILLED_SQL = f"""
WITH l AS ({KEPT_LINES_SQL})
SELECT keyword,
       arg_min(marca, CAST(file_pos AS BIGINT) * 4294967296 + line_no) AS marca,
       arg_min(lower({_strip("coalesce(competition, 'nan')")}), CAST(file_pos AS BIGINT) * 4294967296 + line_no) AS competition,
       avg(avg_monthly_searches) AS avg_monthly_searches,
       avg(competition_indexed_value) AS competition_indexed_value,
       avg(top_of_page_bid_low_range) AS top_of_page_bid_low_range,
       avg(top_of_page_bid_high_range) AS top_of_page_bid_high_range,
       avg(top_of_page_bid_low_range / 4000) AS top_of_page_bid_low_usd,
       avg(top_of_page_bid_high_range / 4000) AS top_of_page_bid_high_usd,
       avg({_proportion('three_month_change')}) AS three_month_change_proportion,
       avg({_proportion('yoy_change')}) AS yoy_change_proportion
FROM l WHERE keyword IS NOT NULL GROUP BY keyword
"""

_FILL_COLUMNS = (
    "avg_monthly_searches",
    "competition_indexed_value",
    "top_of_page_bid_low_range",
    "top_of_page_bid_high_range",
    "top_of_page_bid_low_usd",
    "top_of_page_bid_high_usd",
    "three_month_change_proportion",
    "yoy_change_proportion",
)

# Consolidated keywords with median-filled gaps (fixed columns).
CONSOLIDATED_SQL = (
    f"WITH u AS ({CONSOLIDATED_UNFILLED_SQL}), m AS (SELECT "
    + ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in _FILL_COLUMNS)
    + " FROM u) SELECT u.keyword, u.marca, u.competition, "
    + ", ".join(f"coalesce(u.{c}, m.{c}) AS {c}" for c in _FILL_COLUMNS)
    + " FROM u, m"
)

# Five best keywords by the default opportunity score.
OPPORTUNITY_TOP5_SQL = f"""
WITH c AS ({CONSOLIDATED_SQL}),
s AS (SELECT min(avg_monthly_searches) a0, max(avg_monthly_searches) a1,
             min(top_of_page_bid_low_usd) b0, max(top_of_page_bid_low_usd) b1,
             min(three_month_change_proportion) t0, max(three_month_change_proportion) t1 FROM c),
sc AS (SELECT keyword,
         0.5 * CASE WHEN a1 = a0 THEN 0 ELSE (avg_monthly_searches - a0) / (a1 - a0) END
       + 0.3 * (1 - CASE WHEN b1 = b0 THEN 0 ELSE (top_of_page_bid_low_usd - b0) / (b1 - b0) END)
       + 0.2 * CASE WHEN t1 = t0 THEN 0 ELSE (three_month_change_proportion - t0) / (t1 - t0) END AS score
       FROM c, s)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, keyword) AS INTEGER) AS rank, keyword, score
FROM sc ORDER BY rank LIMIT 5
"""

_KEPT = f"({KEPT_LINES_SQL})"
_CLEAN = f"({CONSOLIDATED_SQL})"

# Percent-change texts of every kept line as proportions.
LINE_PROPORTIONS_SQL = f"""
SELECT export_id, line_no, {_proportion('three_month_change')} AS three_month_change_proportion,
       {_proportion('yoy_change')} AS yoy_change_proportion
FROM {_KEPT}
"""

# Cleaned competition label of every kept line.
LINE_COMPETITION_SQL = f"""
SELECT export_id, line_no, lower({_strip("coalesce(competition, 'nan')")}) AS competition_clean FROM {_KEPT}
"""

# Bids of every kept line divided by the exchange rate 4000.
LINE_BIDS_USD_SQL = f"""
SELECT export_id, line_no, top_of_page_bid_low_range / 4000 AS top_of_page_bid_low_usd,
       top_of_page_bid_high_range / 4000 AS top_of_page_bid_high_usd
FROM {_KEPT}
"""

# Most frequent monthly searches per raw keyword, smallest on a tie.
KEYWORD_SEARCH_MODE_SQL = f"""
WITH c AS (SELECT keyword, avg_monthly_searches AS v, count(*) AS n FROM {_KEPT}
           WHERE keyword IS NOT NULL GROUP BY 1, 2)
SELECT keyword, arg_min(v, (-n, v)) FILTER (WHERE v IS NOT NULL) AS mode_searches FROM c GROUP BY keyword
"""

# Frequency of every value of the text columns of the consolidated table.
TEXT_FREQUENCIES_SQL = f"""
WITH c AS {_CLEAN}
SELECT 'keyword' AS column_name, keyword AS value, count(*) AS frequency FROM c GROUP BY 2
UNION ALL SELECT 'marca', marca, count(*) FROM c WHERE marca IS NOT NULL GROUP BY 2
UNION ALL SELECT 'competition', competition, count(*) FROM c WHERE competition IS NOT NULL GROUP BY 2
"""

# Count, distinct count, top value and its frequency of each text column.
CATEGORICAL_SUMMARY_SQL = f"""
WITH c AS {_CLEAN},
f AS ({TEXT_FREQUENCIES_SQL.replace(f"WITH c AS {_CLEAN}", "")})
SELECT column_name, CAST(sum(frequency) AS BIGINT) AS count, count(*) AS n_unique,
       arg_min(value, (-frequency, value)) AS top, max(frequency) AS freq
FROM f GROUP BY column_name
"""

# Number of consolidated keywords sharing each keyword's brand.
MARCA_FREQUENCY_SQL = f"""
WITH c AS {_CLEAN}
SELECT keyword, CASE WHEN marca IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY marca) END AS marca_freq_enc FROM c
"""

# User ordinal code of each keyword's competition level (0 when unmapped).
COMPETITION_CODES_SQL = f"""
WITH c AS {_CLEAN},
o AS (SELECT DISTINCT value, code FROM ordinal_codes WHERE column_name = 'competition')
SELECT c.keyword, CASE WHEN c.competition IS NULL THEN NULL ELSE CAST(coalesce(o.code, 0) AS BIGINT) END AS competition_num
FROM c LEFT JOIN o ON o.value = c.competition
"""

# Keywords per ordinal competition code.
ORDINAL_COUNTS_SQL = f"""
SELECT competition_num, count(*) AS n_keywords FROM ({COMPETITION_CODES_SQL})
WHERE competition_num IS NOT NULL GROUP BY 1
"""

# Converted high bid minus converted low bid per keyword.
BID_SPREAD_SQL = f"""
SELECT keyword, top_of_page_bid_high_usd - top_of_page_bid_low_usd AS bid_spread FROM {_CLEAN}
"""

_CORE = (
    "avg_monthly_searches",
    "competition_indexed_value",
    "top_of_page_bid_low_usd",
    "top_of_page_bid_high_usd",
    "three_month_change_proportion",
    "yoy_change_proportion",
)

# Pearson correlation of every ordered pair of core metrics.
PEARSON_SQL = (
    f"WITH c AS {_CLEAN} "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, "
        + (
            f"CASE WHEN count({a}) >= 2 AND stddev_pop({a}) > 0 THEN 1.0 END"
            if a == b
            else f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
        )
        + " AS corr FROM c"
        for a in _CORE
        for b in _CORE
    )
)

# Length in code points and whitespace-separated word count of every keyword.
KEYWORD_TEXT_SQL = f"""
SELECT keyword, CAST(length(keyword) AS INTEGER) AS keyword_length,
       CAST(len(regexp_extract_all(keyword, '[^\\s\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+')) AS INTEGER) AS keyword_words
FROM {_CLEAN}
"""

# One-hot competition flags per keyword, long form.
COMPETITION_ONE_HOT_SQL = f"""
WITH c AS {_CLEAN}, v AS (SELECT DISTINCT competition AS value FROM c WHERE competition IS NOT NULL)
SELECT c.keyword, 'competition_' || v.value AS indicator, coalesce(c.competition = v.value, false) AS flag
FROM c, v
"""

# First header of each export matching 'Keyword' after strip and lower-case.
KEYWORD_COLUMN_SQL = f"""
WITH h AS (SELECT export_id, unnest(raw_headers) AS raw_header, generate_subscripts(raw_headers, 1) AS pos FROM keyword_exports),
m AS (SELECT export_id, arg_min(raw_header, pos) AS matched, CAST(min(pos) AS INTEGER) AS position
      FROM h WHERE lower({_strip('raw_header')}) = 'keyword' GROUP BY 1)
SELECT e.export_id, m.matched, m.position FROM keyword_exports e LEFT JOIN m USING (export_id)
"""

# Unioned schema of the kept exports.
HEADER_UNION_SQL = f"""
WITH k AS (SELECT * FROM ({BRAND_KEY_SQL}) WHERE NOT superseded), h AS ({HEADER_NORMALIZE_SQL})
SELECT normalized, count(DISTINCT h.export_id) AS n_files,
       arg_min(k.file_pos, (k.file_pos, h.position)) AS first_file_pos,
       arg_min(h.position, (k.file_pos, h.position)) AS first_position
FROM h JOIN k USING (export_id) GROUP BY normalized
"""

# Enriched numeric columns that a weight set may name (the monthly mean and
# one-hot flags are left out: no weight set of the shared tables names them).
_SCORABLE = (
    "avg_monthly_searches", "competition_indexed_value", "top_of_page_bid_low_range",
    "top_of_page_bid_high_range", "top_of_page_bid_low_usd", "top_of_page_bid_high_usd",
    "three_month_change_proportion", "yoy_change_proportion", "competition_num",
    "keyword_length", "keyword_words", "marca_freq_enc",
)

# Every keyword scored under every valid weight set.
WEIGHTED_SCORES_SQL = f"""
WITH c AS {_CLEAN},
o AS (SELECT DISTINCT value, code FROM ordinal_codes WHERE column_name = 'competition'),
e AS (SELECT c.*,
             CASE WHEN c.competition IS NULL THEN NULL ELSE CAST(coalesce(o.code, 0) AS DOUBLE) END AS competition_num,
             CAST(length(c.keyword) AS DOUBLE) AS keyword_length,
             CAST(len(regexp_extract_all(c.keyword, '[^\\s\\x{{0085}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+')) AS DOUBLE) AS keyword_words,
             CAST(count(*) OVER (PARTITION BY c.marca) AS DOUBLE) AS marca_freq_enc
      FROM c LEFT JOIN o ON o.value = c.competition),
l AS ({" UNION ALL ".join(f"SELECT keyword, '{x}' AS column_name, CAST({x} AS DOUBLE) AS x FROM e" for x in _SCORABLE)}),
b AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM l GROUP BY 1),
s AS (SELECT keyword, column_name, CASE WHEN hi = lo THEN (CASE WHEN x IS NOT NULL THEN 0.0 END) ELSE (x - lo) / (hi - lo) END AS s
      FROM l JOIN b USING (column_name)),
w AS (SELECT DISTINCT weight_set_id, score_name, column_name, weight, inverted FROM score_weights),
v AS (SELECT weight_set_id FROM w GROUP BY 1
      HAVING bool_and(column_name IN ({", ".join(f"'{x}'" for x in _SCORABLE)}))
         AND bool_and(weight BETWEEN 1 AND 100) AND abs(sum(weight) - 100) <= 1e-6
         AND count(DISTINCT score_name) = 1),
t AS (SELECT s.keyword, w.weight_set_id, min(w.score_name) AS score_name,
             sum(w.weight / 100.0 * CASE WHEN w.inverted THEN 1 - s.s ELSE s.s END) AS total,
             count(*) AS n, count(s.s) AS present
      FROM w JOIN v USING (weight_set_id) JOIN s ON s.column_name = w.column_name
      GROUP BY 1, 2)
SELECT keyword, weight_set_id, score_name, CASE WHEN present = n THEN total END AS score FROM t
"""

# The five best keywords per valid weight set.
SCORE_TOP5_SQL = f"""
SELECT weight_set_id, rank, keyword, score FROM (
  SELECT weight_set_id, CAST(row_number() OVER (PARTITION BY weight_set_id ORDER BY score DESC NULLS LAST, keyword) AS INTEGER) AS rank,
         keyword, score
  FROM ({WEIGHTED_SCORES_SQL}))
WHERE rank <= 5
"""

# Keyword volumes by month with growth against one and twelve months before.
MONTHLY_DEMAND_SQL = f"""
WITH k AS (SELECT export_id FROM ({BRAND_KEY_SQL}) WHERE NOT superseded),
l AS (SELECT DISTINCT ON (export_id, line_no) * FROM kw_export_lines JOIN k USING (export_id) ORDER BY export_id, line_no),
u AS (UNPIVOT (SELECT keyword, COLUMNS('searches_.*_\\d+') FROM l WHERE keyword IS NOT NULL)
      ON COLUMNS(* EXCLUDE keyword) INTO NAME name VALUE volume),
m AS (SELECT keyword, CAST(strptime(name, 'searches_%b_%Y') AS DATE) AS month, avg(volume) AS searches
      FROM u WHERE NOT isnan(volume) GROUP BY ALL)
SELECT m.keyword, m.month, m.searches,
       CASE WHEN p.searches <> 0 THEN m.searches / p.searches - 1 END AS month_change,
       CASE WHEN y.searches <> 0 THEN m.searches / y.searches - 1 END AS year_change,
       CASE WHEN avg(m.searches) OVER w <> 0 THEN m.searches / avg(m.searches) OVER w END AS season_index,
       row_number() OVER (PARTITION BY m.keyword ORDER BY m.searches DESC, m.month) = 1 AS peak
FROM m LEFT JOIN m p ON p.keyword = m.keyword AND p.month = m.month - INTERVAL 1 MONTH
       LEFT JOIN m y ON y.keyword = m.keyword AND y.month = m.month - INTERVAL 12 MONTH
WINDOW w AS (PARTITION BY m.keyword)
"""

# The twenty best terms that each brand lacks, by pairing every brand with every term.
BRAND_GAPS_SQL = f"""
WITH l AS (SELECT marca, avg_monthly_searches, {_strip(f"regexp_replace(lower(keyword), '{_WS}+', ' ', 'g')")} AS term
           FROM ({KEPT_LINES_SQL})),
t AS (SELECT term, count(DISTINCT marca) AS n_brands, avg(avg_monthly_searches) AS avg_monthly_searches
      FROM l WHERE term <> '' GROUP BY term),
g AS (SELECT b.marca, t.*, row_number() OVER (PARTITION BY b.marca
             ORDER BY n_brands DESC, avg_monthly_searches DESC NULLS LAST, term) AS rank
      FROM (SELECT DISTINCT marca FROM l) b CROSS JOIN t
      WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.marca = b.marca AND l.term = t.term))
SELECT marca, CAST(rank AS INTEGER) AS rank, term, n_brands, avg_monthly_searches FROM g WHERE rank <= 20
"""

# Keywords added, removed or changed by each upload of a brand against the one before.
UPLOAD_CHANGES_SQL = f"""
WITH h AS (SELECT export_id, marca, lag(export_id) OVER (PARTITION BY marca ORDER BY export_id) AS previous_id
           FROM ({BRAND_KEY_SQL})),
l AS (SELECT DISTINCT ON (export_id, line_no) * FROM kw_export_lines ORDER BY export_id, line_no),
m AS (SELECT export_id, keyword, avg({_nan_to_null('avg_monthly_searches')}) AS s,
             avg({_nan_to_null('top_of_page_bid_low_range')}) AS lo, avg({_nan_to_null('top_of_page_bid_high_range')}) AS hi
      FROM l WHERE keyword IS NOT NULL GROUP BY ALL),
a AS (SELECT h.*, keyword, s, lo, hi FROM h JOIN m USING (export_id) WHERE previous_id IS NOT NULL),
b AS (SELECT h.*, keyword, s, lo, hi FROM h JOIN m ON m.export_id = h.previous_id),
j AS (SELECT coalesce(a.export_id, b.export_id) AS export_id, coalesce(a.previous_id, b.previous_id) AS previous_id,
             coalesce(a.marca, b.marca) AS marca, coalesce(a.keyword, b.keyword) AS keyword,
             CASE WHEN b.keyword IS NULL THEN 'added' WHEN a.keyword IS NULL THEN 'removed'
                  WHEN (a.s IS NULL) <> (b.s IS NULL) OR (a.lo IS NULL) <> (b.lo IS NULL) OR (a.hi IS NULL) <> (b.hi IS NULL)
                       OR abs(a.s - b.s) > 1e-9 * greatest(abs(a.s), abs(b.s))
                       OR abs(a.lo - b.lo) > 1e-9 * greatest(abs(a.lo), abs(b.lo))
                       OR abs(a.hi - b.hi) > 1e-9 * greatest(abs(a.hi), abs(b.hi)) THEN 'changed' END AS change,
             b.s AS searches_before, a.s AS searches_after, b.lo AS bid_low_before, a.lo AS bid_low_after,
             b.hi AS bid_high_before, a.hi AS bid_high_after
      FROM a FULL JOIN b ON a.export_id = b.export_id AND a.keyword = b.keyword)
SELECT * FROM j WHERE change IS NOT NULL
"""
