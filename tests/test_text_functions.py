from pyspark.sql import functions as F

from kwlens.functions.text import (
    brand_key,
    char_length,
    clean_label,
    normalize_name,
    percent_to_proportion,
    python_list_text,
    word_count,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_percent_to_proportion(spark):
    vals = ["12.5%", " -90 %", "50", "+∞%", "∞", "--", "1,5%", "5d", "", None, "0%", "-100%", "+3%", "nan", "1_0"]
    got = one_col(spark, vals, percent_to_proportion)
    assert got[:3] == [0.125, -0.9, 0.5]
    assert got[3:10] == [None] * 7
    assert got[10:13] == [0.0, -1.0, 0.03]
    assert got[13:] == [None, None]


def test_clean_label(spark):
    got = one_col(spark, [" High ", "HIGH", "high", "\tLow ", None, "very  high"], clean_label)
    assert got == ["high", "high", "high", "low", "nan", "very  high"]


def test_normalize_name(spark):
    got = one_col(spark, [" Avg. monthly searches ", "Año - Mes", "Searches: Jan 2025", "Competition (indexed value)", "In account?"], normalize_name)
    assert got == ["avg_monthly_searches", "año__mes", "searches_jan_2025", "competition_indexed_value", "in_account"]


def test_length_and_words(spark):
    vals = ["red  shoes", "ñ😀", "", "a\tb c", " lead"]
    assert one_col(spark, vals, char_length) == [10, 2, 0, 5, 5]
    assert one_col(spark, vals, word_count) == [2, 1, 0, 3, 1]


def test_brand_key(spark):
    got = one_col(spark, ["Brand A.csv", "b.CSV", "Río Claro 1.csv", "x.y.csv", "Rayo 100% 5.csv"], brand_key)
    assert got == ["df_brand_a", "df_b", "df_río_claro_1", "df_x.y", "df_rayo_100%_5"]


def test_python_list_text(spark):
    df = spark.createDataFrame(
        [(["Keyword", "Currency"],), ([],), (["it's", 'say "hi"', "a\\b", "both ' \""],), (None,)],
        "c array<string>",
    )
    got = [r[0] for r in df.select(python_list_text("c")).collect()]
    expected = [repr(["Keyword", "Currency"]), "[]", repr(["it's", 'say "hi"', "a\\b", "both ' \""]), None]
    assert got == expected
