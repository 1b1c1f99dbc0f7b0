"""Feature operators over the consolidated keyword table.

Encodings, text features, row-wise composites, min-max scaling, weighted scores
and top-k. Column statistics (min, max, distinct values, frequencies) come from
one aggregate each and reach the driver only when their size is bounded by the
number of columns or by an explicit category cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from kwlens.functions.text import char_length, word_count

# Largest number of distinct values one-hot encoding turns into columns.
MAX_ONE_HOT_VALUES = 1000


def classify_columns(df: DataFrame, threshold: float = 0.1, force_text: Sequence[str] = ("keyword",)) -> DataFrame:
    """Role of each column: numeric, categorical or free text.

    A text column is categorical when distinct non-null values / max(rows, 1)
    is strictly below ``threshold``; ``force_text`` columns are always text.
    Boolean columns get no role. Distinct counts come from one grouped count
    over (column, value) pairs, which shuffles each distinct pair once instead
    of expanding the rows once per column.
    Columns: column_name, role, n_distinct.
    """
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, BooleanType)]
    nums = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    texts = [f.name for f in fields if isinstance(f.dataType, StringType)]
    n_rows = df.count()
    distinct = {}
    for cols, cast in ((nums, "double"), (texts, "string")):
        if not cols:
            continue
        long_df = df.select(*[F.col(c).cast(cast).alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
        pairs = long_df.where(F.col("value").isNotNull()).select("column_name", "value").distinct()
        for r in pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect():
            distinct[r["column_name"]] = int(r["n"])
    rows = []
    for f in fields:
        nd = distinct.get(f.name, 0)
        if isinstance(f.dataType, NumericType):
            rows.append((f.name, "numeric", nd))
        elif isinstance(f.dataType, StringType):
            ratio = nd / max(n_rows, 1)
            role = "text" if f.name in force_text or ratio >= threshold else "categorical"
            rows.append((f.name, role, nd))
    return df.sparkSession.createDataFrame(rows, "column_name string, role string, n_distinct bigint")


def distinct_first_seen(df: DataFrame, columns: Sequence[str], order: str = "keyword") -> DataFrame:
    """Distinct non-null values of each column with the 1-based position of the
    first row holding them, rows ordered by ``order``.

    Row positions come from the distributed rank table of ``order`` (assumed
    unique), so no window gathers the table into one task.
    Columns: column_name, value, first_row.
    """
    from kwlens.operators.stats import value_ranks

    pos = value_ranks(df.select(F.lit(0).alias("_s"), F.col(order)), ["_s"], order).select(
        order, (F.col("cum_before") + 1).alias("_row")
    )
    long_df = df.select(order, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [order], list(columns), "column_name", "value"
    )
    return (
        long_df.where(F.col("value").isNotNull())
        .join(pos, order)
        .groupBy("column_name", "value")
        .agg(F.min("_row").cast("long").alias("first_row"))
    )


def one_hot_values(df: DataFrame, column: str, cap: int = MAX_ONE_HOT_VALUES) -> list[str]:
    """Sorted distinct non-null values of a column, refusing more than ``cap``."""
    values = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().limit(cap + 1).collect()]
    if len(values) > cap:
        raise ValueError(f"{column} has more than {cap} distinct values; one-hot encoding refused")
    lowered = {}
    for v in values:
        key = f"{column}_{v}".lower()
        if key in lowered and lowered[key] != v:
            raise ValueError(f"one-hot columns for {column} would differ only by case: {lowered[key]!r}, {v!r}")
        lowered[key] = v
    return sorted(values)


def one_hot(df: DataFrame, column: str, values: Sequence[str] | None = None) -> DataFrame:
    """Add one boolean ``<column>_<value>`` per distinct value; null gives all
    false. The source column stays."""
    values = list(values) if values is not None else one_hot_values(df, column)
    return df.withColumns(
        {f"{column}_{v}": F.coalesce(F.col(column) == F.lit(v), F.lit(False)) for v in values}
    )


def one_hot_long(df: DataFrame, column: str, key: str = "keyword") -> DataFrame:
    """One-hot flags in long form: one row per key and distinct value, for any number of values.

    Columns: key, indicator, flag.
    """
    values = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return df.select(key, column).join(values).select(
        key,
        F.concat(F.lit(f"{column}_"), F.col("_v")).alias("indicator"),
        F.coalesce(F.col(column) == F.col("_v"), F.lit(False)).alias("flag"),
    )


def frequency_encode(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Add ``<column>_freq_enc``: how many rows share the value; null stays null.

    The counts are a grouped aggregate joined back on the value; the adaptive
    planner broadcasts them when the number of distinct values is small.
    """
    name = name or f"{column}_freq_enc"
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("long").alias(name))
    return df.join(counts, column, "left").select(*df.columns, name)


def ordinal_encode(df: DataFrame, column: str, codes: dict[str, int], name: str | None = None) -> DataFrame:
    """Add ``<column>_num`` from a user map of value to integer code.

    Unmapped non-null values get 0; null stays null. The map is a literal.
    """
    name = name or f"{column}_num"
    if codes:
        mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(int(v)))])
        code = F.coalesce(F.try_element_at(mapping, F.col(column)), F.lit(0))
    else:
        code = F.lit(0)
    return df.withColumn(name, F.when(F.col(column).isNotNull(), code.cast("long")))


def ordinal_codes_for(codes_df: DataFrame, column: str) -> dict[str, int]:
    """The user's ordinal codes for one column (a small parameter table)."""
    rows = codes_df.where(F.col("column_name") == column).select("value", "code").distinct().collect()
    return {r["value"]: int(r["code"]) for r in rows}


def text_features(df: DataFrame, columns: Sequence[str], null_as: str | None = None) -> DataFrame:
    """Add ``<c>_length`` (code points) and ``<c>_words`` (whitespace-separated runs)."""
    out = {}
    for c in columns:
        src = F.coalesce(F.col(c), F.lit(null_as)) if null_as is not None else F.col(c)
        out[f"{c}_length"] = char_length(src)
        out[f"{c}_words"] = word_count(src)
    return df.withColumns(out)


def _values(columns: Sequence[str]):
    return F.array_compact(F.array(*[F.col(c).cast("double") for c in columns]))


def row_mean(columns: Sequence[str]):
    """Mean of a row's non-null values; null when all are null."""
    vals = _values(columns)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(vals) > 0, total / F.size(vals))


def row_median(columns: Sequence[str]):
    """Median of a row's non-null values (mean of the middle two when even)."""
    vals = F.array_sort(_values(columns))
    n = F.size(vals)
    lo = F.get(vals, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(vals, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / 2.0)


def row_mode(columns: Sequence[str]):
    """Most frequent non-null value of a row, the smallest on a tie."""
    vals = _values(columns)
    scored = F.transform(
        vals,
        lambda x: F.struct(
            F.size(F.filter(vals, lambda y: y == x)).alias("c"), (-x).alias("neg")
        ),
    )
    best = F.array_max(scored)
    return F.when(F.size(vals) > 0, -best["neg"])


def row_spread(a: str, b: str):
    """Signed difference a − b; null when either is null."""
    return F.col(a).cast("double") - F.col(b).cast("double")


def composite(df: DataFrame, method: str, columns: Sequence[str], name: str) -> DataFrame:
    """Add a row-wise composite column named ``name`` (overwriting one of that name).

    ``method`` is one of mean, median, mode, spread; spread takes exactly two columns.
    """
    if not columns:
        raise ValueError("a composite needs at least one column")
    if method == "mean":
        expr = row_mean(columns)
    elif method == "median":
        expr = row_median(columns)
    elif method == "mode":
        expr = row_mode(columns)
    elif method == "spread":
        if len(columns) != 2:
            raise ValueError("a spread takes exactly two columns")
        expr = row_spread(*columns)
    else:
        raise ValueError(f"unknown composite method {method!r}")
    return df.withColumn(name, expr)


def numeric_columns(df: DataFrame, include_bool: bool = True, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns in schema order, booleans included when asked."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, NumericType) or (include_bool and isinstance(f.dataType, BooleanType)):
            out.append(f.name)
    return out


def minmax_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """(min, max) of each column over non-null values, in one aggregate."""
    if not columns:
        return {}
    exprs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        exprs += [F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    row = df.agg(*exprs).first()
    return {c: (row[f"_lo{i}"], row[f"_hi{i}"]) for i, c in enumerate(columns)}


def scaled_expr(c: str, lo, hi):
    """(x − min) / (max − min); 0 for a constant column; null stays null."""
    x = F.col(c).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def minmax_scale(df: DataFrame, columns: Sequence[str] | None = None, suffix: str = "") -> DataFrame:
    """Min-max scale the given (default: all numeric and boolean) columns.

    With an empty ``suffix`` columns are replaced, else ``<c><suffix>`` is added.
    Bounds are one aggregate whose two numbers per column are inlined.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    bounds = minmax_bounds(df, columns)
    return df.withColumns({f"{c}{suffix}": scaled_expr(c, *bounds[c]) for c in columns})


def validate_weight_sets(weights: DataFrame, available: Sequence[str]) -> tuple[dict, list[tuple]]:
    """Split user weight sets into valid sets and rejections.

    A set is valid when every column exists, each weight is 1 to 100 and the
    weights total 100 within 1e-6. Returns ({set_id: (score_name,
    [(column, weight, inverted), ...])}, [(set_id, score_name, reason), ...]).
    The weight table is a small user parameter table.
    """
    rows = weights.select("weight_set_id", "score_name", "column_name", "weight", "inverted").distinct().collect()
    sets: dict[int, dict] = {}
    for r in rows:
        s = sets.setdefault(int(r["weight_set_id"]), {"names": set(), "items": []})
        s["names"].add(r["score_name"])
        s["items"].append((r["column_name"], float(r["weight"]), bool(r["inverted"])))
    valid, rejected = {}, []
    avail = set(available)
    for sid in sorted(sets):
        s = sets[sid]
        name = sorted(s["names"])[0]
        items = sorted(s["items"])
        missing = [c for c, _, _ in items if c not in avail]
        if len(s["names"]) > 1:
            rejected.append((sid, name, "several score names"))
        elif missing:
            rejected.append((sid, name, f"unknown column: {', '.join(missing)}"))
        elif any(w < 1 or w > 100 for _, w, _ in items):
            rejected.append((sid, name, "weight outside 1..100"))
        elif abs(sum(w for _, w, _ in items) - 100.0) > 1e-6:
            rejected.append((sid, name, f"weights total {sum(w for _, w, _ in items):g}, not 100"))
        else:
            valid[sid] = (name, items)
    return valid, rejected


def weighted_score_expr(items, scaled_name=lambda c: c):
    """Σ weight/100 × s, with s = 1 − scaled for inverted columns; any null
    makes the score null."""
    total = None
    for c, w, inv in items:
        s = F.col(scaled_name(c))
        comp = (F.lit(1.0) - s) if inv else s
        term = comp * F.lit(w / 100.0)
        total = term if total is None else total + term
    return total


def top_k(df: DataFrame, score: str, k: int = 5, key: str = "keyword", partition: Sequence[str] = ()) -> DataFrame:
    """The ``k`` best rows by score (nulls last, ties by key ascending).

    Without ``partition`` this plans as a TakeOrderedAndProject (a bounded heap
    per task). Per partition it keeps ranks 1..k with a window partitioned by
    the given columns, e.g. one per weight set.
    Adds ``rank`` (1-based).
    """
    order = [F.col(score).desc_nulls_last(), F.col(key).asc()]
    if not partition:
        rows = df.orderBy(*order).limit(k)
        return rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
