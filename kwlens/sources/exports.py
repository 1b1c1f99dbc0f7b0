"""Keyword-planner exports as uploaded: file catalogue and data lines.

Two tables describe a batch of uploads: ``keyword_exports`` (one row per file,
with its encoding, preamble and raw header cells) and ``kw_export_lines`` (one
row per data line, already split into columns). This module decides which files
are readable, derives each file's brand key, normalises headers and produces
the raw line table the cleaning jobs start from.

Every operator is a DataFrame transformation. Lines are joined to the file
catalogue on ``export_id``; the catalogue is small next to the lines, so the
adaptive planner turns that join into a broadcast behind its size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlens.functions.text import brand_key, normalize_name, python_list_text, strip_unicode
from kwlens.operators.stats import dense_ranks
from kwlens.session import stored

# Columns of the line table that identify a line rather than hold a value.
LINE_ID_COLUMNS = ("export_id", "line_no", "ingested_at")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def line_value_columns(lines: DataFrame) -> list[str]:
    """Value columns of the line table, in table order."""
    return [c for c in lines.columns if c not in LINE_ID_COLUMNS]


def normalize_headers(exports: DataFrame) -> DataFrame:
    """One row per export and non-blank header position with its normalised name.

    Blank headers and headers containing ``Unnamed`` are dropped, as a CSV
    reader names blank header cells ``Unnamed: n``.
    Columns: export_id, position (1-based), raw_header, normalized.
    """
    cells = exports.select("export_id", F.posexplode("raw_headers").alias("pos", "raw_header"))
    keep = (
        cells.raw_header.isNotNull()
        & (strip_unicode("raw_header") != "")
        & ~F.col("raw_header").contains("Unnamed")
    )
    return cells.where(keep).select(
        "export_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_header",
        normalize_name("raw_header").alias("normalized"),
    )


def resolve_column(exports: DataFrame, target: str = "Keyword") -> DataFrame:
    """First raw header per export whose stripped, lower-cased text equals the
    lower-cased target (the target itself is not stripped).

    Columns: export_id, matched, position (null when nothing matches).
    """
    cells = exports.select("export_id", F.posexplode_outer("raw_headers").alias("pos", "raw_header"))
    hit = F.lower(strip_unicode("raw_header")) == F.lit(target.lower())
    first = cells.where(hit).groupBy("export_id").agg(
        F.min_by(F.struct("raw_header", "pos"), F.col("pos")).alias("m")
    )
    return (
        exports.select("export_id")
        .join(first, "export_id", "left")
        .select(
            "export_id",
            F.col("m.raw_header").alias("matched"),
            (F.col("m.pos") + 1).cast("int").alias("position"),
        )
    )


def readability(exports: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Split exports into readable and quarantined files.

    A file is readable when its encoding is a UTF-16 variant and its normalised
    headers contain ``keyword``. ``reason`` names the first failed test.
    With ``lines`` given, ``n_lines`` counts the distinct line numbers of each
    export (repeated deliveries once).
    Columns: export_id, readable, reason, n_lines.
    """
    has_kw = (
        normalize_headers(exports)
        .where(F.col("normalized") == "keyword")
        .select("export_id")
        .distinct()
        .withColumn("has_keyword", F.lit(True))
    )
    enc_ok = F.coalesce(
        F.replace(F.lower("encoding"), F.lit("-"), F.lit("")).startswith("utf16"), F.lit(False)
    )
    out = exports.select("export_id", enc_ok.alias("enc_ok")).join(has_kw, "export_id", "left")
    kw_ok = F.coalesce("has_keyword", F.lit(False))
    out = out.select(
        "export_id",
        (F.col("enc_ok") & kw_ok).alias("readable"),
        F.when(~F.col("enc_ok"), "encoding").when(~kw_ok, "no_keyword_column").alias("reason"),
    )
    if lines is None:
        return out
    counts = lines.groupBy("export_id").agg(F.count_distinct("line_no").alias("n_lines"))
    return out.join(counts, "export_id", "left").select(
        "export_id", "readable", "reason", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")
    )


def brand_keys(exports: DataFrame, readable: DataFrame | None = None) -> DataFrame:
    """Brand key per readable export, whether a later upload replaces it, and
    the file position used for line order.

    ``file_pos`` is the dense rank of the first upload of the brand key, so
    the brand's latest file inherits the position of its first upload.
    Per-brand bounds come from a grouped aggregate (partial aggregation keeps
    a brand with many uploads cheap) and the dense rank from the distributed
    rank table, so no window gathers the catalogue into one task.
    Columns: export_id, marca, superseded, file_pos.
    """
    readable = readable if readable is not None else readability(exports)
    files = exports.join(readable.where("readable").select("export_id"), "export_id").select(
        "export_id", brand_key("file_name").alias("marca")
    )
    bounds = files.groupBy("marca").agg(
        F.max("export_id").alias("last_id"), F.min("export_id").alias("first_id")
    )
    pos = dense_ranks(bounds, "first_id").withColumnRenamed("dense_rank", "file_pos")
    return files.join(bounds, "marca").join(pos, "first_id").select(
        "export_id",
        "marca",
        (F.col("export_id") < F.col("last_id")).alias("superseded"),
        "file_pos",
    )


def kept_exports(exports: DataFrame) -> DataFrame:
    """Readable exports that no later upload of the same brand replaces.

    Columns: export_id, marca, file_pos.
    """
    return brand_keys(exports).where(~F.col("superseded")).select("export_id", "marca", "file_pos")


def union_schema(exports: DataFrame) -> DataFrame:
    """Unioned schema of the kept exports: each normalised column, how many
    files carry it and the first (file_pos, position) where it appears.

    Columns: normalized, n_files, first_file_pos, first_position.
    """
    heads = normalize_headers(exports).join(kept_exports(exports), "export_id")
    first = F.min(F.struct("file_pos", "position"))
    return heads.groupBy("normalized").agg(
        F.count_distinct("export_id").alias("n_files"), first.alias("f")
    ).select(
        "normalized",
        F.col("n_files").cast("long").alias("n_files"),
        F.col("f.file_pos").alias("first_file_pos"),
        F.col("f.position").alias("first_position"),
    )


def stringify_lists(exports: DataFrame) -> DataFrame:
    """Render every array-of-string column as its Python list text; other
    columns are unchanged."""
    cols = []
    for field in exports.schema.fields:
        if field.dataType.typeName() == "array":
            cols.append(python_list_text(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return exports.select(*cols)


def ingest_lines(exports: DataFrame, lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw line table of the kept exports.

    One row per distinct (export_id, line_no) of kept files, tagged with the
    brand key ``marca`` and ``file_pos``; line order is (file_pos, line_no).
    Value columns keep their raw values, null keywords included. NaN doubles
    become null so that means and medians skip them.

    Plan: the kept-file list is worked out once and stored, so the planner knows
    its size and broadcasts it to the lines when small, which then stay where
    they are; repeated deliveries, which are exact copies, are removed by a
    hash aggregate over the whole line (codegen, map-side partial
    aggregation). Its shuffle hashes every column of the line, so it spreads
    evenly whatever the keyword distribution. With ``columns``, only those
    value columns are read and de-duplicated (copies agree on every column).
    """
    kept = stored(kept_exports(exports), "kept_exports")
    values = [c for c in line_value_columns(lines) if columns is None or c in columns]
    typed = []
    for field in lines.schema.fields:
        if field.name not in values:
            continue
        if field.dataType.typeName() in ("double", "float"):
            c = F.col(field.name).cast("double")
            typed.append(F.when(~F.isnan(c), c).alias(field.name))
        else:
            typed.append(F.col(field.name))
    joined = lines.join(kept, "export_id").select("export_id", "line_no", "file_pos", "marca", *typed)
    return joined.distinct()
