"""Column expressions shared by the training-data operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlens.session import new_output_dir

# Words are runs of anything but these: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[\x20\x09-\x0D]+"


def whole(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a text without words."""
    return F.array_remove(F.split(text, WHITESPACE), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def settled(df: DataFrame) -> DataFrame:
    """The rows computed once, written to the shared working folder and read again, free of their lineage.

    Unlike a checkpoint, a table has a known size, so that Spark can tell whether to broadcast it.
    """
    folder = new_output_dir(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
