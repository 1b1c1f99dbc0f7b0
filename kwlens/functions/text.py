"""Scalar text expressions, all JVM-side so they stay inside whole-stage codegen.

Java regular expressions with ``(?U)`` use Unicode classes, so tabs, no-break
spaces and other Unicode whitespace count as whitespace, as in Python's
``str.strip`` and ``str.split``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Anything that is neither a Unicode letter, digit, underscore nor whitespace.
_NON_WORD = r"(?U)[^\p{L}\p{N}_\s]"
# A plain decimal number: optional sign, digits, at most one decimal point.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_name(c: Column | str) -> Column:
    """Header cell to column name: strip, lower-case, delete non-word characters,
    then turn each whitespace character into ``_`` (runs are not collapsed)."""
    cleaned = F.regexp_replace(F.lower(strip_unicode(c)), _NON_WORD, "")
    return F.regexp_replace(cleaned, r"(?U)\s", "_")


def plain_number(c: Column | str) -> Column:
    """The double that a plain decimal number spells; null for any other text."""
    return F.when(_col(c).rlike(_PLAIN_NUMBER), _col(c).try_cast("double"))


def percent_to_proportion(c: Column | str) -> Column:
    """Percent text to a proportion: ``'12.5%'`` gives 0.125.

    Null, text containing the infinity sign and anything that is not a plain
    signed decimal after removing ``%`` and surrounding whitespace give null.
    """
    text = strip_unicode(F.regexp_replace(_col(c), "%", ""))
    ok = text.rlike(_PLAIN_NUMBER) & ~F.instr(_col(c), "∞").cast("boolean")
    return F.when(ok, text.try_cast("double") / F.lit(100.0))


def clean_label(c: Column | str, null_as: str | None = "nan") -> Column:
    """Categorical text cleaning: strip Unicode whitespace and lower-case.

    A null becomes the text ``null_as`` (``'nan'`` by default, as text rendering
    of a missing value gives); pass ``None`` to keep nulls.
    """
    src = _col(c)
    if null_as is not None:
        src = F.coalesce(src, F.lit(null_as))
    return F.lower(strip_unicode(src))


def char_length(c: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(c)).cast("int")


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters; empty text gives 0."""
    return F.regexp_count(_col(c), F.lit(r"(?U)\S+")).cast("int")


def brand_key(file_name: Column | str) -> Column:
    """Brand key of an export: ``df_`` + file name without its last extension,
    lower-cased, each space turned into ``_``."""
    stem = F.regexp_replace(_col(file_name), r"\.[^.]*$", "")
    return F.concat(F.lit("df_"), F.replace(F.lower(stem), F.lit(" "), F.lit("_")))


def python_list_text(arr: Column | str) -> Column:
    """Render an array of strings as its Python list text, e.g. ``['a', 'b']``.

    Each element is single-quoted; one containing a single quote and no double
    quote is double-quoted instead; backslashes are doubled. The three-way
    choice mirrors how Python's ``repr`` quotes a string.
    """

    def quote(x: Column) -> Column:
        esc = F.replace(x, F.lit("\\"), F.lit("\\\\"))
        has_single = F.instr(x, "'") > 0
        has_double = F.instr(x, '"') > 0
        single_quoted = F.concat(F.lit("'"), F.replace(esc, F.lit("'"), F.lit("\\'")), F.lit("'"))
        return (
            F.when(x.isNull(), F.lit("None"))
            .when(has_single & ~has_double, F.concat(F.lit('"'), esc, F.lit('"')))
            .otherwise(single_quoted)
        )

    a = _col(arr)
    return F.when(a.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(a, quote), ", "), F.lit("]")))
