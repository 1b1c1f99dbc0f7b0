"""Finds personal data in texts, also where it is written to escape plain patterns.

A text is read twice: as it is, and in a plain form in which letters that only look Latin are Latin,
invisible characters are gone, spelled digits are digits, and "(at)" and "dot" are the signs they
stand for. Every change remembers where it came from, so spans found in the plain form are given
as places in the text itself.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from kwlens.llm.text import whole

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches of numbers begin where a run of digits begins; looking there only keeps long runs cheap.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
LONG_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGITS = re.compile(r"[^0-9]+")
NAME = re.compile(r"\w+")

# Cyrillic and Greek letters, and the Latin letters that they look like.
LOOKALIKES = dict(zip("авеікмнорстухјѕһԁАВЕІКМНОРСТУХЈЅ", "abeikmhopctyxjshdABEIKMHOPCTYXJS")) | dict(
    zip("αινορυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopuxABEZHIKMNOPTYX")
)
# Full-width forms of ASCII, dashes, and spaces that do not break lines.
LOOKALIKES |= {chr(0xFEE0 + code): chr(code) for code in range(0x21, 0x7F)}
LOOKALIKES |= dict.fromkeys("\u2010\u2011\u2012\u2013\u2212", "-") | dict.fromkeys("\u00a0\u2007\u202f", " ")
# Soft hyphen, zero-width space, non-joiner and joiner, word joiner, byte order mark.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Digits from nought to nine in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
SPELLED = {name: str(digit) for names in DIGIT_NAMES for digit, name in enumerate(names.split())}
SPELLED |= {"oh": "0", "plus": "+", "dot": ".", "point": ".", "punkt": ".", "punto": "."}
DIGIT = "|".join(name for name, sign in SPELLED.items() if sign.isdigit())
DOT = "|".join(name for name, sign in SPELLED.items() if sign == ".")
# Two spelled digits or more; a lone one is an ordinary word.
NUMBER = rf"(?:{DIGIT})(?:(?:[ ,-]{{1,2}}| (?:{DOT}) )(?:{DIGIT})\b)+"
BRACKETED = rf"[(\[{{<] ?(?:at|{DOT}) ?[)\]}}>]"
# Last parts of addresses written in words.
ENDINGS = "com org net edu gov info io eu de fr es uk us ca".split()
FOLD = str.maketrans(LOOKALIKES)
ODD_CHARACTER = re.compile(f"[{INVISIBLE}{re.escape(''.join(LOOKALIKES))}]")
# What a disguise other than odd characters holds, in lower case.
HINTS = re.compile(NUMBER), re.compile(BRACKETED), re.compile("[a-z0-9] dot [a-z0-9]")
DISGUISE = re.compile(
    rf"(?P<hidden>[{INVISIBLE}]+)|(?P<sign> ?{BRACKETED} ?)|(?<=[a-z0-9]) (?P<word>at|dot) (?=[a-z0-9])|\b(?P<number>(?:plus )?{NUMBER})",
    re.IGNORECASE,
)
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()).add("plain", BooleanType()))


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, in time proportional to the text."""
    end, after, at = 0, 0, text.find("@")
    while at >= 0:
        low = max(end, after)
        start = low + len(text[low:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        after = at + 1
        at = text.find("@", after)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data written openly, as (place of its kind in ``KINDS``, start, end) in order."""
    found = [(0, *span) for span in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((1, *m.span()))
    for m in LONG_NUMBER.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NO_DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        for m in DIALLED.finditer(text):
            if 8 <= len(NO_DIGITS.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


class PlainForm:
    """A text in plain form (``text``), with the way back to the places of its characters.

    The plain form is made of pieces: where each begins in it, which part of the original it stands
    for, and how it was changed, if it was.
    """

    def __init__(self, original: str):
        # Character for character, so places stay.
        folded = original.translate(FOLD)
        out, self.begins, self.parts, self.size = [], [], [], 0

        def add(piece: str, start: int, end: int, change: str = "") -> None:
            self.begins.append(self.size)
            self.parts.append((start, end, change))
            out.append(piece)
            self.size += len(piece)

        done = 0
        for m in DISGUISE.finditer(folded):
            add(folded[done : m.start()], done, m.start())
            if m["number"]:
                for name in NAME.finditer(folded, *m.span("number")):
                    add(SPELLED[name[0].lower()], *name.span(), "spelled")
            elif m["hidden"]:
                add("", *m.span(), "hidden")
            else:
                add("@" if "at" in m[0].lower() else ".", *m.span(), f"word {m['word'].lower()}" if m["word"] else "sign")
            done = m.end()
        add(folded[done:], done, len(folded))
        self.text = "".join(out)

    def origin(self, start: int, end: int) -> tuple[int, int, set[str]]:
        """The span of the original behind a span of the plain form, and the changes within it."""
        first, last = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        begin, _, changed = self.parts[first]
        stop = self.parts[last][1] if self.parts[last][2] else self.parts[last][0] + end - self.begins[last]
        changes = {change for _, _, change in self.parts[first : last + 1]} - {""}
        return begin if changed else begin + start - self.begins[first], stop, changes


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data that shows only in the plain form, as :func:`plain_spans` gives it."""
    lower = text.lower()
    if not any(hint.search(lower) for hint in HINTS) and (text.isascii() or not ODD_CHARACTER.search(text)):
        return []
    form, found = PlainForm(text), []
    for kind, start, end in plain_spans(form.text):
        begin, stop, changes = form.origin(start, end)
        # "at" and "dot" are words too: they stand for signs only together, in addresses that end like one.
        if "word at" in changes and not changes & {"word dot", "sign"}:
            continue
        if kind == 0 and changes & {"word at", "word dot"} and form.text[start:end].lower().rpartition(".")[2] not in ENDINGS:
            continue
        if text[begin:stop] != form.text[start:end]:
            found.append((kind, begin, stop))
    return found


@F.pandas_udf(SPANS)
def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    def spans(text: str) -> list[dict]:
        plain = set(plain_spans(text))
        every = sorted(plain.union(disguised_spans(text)))
        return [{"kind": KINDS[k], "start": start, "end": end, "plain": (k, start, end) in plain} for k, start, end in every]

    for batch in texts:
        yield batch.map(spans)


def with_personal_data(docs: DataFrame, text: str = "text", found: str = "personal") -> DataFrame:
    """``docs`` with the places of e-mail and IP addresses, card and phone numbers in column ``found``.

    Spans go by kind in that order, then by start; they count characters from 0 and leave out the
    end. ``plain`` tells those that are written openly from those in disguise. Spans of one kind
    may overlap only where a disguised one holds part of an open one. Null and empty texts have
    none. A column named ``found`` is replaced; rows and other columns stay as they are.
    """
    return docs.withColumn(found, find(whole(text)))


def document_personal_data(spark, base_dir: str) -> DataFrame:
    """Personal data in each document: counts of what is written openly by kind, and all spans as ``kind:start:end``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    spans = with_personal_data(docs).select("doc_id", "personal")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["plain"] & (s["kind"] == kind))).cast("long")

    return spans.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.filter("personal", lambda s: s["plain"])), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
    )
