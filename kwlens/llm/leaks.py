"""Benchmark decontamination by pigeonhole edit matching.

A test item of n characters may differ from its copy in a document by a share of n edits. Cut into
one piece more than that budget, at least one piece must stand unchanged in the copy. So all
pieces are looked up at once, and around each hit the whole item is verified by edit distance.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Edits allowed per character of an item.
EDIT_SHARE = 0.05
# Items from this length on may always have one edit; shorter ones are too common to tell a leak from chance.
MIN_EDITED_CHARS = 20
# Characters of test items searched for in one pass over the documents.
BLOCK_CHARS = 20_000_000

SPANS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"
WORD = re.compile(r"\w+")


def plain(text: str) -> str:
    """Lower-case words with single spaces, so that case, punctuation and layout do not matter."""
    return " ".join(WORD.findall(text.lower()))


def edit_budget(item: str) -> int:
    return max(1, int(len(item) * EDIT_SHARE)) if len(item) >= MIN_EDITED_CHARS else 0


def pieces(item: str) -> list[tuple[int, str]]:
    """An item cut evenly into one piece more than it may have edits, with their places."""
    n = edit_budget(item) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(masks: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """Fewest edits from a pattern to any stretch of ``text``, and where that stretch ends.

    Myers' bit-parallel recurrence: the differences down one column of the edit table are kept as
    bits of two integers, ``plus`` and ``minus``, and move on by one character in a few operations.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best, best_end = full, 0, size, size, 0
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | minus
        equal = ((((equal & plus) + plus) ^ plus) | equal) & full
        rise, fall = (minus | ~(equal | plus)) & full, plus & equal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        plus, minus = (fall | ~(vertical | rise)) & full, rise & vertical
        if score <= best:
            best, best_end = score, end
    return best, best_end


class Matcher:
    """Finds test items in texts. ``items`` are pairs of an id and a text; empty ones never match."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, p) for i, t in items if (p := plain(t or ""))]
        self.words = [set(item.split()) for _, item in self.items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(self.items):
            for at, piece in pieces(item):
                places.setdefault(piece, []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        if places:
            self.automaton.make_automaton()
        self.masks: dict[int, dict[str, int]] = {}

    def mask(self, k: int) -> dict[str, int]:
        """For each character of an item, the bits of its places."""
        if k not in self.masks:
            bits: dict[str, int] = {}
            for i, char in enumerate(self.items[k][1]):
                bits[char] = bits.get(char, 0) | 1 << i
            self.masks[k] = bits
        return self.masks[k]

    def spans(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of every item in a text, in characters of ``text``; edits may shift the start."""
        if not self.items:
            return []
        flat = plain(text)
        found: list[tuple[int, int, int, int]] = []
        looked_at: dict[int, list[int]] = {}
        for last, (size, where) in self.automaton.iter(flat):
            for k, at in where:
                item = self.items[k][1]
                start, budget = last + 1 - size - at, edit_budget(item)
                # All hits of one copy point to starts that differ by the budget at most.
                if any(abs(start - other) <= budget for other in looked_at.get(k, ())):
                    continue
                low = max(0, start - budget)
                window = flat[low : start + len(item) + budget]
                # One edit changes two words at most, by joining them; too many missing words rule a copy out.
                if len(self.words[k].difference(window.split())) > 2 * budget:
                    continue
                edits, end = best_match(self.mask(k), len(item), window)
                if edits <= budget:
                    looked_at.setdefault(k, []).append(start)
                    found.append((k, max(0, low + end - len(item)), low + end, edits))
        if not found:
            return []
        # Back to places in the text as it came: flat has the same words, one space apart.
        words = [m.span() for m in WORD.finditer(text.lower())]
        begins = [0, *accumulate(b - a + 1 for a, b in words)]
        word = lambda place: words[bisect(begins, place) - 1]
        return [(self.items[k][0], word(a)[0], word(b - 1)[1], edits) for k, a, b, edits in found]


def item_blocks(items: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of bounded size; each block is one search over the documents."""
    block, size = [], 0
    for row in items.select(item_id, text).where(F.col(text).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leak_spans(text: Column, block: list[tuple[int, str]]) -> Column:
    """For each text, an array of the items it holds: item id, start, end and edits."""

    @F.pandas_udf(SPANS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(block)
        for texts in batches:
            yield pd.Series([matcher.spans(t) if t else [] for t in texts], dtype=object)

    # Else the optimiser may search twice: once to filter, once for the result.
    return search.asNondeterministic()(text)


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``, an array of structs item_id, start, end and edits.

    Every whole text is searched for every item. Null and empty texts hold none; without items all
    arrays are empty; repeated items are each reported. A column ``leaks`` of the input is replaced.
    """
    blocks = list(item_blocks(items))
    found = [leak_spans(F.col(text), block) for block in blocks]
    return docs.withColumn("leaks", F.concat(*found) if found else F.array().cast(SPANS))


def leaked_items(spark, base_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents, where, and with how many edits."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return with_leaks(docs, items).select("doc_id", F.inline("leaks"))
