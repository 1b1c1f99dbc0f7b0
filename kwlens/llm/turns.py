"""Repairs the order of turns in conversations with the cheapest edits.

A sound conversation reads: perhaps a system turn, then pairs of a user and an assistant turn. The
ways to edit a conversation form a lattice: a node says how many turns are dealt with and which
role came last, an arc is one edit with a whole-number cost. Cheapest ways through it are found by
the auction algorithm: a path grows along arcs that its nodes' prices allow, and where none does,
the last node's price rises and the path gives the node up. Prices end as the cost of the way that
is left; arcs that cost exactly the fall in price lie on a cheapest way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from kwlens.llm.text import whole

# Costs of edits: inserting an empty turn, deleting a turn, giving it another role, leaving a truncated text in.
INSERT, DELETE, REROLE, TRUNCATED = 2, 3, 2, 1
# The last role of a conversation so far, none at its start.
NONE, SYSTEM, USER, ASSISTANT = range(4)
# Which role may follow which, as initials, and what the last role is then.
FOLLOWS = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (NONE, ASSISTANT)
LEGAL = ("su", "ua", "au")
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
# Turns of one number and role go by so many characters of their texts, then by digest.
ORDER_CHARS = 64
BATCH_BYTES = 4_000_000


def arcs(node: int, turn: tuple | None) -> list[tuple[str, int, int, bool]]:
    """The edits open after role ``node``: letter, cost, next node, and whether the turn is dealt with then.

    A turn is its role's initial, whether it must go, and whether it is truncated; None is the end.
    """
    following = FOLLOWS.get((node, "u")) or FOLLOWS[node, "a"]
    found = [("I", INSERT, following, False)]
    if turn is None:
        return found + [("", 0, node, True)] if node in COMPLETE else found
    initial, must_go, truncated = turn
    found.append(("D", DELETE, node, True))
    if not must_go:
        found.append(("R", REROLE + TRUNCATED * truncated, following, True))
        if (node, initial) in FOLLOWS:
            found.append(("K", TRUNCATED * truncated, FOLLOWS[node, initial], True))
    return found


def auction(turn: tuple | None, later: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Final prices of the four nodes before ``turn``, and the edits from each up to the node after it.

    ``later`` holds the final prices of the nodes after the turn. Each node in turn starts a path,
    which ends at a node with a final price; all prices along it are final then. Of equally cheap
    edits, those that come first as text are taken.
    """
    edits = [arcs(node, turn) for node in range(4)]
    # No more than any way on can cost, as prices must be at all times.
    prices = [min(later)] * 4
    final: set[int] = set()
    price_of = lambda node, done: later[node] if done else prices[node]
    for start in range(4):
        path = [start]
        while path[-1] not in final:
            node = path[-1]
            least, inside, target = min((cost + price_of(to, done), not done, to) for _, cost, to, done in edits[node])
            if prices[node] < least:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
            elif not inside:
                break
            else:
                path.append(target)
        final.update(path)
    ways = []
    for start in range(4):
        node, letters, done = start, "", False
        while not done:
            tight = [arc for arc in edits[node] if prices[node] == arc[1] + price_of(arc[2], arc[3])]
            letter, _, node, done = min(tight)
            letters += letter
        ways.append((letters, node))
    return tuple(prices), tuple(ways)


def cheapest_edits(turns: list[tuple], known: dict) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits that make ``turns`` sound.

    Nodes are taken from the end of the conversation. What an auction finds depends only on the kind
    of turn and on the differences between later prices; ``known`` keeps it.
    """
    prices, cost, ways = (0, 0, 0, 0), 0, []
    for turn in chain([None], reversed(turns)):
        if (turn, prices) not in known:
            known[turn, prices] = auction(turn, prices)
        found, way = known[turn, prices]
        least = min(found)
        cost += least
        prices = tuple(p - least for p in found)
        ways.append(way)
    node, letters = NONE, []
    for way in reversed(ways):
        more, node = way[node]
        letters.append(more)
    return cost + prices[NONE], "".join(letters)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows of sorted batches as (key, rows) per run of equal first values."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    return groupby(rows, key=itemgetter(0))


def keyed(turns: DataFrame, conv: str, columns: str) -> StructType:
    """A schema of ``conv`` as it is in ``turns`` and further columns."""
    return StructType([StructField("conv", turns.schema[conv].dataType), *StructType.fromDDL(columns)])


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    kept, size = [], 0
    for row in chain(rows, [None]):
        if kept and (row is None or size > BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept, size = [], 0
        if row is not None:
            kept.append(row)
            size += 200 + sum(len(x) for x in row if isinstance(x, str))


def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row per conversation with its faults and cheapest edits."""
    known: dict = {}

    def report(conv, rows: Iterable[tuple]) -> tuple:
        faults, illegal, turns, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, [], set()
        first = last = None
        numbers = 0
        for _, turn, initial, fault, digest in rows:
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            illegal += bool(turns) and turns[-1][0] + initial not in LEGAL
            if fault != "blank" and digest in seen:
                fault = "duplicate"
            seen.add(digest)
            if fault:
                faults[fault] += 1
            turns.append((initial, fault in ("blank", "duplicate"), fault == "truncated"))
        gaps = last - first + 1 - numbers if numbers else 0
        return conv, gaps, *faults.values(), illegal, *cheapest_edits(turns, known)

    return (report(conv, rows) for conv, rows in runs(batches))


def repaired_turns(audit: str, rows: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave, from role and text of each turn as it was."""
    rows, last = iter(rows), None
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield role, text


def by_conversation(rows: DataFrame) -> DataFrame:
    """Whole conversations side by side, their turns in order."""
    return rows.repartition("conv").sortWithinPartitions("conv", "part", "turn", "role", "head", "digest")


def conversation_rows(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    role_, text_ = whole(role), whole(text)
    return turns.select(
        F.col(conv).alias("conv"),
        F.lit(1).alias("part"),
        F.col(turn).cast("long").alias("turn"),
        role_.alias("role"),
        F.left(text_, F.lit(ORDER_CHARS)).alias("head"),
        F.unhex(F.md5(F.concat(F.length(role_), F.lit(":"), role_, text_))).alias("digest"),
        text_.alias("text"),
    )


def faults_and_edits(turns: DataFrame, conv="conv_id", turn="turn", role="role", text="text") -> DataFrame:
    """One row per conversation: ``conv``, counts of faults, and the ``cost`` and letters (``audit``) of the repair.

    Faults are turns that are ``blank``, that repeat the role and text of an earlier one
    (``duplicate``), or that stop without ``.``, ``!`` or ``?`` (``truncated``); each turn counts under
    the first that fits. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not meet. Letters are K for keep, R for another role, D for delete and I for an inserted turn;
    blank and repeated turns are always deleted. Of equally cheap repairs the first as text is taken.

    Turns go by number, nulls first, those of one number by role and text (its first 64 characters,
    then its digest). Null roles and texts are empty; a role other than the three cannot be kept
    unless it begins like one. Rows without a conversation id form a conversation; other columns are
    ignored; no rows give no rows. Texts are not gathered, only a few bytes for each turn.
    """
    rows = conversation_rows(turns, conv, turn, role, text)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    narrow = by_conversation(rows.withColumns({"text": fault})).select(
        "conv", "turn", F.left("role", F.lit(1)).alias("initial"), F.col("text").alias("fault"), "digest"
    )
    schema = keyed(turns, conv, REPORT)
    types = to_arrow_schema(schema)
    return narrow.mapInArrow(lambda batches: in_batches(reports(batches), types), schema).withColumnRenamed("conv", conv)


def with_repairs(turns: DataFrame, emit: Callable, columns: str, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """What ``emit`` makes of each conversation's report and repaired turns, which stream past it one at a time."""
    found = faults_and_edits(turns, conv, turn, role, text).withColumnRenamed(conv, "conv")
    # Each report goes ahead of the turns that it is about.
    heads = found.select("conv", F.lit(0).alias("part"), F.struct(found.columns[1:]).alias("report"))
    rows = by_conversation(conversation_rows(turns, conv, turn, role, text).unionByName(heads, allowMissingColumns=True))
    schema = keyed(turns, conv, columns)
    types = to_arrow_schema(schema)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in runs(batches):
            report = next(group)[1]
            edited = repaired_turns(report["audit"], ((r, t) for _, _, r, t in group))
            yield from ((conv_id, *row) for row in emit(report, edited))

    streamed = rows.select("conv", "report", "role", "text")
    return streamed.mapInArrow(lambda batches: in_batches(made(batches), types), schema).withColumnRenamed("conv", conv)


def repair(turns: DataFrame, conv="conv_id", turn="turn", role="role", text="text") -> DataFrame:
    """The repaired conversations, one row per turn: ``conv``, ``turn`` from 0, ``role`` and ``text``.

    Edits are those of :func:`faults_and_edits`. A conversation whose turns all go has no rows.
    """

    def emit(report: dict, edited: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        for number, (r, t) in enumerate(edited):
            yield number, r, t

    return with_repairs(turns, emit, "turn long, role string, text string", conv, turn, role, text)


def repair_digests(turns: DataFrame, conv="conv_id", turn="turn", role="role", text="text") -> DataFrame:
    """:func:`faults_and_edits` with ``repaired_sha256``, a hash of the repaired conversation.

    It covers ``role:text`` of every turn, one per line, and is taken piece by piece.
    """

    def emit(report: dict, edited: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for number, (r, t) in enumerate(edited):
            digest.update(f"{chr(10) if number else ''}{r}:{t}".encode())
        yield *report.values(), digest.hexdigest()

    return with_repairs(turns, emit, f"{REPORT}, repaired_sha256 string", conv, turn, role, text)
