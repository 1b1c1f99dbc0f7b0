"""Repairs of conversations against a search through all edits, on turns made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from kwlens.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, report string"


def plain_repair(rows):
    """Faults, cost, edits and repaired turns of one conversation, by trying edits from the cheapest on."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last[0] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, edits, at, kept = heapq.heappop(queue)
        initials = "".join(r[:1] for r, _ in kept)
        if (at, initials[-1:]) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        done.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, edits + "I", at, kept + ((role, ""),)))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, kept))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                if role:
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, kept + ((role, text),)))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, edits + "R", at + 1, kept + ((new, text),)))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return [gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits], list(kept)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "cut off", " \n", None, "", "Why? ", "é", "Two lines.\nHere", "x" * 70 + "1.", "x" * 70 + "2."]
    found = {}
    for conv in [None, *range(160)]:
        size = rng.randint(1, 9) if conv != 5 else 300
        roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", None, "tool", ""]])
        found[conv] = [
            (rng.choice([None, i, i, i, i // 2, i + 3]), rng.choice(roles) if rng.random() < 0.4 else roles[i % 2], rng.choice(texts) if rng.random() < 0.4 else f"Turn {i}.")
            for i in range(size)
        ]
    return found


def test_repairs_are_the_cheapest_and_first(spark, conversations):
    rows = [(c, *r, "mine") for c, turns_ in conversations.items() for r in turns_]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.conv_id: list(r)[1:] for r in turns.repair_digests(df).collect()}
    repaired = {}
    for r in sorted(turns.repair(df).collect(), key=lambda r: r.turn):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(found) == set(conversations)
    # Texts that differ only after their first 64 characters are ordered by digest.
    same_order = lambda kept: [(r, re.sub(r"(x{70}).\.", r"\1", t)) for r, t in kept]
    for conv, original in conversations.items():
        report, kept = plain_repair(original)
        assert found[conv][:-1] == report, (conv, original)
        assert same_order(repaired.get(conv, [])) == same_order(kept)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired.get(conv, [])).encode()).hexdigest()
        assert found[conv][-1] == digest


def test_conversations_without_rows_or_sound_turns(spark):
    assert turns.repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, 4, "user", ""), (1, 9, "system", None)], "conv_id long, turn long, role string, text string")
    report = turns.repair_digests(blank).first()
    assert report[1:8] == (4, 2, 0, 0, 1, 6, "DD") and report[8] == hashlib.sha256(b"").hexdigest()
    assert turns.repair(blank).count() == 0


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(2)
    rows = [(rng.choice("uuas"), rng.random() < 0.1, rng.random() < 0.2) for _ in range(200_000)]
    known = {}
    cost, edits = turns.cheapest_edits(rows, known)
    assert len(edits) - edits.count("I") == len(rows) and cost > 0
    assert len(known) < 1000
