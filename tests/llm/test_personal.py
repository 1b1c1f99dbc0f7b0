"""Personal data against plain patterns; all addresses and numbers are made up for the tests."""

import hashlib
import random
import re
import time

import pytest

from kwlens.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                found.append((list(PATTERNS).index(kind), *m.span()))
    return found


def test_open_spans_equal_patterns():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "@x", ".d", "-", " ", "1", "25", "255", "256", ".", "+", "+4", "(", ")", "4111 1111 1111 1111", "é", "\n", "%", "007"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 30)))
        assert personal.plain_spans(text) == plain(text), text


@pytest.mark.parametrize(
    "text, kind",
    [
        ("Write to [jоhn.smith@exаmple.com] now", "email"),  # Cyrillic o and a
        ("Write to [john.smith(at)example.com] now", "email"),
        ("Write to [john dot smith at example dot com] now", "email"),
        ("Mail [JOHN [AT] EXAMPLE [DOT] COM], please", "email"),
        ("é [jo\u200bhn@example.com] é", "email"),
        ("Host [192 dot 168 dot 0 dot 17] is down", "ip"),
        ("Host [one nine two dot one six eight dot one dot one] is down", "ip"),
        ("Card [4111\u00a01111\u00a01111\u00a01111] expired", "card"),
        ("Card [four one one one " + "one " * 11 + "one] expired", "card"),
        ("Call [plus one five five five zero one two three four] today", "phone"),
        ("Ruf an: [+49 drei null fünf fünf fünf null eins zwei]!", "phone"),
        ("Call [＋１ ５５５ ０１２３４５] today", "phone"),
    ],
)
def test_disguises_lead_back_to_their_places(text, kind):
    start, end = text.index("["), text.rindex("]") - 1
    text = text[:start] + text[start + 1 : end + 1] + text[end + 2 :]
    assert (list(PATTERNS).index(kind), start, end) in personal.disguised_spans(text)


def test_ordinary_words_are_left_alone():
    for text in (
        "We met at example.com and looked at one two things.",
        "Look at the dot on the map, one two three four five six seven.",
        "One, two, three: at ten (at last) the dot was gone.",
        "Открыто с 9 до 18, Москва. Τηλέφωνο στο γραφείο.",
        "john.smith@example.com and 192.168.0.17 are open",
    ):
        assert personal.disguised_spans(text) == []


def test_very_long_texts():
    begun = time.time()
    for unit in ("a", "1", "1 ", "@", "a@", "+1", "1.", "one ", "(", " dot ", "é@a.b", "+1-("):
        text = unit * (1_000_000 // len(unit))
        personal.plain_spans(text), personal.disguised_spans(text)
    assert time.time() - begun < 60


def test_table_of_spans(spark, scratch):
    texts = ["é ab@c.de +1 555 012 3456, x(at)y.org", None, "", "10.0.0.1 " * 3, "10.0.0.1 " * 3]
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, personal string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in personal.document_personal_data(spark, scratch).collect()}
    names = list(PATTERNS)
    for i, text in enumerate(texts):
        spans = [f"{names[k]}:{a}:{b}" for k, a, b in plain(text or "")]
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [found[i][f"n_{n}"] for n in names] == [sum(s.startswith(n) for s in spans) for n in names]
    assert found[0].spans == "email:2:9,email:27:37,phone:10:25"
    assert found[1].spans == ""
