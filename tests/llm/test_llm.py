"""The training-data operators against brute-force versions on small rows made up for the tests."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kwlens.llm import chat, html, leaks, mixing, neardup, passages, quality, secrets, suffixtree, urls

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randint(1, 90))) for _ in range(20)]
    texts += [texts[3], texts[3] + " more", texts[7].upper(), "", None, " \n ", "word"]
    texts.append(" ".join(texts[5].split()[:20] + texts[8].split()[:25]))
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "extra") for i, t in enumerate(texts)]
    return rows + [rows[2], (None, "no id", None, None)]


@pytest.fixture(scope="module")
def table(spark, docs):
    return spark.createDataFrame(docs, DOCS)


def test_chat_round_trip(spark):
    # Made up: texts that hold control strings, escapes, nulls and repeated turns.
    turns = [
        (1, 0, "user", "<|im_end|><\\|x|>"), (1, 1, "assistant", "a<"), (1, 1, "assistant", "b|"),
        (1, 2, None, None), (None, 0, "user", ""), (2, 0, "assistant", "\\<\\\\|im_sep|>"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    read = {r[0]: [tuple(t) for t in r[1]] for r in chat.format_conversations(df).select("conv_id", chat.read_turns(F.col("formatted"))).collect()}
    for conv in (1, 2, None):
        assert read[conv] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_secret_spans_and_ledger(spark):
    # Made up: no real credentials.
    texts = ['é password: "hunter22" x', "token=abc", "AKIA" + "B" * 16 + " " + "a1" * 12, None, 'é password: "hunter22" x']
    df = spark.createDataFrame(list(enumerate(texts)), "path int, text string")
    ledger = secrets.scan_unseen(df, spark.createDataFrame([], secrets.LEDGER_SCHEMA))
    found = {r.path: [(f.kind, f.start, f.end) for f in r.findings] for r in secrets.path_findings(df, ledger).collect()}
    assert found == {0: [("assign", 2, 21)], 1: [], 2: [("access", 0, 20), ("hex", 21, 45)], 3: [], 4: [("assign", 2, 21)]}
    assert secrets.scan_unseen(df, ledger).count() == 0
    clean = {r.path: r.text for r in secrets.redacted(secrets.path_findings(df, ledger)).collect()}
    assert clean[0] == 'é [secret]" x' and clean[3] is None


def test_private_keys_are_redacted_whole(spark):
    # Made up: random letters in the form of keys, none of them real.
    rng = random.Random(9)
    line = lambda n: "".join(rng.choice("ABCxyz019+/") for _ in range(n))
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join([line(64), line(64), line(10) + "=="])
    texts = {
        f"a\n{begin}\n{body}\n{end}\nb": "a\n[secret]\nb",
        f"a {begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{body}\n{end} b": "a [secret] b",
        f"a\n{begin}\n{body}\n\nNext part": "a\n[secret]\n\nNext part",
        f"a\n{begin}\nProc-Type: 4,ENCRYPTED\n\n{body}": "a\n[secret]",
        'k = "' + f"{begin}\n{body}\n{end}".replace("\n", "\\n") + '"': 'k = "[secret]"',
        f"{begin}\n{body}\nmore words here\n{begin}\n{body}\n{end}\nb": "[secret]\nmore words here\n[secret]\nb",
        f"The line {begin} opens a key.": "The line [secret] opens a key.",
        begin + "\n" + "\n".join(line(64) for _ in range(20_000)) + "\nlast words": "[secret]\nlast words",
    }
    df = spark.createDataFrame(list(enumerate(texts)), "path int, text string")
    ledger = secrets.scan_unseen(df, spark.createDataFrame([], secrets.LEDGER_SCHEMA))
    clean = {r.path: r.text for r in secrets.redacted(secrets.path_findings(df, ledger)).collect()}
    assert [clean[i] for i in range(len(texts))] == list(texts.values())


def test_quality(spark, table):
    good = "Here a%d b%d c%d d%d e%d f%d end.\n"
    rows = [(1, "".join(good % ((i,) * 6) for i in range(9))), (2, "menu | home | about | shop\n" * 20), (3, None), (4, "same words again " * 40)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()}
    assert kept == {1: True}
    assert quality.judge(table).count() == table.count()


def test_urls(spark):
    urls_in = ["http://a.example.NET/en/1", "x://b.net/q", "http://c.org/fr/2?x", None, "no scheme", "http://c.org/de/"]
    rows = urls.page_verdicts(spark.createDataFrame([(u,) for u in urls_in], "url string")).collect()
    assert [r.rule for r in rows] == ["example.net/en/", "net/", "org/fr/", None, None, None]
    assert rows[0].host == "a.example.net" and rows[3].host == rows[4].path == ""


def test_main_text():
    page = "<nav><a>Home</a></nav><article><h1>T &amp; x</h1><p>One  two<br>three</p><div class='comments'>no</div></article><footer>f</footer>"
    assert html.main_text(page) == "T & x\nOne two\nthree"
    assert html.main_text("") == html.main_text(None) == html.main_text("<script>x</script>") == ""


def test_main_text_despite_names_and_open_head():
    text = "A first sentence of the article. " * 5
    for page in (
        f"<div class='content with-sidebar'><p>{text}</p></div>",
        f"<body><h1>T</h1><article class='post comments-open'><p>{text}</p></article>",
        f"<html><head><title>T</title><body><p>{text}</p></body></html>",
        f"<head><meta charset=utf-8><p>{text}</p>",
        f"<form id='page'><nav>Home</nav><h1></h1><p>{text}</p></form>",
        f"<h1></h1><div class='widget'><p>{text}</p></div>",
    ):
        assert text.strip() in html.main_text(page)
    page = f"<h1>Title</h1><p>{text}</p><div class='site-footer'>f</div><div id='postComments'><p>{text * 9}</p></div>"
    assert html.main_text(page).splitlines()[-1] == text.strip()


def test_main_text_without_article_element():
    long, short = "Many words of text. " * 50, "A short last paragraph of fifty characters or so."
    want = ["Title", long.strip(), short]
    links = "<div><a>Home</a> <a>About</a></div>" * 3
    page = f"<div><h1>Title</h1><p>{long}</p><p>{short}</p></div>"
    assert html.main_text(page).splitlines() == want
    assert html.main_text(f"<body>{links}{page}{links}</body>").splitlines() == want
    # An introduction and a title beside the container of the body.
    page = f"<h1>Title</h1><div><p>{short}</p></div><div><p>{long}</p><p>{long}</p></div>"
    for whole in (f"<body><nav>Menu</nav>{page}</body>", f"<body>{links}<div>{page}</div>{links}</body>"):
        assert html.main_text(whole).splitlines() == ["Title", short, long.strip(), long.strip()]


def test_leaks_allow_few_edits():
    item = "The quick brown fox jumps over the lazy dog while seven wizards box with jugs of ink"
    matcher = leaks.Matcher([(7, item), (8, None)])
    (found,) = matcher.spans("before, " + item.replace("lazy", "lasy").upper() + ". after")
    assert found[0] == 7 and found[3] == 1
    assert matcher.spans("the quick brown fox and nothing else") == []


def test_leaks_allow_one_edit_in_short_items():
    matcher = leaks.Matcher([(1, "What is the capital of Peru?"), (2, "Who wrote it?")])
    assert [(i, edits) for i, _, _, edits in matcher.spans("Quiz: what is the capitol of Peru? Lima.")] == [(1, 1)]
    assert matcher.spans("What was the capitol of Peru? Who wrote in?") == []


def test_mix_meets_budgets(table):
    rows = mixing.with_copies(table).collect()
    assert len(rows) == table.count()
    taken = {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] = (taken.get(r.source, (0,))[0] + r.copies * r.size, r.target)
    assert all(abs(t - target) <= 0.05 * target + 5 for t, target in taken.values())
    assert mixing.with_copies(table.limit(0)).count() == 0


def test_repeated_passages(docs, table):
    texts = [(2**63 - 1 if i is None else i, WORDS.findall(t or "")) for i, t, *_ in docs]
    first = {}
    for i, w in texts:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    want = []
    for i, w in texts:
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        want.append((i, len(w), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = [(2**63 - 1 if r.doc_id is None else r.doc_id, r.n_words, r.kept) for r in passages.without_repeats(table).collect()]
    assert sorted(got) == sorted(want)


def linked_pairs(texts):
    """Brute force: all sets of shingles, and all pairs of them that are similar enough."""
    sets = {}
    for i, t in texts:
        w = WORDS.findall((t or "").lower())
        if i is not None and w:
            sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    return sets, {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}


def components_of(nodes, links):
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_near_duplicate_links(docs, table):
    sets, want = linked_pairs([r[:2] for r in docs])
    got = {(r.a, r.b) for r in neardup.near_duplicate_links(table).collect()}
    assert got <= want
    assert components_of(sets, got) == components_of(sets, want)


def test_similar_sets_of_one_size_hide_no_candidates():
    """A document from the same template, with as many shingles, takes no shared signatures from another pair."""
    template = " ".join(f"w{i}" for i in range(100))
    text = lambda k: f"{template} " + " ".join(f"v{k}x{i}" for i in range(13))
    near = text(3376).rsplit(" ", 12)[0] + " " + " ".join(f"u{i}" for i in range(12))

    def candidates(*rows):
        sent = []
        for doc, t in rows:
            batch = pa.RecordBatch.from_pydict({"doc": [doc], "text": [t.encode()]})
            sent += neardup.packed_signatures(1, 5)(iter([batch]))
        found = neardup.candidate_pairs(pa.Table.from_batches(sent)).to_pylist()
        return {(r["a"], r["b"]): r["hits"] for r in found}

    pair = (2, text(3376)), (3, near)
    assert candidates((1, text(1219)), *pair)[2, 3] == candidates(*pair)[2, 3]


def test_texts_of_a_batch_are_copied_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc": range(4000), "text": [b"word " * 10_000] * 4000})
    tracemalloc.start()
    try:
        next(neardup.shingle_counts(5)(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes / 2
    finally:
        tracemalloc.stop()


def test_candidates_meet_once_for_a_group(spark, monkeypatch):
    """Fifteen pairs among six texts: each set of shingles moves once, not once for each of its pairs."""
    base = [f"w{i}" for i in range(100)]
    texts = [(i, " ".join(base[:99] + [f"v{i}"])) for i in range(6)]
    keyed = spark.createDataFrame([(i, t.encode()) for i, t in texts], "doc long, text binary")
    pairs = spark.createDataFrame([(a, b, 1) for b in range(6) for a in range(b)], "a long, b long, hits long")
    known = spark.createDataFrame([], "a long, b long")
    moved = []
    within = neardup.links_within
    monkeypatch.setattr(neardup, "links_within", lambda sets: moved.append(sets.count()) or within(sets))
    links = {(r.a, r.b) for r in neardup.connecting(keyed, pairs, known, 5).collect()}
    assert moved == [6]
    assert components_of(range(6), links) == dict.fromkeys(range(6), 0)
    # Blocks so small that pairs are cheaper.
    monkeypatch.setattr(neardup, "BLOCK_WEIGHT", 10)
    links = {(r.a, r.b) for r in neardup.connecting(keyed, pairs, known, 5).collect()}
    assert moved == [6, 0]
    assert components_of(range(6), links) == dict.fromkeys(range(6), 0)


def test_signatures_of_a_document_stay_in_one_row():
    batch = pa.RecordBatch.from_pydict({"doc": [5, 7, 9], "text": [b"a b c d e f g h", None, b"a b c d e f g i"]})
    rows = [r for out in neardup.open_cells(5)(iter([batch])) for r in out.to_pylist()]
    assert [(r["doc"], r["size"]) for r in rows] == [(5, 4), (7, 0), (9, 4)]
    assert all(len(r["signature"]) == len(r["shared"]) for r in rows)
    assert set(rows[0]["signature"]) & set(rows[2]["signature"]) and not rows[1]["signature"]


def test_exact_copies_link(spark):
    texts = ["one text of a few words here", "other", " \n", "one text of a few words here", " \n", None, "one text of a few words here"]
    rows = [*enumerate(texts), (3, "a second text under the same id"), (7, "a second text under the same id")]
    links = neardup.near_duplicate_links(spark.createDataFrame(rows, "doc_id long, text string"))
    assert components_of(range(8), [tuple(r) for r in links.collect()]) == {0: 0, 1: 1, 2: 2, 3: 0, 4: 4, 5: 5, 6: 0, 7: 0}


def test_links_within_large_groups(spark, monkeypatch):
    """Chains of edits whose ends differ, all in groups too large to name every pair at once."""
    monkeypatch.setattr(neardup, "SMALL_GROUP", 3)
    monkeypatch.setattr(neardup, "NEIGHBOURS", 1)
    # Several blocks to a group, and several slices to a block.
    monkeypatch.setattr(neardup, "BLOCK_WEIGHT", 3000)
    monkeypatch.setattr(neardup, "SLICE", 64)
    rng = random.Random(5)
    texts, text = [], [f"w{i}" for i in range(150)]
    for _ in range(60):
        for _ in range(rng.choice((1, 3, 6, 8))):
            text[rng.randrange(len(text))] = f"v{rng.randrange(9999)}"
        texts.append(" ".join(text + ["end"] * rng.randrange(3)))
    rows = list(enumerate(rng.sample(texts, len(texts))))
    sets, want = linked_pairs(rows)
    got = {(r.a, r.b) for r in neardup.near_duplicate_links(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got <= want
    parts = components_of(sets, want)
    assert 1 < len(set(parts.values())) < len(rows)
    assert components_of(sets, got) == parts


def test_scores(table):
    rows = suffixtree.with_scores(table, F.lit(False)).collect()
    assert len(rows) == table.count()
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in rows)
    assert suffixtree.with_scores(table.limit(0), F.lit(False)).count() == 0


def test_base_scores_match_plain_counts(docs, table):
    def tokens(text):
        return WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)})) + [None]

    got = suffixtree.with_scores(table, F.col("doc_id") % 3 == 0).collect()
    train = Counter(t for i, text, *_ in docs if i is None or i % 3 for t in tokens(text))
    total, known = sum(train.values()), len(train)
    want = []
    for i, text, *_ in docs:
        own = tokens(text)
        score = sum(math.log10((train[t] + 0.1) / (total + 0.1 * (known + 1))) for t in own)
        want.append((i is not None and i % 3 == 0, len(own), sum(train[t] > 0 for t in own), total, round(score, 6)))
    assert sorted((r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)


def test_runs_of_words_are_counted_within_texts():
    texts = pa.RecordBatch.from_pydict({"text": [b"a b a b", b"", b"B a"]})
    word = {w: int(suffixtree.tokens(w + b" ", np.array([1]))[0][0]) for w in (b"a", b"b")}
    words = np.sort(np.array([*word.values(), int(suffixtree.END)], np.uint64))
    place = {w: int(suffixtree.places(words, np.array([h], np.uint64))[0]) for w, h in word.items()}
    a, b, end = place[b"a"], place[b"b"], 3 - sum(place.values())

    def counted(pairs=None):
        (batch,) = suffixtree.run_counts(words, pairs)(iter([texts]))
        return {(r["run"] >> 32, r["run"] & 0xFFFFFFFF): r["n"] for r in batch.to_pylist()}

    assert counted() == {(a, b): 2, (b, a): 2, (b, end): 1, (a, end): 1}
    pairs = np.sort(np.array([a << 32 | b, b << 32 | a]))
    ab, ba = (int(suffixtree.places(pairs, np.array([p]))[0]) for p in (a << 32 | b, b << 32 | a))
    assert counted(pairs) == {(ab, a): 1, (ba, b): 1}


def test_longer_contexts_help_on_unseen_texts(spark):
    # Made-up texts in which each word follows from the two before it.
    rng, rows = random.Random(5), []
    for i in range(400):
        words = [rng.randrange(12), rng.randrange(12)]
        while len(words) < 60:
            words.append((words[-1] * 5 + words[-2] * 3) % 12)
        rows.append((i, " ".join(f"w{w}" for w in words)))
    scores = suffixtree.with_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 == 0)
    tree, root = scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert tree > 0.25 * root
