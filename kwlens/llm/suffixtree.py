"""Language-model scores from a probabilistic suffix tree over words.

The root holds how often each word occurs. Longer contexts, of one and two words, are kept where the
words that follow them differ enough from those after the shorter context. A word's probability comes
from the longest kept context before it; what that context has not seen often goes to the shorter one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlens.llm.batches import WordRuns, batches, mixed
from kwlens.llm.text import settled, whole

# Every text ends with this token; its number cannot be told from a word's hash, but no word has it in practice.
END = np.uint64(0xE0D)
# Added to every count at the root.
ADDED = 0.1
# Of each length, the tree has at most so many runs, times the cube root of the number of tokens: ten times as many
# for a thousand times the text. So it grows with the corpus and still fits into every task.
RUNS = 2000
# Words with this share travel with the tree, at most 1 / LISTED_SHARE of them; counts of others are joined to each text.
LISTED_SHARE = 1e-6
# A context is kept if it saves this many nats over the shorter one on the training text.
MIN_GAIN = 10.0
# Weight of the shorter context, in observations.
PRIOR = 2.0
# Bytes of text scored together.
UNIT_BYTES = 3_000_000
# Bytes hashed at a time, few enough for a processor's cache.
PIECE_BYTES = 50_000


def tokens(data: bytes, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text, and the number of the text each belongs to."""
    words, start = [np.zeros(0, np.uint64)], 0
    while start < len(data):
        # Every word ends with a space, so a piece ends behind one.
        end = data.find(b" ", min(start + PIECE_BYTES, len(data) - 1)) + 1
        runs = WordRuns(data[start:end])
        i = np.arange(len(runs.starts))
        words.append(runs.hash(i, i))
        start = end
    return np.insert(np.concatenate(words), np.cumsum(counts), END), np.repeat(np.arange(len(counts)), counts + 1)


def joined(*words: np.ndarray) -> np.ndarray:
    """One hash for a sequence of token hashes."""
    out = words[0]
    for w in words[1:]:
        out = mixed(out * np.uint64(0xD6E8FEB86659FD93) + w)
    return out


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` ones stand in sorted ``keys``; -1 where they do not."""
    out = np.full(len(wanted), -1)
    if len(keys):
        # Searching in order keeps to one part of a long list at a time, which pays for the sort.
        order = np.argsort(wanted)
        wanted = wanted[order]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        out[order] = np.where(keys[at] == wanted, at, -1)
    return out


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of sorted ``keys`` for ``wanted`` ones; 0 where there is none."""
    at = places(keys, wanted)
    return np.where(at >= 0, values[at], 0) if len(keys) else np.zeros(len(wanted))


def rows_of(tables: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for t in tables for row in zip(*(c.to_pylist() for c in t.columns)))


def counted(names: list[str], *columns: np.ndarray, n: np.ndarray | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns] + [pa.array(n)], names=[*names, "n"])


def word_counts(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, counts in batches(rows_of(tables), 0, lower=True):
        words, n = np.unique(tokens(data, counts)[0], return_counts=True)
        yield counted(["word"], words, n=n)


def run_counts(words: np.ndarray, pairs: np.ndarray | None = None):
    """A function that counts pairs of ``words`` or, given the frequent ``pairs``, runs of three made of two such pairs.

    A run is no more frequent than the runs within it, so no frequent run is missed. Runs travel as one
    number: the place of the context in its list in the upper half, that of the last word in the lower.
    """

    def after(context: np.ndarray, last: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
        before = np.concatenate([[-1], context[:-1]])
        return np.where(goes_on & (before >= 0) & (last >= 0), before << 32 | last, -1)

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, counts in batches(rows_of(tables), 0, lower=True):
            t, text = tokens(data, counts)
            goes_on = np.concatenate([[False], text[1:] == text[:-1]])
            word = places(words, t)
            runs = after(word, word, goes_on)
            if pairs is not None:
                pair = places(pairs, runs)
                runs = after(pair, word, goes_on & (pair >= 0))
            found, n = np.unique(runs[runs >= 0], return_counts=True)
            yield counted(["run"], found, n=n)

    return run


class Tree:
    """The kept contexts of one corpus, as sorted arrays. ``RUNS`` and ``LISTED_SHARE`` bound their sizes."""

    def __init__(self, words: np.ndarray, word_n: np.ndarray, grams: dict[str, np.ndarray], total: int, vocabulary: int):
        self.words, self.word_n = words, word_n
        self.total, self.scale = total, total + ADDED * (vocabulary + 1)
        self.levels: list[tuple[np.ndarray, ...]] = []
        pairs = np.zeros(0, np.uint64), np.zeros(0)
        for length in (1, 2):
            of = (grams["a"] != 0) == (length == 2)
            a, b, c, n = (grams[k][of] for k in "abcn")
            context = b if length == 1 else joined(a, b)
            # Every token has a next one, but for the end; so a context occurs as often as its words do.
            seen = looked_up(words, word_n, b) if length == 1 else looked_up(*pairs, context)
            shorter = self.probability(c, looked_up(words, word_n, c), b if length == 2 else None, None)
            names, at = np.unique(context, return_inverse=True)
            gain = np.bincount(at, n * np.log(n / np.maximum(seen, n) / shorter), len(names))
            kept_n = np.bincount(at, n, len(names))
            seen_by = np.zeros(len(names))
            seen_by[at] = np.maximum(seen, n)
            seen_by = np.maximum(seen_by, kept_n)
            # Words not listed cost something too: their share shrinks or grows as a whole.
            rest = seen_by - kept_n
            gain = gain + rest * np.log((rest + PRIOR) / (seen_by + PRIOR))
            good = gain >= MIN_GAIN
            key = joined(context, c)
            order = np.argsort(key)
            self.levels.append((names[good], seen_by[good], kept_n[good], key[order], n[order].astype(float)))
            if length == 1:
                key = joined(b, c)
                order = np.argsort(key)
                pairs = key[order], n[order].astype(float)

    def probability(self, word, n, before, before_that) -> np.ndarray:
        """Probabilities of tokens that occur ``n`` times, after the tokens before them where these are given."""
        p = (n + ADDED) / self.scale
        for length, (names, seen, kept, keys, counts) in enumerate(self.levels, 1):
            if (before if length == 1 else before_that) is None:
                break
            context = before if length == 1 else joined(before_that, before)
            at = places(names, context)
            known = np.flatnonzero(at >= 0)
            at = at[known]
            listed = looked_up(keys, counts, joined(context[known], word[known]))
            escape = seen[at] - kept[at] + PRIOR
            p[known] = (listed + escape * p[known]) / (seen[at] + PRIOR)
        return p


def rare_words(tree_words: np.ndarray):
    """A function from the texts of a unit to its words that are not in the tree."""

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_unit: dict[int, list[np.ndarray]] = {}
        for kept, data, counts in batches(rows_of(tables), 1, lower=True):
            t, text = tokens(data, counts)
            rare = looked_up(tree_words, np.ones(len(tree_words)), t) == 0
            units = np.array([r[0] for r in kept], np.int64)[text[rare]]
            t = t[rare]
            order = np.lexsort((t, units))
            t, units = t[order], units[order]
            new = np.concatenate([[True], (t[1:] != t[:-1]) | (units[1:] != units[:-1])]) if len(t) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays([pa.array(units[new]), pa.array(t[new].view(np.int64))], names=["unit", "word"])

    return run


def scored(tree: Tree):
    """A function from the texts of a unit and the counts of its rare words to scores."""

    def run(texts: pa.Table, rare: pa.Table) -> pa.Table:
        words = rare["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, n_of = words[order], rare["n"].to_numpy()[order]
        ids, held, out = [], [], []
        rows = zip(texts["doc_id"].to_pylist(), texts["held_out"].to_pylist(), texts["text"].to_pylist())
        for kept, data, counts in batches(rows, 2, lower=True):
            t, text = tokens(data, counts)
            n = np.maximum(looked_up(tree.words, tree.word_n, t), looked_up(words, n_of, t))
            before = np.concatenate([np.zeros(1, np.uint64), t[:-1]])
            before_that = np.concatenate([np.zeros(2, np.uint64), t[:-2]])[: len(t)]
            # The end of the text before is no context: 0 is in no tree.
            place = np.arange(len(t)) - np.repeat(np.cumsum(counts + 1) - counts - 1, counts + 1)
            before[place < 1] = 0
            before_that[place < 2] = 0
            p = tree.probability(t, n, before, before_that)
            total = lambda x: np.bincount(text, x, len(counts))
            ids += [r[0] for r in kept]
            held += [r[1] for r in kept]
            out.append((counts + 1, total(n > 0).astype(np.int64), total(np.log10((n + ADDED) / tree.scale)), total(np.log10(p))))
        n_tokens, n_known, base, score = (np.concatenate(c) if out else np.zeros(0) for c in (zip(*out) if out else [()] * 4))
        return pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "held_out": pa.array(held, pa.bool_()),
                "n_tokens": pa.array(n_tokens, pa.int64()),
                "n_known": pa.array(n_known, pa.int64()),
                "base_score": pa.array(base, pa.float64()),
                "score": pa.array(score, pa.float64()),
            }
        )

    return run


def grow_tree(texts: DataFrame) -> tuple[Tree, DataFrame]:
    """The tree of a corpus, one column ``text`` of UTF-8 bytes, and the counts of all its words."""
    counts = settled(texts.mapInArrow(word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Runs this frequent are at most RUNS * total ** (1 / 3), as each stands for so many tokens.
    least = max(2.0, total ** (2 / 3) / RUNS)
    # The number of listed words is bounded in the same way.
    top = counts.where(F.col("n") >= min(least, max(1.0, LISTED_SHARE * total))).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(float)
    order = np.argsort(words)
    words, n = words[order], n[order]
    frequent = words[n >= least]

    def frequent_runs(pairs: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        runs = texts.mapInArrow(run_counts(frequent, pairs), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
        found = runs.where(F.col("n") >= least).orderBy("run").toArrow()
        return found["run"].to_numpy(), found["n"].to_numpy()

    pairs, pair_n = frequent_runs()
    triples, triple_n = frequent_runs(pairs)
    low = (1 << 32) - 1
    context = pairs[triples >> 32]
    columns = {
        "a": np.concatenate([np.zeros(len(pairs), np.uint64), frequent[context >> 32]]),
        "b": frequent[np.concatenate([pairs >> 32, context & low])],
        "c": frequent[np.concatenate([pairs & low, triples & low])],
        "n": np.concatenate([pair_n, triple_n]),
    }
    return Tree(words, n, columns, total, vocabulary), counts


def with_scores(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every document by a tree learned from those that are not ``held_out``.

    ``score`` and ``base_score`` are log10 probabilities of the whole text and its end, by the tree
    and by its root alone; ``n_known`` counts tokens that occur in training. Null and empty texts
    consist of their end only. Repeated rows are scored alike; other columns are ignored.
    """
    size = F.octet_length(whole(text))
    n_units = 1 + (docs.agg(F.sum(size)).first()[0] or 0) // UNIT_BYTES
    ready = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        whole(text).cast("binary").alias("text"),
        F.pmod(F.xxhash64(doc_id, text), F.lit(n_units)).alias("unit"),
    )
    tree, counts = grow_tree(ready.where("not held_out").select("text"))
    asked = ready.select("unit", "text").mapInArrow(rare_words(tree.words), "unit long, word long")
    answers = asked.join(counts, "word").select("unit", "word", "n")
    scores = (
        ready.groupBy("unit")
        .cogroup(answers.groupBy("unit"))
        .applyInArrow(
            scored(tree),
            "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scores.withColumn("train_tokens", F.lit(tree.total).cast("long"))


def document_scores(spark, base_dir: str) -> DataFrame:
    """Language-model scores of all documents; one document in ten is held out of the training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return with_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
