"""Removal of passages that stand in an earlier document, by super-k-mer partitioning.

A window is a fixed number of consecutive words. Each window belongs to the bucket of its
minimiser, the run of a few words in it with the smallest hash. Consecutive windows mostly share a
minimiser and then travel to its bucket together, as one packed string. Equal windows always meet
in one bucket, where sorting brings them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlens.llm.batches import WordRuns, batches
from kwlens.llm.text import whole

WINDOW = 13
MINIMISER = 3
# Bytes of text whose windows share a bucket, on average.
BUCKET_BYTES = 1_500_000
# Higher levels trade processor time for less data to shuffle.
LEVEL = 6

PACKED = "bucket long, size long, packed binary"
GONE = "doc long, version int, first int, last int"
# Packed columns of the strings in a bucket: document, version, place of the first word, bytes.
FIELDS = (("doc", np.int64), ("version", np.uint16), ("at", np.int32), ("size", np.int32))


def packed(fields: list[np.ndarray], text: bytes) -> tuple[int, bytes]:
    """Columns and text as one compressed binary, with its size when unpacked."""
    raw = np.int64(len(fields[0])).tobytes() + b"".join(a.astype(t).tobytes() for a, (_, t) in zip(fields, FIELDS)) + text
    return len(raw), pa.Codec("zstd", compression_level=LEVEL).compress(raw, asbytes=True)


def unpacked(size: int, data: bytes) -> tuple[list[np.ndarray], bytes]:
    raw = pa.decompress(data, size, codec="zstd", asbytes=True)
    n, at, fields = int(np.frombuffer(raw, np.int64, 1)[0]), 8, []
    for _, kind in FIELDS:
        fields.append(np.frombuffer(raw, kind, n, at))
        at += fields[-1].nbytes
    return fields, raw[at:]


def super_kmers(n_buckets: int, window: int, minimiser: int):
    """A function from (doc, version, text) to packed strings of windows per bucket.

    Of equal strings in one batch only the one in the smallest document travels. The others are
    found out already; they travel as strings without text, spread over all buckets. So a passage
    in very many documents reaches its bucket once per batch, not once per document.
    """

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for t in tables for row in zip(*(c.to_pylist() for c in t.columns)))
        for kept, data, counts in batches(rows, 2):
            if not len(data):
                continue
            runs = WordRuns(data, 2)
            text_of = np.repeat(np.arange(len(counts)), counts)
            begins = np.concatenate([[0], np.cumsum(counts)])
            n = len(text_of) - window + 1
            if n <= 0:
                continue
            i = np.arange(len(text_of) - minimiser + 1)
            smallest, reach, wide = runs.hash(i, i + minimiser - 1), 1, window - minimiser + 1
            while reach < wide:
                step = min(reach, wide - reach)
                smallest = np.minimum(smallest[:-step], smallest[step:])
                reach += step
            first = np.flatnonzero(text_of[:n] == text_of[window - 1 :])
            if not len(first):
                continue
            key = smallest[first]
            new = np.concatenate([[True], (np.diff(first) != 1) | (key[1:] != key[:-1]) | (np.diff(text_of[first]) != 0)])
            a = first[new]
            b = first[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(first) - 1]])] + window - 1
            key, text = key[new], text_of[a]
            doc = np.array([r[0] for r in kept], np.int64)[text]
            version = np.array([r[1] for r in kept], np.int64)[text]
            one, two = runs.hash(a, b), runs.hash(a, b, 1)
            order = np.lexsort((doc, two, one))
            again = np.zeros(len(a), bool)
            same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
            leader = order[np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0))]
            again[order] = doc[order] > doc[leader]
            at = a - begins[text]
            # A string without text says with its place and its negative length which words go.
            size = np.where(again, -(b - a + 1), runs.ends[b] + 1 - runs.starts[a])
            bucket = np.where(again, doc.view(np.uint64), key) % np.uint64(n_buckets)
            by = np.argsort(bucket, kind="stable")
            edges = np.flatnonzero(np.concatenate([[True], np.diff(bucket[by].astype(np.int64)) != 0, [True]]))
            froms, sizes = runs.starts[a], size
            out = []
            for lo, hi in zip(edges[:-1], edges[1:]):
                g = by[lo:hi]
                text_bytes = b"".join([data[s : s + z] for s, z in zip(froms[g].tolist(), sizes[g].tolist()) if z > 0])
                out.append((int(bucket[g[0]]), *packed([doc[g], version[g], at[g], size[g]], text_bytes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary()))],
                names=["bucket", "size", "packed"],
            )

    return run


def earlier_windows(window: int):
    """A function from the packed strings of a bucket to the word ranges that an earlier document has too."""

    def run(table: pa.Table) -> pa.Table:
        parts = [unpacked(s, p) for s, p in zip(table["size"].to_pylist(), table["packed"].to_pylist())]
        doc, version, at, size = (np.concatenate(c) for c in zip(*(f for f, _ in parts)))
        known = size < 0
        out = [(doc[known], version[known], at[known], at[known] - size[known] - 1)]
        data = b"".join(t for _, t in parts)
        if data:
            doc, version, at, size = doc[~known], version[~known], at[~known], size[~known]
            runs = WordRuns(data, 2)
            begins = np.searchsorted(runs.starts, np.cumsum(size) - size)
            counts = np.diff(np.append(begins, len(runs.starts))) - window + 1
            string = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = begins[string] + place
            one, two = runs.hash(first, first + window - 1), runs.hash(first, first + window - 1, 1)
            order = np.argsort(one)
            one, two, owner = one[order], two[order], doc[string][order]
            if ((one[1:] == one[:-1]) & (two[1:] != two[:-1])).any():
                order = order[np.lexsort((two, one))]
                one, two = runs.hash(first, first + window - 1)[order], runs.hash(first, first + window - 1, 1)[order]
                owner = doc[string][order]
            new = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
            least = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
            gone = np.zeros(len(order), bool)
            gone[order] = owner > least
            g = np.flatnonzero(gone)
            if len(g):
                # Neighbouring windows of one string go as one range.
                new = np.concatenate([[True], (np.diff(g) != 1) | (np.diff(string[g]) != 0)])
                a, b = g[new], g[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(g) - 1]])]
                s = string[a]
                out.append((doc[s], version[s], at[s] + place[a], at[s] + place[b] + window - 1))
        columns = [np.concatenate(c) for c in zip(*out)]
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, types)], names=["doc", "version", "first", "last"])

    return run


def cut(batches_of_rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop the words in ``ranges`` from each text."""
    for rows in batches_of_rows:
        n_words, n_removed, kept = [], [], []
        for text, ranges in zip(rows.pop("text"), rows.pop("ranges")):
            words = text.split()
            n_words.append(len(words))
            if ranges is not None and len(ranges):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, [r["first"] for r in ranges], 1)
                np.add.at(change, [r["last"] + 1 for r in ranges], -1)
                words = [w for w, c in zip(words, np.cumsum(change)) if not c]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield rows.assign(n_words=n_words, n_removed=n_removed, kept=kept)


def without_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, minimiser: int = MINIMISER
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, one space apart.

    A word goes if a window around it also stands in a document with a smaller id; windows are
    judged on the texts as they came. Null texts are empty, texts shorter than a window lose
    nothing, and documents with the same id do not count as earlier than each other. A null id
    comes after all others. Repeated rows get equal results, and other columns are ignored.
    """
    last = 2**63 - 1
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(last)).alias("doc"),
        # Tells apart different texts with one id.
        F.pmod(F.xxhash64(whole(text)), F.lit(65536)).cast("int").alias("version"),
        whole(text).cast("binary").alias("text"),
    )
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_buckets = 1 + total // BUCKET_BYTES
    gone = (
        keyed.select("doc", "version", "text")
        .mapInArrow(super_kmers(n_buckets, window, minimiser), PACKED)
        .groupBy("bucket")
        .applyInArrow(earlier_windows(window), GONE)
    )
    ranges = gone.groupBy("doc", "version").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return (
        keyed.join(ranges, ["doc", "version"], "left")
        .select("doc_id", "text", "ranges")
        .mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept binary")
        .select("doc_id", "n_words", "n_removed", F.decode("kept", "UTF-8").alias("kept"))
    )


def passage_dedup(spark, base_dir: str) -> DataFrame:
    """For every document, how many words repeat an earlier document and a hash of the others."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
