"""Near-duplicate documents: an n-gram Jaccard join over parity sketches.

Each shingle of a document flips one cell of a sketch, by XOR with its hash. The number of cells in
which two sketches differ is at most the number of shingles that only one document has. Sets similar
enough to link differ in few shingles for their size, so with more cells than that some cell must
be equal. Documents that share a cell within a band of sizes are compared exactly.

Cells that very many documents share are rare outside groups of copies. There, a few comparisons
connect most of a group; a second search then only looks for links between parts still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kwlens.llm.batches import WordRuns, batches, few_rows, mixed
from kwlens.llm.components import components
from kwlens.llm.idfilter import as_column, may_be_in, where_id
from kwlens.llm.text import settled, whole

SHINGLE = 5
# Link at a similarity of 80 %: 100 * common >= 80 * all.
PERCENT = 80
# Sizes in one band differ by less than this factor; linked sets lie in the same or in neighbouring bands.
BAND = 100 / PERCENT
# Cells beyond those that may differ, as a share, so that not all equal cells are empty.
SPARE = 0.35
# The same in the search within large groups: more cells, so that a passage in common does not make a candidate.
CLOSE_SPARE = 3.0
BUCKET_BYTES = 1_500_000
# Bytes of text worked on at a time; idle Python processes keep what their largest batch took.
TEXT_BYTES = 1_000_000
# Up to this size, a group names all its pairs at once.
SMALL_GROUP = 32
# Larger groups first name only so many neighbours of each document, in order of size; the second search does the rest.
NEIGHBOURS = 2

# Bytes of each shingle's hash that sets keep when two documents are compared.
SET_BYTES = 5

# Shingles in one block of a large group, where a document counts as ``LEAST_WEIGHT`` or more.
BLOCK_WEIGHT = 100_000
LEAST_WEIGHT = 128
# Columns of the incidence matrix that are multiplied at a time.
SLICE = 4096

PACKED = "bucket long, n long, packed binary"


def shingle_sets(data: bytes, counts: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, end to end, and how many each text has.

    A text with fewer words than a shingle has its whole sequence of words as its only one.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(counts), np.int64)
    runs = WordRuns(data)
    per_text = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    first = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + np.repeat(np.cumsum(counts) - counts, per_text)
    last = np.minimum(first + shingle - 1, np.cumsum(counts)[text] - 1)
    hashes = runs.hash(first, last)
    order = np.lexsort((hashes, text))
    hashes = hashes[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])
    return hashes[new], np.bincount(text[new], minlength=len(counts))


def most_different(band: np.ndarray) -> np.ndarray:
    """For sets below the upper end of a band: the most shingles by which linked ones differ."""
    return (2 * BAND ** (band + 1) * (100 - PERCENT) / (100 + PERCENT)).astype(np.int64)


def signatures(hashes: np.ndarray, sizes: np.ndarray, spare: float = SPARE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all sets, the number of the set each belongs to, and how many a linked set must share.

    A set takes part in its own band and in the next. Empty cells say little and are left out, but
    for sets with so many of them that all cells equal to another set's may be empty.
    """
    out, owners, shared = [], [], []
    owner = np.repeat(np.arange(len(sizes)), sizes)
    band_of = np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND) + 1e-9).astype(np.int64)
    for shift in (0, 1):
        band = band_of + shift
        differ = most_different(band)
        cells = np.where(differ == 0, 1, differ + 1 + np.ceil(spare * differ).astype(np.int64))
        cells = np.where(sizes > 0, cells, 0)
        begins = np.cumsum(cells) - cells
        cell = begins[owner] + (mixed(hashes) % cells[owner].astype(np.uint64)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        filled, at = np.unique(cell[order], return_index=True)
        sketch = np.zeros(int(cells.sum()), np.uint64)
        if len(filled):
            sketch[filled] = np.bitwise_xor.reduceat(hashes[order], at)
        cell_owner = np.repeat(np.arange(len(sizes)), cells)
        full = np.zeros(len(sketch), bool)
        full[filled] = True
        empty = cells - np.bincount(cell_owner[full], minlength=len(sizes))
        use = full | (empty >= cells - differ)[cell_owner]
        # Linked sets have all but ``differ`` cells equal, and only the empty ones are not sent.
        least = np.maximum(cells - differ - empty, 1)
        place = (np.arange(len(sketch)) - begins[cell_owner]).astype(np.uint64)
        salt = mixed(place * np.uint64(1_000_003) + band[cell_owner].astype(np.uint64))
        out.append(mixed(sketch ^ salt)[use])
        owners.append(cell_owner[use])
        shared.append(least[cell_owner[use]])
    return np.concatenate(out), np.concatenate(owners), np.concatenate(shared)


def packed_signatures(n_buckets: int, shingle: int):
    """A function from (doc, text) to packed signatures per bucket.

    Of documents with equal sets in one batch, only the smallest sends signatures; the others send a
    ready link to it, with size 0. So very many copies load a bucket no more than a few do.
    """

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for t in few_rows(tables) for row in zip(*(c.to_pylist() for c in t.columns)))
        for kept, data, counts in batches(rows, 1, lower=True, size_limit=TEXT_BYTES):
            doc = np.array([r[0] for r in kept], np.int64)
            hashes, sizes = shingle_sets(data, counts, shingle)
            ends = np.cumsum(sizes)
            whole_set: dict[bytes, int] = {}
            leader = np.arange(len(doc))
            for i in np.argsort(doc, kind="stable").tolist():
                if sizes[i]:
                    leader[i] = whole_set.setdefault(hashes[ends[i] - sizes[i] : ends[i]].tobytes(), i)
            alone = leader == np.arange(len(doc))
            keep = np.repeat(alone, sizes)
            signature, owner, shared = signatures(hashes[keep], np.where(alone, sizes, 0))
            copies = np.flatnonzero(~alone)
            leaders = np.concatenate([np.zeros(len(owner), np.int64), doc[leader[copies]]])
            size = np.concatenate([sizes[owner], np.zeros(len(copies), np.int64)]).astype(np.int32)
            shared = np.concatenate([shared, np.zeros(len(copies), np.int64)]).astype(np.int32)
            bucket = np.concatenate([signature, doc[copies].view(np.uint64)]) % np.uint64(n_buckets)
            # Within a bucket 32 bits tell signatures apart; a few false candidates do no harm.
            signature = np.concatenate([signature >> np.uint64(32), np.zeros(len(copies), np.uint64)]).astype(np.uint32)
            owner = np.concatenate([doc[owner], doc[copies]])
            by = np.argsort(bucket, kind="stable")
            edges = np.flatnonzero(np.concatenate([[True], bucket[by][1:] != bucket[by][:-1], [True]])) if len(by) else [0]
            out = []
            for lo, hi in zip(edges[:-1], edges[1:]):
                g = by[lo:hi]
                raw = b"".join(column[g].tobytes() for column in (leaders, owner, signature, size, shared))
                out.append((int(bucket[g[0]]), len(g), pa.compress(raw, codec="zstd", asbytes=True)))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "n", "packed"])

    return run


def candidate_pairs(table: pa.Table) -> pa.Table:
    """Pairs of documents that share signatures: how many in this bucket, and how many linked ones share in all.

    Copies found before come with ``shared`` 0. A pair of a document with itself counts its signatures
    in large groups, which do not name all their pairs; ``small`` is 1 for pairs that other groups name.
    """
    parts = []
    for n, data in zip(table["n"].to_pylist(), table["packed"].to_pylist()):
        raw = pa.decompress(data, 28 * n, codec="zstd", asbytes=True)
        kinds = ((np.int64, 0), (np.int64, 8), (np.uint32, 16), (np.int32, 20), (np.int32, 24))
        parts.append([np.frombuffer(raw, kind, n, at * n) for kind, at in kinds])
    leader, doc, signature, size, shared = (np.concatenate(c) for c in zip(*parts))
    copy = size == 0
    none, one = (lambda n: np.zeros(n, np.int64)), (lambda n: np.ones(n, np.int64))
    out = [(leader[copy], doc[copy], one(copy.sum()), none(copy.sum()), none(copy.sum()))]
    order = np.flatnonzero(~copy)
    order = order[np.lexsort((doc[order], size[order], signature[order]))]
    signature, doc, size, shared = signature[order], doc[order], size[order], shared[order]
    begins = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]])) if len(doc) else np.zeros(0, np.int64)
    counts = np.diff(np.append(begins, len(doc)))
    rank = np.arange(len(doc)) - np.repeat(begins, counts)
    of = np.repeat(counts, counts)
    large = of > SMALL_GROUP
    out.append((doc[large], doc[large], one(large.sum()), shared[large].astype(np.int64), none(large.sum())))
    for step in range(1, min(SMALL_GROUP, int(counts.max(initial=1)))):
        i = np.flatnonzero((rank + step < of) & ((of <= SMALL_GROUP) | (step <= NEIGHBOURS)))
        i = i[(100 * size[i] >= PERCENT * size[i + step]) & (doc[i] != doc[i + step])]
        least = np.maximum(shared[i], shared[i + step]).astype(np.int64)
        ends = np.minimum(doc[i], doc[i + step]), np.maximum(doc[i], doc[i + step])
        out.append((*ends, one(len(i)), least, (~large[i]).astype(np.int64)))
    a, b, hits, least, small = (np.concatenate(c) for c in zip(*out))
    if len(a):
        order = np.lexsort((b, a))
        a, b, hits, least, small = a[order], b[order], hits[order], least[order], small[order]
        at = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        a, b, hits, least = a[at], b[at], np.add.reduceat(hits, at), np.minimum.reduceat(least, at)
        small = np.maximum.reduceat(small, at)
    return pa.table({"a": a, "b": b, "hits": hits, "shared": least, "small": small})


def open_cells(shingle: int):
    """A function from (doc, text) to the size of its set and its signatures, with how many of them a linked set must share."""

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for t in few_rows(tables) for row in zip(*(c.to_pylist() for c in t.columns)))
        for kept, data, counts in batches(rows, 1, lower=True, size_limit=TEXT_BYTES):
            hashes, sizes = shingle_sets(data, counts, shingle)
            signature, owner, shared = signatures(hashes, sizes, CLOSE_SPARE)
            by = np.argsort(owner, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(kept)))])
            lists = [pa.LargeListArray.from_arrays(ends, pa.array(c[by])).cast(pa.list_(pa.int64())) for c in (signature.view(np.int64), shared)]
            columns = [pa.array([r[0] for r in kept], pa.int64()), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "size", "signature", "shared"])

    return run


def hashes_of(packed: bytes) -> np.ndarray:
    """The numbers in a set, from their ``SET_BYTES`` highest bytes."""
    out = np.zeros((len(packed) // SET_BYTES, 8), np.uint8)
    out[:, 8 - SET_BYTES :] = np.frombuffer(packed, np.uint8).reshape(-1, SET_BYTES)
    return out.view(np.uint64).ravel()


def similar(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of pairs with their shingle sets, those that link."""
    for rows in pairs:
        good = []
        for one, two in zip(rows["set_a"], rows["set_b"]):
            x, y = hashes_of(one), hashes_of(two)
            both = len(np.intersect1d(x, y, assume_unique=True))
            good.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        yield rows.loc[good, ["a", "b"]]


def as_sets(shingle: int):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for t in few_rows(tables) for row in zip(*(c.to_pylist() for c in t.columns)))
        for kept, data, counts in batches(rows, 1, lower=True, size_limit=TEXT_BYTES):
            hashes, sizes = shingle_sets(data, counts, shingle)
            ends = np.cumsum(sizes)
            short = hashes.view(np.uint8).reshape(-1, 8)[:, 8 - SET_BYTES :]
            sets = [short[e - n : e].tobytes() for e, n in zip(ends, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in kept], pa.int64()), pa.array(sets, pa.binary())], names=["doc", "set"])

    return run


def sets_of(keyed: DataFrame, needed: DataFrame, shingle: int) -> DataFrame:
    """``needed``, which names each ``doc`` once, with the shingle ``set`` of each. Sets are made where the texts are, which stay there."""
    sets = keyed.select("doc", "text").mapInArrow(where_id(may_be_in(needed.select("doc")), as_sets(shingle)), "doc long, set binary")
    return sets.join(needed, "doc")


def linked(keyed: DataFrame, pairs: DataFrame, shingle: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    sets = settled(sets_of(keyed, settled(needed), shingle))
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("set").alias(f"set_{name}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInPandas(similar, "a long, b long")


def connecting(keyed: DataFrame, pairs: DataFrame, known: DataFrame, shingle: int) -> DataFrame:
    """``known`` links and enough of those among ``pairs`` (a, b, hits) to connect all that ``pairs`` can connect.

    Documents that pairs connect form a crowd. Where it takes fewer copies of shingle sets to bring a crowd
    together than to compare it pair by pair, each set moves once for every block of the crowd.
    """
    member = settled(crowds_of(pairs.select("a", "b")))
    sets = settled(sets_of(keyed, member, shingle))
    named = pairs.join(member, F.col("a") == F.col("doc")).groupBy("crowd").agg(F.count("*").alias("pairs"))
    crowds = sets.groupBy("crowd").agg(F.count("*").alias("docs"), blocks_of("set").alias("blocks")).join(named, "crowd")
    crowds = settled(crowds.select("crowd", "blocks", (F.col("blocks") * F.col("docs") <= 2 * F.col("pairs")).alias("together")))
    links = settled(known.select("a", "b").union(links_within(sets.join(crowds.where("together"), "crowd"))))
    wide = member.join(crowds.where("not together"), "crowd").select(F.col("doc").alias("a"))
    rest = settled(pairs.join(wide, "a"))
    return links if rest.isEmpty() else connecting_pairs(keyed, rest, links, shingle)


def connecting_pairs(keyed: DataFrame, pairs: DataFrame, known: DataFrame, shingle: int) -> DataFrame:
    """:func:`connecting`, pair by pair.

    Each document is first compared with the partner that shares most with it. That joins most
    groups of copies, and only pairs whose ends are still apart need a look.
    """
    best = pairs.groupBy("b").agg(F.min_by("a", F.struct(-F.col("hits"), "a")).alias("a"))
    first = settled(known.select("a", "b").union(linked(keyed, best, shingle)))
    apart = settled(with_parts(pairs, components(first)).where("part_a <> part_b").select("a", "b"))
    return first if apart.isEmpty() else settled(first.union(linked(keyed, apart, shingle)))


def with_parts(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``pairs`` with the components ``part_a`` and ``part_b`` of their ends."""
    for end in "ab":
        found = parts.select(F.col("node").alias(end), F.col("component").alias("found"))
        pairs = pairs.join(found, end, "left").withColumn(f"part_{end}", F.coalesce("found", end)).drop("found")
    return pairs


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many numbers each two of ``sets`` have in common, from products of narrow slices of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    values, owner = np.concatenate(sets)[order], owner[order]
    column = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]))
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    edges = np.searchsorted(column, np.arange(0, column.max(initial=-1) + 1 + SLICE, SLICE))
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = np.zeros((len(sets), SLICE), np.float32)
        part[owner[lo:hi], column[lo:hi] % SLICE] = 1
        out += part @ part.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def connecting_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that connect all documents of a block that their shingle sets (``doc``, ``set``) connect.

    They form trees, so there are fewer links than documents.
    """
    doc = rows["doc"].to_numpy()
    sets = [hashes_of(s) for s in rows["set"]]
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets)
    close = 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :] - common)
    unseen, links = np.ones(len(doc), bool), []
    for root in range(len(doc)):
        reached = [root] if unseen[root] else []
        unseen[root] = False
        while reached:
            one = reached.pop()
            others = np.flatnonzero(close[one] & unseen)
            unseen[others] = False
            reached.extend(others.tolist())
            links += [(doc[one], doc[other]) for other in others]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ends.min(axis=1), "b": ends.max(axis=1)})


def crowds_of(pairs: DataFrame) -> DataFrame:
    """Each ``doc`` that ``pairs`` (a, b) name and its ``crowd``, the smallest document that they connect it to."""
    member = components(pairs).select(F.col("node").alias("doc"), F.col("component").alias("crowd"))
    return member.union(member.select(F.col("crowd").alias("doc"), "crowd").distinct())


def blocks_of(sets: str) -> Column:
    """Into how many blocks of bounded size a group of shingle sets is cut."""
    weight = F.greatest(F.octet_length(sets) / SET_BYTES, F.lit(LEAST_WEIGHT))
    return F.ceil(F.sum(weight) / BLOCK_WEIGHT).cast("int")


def links_within(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents of each crowd that their shingle sets connect.

    ``sets`` has crowd, doc, set, and the number of ``blocks`` of the crowd. Each two blocks are compared
    in a task of their own, which returns links only.
    """
    mine, other = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"), F.col("other")
    dealt = sets.select(
        "crowd", "doc", "set", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("crowd", F.least("mine", other).alias("one"), F.greatest("mine", other).alias("two"), "doc", "set")
    return dealt.groupBy("crowd", "one", "two").applyInPandas(connecting_links, "a long, b long")


def links_apart(keyed: DataFrame, crowded: DataFrame, links: DataFrame, shingle: int) -> DataFrame:
    """Links (a, b) between ``crowded`` documents that ``links`` do not connect yet, enough to connect them.

    Documents that may link across components form crowds, which are compared block by block.
    """
    parts = components(links).select(F.col("node").alias("doc"), "component")
    placed = settled(crowded.select("doc").join(parts, "doc", "left").select("doc", F.coalesce("component", "doc").alias("part")))
    cells = keyed.select("doc", "text").mapInArrow(
        where_id(may_be_in(placed.select("doc")), open_cells(shingle)), "doc long, size long, signature array<long>, shared array<long>"
    )
    # Joined while a document is one row; its signatures are hundreds.
    cells = cells.join(placed, "doc").select("doc", "part", "size", F.inline(F.arrays_zip("signature", "shared")))
    groups = cells.groupBy("signature").agg(F.count("*").alias("n"), F.min("part").alias("lo"), F.max("part").alias("hi"))
    torn = settled(groups.where("lo < hi").select("signature", "n"))
    # Pairs that link share ``shared`` signatures, so one of them is not among the ``shared`` - 1 most frequent of either end.
    mine = Window.partitionBy("doc", "shared")
    rare = (
        cells.join(torn, "signature")
        .withColumn("left", F.count("*").over(mine) - F.row_number().over(mine.orderBy("n", "signature")) + 1)
        .where("left >= shared")
    )
    rare = settled(rare.select("signature", "doc", "part", "size"))
    # A crowd: all that common signatures connect, each document by the smallest one that has the signature.
    first = rare.groupBy("signature").agg(F.min("doc").alias("first"), F.min("part").alias("lo"), F.max("part").alias("hi"))
    met = rare.join(first.where("lo < hi"), "signature")
    member = settled(crowds_of(met.select(F.col("doc").alias("a"), F.col("first").alias("b"))))
    sets = sets_of(keyed, member, shingle)
    # Of equal sets in one component, one stands for all.
    once = settled(sets.join(placed, "doc").groupBy("crowd", "part", "set").agg(F.min("doc").alias("doc")))
    return links_within(once.join(once.groupBy("crowd").agg(blocks_of("set").alias("blocks")), "crowd"))


def exact_copies(hashed: DataFrame) -> DataFrame:
    """Documents (doc, digest) with the text of a document ``first`` with a smaller id."""
    hashed = settled(hashed.where("digest is not null"))
    # Kept first, so that the join reads plain rows on both sides and a text with very many copies can be split.
    repeated = settled(hashed.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last"))
    return settled(hashed.join(repeated.select("digest", "first"), "digest").where("doc <> first").select("doc", "digest", "first"))


def near_duplicate_links(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Pairs ``a`` < ``b`` of document ids that link, enough of them to connect all that are connected."""
    keyed = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc"), whole(text).cast("binary").alias("text")
    )
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # Texts without words are no copies of each other.
    digest = F.when(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.sha2("text", 256)))
    hashed = keyed.withColumn("digest", digest)
    copies = exact_copies(hashed.select("doc", "digest"))
    # One document of each group of copies looks for others. Only what may be a copy has to be joined.
    copied = may_be_in(copies.select("doc"))
    first = hashed.where(as_column(copied, "doc")).join(copies, ["doc", "digest"], "left_anti").select("doc", "text")
    signed = packed_signatures(1 + total // BUCKET_BYTES, shingle)
    alone = keyed.select("doc", "text").mapInArrow(where_id(copied, signed, passes=False), PACKED)
    found = settled(
        alone.union(first.mapInArrow(signed, PACKED))
        .groupBy("bucket")
        .applyInArrow(candidate_pairs, "a long, b long, hits long, shared long, small long")
        .groupBy("a", "b")
        .agg(F.sum("hits").alias("hits"), F.min("shared").alias("shared"), F.max("small").alias("small"))
    )
    crowded = settled(found.where("a = b").select(F.col("a").alias("doc"), "hits", "shared"))
    pairs = found.where("a <> b and shared > 0")
    for end in "ab":
        unseen = crowded.select(F.col("doc").alias(end), F.col("hits").alias(f"unseen_{end}"))
        pairs = pairs.join(unseen, end, "left")
    # A pair from a small group may share more in large ones.
    unseen = F.col("small") * F.least(F.coalesce("unseen_a", F.lit(0)), F.coalesce("unseen_b", F.lit(0)))
    enough = F.col("hits") + unseen >= F.col("shared")
    pairs = settled(pairs.where(enough).select("a", "b", "hits"))
    known = found.where("a <> b and shared = 0").select("a", "b").union(copies.select("first", "doc"))
    links = connecting(keyed, pairs, known, shingle)
    # Linked documents that no small group named share all their signatures in large ones.
    crowded = crowded.where("hits >= shared")
    if crowded.isEmpty():
        return links
    return settled(links.union(links_apart(keyed, crowded, links, shingle)))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Of rows that share an id one stays; rows with a null id all stay.
    """
    later = components(near_duplicate_links(docs, doc_id, text)).select(F.col("node").alias("__node"))
    repeated = docs.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("__node")).count().where("count > 1").select("__node")
    repeated = settled(repeated)
    # Documents that neither list names stay where they are.
    named = as_column(may_be_in(later.union(repeated)), doc_id)
    same = F.col(doc_id) == F.col("__node")
    rest = docs.where(named)
    once = rest.join(repeated, same, "left_anti")
    first = rest.join(repeated, same, "left_semi").dropDuplicates([doc_id])
    return docs.where(~named).unionByName(once.unionByName(first).join(later, same, "left_anti"))


def shingle_counts(shingle: int):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for t in few_rows(tables) for row in zip(*(c.to_pylist() for c in t.columns)))
        for kept, data, counts in batches(rows, 1, lower=True, size_limit=TEXT_BYTES):
            _, sizes = shingle_sets(data, counts, shingle)
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in kept], pa.int64()), pa.array(sizes, pa.int64())], names=["doc_id", "n_shingles"])

    return run


def near_duplicates(spark, base_dir: str) -> DataFrame:
    """For every document, its number of shingles and ``component_id``, the smallest id it reaches over links.

    A document without links, without words or with a null id is its own component; rows that
    share an id are one document.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = components(near_duplicate_links(docs)).select(F.col("node").alias("doc_id"), "component")
    sized = docs.select("doc_id", whole("text").cast("binary").alias("text")).mapInArrow(
        shingle_counts(SHINGLE), "doc_id long, n_shingles long"
    )
    return sized.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
