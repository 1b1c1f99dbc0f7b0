"""Compact codes for vectors: each vector is cut into parts, each part named by the nearest entry of a codebook.

Codebooks are fitted by ball k-means. The parts nearest to an entry form its ball. Half-way to the
nearest other entry lies the ball's stable core, whose parts keep their entry without any work;
beyond it lie rings, and a part in the n-th ring is compared with the n nearest entries only. All
numbers are integers, so the bounds lose nothing and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlens.llm.text import settled

# Components are multiplied by this and rounded down to integers.
SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Squared distances of integers below this stay exact in double precision.
LARGEST = 2**23
# Vectors worked on at a time.
BATCH_ROWS = 16384


def whole_numbers(x: np.ndarray) -> np.ndarray:
    """Components as integers, rounded down."""
    scaled = np.floor(np.asarray(x, np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST // SCALE}")
    return scaled


def squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", x, x)


def nearest(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The nearest entry of each part, the first of equally near ones, by comparing with all entries."""
    return np.argmin(squares(book) - 2 * (parts @ book.T), axis=1)


def nearest_from(parts: np.ndarray, book: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, starting from the entries ``guess``.

    An entry further from the guessed one than twice the part's distance to it cannot be nearer to
    the part, so each part meets only the neighbours that its ring admits.
    """
    apart = squares(book[:, None] - book[None])
    np.fill_diagonal(apart, -1)
    neighbours = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, neighbours, axis=1)
    best, error = guess.copy(), squares(parts - book[guess])
    reach = 4 * error
    # A ball's radius says which entries are its neighbours at all.
    radius = np.zeros(len(book))
    np.maximum.at(radius, guess, reach)
    admitted = (apart <= radius[:, None]).sum(axis=1)
    for ring in range(1, admitted.max(initial=1)):
        active = np.flatnonzero(apart[guess, ring] <= reach) if ring == 1 else active[apart[guess[active], ring] <= reach[active]]
        if not len(active):
            break
        other = neighbours[guess[active], ring]
        far = squares(parts[active] - book[other])
        better = (far < error[active]) | ((far == error[active]) & (other < best[active]))
        best[active[better]], error[active[better]] = other[better], far[better]
    return best, error


def vectors_of(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in larger batches, and their vectors as one matrix."""
    kept, n = [], 0
    for batch in batches:
        kept.append(batch)
        n += batch.num_rows
        if n >= BATCH_ROWS:
            yield whole_table(kept, column)
            kept, n = [], 0
    if n:
        yield whole_table(kept, column)


def whole_table(batches: list[pa.RecordBatch], column: str) -> tuple[pa.Table, np.ndarray]:
    rows = pa.Table.from_batches(batches)
    flat = rows[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return rows, flat.reshape(rows.num_rows, -1)


def first_codes(books: np.ndarray):
    """A function that turns vectors into integers and gives each part its nearest entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in vectors_of(batches, "vector"):
            vectors = whole_numbers(vectors)
            parts = vectors.reshape(len(vectors), len(books), -1)
            codes = np.stack([nearest(parts[:, p], book) for p, book in enumerate(books)], axis=1)
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
            numbers = pa.ListArray.from_arrays(offsets, pa.array(vectors.ravel().astype(np.int32)))
            rows = rows.set_column(rows.schema.get_field_index("vector"), "vector", numbers)
            yield from rows.append_column("codes", packed(codes)).to_batches()

    return run


def packed(codes: np.ndarray) -> pa.Array:
    """One byte per part."""
    data = codes.astype(np.uint8).tobytes()
    size = codes.shape[1]
    return pa.array([data[i : i + size] for i in range(0, len(data), size)], pa.binary())


def unpacked(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(rows.num_rows, -1).astype(np.int64)


def part_sums(books: np.ndarray | None):
    """A function that adds up the parts of each entry, by the nearest entry in ``books`` or else by stored codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for rows, vectors in vectors_of(batches, "vector"):
            codes = unpacked(rows)
            parts = vectors.reshape(len(vectors), codes.shape[1], -1).astype(np.float64)
            for p in range(codes.shape[1]):
                code = codes[:, p] if books is None else nearest_from(parts[:, p], books[p], codes[:, p])[0]
                counted = np.column_stack([np.ones(len(code)), parts[:, p]])
                totals = np.stack([np.bincount(code, column) for column in counted.T], axis=1).astype(np.int64)
                for entry in np.flatnonzero(totals[:, 0]):
                    sums[p, entry] = sums.get((p, entry), 0) + totals[entry]
        if sums:
            part, entry = zip(*sums)
            columns = np.array(list(sums.values())).T
            names = ["part", "entry", "n", *(f"x{i}" for i in range(len(columns) - 1))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (part, entry, *columns)], names)

    return run


def final_codes(books: np.ndarray):
    """A function that gives each vector its final codes and their total squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in vectors_of(batches, "vector"):
            codes = unpacked(rows)
            parts = vectors.reshape(len(vectors), len(books), -1).astype(np.float64)
            found = [nearest_from(parts[:, p], book, codes[:, p]) for p, book in enumerate(books)]
            errors = np.sum([error for _, error in found], axis=0).astype(np.int64)
            rows = rows.drop_columns(["vector", "codes"]).append_column("codes", packed(np.stack([c for c, _ in found], axis=1)))
            yield from rows.append_column("error", pa.array(errors)).to_batches()

    return run


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def vector_codes(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: an array by part, entry and position within the part.

    The table has ``vec_id``, the columns ``keep``, ``codes`` (one byte per part) and ``error``, the
    squared distance between a vector's integers and the entries that stand for it. Codebooks start
    from the ``entries`` (at most 256) vectors with the smallest ids, nulls first, or from all where there are fewer;
    ``rounds`` times, every part goes to its nearest entry, the first of equally near ones, and each
    entry becomes the mean of its parts, rounded down. Entries without parts stay.

    Vectors that are null, empty or hold a null, NaN or infinite component are dropped. All others must have as
    many components as the first, a multiple of ``parts``. Repeated rows and ids stay and count
    each. No vectors give no rows and codebooks without entries. Other columns are ignored.
    """
    named = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), *(F.col(c).alias(f"keep_{c}") for c in keep))
    good = named.where(usable(F.col("vector")))
    seeds = good.select("id", "vector").orderBy("id", "vector").limit(entries).collect()
    schema = good.drop("vector").schema
    names = [F.col("id").alias(vec_id), *(F.col(f"keep_{c}").alias(c) for c in keep), "codes", "error"]
    if not seeds:
        empty = good.select("*", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty.select(names), np.zeros((parts, 0, 0), np.int64)
    n_components = len(seeds[0].vector)
    if n_components % parts:
        raise ValueError(f"vectors of {n_components} components cannot be cut into {parts} equal parts")
    same = F.when(F.size("vector") == n_components, F.col("vector")).otherwise(
        F.raise_error(F.lit(f"a vector does not have {n_components} components"))
    )
    books = whole_numbers([row.vector for row in seeds]).reshape(len(seeds), parts, -1).swapaxes(0, 1)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    coded = settled(
        good.select("id", *(f"keep_{c}" for c in keep), same.alias("vector")).mapInArrow(
            first_codes(books), f"{columns}, vector array<int>, codes binary"
        )
    )
    width = n_components // parts
    sums_schema = "part long, entry long, n long" + "".join(f", x{i} long" for i in range(width))
    for done in range(rounds):
        # The stored codes are those of the first books; later books start from them.
        sums = coded.select("vector", "codes").mapInArrow(part_sums(books if done else None), sums_schema)
        books = books.copy()
        for part, entry, n, *total in sums.groupBy("part", "entry").sum("n", *(f"x{i}" for i in range(width))).collect():
            books[part, entry] = [x // n for x in total]
    found = coded.mapInArrow(final_codes(books), f"{columns}, codes binary, error long")
    return found.select(names), books.astype(np.int64)


def compressed_vectors(spark, base_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, the error of each label, and a hash of the codebooks."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    codes, books = vector_codes(vectors, keep=("label",))
    codes = settled(codes)
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
