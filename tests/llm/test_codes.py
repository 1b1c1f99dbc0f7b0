"""Vector codes against plain comparisons with every codebook entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from kwlens.llm import codes


def plain_codes(rows, parts, entries, rounds):
    """Codes by comparing every part with every entry, in Python integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    piece = lambda v, p: v[p * width : (p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    seeds = [v for _, v in sorted(kept)[:entries]]
    books = [[piece(v, p) for v in seeds] for p in range(parts)]
    assign = lambda: [[min(range(len(b)), key=lambda e: (far(piece(v, p), b[e]), e)) for p, b in enumerate(books)] for _, v in kept]
    for _ in range(rounds):
        given = assign()
        for p, book in enumerate(books):
            for e in range(len(book)):
                own = [piece(v, p) for (_, v), code in zip(kept, given) if code[p] == e]
                if own:
                    book[e] = [sum(x) // len(own) for x in zip(*own)]
    errors = lambda code, v: sum(far(piece(v, p), books[p][c]) for p, c in enumerate(code))
    return sorted((i, bytes(code), errors(code, v)) for (i, v), code in zip(kept, assign())), books


@pytest.mark.parametrize("entries, spread", [(5, 0.02), (12, 1.0), (500, 0.3)])
def test_codes_equal_plain_comparison(spark, entries, spread):
    rng = random.Random(entries)
    # Coarse values make many ties.
    rows = [(i, [rng.randint(-9, 9) * spread / 4 for _ in range(8)]) for i in range(-20, 180)]
    rows += [(900, None), (901, [0.1] * 7 + [None]), (902, [0.1] * 7 + [math.nan]), (903, [math.inf] + [0.0] * 7), (904, [])]
    rows += [rows[3], rows[3], (5, rows[9][1])]
    df = spark.createDataFrame([(i, v, "x", b"mine") for i, v in rows], "vec_id long, embedding array<double>, label string, codes binary")
    entries = min(entries, 256)
    found, books = codes.vector_codes(df.repartition(3), keep=("label",), parts=4, entries=entries)
    expected, expected_books = plain_codes(rows, 4, entries, codes.ROUNDS)
    assert sorted((r.vec_id, bytes(r.codes), r.error) for r in found.collect()) == expected
    assert books.tolist() == expected_books
    assert found.columns == ["vec_id", "label", "codes", "error"]


def test_rings_find_the_first_nearest_entry():
    rng = np.random.default_rng(1)
    for size in (2, 9, 64):
        book = rng.integers(-6, 6, (size, 3)).astype(float)
        parts = rng.integers(-8, 8, (500, 3)).astype(float)
        found, error = codes.nearest_from(parts, book, rng.integers(0, size, 500))
        assert (found == codes.nearest(parts, book)).all()
        assert (error == ((parts - book[found]) ** 2).sum(axis=1)).all()


def test_no_vectors_and_unfit_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    empty, books = codes.vector_codes(spark.createDataFrame([(1, None)], schema))
    assert empty.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        codes.vector_codes(spark.createDataFrame([(1, [0.5, 1.0])], schema))


def test_table_of_codes(spark, scratch):
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(32)], i % 3 or None) for i in range(150)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    expected, books = plain_codes([r[:2] for r in rows], 16, 64, 2)
    label = {i: l for i, _, l in rows}
    totals = {}
    for i, _, error in expected:
        totals[label[i]] = totals.get(label[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = sorted(tuple(r) for r in codes.compressed_vectors(spark, scratch).collect())
    assert found == [(i, code.hex(), error, totals[label[i]], digest) for i, code, error in expected]
