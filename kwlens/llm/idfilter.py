"""A filter of bounded size that says which rows a join may concern, so that the others need not move."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlens.llm.batches import few_rows, mixed

# The filter is a bitmap of so many pages of so many bytes, 4 MB in all. Each id sets two bits.
PAGES, PAGE_BYTES = 1024, 4096
BITS = np.uint64(8 * PAGES * PAGE_BYTES)


def bits_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each id."""
    spread = mixed(ids.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return (spread >> np.uint64(32)) % BITS, mixed(spread) % BITS


def pages_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages in which the ids of a task set bits."""
    bitmap = np.zeros((PAGES, PAGE_BYTES), np.uint8)
    for batch in batches:
        for bits in bits_of(batch[0].to_numpy()):
            np.bitwise_or.at(bitmap.reshape(-1), bits >> np.uint64(3), np.uint8(1) << (bits & np.uint64(7)).astype(np.uint8))
    used = np.flatnonzero(bitmap.any(axis=1))
    if len(used):
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([bitmap[p].tobytes() for p in used], pa.binary())], ["page", "bits"])


Test = Callable[[pa.Array], np.ndarray]


def may_be_in(ids: DataFrame) -> Test:
    """A test for arrays of whole numbers: true for all that are in the one column of ``ids``, and for few others.

    Nulls are never in. The share of others grows with the number of ids: about 1 in 100 at two
    million, a fifth at ten million. Only the work depends on it, as an exact join follows.
    """
    pages = ids.toDF("id").where("id is not null").select(F.col("id").cast("long")).mapInArrow(pages_of, "page long, bits binary")
    bitmap = np.zeros((PAGES, PAGE_BYTES), np.uint8)
    for page, bits in pages.groupBy("page").agg(F.bitmap_or_agg("bits")).collect():
        bitmap[page] = np.frombuffer(bits, np.uint8)
    flat = bitmap.reshape(-1)

    def test(values: pa.Array) -> np.ndarray:
        there = values.is_valid().to_numpy(zero_copy_only=False)
        bits = bits_of(values.fill_null(0).to_numpy(zero_copy_only=False))
        one, two = (flat[b >> np.uint64(3)] >> (b & np.uint64(7)).astype(np.uint8) & 1 for b in bits)
        return there & (one & two).astype(bool)

    return test


def as_column(test: Test, value: Column | str) -> Column:
    """``test`` for a column of whole numbers."""

    @F.pandas_udf("boolean")
    def passes(values: pd.Series) -> pd.Series:
        return pd.Series(test(pa.array(values, pa.int64(), from_pandas=True)))

    return passes((F.col(value) if isinstance(value, str) else value).cast("long"))


def where_id(test: Test, run: Callable, passes: bool = True) -> Callable:
    """``run``, a function of Arrow batches, for those rows only whose first value passes ``test``, or does not.

    Choosing rows inside the function saves a Python process of its own for the test.
    """
    return lambda batches: run(b.filter(pa.array(test(b[0]) == passes)) for b in few_rows(batches))
