"""Product codes for vectors: each vector becomes a few bytes that name the nearest codebook entries of its parts.

A vector is cut into equal consecutive parts, and each part position has a
codebook of its own, fitted by rounds of assigning parts to their nearest entry
and moving the entries to the middle of their parts.  All arithmetic is on
integers, so the result does not depend on how rows are dealt to tasks.

After the first round hardly any part changes its entry.  So each part's
closest other entries are kept with a lower bound of their distances, nearest
first, and one more bound covers all entries beyond.  When entries move, the
bounds shrink by the moves.  As long as every bound stays above the distance to
the current entry, no other one can be nearer, and nothing is computed.
Otherwise exact integer distances decide: to the kept entries alone if the outer
bound still holds, to all entries if not.  How many entries are kept follows
how many of them such checks needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField, StructType)

SCALE = 256
# Vectors whose distances are computed together: 64 MB for 16 parts and 64 entries of 4 components.
SLICE = 1000
FEWEST_KEPT = 2
LARGEST_BOUND = 60000.0


@dataclass(frozen=True)
class Codes:
    """``rows``: ``row`` (the input's other columns), ``code`` (one byte a part) and ``error``; ``codebooks``: part, entry, component."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components as comma-joined decimal text."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def integer_vectors(rows: DataFrame, vector: str, parts: int) -> DataFrame:
    """``row`` and ``vector``: components times 256, rounded down.

    Dropped are vectors that are null, have a null or non-finite component, or
    whose length is not a multiple of ``parts``.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [c for c in rows.columns if c != vector]
    return rows.where(sound & (F.size(vector) > 0) & (F.size(vector) % parts == 0)).select(
        F.struct(*others).alias("row"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances (m, k) of parts (m, d) to entries (m, k, d)."""
    total = np.zeros(entries.shape[:2], np.int64)
    for i in range(parts.shape[1]):
        total += (parts[:, i, None] - entries[:, :, i]) ** 2
    return total


def _below(values: np.ndarray) -> np.ndarray:
    """Half-precision numbers that are at most ``values``."""
    small = np.clip(values, 0, LARGEST_BOUND).astype(np.float16)
    return np.where(small > values, np.nextafter(small, np.float16(0)), small).astype(np.float16)


@dataclass
class Bounds:
    """Per part: its entry, the closest other entries with their lower bounds, and the bound of all the rest."""

    code: np.ndarray
    near: np.ndarray
    low: np.ndarray
    rest: np.ndarray


def _settle(parts: np.ndarray, at: np.ndarray, entries: np.ndarray, books: np.ndarray, keep: int,
            rest: np.ndarray | None) -> tuple[Bounds, np.ndarray]:
    """Nearest of ``entries`` (m, k) by exact distance, ties to the lower index, and bounds for the others."""
    apart = distances(parts, books[at[:, None], entries])
    best = apart.min(axis=1)
    code = np.where(apart == best[:, None], entries, books.shape[1]).min(axis=1)
    apart = np.where(entries == code[:, None], np.iinfo(np.int64).max, apart)
    order = np.argsort(apart, axis=1, kind="stable")
    low = np.sqrt(np.take_along_axis(apart, order, 1).astype(float))
    beyond = low[:, keep] if low.shape[1] > keep else np.full(len(at), np.inf)
    near = np.take_along_axis(entries, order, 1)[:, :keep]
    return Bounds(code, near, low[:, :keep], beyond if rest is None else np.minimum(rest, beyond)), best


def assign(parts: np.ndarray, at: np.ndarray, books: np.ndarray, known: Bounds | None,
           moved: np.ndarray | None, keep: int) -> tuple[Bounds, np.ndarray]:
    """Nearest entry of every part and its squared distance.

    ``parts`` (m, d) belong to the codebooks ``at`` (m).  ``known`` are the
    bounds before the entries ``moved`` by these distances.
    """
    every = np.arange(books.shape[1])
    if known is None:
        return _settle(parts, at, np.broadcast_to(every, (len(at), len(every))), books, keep, None)
    low = known.low - moved[at[:, None], known.near]
    rest = known.rest - moved.max(axis=1)[at]
    error = distances(parts, books[at, known.code][:, None])[:, 0]
    reach = np.sqrt(error.astype(float)) * (1 + 1e-12)
    needed = (low <= reach[:, None]).sum(axis=1)
    far = rest <= reach
    close = ~far & (needed > 0)
    keep = known.near.shape[1]
    result = Bounds(known.code.copy(), known.near.copy(), low, rest)
    for chosen, entries in ((close, np.concatenate([known.code[:, None], known.near], axis=1)[close]),
                            (far, np.broadcast_to(every, (far.sum(), len(every))))):
        if chosen.any():
            found, error[chosen] = _settle(parts[chosen], at[chosen], entries, books, keep,
                                           rest[chosen] if chosen is close else None)
            result.code[chosen], result.near[chosen] = found.code, found.near
            result.low[chosen], result.rest[chosen] = found.low, found.rest
    # Keep as many entries as nearly all checks needed; what is left out joins the outer bound.
    fewer = min(keep, max(FEWEST_KEPT, int(np.quantile(needed[close], 0.99)) if close.any() else FEWEST_KEPT))
    if fewer < keep:
        order = np.argsort(result.low, axis=1, kind="stable")
        low = np.take_along_axis(result.low, order, 1)
        result = Bounds(result.code, np.take_along_axis(result.near, order, 1)[:, :fewer], low[:, :fewer],
                        np.minimum(result.rest, low[:, fewer]))
    return result, error


def _bytes(values: np.ndarray) -> pa.Array:
    """One binary value for each row of ``values``."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
    ends = np.arange(len(data) + 1, dtype=np.int32) * data.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _numbers(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


STATE = [StructField("kept", IntegerType()), StructField("near", BinaryType()), StructField("low", BinaryType()),
         StructField("rest", BinaryType())]


def _assigning(books: np.ndarray, moved: np.ndarray | None, keep: int, last: bool):
    """Assigns vectors to ``books``; yields their rows with bounds, or with codes and errors after the last round."""
    count = len(books)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.zeros(len(batch), int) if moved is None else batch.column("kept").to_numpy()
            for width in np.unique(widths):
                same = batch.filter(pa.array(widths == width))
                for start in range(0, len(same), SLICE):
                    yield one(same.slice(start, SLICE), int(width))

    def one(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
        n = len(rows)
        parts = rows.column("vector").flatten().to_numpy().reshape(n * count, -1)
        at, known = np.tile(np.arange(count), n), None
        if moved is not None:
            near = _numbers(rows.column("near"), np.uint8).reshape(n * count, width).astype(int)
            low = _numbers(rows.column("low"), np.float16).reshape(n * count, width).astype(float)
            known = Bounds(_numbers(rows.column("code"), np.uint8).astype(int), near, low,
                           _numbers(rows.column("rest"), np.float16).astype(float))
        found, error = assign(parts, at, books, known, moved, keep)
        code = _bytes(found.code.astype(np.uint8).reshape(n, -1))
        if last:
            return pa.RecordBatch.from_arrays([rows.column("row"), code, pa.array(error.reshape(n, -1).sum(axis=1))],
                                              ["row", "code", "error"])
        return pa.RecordBatch.from_arrays(
            [rows.column("row"), rows.column("vector"), code, pa.array(np.full(n, found.near.shape[1], np.int32)),
             _bytes(found.near.astype(np.uint8).reshape(n, -1)), _bytes(_below(found.low).reshape(n, -1)),
             _bytes(_below(found.rest).reshape(n, -1))], ["row", "vector", "code", "kept", "near", "low", "rest"])

    return of


def _totals(parts: int, entries: int, size: int):
    """Sums each task's parts by their entry: ``slot`` is the entry, ``place`` the component, or -1 for the number of parts."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, size + 1), np.int64)
        for batch in batches:
            slots = _numbers(batch.column("code"), np.uint8) + np.tile(np.arange(parts) * entries, len(batch))
            np.add.at(total, slots, np.insert(batch.column("vector").flatten().to_numpy().reshape(-1, size), 0, 1, axis=1))
        slot, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(place - 1), pa.array(total[slot, place])],
                                         ["slot", "place", "total"])

    return of


def _moved_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Entries at the componentwise mean of their parts, rounded down; unused ones stay.

    The sums that reach the driver are one number for each component of the codebooks.
    """
    parts, entries, size = books.shape
    sums = (assigned.select("code", "vector").mapInArrow(_totals(parts, entries, size), "slot long, place long, total long")
            .groupBy("slot", "place").agg(F.sum("total").alias("total")).collect())
    total = np.zeros((parts * entries, size + 1), np.int64)
    for row in sums:
        total[row.slot, row.place + 1] = row.total
    number = total[:, :1]
    return np.where(number > 0, total[:, 1:] // np.maximum(number, 1), books.reshape(-1, size)).reshape(books.shape)


def compress(rows: DataFrame, folder: str, key: str = "vec_id", vector: str = "embedding", parts: int = 16,
             entries: int = 64, rounds: int = 2) -> Codes | None:
    """Fit codebooks to all vectors of ``rows`` and encode every vector; None if there is none to encode.

    Each codebook starts as that part of the ``entries`` vectors with the smallest
    ``key`` (fewer vectors: as many as there are).  ``entries`` is at most 256.
    Rounds hand their bounds to each other through files below ``folder``.
    Equal vectors get equal codes; repeated keys and null keys are rows like any
    other.  Vectors of another length than the first one are left out.  Squared
    distances are exact for components below a million.
    """
    whole = integer_vectors(rows, vector, parts)
    first = [r.vector for r in whole.orderBy(F.col(f"row.{key}").asc_nulls_last(), "vector").limit(entries).collect()]
    if not first:
        return None
    length = len(first[0])
    books = np.array([v for v in first if len(v) == length], np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1)
    vectors = StructField("vector", ArrayType(LongType()))
    row, code = whole.schema["row"], StructField("code", BinaryType())
    state, moved, keep = whole.where(F.size("vector") == length), None, max(FEWEST_KEPT, books.shape[1] // 8)
    for number in range(rounds):
        (state.mapInArrow(_assigning(books, moved, keep, False), StructType([row, vectors, code, *STATE]))
         .write.option("compression", "zstd").parquet(f"{folder}/round-{number}"))
        state, before = rows.sparkSession.read.parquet(f"{folder}/round-{number}"), books
        books = _moved_books(state, books)
        moved = np.sqrt(((books - before) ** 2).sum(axis=2).astype(float)) * (1 + 1e-12)
    coded = state.mapInArrow(_assigning(books, moved, keep, True), StructType([row, code, StructField("error", LongType())]))
    return Codes(coded, books)
