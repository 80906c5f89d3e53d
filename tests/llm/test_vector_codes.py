"""Vector codes against plain integer k-means over all entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.conftest import tables
from weekcast.llm import results as L
from weekcast.llm import vector_codes


def plain(vectors: list[list[float]], parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(np.array(vectors, float) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for number in range(rounds + 1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=-1)
        code = apart.argmin(axis=-1)
        if number < rounds:
            for p in range(parts):
                for k in range(books.shape[1]):
                    if (code[:, p] == k).any():
                        books[p, k] = x[code[:, p] == k, p].sum(axis=0) // (code[:, p] == k).sum()
    return code, apart.min(axis=-1).sum(axis=-1), books


@pytest.mark.parametrize("rounds", [1, 2, 6])
def test_codes_equal_plain_assignment(spark, scratch_dir, rounds):
    # Made-up vectors in clumps, with copies, ties, and odd rows that are left out.
    rng = np.random.default_rng(rounds)
    centres = rng.normal(0, 1, (30, 8))
    vectors = [(centres[i % 30] + rng.normal(0, 0.2, 8)).round(2).tolist() for i in range(2500)]
    vectors[40:60] = [vectors[0]] * 20
    odd = [None, [1.0] * 7 + [None], [math.nan] * 8, [math.inf] * 8, [], [1.0] * 7, [1.0] * 16]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(9000 + i, v, "odd") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(7)
    got = vector_codes.compress(df, scratch_dir, parts=4, entries=32, rounds=rounds)
    code, error, books = plain(vectors, 4, 32, rounds)
    assert (got.codebooks == books).all()
    assert {(r.row.vec_id, bytes(r.code), r.error) for r in got.rows.collect()} == {
        (i, bytes(c.astype(np.uint8)), int(e)) for i, (c, e) in enumerate(zip(code, error))}


def test_few_and_no_vectors(spark, scratch_dir):
    schema = "vec_id long, embedding array<float>, label int"
    few = spark.createDataFrame([(None, [1.0, 2.0], 1), (3, [1.0, 2.0], None), (3, [-0.001, 0.0], 1)], schema)
    rows = vector_codes.compress(few, scratch_dir, parts=2).rows.collect()
    assert sorted(str(r.row.vec_id) for r in rows) == ["3", "3", "None"] and all(r.error == 0 for r in rows)
    assert vector_codes.compress(few.limit(0), scratch_dir) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_label_errors_add_up(spark, scale):
    rows = L.compressed_vectors(spark, tables(scale)).collect()
    label = {r.vec_id: r.label for r in spark.read.parquet(f"{tables(scale)}/embeddings.parquet").collect()}
    for r in rows:
        assert len(r.code) == 32 and r.label_error == sum(x.error for x in rows if label[x.vec_id] == label[r.vec_id])
