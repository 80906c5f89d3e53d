"""Find and remove passages of test items in training documents.

Every run of ``window`` consecutive words of a test item is a window (a
shorter item is one window).  The windows travel to all tasks as a hash table;
documents are scanned once, without a shuffle, and a hit is verified word by
word.  Items are handled in blocks of bounded size, under 300 MB in a Python
worker: a larger test set takes more scans, never more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from weekcast.llm.common import bounded_batches, without_ids

# Words are runs of 0-9, a-z and non-ASCII characters, after lower-casing A-Z; the rest separates.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 32
                   for b in range(256))
HITS = "n_words long, spans array<struct<first:int,last:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def window_table(items: list[tuple[str, str | None]], window: int) -> tuple[dict, dict]:
    """Word numbers, and per window length the items of each window (keyed by its word numbers)."""
    numbers: dict[bytes, int] = {}
    windows: dict[int, dict[bytes, set[str]]] = {}
    for item, text in items:
        ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)], np.int32)
        size = min(window, len(ids))
        for start in range(len(ids) - size + 1 if size else 0):
            windows.setdefault(size, {}).setdefault(ids[start:start + size].tobytes(), set()).add(item)
    return numbers, windows


def find_windows(words: list[bytes], numbers: dict, windows: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged spans ``(first word, word after the last)`` that windows cover, and the items they are from."""
    ids = np.fromiter((numbers.get(w, 0) for w in words), np.int32, len(words))
    unknown = np.concatenate([[0], np.cumsum(ids == 0)])
    hits, items = [], set()
    for size, known in windows.items():
        if size > len(ids):
            continue
        for start in np.flatnonzero(unknown[size:] == unknown[:-size]).tolist():
            found = known.get(ids[start:start + size].tobytes())
            if found:
                hits.append((start, start + size))
                items |= found
    return merged(hits), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan(table: Broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, windows = table.value
        for batch in bounded_batches(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                spans, items = find_windows(words, numbers, windows)
                rows.append((len(words), [{"first": a, "last": b} for a, b in spans], sorted(items)))
            count, spans, items = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])

    return scan


def _merged_spans(spans: Column) -> Column:
    @pandas_udf("array<struct<first:int,last:int>>")
    def merge(rows: pd.Series) -> pd.Series:
        return pd.Series([[{"first": a, "last": b} for a, b in merged([(x["first"], x["last"]) for x in row])]
                          for row in rows])

    return merge(spans)


def item_blocks(items: DataFrame, max_chars: int) -> Iterator[list[tuple[str, str | None]]]:
    """The test items, streamed to the driver in blocks of about ``max_chars`` characters."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(row[1] or "") > max_chars:
            yield block
            block, size = [], 0
        block.append((row[0] or "", row[1]))
        size += len(row[1] or "")
    yield block


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, max_chars: int = 5_000_000) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, the ``spans`` of words that windows cover, and the ``items``.

    Null and empty texts have no words.  Items without words never occur; a
    null ``item_id`` counts as an empty name, and items that share an id count
    once.  Rows stay apart whatever their ids: with more than one block of
    items, the hits of a row are put together by its id and its text.
    """
    context = docs.sparkSession.sparkContext
    key = F.struct("doc_id", F.sha2("text", 256).alias("digest"))
    tables = [context.broadcast(window_table(block, window)) for block in item_blocks(items, max_chars)]
    only = docs.select("doc_id" if len(tables) == 1 else key.alias("doc_id"), "text")
    schema = f"doc_id {only.schema['doc_id'].dataType.simpleString()}, {HITS}"
    found = [only.mapInArrow(_scan(table), schema) for table in tables]
    if len(found) == 1:
        return found[0]
    joined = reduce(DataFrame.union, found).groupBy("doc_id").agg(
        (F.count("*") / len(tables)).cast("int").alias("rows"),
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    merged_rows = joined.withColumn("spans", _merged_spans(F.col("spans")))
    return merged_rows.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id.doc_id", "n_words", "spans", "items")


def hit_report(hits: DataFrame) -> DataFrame:
    """Counts and a digest of the item ids for the rows of :func:`benchmark_hits`."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    items = F.array_sort(F.array_distinct("items"))
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                       F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                       (F.size("spans") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in whose text no window of any item occurs, with all their columns.

    Rows with a null ``doc_id`` stay.
    """
    bad = benchmark_hits(docs, items, window).where(F.size("spans") > 0).select("doc_id")
    return without_ids(docs, bad)
