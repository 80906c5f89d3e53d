"""Near-duplicate groups of documents from 64-bit SimHash fingerprints.

A fingerprint summarises the word shingles of a whole text; texts that differ
in a few words differ in a few bits.  Fingerprints at most ``max_distance``
bits apart are linked, and linked documents form a group.

Candidates come from a ring filter.  The 64 bits are cut into
``max_distance + 1`` consecutive segments on a ring.  If two fingerprints
differ in at most ``max_distance`` bits, then some segment starts a chain
whose first ``n`` segments differ in at most ``n - 1`` bits, for every ``n``:
were every chain to break its budget, the budgets broken around the ring would
add up to more than the distance.  So the first segment is equal and the
second differs in one bit at most, which leaves one of its halves equal.
Fingerprints therefore meet in buckets keyed by a segment and half of the next
one, and the longer chains prune pairs before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from weekcast.llm.common import connected_components, with_first
from weekcast.session import materialize

BITS = 64
SEED = 42
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprint(text: str | None, width: int) -> int:
    """SimHash of the ``width``-word shingles of ``text`` as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased.  A shorter text is one shingle; a text without words has
    fingerprint 0.  A bit is 1 if more than half of the shingle hashes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    counts, total = np.zeros(BITS, np.int64), max(1, len(words) - width + 1)
    for start in range(0, total, 1 << 16):
        stop = min(total, start + (1 << 16))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), SEED)
                           for i in range(start, stop)], dtype="<u8")
        slots = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += (np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """Column of :func:`text_fingerprint` values."""
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(x, width) for x in texts], dtype="int64")

    return of(text)


def ring_masks(max_distance: int) -> list[list[int]]:
    """Per ring position, the bits of its first segment, first two segments, and so on."""
    count = max_distance + 1
    edges = [BITS * i // count for i in range(count + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [[sum(segments[(i + j) % count] for j in range(n + 1)) for n in range(count)] for i in range(count)]


def bucket_masks(max_distance: int) -> list[tuple[int, int]]:
    """Pairs of ring position and bits that must be equal: a segment and half of the next one."""
    found = []
    for position, chain in enumerate(ring_masks(max_distance)):
        if max_distance == 0:
            found.append((position, chain[0]))
            continue
        bits = [b for b in range(BITS) if (chain[1] ^ chain[0]) >> b & 1]
        for half in (bits[:len(bits) // 2], bits[len(bits) // 2:]):
            found.append((position, chain[0] | sum(1 << b for b in half)))
    return found


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _linked(position: np.ndarray, run: np.ndarray, prints: np.ndarray, chains: np.ndarray) -> np.ndarray:
    """Links between rows of the same run, leaving out those that earlier links already connect."""
    label, at, found = np.arange(len(run)), np.arange(len(run)), []
    for step in range(1, len(run)):
        at = at[:np.searchsorted(at, len(run) - step)]
        at = at[run[at] == run[at + step]]
        if not len(at):
            break
        left = at[label[at] != label[at + step]]
        differing = prints[left] ^ prints[left + step]
        for allowed in range(1, chains.shape[1]):
            keep = np.bitwise_count(differing & chains[position[left], allowed]) <= allowed
            left, differing = left[keep], differing[keep]
        if len(left):
            found.append(np.stack([left, left + step]))
            low, high = np.sort(np.stack([label[left], label[left + step]]), axis=0)
            np.minimum.at(label, high, low)
            while (label != label[label]).any():
                label = label[label]
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)


def _bucket_links(max_distance: int):
    chains = np.array(ring_masks(max_distance), dtype=np.uint64)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_end(batches):
            if batch is not None:
                columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
                rest = columns if rest is None else [np.concatenate(x) for x in zip(rest, columns)]
            if rest is None or not len(rest[0]):
                continue
            new = np.ones(len(rest[0]), bool)
            new[1:] = np.any([x[1:] != x[:-1] for x in rest[:3]], axis=0)
            whole = len(new) if batch is None else np.flatnonzero(new)[-1]
            position, prints = rest[0][:whole], rest[3][:whole]
            a, b = _linked(position, np.cumsum(new)[:whole], prints.view(np.uint64), chains)
            rest = [x[whole:] for x in rest]
            yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

    return links


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, max_distance: int, block: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``prints(fingerprint)``.

    They connect exactly the fingerprints that chains of at most
    ``max_distance`` differing bits connect; links that add nothing to a
    bucket's connections are left out, so output stays in proportion to input.
    A bucket of more than ``block`` fingerprints is cut into blocks, and every
    pair of blocks is compared in a group of its own.
    """
    buckets = F.explode(F.array(*[
        F.struct(F.lit(position).alias("position"), F.lit(k).alias("part"),
                 F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for k, (position, mask) in enumerate(bucket_masks(max_distance))]))
    rows = prints.select("fingerprint", buckets.alias("k")).select("k.*", "fingerprint")
    large = (rows.groupBy("part", "bits").count().where(F.col("count") > block)
             .select("part", "bits", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own))))
    groups = (rows.join(large, ["part", "bits"], "left").select("position", "part", "bits", "fingerprint",
                                                                other.alias("pair"))
              .select("position", F.xxhash64("part", "pair").alias("part"), "bits", "fingerprint"))
    return (groups.repartition("part", "bits").sortWithinPartitions("part", "bits")
            .mapInArrow(_bucket_links(max_distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  Null, empty and wordless texts share fingerprint
    0.  Rows with a null ``doc_id`` are kept; their component is named by the
    others in it, or null.  Repeated rows stay repeated; columns of ``docs``
    other than ``doc_id`` and ``text`` are not read.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    named = with_first(rooted, roots).select("fingerprint", F.col("first").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
