"""Remove every passage of ``length`` bytes or more that also occurs elsewhere, by sorting suffixes.

Sorting the suffixes of a whole corpus would move each text hundreds of times.
Instead every window of ``length`` bytes is represented by its anchor: the
``GRAM`` bytes in it with the smallest hash.  Equal windows have equal anchors
at equal places, and neighbouring windows mostly share theirs, so a text has
about one anchor per 150 bytes, each with the stretch of windows around it.

- An anchor whose bytes occur once belongs to no repeated window.
- A stretch that occurs twice as a whole is repeated as a whole.
- The other stretches of an anchor are sorted, once by what follows the anchor
  and once by what precedes it, which gives the common lengths of neighbours.
  Two stretches share a window exactly if they agree on some number of bytes
  before the anchor and on the rest of ``length`` after it.
- An anchor with more than ``MOST_SORTED`` different stretches, such as one in a
  passage that much of the corpus quotes, is too large for one task.  Its
  windows are counted one by one instead, which any number of tasks can share.

Suffixes are sorted the deep-shallow way: a multikey quicksort, eight bytes at
a time, down to ``SHALLOW`` bytes, then a blind trie for each group that still
agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import bounded_batches
from weekcast.operators.joins import join_back
from weekcast.session import run_dir

GRAM = 96
SHALLOW = 32
MOST_SORTED = 20_000
PIECE = 1 << 20
POSITION_BITS = 24
_random = np.random.default_rng(400)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
STRETCH = "doc_id {id}, text_key binary, gram long, content long, first long, anchor long, stop long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(self.up):
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up, self.down


POWERS = Powers()


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def stretches(data: np.ndarray, edges: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor in texts laid end to end; text ``i`` is ``data[edges[i]:edges[i + 1]]``.

    Returns hashes of the anchor and of the stretch, and the stretch's first
    byte, its anchor and its end.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.uint64 if i < 2 else np.int64) for i in range(5))
    up, down = POWERS.upto(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)])
    grams = _mixed((sums[gram:] - sums[:-gram]) * down[:len(data) - gram + 1])
    keyed = (grams >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (window_minimum(keyed, length - gram + 1) & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    inside = np.zeros(len(anchors) + 1, np.int64)
    ends = np.maximum(edges[:-1], edges[1:] - length + 1)
    np.add.at(inside, np.minimum(edges[:-1], len(anchors)), 1)
    np.add.at(inside, np.minimum(ends, len(anchors)), -1)
    inside = np.cumsum(inside)[:-1] > 0
    change = np.ones(len(anchors), bool)
    change[1:] = anchors[1:] != anchors[:-1]
    change[edges[:-1][edges[:-1] < len(anchors)]] = True
    first = np.flatnonzero(change & inside)
    breaks = np.flatnonzero(change | ~inside)
    after = np.append(breaks, len(anchors))[np.searchsorted(breaks, first, side="right")]
    stop, anchor = after - 1 + length, anchors[first]
    content = _mixed((sums[stop] - sums[first]) * down[first] + _mixed(((stop - first) << 20 | (anchor - first))
                                                                       .astype(np.uint64)))
    return grams[anchor], content, first, anchor, stop


def _find_stretches(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", PIECE):
            pieces = []  # row, offset in its text, bytes; long texts are cut, with every window in one piece
            for row, text in enumerate(batch.column("text").to_pylist()):
                for at in range(0, max(1, len(text) - length + 1), PIECE):
                    pieces.append((row, at, text[at:at + PIECE + length - 1]))
            while pieces:
                count = size = 0
                while count < len(pieces) and (not count or size + len(pieces[count][2]) <= 2 * PIECE):
                    size += len(pieces[count][2])
                    count += 1
                part, pieces = pieces[:count], pieces[count:]
                edges = np.cumsum([0] + [len(x[2]) for x in part])
                found = stretches(np.frombuffer(b"".join(x[2] for x in part), np.uint8), edges, length, gram)
                of = np.searchsorted(edges, found[2], side="right") - 1
                shift = np.array([x[1] for x in part])[of] - edges[of]
                rows = pa.array(np.array([x[0] for x in part])[of])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                     *(pa.array(x.view(np.int64)) for x in found[:2]), *(pa.array(x + shift) for x in found[2:])],
                    ["doc_id", "text_key", "gram", "content", "first", "anchor", "stop"])

    return find


def common_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differing.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes], members: list[int], skip: int) -> tuple[list[int], list[int]]:
    """Sort ``members`` of ``strings``, which agree on ``skip`` bytes; also the common length with the one before.

    Inner nodes hold only a depth and branches by the byte there (-1: the
    string ends).  A string finds its place by following branches unseen,
    comparing once with the leaf it meets, and branching off at that depth.
    """
    same: dict[bytes, list[int]] = {}
    for i in members:
        same.setdefault(strings[i], []).append(i)
    root: tuple | bytes | None = None
    for text in same:
        if root is None:
            root = text
            continue
        node = root
        while isinstance(node, tuple):
            branch = node[1].get(text[node[0]] if len(text) > node[0] else -1)
            node = next(iter(node[1].values())) if branch is None else branch
        depth = common_length(text, node)
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][text[node[0]]]
        here = text[depth] if len(text) > depth else -1
        if isinstance(node, tuple) and node[0] == depth:
            node[1][here] = text
            continue
        other = node
        while isinstance(other, tuple):
            other = next(iter(other[1].values()))
        split = (depth, {other[depth] if len(other) > depth else -1: node, here: text})
        if above is None:
            root = split
        else:
            above[1][text[above[0]]] = split
    order, common, stack = [], [], [(root, skip)]
    while stack:
        node, shared = stack.pop()
        if isinstance(node, tuple):
            children = [node[1][k] for k in sorted(node[1])]
            stack += [(x, node[0]) for x in reversed(children[1:])] + [(children[0], shared)]
        else:
            order += same[node]
            common += [shared] + [len(node)] * (len(same[node]) - 1)
    return order, common


def deep_shallow_order(strings: list[bytes], groups: np.ndarray, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``strings`` within ascending ``groups``; also each one's common length with the one before (-1: new group).

    The first ``skip`` bytes are the same throughout a group.
    """
    head = np.frombuffer(b"".join(s[skip:skip + SHALLOW].ljust(SHALLOW, b"\0") for s in strings),
                         ">u8").reshape(len(strings), -1)
    order, block = np.arange(len(strings)), groups
    for column in range(head.shape[1]):  # each pass splits the blocks that still agree by their next eight bytes
        word = head[order, column]
        by = np.lexsort((word, block))
        order, block, word = order[by], block[by], word[by]
        block = np.cumsum(np.append(False, (block[1:] != block[:-1]) | (word[1:] != word[:-1])))
    common = np.full(len(strings), -1)
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    for start, stop in zip(starts.tolist(), np.append(starts[1:], len(order)).tolist()):
        if stop - start > 1:
            order[start:stop], common[start:stop] = blind_trie_order(strings, order[start:stop].tolist(), 0)
        if start and groups[order[start]] == groups[order[start - 1]]:
            common[start] = common_length(strings[order[start - 1]], strings[order[start]])
        else:
            common[start] = -1
    return order, common


def shared_windows(before: list[bytes], after: list[bytes], groups: np.ndarray,
                   length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """How far windows shared with another member of its group reach before and after each anchor (0, 0: none).

    ``before`` is reversed; ``after`` begins with the anchor itself, ``gram`` bytes that a group has in common.
    """
    sides = []
    for strings, skip in ((before, 0), (after, gram)):
        order, common = deep_shallow_order(strings, groups, skip)
        most = np.zeros(len(order), np.int64)
        most[order] = np.maximum(common, np.append(common[1:], -1))
        sides.append((order, common, most))
    (order_b, common_b, most_b), (order_a, common_a, most_a) = sides
    left, right = np.zeros(len(groups), np.int64), np.zeros(len(groups), np.int64)
    open_ = (most_b >= 0) & (most_a >= 0) & (most_b + most_a >= length)
    if not open_.any():
        return left, right
    label_b, label_a = np.zeros(len(groups), np.int64), np.zeros(len(groups), np.int64)
    for back in range(max(0, length - int(most_a[open_].max())), min(length, int(most_b[open_].max())) + 1):
        at = np.flatnonzero(open_ & (most_b >= back) & (most_a >= length - back))
        if len(at) < 2:
            continue
        label_b[order_b] = np.cumsum(common_b < back)
        label_a[order_a] = np.cumsum(common_a < length - back)
        _, which, count = np.unique(label_b[at] * (len(groups) + 1) + label_a[at], return_inverse=True,
                                    return_counts=True)
        hit = at[count[which] > 1]
        left[hit] = np.maximum(left[hit], back)
        right[hit] = np.maximum(right[hit], length - back)
    return left, right


def _compare_stretches(length: int, gram: int, rows: int = 20_000):
    """Reads ``gram, content, before, after`` sorted by gram and yields the reach of shared windows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def judge(table: pa.Table) -> pa.RecordBatch:
            grams = table["gram"].to_numpy()
            groups = np.cumsum(np.append(False, grams[1:] != grams[:-1]))
            left, right = shared_windows(table["before"].to_pylist(), table["after"].to_pylist(), groups, length,
                                         gram)
            hit = np.flatnonzero(right)
            return pa.RecordBatch.from_arrays(
                [pa.array(grams[hit]), pa.array(table["content"].to_numpy()[hit]), pa.array(left[hit]),
                 pa.array(right[hit])], ["gram", "content", "left", "right"])

        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) < rows:
                continue
            table = pa.Table.from_batches(held)
            grams = table["gram"].to_numpy()
            whole = int(np.flatnonzero(grams == grams[-1])[0])  # the last group may go on
            if whole:
                yield judge(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield judge(pa.Table.from_batches(held))

    return compare


def _windows(stretches: DataFrame, length: int) -> DataFrame:
    """Every window of ``stretches(gram, content, before, after)``: how far before the anchor it begins, and its hash."""
    backs = F.sequence(F.lit(length) - F.octet_length("after"), F.octet_length("before"))
    return stretches.select("gram", "content", "before", "after", F.explode(backs).alias("back")).select(
        "gram", "content", "back", F.xxhash64(F.substring("before", F.lit(1), F.col("back")),
                                              F.substring("after", F.lit(1), length - F.col("back"))).alias("window"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after each wanted anchor of a text."""
    for batch in bounded_batches(batches, "text"):
        rows = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            rows += [{"gram": w["gram"], "content": w["content"], "before": text[w["first"]:w["anchor"]][::-1],
                      "after": text[w["anchor"]:w["stop"]], "crowded": w["crowded"]} for w in wanted]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text"):
        removed, spans, kept = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            parts, at, count = [], 0, 0
            last = -1
            for first, stop in sorted((x["first"], x["stop"]) for x in found or []):
                if first > last:
                    parts.append(text[at:first])
                    count += 1
                at = last = max(last, stop)
            kept.append(b"".join(parts) + text[at:])
            removed.append(len(text) - len(kept[-1]))
            spans.append(count)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, pa.int64()),
                                          pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_removed", "n_spans", "kept"])


def without_repeated_text(docs: DataFrame, length: int = 400, gram: int = GRAM,
                          most_sorted: int = MOST_SORTED) -> DataFrame:
    """``doc_id``, ``n_removed`` and ``n_spans`` and the ``kept`` bytes for every row of ``docs(doc_id, text)``.

    Removed is every byte in a string of ``length`` bytes that also starts
    anywhere else, the same text included.  Null texts are empty; repeated
    rows are each other's repeats, whatever their id.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select("doc_id", text.alias("text"), F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("text_key"))
    folder = run_dir(spark, "repeated-text")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = stored(texts.where(F.octet_length("text") >= length)
                   .mapInArrow(_find_stretches(length, gram), STRETCH.format(id=kind)), "stretches")
    repeated = stored(every.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "anchors")
    shared = stored(join_back(every, repeated, ["gram"], "inner"), "shared")
    contents = stored(shared.groupBy("gram", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "doc_id", "first", "anchor", "stop")).alias("at")), "contents")
    mixed = contents.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select(
        "gram", (F.col("n") > most_sorted).alias("crowded"))
    wanted = (join_back(contents, mixed, ["gram"], "inner")
              .groupBy(F.col("at.text_key").alias("text_key"), F.col("at.doc_id").alias("chosen"))
              .agg(F.collect_list(F.struct("gram", "content", "at.first", "at.anchor", "at.stop", "crowded")).alias("wanted")))
    cut = (join_back(texts, stored(wanted, "wanted"), ["text_key"], "inner", row_bytes=600)
           .where(F.col("doc_id").eqNullSafe(F.col("chosen"))).select("text", "wanted")
           .mapInArrow(_cut_out, "gram long, content long, before binary, after binary, crowded boolean"))
    cut = stored(cut, "cut")
    windows, window = _windows(cut.where("crowded"), length), ["gram", "back", "window"]
    common = stored(windows.groupBy(window).agg(F.count("*").alias("n")).where("n > 1").select(window), "windows")
    counted = join_back(windows, common, window, "inner").groupBy("gram", "content").agg(
        F.max("back").cast("long").alias("left"), (length - F.min("back")).cast("long").alias("right"))
    reach = (cut.where("not crowded").drop("crowded").repartition("gram").sortWithinPartitions("gram", "content")
             .mapInArrow(_compare_stretches(length, gram), "gram long, content long, left long, right long"))
    whole = contents.where("n > 1").select("gram", "content", F.lit(1 << 40).alias("left"), F.lit(1 << 40).alias("right"))
    reaches = stored(whole.union(reach).union(counted).groupBy("gram", "content").agg(F.max("left").alias("left"),
                                                                       F.max("right").alias("right")), "reaches")
    spans = (join_back(shared, reaches, ["gram", "content"], "inner")
             .select("text_key", F.struct(F.greatest("first", F.col("anchor") - F.col("left")).alias("first"),
                                          F.least("stop", F.col("anchor") + F.col("right")).alias("stop")).alias("span"))
             .groupBy("text_key").agg(F.collect_set("span").alias("spans")))
    return (join_back(texts, stored(spans, "spans"), ["text_key"], "left", row_bytes=400).select("doc_id", "text", "spans")
            .mapInArrow(_remove, f"doc_id {kind}, n_removed long, n_spans long, kept binary"))
