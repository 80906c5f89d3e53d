"""Groups documents whose word shingles overlap: exact links by Jaccard similarity, without comparing all pairs.

Documents with equal shingle sets are one node.  Three steps narrow the search, and none loses a link:

1. Screening.  Of two linked sets, each has four fifths of its shingles in the
   other.  In any fixed order of shingles they therefore share some of their first
   ones.  Every set shows the first third of its shingles; one that has too few of them in
   common with all other sets together has no partner.
2. Meeting.  The remaining sets meet at the first third of their shingles, too, but with frequent
   ones last, so that a passage that many documents quote brings few together.
   Shingles at which the same sets meet count as one.
3. Comparing.  The sets that meet are arranged in a signature tree.  A node has
   the OR of its sets' token bitmaps, and the range of their sizes.  Two nodes are
   followed down only if the overlap that these allow is enough for a link; pairs of sets
   that are left are compared exactly.

Each set first visits only the meeting that most of its shingles lead to.  After
that, only sets that still have enough in common with unconnected ones are compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import bounded_batches, connected_components, with_first, with_ids
from weekcast.session import materialize

# Random odd factors and byte values for 64-bit hashes; the seed keeps them the same in every task.
_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
PIECE = 1 << 20

EXTRA = 8
SLOTS = 1 << 20
FAN_OUT = 8
# What one comparison holds in memory.
MOST_SETS, MOST_SHINGLES = 2000, 4_000_000
NONE = np.zeros(0, np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]))


POWERS, INVERSE = _powers(BASE, PIECE), _powers(pow(BASE, -1, 1 << 64), PIECE)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word: runs of characters other than ASCII white space, A to Z lower-cased."""
    data, found, start = np.frombuffer(text.encode(), np.uint8), [], 0
    while start < len(data):
        stop = start + PIECE - 1
        if stop < len(data) and not SPACE[data[stop]]:  # go back to the last space
            back = np.flatnonzero(SPACE[data[start:stop]])
            stop = start + int(back[-1]) if len(back) and back[-1] else stop
        piece = data[start:stop]
        edge = np.diff(np.concatenate([[True], SPACE[piece], [True]]).astype(np.int8))
        first, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[piece] * POWERS[:len(piece)])])
        found.append(mixed((sums[end] - sums[first]) * INVERSE[first]))
        start = stop
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text or "")
    size = min(width, len(words))
    if not size:
        return words
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = mixed(joined ^ words[i:len(joined) + i])
    return np.unique(joined)


def set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def _needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest shingles that a set of ``size`` has in common with a linked one."""
    return (size * percent + 99) // 100


def _shown(size: int, percent: int) -> int:
    """How many first shingles a set shows: as many as guarantee :func:`_least_common` with any linked set."""
    return size - _needed(size, percent) + 1 + size // EXTRA


def _least_common(size: str, percent: int) -> Column:
    """The fewest shown shingles in common with a linked set, which can be smaller and then shows fewer."""
    return 1 + F.floor(F.ceil(F.col(size) * percent / 100) / EXTRA)


def _in_slices(of, width: int):
    """A function over batches that gives ``of`` the shingle sets of a few megabytes of texts at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            yield of(batch, [shingle_set(text, width) for text in batch.column("text").to_pylist()])

    return run


def summaries(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node`` of every document; ``node`` names its shingle set and is null for an empty one."""
    def of(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())], ["doc_id", "n_shingles", "node"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_in_slices(of, width), f"doc_id {kind}, n_shingles long, node long")


def _first_shingles(percent: int):
    def of(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        sets = [s for s in sets if len(s)]
        shown = [s[:_shown(len(s), percent)] for s in sets]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([NONE, *shown]).view(np.int64)),
             pa.array(np.repeat(np.array([set_id(s) for s in sets], np.int64), [len(x) for x in shown]))], ["shingle", "node"])

    return of


def _in_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the rows whose shingle another node has as well; rows come sorted by shingle and node."""
    last = waiting = None  # the last row, and its node as long as no other one has its shingle
    for batch in batches:
        shingle, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = np.ones(len(shingle), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])
        new[:1] &= last is None or (shingle[:1] != last[0]) | (node[:1] != last[1])
        shingle, node = shingle[new], node[new]
        if not len(shingle):
            continue
        again = np.concatenate([[last is not None and last[0] == shingle[0]], shingle[1:] == shingle[:-1], [False]])
        found = node[again[:-1] | again[1:]]
        if again[0] and waiting is not None:
            found = np.append(found, waiting)
        last, waiting = (shingle[-1], node[-1]), None if again[-2] else node[-1]
        yield pa.RecordBatch.from_arrays([pa.array(found)], ["node"])


def possible_partners(docs: DataFrame, known: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and smallest ``doc_id`` of the sets that have enough of their first shingles in common with others."""
    rows = docs.select("text").mapInArrow(_in_slices(_first_shingles(percent), width), "shingle long, node long")
    common = (rows.repartition("shingle").sortWithinPartitions("shingle", "node")
              .mapInArrow(_in_common, "node long").groupBy("node").agg(F.count("*").alias("common")))
    nodes = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    return nodes.join(common, "node").where(F.col("common") >= _least_common("size", percent)).select("node", "doc_id")


def _whole_sets(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
    sets = [s for s in sets if len(s)]
    return pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()),
                                       pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall in each slot, in 64 pieces."""
    total = np.zeros(SLOTS, np.int64)
    for batch in bounded_batches(batches, "shingles"):
        total += np.bincount((np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64) % SLOTS)
                             .astype(np.int64), minlength=SLOTS)
    pieces = total.reshape(64, -1)
    yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([zlib.compress(x.tobytes(), 1) for x in pieces], pa.binary())],
                                     ["piece", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[piece] = total.get(piece, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
    for piece, counts in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([counts.tobytes()], pa.binary())],
                                         ["piece", "counts"])


def frequency_classes(sets: DataFrame) -> np.ndarray:
    """Class of each shingle slot: 0 for usual counts, and one more whenever the excess doubles.

    The order of shingles rests on them.  Any order gives the same links; a good one has few sets meet.
    """
    pieces = (sets.select("shingles").mapInArrow(_slot_counts, "piece int, counts binary").repartition(8, "piece")
              .mapInArrow(_summed, "piece int, counts binary").collect())
    if not pieces:
        return np.zeros(SLOTS, np.uint8)
    total = np.concatenate([np.frombuffer(x.counts, np.int64) for x in sorted(pieces, key=lambda x: x.piece)])
    usual = np.median(total)
    return np.log2(1 + np.maximum(0, total - usual) / (1 + 6 * np.sqrt(usual))).astype(np.uint8)


def _meeting_points(classes: np.ndarray, percent: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "shingles"):
            for node, data in zip(batch.column("node").to_pylist(), batch.column("shingles").to_pylist()):
                s = np.frombuffer(data, np.uint64)
                first = s[np.argsort(classes[s % SLOTS], kind="stable")[:_shown(len(s), percent)]]
                yield pa.RecordBatch.from_arrays([pa.array(first.view(np.int64)), pa.array(np.full(len(first), node)),
                                                  pa.array(np.full(len(first), len(s)))], ["shingle", "node", "size"])

    return of


def meetings(sets: DataFrame, percent: int) -> DataFrame:
    """``meeting, node, size, members, total, points``: where sets meet.

    ``total`` adds up the sizes of a meeting's sets, and ``points`` counts the shingles at which the same sets meet.
    """
    points = materialize(sets.mapInArrow(_meeting_points(frequency_classes(sets), percent), "shingle long, node long, size long"))
    shared = points.groupBy("shingle").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"),
                                           F.sum("size").alias("total")).where("members > 1")
    different = shared.groupBy("members", "who", "total").agg(F.min("shingle").alias("shingle"), F.count("*").alias("points"))
    return materialize(points.join(different, "shingle").select(
        F.col("shingle").alias("meeting"), "node", "size", "members", "total", "points"))


def undecided(visits: DataFrame, percent: int) -> DataFrame:
    """The visits at which a set meets some with another ``label``, if they are enough for a link to one of these."""
    labels = visits.groupBy("meeting").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y")
    met = visits.join(labels, "meeting", "left_semi")
    able = met.groupBy("node").agg(F.sum("points").alias("common"), F.first("size").alias("size")).where(
        F.col("common") >= _least_common("size", percent))
    return materialize(met.join(able, "node", "left_semi"))


def bitmap(shingles: np.ndarray, level: int) -> bytes:
    """A bit for each shingle, in ``2 ** level`` bytes."""
    flags = np.zeros(8 << level, bool)
    flags[shingles % len(flags)] = True
    return np.packbits(flags).tobytes()


def size_level(size: int) -> int:
    """Logarithm of the bytes in the bitmap of a set: four to eight bits a shingle."""
    return max(3, size.bit_length() - 1)


class Tree:
    """A signature tree over shingle sets, leaves first.

    Each node has the OR of its sets' bitmaps, their smallest and largest size, how
    many shingles share a bit with another one of their set at most, and the
    label of its sets if they have the same one, else -1.
    """

    def __init__(self, bitmaps: list[bytes], size: np.ndarray, labels: np.ndarray):
        bits = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(bitmaps), -1)
        self.levels = [(bits, size, size, size - np.bitwise_count(bits).sum(axis=1), labels)]
        while len(self.levels[-1][0]) > FAN_OUT:
            bits, low, high, hidden, label = self.levels[-1]
            at = np.arange(0, len(bits), FAN_OUT)
            least, most = np.minimum.reduceat(label, at), np.maximum.reduceat(label, at)
            self.levels.append((np.bitwise_or.reduceat(bits, at, axis=0), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at),
                                np.where(least == most, least, -1)))

    def _open(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether nodes ``a`` and ``b`` can hold two sets to link that aren't connected yet."""
        bits, low, high, hidden, label = self.levels[level]
        keep = ((label[a] != label[b]) | (label[a] < 0)) & (100 * high[a] >= percent * low[b]) & (
            100 * high[b] >= percent * low[a])
        at, step = np.flatnonzero(keep), max(1, (1 << 21) // bits.shape[1])
        for start in range(0, len(at), step):
            i = at[start:start + step]
            most = np.bitwise_count(bits[a[i]] & bits[b[i]]).sum(axis=1) + np.minimum(hidden[a[i]], hidden[b[i]])
            keep[i] = (100 + percent) * most >= percent * (low[a[i]] + low[b[i]])
        return keep

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets that two descents from the root side by side couldn't rule out."""
        a, b = np.triu_indices(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            if level == 0:
                a, b = a[a < b], b[a < b]
            keep = self._open(level, a, b, percent)
            a, b = a[keep], b[keep]
            if level:
                i, j = np.divmod(np.arange(FAN_OUT * FAN_OUT), FAN_OUT)
                a, b = (a[:, None] * FAN_OUT + i).ravel(), (b[:, None] * FAN_OUT + j).ravel()
                keep = (a <= b) & (b < len(self.levels[level - 1][0]))
                a, b = a[keep], b[keep]
        return a, b


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def set_links(sets: list[np.ndarray], labels: list[int], percent: int) -> list[tuple[int, int]]:
    """Links between sets, leaving out those between sets that equal labels or earlier links connect."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]).bit_length(), sets[i][0]))
    sets, first = [sets[i] for i in order], {}
    size = np.array([len(s) for s in sets])
    label = np.array([first.setdefault(labels[i], k) for k, i in enumerate(order)])
    found = []

    def link(i: int, others: np.ndarray) -> None:
        for j in others.tolist():
            if label[i] != label[j]:
                label[label == max(label[i], label[j])] = min(label[i], label[j])
                found.append((order[i], order[j]))

    for i in range(1, len(sets)):  # neighbours are often copies, which settles most of a large group
        if similar(sets[i - 1], sets[i], percent):
            link(i - 1, np.array([i]))
    if len(sets) == 2:
        return found
    tree = Tree([bitmap(s, size_level(int(size.max()))) for s in sets], size, label)
    a, b = tree.pairs(percent)
    if len(a):
        order_a = np.argsort(a, kind="stable")
        a, b = a[order_a], b[order_a]
        # Numbers for the shingles of this group, so that a set's overlap with all others takes one pass.
        number = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(size)])
        within = np.zeros(int(number.max()) + 1, bool)
        rows, at = np.unique(a, return_index=True)
        for i, others in zip(rows.tolist(), np.split(b, at[1:])):
            others = others[label[others] != label[i]]
            if len(others):
                own = number[starts[i]:starts[i + 1]]
                within[own] = True
                shared = np.add.reduceat(within[number], starts[:-1], dtype=np.int64)[others]
                within[own] = False
                link(i, others[100 * shared >= percent * (size[i] + size[others] - shared)])
    return found


def _grouped(batches: Iterator[pa.RecordBatch], data: str, keys: int) -> Iterator[list[list]]:
    """Rows without their first ``keys`` columns, one list for each run of equal keys."""
    last, rows = None, []
    for batch in bounded_batches(batches, data):
        for row in zip(*(x.to_pylist() for x in batch.columns)):
            if row[:keys] != last:
                if len(rows) > 1:
                    yield rows
                last, rows = row[:keys], []
            rows.append(row[keys:])
    if len(rows) > 1:
        yield rows


def _pair_batch(a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def in_parts(visits: DataFrame, most_sets: int = MOST_SETS) -> DataFrame:
    """Add ``part``: a large meeting is cut into parts, and every pair of parts is compared in a group of its own."""
    parts = F.ceil(F.greatest(F.col("members") / most_sets, F.col("total") / MOST_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                                  lambda x: F.least(x, own) * F.col("parts") + F.greatest(x, own)))
    return visits.withColumn("parts", parts).select("meeting", pairs.alias("part"), "node", "label")


def close_links(visits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the linked sets of each meeting; whole sets travel, so visits should be few."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches, "shingles", 2):
            found = set_links([np.frombuffer(x[2], np.uint64) for x in rows], [x[1] for x in rows], percent)
            yield _pair_batch([rows[i][0] for i, _ in found], [rows[j][0] for _, j in found])

    return (in_parts(visits).join(sets, "node").select("meeting", "part", "node", "label", "shingles")
            .repartition("meeting", "part").sortWithinPartitions("meeting", "part").mapInArrow(of, "a long, b long"))


def _bitmaps(percent: int):
    """Each set's bitmap, and a smaller one if it can link to sets that have smaller ones."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "shingles"):
            rows = []
            for node, data in zip(batch.column("node").to_pylist(), batch.column("shingles").to_pylist()):
                s = np.frombuffer(data, np.uint64)
                for level in range(size_level(_needed(len(s), percent)), size_level(len(s)) + 1):
                    rows.append((node, level, len(s), bitmap(s, level)))
            node, level, size, bits = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(level, pa.int32()),
                                              pa.array(size, pa.int64()), pa.array(bits, pa.binary())],
                                             ["node", "level", "size", "bits"])

    return of


def _first_meetings(before: list[list[int]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each pair of sets has met nowhere ``before``."""
    places, at = np.unique(np.array([x for met in before for x in met], np.int64), return_inverse=True)
    if not len(places):
        return np.ones(len(a), bool)
    visited = np.zeros((len(before), len(places)), np.float32)
    visited[np.repeat(np.arange(len(before)), [len(met) for met in before]), at] = 1
    return (visited @ visited.T)[a, b] == 0


def open_visits(visits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The visits ``(meeting, node, label, members, total)`` at which signature trees leave a pair to compare.

    Only bitmaps travel to the meetings.  A pair that meets several times is left to its first meeting.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches, "bits", 3):
            rows.sort(key=lambda x: (x[2], x[3]))
            label: dict[int, int] = {}
            a, b = Tree([x[4] for x in rows], np.array([x[3] for x in rows]),
                        np.array([label.setdefault(x[2], len(label)) for x in rows])).pairs(percent)
            first = _first_meetings([x[5] for x in rows], a, b)
            left = np.unique(np.concatenate([a[first], b[first]])).tolist()
            yield pa.RecordBatch.from_arrays([pa.array([rows[i][0] for i in left], pa.int64()),
                                              pa.array([rows[i][1] for i in left], pa.int64()),
                                              pa.array([rows[i][2] for i in left], pa.int64())], ["meeting", "node", "label"])

    bits = sets.mapInArrow(_bitmaps(percent), "node long, level int, size long, bits binary")
    met = visits.groupBy("node").agg(F.collect_list("meeting").alias("met"))
    left = (in_parts(visits).join(met, "node").join(bits, "node").select(
        "meeting", "part", "level", F.col("meeting").alias("here"), "node", "label", "size", "bits",
        F.filter("met", lambda m: m < F.col("meeting")).alias("before"))
            .repartition("meeting", "part", "level").sortWithinPartitions("meeting", "part", "level")
            .mapInArrow(of, "meeting long, node long, label long").distinct())
    left = materialize(left)
    sizes = left.join(visits.select("meeting", "node", "size"), ["meeting", "node"]).groupBy("meeting").agg(
        F.count(F.lit(1)).alias("members"), F.sum("size").alias("total"))
    return left.join(sizes, "meeting")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents link if their sets of ``width``-word shingles have ``percent``
    of their union in common.  ``component_id`` is the smallest ``doc_id`` that
    links reach, the document's own included.  A text with fewer words is one shingle.  Null texts and texts
    without words have no shingles and no links.  Rows with a null ``doc_id`` are
    kept; their component is named by the others in it, or null.  Repeated rows
    stay repeated; columns other than ``doc_id`` and ``text`` aren't read.
    """
    known = materialize(summaries(docs, width))
    nodes = known.where("node is not null")
    chosen = materialize(possible_partners(docs, nodes, width, percent))
    texts = with_ids(docs.select("doc_id", "text"), chosen)
    sets = materialize(texts.select("text").mapInArrow(_in_slices(_whole_sets, width), "node long, shingles binary")
                       .join(chosen.select("node"), "node", "left_semi").dropDuplicates(["node"]))
    visits = meetings(sets, percent)
    # Most links show where most of a set's shingles lead, or where most sets meet.
    first = visits.groupBy("node").agg(*[F.max(F.struct(F.col(x).alias("most"), "meeting", "members", "total")).alias(x)
                                         for x in ("points", "members")])
    first = first.select("node", F.col("node").alias("label"), F.explode(F.array_distinct(F.array(*[
        F.struct(f"{x}.meeting", f"{x}.members", f"{x}.total") for x in ("points", "members")]))).alias("m"))
    links = materialize(close_links(first.select("node", "label", "m.*"), sets, percent))
    roots = connected_components(links)
    labelled = visits.join(roots, "node", "left").withColumn("label", F.coalesce("root", "node"))
    more = materialize(close_links(open_visits(undecided(labelled, percent), sets, percent), sets, percent))
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    # A component's root has no row of its own among the components.
    rooted = nodes.groupBy("node").agg(F.min("doc_id").alias("smallest")).join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = with_first(rooted, roots).select("node", "first")
    return known.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
