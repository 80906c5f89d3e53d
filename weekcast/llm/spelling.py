"""Groups spelling variants: words one edit apart, each led to the much more frequent form it comes from.

Words are compared by how often each letter occurs in them.  One inserted or
deleted letter puts these counts at a squared distance of one, a replaced letter at two.
NumPy gets the distances of whole blocks of words from one matrix product, and
only pairs at most two apart have their edits checked.

Letters belong to three classes, and a block holds the words with the same number
of letters of each class, so of one length.  An edit leads to one of twelve
neighbouring blocks at most; a word visits half of them, so that each pair meets once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import ascii_lower, bounded_batches
from weekcast.session import materialize

NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
CLASSES = 3
# Letters are counted in this many columns; letters that share one only let more pairs through to the check.
COLUMNS = 64
# What separates a block from the neighbours whose words visit it: one letter more, or one exchanged for another class's.
VISITS = [(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, -1, 0), (1, 0, -1), (0, 1, -1)]
TILE = 2048
BLOCK = 4000


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters of a text, A to Z in lower case; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_LETTERS), "")


def code_points(words: list[str]) -> np.ndarray:
    """Code points of each word, padded with zeros at the end."""
    return np.array(words, dtype=np.str_).view(np.uint32).reshape(len(words), -1) if words else np.zeros((0, 1), np.uint32)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each of ``COLUMNS`` letters occurs in each word."""
    row, place = np.nonzero(points)
    slots = row * COLUMNS + points[row, place] % COLUMNS
    return np.bincount(slots, minlength=len(points) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each pair of padded words differs by exactly one inserted, deleted or replaced code point."""
    width = max(a.shape[1], b.shape[1]) + 1
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    swap = (a != 0).sum(axis=1) > (b != 0).sum(axis=1)
    short, long = np.where(swap[:, None], b, a), np.where(swap[:, None], a, b)
    extra = (long != 0).sum(axis=1) - (short != 0).sum(axis=1)
    same = short == long
    first = np.where(same.all(axis=1), width, same.argmin(axis=1))
    # Behind the first difference, a longer word must go on as the shorter one does there.
    shifted = (short[:, :-1] == long[:, 1:]) | (np.arange(width - 1) < first[:, None])
    return np.where(extra == 0, (~same).sum(axis=1) == 1, (extra == 1) & shifted.all(axis=1))


def near_pairs(own: list[str], visiting: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of words one edit apart: pairs within ``own`` (once each), and of ``own`` with ``visiting``.

    The second index counts ``own`` first, then ``visiting``.
    """
    points = code_points(own + visiting)
    counts = letter_counts(points)
    squares = (counts * counts).sum(axis=1)
    for i in range(0, len(own), TILE):
        left = slice(i, min(i + TILE, len(own)))
        for j in range(i, len(points), TILE):
            apart = squares[left, None] + squares[None, j:j + TILE] - 2 * counts[left] @ counts[j:j + TILE].T
            a, b = np.nonzero(apart <= 2)
            a, b = a + i, b + j
            a, b = a[a < b], b[a < b]
            for k in range(0, len(a), 100_000):
                x, y = a[k:k + 100_000], b[k:k + 100_000]
                edited = one_edit(points[x], points[y])
                yield x[edited], y[edited]


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in its own block and, as a visitor, in half of the neighbouring ones."""
    for batch in bounded_batches(batches, "word"):
        words = batch.column("word").to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        row = np.repeat(np.arange(len(words)), [len(w) for w in words])
        block = np.bincount(row * CLASSES + letters % CLASSES, minlength=len(words) * CLASSES).reshape(-1, CLASSES)
        for visitor, step in enumerate([(0,) * CLASSES, *VISITS]):
            at = block - np.array(step)
            there = (at >= 0).all(axis=1)
            rows = batch.filter(pa.array(there))
            yield pa.RecordBatch.from_arrays(
                [pa.array([",".join(map(str, x)) for x in at[there].tolist()], pa.string()),
                 pa.array(np.full(len(rows), visitor > 0)), rows.column("word"), rows.column("n")],
                ["block", "visitor", "word", "n"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each group of rows, in both directions; groups follow each other."""
    group, own, visiting = None, [], []

    def pairs() -> Iterator[pa.RecordBatch]:
        words, n = zip(*own, *visiting) if own else ((), ())
        for a, b in near_pairs(list(words[:len(own)]), list(words[len(own):])):
            a, b = np.concatenate([a, b]).tolist(), np.concatenate([b, a]).tolist()
            yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in a], pa.string()),
                                              pa.array([words[i] for i in b], pa.string()),
                                              pa.array([n[i] for i in b], pa.int64())], ["word", "other", "other_n"])

    for batch in batches:
        for block, part, visitor, word, n in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if (block, part) != group:
                yield from pairs()
                group, own, visiting = (block, part), [], []
            (visiting if visitor else own).append((word, n))
    yield from pairs()


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, other, other_n`` for every pair of ``words(word, n)`` one edit apart, in both directions.

    A block of more than ``block`` words is cut into parts.  The others of the
    block then visit each part, so that no task holds a part's share of all pairs but its own.
    """
    dealt = words.select("word", "n").mapInArrow(_dealt, "block string, visitor boolean, word string, n long")
    large = (dealt.where(~F.col("visitor")).groupBy("block").count()
             .select("block", F.ceil(F.col("count") / block).cast("int").alias("parts")).where("parts > 1"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    # A word of the block belongs to one part and visits those before it; a visitor visits all parts.
    part = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).when(
        F.col("visitor"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.sequence(F.lit(0), own)))
    groups = (dealt.join(F.broadcast(large), "block", "left").select("*", own.alias("own"), part.alias("part"))
              .select("block", "part", (F.col("visitor") | F.coalesce(F.col("part") < F.col("own"), F.lit(False)))
                      .alias("visitor"), "word", "n"))
    return (groups.repartition("block", "part").sortWithinPartitions("block", "part")
            .mapInArrow(_compared, "word string, other string, other_n long"))


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where following ``form`` from word to word ends.

    Each step doubles how far every word looks ahead.  Forms are ``ratio`` times
    as frequent as their words, so a few steps reach the end of any chain.
    """
    ahead = materialize(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = materialize(ahead.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if ahead.where("moved").isEmpty():
            return words.join(ahead.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
        ahead = ahead.drop("moved")


def variants(occurrences: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Words of ``occurrences(word)``, one row each, with the form each is probably a misspelling of.

    Words count from ``least_length`` code points and ``least_count`` occurrences
    on.  ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it occurs at least ``ratio`` times as often, else null.
    ``root`` follows forms to the last one and is the word itself without a form.
    ``n_near`` counts the words one edit away.  Null words are left out, and
    columns other than ``word`` aren't read; no rows give no rows.
    """
    words = materialize(occurrences.where(F.length("word") >= least_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(
        (-F.col("other_n")).alias("less"), "other")).alias("best"))
    strong = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(words.join(best, "word", "left").select(
        "word", F.when(strong, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(strong, -F.col("best.less")).alias("form_n")))
    return with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
