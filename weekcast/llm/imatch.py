"""I-Match fingerprints: hashes of a text's characteristic terms under several randomised lexicons.

A first pass counts in how many documents each term occurs.  Terms whose
inverse document frequency lies in a band form the lexicon.  It is dealt at
random into ``PARTS`` lexicons, and each of those into nested subsets, every
one smaller by the same factor.  A fingerprint has, for each part, the hash of
the text's sorted terms in the finest subset that it has any term in, so
long and short texts alike rest on one or two terms a part, and an edit changes
only the parts whose terms it touches.

The lexicon is one bit for each of ``SLOTS`` hashed terms: 128 KB, however
large the vocabulary.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20
PARTS = 32
# Nested subsets per halving of a part's lexicon.
STEPS = 4
PART_SHIFT = 58


def term_hashes(text: Column) -> Column:
    """Sorted distinct hashes (63 bits) of the lower-cased runs of letters and digits of ``text``."""
    terms = F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")), "")
    return F.array_sort(F.transform(terms, lambda t: F.shiftrightunsigned(F.xxhash64(t), 1)))


def lexicon(docs: DataFrame, least_documents: int = 2, least_idf: float = 2.0) -> Column:
    """A constant array of 64-bit words with a bit for each hashed term in the band.

    In the band are terms of at least ``least_documents`` documents whose
    inverse document frequency, ``ln(documents / documents with the term)``,
    is at least ``least_idf``.
    """
    total = docs.count()
    slots = docs.select(F.explode(F.array_distinct(F.transform(term_hashes(F.col("text")),
                                                               lambda h: h.bitwiseAND(SLOTS - 1)))).alias("slot"))
    band = slots.groupBy("slot").count().where((F.col("count") >= least_documents)
                                               & (F.log(F.lit(max(total, 1)) / F.col("count")) >= least_idf))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = band.groupBy(F.expr("slot div 64").alias("id")).agg(F.bit_or(bit).alias("word"))
    bits = [0] * (SLOTS // 64)
    for row in words.toLocalIterator():
        bits[row.id] = row.word
    return F.from_json(F.lit(json.dumps(bits)), "array<long>")


def fingerprint(text: Column, bits: Column) -> Column:
    """Parts with their hashes, as text; ``bits`` is the lexicon.  A text without lexicon terms has its own digest."""
    known = F.filter(term_hashes(text), lambda h: F.getbit(
        F.get(bits, F.shiftright(h.bitwiseAND(SLOTS - 1), 6).cast("int")), h.bitwiseAND(63).cast("int")) == 1)

    def subset(h: Column) -> Column:
        within = h.bitwiseAND((1 << PART_SHIFT) - 1)
        return F.shiftright(h, PART_SHIFT) * 1000 + F.floor(F.log2(within + 1.0) * STEPS)

    def runs(terms: Column) -> Column:
        """Where each subset's run of terms begins, and the end."""
        at = F.sequence(F.lit(0), F.size(terms) - 1)
        return F.filter(at, lambda i: (i == 0) | (subset(F.get(terms, i)) != subset(F.get(terms, i - 1))))

    def part(terms: Column, i: Column) -> Column:
        return F.shiftright(F.get(terms, i), PART_SHIFT)

    def of(x: Column) -> Column:
        terms, starts = x["terms"], x["starts"]
        finest = F.filter(F.sequence(F.lit(0), F.size(starts) - 1), lambda j: (j == 0) | (
            part(terms, F.get(starts, j)) != part(terms, F.get(starts, j - 1))))
        return F.array_join(F.transform(finest, lambda j: F.concat(
            F.lpad(F.hex(part(terms, F.get(starts, j))), 2, "0"),
            F.substring(F.lpad(F.hex(F.xxhash64(F.slice(
                terms, F.get(starts, j) + 1, F.coalesce(F.get(starts, j + 1), F.size(terms)) - F.get(starts, j)))),
                16, "0"), 1, 6))), "-")

    # Wrapping a value in an array of one names it for the steps that use it more than once.
    with_runs = F.transform(F.array(known), lambda t: F.struct(t.alias("terms"), F.when(
        F.size(t) > 0, runs(t)).alias("starts")))
    return F.get(F.transform(with_runs, lambda x: F.when(F.size(x["terms"]) > 0, of(x)).otherwise(
        F.concat(F.lit("text:"), F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 16)))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the parts that either fingerprint has; 1 for equal fingerprints."""
    x, y = F.split(a, "-"), F.split(b, "-")
    parts = F.size(F.array_union(F.transform(x, lambda t: t.substr(1, 2)), F.transform(y, lambda t: t.substr(1, 2))))
    return F.when(a == b, 1.0).otherwise(F.size(F.array_intersect(x, y)) / parts)
