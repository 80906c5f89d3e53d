"""Groups by shingle similarity against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from weekcast.llm import shingle_join

SCHEMA = "doc_id long, text string, node long, label string"


def shingles(text: str | None) -> set[tuple]:
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows: list[tuple]) -> Counter:
    sets = [shingles(r[1]) for r in rows]
    top = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and top[i] != top[j]:
                top = [min(top[i], top[j]) if t in (top[i], top[j]) else t for t in top]
    ids = {t: min((r[0] for r, u in zip(rows, top) if u == t and r[0] is not None), default=None) for t in top}
    return Counter((r[0], len(s), ids[t]) for r, s, t in zip(rows, sets, top))


@pytest.mark.parametrize("most_sets", [2000, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, most_sets):
    # Made-up texts: families with a few changed words, a passage that many quote, copies, and odd rows.
    rng = random.Random(most_sets)
    def text(n: int) -> list[str]:
        return [rng.choice("abcdefghij") + str(rng.randint(0, 60)) for _ in range(n)]
    quoted, rows = text(60), []
    for family in range(12):
        start = text(rng.choice([3, 12, 60, 200, 700]))
        for _ in range(rng.choice([1, 2, 9])):
            words = [w if rng.random() > 0.02 else "new" + str(rng.random()) for w in start]
            rows.append(" ".join(words + (quoted if family % 2 else [])))
    rows += [rows[0].upper(), rows[0].replace(" ", "\t\n "), None, "", " \t", "Ä b", "ä b", "a b", "A  b", "x" * 3_000_000 + " y"]
    rows = [(None if i % 17 == 5 else i % 50, t, 1, "x") for i, t in enumerate(rows)]
    monkeypatch.setattr(shingle_join, "in_parts", lambda v, cut=shingle_join.in_parts: cut(v, most_sets))
    got = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert Counter(tuple(r) for r in got.collect()) == plain(rows)


def test_no_documents(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
