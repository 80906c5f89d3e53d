"""Spelling variants against a search through every possible edit."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from weekcast.llm import spelling


def plain(words: list[str], ratio: int = 5) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 6 and c >= 5}
    near = {w: set() for w in n}
    holes: dict[tuple, list[str]] = {}
    for w in n:
        for i in range(len(w)):
            holes.setdefault((i, w[:i] + w[i + 1:], len(w)), []).append(w)
            if (shorter := w[:i] + w[i + 1:]) in n:
                near[w].add(shorter)
                near[shorter].add(w)
    for same in holes.values():
        for w in same:
            near[w] |= set(same) - {w}
    best = {w: min(near[w], key=lambda o: (-n[o], o)) for w in n if near[w]}
    form = {w: o for w, o in best.items() if n[o] >= ratio * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("block", [4000, 3])
def test_variants_equal_all_edits(spark, monkeypatch, block):
    # Made-up words from few letters, some accented, so that many are one edit apart; one is very long.
    rng = random.Random(4)
    words = ["".join(rng.choice("aabné") for _ in range(rng.randint(5, 9))) for _ in range(400)]
    rows = [w for w in words for _ in range(rng.choice([1, 5, 6, 30, 160, 900]))]
    rows += ["b" * 5000] * 40 + ["b" * 5001] * 5 + [None, ""]
    monkeypatch.setattr(spelling, "near_words", lambda w, near=spelling.near_words: near(w, block))
    got = spelling.variants(spark.createDataFrame([(w, 1) for w in rows], "word string, n int"))
    want = plain([w for w in rows if w])
    assert {tuple(r) for r in got.collect()} == want
    assert sum(x[1] is not None and x[2] != x[1] for x in want) > 0


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).collect() == []
