"""Text operators against brute force on small, odd rows made up for these tests."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.llm import (decontamination, imatch, language_id, mixing, repeated_text, results, simhash,
                          token_arrays, token_counts, url_filter)

SCHEMA = "doc_id long, text string, fingerprint int, component_id int"
WORDS = [f"w{i}" for i in range(60)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null and empty texts, a repeated row, a null id, a very long text, clashing columns."""
    rng = np.random.default_rng(1)
    base = " ".join(rng.choice(WORDS, 300))
    texts = [base, base, base + " end", None, "", "Ünïcode, text.", " ".join(rng.choice(WORDS, 60_000)),
             "x" * 900 + base[:500], base[200:900] + " tail"]
    rows = [(i, t, 1, 1) for i, t in enumerate(texts)] + [(2, texts[2], 1, 1), (None, base, 1, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups_match_all_pairs(docs, empty):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {(r.doc_id, int(r.fingerprint, 16)) for r in rows}
    group = {p: {p} for _, p in prints}
    for _, a in prints:
        for _, b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    assert len(rows) == docs.count()
    for r in rows:
        mine = group[int(r.fingerprint, 16)]
        assert r.component_id == min(i for i, p in prints if p in mine and i is not None)
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("block", [20_000, 40])
def test_links_keep_connections_in_split_buckets(spark, block):
    rng = np.random.default_rng(2)
    values = {int(rng.integers(0, 1 << 62)) for _ in range(20)}
    values |= {v ^ (1 << int(a)) ^ (1 << int(b)) for v in list(values)[:3] for a, b in rng.integers(0, 62, (60, 2))}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(prints, 4, block)
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    root = {v: v for v in values}
    for _ in range(8):
        for a in values:
            root[a] = min(root[b] for b in values if (a ^ b).bit_count() <= 4)
    assert all(found.get(v, v) == root[v] for v in values)


@pytest.mark.parametrize("most_sorted", [repeated_text.MOST_SORTED, 2, 0])
def test_repeated_text_matches_brute_force(docs, empty, most_sorted):
    length, rows = 50, docs.where("doc_id is null or doc_id <> 6").collect()
    texts = [(r.text or "").encode() for r in rows]
    seen: dict = {}
    for t in texts:
        for p in range(len(t) - length + 1):
            seen[t[p:p + length]] = seen.get(t[p:p + length], 0) + 1
    expected = []
    for r, t in zip(rows, texts):
        gone = {q for p in range(len(t) - length + 1) if seen[t[p:p + length]] > 1 for q in range(p, p + length)}
        expected.append((r.doc_id, len(gone), bytes(c for q, c in enumerate(t) if q not in gone)))
    found = repeated_text.without_repeated_text(docs.where("doc_id is null or doc_id <> 6"), length, gram=16,
                                                most_sorted=most_sorted).collect()
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_removed, bytes(r.kept))) for r in found)
    assert repeated_text.without_repeated_text(empty).count() == 0


def test_stretches_of_a_widely_quoted_passage_never_meet_in_one_task(spark, monkeypatch):
    rng = np.random.default_rng(7)
    quoted = [rng.bytes(n).hex() for n in (60, 30)]  # one longer than a window, one shorter
    texts = [rng.bytes(50).hex() + quoted[i % 2] + rng.bytes(50).hex() for i in range(400)]
    sort = repeated_text._compare_stretches(100, 16)

    def small_groups_only(batches):
        batches = list(batches)
        grams = [g for b in batches for g in b.column("gram").to_pylist()]
        assert max(map(grams.count, set(grams)), default=0) <= 50
        yield from sort(iter(batches))

    monkeypatch.setattr(repeated_text, "_compare_stretches", lambda length, gram: small_groups_only)
    rows = repeated_text.without_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                               length=100, gram=16, most_sorted=50).collect()
    assert len(rows) == 400
    for r in rows:
        # Neighbouring characters may agree by chance and lengthen the repeat.
        assert 120 <= r.n_removed <= 130 if r.doc_id % 2 == 0 else r.n_removed == 0


def test_deep_shallow_order_sorts_and_measures():
    rng = np.random.default_rng(3)
    strings = [b"".join(rng.choice([b"a", b"b" * 40], rng.integers(0, 6)).tolist()) for _ in range(300)]
    groups = np.sort(rng.integers(0, 5, 300))
    order, common = repeated_text.deep_shallow_order(strings, groups)
    ordered = [(groups[i], strings[i]) for i in order]
    assert ordered == sorted(ordered)
    for (g, a), (h, b), n in zip(ordered, ordered[1:], common[1:]):
        assert n == (len(os.path.commonprefix([a, b])) if g == h else -1)


def test_sort_after_the_anchor_splits_groups_before_the_trie(monkeypatch):
    rng = np.random.default_rng(8)
    sizes, trie = [], repeated_text.blind_trie_order
    monkeypatch.setattr(repeated_text, "blind_trie_order", lambda strings, members, skip: (
        sizes.append(len(members)), trie(strings, members, skip))[1])
    anchor, shared = rng.bytes(96), rng.bytes(80)
    after = [anchor + (shared if i < 2 else b"") + rng.bytes(100) for i in range(200)]
    left, right = repeated_text.shared_windows([rng.bytes(20) for _ in after], after, np.zeros(200, int), 150, 96)
    assert max(sizes) == 2 and right.tolist() == [150] * 2 + [0] * 198 and not left.any()


def test_benchmark_windows_in_one_or_many_blocks(spark, docs, empty):
    text = docs.where("doc_id = 0").first().text.split()
    items = spark.createDataFrame([(1, " ".join(text[5:30])), (2, "ünïcode TEXT"), (3, None), (None, "never seen"),
                                   (2, " ".join(text[100:110]))], "item_id long, text string")
    once = {r.doc_id: r for r in decontamination.hit_report(decontamination.benchmark_hits(docs, items)).collect()}
    assert (once[0].n_hit, once[0].n_items) == (35, 2)
    assert (once[5].n_hit, once[5].n_items, once[5].contaminated) == (0, 0, False)
    assert not once[3].contaminated and once[3].n_words == 0
    parts = decontamination.hit_report(decontamination.benchmark_hits(docs, items, max_chars=10)).collect()
    assert {r.doc_id: r for r in parts} == once
    left = decontamination.without_contaminated(docs, items)
    assert left.columns == docs.columns and {3, 4, 5} <= {r.doc_id for r in left.collect()}
    assert decontamination.benchmark_hits(empty, items).count() == 0


@pytest.mark.parametrize("max_chars", [5_000_000, 60])
def test_benchmark_hits_match_brute_force(spark, max_chars):
    rng = np.random.default_rng(9)
    texts = [" ".join(rng.choice(["a", "B", "c"], n)) for n in rng.integers(0, 60, 80)]
    rows = [(None if i % 9 == 0 else i // 2, t) for i, t in enumerate(texts)] * 2
    items = [(i, " ".join(rng.choice(["a", "b", "c"], n))) for i, n in enumerate([3, 4, 5, 8, 12, 20, 0])]
    expected = []
    for doc, text in rows:
        words, hit, names = text.lower().split(), set(), set()
        for item, passage in items:
            known = passage.split()
            size = min(5, len(known))
            windows = {tuple(known[p:p + size]) for p in range(len(known) - size + 1)} if size else set()
            starts = [p for p in range(len(words) - size + 1) if tuple(words[p:p + size]) in windows]
            hit |= {q for p in starts for q in range(p, p + size)}
            names |= {str(item)} if starts else set()
        expected.append(str((doc, len(words), len(hit), sorted(names))))
    found = decontamination.benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string"),
                                           spark.createDataFrame(items, "item_id long, text string"), 5, max_chars)
    assert sorted(expected) == sorted(str((r.doc_id, r.n_words, sum(s.last - s.first for s in r.spans), sorted(r["items"])))
                                      for r in found.collect())


def test_token_counts_reuse_the_store(docs, empty, scratch_dir):
    model = tokenizer("piece_bpe_32k.model")
    expected = sorted((str(r.doc_id), len(token_counts.load_model(model).encode(r.text or ""))) for r in docs.collect())
    for bound in (1_000_000, 0):
        rows = token_counts.count_tokens(docs, model, f"{scratch_dir}/{bound}", broadcast_rows=bound).collect()
        assert sorted((str(r.doc_id), r.n_tokens) for r in rows) == expected
    again = token_counts.count_tokens(docs, model, f"{scratch_dir}/0")
    assert sorted((str(r.doc_id), r.n_tokens) for r in again.collect()) == expected
    stored = docs.sparkSession.read.parquet(f"{scratch_dir}/0")
    assert stored.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert token_counts.count_tokens(empty, model, scratch_dir).count() == 0


def test_pieces_counted_by_word_match_the_library(monkeypatch):
    counter = token_counts.PieceCounter(tokenizer("piece_bpe_32k.model"))
    assert counter.by_word
    rng = np.random.default_rng(6)
    parts = [" ", "  ", "a", "the", "station.", "\n", "\t", "\u3000", "\u00a0", "▁", "é", "<s>", "</s>", "\0", "漢字", "🙂", "3,14"]
    texts = ["", " ", "   "] + ["".join(rng.choice(parts[:n], rng.integers(1, 12))) for n in (4, 9, 17) for _ in range(1500)]
    for bound in (token_counts.CACHED_CHARS, 20):
        monkeypatch.setattr(token_counts, "CACHED_CHARS", bound)
        assert sum((counter.count(texts[i:i + 50]) for i in range(0, len(texts), 50)), []) == [len(x) for x in counter.model.encode(texts)]


def test_counting_pieces_makes_no_object_per_word():
    counter, words = token_counts.PieceCounter(tokenizer("piece_bpe_32k.model")), 300_000
    text = " ".join(WORDS * (words // len(WORDS)))
    counter.count(["imports and caches"])
    tracemalloc.start()
    try:
        found = counter.count([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [len(counter.model.encode(text))]
    assert peak < 35 * words  # a string and its place in a list take more


def test_token_files_round_trip(spark, docs, empty, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    extra = spark.createDataFrame([(20, "it's <|ENDOFTEXT|> a<|endoftext|>b, 3.14, Σας."), (21, "a,. \x1c b C")],
                                  "doc_id long, text string")
    texts = docs.select("doc_id", "text").union(extra)
    token_arrays.write_token_files(texts, f"{scratch_dir}/a", path, end_id=1)
    rows = sorted(token_arrays.token_file_report(spark, f"{scratch_dir}/a").collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(path), 0
    source = sorted(texts.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or ""))
    for row, doc in zip(rows, source, strict=True):
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_arrays.write_token_files(empty, f"{scratch_dir}/b", path, end_id=1)
    assert token_arrays.token_file_report(spark, f"{scratch_dir}/b").count() == 0


@pytest.mark.parametrize("cached", [100_000, 30])
def test_ids_put_together_from_runs_match_the_library(cached):
    encoder = token_arrays.WordEncoder(tokenizer("word_bpe_49k.json"), cached)
    assert encoder.by_run
    rng = np.random.default_rng(10)
    parts = [" ", "'", "s", "LL", "the", "station", ",", ".", "7", "É", "ß", "\u00d7", "\u00aa", "\u0301", "<|", "|>", "\x1c",
             "\x7f", "\u03a3", "漢", "\n"]
    texts = ["".join(rng.choice(parts[:n], rng.integers(0, 14))) for n in (9, 15, 21) for _ in range(1000)]
    found = sum((encoder.encode(texts[i:i + 40]) for i in range(0, len(texts), 40)), [])
    library = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert found == [np.array(x.ids, encoder.dtype).tobytes() for x in library]


def test_putting_ids_together_makes_no_object_per_word():
    encoder, words = token_arrays.WordEncoder(tokenizer("word_bpe_49k.json")), 300_000
    encoder.encode(["imports"])
    tracemalloc.start()
    try:
        found = encoder.encode(["at " * words])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [encoder.encode(["at"])[0] * words]
    assert peak < 80 * words  # a string per word and lists of them take more


def test_elias_fano_selects_every_value():
    rng = np.random.default_rng(4)
    for values in ([], [0], [5, 5, 5], np.sort(rng.integers(0, 10**9, 3000)), np.arange(1000)):
        coded = token_arrays.EliasFano.encode(np.array(values, np.int64))
        assert [coded.select(i) for i in range(len(values))] == list(values) == coded.values().tolist()


def test_forward_pass_sums_all_segmentations():
    pieces = language_id.load_pieces(tokenizer("piece_bpe_32k.model"))
    rng = np.random.default_rng(5)
    probability = np.vstack([rng.random((len(pieces.names), 1)) / 100, [[0.0]]])
    number = {p: i for i, p in enumerate(pieces.names)}

    def total(rest):
        return 1.0 if not rest else sum(probability[number[rest[:n]], 0] * total(rest[n:])
                                        for n in range(1, len(rest) + 1) if rest[:n] in number)

    words = [b"the", b"station", "über".encode(), b"relationship"]
    assert b" relationship" in number and len(np.unique(pieces.keys)) == len(pieces.names)
    assert np.allclose(language_id.word_scores(words, pieces, probability)[:, 0],
                       [np.log(total(b" " + w)) for w in words])


def test_languages_of_unseen_and_odd_texts(spark, docs, empty):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    vocabulary = tokenizer("piece_bpe_32k.model")
    model = language_id.fit(table.where(~language_id.held_out()), vocabulary)
    judged = language_id.predict_language(table.where(language_id.held_out()), vocabulary, model)
    rows = judged.join(table.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) > 0
    odd = {r.doc_id: r for r in language_id.predict_language(docs, vocabulary, model).collect()}
    assert odd[3].lang_pred == odd[4].lang_pred == "und" and all(0 <= r.score <= 1 for r in odd.values())
    nothing = language_id.fit(empty.withColumn("lang", F.lit("x")), vocabulary)
    assert {r.lang_pred for r in language_id.predict_language(docs, vocabulary, nothing).collect()} == {"und"}


def test_url_rules_and_trees(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/": "block"}
    urls = [("http://WWW.Example.com/en/1", "www.example.com/en/"), ("http://a.example.com/en/x?q", "example.com/en/"),
            ("http://notexample.com/en/", "com/"), ("http://x.com", None), (None, None), ("no scheme", None),
            ("https://a.net/b#c", "net/"), ("http://a.org/b", None)] + [(f"http://s{i}.net/{i}", "net/") for i in range(40)]
    table = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge(table, rules).collect()}
    assert [rows[i].rule for i in range(len(urls))] == [r for _, r in urls]
    assert all(r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block") for r in rows.values())
    assert (rows[0].host, rows[1].path, rows[4].host, rows[5].path) == ("www.example.com", "/en/x", "", "")
    assert url_filter.judge(table.limit(0), rules).count() == 0


def test_fingerprints_follow_shared_terms(docs, empty):
    bits = imatch.lexicon(docs, least_documents=1, least_idf=0.0)
    prints = {r[0]: r[1] for r in docs.select("doc_id", imatch.fingerprint(F.col("text"), bits)).collect()}
    assert prints[0] == prints[1] == prints[None] and prints[3] == prints[4]
    pair = docs.sparkSession.createDataFrame([(prints[0], prints[2], prints[5])], "a string, b string, c string")
    near, far = pair.select(imatch.likeness(F.col("a"), F.col("b")), imatch.likeness(F.col("a"), F.col("c"))).first()
    assert 1 >= near > 0.8 > 0.1 > far >= 0
    assert empty.select(imatch.fingerprint(F.col("text"), imatch.lexicon(empty))).count() == 0


def test_mix_gives_shortages_to_siblings_first(spark, empty):
    room = {("web", "a"): 10.0, ("web", "b"): 500.0, ("books", "c"): 500.0}
    weights = {("web",): 1, ("books",): 1, ("web", "a"): 1, ("web", "b"): 1}
    assert mixing.leaf_budgets(room, weights, 400) == {("web", "a"): 10, ("web", "b"): 190, ("books", "c"): 200}
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", 10) for i in range(900)] + [(900, "small", 10)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mixed = mixing.mix(sized, ["source"], "n", {(x,): 1 for x in ("", "s0", "s1", "s2", "small")}, 0.5, 2).collect()
    taken: dict = {}
    for r in mixed:
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.n
    assert len(mixed) == 901 and taken["small"] == 20
    assert all(abs(taken[s] - (4505 - 20) / 4) <= 10 for s in (None, "s0", "s1", "s2"))
    assert mixing.mix(empty.withColumn("n", F.lit(1)), ["text"], "n").count() == 0


def test_domains_share_the_mix_by_their_weights(spark):
    rows = [(i, "the same few words", "en", f"src{i % 4}") for i in range(400)] + [(400, "the same few words", "en", None)]
    sized = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    taken = {r.domain: r.n for r in results.with_mix(sized, 0.5, 1).groupBy("domain").agg(F.sum("copies").alias("n")).collect()}
    assert taken["other"] == 1
    assert all(abs(taken[d] - n) <= 1 for d, n in {"web": 80, "books": 60, "news": 40, "reference": 20}.items())
