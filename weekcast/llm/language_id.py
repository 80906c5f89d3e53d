"""Language identification by unigram piece models that sum over all segmentations.

Each language has a probability for every piece of one fixed public
vocabulary.  A word's probability is the sum, over every way of cutting it
into pieces, of the product of their probabilities, computed by a forward
pass; a text's is the product over its words.  Piece probabilities are learned
from labelled texts by expectation maximisation over the same segmentations.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import bounded_batches
from weekcast.session import materialize

UNKNOWN = "und"
LONGEST_WORD = 32
FLOOR = 1e-6
CACHED_WORDS = 300_000
# ASCII characters other than a-z separate words.
WORD_BYTES = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words in UTF-8; ones over 32 bytes count as several, so that all text is scored."""
    words = (text or "").lower().encode().translate(WORD_BYTES).split()
    if words and max(map(len, words)) > LONGEST_WORD:
        words = [w[i:i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def has_letter(text: str | None) -> bool:
    return bool(text) and (re.search("[A-Za-z]", text) is not None or any(map(str.isalpha, text)))


class Pieces:
    """Finds the vocabulary's pieces in words, which begin with the byte of a space."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = {model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.longest = max((len(x) for x in names if len(x) <= LONGEST_WORD + 1 and x == x.lower()
                            and b" " not in x[1:].translate(WORD_BYTES)), default=1)  # the longest that a word can hold
        names = {x for x in names if len(x) <= self.longest and x == x.lower()} | {bytes([b]) for b in range(256)}
        self.names = sorted(names)
        keys = np.array([self._key(np.frombuffer(x, np.uint8)[None, :])[0] for x in self.names], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    @staticmethod
    def _key(parts: np.ndarray) -> np.ndarray:
        """A 64-bit key of each row of bytes; the keys of the vocabulary's pieces are distinct."""
        key = np.full(len(parts), parts.shape[1], np.uint64)
        for column in parts.T:
            key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key

    def lattice(self, words: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Piece numbers (-1: none) of ``words[:, start:stop]`` for words of one length, given as rows of bytes."""
        length, found = words.shape[1], {}
        for start in range(length):
            for stop in range(start + 1, min(length, start + self.longest) + 1):
                keys = self._key(words[:, start:stop])
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                numbers = np.where(self.keys[at] == keys, self.order[at], -1)
                if (numbers >= 0).any():
                    found[start, stop] = numbers
        return found


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def by_length(words: list[bytes], most: int = 20_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and bytes of the words of each length, a space put before each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        for part in np.split(at, range(most, len(at), most)):
            data = b"".join(b" " + words[i] for i in part.tolist())
            yield part, np.frombuffer(data, np.uint8).reshape(len(part), length + 1)


def forward(lattice: dict, rows: int, length: int, probability: np.ndarray) -> list[np.ndarray]:
    """Summed probability of all segmentations of each prefix; ``probability`` has a last row of zeros for -1."""
    total = [np.ones((rows, probability.shape[1]))] + [np.zeros((rows, probability.shape[1])) for _ in range(length)]
    for (start, stop), numbers in lattice.items():  # by start, so that total[start] is complete
        total[stop] += total[start] * probability[numbers]
    return total


def word_scores(words: list[bytes], pieces: Pieces, probability: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    scores = np.zeros((len(words), probability.shape[1]))
    for at, data in by_length(words):
        scores[at] = np.log(forward(pieces.lattice(data), len(at), data.shape[1], probability)[-1])
    return scores


def expected_counts(words: list[bytes], counts: np.ndarray, pieces: Pieces, probability: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece in ``words``, for one language's ``probability`` (one column)."""
    expected = np.zeros(len(probability))
    for at, data in by_length(words):
        lattice, length = pieces.lattice(data), data.shape[1]
        ahead = forward(lattice, len(at), length, probability)
        behind = [np.zeros((len(at), 1)) for _ in range(length)] + [counts[at][:, None] / ahead[-1]]
        for (start, stop), numbers in reversed(lattice.items()):
            used = probability[numbers] * behind[stop]
            behind[start] += used
            np.add.at(expected, numbers, (ahead[start] * used)[:, 0])
    return expected[:-1]


def with_floor(expected: np.ndarray) -> np.ndarray:
    """Piece probabilities (a column per language) from expected counts, and the row of zeros for no piece."""
    share = expected / np.maximum(expected.sum(axis=0), 1)
    return np.vstack([(share + FLOOR) / (1 + FLOOR * len(share)), np.zeros(share.shape[1])])


def fit(labelled: DataFrame, vocabulary: str, texts_per_language: int = 4000, rounds: int = 3) -> tuple[list, np.ndarray]:
    """Languages and their piece probabilities, learned from ``labelled(doc_id, text, lang)``.

    About ``texts_per_language`` texts of each language are used, chosen by a
    hash of their id.  Only piece counts, bounded by the vocabulary, reach the
    driver.
    """
    usable = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, 0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, texts_per_language / sizes[lang])])
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            found: Counter = Counter()
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found.update((lang, w) for w in words_of(text))
            keys = list(found)
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()),
                                              pa.array([k[1] for k in keys], pa.binary()),
                                              pa.array(list(found.values()), pa.int64())], ["lang", "word", "n"])

    words = materialize(chosen.select("lang", "text").mapInArrow(count, "lang string, word binary, n long")
                        .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    size = len(load_pieces(vocabulary).names)
    lengths = np.array([len(x) for x in load_pieces(vocabulary).names], float)[:, None]
    model = with_floor(np.repeat(0.05 ** lengths, len(languages), axis=1) * 1e9)
    for _ in range(rounds):
        current = labelled.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, totals = load_pieces(vocabulary), np.zeros((size, len(languages)))
            for batch in batches:
                names = np.array(batch.column("lang").to_pylist())
                found = batch.column("word").to_pylist()
                counts = batch.column("n").to_numpy().astype(float)
                for k, lang in enumerate(languages):
                    at = np.flatnonzero(names == lang)
                    totals[:, k] += expected_counts([found[i] for i in at], counts[at], pieces,
                                                    current.value[:, k:k + 1])
            piece, lang = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(totals[piece, lang])],
                                             ["piece", "lang", "n"])

        sums = (words.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang")
                .agg(F.sum("n").alias("n")).toPandas())
        expected = np.zeros((size, len(languages)))
        expected[sums.piece, sums.lang] = sums.n
        model = with_floor(expected)
    return languages, model


class Scorer:
    """Scores texts, remembering the scores of a bounded number of words."""

    def __init__(self, vocabulary: str, languages: list[str], probability: np.ndarray):
        self.pieces, self.languages, self.probability = load_pieces(vocabulary), languages, probability
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        split = [words_of(x) for x in texts]
        new = list(set().union(*split) - self.known.keys())
        if len(self.known) + len(new) > CACHED_WORDS:
            self.forget()
            new = list(set().union(*split))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.vstack([self.scores, word_scores(new, self.pieces, self.probability)])
        found = []
        for text, words in zip(texts, split):
            if not has_letter(text):
                found.append((UNKNOWN, 0.0))
                continue
            total = self.scores[[self.known[w] for w in words]].sum(axis=0)
            likely = np.exp(total - total.max())
            best = int(likely.argmax())
            found.append((self.languages[best], float(likely[best] / likely.sum())))
        return found


def predict_language(docs: DataFrame, vocabulary: str, model: tuple[list, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of the total likelihood) per row of ``docs``.

    Only ``text`` is looked at.  Null texts, texts without a letter and texts
    judged by a model without languages are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(vocabulary, *shared.value)
        for batch in bounded_batches(batches, "text"):
            lang, score = zip(*scorer.predict(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()),
                                              pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))
