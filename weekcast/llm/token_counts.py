"""Token counts of whole texts, encoding each distinct text once and remembering its count.

Counts are stored under a digest of the text and a digest of the tokenizer's
file, so a new tokenizer version starts a store of its own and a text is never
encoded twice by the same one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import bounded_batches
from weekcast.session import materialize

STORE_SCHEMA = "digest binary, n_tokens long"
SPACE = "▁"  # how pieces write a space
BREAK = "\0"  # stands between words while they are counted
WORD_END = re.compile("(?<=[^ ]) ")
CACHED_CHARS = 8_000_000
ENCODED_WORDS = 10_000  # at once, since lists of ids take far more memory than words


@lru_cache(maxsize=1)
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


class PieceCounter:
    """Counts the pieces of whole texts, encoding each distinct word of up to ``CACHED_CHARS`` of text once.

    Where no piece of the vocabulary runs on from a word into the space after
    it, a text has as many pieces as its words have one by one; spaces beyond
    the first belong to the next word.  Other vocabularies, ones that rewrite
    text first, and texts that hold the sign for a space or ``BREAK`` are
    encoded whole.
    """

    def __init__(self, path: str):
        self.model = load_model(path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = (self.model.normalize("Ａ\u3000  b ") == "▁Ａ\u3000▁▁b▁"
                        and not any(SPACE in piece.lstrip(SPACE) for piece in pieces))
        self.last_space = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def count(self, texts: list[str]) -> list[int]:
        ends = accumulate(map(len, texts))
        parts = groupby(texts, lambda _: next(ends) // CACHED_CHARS)
        return [n for _, part in parts for n in self._count_part(list(part))]

    def _count_part(self, texts: list[str]) -> list[int]:
        broken = [self._broken(text) for text in texts]
        words = pc.split_pattern(pa.array(broken, pa.string()), BREAK)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        slices = (distinct[i:i + ENCODED_WORDS].to_pylist() for i in range(0, len(distinct), ENCODED_WORDS))
        sizes = np.array([len(ids) for part in slices for ids in self.model.encode(part, num_threads=1)], np.int64)
        upto = np.append(0, np.cumsum(sizes[coded.indices.to_numpy()]))
        counts = np.diff(upto[words.offsets.to_numpy()]).tolist()
        return [len(self.model.encode(text)) if by_word is None else n + self.last_space * by_word.endswith(BREAK)
                for text, by_word, n in zip(texts, broken, counts)]

    def _broken(self, text: str) -> str | None:
        """``text`` with ``BREAK`` for the space after each word, or None if it must be encoded whole."""
        if not self.by_word or SPACE in text or BREAK in text:
            return None
        if "  " in text or text[:1] == " ":
            return WORD_END.sub(BREAK, text)
        return text.replace(" ", BREAK)


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def file_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def content(text: Column) -> Column:
    """The text as the tokenizer sees it: null is empty.  Nothing else may change without changing counts."""
    return F.coalesce(text, F.lit(""))


def _encode(model_path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_path)
        for batch in bounded_batches(batches, "text", CACHED_CHARS):
            counts = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())],
                                             ["digest", "n_tokens"])

    return encode


def count_tokens(docs: DataFrame, model_path: str, store_dir: str, limit: int = 4096,
                 broadcast_rows: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row of ``docs``.

    Counts come from the store below ``store_dir``; texts it lacks are encoded
    once each, whichever number of rows share them, and appended first (one
    writer at a time).  Up to ``broadcast_rows`` missing texts are picked out
    of the documents by a broadcast of their ids, more by a shuffle join.
    Null and empty texts have no tokens.  Other columns are not read.
    """
    spark, text = docs.sparkSession, content(F.col("text"))
    store = f"{store_dir.rstrip('/')}/tokenizer={file_digest(model_path)}"
    spark.createDataFrame([], STORE_SCHEMA).write.mode("ignore").parquet(store)
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    digests = materialize(keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"))
    missing = materialize(digests.join(spark.read.schema(STORE_SCHEMA).parquet(store), "digest", "left_anti")
                          .groupBy("digest").agg(F.min("doc_id").alias("chosen")))
    rows = missing.count()
    if rows:
        wanted = F.broadcast(missing) if rows <= broadcast_rows else missing
        chosen = keyed.join(wanted.withColumnRenamed("digest", "wanted"),
                            F.col("doc_id").eqNullSafe(F.col("chosen")) & (F.col("digest") == F.col("wanted")),
                            "left_semi").select("digest", "text")
        (chosen.mapInArrow(_encode(model_path), STORE_SCHEMA).dropDuplicates(["digest"])
         .write.mode("append").parquet(store))
    counts = spark.read.schema(STORE_SCHEMA).parquet(store)
    return digests.join(counts, "digest", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
