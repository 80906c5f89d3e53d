"""Token-id files: the ids of many documents in one array, with compact document boundaries.

A file holds the ids one after another as little-endian integers, then the end
offsets and the ids of its documents as Elias-Fano sequences, then a JSON
footer and the footer's length.  An Elias-Fano sequence keeps the low bits of
each value as they are and the high bits in unary, about two bits a value more
than the low bits; sampled positions let any one value be found without
decoding the others.

Files cover ascending ranges of document ids; ``_index.json`` beside them
lists the files of the finished run in that order.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.common import bounded_batches
from weekcast.llm.storage import locate

SAMPLE = 256
CACHED = 400_000
LONGEST = 64  # bytes of a remembered word; languages without spaces have words as long as sentences

# How a tokenizer cuts words into runs; plain words hold only ASCII signs and Latin-1 letters in UTF-8.
RUN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_WORD = re.compile(rb"(?:[!-~]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)


def _byte_kinds() -> np.ndarray:
    """What each byte of UTF-8 is in a plain word; no plain word holds a byte of kind ``OTHER``."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[ord("!"):ord("~") + 1] = SIGN
    kinds[ord("0"):ord("9") + 1] = DIGIT
    kinds[list(b"\t\n\v\f\r ")] = SPACE
    for first, last in (b"az", b"AZ", b"\xc3\xc3", b"\x80\xbf"):
        kinds[first:last + 1] = LETTER
    kinds[list(b"\x97\xb7")] = OTHER  # the multiplication and division signs among the Latin-1 letters
    return kinds


BYTE_KINDS = _byte_kinds()


class EliasFano:
    """A non-decreasing sequence of integers from 0 in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u8")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count, universe = len(values), int(values[-1]) + 1 if len(values) else 0
        low_bits = max(0, (universe // max(count, 1)).bit_length() - 1)
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(count, low_bits, np.packbits(lows.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u8").tobytes())

    def select(self, i: int) -> int:
        """The ``i``-th value, found from the nearest sampled position."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        bits = int(self.high[byte]) >> (at % 8) << (at % 8)
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        position = byte * 8 + (bits & -bits).bit_length() - 1
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return (position - i) << self.low_bits | (window >> first % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All values in order."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        bits = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (ones - np.arange(self.count)) << self.low_bits | low

    def parts(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where words and white space begin in ``data``."""
    spaces = BYTE_KINDS[data] == SPACE
    return np.flatnonzero(np.append(True, spaces[1:] != spaces[:-1]))


def run_starts(data: np.ndarray) -> np.ndarray:
    """Where runs and white space begin in UTF-8 ``data``, which ends with two spaces.

    Words that aren't plain or may hold a special token stay whole.
    """
    kinds = BYTE_KINDS[data]
    begins = kinds == DIGIT
    begins[0] = True
    begins[1:] |= kinds[1:] != kinds[:-1]
    quotes = np.flatnonzero(data == ord("'"))
    quotes = quotes[begins[quotes] & (kinds[quotes + 1] == LETTER)]
    one, two = data[quotes + 1] | 32, data[quotes + 2] | 32
    size = np.isin(one, list(b"stmd")) + 2 * ((np.isin(one, list(b"rv")) & (two == ord("e")))
                                              | ((one == ord("l")) & (two == ord("l"))))
    quotes, size = quotes[size > 0], size[size > 0]
    begins[quotes + 1] = False
    after = quotes + 1 + size
    begins[after[kinds[after] == LETTER]] = True
    starts = np.flatnonzero(begins)
    whole = np.flatnonzero((kinds == OTHER) | (data == ord("<")) & (np.roll(data, -1) == ord("|")))
    if len(whole):
        words = word_starts(data)
        split = np.ones(len(words), bool)
        split[np.searchsorted(words, whole, side="right") - 1] = False
        word = np.searchsorted(words, starts, side="right") - 1
        starts = starts[split[word] | (starts == words[word])]
    return starts


class WordEncoder:
    """Token ids of whole texts from a tokenizer that never joins words across white space.

    Each distinct word is encoded once and remembered, and texts are put
    together from words.  Where the tokenizer also cuts words into runs of
    letters, single digits and runs of signs, plain words are put together from
    runs.  Texts are cut, looked up and put together as columns, so Python
    handles only parts that are new.  Up to ``cached`` parts of ``LONGEST``
    bytes at most are remembered, those used last.  A-Z are lower-cased first where the tokenizer does so
    itself, unless the text may hold a special token.
    """

    def __init__(self, path: str, cached: int = CACHED):
        self.cached = cached
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splits = json.dumps(spec["pre_tokenizer"])
        self.by_word = "\\s" in json.dumps(spec["normalizer"]) and "Removed" in splits
        self.lowers = "Lowercase" in json.dumps(spec["normalizer"])
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        suffix = spec["model"].get("end_of_word_suffix")
        self.by_run = bool(self.lowers and suffix and json.dumps(RUN_PATTERN)[1:-1] in splits and "ByteLevel" in splits)
        self.ends_run = np.zeros(1 + max(self.tokenizer.get_vocab().values()), bool)
        if self.by_run:
            self.ends_run[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
            # The same model for lower-case runs between spaces, which need no normalizing and no further cuts.
            self.of_runs = Tokenizer(self.tokenizer.model)
            self.of_runs.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known = self.known_ids = pa.array([], pa.large_binary())

    def _pack(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in encoded]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as packed little-endian integers; null is empty."""
        if not self.by_word:
            return self._pack([x or "" for x in texts])
        data = [(x or "").encode() for x in texts]
        data = [x.lower() if self.lowers and b"<|" not in x else x for x in data]
        edges = np.cumsum([0] + [len(x) + 1 for x in data])
        joined = b" ".join([*data, b" "])
        starts = (run_starts if self.by_run else word_starts)(np.frombuffer(joined, np.uint8))
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(joined))), pa.py_buffer(joined)]).dictionary_encode()
        ids = self._ids(parts.dictionary).take(parts.indices)
        _, ends, packed = ids.buffers()
        # White space has no ids, so it doesn't matter that it may run on into the next text.
        at = np.frombuffer(ends, np.int64)[np.searchsorted(starts, edges)].tolist()
        packed = memoryview(packed or b"")
        return [packed[a:b].tobytes() for a, b in zip(at, at[1:])]

    def _ids(self, parts: pa.Array) -> pa.Array:
        """Packed ids of distinct ``parts``; short ones are remembered before all others."""
        at = pc.index_in(parts, value_set=self.known)
        new = np.flatnonzero(at.is_null())
        at = at.fill_null(0).to_numpy().astype(np.int64)
        at[new] = len(self.known) + np.arange(len(new))
        encoded = pa.array(self._encode_parts(parts.take(pa.array(new)).to_pylist()), pa.large_binary())
        ids = pa.concat_arrays([self.known_ids, encoded]).take(pa.array(at))
        unused = np.ones(len(self.known) + len(new), bool)
        unused[at] = False
        unused = pa.array(unused[:len(self.known)])
        short = pc.less_equal(pc.binary_length(parts), LONGEST)
        self.known = pa.concat_arrays([parts.filter(short), self.known.filter(unused)])[:self.cached]
        self.known_ids = pa.concat_arrays([ids.filter(short), self.known_ids.filter(unused)])[:self.cached]
        return ids

    def _encode_parts(self, parts: list[bytes]) -> list[bytes]:
        found: dict[bytes, bytes] = {}
        runs = [x for x in parts if self.by_run and PLAIN_WORD.fullmatch(x) and b"<|" not in x]
        for start in range(0, len(runs), 500):
            some = runs[start:start + 500]
            text = b" ".join(some).decode().lower()
            ids = np.array(self.of_runs.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            ends = ((np.flatnonzero(self.ends_run[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(ends) == len(some):
                packed = ids.tobytes()
                found.update((run, packed[a:b]) for run, a, b in zip(some, [0, *ends], ends))
        other = [x for x in parts if x not in found]
        found.update(zip(other, self._pack([x.decode() for x in other])))
        return [found[x] for x in parts]


@lru_cache(maxsize=1)
def word_encoder(path: str, cached: int) -> WordEncoder:
    return WordEncoder(path, cached)


def _write_files(folder: str, tokenizer_path: str, end_id: int, cached: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path, cached)
        end = np.array([end_id], encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.bin"
        store, path = locate(f"{folder}/{name}")
        ids, sizes = [], []
        with store.open_output_stream(path) as file:
            for batch in bounded_batches(batches, "text"):
                packed = encoder.encode(batch.column("text").to_pylist())
                file.write(b"".join(x + end for x in packed))
                sizes += [len(x) // encoder.dtype.itemsize + 1 for x in packed]
                ids += batch.column("doc_id").to_pylist()
            nulls = ids.count(None)  # they sort first
            first = ids[nulls] if nulls < len(ids) else 0
            ends = EliasFano.encode(np.cumsum(sizes, dtype=np.int64))
            names = EliasFano.encode(np.array(ids[nulls:], np.int64) - first)
            parts = ends.parts() + names.parts()
            file.write(b"".join(parts))
            footer = json.dumps({"dtype": encoder.dtype.str, "tokens": sum(sizes), "parts": [len(x) for x in parts],
                                 "ends": [ends.count, ends.low_bits], "ids": [names.count, names.low_bits],
                                 "nulls": nulls, "first": first}).encode()
            file.write(footer + len(footer).to_bytes(8, "little"))
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "documents": len(ids), "tokens": sum(sizes)}])

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, cached: int = CACHED) -> None:
    """Encode every text of ``docs`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    ``end_id`` follows each document.  Null texts are empty, null ids come
    first, rows that share an id are ordered by their text.  Every attempt of a
    task writes a file of its own, and only files of finished tasks enter the
    index, so lost executors leave no trace in the result.  ``cached`` bounds
    the words that each Python worker remembers: fewer take less memory and
    more time.
    """
    store, path = locate(folder)
    store.create_dir(path)
    files = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
             .sortWithinPartitions("doc_id", "text")
             .mapInArrow(_write_files(folder, tokenizer_path, end_id, cached),
                         "part long, name string, documents long, tokens long").collect())
    index, start = [], 0
    for row in sorted(files):
        if row.documents:
            index.append({"name": row.name, "start": start, "documents": row.documents, "tokens": row.tokens})
            start += row.tokens
    with store.open_output_stream(f"{path}/_index.json") as file:
        file.write(json.dumps(index).encode())


class TokenFile:
    """Random access to the documents of one token-id file."""

    def __init__(self, uri: str):
        store, path = locate(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        footer = json.loads(self.file.read_at(length, size - 8 - length))
        self.dtype = np.dtype(footer["dtype"])
        at, parts = footer["tokens"] * self.dtype.itemsize, []
        for part in footer["parts"]:
            parts.append(self.file.read_at(part, at))
            at += part
        self.ends = EliasFano(*footer["ends"], *parts[:3])
        self.ids, self.nulls, self.first = EliasFano(*footer["ids"], *parts[3:]), footer["nulls"], footer["first"]

    def doc_id(self, i: int) -> int | None:
        return None if i < self.nulls else self.first + self.ids.select(i - self.nulls)

    def tokens(self, i: int) -> tuple[int, np.ndarray]:
        """Offset in the file and ids of its ``i``-th document."""
        start = self.ends.select(i - 1) if i else 0
        width = self.dtype.itemsize
        return start, np.frombuffer(self.file.read_at((self.ends.select(i) - start) * width, start * width), self.dtype)


def _read_files(folder: str, rows: int = 2000):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (x for batch in batches for x in batch.to_pylist()):
            file, found = TokenFile(f"{folder}/{entry['name']}"), []
            for i in range(entry["documents"]):
                start, ids = file.tokens(i)
                found.append({"doc_id": file.doc_id(i), "start": entry["start"] + start, "n_tokens": len(ids),
                              "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())})
                if len(found) == rows or i == entry["documents"] - 1:
                    yield pa.RecordBatch.from_pylist(found)
                    found = []

    return read


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files in ``folder``: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``."""
    store, path = locate(folder)
    with store.open_input_stream(f"{path}/_index.json") as file:
        index = json.loads(file.read())
    files = spark.createDataFrame(index or [], "documents long, name string, start long, tokens long")
    return (files.repartition(max(1, len(index)), "name")
            .mapInArrow(_read_files(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"))
