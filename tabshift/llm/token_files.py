"""Binary token files with constant-time access by document key.

The ids of all documents lie one after another, in ascending key order, in files of bounded size:

    magic, number of documents, number of ids, bytes per id, size of the index   (5 x 8 bytes)
    index: for each level its size and bits, then per slot fingerprint, offset and length
    keys, in file order (8 bytes each)
    ids, as little-endian unsigned integers of 2 or 4 bytes
    one line feed

The index is a minimal perfect hash: a key's slot is found by a few bit tests, without storing keys
in it, and the slot's 32-bit fingerprint turns away keys that the file does not hold.  Spark writes
and reads the files, so they can live in any store it reaches, and lost tasks are written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabshift.llm.tables import read_table, saved, scratch_path, texts_by_id, tokenizer_file
from tabshift.llm.tokens import token_ids

MAGIC = 0x31534B4F54  # "TOKS1"
FILE_TOKENS = 1 << 22
LOAD = 1.5  # bits per key and level


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hash of unsigned keys (the SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash of distinct keys with a fingerprint, an offset and a length per slot."""

    def __init__(self, levels: list[np.ndarray], slots: np.ndarray):
        self.levels, self.slots = levels, slots
        self.ranks, base = [], 0
        for bits in levels:
            self.ranks.append(base - 1 + np.cumsum(bits, dtype=np.int64))
            base += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> KeyIndex:
        levels, rest = [], keys
        while len(rest):  # keys that meet nobody keep their bit; the others go on to the next level
            at = (mixed(rest, len(levels)) % np.uint64(int(LOAD * len(rest)) + 1)).astype(np.int64)
            met = np.bincount(at, minlength=int(LOAD * len(rest)) + 1)
            levels.append(met == 1)
            rest = rest[met[at] > 1]
        index = cls(levels, np.zeros((len(keys), 3), "<i8"))
        index.slots[index.slot(keys)] = np.stack([cls.prints(keys), offsets, lengths], axis=1)
        return index

    @staticmethod
    def prints(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys, 99) >> np.uint64(32)).astype(np.int64)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 where no level has a bit for it."""
        found = np.full(len(keys), -1, np.int64)
        for seed, (bits, rank) in enumerate(zip(self.levels, self.ranks)):
            at = (mixed(keys, seed) % np.uint64(len(bits))).astype(np.int64)
            found = np.where((found < 0) & bits[at], rank[at], found)
        return found

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(held, offset, length) of each key."""
        slot = self.slot(keys)
        if not len(self.slots):
            return slot >= 0, slot, slot
        held = (slot >= 0) & (self.slots[slot, 0] == self.prints(keys))
        return held, self.slots[slot, 1], self.slots[slot, 2]

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], "<i8")
        return b"".join([sizes.tobytes(), *[np.packbits(b).tobytes() for b in self.levels], self.slots.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes, n_keys: int) -> KeyIndex:
        sizes = np.frombuffer(data, "<i8", 1 + int(np.frombuffer(data, "<i8", 1)[0]))[1:].tolist()
        levels, at = [], 8 * (1 + len(sizes))
        for size in sizes:
            packed = np.frombuffer(data, np.uint8, -(-size // 8), at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels, np.frombuffer(data, "<i8", 3 * n_keys, at).reshape(-1, 3))


def told_apart(keys: np.ndarray) -> np.ndarray:
    """Unsigned keys in which the second, third, ... use of a key is a key of its own.

    ``keys`` are sorted.
    """
    first = np.searchsorted(keys, keys)
    again = (np.arange(len(keys)) - first).astype(np.uint64)
    own = keys.astype(np.int64).view(np.uint64)
    return np.where(again > 0, mixed(own, 7) + again, own)


def to_file(keys: list[int], documents: list[np.ndarray], width: int) -> bytes:
    """Content of one file, less its line feed."""
    lengths = np.array([len(d) for d in documents], np.int64)
    stored = np.array(keys, "<i8")
    index = KeyIndex.build(told_apart(stored), np.cumsum(lengths) - lengths, lengths).to_bytes()
    head = np.array([MAGIC, len(keys), lengths.sum(), width, len(index)], "<i8")
    return b"".join([head.tobytes(), index, stored.tobytes(), np.concatenate(documents).astype(f"<u{width}").tobytes()])


class TokenFile:
    """One file's content, opened for reading."""

    def __init__(self, data: bytes):
        magic, n_keys, n_ids, width, index = np.frombuffer(data, "<i8", 5).tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.index = KeyIndex.from_bytes(data[40:40 + index], n_keys)
        self.keys = np.frombuffer(data, "<i8", n_keys, 40 + index)
        self.ids = np.frombuffer(data, f"<u{width}", n_ids, 40 + index + 8 * n_keys)

    def documents(self, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(position in keys, offset, ids) of each key that the file holds."""
        held, offsets, lengths = self.index.find(keys)
        for at in np.nonzero(held)[0].tolist():
            start = int(offsets[at])
            yield at, start, self.ids[start:start + int(lengths[at])].astype("<u4")


def write_token_files(docs: DataFrame, out: str, path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", file_tokens: int = FILE_TOKENS, width: int = 2) -> None:
    """Write the ids of all documents, in ascending id order, as files under ``out``.

    A missing or empty text is its end token alone.  Rows without an id are left out.  Rows that
    share an id are all written; access by key gives the first of them in a file.  ``width`` is the
    number of bytes per id and has to hold the vocabulary.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, documents, tokens = [], [], 0
        for pdf in batches:
            for key, text in zip(pdf["doc_id"].tolist(), pdf["text"]):
                keys.append(key)
                documents.append(token_ids(path, text, end_id).astype(f"<u{width}"))
                tokens += len(documents[-1])
                if tokens >= file_tokens:
                    yield pd.DataFrame({"data": [to_file(keys, documents, width)]})
                    keys, documents, tokens = [], [], 0
        if keys:
            yield pd.DataFrame({"data": [to_file(keys, documents, width)]})
    ordered = texts_by_id(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInPandas(run, "data binary").select(F.col("data").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(out))


def _files(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(out)


def read_documents(spark: SparkSession, out: str) -> DataFrame:
    """(file, doc_id, start_in_file, n_tokens, ids_crc32) of every document, found through the index."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, data in zip(pdf["path"], pdf["content"]):
                file = TokenFile(data)
                rows = [(name, int(file.keys[at]), start, len(ids), zlib.crc32(ids))
                        for at, start, ids in file.documents(told_apart(file.keys))]
                yield pd.DataFrame(rows, columns=["file", "doc_id", "start_in_file", "n_tokens", "ids_crc32"])
    return _files(spark, out).select("path", "content").mapInPandas(
        run, "file string, doc_id long, start_in_file long, n_tokens long, ids_crc32 long")


def lookup(spark: SparkSession, out: str, keys: list[int]) -> DataFrame:
    """(doc_id, ids) of the given keys, where the files hold them."""
    wanted = np.unique(np.array(keys, np.int64))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for data in pdf["content"]:
                found = [(int(wanted[at]), ids.tolist())
                         for at, _, ids in TokenFile(data).documents(wanted.view(np.uint64))]
                yield pd.DataFrame(found, columns=["doc_id", "ids"])
    return _files(spark, out).select("content").mapInPandas(run, "doc_id long, ids array<long>")


def token_file_digest(spark: SparkSession, root: str, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Per document, read back from the files: ids before it, its own number of ids, and their CRC-32."""
    out = scratch_path(spark, "token_files")
    write_token_files(read_table(spark, root, "documents"), out, tokenizer_file(), end_id=2, file_tokens=file_tokens)
    found = saved(read_documents(spark, out), "token_file_documents")
    # One row per file.  Names hold the partition and the file's number in it; neither has a fixed width.
    cut = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"part-(\d+)-[^/]*$", r"-c(\d+)[^/]*$")]
    before = Window.orderBy(*cut).rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens")).select(
        "file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    return found.join(files, "file").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
