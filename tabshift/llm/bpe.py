"""BPE encoding and decoding with word encodings derived along a prefix tree.

Byte-pair encoding has a useful property: cutting the last token off the encoding of a text leaves
the encoding of the shorter text.  So one *last token* per prefix is enough to describe all
encodings along a path of a trie.  Distinct words are visited in sorted order, which is the
depth-first order of their trie, and every prefix shared with the word before is not computed again.

A last token fits at the end of a prefix if BPE, run over the token before it and the token itself,
would leave the two as they are; that is decided from the merge table alone.

Texts are taken apart with the GPT-2 pre-token pattern, so the encoder serves byte-level BPE files
(``tokenizers`` JSON) that use that pattern and no normaliser.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.llm.tables import read_table, texts_by_id, tokenizer_file

PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank followed by visible text always starts a new pre-token.
CHUNK_START = re.compile(r" (?=\S)")
# Words, chunks and token pairs that a worker keeps between batches; a full store starts anew.
CACHE_ENTRIES = 300_000
CACHE_CHARS = 8_000_000  # a character takes up to some 20 bytes with its ids
TEXTS_AT_ONCE = 500


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level BPE files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TrieEncoder:
    """Encodes byte strings by the merges of one byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = byte_alphabet()
        names = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.token_id = {bytes(alphabet[c] for c in name): i for name, i in names.items()}
        self.token_bytes = {i: b for b, i in self.token_id.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes |= {i: s.encode() for s, i in self.special.items()}
        self.special_split = (regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
                              if self.special else None)
        # Age of a token: the position of its merge; single bytes are older than all.
        self.merge, self.parts = {}, {}
        for age, (a, b) in enumerate(pairs):
            left, right, both = names[a], names[b], names[a + b]
            self.merge[left, right] = age
            self.parts[both] = (age, left, right)
        self.size = {i: len(b) for i, b in self.token_bytes.items()}
        self.known_seams: dict[tuple[int, int], bool] = {}

    def holds(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as neighbours.

        The merges that built both are undone, the latest first.  If the tokens that then meet
        at the seam have a merge that comes before the one undone, BPE would have taken it.
        """
        seam = (left, right)
        known = self.known_seams.get(seam)
        if known is not None:
            return known
        bound, held = len(self.merge), True
        while True:
            if self.merge.get((left, right), bound) < bound:
                held = False
                break
            left_age = self.parts[left][0] if left in self.parts else -1
            right_age = self.parts[right][0] if right in self.parts else -1
            if left_age < 0 and right_age < 0:
                break
            if left_age > right_age:
                bound, left = left_age, self.parts[left][2]
            else:  # equal merges run from left to right, so a tie at the seam goes to the left one
                bound, right = right_age + 1, self.parts[right][1]
        self.known_seams[seam] = held
        return held

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Encodings of distinct words, each shared prefix computed once."""
        if len(self.known_seams) > CACHE_ENTRIES:
            self.known_seams.clear()
        out, before = {}, b""
        last = [-1]  # last[n]: last token of the encoding of the current word's first n bytes
        token_id, holds, known = self.token_id.get, self.holds, self.known_seams.get
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(end - 1, -1, -1):  # exactly one token fits
                    token = token_id(word[begin:end])
                    if token is not None:
                        if not begin:
                            break
                        seam = (last[begin], token)
                        fits = known(seam)
                        if holds(*seam) if fits is None else fits:
                            break
                last.append(token)
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= self.size[last[end]]
            out[word] = ids[::-1]
            before = word
        return out


class TextEncoder:
    """Encodes whole texts; keeps the ids of words and chunks it has met, up to a fixed number and length.

    A chunk is the text between two cuts of ``CHUNK_START``, stored without its leading blank.
    """

    def __init__(self, path: str, keep: int = CACHE_ENTRIES, keep_chars: int = CACHE_CHARS):
        self.trie, self.keep, self.keep_chars = TrieEncoder(path), keep, keep_chars
        self.word_chars = self.chunk_chars = 0
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _learn_words(self, split: list[list[str]]) -> None:
        fresh = set().union(*split).difference(self.words)
        self.word_chars += sum(map(len, fresh))
        if len(self.words) + len(fresh) > self.keep or self.word_chars > self.keep_chars:
            self.words, fresh = {}, set().union(*split)
            self.word_chars = sum(map(len, fresh))
        raw = {w.encode(): w for w in fresh}
        for word, ids in self.trie.encode_words(raw).items():
            self.words[raw[word]] = pack("<%dI" % len(ids), *ids)

    def _learn_chunks(self, texts: list[list[str]]) -> None:
        new = set().union(*texts).difference(self.chunks)
        self.chunk_chars += sum(map(len, new))
        if len(self.chunks) + len(new) > self.keep or self.chunk_chars > self.keep_chars:
            self.chunks, new = {}, set().union(*texts)
            self.chunk_chars = sum(map(len, new))
        split = [[" " + c] if c.isalpha() else PRE_TOKENS.findall(" " + c) for c in new]
        self._learn_words(split)
        words = self.words
        for chunk, ws in zip(new, split):
            self.chunks[chunk] = words[ws[0]] if len(ws) == 1 else b"".join([words[w] for w in ws])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        special = self.trie.special
        segments = [(at, s) for at, text in enumerate(texts)
                    for s in (self.trie.special_split.split(text) if any(x in text for x in special) else [text])]
        pieces = [[] if s in special else CHUNK_START.split(s) for _, s in segments]
        heads = [PRE_TOKENS.findall(p.pop(0)) if p else [] for p in pieces]
        self._learn_chunks(pieces)
        self._learn_words(heads)
        ids = [[] for _ in texts]
        for (at, s), head, rest in zip(segments, heads, pieces):
            if s in special:
                ids[at].append(pack("<I", special[s]))
            else:
                ids[at] += map(self.words.__getitem__, head)
                ids[at] += map(self.chunks.__getitem__, rest)
        for parts in ids:
            yield b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that are no UTF-8 become U+FFFD."""
        table = self.trie.token_bytes
        return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder; what it has learnt serves the tasks that follow."""
    return TextEncoder(path)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): each text's ids as little-endian unsigned 32-bit integers, and their text.

    A missing text is empty and has no ids.  Rows without an id take no part; repeated rows are
    encoded each.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(path)
        for pdf in batches:
            gc.disable()  # nothing here is cyclic, and the kept words make each collection slow
            for start in range(0, len(pdf), TEXTS_AT_ONCE):
                part = pdf.iloc[start:start + TEXTS_AT_ONCE]
                ids = list(encoder.encode(part["text"].tolist()))
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": map(encoder.decode, ids)})
            gc.enable()
    return texts_by_id(docs, id_col, text_col).mapInPandas(run, "doc_id long, ids binary, decoded string")


def bpe_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of ids, and the SHA-256 of the ids and of the text they decode to."""
    coded = encode_texts(read_table(spark, root, "documents"), tokenizer_file())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
