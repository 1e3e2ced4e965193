"""Packing of tokenised documents into training windows of several lengths.

Full windows are cut off long documents first.  What is left of a document goes to the shortest tier
of windows that holds it, so short documents are trained in short windows.  A tier opens a window when
it has the tokens to fill one: whole pieces go in first, gaps in long windows are filled with whole
pieces of the shorter tiers, and only a gap that no piece fits is closed by cutting one.  Every window
is therefore full.  What remains at the end of a partition is joined and cut into windows of powers of
two, so nothing is padded.

Windows of one length are dealt to step groups of equal token count, so all steps weigh the same.
Each partition packs its documents in one pass and holds less than a window per tier.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tabshift.llm.tables import read_table, texts_by_id, tokenizer_file
from tabshift.llm.tokens import token_ids

TIERS = (1024, 512, 256, 128)
STEP_TOKENS = 1 << 16
PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
         "offset long, window int, step_group long")


class Packer:
    """Packs the pieces of one partition; ``rows`` collects placed pieces in the order of ``PIECE``."""

    def __init__(self, partition: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens, self.base = tiers, step_tokens, partition << 32
        self.waiting = {t: deque() for t in tiers}
        self.tokens = dict.fromkeys(tiers, 0)
        self.windows: dict[int, int] = {}
        self.rows: list[tuple] = []
        self.sequences = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Take one document."""
        longest = self.tiers[0]
        whole = len(ids) - len(ids) % longest
        for start in range(0, whole, longest):
            self._place([(doc_id, ids, start, longest)], longest)
        rest = len(ids) - whole
        if rest:
            tier = min(t for t in self.tiers if t >= rest)
            self.waiting[tier].append((doc_id, ids, whole, rest))
            self.tokens[tier] += rest
            if self.tokens[tier] >= tier:
                self._place(self._fill(tier), tier)

    def finish(self) -> None:
        """Pack what still waits."""
        rest = [p for t in self.tiers for p in self.waiting[t]]
        left = sum(p[3] for p in rest)
        self.waiting = {self.tiers[0]: deque(rest)}
        self.tokens = {self.tiers[0]: left}
        while left:
            window = min(self.tiers[0], 1 << (left.bit_length() - 1))
            self._place(self._take(self.tiers[0], window), window)
            left -= window

    def _fill(self, tier: int) -> list[tuple]:
        gap, placed = tier, []
        for other in self.tiers[self.tiers.index(tier):]:
            while self.waiting[other] and self.waiting[other][0][3] <= gap:
                piece = self.waiting[other].popleft()
                self.tokens[other] -= piece[3]
                gap -= piece[3]
                placed.append(piece)
        return placed + self._take(tier, gap)

    def _take(self, tier: int, size: int) -> list[tuple]:
        """The next ``size`` tokens that wait in a tier; the last piece is cut."""
        taken = []
        self.tokens[tier] -= size
        while size:
            doc_id, ids, start, length = self.waiting[tier].popleft()
            used = min(size, length)
            taken.append((doc_id, ids, start, used))
            if used < length:
                self.waiting[tier].appendleft((doc_id, ids, start + used, length - used))
            size -= used
        return taken

    def _place(self, pieces: list[tuple], window: int) -> None:
        count = self.windows[window] = self.windows.get(window, 0) + 1
        step = (count - 1) * window // self.step_tokens
        offset = 0
        for doc_id, ids, start, length in pieces:
            self.rows.append((doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids),
                              self.base + self.sequences, offset, window, self.base + step))
            offset += length
        self.sequences += 1


def pack_documents(docs: DataFrame, path: str, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per placed piece of a document; see ``PIECE`` for the columns.

    ``window`` is the length of the sequence, ``step_group`` the group of equally long sequences that
    one training step takes; groups count anew for each partition and window.  A missing or empty text
    is its end token alone.  Rows without an id take no part; rows that share an id are packed each.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(TaskContext.get().partitionId())
        names = [c.split()[0] for c in PIECE.split(", ")]
        for pdf in batches:
            for doc_id, text in zip(pdf["doc_id"].tolist(), pdf["text"]):
                packer.add(doc_id, token_ids(path, text, end_id))
            yield pd.DataFrame(packer.rows, columns=names)
            packer.rows = []
        packer.finish()
        yield pd.DataFrame(packer.rows, columns=names)
    return texts_by_id(docs, id_col, text_col).mapInPandas(run, PIECE)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of at most 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file())
