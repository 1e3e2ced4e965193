"""Near-duplicate documents by SimHash, searched with vantage-point trees.

Each text gets a 64-bit fingerprint of its word shingles; two texts are linked if their fingerprints
differ in few bits.  Distinct fingerprints are dealt to shards by a vantage-point tree: each node
splits by Hamming distance to a vantage fingerprint at a radius.  By the triangle inequality two
fingerprints within ``max_bits`` of each other can only be parted if one lies within ``max_bits`` of
the radius, so that one also visits the other side.  Inside a shard the same splitting goes on until
blocks are small enough to compare directly.  The search is exact.

A shard returns one link per fingerprint to its group's smallest member, never the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.llm.components import component_roots
from tabshift.llm.tables import read_table, saved, texts_by_id

BLOCK = 1 << 20  # pairs compared at once
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text's word shingles; 0 if it has no word.

    Words end at ASCII white space, A-Z count as a-z, and every occurrence of a shingle counts.
    A text with fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        stop = min(total, start + SHINGLES_AT_ONCE)
        columns = [words[start + k:stop + k] for k in range(size)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*columns))),
                             "<u8", stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(texts: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bits = np.fromiter((fingerprint(t, shingle) for t in pdf["text"]), np.uint64, len(pdf))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "fingerprint": bits.view(np.int64)})
    return texts.mapInPandas(run, "doc_id long, fingerprint long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits, as signed numbers."""
    return np.bitwise_count(a ^ b).astype(np.int16)


def grow_tree(sample: np.ndarray, leaves: int) -> tuple | int:
    """Vantage-point tree over a sample: (vantage, radius, inside, outside), or a leaf's number."""
    numbers = iter(range(leaves))

    def grow(part: np.ndarray, wanted: int):
        if wanted > 1 and len(part) > 1:
            d = distance(part, part[0])
            radius = int(np.median(d))
            inside = d <= radius
            if not inside.all():
                return (part[0], radius, grow(part[inside], wanted // 2), grow(part[~inside], wanted - wanted // 2))
        return next(numbers)
    return grow(sample, leaves)


def place(tree: tuple | int, items: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(leaf, positions in items, at home) for each leaf an item belongs to or has to visit.

    Of two near items that a node parts, the inner one visits the outer one's side.
    """
    stack = [(tree, np.arange(len(items)), np.ones(len(items), bool))]
    while stack:
        node, at, home = stack.pop()
        if not len(at):
            continue
        if not isinstance(node, tuple):
            yield node, at, home
            continue
        vantage, radius, inside, outside = node
        d = distance(items[at], vantage)
        inner, outer = d <= np.where(home, radius, radius + max_bits), d > radius - max_bits
        stack.append((inside, at[inner], home[inner]))
        stack.append((outside, at[outer], home[outer] & (d[outer] > radius)))


def near_pairs(a: np.ndarray, b: np.ndarray | None, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs within ``max_bits``, between ``a`` and ``b`` or inside ``a``, in blocks."""
    stack = [(np.arange(len(a)), None if b is None else np.arange(len(b)))]
    other = a if b is None else b
    while stack:
        left, right = stack.pop()
        same = right is None
        right = left if same else right
        if not len(left) or not len(right):
            continue
        x, y = a[left], other[right]
        if len(x) * len(y) > BLOCK:
            vantage = x[len(x) // 2]
            dx, dy = distance(x, vantage), distance(y, vantage)
            radius = int(np.median(dx))
            parts = [(dx <= radius, dy <= radius), (dx > radius, dy > radius)]
            edge = (dx <= radius) & (dx > radius - max_bits), (dy > radius) & (dy <= radius + max_bits)
            back = (dx > radius) & (dx <= radius + max_bits), (dy <= radius) & (dy > radius - max_bits)
            crossing = [edge] if same else [edge, back]
            work = sum(int(p.sum()) * int(q.sum()) for p, q in parts + crossing)
            if work < 0.9 * len(x) * len(y):
                stack += [(left[p], None if same else right[q]) for p, q in parts]
                stack += [(left[p], right[q]) for p, q in crossing]
                continue
        step = max(1, BLOCK // len(y))
        for start in range(0, len(x), step):
            i, j = np.nonzero(distance(x[start:start + step, None], y[None, :]) <= max_bits)
            yield left[start + i], right[j]


def merge(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of each pair; ``group`` holds the smallest member's position."""
    while True:
        a, b = group[i], group[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = group[group]
            if (up == group).all():
                break
            group[:] = up


def shard_links(items: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A link from each item of a shard to the smallest item that its near pairs lead to."""
    order = np.lexsort((items, ~home))
    items, n_home = items[order], int(home.sum())
    group = np.arange(len(items))
    for i, j in near_pairs(items[:n_home], None, max_bits):
        merge(group, i, j)
    for i, j in near_pairs(items[:n_home], items[n_home:], max_bits):
        merge(group, i, n_home + j)
    linked = group != np.arange(len(items))
    return items[linked], items[group[linked]]


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2, shard_rows: int = 1 << 15,
                        sample_rows: int = 1 << 14) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one column of distinct signed longs.  The tree that deals them to shards is
    grown from at most ``sample_rows`` of them; every fingerprint is searched.
    """
    (col,) = distinct.columns
    rows = distinct.count()
    sample = distinct.orderBy(F.xxhash64(col), col).limit(sample_rows).toPandas()[col].to_numpy(np.int64)
    tree = grow_tree(sample.view(np.uint64), max(1, -(-rows // shard_rows)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            items = pdf[col].to_numpy(np.int64)
            for leaf, at, home in place(tree, items.view(np.uint64), max_bits):
                yield pd.DataFrame({"shard": leaf, "item": items[at], "home": home})

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = shard_links(pdf["item"].to_numpy(np.int64).view(np.uint64), pdf["home"].to_numpy(bool), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (distinct.mapInPandas(deal, "shard int, item long, home boolean")
            .groupBy("shard").applyInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document with an id.

    component_id is the smallest doc_id that links lead to, the document's own if it has none.
    Missing and empty texts have the fingerprint 0 and are linked like any other.  Rows without an
    id take no part.
    """
    prints = saved(fingerprints(texts_by_id(docs, id_col, text_col), shingle), "fingerprints")
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = component_roots(linked_fingerprints(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots, groups.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
