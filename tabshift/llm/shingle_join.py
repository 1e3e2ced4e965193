"""Documents that share most of their word n-grams, by a grouped prefix join.

Each text becomes its set of word shingles.  With all shingles in one global order, rare ones first, two
sets of similar size can only reach the wanted Jaccard similarity if they share one of their first few
shingles, their prefixes.  Documents with the same prefix and size form one group, so a text that many
documents vary slightly is looked up once:

1. Count all shingles in a table of fixed size, which gives the order.  A shared counter may misplace a
   shingle, which costs time but no link, since the order stays the same for all.
2. Every prefix shingle names the smallest group that holds it.  Two groups with a common prefix shingle
   are both told the same name and so meet there; no pair of groups is ever written down.
3. Groups expand to their members.  A short bit string per set bounds how many shingles two sets differ in
   and drops those that are near to none they meet.  The rest are compared exactly, in blocks of about
   ``BLOCK_SETS`` sets, and each block returns one link per set, not the pairs.

Equal sets are collapsed before and expanded at the end.  Only prefixes are written; the sets that meet
somewhere are made from the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.llm.components import component_roots
from tabshift.llm.simhash import merge
from tabshift.llm.tables import read_table, saved, texts_by_id

COUNTERS = 1 << 22
SLICE = 1 << 14  # counters added up in one group
TASKS_AT_ONCE = 256
BLOCK_SETS = 512
SIZE_BITS = 24  # of a group's id; the others are a hash of its prefix
COLUMNS_AT_ONCE = 1 << 12


def shingle_set(text: str, shingle: int = 4) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles; a text with fewer words is one shingle.

    Words end at ASCII white space and A-Z count as a-z.  A text without a word has no shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(shingle, len(words))
    runs = zip(*[words[k:len(words) - size + 1 + k] for k in range(size)])
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs)), np.uint64, len(words) - size + 1))


def set_key(items: np.ndarray) -> bytes:
    """Equal for equal sets."""
    return xxhash.xxh3_128_digest(items.tobytes())


def parities(items: np.ndarray) -> bytes:
    """For each of two bits per shingle or more, whether an odd number of the set's shingles fall on it.

    Two sets differ in at least as many shingles as they differ in bits.
    """
    bits = 1 << max(6, (2 * len(items) - 1).bit_length())
    return np.packbits(np.bincount((items % bits).astype(np.int64), minlength=bits) & 1).tobytes()


def shingle_ranks(texts: DataFrame, shingle: int) -> np.ndarray:
    """A rank per counter that grows with the number of texts that hold its shingles."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for pdf in batches:
            for text in pdf["text"]:
                np.add.at(total, shingle_set(text, shingle) % COUNTERS, 1)
        total = total.astype(np.min_scalar_type(total.max()))
        yield pd.DataFrame({"part": TaskContext.get().partitionId() // TASKS_AT_ONCE, "slice": range(COUNTERS // SLICE),
                            "counts": [part.tobytes() for part in total.reshape(-1, SLICE)]})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, f"<u{len(c) // SLICE}").astype(np.int64) for c in pdf["counts"])
        return pd.DataFrame({"slice": pdf["slice"][:1], "counts": [total.tobytes()]})
    counts = texts.select("text").mapInPandas(count, "part int, slice int, counts binary")
    counts = counts.groupBy("part", "slice").applyInPandas(add, "slice int, counts binary")
    ranks = np.zeros((COUNTERS // SLICE, SLICE), np.uint16)
    for row in counts.groupBy("slice").applyInPandas(add, "slice int, counts binary").toLocalIterator():
        # The root keeps small differences between counters that many rare shingles share.
        ranks[row["slice"]] = np.minimum(8 * np.sqrt(np.frombuffer(row["counts"], "<i8")), 65535)
    return ranks.ravel()


def prefix(items: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, so many that a set without any of them cannot be similar enough."""
    order = np.lexsort((items, ranks[items % COUNTERS]))
    return items[order[:len(items) - -(-percent * len(items) // 100) + 1]]


def group_id(head: bytes, size: int) -> int:
    """Equal for equal prefixes and sizes; the size, up to a bound, can be read from it."""
    top = (1 << SIZE_BITS) - 1
    return (xxhash.xxh64_intdigest(head, min(size, top)) >> SIZE_BITS + 1) << SIZE_BITS | min(size, top)


def prefixes(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(doc_id, key, n_shingles, group, tokens, parities): equal prefixes and sizes have equal groups."""
    ranks = shingle_ranks(texts, shingle)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                items = shingle_set(text, shingle)
                head = prefix(items, ranks, percent).tobytes() if len(items) else b""
                rows.append((set_key(items), len(items), group_id(head, len(items)), head, parities(items)))
            found = pd.DataFrame(rows, columns=["key", "n_shingles", "group", "tokens", "parities"])
            yield found.assign(doc_id=pdf["doc_id"].to_numpy())
    return texts.mapInPandas(run, "doc_id long, key binary, n_shingles long, group long, tokens binary, parities binary")


def meetings(heads: DataFrame, percent: int) -> DataFrame:
    """(place, key): sets whose groups share a prefix shingle share a place, as do the sets of one group."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            tokens = [np.frombuffer(t, np.int64) for t in pdf["tokens"]]
            if tokens:
                yield pd.DataFrame({"group": pdf["group"].repeat([len(t) for t in tokens]), "token": np.concatenate(tokens)})
    members = saved(heads.where("n_shingles > 0").select("group", "key").distinct(), "group_members")
    entries = heads.select("group", "tokens").mapInPandas(unpack, "group long, token long")
    shared = saved(entries.groupBy("token").agg(F.min("group").alias("place"), F.max("group").alias("last"),
                                                F.count("*").alias("n")).where("place != last"), "shared_shingles")
    # Most shared shingles have two holders, whose sizes then tell whether they can be similar at all.
    small, large = (F.col(c).bitwiseAND((1 << SIZE_BITS) - 1) for c in ("place", "last"))
    fits = 100 * F.least(small, large) >= percent * F.greatest(small, large)
    pairs = shared.where((F.col("n") == 2) & fits).select("place", F.explode(F.array("place", "last")).alias("group"))
    many = saved(shared.where("n > 2").select("token", "place"), "common_shingles")
    varied = members.groupBy("group").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a != b")
    places = entries.join(many, "token").select("group", "place").union(pairs.select("group", "place")).union(
        varied.select("group", F.col("group").alias("place"))).distinct()
    return saved(members.join(saved(places, "group_places"), "group").select("place", "key").distinct(), "meetings")


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += (held @ held.T).astype(np.int64)
    return common


def block_links(pdf: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A link from each set of a block to the first one that similar pairs lead to."""
    pdf = pdf.drop_duplicates("key")
    sets = [np.frombuffer(s, np.uint64) for s in pdf["shingles"]]
    size, common = np.array([len(s) for s in sets]), intersections(sets)
    similar = 100 * common >= percent * (size[:, None] + size - common)
    group = np.arange(len(sets))
    merge(group, *np.nonzero(np.triu(similar, 1)))
    linked, keys = group != np.arange(len(sets)), pdf["key"].to_numpy()
    return pd.DataFrame({"a": keys[linked], "b": keys[group[linked]]})


def block_candidates(pdf: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The sets of a block that may be similar to another one there, by their sizes and parities."""
    pdf = pdf.drop_duplicates("key")
    size, packed = pdf["n_shingles"].to_numpy(), [np.frombuffer(p, np.uint64) for p in pdf["parities"]]
    words, near = np.array([len(p) for p in packed]), np.zeros(len(pdf), bool)
    for width in np.unique(words):  # similar sets have equal widths, or one has twice the other's
        at = np.flatnonzero((words == width) | (words == 2 * width))
        bits = np.stack([packed[i] if words[i] == width else packed[i][:width] ^ packed[i][width:] for i in at])
        for i in range(len(at) - 1):
            differing = np.bitwise_count(bits[i] ^ bits[i + 1:]).sum(1, dtype=np.int64)
            both = size[at[i]] + size[at[i + 1:]]
            found = (100 + percent) * np.maximum(differing, np.abs(2 * size[at[i]] - both)) <= (100 - percent) * both
            near[at[i + 1:][found]] = True
            near[at[i]] |= found.any()
    return pdf.loc[near, ["place", "i", "j", "key"]]


def in_blocks(met: DataFrame) -> DataFrame:
    """(place, i, j, key): a place where many sets meet is dealt into parts, and each pair of parts is a block."""
    sizes = saved(met.groupBy("place").agg(F.ceil(2 * F.count("*") / BLOCK_SETS).cast("int").alias("parts")), "places")
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    dealt = met.join(sizes, "place").select("place", "key", part.alias("part"), F.explode(
        F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return dealt.select("place", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "key")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                      percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document with an id.

    Two documents are linked if the sets of their word shingles have at least ``percent`` hundredths of
    their union in common; component_id is the smallest doc_id that links lead to.  Missing and empty texts
    have no shingle and are linked with nothing.  Rows without an id take no part.
    """
    texts = texts_by_id(docs, id_col, text_col)
    heads = saved(prefixes(texts, shingle, percent), "prefixes")
    distinct = saved(heads.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id")), "distinct_sets")
    first = heads.join(distinct.select("key", F.col("first_id").alias("doc_id")), ["key", "doc_id"], "left_semi")
    near = saved(in_blocks(meetings(heads, percent)).join(first.select("key", "n_shingles", "parities"), "key")
                 .groupBy("place", "i", "j").applyInPandas(lambda pdf: block_candidates(pdf, percent),
                                                           "place long, i int, j int, key binary"), "near_sets")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [shingle_set(t, shingle) for t in pdf["text"]]
            yield pd.DataFrame({"key": [set_key(s) for s in found], "shingles": [s.tobytes() for s in found]})
    # Written first, so that Spark knows its size before it decides whether to shuffle the texts.
    holders = saved(near.select("key").distinct().join(distinct, "key").select(F.col("first_id").alias("doc_id")), "holders")
    needed = texts.join(holders, "doc_id", "left_semi").select("text").mapInPandas(sets, "key binary, shingles binary")
    links = near.join(needed, "key").groupBy("place", "i", "j").applyInPandas(
        lambda pdf: block_links(pdf, percent), "a binary, b binary")
    roots = component_roots(links)
    rooted = saved(distinct.join(roots, F.col("key") == F.col("node"), "left").select(
        "key", "first_id", F.coalesce("root", "key").alias("root")), "rooted_sets")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = saved(rooted.join(smallest, "root").select("key", "component_id"), "named_sets")
    return heads.select("doc_id", "key", "n_shingles").join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document its number of distinct 4-word shingles and the smallest id of its group at 85% similarity."""
    return similar_documents(read_table(spark, root, "documents"), shingle=4, percent=85)
