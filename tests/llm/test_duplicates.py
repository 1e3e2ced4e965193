"""Line and near-duplicate removal against brute force."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from tabshift.llm.components import component_roots
from tabshift.llm.line_dedup import BLANKS, LineStore, drop_repeated_lines
from tabshift.llm.simhash import grow_tree, merge, near_duplicates, place, shard_links


def test_lines_stay_only_in_the_first_document(odd_docs, odd_texts):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    texts = {i: (t or "").split("\n") for i, t in odd_texts if i is not None}
    first: dict[str, int] = {}
    for i in sorted(texts):
        for line in texts[i]:
            first.setdefault(key(line), i)
    expected = {}
    for i, lines in texts.items():
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    for batches in (1, 4):
        rows = drop_repeated_lines(odd_docs, batches=batches, carry=["source"]).collect()
        assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in rows} == expected


def test_later_batches_meet_compacted_runs(spark):
    store = LineStore(spark)
    lines = lambda doc, *keys: spark.createDataFrame([(doc, pos, k, k) for pos, k in enumerate(keys)], "doc_id long, pos int, h1 long, h2 long")
    try:
        assert store.add(lines(1, 10, 20, 10)).collect() == [] and [len(x) for x in store.levels] == [1]
        assert [tuple(r) for r in store.add(lines(2, 20, 30)).collect()] == [(2, 0)]
        assert [len(x) for x in store.levels] == [0, 1]  # two runs have become one of the next level
        assert sorted(map(tuple, store.add(lines(3, 30, 10, 40), last=True).collect())) == [(3, 0), (3, 1)]
        assert [len(x) for x in store.levels] == [0, 1]
    finally:
        store.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def test_near_duplicates_of_odd_texts(odd_docs, odd_texts):
    rows = {r["doc_id"]: r for r in near_duplicates(odd_docs).collect()}
    prints = {i: simhash(t or "") for i, t in odd_texts if i is not None}
    assert {i: r["fingerprint"] % 2**64 for i, r in rows.items()} == prints
    groups = {i: i for i in prints}
    for _ in prints:
        groups = {i: min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r["component_id"] for i, r in rows.items()} == groups


def test_tree_search_loses_no_link():
    random = np.random.default_rng(5)
    items = random.integers(0, 2**63, 4000, dtype=np.uint64)
    for _ in range(3):  # chains of one changed bit
        items = np.unique(np.append(items, items[:1500] ^ (np.uint64(1) << random.integers(0, 63, 1500).astype(np.uint64))))
    found, expected = np.arange(len(items)), np.arange(len(items))
    for _, at, home in place(grow_tree(items[random.permutation(len(items))[:1000]], 16), items, 2):
        a, b = shard_links(items[at], home, 2)
        merge(found, np.searchsorted(items, a), np.searchsorted(items, b))
    merge(expected, *np.nonzero(np.bitwise_count(items[:, None] ^ items) <= 2))
    assert (found == expected).all() and len(np.unique(found)) < len(items)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    roots = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_empty_tables(no_docs):
    assert drop_repeated_lines(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0
