"""Finding benchmark items that leaked into documents.

Windows as long as an item get SimHash fingerprints of their weighted word
shingles. A fingerprint within the radius of an item's must agree with it in
one of four 16-bit blocks up to a quarter of the radius, so an index of blocks
finds all of them; the weighted similarity of the shingles then decides.
Windows that share no shingle with any item have similarity 0 and are skipped.
Shingles weigh by how many items of the whole benchmark have them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.llm.words import run_hashes, split_runs, text_slices, window_hashes
from crmflow.session import stored

RADIUS = 19
ITEMS_AT_ONCE = 2000
SLOT_BITS = 22  # of a shingle, which choose its place in tables that go to every task
MATCH_SCHEMA = "doc_id long, item_id long, start long, n_words long, similarity double"


class FingerprintIndex:
    """All stored 64-bit fingerprints within ``radius`` bits of a queried one."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        near = [sum(1 << b for b in bits) for k in range(radius // 4 + 1) for bits in combinations(range(16), k)]
        masks = np.array(near, np.uint16)
        self.blocks = []
        for block in prints.view(np.uint16).reshape(-1, 4).T:
            values = (block[:, None] ^ masks).ravel()
            order = np.argsort(values, kind="stable")
            self.blocks.append((np.searchsorted(values[order], np.arange(65537)), (order // len(masks)).astype(np.int32)))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for (bounds, items), values in zip(self.blocks, queries.view(np.uint16).reshape(-1, 4).T.astype(np.int64)):
            low, n = bounds[values], bounds[values + 1] - bounds[values]
            query = np.repeat(np.arange(len(queries)), n)
            found.append(query * len(self.prints) + items[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)])
        query, item = np.divmod(np.unique(np.concatenate(found)), len(self.prints))
        close = np.bitwise_count(queries[query] ^ self.prints[item]) <= self.radius
        return query[close], item[close]


def _votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    signs = np.unpackbits(shingles.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.concatenate([np.zeros((1, 64)), np.cumsum((signs * 2.0 - 1) * weights[:, None], axis=0)])


def _fingerprints(votes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.packbits(votes[ends] - votes[starts] > 0, axis=1, bitorder="little").view(np.uint64).ravel()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


@dataclass
class Weights:
    """Weights of shingles: the fewer items have one, the more it weighs.

    The table lists slots with a shingle that several items have, so its size is
    bounded. Shingles that share a slot weigh like the commonest of them.
    """

    n_items: int
    slots: np.ndarray   # in order
    counts: np.ndarray

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        counts = np.ones(len(shingles))
        if len(self.slots):
            slots = _slots(shingles)
            at = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
            counts = np.where(self.slots[at] == slots, self.counts[at], 1)
        return np.log1p(self.n_items / counts)


class Items:
    """Benchmark items whose shingles are ``size`` words long."""

    def __init__(self, ids: list[int], shingles: list[np.ndarray], size: int, weigh: Weights):
        self.ids, self.shingles, self.size, self.weigh = ids, shingles, size, weigh
        self.known = np.unique(np.concatenate(shingles))
        whole = [_votes(s, self.weigh(s)) for s in shingles]
        self.index = FingerprintIndex(np.concatenate([_fingerprints(v, np.array([0]), np.array([len(v) - 1])) for v in whole]))

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles some item has."""
        return self.known[np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)] == shingles

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of two shingle multisets."""
        both, place = np.unique(np.concatenate([self.shingles[item], window]), return_inverse=True)
        n = len(self.shingles[item])
        a, b = np.bincount(place[:n], minlength=len(both)), np.bincount(place[n:], minlength=len(both))
        w = self.weigh(both)
        return float((w * np.minimum(a, b)).sum() / (w * np.maximum(a, b)).sum())

    def matches(self, doc: np.ndarray, hits: np.ndarray, least: float):
        """Best window per item in one document, given its shingles and which of them items have."""
        lengths = np.unique([len(s) for s in self.shingles])
        starts, ends = [], []
        for n in lengths:
            last = max(0, len(doc) - n)
            reach = (hits[:, None] - np.arange(n)).ravel()
            own = np.unique(np.clip(reach, 0, last))
            starts.append(own)
            ends.append(np.minimum(own + n, len(doc)))
        starts, ends, size = np.concatenate(starts), np.concatenate(ends), np.repeat(lengths, [len(s) for s in starts])
        query, item = self.index.search(_fingerprints(_votes(doc, self.weigh(doc)), starts, ends))
        fits = size[query] == np.array([len(s) for s in self.shingles])[item]
        best: dict[int, tuple[float, int, int]] = {}
        for q, i in zip(query[fits].tolist(), item[fits].tolist()):
            found = (self.similarity(i, doc[starts[q]:ends[q]]), -int(starts[q]), int(ends[q] - starts[q]) + self.size - 1)
            if found[0] >= least:
                best[i] = max(best.get(i, found), found)
        return [(self.ids[i], -at, n, s) for i, (s, at, n) in sorted(best.items())]


def item_shingles(texts: pa.Array, shingle_words: int):
    """Index, shingle size and shingles of each text with words; one with fewer words than a shingle is a single one."""
    words = split_runs(texts)
    hashes = run_hashes(words, fold=True)
    for k in range(len(texts)):
        own = hashes[words.first[k]:words.first[k + 1]]
        if len(own):
            size = min(shingle_words, len(own))
            yield k, size, window_hashes(own, np.zeros(len(own), int), size)[0]


def prepare_items(rows: list[tuple[int, str]], shingle_words: int, weigh: Weights) -> list[Items]:
    """Items by shingle size."""
    groups: dict[int, tuple[list, list]] = {}
    for k, size, shingles in item_shingles(pa.array([t for _, t in rows], pa.string()), shingle_words):
        ids, own = groups.setdefault(size, ([], []))
        ids.append(rows[k][0])
        own.append(shingles)
    return [Items(*g, size, weigh) for size, g in sorted(groups.items())]


def match_items(rows: list[tuple[int, str]], shingle_words: int, least: float, weigh: Weights):
    """A task that finds the given items in documents."""
    def task(batches):
        groups = prepare_items(rows, shingle_words, weigh)
        for part in text_slices(batches):
            words = split_runs(part.column("text"))
            hashes, ids, found = run_hashes(words, fold=True), part.column("doc_id").to_pylist(), []
            for items in groups:
                shingles, at = window_hashes(hashes, words.text, items.size)
                hit = np.flatnonzero(items.holds(shingles))
                first = np.searchsorted(at, words.first)
                text = words.text[at[hit]]
                for d in np.unique(text).tolist():
                    own = hit[text == d] - first[d]
                    found += [(ids[d], *m) for m in items.matches(shingles[first[d]:first[d + 1]], own, least)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["doc_id", "item_id", "start", "n_words", "similarity"])
    return task


def benchmark_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """size, shingle, slot and n for every distinct shingle of the items; n items have it."""
    def task(batches):
        for part in text_slices(batches):
            for _, size, shingles in item_shingles(part.column("text"), shingle_words):
                own = np.unique(shingles)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), size, np.int32)), pa.array(own.view(np.int64)),
                                                  pa.array(_slots(own))], ["size", "shingle", "slot"])
    return (items.select("text").mapInArrow(task, "size int, shingle long, slot long")
            .groupBy("size", "shingle", "slot").agg(F.count(F.lit(1)).alias("n")))


def possible_leaks(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The documents that may share a shingle with the benchmark, from one pass over all of them.

    Shingles are compared by slot, so a document may stay without sharing any, but none is missed.
    """
    sizes = [r["size"] for r in shingles.select("size").distinct().collect()]
    used = np.zeros(1 << SLOT_BITS, bool)
    used[shingles.select("slot").distinct().toArrow().column("slot").to_numpy()] = True
    packed = np.packbits(used)

    def task(batches):
        known = np.unpackbits(packed).astype(bool)
        for part in text_slices(batches):
            words = split_runs(part.column("text"))
            hashes, keep = run_hashes(words, fold=True), np.zeros(part.num_rows, bool)
            for size in sizes:
                own, at = window_hashes(hashes, words.text, size)
                keep[words.text[at[known[_slots(own)]]]] = True
            yield part.filter(pa.array(keep))
    return stored(docs.mapInArrow(task, docs.schema), "possible-leaks")


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, least: float = 0.8,
               items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Where documents (doc_id, text) hold benchmark items (item_id, text), or nearly so.

    Returns doc_id, item_id, start and n_words of the best window, and its
    similarity. A-Z count as a-z. Items and documents without words match
    nothing. The items go to the tasks in groups of about ``items_at_once``, which
    changes no result; with several groups, only documents that share a shingle
    with the benchmark are searched for each.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.length(F.trim("text")) > 0)
    shingles, n_items = stored(benchmark_shingles(items, shingle_words), "benchmark-shingles"), items.count()
    common = shingles.where("n > 1").groupBy("slot").agg(F.max("n").alias("n")).orderBy("slot").toArrow()
    weigh = Weights(n_items, common.column("slot").to_numpy(), common.column("n").to_numpy())
    groups, found = max(1, -(-n_items // items_at_once)), None
    if groups > 1:
        docs = possible_leaks(docs, shingles)
    for g in range(groups):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g).collect()]
        part = docs.mapInArrow(match_items(rows, shingle_words, least, weigh), MATCH_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.join(find_leaks(docs, benchmark, **options).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
