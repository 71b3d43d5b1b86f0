"""Benchmark items that documents hold, whole or nearly so.

Every item has a SimHash fingerprint of its word shingles. Windows of a document as long as
an item get fingerprints too, and are looked up in an index by blocks of bits: two
fingerprints within the radius must agree in at least one block up to a few bits, so the
index misses none of them. What it finds is verified by exact weighted similarity.

A window without a single shingle of any item cannot be similar to one, so only the
surroundings of such shingles get fingerprints."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.rows import only
from linkstats.llm.shingles import portions, shingle_keys, word_keys
from linkstats.sources.tables import read_table

BITS, BLOCKS = 64, 8
#: Fingerprints of sets with a similarity of 0.8 differ in about 10 of 64 bits, with a
#: standard deviation of 3.
RADIUS = 23
ITEMS_AT_ONCE = 50_000
#: Windows that start within so many words get their fingerprints together.
STRETCH = 1 << 14
FILTER = np.uint64((1 << 22) - 1)
SHIFTS = np.arange(BITS, dtype=np.uint64)
SET_BITS = np.array([bin(i).count("1") for i in range(256)])


def signs(keys: np.ndarray) -> np.ndarray:
    """One row of -1 and 1 per key, from its bits."""
    return ((keys[:, None] >> SHIFTS) & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """Eight bytes for each row of 64 sums: which are positive."""
    return np.packbits(sums > 0, axis=1)


class BenchmarkIndex:
    """The items of a benchmark, ready to be looked for in texts."""

    def __init__(self, ids: list[int], texts: list[str | None], threshold: float) -> None:
        self.threshold = threshold
        keys, starts = shingle_keys(*word_keys(texts))
        self.items = [(i, keys[a:b]) for i, a, b in zip(ids, starts, starts[1:], strict=False) if b > a]
        self.keys = np.unique(keys)
        self.maybe = np.zeros(int(FILTER) + 1, bool)
        self.maybe[self.keys & FILTER] = True
        held = [np.unique(k) for _, k in self.items]
        held_keys = np.concatenate(held or [keys])
        order = np.argsort(held_keys, kind="stable")
        self.held_keys = held_keys[order]
        self.held_sizes = np.repeat([len(k) for _, k in self.items], [len(k) for k in held]).astype(int)[order]
        holders = np.unique(held_keys, return_counts=True)[1]
        self.rare = math.log(1 + len(self.items))
        self.weights = np.log(1 + len(self.items) / np.maximum(holders, 1))
        self.prints = fingerprints(np.array([signs(k).sum(0) for _, k in self.items]).reshape(-1, BITS))
        sizes = defaultdict(list)
        for i, (_, k) in enumerate(self.items):
            sizes[len(k)].append(i)
        self.blocks = {size: self.block_tables(np.array(members)) for size, members in sizes.items()}

    def block_tables(self, members: np.ndarray) -> list[dict[int, np.ndarray]]:
        """For each block and value the items whose own value differs in few enough bits:
        a pair within RADIUS has a block with at most RADIUS // BLOCKS differences."""
        near = SET_BITS[np.arange(256)[:, None, None] ^ self.prints[members][None]] <= RADIUS // BLOCKS
        return [{value: members[near[value, :, block]] for value in range(256) if near[value, :, block].any()} for block in range(BLOCKS)]

    def hits(self, keys: np.ndarray) -> np.ndarray:
        """The places of all shingles that some item has."""
        places = np.flatnonzero(self.maybe[keys & FILTER])
        return places[np.isin(keys[places], self.keys)] if len(places) else places

    def sizes_holding(self, keys: np.ndarray) -> list[int]:
        """The sizes of all items that have one of the shingles."""
        spans = zip(*(np.searchsorted(self.held_keys, np.unique(keys), side=side) for side in ("left", "right")), strict=True)
        return np.unique(np.concatenate([self.held_sizes[a:b] for a, b in spans])).tolist()

    def weight(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.weights[at], self.rare)

    def similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """Weighted Jaccard similarity of two multisets of shingles."""
        every, place = np.unique(np.concatenate((window, item)), return_inverse=True)
        a, b = (np.bincount(p, minlength=len(every)) for p in (place[: len(window)], place[len(window) :]))
        weight = self.weight(every)
        return float((np.minimum(a, b) @ weight) / (np.maximum(a, b) @ weight))

    def find(self, keys: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int]]:
        """Item id to the similarity and first shingle of the most similar window, for every
        item that reaches the threshold. Windows at a text's ends may be cut short as far as
        the threshold allows."""
        found: dict[int, tuple[float, int]] = {}
        for size in self.sizes_holding(keys[hits]):
            slack = int(size * (1 - self.threshold))
            around = np.zeros(len(keys) + size + 1, np.int32)  # windows that hold a hit, by start + size - 1
            np.add.at(around, hits, 1)
            np.add.at(around, hits + size, -1)
            start = np.flatnonzero(np.cumsum(around)) - size + 1
            start = start[(start >= -slack) & (start + size <= len(keys) + slack)]
            if not len(start):
                continue
            for some in np.split(start, np.flatnonzero(np.diff(start // STRETCH)) + 1):
                self.compare(keys, np.maximum(some, 0), np.minimum(some + size, len(keys)), size, found)
        return found

    def compare(self, keys: np.ndarray, begin: np.ndarray, end: np.ndarray, size: int, found: dict[int, tuple[float, int]]) -> None:
        """Enter the windows of ``keys`` that are most similar to items of ``size`` into ``found``."""
        first = begin[0]
        sums = np.concatenate((np.zeros((1, BITS), np.int32), np.cumsum(signs(keys[first : end[-1]]), axis=0, dtype=np.int32)))
        prints = fingerprints(sums[end - first] - sums[begin - first])
        pairs = {(w, i) for block, table in enumerate(self.blocks[size]) for w, value in enumerate(prints[:, block].tolist()) if value in table for i in table[value].tolist()}
        if not pairs:
            return
        window, item = np.array(sorted(pairs)).T
        close = SET_BITS[prints[window] ^ self.prints[item]].sum(1) <= RADIUS
        for w, i in zip(window[close].tolist(), item[close].tolist(), strict=True):
            name, own = self.items[i]
            similar = self.similarity(keys[begin[w] : end[w]], own)
            if similar >= self.threshold and similar > found.get(name, (0.0, 0))[0]:
                found[name] = similar, int(begin[w])


def indexes(benchmark: DataFrame, threshold: float) -> Iterator[BenchmarkIndex]:
    """The benchmark, ITEMS_AT_ONCE items at a time, so that an index always fits in memory."""
    items = only(benchmark, item_id="long", text="string").where("text is not null and item_id is not null")
    parts = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().orderBy("item_id").collect()
        yield BenchmarkIndex([r["item_id"] for r in rows], [r["text"] for r in rows], threshold)


def items_in_texts(index: BenchmarkIndex, texts: list[str | None]) -> Iterator[tuple[int, dict[int, tuple[float, int]]]]:
    """The places of the texts that share a shingle with an item, and what they hold."""
    for first, part in portions(texts):
        keys, starts = shingle_keys(*word_keys(part))
        hits = index.hits(keys)
        owner = np.searchsorted(starts, hits, side="right") - 1
        for text in np.unique(owner).tolist():
            own = hits[owner == text] - starts[text]
            yield first + text, index.find(keys[starts[text] : starts[text + 1]], own)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, item_id, similarity and first_word (from 0) for every benchmark item that a
    document holds with a similarity of at least ``threshold`` over shingles of five words;
    the most similar window if there are several, the first one on ties.

    Whole texts are searched, with one pass over the documents for each ITEMS_AT_ONCE items. An
    item of fewer than five words is found only as the whole text of a document. Null or
    empty texts and items match nothing; equal items under several ids are all reported;
    repeated documents give repeated results; further columns are ignored."""
    documents = only(documents, doc_id="long", text="string")
    found = None
    for index in indexes(benchmark, threshold):
        matches = matches_of_part(documents, index)
        found = matches if found is None else found.unionByName(matches)
    return found


def matches_of_part(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].tolist()
            rows = [(ids[text], item, *best) for text, found in items_in_texts(shared.value, batch["text"].tolist()) for item, best in found.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word"]).astype({"doc_id": "Int64", "item_id": "int64", "similarity": "float64", "first_word": "int32"})

    return documents.mapInPandas(search, "doc_id long, item_id long, similarity double, first_word int")


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item, see
    :func:`find_benchmark_items`. Each row is judged by its own text where it lies."""
    for index in indexes(benchmark, threshold):
        documents = documents.where(~holds_item(documents.sparkSession.sparkContext.broadcast(index))("text"))
    return documents


def holds_item(shared: Broadcast[BenchmarkIndex]) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        held = np.zeros(len(texts), bool)
        for text, found in items_in_texts(shared.value, texts.tolist()):
            held[text] = bool(found)
        return pd.Series(held)

    return holds


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
