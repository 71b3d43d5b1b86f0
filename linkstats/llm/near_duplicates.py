"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its word shingles: how often each occurs, times how rare
it is in the corpus. Improved consistent weighted sampling draws samples that two documents
share with a chance equal to their weighted Jaccard similarity. Samples are grouped into
bands; documents that agree on a whole band meet in a bucket, and the exact similarity of
what meets there decides. Linked documents form a class.

Documents with equal sets are one from the start. In each bucket a leading member, the one
that meets most others, is compared with the rest, which settles almost every bucket. Where
members are still in different classes, the bucket is split into blocks that are compared
as matrix products, and only links between classes leave a task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from linkstats.llm.rows import only, written
from linkstats.llm.shingles import mixed, portions, shingle_keys, word_keys
from linkstats.operators.graph import connected_components
from linkstats.sources.tables import read_table

BANDS, ROWS = 18, 4
PORTION_CHARS = 1 << 22
BROADCAST_IDS = 2_000_000
BLOCK = 512
COLUMNS_AT_ONCE = 8192


def text_sets(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For successive runs of texts: the place of the first text, the elements of every
    text's set in rising order, and where each text's elements start. The second, third and
    further occurrences of a shingle are elements of their own, so that frequency counts."""
    for first, part in portions(texts):
        keys, starts = shingle_keys(*word_keys(part))
        owner = np.repeat(np.arange(len(part)), np.diff(starts))
        order = np.lexsort((keys, owner))
        keys = keys[order]  # owner is sorted already, and stays as it is
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        if not new.all():
            places = np.arange(len(keys))
            nth = (places - np.maximum.accumulate(np.where(new, places, 0))).astype(np.uint64)
            keys = np.where(new, keys, mixed(keys + nth))
            keys = keys[np.lexsort((keys, owner))]
        yield first, keys, starts


def distinct_keys(sets: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all sets in rising order, by 48 bits of their keys, and how many sets hold each."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(keys >> np.uint64(16) for _, keys, _ in sets)]), return_counts=True)


def document_counts(placed: DataFrame, parts: int) -> DataFrame:
    """In how many documents each shingle occurs: for every portion and each of ``parts`` ranges of
    keys, the counts of the portion's distinct shingles, in the order of their keys.

    Each portion sends its distinct shingles once, by range, so that a range is counted by one
    task however often a shingle occurs, and only counts return."""

    def by_range(key: tuple, portion: pd.DataFrame) -> pd.DataFrame:
        keys, counts = distinct_keys(list(text_sets(portion["text"].tolist())))
        ends = np.append(np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 48) // parts)), len(keys))
        rows = [(key[0], i, packed_keys(keys[a:b]), counts[a:b].astype("<u4").tobytes()) for i, (a, b) in enumerate(zip([0, *ends], ends, strict=False)) if a < b]
        return pd.DataFrame(rows, columns=["portion", "range", "keys", "counts"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        places = np.unique(np.concatenate([unpacked_keys(keys) for keys in rows["keys"]]), return_inverse=True)[1]
        counts = np.bincount(places, weights=np.frombuffer(b"".join(rows["counts"]), "<u4"))[places].astype("<u4")
        ends = np.cumsum(rows["counts"].str.len() // 4)
        return rows[["portion", "range"]].assign(counts=[part.tobytes() for part in np.split(counts, ends[:-1])])

    sent = placed.groupBy("portion").applyInPandas(by_range, "portion long, range long, keys binary, counts binary")
    return sent.groupBy("range").applyInPandas(added, "portion long, range long, counts binary")


def packed_keys(keys: np.ndarray) -> bytes:
    """48-bit keys as bytes, highest bytes first for all of them: in rising order those repeat and compress."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8).T[2:].tobytes()


def unpacked_keys(packed: bytes) -> np.ndarray:
    keys = np.zeros((len(packed) // 6, 8), np.uint8)
    keys[:, 2:] = np.frombuffer(packed, np.uint8).reshape(6, -1).T
    return keys.view(">u8")[:, 0].astype(np.uint64)


def rarity(counts: np.ndarray, documents: int) -> np.ndarray:
    """The weight of shingles that occur in so many of all documents: their inverse document
    frequency, as a logarithm to the base of all documents, plus 1. It falls from 2 for those in a
    single document to 1 for those in every one. The narrow range keeps a group of near copies
    together even where it makes up much of the corpus."""
    return (2 - np.log(counts) / math.log(max(documents, 2))).astype(np.float32)


random = np.random.Generator(np.random.PCG64(20))
SEEDS = random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64)
#: Draws of the two gamma variables of the sampling scheme; a shingle's hash picks one of each.
RATES = random.gamma(2.0, size=4096).astype(np.float32)
LOG_COSTS = np.log(random.gamma(2.0, size=4096)).astype(np.float32)


def band_keys(keys: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of BANDS bucket keys for each set; every set must hold a shingle.

    Each sample is the shingle, with its quantised weight, of the lowest cost. Costs are
    positive floats, whose bits sort like integers, so one minimum over cost and identity
    packed together finds it."""
    log_weights, samples = np.log(weights), np.empty((len(starts) - 1, len(SEEDS)), np.uint64)
    for i, seed in enumerate(SEEDS):
        draw = (keys ^ seed) * np.uint64(0xD6E8FEB86659FD93)
        draw ^= draw >> np.uint64(32)
        rate = RATES[draw & np.uint64(4095)]
        shift = ((draw >> np.uint64(24)) & np.uint64(0xFFFF)).astype(np.float32) / 65536
        level = np.floor(log_weights / rate + shift)
        cost = LOG_COSTS[(draw >> np.uint64(12)) & np.uint64(4095)] - rate * (level - shift + 1) + 256
        identity = (draw * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) + level.astype(np.int64).view(np.uint64)
        packed = np.maximum(cost, 0).view(np.uint32).astype(np.uint64) << np.uint64(32) | identity & np.uint64(0xFFFFFFFF)
        samples[:, i] = np.minimum.reduceat(packed, starts[:-1])
    rows = samples.reshape(-1, BANDS, ROWS) & np.uint64(0xFFFFFFFF)
    found = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return found.view(np.int64)


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, a 128-bit print of the document's set (null without words), its band keys, and its
    weighted set as bytes: 32 bits of each shingle's key in rising order, then the weights as
    32-bit floats."""
    total, size = documents.agg(F.count("*"), F.sum(F.length("text"))).first()
    parts = 1 + (size or 0) // PORTION_CHARS
    placed = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("portion"), "doc_id", "text")

    def rows(portion: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        ids, sets, found = portion["doc_id"].to_numpy(), list(text_sets(portion["text"].tolist())), []
        known = distinct_keys(sets)[0]
        rare = rarity(np.frombuffer(b"".join(counted.sort_values("range")["counts"]), "<u4"), total)
        for first, keys, starts in sets:
            size = np.diff(starts)
            full = np.flatnonzero(size)
            prints, bands, items = np.full((2, len(size)), None, object), np.full(len(size), None, object), np.full(len(size), None, object)
            if len(full):
                begins, weights = starts[:-1][full], rare[np.searchsorted(known, keys >> np.uint64(16))]
                for side, part in enumerate((keys, mixed(keys ^ SEEDS[0]))):
                    prints[side, full] = np.add.reduceat(part, begins).view(np.int64)
                bands[full] = list(band_keys(keys, weights, np.append(begins, len(keys))))
                short, weights = (keys >> np.uint64(32)).astype("<u4"), weights.astype("<f4")
                items[full] = [short[a:b].tobytes() + weights[a:b].tobytes() for a, b in zip(begins, begins + size[full], strict=True)]
            found.append(pd.DataFrame({"doc_id": ids[first : first + len(size)], "print_a": prints[0], "print_b": prints[1], "bands": bands, "items": items}))
        return pd.concat(found)

    pairs = placed.groupBy("portion").cogroup(document_counts(placed, parts).groupBy("portion"))
    return pairs.applyInPandas(rows, "doc_id long, print_a long, print_b long, bands array<long>, items binary")


def unpacked(items: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(items, "<u4", len(items) // 8), np.frombuffer(items, "<f4", offset=len(items) // 2)


def weighted_jaccard(a: bytes, b: bytes) -> float:
    """The weight of what two sets share over the weight of what either holds, or the same by
    number where that is more: what a large group of near copies shares weighs little, but they are copies."""
    (keys_a, weights_a), (keys_b, weights_b) = unpacked(a), unpacked(b)
    at = np.intersect1d(keys_a, keys_b, return_indices=True)[1]
    shared = weights_a[at].sum(dtype=float)
    weighted = shared / max(weights_a.sum(dtype=float) + weights_b.sum(dtype=float) - shared, 1e-9)
    return float(max(weighted, len(at) / max(len(keys_a) + len(keys_b) - len(at), 1)))


@F.pandas_udf(DoubleType())
def set_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([weighted_jaccard(*pair) for pair in zip(a, b, strict=True)], dtype=float)


def similarities(sets: list[bytes]) -> np.ndarray:
    """The similarity of every pair, as ``weighted_jaccard`` has it, from products of dense slices
    of the sets' element matrix. Elements of a single set enter only the totals."""
    parts = [unpacked(items) for items in sets]
    keys, weights = (np.concatenate([part[side] for part in parts]) for side in (0, 1))
    owner = np.repeat(np.arange(len(sets)), [len(part[0]) for part in parts])
    totals, sizes = np.bincount(owner, weights=weights, minlength=len(sets)), np.bincount(owner, minlength=len(sets))
    _, column, counts = np.unique(keys, return_inverse=True, return_counts=True)
    rank = np.cumsum(counts > 1) - 1
    common = counts[column] > 1
    owner, column, root = owner[common], rank[column[common]], np.sqrt(weights[common])
    order = np.argsort(column, kind="stable")
    owner, column, root = owner[order], column[order], root[order]
    shared, number = np.zeros((2, len(sets), len(sets)))
    for low in range(0, int(rank[-1]) + 1, COLUMNS_AT_ONCE):
        span = slice(*np.searchsorted(column, (low, low + COLUMNS_AT_ONCE)))
        dense = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        dense[owner[span], column[span] - low] = root[span]
        shared += dense @ dense.T
        np.sign(dense, out=dense)
        number += dense @ dense.T
    return np.maximum(shared / np.maximum(totals[:, None] + totals - shared, 1e-9), number / np.maximum(sizes[:, None] + sizes - number, 1))


def leader_links(members: DataFrame, items: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The links between each bucket's leading member and its other members, and the
    leaders. The leading member is the one that meets most others over all its buckets."""
    leading = members.groupBy("bucket").agg(F.max_by("doc_id", F.struct("meetings", -F.col("doc_id"))).alias("leader"))
    leading = written(leading, "leaders")
    pairs = members.join(leading, "bucket").where("doc_id <> leader").select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    side = lambda name: items.select(F.col("doc_id").alias(name), F.col("items").alias(f"{name}_items"))
    compared = pairs.join(side("a"), "a").join(side("b"), "b").where(set_similarity("a_items", "b_items") >= threshold)
    return written(compared.select("a", "b"), "links"), leading


def block_links(members: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """Links between members of one bucket that are in different classes, at least one for
    each two classes that any link joins. A task compares two blocks of about BLOCK sets, so
    memory is bounded however large the bucket."""
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "class_id")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ids, classes = block["doc_id"].to_numpy(), block["class_id"].to_numpy()
        if len(np.unique(classes)) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = np.nonzero((similarities(block["items"].tolist()) >= threshold) & (classes[:, None] < classes))
        joined = pd.DataFrame({"a": ids[a], "b": ids[b], "of_a": classes[a], "of_b": classes[b]})
        return joined.drop_duplicates(["of_a", "of_b"])[["a", "b"]]

    return written(placed.join(items, "doc_id").groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long").distinct(), "links")


def first_classes(links: DataFrame) -> DataFrame:
    """id and the smallest id within two links of it: enough to see that the members of a
    bucket belong together, without following links to their ends."""
    both = links.select("a", "b").union(links.select("b", "a"))
    near = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("class"))
    return near.join(near.select(F.col("id").alias("class"), F.col("class").alias("next")), "class", "left").select("id", F.coalesce("next", "class").alias("class"))


def classes_of(links: DataFrame) -> DataFrame:
    """id and the smallest id linked to it, directly or through others."""
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(links.select("b", "a"))
    return connected_components(both, both.select(F.col("src").alias("id")).distinct()).withColumnRenamed("component", "class")


def unsettled(members: DataFrame) -> DataFrame:
    """The members of buckets that still hold more than one class."""
    split = members.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    return written(members.join(split.select("bucket"), "bucket"), "bucket-members")


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and class_id of every document: the smallest doc_id of the documents linked to
    it, directly or through others, by a Jaccard similarity of at least ``threshold``, weighted
    or plain, over shingles of five words.

    Case, punctuation and white space do not count. A document without words, and one like
    no other, is a class of its own. Repeated rows give repeated results; rows without an id
    are left out; further columns are ignored. Two documents whose weighted similarity is at the
    threshold itself share a bucket with a chance of over 0.9998; where only the plain one is, over 0.98."""
    documents = only(documents, doc_id="long", text="string").where("doc_id is not null")
    sketched = written(sketches(documents), "sketches")
    prints = ["print_a", "print_b"]
    equal = written(sketched.where("print_a is not null").groupBy(*prints).agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "equal-sets")
    members = equal.select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1")
    members = written(members.join(shared, "bucket"), "bucket-members")
    meetings = members.groupBy("doc_id").agg(F.sum("count").alias("meetings"))
    members = members.join(meetings, "doc_id").select("bucket", "doc_id", "meetings")
    members = written(members, "bucket-members")
    classes = None
    if not members.isEmpty():
        wanted = written(members.select("doc_id").distinct(), "compared")
        few = wanted.count() <= BROADCAST_IDS
        items = sketched.select("doc_id", "items").where("items is not null").join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi")
        items = written(items, "weighted-sets")
        links, leading = leader_links(members, items, threshold)
        known = first_classes(links)
        rest = members.join(leading.select("bucket", F.col("leader").alias("doc_id")), ["bucket", "doc_id"], "left_anti")
        rest = rest.join(known, rest["doc_id"] == known["id"], "left").select("bucket", "doc_id", F.coalesce("class", "doc_id").alias("class_id"))
        rest = unsettled(rest)
        classes = classes_of(links if rest.isEmpty() else links.unionByName(block_links(rest, items, threshold)))
    named = equal.select(*prints, "first_id")
    if classes is not None:
        named = named.join(classes, named["first_id"] == classes["id"], "left").select(*prints, F.coalesce("class", "first_id").alias("first_id"))
    return sketched.select("doc_id", *prints).join(named, prints, "left").select("doc_id", F.coalesce("first_id", "doc_id").alias("class_id"))


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
