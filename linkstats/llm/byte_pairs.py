"""Byte-level byte-pair encoding by a public vocabulary of ranks, and decoding.

Texts are split into pre-tokens by the vocabulary's pattern. Most pre-tokens are whole
entries of the vocabulary: a minimal perfect hash finds their id with one hash and one
comparison. The others are merged pair by pair: a heap gives the lowest-ranked pair next,
and linked byte positions make each merge a constant-time step, so a pre-token of n bytes
takes O(n log n) however long it is."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.rows import kept, only
from linkstats.sources.tables import read_table

#: The split pattern published with the vocabulary, with white space as Unicode defines it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(
    r"^\s", r"^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
split_any = regex.compile(SPLIT).findall
#: The same split for texts of ASCII and Latin letters, where the standard library agrees and is faster.
split_latin = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
beyond_latin = re.compile("[^\t-\r -~À-ÖØ-öø-ƺ]").search
CACHED_TOKENS = 100_000
#: Longer pre-tokens are rare and large, and are not kept.
CACHED_LENGTH = 64


class PerfectHash:
    """Maps n distinct keys to n slots without gaps: each bucket of keys has a shift that
    sends its keys to free slots; buckets of one key store their slot itself."""

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        self.shift = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.ids = [0] * self.size
        grouped: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            grouped.setdefault(h % self.buckets, []).append((h, i))
        free = 0
        for bucket, members in sorted(grouped.items(), key=lambda g: -len(g[1])):
            if len(members) == 1:
                while self.keys[free] is not None:
                    free += 1
                self.shift[bucket], slots = ~free, [free]
            else:
                shift = 0
                while True:
                    slots = [self.slot(h, shift) for h, _ in members]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                    shift += 1
                self.shift[bucket] = shift
            for slot, (_, i) in zip(slots, members, strict=True):
                self.keys[slot], self.ids[slot] = keys[i], i

    def slot(self, h: int, shift: int) -> int:
        mixed = (h ^ shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
        return (mixed >> 32) % self.size

    def find(self, key: bytes) -> int:
        """The key's place in the list it was built from, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        slot = ~shift if shift < 0 else self.slot(h, shift)
        return self.ids[slot] if self.keys[slot] == key else -1


class BytePairs(dict):
    """Encodes and decodes; as a mapping, pre-token to its ids as little-endian 32-bit
    integers, filled on demand and emptied when it holds ``CACHED_TOKENS``."""

    def __init__(self, vocabulary: bytes) -> None:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, vocabulary.splitlines()))
        self.tokens = [token for _, token in pairs]
        if [rank for rank, _ in pairs] != list(range(len(pairs))):
            raise ValueError("the vocabulary's ranks must run from 0 without gaps")
        self.ranks = {token: rank for rank, token in pairs}
        self.whole = PerfectHash(self.tokens)

    def __missing__(self, word: str) -> bytes:
        piece = word.encode()
        found = self.whole.find(piece)
        ids = self.merged(piece) if found < 0 else [found]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_TOKENS:
                self.clear()
            self[word] = packed
        return packed

    def merged(self, piece: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, the leftmost on ties, until none is in
        the vocabulary. ``after[i]`` is where the part that starts at i ends."""
        size, rank, push = len(piece), self.ranks.get, heapq.heappush
        after, before = list(range(1, size + 1)), list(range(-1, size))
        # a heap entry is one integer: rank, start and end of the merged part
        bits = size.bit_length()
        low, high = (1 << bits) - 1, 2 * bits
        heap = [r << high | i << bits | i + 2 for i in range(size - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            left, end = entry >> bits & low, entry & low
            middle = after[left]
            if middle < 0 or middle >= end or after[middle] != end:
                continue  # one of the two parts has been merged since
            after[left], after[middle], before[end] = end, -1, left
            if end < size and (r := rank(piece[left : after[end]])) is not None:
                push(heap, r << high | left << bits | after[end])
            if left and (r := rank(piece[before[left] : end])) is not None:
                push(heap, r << high | before[left] << bits | end)
        ids, place = [], 0
        while place < size:
            ids.append(self.ranks[piece[place : after[place]]])
            place = after[place]
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        split = split_any if beyond_latin(text) else split_latin
        return b"".join(map(self.__getitem__, split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """The documents with ``ids``, the token ids of the whole ``text`` as an array; a null
    text has none. ``ids`` replaces a column of that name; all other columns are kept."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        """One buffer for the ids of all texts, which are taken up one at a time."""
        pairs = kept(BytePairs, vocabulary)
        encoded = [pairs.encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    return documents.withColumn("ids", ids_of(F.col("text").cast("string")))


def decode_ids(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """The documents with ``text`` decoded from ``ids``; bytes that are no UTF-8, as single
    tokens may give, become replacement characters."""

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        pairs = kept(BytePairs, vocabulary)
        return pd.Series([pairs.decode(np.asarray([] if i is None else i, "<u4").tobytes()).decode(errors="replace") for i in ids], dtype=object)

    return documents.withColumn("text", text_of("ids"))


DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def token_digests(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id, number of tokens, and the SHA-256 of the ids (little-endian, 32 bits) and of
    the bytes decoded from them, for every document: a fingerprint of the encoding and its
    round trip without storing either. A null text counts as empty."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, sha = kept(BytePairs, vocabulary), lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            ids = [pairs.encode(t or "") for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_tokens": [len(i) // 4 for i in ids],
                "ids_sha256": [sha(i) for i in ids], "decoded_sha256": [sha(pairs.decode(i)) for i in ids],
            })

    return only(documents, doc_id="long", text="string").mapInPandas(digests, DIGESTS)


def tokens_of_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by the multilingual vocabulary that the
    environment variable TOKENIZER_DIR names unless a path is given."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(read_table(spark, tables_dir, "documents"), read_vocabulary(path))
