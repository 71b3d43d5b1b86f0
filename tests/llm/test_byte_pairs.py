import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from linkstats.llm import byte_pairs
from tests.llm.rows import DOCUMENTS, documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["a", "the", " of", "B", "_", "1", "²", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "ß", "ª", "漢", "🙂", "'ll", "!", "٣", "\x00"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_public_library(vocabulary):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs, draw = byte_pairs.BytePairs(vocabulary), random.Random(3)
    for text in ["", "x" * 3000, *("".join(draw.choices(PIECES, k=draw.randint(1, 60))) for _ in range(1500))]:
        ids = pairs.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)
        assert pairs.decode(ids) == text.encode()


def test_perfect_hash_has_no_gaps():
    keys = [str(i).encode() for i in range(2000)]
    table = byte_pairs.PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(2000)) and None not in table.keys
    assert table.find(b"missing") == -1


def test_round_trip_of_tables(spark, vocabulary):
    texts = ["Hello, wörld", "", "  two\n\nlines "]
    encoded = byte_pairs.encode_texts(documents(spark, [*texts, None]), vocabulary)
    assert [r["text"] for r in byte_pairs.decode_ids(encoded.drop("text"), vocabulary).orderBy("doc_id").collect()] == [*texts, ""]
    digests = byte_pairs.token_digests(documents(spark, [None, "", "a"]), vocabulary).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in digests] == [0, 0, 1] and digests[0][1:] == digests[1][1:]
    assert byte_pairs.token_digests(spark.createDataFrame([], DOCUMENTS), vocabulary).count() == 0
