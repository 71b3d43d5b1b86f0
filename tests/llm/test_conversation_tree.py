import hashlib
import random
import re
from collections import defaultdict

import pytest

from linkstats.llm.conversation_tree import conversation_tree, tree_of_conversations
from tests.conftest import data_root

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def brute_force(rows):
    """The tree by listing every beginning."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in sorted(own.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                below[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(str(c))
    saved, leaves = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] += (len(members[node]) - 1) * words + sum(saved[b] for b in below[node])
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
    return sorted(
        (m[0], len(node), -1 if not node else members[node[:-1]][0], len(m), len(below[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(ends[node]).encode()).hexdigest())
        for node, m in members.items()
    )


def tree(spark, rows, **settings):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    return sorted(tuple(-1 if v is None else v for v in r) for r in conversation_tree(table, **settings).collect())


def made_up_turns(draw, convs):
    """Conversations with common starts, copies, equal places, nulls and one very long one."""
    rows = []
    for c in convs:
        for turn in range(draw.choice([1, 1, 2, 3, 5, 9])):
            text = draw.choice(["hello there", "a b\tc\n", "", None, " one\x0btwo ", f"t{draw.randrange(9)}"])
            rows += [(c, turn or None, draw.choice(["user", "user", None]), text)] * draw.choice([1, 1, 1, 2])
    return rows + [(41, i, "user", f"step {i % 7}") for i in range(700)] + [(None, 1, "user", "x")]


@pytest.mark.parametrize("most", [20_000, 40])
def test_tree_equals_brute_force(spark, most):
    rows = made_up_turns(random.Random(most), [*range(0, 150), *range(225, 239)])
    assert tree(spark, rows, most=most) == brute_force(rows)


def test_given_conversations(spark):
    tables = f"{data_root()}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert sorted(tuple(-1 if v is None else v for v in r) for r in tree_of_conversations(spark, tables).collect()) == brute_force(rows)


def test_small_tables(spark):
    assert tree(spark, []) == []
    rows = [(7, None, None, None)]
    assert tree(spark, rows) == brute_force(rows)
    ids = spark.createDataFrame([(7,), (3,), (None,)], "conv_id long")
    assert {(r[0], r[1], r[3]) for r in tree(spark, rows, conversations=ids)} == {(3, 0, 2), (7, 1, 1)}
