"""Conversation trie against a plain one built in memory."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from clipstat.llm import conversation_trie, queries

SCHEMA = "conv_id long, turn int, role string, text string, extra string"


def plain_trie(paths):
    """Node rows of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in paths.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(m) == len(node) + 1 for m in below),
                     sum(not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in below) for m in below),
                     sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def nodes(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def ordered(rows):
    """{conv_id: turns} of table rows, in the order that the library documents."""
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            role, text = role or "", text or ""
            digest = hashlib.md5(f"{len(role.encode())}:{role}{text}".encode()).hexdigest()
            found[conv].append(((turn is not None, turn or 0), role, digest, text))
    return {conv: [(role, text) for _, role, _, text in sorted(turns)] for conv, turns in found.items()}


# Chat turns made up for the test.
ROWS = [
    (1, None, "system", "be kind", "x"), (1, 0, "user", "hello  there", "x"), (1, 1, None, None, "x"),
    (2, None, "system", "be kind", "x"), (2, 0, "user", "hello  there", "x"), (2, 1, "user", "more", "x"),
    (3, 5, "system", "be kind", "x"), (-4, 0, "", "", "x"), (5000, 1, "user", "hello  there", "x"),
    (5000, 0, "system", "be kind", "x"), (7, 0, "user", "long " * 3000, "x"), (None, 0, "user", "lost", "x"),
    (8, 1, "b", "tie", "x"), (8, 1, "a", "tie", "x"), (8, 1, "a", "tie", "x"), (9, 0, "use", "rbe kind", "x"),
] + [(c, t, "user", f"chain {t}", "x") for c in range(100, 130) for t in range(c - 95)] \
  + [(c, 0, "user", "copied", "x") for c in range(10_000, 19_000, 3)]


def test_small_rows(spark):
    turns = conversation_trie.conversation_turns(spark.createDataFrame(ROWS, SCHEMA))
    assert nodes(conversation_trie.prefix_trie(turns)) == sorted(plain_trie(ordered(r[:4] for r in ROWS)), key=repr)


def test_one_container(spark):
    rows = ROWS[:3]
    turns = conversation_trie.conversation_turns(spark.createDataFrame(rows, SCHEMA))
    assert nodes(conversation_trie.prefix_trie(turns)) == sorted(plain_trie(ordered(r[:4] for r in rows)), key=repr)


def test_no_conversations(spark):
    turns = conversation_trie.conversation_turns(spark.createDataFrame([], SCHEMA))
    assert conversation_trie.prefix_trie(turns).count() == 0


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_branched_table(spark, folder, request):
    folder = request.getfixturevalue(folder)
    own = ordered(map(tuple, spark.read.parquet(f"{folder}/conversations.parquet")
                      .select("conv_id", "turn", "role", "text").collect()))
    paths = {}
    for conv, turns in own.items():
        shared = zlib.crc32(str(conv).encode()) % 4
        paths[conv] = own.get(conv - conv % 20, [])[:shared] + turns[shared:]
    assert nodes(queries.conversation_prefixes(spark, folder)) == sorted(plain_trie(paths), key=repr)
