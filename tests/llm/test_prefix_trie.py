"""The conversation trie against one built turn by turn in plain Python."""

import hashlib
import random
import zlib
from collections import defaultdict

from layerlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, pos string"


def plain_trie(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(own):
        shared = zlib.crc32(str(conv_id).encode()) % 4
        turns = tuple(own.get(conv_id - conv_id % 20, [])[:shared] + own[conv_id][shared:])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n in members
    )


def build(spark, rows):
    parts = prefix_trie.branched(spark.createDataFrame(rows, SCHEMA))
    return sorted(tuple(-1 if v is None else v for v in row) for row in prefix_trie.prefix_trie(*parts).collect())


def test_trie_equals_plain_python(spark, monkeypatch):
    """Made-up chats: short ones with many shared turns, some of one turn, and one of 70 turns."""
    monkeypatch.setattr(prefix_trie, "PIECE_TURNS", 16)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 8)
    rng = random.Random(4)
    rows = []
    for conv_id in range(3, 90):
        for turn in range(rng.choice([1, 1, 2, 3, 5])):
            rows.append((conv_id, turn, rng.choice(["user", None]), rng.choice(["hi there", "", None, "a\nb  c"]), None))
    rows += [(95, turn, "user", f"step {turn}", None) for turn in range(70)] + [(96, None, "user", "no number", None)]
    rng.shuffle(rows)
    assert build(spark, rows) == plain_trie(rows)


def test_subtree_totals_of_chains_and_stars(spark):
    rng = random.Random(6)
    parents = [None, *range(150), *[0] * 100, *(rng.randrange(251) for _ in range(150))]
    depth = [0]
    for p in parents[1:]:
        depth.append(depth[p] + 1)
    totals = [1] * len(parents)
    for node in sorted(range(1, len(parents)), key=lambda n: -depth[n]):
        totals[parents[node]] += totals[node]
    tree = spark.createDataFrame([(n, p, d, 1) for n, (p, d) in enumerate(zip(parents, depth))], "node long, parent long, depth long, size long")
    assert sorted(map(tuple, prefix_trie.subtree_totals(tree, ["size"]).collect())) == list(enumerate(totals))


def test_no_conversations_give_no_nodes(spark):
    assert build(spark, []) == []
