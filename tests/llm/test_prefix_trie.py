"""The trie of conversation openings against one built from dictionaries. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pandas as pd

from tripyard.llm import prefix_trie as trie


def by_dictionaries(conversations):
    """Rows of the trie for {id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path):
        below = [totals(child) for child in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode().split()) if path else 0
        return sum(n for n, _ in below) or 1, own + sum(s for _, s in below)

    digest = lambda path: hashlib.sha256(",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path)).encode()).hexdigest()
    return sorted((len(path), min(m), min(members[path[:-1]]) if path else -1, len(m), len(children[path]), *totals(path), digest(path))
                  for path, m in members.items())


def found(df):
    return sorted((r.depth, r.conversation, -1 if r.parent_conversation is None else r.parent_conversation, r.n_conversations,
                   r.n_children, r.n_leaves, r.saved_words, r.ends_sha256) for r in df.collect())


def test_equals_dictionaries(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS", 3)
    rng = random.Random(2)
    texts = ["", "yes", "a b\tc", "b a c", "\xa0 d"]
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(texts[:1 + d % 5])) for d in range(rng.randrange(9))] for c in range(400)}
    conversations |= {c: [("user", "hello there")] * 30 for c in range(400, 480)}
    conversations[500] = [("user", "hello there")] * 400
    rows = [(c, i, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(trie.prefix_trie(turns, conversations=everyone)) == by_dictionaries(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first", 1), (1, 0, "user", "second", 2), (1, 0, "user", "second", 3), (2, 5, None, None, 4), (None, 0, "user", "lost", 5)]
    turns = spark.createDataFrame(rows, "conversation long, depth int, node string, parent string, turn int")
    result = trie.prefix_trie(turns, "conversation", "depth", "node", "parent")
    assert found(result) == by_dictionaries({1: [("user", "first"), ("user", "second"), ("user", "second")], 2: [("", "")]})
    assert trie.prefix_trie(turns.limit(0), "conversation", "depth", "node", "parent").collect() == []


def test_totals_wait_on_disk():
    nodes = [("s", d, f"{i:04}" if d else "s", f"{i // 3:04}" if d > 1 else "s", 0, 0, 1) for d in range(6, -1, -1) for i in range(3 ** d)]
    frame = pd.DataFrame(nodes, columns=["shard", "depth", "node", "parent", "n_children", "n_leaves", "saved_words"])
    frame = frame.sort_values(["depth", "node"], ascending=[False, True])
    parts = [frame.iloc[i:i + 100] for i in range(0, len(frame), 100)]
    small, large = (pd.concat(trie._passed_up(iter(parts), room)) for room in (5, 10**6))
    assert small.equals(large)
    assert tuple(small.iloc[-1][["n_children", "n_leaves", "saved_words"]]) == (3, 3 ** 6, len(nodes))
