"""The trie of conversation beginnings against one built in memory."""

import hashlib
import random

import pytest

from feedlab.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int"


def plain(conversations):
    members = {}
    for conv, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, depth == len(turns)))
    children = {path: [p for p in members if len(p) == len(path) + 1 and p[:-1] == path] for path in members}

    def below(path):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        parts = [below(child) for child in children[path]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    first = {path: min(conv for conv, _ in who) for path, who in members.items()}
    digest = lambda who: hashlib.sha256(",".join(str(c) for c, ends in sorted(who) if ends).encode()).hexdigest()
    return sorted(
        (first[p], len(p), first[p[:-1]] if p else -1, len(members[p]), len(children[p]), *below(p), digest(members[p])) for p in members
    )


def trie(spark, conversations):
    rows = prefix_trie(spark.createDataFrame([(c, t, 0) for c, t in conversations], SCHEMA)).collect()
    return sorted(tuple(-1 if value is None else value for value in row) for row in rows)


@pytest.mark.parametrize("hot", [0, 60])
def test_equals_plain_trie(spark, hot):
    # Made-up chats over few texts, so that beginnings repeat.
    rng = random.Random(5)
    chats = [(i, [(rng.choice("ua"), rng.choice(["hi", "yes", "né", ""])) for _ in range(rng.randint(0, 6))]) for i in range(150)]
    chats += [(1000 + i, [("u", "hi"), ("a", "yes")]) for i in range(hot)]
    assert trie(spark, chats) == plain(chats)


def test_odd_conversations(spark):
    long = [("u", str(i)) for i in range(3000)]
    chats = [(3, None), (1, []), (2, [(None, None)]), (4, [("", "")]), (5, [("ab", "c")]), (6, [("a", "bc")]), (7, long)]
    assert trie(spark, chats[:-1]) == plain(chats[:-1])
    assert len(trie(spark, chats)) == len(plain(chats[:-1])) + len(long)
    assert trie(spark, []) == []
