"""The conversation trie against a plain version that builds every prefix."""

import hashlib
import re
from collections import defaultdict

from stockyard.llm import queries

# Made-up chat turns for the tests.
HI, YES, NO = ("user", "hi there"), ("assistant", "yes of course"), ("assistant", "no")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = (len(members[prefix]) - 1) * words + sum(saved[c] for c in children[prefix])
        ends = ",".join(str(i) for i in sorted(members[prefix]) if len(conversations[i]) == len(prefix))
        rows.add((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]),
                  len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def run(spark, conversations):
    turns = [(i, n, role, text, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, block string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = [tuple(r) for r in queries.conversation_prefixes(frame, ids).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_trie_of_short_long_and_empty_conversations(spark):
    long = [(role, f"turn {i}" + " more" * i) for i in range(30) for role in ("user", "assistant")]
    conversations = {
        5: [HI, YES], 7: [HI, YES], 3: [HI, NO], 9: [HI], 2: [], 11: [HI, HI, HI], 12: [YES, HI], 13: long, 14: long, 10: long[:8],
        15: long[:8] + [NO], 16: long[:16], 17: long[:25] + [YES], 18: [("", "")], 19: [("", ""), ("", "")], 10**12: [HI, YES]}
    assert run(spark, conversations) == plain_trie(conversations)


def test_many_equal_conversations(spark):
    conversations = {i: [HI, NO] if i % 3 else [HI] for i in range(2000)}
    assert run(spark, conversations) == plain_trie(conversations)


def test_nulls_order_and_repeated_rows(spark):
    rows = [(1, 2, None, "b"), (1, None, "user", None), (1, 2, None, "b"), (None, 1, "user", "a"), (2, 0, "user", ""),
            (2, 1, "", "b"), (2, 5, "", "b"), (2, 7, None, "c")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {tuple(r) for r in queries.conversation_prefixes(frame, frame).collect()}
    same = [("user", ""), ("", "b"), ("", "b")]
    assert got == plain_trie({1: same, 2: [*same, ("", "c")]})


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.conversation_prefixes(frame, frame).collect() == []
