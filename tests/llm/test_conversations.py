"""Tries and chat texts of conversations against plain versions on small made-up chats."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodestar.llm import chat_text
from lodestar.llm.list_ranking import sums_ahead
from lodestar.llm.prefix_trie import prefix_trie

TRIE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _plain_trie(conversations):
    members, ends = {}, {}
    for conv_id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), children, len(leaves), saved, digest))
    return sorted(rows, key=lambda r: r[:2])


def _chats():
    """Made-up chats that branch, end early, repeat others, and hold nulls and nothing."""
    rnd = random.Random(5)
    chats = [[(rnd.choice(["user", "assistant", None]), rnd.choice(["a", "ß", "", None, "long " * 9])) for _ in range(rnd.randrange(6))] for _ in range(80)]
    chats += [[("user", "hello"), ("assistant", str(i % 30))] for i in range(60)]
    chats += [None, [], [("user", "x" * 300_000)] * 2, [("us", "er")], [("use", "r")]]
    return [(i * 70_001 % 9_999_991 - 50, chat) for i, chat in enumerate(chats)]


@pytest.mark.parametrize("step", [50, 1 << 20])
def test_trie_matches_plain_version(spark, step):
    chats = _chats()
    rows = spark.createDataFrame(chats, "conv_id long, turns array<struct<role string, text string>>")
    found = prefix_trie(rows.repartition(3), step).select(*TRIE).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == _plain_trie(chats)


def test_trie_of_nothing_and_of_rows_without_id(spark):
    schema = "conv_id long, turns array<struct<role string, text string>>, depth string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [("user", "a")], "x"), (4, [("user", "a")], "x"), (4, [("user", "a")], "x")]
    found = sorted(tuple(r)[:4] for r in prefix_trie(spark.createDataFrame(rows, schema)).collect())
    assert found == [(4, 0, None, 3), (4, 1, 4, 3)]


def test_list_sums_in_any_order(spark):
    order = np.random.default_rng(1).permutation(3000).tolist()
    following = dict(zip(order, order[1:], strict=False))
    rows = [(i, following.get(i), hash(i) % 7, i % 5) for i in order]
    found = sums_ahead(spark.createDataFrame(rows, "id long, next long, place long, w long"), ["w"], step=100).collect()
    ahead = dict(zip(order, np.cumsum([0, *[i % 5 for i in order]]).tolist(), strict=False))
    assert {r.id: r.w for r in found} == ahead


WORDS = st.lists(st.sampled_from([*chat_text.CONTROLS, "\\", "<", "[", "|", "\n", "é", "INST]", "word"]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["assistant", "user"]), WORDS), WORDS), max_size=5))
def test_chat_text_reads_back(turns):
    text, loss = chat_text.format_turns(turns)
    assert chat_text.read_turns(text) == turns
    assert [chat_text.unescape(text[a:b]) for a, b in loss] == [t for r, t in turns if r == "assistant"]
    bare = text.replace(chat_text.START, "").replace(chat_text.END, "")
    assert not any(c in bare for c in chat_text.CONTROLS) or not turns


def _branches(messages, keep):
    """All root-to-leaf paths of each tree by walking up from every leaf, best first."""
    found = {}
    by_id = {(t, m): (p, role, text, score) for t, m, p, role, text, score in messages}
    answered = {(t, p) for t, _, p, *_ in messages}
    for tree, leaf in by_id:
        if (tree, leaf) in answered:
            continue
        path, at = [], (tree, leaf)
        while at in by_id:
            path.append(at)
            at = (tree, by_id[at][0])
        score = sum(by_id[m][3] or 0.0 for m in path) / len(path)
        found.setdefault(tree, []).append((-score, -len(path), leaf, [(by_id[m][1] or "", by_id[m][2] or "") for m in reversed(path)]))
    return {(tree, leaf): turns for tree, paths in found.items() for _, _, leaf, turns in sorted(paths)[:keep]}


@pytest.mark.parametrize("keep", [1, 3])
def test_best_branches_match_plain_walk(spark, keep):
    rnd = random.Random(8)
    # Made-up threads: bushy ones, a long chain, missing parents, nulls, and a reply circle.
    messages = [(tree, m, rnd.randrange(m) if m else None, rnd.choice(["user", "assistant", None]), rnd.choice(["a</s>", None, "b\nc"]), rnd.choice([None, 0.25, 1.0])) for tree in range(5) for m in range(40)]
    messages += [(9, m, m - 1, "user", str(m), None) for m in range(1, 200)]
    circle = [(10, 1, 2, "user", "x", None), (10, 2, 1, "user", "y", None), (10, 3, 2, "user", "z", None), (11, None, None, "user", "n", None)]
    schema = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    rows = spark.createDataFrame([*messages, *circle, messages[3]], schema)
    found = chat_text.format_reply_trees(rows, keep).collect()
    assert {(r.tree_id, r.leaf_id): chat_text.read_turns(r.text) for r in found} == _branches(messages, keep)
    assert len(found) == len(_branches(messages, keep))


def test_no_messages_give_no_chats(spark):
    rows = spark.createDataFrame([], "tree_id long, message_id string, parent_id string, role string, text string, score int, height long")
    assert chat_text.read_back(chat_text.format_reply_trees(rows)).count() == 0
