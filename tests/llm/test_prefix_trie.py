"""Test the conversation prefix trie against a reference dictionary of all prefixes. All turns are synthetic."""

import math
import random
from collections import defaultdict
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapledger.llm.prefix_trie import build_prefix_trie, plan_prefix_reuse
from tapledger.llm.queries import shared_prefix_report
from tapledger.llm.ternary_tree import NO_NODE, TernaryTree, median_first_order
from tests.llm.support import (
    generate_text,
    sha256,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import values


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def reference_conversations(rows) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    valid_rows = [
        (key, n is not None, n or 0, role or "", text or "")
        for key, n, role, text in rows
        if key is not None
    ]
    for conv_id, _, _, *turn in sorted(valid_rows):
        conversations[conv_id].append(tuple(turn))
    return conversations


def reference_report(conversations: dict[int, list]) -> list[tuple]:
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in filter(None, conv_ids_by_prefix):
        children[prefix[:-1]].append(prefix)

    def count_last_turn_tokens(prefix):
        return len(words_of(prefix[-1][1])) if prefix else 0

    report = []
    for prefix, conv_ids in conv_ids_by_prefix.items():
        subtree = [prefix]
        for node in subtree:
            subtree += children[node]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        report.append(
            (
                conv_ids[0],
                len(prefix),
                conv_ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(conv_ids),
                len(children[prefix]),
                sum(not children[node] for node in subtree),
                sum(
                    (len(conv_ids_by_prefix[node]) - 1) * count_last_turn_tokens(node)
                    for node in subtree
                ),
                sha256(ending_ids),
                count_last_turn_tokens(prefix),
            )
        )
    return sorted(report)


def generate_branching_turns(
    seed: int, n_conversations: int, max_turns: int
) -> list[tuple]:
    """Generate turns for conversations that branch off earlier ones. About a third duplicate the first conversation."""
    rng = random.Random(seed)
    choices = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("yes", "no more", "", "a b\tc")
    ]
    conversations = [rng.choices(choices, k=max_turns - 2)]
    while len(conversations) < n_conversations:
        prefix = rng.choice(conversations)[: rng.randint(0, max_turns)]
        branch = (prefix + rng.choices(choices, k=rng.randint(0, 4)))[:max_turns]
        conversations.append(conversations[0] if rng.random() < 1 / 3 else branch)
    conv_ids = rng.sample(range(-50, 1000), n_conversations)
    return [
        (conv_id, i, *turn)
        for conv_id, turns in zip(conv_ids, conversations)
        for i, turn in enumerate(turns)
    ]


def test_trie_matches_hand_computed_nodes(spark):
    chats = {
        7: ["hi there", "hello"],
        3: ["hi there", "hello", "bye"],
        5: ["hi there", "go away now"],
        9: ["other"],
    }
    rows = [
        (conv_id, i, "user", text)
        for conv_id, texts in chats.items()
        for i, text in enumerate(texts)
    ]
    nodes_df, endings_df = build_prefix_trie(
        make_turns_df(spark, rows),
        table(spark, [(1,), (3,), (None,)], conv_id=pa.int64()),
    )
    assert values(nodes_df) == [
        (1, 0, None, 5, 2, 3, 5, 0),
        (3, 1, 1, 3, 2, 2, 5, 2),
        (3, 2, 3, 2, 1, 1, 1, 1),
        (3, 3, 3, 1, 0, 1, 0, 1),
        (5, 2, 3, 1, 0, 1, 0, 3),
        (9, 1, 1, 1, 0, 1, 0, 1),
    ]
    assert values(endings_df) == [
        (1, 0, [1]),
        (3, 2, [7]),
        (3, 3, [3]),
        (5, 2, [5]),
        (9, 1, [9]),
    ]


@pytest.mark.parametrize(
    ("turns_per_path", "turns_per_shard"), [(512, 100_000), (512, 1), (3, 17), (1, 40)]
)
def test_trie_matches_reference_for_any_path_and_shard_size(
    spark, turns_per_path, turns_per_shard
):
    rows = generate_branching_turns(turns_per_shard, 150, 11)
    chats = reference_conversations(rows)
    nodes_df, endings_df = build_prefix_trie(
        make_turns_df(spark, rows),
        turns_per_path=turns_per_path,
        turns_per_shard=turns_per_shard,
    )
    assert values(nodes_df) == [(*row[:7], row[8]) for row in reference_report(chats)]

    actual_endings = [
        (member, conv_id, depth)
        for conv_id, depth, members in values(endings_df)
        for member in members
    ]
    canonical_ids = {
        key: min(c for c in chats if chats[c][: len(turns)] == turns)
        for key, turns in chats.items()
    }
    assert sorted(actual_endings) == [
        (key, canonical_ids[key], len(turns)) for key, turns in sorted(chats.items())
    ]


def test_duplicate_conversations_are_not_aggregated_into_one_row(spark):
    rows = [(conv_id, 0, "user", "the same again") for conv_id in range(400)]
    chunks = values(
        build_prefix_trie(make_turns_df(spark, rows), turns_per_shard=20).endings,
        "members",
    )
    assert max(map(len, chunks)) <= 10
    assert [member for chunk in chunks for member in chunk] == list(range(400))
    assert values(shared_prefix_report(make_turns_df(spark, rows))) == reference_report(
        reference_conversations(rows)
    )


def test_handles_skewed_conversation_lengths(spark, as_if_large):
    rows = [
        (conv_id, i, "user", f"turn {i}")
        for conv_id, n_turns in ((4, 1100), (2, 1024))
        for i in range(n_turns)
    ]
    rows += [(3, 0, "user", "turn 0"), (3, 1, "user", "something else")]
    assert values(shared_prefix_report(make_turns_df(spark, rows))) == reference_report(
        reference_conversations(rows)
    )


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, 0, None, None),
        (2, None, "", ""),
        (2, 5, "user", long_text),
        (1, 1, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, None, "z", "first"),
        (4, 7, "z", "first"),
    ]
    rows += [
        (4, 8, "user", "a"),
        (4, 8, "user", "a"),
        (5, 0, "a:b", "c"),
        (6, 0, "a", "b:c"),
        (7, 0, "", long_text + "!"),
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows),
        "steps",
        "tokens",
        "depth",
        "content",
        "n_tied",
        "meta.url",
    )
    assert values(shared_prefix_report(turns_df)) == reference_report(
        reference_conversations(rows)
    )


def test_root_is_absent_for_empty_input_but_present_for_empty_conversations(spark):
    assert shared_prefix_report(make_turns_df(spark, [])).isEmpty()
    conv_ids_df = table(spark, [(10,), (9,), (9,)], conv_id=pa.int64())
    assert values(
        shared_prefix_report(make_turns_df(spark, []), conv_ids_df)
    ) == reference_report({9: [], 10: []})


@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=5)))
def test_ternary_tree_has_one_node_per_prefix(sequences):
    tree, prefixes = TernaryTree(sequences := sorted(sequences)), {NO_NODE: ()}
    for node, parent in tree.walk():
        prefixes[node] = (*prefixes[parent], tree.symbol[node])
    expected = {
        tuple(sequence[:length])
        for sequence in sequences
        for length in range(len(sequence) + 1)
    } | {()}
    assert sorted(prefixes.values()) == sorted(expected)
    assert [list(prefixes[node]) for node in tree.ends] == sequences


def test_median_insertion_balances_siblings():
    assert list(median_first_order(7)) == [3, 1, 5, 0, 2, 4, 6]
    tree = TernaryTree([[symbol] for symbol in range(5000)])
    level, height = [0], 0
    while level := [
        child
        for node in level
        for child in (tree.lower[node], tree.higher[node])
        if child != NO_NODE
    ]:
        height += 1
    assert height == math.floor(math.log2(5000))


@pytest.mark.parametrize(
    ("turns_per_path", "turns_per_shard"), [(512, 100_000), (3, 17)]
)
def test_each_conversation_reuses_longest_prefix_shared_with_a_lower_id(
    spark, turns_per_path, turns_per_shard
):
    rows = generate_branching_turns(5, 120, 10)
    chats = reference_conversations(rows) | {2000: []}
    expected = []
    for conv_id, turns in sorted(chats.items()):
        prefix_lengths = {
            other: len(commonprefix([turns, chats[other]]))
            for other in sorted(chats)
            if other < conv_id
        }
        max_length = max(prefix_lengths.values(), default=0)
        expected.append(
            (
                conv_id,
                max(prefix_lengths, key=prefix_lengths.get) if max_length else None,
                max_length,
            )
        )
    conv_ids_df = table(spark, [(2000,)], conv_id=pa.int64())
    trie = build_prefix_trie(
        make_turns_df(spark, rows),
        conv_ids_df,
        turns_per_path=turns_per_path,
        turns_per_shard=turns_per_shard,
    )
    assert values(plan_prefix_reuse(trie)) == expected
    assert (
        sum(len(chats[conv_id]) - max_length for conv_id, _, max_length in expected)
        == trie.nodes.count() - 1
    )


def test_empty_input_returns_empty_reuse_plan(spark):
    assert plan_prefix_reuse(build_prefix_trie(make_turns_df(spark, []))).isEmpty()
