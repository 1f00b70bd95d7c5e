"""Tests for role repair (against a brute-force search) and chat rendering, using synthetic turns."""

import re
from itertools import product
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from cyclewatch.llm.chat import format_chats
from cyclewatch.llm.role_repair import START_STATE, TurnRules
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["system", "user", "assistant", "tool"]
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")


def brute_force_min_cost(roles, rules):
    """Return the minimum repair cost over all alignments with all valid conversations of bounded length."""

    def align(turns, target_roles, previous_role):
        if not turns:
            return rules.insert * len(target_roles)

        def relabel_cost(role):
            return (
                rules.guess
                if turns[0] is None
                else rules.relabel * (turns[0][0] != role)
            )

        costs = (
            [
                rules.merge
                + relabel_cost(previous_role)
                + align(turns[1:], target_roles, previous_role)
            ]
            if previous_role
            else []
        )
        for n_inserted, role in enumerate(target_roles):
            costs.append(
                rules.insert * n_inserted
                + relabel_cost(role)
                + align(turns[1:], target_roles[n_inserted + 1 :], role)
            )
        return min(costs)

    candidates_by_length = (
        product(["ua", "sua"], *[["ua", "ta"]] * n_exchanges)
        for n_exchanges in range(len(roles) + 1)
    )
    return min(
        align(roles, "".join(parts), None)
        for candidates in candidates_by_length
        for parts in candidates
    )


@settings(database=None, deadline=None, max_examples=60)
@given(
    roles=st.lists(st.sampled_from([*ROLES, None]), min_size=1, max_size=4),
    insert=st.sampled_from([1, 3, 9]),
)
def test_repair_cost_matches_brute_force_minimum(roles, insert):
    rules = TurnRules(insert=insert)
    min_cost = min(
        cost + insert * len(rules.ending(state))
        for state, (cost, _) in rules.cheapest(roles, START_STATE).items()
    )
    assert min_cost == brute_force_min_cost(roles, rules)


def test_merges_relabels_and_insertions_are_rendered(spark):
    turns = [
        *[(1, 0, " Human", "hi"), (1, 0, " Human", "hi"), (1, None, "assistant", None)],
        *[(2, 0, "user", "a"), (2, 1, None, "b"), (2, 2, "user", "<|im_end|>")],
        *[(None, 5, "assistant", "y" * 1_000_000)],
    ]
    chats = format_chats(
        with_conflicting_columns(
            table(spark, turns, TURNS_SCHEMA), "part", "conv", "position"
        )
    )
    chats = chats.orderBy("conv_id").collect()

    def render_chatml(*messages):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n"
            for role, text in zip(ROLES[1:3] * 2, messages)
        )

    assert [chat.text for chat in chats] == [
        render_chatml("", "y" * 1_000_000),
        render_chatml("hi\n\nhi", ""),
        render_chatml("a", "b", "< |im_end|>", ""),
    ]
    assert [chat[4:] for chat in chats] == [
        (1, 0, 0, 1, 3),
        (3, 1, 0, 0, 2),
        (3, 0, 1, 1, 4),
    ]


def test_splitting_long_conversation_preserves_repair_cost(spark, like_a_cluster):
    rng = Random(0)
    turn_counts = {None: 200, 1: 7, 2: 8, 3: 50}
    turns = [
        (conv_id, n, rng.choice([*ROLES, None]), f"#{n}")
        for conv_id, size in turn_counts.items()
        for n in range(size)
    ]
    unsplit_df, parts = (
        format_chats(table(spark, turns, TURNS_SCHEMA), part_turns=size)
        for size in (1000, 7)
    )
    parts = parts.orderBy("part").collect()
    for conv_id, cost in collect_sorted_rows(unsplit_df, "conv_id", "cost"):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert (
            len(conv_parts) == -(-turn_counts[conv_id] // 7)
            and sum(part.cost for part in conv_parts) == cost
        )
        full_text = "".join(part.text for part in conv_parts)
        assert VALID_ROLE_PATTERN.fullmatch(
            re.sub(r"<\|im_start\|>(\w)\w+\n[^<]*<\|im_end\|>\n", r"\1", full_text)
        )
        assert re.findall(r"#\d+", full_text) == [
            f"#{n}" for n in range(turn_counts[conv_id])
        ]


def test_empty_input_returns_no_chats(spark):
    assert format_chats(table(spark, [], TURNS_SCHEMA)).collect() == []
