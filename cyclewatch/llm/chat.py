"""Repair conversation roles at minimum edit cost, and render the conversations with a chat template."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    lower,
    struct,
    trim,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cyclewatch.llm.batches import slice_batches
from cyclewatch.llm.frames import materialize
from cyclewatch.llm.role_repair import START_STATE, TurnRules
from cyclewatch.operators.frames import join_lookup, union_by_name
from cyclewatch.operators.ordering import with_position

TURNS_PER_PART = 1000
# Maps role aliases found in chat logs to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "developer": "system",
    "function": "tool",
}

_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "n_turns": pa.int64(),
        "n_merged": pa.int64(),
        "n_relabelled": pa.int64(),
        "n_inserted": pa.int64(),
        "cost": pa.float64(),
    }
)
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML.

    Within a turn, ``marker`` is escaped as ``defused`` so that its text cannot inject another message.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    marker: str = "<|im_"
    defused: str = "< |im_"


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into valid, rendered conversations.

    Returns ``conv_id``, ``part``, ``text``, the message ``roles``, turn and edit counts, and the edit
    ``cost``. A conversation normally produces one row, part 0. One with more than ``part_turns``
    turns is distributed across tasks and returned as several parts, whose texts concatenate in
    order to the full conversation; its repair is still globally optimal.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Roles are trimmed and lowercased,
    and null or unknown roles are inferred. Null text is treated as empty. Duplicate rows count as
    separate turns. Rows with a null id form one conversation. Other columns are ignored, and empty
    input produces empty output.
    """
    normalized_role = lower(trim("role"))
    aliases = create_map(*(lit(name) for pair in ROLE_ALIASES.items() for name in pair))
    role = coalesce(try_element_at(aliases, normalized_role), normalized_role).alias(
        "role"
    )
    turns = turns.select(
        struct(col("conv_id").cast("bigint").alias("id")).alias("conv"),
        "turn",
        role,
        "text",
    )
    long_convs = materialize(
        turns.groupBy("conv").count().where(col("count") > part_turns).drop("count")
    )
    unsplit_columns = {
        "part": lit(0).cast("bigint"),
        "entry": lit(START_STATE),
        "exit": lit(None).cast("string"),
    }
    parts = [
        join_lookup(turns, long_convs, "conv", "anti").withColumns(unsplit_columns)
    ]
    if long_convs.count():
        parts.append(
            _split_conversations(
                join_lookup(turns, long_convs, "conv", "semi"), rules, part_turns
            )
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rendered = (
            _render_part(part, rules, template)
            for part in _iter_groups(slice_batches(batches), "conv", "part")
        )
        return (
            pa.RecordBatch.from_pylist(rows, _RENDERED_SCHEMA)
            for rows in batched(rendered, _ROWS_PER_BATCH)
        )

    sorted_turns = (
        union_by_name(parts)
        .repartition("conv", "part")
        .sortWithinPartitions("conv", "part", *_turn_order())
    )
    return sorted_turns.mapInArrow(render_batches, from_arrow_schema(_RENDERED_SCHEMA))


def _turn_order() -> list:
    return [col("turn").asc_nulls_last(), "role", "text"]


def _iter_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[list[dict]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return (list(group) for _, group in groupby(rows, itemgetter(*keys)))


def _split_conversations(
    turns: DataFrame, rules: TurnRules, part_turns: int
) -> DataFrame:
    """Split conversations into parts and assign each its entry and exit states in the minimum-cost repair.

    Each part is reduced to a matrix of minimum state-to-state transition costs. Only these small
    matrices, not the turns, are grouped by conversation. The last part's exit state is left null.
    """

    def compute_transition_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part in _iter_groups(batches, "conv", "part"):
            roles, key = [turn["role"] for turn in part], {
                "first": part[0]["first"],
                "part": part[0]["part"],
            }
            transitions = [
                key | {"entry": entry_state, "exit": exit_state, "cost": cost}
                for entry_state in rules.follows
                for exit_state, (cost, _) in rules.cheapest(roles, entry_state).items()
            ]
            yield pa.RecordBatch.from_pylist(transitions)

    def find_min_cost_path(transitions: pa.Table) -> pa.Table:
        costs, backpointers = {START_STATE: 0.0}, []
        sorted_transitions = transitions.sort_by(
            [(name, "ascending") for name in transitions.column_names]
        )
        for part in _iter_groups(sorted_transitions.to_batches(), "part"):
            candidates = [
                row | {"cost": costs[row["entry"]] + row["cost"]}
                for row in part
                if row["entry"] in costs
            ]
            backpointers.append(
                {
                    row["exit"]: row
                    for row in sorted(candidates, key=itemgetter("cost"), reverse=True)
                }
            )
            costs = {state: row["cost"] for state, row in backpointers[-1].items()}
        path = [backpointers.pop()[rules.best_last_state(costs)] | {"exit": None}]
        while backpointers:
            path.append(backpointers.pop()[path[-1]["entry"]])
        return pa.Table.from_pylist(path, transitions.schema)

    indexed = with_position(turns, ["conv", *_turn_order()])
    indexed = join_lookup(
        indexed,
        materialize(indexed.groupBy("conv").agg(F.min("position").alias("first"))),
        "conv",
    )
    indexed = indexed.withColumn("part", expr(f"(position - first) div {part_turns}"))
    schema = "first bigint, part bigint, entry string, exit string, cost double"
    roles = (
        indexed.drop("text")
        .repartition("conv", "part")
        .sortWithinPartitions("position")
    )
    states = (
        roles.mapInArrow(compute_transition_costs, schema)
        .groupBy("first")
        .applyInArrow(find_min_cost_path, schema)
    )
    return join_lookup(indexed, materialize(states), ["first", "part"]).drop(
        "first", "position", "cost"
    )


def _render_part(turns: list[dict], rules: TurnRules, template: ChatTemplate) -> dict:
    """Render one part. Closing delimiters are deferred because the next part may append to the last message."""
    entry_state = turns[0]["entry"]
    is_last_part = turns[0]["exit"] is None
    repairs = rules.cheapest([turn["role"] for turn in turns], entry_state)
    exit_state = turns[0]["exit"] or rules.best_last_state(
        {state: cost for state, (cost, _) in repairs.items()}
    )
    cost, edits = repairs[exit_state]
    trailing_roles = rules.ending(exit_state) if is_last_part else ()
    fragments, roles = [], []

    def open_messages(*new_roles: str) -> None:
        for role in new_roles:
            fragments.append(
                template.closing if roles or entry_state != START_STATE else ""
            )
            fragments.append(template.opening.format(role=role))
            roles.append(role)

    for turn, edit in zip(turns, edits, strict=True):
        if edit.merged:
            fragments.append(template.between_merged)
        else:
            open_messages(*edit.inserted, edit.role)
        fragments.append(
            (turn["text"] or "").replace(template.marker, template.defused)
        )
    open_messages(*trailing_roles)
    return {
        "conv_id": turns[0]["conv"]["id"],
        "part": turns[0]["part"],
        "text": "".join(fragments) + (template.closing if is_last_part else ""),
        "roles": roles,
        "n_turns": len(turns),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(
            edit.role != turn["role"] for turn, edit in zip(turns, edits, strict=True)
        ),
        "n_inserted": sum(len(edit.inserted) for edit in edits) + len(trailing_roles),
        "cost": cost + rules.insert * len(trailing_roles),
    }
