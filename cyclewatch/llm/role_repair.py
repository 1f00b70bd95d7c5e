"""Find the minimum-cost edits that make a role sequence valid, using dynamic programming over a state machine.

The state is the role of the last emitted message. Each turn is kept, relabelled, or merged into that
message, and empty messages may be inserted before the turn. Turns are never dropped.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START_STATE = ""


class TurnEdit(NamedTuple):
    """An edit to one turn: empty messages inserted before it, its ``role``, and whether it merges into the previous message."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    merged: bool


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles, and edit costs.

    Assigning any role to a turn with an unknown role costs ``guess``. Merging a turn into a message
    with a different role costs ``merge`` plus the relabelling cost.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("user", "system"),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "system": ("user",),
            "tool": ("assistant",),
        }
    )
    final: Sequence[str] = ("assistant",)
    merge: float = 2
    insert: float = 3
    relabel: float = 4
    guess: float = 1

    def cheapest(
        self, roles: Sequence[str | None], initial_state: str
    ) -> dict[str, tuple[float, list[TurnEdit]]]:
        """Return the minimum cost and its edits for each end state reachable from ``initial_state``."""
        frontier: dict[str, tuple[float, tuple]] = {initial_state: (0.0, ())}
        for role in roles:
            next_frontier = {}
            for state, (cost, backpointer) in frontier.items():
                for edit in self._edits[state, role if role in self.roles else None]:
                    if cost + edit.cost < next_frontier.get(edit.role, (math.inf,))[0]:
                        next_frontier[edit.role] = (
                            cost + edit.cost,
                            (backpointer, edit),
                        )
            frontier = next_frontier
        return {
            state: (cost, _backtrack_edits(backpointer))
            for state, (cost, backpointer) in frontier.items()
        }

    def ending(self, state: str) -> tuple[str, ...]:
        """Return the roles of the fewest empty messages needed to reach a final role from ``state``."""
        if state in self.final:
            return ()
        return min(
            (path for role, path in self._paths[state].items() if role in self.final),
            key=len,
        )

    def best_last_state(self, costs: Mapping[str, float]) -> str:
        """Return the lowest-cost state, including the insertions needed to end the conversation."""
        return min(
            costs,
            key=lambda state: costs[state] + self.insert * len(self.ending(state)),
        )

    @cached_property
    def roles(self) -> frozenset[str]:
        """The set of valid roles."""
        return frozenset(self.follows) - {START_STATE}

    @cached_property
    def _paths(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """The shortest valid path from each state to each reachable role, found by breadth-first search."""
        paths = {}
        for state in self.follows:
            shortest_paths = {}
            queue = [(role,) for role in self.follows[state]]
            for path in queue:
                if path[-1] not in shortest_paths:
                    shortest_paths[path[-1]] = path
                    queue.extend((*path, role) for role in self.follows[path[-1]])
            paths[state] = shortest_paths
        return paths

    @cached_property
    def _edits(self) -> dict[tuple[str, str | None], list[TurnEdit]]:
        def get_relabel_cost(input_role: str | None, role: str) -> float:
            return (
                0
                if input_role == role
                else self.guess if input_role is None else self.relabel
            )

        edits = {}
        for state, paths in self._paths.items():
            for input_role in [*self.roles, None]:
                edits[state, input_role] = [
                    TurnEdit(
                        self.insert * (len(path) - 1)
                        + get_relabel_cost(input_role, role),
                        path[:-1],
                        role,
                        False,
                    )
                    for role, path in paths.items()
                ]
                if state != START_STATE:
                    edits[state, input_role].append(
                        TurnEdit(
                            self.merge + get_relabel_cost(input_role, state),
                            (),
                            state,
                            True,
                        )
                    )
        return edits


def _backtrack_edits(backpointer: tuple) -> list[TurnEdit]:
    edits = []
    while backpointer:
        backpointer, edit = backpointer
        edits.append(edit)
    return edits[::-1]
