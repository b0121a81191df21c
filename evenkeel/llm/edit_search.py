"""Minimum-cost path search over a sequence of steps, using depth-first branch and bound.

Each step lists the available state transitions (moves). A path takes one move per step, and its
audit string is the concatenation of their labels. Ties on cost are broken by the lexicographically
smallest audit string.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple


class Move(NamedTuple):
    """A state transition. Within a step, no label may be a proper prefix of another."""

    source: int
    target: int
    cost: int
    label: str


Step = Sequence[Move]


def cheapest_route(
    steps: Sequence[Step], source: int, target: int
) -> tuple[Move, ...] | None:
    """Return the moves of the optimal path between two states, or None if no path exists.

    A prefix is pruned if its cost plus the lower bound on the remaining cost cannot beat the
    incumbent, or if a better prefix has reached the same state at the same depth. The incumbent
    is optimal once the stack is empty.
    """
    steps = _prune_dead_ends(steps, target)
    bounds = _suffix_bounds(steps)
    incumbent, best_path = (math.inf, ""), None
    best_prefixes = {(0, source): (0, "")}
    stack = [(0, "", source, ())]
    while stack:
        cost, audit, state, path = stack.pop()
        depth = len(path)
        if (cost + bounds[depth], audit) >= incumbent or (cost, audit) > best_prefixes[
            depth, state
        ]:
            continue
        if depth == len(steps):
            if state == target:
                incumbent, best_path = (cost, audit), path
            continue
        children = []
        for move in steps[depth]:
            node = (depth + 1, move.target)
            prefix = (cost + move.cost, audit + move.label)
            if move.source == state and prefix < best_prefixes.get(
                node, (math.inf, "")
            ):
                best_prefixes[node] = prefix
                children.append((*prefix, move.target, (*path, move)))
        stack += sorted(children, reverse=True)
    return best_path


def _prune_dead_ends(steps: Sequence[Step], target: int) -> list[Step]:
    """Remove moves that leave the target state unreachable."""
    pruned_steps, viable_states = [], {target}
    for step in reversed(steps):
        pruned_steps.append([move for move in step if move.target in viable_states])
        viable_states = {move.source for move in pruned_steps[-1]}
    return pruned_steps[::-1]


def _suffix_bounds(steps: Sequence[Step]) -> list[float]:
    """Compute a lower bound on the remaining cost at each step, valid for any state.

    Each bound sums the minimum costs of single steps or pairs of consecutive steps.
    """
    bounds, next_min_costs = [0, 0], None
    for step in reversed(steps):
        min_costs = {}
        for move in step:
            min_costs[move.source] = min(
                move.cost, min_costs.get(move.source, math.inf)
            )
        bound = min(min_costs.values(), default=math.inf) + bounds[-1]
        if step and next_min_costs:
            bound = max(
                bound,
                min(move.cost + next_min_costs[move.target] for move in step)
                + bounds[-2],
            )
        bounds.append(bound)
        next_min_costs = min_costs
    return bounds[:0:-1]
