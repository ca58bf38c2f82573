"""Find the minimum-cost edits that make a turn sequence valid, using the auction algorithm for shortest paths.

Each lattice node pairs a row with the conversation state before it, and each arc is an edit. The algorithm
(Bertsekas, "An Auction Algorithm for Shortest Paths", 1991) maintains a price per node and a single path.
If the path's last node has a tight arc, one whose cost equals the price difference, the path is extended along it.
Otherwise, that node's price is raised until it has one, and the path contracts. Once the path reaches the end, its
prices are the true remaining costs, and following the tight arc with the smallest edit letter at each node gives
the lexicographically smallest minimum-cost audit.

Running time grows with length times cost, so the input is solved in short blocks, from last to first. Each block's
final entry prices become the exit prices of the preceding block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from math import inf
from typing import NamedTuple

from pricetide.llm.memo import MemoCache

DELETE, INSERT, KEEP, REROLE = "DIKR"
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Each row is encoded as `s`, `u`, `a` or OTHER_ROLE (uppercase if truncated), or as UNUSABLE if it must be deleted.
# END follows the last row of a conversation.
OTHER_ROLE, UNUSABLE, END = "o-$"

_ROWS_PER_BLOCK = 8
_MAX_CACHE_BYTES = 8 << 20


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; `truncated` is a penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        # Two insertions form a cycle, which must have a positive cost for the algorithm to terminate.
        if (
            any(not isinstance(cost, int) or cost < 0 for cost in astuple(self))
            or not self.insert
        ):
            raise ValueError(
                f"costs must be whole numbers from 0, and from 1 for an insertion: {self}"
            )


class EditPath(NamedTuple):
    """A shortest path through the lattice: its cost including the exit price, its edit letters and its final state."""

    cost: float
    audit: str
    exit: int


class Lattice:
    """Shortest-path solver for the edit lattice that caches solved blocks."""

    def __init__(self, costs: EditCosts = EditCosts()):
        self._costs = costs
        self._settled = MemoCache(lambda key: self.settle(*key), _MAX_CACHE_BYTES)

    def route(
        self, symbols: str, entry_state: int = START, exit_state: int | None = None
    ) -> EditPath:
        """Return the shortest path between two states, breaking ties by audit. The cost is `inf` if none exists."""
        prices, cost_offset, block_paths = (
            [0 if exit_state in (None, state) else inf for state in STATES],
            0,
            [],
        )
        for start in reversed(range(0, len(symbols), _ROWS_PER_BLOCK)):
            # Only price differences matter, and few distinct ones occur, so normalizing makes most blocks cache hits.
            min_price = min(prices)
            block_paths.append(
                self._settled[
                    symbols[start : start + _ROWS_PER_BLOCK],
                    tuple(p - min_price for p in prices),
                ]
            )
            prices, cost_offset = [
                path.cost for path in block_paths[-1]
            ], cost_offset + min_price
        state, audits = entry_state, []
        for paths in reversed(block_paths):
            _, audit, state = paths[state]
            audits.append(audit)
        return EditPath(cost_offset + prices[entry_state], "".join(audits), state)

    def settle(self, symbols: str, exit_prices: Sequence[float]) -> list[EditPath]:
        """Run the auction algorithm from each entry state with shared prices, and return the four shortest paths."""
        arcs = [
            list(self._arcs(position, symbol, state))
            for position, symbol in enumerate(symbols)
            for state in STATES
        ]
        # Edit costs are non-negative, so the lowest exit price reachable from a state is a valid initial price.
        prices = [min(exit_prices[min(state, AFTER_USER) :]) for state in STATES] * len(
            symbols
        ) + list(exit_prices)

        def find_best_arc(node: int) -> tuple[float, str, int]:
            return min(
                (cost + prices[target], op, target) for op, cost, target in arcs[node]
            )

        def can_expand(node: int) -> bool:
            return node < len(arcs) and prices[node] < inf

        for origin in STATES:
            path = [origin]
            while can_expand(node := path[-1]):
                best_price, _, target = find_best_arc(node)
                if best_price == prices[node]:
                    path.append(target)
                else:
                    prices[node] = best_price
                    if node != origin:
                        path.pop()

        shortest_paths = []
        for origin in STATES:
            node, audit = origin, ""
            while can_expand(node):
                op, node = min(
                    (op, dst)
                    for op, cost, dst in arcs[node]
                    if prices[node] == cost + prices[dst]
                )
                audit += op
            shortest_paths.append(EditPath(prices[origin], audit, node % len(STATES)))
        return shortest_paths

    def _arcs(
        self, position: int, symbol: str, state: int
    ) -> Iterator[tuple[str, int, int]]:
        """Yield the edit letter, cost and target node of each edit allowed at this position and state."""
        costs = self._costs
        row_offset = position * len(STATES)
        next_row_offset = (position + 1) * len(STATES)
        _, next_state = _next_turn(state)
        yield INSERT, costs.insert, row_offset + next_state
        if symbol == END:
            if state in (START, AFTER_ASSISTANT):
                yield "", 0, next_row_offset + state
            return
        yield DELETE, costs.delete, next_row_offset + state
        if symbol != UNUSABLE:
            penalty = costs.truncated * symbol.isupper()
            yield REROLE, costs.rerole + penalty, next_row_offset + next_state
            if (keep_state := _state_after_keep(symbol, state)) is not None:
                yield KEEP, penalty, next_row_offset + keep_state


def replay_edits(
    symbols: str, audit: str, state: int = START
) -> Iterator[tuple[int | None, str | None]]:
    """Replay an audit, yielding each output turn's index in `symbols` (None if inserted) and role (None if kept)."""
    position = 0
    for op in audit:
        if op == KEEP:
            yield position, None
            state = _state_after_keep(symbols[position], state)
        elif op != DELETE:
            role, state = _next_turn(state)
            yield position if op == REROLE else None, role
        position += op != INSERT


def _next_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _state_after_keep(symbol: str, state: int) -> int | None:
    role, next_state = _next_turn(state)
    return {role[0]: next_state, "s": AFTER_SYSTEM if state == START else None}.get(
        symbol.lower()
    )
