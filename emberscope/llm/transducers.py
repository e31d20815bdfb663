"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer where ``arcs[state][symbol]`` is ``(next_state, output_symbol, weight)``.

    State 0 is the initial state. A path's weight is the product of its arc and final weights.
    """

    arcs: list[list[Arc]]
    finals: list[float]

    @classmethod
    def from_rule(
        cls,
        num_symbols: int,
        initial_state: Hashable,
        transition: Callable[[Hashable, int], Arc],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transition table for all states reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in range(num_symbols):
                next_state, output_symbol, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output_symbol, weight))
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: int) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arcs[state[0]][symbol]
            second_state, output_symbol, second_weight = other.arcs[state[1]][
                intermediate_symbol
            ]
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        def final_weight(state: tuple[int, int]) -> float:
            return self.finals[state[0]] * other.finals[state[1]]

        return self.from_rule(len(self.arcs[0]), (0, 0), transition, final_weight)

    def weigh(self, symbols: Iterable[int]) -> float:
        """Return the path weight for ``symbols``, or 0 if the transducer rejects them."""
        state, path_weight = 0, 1.0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            path_weight *= weight
        return path_weight * self.finals[state]
