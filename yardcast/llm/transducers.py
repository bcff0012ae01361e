"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition's output symbol, target state and weight."""

    output: str
    target: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table keyed by state and input symbol. State 0 is the start state."""

    alphabet: Sequence[str]
    arcs: Mapping[tuple[int, str], Arc]
    final: frozenset[int]

    @classmethod
    def from_rule(
        cls,
        alphabet: Sequence[str],
        start_state: Hashable,
        transition: Callable[[Hashable, str], Arc | None],
        accepts: Callable[[Hashable], bool] = lambda state: True,
    ) -> Transducer:
        """Build a transducer from the states reachable from ``start_state``.

        ``transition`` returns None when a state has no arc for a symbol.
        """
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = {}
        for state in states:
            for symbol in alphabet:
                if arc := transition(state, symbol):
                    if arc.target not in state_ids:
                        state_ids[arc.target] = len(states)
                        states.append(arc.target)
                    arcs[state_ids[state], symbol] = arc._replace(
                        target=state_ids[arc.target]
                    )
        return cls(
            alphabet,
            arcs,
            frozenset(state_ids[state] for state in states if accepts(state)),
        )

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, using this one's output as the input to ``other``."""

        def transition(state: tuple[int, int], symbol: str) -> Arc | None:
            first = self.arcs.get((state[0], symbol))
            second = first and other.arcs.get((state[1], first.output))
            if not second:
                return None
            return Arc(
                second.output,
                (first.target, second.target),
                first.weight * second.weight,
            )

        def accepts(state: tuple[int, int]) -> bool:
            return state[0] in self.final and state[1] in other.final

        return Transducer.from_rule(self.alphabet, (0, 0), transition, accepts)

    def weigh(self, lattice: Iterable[Mapping[str, float]]) -> float:
        """Sum the weights of all accepting paths, given weighted symbols for each position."""
        state_weights = {0: 1.0}
        for symbol_weights in lattice:
            next_weights = defaultdict(float)
            for state, weight in state_weights.items():
                for symbol, symbol_weight in symbol_weights.items():
                    if arc := self.arcs.get((state, symbol)):
                        next_weights[arc.target] += weight * symbol_weight * arc.weight
            state_weights = next_weights
        return sum(
            weight for state, weight in state_weights.items() if state in self.final
        )
