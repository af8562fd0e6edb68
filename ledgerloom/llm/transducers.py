"""Weighted finite-state transducers that emit one output symbol per input symbol (Mohri, 1997).

Weights are multiplied along a path.
"""

import operator
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

State = Hashable
Symbol = Hashable
# An input sequence with one or more weighted candidate symbols at each position.
Lattice = Iterable[Sequence[tuple[Symbol, float]]]


class Arc(NamedTuple):
    output: Symbol
    target: State
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer states and start state 0. `arcs[state][symbol]` lists the outgoing transitions."""

    arcs: Sequence[Mapping[Symbol, Sequence[Arc]]]
    final_weights: Sequence[float]

    @classmethod
    def from_rules(
        cls,
        alphabet: Iterable[Symbol],
        start: State,
        transition: Callable[[State, Symbol], Iterable[Arc]],
        final_weight: Callable[[State], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from the states reachable from `start`. States with final weight 0 are non-accepting."""
        alphabet, states, state_ids, arcs = list(alphabet), [start], {start: 0}, []

        def index_target(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return arc._replace(target=state_ids[arc.target])

        while len(arcs) < len(states):
            arcs.append(
                {
                    symbol: tuple(
                        map(index_target, transition(states[len(arcs)], symbol))
                    )
                    for symbol in alphabet
                }
            )
        return cls(arcs, list(map(final_weight, states)))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that applies `other` to this transducer's output."""

        def transition(state: tuple[int, int], symbol: Symbol) -> Iterable[Arc]:
            for first in self.arcs[state[0]][symbol]:
                for second in other.arcs[state[1]][first.output]:
                    yield Arc(
                        second.output,
                        (first.target, second.target),
                        first.weight * second.weight,
                    )

        def final_weight(state: tuple[int, int]) -> float:
            return self.final_weights[state[0]] * other.final_weights[state[1]]

        return Transducer.from_rules(self.arcs[0], (0, 0), transition, final_weight)

    def best_weight(self, lattice: Lattice) -> float:
        """Return the maximum weight of any accepting path, or 0 if there is none."""
        return self._over_paths(lattice, max)

    def total_weight(self, lattice: Lattice) -> float:
        """Return the sum of the weights of all accepting paths."""
        return self._over_paths(lattice, operator.add)

    def _over_paths(
        self, lattice: Lattice, combine: Callable[[float, float], float]
    ) -> float:
        weights = {0: 1.0}
        for candidates in lattice:
            next_weights: dict[int, float] = {}
            for state, acc in weights.items():
                for symbol, symbol_weight in candidates:
                    for _, target, arc_weight in self.arcs[state][symbol]:
                        next_weights[target] = combine(
                            next_weights.get(target, 0.0),
                            acc * symbol_weight * arc_weight,
                        )
            weights = next_weights
        return reduce(
            combine,
            (weight * self.final_weights[state] for state, weight in weights.items()),
            0.0,
        )
