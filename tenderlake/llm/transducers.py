"""Weighted finite-state transducers that read and write one symbol at each step."""

from collections.abc import Callable, Hashable, Sequence
from functools import reduce
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np


class Arc(NamedTuple):
    """A transition's destination state, output symbol and weight."""

    state: Hashable
    symbol: Any
    weight: float = 1.0


class Transducer(NamedTuple):
    """A start state and a deterministic transition function from (state, input symbol) to arc."""

    start: Hashable
    arc: Callable[[Any, Any], Arc]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers, feeding each one's output into the next and multiplying weights."""

    def compose_pair(first: Transducer, second: Transducer) -> Transducer:
        def transition(state: tuple, symbol: Any) -> Arc:
            first_arc = first.arc(state[0], symbol)
            second_arc = second.arc(state[1], first_arc.symbol)
            return Arc(
                (first_arc.state, second_arc.state),
                second_arc.symbol,
                first_arc.weight * second_arc.weight,
            )

        return Transducer((first.start, second.start), transition)

    return reduce(compose_pair, transducers)


class ArcTable:
    """Transition and match-weight lookup tables for a transducer's reachable states."""

    def __init__(
        self,
        transducer: Transducer,
        alphabet: Sequence,
        is_match: Callable[[Any], bool],
    ):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._next: list[list[int]] = []
        weights = []
        while len(self._next) < len(states):
            arcs = [
                transducer.arc(states[len(self._next)], symbol) for symbol in alphabet
            ]
            for arc in arcs:
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            self._next.append([state_ids[arc.state] for arc in arcs])
            weights.append([arc.weight * is_match(arc.symbol) for arc in arcs])
        self._weights = np.array(weights)

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the match weight at each position; `symbols` are indices into the alphabet."""
        transitions = self._next
        states = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        return self._weights[np.fromiter(states, np.int64, len(symbols)), symbols]
