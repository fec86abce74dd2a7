"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

State = Hashable
# (next state, output symbol, weight)
Arc = tuple[State, str, float]


@dataclass(frozen=True)
class Transducer:
    """`arcs` returns a state's transitions on an input symbol; `final` returns its final weight."""

    start: State
    arcs: Callable[[State, str], Iterable[Arc]]
    final: Callable[[State], float] = lambda _: 1.0


@dataclass(frozen=True)
class TransitionTables:
    """A transducer's reachable states indexed by integer id, with the start state at 0."""

    arcs: list[dict[str, list[Arc]]]
    final: list[float]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, using the output of `first` as the input of `second`."""

    def get_arcs(state: tuple[State, State], symbol: str) -> Iterator[Arc]:
        for next_first, intermediate, first_weight in first.arcs(state[0], symbol):
            for next_second, output, second_weight in second.arcs(
                state[1], intermediate
            ):
                yield (next_first, next_second), output, first_weight * second_weight

    def get_final_weight(state: tuple[State, State]) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), get_arcs, get_final_weight)


def build_transition_tables(
    transducer: Transducer, alphabet: Iterable[str]
) -> TransitionTables:
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    rows = []
    while len(rows) < len(states):
        row = {symbol: [] for symbol in alphabet}
        for symbol, arcs in row.items():
            for target, output, weight in transducer.arcs(states[len(rows)], symbol):
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs.append((state_ids[target], output, weight))
        rows.append(row)
    return TransitionTables(rows, [transducer.final(state) for state in states])
