"""Probabilistic automata learned from example strings by merging prefix-tree states."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

#: Unseen symbols and states still have this weight, in observations.
SMOOTHING = 0.5


class Automaton:
    """A deterministic frequency automaton.

    It starts as the prefix tree of the examples.  States whose symbol and end
    frequencies do not differ significantly are merged, in breadth-first
    order, until every pair that is left is told apart by the examples.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]
        symbols = set()
        for example in examples:
            state = 0
            for symbol in example:
                symbols.add(symbol)
                self.uses[state][symbol] = self.uses[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({}), self.uses.append({}), self.ends.append(0)
                state = self.next[state][symbol]
            self.ends[state] += 1
        self.symbols = max(1, len(symbols))
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _visits(self, state: int) -> int:
        return self.ends[state] + sum(self.uses[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Hoeffding test on the frequencies of both states and, where both go on, of what follows."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            na, nb = self._visits(a), self._visits(b)
            if not na or not nb:
                continue
            margin = self._bound * (na ** -0.5 + nb ** -0.5)
            if abs(self.ends[a] / na - self.ends[b] / nb) > margin:
                return False
            for symbol in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a].get(symbol, 0) / na - self.uses[b].get(symbol, 0) / nb) > margin:
                    return False
            if margin < 1:  # wider margins tell nothing apart below either
                pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of the tree below ``state`` to those from ``into`` on."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.ends[into] += self.ends[state]
            for symbol, n in self.uses[state].items():
                self.uses[into][symbol] = self.uses[into].get(symbol, 0) + n
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], self.next[state][symbol]))
                else:
                    self.next[into][symbol] = self.next[state][symbol]

    def _merge_states(self) -> None:
        settled, edge = [0], [(0, s) for s in sorted(self.next[0])]
        while edge:
            origin, symbol = edge.pop(0)
            state = self.next[origin][symbol]
            if state in settled:
                continue
            for other in settled:
                if self._compatible(other, state):
                    self.next[origin][symbol] = other
                    self._fold(other, state)
                    edge = [(r, s) for r in settled for s in sorted(self.next[r]) if self.next[r][s] not in settled]
                    break
            else:
                settled.append(state)
                edge += [(state, s) for s in sorted(self.next[state])]
        self.states = len(settled)

    def mean_log_likelihood(self, text: str, symbol_of: Callable[[str], str]) -> float:
        """Mean log probability of the symbols of ``text``; unknown continuations restart from the first state."""
        state, total = 0, 0.0
        for character in text:
            symbol = symbol_of(character)
            uses = self.uses[state]
            total += math.log((uses.get(symbol, 0) + SMOOTHING)
                              / (self._visits(state) + SMOOTHING * (self.symbols + 1)))
            state = self.next[state].get(symbol, 0)
        return total / max(1, len(text))
