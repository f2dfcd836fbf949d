"""Probabilistic automata learned from sample strings.

The strings form a prefix tree whose states count how often they are passed and
left.  States whose counts could come from one distribution, and whose followers'
could too, are merged, which turns repeated structure into loops.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field


@dataclass
class Automaton:
    """States are numbers, 0 the first; ``follow[state][symbol]`` is the next state, ``passed`` and ``left`` are counts."""

    follow: list[dict[str, int]] = field(default_factory=lambda: [{}])
    taken: list[dict[str, int]] = field(default_factory=lambda: [defaultdict(int)])
    passed: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])

    def add(self, word: str) -> None:
        state = 0
        self.passed[0] += 1
        for symbol in word:
            if symbol not in self.follow[state]:
                self.follow[state][symbol] = len(self.follow)
                self.follow.append({})
                self.taken.append(defaultdict(int))
                self.passed.append(0)
                self.left.append(0)
            self.taken[state][symbol] += 1
            state = self.follow[state][symbol]
            self.passed[state] += 1
        self.left[state] += 1

    def alike(self, a: int, b: int, bound: float) -> bool:
        """Whether two states and all that follow both could have one distribution, by Hoeffding's bound."""
        open_pairs = [(a, b)]
        while open_pairs:
            a, b = open_pairs.pop()
            n, m = self.passed[a], self.passed[b]
            most = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.left[a] / n - self.left[b] / m) > most:
                return False
            for symbol in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(symbol, 0) / n - self.taken[b].get(symbol, 0) / m) > most:
                    return False
                if symbol in self.follow[a] and symbol in self.follow[b]:
                    open_pairs.append((self.follow[a][symbol], self.follow[b][symbol]))
        return True

    def fold(self, into: int, state: int) -> None:
        """Add a state of the tree, and what follows it, to another state."""
        open_pairs = [(into, state)]
        while open_pairs:
            into, state = open_pairs.pop()
            self.passed[into] += self.passed[state]
            self.left[into] += self.left[state]
            for symbol, after in self.follow[state].items():
                self.taken[into][symbol] += self.taken[state][symbol]
                if symbol in self.follow[into]:
                    open_pairs.append((self.follow[into][symbol], after))
                else:
                    self.follow[into][symbol] = after

    def likelihood(self, word: str, symbols: int) -> float:
        """Log2 probability of a word, with a little room for any of ``symbols`` that a state has not seen."""
        state, total = 0, 0.0
        for symbol in word:
            total += math.log2((self.taken[state].get(symbol, 0) + 0.1) / (self.passed[state] + 0.1 * symbols))
            state = self.follow[state].get(symbol, 0)
        return total


def infer(words: list[str], confidence: float = 0.05) -> Automaton:
    """The automaton of a sample, with states merged wherever they don't differ at this confidence."""
    automaton, bound = Automaton(), math.sqrt(0.5 * math.log(2 / confidence))
    for word in words:
        automaton.add(word)
    settled = [0]
    while True:
        known = set(settled)
        fringe = [(s, symbol, after) for s in settled for symbol, after in automaton.follow[s].items() if after not in known]
        if not fringe:
            return automaton
        source, symbol, state = max(fringe, key=lambda x: (automaton.passed[x[2]], -x[2]))
        for old in settled:
            if automaton.alike(old, state, bound):
                automaton.follow[source][symbol] = old
                automaton.fold(old, state)
                break
        else:
            settled.append(state)
