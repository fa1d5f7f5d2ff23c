"""A generalized suffix automaton over the words of benchmark items (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from wordatlas.plans.layout import register_module_by_value

register_module_by_value(__name__)


@dataclass
class SuffixAutomaton:
    """Accepts every word n-gram that occurs in any item. State 0 is the empty sequence.

    A state represents the n-grams with the same end positions. ``moves`` holds its transitions,
    ``length`` the word count of its longest n-gram, and ``link`` its suffix link. ``windows`` maps
    a state and length to the items that have that n-gram as a window. ``marked`` is the nearest
    state with a window along the suffix links, starting from the state itself.
    """

    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    windows: dict[int, dict[int, set[int]]] = field(default_factory=dict)
    marked: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, items: Sequence[Sequence[int]], window_size: int) -> "SuffixAutomaton":
        """Build an automaton with windows of ``window_size`` words, or all of a shorter item."""
        automaton = cls()
        for item in items:
            state = 0
            for word in item:
                state = automaton._extend(state, word)
        automaton._mark_windows(items, window_size)
        return automaton

    def longest_matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        moves = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for word in words:
            while state and word not in moves[state]:
                state = link[state]
                match_length = length[state]
            state = moves[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of each window that is a suffix of the match."""
        state = self.marked[state]
        while state:
            yield from (
                (state, size) for size in self.windows[state] if size <= match_length
            )
            state = self.marked[self.link[state]]

    def _add_state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(moves)
        return len(self.moves) - 1

    def _extend(self, last_state: int, word: int) -> int:
        if word in self.moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state(self.length[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor on ``word`` that is exactly one word longer, cloning if needed."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _mark_windows(self, items: Sequence[Sequence[int]], window_size: int) -> None:
        for item_index, item in enumerate(items):
            size, state = min(window_size, len(item)), 0
            for position, word in enumerate(item, 1):
                state = self.moves[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if position >= size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(
                        item_index
                    )
        self.marked = [0] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__):
            self.marked[state] = (
                state if state in self.windows else self.marked[self.link[state]]
            )
