"""A generalised suffix automaton: a compact automaton that recognises every substring of a set of sequences.

Each state represents the substrings that share the same end positions. These are the suffixes of the state's longest
substring that are longer than any substring of its suffix link (Blumer et al., 1987). There are fewer than twice as
many states as input symbols.
"""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Stores each state's transitions (``moves``), maximum substring length (``longest``) and suffix link (``links``)."""

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.longest, self.links = [0], [-1]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._append(state, symbol)

    def _new_state(
        self, max_length: int, link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.links.append(link)
        return len(self.links) - 1

    def _solid_move(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.longest[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _append(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._solid_move(state, symbol)
        new_state = self._new_state(self.longest[state] + 1, ROOT, {})
        while state >= ROOT and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._solid_move(state, symbol)
        return new_state

    def stream(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol, in linear time."""
        transitions = self.moves
        max_lengths = self.longest
        links = self.links
        state = length = ROOT
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            state = transitions[state].get(symbol, ROOT)
            length += state != ROOT
            yield state, length

    def window_states(self, sequence: Iterable[int], width: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``width`` symbols in a sequence the automaton was built from."""
        state = ROOT
        for count, symbol in enumerate(sequence, start=1):
            state = self.moves[state][symbol]
            while self.longest[self.links[state]] >= width:
                state = self.links[state]
            if count >= width:
                yield state

    def shortest_first(self) -> list[int]:
        """Return the non-root states in topological order, each after its suffix link."""
        return sorted(range(1, len(self.links)), key=self.longest.__getitem__)
