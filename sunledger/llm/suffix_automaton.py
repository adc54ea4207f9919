"""A generalized suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings with the same end positions.

    ``ends[state]`` lists those positions (the endpos set) as ``(sequence index, exclusive end)``.
    ``wholes[state]`` lists the sequences that are suffixes of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.longest = [0]
        prefixes = []
        for seq_idx, sequence in enumerate(sequences):
            state = ROOT_STATE
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (seq_idx, end)))

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, position in prefixes:
            while state != ROOT_STATE:
                self.ends[state].append(position)
                state = self.links[state]

        self.wholes: list[list[int]] = [[] for _ in self.moves]
        for state, (seq_idx, end) in prefixes:
            if end == len(sequences[seq_idx]):
                self.wholes[state].append(seq_idx)
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            self.wholes[state] += self.wholes[self.links[state]]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state, length = ROOT_STATE, 0
        for token in tokens:
            while state != ROOT_STATE and token not in self.moves[state]:
                state = self.links[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, ROOT_STATE, self.longest[last] + 1)
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is ``state``'s plus ``token``; clone if needed."""
        target = self.moves[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
