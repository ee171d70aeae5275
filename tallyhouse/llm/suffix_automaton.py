"""A generalised suffix automaton that recognises every token substring of a set of templates."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions, listed in ``ends[state]`` as (template, end)."""

    def __init__(self, templates: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for tokens in templates:
            state = 0
            for token in tokens:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        self.completed: list[list[int]] = [[] for _ in self.moves]
        for template_idx, tokens in enumerate(templates):
            for end, state in self.matching_statistics(tokens):
                self.ends[state].append((template_idx, end))
                if end == len(tokens):
                    self.completed[state].append(template_idx)
        states_by_length = sorted(
            range(1, len(self.moves)), key=self.lengths.__getitem__
        )
        for state in states_by_length:
            self.completed[state] += self.completed[self.links[state]]
        for state in reversed(states_by_length):
            self.ends[self.links[state]] += self.ends[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest template substring ending at each token.

        A template in ``completed[state]`` ends at that token if it is no longer than the match.
        """
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield length, state

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._solid_target(last_state, token)
        new_state = self._add({}, 0, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the target of the ``token`` transition, cloning it first if it also represents longer substrings."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
