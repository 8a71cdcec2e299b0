"""A generalised suffix automaton over words (Blumer et al., 1987)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram of the given items, in space linear in their total length.

    Each item is ``(item_id, words, ngram_size)``, where ``ngram_size`` is the number of consecutive
    words required for a match.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[Hashable], int]]):
        self._moves: list[dict] = [{}]
        self._links, self._longest = [-1], [0]
        for _, words, _ in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._windows = self._windows_by_state(items)

    def matches(self, words: Iterable[Hashable]) -> Iterator[tuple[int, int, set]]:
        """Yield ``(start, end, item_ids)`` for each match in a stream of words.

        The longest n-gram that ends at the current word and occurs in any item is tracked in
        amortised constant time per word.
        """
        transitions = self._moves
        links = self._links
        max_len = self._longest
        outputs = self._windows
        vocabulary = transitions[_ROOT]
        state = _ROOT
        length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = _ROOT
                continue
            while word not in transitions[state]:
                state = links[state]
                length = max_len[state]
            state = transitions[state][word]
            length = length + 1
            if outputs[state]:
                for ngram_size, item_ids in outputs[state]:
                    if ngram_size <= length:
                        yield end - ngram_size, end, item_ids

    def _extend(self, last: int, word: Hashable) -> int:
        """Return the state for ``last`` extended by ``word``, creating it if needed."""
        if word in self._moves[last]:
            return self._solid_target(last, word)
        new_state = self._add({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._solid_target(last, word)
        return new_state

    def _solid_target(self, source: int, word: Hashable) -> int:
        """Return the target of ``word`` from ``source``, cloned if it also holds longer n-grams."""
        target = self._moves[source][word]
        length = self._longest[source] + 1
        if self._longest[target] == length:
            return target
        clone = self._add(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while source >= 0 and self._moves[source][word] == target:
            self._moves[source][word] = clone
            source = self._links[source]
        return clone

    def _add(self, transitions: dict, suffix_link: int, max_len: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_len)
        return len(self._moves) - 1

    def _windows_by_state(
        self, items: Sequence[tuple]
    ) -> list[tuple[tuple[int, set], ...]]:
        """Return, per state, the ``(ngram_size, item_ids)`` of every match that can end there."""
        direct_outputs: dict[int, dict[int, set]] = {}
        for item_id, words, ngram_size in items:
            state = _ROOT
            for end, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._longest[self._links[state]] >= ngram_size:
                    state = self._links[state]
                if end >= ngram_size:
                    direct_outputs.setdefault(state, {}).setdefault(
                        ngram_size, set()
                    ).add(item_id)

        outputs: list[tuple] = [()] * len(self._moves)
        for state in sorted(range(1, len(outputs)), key=self._longest.__getitem__):
            outputs[state] = outputs[self._links[state]] + tuple(
                direct_outputs.pop(state, {}).items()
            )
        return outputs
