"""A word-level suffix automaton that tracks the first document containing each passage."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Passage terminator. Words never contain a space, so a match cannot span two passages.
_BOUNDARY = b" "


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions, suffix link, longest string length and first document id.

    There are fewer than two states per word (Blumer et al., "The smallest automaton recognizing the
    subwords of a text", 1985).
    """

    moves: list[dict[bytes, int]]
    link: list[int]
    depth: list[int]
    first_doc: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> "SuffixAutomaton":
        """Build the automaton from ``(doc_id, text)`` pairs sorted by ascending ``doc_id``."""
        transitions = [{}]
        suffix_link = [-1]
        depth = [0]
        first_doc = [0]
        last = 0
        for doc_id, text in passages:
            for word in (*text.split(), _BOUNDARY):
                state, last = last, len(transitions)
                transitions.append({})
                suffix_link.append(0)
                depth.append(depth[state] + 1)
                first_doc.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = suffix_link[state]
                if state < 0:
                    continue
                if depth[target] == depth[state] + 1:
                    suffix_link[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_link.append(suffix_link[target])
                depth.append(depth[state] + 1)
                first_doc.append(first_doc[target])
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_link[state]
        return cls(transitions, suffix_link, depth, first_doc)

    def matching_statistics(
        self, words: Sequence[bytes], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among earlier documents."""
        transitions, suffix_link, depth, first_doc = self
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc[target] < before_doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = suffix_link[state]
                length = depth[state]
            yield length

    def matching_spans(
        self, words: Sequence[bytes], before_doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the merged ``[start, stop)`` spans of matches at least ``min_words`` words long."""
        spans: list[list[int]] = []
        for stop, length in enumerate(
            self.matching_statistics(words, before_doc_id), 1
        ):
            if length < min_words:
                continue
            if spans and stop - length <= spans[-1][1]:
                spans[-1][1] = stop
            else:
                spans.append([stop - length, stop])
        return spans
