"""A word-level suffix automaton that tracks the first occurrence of each word sequence (Blumer et al., 1985)."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import compress, count
from operator import ne

Passage = tuple[int, int, list[bytes]]

_WORDS_PER_STRIDE = 256


class SuffixAutomaton:
    """An index of all contiguous word sequences in the given ``(doc_id, start, words)`` passages, taken in order.

    For n words there are at most 2n states and 3n edges. Only matches of at least ``min_words`` words are reported.
    """

    def __init__(self, passages: Iterable[Passage], min_words: int):
        self._min_words = min_words
        self._text = []
        self._offsets = []
        self._origins = []
        # Per state: outgoing edges, suffix link, longest sequence length, and end position of the first occurrence.
        self._edges = [{}]
        self._link = [-1]
        self._length = [0]
        self._first_end = [-1]
        # The state for each prefix of the text, indexed by prefix length.
        self._spine = [0]
        self._own_matches = {}
        for doc_id, start, words in passages:
            if (doc_id, start) not in self._own_matches:
                self._offsets.append(len(self._text))
                self._origins.append((doc_id, start))
                # Append the passage number as a unique sentinel, so matches cannot cross passage boundaries.
                self._own_matches[doc_id, start] = self._extend(
                    [*words, len(self._origins)]
                )

    def maximal_matches(
        self, doc_id: int, start: int, words: list[bytes]
    ) -> list[tuple[int, int]]:
        """Return the index ranges of a passage's maximal matches with earlier text, in order. Ranges may overlap."""
        if (doc_id, start) in self._own_matches:
            return self._own_matches[doc_id, start]
        matches = self._matching_statistics(doc_id, start, words)
        return [
            (end - length, end) for end, length in matches if length >= self._min_words
        ]

    def _matching_statistics(
        self, doc_id: int, start: int, words: list[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Track the longest match with earlier text ending at each word; yield ``(end, length)`` at local maxima."""
        state = 0
        match_length = 0
        index = 0
        was_extended = False
        while index < len(words):
            next_state = self._edges[state].get(words[index])
            if next_state is None or self._place(self._first_end[next_state]) >= (
                doc_id,
                start + index,
            ):
                if was_extended:
                    yield index, match_length
                if state == 0:
                    index += 1
                state = max(self._link[state], 0)
                match_length = self._length[state]
                was_extended = False
                continue
            state = next_state
            match_length = match_length + 1
            index = index + 1
            was_extended = True
            if self._spine[position := self._length[state]] == state:
                # Fast path: edges between prefix states follow the indexed text, so compare words in chunks.
                query_chunk = words[index : index + _WORDS_PER_STRIDE]
                reference_chunk = self._text[position : position + _WORDS_PER_STRIDE]
                common_length = next(
                    compress(count(), map(ne, query_chunk, reference_chunk)),
                    len(query_chunk),
                )
                state = self._spine[position + common_length]
                match_length = match_length + common_length
                index = index + common_length
        yield index, match_length

    def _place(self, position: int) -> tuple[int, int]:
        """Map a position in the indexed text to its document ID and word offset."""
        passage_index = bisect_right(self._offsets, position) - 1
        doc_id, start = self._origins[passage_index]
        return doc_id, start + position - self._offsets[passage_index]

    def _extend(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Add words to the automaton and return their matches with earlier text, found during construction."""
        edges = self._edges
        link = self._link
        length = self._length
        first_end = self._first_end
        prefix_states = self._spine
        offset = len(self._text)
        last = prefix_states[-1]
        min_words = self._min_words
        match_ends = {}
        self._text += words
        for position, word in enumerate(words, offset):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            length.append(position + 1)
            first_end.append(position)
            prefix_states.append(last)
            while (
                state >= 0
                and (next_state := edges[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            match_length = length[state] + 1
            if match_length >= min_words:
                match_ends[position + 1 - offset - match_length] = position + 1 - offset
            if length[next_state] == match_length:
                link[last] = next_state
                continue
            clone = len(edges)
            edges.append(edges[next_state].copy())
            link.append(link[next_state])
            length.append(match_length)
            first_end.append(first_end[next_state])
            link[next_state] = link[last] = clone
            while state >= 0 and edges[state][word] == next_state:
                edges[state][word] = clone
                state = link[state]
        return list(match_ends.items())
