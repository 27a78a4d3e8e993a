"""Automata that find terms, inflected or misspelled, in whole batches of text.

The terms form a trie. Its product with the Levenshtein automaton for one edit
is made deterministic, so each letter of a word costs one table lookup, and all
words of a batch advance together. Long lists of terms are spread over several
automata, because the states of one grow faster than its terms.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

import numpy as np

DEAD, FUZZY, EXACT = 0, 1, 2
FOUND, NEAR = -1, -2  # in place of a node of the trie: a term was found, or one with an edit
CODE_POINTS = 0x110000
# Characters of words; marks, digits and all kinds of spaces and dashes separate words.
LETTER = np.fromiter((char.isalnum() and not char.isdecimal() for char in map(chr, range(CODE_POINTS))), bool, CODE_POINTS)


def characters(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class TermAutomaton:
    """Recognises words that start with a term, or with a term that has one edit.

    A word with a term as its beginning is ``EXACT`` whatever its ending is. If
    one inserted, missing or other letter separates its beginning from a term of
    at least ``fuzzy_from`` letters, it is ``FUZZY``, whatever its ending is.
    Terms in ``exact`` are found without edits only.
    """

    def __init__(self, terms: Iterable[str], fuzzy_from: int = 5, exact: Collection[str] = ()) -> None:
        self.terms = sorted({term.lower() for term in terms if term})
        nodes: list[dict[int, int]] = [{}]
        complete: dict[int, int] = {}
        for term in self.terms:
            at = 0
            for letter in map(ord, term):
                if letter not in nodes[at]:
                    nodes[at][letter] = len(nodes)
                    nodes.append({})
                at = nodes[at][letter]
            complete[at] = 0 if term in exact else len(term)
        letters = dict(enumerate(sorted({letter for node in nodes for letter in node}), 1))
        self.classes = np.zeros(max(letters.values(), default=0) + 2, np.int32)  # letters that no term holds behave alike
        for number, letter in letters.items():
            self.classes[letter] = number

        def closed(state: set[tuple[int, int]]) -> frozenset:
            """Add the states reached by a letter missing from the word; once a term with an edit is found, drop others."""
            missing = {(child, 1) for node, edits in state if edits == 0 for child in nodes[node].values()}
            if any(edits == 1 and (node == NEAR or complete.get(node, 0) >= fuzzy_from) for node, edits in state | missing):
                return frozenset({(node, edits) for node, edits in state if edits == 0} | {(NEAR, 1)})
            return frozenset({(node, edits) for node, edits in state | missing
                              if edits == 0 or (node, 0) not in state})

        found = frozenset({(FOUND, 0)})
        start = closed({(0, 0)})
        numbers, waiting, rows = {frozenset(): DEAD, found: 1, start: 2}, [start], {}
        width = len(letters) + 1
        rows[DEAD], rows[1] = [DEAD] * width, [1] * width
        while waiting:
            state = waiting.pop()
            row = []
            for number in range(width):
                letter, after = letters.get(number), set()
                for node, edits in state:
                    if node == NEAR:
                        after.add((NEAR, 1))
                        continue
                    if letter in nodes[node]:
                        after.add((nodes[node][letter], edits))
                    if edits == 0:
                        after.add((node, 1))
                        after |= {(child, 1) for child in nodes[node].values()}
                after = found if any(edits == 0 and node in complete for node, edits in after) else closed(after)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    waiting.append(after)
                row.append(numbers[after])
            rows[numbers[state]] = row
        self.next = np.array([rows[number] for number in range(len(rows))], np.int32)
        self.result = np.zeros(len(rows), np.int8)
        for state, number in numbers.items():
            if (NEAR, 1) in state:
                self.result[number] = FUZZY
        self.result[1] = EXACT

    def words(self, buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each run of letters in lower-case characters, and what the automaton says of it."""
        inside = np.zeros(len(buffer) + 2, bool)
        inside[1:-1] = LETTER[buffer]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        said = np.zeros(len(starts), np.int8)
        active, at = np.arange(len(starts)), starts.copy()
        state = np.full(len(starts), 2, np.int32)
        coded = self.classes[np.minimum(buffer, np.uint32(len(self.classes) - 1))]
        while len(active):
            state = self.next[state, coded[at]]
            at += 1
            over = (at == ends[active]) | (state == 1)
            said[active[over]] = self.result[state[over]]
            stay = ~over & (state != DEAD)
            active, at, state = active[stay], at[stay], state[stay]
        return starts, said


class TermAutomata:
    """Automata of at most ``each`` terms that answer as one."""

    def __init__(self, terms: Iterable[str], each: int = 200, exact: Collection[str] = ()) -> None:
        self.terms = sorted({term.lower() for term in terms if term})
        self.parts = [TermAutomaton(self.terms[at:at + each], exact=exact) for at in range(0, max(len(self.terms), 1), each)]

    def words(self, buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each run of letters in lower-case characters, and the best that any automaton says of it."""
        found = [part.words(buffer) for part in self.parts]
        return found[0][0], np.maximum.reduce([said for _, said in found])
