"""Fuzzy matching of words against a lexicon.

Terms are stored in a trie. Its intersection with the Levenshtein automaton has one state per trie
node and edit count (Schulz and Mihov, "Fast string correction with Levenshtein automata", 2002).
The DFA over sets of these states is built lazily and cached, so after a short warm-up matching
costs one table lookup per character, and most words are rejected within three or four characters.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

# A term with this suffix is a stem and matches any word that starts with it.
STEM_WILDCARD = "*"

EXACT, MISSPELT, NEAR_STEM = range(3)
MAX_TRANSITIONS = 500_000

# Digits and symbols commonly substituted for letters. These substitutions do not count as edits.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")


@dataclass(eq=False)
class _TrieNode:
    children: dict = field(default_factory=dict)
    # Maximum edit distance for any term in this subtree (budget) and the term ending here (allowed).
    budget: int = 0
    allowed: int = -1
    is_tail: bool = False


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for short terms and stems, to avoid false positives."""
    length = len(term.removesuffix(STEM_WILDCARD))
    return (
        int(length >= 6)
        if term.endswith(STEM_WILDCARD)
        else (length >= 5) + (length >= 9)
    )


class FuzzyLexicon:
    """Matches lower-case terms within their ``allowed_edits``. The first letter must match."""

    def __init__(self, terms: Iterable[str]):
        self.root = _TrieNode()
        for term in terms:
            node, max_edits = self.root, allowed_edits(term)
            for char in term.removesuffix(STEM_WILDCARD).translate(LEETSPEAK_TABLE):
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(node.budget, max_edits)
            if term.endswith(STEM_WILDCARD):
                node = node.children.setdefault(
                    "", _TrieNode(budget=max_edits, is_tail=True)
                )
            node.allowed = max(node.allowed, max_edits)
        self._forget()

    def match(self, word: str) -> int | None:
        """Return the closest match type (``EXACT``, ``MISSPELT``, ``NEAR_STEM``) or ``None``."""
        if self.known_transitions > MAX_TRANSITIONS:
            self._forget()
        state = 1
        for char in word:
            next_state = self.transitions[state].get(char)
            if next_state is None:
                next_state = self._number(self._step(self.states[state], char))
                self.transitions[state][char] = next_state
                self.known_transitions += 1
            if not (state := next_state):
                return None
        return self.verdicts[state]

    def _forget(self) -> None:
        self.numbers, self.states, self.transitions, self.verdicts = {}, [], [], []
        self.known_transitions = 0
        self._number({})
        self._number({self.root: 0})

    def _number(self, state: dict) -> int:
        key = frozenset(state.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(state)
            self.transitions.append({})
            match_types = [
                EXACT if not edits else NEAR_STEM if node.is_tail else MISSPELT
                for node, edits in state.items()
                if edits <= node.allowed
            ]
            self.verdicts.append(min(match_types, default=None))
        return self.numbers[key]

    def _step(self, state: dict, char: str) -> dict:
        """Return the minimum edit count for each node reachable after consuming ``char``."""
        char = char.translate(LEETSPEAK_TABLE)
        next_state = {}

        def relax(node: _TrieNode, edits: int) -> None:
            if edits <= node.budget and edits < next_state.get(node, edits + 1):
                next_state[node] = edits
                for skipped, child in node.children.items():
                    relax(child, edits + len(skipped))

        for node, edits in state.items():
            if node is not self.root:
                relax(node, edits + (not node.is_tail))
            for expected, child in node.children.items():
                if expected == char or (expected and node is not self.root):
                    relax(child, edits + (expected != char))
        return next_state
