"""Fuzzy matching of lexicon terms against words that may be misspelled or obfuscated."""

from collections.abc import Collection, Mapping

import regex

STEM_WILDCARD = "*"
EDIT_DISCOUNT = 0.5

# Minimum term lengths for allowing one and two edits, respectively.
_EDIT_LENGTH_THRESHOLDS = (5, 9)
# Leetspeak digits and symbols that substitute for letters, as in "1d10t".
_LOOKALIKES = str.maketrans("013457@$", "oieastas")
_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}@$]+(?:[*!][\p{L}\p{M}\p{N}@$]+)*")
_START, _DEAD = 0, 1


def normalize_token(token: str) -> list[str]:
    """Split a token into lowercase words, stripping punctuation and mapping look-alike characters to letters."""
    token = token.lower()
    if token.isalpha():
        return [token]
    return [
        word.translate(_LOOKALIKES)
        for word in _WORD_PATTERN.findall(token)
        if not word.isdigit()
    ]


class Lexicon:
    """A trie of weighted terms, intersected with Levenshtein automata.

    Each state is the set of trie nodes reachable from the input so far, each with its minimum edit distance. States
    and transitions are built lazily. Once they are cached, matching a word costs one lookup per character regardless
    of lexicon size, and most words reach the dead state within a few characters.

    A term ending in `STEM_WILDCARD` matches any word with that exact prefix. `harmless` is an allowlist of words
    that never match.
    """

    def __init__(self, weights: Mapping[str, float], harmless: Collection[str] = ()):
        self.weights = dict(weights)
        self.harmless = frozenset(harmless)
        self._children: list[dict[str, int]] = [{}]
        self._edits_below = [0]
        self._words: dict[int, tuple[float, int]] = {}
        self._stems: dict[int, float] = {}
        for term, weight in self.weights.items():
            self._insert(term, weight)

        self._numbers: dict[frozenset, int] = {}
        self._states: list[tuple[dict[int, int], float, float]] = []
        self._moves: list[dict[str, int]] = []
        self._state({0: 0})
        self._state({})

    def weigh(self, word: str) -> float:
        """Return the weight of the best matching term, discounted per edit, or 0 if no term matches."""
        state, best_weight = _START, 0.0
        for char in word:
            transitions = self._moves[state]
            if char not in transitions:
                transitions[char] = self._step(state, char)
            if (state := transitions[char]) == _DEAD:
                break
            best_weight = self._states[state][2] or best_weight
        best_weight = max(best_weight, self._states[state][1])
        return 0.0 if best_weight and word in self.harmless else best_weight

    def _insert(self, term: str, weight: float) -> None:
        is_stem = term.endswith(STEM_WILDCARD)
        max_edits = (
            0
            if is_stem
            else sum(len(term) >= length for length in _EDIT_LENGTH_THRESHOLDS)
        )
        node = 0
        self._edits_below[0] = max(self._edits_below[0], max_edits)
        for char in term.removesuffix(STEM_WILDCARD):
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._edits_below.append(0)
            self._edits_below[node] = max(self._edits_below[node], max_edits)
        if is_stem:
            self._stems[node] = weight
        else:
            self._words[node] = weight, max_edits

    def _step(self, state: int, char: str) -> int:
        """Return the next state after consuming `char` as an insertion, an exact match or a substitution."""
        costs: dict[int, int] = {}
        for node, edits in self._states[state][0].items():
            self._reach(costs, node, edits + 1)
            for expected, child in self._children[node].items():
                self._reach(costs, child, edits + (expected != char))
        return self._state(costs)

    def _reach(self, costs: dict[int, int], node: int, edits: int) -> bool:
        if improved := edits < costs.get(node, self._edits_below[node] + 1):
            costs[node] = edits
        return improved

    def _state(self, costs: dict[int, int]) -> int:
        """Extend the per-node edit `costs` with nodes reachable by deletions and return the resulting state's id."""
        pending = list(costs)
        while pending:
            node = pending.pop()
            if costs[node] < self._edits_below[node]:
                pending += [
                    child
                    for child in self._children[node].values()
                    if self._reach(costs, child, costs[node] + 1)
                ]
        state_id = self._numbers.setdefault(frozenset(costs.items()), len(self._states))
        if state_id == len(self._states):
            terminals = [
                (*self._words[node], edits)
                for node, edits in costs.items()
                if node in self._words
            ]
            word_weights = [
                weight * EDIT_DISCOUNT**edits
                for weight, limit, edits in terminals
                if edits <= limit
            ]
            stem_weights = [
                self._stems.get(node, 0.0) for node, edits in costs.items() if not edits
            ]
            self._states.append(
                (costs, max(word_weights, default=0.0), max(stem_weights, default=0.0))
            )
            self._moves.append({})
        return state_id
