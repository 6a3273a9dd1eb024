"""A weighted backoff automaton over the n-grams of some texts.

Its states are contexts: the empty one, one word, or two words.  A word that
was seen in a context has an arc there, with its log-probability and the state
that it leads to.  A word that was not takes the context's failure arc, which
costs the context's backoff weight and leads to the context without its first
word, where the word is looked up again.  A text's score is the sum of the
weights on its way through the automaton, from left to right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PART = 512
"""Texts are walked side by side in parts of so many words; a part starts in the state that its text has there."""

ROOT = 0


@dataclass
class BackoffAutomaton:
    """States are numbered; ``arcs`` holds ``state * words + word`` for each arc, in ascending order."""

    words: int
    arcs: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failures: np.ndarray
    penalties: np.ndarray
    unseen: float

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one word each, and the log-probabilities of the words."""
        total, reached = np.zeros(len(states)), np.full(len(states), ROOT)
        rest, here = np.arange(len(states)), states
        while len(rest):
            arc = here * self.words + words[rest]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            found = self.arcs[at] == arc
            hit, at = rest[found], at[found]
            total[hit] += self.weights[at]
            reached[hit] = self.targets[at]
            rest, here = rest[~found], here[~found]
            total[rest[here == ROOT]] += self.unseen
            rest, here = rest[here != ROOT], here[here != ROOT]
            total[rest] += self.penalties[here]
            here = self.failures[here]
        return reached, total

    def walk(self, words: np.ndarray, sizes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """The log-probability of each text; texts lie end to end in ``words``.

        ``contexts`` is the state after each word, read only where a long text
        is cut into parts.
        """
        starts = np.cumsum(sizes) - sizes
        parts = -(-sizes // PART)
        text = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = starts[text] + number * PART
        length = np.minimum(sizes[text] - number * PART, PART)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        states = np.where(number[order] > 0, contexts[np.maximum(start - 1, 0)], ROOT)
        scores = np.zeros(len(start))
        for at in range(int(length[0]) if len(length) else 0):
            walking = int(np.searchsorted(-length, -at, "left"))  # parts with a word left
            states, weight = self.step(states[:walking], words[start[:walking] + at])
            scores[:walking] += weight
        return np.bincount(text[order], weights=scores, minlength=len(sizes))
