"""Occurrences of recurring phrases, located by Aho-Corasick automata.

Phrases that hashes confirm as recurring are compiled into an automaton whose letters are words. All text then streams
through it once, and every place where a phrase stands comes out. Small automata stay in the processor's cache, so callers
bring text in shards that share few phrases.
"""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np

#: Phrases of one automaton. Their words must fit the letters of Unicode.
PHRASES = 50_000
_OTHER, _END, _FIRST = 1, 2, 3
_SURROGATES = range(0xD800, 0xE000)


def recurring(hashes: np.ndarray) -> np.ndarray:
    """One place of every hash that occurs more than once."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    return order[:-1][same & ~np.append(False, same[:-1])] if len(order) > 1 else order[:0]


def _letters(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """A letter for each word: its own if it is among the sorted `known` ones, else one that no phrase has."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    letters = at.astype(np.uint32) + np.uint32(_FIRST)
    letters[letters >= _SURROGATES.start] += np.uint32(len(_SURROGATES))
    return np.where(known[at] == words, letters, np.uint32(_OTHER))


def _text(letters: np.ndarray) -> str:
    return letters.astype("<u4").tobytes().decode("utf-32-le")


def located(words: np.ndarray, ends: np.ndarray, phrases: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of `width` words stand in `words`, a number of texts that end at `ends`.

    `phrases` holds one place of each phrase. Returns the starts of all occurrences and the number of the phrase
    at each; none reaches from one text into the next.
    """
    starts, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(phrases), PHRASES):
        some = phrases[first:first + PHRASES]
        known = np.unique(words[some[:, None] + np.arange(width)])
        letters = _letters(words, known)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        own = _text(letters)
        for number, at in enumerate(some.tolist()):
            automaton.add_word(own[at:at + width], number)
        automaton.make_automaton()
        found = np.fromiter(chain.from_iterable(automaton.iter(_text(np.insert(letters, ends, _END)))), np.int64).reshape(-1, 2)
        last = found[:, 0] - np.searchsorted(ends + np.arange(len(ends)), found[:, 0])  # without the marks between texts
        starts.append(last - width + 1)
        numbers.append(found[:, 1] + first)
    return np.concatenate(starts), np.concatenate(numbers)
