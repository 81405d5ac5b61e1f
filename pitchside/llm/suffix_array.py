"""Suffix arrays by induced sorting, a bucket at a time.

Suffixes are classified by whether they are larger (L) or smaller (S) than the next
one. The leftmost S suffix of each stretch is sorted first: the substrings between
them get names in order, and pairs of names get names again until all differ. All
other suffixes follow in one sweep up and one down over the buckets of first
letters, each suffix being placed when the one after it is read.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def _is_small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the empty one at the end is the smallest."""
    differs = np.append(text[:-1] != text[1:], True)
    decided = np.minimum.accumulate(np.where(differs, np.arange(len(text)), len(text))[::-1])[::-1]
    return np.append(text[:-1] < text[1:], False)[decided]


def _by_letter(text: np.ndarray, suffixes: np.ndarray) -> list[np.ndarray]:
    """Suffixes by first letter, each list in the given order."""
    letters = text[suffixes]
    order = np.argsort(letters, kind="stable")
    return np.split(suffixes[order], np.searchsorted(letters[order], np.arange(1, 256)))


def _sweep(text: np.ndarray, wanted: np.ndarray, known: list[np.ndarray], letters: Iterable[int],
           first: np.ndarray) -> list[np.ndarray]:
    """Place the ``wanted`` suffixes by reading buckets in the order of ``letters``.

    ``known`` has each bucket's sorted suffixes of the other type, which are read
    after its wanted ones. Everything is in reading order, the result too.
    """
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    nothing = np.empty(0, np.int64)

    def read(suffixes: np.ndarray, letter: int) -> np.ndarray:
        """Place the suffixes before those read; returns the ones that fall into the bucket being read."""
        before = suffixes[suffixes > 0] - 1
        before = before[wanted[before]]
        same = nothing
        if len(before):
            order = np.argsort(text[before], kind="stable")
            before = before[order]
            for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
                if text[part[0]] == letter:
                    same = part
                else:
                    placed[text[part[0]]].append(part)
        return same

    if len(first):
        placed[text[first[0]]].append(first)
    out = [nothing] * 256
    for letter in letters:
        done, wave = [], np.concatenate(placed[letter] or [nothing])
        while len(wave):
            done.append(wave)
            wave = read(wave, letter)
        out[letter] = np.concatenate(done or [nothing])
        read(known[letter], letter)
    return out


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """All L and all S suffixes by first letter, in order, from the sorted leftmost S suffixes."""
    large = _sweep(text, ~small, _by_letter(text, seeds), range(256), np.array([len(text) - 1]))
    down = _sweep(text, small, [part[::-1] for part in large], range(255, -1, -1), np.empty(0, np.int64))
    return large, [part[::-1] for part in down]


def _name(text: np.ndarray, starts: np.ndarray, in_order: np.ndarray) -> np.ndarray:
    """A number for each substring from one of ``starts`` to the next, both included: equal and in order as they are."""
    length = np.zeros(len(text), np.int64)
    length[starts[:-1]] = np.diff(starts) + 1  # the last one reaches the end, as no other does
    a, b = in_order[:-1], in_order[1:]
    equal = (length[a] == length[b]) & (length[a] > 0)
    open_, at = np.flatnonzero(equal), 0
    while len(open_):
        same = text[a[open_] + at] == text[b[open_] + at]
        equal[open_[~same]] = False
        at += 1
        open_ = open_[same]
        open_ = open_[length[a[open_]] > at]
    names = np.zeros(len(text), np.int64)
    names[in_order] = np.concatenate(([0], np.cumsum(~equal)))
    return names[starts]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an array of bytes, in the order of the suffixes."""
    if len(text) < 2:
        return np.arange(len(text))
    small = _is_small(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost):
        _, by_substring = _induce(text, small, leftmost)
        in_order = np.concatenate(by_substring)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        rank, reach, count = _name(text, leftmost, in_order[is_leftmost[in_order]]), 1, len(leftmost)
        while rank.max() + 1 < count:  # name pairs of neighbouring names
            pair = rank * (count + 1)
            pair[:-reach] += rank[reach:] + 1
            rank = np.unique(pair, return_inverse=True)[1]
            reach *= 2
        leftmost = leftmost[np.argsort(rank)]
    large, small_ones = _induce(text, small, leftmost)
    return np.concatenate([part for pair in zip(large, small_ones) for part in pair])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """For each position of the text, what its suffix shares with the one before it in order, up to ``limit``.

    Values lie in text order. Eight bytes are compared at a time.
    """
    before = np.full(len(text), -1)
    before[suffixes[1:]] = suffixes[:-1]
    padded = np.concatenate([text, np.zeros(limit + 16, np.uint8)])
    words = np.ndarray(len(padded) - 7, "<u8", padded.data, 0, (1,))
    shared = np.zeros(len(text), np.int64)
    open_ = np.flatnonzero(before >= 0)
    for at in range(0, limit, 8):
        differ = words[open_ + at] ^ words[before[open_] + at]
        shared[open_] += np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) // 8)
        open_ = open_[differ == 0]
    rest = len(text) - np.maximum(np.arange(len(text)), before)
    return np.minimum(np.minimum(shared, rest), limit)
