"""Finding repeated strings in a text by sorting its suffixes with a difference cover.

Of all positions those with remainder 1 or 2 modulo 3 are ranked first, by the
bytes that follow them. Any two positions reach two ranked ones after the same
number of steps (0, 1 or 2), so a few bytes and one rank settle how two suffixes
compare, however long they agree.
"""

from __future__ import annotations

import numpy as np

_PAD = 1024


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(_PAD, np.uint8)])
    return np.ndarray(len(padded) - 8, ">u8", padded, strides=(1,))


def cover_ranks(words: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Rank of each cover position by at least ``depth`` bytes from there; 0 elsewhere and beyond the end."""
    cover = np.arange(length)
    cover = cover[cover % 3 > 0]
    ranks = np.zeros(len(words) + 2 * depth, np.int64)
    key, known = words[cover].astype(np.uint64) >> np.uint64(16), 6
    while True:
        order = np.argsort(key)
        key = key[order]
        ranks[cover[order]] = np.cumsum(np.concatenate([[1], key[1:] != key[:-1]])) if len(key) else 0
        if known >= depth:
            return ranks
        key = (ranks[cover] << 32 | ranks[cover + known]).astype(np.uint64)
        known *= 2


def repeated_windows(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of the ``width``-byte strings at ``starts`` equal the one at another start."""
    words = _words(text)
    ranks = cover_ranks(words, len(text), width)
    remainder = starts % 3
    repeated = np.zeros(len(starts), bool)
    # Positions of two remainders meet the cover after the same number of steps.
    for steps, without in ((0, 0), (1, 2), (2, 1)):
        own = np.flatnonzero(remainder != without)
        at = starts[own]
        key = ranks[at + steps].astype(np.uint64)
        if steps:
            key |= words[at].astype(np.uint64) >> np.uint64(64 - 8 * steps) << np.uint64(40)
        own = own[np.argsort(key)]
        # Equal strings are neighbours now; their bytes are compared eight at a time.
        one, two = own[:-1], own[1:]
        for offset in [*range(0, width - 8, 8), width - 8]:
            same = words[starts[one] + offset] == words[starts[two] + offset]
            one, two = one[same], two[same]
        repeated[one] = repeated[two] = True
    return repeated
