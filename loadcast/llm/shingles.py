"""Hashed word shingles of texts, and exact comparison of shingle sets, in NumPy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
A shingle is the 64-bit hash of consecutive words; a text with fewer words has
its whole sequence as its only shingle, and one without words has none.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = np.ones((2, 1), np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * STEP
    values = (values ^ (values >> np.uint64(29))) * BASE
    return values ^ (values >> np.uint64(32))


def powers(size: int) -> np.ndarray:
    """Powers of the polynomial's base modulo 2**64, and below them their inverses."""
    global _powers
    if _powers.shape[1] < size:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        steps = np.repeat(np.array([[BASE], [inverse]], np.uint64), size, axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; ``range_hashes`` reads the hash of any part from them."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0, :len(data)], out=out[1:])
    return out


def range_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (prefixes[ends] - prefixes[starts]) * powers(len(prefixes))[1][starts]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (and the end)."""
    blobs = [(text or "").encode() for text in texts]
    data = np.frombuffer(b"\n".join([*blobs, b""]).lower(), np.uint8)
    text_ends = np.cumsum([0, *(len(blob) + 1 for blob in blobs)])
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    return mixed(range_hashes(prefix_hashes(data), starts, ends)), np.searchsorted(starts, text_ends)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    word, bounds = word_hashes(texts)
    gram = word.copy()
    for n in range(1, min(words, len(word))):
        gram[:-n] = mixed(gram[:-n] * BASE + word[n:])
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(gram[a:b - words + 1]))
        else:
            whole = word[a:min(b, a + 1)]
            for n in range(a + 1, b):
                whole = mixed(whole * BASE + word[n])
            out.append(whole)
    return out


def lowest_shingles(word: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """So many of each text's lowest shingles that linked texts have one in common, and the text of each.

    Of two sets with a Jaccard similarity of ``percent`` or more, each lacks at
    most the rest of the other, so the lowest shingle of both comes after no more than that.
    ``word`` has the word hashes of all texts, ``starts`` and ``ends`` where each text's begin and end.
    """
    size, gram = ends - starts, word.copy()
    for n in range(1, min(words, len(word))):
        short = starts[(size > 0) & (size <= n)]
        whole = gram[short]
        gram[:-n] = mixed(gram[:-n] * BASE + word[n:])
        gram[short] = whole
    count = np.where(size >= words, size - words + 1, np.minimum(size, 1))
    text = np.repeat(np.arange(len(size)), count)
    found = gram[np.arange(len(text)) + np.repeat(starts - np.cumsum(count) + count, count)]
    found = found[np.lexsort((found, text))]
    new = np.ones(len(text), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    text, found = text[new], found[new]
    distinct = np.bincount(text, minlength=len(size))
    rank = np.arange(len(text)) - (np.cumsum(distinct) - distinct)[text]
    low = rank <= distinct[text] * (100 - percent) // 100
    return text[low], found[low]


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set of its group.

    Sets are linked when ``100 * |intersection| >= percent * |union|``, counted
    on the full sets; groups are closed under links.  Each set is compared with
    those that no group has reached yet, so large groups take few comparisons.
    """
    count = len(sets)
    group = np.arange(count)
    size = np.array([len(s) for s in sets], np.int64)
    _, flat, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), size)
    shared = seen[flat] > 1
    common = np.bincount(owner[shared], minlength=count)
    # A set whose shared part is too small for any partner stays alone.
    possible = (100 * common >= percent * size) & (size > 0)
    kept = shared & possible[owner]
    flat, owner = flat[kept], owner[kept]
    bounds = np.searchsorted(owner, np.arange(count + 1))
    marks = np.zeros(len(seen), bool)
    free = possible.copy()
    for start in np.flatnonzero(possible):
        if not free[start]:
            continue
        free[start] = False
        reached = [start]
        while reached and free.any():
            one = reached.pop()
            own = flat[bounds[one]:bounds[one + 1]]
            marks[own] = True
            both = np.bincount(owner, weights=marks[flat], minlength=count)[:count]
            marks[own] = False
            new = np.flatnonzero(free & (100 * both >= percent * (size + size[one] - both)))
            group[new] = group[start]
            free[new] = False
            reached.extend(new.tolist())
            if len(new):
                left = free[owner] | np.isin(owner, reached)
                flat, owner = flat[left], owner[left]
                bounds = np.searchsorted(owner, np.arange(count + 1))
    return group
