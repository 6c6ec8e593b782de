"""Suffix arrays by induced sorting, with array operations over whole buckets.

A suffix is smaller or larger than the one after it.  The leftmost smaller ones of each run are
sorted first; all others follow from them in two passes over the buckets of equal first bytes.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order; ``edges`` bound the buckets."""
    order = np.full(len(text), -1, dtype=np.int64)
    first, last = edges[:-1].copy(), edges[1:].copy()
    letters = text[leftmost]
    tails = np.bincount(letters, minlength=len(first))
    by_letter = np.argsort(letters, kind="stable")
    within = np.arange(len(leftmost)) - np.repeat(np.cumsum(tails) - tails, tails)
    order[np.repeat(last - tails, tails) + within] = leftmost[by_letter]

    def spread(found: np.ndarray, want_smaller: bool) -> None:
        """Put the suffixes before the found ones into their buckets, in the same order."""
        before = found[found > 0] - 1
        before = before[smaller[before] == want_smaller]
        if not len(before):
            return
        letter = text[before]
        sort = np.argsort(letter, kind="stable")
        before, letter = before[sort], letter[sort]
        starts = np.flatnonzero(np.append(True, letter[1:] != letter[:-1]))
        sizes = np.diff(np.append(starts, len(letter)))
        nth = np.arange(len(letter)) - np.repeat(starts, sizes)
        if want_smaller:
            order[last[letter] - 1 - nth] = before
            last[letter[starts]] -= sizes
        else:
            order[first[letter] + nth] = before
            first[letter[starts]] += sizes

    used = np.flatnonzero(np.diff(edges))
    for letter in used:
        done = edges[letter]
        while done < first[letter]:
            upto = first[letter]
            spread(order[done:upto], False)
            done = upto
        spread(order[edges[letter + 1] - tails[letter]:edges[letter + 1]], False)
    for letter in used[::-1]:
        done = edges[letter + 1]
        while done > last[letter]:
            upto = last[letter]
            spread(order[upto:done][::-1], True)
            done = upto
        spread(order[edges[letter]:first[letter]][::-1], True)
    order[0] = len(text) - 1
    return order


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` letters.

    ``text`` holds small whole numbers and ends with a 0 that occurs nowhere else.
    """
    count = len(text)
    step = np.sign(np.diff(text.astype(np.int32)))
    place = np.where(step != 0, np.arange(count - 1), count)
    place = np.minimum.accumulate(place[::-1])[::-1]
    smaller = np.ones(count, dtype=bool)
    smaller[:-1] = step[np.minimum(place, count - 2)] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    edges = np.append(0, np.cumsum(np.bincount(text, minlength=int(text.max()) + 1)))
    order = _induce(text, smaller, leftmost, edges)

    is_leftmost = np.zeros(count, dtype=bool)
    is_leftmost[leftmost] = True
    parts = order[is_leftmost[order]]
    length = np.ones(count, dtype=np.int64)
    length[leftmost[:-1]] = np.diff(leftmost) + 1
    new = np.append(True, length[parts[1:]] != length[parts[:-1]])
    open_pairs, at = np.flatnonzero(~new), 0
    while len(open_pairs):
        same = text[parts[open_pairs] + at] == text[parts[open_pairs - 1] + at]
        new[open_pairs[~same]] = True
        at += 1
        open_pairs = open_pairs[same & (length[parts[open_pairs]] > at)]
    names = np.empty(count, dtype=np.int64)
    names[parts] = np.cumsum(new)
    names = names[leftmost]
    joined = 1
    while joined < depth and names.max() < len(names):
        following = np.append(names[joined:], np.zeros(min(joined, len(names)), dtype=np.int64))
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1] + 1
        joined *= 2
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")], edges)


def repeated_starts(parts: list[bytes], length: int) -> np.ndarray:
    """Which bytes of the joined parts start a string of ``length`` bytes that starts elsewhere too.

    Strings do not cross from one part into the next.  Common prefixes with the neighbour in the
    suffix order are kept by text position: while the neighbour moves on by one as well, the prefix
    is one shorter, so only the first of each such run is compared byte by byte.
    """
    sizes = np.array([len(part) for part in parts])
    ends = np.cumsum(sizes + 1) - 1
    raw = np.frombuffer(b"\0".join(parts) + b"\0" * 10, dtype=np.uint8)
    count = int(ends[-1]) + 1
    text = np.zeros(count + 1, dtype=np.int16)
    text[:-1] = raw[:count]
    text[:-1] += 2
    text[ends] = 1
    order = suffix_order(text, length)
    previous = np.full(count + 1, -1, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    previous = previous[:count]
    room = np.repeat(ends, sizes + 1) - np.arange(count)
    usable = (previous >= 0) & (previous < count)
    heads = np.append(True, (previous[1:] != previous[:-1] + 1) | ~usable[:-1]) | ~usable
    heads[ends[:-1] + 1] = True
    heads = np.flatnonzero(heads)
    words = np.ndarray((len(raw) - 7,), dtype="<u8", buffer=raw, strides=(1,))
    common = np.zeros(len(heads), dtype=np.int64)
    active = np.flatnonzero(usable[heads])
    limit = np.where(usable[heads], np.minimum(room[heads], room[np.where(usable[heads], previous[heads], 0)]), 0)
    while len(active):
        here, there = heads[active] + common[active], previous[heads[active]] + common[active]
        differ = words[np.minimum(here, len(words) - 1)] ^ words[np.minimum(there, len(words) - 1)]
        lowest = differ & (~differ + np.uint64(1))
        common[active] += np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) // 8)
        active = active[(differ == 0) & (common[active] < limit[active])]
    common = np.minimum(common, limit)
    run = np.cumsum(np.isin(np.arange(count), heads, assume_unique=True)) - 1
    shared = common[run] - (np.arange(count) - heads[run])
    found = np.zeros(count, dtype=bool)
    long = np.flatnonzero((shared >= length) & usable)
    found[long] = True
    found[previous[long]] = True
    return found
