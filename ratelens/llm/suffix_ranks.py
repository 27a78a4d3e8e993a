"""Suffix ranks by Larsson-Sadakane refinement, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the suffix at each position by its first ``depth`` bytes.

    Suffixes that agree in ``depth`` bytes share a rank: the place of their
    group in the suffix array. The first sort takes eight bytes at a time; each
    refinement then orders the groups that are not yet single by the rank found
    further on, which doubles the depth, or reaches it exactly on the last step.
    """
    count = len(text)
    padded = np.zeros(count + depth + 8, np.uint8)
    padded[:count] = text
    known = min(8, depth)
    first = np.zeros(count, np.uint64)
    for i in range(known):
        first = (first << np.uint64(8)) | padded[i:i + count]
    order = np.argsort(first)
    ordered = first[order]
    starts = np.r_[True, ordered[1:] != ordered[:-1]] if count else np.zeros(0, bool)
    rank = np.zeros(count + depth, np.int64)  # from 1; 0 stands for the end of the text
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(count), 0)) + 1
    open_places = np.flatnonzero(~(starts & np.r_[starts[1:], True])) if count else order
    members = order[open_places]
    while known < depth and len(members):
        step = min(known, depth - known)
        old = rank[members]
        key = (old.astype(np.uint64) << np.uint64(32)) | rank[members + step].astype(np.uint64)
        by_key = np.argsort(key)
        members, old, key = members[by_key], old[by_key], key[by_key]
        places = np.arange(len(members))
        group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], places, 0))
        starts = np.r_[True, key[1:] != key[:-1]]
        rank[members] = old + np.maximum.accumulate(np.where(starts, places, 0)) - group
        members = members[~(starts & np.r_[starts[1:], True])]
        known += step
    return rank[:count] - 1
