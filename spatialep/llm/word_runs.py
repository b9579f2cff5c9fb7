"""Stretches of words that repeat with a fixed period, and texts without the repetitions.

Two equal stretches that no common neighbour extends are a maximal pair. If
they lie no further apart than they are long, they overlap or touch, and
together they are exactly one run whose period is their distance. Maximal pairs
are read off the tree of longest common prefixes of a text's word suffixes,
from the deepest interval upwards.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words handled at once; a longer text is handled on its own.
CHUNK_WORDS = 400_000


def repeated_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Marks words at which a window of ``length`` words starts that also starts elsewhere (or whose hash does)."""
    if len(words) <= length:
        return np.zeros(len(words), bool)
    ids, hashed = words.astype("u8"), np.zeros(len(words) - length + 1, "u8")
    ids = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    ids ^= ids >> np.uint64(29)
    for k in range(length):
        hashed = hashed * np.uint64(0xD6E8FEB86659FD93) + ids[k:k + len(hashed)]
    ordered = np.sort(hashed)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    found = np.zeros(len(words), bool)
    if len(shared):
        place = np.minimum(np.searchsorted(shared, hashed), len(shared) - 1)
        found[:len(hashed)] = shared[place] == hashed
    return found


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, … words, until no two are equal.

    Only suffixes that still tie are sorted again.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    fresh = np.append(True, words[order][1:] != words[order][:-1]) if size else np.zeros(0, bool)
    rank = np.empty(size, "i4")
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    levels, step = [rank], 1
    while len(tied := np.flatnonzero(np.bincount(rank, minlength=size)[rank] > 1)):
        after = np.where(tied + step < size, rank[np.minimum(tied + step, size - 1)] + 1, 0)
        key = rank[tied].astype("i8") * (size + 1) + after
        by = np.argsort(key, kind="stable")
        key, tied = key[by], tied[by]
        group = rank[tied]
        first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(tied)), 0))
        inner = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), np.arange(len(tied)), 0))
        rank = rank.copy()
        rank[tied] = group + inner - first
        levels.append(rank)
        step *= 2
    return levels


def shared_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes ``a`` and ``b`` share at their start."""
    shared, size = np.zeros(len(a), "i8"), len(levels[0])
    for k in range(len(levels) - 1, -1, -1):
        one, other = a + shared, b + shared
        inside = np.flatnonzero(np.maximum(one, other) < size)
        shared[inside[levels[k][one[inside]] == levels[k][other[inside]]]] += 1 << k
    return shared


def _interval_pairs(order: list[int], shared: list[int], before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs ``(first, second, length)`` of neighbouring occurrences below one interval of the tree.

    Each interval lists its positions in text order, each of the class of the
    word before it. When intervals are joined, the smaller lists go into the
    largest. A run with its smallest period is a pair of neighbours of
    different classes: an occurrence between them would give a smaller one.
    """
    stack: list[tuple[int, list[list[int]]]] = []
    held, depth = [order[0]], 0
    for k in range(1, len(order) + 1):
        depth = shared[k] if k < len(order) else 0
        while stack and stack[-1][0] > depth:
            length, parts = stack.pop()
            parts.append(held)
            held = max(parts, key=len)
            origin = {}
            for n, part in enumerate(parts):
                if part is not held:
                    for position in part:
                        insort(held, position)
                        origin[position] = n
            for position, n in origin.items():
                at = bisect_left(held, position)
                if at and origin.get(held[at - 1]) != n and before[held[at - 1]] != before[position]:
                    yield held[at - 1], position, length
                if at + 1 < len(held) and held[at + 1] not in origin and before[held[at + 1]] != before[position]:
                    yield position, held[at + 1], length
        if k < len(order):
            if stack and stack[-1][0] == depth:
                stack[-1][1].append(held)
            else:
                stack.append((depth, [held]))
            held = [order[k]]


def word_runs(words: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """``(start, length, period)`` of every run of at least ``least`` words and two periods, by start, then period.

    ``words`` are the numbered words of several texts in a row, ``text`` the number
    of each word's text. Words of different texts must have different numbers.
    """
    # A run of n words is a pair of stretches of n - period >= n / 2 words.
    half = (least + 1) // 2
    marked = repeated_windows(words, half)
    kept = np.flatnonzero(np.isin(text, np.unique(text[marked])))
    if not len(kept):
        return np.zeros((0, 3), "i8")
    levels = suffix_ranks(words[kept])
    order = np.empty(len(kept), "i8")
    order[levels[-1]] = np.arange(len(kept))
    shared = np.append(0, shared_words(levels, order[:-1], order[1:]))
    before = np.append(-1, words[kept][:-1])

    # The intervals of suffixes that share half a run, and their positions in text order.
    deep = shared >= half
    inside = np.flatnonzero(deep | np.append(deep[1:], False))
    interval = (~deep[inside]).cumsum() - 1
    by = np.lexsort((order[inside], interval))
    position, owner = order[inside][by], interval
    next_to = np.flatnonzero(owner[1:] == owner[:-1])
    a, b = position[next_to], position[next_to + 1]
    length = shared_words(levels, a, b)

    # Three positions can only pair up across the middle one if it shares equally much with both. Where all
    # neighbours of an interval share differently much, they are all its pairs; the others need the tree.
    by = np.lexsort((length, owner[next_to]))
    same = (np.diff(length[by]) == 0) & (np.diff(owner[next_to][by]) == 0)
    tied = np.unique(owner[next_to][by][1:][same])
    plain = ~np.isin(owner[next_to], tied) & (before[a] != before[b])
    pairs = [np.stack([a, b, length], 1)[plain]]
    start = np.flatnonzero(np.append(True, interval[1:] != interval[:-1])) if len(interval) else interval
    end = np.append(start[1:], len(interval))
    for s, e in zip(inside[start[tied]].tolist(), (end - start)[tied].tolist()):
        found = list(_interval_pairs(order[s:s + e].tolist(), shared[s:s + e].tolist(), before))
        if found:
            pairs.append(np.array(found, "i8"))
    first, second, length = np.concatenate(pairs).T
    period = second - first
    runs = np.stack([kept[first], length + period, period], 1)[(period <= length) & (length + period >= least)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _chunks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    held, count = [], 0
    for text in texts:
        held.append(text.encode("utf-8", "surrogatepass").split() if text else [])
        count += len(held[-1])
        if count > CHUNK_WORDS:
            yield held
            held, count = [], 0
    if held:
        yield held


def _described(split: list[list[bytes]], least: int) -> pd.DataFrame:
    """Runs and remaining words of some texts."""
    sizes = np.array([len(words) for words in split], "i8")
    ends = sizes.cumsum()
    numbers = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), "i8", ends[-1])
    text = np.repeat(np.arange(len(split)), sizes)
    runs = word_runs(text * len(numbers) + words, text, least)
    change = np.zeros(len(words) + 1, "i8")
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = change.cumsum()[:-1] > 0
    owner = text[runs[:, 0]]
    runs[:, 0] -= (ends - sizes)[owner]
    cuts = np.searchsorted(owner, np.arange(len(split) + 1)).tolist()
    found, left = [], []
    for k, own in enumerate(split):
        some = runs[cuts[k]:cuts[k + 1]].tolist()
        if some:
            gone = dropped[ends[k] - sizes[k]:ends[k]]
            own = [w for w, g in zip(own, gone.tolist()) if not g]
        found.append([dict(zip(("start", "length", "period"), run)) for run in some])
        left.append(b" ".join(own).decode("utf-8", "surrogatepass"))
    return pd.DataFrame({"n_words": sizes, "runs": found, "collapsed": left})


def find_word_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Runs of repeated words in each text, and the text with every run cut to its first period.

    Words are separated by ASCII white space. A run is a stretch of at least
    ``least`` words, and of two periods at least, whose words equal those one
    period further on, with the smallest such period; neighbouring words would
    break it.

    Returns one row per input row, repeated rows and null ids included:
    ``doc_id``, ``n_words``, ``runs`` (structs ``start``, ``length`` and ``period`` in
    words, by start, then period) and ``collapsed`` (the remaining words, joined
    by one space). Null and empty texts have no words. Other columns are not read.
    """
    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for split in _chunks(frame["text"]):
                rows = _described(split, least)
                rows.insert(0, "doc_id", frame["doc_id"].iloc[at:at + len(rows)].to_numpy())
                at += len(rows)
                yield rows

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        described, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
