"""Benchmark passages found in training documents with suffix arrays.

Each batch of documents is a shard: its words become integers, and the
suffixes that can matter are sorted up to the window length. Every suffix of
the benchmark items is then looked up by binary search, which gives all places
where it occurs. Words outside the benchmark's vocabulary end a suffix, so
only a small part of a shard is ever sorted.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spatialep.llm.tables import written

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
HITS = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<long>>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, A-Z lower-cased; every non-ASCII character counts as a letter."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


class TestSuffixes:
    """The benchmark's windows as sortable keys of ``window`` word numbers.

    An item with fewer words than a window is one shorter window; its key range
    covers every suffix that begins with it.
    """

    def __init__(self, items: list[Row], window: int):
        self.window, self.numbers = window, {}
        parts, lengths, owners = [np.zeros((0, window), "i4")], [], []
        for item in items:
            words = words_of(item["text"])
            if not words:
                continue
            numbers = np.fromiter((self.numbers.setdefault(w, len(self.numbers) + 1) for w in words), "i4", len(words))
            lengths.append(min(len(words), window))
            numbers = np.append(numbers, np.zeros(window - lengths[-1], "i4"))
            parts.append(np.lib.stride_tricks.sliding_window_view(numbers, window))
            owners.append(item["item_id"])
        counts = [len(p) for p in parts[1:]]
        windows = np.concatenate(parts)
        self.length, self.item, self.owners = np.repeat(np.array(lengths, "i8"), counts), np.repeat(np.arange(len(owners)), counts), owners
        self.low, self.short = self.keys(windows), np.flatnonzero(self.length < window)
        ends = windows[self.short]
        ends[np.arange(window) >= self.length[self.short, None]] = -1
        self.short_high = self.keys(ends)
        self.shortest = min(lengths, default=window)

    def keys(self, numbers: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort in the same order."""
        return np.ascontiguousarray(numbers.reshape(-1, self.window).astype(">u4")).view(f"S{4 * self.window}").ravel()

    def search(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``numbers`` where a window begins, and the window found there."""
        ends = np.flatnonzero(numbers == 0)
        run = ends[np.searchsorted(ends, np.arange(len(numbers)))] - np.arange(len(numbers))
        starts = np.flatnonzero(run >= self.shortest)
        if not len(starts) or not len(self.length):
            return np.zeros(0, "i8"), np.zeros(0, "i8")
        steps = np.arange(self.window)
        suffixes = numbers[np.minimum(starts[:, None] + steps, len(numbers) - 1)]
        suffixes[run[starts][:, None] <= steps] = 0
        keys = self.keys(suffixes)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.low, "right")
        last[self.short] = np.searchsorted(keys, self.short_high, "right")
        found = np.repeat(np.arange(len(first)), last - first)
        within = np.arange(len(found)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        return starts[order[first[found] + within]], found


def _spans(places: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """The union of the runs that begin at ``places``."""
    order = np.argsort(places, kind="stable")
    start, end = places[order], np.maximum.accumulate((places + lengths)[order])
    opens = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
    return list(zip(start[opens].tolist(), end[np.append(opens[1:], len(end)) - 1].tolist(), strict=True))


def occurrences(text: Column, suffixes) -> Column:
    """Struct of word count, hit word spans and items found in ``text``; ``suffixes`` is a broadcast ``TestSuffixes``."""
    @pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        tests = suffixes.value
        number = tests.numbers.get
        parts = [np.fromiter((number(w, 0) for w in words), "i4", len(words)) for words in map(words_of, texts)]
        sizes = np.array([len(p) for p in parts], "i8")
        begins = np.cumsum(sizes + 1) - sizes - 1
        shard = np.zeros(int((sizes + 1).sum()), "i4")
        for begin, part in zip(begins, parts, strict=True):
            shard[begin:begin + len(part)] = part
        places, found = tests.search(shard)
        document = np.searchsorted(begins, places, "right") - 1
        spans: list = [[] for _ in sizes]
        items: list = [[] for _ in sizes]
        order = np.argsort(document, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(document[order])) + 1) if len(order) else []:
            k = document[group[0]]
            spans[k] = [{"start": a, "end": b} for a, b in _spans(places[group] - begins[k], tests.length[found[group]])]
            items[k] = sorted({tests.owners[t] for t in tests.item[found[group]]} - {None})
        return pd.DataFrame({"n_words": sizes, "spans": spans, "items": items})
    return search(text)


def _covered(spans: Column) -> Column:
    """Words inside any of the spans, which may overlap."""
    step = F.struct
    return F.aggregate(
        F.array_sort(spans), step(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: step((a.n + F.greatest(s.end - F.greatest(s.start, a.end), F.lit(0))).alias("n"),
                          F.greatest(a.end, s.end).alias("end")),
        lambda a: a.n)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            block_bytes: int = 8 << 20) -> DataFrame:
    """Where benchmark items occur verbatim in documents.

    A document word is hit when it lies inside an occurrence of ``window``
    consecutive words of an item, or of a whole shorter item. Returns one row
    per document: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (word ranges
    that may touch), ``items`` (ids found, ascending) and ``contaminated``.
    Null and empty texts have no words; items without words never match, and an
    item without an id marks words but is not listed.

    The benchmark is sent to the executors in blocks of about ``block_bytes`` of
    text, one at a time (one larger item is a block of its own); a block takes
    some twenty times that in memory. The documents are searched once for each
    block, and what all but the last find is written down by text, so every row
    has its result however often its id or text is repeated.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(-(-total // block_bytes)) or 1

    def send(block: int):
        of_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        return spark.sparkContext.broadcast(TestSuffixes(items.where(of_block).collect(), window))

    earlier = []
    for block in range(blocks - 1):
        suffixes = send(block)
        hits = docs.select(F.sha2("text", 256).alias("digest"), occurrences(F.col("text"), suffixes).alias("hits"))
        earlier.append(written(hits.select("digest", "hits.spans", "hits.items").where(F.size("spans") > 0).groupBy("digest").agg(
            F.first("spans").alias("spans"), F.first("items").alias("items")), "benchmark-passages"))
        suffixes.destroy()
    result = docs.select("doc_id", *([F.sha2("text", 256).alias("digest")] if earlier else []),
                         occurrences(F.col("text"), send(blocks - 1)).alias("hits")).select("*", "hits.*").drop("hits")
    if earlier:
        found = reduce(DataFrame.unionByName, earlier).groupBy("digest").agg(
            F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
        none = F.array()
        result = result.join(written(found, "benchmark-passages"), "digest", "left").select(
            "doc_id", "n_words", F.concat("spans", F.coalesce("more_spans", none)).alias("spans"),
            F.array_sort(F.array_distinct(F.concat("items", F.coalesce("more_items", none)))).alias("items"))
    return result.select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", "items",
                         (F.size("spans") > 0).alias("contaminated"))
