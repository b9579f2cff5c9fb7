"""Exact duplicates found with Patricia tries.

Texts are equal when they are identical after lower-casing A-Z. Every input
partition first folds its own copies into a compressed radix trie, so a text
repeated a million times leaves each partition once. The distinct texts then
meet in partitions keyed by length and content hash, where a second trie
compares whole byte strings; its terminal nodes hold the owner and the number
of copies. A trie that outgrows its byte budget gives up its heaviest subtree
as rows, and a last small aggregation joins what was given up early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.llm.tables import written

LABEL, CHILDREN, OWNER, COPIES = range(4)
NODE_BYTES = 400  # what Python needs for a node besides its label


def normalise(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased; null counts as the empty text."""
    return text.encode("utf-8", "surrogatepass").lower() if text else b""


def _shared_prefix(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` and ``text`` from ``at`` have in common."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """Compressed radix trie from byte strings to their owner and number of copies.

    The owner is the largest or the smallest id that was added for the string.
    """

    def __init__(self, largest: bool = True):
        self.best = max if largest else min
        self.root: list = [b"", {}, None, 0]
        self.weights: dict[int, int] = {}

    @property
    def held(self) -> int:
        """Approximate bytes in memory."""
        return sum(self.weights.values())

    def add(self, text: bytes, owner: int, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[CHILDREN].get(text[at])
            if child is None:
                child = node[CHILDREN][text[at]] = [text[at:], {}, None, 0]
                self.weights[text[0]] = self.weights.get(text[0], 0) + len(text) - at + NODE_BYTES
            elif not text.startswith(child[LABEL], at):
                same = _shared_prefix(child[LABEL], text, at)
                rest = [child[LABEL][same:], *child[CHILDREN:]]
                child[:] = [child[LABEL][:same], {rest[LABEL][0]: rest}, None, 0]
                self.weights[text[0]] += NODE_BYTES
            node, at = child, at + len(child[LABEL])
        node[OWNER] = owner if node[OWNER] is None else self.best(node[OWNER], owner)
        node[COPIES] += copies

    def _entries(self, node: list) -> Iterator[tuple[bytes, int, int]]:
        todo = [(b"", node)]
        while todo:
            prefix, node = todo.pop()
            text = prefix + node[LABEL]
            if node[OWNER] is not None:
                yield text, node[OWNER], node[COPIES]
            todo.extend((text, child) for child in node[CHILDREN].values())

    def spill(self) -> Iterator[tuple[bytes, int, int]]:
        """Take out the heaviest subtree below the root."""
        first = max(self.weights, key=self.weights.get)
        del self.weights[first]
        yield from self._entries(self.root[CHILDREN].pop(first))

    def drain(self) -> Iterator[tuple[bytes, int, int]]:
        """Take out everything."""
        node, self.root, self.weights = self.root, [b"", {}, None, 0], {}
        yield from self._entries(node)


def _frames(entries: Iterable[tuple[bytes, int, int]], with_text: bool, frame_bytes: int = 8 << 20):
    """Entries as data frames of bounded size."""
    rows, size = [], 0
    for text, owner, copies in entries:
        rows.append((len(text), hashlib.sha256(text).digest(), text if with_text else None, owner, copies))
        size += NODE_BYTES + len(text) * with_text
        if size > frame_bytes:
            yield pd.DataFrame(rows, columns=["n_bytes", "digest", "content", "owner", "copies"])
            rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=["n_bytes", "digest", "content", "owner", "copies"])


_ENTRY = "n_bytes long, digest binary, content binary, owner long, copies long"


def _fold(largest: bool, budget: int, first: bool):
    """A map over partitions that folds equal texts; ``first`` reads documents, else earlier entries."""
    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = OwnerTrie(largest)
        for frame in frames:
            if first:
                entries = zip(map(normalise, frame["text"]), frame["doc_id"], [1] * len(frame), strict=True)
            else:
                entries = zip(frame["content"], frame["owner"], frame["copies"], strict=True)
            for text, owner, copies in entries:
                trie.add(text, owner, copies)
            while trie.held > budget:
                yield from _frames(trie.spill(), with_text=first)
        yield from _frames(trie.drain(), with_text=first)
    return fold


def _keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [normalise(t) for t in frame["text"]]
        yield pd.DataFrame({"doc_id": frame["doc_id"], "n_bytes": [len(t) for t in texts],
                            "digest": [hashlib.sha256(t).digest() for t in texts]})


def find_exact_copies(docs: DataFrame, keep: str = "largest", trie_bytes: int = 48 << 20) -> DataFrame:
    """Which document stays for every group of equal texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id that stays,
    the ``largest`` or ``smallest`` of the group), ``group_size`` (rows with
    this text), ``kept`` and ``text_sha256`` of the normalised text. Null and
    empty texts are one group. Should an id itself be repeated, each of its
    rows counts and all rows of the id that stays are ``kept``. Rows without
    ``doc_id`` are left out, other columns are not read, and an empty table gives
    no rows.
    """
    largest = {"largest": True, "smallest": False}[keep]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    local = docs.mapInPandas(_fold(largest, trie_bytes, first=True), _ENTRY)
    met = local.repartition("n_bytes", "digest").mapInPandas(_fold(largest, trie_bytes, first=False), _ENTRY)
    owner = F.max("owner") if largest else F.min("owner")
    owners = written(met.groupBy("n_bytes", "digest").agg(owner.alias("keep_id"), F.sum("copies").alias("group_size")),
                     "exact-copies")
    keys = docs.mapInPandas(_keys, "doc_id long, n_bytes long, digest binary")
    return keys.join(owners, ["n_bytes", "digest"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
