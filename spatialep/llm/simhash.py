"""SimHash near-duplicates with pigeonring candidates.

Fingerprints are cut into a ring of segments. If two of them differ in few
enough bits, then from some segment on every chain of consecutive segments
stays within its share of the differences. The first segments of such a chain
must be equal, so they are the key on which candidates meet; longer chains
prune the pairs before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spatialep.llm.components import connected_components
from spatialep.llm.tables import whole_groups, written

BITS = 64


def simhash(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint of the word shingles of a text, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set
    when more than half of the shingles' XXH64 values have it. A text with
    fewer words is one shingle; without words the fingerprint is zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(min(words_per_shingle, len(words)))]))
    values = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), shingles), "<u8")
    counts = np.zeros(BITS, "i8")
    for k in range(0, len(values), 1 << 16):
        part = values[k:k + (1 << 16)]
        counts += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(counts * 2 > len(values), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """``simhash`` of a text column as a signed long with the same bits."""
    @pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words_per_shingle) for t in texts], "u8").view("i8"))
    return hashed(text)


class Ring:
    """The segments of a fingerprint and what chains of them may differ by.

    With ``2 * max_bits + 1`` segments a chain of ``n`` may hold
    ``n * max_bits // segments`` differences, so its first two must be equal.
    """

    def __init__(self, max_bits: int):
        self.max_bits, count = max_bits, 2 * max_bits + 1
        cuts = [BITS * k // count for k in range(count + 1)]
        segments = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
        self.chains = []
        for start in range(count):
            chain, mask = [], 0
            for n in range(1, count + 1):
                mask |= segments[(start + n - 1) % count]
                chain.append((mask, n * max_bits // count))
            self.chains.append(chain)
        self.keys = [max((m for m, budget in chain if not budget), key=int.bit_count) for chain in self.chains]

    def finer(self, mask: int) -> list[int]:
        """Longer keys for a crowded one: of ``max_bits + 1`` parts of the other bits, one must be equal as well."""
        free = [1 << k for k in range(BITS) if not mask >> k & 1]
        parts = self.max_bits + 1
        return [mask | sum(free[len(free) * k // parts:len(free) * (k + 1) // parts]) for k in range(parts)]

    def within(self, difference: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether the chains from segment ``start`` keep their budgets; the last chain is the whole fingerprint."""
        good = np.ones(len(difference), bool)
        for n in range(len(self.chains)):
            masks = np.array([chain[n][0] for chain in self.chains], "u8")
            left = np.flatnonzero(good)
            good[left] = np.bitwise_count(difference[left] & masks[start[left]]) <= self.chains[0][n][1]
        return good


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _join_stars(u: np.ndarray, v: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows the smallest row that its links reach."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, u, root[v])
        np.minimum.at(root, v, root[u])
        np.minimum.at(root, before, root)
        root = root[root]
        if (root == before).all():
            return root


def _linked(ring: Ring, frame: pd.DataFrame) -> pd.DataFrame:
    """Links among rows with equal keys, reduced to one for each row: to the smallest row it hangs together with."""
    bits, start = frame["bits"].to_numpy().view("u8"), frame["start"].to_numpy()
    group = (frame[["start", "mask", "key"]].diff() != 0).any(axis=1).to_numpy().cumsum()
    u, v, held = [np.zeros(0, "i8")], [np.zeros(0, "i8")], 0
    here, step = np.arange(len(frame)), 1
    while len(here := here[here + step < len(frame)]) and len(here := here[group[here] == group[here + step]]):
        near = here[ring.within(bits[here] ^ bits[here + step], start[here])]
        u.append(near)
        v.append(near + step)
        held += len(near)
        if held > 1 << 20:
            root = _join_stars(np.concatenate(u), np.concatenate(v), len(frame))
            u, v, held = [np.flatnonzero(root != np.arange(len(frame)))], [root[root != np.arange(len(frame))]], 0
        step += 1
    root = _join_stars(np.concatenate(u), np.concatenate(v), len(frame))
    hung = np.flatnonzero(root != np.arange(len(frame)))
    owner = frame["owner"].to_numpy()
    return pd.DataFrame({"a": owner[hung], "b": owner[root[hung]]})


def link_fingerprints(classes: DataFrame, max_bits: int = 2, crowd: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` between owners of fingerprints that differ in at most ``max_bits`` bits.

    ``classes`` has one row per distinct fingerprint: ``bits`` and ``owner``.
    Of all pairs within a key only enough links are returned to hold together
    what hangs together. Keys shared by more than ``crowd`` fingerprints are
    replaced by longer ones, so no task compares an unbounded group.
    """
    ring, bucket = Ring(max_bits), ["start", "mask", "key"]

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, bucket):
            yield _linked(ring, frame)

    keys = F.array(*[F.struct(F.lit(k).alias("start"), F.lit(_signed(m)).alias("mask")) for k, m in enumerate(ring.keys)])
    rows = classes.select("bits", "owner", F.explode(keys).alias("k")).select("bits", "owner", "k.start", "k.mask")
    found, masks = None, set(ring.keys)
    while True:
        rows = rows.withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))
        shared = rows.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1")
        rows = written(rows.join(shared, bucket), "simhash")
        links = rows.where(F.col("n") <= crowd).select(*bucket, "bits", "owner").repartition(*bucket).sortWithinPartitions(
            *bucket, "owner").mapInPandas(link, "a long, b long")
        found = links if found is None else found.unionByName(links)
        crowded = rows.where(F.col("n") > crowd)
        if crowded.isEmpty():
            return found
        finer = {m: ring.finer(m) for m in masks}
        masks = {x for longer in finer.values() for x in longer}
        longer = F.create_map(*[F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x))
                                for m, parts in finer.items() for x in (_signed(m), [_signed(p) for p in parts])])
        rows = crowded.select("bits", "owner", "start", F.explode(longer[F.col("mask")]).alias("mask"))


def find_near_copies(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``bits`` (the fingerprint as a
    signed long), ``component_id`` (the smallest id in the group, the document's
    own if it is alone). Texts without words share the fingerprint zero and are
    linked like any other. Rows without ``doc_id`` are left out, and other columns
    are not read.
    """
    prints = written(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"),
                                 fingerprint(F.col("text"), words_per_shingle).alias("bits")), "simhash")
    classes = written(prints.groupBy("bits").agg(F.min("doc_id").alias("owner")), "simhash")
    groups = connected_components(link_fingerprints(classes, max_bits), "a", "b")
    owners = written(classes.join(groups, F.col("owner") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "owner").alias("component_id")), "simhash")
    return prints.join(owners, "bits").select("doc_id", "bits", "component_id")
