"""Byte strings that repeat anywhere in a corpus, by hashes of windows around common anchors.

Each window of ``length`` bytes picks an anchor by its content alone (the
smallest hashed 8-byte gram near its start), and equal windows pick the same
anchor. Neighbouring windows with one anchor travel as a block, so that there
are few rows instead of one for each byte. Blocks are grouped by a hash of the
string that all their windows share, then by one of the whole string that they
cover. Blocks equal in both are repeated throughout; blocks that agree in the
first only, which happens where a repeated passage ends, are compared window by
window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spatialep.llm.tables import written

GRAM = 8
PART = 1 << 20  # bytes of a text that are looked at together
PLACE_BITS = 21


def _utf8(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def anchors(data: bytes, length: int, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First and last window and the anchor of every block, for each part of ``data``.

    A window's anchor is one of the ``reach`` positions from its start.
    """
    for begin in range(0, len(data) - length + 1, PART):
        part = data[begin:begin + PART + length - 1]
        grams = np.ndarray(len(part) - GRAM + 1, "<u8", part, strides=(1,))
        places = np.arange(len(grams), dtype="u8")
        low = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places
        width = 1
        while width < reach:
            step = min(width, reach - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        anchor = (low[:len(part) - length + 1] & np.uint64((1 << PLACE_BITS) - 1)).astype("i8")
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        yield first + begin, np.append(first[1:], len(anchor)) - 1 + begin, anchor[first] + begin


def _blocks(length: int, reach: int):
    """A map from texts to their blocks with both digits."""
    core, digest = length - reach + 1, xxhash.xxh3_64_intdigest

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            columns: list = [[] for _ in range(6)]
            for doc_id, data in zip(frame["doc_id"], map(_utf8, frame["text"]), strict=True):
                for first, last, anchor in anchors(data, length, reach):
                    ends = zip(first.tolist(), last.tolist(), anchor.tolist(), strict=True)
                    digits = [(digest(data[a:a + core]), digest(data[f:e + length], a - f)) for f, e, a in ends]
                    both = np.array(digits, "u8").view("i8")
                    for column, values in zip(columns, (np.full(len(first), doc_id), first, last, anchor, *both.T), strict=True):
                        column.append(values)
            if columns[0]:
                yield pd.DataFrame(dict(zip(["doc_id", "first", "last", "anchor", "core", "whole"],
                                            map(np.concatenate, columns), strict=True)))
    return cut


def _windows(length: int):
    """A map from texts and chosen blocks to the blocks' single windows."""
    digest = xxhash.xxh3_64_intdigest

    def frame_of(rows: list[tuple], windows: list[int]) -> pd.DataFrame:
        blocks = pd.DataFrame(rows, columns=["doc_id", "core", "place", "alone", "n"])
        out = blocks.loc[blocks.index.repeat(blocks["n"])]
        within = np.arange(len(out)) - np.repeat((blocks["n"].cumsum() - blocks["n"]).to_numpy(), blocks["n"])
        return out.assign(place=out["place"] + within, window=np.array(windows, "u8").view("i8")).drop(columns="n")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, windows = [], []
        for frame in frames:
            for doc_id, text, blocks in zip(frame["doc_id"], frame["text"], frame["blocks"], strict=True):
                data = _utf8(text)
                for b in blocks:
                    first, last, anchor = b["first"], b["last"], b["anchor"]
                    rows.append((doc_id, b["core"], first, b["alone"], last - first + 1))
                    windows += [digest(data[p:p + length], anchor - p) for p in range(first, last + 1)]
                    if len(windows) > 200_000:
                        yield frame_of(rows, windows)
                        rows, windows = [], []
        if rows:
            yield frame_of(rows, windows)
    return cut


def repeated_spans(docs: DataFrame, length: int = 400, reach: int = 192) -> DataFrame:
    """Byte ranges ``start``, ``end`` of documents where every byte lies in a repeated window; ranges may overlap."""
    docs = docs.select("doc_id", "text").where(F.octet_length("text") >= length)
    # cut twice rather than stored, since most blocks share their core with no other
    blocks = docs.mapInPandas(
        _blocks(length, reach), "doc_id long, first int, last int, anchor int, core long, whole long")
    cores = blocks.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    cores = written(cores.where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed")), "repeated-bytes")
    shared = written(blocks.join(cores, "core"), "repeated-bytes")
    groups = written(shared.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last", "anchor")).alias("at"),
        F.max("mixed").alias("mixed")), "repeated-bytes")
    throughout = written(shared.join(groups.where("n > 1").select("core", "whole"), ["core", "whole"]).select(
        "doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end")), "repeated-bytes")
    chosen = groups.where("mixed").select("at.*", "core", (F.col("n") == 1).alias("alone")).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last", "anchor", "core", "alone")).alias("blocks"))
    windows = written(docs.join(chosen, "doc_id").mapInPandas(
        _windows(length), "doc_id long, core long, place int, alone boolean, window long"), "repeated-bytes")
    twice = windows.groupBy("core", "window").agg(F.count("*").alias("n")).where("n > 1").select("core", "window")
    partly = written(windows.where("alone").join(twice, ["core", "window"]).select(
        "doc_id", F.col("place").alias("start"), (F.col("place") + length).alias("end")), "repeated-bytes")
    return throughout.unionByName(partly)


def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for data, start, end in zip(map(_utf8, texts), starts, ends, strict=True):
        if start is None or not len(start):
            rows.append((data, 0, 0))
            continue
        order = np.argsort(start, kind="stable")
        start, end = start[order], np.maximum.accumulate(end[order])
        opens = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
        begins, stops = start[opens].tolist(), end[np.append(opens[1:], len(end)) - 1].tolist()
        kept = b"".join(data[a:b] for a, b in zip([0, *stops], [*begins, len(data)], strict=True))
        rows.append((kept, len(data) - len(kept), len(begins)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Texts without the bytes of any string of ``length`` bytes that starts at two places or more.

    The places may lie in one document, and all of them are removed; strings
    are judged on the input and never span two documents. Returns per row
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes, which may begin or end inside a character.
    Null counts as the empty text. Rows without ``doc_id`` are left out, rows
    repeated whole are copies of each other, and no other column is read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    without = pandas_udf(_without, "struct<kept: binary, n_removed: long, n_spans: long>")
    joined = docs.join(spans, "doc_id", "left")
    return joined.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         without("text", "spans.start", "spans.end").alias("out")).select(
        "doc_id", "n_bytes", "out.n_removed", "out.n_spans", "out.kept")
