"""WARC archives of pages and their capture index.

Archives are written by Spark's text writer: the separator between records is
the blank line pair that ends a WARC record. Reading an archive gives a run of
index entries in order of URL key and capture time; the runs are split at
common key boundaries, and each range is merged by a loser tree, so that the
partitions of the result follow each other in one global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatialep.llm.tables import written

RECORD_END = "\r\n\r\n"
ENTRY = ("url_key string, captured_at string, record_id long, url string, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long, file string, offset long, length long")
FIELDS = [f.split()[0] for f in ENTRY.split(", ")]
URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?::\d*)?([^#]*)", re.IGNORECASE)
RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")


def url_key(url: str) -> str:
    """Sort key of a URL: reversed host, then path and query, so that a site's pages are neighbours."""
    parts = URL.match(url)
    if not parts:
        return url.lower()
    return f"{','.join(reversed(parts[1].lower().split('.')))}){parts[2] or '/'}"


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields])


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None, min_revisit_bytes: int = 1000,
                   records_per_file: int = 5000) -> None:
    """Write one WARC record per row of ``page_id``, ``url``, ``html`` as gzip files in ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is stored as a response and the others as revisits of it.
    Null html is an empty payload, a null url is left out of the record, and
    rows without an id are not archived. ``captured_at`` defaults to now.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.octet_length(html).alias("n_bytes"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.date_format(captured_at if captured_at is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    owners = written(pages.where(F.col("n_bytes") >= min_revisit_bytes).groupBy("digest", "n_bytes").agg(
        F.max("page_id").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n"), "archives")
    revisit = F.col("owner").isNotNull() & (F.col("owner") != F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, "html"))
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "owner"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(body)))
    records = pages.join(owners, ["digest", "n_bytes"], "left").select(
        F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n\r\n"), body).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file).text(folder)


def _header(stream: io.BufferedIOBase) -> dict[str, str]:
    """Fields up to the next empty line, by lower-case name; the first line is under the empty name."""
    fields = {"": stream.readline().decode().strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(content: bytes, file: str) -> Iterator[tuple]:
    """Index entries of one archive; a payload that does not match its digest is an error."""
    stream, offset = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))), 0
    while stream.peek(1):
        header = _header(stream)
        if not header[""].startswith("WARC/"):
            raise ValueError(f"{file}: no WARC record at {offset}")
        block = stream.read(int(header["content-length"]))
        http = io.BytesIO(block)
        size, payload = int(_header(http)["content-length"]), http.read()
        digest = header["warc-payload-digest"].removeprefix("sha1:")
        if header["warc-type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"{file}: damaged payload in the record at {offset}")
        stream.read(len(RECORD_END))
        url, refers = header.get("warc-target-uri"), RECORD_ID.match(header.get("warc-refers-to", ""))
        end = stream.tell()
        yield (url_key(url or ""), header["warc-date"], int(RECORD_ID.match(header["warc-record-id"])[1]), url,
               header["warc-type"], size, digest, int(refers[1]) if refers else None, file, offset, end - offset)
        offset = end


class LoserTree:
    """Merge of sorted runs: each inner node keeps the loser of its match, so the next winner costs one path."""

    def __init__(self, runs: Iterable[Iterable[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * len(self.runs)
        self.winner = -1
        for run in range(len(self.runs)):
            self._play(run)

    def _wins(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[a] is not None
        return self.heads[a] < self.heads[b]

    def _play(self, run: int) -> None:
        """Let ``run`` rise to the top; while the tree fills up it stops at the first free node."""
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = run
                return
            if self._wins(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            self.heads[self.winner] = next(self.runs[self.winner], None)
            self._play(self.winner)


def _index_file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for file, content in zip(frame["path"], frame["content"], strict=True):
            yield _frame(sorted(read_records(content, file), key=lambda e: e[:3]))


def _frame(entries: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(entries, columns=FIELDS).astype({"refers_to": "Int64"})


def _merge_range(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    runs: dict[str, list[tuple]] = {}
    for frame in frames:
        frame = frame.astype({"refers_to": object}).where(frame.notna(), None)
        for entry in frame.itertuples(index=False, name=None):
            runs.setdefault(entry[8], []).append(entry)
    order = [[(e[:3], e[8:10], e) for e in run] for run in runs.values()]
    for run in order:
        run.sort(key=lambda e: e[:2])  # already in order unless the shuffle delivered it in pieces
    merged: list[tuple] = []
    for entry in LoserTree(order):
        merged.append(entry[2])
        if len(merged) == 50_000:
            yield _frame(merged)
            merged = []
    if merged:
        yield _frame(merged)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Index of all archives in ``folder``, ordered by URL key, capture time and record id.

    Key ranges include the record id, so the captures of one very popular URL
    are spread over several ranges. An empty folder gives an empty index.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    runs = written(files.mapInPandas(_index_file, ENTRY), "capture-index")
    return runs.repartitionByRange("url_key", "captured_at", "record_id").mapInPandas(_merge_range, ENTRY)
