"""Language identification of whole texts, with spans of mixed languages.

Every word gets a score per language from its character n-grams. The script
of its letters first narrows the candidates to languages written that way.
A Viterbi pass over the words then labels spans: changing the language costs
a penalty, so single foreign-looking words do not break a span.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BUCKETS = 1 << 16
LETTERS_MAX = 40  # longer runs of letters are cut into several words
# Thai, Lao, kana and Chinese characters are written without spaces; a few of them count as a word.
UNSPACED = "\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
WORD = re.compile(rf"[^\W\d_{UNSPACED}]{{1,{LETTERS_MAX}}}|(?:(?=[^\W\d_])[{UNSPACED}]){{1,3}}")
STRETCH = 4096  # words that are decoded together
IMPOSSIBLE = -50.0
LABELLED = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"
UNDETERMINED = "und"

# First code points of script ranges; each range ends where the next begins. 0 is Latin and everything else.
SCRIPT_STARTS = {
    0x0000: 0, 0x0370: 1, 0x0400: 2, 0x0530: 3, 0x0590: 4, 0x0600: 5, 0x0700: 0, 0x0900: 6, 0x0980: 7, 0x0A00: 8,
    0x0E00: 9, 0x0E80: 0, 0x10A0: 10, 0x1100: 11, 0x1200: 0, 0x1F00: 1, 0x2000: 0, 0x3040: 12, 0x3130: 11, 0x3190: 0,
    0x3400: 13, 0xA000: 0, 0xAC00: 11, 0xD7B0: 0, 0xF900: 13, 0xFB00: 0,
}
_STARTS, _SCRIPTS = np.array(list(SCRIPT_STARTS)), np.array(list(SCRIPT_STARTS.values()))


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of one to four letters and the whole word: bucket and word number of each; and each word's script."""
    words = [f" {w[:LETTERS_MAX]} " for w in words]
    size = np.array([len(w) for w in words], "i8")
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")
    word = np.repeat(np.arange(len(words)), size)
    start = np.cumsum(size) - size
    script = _SCRIPTS[np.searchsorted(_STARTS, points[start + 1].astype("i8"), "right") - 1]
    buckets, owners = [], []
    with np.errstate(over="ignore"):
        code = np.zeros(len(points), "u8")
        for n in range(1, 5):
            width = len(points) - n + 1
            if width <= 0:
                break
            code = code[:width] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1:] + np.uint64(n)
            inside = np.flatnonzero(word[:width] == word[n - 1:])
            buckets.append((code[inside] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48))
            owners.append(word[inside])
        powers = np.cumprod(np.full(LETTERS_MAX + 2, 0xC2B2AE3D27D4EB4F, "u8"))
        whole = np.add.reduceat(points * powers[np.arange(len(points)) - np.repeat(start, size)], start)
        buckets.append((whole * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
        owners.append(np.arange(len(words)))
    return np.concatenate(buckets).astype("i8"), np.concatenate(owners), script


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets per language, and which scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray
    switch_penalty: float = 12.0
    known_words: int = 200_000
    index: dict = field(default_factory=dict)
    scores: list = field(default_factory=list)

    def __getstate__(self):
        return self.__dict__ | {"index": {}, "scores": []}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each word for each language, at most 0 for the best one."""
        bucket, owner, script = features(words)
        total = np.stack([np.bincount(owner, self.weights[bucket, k], len(words)) for k in range(len(self.languages))], 1)
        allowed = self.scripts[script]
        total[~allowed & allowed.any(1, keepdims=True)] = -1e9
        return np.maximum(total - total.max(1, keepdims=True), IMPOSSIBLE).astype("f4")

    def numbered(self, texts: pd.Series) -> tuple[list[np.ndarray], np.ndarray]:
        """Word numbers of each text and the scores they point to; stretches without letters are left out."""
        if len(self.index) > self.known_words:
            self.index, self.scores = {}, []
        split = [WORD.findall(t.lower()) if t else [] for t in texts]
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.index]
        lettered = [w for w in new if any(map(str.isalpha, w))]
        first = sum(map(len, self.scores))
        self.index.update(dict.fromkeys(new, -1))
        self.index.update(zip(lettered, range(first, first + len(lettered)), strict=True))
        for k in range(0, len(lettered), 50_000):
            self.scores.append(self.word_scores(lettered[k:k + 50_000]))
        numbers = [np.fromiter(map(self.index.__getitem__, words), "i8", len(words)) for words in split]
        table = np.concatenate(self.scores) if self.scores else np.zeros((0, len(self.languages)), "f4")
        return [n[n >= 0] for n in numbers], table

    def paths(self, stretches: list[np.ndarray], table: np.ndarray) -> list[np.ndarray]:
        """The best language of every word; all stretches advance together, word by word."""
        order = sorted(range(len(stretches)), key=lambda k: -len(stretches[k]))
        size = np.array([len(stretches[k]) for k in order], "i8")
        steps = int(size[0]) if len(size) else 0
        active = np.searchsorted(-size, -np.arange(steps), "left")
        begin = np.cumsum(active) - active
        flat = np.zeros(int(active.sum()), "i8")
        for row, k in enumerate(order):
            flat[begin[:size[row]] + row] = stretches[k]
        came = np.zeros((len(flat), len(self.languages)), "i2")
        best = np.zeros((len(order), len(self.languages)), "f4")
        stay = np.arange(len(self.languages), dtype="i2")
        ends = np.zeros(len(order), "i8")
        for t in range(steps):
            n, a = active[t], begin[t]
            top = best[:n].argmax(1)
            switched = (best[np.arange(n), top] - self.switch_penalty)[:, None]
            moved = switched > best[:n]
            came[a:a + n] = np.where(moved, top[:, None], stay)
            best[:n] = np.where(moved, switched, best[:n]) + table[flat[a:a + n]]
        ends = best.argmax(1)
        labels = np.zeros(len(flat), "i2")
        for t in range(steps - 1, -1, -1):
            n, a = active[t], begin[t]
            labels[a:a + n] = ends[:n]
            ends[:n] = came[np.arange(a, a + n), ends[:n]]
        found: list = [None] * len(order)
        for row, k in enumerate(order):
            found[k] = labels[begin[:size[row]] + row]
        return found

    def label(self, texts: pd.Series) -> pd.DataFrame:
        """Language, share of its words, and spans of each text."""
        numbers, table = self.numbered(texts)
        cuts = [range(0, len(n), STRETCH) for n in numbers]
        paths = iter(self.paths([n[a:a + STRETCH] for n, c in zip(numbers, cuts, strict=True) for a in c], table))
        rows = []
        for c in cuts:
            path = np.concatenate([next(paths) for _ in c]) if len(c) else np.zeros(0, "i2")
            if not len(path):
                rows.append((UNDETERMINED, 0.0, []))
                continue
            counts = np.bincount(path, minlength=len(self.languages))
            edges = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]]).tolist()
            spans = [{"start": a, "end": b, "lang": self.languages[path[a]]} for a, b in zip(edges, edges[1:])]
            rows.append((self.languages[counts.argmax()], float(counts.max() / len(path)), spans))
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])


def train_language_model(labelled: DataFrame, docs_per_language: int = 1500, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are passed over.

    At most about ``docs_per_language`` documents of each language are used,
    picked by a hash of the text. With no usable row at all the model knows no
    language and calls every text undetermined.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((14, 0), bool))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                words = pd.Series([w for t in texts for w in WORD.findall(t.lower())], dtype=object).value_counts()
                if not len(words):
                    continue
                bucket, owner, script = features(list(words.index))
                seen = np.bincount(bucket, words.to_numpy()[owner], BUCKETS)
                used = np.bincount(script, words.to_numpy(), 14)
                keys = np.concatenate([np.flatnonzero(seen), -1 - np.flatnonzero(used)])
                yield pd.DataFrame({"lang": lang, "bucket": keys, "n": np.concatenate([seen[seen > 0], used[used > 0]])})

    counts = sample.mapInPandas(count, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    frame = counts.toPandas()  # at most BUCKETS rows and 14 scripts per language
    table, scripts = np.zeros((BUCKETS, len(languages))), np.zeros((14, len(languages)))
    column = frame["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy("i8")
    bucket, n = frame["bucket"].to_numpy("i8"), frame["n"].to_numpy()
    table[bucket[bucket >= 0], column[bucket >= 0]] = n[bucket >= 0]
    scripts[-1 - bucket[bucket < 0], column[bucket < 0]] = n[bucket < 0]
    weights = np.log((table + smoothing) / (table.sum(0) + smoothing * BUCKETS))
    return LanguageModel(languages, weights, scripts > 0.01 * scripts.sum(0))


def language_of(text: Column, model) -> Column:
    """Struct of ``lang``, ``score`` and ``spans``; ``model`` is a broadcast ``LanguageModel``.

    ``score`` is the share of words in spans of that language. Spans are ranges
    of words. Null texts and texts without a letter are ``und`` with score 0.
    Whole texts count: long runs of letters are several words.
    """
    @pandas_udf(LABELLED)
    def label(texts: pd.Series) -> pd.DataFrame:
        known = model.value
        if not known.languages:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0, "spans": [[]] * len(texts)})
        return pd.concat([known.label(texts[k:k + 2000]) for k in range(0, len(texts), 2000)], ignore_index=True)
    return label(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, **training) -> DataFrame:
    """``doc_id`` with the language, score and spans of each text, learned from ``labelled``."""
    model = docs.sparkSession.sparkContext.broadcast(train_language_model(labelled, **training))
    return docs.select("doc_id", language_of(F.col("text"), model).alias("label")).select("doc_id", "label.*")
