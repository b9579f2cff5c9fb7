"""Cross-entropy difference of documents between a target and the whole corpus.

Two models with one vocabulary and one way of smoothing are counted over all
documents: one from the target documents, one from everything. A text that the
target model predicts better than the background model resembles the target.

Both are class-based bigram models. Each frequent word is a class of its own,
and the others are classed by their shape, so the table of class pairs has a
fixed size and is sent to the executors. Which word of its class a rarer word is
depends on the counts of every word in the corpus. These are a distributed
table; the counts of its most frequent words are sent to the executors as well,
and all others are joined with the documents that hold them. No document is
scored by its own words: its counts are taken out of the models first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spatialep.llm.tables import written

TOKEN = re.compile(r"\w+|[^\w\s]")
SHAPES = 16  # classes for words outside the vocabulary
BOUNDARY = SHAPES  # stands before the first word
# Smoothing of the background model, in places of the corpus; that of the target model is smaller by its share of the corpus,
# so what neither has seen favours none.
PAIR_WEIGHT, WORD_WEIGHT = 1000.0, 2.0
SCORED = ["n_tokens", "near", "far", "word", "n", "n_class"]


def shape(token: str) -> int:
    """Class of a rare token: digits, symbols, capitals or plain letters, each by length."""
    kind = 0 if token.isalpha() and not token.isupper() else 1 if token.isalpha() else 2 if token.isdigit() else 3
    return 4 * kind + min(3, len(token) // 4)


class _Numbers(dict):
    """Token numbers; a token seen for the first time gets the class of its shape."""

    def __missing__(self, token: str) -> int:
        return shape(token)


@dataclass
class TokenNumbers:
    """Class numbers: shapes, the text boundary, then the most frequent words."""

    words: list[str]

    def __post_init__(self):
        self.size = SHAPES + 1 + len(self.words)
        self.numbers = _Numbers((w, k) for k, w in enumerate(self.words, SHAPES + 1))

    def classes(self, tokens: list[str]) -> np.ndarray:
        """The class of each token."""
        return np.fromiter(map(self.numbers.__getitem__, tokens), "i8", len(tokens))

    def pairs(self, classes: np.ndarray) -> np.ndarray:
        """Each class together with the one before it, as one number."""
        return np.concatenate([[BOUNDARY], classes[:-1]]) * self.size + classes if len(classes) else classes


def tokens_of(text: str | None) -> list[str]:
    """Words and single signs."""
    return TOKEN.findall(text) if text else []


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the target documents and in all documents."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = Counter(), Counter()

        def table() -> pd.DataFrame:
            words = list(counts[1])
            return pd.DataFrame({"word": words, "in_target": [counts[0][w] for w in words], "in_all": [counts[1][w] for w in words]})

        for frame in frames:
            for text, target in zip(frame["text"], frame["target"], strict=True):
                tokens = tokens_of(text)
                counts[1].update(tokens)
                if target:
                    counts[0].update(tokens)
                if len(counts[1]) > 200_000:
                    yield table()
                    counts[0].clear()
                    counts[1].clear()
        if counts[1]:
            yield table()

    return docs.select("text", "target").mapInPandas(count, "word string, in_target long, in_all long").groupBy("word").agg(
        F.sum("in_target").alias("in_target"), F.sum("in_all").alias("in_all"))


def pair_counts(docs: DataFrame, vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Counts of token pairs in the target documents and in all documents, as square tables."""
    size = vocabulary.value.size

    def count(frames):
        totals = np.zeros((2, size * size), "i8")
        for frame in frames:
            for text, target in zip(frame["text"], frame["target"], strict=True):
                pairs = vocabulary.value.pairs(vocabulary.value.classes(tokens_of(text)))
                np.add.at(totals[1], pairs, 1)
                if target:
                    np.add.at(totals[0], pairs, 1)
        seen = np.flatnonzero(totals[1])
        for k in range(0, len(seen), 100_000):
            part = seen[k:k + 100_000]
            yield pd.DataFrame({"pair": part, "target": totals[0, part], "everything": totals[1, part]})

    frame = docs.select("text", "target").mapInPandas(count, "pair int, target long, everything long").groupBy("pair").agg(
        F.sum("target").alias("target"), F.sum("everything").alias("everything")).toPandas()
    tables = np.zeros((2, size * size))
    tables[:, frame["pair"].to_numpy("i8")] = frame[["target", "everything"]].to_numpy().T
    return tables[0].reshape(size, size), tables[1].reshape(size, size)


class PairModel:
    """Class pairs of one corpus, smoothed by ``weight`` places towards the frequency of the single class."""

    def __init__(self, counts: np.ndarray, weight: float):
        self.counts, self.before, self.single = counts.astype("f4").ravel(), counts.sum(1), counts.sum(0)
        self.total, self.weight = counts.sum(), weight

    def loss(self, pairs: np.ndarray, n: np.ndarray, counted: bool) -> float:
        """Negative log-probability of a text with these distinct ``pairs``; ``counted`` if the model has seen it."""
        size = len(self.single)
        before, this = np.divmod(pairs, size)
        together, first, alone, total = self.counts[pairs], self.before[before], self.single[this], self.total
        if counted:
            together, total = together - n, total - n.sum()
            first = first - np.bincount(before, n, size)[before]
            alone = alone - np.bincount(this, n, size)[this]
        return -float(n @ np.log((together + self.weight * (alone + 1) / (total + size)) / (first + self.weight)))


@dataclass
class NamedWords:
    """Counts of the more frequent ones of the rarer words, with totals of their classes."""

    place: dict[str, int]
    counts: np.ndarray
    classes: np.ndarray
    in_class: np.ndarray
    class_words: np.ndarray
    added: np.ndarray

    def loss(self, places: np.ndarray, n: np.ndarray, n_class: np.ndarray, counted: bool) -> float:
        """Negative log-probability of these words among those of their classes, for all their places in a text."""
        kinds = self.classes[places]
        added, own = self.added[kinds], int(counted)
        return -float(n @ np.log((self.counts[places] - own * n + added)
                                 / (self.in_class[kinds] - own * n_class + added * self.class_words[kinds])))


def _word_loss(model: str, counted: Column) -> Column:
    """The same loss for one word that was joined with its counts."""
    own, own_class = F.when(counted, F.col("n")).otherwise(0), F.when(counted, F.col("n_class")).otherwise(0)
    added = F.col(f"added_{model}")
    return -F.col("n") * F.log((F.col(model) - own + added) / (F.col(f"class_{model}") - own_class + added * F.col("class_words")))


def score_against_target(docs: DataFrame, target_ids: DataFrame, vocabulary_size: int = 1000,
                         named_words: int = 100_000) -> DataFrame:
    """Per-token losses of every document under the target and the background model.

    ``target_ids`` lists the ``doc_id`` of the target documents. Returns one row
    per document, also where ids are null or repeated: ``doc_id``, ``n_tokens``,
    ``target_loss``, ``background_loss`` and ``score``, their difference: the
    lower, the closer to the target. Texts that are null or without tokens have
    null losses. Without any target document the target model knows only the
    vocabulary. The ``vocabulary_size`` most frequent words are classes of their
    own; all others count by name within the class of their shape. The counts of
    the next ``named_words`` are held by every worker, which changes no result.
    """
    context = docs.sparkSession.sparkContext
    wanted = target_ids.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("target", F.lit(True))
    marked = written(docs.select("doc_id", "text").join(written(wanted, "target-scores").hint("merge"), "doc_id", "left").select(
        "doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"), F.monotonically_increasing_id().alias("row")), "target-scores")
    shape_of = pandas_udf(lambda words: words.map(shape), "long")
    words = written(word_counts(marked).withColumn("class", shape_of("word")), "target-scores")
    top = words.orderBy(F.desc("in_all"), "word").limit(vocabulary_size + named_words).toPandas()
    frequent, named = top["word"][:vocabulary_size].tolist(), top[vocabulary_size:]
    vocabulary = context.broadcast(TokenNumbers(frequent))
    near, far = pair_counts(marked, vocabulary)
    share = (near.sum() + 1) / (far.sum() + 1)
    models = context.broadcast((PairModel(near, PAIR_WEIGHT * share), PairModel(far, PAIR_WEIGHT)))

    frequent_words = docs.sparkSession.createDataFrame([(w,) for w in frequent], "word string")
    rarer = words.join(F.broadcast(frequent_words), "word", "left_anti")
    classes = rarer.groupBy("class").agg(
        F.sum("in_target").alias("class_in_target"), F.sum("in_all").alias("class_in_all"), F.count("*").alias("class_words")
    ).withColumn("added_in_target", WORD_WEIGHT * (F.col("class_in_target") + 1) / (F.col("class_in_all") + 1)
    ).withColumn("added_in_all", F.lit(WORD_WEIGHT)).toPandas()
    totals = classes.set_index("class").reindex(range(SHAPES), fill_value=0)
    place = {w: k for k, w in enumerate(named["word"])}
    word_models = context.broadcast(tuple(
        NamedWords(place, *(c.to_numpy() for c in (named[m], named["class"], totals[f"class_{m}"], totals["class_words"], totals[f"added_{m}"])))
        for m in ("in_target", "in_all")))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, (near, far), (near_words, far_words) = vocabulary.value, models.value, word_models.value
        for frame in frames:
            for k in range(0, len(frame), 500):
                part, rows = frame[k:k + 500], []
                for text, target in zip(part["text"], part["target"], strict=True):
                    tokens = tokens_of(text)
                    classes = known.classes(tokens)
                    pairs, n = np.unique(known.pairs(classes), return_counts=True)
                    rare = Counter(tokens[i] for i in np.flatnonzero(classes < SHAPES))
                    words, n_words = list(rare), np.fromiter(rare.values(), "i8", len(rare))
                    n_class = np.bincount(classes, minlength=SHAPES)[known.classes(words)]
                    places = np.fromiter((near_words.place.get(w, -1) for w in words), "i8", len(words))
                    held = places >= 0
                    here = places[held], n_words[held], n_class[held]
                    rows.append((len(tokens), near.loss(pairs, n, target) + near_words.loss(*here, target),
                                 far.loss(pairs, n, True) + far_words.loss(*here, True),
                                 [words[i] for i in np.flatnonzero(~held)], n_words[~held], n_class[~held]))
                yield pd.concat([part[["row", "doc_id", "target"]].reset_index(drop=True), pd.DataFrame(rows, columns=SCORED)], axis=1)

    scored = written(marked.mapInPandas(score, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, target boolean, "
        "n_tokens long, near double, far double, word array<string>, n array<long>, n_class array<long>"), "target-scores")
    class_totals = docs.sparkSession.createDataFrame(
        list(classes.itertuples(index=False, name=None)),
        "class long, class_in_target long, class_in_all long, class_words long, added_in_target double, added_in_all double")
    each = scored.select("row", "target", F.inline(F.arrays_zip("word", "n", "n_class")))
    by_word = each.join(rarer.join(F.broadcast(class_totals), "class"), "word").groupBy("row").agg(
        F.sum(_word_loss("in_target", F.col("target"))).alias("near_words"), F.sum(_word_loss("in_all", F.lit(True))).alias("far_words"))
    per_token = lambda pairs, words: F.when(F.col("n_tokens") > 0, (F.col(pairs) + F.coalesce(words, F.lit(0.0))) / F.col("n_tokens"))
    return scored.select("row", "doc_id", "n_tokens", "near", "far").join(by_word, "row", "left").select(
        "doc_id", "n_tokens", per_token("near", "near_words").alias("target_loss"), per_token("far", "far_words").alias("background_loss")
    ).withColumn("score", F.col("target_loss") - F.col("background_loss"))
