"""Scores against a target corpus, computed again in plain Python from all other documents. All texts are made up."""

import math
import random
from collections import Counter

import pytest

from spatialep.llm.target_scores import BOUNDARY, PAIR_WEIGHT, SHAPES, WORD_WEIGHT, score_against_target, shape, tokens_of

SIZE = 6


def expected_losses(rows: list[tuple], targets: set[int]) -> list[tuple]:
    """Losses of each row under both models, counted anew without the row itself."""
    every = Counter(t for _, text in rows for t in tokens_of(text))
    frequent = {w: k for k, (w, _) in enumerate(sorted(every.items(), key=lambda x: (-x[1], x[0]))[:SIZE], SHAPES + 1)}
    kind = lambda w: frequent.get(w, shape(w))
    kinds = SHAPES + 1 + len(frequent)
    tokens = [tokens_of(text) for _, text in rows]
    size = {False: sum(map(len, tokens)), True: sum(len(t) for t, (k, _) in zip(tokens, rows, strict=True) if k in targets)}
    names = Counter(kind(w) for w in every if w not in frequent)
    in_class = {model: Counter(kind(w) for t, (k, _) in zip(tokens, rows, strict=True) if not model or k in targets for w in t)
                for model in (True, False)}
    result = []
    for at, own in enumerate(tokens):
        losses = []
        for model in (True, False):
            others = [t for k, t in enumerate(tokens) if k != at and (not model or rows[k][0] in targets)]
            classes = [[BOUNDARY, *map(kind, t)] for t in others]
            pairs = Counter(p for c in classes for p in zip(c, c[1:]))
            first, single = Counter(p[0] for p in pairs.elements()), Counter(p[1] for p in pairs.elements())
            words = Counter(w for t in others for w in t)
            weight = PAIR_WEIGHT * ((size[True] + 1) / (size[False] + 1) if model else 1)
            loss, before = 0.0, BOUNDARY
            for word in own:
                k = kind(word)
                alone = (single[k] + 1) / (single.total() + kinds)
                loss -= math.log((pairs[before, k] + weight * alone) / (first[before] + weight))
                if word not in frequent:
                    added = WORD_WEIGHT * ((in_class[True][k] + 1) / (in_class[False][k] + 1) if model else 1)
                    loss -= math.log((words[word] + added) / (single[k] + added * names[k]))
                before = k
            losses.append(loss / len(own) if own else None)
        result.append((rows[at][0], len(own), *losses))
    return result


def test_losses_equal_a_count_of_all_other_documents(spark):
    rng = random.Random(2)
    words = ["the", "a", "of", ".", "cat", "dogs", "Tree", "XML", "42", "1999", "überall", "日本", "$", "elephants", "once"]
    rows = [(k, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(1, 40)))) for k in range(25)]
    rows += [(None, None), (30, None), (31, ""), (None, "the cat"), (3, "a second text under this id"), (32, "x" * 5000), (33, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for targets, named in (({1, 3, 4, 9, 12, 30, 77}, 4), (set(), 1000)):
        ids = spark.createDataFrame([(k,) for k in [*targets, *targets, None]], "doc_id long")
        found = score_against_target(docs, ids, SIZE, named).drop("score").collect()
        for got, want in zip(sorted(map(tuple, found), key=str), sorted(expected_losses(rows, targets), key=str), strict=True):
            assert got[:2] == want[:2]
            assert got[2:] == (want[2:] if None in want else pytest.approx(want[2:], rel=1e-5))


def test_rare_words_count_by_name(spark):
    rows = [(k, "the of and " * 5 + ("kindly" if k < 10 else "nastly")) for k in range(20)]
    rows += [(20, "the of kindly"), (21, "the of nastly")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_against_target(docs, docs.where("doc_id < 10"), 3).collect()}
    assert scores[20] < scores[21]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_against_target(docs, docs).collect() == []
