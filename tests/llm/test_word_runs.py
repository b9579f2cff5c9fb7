"""Runs of repeated words against a check of every period; all texts are made up for the tests."""

import hashlib
import random

from spatialep.llm.jobs import word_run_summary
from spatialep.llm.word_runs import find_word_runs


def runs_of(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(least, 2 * q):
                found.setdefault((start, end - start + q), q)
            start = max(end, start + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def texts():
    rng, made = random.Random(9), {0: None, 1: "", 2: " \t\n", 3: "one", 4: "é é " * 30, 5: "\x0b".join("ab" * 20), 6: "la " * 5000}
    for k in range(10, 300):
        words = rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 8])], k=rng.randint(0, 70))
        if words and k % 2:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randint(2, 6)
            words[a:] = [words[a + i % p] for i in range(len(words) - a)]
        made[k] = " ".join(words)
    return made


def split(text):
    return (text or "").encode().split()


def test_runs_match_a_check_of_every_period(spark):
    made = texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in made.items()], "doc_id long, text string, runs string, n_words int")
    for least in (12, 5):
        rows = find_word_runs(docs, least).collect()
        assert len(rows) == len(made)
        for r in rows:
            words = split(made[r.doc_id])
            runs = runs_of(words, least)
            assert [tuple(run) for run in r.runs] == runs and r.n_words == len(words)
            gone = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_summary_names_the_longest_run(spark):
    made = {1: "x y " * 8 + "end " + "a b c d " * 4, 2: "no run here", 3: None, 4: "q " * 12 + "r " * 12}
    rows = {r.doc_id: r for r in word_run_summary(spark.createDataFrame(list(made.items()) + [(None, "z " * 13)], "doc_id long, text string")).collect()}
    assert [tuple(rows[k])[1:6] for k in (1, 2, 3, 4)] == [(2, 0, 16, 2, 8000), (0, None, None, None, None), (0, None, None, None, None), (2, 0, 12, 1, 12000)]
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,16,2\n17,16,4\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"x y end a b c d").hexdigest()
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[None].length == 13


def test_no_documents(spark):
    assert word_run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
