"""Corpus operators against brute force on small rows that the tests build.

All texts are made up, including odd ones: null, empty, repeated and very long.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from spatialep.llm import simhash
from spatialep.llm.archives import LoserTree, capture_history, write_archives
from spatialep.llm.components import connected_components
from spatialep.llm.decontamination import find_benchmark_passages
from spatialep.llm.exact_copies import OwnerTrie, find_exact_copies
from spatialep.llm.language import identify_languages
from spatialep.llm.main_text import extract_main_text, parse
from spatialep.llm.pieces import PieceEncoder
from spatialep.llm.repeated_bytes import remove_repeated_bytes
from spatialep.llm.target_scores import score_against_target

DOCS = "doc_id long, text string, lang string, doc_id_ string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared, edited = prose(1, 90), prose(2, 300).split()
    changed = edited.copy()
    changed[150] = "changed"
    return {0: None, 1: "", 2: "Same TEXT é", 3: "same text é", 4: "same text É", 5: f"{prose(3, 40)} {shared} {prose(4, 30)}",
            6: f"{prose(5, 10)} {shared}", 7: " ".join(edited), 8: " ".join(changed), 9: "ab" * 600, 10: prose(6, 20_000),
            11: " ".join(edited), 12: "\x00 \t\n", 13: "?!", 14: "日本語 text"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", "x") for k, t in texts.items()], DOCS).repartition(3).cache()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_copies_keep_the_largest_id(docs, texts):
    groups = {}
    for k, t in texts.items():
        groups.setdefault(lowered(t), []).append(k)
    for r in find_exact_copies(docs, trie_bytes=1000).collect():
        group = groups[lowered(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256(lowered(texts[r.doc_id]).encode()).hexdigest()
    assert find_exact_copies(docs.limit(0)).count() == 0


def test_trie_gives_back_what_was_added():
    rng, trie, want, got = random.Random(7), OwnerTrie(largest=False), {}, {}
    for k in range(2000):
        text = bytes(rng.choices(b"ab", k=rng.randint(0, 9)))
        trie.add(text, k)
        want[text] = (min(k, want.get(text, (k, 0))[0]), want.get(text, (0, 0))[1] + 1)
    for text, owner, copies in [*trie.spill(), *trie.drain()]:
        assert text not in got
        got[text] = (owner, copies)
    assert got == want


def test_repeated_bytes_match_a_count_of_all_windows(docs, texts):
    data, seen = {k: (t or "").encode() for k, t in texts.items()}, {}
    for b in data.values():
        for p in range(len(b) - 399):
            seen[b[p:p + 400]] = seen.get(b[p:p + 400], 0) + 1
    for r in remove_repeated_bytes(docs).collect():
        b, gone = data[r.doc_id], np.zeros(len(data[r.doc_id]), bool)
        for p in range(len(b) - 399):
            if seen[b[p:p + 400]] > 1:
                gone[p:p + 400] = True
        assert bytes(r.kept) == bytes(x for x, g in zip(b, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_fingerprint_links_hold_with_crowded_keys(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(5)}
    for p in list(prints):
        prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(60)}
    prints = sorted(prints)
    rows = [(p - (1 << 64) if p >> 63 else p, k) for k, p in enumerate(prints)]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "bits long, owner long"), 2, crowd=8)
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    label = list(range(len(prints)))
    for _ in prints:
        new = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == label:
            break
        label = new
    assert [got.get(k, k) for k in range(len(prints))] == label


def test_near_copies_include_odd_texts(docs, texts):
    rows = {r.doc_id: r for r in simhash.find_near_copies(docs).collect()}
    assert len(rows) == len(texts) and all(r.bits & (1 << 64) - 1 == simhash.simhash(texts[k]) for k, r in rows.items())
    assert rows[0].bits == rows[1].bits == 0 and rows[1].component_id == 0 and rows[11].component_id == 7


def test_benchmark_windows_match_a_scan(spark, docs, texts):
    words = (texts[5] or "").split()
    items = [(1, " ".join(words[3:20])), (2, "same text"), (3, None), (4, "never seen here"), (1, "same text"), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one, many = (sorted(find_benchmark_passages(docs, benchmark, block_bytes=b).select(
        "doc_id", "n_words", "n_hit", "items", "contaminated").collect()) for b in (1 << 20, 60))
    assert one == many and len(one) == len(texts)
    hit = {r.doc_id: (r.n_hit, r["items"]) for r in one if r.contaminated}
    assert hit == {2: (2, [1, 2]), 3: (2, [1, 2]), 4: (2, [1, 2]), 5: (17, [1])}


def test_benchmark_windows_equal_brute_force_for_any_block_size(spark):
    rng, word = random.Random(8), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    say = lambda n: " ".join(rng.choices(["a", "B", "cé", "d1"], k=n))  # few words, so that windows occur by chance
    items = [(k % 25, say(rng.choice([0, 1, 4, 6, 9]))) for k in range(30)] + [(None, "b a b a b"), (7, None)]
    rows = [(k % 40, say(rng.randint(0, 60))) for k in range(60)] + [(None, "b a b a b a"), (None, None), (5, "same a b"), (5, "same a b")]
    expected = []
    for doc_id, text in rows:
        words = word.findall((text or "").lower())
        hit, found = set(), set()
        for item_id, item in items:
            test = word.findall((item or "").lower())
            for window in [test[k:k + 5] for k in range(max(1, len(test) - 4))] if test else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {item_id} - {None}
        expected.append((doc_id, len(words), len(hit), sorted(found), bool(hit)))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 150):
        got = find_benchmark_passages(docs, benchmark, window=5, block_bytes=size).drop("spans").collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        encoder = PieceEncoder(file.read())
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(3)
    alphabet = list("  aeinrstTHE.,\n\t019▁éßñ日本🙂\x00") + ["the", " of", "ing", "</s>", "<0x0A>", "     "]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(1500)] + ["", " ", "a" * 3000]
    ids = encoder.encode(texts)
    assert [i.tolist() for i in ids] == [library.encode(t, add_eos=True) for t in texts]
    assert encoder.decode(ids) == [library.decode(i.tolist()) for i in ids]
    assert encoder.encode([None])[0].tolist() == [library.eos_id()]


def test_languages_and_mixed_texts(spark):
    en, de = "the cat and the dog went with her to that house", "der hund und die katze gehen nicht mit ihm in das haus"
    labelled = spark.createDataFrame([(t, k) for t, k in ((en, "en"), (de, "de"), ("кошка и собака", "ru"), (None, "en"), (en, None))] * 5,
                                     "text string, lang string")
    docs = spark.createDataFrame([(1, en), (2, de), (3, f"{en} {en} {de}"), (4, None), (5, "12 + 3"), (6, "собака")], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(docs, labelled).collect()}
    assert [got[k].lang for k in range(1, 7)] == ["en", "de", "en", "und", "und", "ru"]
    assert [s.lang for s in got[3].spans] == ["en", "de"] and all(0 <= r.score <= 1 for r in got.values())


def test_target_like_texts_score_lower(spark):
    docs = spark.createDataFrame([(k, prose(k % 7, 60) if k % 2 else f"{prose(k % 5, 60)} $$$ %%%".upper()) for k in range(40)] + [(99, None)],
                                 "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_against_target(docs, docs.where("doc_id % 4 = 1"), 50).collect()}
    assert scores[99] is None and max(scores[k] for k in range(1, 40, 2)) < min(scores[k] for k in range(0, 40, 2))


def test_archives_return_all_pages_in_order(spark, scratch):
    long = "<p>" + "x" * 1500
    pages = {1: ("http://b.org/2", long), 2: ("https://www.a.org/", long), 3: (None, None), 4: ("http://a.org/1\r\nX: y", "WARC/1.1\r\n\r\n\r\né"), 5: ("http://b.org/2", "")}
    write_archives(spark.createDataFrame([(k, *v) for k, v in pages.items()], "page_id long, url string, html string"), scratch + "/warc", records_per_file=2)
    rows = capture_history(spark, scratch + "/warc").collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows) and {r.record_id for r in rows} == set(pages)
    for r in rows:
        payload = (pages[r.record_id][1] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.record_id == 1 else ("response", None))


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 5, 8])
def test_loser_tree_merges(runs):
    rng = random.Random(runs)
    parts = [sorted((rng.randrange(50), k, i) for i in range(rng.randrange(20))) for k in range(runs)]
    assert list(LoserTree(parts)) == sorted(x for p in parts for x in p)


def test_main_text_leaves_out_the_rest(spark):
    def page(k):
        return (f"<html><title>t</title><nav><a href=x>{prose(k, 3)}</a></nav><div class=ad>{prose(k + 1, 9)}</div><article><h1>A &amp; {k}</h1>"
                f"<p>{prose(k + 2, 50)}.<br>more\n text</p></article><footer>&copy; {k}</footer><script>var x='</p>'</script>")
    pages = spark.createDataFrame([(k, page(k)) for k in range(40)] + [(98, None), (99, "no < markup")], "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert all(got[k] == f"A & {k}\n{prose(k + 2, 50)}. more text" for k in range(40)) and got[98] == ""


@pytest.mark.parametrize("before", [
    "<head><title>T</title><meta charset=utf-8><body>", "<head><script>'<p>'</script></head><body>", "<head><title>T</title>",
    "<body><button>", "<body><select>", "<body><object data=x>", "<head><style>p {}</style><body><svg>"])
def test_text_after_unclosed_elements_is_read(before):
    nodes = parse(f"<html>{before}<article><p>first</p><p>second</p></article><button>more</button></html>")
    assert [t for v in nodes for _, t in v.texts] == ["first", "second"]


def test_unclosed_scripts_hide_the_rest():
    assert [t for v in parse("<p>first</p><script>var x = '<p>second</p>'") for _, t in v.texts] == ["first"]
