"""The corpus pipeline on made-up documents, odd ones included."""

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

from spatialep.llm.language import identify_languages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_clean_documents_pass_and_the_rest_goes(spark, scratch):
    clean = {k: prose(100 + k, 60) for k in range(1, 6)}
    leaked = prose(200, 30)
    rows = [(k, t, None, "s", 1) for k, t in clean.items()]
    rows += [(None, prose(110, 60), None, "s", 1), (None, prose(111, 60), None, "s", 1), (7, clean[1].upper(), None, "s", 1),
             (None, clean[2], None, "s", 1), (8, None, None, "s", 1), (9, "12 + 3", None, "s", 1), (10, "", None, None, None),
             (11, f"{prose(112, 20)} {leaked}", None, "s", 1), (None, f"{prose(113, 20)} {leaked}", None, "s", 1)]
    for labelled in (False, True):
        folder = f"{scratch}/{labelled}"
        docs = [(k, t, "en" if labelled else None, s, n) for k, t, _, s, n in rows]
        spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        out = corpus_pipeline.run(spark, folder).collect()
        assert sorted(r.doc_id for r in out if r.doc_id is not None) == [2, 3, 4, 5, 7]
        assert len(out) == 7 and all(r.round_trip and r.n_tokens > 1 for r in out)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_long_runs_count_as_many_words(spark):
    chinese = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏" * 6
    labelled = spark.createDataFrame([("the cat and the dog went home", "en"), (chinese, "zh")] * 3, "text string, lang string")
    docs = spark.createDataFrame([(1, f"the cat went home {chinese} and the dog"), (2, "the cat 天地 went home")], "doc_id long, text string")
    assert {r.doc_id: r.lang for r in identify_languages(docs, labelled).collect()} == {1: "zh", 2: "en"}


def test_many_languages(spark):
    labelled = spark.createDataFrame([(prose(k, 30), f"l{k:03}") for k in range(200)], "text string, lang string")
    docs = spark.createDataFrame([(k, prose(k, 30)) for k in (3, 150, 199)], "doc_id long, text string")
    assert {r.doc_id: r.lang for r in identify_languages(docs, labelled).collect()} == {3: "l003", 150: "l150", 199: "l199"}
