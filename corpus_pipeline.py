"""Turns raw documents into deduplicated, decontaminated and tokenised training text.

Every stage takes the session, the documents that are left and the data folder.
Stages drop whole documents and leave the columns of those they keep alone; the
last one returns subword ids. Documents without ``doc_id`` are documents like any
other: stages that compare documents number them for themselves.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatialep.llm.decontamination import find_benchmark_passages
from spatialep.llm.exact_copies import find_exact_copies
from spatialep.llm.language import UNDETERMINED, language_of, train_language_model
from spatialep.llm.pieces import encode_pieces
from spatialep.llm.simhash import find_near_copies
from spatialep.llm.tables import read_table, written


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Ids given to documents without one lie below this.
NAMELESS = -(1 << 62)


def naming_all(stage: Stage) -> Stage:
    """The stage with an id for every document while it runs; those that had none have none afterwards."""
    @wraps(stage)
    def run_named(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if docs.where(F.col("doc_id").isNull()).isEmpty():
            return stage(spark, docs, sf_dir)
        given = F.coalesce(F.col("doc_id").cast("long"), F.lit(NAMELESS) - F.monotonically_increasing_id())
        kept = stage(spark, written(docs.withColumn("doc_id", given), "corpus-pipeline"), sf_dir)
        return kept.withColumn("doc_id", F.when(F.col("doc_id") > NAMELESS, F.col("doc_id")))
    return run_named


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language: null, empty or without a letter.

    If no document has a language to learn from, only the letters count.
    """
    known = train_language_model(docs)
    if not known.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return docs.where(language_of(docs["text"], spark.sparkContext.broadcast(known))["lang"] != UNDETERMINED)


@naming_all
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return docs.join(find_exact_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


@naming_all
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    kept = find_near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


@naming_all
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword ids of each text, and whether they decode to exactly the same text."""
    encoded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                          F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language ID", keep_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each to what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
