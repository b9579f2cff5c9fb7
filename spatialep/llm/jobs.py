"""Corpus jobs: each reads its tables from a data folder and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatialep.llm.archives import capture_history, write_archives
from spatialep.llm.decontamination import find_benchmark_passages
from spatialep.llm.exact_copies import find_exact_copies
from spatialep.llm.fuzzy_passages import find_shared_passages
from spatialep.llm.language import identify_languages
from spatialep.llm.main_text import extract_main_text
from spatialep.llm.near_vectors import find_near_vectors
from spatialep.llm.pieces import encode_pieces, ids_digest
from spatialep.llm.repeated_bytes import remove_repeated_bytes
from spatialep.llm.simhash import find_near_copies
from spatialep.llm.tables import read_table
from spatialep.llm.target_scores import score_against_target
from spatialep.llm.whitening import whiten
from spatialep.llm.word_runs import find_word_runs
from spatialep.session import run_folder


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, which copy of its text stays: the one with the largest id."""
    return find_exact_copies(read_table(spark, data_dir, "documents"), keep="largest")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of the benchmark, and a digest of the items found."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def piece_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document, the number and digest of its subword ids and the digest of the text they decode to.

    ``model_path`` defaults to the 32k subword model in the folder named by TOKENIZER_DIR.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), model_path)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          ids_digest(F.col("ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its predicted language; a third of the documents, by a checksum of the id, is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its fingerprint of three-word shingles and the group linked by at most two differing bits."""
    found = find_near_copies(read_table(spark, data_dir, "documents"), words_per_shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it lies in 400-byte strings that occur elsewhere too, and a digest of the rest."""
    found = remove_repeated_bytes(read_table(spark, data_dir, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_captures(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages as WARC files and return their merged capture index, in global order.

    ``folder`` receives the archives; by default they go to a new one in the shared work folder.
    """
    folder = folder or run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return capture_history(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good and not toxic, against the whole corpus."""
    labels = read_table(spark, data_dir, "labels")
    return score_against_target(read_table(spark, data_dir, "documents"), labels.where("quality = 1 AND toxic = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares, exactly or nearly, with an earlier one."""
    return find_shared_passages(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight leading principal components, one row for each, scaled to variance one."""
    found = whiten(read_table(spark, data_dir, "embeddings"), components=8)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "axis")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "axis.whitened", "axis.explained",
        "identity_error")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, how many others of its label it nearly equals, and whether it is the one of its group that stays."""
    found = find_near_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.93)
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"),
                        "audited_recall")


def word_run_summary(docs: DataFrame) -> DataFrame:
    """Per document, its longest run of repeated words, and digests of all runs and of the text without repetitions.

    Of runs equally long the first counts, then the one with the smallest period; without runs it is null.
    """
    found = find_word_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
