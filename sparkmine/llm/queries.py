"""Queries over folders of training data: ``documents``, ``pages``, ``embeddings`` and ``benchmark`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import curve_search, decontamination, jaccard_join, language_id, language_model, license_scan, packing, repeated_bytes, token_alignment, warc
from sparkmine.session import new_output_dir
from sparkmine.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names, by default the byte-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and list the records read back from them."""
    pages = read_table(spark, tables_dir, "pages")
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    folder = new_output_dir(spark, "archives")
    records = warc.mark_revisits(pages.select(F.col("page_id").alias("key"), "url", html.alias("payload")))
    found = warc.read_archives(spark, warc.write_archives(records, folder))
    stated = F.substring_index("payload_digest", ":", -1)
    return found.select(
        F.col("record_key").cast("bigint").alias("page_id"),
        F.when(F.col("record_type") == "response", F.octet_length("payload")).otherwise(F.col("payload_length")).cast("bigint").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(stated).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out of training."""
    held = language_id.held_out(F.col("doc_id"), 7, 2)
    scores = language_model.score_texts(read_table(spark, tables_dir, "documents"), train=~held)
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones; a third is held out of learning."""
    docs = read_table(spark, tables_dir, "documents")
    held = language_id.held_out(F.col("doc_id"), 3, 1)
    found = language_id.identify_language(docs, language_id.fit_profiles(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by id, searched among all vectors."""
    return curve_search.search_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences and licence notices in all documents."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"), license_scan.known_licenses(spark))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share of it they cover."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.group_similar(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occur earlier in the table."""
    return repeated_bytes.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in all documents."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = token_alignment.align_texts(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    measures = token_alignment.measure_documents(docs, aligned.withColumn("groups_sha256", digest).drop("groups"))
    return measures.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
