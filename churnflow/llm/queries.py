"""The corpus operators applied to whole tables, each as a function of (spark, tables_dir)."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm import (chunk_encoding, collocations, decontamination, host_rules, html_text, jaccard_join, manifest, packing,
                           passage_dedup, token_files, toxicity, vector_join)
from churnflow.llm.encoding import tokenizer_path
from churnflow.session import let_workers_import, run_folder
from churnflow.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a model trained on the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_on_labels(docs, _table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path(WORD_BPE), 2048, 0)


def token_file_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place and checksum in the token files, read back from them."""
    manifest = token_files.write_token_files(
        _table(spark, tables_dir, "documents"), run_folder(spark, "token-files"), tokenizer_path(BYTE_BPE), 2)
    return token_files.read_token_spans(manifest)


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it and its host pass the rules."""
    return host_rules.judge_documents(_table(spark, tables_dir, "documents")).drop("host")


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return chunk_encoding.encode_and_decode(_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_BPE))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, tables_dir, "pages")
    return html_text.extract_text(pages, html_text.train_on_pages(pages))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    return passage_dedup.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept_text")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 per cent or more."""
    return jaccard_join.join_similar(_table(spark, tables_dir, "documents"), 3, 90)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vector_join.join_vectors(_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word runs of benchmark items, and which items those are."""
    found = decontamination.find_benchmark_text(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return collocations.mine_collocations(_table(spark, tables_dir, "documents"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document against the table's root, with the text of a third of them tampered with.

    Tampering puts A-Z in lower case where 3 divides the CRC-32 of the id.
    """
    docs = _table(spark, tables_dir, "documents")
    digest = lambda text: manifest.row_digest(["doc_id", "source", "lang", "n_chars", text])
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, digest(F.translate("text", ascii_uppercase, ascii_lowercase)))
    proofs = manifest.prove_rows(docs.select("doc_id", "lang", digest("text").alias("digest"), tampered.alias("claimed")), "doc_id", "lang")
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
