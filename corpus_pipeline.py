"""From raw documents to packed training sequences, as a chain of written stages.

Each stage works on all rows that the one before it kept. The filters return
the columns of ``documents``; the last stage returns the place of every piece
in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm import host_rules, jaccard_join, packing, passage_dedup, toxicity
from churnflow.llm.encoding import tokenizer_path
from churnflow.llm.id_filter import split_by_ids
from churnflow.session import let_workers_import, run_folder
from churnflow.sources.tables import table_path


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``.

    The ids are written first, so finding them and removing them do not need
    memory at once, and only texts that may have one of the ids are shuffled.
    """
    folder = run_folder(docs.sparkSession, "dropped-ids")
    dropped.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).write.parquet(folder)
    dropped = docs.sparkSession.read.parquet(folder)
    found, others = split_by_ids(docs, dropped, "doc_id")
    return found.join(dropped, "doc_id", "left_anti").select(docs.columns).union(others)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it is trained on the labelled ones."""
    let_workers_import(spark)
    model = toxicity.fit_on_labels(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    toxic = toxicity.score_toxicity(docs, model).where("predicted = 1").select("doc_id")
    return without_ids(docs, toxic)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    let_workers_import(spark)
    failed = host_rules.judge_documents(docs).where("not kept").select("doc_id")
    return without_ids(docs, failed)


def take_repeats_once(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id and text."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    folder = run_folder(docs.sparkSession, "single-rows")
    docs.dropDuplicates(["doc_id", "text"]).write.parquet(folder)
    return docs.sparkSession.read.schema(docs.schema).parquet(folder)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group with similar word shingles; repeated rows are taken once."""
    let_workers_import(spark)
    docs = take_repeats_once(docs)
    copies = jaccard_join.join_similar(docs).where("component_id < doc_id").select("doc_id")
    return without_ids(docs, copies)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those with nothing left go."""
    let_workers_import(spark)
    # Each row travels with its own text, so repeated rows stay as many as they were.
    row = F.struct(F.col("text").isNull().alias("no_text"), F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    cut = passage_dedup.remove_repeats(docs, carried=row).where("n_removed = 0 or trim(kept_text) != ''")
    columns = {c: F.col(f"carried.row.{c}") for c in docs.columns if c != "text"}
    columns["text"] = F.when(~F.col("carried.no_text"), F.col("kept_text"))
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("n_removed") == 0, columns["n_chars"]).otherwise(F.length("kept_text").cast(kind))
    return cut.select(*[columns[c].alias(c) for c in docs.columns]).union(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    let_workers_import(spark)
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 2048, 0)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table, each written and read again before the next."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
