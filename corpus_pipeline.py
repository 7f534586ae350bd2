"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, in their columns; the
last returns the pieces of packed sequences. ``run`` writes every stage's result as Parquet in
the session's shared folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import decontamination, near_duplicates, packing, passages, quality_rules
from quayside.session import cut_lineage, new_run_dir
from quayside.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base check and the learned quality rules."""
    judged = quality_rules.judged(docs, read_table(spark, folder, "labels"), docs.columns)
    return judged.filter("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, and all without an id.

    An id on several rows keeps one row for each different text.
    """
    row = ["doc_id", "text_id"]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    groups = cut_lineage(near_duplicates.near_duplicates(texts, carried=("text_id",)).filter("doc_id is not null"))
    others = groups.filter("doc_id != component_id").select(*row)
    repeated = groups.groupBy(*row).count().filter("count > 1").select(*row)

    def among(rows: DataFrame, how: str) -> DataFrame:
        same = (F.col("d.doc_id") == F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_id"))
        return kept.alias("d").join(rows.alias("r"), same, how)

    kept = docs
    kept = among(others, "left_anti")
    return among(repeated, "left_anti").unionByName(among(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that a document with a smaller id has too."""
    cut = passages.without_passages(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    # Texts are searched under their digest, so documents without an id, or with a shared one, are told apart.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontamination.find_benchmark_passages(texts, read_table(spark, folder, "benchmark"))
    hit = found.select("doc_id").distinct()
    return docs.alias("d").join(hit.alias("hit"), F.xxhash64("d.text") == F.col("hit.doc_id"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The kept documents' tokens in training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs, path = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
