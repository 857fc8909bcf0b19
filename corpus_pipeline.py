"""Turns raw documents into packed training sequences, in five stages.

Each stage takes (spark, documents, folder) and gets all that the one before it kept.
All but the last return the columns they were given.  ``folder`` holds the ``labels`` that
the classifiers learn from; ``run`` starts from its ``documents`` and writes every
stage's result as Parquet to the shared work folder, from where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.llm import packing, quality, secret_scan, set_join, toxicity
from eventlytics.llm.queries import KEEP_QUALITY, table, vocabulary
from eventlytics.session import work_dir


def drop_poor(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier accepts; null texts score as empty ones."""
    model = quality.fit(documents, table(spark, folder, "labels"))
    return documents.where(model.score(F.col("text")) >= KEEP_QUALITY)


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep documents without toxicity of any grade."""
    model = toxicity.fit(documents, table(spark, folder, "labels"))
    return documents.where(model.severity(F.col("text"))["grade"] == 0)


def drop_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 0.8 of its five-word shingles.

    Rows without an id are dropped.  Rows that repeat both id and text are one document and
    leave one row; an id with several texts keeps each of them.
    """
    path = work_dir(spark, "copies")
    groups = set_join.similar_groups(documents, 5, 80, 100).groupBy("doc_id").agg(F.count("*").alias("times"), F.min("component_id").alias("kept"))
    groups.where("times > 1 or doc_id <> kept").write.parquet(path)
    # As a written table the exceptions have a known size; while they are few, no text is shuffled.
    found = spark.read.parquet(path)
    once = documents.where("doc_id is not null").join(found.select("doc_id"), "doc_id", "left_anti")
    again = documents.join(found.where("doc_id = kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(again)


def hide_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by its kind, and count their characters anew."""
    model = secret_scan.fit(documents)
    columns = documents.columns
    hidden = documents.withColumn("text", model.redact(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns else hidden


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack(documents, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_poor),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_copies),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed pieces."""
    root, documents = work_dir(spark, "corpus"), table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{root}/{number}")
        documents = spark.read.parquet(f"{root}/{number}")
    return documents
