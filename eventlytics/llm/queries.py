"""One function per job over the text tables, each taking ``(spark, folder)``.

The folder holds ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings`` as
Parquet.  Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.llm import bpe, centroids, divergence, language, packing, page_text, quality, search, secret_scan, set_join, toxicity
from eventlytics.session import share_package

KEEP_QUALITY = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones.

    The documents whose crc32 of the id leaves 2 when divided by 4 are held out, so
    their labels can judge the scores.
    """
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.fit(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_QUALITY).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity, grade and verdict of every document."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit(documents, table(spark, folder, "labels"))
    graded = documents.select("doc_id", model.severity(F.col("text")).alias("found"))
    return graded.select("doc_id", "found.severity", "found.toxic_probability", "found.grade", (F.col("found.grade") >= 1).alias("toxic"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text decoded from them."""
    path = vocabulary("word_bpe_49k.json")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = bpe.encoder(path)
        for batch in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest())
                    for ids in coder.encode_batch(batch["text"])]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return table(spark, folder, "documents").select("doc_id", "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces placed in training sequences of 1,024 tokens."""
    return packing.pack(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others.

    Components count in whole 64ths.  Embeddings that are null or hold null or
    non-finite components take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return search.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the pattern matches, and all spans as text."""
    documents = table(spark, folder, "documents")
    model = secret_scan.fit(documents)
    found = documents.select("doc_id", model.find(F.col("text")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = listed(F.filter("spans", lambda s: s["kind"] != "tagged"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page and every document; a document's source stands in for its host."""
    documents, pages = table(spark, folder, "documents"), table(spark, folder, "pages")
    nothing = F.lit(None)
    rows = documents.select(
        F.struct("doc_id", nothing.cast("long").alias("page_id")).alias("key"), "text", nothing.cast("string").alias("declared"), F.col("source").alias("host"),
    ).unionByName(pages.select(
        F.struct(nothing.cast("long").alias("doc_id"), "page_id").alias("key"), F.col("html").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([A-Za-z-]+)", 1).alias("declared"), F.expr("try_parse_url(url, 'HOST')").alias("host")))
    found = language.identify(rows, language.fit(documents))
    return found.select("key.doc_id", "key.page_id", "language", "probability", "text_language")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a similarity of 0.85 or more."""
    return set_join.similar_groups(table(spark, folder, "documents"), 4, 85, 100)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of every source differ from the other sources and from its language as a whole."""
    return divergence.audit(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding among 40, with squared distances and a digest of its centroid.

    Components count in whole 256ths.  Embeddings of another length than 64, and those that hold
    null or non-finite components, take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    found = centroids.cluster(vectors, 64, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length."""
    return page_text.main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
