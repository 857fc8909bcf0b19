"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> pd.DataFrame:
    """Whole texts and labels of at most ``max_rows`` labelled documents, as (text, label).

    Rows are picked by the hash of ``doc_id``; null labels take no part and null
    texts are empty.  The picked labels are broadcast, which ``max_rows`` bounds, so the
    documents are read once and never shuffled.  They come sorted, so a fit does not depend on the
    order in which tasks end; of equal texts, the one with the largest label comes last.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select("text", "label").toPandas().sort_values(["text", "label"], ignore_index=True)
