"""Keeping the stored course catalogue: insert-if-absent, never rewriting stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlytics.operators.catalog import new_courses
from eventlytics.operators.validate import validate_courses
from eventlytics.sources.files import run_folder
from eventlytics.sources.tables import read_courses


def course_quarantine_path(catalogue: str) -> str:
    """Where rejected incoming course rows are kept, with their rules."""
    return catalogue.rstrip("/") + "_quarantine"


def merge_courses(spark: SparkSession, catalogue: str, updates: DataFrame) -> DataFrame:
    """Merge a batch into the catalogue stored at ``catalogue`` and return the merged catalogue.

    New ids are appended as new files; the stored files are never rewritten,
    so stored rows stay byte for byte.  A repeated batch finds its ids stored
    and appends nothing.  Invalid batch rows are written to
    :func:`course_quarantine_path` with their rules.
    """
    validate_courses(updates).write.parquet(run_folder(course_quarantine_path(catalogue)))
    stored = read_courses(spark, catalogue)
    additions = new_courses(stored, updates)
    additions.write.mode("append").parquet(catalogue)
    return read_courses(spark, catalogue)
