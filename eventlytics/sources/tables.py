"""Readers that apply the fixed schemas.

``spark.read.schema(...)`` with an explicit schema never infers anything; a
column that is missing or of another type in the files makes the read fail
(see :func:`check_columns`) instead of yielding NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlytics.schema import COURSE_UPDATES, COURSES, RAW_EVENTS, STORED_EVENTS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def check_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail unless the files at ``path`` carry every column of ``schema`` with its type.

    Only the Parquet footers are read (schema discovery), never the rows.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in found:
            raise ValueError(f"{path}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(
                f"{path}: column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def _read(spark: SparkSession, path: str, schema: T.StructType, strict: bool) -> DataFrame:
    if strict:
        check_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_event_log(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """The raw collector log: eight event columns plus ``ingested_at``."""
    return _read(spark, path, RAW_EVENTS, strict)


def read_courses(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """The stored course catalogue."""
    return _read(spark, path, COURSES, strict)


def read_course_updates(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """An incoming batch of course rows with their arrival time."""
    return _read(spark, path, COURSE_UPDATES, strict)


def read_archive(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """The cold tier: eight event columns plus ``event_date``."""
    return _read(spark, path, STORED_EVENTS, strict)


def read_stored_events(spark: SparkSession, path: str) -> DataFrame:
    """A day-partitioned event table written by the loaders (``event_date=...`` folders).

    ``event_date`` comes from the folder names, so filters on it prune folders.
    """
    return (
        spark.read.schema(STORED_EVENTS)
        .option("basePath", path)
        .parquet(path)
    )
