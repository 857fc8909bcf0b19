"""The platform's start-up job and its analysis report.

``load_and_archive`` merges the course batch, loads the log by business day
(unless a load already happened), reports the load, archives every day and
writes the size report.  ``analysis_report`` runs the seven whole-log analyses
and lays their results out one after another as text lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.functions.time import DEFAULT_TZ
from eventlytics.operators import analytics
from eventlytics.plans.archive import archive_events, size_report
from eventlytics.plans.catalog import merge_courses
from eventlytics.plans.load import load_events, load_summary, partition_calendar
from eventlytics.sources.files import holds_events, run_folder
from eventlytics.sources.tables import read_stored_events


def load_and_archive(
    spark: SparkSession,
    raw: DataFrame,
    updates: DataFrame,
    catalogue: str,
    hot_path: str,
    archive_path: str,
    report_dir: str,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Start-up: merge courses, guarded load, summary, archive of every day, size report.

    When the hot table already holds an event, the course merge and the load
    are skipped, but the archive and the size report still run over what is
    stored.  Returns, per calendar day of the hot table, the rows stored and
    the rows archived.
    """
    if not holds_events(spark, hot_path):
        merge_courses(spark, catalogue, updates)
        load_events(spark, raw, hot_path, tz)
        hot = read_stored_events(spark, hot_path)
        load_summary(hot).write.json(run_folder(f"{report_dir}/load_summary"))
        analytics.event_type_share(hot).coalesce(1).write.json(run_folder(f"{report_dir}/event_type_share"))
    hot = read_stored_events(spark, hot_path)
    archive_events(spark, hot, archive_path)
    archived = read_stored_events(spark, archive_path)
    size_report(spark, hot_path, archived, f"{report_dir}/size_report")
    zero = F.lit(0).cast("bigint")
    hot_counts = hot.groupBy("event_date").agg(F.count(F.lit(1)).alias("hot_rows"))
    arch_counts = archived.groupBy("event_date").agg(F.count(F.lit(1)).alias("archived_rows"))
    return (
        partition_calendar(hot, tz, day_col="event_date")
        .join(hot_counts, "event_date", "left")
        .join(arch_counts, "event_date", "left")
        .select(
            "partition_name",
            F.coalesce("hot_rows", zero).alias("hot_rows"),
            F.coalesce("archived_rows", zero).alias("archived_rows"),
        )
        .orderBy("partition_name")
    )


def _as_lines(name: str, order: int, df: DataFrame) -> DataFrame:
    header = F.concat_ws(" | ", *[F.lit(c) for c in df.columns])
    body = df.select(
        F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in df.columns]).alias("text"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    head = df.sparkSession.range(1).select(header.alias("text"), F.lit(-1).cast("bigint").alias("_pos"))
    return head.unionByName(body).select(
        F.lit(order).alias("section_no"), F.lit(name).alias("section"), "_pos", "text"
    )


def analysis_report(ev: DataFrame, courses: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The seven whole-log analyses as one text report, section after section.

    Columns: section_no, section, line (1-based within the section) and text.
    Each section is the query's result with a header line; results are small
    (types, top users, hours, days, top courses) except that every section is
    computed by Spark from the whole log.
    """
    sections = [
        ("event_type_share", analytics.event_type_share(ev)),
        ("top_users", analytics.top_users(ev)),
        ("hour_of_day_profile", analytics.hour_of_day_profile(ev, tz)),
        ("daily_error_rate", analytics.daily_error_rate(ev, tz)),
        ("daily_revenue", analytics.daily_revenue(ev, tz)),
        ("daily_new_visitors", analytics.daily_new_visitors(ev, tz)),
        ("top_courses", analytics.top_courses(ev, courses)),
    ]
    parts = [_as_lines(name, i, df.coalesce(1)) for i, (name, df) in enumerate(sections, start=1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    from pyspark.sql import Window

    line = F.row_number().over(Window.partitionBy("section_no").orderBy("_pos"))
    return out.select("section_no", "section", line.alias("line"), "text").orderBy("section_no", "line")
