"""Typed readers and writers of the platform's tables."""

from eventlytics.sources.tables import (
    read_archive,
    read_course_updates,
    read_courses,
    read_event_log,
    read_stored_events,
    table_path,
)

__all__ = [
    "read_archive",
    "read_course_updates",
    "read_courses",
    "read_event_log",
    "read_stored_events",
    "table_path",
]
