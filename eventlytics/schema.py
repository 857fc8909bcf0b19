"""Fixed schemas of the platform's tables.

Nothing is inferred: every reader applies one of these schemas, so a renamed or
retyped column fails the read instead of silently turning into NULLs.
"""

from pyspark.sql import types as T

# The six event types the load accepts, exactly as spelled in the log.
EVENT_TYPES = ("page_view", "signup", "enroll", "purchase", "refund", "error")

# The eight columns every stored copy of the log carries.
LOG_COLUMNS = (
    "event_id",
    "event_type",
    "event_time",
    "user_id",
    "session_id",
    "course_id",
    "amount",
    "error_code",
)

COURSE_COLUMNS = ("course_id", "title", "category", "price", "discount_price", "is_free")

EVENT_FIELDS = [
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("error_code", T.StringType()),
]

# The raw log as the collector writes it: the eight columns plus arrival time.
RAW_EVENTS = T.StructType(EVENT_FIELDS + [T.StructField("ingested_at", T.TimestampType())])

# A stored (hot or archived) copy: the eight columns plus the KST business day.
STORED_EVENTS = T.StructType(EVENT_FIELDS + [T.StructField("event_date", T.DateType())])

COURSE_FIELDS = [
    T.StructField("course_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("discount_price", T.IntegerType()),
    T.StructField("is_free", T.BooleanType()),
]

COURSES = T.StructType(COURSE_FIELDS)

COURSE_UPDATES = T.StructType(COURSE_FIELDS + [T.StructField("received_at", T.TimestampType())])
