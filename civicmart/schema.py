"""Column names, types and fixed vocabularies of the service-request feed."""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
TIMESTAMP = T.TimestampNTZType()
DOUBLE = T.DoubleType()

# The 26 fields the feed declares, in feed order, with their types.
DECLARED_FIELDS: list[tuple[str, T.DataType]] = [
    ("unique_key", STRING),
    ("created_date", TIMESTAMP),
    ("closed_date", TIMESTAMP),
    ("agency", STRING),
    ("agency_name", STRING),
    ("complaint_type", STRING),
    ("descriptor", STRING),
    ("location_type", STRING),
    ("incident_zip", STRING),
    ("incident_address", STRING),
    ("city", STRING),
    ("status", STRING),
    ("due_date", TIMESTAMP),
    ("resolution_description", STRING),
    ("resolution_action_updated_date", TIMESTAMP),
    ("community_board", STRING),
    ("bbl", STRING),
    ("borough", STRING),
    ("x_coordinate_state_plane", STRING),
    ("y_coordinate_state_plane", STRING),
    ("open_data_channel_type", STRING),
    ("park_facility_name", STRING),
    ("park_borough", STRING),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("updated_date", TIMESTAMP),
]

# Undeclared feed fields that the requests table keeps as text columns.
EXTRA_FIELDS: list[str] = ["vehicle_type", "landmark", "bridge_highway_name", "facility_type"]

# Fields whose absence from a whole load fails the schema check.
REQUIRED_FIELDS: list[str] = [
    "unique_key", "created_date", "complaint_type", "status",
    "borough", "latitude", "longitude", "updated_date",
]

# Lineage columns the loader adds to every landed row.
LINEAGE_COLUMNS: list[str] = ["_load_id", "_row_id"]

TIMESTAMP_FIELDS = [n for n, t in DECLARED_FIELDS if t == TIMESTAMP]
NUMERIC_FIELDS = [n for n, t in DECLARED_FIELDS if t == DOUBLE]

REQUESTS_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in DECLARED_FIELDS]
    + [T.StructField(n, STRING) for n in EXTRA_FIELDS]
    + [T.StructField(n, STRING) for n in LINEAGE_COLUMNS]
)
REQUEST_COLUMNS: list[str] = REQUESTS_SCHEMA.fieldNames()

# Staging output, in order.
STAGING_COLUMNS: list[str] = [
    "unique_key", "created_at", "closed_at", "due_at", "updated_at", "resolution_updated_at",
    "complaint_type", "descriptor", "agency", "agency_name", "status", "borough",
    "community_board", "channel_type", "location_type", "zip_code", "address", "city",
    "latitude", "longitude", "resolution_description", "_load_id", "_row_id", "loaded_at",
]

# Run clock defaults: the daily run time, the first cursor and the start of the marts.
DEFAULT_AS_OF = "2025-05-21 05:00:00"
ANOMALY_AS_OF = "2025-05-07 05:00:00"
FIRST_CURSOR = "2025-01-01 00:00:00"
MART_START = "2025-01-01 00:00:00"
DEFAULT_LOAD_ID = "1747803600.0"
# Cursor of the incremental run before the daily run, and the epoch seconds of that run.
DEFAULT_CURSOR = "2025-05-13 05:00:00"
DEFAULT_SPLIT = 1747112400

# Age buckets of the open backlog: (upper bound in hours, label); labels use an en dash.
AGE_BUCKETS: list[tuple[int | None, str]] = [
    (24, "< 1 day"),
    (72, "1–3 days"),
    (168, "3–7 days"),
    (720, "1–4 weeks"),
    (2160, "1–3 months"),
    (None, "3+ months"),
]
AGE_BUCKET_LABELS: list[str] = [label for _, label in AGE_BUCKETS]

MART_NAMES: list[str] = ["complaints_daily", "resolution_time", "open_requests", "pipeline_health"]
