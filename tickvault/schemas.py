"""Schemas and keys of the stored tables, feeds and read requests."""

SERIES_KEY = ("asset_id", "data_source_id")
POINT_KEY = (*SERIES_KEY, "ts")
POINT_ORDER = ("ts", "point_id")
POINT_COLUMNS = ("point_id", *POINT_KEY, "ingested_at", "is_deleted", "close", "volume")
VERSION_ORDER = ("valid_from", "seq")

# Sequence number of the delivery that wrote a streamed point. This is metadata, not a measure.
FEED_SEQ = "feed_seq"
# Sequence numbers reserved for versions not created by a change event. They are lower than the
# change feed's, so a change with the same timestamp sorts after them.
INTERNAL_SEQ_RANGE = range(-(1 << 62), -(1 << 61))

# A change to any of these fields creates a new version. The provider is recorded but not tracked.
TRACKED_TEXT_FIELDS = ("symbol", "instrument_class", "description", "region")
TRACKED_FIELDS = (*TRACKED_TEXT_FIELDS, "attributes")
VERSION_FIELDS = (*TRACKED_FIELDS, "source_id")
VERSION_COLUMNS = (
    "seq",
    "asset_id",
    *VERSION_FIELDS,
    "valid_from",
    "valid_to",
    "is_deleted",
)

_PROVIDER_DDL = (
    "data_source_id string, name string, source_type string, base_url string"
)
_INSTRUMENT_DDL = (
    "asset_id string, symbol string, instrument_class string, description string, region string, "
    "attributes map<string, double>, source_id string"
)

# Stored tables.
DATASOURCES = f"{_PROVIDER_DDL}, registered_at timestamp"
ASSETS = f"seq bigint, {_INSTRUMENT_DDL}, valid_from timestamp, valid_to timestamp, is_deleted boolean"
TIMESERIES = (
    "point_id bigint, asset_id string, data_source_id string, ts timestamp, "
    "ingested_at timestamp, is_deleted boolean, close double, volume double"
)

# Feeds. `seq` is the arrival order; delivery is at-least-once, so rows with the same `seq` are duplicates.
SOURCE_REGISTRATIONS = f"seq bigint, {_PROVIDER_DDL}, requested_at timestamp"
PAYLOADS = "seq bigint, data_source_id string, asset_id string, fetched_at timestamp, payload string"
ASSET_CHANGES = f"seq bigint, op string, effective_at timestamp, {_INSTRUMENT_DDL}"
NEW_POINTS = (
    "seq bigint, asset_id string, data_source_id string, ts timestamp, "
    "close double, volume double, high double, low double"
)
RETRACTIONS = "seq bigint, asset_id string, data_source_id string, ts timestamp"

# Read requests.
PROBES = "probe_id bigint, asset_id string, t timestamp"
PAIRS = "pair_id bigint, asset_id_a string, asset_id_b string, data_source_id string"
SERIES_REQUESTS = "request_id bigint, asset_id string, data_source_id string, from_date string, to_date string"
TOOL_CALLS = "tool string, asset_id string, data_source_id string"

BY_NAME = {
    "datasources": DATASOURCES,
    "assets": ASSETS,
    "timeseries": TIMESERIES,
    "source_registrations": SOURCE_REGISTRATIONS,
    "payloads": PAYLOADS,
    "asset_changes": ASSET_CHANGES,
    "new_points": NEW_POINTS,
    "retractions": RETRACTIONS,
    "probes": PROBES,
    "pairs": PAIRS,
    "series_requests": SERIES_REQUESTS,
}
