"""Naming conventions shared by a feed's store, its queue and their downstream consumers."""

# Object keys within one feed's store.
MIRROR_PREFIX = "bls-data/"
MANIFEST_KEY = "bls-data/sync_metadata.json"
SNAPSHOT_PREFIX = "api-data/"
SNAPSHOT_SUFFIX = ".json"
SNAPSHOT_KEY_FORMAT = "api-data/population_data_%s.json"
LATEST_SNAPSHOT_KEY = "api-data/population_data_latest.json"
REPORTS_FOLDER = "analytics-results"

# Publishers' filename conventions for data files, the current (recent years) data file and code lists.
DATA_FILE_MARKER = ".data."
CURRENT_FILE_SUFFIX = ".data.0.Current"
SERIES_LIST_SUFFIX = ".series"
FOOTNOTE_LIST_SUFFIX = ".footnote"

# Placeholder for a modification time missing from a listing, and the event type emitted when ingestion completes.
UNKNOWN_MODIFICATION_TIME = "N/A"
COMPLETION_EVENT_TYPE = "data_sync_complete"
