"""DDL schemas for all input and output datasets."""

OBSERVATION_KEY = "series_id string, year int, period string"
RAW_CELLS = (
    "series_id string, year string, period string, value string, footnote_codes string"
)
TYPED_CELLS = f"{OBSERVATION_KEY}, value double, footnote_codes string"
POPULATION_RECORD = "nation string, year int, population bigint"

# Input tables.
FEEDS = """feed_id bigint, index_url string, api_url string,
    api_cube string, api_drilldowns string, api_locale string, api_measures string"""
INDEX_PAGES = "url string, status int, html string"
ORIGIN_FILES = "url string, status int, content binary"
MANIFEST_DOCS = "feed_id bigint, doc string"
OBJECT_VERSIONS = """version_id bigint, feed_id bigint, object_key string, written_at timestamp,
    is_delete_marker boolean, size_bytes bigint, etag string,
    metadata struct<source_url: string, last_modified: string, file_hash: string, synced_at: string>"""
API_RESPONSES = (
    "response_id bigint, feed_id bigint, fetched_at timestamp, status int, body string"
)
SNAPSHOT_DOCS = "snapshot_id bigint, feed_id bigint, object_key string, written_at timestamp, doc string"
QUEUE_MESSAGES = "message_id bigint, feed_id bigint, sent_at timestamp, body string"
QUEUE_DELIVERIES = (
    "delivery_id bigint, feed_id bigint, sent_at timestamp, delivery string"
)
SERIES_ROWS = f"row_id bigint, feed_id bigint, {RAW_CELLS}"
SERIES_UPDATES = f"update_id bigint, feed_id bigint, published_at timestamp, received_at timestamp, {RAW_CELLS}"
SERIES_CATALOG = """series_id string, feed_id bigint, sector_code string, measure_code string,
    seasonal string, parent_series_id string, title string"""

# Mirroring and ingestion.
OBJECTS = """feed_id bigint, object_key string, generation int, sequence bigint, written_at timestamp,
    is_delete_marker boolean, size_bytes bigint, etag string, metadata map<string, string>, content binary"""
SYNC_OUTCOMES = """run_time timestamp, feed_id bigint, status string, corrupt boolean, href string, position int,
    url string, object_key string, action string, size_bytes bigint, file_hash string,
    entry struct<url: string, last_modified: string, file_hash: string>"""
COPY_OUTCOMES = """feed_id bigint, readable boolean, href string, position int, source_url string, object_key string,
    copied boolean, size_bytes bigint, file_hash string"""
COPY_COUNTS = "feed_id bigint, files_synced bigint"
INGEST_STATUSES = """run_time timestamp, feed_id bigint, status_code int, failed_stage string, error string,
    files_synced bigint, population_key string, added bigint, updated bigint, deleted bigint, data_action string"""
COMPLETION_EVENTS = "feed_id bigint, type string, timestamp string, bls_files bigint, population_key string"
FILE_RECEIPTS = "feed_id bigint, object_key string, path string"
PUBLISHED_FILES = (
    f"root string, {FILE_RECEIPTS}, kind string, etag string, withdrawn boolean"
)
REPAIRS = """run_time timestamp, feed_id bigint, object_key string, href string, url string, problem string,
    action string, size_bytes bigint, file_hash string"""
VERSION_STATES = f"{OBJECT_VERSIONS}, superseded_at timestamp, state string"

# Curated observations.
OBSERVATIONS = f"row_id bigint, feed_id bigint, {TYPED_CELLS}"
STRICT_VALIDATION_RESULTS = """feed_id bigint, row_count bigint, bad_years bigint, bad_values bigint,
    first_bad_row_id bigint, accepted boolean"""
FILE_LINES = (
    f"url string, line_no bigint, {TYPED_CELLS}, ragged boolean, raw_line string"
)
LABELLED_VALUES = f"""feed_id bigint, {OBSERVATION_KEY}, value double, source_url string,
    seasonal string, unit string, footnotes string"""
CURRENT_VALUES = f"""{TYPED_CELLS}, published_at timestamp, update_id bigint, change string,
    stored struct<value: double>"""
RELEASED_VALUES = f"{OBSERVATION_KEY}, value double, published_at timestamp, update_id bigint, prints bigint"
VALUE_HISTORY = f"{OBSERVATION_KEY}, version int, value double, valid_from timestamp, valid_to timestamp"

# Curated population.
POPULATION_RECORDS = (
    f"snapshot_id bigint, record_no int, feed_id bigint, {POPULATION_RECORD}"
)
CURRENT_POPULATION = (
    f"feed_id bigint, record_no int, snapshot_id bigint, {POPULATION_RECORD}"
)
COMPACTED_SNAPSHOTS = f"{SNAPSHOT_DOCS}, edition int"

# Reports.
REPORT_BUNDLES = f"""feed_id bigint,
    population_stats struct<mean double, std double, years_analyzed array<int>>,
    best_years struct<total_series bigint, sample array<struct<series_id string, year int, value double>>>,
    combined_report struct<total_records bigint, records_with_population bigint,
        sample array<struct<{OBSERVATION_KEY}, value double, population bigint>>>,
    snapshot_time string"""
POPULATION_HISTORY = """snapshot_id bigint, feed_id bigint, written_at timestamp,
    value_count bigint, mean double, std double, day date"""

# Queue processing and monitoring.
ARRIVAL_EVENTS = """version_id bigint, feed_id bigint, object_key string, written_at timestamp,
    size_bytes bigint, etag string"""
MESSAGE_LOG = f"{QUEUE_MESSAGES}, part int, reason string, error string, attempts int, state string"
HOURLY_COUNTS = "hour_start timestamp, kind string, deliveries bigint, messages bigint, feed_count bigint"
MESSAGE_SLOTS = "feed_id bigint, slot bigint, first_sent_at timestamp, last_sent_at timestamp, messages bigint"
OBJECT_EVENTS = """feed_id bigint, object_key string, etag string, slot bigint, seen_at timestamp,
    version_id bigint, message_id bigint"""
NOTICE_MATCHES = "version_id bigint, feed_id bigint, object_key string, notices bigint, first_sent_at timestamp"

# Quarantined input.
REJECTED_RESPONSES = f"{API_RESPONSES}, reason string"
REJECTED_FILES = "url string, reason string, content binary"
MISSING_KEY_LINES = f"feed_id bigint, {FILE_LINES}"
REJECTED_ROWS = f"{SERIES_ROWS}, bad_columns array<string>"
