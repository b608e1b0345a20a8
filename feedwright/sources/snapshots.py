"""Population snapshots: JSON documents that hold their records in one of four shapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import cells, json_values
from feedwright.functions.reuse import bind_once, reusable
from feedwright.operators.ordering import first_row_per_key

UNREADABLE = "unreadable"
MAX_YEAR = 9999

# JSON path to the record array for each list shape. The first match takes precedence.
LIST_SHAPES = {"envelope": "$.data.data", "bare": "$.data", "list": "$"}

# Numbers are read as strings because the APIs may send 2015, 2015.0 or "2015".
RECORD_SCHEMA = "struct<Nation: variant, Year: string, Population: string>"


def get_latest_documents(docs: DataFrame) -> DataFrame:
    """Return the most recently written document for each feed, regardless of its content."""
    return first_row_per_key(
        docs, ["feed_id"], [F.desc("written_at"), F.desc("snapshot_id")]
    )


def parse_snapshots(docs: DataFrame) -> DataFrame:
    """Add each document's ``shape``, typed ``records``, and its envelope's ``declared_count`` and ``snapshot_time``.

    Supports the list shapes and ``columns``, a root object of parallel arrays. Any other document is
    marked ``unreadable`` and has no records; invalid JSON is also flagged as ``broken``.
    """
    candidates = docs.withColumn("_document", json_values.parse("doc")).withColumns(
        _candidate_lists()
    )
    return candidates.select(*docs.columns, *_snapshot_metadata_columns())


def latest_snapshots(docs: DataFrame) -> DataFrame:
    """Parse the latest document for each feed, without falling back to an older one if it is malformed."""
    return parse_snapshots(get_latest_documents(docs))


def population_records(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Explode parsed snapshots into one row per record: ``keys``, then ``record_no, nation, year, population``."""
    # A non-outer explode would make Spark add an empty-array filter, which parses every document a second time.
    exploded = snapshots.select(
        *keys, F.posexplode_outer("records").alias("index", "record")
    )
    return exploded.filter(F.col("index").isNotNull()).select(
        *keys, (F.col("index") + 1).alias("record_no"), "record.*"
    )


def explode_record_fields(docs: DataFrame) -> DataFrame:
    """Explode list-shape records into one row per field: ``snapshot_id, feed_id, written_at, field, json_type``."""

    def extract_records(document: Column) -> Column:
        arrays = [
            json_values.member(document, path, "array<map<string, variant>>")
            for path in LIST_SHAPES.values()
        ]
        return F.coalesce(*arrays)

    keys = ["snapshot_id", "feed_id", "written_at"]
    records = docs.select(
        *keys,
        F.explode(bind_once(json_values.parse("doc"), extract_records)).alias("record"),
    )
    fields = records.select(*keys, F.explode("record").alias("field", "member"))
    return fields.select(
        *keys, "field", json_values.type_name("member").alias("json_type")
    )


@reusable
def _candidate_lists() -> dict[str, Column]:
    """Build a ``_<shape>`` column per shape with the raw records from ``_document``, or null if it does not match."""
    document = F.col("_document")
    schema = f"array<{RECORD_SCHEMA}>"
    zipped_records = F.arrays_zip(
        F.coalesce(
            json_values.member(document, "$.Nation", "array<variant>"), F.array()
        ),
        json_values.member(document, "$.Year", "array<string>"),
        json_values.member(document, "$.Population", "array<string>"),
    )
    candidates = {
        f"_{shape}": json_values.member(document, path, schema)
        for shape, path in LIST_SHAPES.items()
    }
    return candidates | {"_columns": zipped_records.cast(schema)}


@reusable
def _snapshot_metadata_columns() -> list[Column]:
    shapes = [
        F.when(F.col(name).isNotNull(), name.removeprefix("_"))
        for name in _candidate_lists()
    ]
    declared_count = json_values.member(F.col("_document"), "$.metadata.record_count")
    return [
        F.coalesce(*shapes, F.lit(UNREADABLE)).alias("shape"),
        F.col("_document").isNull().alias("broken"),
        json_values.as_integer(declared_count).alias("declared_count"),
        json_values.as_text(
            json_values.member(F.col("_document"), "$.metadata.fetched_at")
        ).alias("snapshot_time"),
        F.transform(F.coalesce(*_candidate_lists(), F.array()), _cast_record).alias(
            "records"
        ),
    ]


def _cast_record(record: Column) -> Column:
    numeric_year = cells.to_whole_number(record["Year"])
    year = F.coalesce(
        cells.to_year(record["Year"]),
        F.when(numeric_year.between(0, MAX_YEAR), numeric_year),
    )
    return F.struct(
        json_values.as_text(record["Nation"]).alias("nation"),
        year.cast("int").alias("year"),
        cells.to_whole_number(record["Population"]).alias("population"),
    )
