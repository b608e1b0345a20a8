"""Test data builders. All hosts, documents and values in the tests are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwright import schemas
from feedwright.operators.observations import clean_cells
from feedwright.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2024, 3, 1, tzinfo=UTC)
NEW_OBJECTS = """feed_id bigint, object_key string, content binary, sequence int, written_at timestamp,
    metadata map<string, string>"""


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession, expression: Column, inputs: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over column ``x`` and return the results in input order."""
    df = make_df(
        spark, list(enumerate(inputs)), f"place int, x {data_type}"
    ).repartition(1)
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", expression.alias("result"))
        )
    ]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def make_raw_rows(
    cells: list[tuple], feed_id: int = 1, first_id: int = 1
) -> list[tuple]:
    return [(row_id, feed_id, *row) for row_id, row in enumerate(cells, first_id)]


def observations(spark: SparkSession, cells: list[tuple]) -> DataFrame:
    return clean_cells(make_df(spark, make_raw_rows(cells), schemas.SERIES_ROWS))


def make_quarterly_observations(
    spark: SparkSession, series: dict[str, list], first_year: int = 2000
) -> DataFrame:
    """Build quarterly observations from each series' chronological values. None marks a missing value."""
    cells = [
        (name, first_year + i // 4, f"Q0{i % 4 + 1}", value)
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    return make_df(
        spark,
        make_raw_rows(cells),
        f"row_id bigint, feed_id bigint, {schemas.TYPED_CELLS}",
    )


def make_api_body(population_by_year: dict[int, int], nation: str = "A") -> str:
    return json.dumps(
        {
            "data": [
                {"Nation": nation, "Year": year, "Population": n}
                for year, n in population_by_year.items()
            ]
        }
    )


def documents(spark: SparkSession, docs: list[str], feed_id: int = 1) -> DataFrame:
    """Build a DataFrame of daily snapshots, one per document, with IDs starting at 0."""
    rows = [
        (day, feed_id, f"api-data/{day}.json", at(days=day), doc)
        for day, doc in enumerate(docs)
    ]
    return make_df(spark, rows, schemas.SNAPSHOT_DOCS)


def index_url(feed_id: int) -> str:
    return f"https://files.example.org/pub/{feed_id}/"


def feed(feed_id: int) -> tuple:
    return feed_id, index_url(feed_id), f"https://api.example.org/{feed_id}"


def make_index_page(url: str, hrefs: list[str]) -> tuple:
    return url, 200, "".join(f'<a href="{href}">link</a>' for href in hrefs)
