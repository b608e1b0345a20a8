"""Parse tab-separated data files stored as DataFrame rows, resolving columns from each file's header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import cells
from feedwright.functions.reuse import bind_once, with_pushdown_barrier, reusable
from feedwright.layout import DATA_FILE_MARKER
from feedwright.operators.observations import CELL_COLUMNS, clean_cells
from feedwright.sources.origin import delivered

REQUIRED_COLUMNS = ("series_id", "year", "period", "value")
LINES_PER_BLOCK = 2000

# Column types from narrowest to widest. A column's inferred type is the widest type among its cells.
_TYPES = ["empty", "integer", "double", "string"]


def filter_data_files(files_df: DataFrame) -> DataFrame:
    """Return ``url, content`` for the successfully downloaded data files in an origin's responses."""
    return (
        delivered(files_df)
        .filter(F.col("url").contains(DATA_FILE_MARKER))
        .select("url", "content")
    )


@reusable
def rejection() -> Column:
    """Return the rejection reason for ``content``: ``invalid_utf8``, ``missing_columns``, or null if it is valid."""
    return F.when(~F.is_valid_utf8(_content_as_text()), "invalid_utf8").when(
        _has_missing_columns(REQUIRED_COLUMNS), "missing_columns"
    )


def parse_observations(
    files_df: DataFrame, *keys: str, keep_headers: bool = False
) -> DataFrame:
    """Parse valid files into one cleaned observation per data line, retaining the ``keys`` that identify the file.

    Short lines are padded and long lines are truncated. Both are flagged ``ragged`` and keep their ``raw_line``.
    With ``keep_headers``, each header produces a row of nulls so that header-only files appear in the output.
    """
    is_data_line = F.col("line_no") > 1
    lines_df = _split_lines(
        files_df.filter(rejection().isNull()),
        keys,
        _column_positions(CELL_COLUMNS).alias("places"),
    )
    is_ragged = F.size("cells") != F.col("places.width")
    raw_df = lines_df.filter(is_data_line | F.lit(keep_headers)).select(
        *keys,
        "line_no",
        *(
            F.when(is_data_line, F.get("cells", f"places.{name}")).alias(name)
            for name in CELL_COLUMNS
        ),
        is_ragged.alias("ragged"),
        F.when(is_ragged, F.regexp_replace("line", r"\r\z", "")).alias("raw_line"),
    )
    return clean_cells(raw_df)


def parse_code_list(
    files_df: DataFrame, columns: Sequence[str], *keys: str
) -> DataFrame:
    """Return ``keys``, ``line_no`` and trimmed ``columns`` per data line. Skip files with invalid UTF-8 or missing columns."""
    valid_df = files_df.filter(
        F.when(F.is_valid_utf8(_content_as_text()), ~_has_missing_columns(columns))
    )
    lines_df = _split_lines(
        valid_df, keys, _column_positions(columns).alias("places")
    ).filter(F.col("line_no") > 1)
    raw_df = lines_df.select(
        *keys,
        "line_no",
        *(F.get("cells", f"places.{name}").alias(name) for name in columns),
    )
    return raw_df.withColumns({name: cells.to_text(name) for name in columns})


def profile_columns(files_df: DataFrame) -> DataFrame:
    """Return the inferred type, line count and missing value count for each column of every valid file."""
    cell = F.col("cell")
    cell_type = (
        F.when(cell.isNull() | cell.isin(*cells.MISSING_TOKENS), _TYPES.index("empty"))
        .when(cell.rlike(rf"\A{cells.INTEGER}\z"), _TYPES.index("integer"))
        .when(
            cell.rlike(rf"\A(?:{cells.DECIMAL_PATTERN}|Infinity)\z"),
            _TYPES.index("double"),
        )
        .otherwise(_TYPES.index("string"))
    )
    # Keep the header line, with a null type, so that header-only files still report their columns.
    typed_df = (
        _split_lines(
            files_df.filter(rejection().isNull()),
            ["url"],
            _parse_header().alias("header"),
        )
        .select(
            "url",
            "line_no",
            "cells",
            F.posexplode_outer("header").alias("index", "column_name"),
        )
        .withColumn("cell", F.get("cells", "index"))
        .withColumn("cell", cells.to_text("cell"))
        .withColumn("type", F.when(F.col("line_no") > 1, cell_type))
    )
    return typed_df.groupBy(
        "url", (F.col("index") + 1).alias("position"), "column_name"
    ).agg(
        F.get(F.lit(_TYPES), F.zeroifnull(F.max("type"))).alias("inferred_type"),
        F.count("type").alias("line_count"),
        F.count_if(F.col("type") == _TYPES.index("empty")).alias("missing"),
    )


def _split_lines(
    files_df: DataFrame, keys: Sequence[str], header_metadata: Column
) -> DataFrame:
    """Return ``line_no, line, cells`` for each non-blank line, along with ``keys`` and ``header_metadata``.

    The task that reads a file only splits it into blocks of lines. Blocks are repartitioned before the expensive
    cell parsing, so a single large file is processed across the cluster rather than on one core.
    """
    block_pattern = rf"(?:[^\n]*+\n|[^\n]++\z){{1,{LINES_PER_BLOCK}}}+"
    split_df = files_df.select(
        *keys,
        header_metadata,
        F.regexp_extract_all(_content_as_text(), F.lit(block_pattern), 0).alias(
            "blocks"
        ),
    )
    blocks_df = split_df.select(
        "*", F.posexplode_outer("blocks").alias("block_no", "block")
    ).drop("blocks")
    repartitioned_df = blocks_df.repartition(*keys, "block_no")
    lines_df = repartitioned_df.select(
        "*", F.posexplode(F.split("block", "\n")).alias("offset", "line")
    )
    return (
        lines_df.filter(cells.is_filled("line"))
        .withColumn(
            "line_no",
            F.col("block_no").cast("bigint") * LINES_PER_BLOCK + F.col("offset") + 1,
        )
        .drop("block_no", "block", "offset")
        .withColumn("cells", with_pushdown_barrier(F.split("line", "\t")))
    )


def _content_as_text() -> Column:
    return F.col("content").cast("string")


@reusable
def _parse_header() -> Column:
    first_line = F.regexp_replace(
        F.substring_index(_content_as_text(), "\n", 1), "\\A\ufeff", ""
    )
    return F.transform(F.split(first_line, "\t"), cells.strip)


def _has_missing_columns(columns: Sequence[str]) -> Column:
    return F.size(F.array_except(F.lit(list(columns)), _parse_header())) > 0


def _column_positions(columns: Sequence[str]) -> Column:
    """Return a struct of the header's ``width`` and each column's first zero-based index, or -1 if it is missing."""

    def build_positions(header: Column) -> Column:
        positions = [
            (F.array_position(header, name) - 1).cast("int").alias(name)
            for name in columns
        ]
        return F.struct(F.size(header).alias("width"), *positions)

    return bind_once(_parse_header(), build_positions)
