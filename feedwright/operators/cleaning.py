"""Schema-agnostic cleaning steps for tables of string columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions import cells

_LENIENT_CASTS = {
    "int": lambda column: cells.to_whole_number(column).try_cast("int"),
    "bigint": cells.to_whole_number,
    "double": cells.to_number,
}


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip Unicode whitespace from the column names."""
    return df.toDF(*(name.strip(cells.WHITE_SPACE) for name in df.columns))


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip Unicode whitespace from every string column."""
    return _map_text_columns(df, cells.strip)


def empty_to_null(df: DataFrame, null_values: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings and any of ``null_values`` with null in every string column."""
    return _map_text_columns(
        df, lambda column: cells.null_if_missing(column, null_values)
    )


def cast_strict(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``int``, ``bigint`` or ``double``, failing on any invalid non-empty value."""

    def cast_or_raise(name: str) -> Column:
        column = _quoted_column(name)
        error_msg = F.concat(
            F.lit(f"Column {name} holds a value that is no {types[name]}: "), column
        )
        return F.coalesce(
            _LENIENT_CASTS[types[name]](column),
            F.when(cells.is_filled(column), F.raise_error(error_msg)),
        )

    return df.withColumns({name: cast_or_raise(name) for name in types})


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``int``, ``bigint`` or ``double``. Invalid values become null."""
    return df.withColumns(
        {
            name: _LENIENT_CASTS[dtype](_quoted_column(name))
            for name, dtype in types.items()
        }
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each trimmed string column to the narrowest of ``bigint``, ``double`` and ``string`` that fits all values."""

    def get_type_rank(column: Column) -> Column:
        return (
            F.when(
                cells.matches(column, cells.INTEGER)
                & column.try_cast("bigint").isNotNull(),
                0,
            )
            .when(cells.matches(column, f"{cells.DECIMAL_PATTERN}|-?Infinity"), 1)
            .when(column.isNotNull(), 2)
        )

    string_columns = _text_columns(df)
    if not string_columns:
        return df
    ranks = df.agg(
        *(F.max(get_type_rank(_quoted_column(name))) for name in string_columns)
    ).first()
    numeric_types = {0: "bigint", 1: "double"}
    types = {
        name: numeric_types[rank]
        for name, rank in zip(string_columns, ranks, strict=True)
        if rank in numeric_types
    }
    return df.withColumns(
        {name: _quoted_column(name).cast(dtype) for name, dtype in types.items()}
    )


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from the source header."""
    return F.col("`" + name.replace("`", "``") + "`")


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _map_text_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns(
        {name: transform(_quoted_column(name)) for name in _text_columns(df)}
    )
