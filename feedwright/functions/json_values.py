"""Strict JSON parsing into VARIANT, and type checks on the result."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.reuse import bind_once, reusable

# VARIANT construction is recursive; this depth is safe with the default thread stack size.
MAX_DEPTH = 2500

_NO_LIMIT = str(2**31 - 1)
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    "maxNestingDepth": str(MAX_DEPTH + 1),
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_PARSER_LIMIT_MESSAGE = (
    f"Valid JSON cannot be read: it is nested over {MAX_DEPTH} deep, has a name of over 50,000 characters "
    "or is larger than Spark's VARIANT. It starts: "
)


@reusable
def parse(text: Column) -> Column:
    """Parse ``text`` into a VARIANT, returning SQL null unless it is exactly one valid JSON value.

    Strings and numbers may have any length. Valid JSON that exceeds Spark's limits raises an error, so it is
    never misclassified as malformed.
    """
    limit_error = F.raise_error(
        F.concat(F.lit(_PARSER_LIMIT_MESSAGE), F.left(text, F.lit(100)))
    )
    return F.coalesce(
        _try_parse_within_limits(text), F.when(_is_long_and_valid(text), limit_error)
    )


@reusable
def is_valid(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, of any size or depth. Never returns null or raises."""
    return F.when(
        _try_parse_within_limits(text).isNull(), _is_long_and_valid(text)
    ).otherwise(True)


def end_sentinel(text: Column) -> Column:
    """Return a numeric sentinel to append after ``text`` in a JSON array.

    Spark's parser stops after the first value and ignores the rest. If the sentinel is the second element, the
    text had no trailing content. The sentinel is a hash of the text, so the input cannot spoof it.
    """
    return F.xxhash64(text).cast("string")


def member(value: Column, path: str, schema: str = "variant") -> Column:
    """Extract the value at ``path`` and cast it to ``schema``. Missing or incompatible values become null."""
    return F.try_variant_get(value, path, schema)


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object. Never returns null."""
    return member(value, "$", "struct<any: variant>").isNotNull()


@reusable
def as_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


@reusable
def as_integer(value: Column) -> Column:
    """Return the value of a JSON integer, or null for any other type, including ``3.0`` and ``"3"``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


@reusable
def type_name(value: Column) -> Column:
    """Return the JSON type name of a value."""
    return bind_once(
        F.lower(F.substring_index(F.schema_of_variant(value), "<", 1)),
        lambda spark_type: (
            F.when(spark_type.isin("string", "boolean", "array", "object"), spark_type)
            .when(spark_type == "void", "null")
            .when(spark_type.isNotNull(), "number")
        ),
    )


def _try_parse_within_limits(text: Column) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(","), end_sentinel(text), F.lit("]"))
    parsed = F.from_json(wrapped, "array<variant>", STRICT_OPTIONS)
    return bind_once(
        parsed,
        lambda pair: F.when(
            F.get(pair, 1).try_cast("string") == end_sentinel(text), F.get(pair, 0)
        ),
    )


def _is_long_and_valid(text: Column) -> Column:
    """Check whether ``text`` is valid JSON that is long enough to potentially exceed a parser limit.

    The parser skips over the value, which avoids recursion. Only a single complete value is valid both as an
    object member and as an array element.
    """
    masked_text = F.regexp_replace(text, _STRING_PATTERN, '""')

    def is_valid_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"skipped":{prefix}'), masked_text, F.lit(f'{suffix},"end":true}}')
        )
        parsed = F.from_json(
            wrapped,
            "end boolean, malformed string",
            STRICT_OPTIONS | {"maxNestingDepth": _NO_LIMIT},
        )
        return parsed == F.struct(F.lit(True), F.lit(None).cast("string"))

    return F.when(
        F.octet_length(text) > MAX_DEPTH,
        is_valid_when_wrapped("", "") & is_valid_when_wrapped("[", "]"),
    ).eqNullSafe(True)
