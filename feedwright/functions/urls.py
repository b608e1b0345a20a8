"""Resolve links, build request URLs and derive object keys. Values are not URL-encoded unless stated."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.reuse import bind_once, reusable
from feedwright.layout import MIRROR_PREFIX

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_URL_PARTS_PATTERN = rf"(?s)\A(({_SCHEME_PATTERN})?(?://([^/?#]*+))?)([^?#]*+)(.*)"
_ROOT, _SCHEME, _AUTHORITY, _PATH, _TAIL = range(1, 6)


@reusable
def host(url: Column) -> Column:
    """Extract the host and port of a URL, in lowercase."""
    return F.lower(_part(url, _AUTHORITY))


@reusable
def directory(url: Column) -> Column:
    """Return the URL up to and including the last slash."""
    return F.regexp_extract(url, r"(?s)\A.*/", 0)


@reusable
def resolve(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL, following RFC 3986 section 5.2."""
    root = _part(base, _ROOT)
    path = _part(base, _PATH)
    base_dir = F.when((path == "") & root.contains("//"), "/").otherwise(
        directory(path)
    )
    prefix = (
        F.when(href.rlike(rf"\A{_SCHEME_PATTERN}"), "")
        .when(href.startswith("//"), _part(base, _SCHEME))
        .when(href.startswith("/"), root)
        .when(href.startswith("?"), F.concat(root, path))
        .when((href == "") | href.startswith("#"), F.substring_index(base, "#", 1))
        .otherwise(F.concat(root, base_dir))
    )
    return bind_once(F.concat(prefix, href), _remove_dot_segments)


def with_query_params(endpoint: Column, parameters: Mapping[str, Column]) -> Column:
    """Build ``endpoint?name=value&...`` with form-encoded values, omitting null parameters."""
    pairs = [
        F.concat(F.lit(f"{name}="), _form_encode(value))
        for name, value in parameters.items()
    ]
    query = F.concat_ws("&", *pairs)
    return F.when(query == "", endpoint).otherwise(
        F.concat(endpoint, F.lit("?"), query)
    )


@reusable
def prefixed_key(name: Column) -> Column:
    """Strip leading slashes from ``name`` and prepend the mirror prefix."""
    return F.concat(F.lit(MIRROR_PREFIX), F.ltrim(name, F.lit("/")))


@reusable
def object_key(href: Column) -> Column:
    """Build an object key from a link's full path. Return null for ``..`` segments to prevent path traversal."""
    return F.when(~climbs(href), prefixed_key(href))


@reusable
def short_key(href: Column, index_url: Column) -> Column:
    """Like ``object_key``, but relative to the mirrored directory if the link starts with its path."""
    path = _part(index_url, _PATH)
    name = F.when(href.startswith(path), F.substr(href, F.length(path) + 1)).otherwise(
        href
    )
    return F.when(~climbs(href), prefixed_key(name))


@reusable
def climbs(path: Column) -> Column:
    """Check whether a path contains a ``..`` (path traversal) segment."""
    return F.concat(F.lit("/"), path, F.lit("/")).contains("/../")


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, group)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(
                segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            )
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.array(segment)))
        )

    path = _part(url, _PATH)
    terminated_path = F.regexp_replace(path, r"(?<![^/])(\.\.?)\z", "$1/")
    segments = F.split(F.regexp_replace(terminated_path, r"\A/", ""), "/")
    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    normalized = F.concat(
        _part(url, _ROOT),
        F.regexp_extract(path, r"\A/", 0),
        F.array_join(resolved, "/"),
        _part(url, _TAIL),
    )
    return F.when(url.rlike(r"(?<![^/:])\.\.?(?![^/?#])"), normalized).otherwise(url)


def _form_encode(value: Column) -> Column:
    # Java's encoder preserves "*" and escapes "~"; RFC 3986 specifies the opposite.
    return F.replace(
        F.replace(F.url_encode(value), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )
