"""Extract links from HTML pages.

A single regex tokenises the page, so anchors inside comments, scripts or another tag's attributes
are skipped. Possessive quantifiers keep matching time linear and stack usage constant on pages of
any length.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.reuse import bind_once, reusable

_VALUE_PATTERN = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_ATTRIBUTE_PATTERN = rf"[^\s/>][^\s/>=]*+{_VALUE_PATTERN}"
_ATTRIBUTE_LIST_PATTERN = rf"(?![^\s/>])(?:[\s/]++|{_ATTRIBUTE_PATTERN})*+"
_TOKEN_PATTERN = "(?is)" + "|".join(
    [
        rf"<a({_ATTRIBUTE_LIST_PATTERN}>)",
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(script|style){_ATTRIBUTE_LIST_PATTERN}>.*?(?:</\2(?![^\s/>])|\z)",
        rf"<[a-z][^\s/>]*+{_ATTRIBUTE_LIST_PATTERN}",
    ]
)
_HREF_ATTRIBUTE_PATTERN = (
    rf"(?i)(href(?![^\s/>=]){_VALUE_PATTERN})|{_ATTRIBUTE_PATTERN}"
)
_HREF_VALUE_PATTERN = r"""(?is)\Ahref(?:\s*+=\s*+(?:"(.*)"|'(.*)'|(.*)))?\z"""

# Matches plain text or an entity. In an attribute, "&copy=1" is a query parameter, not an entity.
_TEXT_OR_ENTITY_PATTERN = (
    r"[^&]++|&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]*+[;=]?"
)

# HTML decodes numeric entities 128 to 159 as Windows-1252 where that encoding defines them.
_CP1252_REPLACEMENTS = {
    chr(code): meant
    for code in range(128, 160)
    if (meant := bytes([code]).decode("cp1252", "ignore"))
}


@reusable
def hrefs(html: Column) -> Column:
    """Extract each anchor's ``href`` in document order, using null if it is missing and the last if it is repeated."""
    anchors = F.array_remove(
        F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_TOKEN_PATTERN), 1), ""
    )
    return F.transform(F.transform(anchors, _extract_raw_href), decode_entities)


@reusable
def is_file_link(href: Column) -> Column:
    """Check whether a link points to a file, excluding empty, directory and ``?`` sort links. Never returns null."""
    return href.isNotNull() & (href != "") & ~href.endswith("/") & ~href.startswith("?")


def is_directory_link(href: Column) -> Column:
    """Check whether a link points to a directory. Never returns null."""
    return href.isNotNull() & href.endswith("/") & ~href.startswith("?")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value."""
    tokens = F.regexp_extract_all(text, F.lit(_TEXT_OR_ENTITY_PATTERN), 0)
    return (
        F.when(~text.contains("&"), text)
        .when(~text.rlike("&(?!amp;)"), F.replace(text, F.lit("&amp;"), F.lit("&")))
        .otherwise(F.array_join(F.transform(tokens, _decode_entity), ""))
    )


def _extract_raw_href(attributes: Column) -> Column:
    matches = F.array_remove(
        F.regexp_extract_all(attributes, F.lit(_HREF_ATTRIBUTE_PATTERN), 1), ""
    )
    return F.regexp_replace(
        F.try_element_at(matches, F.lit(-1)), _HREF_VALUE_PATTERN, "$1$2$3"
    )


def _decode_entity(piece: Column) -> Column:
    named_entities = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")
    digits = F.regexp_extract(piece, r"\A&#[xX]?0*([0-9a-fA-F]{1,7});?\z", 1)
    return (
        F.when(~piece.startswith("&"), piece)
        .when(
            F.lower(piece).startswith("&#x"),
            bind_once(F.conv(digits, 16, 10).try_cast("int"), _decode_code_point),
        )
        .when(
            piece.startswith("&#"),
            bind_once(digits.try_cast("int"), _decode_code_point),
        )
        .otherwise(
            F.coalesce(
                F.try_element_at(named_entities, F.substr(piece, F.lit(2))), piece
            )
        )
    )


def _decode_code_point(code: Column) -> Column:
    character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    remapped = F.translate(
        character, "".join(_CP1252_REPLACEMENTS), "".join(_CP1252_REPLACEMENTS.values())
    )
    return F.when(
        code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF), remapped
    ).otherwise("\ufffd")
