import random
from html.parser import HTMLParser
from urllib.parse import quote_plus

from pyspark.sql import functions as F

from feedwright import schemas
from feedwright.functions import markup, urls
from feedwright.sources.listings import build_feed_listings, explode_file_links
from tests.builders import (
    evaluate,
    feed,
    make_df,
    index_url,
    make_index_page,
    collect_sorted_rows,
)

# Examples from RFC 3986 section 5.4, resolved against the base URI http://a/b/c/d;p?q.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}

FRAGMENTS = [
    '<a href="a.txt">',
    "<A HREF='b c.txt'>",
    "<a href=../d.txt>",
    '<a\nhref = "e?x=1&amp;y=2" title="1 > 0">',
    '<a href="old" href="new">',
    '<a data-href="no" title="href=no">',
    "<a href>",
    "<a href= >",
    '<a href="">',
    "<a>",
    '<a href="x"/>',
    '<a class="c"href=" padded ">',
    '<a hreflang="en">',
    '<abbr href="no">',
    '<link href="no">',
    "<img alt='<a href=\"no\">'>",
    '<!-- <a href="no"> -->',
    "<SCRIPT type=x>'<a href=\"no\">'</SCRIPT>",
    '<style>/* <a href="no"> */</style>',
    "</a>",
    "it's 1 < 2 ",
]


def parsed_hrefs(html: str) -> list:
    hrefs = []

    class HrefCollector(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                hrefs.append({name: value or "" for name, value in attrs}.get("href"))

    HrefCollector().feed(html)
    return hrefs


def test_hrefs_match_reference_html_parser(spark):
    rng = random.Random(2)
    pages = ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(300)]
    assert evaluate(spark, markup.hrefs("x"), pages) == [
        parsed_hrefs(html) for html in pages
    ]


def test_handles_truncated_and_very_long_pages(spark):
    pages = [
        None,
        '<a href="x"',
        '<a href="x"><!-- <a href="y">',
        "<a " + "k=v " * 50_000 + "href=z>",
    ]
    assert evaluate(spark, markup.hrefs("x"), pages) == [[], [], ["x"], ["z"]]
    assert evaluate(spark, F.size(markup.hrefs("x")), ["<a href=z>" * 100_000]) == [
        100_000
    ]


def test_entities_are_decoded_once(spark):
    cases = {
        "&amp;lt;": "&lt;",
        "&eacute;&lt;&amp;amp;": "é<&amp;",
        "&#233;&#xE9;&#x1F600;": "éé😀",
        "&#128;&#0;&#xD800;&#99999999999;": "€���",
        "a&copy=1&copy b&nope;&#;&": "a&copy=1© b&nope;&#;&",
    }
    assert evaluate(spark, markup.decode_entities(F.col("x")), list(cases)) == list(
        cases.values()
    )


def test_url_resolution_follows_rfc_3986(spark):
    cases = RFC_EXAMPLES | {
        "a b/é%20": "http://a/b/c/a b/é%20",
        "x//../y": "http://a/b/c/x/y",
    }
    assert evaluate(
        spark, urls.resolve(F.lit("http://a/b/c/d;p?q"), "x"), list(cases)
    ) == list(cases.values())
    assert evaluate(spark, urls.resolve(F.lit("http://a"), "x"), ["g", None]) == [
        "http://a/g",
        None,
    ]


def test_query_params_are_form_encoded(spark):
    values = ["Year,Nation ID", "a*b~c-._", "± 100%+&="]
    url = urls.with_query_params(
        F.lit("u"), {"skipped": F.lit(None).cast("string"), "p": F.col("x")}
    )
    assert evaluate(spark, url, [*values, None]) == [
        *(f"u?p={quote_plus(value)}" for value in values),
        "u",
    ]


def test_file_links_are_deduplicated_and_have_object_and_short_keys(spark):
    hrefs = ["/pub/1/a", "/pub/1/a", "A", "../up", "a..b", "#top", "sub/", "?C=N", ""]
    pages_df = make_df(
        spark,
        [make_index_page(index_url(1), hrefs), (index_url(2), 403, '<a href="x">')],
        schemas.INDEX_PAGES,
    )
    files_df = explode_file_links(
        build_feed_listings(
            make_df(spark, [feed(1), feed(2), feed(3)], schemas.FEEDS), pages_df
        )
    )
    assert collect_sorted_rows(files_df, "href", "object_key", "short_key") == [
        ("#top", "bls-data/#top", "bls-data/#top"),
        ("../up", None, None),
        ("/pub/1/a", "bls-data/pub/1/a", "bls-data/a"),
        ("A", "bls-data/A", "bls-data/A"),
        ("a..b", "bls-data/a..b", "bls-data/a..b"),
    ]
