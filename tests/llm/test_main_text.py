import html
import random
import re

import numpy as np
import pytest

from feedwright.llm import packing, queries
from feedwright.llm.main_text import ExtractionSettings, extract_main_text
from feedwright.llm.suffix_arrays import covering_max, suffix_array, window_support
from feedwright.llm.tables import read_corpus_table
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import generate_text

SCHEMA = "page_id bigint, url string, html string, text string, host string"


def unmarked_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup, one of four rotating ads, and the page ID in its footer."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="a">{generate_text(-1, 12)}</div><div class="b">{generate_text(-2 - page_id % 4, 15)}</div>'
        f'<div class="c">{body}<p>{generate_text(-8, 10)}</p></div><div class="d">{generate_text(-9, 14)} {page_id}</div>'
    )


def sample_article(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


@pytest.mark.parametrize("alphabet", [1, 2, 30])
def test_suffix_array_and_support_match_brute_force(alphabet):
    rng = random.Random(alphabet)
    for size in [0, 1, 2, 3, 17, 200]:
        tokens = [rng.randrange(alphabet) for _ in range(size)]
        page_ids = sorted(rng.randrange(6) for _ in range(size))
        assert suffix_array(np.array(tokens, int)).tolist() == sorted(
            range(size), key=lambda i: tokens[i:]
        )
        starts = range(size - 2)
        expected_support = [
            len(
                {
                    page_ids[i]
                    for i in starts
                    if tokens[i : i + 3] == tokens[start : start + 3]
                }
            )
            for start in starts
        ]
        expected_max = [
            max(expected_support[max(i - 2, 0) : i + 1], default=1) for i in range(size)
        ]
        support = window_support(np.array(tokens, int), np.array(page_ids, int), 3)
        assert (
            support[:-2].tolist() == expected_support
            and covering_max(support, 3).tolist() == expected_max
        )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    pages = collect_sorted_rows(read_corpus_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, text := sample_article(page), len(text))
        for page_id, url, page in pages
    ]
    assert (
        collect_sorted_rows(
            queries.page_texts(spark, sample_dir).drop("n_boilerplate_words")
        )
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        ExtractionSettings(use_markup=False),
        ExtractionSettings(lane_pages=150, group_chars=50_000),
    ],
)
def test_detects_boilerplate_by_repetition_and_preserves_duplicates_and_quotes(
    spark, settings
):
    articles = [
        [generate_text(100 + 2 * i, 30), generate_text(101 + 2 * i, 5)]
        for i in range(300)
    ]
    for i in range(0, 300, 10):
        articles[i].insert(1, generate_text(-20, 60))
    articles += [articles[1]] * 150 + [[f"{articles[2][0]} edit{i}"] for i in range(20)]
    pages = [
        (n, f"http://hot.test/{n}", unmarked_page(n, article), "own", "own")
        for n, article in enumerate(articles)
    ]
    actual = collect_sorted_rows(
        extract_main_text(make_df(spark, pages, SCHEMA), settings),
        "page_id",
        "text",
        "n_boilerplate_words",
    )
    assert actual == [
        (n, "\n\n".join(article), 12 + 15 + 10 + 15)
        for n, article in enumerate(articles)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        ExtractionSettings(lane_pages=1000),
        ExtractionSettings(lane_pages=60),
        ExtractionSettings(lane_pages=1000, group_chars=40_000),
    ],
)
def test_extraction_is_independent_of_host_partitioning(spark, settings):
    """Each ad appears on two pages. One notice appears on exactly half of the pages, another on just under half."""
    notice_at_threshold = generate_text(-2, 12)
    notice_below_threshold = generate_text(-3, 12)
    pages = []
    expected = []
    for page_id in range(600):
        first, second, ad = (
            generate_text(3000 + page_id, 30),
            generate_text(4000 + page_id, 30),
            generate_text(5000 + page_id // 2, 15),
        )
        notices = (
            [notice_at_threshold]
            if page_id % 2
            else [notice_below_threshold] * (page_id > 0)
        )
        trailing_html = "".join(f"<p>{paragraph}" for paragraph in (second, *notices))
        page = f"<div>{generate_text(-1, 12)}</div><div class=c><p>{first}<div class=x>{ad} {page_id}</div>{trailing_html}</div>"
        pages.append((page_id, f"http://hot.test/{page_id}", page))
        expected.append(
            (
                page_id,
                "\n\n".join(
                    [
                        first,
                        second,
                        *(
                            notice
                            for notice in notices
                            if notice != notice_at_threshold
                        ),
                    ]
                ),
            )
        )
    assert (
        collect_sorted_rows(
            extract_main_text(make_df(spark, pages, SCHEMA), settings),
            "page_id",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        ExtractionSettings(),
        ExtractionSettings(lane_pages=10),
        ExtractionSettings(group_chars=8_000),
    ],
)
def test_removes_cross_page_teasers_regardless_of_host_partitioning(spark, settings):
    pages, expected = [], []
    for page_id in range(200):
        lead = generate_text(3000 + page_id, 15)
        body = generate_text(4000 + page_id, 60)
        teaser = generate_text(3000 + (page_id + 1) % 200, 15)
        page = f"<div>{generate_text(-1, 12)}</div><div class=c><p>{lead}<div class=x>{teaser}</div><p>{body}</div>"
        pages.append((page_id, f"http://hot.test/{page_id}", page))
        expected.append((page_id, f"{lead}\n\n{body}", 12 + 15))
    extracted_df = extract_main_text(make_df(spark, pages, SCHEMA), settings)
    assert (
        collect_sorted_rows(extracted_df, "page_id", "text", "n_boilerplate_words")
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        ExtractionSettings(lane_pages=2000),
        ExtractionSettings(lane_pages=25),
        ExtractionSettings(lane_pages=2000, group_chars=8_000),
    ],
)
def test_removes_in_article_boilerplate_despite_many_duplicate_pages(spark, settings):
    cases = [
        (
            f"<article><p>{generate_text(n, 30)}<p>{generate_text(-1, 12)}</article>",
            generate_text(n, 30),
        )
        for n in range(100, 200)
    ]
    cases += [
        (
            f"<article><p>{generate_text(-2, 20)}</article><footer>{n}</footer>",
            generate_text(-2, 20),
        )
        for n in range(1000)
    ]
    pages_df = make_df(
        spark,
        [(n, f"http://hot.test/{n}", page) for n, (page, _) in enumerate(cases)],
        SCHEMA,
    )
    expected = [(n, text) for n, (_, text) in enumerate(cases)]
    assert (
        collect_sorted_rows(extract_main_text(pages_df, settings), "page_id", "text")
        == expected
    )


def test_partitioning_preserves_results_with_mixed_layouts_and_duplicates(spark):
    rng, pages = random.Random(7), []

    def generate_passage() -> str:
        seed = rng.randrange(rng.choice([3, 40, 100_000]))
        return generate_text(seed, 5 + seed % 30)

    for i in range(240):
        body = "".join(
            f"<div class={name}><p>{generate_passage()}<p>{generate_passage()}</div>"
            for name in rng.sample("wxyz", 3)
        )
        body = rng.choice(
            [body, body, f"<main>{body}</main>", f"<article>{body}</article>", ""]
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3, 20])):
            page = (
                body
                and f"<div>{generate_text(-5, 12)}</div>{body}<aside>{generate_passage()}</aside>"
            )
            pages += [(len(pages), f"http://host{i % 4}.test/", page)] * rng.choice(
                [1, 1, 1, 9]
            )
    pages_df = make_df(spark, pages, SCHEMA)
    expected = collect_sorted_rows(
        extract_main_text(pages_df, ExtractionSettings(lane_pages=len(pages)))
    )
    assert (
        collect_sorted_rows(
            extract_main_text(
                pages_df, ExtractionSettings(lane_pages=20, group_chars=4_000)
            )
        )
        == expected
    )


def test_pages_are_parsed_and_shuffled_once(spark, sample_dir):
    extracted_df = extract_main_text(
        read_corpus_table(spark, sample_dir, "pages"), ExtractionSettings(lane_pages=4)
    )
    extracted_df.collect()
    plan = (
        extracted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("ArrowEvalPython") == 1
    # Expect three shuffles on (host, lane): one each for pages, window sketches and candidate hashes.
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(host#\w+, lane#\w+, \d+\), REPARTITION",
                plan,
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    "numbers",
    [[], [0], [0, 0, 1], [2, 2, 2, 90_000], [2**64 - 1], [0, 2**63, 2**64 - 1]],
)
def test_rice_and_delta_encoding_round_trip(numbers):
    values = np.array(numbers, np.uint64)
    assert (
        packing.rice_decode(packing.rice_encode(values), np.uint64).tolist() == numbers
    )
    assert (
        packing.delta_decode(packing.delta_encode(values), np.uint64).tolist()
        == numbers
    )


def test_partitioned_host_shuffles_fewer_bytes_than_input_size(spark):
    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    articles = [generate_text(100 + i, 2000) for i in range(300)]
    pages = [
        (n, f"http://hot.test/{n}", unmarked_page(n, [article]))
        for n, article in enumerate(articles)
    ]
    bytes_before = get_shuffle_write_bytes()
    extracted_df = extract_main_text(
        make_df(spark, pages, SCHEMA), ExtractionSettings(lane_pages=100)
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == list(
        enumerate(articles)
    )
    assert (
        0
        < get_shuffle_write_bytes() - bytes_before
        < sum(len(page) for _, _, page in pages)
    )


def test_inferred_layout_limits_extraction_to_article(spark):
    pages, expected = [], []
    for page_id in range(12):
        ad, title, first, cell, *comments = (
            generate_text(1000 + 10 * page_id + i, 12) for i in range(9)
        )
        second = generate_text(2000 + page_id, 1 if page_id == 0 else 40)
        comments_html = "".join(
            f"<div><b>reader{i}</b><p>{text}</p></div>"
            for i, text in enumerate(comments)
        )
        article = (
            f"<div class=c><p>{first}<p>{second}<table><tr><td>{cell}</table></div>"
        )
        page = f"<div>{generate_text(-1, 12)}</div><div class=b>{ad}</div><h1>{title}</h1>{article}<div>{comments_html}</div>"
        pages.append((page_id, "http://blog.test/", page))
        expected.append((page_id, "\n\n".join([title, first, second, cell])))
    assert (
        collect_sorted_rows(
            extract_main_text(make_df(spark, pages, SCHEMA)), "page_id", "text"
        )
        == expected
    )


def test_removes_inline_boilerplate_and_preserves_near_duplicate_pages(spark):
    notice = generate_text(-1, 12)
    shared_text = generate_text(-2, 60)
    cases = [
        ("flat", f"{notice} {generate_text(n, 20)} {shared_text}", generate_text(n, 20))
        for n in range(10, 20)
    ]
    cases += [
        (
            "marked",
            f"<article><p>{generate_text(n, 30)}<p>{notice}</article>",
            generate_text(n, 30),
        )
        for n in range(10, 20)
    ]
    cases += [("other", f"<p>{notice}", notice)]
    cases += [
        (
            "copies",
            f"<article><p>{shared_text}<p>edit {n}</article>",
            f"{shared_text}\n\nedit {n}",
        )
        for n in range(10)
    ]
    cases += [
        (
            "twins",
            f"<h1>{notice}</h1><p>{shared_text} {n}",
            f"{notice}\n\n{shared_text} {n}",
        )
        for n in range(2)
    ]
    pages_df = make_df(
        spark,
        [(n, f"http://{host}.test/", page) for n, (host, page, _) in enumerate(cases)],
        SCHEMA,
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_handles_edge_case_markup_on_pages_without_host(spark):
    boilerplate = (
        "<header><h1>Site</h1></header><nav>Home</nav><div id='cookieNotice'>Accept</div><aside>More</aside>"
        "<form><label>Mail</label></form><section class=comments><article>First!</article></section><footer>c</footer>"
    )
    # Many of these cases are intentionally malformed HTML.
    cases = [
        (None, ""),
        ("", ""),
        ("\ufeff just  text < here ", "just text < here"),
        (boilerplate, ""),
        (f"{boilerplate}<div><h1>Title</h1><p>Body</div>", "Title\n\nBody"),
        (
            f"<main><h1>T</h1><article><p>Body<div class='x ad'>Buy</div></article>Aside</main>{boilerplate}",
            "T\n\nBody",
        ),
        (
            "<article><header><h1>Title</h1></header>Body<footer>Tags</footer></article>Rest",
            "Title\n\nBody",
        ),
        (
            "<form><div class=has-sidebar><article class='post tag-cookies'>Body</article></div></form>",
            "Body",
        ),
        (
            "<title>T</title><script>a='</p>';</script><STYLE>p{}</STYLE><!-- <p>no --><p title='a>b'>Body",
            "Body",
        ),
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#xE9;&eacute;&nbsp;\n&bogus;",
            "a&b <p> ééé &bogus;",
        ),
        (
            "<p>un<b>bro</b>ken <button>Copy</button><a href=x>link</a> in a sentence",
            "unbroken link in a sentence",
        ),
        ("<p>one<br>line<br> <br>next", "one line\n\nnext"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\n\nb\n\nc\n\nd"),
        (
            "<div><a href=a>Home</a> | <a href=b>About</a></div><p hidden>x<p style='display: none'>y<p>Body",
            "Body",
        ),
        ("<p>Body</div></span><script>never closed", "Body"),
        (f"<p>&#{'9' * 5000};<a href='cut", "\ufffd"),
        ("<div>" * 30_000 + "deep" + "<" * 30_000, "deep" + "<" * 30_000),
        (f"<article>{generate_text(1, 400_000)}</article>", generate_text(1, 400_000)),
    ]
    pages_df = make_df(
        spark,
        [(n, None, page) for n, (page, _) in enumerate(cases)]
        + [(None, "x", "<p>twice")] * 2,
        SCHEMA,
    )
    expected = [(None, "twice")] * 2 + [(n, text) for n, (_, text) in enumerate(cases)]
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == expected
    )
