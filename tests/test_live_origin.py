"""Test the downloader using fake transports instead of the network."""

import io
import urllib.error
import urllib.request
from collections import Counter

import pytest
from pyspark import TaskContext

from feedwright import schemas
from feedwright.sources.downloader import Downloader, Transport, http_get
from feedwright.sources.live import LiveOrigin
from tests.builders import at, feed, make_df, index_url, collect_sorted_rows

USER_AGENT = "test-robot (ops@example.org)"


def make_live_origin(transport: Transport) -> LiveOrigin:
    return LiveOrigin(
        Downloader(USER_AGENT, pause_seconds=0, transport=transport),
        connections_per_host=2,
    )


def test_failed_requests_are_retried_once_without_failing_the_job(spark):
    calls = Counter()

    def fake_transport(url, headers, timeout):
        calls[url] += 1
        if url.endswith("down") or (url.endswith("flaky") and calls[url] == 1):
            raise TimeoutError("timed out")
        return (404, b"") if url.endswith("lost") else (200, b"body")

    requests_df = make_df(
        spark,
        [(f"http://h/{name}",) for name in ("down", "fine", "fine", "flaky", "lost")],
        "url string",
    )
    responses_df = make_live_origin(fake_transport).fetch(requests_df)
    assert collect_sorted_rows(responses_df, "url", "status", "attempts", "error") == [
        ("http://h/down", None, 2, "TimeoutError: timed out"),
        ("http://h/fine", 200, 1, None),
        ("http://h/flaky", 200, 2, None),
        ("http://h/lost", 404, 2, "HTTP 404"),
    ]


def test_tasks_per_host_do_not_exceed_connection_limit(spark):
    def fake_transport(url, headers, timeout):
        return 200, str(TaskContext.get().partitionId()).encode()

    requests_df = make_df(
        spark,
        [(f"http://host{number % 5}/{number}",) for number in range(300)],
        "url string",
    )
    responses_df = make_live_origin(fake_transport).fetch(requests_df)
    tasks_per_host = Counter(
        host
        for host, _ in {
            (url[:12], task)
            for url, task in collect_sorted_rows(responses_df, "url", "content")
        }
    )
    assert len(tasks_per_host) == 5 and max(tasks_per_host.values()) <= 2


def test_decodes_pages_with_content_type_charset_and_retries_only_files(spark):
    page_encodings = [
        ('text/html; charset="ISO-8859-1"', "latin-1"),
        ("text/html", "latin-1"),
        ("text/html; charset=no-such", "latin-1"),
        ("TEXT/HTML;Charset=utf-8", "utf-8"),
        (None, "utf-8"),
    ]

    def fake_transport(url, headers, timeout):
        if not url.endswith("/") or headers["Referer"] != url:
            return 200, None
        content_type, charset = page_encodings[int(url[-2])]
        return 200, '<a href="café.txt">'.encode(charset), content_type

    responses_df = make_live_origin(fake_transport).download_feeds(
        make_df(spark, [feed(n) for n in range(5)], schemas.FEEDS)
    )
    assert collect_sorted_rows(responses_df.filter("kind = 'file'"), "url") == [
        (f"{index_url(n)}café.txt",) for n in range(5)
    ]
    outcomes = collect_sorted_rows(
        responses_df.groupBy("kind", "fetched", "attempts").count()
    )
    assert outcomes == [
        ("api", False, 1, 5),
        ("file", False, 2, 5),
        ("index", True, 1, 5),
    ]


def test_http_get_percent_encodes_url_and_returns_error_responses(monkeypatch):
    def raise_forbidden(request, timeout):
        body = f"{request.full_url} {request.get_header('User-agent')}".encode()
        raise urllib.error.HTTPError(
            request.full_url, 403, "Forbidden", {}, io.BytesIO(body)
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_forbidden)
    response = http_get("https://h/a b%20é?x=1&y=2#top", {"User-Agent": "robot"}, 1)
    assert response == (403, b"https://h/a%20b%20%C3%A9?x=1&y=2 robot", None)
    with pytest.raises(ValueError):
        http_get("file:///etc/hostname", {}, 1)
