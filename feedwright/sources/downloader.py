"""Executor-side HTTP client that downloads one partition of URLs."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from email.message import Message
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa

from feedwright.sources.origin import HTTP_OK


class HttpResponse(NamedTuple):
    """The status code, body and content type of an HTTP response."""

    status: int | None
    body: bytes | None
    content_type: str | None = None


# Takes a URL, headers and a timeout in seconds; returns the fields of an ``HttpResponse`` or raises OSError.
Transport = Callable[[str, Mapping[str, str], float], tuple]

# Accept header for each request kind.
ACCEPTED_TYPES = {"index": "text/html", "file": "*/*", "api": "application/json"}

DOWNLOADS = pa.schema(
    [
        ("kind", pa.string()),
        ("url", pa.string()),
        ("caller", pa.string()),
        ("status", pa.int32()),
        ("content", pa.binary()),
        ("content_type", pa.string()),
        ("error", pa.string()),
        ("attempts", pa.int32()),
        ("fetched_at", pa.timestamp("us", "UTC")),
    ]
)
_FLUSH_BYTES = 32 * 2**20


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> HttpResponse:
    """Send a GET request. URLs come from untrusted pages, so non-HTTP schemes such as ``file:`` are rejected."""
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("not an HTTP URL")
    encoded_url = urllib.parse.quote(url.partition("#")[0], safe="%/:?@!$&'()*+,;=[]")
    try:
        with urllib.request.urlopen(
            urllib.request.Request(encoded_url, headers=dict(headers)), timeout=timeout
        ) as response:
            return HttpResponse(
                response.status, response.read(), response.headers.get("Content-Type")
            )
    except urllib.error.HTTPError as exc:
        return HttpResponse(exc.code, exc.read(), exc.headers.get("Content-Type"))


def page_text(body: bytes | None, content_type: str | None) -> str | None:
    """Decode a body using its Content-Type charset, falling back to ISO-8859-1 for text types and UTF-8 otherwise."""
    if body is None:
        return None
    header = Message()
    header["Content-Type"] = content_type or "application/octet-stream"
    default_charset = (
        "iso-8859-1" if header.get_content_maintype() == "text" else "utf-8"
    )
    try:
        return body.decode(header.get_content_charset(default_charset), "replace")
    except (LookupError, ValueError):
        return body.decode(default_charset, "replace")


@dataclass(frozen=True)
class Downloader:
    """Downloads URLs sequentially, with a delay before each request and linear backoff on retries.

    ``user_agent`` should include the operator's contact details, since publishers block anonymous bots. Only file
    downloads are retried, up to ``max_attempts`` attempts in total; failed page and API requests wait for the next run.
    """

    user_agent: str
    pause_seconds: float = 0.1
    timeout_seconds: float = 60.0
    max_attempts: int = 2
    transport: Transport = http_get

    def download_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``DOWNLOADS`` batches for ``kind, url, caller, referer`` requests, flushing early to limit memory use."""
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for request in batch.to_pylist():
                buffer.append(self._download(**request))
                buffered_bytes += len(buffer[-1]["content"] or b"")
                if buffered_bytes >= _FLUSH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, DOWNLOADS)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, DOWNLOADS)

    def _download(self, kind: str, url: str, caller: str, referer: str | None) -> dict:
        all_headers = {
            "User-Agent": self.user_agent,
            "Accept": ACCEPTED_TYPES[kind],
            "Referer": referer,
            "X-Feed-Id": caller,
        }
        headers = {name: value for name, value in all_headers.items() if value}
        for attempt in range(1, (self.max_attempts if kind == "file" else 1) + 1):
            time.sleep(self.pause_seconds * attempt)
            try:
                response = HttpResponse(
                    *self.transport(url, headers, self.timeout_seconds)
                )
                error = _get_response_error(response)
            except (OSError, HTTPException, ValueError) as exc:
                response, error = (
                    HttpResponse(None, None),
                    f"{type(exc).__name__}: {exc}",
                )
            if error is None:
                break
        return dict(
            zip(
                DOWNLOADS.names,
                (kind, url, caller, *response, error, attempt, datetime.now(UTC)),
                strict=True,
            )
        )


def _get_response_error(response: HttpResponse) -> str | None:
    if response.status != HTTP_OK:
        return f"HTTP {response.status}"
    return "no body" if response.body is None else None
