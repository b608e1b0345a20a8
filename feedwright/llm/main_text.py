"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

Pages are parsed into blocks map-side, then shuffled by host. The words and block boundaries of a host's pages are
concatenated, and a suffix array finds the long substrings shared by distinct pages. A repeat is boilerplate if it
occupies a layout slot that mostly holds repeats, or if it appears on most of the host's pages. Other repeats are
treated as quotations or duplicate content and are kept. The remaining unique runs form the main text.

One-off adverts and reader comments are also unique, so when repeats reveal a layout, the text is restricted to the
element that holds the longest unique runs across the host's pages. Anything the markup places outside the article is
dropped as well, which also works for single-page hosts.

A host too large for one suffix array is split into page groups. The groups first compare sketches of all their token
windows, then emit the hashes of candidate repeats. These are counted across the host and joined back, so repeats are
detected across groups and duplicate pages count once regardless of their group. Two more passes aggregate per-slot
word counts and the locations of the longest unique runs, so the output does not depend on how a host is split.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, groupby, islice, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.reuse import enable_shuffle_reuse
from feedwright.llm.batches import run_bounds
from feedwright.llm.frames import sanitize_text, with_struct_fields
from feedwright.llm.hosts import url_host
from feedwright.llm.html_blocks import ARTICLE, HEADLINE, MAIN, PLAIN, extract_blocks
from feedwright.llm.packing import compress_text, decompress_text
from feedwright.llm.page_streams import PageStream
from feedwright.llm.window_tallies import (
    GroupWindows,
    matched,
    tallied,
    merge_page_counts,
)
from feedwright.scratch import stage_with_metrics

# The target bucket size is at least 1 / _MAX_BUCKETS of all pages, so at most this many hosts are split.
_MAX_BUCKETS = 50_000
# Weighting duplicates makes word counts fractional. Round to this many decimals so summation order cannot break ties.
_PLACES = 6
_BUCKET_KEY = ["host", "lane"]
_GROUP_SCHEMA = "host bigint, home bigint, leader bigint, part bigint"
_BLOCKS_SCHEMA = "lines binary, chars int, slots array<bigint>, zones array<tinyint>, depths array<int>, edition bigint"


@dataclass(frozen=True)
class ExtractionSettings:
    """Boilerplate thresholds and limits on how many pages are compared at once.

    A repeat spans at least ``min_tokens`` words and block boundaries. It is site-wide if it appears on ``site_share``
    of the distinct pages and on at least ``site_pages`` of them; inside a marked-up article the ``article_`` thresholds
    apply instead. A host with more than ``lane_pages`` pages is hashed into buckets (the ``lane`` column), and each
    suffix array covers about ``group_chars`` characters of a bucket. If ``use_markup`` is false, only repeats are used.
    """

    min_tokens: int = 8
    site_share: float = 0.5
    site_pages: int = 3
    article_share: float = 0.9
    article_pages: int = 8
    lane_pages: int = 256
    group_chars: int = 2_000_000
    use_markup: bool = True


class _Page(NamedTuple):
    host: int
    lane: int
    draw: int
    lanes: int | None
    key: object
    url: str | None
    lines: bytes
    chars: int
    slots: list[int]
    zones: list[int]
    depths: list[int]
    edition: int
    copies: int | None = None
    matches: list[dict] | None = None
    tallies: list[dict] | None = None
    layout: list[dict] | None = None
    votes: list[dict] | None = None


def extract_main_text(
    pages: DataFrame,
    settings: ExtractionSettings = ExtractionSettings(),
    key: str = "page_id",
) -> DataFrame:
    """Return the key, ``url``, main ``text`` and ``n_boilerplate_words`` for each row with ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order
    with a blank line. ``n_boilerplate_words`` counts the words removed as repeats. Null or empty HTML yields empty
    text, and long pages are never truncated. Pages without a host are processed in isolation. Pages with the same
    article count once, so duplicate rows are preserved and keep their text. Keys may be null, and all other columns
    are dropped.
    """

    @F.arrow_udf(_BLOCKS_SCHEMA)
    def parse_blocks(html_batch: pa.Array) -> pa.Array:
        columns = [
            list(zip(*extract_blocks(html))) or [()] * 4
            for html in html_batch.to_pylist()
        ]
        list_fields = {
            "slots": pa.list_(pa.int64()),
            "zones": pa.list_(pa.int8()),
            "depths": pa.list_(pa.int32()),
        }
        rows = [
            (
                compress_text(lines := "\n".join(texts)),
                len(lines),
                slots,
                zones,
                depths,
                _article_fingerprint(texts, zones, settings),
            )
            for texts, slots, zones, depths in columns
        ]
        return pa.array(
            rows,
            pa.struct(
                {
                    "lines": pa.binary(),
                    "chars": pa.int32(),
                    **list_fields,
                    "edition": pa.int64(),
                }
            ),
        )

    host = url_host(F.col("url"))
    pages_with_host = pages.select(
        F.col(key).alias("key"),
        "url",
        "html",
        F.when(host != "", F.xxhash64(host)).alias("host"),
    )
    # Pages that tie on this sort key are identical, so every pass splits a bucket into the same groups.
    row_hash = F.xxhash64("key", "url", "lines", "slots", "zones", "depths")
    parsed = with_struct_fields(
        pages_with_host, parse_blocks(sanitize_text("html"))
    ).withColumn("draw", row_hash)
    bucket = F.when(F.col("host").isNull(), F.col("draw")).otherwise(
        F.zeroifnull(F.pmod("draw", "lanes"))
    )
    skewed_hosts, bucket_size = _find_skewed_hosts(pages_with_host, settings)
    settings = replace(settings, lane_pages=bucket_size)
    bucketed = parsed.join(F.broadcast(skewed_hosts), "host", "left").withColumn(
        "lane", bucket
    )
    partitioned = bucketed.drop("html").repartition(*_BUCKET_KEY)
    enriched = _attach_host_stats(
        partitioned,
        _host_duplicate_counts(enable_shuffle_reuse(partitioned)),
        "edition",
    )
    enriched = _attach_host_stats(
        enriched, _host_sketch_matches(partitioned, settings), "draw"
    )
    enriched = _attach_host_stats(
        enriched, _host_window_counts(enriched, settings), "draw"
    )
    enriched = _attach_host_stats(enriched, _host_layout(enriched, settings), "draw")
    enriched = _attach_host_stats(enriched, _host_votes(enriched, settings), "draw")
    schema = (
        pages.select(key, "url")
        .schema.add("text", "string")
        .add("n_boilerplate_words", "long")
    )
    return _sort_pages(enriched).mapInArrow(
        partial(_extract_partition, settings, schema.names), schema
    )


def _article_fingerprint(
    texts: list[str], zones: list[int], settings: ExtractionSettings
) -> int:
    """Hash a page's article text so that duplicates share a fingerprint."""
    blocks = range(len(texts))
    content_blocks = (
        _select_content_blocks(blocks, zones) if settings.use_markup else blocks
    )
    return int.from_bytes(
        xxhash.xxh64_digest(
            "\n".join(texts[block] for block in content_blocks).encode()
        ),
        signed=True,
    )


def _find_skewed_hosts(
    pages: DataFrame, settings: ExtractionSettings
) -> tuple[DataFrame, int]:
    """Return the hosts that need multiple buckets (at most ``_MAX_BUCKETS`` hosts) and the bucket size in pages."""
    host_sizes, metrics = stage_with_metrics(
        pages.groupBy("host").count(), "host-sizes", pages=F.sum("count")
    )
    bucket_size = max(
        settings.lane_pages, math.ceil((metrics["pages"] or 0) / _MAX_BUCKETS)
    )
    bucket_counts = host_sizes.select(
        "host", F.ceil(F.col("count") / bucket_size).alias("lanes")
    )
    return bucket_counts.filter(F.col("lanes") > 1), bucket_size


def _sort_pages(pages: DataFrame) -> DataFrame:
    sorted_pages = pages.repartition(*_BUCKET_KEY).sortWithinPartitions(
        *_BUCKET_KEY, "draw"
    )
    return sorted_pages.select(
        *(name for name in _Page._fields if name in pages.columns)
    )


def _attach_host_stats(pages: DataFrame, stats: DataFrame, match_col: str) -> DataFrame:
    """Left-join ``stats`` to ``pages``, matching the ``to`` struct on the bucket key and ``match_col``."""
    stats_key = F.col("to")
    # An equality predicate would become a join key and shuffle the pages a second time.
    is_match = F.col(match_col).between(stats_key[match_col], stats_key[match_col])
    return pages.join(
        stats,
        [*(F.col(name) == stats_key[name] for name in _BUCKET_KEY), is_match],
        "left",
    ).drop("to")


def _collect_group_stats(stats: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Collect each group's stats into one list, keyed by its host, its bucket and its first page's row hash."""
    group_key = F.struct(
        "host", F.col("home").alias("lane"), F.col("leader").alias("draw")
    )
    return stats.groupBy(group_key.alias("to")).agg(
        F.collect_list(value).alias(output_col)
    )


def _host_duplicate_counts(pages: DataFrame) -> DataFrame:
    """Count the ``copies`` of each duplicated article in a host, with one row per bucket that contains it."""
    article_counts = pages.groupBy("host", "edition").agg(
        F.count("*").alias("copies"), F.collect_set("lane").alias("homes")
    )
    duplicates = article_counts.filter(F.col("copies") > 1).withColumn(
        "lane", F.explode("homes")
    )
    return duplicates.select(F.struct(*_BUCKET_KEY, "edition").alias("to"), "copies")


def _host_sketch_matches(pages: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """For each group of a split host, find the ``matches`` between its sketches and those of the other groups."""
    return _exchange_group_messages(
        _summarize_groups(
            pages, settings, _PageGroup.sketches, "lane bigint, sketch binary"
        ),
        matched,
        "matches",
    )


def _host_window_counts(pages: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """For each group of a split host, compute host-wide counts (``tallies``) of its candidate repeated windows."""
    schema = "lane bigint, windows binary, counts binary, editions binary, cells binary"
    return _exchange_group_messages(
        _summarize_groups(pages, settings, _PageGroup.sightings, schema),
        tallied,
        "tallies",
    )


def _exchange_group_messages(
    messages: DataFrame, answer: Callable, output_col: str
) -> DataFrame:
    """Shuffle messages to their reducer buckets, reduce them with ``answer``, and collect the results per group."""
    partitioned = messages.repartition(*_BUCKET_KEY).sortWithinPartitions(*_BUCKET_KEY)
    results = partitioned.mapInArrow(
        partial(_reduce_message_partition, answer),
        f"{_GROUP_SCHEMA}, lane bigint, answer binary",
    )
    return _collect_group_stats(results, output_col, F.struct("part", "lane", "answer"))


def _host_layout(pages: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Compute a split host's ``layout`` for each group: its ``template`` slots and whether any page is ``unmarked``."""
    schema = (
        "slot bigint, unique double, words double, wanted boolean, unmarked boolean"
    )
    slot_stats = _aggregate_by_slot(
        _summarize_groups(pages, settings, _PageGroup.contents, schema),
        ["unique", "words"],
        ["wanted", "unmarked"],
    )
    slot = F.col("slot")
    unique_words = F.col("unique")
    total_words = F.col("words")
    host_window = Window.partitionBy("host")
    sort_key = F.struct(
        F.bround(unique_words, _PLACES), F.bround(total_words, _PLACES), -slot
    )
    body_slot = F.max_by(slot, F.when(F.col("wanted"), sort_key)).over(host_window)
    is_template = ~slot.eqNullSafe(body_slot) & (
        F.bround(total_words - 2 * unique_words, _PLACES) > 0
    )
    return _collect_slot_stats(
        slot_stats,
        "layout",
        template=is_template,
        unmarked=F.max("unmarked").over(host_window),
    )


def _host_votes(pages: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Compute per-slot ``votes`` for each group of a split host. Only hosts with unmarked pages need them."""
    schema = "slot bigint, size bigint, has_layout boolean"
    slot_stats = _aggregate_by_slot(
        _summarize_groups(pages, settings, _PageGroup.ballots, schema, _needs_votes),
        ["size"],
        ["has_layout"],
    )
    has_layout = F.max("has_layout").over(Window.partitionBy("host"))
    return _collect_slot_stats(
        slot_stats, "votes", size=F.col("size"), has_layout=has_layout
    )


def _needs_votes(leader: _Page) -> bool:
    return any(slot["unmarked"] for slot in leader.layout or ())


def _aggregate_by_slot(
    summaries: DataFrame, sum_cols: list[str], flag_cols: list[str]
) -> DataFrame:
    """Aggregate summaries by host and slot, collecting the ``groups`` that contain each slot."""
    aggregations = [F.sum(name).alias(name) for name in sum_cols] + [
        F.max(name).alias(name) for name in flag_cols
    ]
    return summaries.groupBy("host", "slot").agg(
        *aggregations, F.collect_set(F.struct("home", "leader")).alias("groups")
    )


def _collect_slot_stats(
    slot_stats: DataFrame, output_col: str, **stat_cols: Column
) -> DataFrame:
    exploded = slot_stats.withColumns(stat_cols).select(
        "host", "slot", *stat_cols, F.inline("groups")
    )
    return _collect_group_stats(exploded, output_col, F.struct("slot", *stat_cols))


def _summarize_groups(
    pages: DataFrame,
    settings: ExtractionSettings,
    report: Callable,
    schema: str,
    asks: Callable = bool,
) -> DataFrame:
    """Apply ``report``, which emits ``schema`` rows, to each split-host group whose first page satisfies ``asks``."""
    return _sort_pages(pages).mapInArrow(
        partial(_summarize_partition, settings, report, asks),
        f"{_GROUP_SCHEMA}, {schema}",
    )


def _summarize_partition(
    settings: ExtractionSettings,
    report: Callable,
    asks: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for groups in _lanes(batches, settings.group_chars):
        lookahead = list(islice(groups, 2))
        first_page = lookahead[0][0]
        if first_page.host is None or (len(lookahead) == 1 and not first_page.lanes):
            continue
        for part, group in enumerate(chain(lookahead, groups)):
            if asks(group[0]) and (rows := report(_PageGroup(group, part, settings))):
                group_key = {
                    "host": first_page.host,
                    "home": first_page.lane,
                    "leader": group[0].draw,
                    "part": part,
                }
                yield pa.RecordBatch.from_pylist([group_key | row for row in rows])


def _reduce_message_partition(
    answer: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, bucket_rows in groupby(rows, lambda row: (row["host"], row["lane"])):
        messages = list(bucket_rows)
        keys = (
            {name: row[name] for name in ("host", "home", "leader", "part", "lane")}
            for row in messages
        )
        if results := [
            key | {"answer": result}
            for key, result in zip(keys, answer(messages))
            if result
        ]:
            yield pa.RecordBatch.from_pylist(results)


def _extract_partition(
    settings: ExtractionSettings, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    types = first_batch["key"].type, first_batch["url"].type, pa.string(), pa.int64()
    for part, group in chain.from_iterable(
        map(enumerate, _lanes(chain([first_batch], batches), settings.group_chars))
    ):
        rows = [
            (page.key, page.url, *result)
            for page, result in zip(group, _PageGroup(group, part, settings).texts())
        ]
        yield pa.record_batch(list(map(pa.array, zip(*rows), types)), names)


def _lanes(
    batches: Iterable[pa.RecordBatch], group_chars: int
) -> Iterator[Iterator[list[_Page]]]:
    """Yield an iterator of page groups for each bucket in a partition."""
    rows = chain.from_iterable(
        zip(*map(_column_to_list, batch.columns)) for batch in batches
    )
    for _, bucket_pages in groupby(
        starmap(_Page, rows), lambda page: (page.host, page.lane)
    ):
        yield _chunk_pages(bucket_pages, group_chars)


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow column to a list. Integer lists, which are never null here, convert faster via NumPy."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return [values.tolist() for values in column.to_numpy(zero_copy_only=False)]
    return column.to_pylist()


def _chunk_pages(pages: Iterable[_Page], group_chars: int) -> Iterator[list[_Page]]:
    """Split pages into chunks of about ``group_chars`` characters.

    A short remainder is merged into the last chunk so that it has enough pages to compare against.
    """
    full_chunk, current_chunk, size = [], [], 0
    for page in pages:
        current_chunk.append(page)
        size += page.chars + 100
        if size >= group_chars:
            if full_chunk:
                yield full_chunk
            full_chunk = current_chunk
            current_chunk = []
            size = 0
    yield full_chunk + current_chunk


class _PageGroup:
    """Word-level boilerplate detection for pages of one host. ``part`` is the group's index within its bucket."""

    def __init__(self, pages: list[_Page], part: int, settings: ExtractionSettings):
        self._part, self._settings = part, settings
        self._texts = [
            text
            for page in pages
            if page.chars
            for text in decompress_text(page.lines).split("\n")
        ]
        self._zones = [
            zone if settings.use_markup else PLAIN
            for page in pages
            for zone in page.zones
        ]
        self._slots = [slot for page in pages for slot in page.slots]
        self._depths = [depth for page in pages for depth in page.depths]
        end_offsets = np.cumsum([len(page.zones) for page in pages]).tolist()
        self._blocks = list(map(range, [0, *end_offsets], end_offsets))
        self._wanted = [
            _select_content_blocks(blocks, self._zones) for blocks in self._blocks
        ]
        self._leader = pages[0]
        fingerprints = [page.edition for page in pages]
        self._editions, page_to_article, local_counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        host_counts = local_counts.copy()
        np.maximum.at(
            host_counts, page_to_article, [page.copies or 1 for page in pages]
        )
        self._scattered = host_counts > local_counts
        if self._texts:
            block_to_page = np.repeat(
                np.arange(len(self._blocks)), list(map(len, self._blocks))
            )
            self._stream = PageStream(
                self._texts,
                self._slots,
                block_to_page,
                page_to_article[block_to_page],
                settings.min_tokens,
            )
            self._weights = 1 / host_counts[page_to_article[block_to_page]]

    def sketches(self) -> list[dict]:
        """Return the hash prefixes of all windows, partitioned into reducer buckets for host-wide comparison."""
        return self._windows.sketches()

    def sightings(self) -> list[dict]:
        """Return the candidate repeated windows, partitioned into reducer buckets for host-wide counting."""
        candidates = self._suspects()
        cross_group_articles = np.flatnonzero(self._scattered)
        counts, (window_indices, article_indices) = np.zeros(1, np.int64), np.zeros(
            (2, 0), np.int64
        )
        if self._texts:
            counts, window_indices, article_indices = self._stream.sightings(
                candidates, self._scattered
            )
        # The first candidate is a sentinel window present on every page.
        counts[0] = len(self._editions) - len(cross_group_articles)
        window_indices = np.append(np.zeros_like(cross_group_articles), window_indices)
        article_indices = np.append(cross_group_articles, article_indices)
        return self._windows.sightings(
            candidates, counts, window_indices, self._editions[article_indices]
        )

    def contents(self) -> list[dict]:
        """Return each slot's unique and total word counts and whether it holds content. Duplicate pages count once."""
        if not self._texts:
            return []
        word_to_block, (slot_ids, block_to_slot) = self._stream.block_of, np.unique(
            self._slots, return_inverse=True
        )
        unique_words = np.bincount(
            block_to_slot,
            self._weights * np.bincount(word_to_block, self._repeats[0] == 1),
        )
        total_words = np.bincount(
            block_to_slot, self._weights * np.bincount(word_to_block)
        )
        content_slots = {
            self._slots[block] for block in chain.from_iterable(self._wanted)
        }
        has_unmarked = any(
            self._zones[block] < MAIN for block in chain.from_iterable(self._wanted)
        )
        return [
            {
                "slot": slot,
                "unique": unique,
                "words": total,
                "wanted": slot in content_slots,
                "unmarked": has_unmarked,
            }
            for slot, unique, total in zip(
                slot_ids.tolist(), unique_words.tolist(), total_words.tolist()
            )
        ]

    def ballots(self) -> list[dict]:
        """Return this group's votes for each slot and whether any of its pages had words removed as repeats."""
        votes, has_layout = self._votes(self._stripped_pages())
        return [
            {"slot": slot, "size": votes[slot], "has_layout": has_layout}
            for slot in set(self._slots)
        ]

    @cached_property
    def _windows(self) -> GroupWindows:
        hashes = self._stream.window_hashes() if self._texts else np.zeros(0, np.uint64)
        return GroupWindows(
            hashes, (self._leader.lanes or 1) * self._settings.lane_pages
        )

    def _own(self, results: list[dict] | None) -> dict[int, bytes]:
        """Return this group's results, keyed by reducer bucket.

        Groups whose first pages are duplicate rows also receive each other's results, hence the filter on ``part``.
        """
        return {
            result["lane"]: result["answer"]
            for result in results or ()
            if result["part"] == self._part
        }

    def _suspects(self) -> np.ndarray:
        return self._windows.suspects(self._own(self._leader.matches))

    @cached_property
    def _repeats(self) -> tuple[np.ndarray, np.ndarray]:
        window_counts = self._own(self._leader.tallies)
        return self._stream.repeats(
            len(self._editions),
            (
                (self._suspects(), merge_page_counts(window_counts))
                if window_counts
                else None
            ),
        )

    def _template_slots(self) -> list[int]:
        if self._leader.layout:
            return [row["slot"] for row in self._leader.layout if row["template"]]
        slot_stats = self.contents()
        # The slot with the most unique words holds the article body, no matter how many articles are duplicates.
        content_slots = (row for row in slot_stats if row["wanted"])
        body_slot = max(
            content_slots,
            key=lambda row: (
                round(row["unique"], _PLACES),
                round(row["words"], _PLACES),
            ),
            default=None,
        )
        other_slots = (row for row in slot_stats if row is not body_slot)
        return [
            row["slot"]
            for row in other_slots
            if round(row["words"] - 2 * row["unique"], _PLACES) > 0
        ]

    def _judge_words(self) -> None:
        settings = self._settings
        zones = np.array(self._zones)
        word_to_block, (support, share) = self._stream.block_of, self._repeats
        self._bounds = run_bounds(word_to_block).tolist()
        self._in_template = (
            np.isin(self._slots, self._template_slots())
            & (zones != ARTICLE)
            & (zones != HEADLINE)
        )

        conditions = [self._in_template, zones >= MAIN]
        min_pages = np.select(
            conditions, [2, settings.article_pages], settings.site_pages
        )
        min_share = np.select(
            conditions, [0.0, settings.article_share], settings.site_share
        )
        self._covered = (support >= min_pages[word_to_block]) & (
            share >= min_share[word_to_block]
        )
        self._covered_counts = np.bincount(
            word_to_block[self._covered], minlength=len(zones)
        ).tolist()

    def _stripped_pages(self) -> list[tuple[dict[int, str], int]]:
        if self._texts:
            self._judge_words()
        return list(map(self._without_repeats, self._blocks, self._wanted))

    def _votes(self, pages: list[tuple[dict[int, str], int]]) -> tuple[Counter, bool]:
        """Sum the length of each page's longest unique run by slot, and report whether repeats revealed a layout."""
        if host_votes := self._leader.votes:
            return (
                Counter({row["slot"]: row["size"] for row in host_votes}),
                host_votes[0]["has_layout"],
            )
        votes = Counter()
        for cleaned_texts, _ in pages:
            by_slot = groupby(cleaned_texts, self._slots.__getitem__)
            runs = [
                (sum(len(cleaned_texts[block]) for block in run), slot)
                for slot, run in by_slot
            ]
            votes.update({slot: size for size, slot in sorted(runs)[-1:]})
        return votes, any(n_removed for _, n_removed in pages)

    def texts(self) -> Iterator[tuple[str, int]]:
        """Yield each page's main text and the number of words removed as repeats."""
        pages = self._stripped_pages()
        votes, has_layout = self._votes(pages)
        for blocks, (cleaned_texts, n_removed) in zip(self._blocks, pages):
            if (
                has_layout
                and cleaned_texts
                and all(self._zones[block] < MAIN for block in cleaned_texts)
            ):
                body_slot = max(
                    (self._slots[block] for block in cleaned_texts),
                    key=votes.__getitem__,
                )
                blocks = self._element_around(
                    [
                        block
                        for block in cleaned_texts
                        if self._slots[block] == body_slot
                    ],
                    blocks,
                )
            yield "\n\n".join(
                cleaned_texts[block] for block in blocks if block in cleaned_texts
            ), n_removed

    def _without_repeats(
        self, blocks: range, content_blocks: list[int]
    ) -> tuple[dict[int, str], int]:
        """Return the cleaned text of a page's content blocks and the number of words removed from all its blocks."""
        cleaned_texts = {block: self._unique_runs(block) for block in blocks}
        article_blocks = [
            block for block in content_blocks if not self._in_template[block]
        ]
        if self._is_copy(article_blocks, cleaned_texts):
            cleaned_texts |= {block: self._texts[block] for block in article_blocks}
        flagged_blocks = (block for block in blocks if self._covered_counts[block])
        n_removed = sum(
            len(self._texts[block].split()) - len(cleaned_texts[block].split())
            for block in flagged_blocks
        )
        return {
            block: cleaned_texts[block]
            for block in content_blocks
            if cleaned_texts[block]
        }, n_removed

    def _element_around(self, body_blocks: list[int], page_blocks: range) -> range:
        """Return the range of the smallest multi-block element around ``body_blocks``, extended to its headline."""
        depths, first, last = self._depths, body_blocks[0], body_blocks[-1]
        element_depth = min(
            depths[first + 1 : last + 1], default=max(depths[first : last + 2])
        )
        while first - 1 in page_blocks and depths[first] >= element_depth:
            first -= 1
        while last + 1 in page_blocks and depths[last + 1] >= element_depth:
            last += 1
        headlines = [
            block
            for block in range(page_blocks.start, last + 1)
            if self._zones[block] == HEADLINE
        ]
        return range(min([first, *headlines[-1:]]), last + 1)

    def _is_copy(
        self, article_blocks: list[int], cleaned_texts: dict[int, str]
    ) -> bool:
        """Check whether the article itself is repeated across the host: all of it, or most of a marked-up one."""
        remaining_chars, total_chars = (
            sum(len(texts[block]) for block in article_blocks)
            for texts in (cleaned_texts, self._texts)
        )
        return remaining_chars == 0 or (
            2 * remaining_chars < total_chars
            and any(self._zones[block] >= MAIN for block in article_blocks)
        )

    def _unique_runs(self, block: int) -> str:
        """Strip a block's long boilerplate runs. If it is mostly boilerplate, also drop short runs such as dates."""
        text = self._texts[block]
        n_boilerplate = self._covered_counts[block]
        min_tokens = self._settings.min_tokens
        start, end = self._bounds[block : block + 2]
        if n_boilerplate == end - start:
            return ""
        if n_boilerplate == 0 or self._zones[block] in (ARTICLE, HEADLINE):
            return text
        words = text.split(" ")
        is_boilerplate = self._covered[start:end]
        bounds = run_bounds(is_boilerplate).tolist()
        mostly_boilerplate = 2 * n_boilerplate > len(words)

        def should_keep(run_start: int, run_end: int) -> bool:
            is_long = run_end - run_start >= min_tokens
            return (
                is_long and not is_boilerplate[run_start]
                if mostly_boilerplate
                else not (is_long and is_boilerplate[run_start])
            )

        return " ".join(
            " ".join(words[run_start:run_end])
            for run_start, run_end in zip(bounds, bounds[1:])
            if should_keep(run_start, run_end)
        )


def _select_content_blocks(blocks: range, zones: list[int]) -> list[int]:
    """Select the blocks in a page's highest-confidence zone, plus the preceding eligible block if it is a headline."""
    best_zone = max((zones[block] for block in blocks), default=PLAIN)
    eligible = [block for block in blocks if zones[block] >= PLAIN]
    if best_zone < MAIN:
        return eligible
    first_index = next(
        index for index, block in enumerate(eligible) if zones[block] == best_zone
    )
    headline = [
        block for block in eligible[:first_index][-1:] if zones[block] == HEADLINE
    ]
    return headline + [block for block in eligible if zones[block] == best_zone]
