"""Count the distinct pages containing each token window across all of a host's page groups.

There is roughly one window per word and most occur only once, so windows are compared in two exchanges. In both,
each partition (``lane``) handles one hash range and responds to a group by position within that group's message.

A group first sends a sketch: the prefixes of all its hashes, which take under two bytes each when sorted and delta
encoded. Equal windows have equal prefixes, so a window with a unique prefix cannot occur in another group. The
remaining windows, plus those repeated within the group, are duplicate candidates. Only candidates are then sent
with their full hashes and counted. A prefix collision costs a few bytes but never affects the counts.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from feedwright.llm.batches import run_bounds
from feedwright.llm.packing import rice_encode, delta_encode, rice_decode, delta_decode
from feedwright.llm.page_streams import EVERY_PAGE

# Each host gets one lane per _TALLY_PAGES pages, plus spare lanes in case its pages are long.
_TALLY_PAGES, _SPARE_TALLY_LANES = 1024, 32
# Number of possible sketch values per page of the host. With 500-word pages, about 1 window in 64 collides.
_SKETCH_VALUES_PER_PAGE = 1 << 15
_HASH_VALUES = 1 << 64


class GroupWindows:
    """Builds a group's messages for both exchanges from its window hashes.

    All groups of a host must use the same ``host_page_count``.
    """

    def __init__(self, hashes: np.ndarray, host_page_count: int):
        sorted_hashes = np.sort(np.append(hashes, np.full(2, EVERY_PAGE, np.uint64)))
        bounds = run_bounds(sorted_hashes)
        self._windows = sorted_hashes[bounds[:-1]]
        self._repeated = np.diff(bounds) > 1
        self._span = (
            _HASH_VALUES // (host_page_count // _TALLY_PAGES + _SPARE_TALLY_LANES) + 1
        )
        self._step = _HASH_VALUES // (host_page_count * _SKETCH_VALUES_PER_PAGE) + 1

    def sketches(self) -> list[dict]:
        """Build a ``sketch`` of delta-encoded hash prefixes for each ``lane``."""
        prefixes = self._windows % self._span // self._step
        return [
            {"lane": lane, "sketch": delta_encode(prefixes[part])}
            for lane, part in self._parts(self._windows)
        ]

    def suspects(self, matches: Mapping[int, bytes]) -> np.ndarray:
        """Return the sorted hashes of duplicate candidates, given each lane's matches. ``EVERY_PAGE`` comes first."""
        is_candidate = self._repeated.copy()
        for lane, part in self._parts(self._windows):
            is_candidate[part.start + delta_decode(matches.get(lane, b""))] = True
        return self._windows[is_candidate]

    def sightings(
        self,
        candidates: np.ndarray,
        counts: np.ndarray,
        indices: np.ndarray,
        edition_ids: np.ndarray,
    ) -> list[dict]:
        """Build one message per ``lane`` with candidate ``windows`` and ``counts`` of editions unique to this group.

        Editions shared with other groups must be counted once per host, so they are sent by ID. Their windows are
        given as ascending ``indices`` into ``candidates``, aligned with ``edition_ids``, and are encoded as the
        ``cells`` of a sparse edition-by-window matrix.
        """
        messages = []
        for lane, part in self._parts(candidates):
            pair_slice = slice(*np.searchsorted(indices, [part.start, part.stop]))
            editions, rows = np.unique(edition_ids[pair_slice], return_inverse=True)
            message = {
                "windows": delta_encode(candidates[part] % self._span),
                "counts": rice_encode(counts[part]),
                "editions": editions.astype("<i8").tobytes(),
                "cells": delta_encode(
                    np.sort(
                        rows * (part.stop - part.start)
                        + indices[pair_slice]
                        - part.start
                    )
                ),
            }
            messages.append({"lane": lane} | message)
        return messages

    def _parts(self, windows: np.ndarray) -> Iterator[tuple[int, slice]]:
        lanes = windows // self._span
        bounds = run_bounds(lanes)
        return zip(
            lanes[bounds[:-1]].tolist(),
            map(slice, bounds.tolist(), bounds[1:].tolist()),
        )


def matched(messages: Sequence[dict]) -> Iterator[bytes]:
    """Return, for each sketch in a lane, the encoded indices of values that occur more than once across the lane."""
    sketches = [delta_decode(message["sketch"]) for message in messages]
    values = np.concatenate(sketches)
    order = np.argsort(values, kind="stable")
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_match = np.zeros(len(values), bool)
    is_match[order[duplicate_indices]] = is_match[order[duplicate_indices + 1]] = True
    return (
        delta_encode(np.flatnonzero(part)) for part in _split_like(is_match, sketches)
    )


def tallied(messages: Sequence[dict]) -> Iterator[bytes]:
    """Return, for each candidate message in a lane, the encoded distinct page counts of its windows."""
    windows = [delta_decode(message["windows"], np.uint64) for message in messages]
    distinct, codes = np.unique(np.concatenate(windows), return_inverse=True)
    parts = _split_like(codes, windows)
    edition_windows = []
    for message, part in zip(messages, parts):
        rows, cols = np.divmod(delta_decode(message["cells"]), len(part))
        edition_windows.append(
            np.stack((np.frombuffer(message["editions"], "<i8")[rows], part[cols]))
        )
    edition_ids, window_codes = np.hstack(edition_windows)
    pairs = np.sort(
        np.unique(edition_ids, return_inverse=True)[1] * len(distinct) + window_codes
    )
    totals = np.bincount(
        pairs[run_bounds(pairs)[:-1]] % len(distinct), minlength=len(distinct)
    )
    np.add.at(
        totals,
        codes,
        np.concatenate([rice_decode(message["counts"]) for message in messages]),
    )
    return (rice_encode(totals[part]) for part in parts)


def merge_page_counts(counts_by_lane: Mapping[int, bytes]) -> np.ndarray:
    """Decode and concatenate the per-lane responses into distinct page counts for a group's candidate windows."""
    return np.concatenate(
        [rice_decode(counts_by_lane[lane]) for lane in sorted(counts_by_lane)]
    )


def _split_like(
    concatenated: np.ndarray, parts: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return np.split(concatenated, np.cumsum([len(part) for part in parts])[:-1])
