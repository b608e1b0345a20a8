"""Append-only, directory-based commit log with atomic writes.

Each write goes to a new numbered subdirectory and becomes visible once Spark writes its ``_SUCCESS``
marker. Readers therefore never see partial writes, a job can read the data it is replacing, and no
file is ever overwritten or deleted. Each log supports only one writer at a time.

Commits are grouped in blocks of 1,000, so finding the latest ones does not require listing the full history.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrameWriter, SparkSession

from feedwright.sinks.paths import exists, names_in

COMMIT_COLUMN = "commit"
NUMBER_WIDTH = 9
COMMITS_PER_BLOCK = 1000


@dataclass(frozen=True)
class Commit:
    """A single write. A ``base`` commit supersedes all earlier commits; ``label`` identifies the unit of work."""

    number: int
    base: bool
    label: str

    @property
    def name(self) -> str:
        """The Hive-style directory name, which Spark reads as a partition column."""
        commit_type = "base" if self.base else "delta"
        return f"{COMMIT_COLUMN}={self.number:0{NUMBER_WIDTH}d}-{commit_type}-{self.label}".rstrip(
            "-"
        )

    @classmethod
    def parse(cls, name: str) -> "Commit":
        """Parse a commit from its directory name."""
        number, commit_type, *label = name.partition("=")[2].split("-", 2)
        return cls(int(number), commit_type == "base", "".join(label))


@dataclass(frozen=True)
class CommitLog:
    """Lists and appends commits under ``path``."""

    spark: SparkSession
    path: str

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over completed commits, newest first. Older blocks are listed lazily."""
        return (
            commit
            for commit in self._begun()
            if exists(self.spark, f"{self.location(commit)}/_SUCCESS")
        )

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return list(self.newest_first())[::-1]

    def latest(self, label_prefix: str = "") -> Commit | None:
        """Return the latest completed commit whose label starts with ``label_prefix``, or None."""
        return next(
            (
                commit
                for commit in self.newest_first()
                if commit.label.startswith(label_prefix)
            ),
            None,
        )

    def last_with(self, label: str) -> list[Commit]:
        """Return completed commits, newest first, stopping at the first one whose label differs from ``label``."""
        return list(
            takewhile(lambda commit: commit.label == label, self.newest_first())
        )

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first. Other commit directories are safe to expire."""
        active_commits = []
        for commit in self.newest_first():
            active_commits.append(commit)
            if commit.base:
                break
        return active_commits[::-1]

    def has(self, label: str) -> bool:
        """Return whether ``label``, formatted as ``JOB.STEP``, is that job's last committed step in this log."""
        latest = self.latest(label.rpartition(".")[0] + ".")
        return latest is not None and latest.label == label

    def next_number(self) -> int:
        """Return the commit number for the next write."""
        return next((commit.number for commit in self._begun()), 0) + 1

    def location(self, commit: Commit) -> str:
        """Return the path of a commit's directory."""
        return f"{self.path}/block={commit.number // COMMITS_PER_BLOCK:0{NUMBER_WIDTH}d}/{commit.name}"

    def write(
        self, writer: DataFrameWriter, base: bool = False, label: str = ""
    ) -> Commit:
        """Save a configured writer's output as the next commit."""
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"A label has only letters, digits, dots and dashes, unlike {label!r}."
            )
        commit = Commit(self.next_number(), base, label)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            self.location(commit)
        )
        return commit

    def _begun(self) -> Iterator[Commit]:
        for block_dir in reversed(names_in(self.spark, self.path, r"block=\d+")):
            commit_dirs = names_in(
                self.spark, f"{self.path}/{block_dir}", rf"{COMMIT_COLUMN}=\d+-[\w.-]+"
            )
            yield from map(Commit.parse, reversed(commit_dirs))
