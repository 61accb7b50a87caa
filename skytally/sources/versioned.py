"""Versioned tables with atomic overwrites and upserts.

Overwriting a directory in place breaks concurrent readers and loses the table if the job fails.
Instead, every write goes to a new subdirectory and is committed by an empty marker file:

    profile/version=7/...
    profile/_commits/7_<first superseded version>_<label>

Readers ignore subdirectories without a marker. A table supports only one writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.schemas import INT, LONG, build_schema
from skytally.sources.files import Location
from skytally.sources.layouts import TableLayout

VERSION = "version"
PERIOD = "period"
_COMMITS_DIR = "_commits"

# Compact a table once it has TIDY_EVERY active versions, and retain its latest KEPT_VERSIONS
# snapshots for readers that are still using them.
TIDY_EVERY = 32
KEPT_VERSIONS = 30


@dataclass(frozen=True, order=True)
class Commit:
    """A committed write. It supersedes all earlier commits from version `since` onward."""

    version: int
    since: int
    label: str

    @classmethod
    def from_marker(cls, name: str) -> Self:
        """Parse a commit from its marker file name."""
        version, since, label = name.split("_", 2)
        return cls(int(version), int(since), unquote(label))

    @property
    def marker(self) -> str:
        """The name of the commit's marker file."""
        return f"{self.version}_{self.since}_{quote(self.label, safe='')}"


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits that are not superseded by a later one in `commits`."""
    active: list[Commit] = []
    for commit in reversed(commits):
        if not active or commit.version < active[-1].since:
            active.append(commit)
    return active[::-1]


class VersionLog:
    """A commit log that tracks version directories and which of them are committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._own: set[Commit] = set()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return sorted(map(Commit.from_marker, (self._root / _COMMITS_DIR).names()))

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        return _get_active_commits(self.commits())

    def obsolete(self, keep: int = 1) -> list[Commit]:
        """Return the commits not referenced by any of the latest `keep` snapshots."""
        commits = self.commits()
        candidates = commits[: max(0, len(commits) - keep + 1)]
        return sorted(set(candidates) - set(_get_active_commits(candidates)))

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.commits())

    def folder(self, commit: Commit) -> str:
        """Return the path of a commit's data directory."""
        return (self._root / f"{VERSION}={commit.version}").path

    def marker_file(self, commit: Commit) -> Location:
        """Return the location of a commit's marker file."""
        return self._root / _COMMITS_DIR / commit.marker

    def newest_folder(self) -> str:
        """Return the data directory of the latest commit."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been published in {self._root.path}")
        return self.folder(commits[-1])

    @contextmanager
    def publishing(self, since: int | None = 0, label: str = "") -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds.

        The commit supersedes versions from `since` onward: all by default, none if `since` is None.
        """
        version_dirs = [
            name for name in self._root.names() if name.startswith(f"{VERSION}=")
        ]
        version = 1 + max(
            (int(name.partition("=")[2]) for name in version_dirs), default=0
        )
        commit = Commit(version, version if since is None else since, label)
        Location(self._root.spark, self.folder(commit)).make_folder()
        yield self.folder(commit)
        self.marker_file(commit).create()
        self._own.add(commit)

    def discard_own_obsolete(self, keep: int) -> None:
        """Delete the `obsolete` versions written by this instance.

        A stream that overwrites a table in every batch would otherwise fill the disk. Versions from
        other runs are never deleted.
        """
        for commit in sorted(self._own.intersection(self.obsolete(keep))):
            self.discard(commit)

    def own(self) -> list[Commit]:
        """Return the commits written by this instance, which are the only ones it may delete."""
        return sorted(self._own)

    def discard(self, commit: Commit) -> None:
        """Delete the marker and data files of a commit written by this instance."""
        if commit not in self._own:
            raise ValueError(f"{self.folder(commit)} was written by another run")
        self.marker_file(commit).remove()
        Location(self._root.spark, self.folder(commit)).remove()
        self._own.remove(commit)


class VersionedTable:
    """A table stored in versioned subdirectories.

    With `keys`, added rows are upserted, so an update writes only the changed rows. A write with
    a `label` is committed at most once, which makes retries idempotent.

    `period` is a number derived from the keys, such as a day or year. The table is partitioned by
    it, so reads can prune periods, and only periods with updates are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        keys: Sequence[str] = (),
        period: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.keys = list(keys)
        self.versions = VersionLog(spark, path)
        self._period = period
        if period is not None:
            schema = build_schema(layout.schema, **{PERIOD: LONG})
            self.layout = replace(
                layout, schema=schema, partitions=(PERIOD, *layout.partitions)
            )

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`."""
        self._write(df, 0, label)

    def add(self, df: DataFrame, label: str = "") -> None:
        """Append `df`, or upsert it if the table has keys. Keys must be unique within `df`."""
        self._write(df, None, label)

    def consolidate(self) -> None:
        """Compact the table into a single version for the fastest reads."""
        self.replace(self.read())

    def tidy(self) -> None:
        """Compact and clean up versions so that a frequently updated table stays fast to read.

        A version is merged with all later ones once their combined size reaches its own. This bounds
        the number of versions and rewrites each row only a logarithmic number of times.
        """
        commits = self.versions.current()
        if len(commits) >= TIDY_EVERY:
            sizes = [
                Location(self.spark, self.versions.folder(c)).size_bytes()
                for c in commits
            ]
            candidate_indices = (
                i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
            )
            to_compact = commits[next(candidate_indices, -2) :]
            self._write(self._content_of(to_compact), to_compact[0].since, label="")
        self.versions.discard_own_obsolete(KEPT_VERSIONS)

    def read(self, period_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by a predicate on `PERIOD`."""
        return self._content_of(self.versions.current(), period_filter).drop(VERSION)

    def read_with_version(self) -> DataFrame:
        """Read the current snapshot, including the `version` that wrote each row."""
        return self._content_of(self.versions.current())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by `commits`, each with its `version`."""
        layout = replace(
            self.layout, schema=build_schema(self.layout.schema, **{VERSION: INT})
        )
        if not commits:
            return layout.empty(self.spark)
        return layout.read(
            self.spark, self.path, [self.versions.folder(c) for c in commits]
        )

    def _content_of(
        self, commits: Sequence[Commit], period_filter: Column | None = None
    ) -> DataFrame:
        predicate = F.lit(True) if period_filter is None else period_filter
        if len(commits) < 2 or not self.keys:
            return self.read_commits(commits).where(predicate).drop(PERIOD)
        base_df, updates_df = (
            self.read_commits(c).where(predicate) for c in (commits[:1], commits[1:])
        )
        in_updated_period = F.lit(True)
        if self._period is not None:
            updated_periods = updates_df.select(PERIOD).distinct().collect()
            in_updated_period = F.col(PERIOD).isin(
                [period for (period,) in updated_periods]
            )
        # Anti-join on the updated keys to avoid grouping the large base version.
        join_condition = [base_df[key].eqNullSafe(updates_df[key]) for key in self.keys]
        unchanged_df = base_df.where(in_updated_period).join(
            updates_df, join_condition, "left_anti"
        )
        if len(commits) > 2:
            newest_first = Window.partitionBy(*self.keys).orderBy(F.desc(VERSION))
            ranked_df = updates_df.withColumn("age", F.row_number().over(newest_first))
            updates_df = ranked_df.where(F.col("age") == 1).drop("age")
        return (
            unchanged_df.union(base_df.where(~in_updated_period))
            .unionByName(updates_df)
            .drop(PERIOD)
        )

    def _write(self, df: DataFrame, since: int | None, label: str) -> None:
        if label and self.versions.has(label):
            return
        if self._period is not None:
            df = df.withColumn(PERIOD, self._period)
        with self.versions.publishing(since, label) as version_dir:
            self.layout.write(df, version_dir)
