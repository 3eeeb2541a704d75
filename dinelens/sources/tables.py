"""Merge-on-read output tables with atomic writes.

Each write creates a new numbered subdirectory, a *commit*, which becomes visible only when complete.
A table consists of its latest full snapshot and subsequent deltas, combined by its merge function.
Nothing is overwritten, so the previous version stays readable while a job runs. A job that repeatedly
supersedes its own commits, such as a streaming job, retains only the last two generations.

As deltas accumulate, the most recent ones are compacted into a single commit. An older commit is included
only once the newer ones reach its size, so a stream of small batches does not rewrite a large history.

Tables with keys are bucketed, with more buckets as they grow. Each commit's name includes its bucket count.
"""

import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelens.operators.skew import join_lookup
from dinelens.sources.buckets import Buckets
from dinelens.sources.storage import (
    choose_buckets,
    delete_data_files,
    folder_bytes,
    is_complete,
    list_folder,
    qualify_path,
    write_new,
)

Merge = Callable[[DataFrame], DataFrame]

COMPACT_AFTER = 32

# Column that exposes each row's commit number to the merge function.
COMMIT = "_commit"

_FULL = "full"
# Label prefix for a partial compaction, followed by the number of the first commit it supersedes.
_FOLD = "folded-since-"
_FOLDER = re.compile(r"(?P<number>[0-9]{8})(?:x(?P<buckets>[0-9]+))?-(?P<label>.+)")
_COMMIT_NUMBER = (
    "bigint(regexp_extract(_metadata.file_path, '/([0-9]{8})[^/]+/[^/]+$', 1))"
)


class _Commit(NamedTuple):
    number: int
    label: str
    path: str
    buckets: Buckets | None

    @property
    def is_addition(self) -> bool:
        """Whether this commit is a delta rather than a full snapshot or a compaction."""
        return self.label != _FULL and not self.label.startswith(_FOLD)

    def supersedes(self, earlier_commit: "_Commit") -> bool:
        """Return whether this commit replaces ``earlier_commit``."""
        if self.label.startswith(_FOLD):
            return earlier_commit.number >= int(self.label.removeprefix(_FOLD))
        return self.label == _FULL


class Table:
    """A Parquet table stored under ``path``.

    ``merge`` combines rows from multiple commits at read time, for example by keeping the
    latest rating for each pair or by summing counts. Upsert cost therefore scales with the
    batch size rather than the table size. Without a merge function, deltas are appended.

    ``merge`` must produce the same result if the most recent commits are compacted first, so it must
    preserve tombstones. ``removed`` is the SQL predicate that identifies tombstones to filter out on read.

    With ``keys``, rows are bucketed by the first key and sorted by all keys. ``merge`` must then
    never combine rows with different keys, and the table must always be opened with the same keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Merge | None = None,
        keys: tuple[str, ...] = (),
        removed: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._merge = merge
        self._keys = keys
        self._removed = removed
        self._schema = None
        self._complete: set[str] = set()
        self._own_current: dict[str, DataFrame] = {}
        self._own_previous: list[DataFrame] = []

    def read(self) -> DataFrame:
        """Return the current rows. A single bucketed snapshot can be grouped by the first key without a shuffle."""
        active_commits = self._existing()
        if (
            len(active_commits) == 1
            and active_commits[0].label == _FULL
            and active_commits[0].buckets
        ):
            path = active_commits[0].path
            buckets = active_commits[0].buckets
            return buckets.read(
                self.spark,
                qualify_path(self.spark, path),
                self._schema or self._scan(active_commits).schema,
            )
        return self._fold(
            self._numbered_rows(self._scan(active_commits)), active_commits
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, using bucket pruning.

        ``keys_df`` must contain the table's first key and may contain the others. It is read twice, so materialize it first.
        """
        active_commits = self._existing()
        bucket_specs = {commit.buckets for commit in active_commits}
        scans = {
            spec: self._scan(
                [commit for commit in active_commits if commit.buckets == spec]
            )
            for spec in bucket_specs
        }
        if sorted_specs := sorted(bucket_specs - {None}, key=lambda spec: spec.count):
            key_field = scans[sorted_specs[-1]].schema[self._keys[0]]
            matching_buckets = sorted_specs[-1].touched(
                keys_df.select(F.col(key_field.name).cast(key_field.dataType))
            )
            scans |= {
                spec: scans[spec].where(spec.holds(matching_buckets))
                for spec in sorted_specs
            }
        rows = reduce(DataFrame.unionByName, map(self._numbered_rows, scans.values()))
        return self._fold(
            join_lookup(rows, keys_df, keys_df.columns, "semi").select(*rows.columns),
            active_commits,
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents and return the written rows."""
        return self._supersede(rows, _FULL)

    def seed(self, rows: DataFrame) -> DataFrame:
        """Initialize the table with ``rows`` if it does not exist, and return the rows of its first commit."""
        commits = self._commits()
        return (
            self._scan(commits[:1])
            if commits
            else self._write(rows, _FULL, lasting=True)
        )

    def upsert(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Write a delta commit to be merged on read, and return the written rows.

        An explicit ``label`` is committed at most once, which makes retries idempotent.
        """
        if label in self.labels():
            return self.added(label)
        if self._merge is not None and len(self._current()) > COMPACT_AFTER:
            self._fold_newest()
        return self._write(rows, label or "upsert")

    def compact(self) -> DataFrame:
        """Compact the table into a full snapshot so that reads require no merge."""
        return self.replace(self.read())

    def labels(self) -> list[str]:
        """Return the labels of all delta commits, oldest first."""
        return [commit.label for commit in self._commits() if commit.is_addition]

    def added(self, label: str) -> DataFrame:
        """Return the rows committed with the given label."""
        return self._scan(
            [commit for commit in self._commits() if commit.label == label]
        )

    def columns(self) -> list[str]:
        """Return the table's current column names."""
        return self._scan(self._existing()).columns

    def folders(self) -> list[str]:
        """Return the directories of the active commits, excluding superseded ones."""
        return [commit.path for commit in self._current()]

    def _fold_newest(self) -> None:
        active_commits = self._current()
        commits_to_compact = active_commits[
            find_compaction_start(
                [folder_bytes(self.spark, commit.path) for commit in active_commits]
            ) :
        ]
        if commits_to_compact == active_commits:
            self.compact()
        elif commits_to_compact:
            rows = self._merge(
                self._numbered_rows(self._scan(commits_to_compact))
            ).drop(COMMIT)
            self._supersede(rows, f"{_FOLD}{commits_to_compact[0].number}")

    def _supersede(self, rows: DataFrame, label: str) -> DataFrame:
        """Write a commit that supersedes others, retaining their data for in-flight readers until the next call."""
        written_df = self._write(rows, label)
        for superseded_df in self._own_previous:
            delete_data_files(superseded_df)
        self._own_previous = [
            self._own_current.pop(path)
            for path in self._own_current.keys() - self.folders()
        ]
        return written_df

    def _write(self, rows: DataFrame, label: str, lasting: bool = False) -> DataFrame:
        commit_number = (
            max((int(folder["number"]) for folder in self._numbered()), default=-1) + 1
        )
        self._schema, buckets = rows.schema, choose_buckets(rows, self._keys)
        bucket_suffix = f"x{buckets.count}" if buckets else ""
        path = f"{self.path}/{commit_number:08d}{bucket_suffix}-{label}"
        written_df = write_new(rows, path, buckets=buckets)
        if not lasting:
            self._own_current[path] = written_df
        return written_df

    def _fold(self, rows: DataFrame, commits: list[_Commit]) -> DataFrame:
        skip_merge = self._merge is None or commits[-1].label == _FULL
        merged_df = (rows if skip_merge else self._merge(rows)).drop(COMMIT)
        return (
            merged_df.where(f"({self._removed}) is not true")
            if self._removed
            else merged_df
        )

    @staticmethod
    def _numbered_rows(scan: DataFrame) -> DataFrame:
        return scan.withColumn(COMMIT, F.expr(_COMMIT_NUMBER))

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(commit.path for commit in commits))

    def _numbered(self) -> list[re.Match]:
        return list(
            filter(None, map(_FOLDER.fullmatch, list_folder(self.spark, self.path)))
        )

    def _commits(self) -> list[_Commit]:
        all_commits = list(map(self._commit_in, self._numbered()))
        unverified_paths = {commit.path for commit in all_commits} - self._complete
        self._complete.update(
            path for path in unverified_paths if is_complete(self.spark, path)
        )
        return [commit for commit in all_commits if commit.path in self._complete]

    def _commit_in(self, folder: re.Match) -> _Commit:
        buckets = (
            Buckets(self._keys, int(folder["buckets"]))
            if self._keys and folder["buckets"]
            else None
        )
        return _Commit(
            int(folder["number"]), folder["label"], f"{self.path}/{folder[0]}", buckets
        )

    def _existing(self) -> list[_Commit]:
        if active_commits := self._current():
            return active_commits
        raise FileNotFoundError(f"no complete table at {self.path}")

    def _current(self) -> list[_Commit]:
        active_commits = []
        for commit in self._commits():
            while active_commits and commit.supersedes(active_commits[-1]):
                active_commits.pop()
            active_commits.append(commit)
        return active_commits


def find_compaction_start(sizes: list[int]) -> int:
    """Return the index of the first commit no larger than all later ones combined, or ``len(sizes)`` if none.

    Each commit before that index is larger than all later ones combined, so only logarithmically many remain.
    """
    return next(
        (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
        len(sizes),
    )
