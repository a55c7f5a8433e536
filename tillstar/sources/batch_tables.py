"""Parquet tables with exactly-once batch writes, for merge and streaming jobs.

A *commit* is a single Spark write to a new directory named after the batches it contains. It
becomes visible when Spark writes its success marker. The data therefore doubles as the record that
a batch was applied: a replay finds the marker and is a no-op, while an interrupted write is
ignored by readers and redone in a new directory on the next attempt.

To keep reads fast, commits are compacted into a *merged* commit that lists all their batches and
supersedes them. A writer deletes the superseded directories it wrote itself after a retention
period that lets readers finish. Those left by earlier runs are never read again; ``superseded``
lists them.

A table supports only one writer at a time. Its commit listing is loaded once and cached; reopen
the table to see later commits from other processes.
"""

import json
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import total
from tillstar.operators.rows import create_empty_table, latest_per_key
from tillstar.schemas import RAW_SALES, RAW_TABLE, Columns, to_ddl
from tillstar.sources import files
from tillstar.sources.files import SUCCESS_MARKER

Batch = int | str
Combine = Callable[[DataFrame, Sequence[str]], DataFrame]

INITIAL = "initial"
"""The batch ID of a table's initial load."""

_MANIFEST_FILE = "_batches.json"


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns per key, for a :class:`KeyedTable` of counts or totals."""
    sum_exprs = (
        (total(name) if dtype.startswith("decimal") else F.sum(name)).alias(name)
        for name, dtype in rows.dtypes
        if name not in keys
    )
    return rows.groupBy(*keys).agg(*sum_exprs)


@dataclass(frozen=True)
class _Commit:
    """A commit directory, with each of its batch IDs mapped to the original commit number."""

    folder: str
    batches: Mapping[str, int]

    @property
    def writes(self) -> int:
        """The number of original commits this commit contains."""
        return len(set(self.batches.values()))


class BatchTable:
    """A directory of commits that tracks which batches have been applied."""

    keep_superseded_seconds = 24 * 3600

    def __init__(self, spark: SparkSession, path: str, columns: Columns):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._own_folders: set[str] = set()
        self._expiring: deque[tuple[float, str]] = deque()

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits)

    def has(self, batch: Batch) -> bool:
        """Return whether a batch has been committed."""
        return any(str(batch) in commit.batches for commit in self._commits)

    def batches(self) -> set[str]:
        """Return the IDs of all committed batches."""
        return {batch for commit in self._commits for batch in commit.batches}

    def outstanding(self, batches: Iterable[Batch]) -> list[Batch]:
        """Return the given batches that have not been committed yet."""
        return [batch for batch in batches if not self.has(batch)]

    def superseded(self) -> list[str]:
        """List the paths that new readers skip: compacted commits and incomplete writes."""
        unused = set(self._folders()) - {commit.folder for commit in self._commits}
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def _folders(self) -> list[str]:
        return sorted(
            name for name in files.entries(self.spark, self.path) if name[:8].isdigit()
        )

    @cached_property
    def _commits(self) -> list[_Commit]:
        """Completed commits that have not been superseded, oldest first."""
        active_commits, seen = [], set()
        for folder in reversed(self._folders()):
            commit_number, commit_type, encoded_ids = folder.split("-", 2)
            batches = dict.fromkeys(
                map(unquote, encoded_ids.split("+")), int(commit_number)
            )
            path = f"{self.path}/{folder}"
            if seen.isdisjoint(batches) and files.is_file(
                self.spark, f"{path}/{SUCCESS_MARKER}"
            ):
                if commit_type == "merged":
                    batches = json.loads(
                        files.read_bytes(self.spark, f"{path}/{_MANIFEST_FILE}")
                    )
                active_commits.insert(0, _Commit(folder, batches))
                seen.update(batches)
        return active_commits

    @cached_property
    def _unused_numbers(self) -> Iterator[int]:
        return count(
            max((int(folder[:8]) + 1 for folder in self._folders()), default=0)
        )

    def _is_new(self, batches: Sequence[Batch]) -> bool:
        """Return whether the batches are new rather than a replay.

        A mix of both raises an error, because rows cannot be attributed to individual batches.
        """
        pending = self.outstanding(batches)
        if pending and len(pending) < len(batches):
            raise ValueError(
                f"of the batches {list(batches)}, only {pending} are new to {self.path}"
            )
        return bool(pending)

    def _commit(self, rows: DataFrame, batches: Sequence[Batch]) -> None:
        commit_number = next(self._unused_numbers)
        manifest = dict.fromkeys(map(str, batches), commit_number)
        commit = _Commit(
            _format_commit_folder_name(commit_number, "changes", manifest), manifest
        )
        self._write(rows.withColumn("_commit", F.lit(commit_number)), commit)

    def _merge(self, rows: DataFrame, commits: Sequence[_Commit]) -> None:
        """Replace the latest ``commits`` with ``rows``, which must have a ``_commit`` column."""
        manifest = {
            batch: number
            for commit in commits
            for batch, number in commit.batches.items()
        }
        folder = _format_commit_folder_name(
            next(self._unused_numbers), "merged", list(manifest)[:1]
        )
        manifest_bytes = json.dumps(manifest).encode()
        files.write_bytes(
            self.spark, f"{self.path}/{folder}/{_MANIFEST_FILE}", manifest_bytes
        )
        self._write(rows, _Commit(folder, manifest))
        del self._commits[-len(commits) - 1 : -1]
        folders_to_expire = self._own_folders.intersection(
            commit.folder for commit in commits
        )
        self._own_folders -= folders_to_expire
        self._expiring.extend(
            (time.monotonic(), folder) for folder in folders_to_expire
        )
        self._expire()

    def _write(self, rows: DataFrame, commit: _Commit) -> None:
        (
            rows.selectExpr(*self.columns, "_commit")
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.path}/{commit.folder}", mode="append")
        )
        self._commits.append(commit)
        self._own_folders.add(commit.folder)

    def _expire(self) -> None:
        cutoff = time.monotonic() - self.keep_superseded_seconds
        while self._expiring and self._expiring[0][0] <= cutoff:
            _, folder = self._expiring.popleft()
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{self.path}/{folder}"
            )
            fs.delete(hadoop_path, True)

    def _rows_of(self, commits: Sequence[_Commit]) -> DataFrame:
        columns = {**self.columns, "_commit": "int"}
        if not commits:
            return create_empty_table(self.spark, columns)
        paths = [
            files.escape_glob(f"{self.path}/{commit.folder}") for commit in commits
        ]
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)


def _format_commit_folder_name(
    commit_number: int, commit_type: str, batches: Iterable[str]
) -> str:
    return f"{commit_number:08d}-{commit_type}-" + "+".join(
        quote(batch, safe="") for batch in batches
    )


class AppendTable(BatchTable):
    """An append-only table with tiered compaction.

    Every ``merge_every`` commits in the same tier are merged into one. Both the directories opened
    per read and the rewrites per row therefore grow logarithmically with the number of batches.
    The initial load is never rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns, merge_every: int = 10
    ):
        super().__init__(spark, path, columns)
        self.merge_every = merge_every

    def append(self, rows: DataFrame, *batches: Batch) -> None:
        """Append the rows of one or more batches, unless they are already committed."""
        if self._is_new(batches):
            self._commit(rows, batches)
        while len(candidates := self._commits[-self.merge_every :]) == self.merge_every:
            if (
                INITIAL in candidates[0].batches
                or candidates[0].writes > candidates[-1].writes
            ):
                break
            self._merge(self._rows_of(candidates), candidates)

    def read(self, as_of: Batch | None = None) -> DataFrame:
        """Return all rows, or a snapshot as of the commit that added batch ``as_of``."""
        if as_of is None:
            return self._rows_of(self._commits).drop("_commit")
        cutoff = max(
            (commit.batches.get(str(as_of), -1) for commit in self._commits), default=-1
        )
        commits = [
            commit for commit in self._commits if min(commit.batches.values()) <= cutoff
        ]
        return self._rows_of(commits).where(F.col("_commit") <= cutoff).drop("_commit")


def open_sales_append_table(spark: SparkSession, job_dir: str) -> AppendTable:
    """Open the raw sales table that streaming and merge jobs maintain in ``job_dir``."""
    return AppendTable(spark, f"{job_dir}/{RAW_TABLE}", RAW_SALES)


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key; null is a valid key value.

    An upsert writes one row per affected key without reading the table, so its cost is independent
    of table size. Readers merge each key's rows with ``combine``, which must be associative and
    commutative and return one row per key. Without it, the most recently upserted row is used.

    After ``compact_after`` upserts, all commits are compacted into a snapshot of the current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Iterable[str],
        combine: Combine | None = None,
        compact_after: int = 16,
    ):
        super().__init__(spark, path, columns)
        self.keys = list(keys)
        self.combine = combine
        self.compact_after = compact_after

    def read(self, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Return the current rows.

        ``only`` filters rows by key. It is applied first, so only matching rows are merged.
        """
        df = self._rows_of(self._commits)
        if only:
            df = only(df)
        if len(self._commits) <= 1:
            return df.drop("_commit")
        if self.combine:
            return self.combine(df.drop("_commit"), self.keys)
        return latest_per_key(df, self.keys, ["_commit"]).drop("_commit")

    def upsert(self, rows: DataFrame, *batches: Batch) -> None:
        """Upsert the rows of one or more batches, unless they are already committed.

        If the table has no ``combine`` function, ``rows`` must be unique by key.
        """
        if self._is_new(batches):
            self._commit(
                self.combine(rows, self.keys) if self.combine else rows, batches
            )
        if len(self._commits) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a snapshot that can be read without merging."""
        if len(self._commits) > 1:
            self._merge(
                self.read().withColumn("_commit", F.lit(0)), list(self._commits)
            )
