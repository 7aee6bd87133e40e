"""Parquet tables with exactly-once batch writes.

``foreachBatch`` replays a batch after a crash, and plain Parquet has no upsert. One commit protocol
handles both: Spark writes to a hidden staging directory, metadata tracking the committed batches is
added, and the directory is renamed to ``commit=<number>``. Readers never see a partial commit.
A table supports one writer at a time and, like a streaming checkpoint, requires atomic renames.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.sources.files import HadoopFileSystem
from fleetgauge.sources.workspace import cached

_COMMIT_FILE = "_commit.json"
_EMPTY_COMMIT = {"number": 0, "writers": {}, "notes": {}, "folders": []}
_RETAINED_SNAPSHOTS = 20


class Delivery(NamedTuple):
    """Identifies a micro-batch or batch load by its writer and an increasing sequence number."""

    writer: str
    number: int


class _CommitLogTable:
    """A directory of commits. If ``schema`` is given, it reads as empty before the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | Sequence[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._declared_schema = schema
        self._partition_by = partition_by
        self._files = HadoopFileSystem(spark, path)
        self._known: dict[str, Any] | None = None
        self._own_commits: set[str] = set()

    def exists(self) -> bool:
        return self._last()["number"] > 0

    def holds_plain_files(self) -> bool:
        """Return whether the path holds unmanaged data files, which must not be mixed with commits."""
        fs = self._files
        return (
            fs.is_file(self.path) or fs.last_name(f"{self.path}/*.parquet") is not None
        )

    def has(self, batch: Delivery | None) -> bool:
        """Return whether the batch has already been committed."""
        last_batch_id = batch and self.last_delivery(batch.writer)
        return last_batch_id is not None and last_batch_id >= batch.number

    def last_delivery(self, writer: str) -> int | None:
        """Return the writer's last committed batch id, or None if it has no commits."""
        return self._last()["writers"].get(writer)

    def require_only(self, writer: str) -> None:
        """Raise if another writer has committed, e.g. this stream before it lost its checkpoint."""
        if self._last()["writers"].keys() - {writer}:
            raise RuntimeError(
                f"{self.path} belongs to a stream with another checkpoint"
            )

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata, such as a watermark, saved with the latest commit."""
        return self._last()["notes"]

    def _last(self) -> dict[str, Any]:
        """Return the latest commit metadata. List the directory once, then probe for new commits."""
        if self._known is None:
            commit_dir = self._files.last_name(f"{self.path}/commit=*")
            self._known = self._record(commit_dir) if commit_dir else _EMPTY_COMMIT
        while self._files.exists(
            f"{self.path}/{(commit_dir := _commit_folder(self._known, ahead=1))}"
        ):
            self._known = self._record(commit_dir)
        return self._known

    def _record(self, commit_dir: str) -> dict[str, Any]:
        return json.loads(
            self._files.read_text(f"{self.path}/{commit_dir}/{_COMMIT_FILE}")
        )

    def _load(self, commit: dict[str, Any], folders: Iterable[str]) -> DataFrame:
        if "schema" in commit:
            schema = StructType.fromJson(commit["schema"])
        elif self._declared_schema:
            schema = StructType.fromDDL(self._declared_schema)
        else:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    @contextmanager
    def _draft(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a hidden staging directory, which is deleted on exit unless committed."""
        if not self.exists() and self.holds_plain_files():
            raise ValueError(
                f"{self.path} holds plain files; write to a new folder instead"
            )
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        try:
            df.write.parquet(staging_dir, partitionBy=self._partition_by)
            yield staging_dir
        finally:
            self._files.remove(staging_dir)

    def _commit(self, staging_dir: str, commit: dict[str, Any]) -> None:
        self._files.write_text(f"{staging_dir}/{_COMMIT_FILE}", json.dumps(commit))
        self._files.rename(staging_dir, f"{self.path}/{_commit_folder(commit)}")
        self._known = commit
        self._own_commits.add(_commit_folder(commit))


class AppendTable(_CommitLogTable):
    """An append-only table, readable by any Parquet reader or file stream source."""

    def read(self) -> DataFrame:
        commit = self._last()
        return self._load(commit, [""] if commit["number"] else [])

    def read_last_commit(self) -> DataFrame:
        commit = self._last()
        return self._load(commit, [_commit_folder(commit)] if commit["number"] else [])

    def append(
        self,
        df: DataFrame,
        batch: Delivery | None = None,
        notes: Callable[[], dict] | None = None,
    ) -> None:
        """Append ``df`` unless the batch is already committed. Call ``notes`` after the write."""
        if not self.has(batch):
            last_commit = self._last()
            with self._draft(df) as staging_dir:
                self._commit(
                    staging_dir,
                    _build_next_commit(last_commit, df, batch, notes and notes()),
                )


class RewritableTable(AppendTable):
    """A partitioned append table that also supports overwriting whole partitions.

    ``notes`` maps each overwritten partition to its earliest valid commit. Superseded directories
    are deleted only if this instance wrote them. Others remain, so always read through this class.
    """

    def read(self) -> DataFrame:
        if not self.notes():
            return super().read()
        commit = self._last()
        return self._load(
            commit,
            [
                folder
                for folder in self._folders()
                if not _is_superseded(folder, commit)
            ],
        )

    def rewrite(self, partitions: Iterable[str], df: DataFrame) -> None:
        """Atomically append ``df`` and drop the previous data in ``partitions``, e.g. ``a=1/b=2``."""
        valid_from = self.notes() | dict.fromkeys(
            partitions, _commit_folder(self._last(), ahead=1)
        )
        self.append(df, notes=lambda: valid_from)
        for folder in self._superseded_folders():
            if folder.partition("/")[0] in self._own_commits:
                self._files.remove(f"{self.path}/{folder}")

    def superseded(self) -> list[str]:
        """Return the paths of superseded directories, for cleanup by a retention job."""
        return [f"{self.path}/{folder}" for folder in self._superseded_folders()]

    def _superseded_folders(self) -> list[str]:
        commit = self._last()
        return [folder for folder in self._folders() if _is_superseded(folder, commit)]

    def _folders(self) -> list[str]:
        partition_cols = ["commit", *self._partition_by]
        return self._files.names(
            "/".join([self.path, *(f"{col}=*" for col in partition_cols)]),
            len(partition_cols),
        )


class SnapshotTable(_CommitLogTable):
    """A table that supports full overwrites and merges. A merge rewrites only affected partitions.

    Superseded commits are retained for in-flight readers. An instance deletes only the commits it
    wrote itself, once they have been unreferenced for 20 commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self._recently_used: deque[set[str]] = deque(maxlen=_RETAINED_SNAPSHOTS)

    def read(self) -> DataFrame:
        commit = self._last()
        return self._load(commit, commit["folders"])

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced commits, for cleanup by a retention job."""
        commit = self._last()
        referenced = {folder.partition("/")[0] for folder in commit["folders"]}
        unreferenced = set(self._files.names(f"{self.path}/commit=*")) - referenced
        return [
            f"{self.path}/{name}"
            for name in sorted(unreferenced)
            if name < _commit_folder(commit)
        ]

    def replace(
        self, df: DataFrame, batch: Delivery | None = None, notes: dict | None = None
    ) -> None:
        """Overwrite the table with ``df`` unless the batch is already committed."""
        if not self.has(batch):
            self._store(df, _build_next_commit(self._last(), df, batch, notes), kept=[])

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Delivery | None = None,
        partitions: Iterable[object] | None = None,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        Pass ``partitions`` to avoid scanning ``updates_df`` for the affected partition values.
        """
        if self.has(batch):
            return
        last_commit, unchanged_dirs = self._last(), []
        with ExitStack() as stack:
            if self._partition_by and last_commit["folders"]:
                if partitions is None:
                    stack.enter_context(cached(updates_df))
                    partition_rows = (
                        updates_df.select(self._partition_by).distinct().collect()
                    )
                    partitions = [value for (value,) in partition_rows]
                suffixes = tuple(
                    f"/{self._partition_by}={value}" for value in partitions
                )
                unchanged_dirs = [
                    folder
                    for folder in last_commit["folders"]
                    if not folder.endswith(suffixes)
                ]
            merged_df = merge_fn(
                self._load(
                    last_commit, set(last_commit["folders"]).difference(unchanged_dirs)
                ),
                updates_df,
            )
            self._store(
                merged_df,
                _build_next_commit(last_commit, merged_df, batch),
                unchanged_dirs,
            )

    def _store(self, df: DataFrame, commit: dict[str, Any], kept: list[str]) -> None:
        commit_dir = _commit_folder(commit)
        with self._draft(df) as staging_dir:
            written_dirs = [commit_dir]
            if self._partition_by:
                partition_dirs = self._files.names(
                    f"{staging_dir}/{self._partition_by}=*"
                )
                if unmerged := set(partition_dirs) & {
                    folder.partition("/")[2] for folder in kept
                }:
                    raise ValueError(
                        f"the changes reach partitions that were not read: {unmerged}"
                    )
                written_dirs = [f"{commit_dir}/{name}" for name in partition_dirs]
            self._commit(staging_dir, {**commit, "folders": kept + written_dirs})
        self._remove_unused(
            {commit_dir, *(folder.partition("/")[0] for folder in kept)}
        )

    def _remove_unused(self, referenced: set[str]) -> None:
        self._recently_used.append(referenced)
        for expired_dir in self._own_commits.difference(*self._recently_used):
            self._files.remove(f"{self.path}/{expired_dir}")
            self._own_commits.remove(expired_dir)


def _commit_folder(commit: dict[str, Any], ahead: int = 0) -> str:
    return f"commit={commit['number'] + ahead:09d}"


def _is_superseded(folder: str, commit: dict[str, Any]) -> bool:
    commit_dir, *segments = folder.split("/")
    partitions = accumulate(segments, "{}/{}".format)
    return any(
        commit_dir < commit["notes"].get(partition, "") for partition in partitions
    )


def _build_next_commit(
    last_commit: dict[str, Any],
    df: DataFrame,
    batch: Delivery | None,
    notes: dict | None = None,
) -> dict[str, Any]:
    return {
        "number": last_commit["number"] + 1,
        "schema": df.schema.jsonValue(),
        "writers": last_commit["writers"]
        | ({batch.writer: batch.number} if batch else {}),
        "notes": last_commit["notes"] if notes is None else notes,
    }
