"""A Spark sink that stores each row as one gzipped file at a path of its own.

Spark's file writers choose their own file names.  The archive's layout gives every
snapshot a dated path that the audit log points at, so this sink names the files.  Tasks
write in parallel through pyarrow's file systems (local or mounted folders, HDFS, S3, GCS),
first into a staging folder; files move to their paths once all tasks are done.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


@dataclass
class Staged(WriterCommitMessage):
    """Files of one task: where each was staged, by its path under the root."""

    files: dict[str, str]


class SnapshotWriter(DataSourceWriter):
    def __init__(self, root: str, staging: str):
        self.root, self.staging = root, staging

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        """Stage the rows' files; a task that runs again stages its own anew."""
        store, staging = open_store(self.staging)
        folder = posixpath.join(staging, uuid.uuid4().hex)
        store.create_dir(folder, recursive=True)
        files = {}
        for number, row in enumerate(iterator):
            staged = posixpath.join(folder, str(number))
            with store.open_output_stream(staged, compression=None) as out:
                out.write(gzip.compress(row["value"].encode("utf-8"), mtime=0))
            files[row["path"]] = staged
        return Staged(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        """Move all files to their paths, where they replace earlier ones, and drop the staging folder."""
        store, root = open_store(self.root)
        files = [(posixpath.join(root, path), staged) for m in messages if m for path, staged in m.files.items()]
        with ThreadPoolExecutor(32) as pool:
            list(pool.map(lambda folder: store.create_dir(folder, recursive=True), {posixpath.dirname(target) for target, _ in files}))
            list(pool.map(lambda file: store.move(file[1], file[0]), files))
        self._drop_staging()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """A failed job leaves nothing behind."""
        self._drop_staging()

    def _drop_staging(self) -> None:
        store, staging = open_store(self.staging)
        store.delete_dir(staging)


class SnapshotFiles(DataSource):
    """Sink ``snapshot_files``: rows of (path, value), stored under the save path by way of the folder ``staging``."""

    @classmethod
    def name(cls) -> str:
        return "snapshot_files"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return SnapshotWriter(self.options["path"], self.options["staging"])


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    if "://" not in root:
        return fs.LocalFileSystem(), root
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def write_snapshot_files(snapshots: DataFrame, root: str) -> None:
    """Store the rows (path, value) of ``snapshots`` as gzipped text under ``root``: all of them, or none.

    Spark itself creates the staging folder and tells its full address, so a root without
    a scheme means the cluster's default store on every machine.
    """
    spark = snapshots.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    spark.range(1).write.parquet(f"{staging}/address")
    staging = spark.read.parquet(f"{staging}/address").inputFiles()[0].rsplit("/address/", 1)[0]
    spark.dataSource.register(SnapshotFiles)
    writer = snapshots.select("path", "value").write.format("snapshot_files").mode("append")
    writer.option("staging", staging).save(staging.rsplit("/", 1)[0])
