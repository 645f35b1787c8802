"""Publishing results: temp views and versioned Parquet tables.

Parquet has no transactional MERGE or DELETE, and overwriting a table that the
same job reads from fails.  A ``TableStore`` therefore writes every new state
of a table to a new version folder and treats a version as published only
once Spark's committer has written its ``_SUCCESS`` marker.  A run that dies
midway leaves an unmarked folder that readers ignore, so the next run resumes
from the last published state.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{8})$")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under a name, recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file-system helpers (Hadoop FileSystem through the JVM gateway) --
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _versions(self, name: str) -> list[int]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                ok_fs, ok = self._fs_path(f"{status.getPath().toString()}/_SUCCESS")
                if ok_fs.exists(ok):
                    found.append(int(m.group(1)))
        return sorted(found)

    def _all_version_numbers(self, name: str) -> list[int]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        nums = []
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m:
                nums.append(int(m.group(1)))
        return nums

    # -- public API --
    def current_version(self, name: str) -> int | None:
        versions = self._versions(name)
        return versions[-1] if versions else None

    def path_of(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:08d}"

    def read(self, name: str) -> DataFrame | None:
        """The last published state of a table, or None if it was never published."""
        version = self.current_version(name)
        if version is None:
            return None
        return self.spark.read.parquet(self.path_of(name, version))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version and return it read back from storage.

        The version number is one past any folder present, published or not,
        so a half-written folder from a failed run is never reused.
        """
        numbers = self._all_version_numbers(name)
        version = (max(numbers) + 1) if numbers else 1
        path = self.path_of(name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)


class BatchLog:
    """Append-only table written one folder per batch: ``<root>/<name>/batch=<id>-<attempt>``.

    A batch id is written at most once: when a committed folder (one with
    Spark's ``_SUCCESS`` marker) already exists for the id, a replay of that
    batch after a restart is skipped, so each batch counts exactly once.  An
    attempt that died before committing is ignored and a new attempt gets a
    fresh folder, so nothing is ever overwritten or deleted.  Each batch costs
    only its own rows; readers merge the batches on read.
    """

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name

    def _scan(self) -> dict[int, str]:
        """Batch id -> path of its first committed attempt."""
        fs, p = self.store._fs_path(f"{self.store.root}/{self.name}")
        if not fs.exists(p):
            return {}
        found: dict[int, str] = {}
        for status in sorted(fs.listStatus(p), key=lambda st: st.getPath().getName()):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith("batch=")):
                continue
            ok_fs, ok = self.store._fs_path(f"{status.getPath().toString()}/_SUCCESS")
            if ok_fs.exists(ok):
                batch_id = int(name[len("batch="):].split("-", 1)[0])
                found.setdefault(batch_id, status.getPath().toString())
        return found

    def write(self, batch_id: int, df: DataFrame) -> bool:
        """Write a batch unless it is already committed; True when written."""
        if batch_id in self._scan():
            return False
        folder = f"{self.store.root}/{self.name}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        return True

    def committed(self) -> list[str]:
        return [path for _, path in sorted(self._scan().items())]

    def next_id(self) -> int:
        ids = self._scan()
        return max(ids) + 1 if ids else 0

    def read(self, schema) -> DataFrame:
        """Every committed batch's rows (an empty frame of ``schema`` when none)."""
        paths = self.committed()
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths)


PART = "_part"


class PartitionedTable:
    """A versioned table whose new versions rewrite only the partitions a run touches.

    Version ``v<n>`` holds the rewritten partitions under ``v<n>/data/_part=<value>``
    and a manifest (``v<n>/_manifest``, one row per partition) naming the folder
    that currently holds each partition, which for untouched partitions is a
    folder of an earlier version.  A version is published once its manifest is
    committed; an interrupted run leaves an unpublished version that readers
    ignore.  Nothing is overwritten or deleted.
    """

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name

    def _root(self) -> str:
        return f"{self.store.root}/{self.name}"

    def _versions(self) -> list[int]:
        """Numbers of all version folders, published or not, newest first."""
        fs, p = self.store._fs_path(self._root())
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
        return sorted((int(m.group(1)) for m in map(_VERSION.match, names) if m), reverse=True)

    def version(self) -> int | None:
        """Number of the last published version; older ones are not looked at."""
        for number in self._versions():
            fs, marker = self.store._fs_path(f"{self._root()}/v{number:08d}/_manifest/_SUCCESS")
            if fs.exists(marker):
                return number
        return None

    def _manifest_rows(self) -> list | None:
        version = self.version()
        if version is None:
            return None
        path = f"{self._root()}/v{version:08d}/_manifest"
        return self.store.spark.read.parquet(path).collect()

    def manifest(self) -> dict[str, str] | None:
        """Partition value -> folder, for the last published version (None if never published)."""
        rows = self._manifest_rows()
        if rows is None:
            return None
        return {r["part"]: r["path"] for r in rows if r["part"] is not None}

    def mark(self):
        """The high-water mark recorded with the last published version, if any."""
        rows = self._manifest_rows() or []
        return rows[0]["mark"] if rows else None

    def as_stored(self) -> DataFrame | None:
        """The published rows with the columns of the stored files (None without any)."""
        folders = sorted((self.manifest() or {}).values())
        return self.store.spark.read.option("mergeSchema", True).parquet(*folders) if folders else None

    def read(self, schema, parts: set[str] | None = None) -> DataFrame | None:
        """The published rows, or only those of some partitions, whose folders alone are then read."""
        manifest = self.manifest()
        if manifest is None:
            return None
        if parts is not None:
            manifest = {part: folder for part, folder in manifest.items() if part in parts}
        if not manifest:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*sorted(manifest.values()))

    def write(self, rows: DataFrame, part: Column, touched: set[str] | None, schema: StructType | str,
              mark=None) -> DataFrame:
        """Publish a version whose ``touched`` partitions are replaced by ``rows``.

        ``rows`` must hold the complete new content of every touched partition;
        ``touched=None`` means every partition (a first load).  ``mark`` (a
        wall-time high-water mark) is recorded with the version so the next
        incremental run need not scan the table for it.
        """
        previous = self.manifest() or {}
        version = max(self._versions(), default=0) + 1
        base = f"{self._root()}/v{version:08d}"
        # Rebalance by partition value: adaptive execution groups each partition's
        # rows into few tasks (splitting an oversized one), so a version holds
        # few files per partition instead of one per task and partition.
        names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fieldNames()
        (rows.select(*names, part.alias(PART))
         .hint("rebalance", PART)
         .write.mode("errorifexists").partitionBy(PART).parquet(f"{base}/data"))
        written = self._written_partitions(f"{base}/data")
        kept = {k: v for k, v in previous.items() if touched is not None and k not in touched}
        kept.update(written)
        entries = [(k, v, mark) for k, v in sorted(kept.items())] or [(None, None, mark)]
        manifest = self.store.spark.createDataFrame(
            entries, "part string, path string, mark timestamp_ntz")
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{base}/_manifest")
        return self.read(schema)

    def _written_partitions(self, data: str) -> dict[str, str]:
        fs, p = self.store._fs_path(data)
        out = {}
        if not fs.exists(p):
            return out
        jvm = self.store.spark.sparkContext._jvm
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{PART}="):
                value = jvm.java.net.URLDecoder.decode(name[len(PART) + 1:], "UTF-8")
                out[value] = status.getPath().toString()
        return out


def publish_table(store: TableStore, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Replace a whole table in a layer's namespace; returns what was written."""
    return store.write(f"{layer}/{name}", df)
