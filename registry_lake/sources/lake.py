"""Where jobs write: scratch folders on shared storage and versioned Parquet tables.

No transactional table format is assumed. A "table" is a folder of versions ``v000001``,
``v000002``, ...; Spark's file committer writes ``_SUCCESS`` into a version only when the whole
write succeeded, and readers take the newest version that has it. Replacing a table therefore
never destroys the previous contents before the new ones are complete, a failed write leaves the
previous version readable, and a table can be rebuilt from itself (read v1, write v2).

Scratch space comes from the cluster's reliable checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which every executor can reach. Only a local-mode session
without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

VERSION_NAME = re.compile(r"^v(\d{6})$")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: a cluster job needs a shared folder for "
                "checkpoints and intermediate tables"
            )
        configured = tempfile.mkdtemp(prefix="registry-lake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root, for one run's intermediate output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The pyarrow filesystem for ``path`` (local paths, ``file:`` and other URIs) and its path."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def list_dir(path: str) -> list[pafs.FileInfo]:
    """Direct children of ``path`` (files and folders); empty when it does not exist."""
    fs, p = filesystem(path)
    info = fs.get_file_info(p)
    if info.type != pafs.FileType.Directory:
        return []
    return fs.get_file_info(pafs.FileSelector(p, recursive=False))


def exists(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def _committed_versions(table_dir: str) -> list[int]:
    found = []
    for child in list_dir(table_dir):
        m = VERSION_NAME.match(child.base_name)
        if m and child.type == pafs.FileType.Directory and exists(f"{child.path}/_SUCCESS"):
            found.append(int(m.group(1)))
    return sorted(found)


def _all_versions(table_dir: str) -> list[int]:
    return sorted(
        int(m.group(1))
        for child in list_dir(table_dir)
        if (m := VERSION_NAME.match(child.base_name))
    )


class VersionedTable:
    """A Parquet table whose replacement becomes visible only once it is completely written."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def current_version(self) -> int | None:
        versions = _committed_versions(self.path)
        return versions[-1] if versions else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, spark: SparkSession) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.path} has no committed version")
        return spark.read.parquet(self.version_path(version))

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version; earlier versions stay until it has committed."""
        taken = _all_versions(self.path)
        version = (taken[-1] + 1) if taken else 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        return version

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create an empty table with ``df``'s schema unless one exists; True when created."""
        if self.exists():
            return False
        self.replace(df.limit(0))
        return True


def write_and_read(spark: SparkSession, df: DataFrame, table_dir: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``table_dir`` with ``df`` and return the stored rows."""
    table = VersionedTable(table_dir)
    table.replace(df, partition_by)
    return table.read(spark)
