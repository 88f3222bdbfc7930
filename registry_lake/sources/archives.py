"""Unpacking monthly ZIP archives on the executors.

A ZIP cannot be split, and reading a whole archive into one value (``binaryFile``) caps it at
2 GB and pins it in one task's memory. So Spark passes *paths*, not contents: one task reads each
archive's central directory to list its members, then the members are spread over tasks and each
is streamed from the archive to shared storage in chunks.

An extraction is written to a new version folder ``<root>/<period>/vNNNNNN``; it becomes the
current one when its manifest (a Parquet table inside it) has committed. Earlier extractions are
left in place, never half-overwritten.
"""

from __future__ import annotations

import posixpath
import shutil
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.sources.lake import VERSION_NAME, exists, filesystem, fresh_dir, list_dir

# The member readers run in executors' Python workers; ship them, and the filesystem helper
# they call, by value so the workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[filesystem.__module__])

MEMBER_SCHEMA = "archive string, period string, member string, size_bytes long"
MANIFEST_SCHEMA = "period string, member string, path string, size_bytes long"
CHUNK = 8 * 1024 * 1024
# Unpacked bytes that make a task of their own.
TASK_BYTES = 64 * 1024 * 1024


def safe_member(name: str) -> bool:
    """True for a file member whose name stays inside the extraction folder."""
    norm = posixpath.normpath(name)
    return (not name.endswith("/") and not norm.startswith("/") and norm != ".."
            and not norm.startswith("../") and "\\" not in name)


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for archive, period in zip(pdf["path"], pdf["period"]):
            fs, p = filesystem(archive)
            with fs.open_input_file(p) as fh, zipfile.ZipFile(fh) as zf:
                for info in zf.infolist():
                    if not info.is_dir():
                        rows.append((archive, period, info.filename, info.file_size))
        yield pd.DataFrame(rows, columns=["archive", "period", "member", "size_bytes"])


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per file member of each archive (``path``, ``period``): archive, member, size."""
    return archives.select("path", "period").mapInPandas(_list_members, MEMBER_SCHEMA)


def _extractor(targets: dict[str, str]):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for archive, period, member in zip(pdf["archive"], pdf["period"], pdf["member"]):
                if not safe_member(member):
                    raise ValueError(f"archive member {member!r} would leave the target folder")
                out = f"{targets[period]}/{posixpath.normpath(member)}"
                src_fs, src = filesystem(archive)
                dst_fs, dst = filesystem(out)
                dst_fs.create_dir(posixpath.dirname(dst), recursive=True)
                with src_fs.open_input_file(src) as fh, zipfile.ZipFile(fh) as zf, \
                        zf.open(member) as data, dst_fs.open_output_stream(dst) as sink:
                    shutil.copyfileobj(data, sink, CHUNK)
                rows.append((period, member, out, dst_fs.get_file_info(dst).size))
            yield pd.DataFrame(rows, columns=["period", "member", "path", "size_bytes"])
    return extract


def _next_version(folder: str) -> str:
    taken = [int(m.group(1)) for c in list_dir(folder) if (m := VERSION_NAME.match(c.base_name))]
    return f"{folder}/v{(max(taken) + 1) if taken else 1:06d}"


def share_members(sizes: Sequence[int], task_bytes: int = TASK_BYTES) -> list[int]:
    """A task for each member: members of ``task_bytes`` or more alone, smaller ones together."""
    tasks, filled, task = [0] * len(sizes), 0, -1
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if task < 0 or filled + sizes[i] > task_bytes:
            task, filled = task + 1, 0
        tasks[i] = task
        filled += sizes[i]
    return tasks


def extract_archives(spark: SparkSession, archives: DataFrame, root: str, task_bytes: int = TASK_BYTES
                     ) -> DataFrame:
    """Unpack every member of the given archives into ``<root>/<period>/vNNNNNN/``.

    ``archives`` holds (``path``, ``period``) rows -- one per chosen month. Returns the stored
    manifest: period, member, extracted path and size. Large members have a task of their own.
    """
    chosen = archives.select("path", "period").collect()
    targets = {r["period"]: _next_version(f"{root.rstrip('/')}/{r['period']}") for r in chosen}
    # An archive has some dozens of members.
    members = [tuple(r) for r in archive_members(archives).collect()]
    tasks = share_members([size for *_, size in members], task_bytes)
    shared = spark.createDataFrame([(*m, t) for m, t in zip(members, tasks)], f"{MEMBER_SCHEMA}, task int").repartitionById(
        max(tasks, default=0) + 1, F.col("task"))
    staging = fresh_dir(spark, "extraction-manifest")
    # One job unpacks everything; its manifest is then split per month.
    shared.drop("task").mapInPandas(_extractor(targets), MANIFEST_SCHEMA).write.parquet(staging)
    manifest = spark.read.parquet(staging)
    for period, target in targets.items():
        # The manifest commits last: only then does this extraction become the current one.
        manifest.where(F.col("period") == period).write.parquet(f"{target}/_manifest")
    return spark.read.parquet(*[f"{t}/_manifest" for t in targets.values()])


def current_extraction(root: str, period: str) -> str | None:
    """Folder of the newest extraction of ``period`` whose manifest committed."""
    folder = f"{root.rstrip('/')}/{period}"
    versions = sorted(
        (int(m.group(1)), c.path) for c in list_dir(folder)
        if (m := VERSION_NAME.match(c.base_name)) and exists(f"{c.path}/_manifest/_SUCCESS")
    )
    return versions[-1][1] if versions else None
