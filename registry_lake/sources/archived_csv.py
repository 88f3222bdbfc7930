"""Reading one registry file out of many monthly ZIP archives, without unpacking them.

A Spark data source: each archive's member is a partition that an executor streams through Arrow's
CSV reader straight out of the archive. Nothing is written on the way, and other members aren't read.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructType

from registry_lake.sources.lake import filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENCODING = "latin-1"
BLOCK_BYTES = 8 * 1024 * 1024


class MissingMemberError(RuntimeError):
    """No archive holds the file."""


@dataclass
class Member(InputPartition):
    archive: str
    period: str
    name: str


def _logical_name(member: str) -> str:
    """A member's name without its folder and period stamp."""
    stem, dot, extension = member.rpartition("/")[2].rpartition(".")
    return re.sub("[0-9]+$", "", stem).strip(" ") + dot + extension


@contextmanager
def _opened(archive: str, member: str | None = None) -> Iterator:
    fs, path = filesystem(archive)
    with fs.open_input_file(path) as file, zipfile.ZipFile(file) as zf:
        if member is None:
            yield zf
        else:
            with zf.open(member) as data:
                yield data


def _header(data: io.BufferedIOBase) -> list[str]:
    """Column names: quotes removed, spaces trimmed."""
    line = data.readline().decode(ENCODING)
    return [name.strip() for name in next(csv.reader([line], delimiter=";"))]


class MemberReader(DataSourceReader):
    def __init__(self, members: list[Member], columns: list[str]):
        self.members, self.columns = members, columns

    def partitions(self) -> list[Member]:
        return self.members

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        """The member's rows as text; a row with too few or too many fields is an error."""
        with _opened(partition.archive, partition.name) as data:
            names = _header(data)
            if sorted(names) != sorted(self.columns):
                raise ValueError(f"{partition.name} of {partition.archive} has columns {names}, not {self.columns}")
            try:
                rows = pacsv.open_csv(
                    data, pacsv.ReadOptions(column_names=names, encoding=ENCODING, block_size=BLOCK_BYTES),
                    pacsv.ParseOptions(delimiter=";", newlines_in_values=True),
                    # An empty field is NULL, a quoted one an empty text.
                    pacsv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), null_values=[""],
                                         strings_can_be_null=True, quoted_strings_can_be_null=False))
            except pa.ArrowInvalid as error:
                if "Empty CSV" in str(error):
                    return
                raise
            for batch in rows:
                yield pa.record_batch([*(batch.column(c) for c in self.columns),
                                       pa.array([partition.period] * len(batch), pa.string())], [*self.columns, "period"])


class ArchivedCsv(DataSource):
    """Options: ``archives``, a JSON list of [path, period], and ``file``, a name without period stamp."""

    @classmethod
    def name(cls) -> str:
        return "archived_csv"

    def _members(self) -> list[Member]:
        """The file's member in each archive; only the archives' directories are read."""
        found = []
        for path, period in json.loads(self.options["archives"]):
            with _opened(path) as zf:
                found += [Member(path, period, m) for m in zf.namelist() if _logical_name(m) == self.options["file"]]
        if not found:
            raise MissingMemberError(f"no archive holds {self.options['file']}")
        return found

    def schema(self) -> StructType:
        first = self._members()[0]
        with _opened(first.archive, first.name) as data:
            columns = [*_header(data), "period"]
        schema = StructType()
        for column in columns:
            schema = schema.add(column, StringType())
        return schema

    def reader(self, schema: StructType) -> MemberReader:
        return MemberReader(self._members(), schema.names[:-1])


def read_archived_csv(spark: SparkSession, archives: DataFrame, file: str) -> DataFrame:
    """All rows of ``file`` in the given archives (``path``, ``period``), with their ``period``.

    Every column is text. There is one archive for each month, so their list is short.
    """
    spark.dataSource.register(ArchivedCsv)
    listed = json.dumps(sorted([r["path"], r["period"]] for r in archives.select("path", "period").collect()))
    return spark.read.format(ArchivedCsv.name()).option("archives", listed).option("file", file).load()
