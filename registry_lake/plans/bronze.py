"""Bronze and silver loads: CSV files into all-string tables, and copies between layers.

Tables live in a lake folder as :class:`~registry_lake.sources.lake.VersionedTable` s:
``<lake>/bronze/<table>`` and ``<lake>/silver/<table>``. A replacement becomes visible only
after it is completely written, so a failed load leaves the previous month readable.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.operators.snapshots import of_period, period_value
from registry_lake.registry import (
    DIMENSION_TABLES,
    FILE_MANIFEST,
    PERIOD,
    PROMOTED_TABLES,
    SNAPSHOT_TABLES,
)
from registry_lake.sources import csv
from registry_lake.sources.archived_csv import read_archived_csv
from registry_lake.sources.lake import VersionedTable, fresh_dir, write_and_read
from registry_lake.sources.tables import Tables

# Loads of different tables are independent Spark jobs; running a few at once keeps the
# cluster busy while one job is between stages.
PARALLEL_LOADS = 4
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def bronze_table(lake_dir: str, name: str) -> VersionedTable:
    return VersionedTable(f"{lake_dir.rstrip('/')}/bronze/{name}")


def silver_table(lake_dir: str, name: str) -> VersionedTable:
    return VersionedTable(f"{lake_dir.rstrip('/')}/silver/{name}")


def load_bronze_table(spark: SparkSession, name: str, path: str, lake_dir: str,
                      multi_line: bool | None = None) -> tuple[str, int, int]:
    """Replace one bronze table with a CSV file's rows; returns (table, rows, columns).

    The table is created empty (with the file's header) on first use. The new contents are
    written as a new version and become current only once the whole file has loaded.
    """
    table = bronze_table(lake_dir, name)
    rows = csv.read_registry_csv(spark, path, multi_line)
    table.create_if_absent(rows)
    table.replace(rows)
    stored = table.read(spark)
    return name, stored.count(), len(stored.columns)


def load_bronze(spark: SparkSession, routed: Mapping[str, str], lake_dir: str,
                multi_line: bool | None = None) -> DataFrame:
    """Full refresh of each bronze table from its routed file; one row of counts per table."""
    with ThreadPoolExecutor(max_workers=PARALLEL_LOADS) as pool:
        results = list(pool.map(
            lambda item: load_bronze_table(spark, item[0], item[1], lake_dir, multi_line),
            routed.items(),
        ))
    return spark.createDataFrame(
        results, "table_name string, row_count bigint, column_count int"
    )


def load_archive_history(spark: SparkSession, name: str, archives: DataFrame, lake_dir: str) -> DataFrame:
    """Replace a table's bronze history, partitioned by month, with its rows in all monthly archives.

    ``archives`` has a ``path`` and ``period`` for each. The archives are read in place, one task for
    each month, and loading the same ones again gives the same history.
    """
    rows = read_archived_csv(spark, archives, FILE_MANIFEST[name])
    # A task's rows all go to one month's folder. Spark would sort them by month first, and hold the
    # whole month for it, unless it may keep a file open for each folder.
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, max(int(before), 2))
    try:
        stored = write_and_read(spark, rows, bronze_table(lake_dir, f"{name}_history").path, [PERIOD])
    finally:
        spark.conf.set(OPEN_FILES, before)
    # Spark takes the folders' months for numbers.
    return stored.withColumn(PERIOD, F.col(PERIOD).cast("string"))


def load_with_quarantine(spark: SparkSession, name: str, path: str, lake_dir: str,
                         multi_line: bool | None = None) -> DataFrame:
    """Load well-formed rows into bronze and malformed lines into ``<table>_quarantine``.

    The file is parsed once into a staging table; both outputs are split from it. Returns the
    stored quarantine table: the first two fields of each malformed line and its raw text.
    """
    parsed = csv.read_with_quarantine(spark, path, multi_line)
    columns = [c for c in parsed.columns if c != csv.CORRUPT]
    staging = VersionedTable(fresh_dir(spark, f"{name}-staging"))
    staging.replace(parsed)
    staged = staging.read(spark)
    table = bronze_table(lake_dir, name)
    good = staged.where(F.col(csv.CORRUPT).isNull()).select(*columns)
    table.create_if_absent(good)
    table.replace(good)
    bad = staged.where(F.col(csv.CORRUPT).isNotNull()).select(
        *[F.col(c) for c in columns[:2]], F.col(csv.CORRUPT).alias("raw_line")
    )
    quarantine = bronze_table(lake_dir, f"{name}_quarantine")
    quarantine.replace(bad)
    return quarantine.read(spark)


def promote(spark: SparkSession, sources: Mapping[str, DataFrame], lake_dir: str) -> DataFrame:
    """Copy tables unchanged into silver (replacing each copy); one row of counts per table."""
    def copy(item):
        name, df = item
        stored = write_and_read(spark, df, silver_table(lake_dir, name).path)
        return name, stored.count()

    with ThreadPoolExecutor(max_workers=PARALLEL_LOADS) as pool:
        results = list(pool.map(copy, sources.items()))
    return spark.createDataFrame(results, "table_name string, row_count bigint")


def month_tables(spark: SparkSession, tables_dir: str, period: str | None = None,
                 names=SNAPSHOT_TABLES + DIMENSION_TABLES) -> dict[str, DataFrame]:
    """The registry tables as one month's bronze: snapshot tables cut to ``period``."""
    t = Tables(spark, tables_dir)
    p = period_value(t.tb_estabelecimento, period)
    return {
        name: of_period(getattr(t, name), p) if name in SNAPSHOT_TABLES else getattr(t, name)
        for name in names
    }


def layer_promote(spark: SparkSession, tables_dir: str, period: str | None = None,
                  lake_dir: str | None = None) -> DataFrame:
    """Copy the month's bronze tables that need no cleaning into silver; counts per table.

    The registry tables at ``tables_dir``, cut to one period, play the bronze layer.
    """
    sources = month_tables(spark, tables_dir, period, PROMOTED_TABLES)
    return promote(spark, sources, lake_dir or fresh_dir(spark, "lake"))


LAYER_PROMOTE_SQL = """
WITH p AS (SELECT max(period) AS p FROM tb_estabelecimento)
SELECT 'rl_estab_complementar' AS table_name, count(*) AS row_count FROM rl_estab_complementar WHERE period = (SELECT p FROM p)
UNION ALL SELECT 'rl_estab_serv_class', count(*) FROM rl_estab_serv_class WHERE period = (SELECT p FROM p)
UNION ALL SELECT 'tb_tipo_unidade', count(*) FROM tb_tipo_unidade
UNION ALL SELECT 'rl_estab_atend_prest_conv', count(*) FROM rl_estab_atend_prest_conv WHERE period = (SELECT p FROM p)
UNION ALL SELECT 'tb_estado', count(*) FROM tb_estado
UNION ALL SELECT 'tb_servico_especializado', count(*) FROM tb_servico_especializado
"""


def create_bronze_tables(spark: SparkSession, routed: Mapping[str, str], lake_dir: str
                         ) -> DataFrame:
    """Create each bronze table, empty, with its file's header columns, unless it exists.

    Only the header line of each file is read. Returns (table_name, column_count, created).
    """
    rows = []
    for name, path in routed.items():
        columns = csv.header_columns(spark, path)
        empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
        rows.append((name, len(columns), bronze_table(lake_dir, name).create_if_absent(empty)))
    return spark.createDataFrame(rows, "table_name string, column_count int, created boolean")
