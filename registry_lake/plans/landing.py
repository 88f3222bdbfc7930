"""Landing jobs over an inventory of the landing area (``landing_files``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.operators.snapshots import latest_period
from registry_lake.registry import ARCHIVES_DIR, FILE_MANIFEST
from registry_lake.sources import landing
from registry_lake.sources.tables import Tables


def default_as_of(tables: Tables) -> Column:
    """Last day of the newest month already in the registry tables.

    Choosing the archive relative to the data rather than the clock keeps a rerun reproducible.
    """
    return F.last_day(F.to_date(latest_period(tables.tb_estabelecimento), "yyyyMM"))


def _as_of(tables: Tables, as_of: str | None) -> Column:
    return F.to_date(F.lit(as_of)) if as_of is not None else default_as_of(tables)


def snapshot_latest(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The newest monthly archive published within the twelve months ending at ``as_of``."""
    t = Tables(spark, tables_dir)
    return landing.latest_snapshot(t.landing_files, _as_of(t, as_of))


def choose_snapshot(snapshot: DataFrame) -> dict:
    """The one chosen archive as a dict; raises :class:`NoSnapshotError` for an empty window."""
    rows = snapshot.take(1)
    if not rows:
        raise landing.NoSnapshotError(
            "no registry archive was published in the 12 months ending at the as-of date"
        )
    return rows[0].asDict()


SNAPSHOT_LATEST_SQL = """
SELECT regexp_extract(path, 'BASE_REGISTRO_([0-9]{6})\\.ZIP$', 1) AS period, path, modified_at
FROM landing_files
WHERE regexp_matches(path, '/BASE_REGISTRO_[0-9]{6}\\.ZIP$')
  AND regexp_extract(path, 'BASE_REGISTRO_([0-9]{6})\\.ZIP$', 1)
      BETWEEN strftime(last_day(strptime((SELECT max(period) FROM tb_estabelecimento), '%Y%m')) - INTERVAL 11 MONTH, '%Y%m')
          AND (SELECT max(period) FROM tb_estabelecimento)
ORDER BY period DESC, path LIMIT 1
"""


def file_table_routing(spark: SparkSession, tables_dir: str, period: str | None = None
                       ) -> DataFrame:
    """Map the eight needed files of a month's unpacked folder to their bronze table names.

    ``period`` defaults to the archive :func:`snapshot_latest` chooses; its members are the files
    directly inside ``<landing root>/<period>/``, the root being the archives folder's parent.
    """
    t = Tables(spark, tables_dir)
    chosen = landing.latest_snapshot(t.landing_files, default_as_of(t))
    root = chosen.select(landing.landing_root("path")).scalar()
    p = F.lit(period) if period is not None else chosen.select("period").scalar()
    folder = F.concat(root, p, F.lit("/"))
    return landing.route_files(t.landing_files, folder, FILE_MANIFEST)


def _manifest_values_sql() -> str:
    return ", ".join(f"('{t}', '{n}')" for t, n in FILE_MANIFEST.items())


FILE_TABLE_ROUTING_SQL = f"""
WITH m(table_name, logical_name) AS (VALUES {_manifest_values_sql()}),
f AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM landing_files
  WHERE regexp_extract(path, '^(.*/)[^/]*$', 1) =
        '/landing/registry/' || (SELECT max(period) FROM tb_estabelecimento) || '/'),
l AS (
  SELECT path,
    CASE WHEN contains(name, '.')
      THEN trim(regexp_replace(regexp_extract(name, '^(.*)\\.[^.]*$', 1), '[0-9]+$', ''), ' ')
           || regexp_extract(name, '(\\.[^.]*)$', 1)
      ELSE trim(regexp_replace(name, '[0-9]+$', ''), ' ') END AS logical_name
  FROM f),
firsts AS (SELECT logical_name, min(path) AS path FROM l GROUP BY 1)
SELECT m.table_name, m.logical_name, firsts.path, firsts.path IS NOT NULL AS found
FROM m LEFT JOIN firsts USING (logical_name)
"""


def late_snapshot_files(spark: SparkSession, tables_dir: str, archives_dir: str = ARCHIVES_DIR
                        ) -> DataFrame:
    """Archive files that landed after an archive of a later month: corrections to reprocess."""
    return landing.late_archives(Tables(spark, tables_dir).landing_files, archives_dir)


LATE_SNAPSHOT_FILES_SQL = """
WITH e AS (
  SELECT path, modified_at,
    regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(?i)BASE_REGISTRO_([0-9]{4})-?([0-9]{2})', 1)
    || regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(?i)BASE_REGISTRO_([0-9]{4})-?([0-9]{2})', 2) AS period
  FROM landing_files
  WHERE starts_with(path, '/landing/registry/archives/')
    AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '(?i)BASE_REGISTRO_([0-9]{4})-?([0-9]{2})'))
SELECT a.path, a.period, a.modified_at FROM e a
WHERE a.modified_at > (SELECT min(b.modified_at) FROM e b WHERE b.period > a.period)
"""


def missing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months with no published archive between the first and the last archive."""
    return landing.missing_months(Tables(spark, tables_dir).landing_files)


MISSING_SNAPSHOTS_SQL = """
WITH a AS (
  SELECT DISTINCT regexp_extract(path, 'BASE_REGISTRO_([0-9]{6})\\.ZIP$', 1) AS period FROM landing_files
  WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^BASE_REGISTRO_[0-9]{6}\\.ZIP$')),
m AS (
  SELECT strftime(d, '%Y%m') AS period
  FROM (SELECT unnest(generate_series(strptime(min(period), '%Y%m'), strptime(max(period), '%Y%m'),
                                      INTERVAL 1 MONTH)) AS d FROM a))
SELECT period FROM m WHERE period NOT IN (SELECT period FROM a)
"""
