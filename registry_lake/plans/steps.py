"""Single steps of the monthly refresh as jobs, for inspecting what each step does to the data.

Each job applies one step (a date rule, a numeric check, the coordinate fallback, the lookup
join...) to the registry tables of a folder and returns its input and output side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.dates import month_candidates, parse_mixed_date
from registry_lake.functions.files import base_name, logical_file_name
from registry_lake.functions.numbers import numeric_or_null
from registry_lake.operators import geocode as geo
from registry_lake.operators.snapshots import of_period, period_value
from registry_lake.plans.silver import (
    LEGACY_UPDATE_DATE,
    MIXED_DATE_SQL,
    MUNICIPALITY_GEOCODE_SQL,
    fallback_coordinates,
    geocode_municipalities,
)
from registry_lake.registry import (
    MANAGING_MUNICIPALITY,
    MUNICIPALITY,
    PERIOD,
    SILVER_ESTABLISHMENT_COLUMNS,
    UNIT,
)
from registry_lake.sources.lake import fresh_dir
from registry_lake.sources.tables import Tables, bounded_dimension

def _month(spark: SparkSession, tables_dir: str, period: str | None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return of_period(t.tb_estabelecimento, period_value(t.tb_estabelecimento, period))


def parse_mixed_dates(spark: SparkSession, tables_dir: str, period: str | None = None
                      ) -> DataFrame:
    """Licence and update dates of a snapshot before and after the mixed-format date rule."""
    est = _month(spark, tables_dir, period)
    update = LEGACY_UPDATE_DATE if LEGACY_UPDATE_DATE in est.columns else "DT_ATUALIZACAO_ORIGEM"
    return est.select(
        UNIT, "DT_EXPEDICAO", parse_mixed_date("DT_EXPEDICAO").alias("issue_date"),
        F.col(update).alias("DT_ATUALIZACAO_ORIGEM"),
        parse_mixed_date(update).alias("update_date"),
    )


def numeric_checks(spark: SparkSession, tables_dir: str, period: str | None = None) -> DataFrame:
    """Coordinate texts of a snapshot and what the numeric check keeps of them."""
    est = _month(spark, tables_dir, period)
    return est.select(
        UNIT, "NU_LATITUDE", numeric_or_null("NU_LATITUDE").alias("latitude_kept"),
        "NU_LONGITUDE", numeric_or_null("NU_LONGITUDE").alias("longitude_kept"),
    )


def date_separator_flags(spark: SparkSession, tables_dir: str, period: str | None = None
                         ) -> DataFrame:
    """Which separator (``/`` or ``-``) each licence date contains: the tests that pick a format."""
    est = _month(spark, tables_dir, period)
    return est.select(
        UNIT, "DT_EXPEDICAO",
        F.col("DT_EXPEDICAO").like("%/%").alias("has_slash"),
        F.col("DT_EXPEDICAO").like("%-%").alias("has_dash"),
    )


def missing_municipality(spark: SparkSession, tables_dir: str, period: str | None = None
                         ) -> DataFrame:
    """Snapshot rows without a managing municipality code (NULL test; empty text is a value)."""
    est = _month(spark, tables_dir, period)
    return est.where(F.col(MANAGING_MUNICIPALITY).isNull()).select(UNIT, MANAGING_MUNICIPALITY)


def municipality_lookup(spark: SparkSession, tables_dir: str, period: str | None = None
                        ) -> DataFrame:
    """Snapshot rows left-joined to the municipality table by exact code: every row is kept."""
    t = Tables(spark, tables_dir)
    est = _month(spark, tables_dir, period)
    mun = bounded_dimension(t.tb_municipio.select(
        F.col(MUNICIPALITY).alias("_code"), "NO_MUNICIPIO", "CO_SIGLA_ESTADO"))
    return est.join(mun, F.col(MANAGING_MUNICIPALITY) == F.col("_code"), "left").select(
        UNIT, MANAGING_MUNICIPALITY, "NO_MUNICIPIO", "CO_SIGLA_ESTADO")


def silver_projection(spark: SparkSession, tables_dir: str, period: str | None = None
                      ) -> DataFrame:
    """The 25 silver columns of a snapshot's rows, in order, before any value changes."""
    est = _month(spark, tables_dir, period)
    update = LEGACY_UPDATE_DATE if LEGACY_UPDATE_DATE in est.columns else "DT_ATUALIZACAO_ORIGEM"
    return est.select(*[
        F.col(update).alias(c) if c == "DT_ATUALIZACAO_ORIGEM" else F.col(c)
        for c in SILVER_ESTABLISHMENT_COLUMNS
    ])


def derived_dates(spark: SparkSession, tables_dir: str, period: str | None = None) -> DataFrame:
    """A snapshot's rows with the two date columns replaced in place by their normalised text."""
    est = _month(spark, tables_dir, period)
    update = LEGACY_UPDATE_DATE if LEGACY_UPDATE_DATE in est.columns else "DT_ATUALIZACAO_ORIGEM"
    return est.withColumns({
        "DT_EXPEDICAO": parse_mixed_date("DT_EXPEDICAO"),
        "DT_ATUALIZACAO_ORIGEM": parse_mixed_date(update),
    })


def coordinate_fallback(spark: SparkSession, tables_dir: str, resolver: geo.Resolver,
                        period: str | None = None, lake_dir: str | None = None) -> DataFrame:
    """Each snapshot row's coordinates before and after falling back to its municipality's.

    Municipality coordinates come from the municipality geocoding job.
    """
    t = Tables(spark, tables_dir)
    towns = geocode_municipalities(spark, t.tb_municipio, lake_dir or fresh_dir(spark, "lake"),
                                   resolver)
    m = bounded_dimension(towns.select(
        F.col(MUNICIPALITY).alias("_code"), F.col("Latitude").alias("_m_lat"),
        F.col("Longitude").alias("_m_lon")))
    est = _month(spark, tables_dir, period)
    lat, lon = fallback_coordinates("_m_lat", "_m_lon")
    return est.join(m, F.col(MANAGING_MUNICIPALITY) == F.col("_code"), "left").select(
        UNIT, "NU_LATITUDE", "NU_LONGITUDE",
        lat.alias("latitude"), lon.alias("longitude"))


def geocode_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities with the text sent to the geocoder; NULL when a part is missing."""
    mun = Tables(spark, tables_dir).tb_municipio
    return mun.select(MUNICIPALITY, "NO_MUNICIPIO", "CO_SIGLA_ESTADO",
                      geo.address_key("NO_MUNICIPIO", "CO_SIGLA_ESTADO").alias("lookup_key"))


def snapshot_window(spark: SparkSession, tables_dir: str, as_of: str | None = None
                    ) -> DataFrame:
    """The twelve candidate months (``yyyyMM``) ending at ``as_of``, newest first.

    ``as_of`` defaults to the last day of the newest month in the establishment table.
    """
    est = Tables(spark, tables_dir).tb_estabelecimento
    newest = F.last_day(F.to_date(F.max(PERIOD), "yyyyMM"))
    day = est.agg((F.to_date(F.lit(as_of)) if as_of is not None else newest).alias("as_of"))
    return day.select(F.posexplode(month_candidates(F.col("as_of"), 12))
                      .alias("months_back", "period"))


def logical_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the landing listing with its name and its name without the period stamp."""
    files = Tables(spark, tables_dir).landing_files
    return files.select("path", base_name("path").alias("file_name"),
                        logical_file_name(base_name("path")).alias("logical_name"))



# The same steps stated in SQL over views named after the tables.
_MONTH = "FROM tb_estabelecimento WHERE period = (SELECT max(period) FROM tb_estabelecimento)"

PARSE_MIXED_DATES_SQL = f"""
SELECT CO_UNIDADE, DT_EXPEDICAO, {MIXED_DATE_SQL.format(c="DT_EXPEDICAO")} AS issue_date,
       DT_ATUALIZACAO_ORIGEM, {MIXED_DATE_SQL.format(c="DT_ATUALIZACAO_ORIGEM")} AS update_date
{_MONTH}
"""

NUMERIC_CHECKS_SQL = f"""
SELECT CO_UNIDADE,
       NU_LATITUDE, CASE WHEN TRY_CAST(NU_LATITUDE AS FLOAT) IS NOT NULL THEN NU_LATITUDE END AS latitude_kept,
       NU_LONGITUDE, CASE WHEN TRY_CAST(NU_LONGITUDE AS FLOAT) IS NOT NULL THEN NU_LONGITUDE END AS longitude_kept
{_MONTH}
"""

DATE_SEPARATOR_FLAGS_SQL = f"""
SELECT CO_UNIDADE, DT_EXPEDICAO, DT_EXPEDICAO LIKE '%/%' AS has_slash, DT_EXPEDICAO LIKE '%-%' AS has_dash
{_MONTH}
"""

MISSING_MUNICIPALITY_SQL = f"SELECT CO_UNIDADE, CO_MUNICIPIO_GESTOR {_MONTH} AND CO_MUNICIPIO_GESTOR IS NULL"

MUNICIPALITY_LOOKUP_SQL = """
SELECT e.CO_UNIDADE, e.CO_MUNICIPIO_GESTOR, m.NO_MUNICIPIO, m.CO_SIGLA_ESTADO
FROM tb_estabelecimento e LEFT JOIN tb_municipio m ON m.CO_MUNICIPIO = e.CO_MUNICIPIO_GESTOR
WHERE e.period = (SELECT max(period) FROM tb_estabelecimento)
"""

SILVER_PROJECTION_SQL = f"SELECT {', '.join(SILVER_ESTABLISHMENT_COLUMNS)} {_MONTH}"

DERIVED_DATES_SQL = f"""
SELECT * REPLACE ({MIXED_DATE_SQL.format(c="DT_EXPEDICAO")} AS DT_EXPEDICAO,
                  {MIXED_DATE_SQL.format(c="DT_ATUALIZACAO_ORIGEM")} AS DT_ATUALIZACAO_ORIGEM)
{_MONTH}
"""

COORDINATE_FALLBACK_SQL = f"""
WITH m AS ({MUNICIPALITY_GEOCODE_SQL})
SELECT e.CO_UNIDADE, e.NU_LATITUDE, e.NU_LONGITUDE,
  CASE WHEN TRY_CAST(e.NU_LATITUDE AS FLOAT) IS NOT NULL THEN e.NU_LATITUDE ELSE CAST(m.Latitude AS VARCHAR) END AS latitude,
  CASE WHEN TRY_CAST(e.NU_LONGITUDE AS FLOAT) IS NOT NULL THEN e.NU_LONGITUDE ELSE CAST(m.Longitude AS VARCHAR) END AS longitude
FROM tb_estabelecimento e LEFT JOIN m ON m.CO_MUNICIPIO = e.CO_MUNICIPIO_GESTOR
WHERE e.period = (SELECT max(period) FROM tb_estabelecimento)
"""

GEOCODE_KEYS_SQL = """
SELECT CO_MUNICIPIO, NO_MUNICIPIO, CO_SIGLA_ESTADO,
       NO_MUNICIPIO || ', ' || CO_SIGLA_ESTADO || ', Brasil' AS lookup_key
FROM tb_municipio
"""

SNAPSHOT_WINDOW_SQL = """
SELECT CAST(i AS INTEGER) AS months_back,
       strftime(last_day(strptime((SELECT max(period) FROM tb_estabelecimento), '%Y%m'))
                - to_months(CAST(i AS INTEGER)), '%Y%m') AS period
FROM range(12) t(i)
"""

LOGICAL_FILE_NAMES_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
  CASE WHEN contains(regexp_extract(path, '([^/]*)$', 1), '.')
    THEN trim(regexp_replace(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\\.[^.]*$', 1), '[0-9]+$', ''), ' ')
         || regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1)
    ELSE trim(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '[0-9]+$', ''), ' ') END AS logical_name
FROM landing_files
"""
